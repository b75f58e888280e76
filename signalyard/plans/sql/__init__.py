"""Reference SQL (DuckDB dialect) stating what some queries return, used to test them.

Each ``.sql`` file is named for what it computes and reads the tables as views under their own
names.  :func:`load` returns a file's text.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def load(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()
