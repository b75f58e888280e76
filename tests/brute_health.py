"""Plain-Python decoding of health messages with the ``json`` module, for comparison."""

from __future__ import annotations

import json

FIELDS = {"id": int, "ts": int, "source": str, "client": str, "health": int}


def decode(value):
    """Return (reason, event) for one message value (bytes or None)."""
    if value is None or len(value) == 0:
        return "empty", None
    try:
        obj = json.loads(bytes(value).decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return "malformed", None
    if not isinstance(obj, dict):
        return "malformed", None
    if any(obj.get(k) is None for k in FIELDS):
        return "missing", None
    for k, t in FIELDS.items():
        v = obj[k]
        if type(v) is not t or (t is int and not -(1 << 63) <= v < (1 << 63)):
            return "type", None
    if abs(obj["ts"]) > (2**63 - 1) // 1000:
        return "type", None
    if obj["health"] not in (0, 1, 2):
        return "domain", None
    return None, {k: obj[k] for k in FIELDS}


def decode_table(df):
    """df: pandas frame of a topic archive. Returns {(partition, offset): (reason, event, timestamp)}."""
    out = {}
    for row in df.itertuples(index=False):
        key = (row.partition, row.offset)
        if key in out:
            continue
        reason, event = decode(row.value)
        out[key] = (reason, event, row.timestamp)
    return out
