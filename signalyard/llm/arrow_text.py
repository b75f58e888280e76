"""Small helpers for functions that get texts in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def each_batch(function: Callable[[Any], Any], batches: Iterator[Any]) -> Iterator[Any]:
    """``function`` of each batch, without holding a batch while the next one is read.

    Workers stay for later tasks, and Arrow keeps what freed batches took; so that is given back after each.
    """
    for result in map(function, batches):
        yield result
        del result
        pa.default_memory_pool().release_unused()


def text_slices(texts: pa.Array, max_bytes: int = 4 << 20) -> Iterator[list[str]]:
    """The texts, in order, as lists of about ``max_bytes`` each (a longer text is a list of its own).

    Null texts come as empty ones.  This bounds what the caller holds besides the Arrow batch.
    """
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    ends = np.cumsum(sizes)
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield [t or "" for t in texts.slice(start, stop - start).to_pylist()]
        start = stop
