"""Hashed character n-grams and words of many texts at once, as numpy arrays."""

from __future__ import annotations

import numpy as np

#: Line feeds put after every text, so no n-gram (of up to PAD characters) reaches into the next one.
PAD = 4
_MIX = np.uint64(0x9E3779B97F4A7C15)
_WHITE = np.array([9, 10, 11, 12, 13, 32], np.uint32)


def characters(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all texts in one array, PAD line feeds after each, and where each text starts (and the end)."""
    gap = "\n" * PAD
    codes = np.frombuffer((gap.join(texts) + gap).encode("utf-32-le", "surrogatepass"), np.uint32)
    starts = np.concatenate([[0], np.cumsum(np.fromiter((len(t) + PAD for t in texts), np.int64, len(texts)))])
    return codes, starts


def character_buckets(codes: np.ndarray, n: int, buckets: int) -> np.ndarray:
    """For every position the bucket of the n-gram that starts there; the last n-1 positions get bucket 0."""
    hashed = codes.astype(np.uint64) + np.uint64(n)
    for i in range(1, n):
        hashed[: len(codes) - i] = hashed[: len(codes) - i] * _MIX + codes[i:]
    hashed *= _MIX
    out = ((hashed >> np.uint64(32)) % np.uint64(buckets)).astype(np.int32)
    out[len(codes) - n + 1 :] = 0
    return out


def word_buckets(codes: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of characters other than white space starts, and its bucket."""
    inside = np.concatenate([[False], ~np.isin(codes, _WHITE), [False]])
    starts, ends = np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(inside[:-1] & ~inside[1:])
    if not len(starts):
        return starts, starts.astype(np.int32)
    # A word's hash is a sum over its characters and their places in the word.
    place = np.arange(len(codes)) - np.repeat(np.concatenate([[0], starts]), np.diff(np.concatenate([[0], starts, [len(codes)]])))
    term = (codes.astype(np.uint64) + np.uint64(1)) * _MIX
    term ^= term >> np.uint64(29)
    term *= 2 * place.astype(np.uint64) + np.uint64(0xD1B54A33)
    total = np.concatenate([[0], np.cumsum(term)]).astype(np.uint64)
    hashed = (total[ends] - total[starts]) * _MIX
    return starts, ((hashed >> np.uint64(32)) % np.uint64(buckets)).astype(np.int32)


def text_sums(values: np.ndarray, starts: np.ndarray, last: int) -> np.ndarray:
    """Sum of ``values`` (one row per character) over each text, without its ``last`` positions."""
    if len(starts) < 2:
        return np.zeros((0, *values.shape[1:]), values.dtype)
    bounds = np.stack([starts[:-1], starts[1:] - last], axis=1).ravel()
    return np.add.reduceat(values, bounds, axis=0)[::2]
