"""Passages that repeat themselves: word sequences with a period, found from the text's suffixes.

Suffixes that begin with the same words form classes.  Two suffixes d words apart that share their
first l words, l >= d, mean that the text repeats itself with period d over l + d words.  Going
through the suffix array's common prefixes from the longest down, as Kruskal's algorithm goes
through edges, joins the classes step by step; each keeps its positions in order.  Where a join
makes two positions neighbours at a distance that their common prefix covers, it has found a run.
In this order no position of the class lies between the two, so the distance is the smallest period.

Only texts that hold some MIN_SHARED words twice are sorted at all: no shorter common prefix makes a run.
"""

from __future__ import annotations

import itertools
from bisect import bisect

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from signalyard.llm.arrow_text import text_slices

#: A run has at least this many words and this many periods.
MIN_WORDS, MIN_PERIODS = 6, 4
#: Positions one period apart in a run share at least so many words (6 words of period 1 share 5).
MIN_SHARED = MIN_WORDS - 1

RUNS = "struct<runs:array<struct<start:long,length:long,period:long>>,collapsed:string>"
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _numbered(words: list[bytes]) -> np.ndarray:
    """A number from 1 on for every word, equal for equal words."""
    first: dict[bytes, int] = {}
    return np.fromiter(map(first.setdefault, words, itertools.count(1)), np.int64, len(words))


def _repeats(codes: np.ndarray, size: int) -> bool:
    """Whether some ``size`` words in a row may occur twice (by a hash of them)."""
    if len(codes) <= size:
        return False
    mixed = codes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    grams = mixed[: len(codes) - size + 1].copy()
    for k in range(1, size):
        grams = grams * np.uint64(0xBF58476D1CE4E5B9) + mixed[k : len(codes) - size + 1 + k]
    grams.sort()
    return bool((grams[1:] == grams[:-1]).any())


def common_prefixes(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffix array, and how many words each suffix shares with the next in it.

    Suffixes are ranked by their first 1, 2, 4, ... words until no two are equal; the ranks of all
    steps then give the common prefixes.
    """
    n = len(codes)
    rank = np.unique(codes, return_inverse=True)[1].astype(np.int32) + 1
    ranks = [rank]
    while True:
        after = np.zeros(n, np.int64)
        step = 1 << (len(ranks) - 1)
        after[: n - step] = rank[step:]
        pairs = rank * np.int64(n + 1) + after
        order = np.argsort(pairs, kind="stable")
        ranked = pairs[order]
        rank = np.empty(n, np.int32)
        rank[order] = np.cumsum(np.concatenate([[1], ranked[1:] != ranked[:-1]]))
        if rank[order[-1]] == n:
            break
        ranks.append(rank)
    shared = np.zeros(n - 1, np.int64)
    a, b = order[:-1].copy(), order[1:].copy()
    for level in range(len(ranks) - 1, -1, -1):
        inside = np.maximum(a, b) < n
        same = np.zeros(n - 1, bool)
        same[inside] = ranks[level][a[inside]] == ranks[level][b[inside]]
        for at in (shared, a, b):
            at[same] += 1 << level
    return order, shared


def find_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, in this order: as long as it can be, with its smallest period."""
    codes = _numbered(words)
    if not _repeats(codes, MIN_SHARED):
        return []
    order, shared = common_prefixes(codes)
    word = codes.tolist()
    edges = np.flatnonzero(shared >= MIN_SHARED)
    edges = edges[np.argsort(-shared[edges], kind="stable")]
    owner: dict[int, int] = {}  # of each position, on the way to the one that names its class
    members: dict[int, list[int]] = {}  # of each class, in order
    runs = []

    def root(at: int) -> int:
        while (up := owner.setdefault(at, at)) != at:
            owner[at] = at = owner.setdefault(up, up)
        return at

    for a, b, prefix in zip(order[edges].tolist(), order[edges + 1].tolist(), shared[edges].tolist()):
        large, small = root(a), root(b)
        into, others = members.pop(large, None) or [large], members.pop(small, None) or [small]
        if len(into) < len(others):
            large, small, into, others = small, large, others, into
        owner[small], members[large] = large, into
        reach = prefix // (MIN_PERIODS - 1)
        places = [bisect(into, position) for position in others]
        for k, (i, position) in enumerate(zip(places, others)):
            pairs = []  # neighbours that were in different classes before
            if i and (not k or others[k - 1] < into[i - 1]):
                pairs.append((into[i - 1], position))
            if i < len(into) and (k + 1 == len(others) or into[i] < others[k + 1]):
                pairs.append((position, into[i]))
            for left, right in pairs:
                period = right - left
                # Where the words before both agree too, the run begins further left, and is found there.
                if period <= reach and prefix + period >= MIN_WORDS and (not left or word[left - 1] != word[right - 1]):
                    runs.append((left, prefix + period, period))
        for k, (i, position) in enumerate(zip(places, others)):
            into.insert(i + k, position)
    return sorted(runs)


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without those that any run holds after its first period."""
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return [*itertools.compress(words, (np.cumsum(change[:-1]) == 0).tolist())] if runs else words


def periodic_runs(text: Column) -> Column:
    """The text's runs and what is left when each keeps only its first period.

    ``runs`` has the start (word number from 0), length and period in words of every stretch of at
    least 6 words and 4 periods that no neighbouring word extends.  Words are parted by ASCII white
    space; ``collapsed`` joins those that stay by one space.  Null and empty texts have neither.
    """

    @F.arrow_udf(RUNS)
    def found(texts: pa.Array) -> pa.Array:
        starts, runs_of_all, collapsed = [0], [], []
        for part in text_slices(texts):
            for text in part:
                words = text.encode().split()
                runs = find_runs(words)
                runs_of_all += runs
                starts.append(len(runs_of_all))
                collapsed.append(b" ".join(collapse(words, runs)).decode())
        columns = np.array(runs_of_all, np.int64).reshape(-1, 3).T
        runs = pa.StructArray.from_arrays([pa.array(c) for c in columns], fields=list(_RUN))
        lists = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), runs)
        return pa.StructArray.from_arrays([lists, pa.array(collapsed, pa.string())], ["runs", "collapsed"])

    # Marked so that the plan evaluates it once, however often its result is used further up.
    return found.asNondeterministic()(text)
