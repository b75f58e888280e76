"""Finding benchmark passages in a training corpus with an FM-index.

The benchmark is the stated query set: its phrases (13 consecutive words each) go to the workers
in blocks of bounded size.  The texts stay where they lie.  A worker indexes each shard of texts
once as a sequence of word numbers (suffix order, wavelet tree, every 8th suffix position), finds
all phrases at once by backward search, locates their occurrences, and merges them into spans.

Only words of the benchmark get a number, and a run of such words that is shorter than the
shortest phrase can't hold one, so it is left out of the index.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.llm.arrow_text import text_slices

WINDOW = 13
BLOCK_BYTES = 32 << 20
SHARD_BYTES = 8 << 20

#: Bytes that belong to no word become spaces, A-Z become a-z; all bytes from 0x80 on are letters.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def words_of(text: str) -> list[bytes]:
    return text.encode().translate(_FOLD).split()


class WaveletTree:
    """Ranks in a sequence of small numbers: one bit vector per bit, the highest first.

    On each level the numbers are in order of the bits above, so a rank is one look-up a level.
    """

    def __init__(self, symbols: np.ndarray, bits: int):
        self.bits = range(bits - 1, -1, -1)
        self.zeros, self.ones = [], []
        for bit in self.bits:
            is_one = (symbols >> bit) & 1
            self.ones.append(np.concatenate([[0], np.cumsum(is_one)]).astype(np.int64))
            self.zeros.append(len(symbols) - self.ones[-1][-1])
            symbols = np.concatenate([symbols[is_one == 0], symbols[is_one == 1]])

    def rank(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before the position ``ends``."""
        starts = np.zeros_like(ends)
        for bit, zeros, ones in zip(self.bits, self.zeros, self.ones):
            one = (symbols >> bit) & 1 == 1
            starts = np.where(one, zeros + ones[starts], starts - ones[starts])
            ends = np.where(one, zeros + ones[ends], ends - ones[ends])
        return ends - starts


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by doubling the sorted length."""
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64)
    n, length = len(rank), 1
    while True:
        after = np.zeros(n, np.int64)
        after[: n - length] = rank[length:] + 1
        key = rank * (n + 1) + after
        order = np.argsort(key, kind="stable")
        steps = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        rank[order] = steps
        length *= 2
        if steps[-1] == n - 1 or length >= n:
            return order


class FmIndex:
    """Finds where phrases occur in a sequence of positive numbers."""

    def __init__(self, symbols: np.ndarray, sample: int = 8):
        text = np.append(symbols, 0)  # an end that is smaller than everything else
        order = suffix_order(text)
        self.last = text[order - 1]  # the number before each suffix
        self.tree = WaveletTree(self.last, int(text.max()).bit_length())
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.sampled = order % sample == 0
        self.sample_rank = np.concatenate([[0], np.cumsum(self.sampled)])
        self.positions = order[self.sampled]

    def _step(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return self.before[symbols] + self.tree.rank(symbols, rows)

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(phrase, position) of every occurrence; ``phrases`` has a row each, aligned at the right, 0 before it."""
        live = np.flatnonzero((phrases.max(axis=1) < len(self.before) - 1) & (lengths > 0))
        low, high = np.zeros(len(live), np.int64), np.full(len(live), len(self.last), np.int64)
        for column in range(phrases.shape[1] - 1, -1, -1):
            symbols = phrases[live, column]
            go = symbols > 0
            low[go], high[go] = self._step(symbols[go], low[go]), self._step(symbols[go], high[go])
            found = low < high
            live, low, high = live[found], low[found], high[found]
        phrase = np.repeat(live, high - low)
        rows = np.arange(len(phrase)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + np.repeat(low, high - low)
        return phrase, self._locate(rows)

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes: walk back to the nearest one whose position is kept."""
        positions, walked, open_ = np.zeros(len(rows), np.int64), 0, np.arange(len(rows))
        while len(open_):
            known = self.sampled[rows]
            positions[open_[known]] = self.positions[self.sample_rank[rows[known]]] + walked
            open_, rows = open_[~known], rows[~known]
            rows = self._step(self.last[rows], rows)
            walked += 1
        return positions


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The spans in order, with those that touch or overlap as one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


@dataclass(frozen=True)
class Phrases:
    """A block of the benchmark: word numbers from 1, distinct phrases, and the items that hold each."""

    numbers: dict[bytes, int]
    phrases: np.ndarray
    lengths: np.ndarray
    items: list[list[str]]

    @staticmethod
    def of(items: list[tuple[str, str]], window: int = WINDOW) -> Phrases:
        """From (item id, text) pairs; an item with fewer words than the window is one phrase."""
        numbers: dict[bytes, int] = {}
        holders: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            own = [numbers.setdefault(w, len(numbers) + 1) for w in words_of(text)]
            for i in range(max(1, len(own) - window + 1) if own else 0):
                holders.setdefault(tuple(own[i : i + window]), set()).add(item)
        rows = np.zeros((len(holders), window), np.int64)
        for row, phrase in zip(rows, holders):
            row[window - len(phrase) :] = phrase
        return Phrases(numbers, rows, np.array([len(p) for p in holders], np.int64), [sorted(h) for h in holders.values()])

    def find(self, texts: list[str]) -> list[tuple[int, list[tuple[int, int]], list[str]]]:
        """For each text: its number of words, the merged (start, end) word spans of all phrases, and their items."""
        number, shortest = self.numbers.get, int(self.lengths.min(initial=WINDOW))
        sizes, kept, places = [], [], []
        at = 0  # of the text's first word among the words of all texts; a gap of one lies between texts
        for text in texts:
            words = words_of(text)
            own = np.fromiter((number(w, 0) for w in words), np.int64, len(words))
            edges = np.flatnonzero(np.diff(np.concatenate([[0], own > 0, [0]])))
            for start, end in edges.reshape(-1, 2)[edges[1::2] - edges[::2] >= shortest]:
                kept += [own[start:end], [len(self.numbers) + 1]]
                places.append(np.arange(at + start, at + end + 1))
            sizes.append(len(words))
            at += len(words) + 1
        first = np.cumsum([0, *(n + 1 for n in sizes)])
        hits: dict[int, tuple[list, set]] = {}
        if kept:
            phrase, where = FmIndex(np.concatenate(kept)).search(self.phrases, self.lengths)
            where = np.concatenate(places)[where]
            for i in range(len(where)):
                text = int(np.searchsorted(first, where[i], side="right")) - 1
                start = int(where[i] - first[text])
                spans, items = hits.setdefault(text, ([], set()))
                spans.append((start, start + int(self.lengths[phrase[i]])))
                items.update(self.items[phrase[i]])
        nothing = ([], set())
        return [(n, merged(hits.get(i, nothing)[0]), sorted(hits.get(i, nothing)[1])) for i, n in enumerate(sizes)]


def phrase_blocks(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text", block_bytes: int = BLOCK_BYTES) -> list[Phrases]:
    """The benchmark as blocks of about ``block_bytes`` of text, read from Spark one after the other."""
    items = benchmark.select(F.col(id_col).cast("string").alias("item"), F.col(text_col).alias("text")).dropna()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = size // block_bytes + 1
    blocks = (items.where(F.pmod(F.xxhash64("item"), F.lit(count)) == i).toArrow() for i in range(count))
    return [Phrases.of(list(zip(b["item"].to_pylist(), b["text"].to_pylist()))) for b in blocks]


def find_passages(text: Column, blocks: list[Phrases]) -> Column:
    """Struct for a text: ``n_words``; ``spans``, the merged (start, end) runs of its words that lie in a
    benchmark phrase; ``items``, the ids of the items those phrases come from.  Null texts have no words.
    """
    session = SparkSession.active()
    sent = [session.sparkContext.broadcast(b) for b in blocks]
    kind = "n_words:bigint,spans:array<struct<start:bigint,end:bigint>>,items:array<string>"

    @F.arrow_udf(f"struct<{kind}>")
    def found(texts: pa.Array) -> pa.Array:
        rows = []
        for part in text_slices(texts, SHARD_BYTES):
            by_block = [block.value.find(part) for block in sent]
            for own in zip(*by_block):
                spans = merged([s for _, spans, _ in own for s in spans])
                items = sorted({i for _, _, items in own for i in items})
                rows.append({"n_words": own[0][0], "spans": [{"start": a, "end": b} for a, b in spans], "items": items})
        span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        return pa.array(rows, pa.struct([("n_words", pa.int64()), ("spans", pa.list_(span)), ("items", pa.list_(pa.string()))]))

    return found(text)


def hit_words(found: Column) -> Column:
    """How many words of the text lie in benchmark phrases."""
    return F.aggregate(found["spans"], F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def is_contaminated(found: Column, share: int = 20) -> Column:
    """Whether at least one word in ``share`` lies in a benchmark phrase."""
    return (hit_words(found) > 0) & (hit_words(found) * share >= found["n_words"])


def drop_contaminated(docs: DataFrame, blocks: list[Phrases], text_col: str = "text") -> DataFrame:
    """``docs`` without contaminated rows; all others stay as they are."""
    return docs.withColumn("_found", find_passages(F.col(text_col), blocks)).where(~is_contaminated(F.col("_found"))).drop("_found")
