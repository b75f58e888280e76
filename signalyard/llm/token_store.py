"""Token ids on disk: raw payloads with a constant-time index from document keys.

A store is a folder of shards.  ``<shard>.ids`` holds nothing but the ids of its documents, in
ascending key order, as little-endian unsigned integers of two bytes, or four for vocabularies of
more than 65,536 ids, ready to be memory-mapped for training.  ``<shard>.index`` has where each document begins and a minimal perfect hash over the
keys: a key's slot is computed, not searched, and a stored fingerprint tells keys of the shard
from others.  The ``manifest`` table lists the shards in order; a file that no row names was left
by a task that was run again, and is never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.llm.arrow_text import text_slices
from signalyard.llm.byte_bpe import BpeSpec, vocabulary_size, worker_bpe

SHARD_TOKENS = 1 << 25
#: Rows without a key are kept under this one, which sorts first.
NO_KEY = -(1 << 63)


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    x = keys.astype(np.uint64) + np.uint64((seed * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % (1 << 64))
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


class Stored:
    """An array in an open file.  Only the entries that are asked for are read."""

    def __init__(self, file: pa.NativeFile, at: int, length: int, kind: str):
        self.file, self.at, self.length, self.kind = file, at, length, np.dtype(kind)

    def __len__(self) -> int:
        return self.length

    def slice(self, start: int, stop: int) -> np.ndarray:
        size = self.kind.itemsize
        return np.frombuffer(self.file.read_at((stop - start) * size, self.at + start * size), self.kind)

    def __getitem__(self, places: np.ndarray) -> np.ndarray:
        return np.array([self.slice(i, i + 1)[0] for i in places.tolist()], self.kind)


Entries = np.ndarray | Stored


class PerfectHash:
    """Maps n distinct keys to 0..n-1.

    Keys that fall on a place of their own on the first level settle there; the others try the
    next, smaller level.  A key's number is the count of taken places before its own.
    """

    def __init__(self, sizes: np.ndarray, words: Entries, before: Entries):
        self.sizes, self.words = sizes, words  # places of each level, and all of them as bits
        self.before = before  # how many places are taken before each word of bits

    @staticmethod
    def over(keys: np.ndarray) -> PerfectHash:
        sizes, taken = [], []
        while len(keys):
            size = -(-max(len(keys) * 3 // 2, 64) // 64) * 64
            place = (_mixed(keys, len(sizes)) % np.uint64(size)).astype(np.int64)
            own = np.bincount(place, minlength=size) == 1
            sizes.append(size)
            taken.append(own)
            keys = keys[~own[place]]
        bits = np.packbits(np.concatenate(taken), bitorder="little") if taken else np.zeros(0, np.uint8)
        words = bits.view("<u8")
        counts = np.bitwise_count(words).astype(np.int64)
        return PerfectHash(np.array(sizes, np.int64), words, np.cumsum(counts) - counts)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, -1 for keys that settle nowhere (other keys may get any number)."""
        out, open_, start = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes.tolist()):
            place = start + (_mixed(keys[open_], level) % np.uint64(size)).astype(np.int64)
            word, bit = place >> 6, (place & 63).astype(np.uint64)
            here = (self.words[word] >> bit) & np.uint64(1) == 1
            lower = self.words[word] & ((np.uint64(1) << bit) - np.uint64(1))
            out[open_[here]] = (self.before[word] + np.bitwise_count(lower))[here]
            open_, start = open_[~here], start + size
        return out


class ShardIndex:
    """Where the documents of one shard lie.  ``bounds`` are in ids, ``keys`` in file order."""

    #: The arrays of an index file, in order, after their lengths.
    LAYOUT = {"sizes": "<i8", "words": "<u8", "before": "<i8", "prints": "<u4", "first": "<i8", "bounds": "<i8", "keys": "<i8"}

    def __init__(self, sizes: np.ndarray, words: Entries, before: Entries, prints: Entries, first: Entries, bounds: Entries, keys: Entries):
        self.keys, self.bounds, self.prints, self.first = keys, bounds, prints, first
        self.hash = PerfectHash(sizes, words, before)

    @staticmethod
    def over(keys: np.ndarray, lengths: np.ndarray) -> ShardIndex:
        """``keys`` ascend; documents that share a key follow one another, and the first is indexed."""
        distinct, first = np.unique(keys, return_index=True)
        hashed = PerfectHash.over(distinct)
        prints, places = np.zeros(len(distinct), np.uint32), np.zeros(len(distinct), np.int64)
        slots = hashed.slots(distinct)
        prints[slots], places[slots] = _mixed(distinct, 1 << 20).astype(np.uint32), first
        return ShardIndex(hashed.sizes, hashed.words, hashed.before, prints, places, np.concatenate([[0], np.cumsum(lengths)]), keys)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The place in the file of each key's (first) document, -1 for keys that the shard doesn't have."""
        slots = self.hash.slots(keys)
        known = slots >= 0
        known[known] = self.prints[slots[known]] == _mixed(keys[known], 1 << 20).astype(np.uint32)
        places = np.full(len(keys), -1, np.int64)
        places[known] = self.first[slots[known]]
        return places

    def to_bytes(self) -> bytes:
        arrays = (self.hash.sizes, self.hash.words, self.hash.before, self.prints, self.first, self.bounds, self.keys)
        parts = [np.asarray(a).astype(kind) for a, kind in zip(arrays, self.LAYOUT.values())]
        return np.array([len(a) for a in parts], "<i8").tobytes() + b"".join(a.tobytes() for a in parts)

    @staticmethod
    def in_file(file: pa.NativeFile) -> ShardIndex:
        """An index whose entries stay in the file until they are needed."""
        at = 8 * len(ShardIndex.LAYOUT)
        lengths, arrays = np.frombuffer(file.read_at(at, 0), "<i8").tolist(), []
        for length, kind in zip(lengths, ShardIndex.LAYOUT.values()):
            arrays.append(Stored(file, at, length, kind))
            at += length * np.dtype(kind).itemsize
        return ShardIndex(arrays[0].slice(0, lengths[0]), *arrays[1:])

    @staticmethod
    def loaded(file: pa.NativeFile) -> ShardIndex:
        """The whole index in memory."""
        index = ShardIndex.in_file(file)
        lazy = (index.hash.words, index.hash.before, index.prints, index.first, index.bounds, index.keys)
        return ShardIndex(index.hash.sizes, *(a.slice(0, len(a)) for a in lazy))


def _open(path: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (pafs.LocalFileSystem(), path)


class _ShardWriter:
    def __init__(self, folder: str, width: int):
        self.fs, at = _open(folder)
        self.width = width
        self.name = uuid.uuid4().hex
        self.path = f"{at}/{self.name}"
        self.out = self.fs.open_output_stream(f"{self.path}.ids")
        self.keys: list[int] = []
        self.lengths: list[int] = []
        self.tokens = 0

    def add(self, key: int, ids: np.ndarray) -> None:
        self.out.write(ids.astype(f"<u{self.width}").tobytes())
        self.keys.append(key)
        self.lengths.append(len(ids))
        self.tokens += len(ids)

    def close(self) -> dict:
        self.out.close()
        index = ShardIndex.over(np.array(self.keys, np.int64), np.array(self.lengths, np.int64))
        with self.fs.open_output_stream(f"{self.path}.index") as out:
            out.write(index.to_bytes())
        return {"shard": self.name, "first_key": self.keys[0], "documents": len(self.keys), "tokens": self.tokens, "width": self.width}


def write_store(
    docs: DataFrame, folder: str, spec: BpeSpec, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text", shard_tokens: int = SHARD_TOKENS
) -> None:
    """Encode every text, append ``end_id``, and write the ids in ascending key order to a new store.

    Null texts count as empty.  Rows that share a key follow one another.  ``folder`` must be
    reachable from every worker.  Shards end after ``shard_tokens`` ids or with their task.
    """
    fs, at = _open(folder)
    fs.create_dir(at, recursive=True)
    end = np.array([end_id], "<u4").tobytes()
    width = 2 if max(end_id, vocabulary_size(spec) - 1) < 1 << 16 else 4

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, shard, encode = [], None, worker_bpe(spec).encode
        for batch in batches:
            keys = iter(batch["key"].to_pylist())
            for part in text_slices(batch["text"]):
                for text in part:
                    shard = shard or _ShardWriter(folder, width)
                    shard.add(next(keys), np.frombuffer(encode(text) + end, "<u4"))
                    if shard.tokens >= shard_tokens:
                        done.append(shard.close())
                        shard = None
        if shard:
            done.append(shard.close())
        if done:
            yield pa.RecordBatch.from_pylist(done)

    keyed = docs.select(F.coalesce(F.col(id_col), F.lit(NO_KEY)).alias("key"), F.col(text_col).alias("text"))
    # Bounds from the keys alone: a range partitioning would read all texts once more to sample them.
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bounds = keyed.agg(F.percentile_approx("key", [i / parts for i in range(1, parts)] or [0.5], 20 * parts)).first()[0] or []
    part = F.size(F.filter(F.lit(bounds).cast("array<bigint>"), lambda b: b < F.col("key")))
    ordered = keyed.repartitionById(parts, part).sortWithinPartitions("key")
    written = ordered.mapInArrow(write, "shard string, first_key long, documents long, tokens long, width long")
    shards = written.toPandas()  # one row per shard, in the order of the partitions and so of the keys
    shards["start"] = shards["tokens"].cumsum() - shards["tokens"]
    docs.sparkSession.createDataFrame(
        shards, "shard string, first_key long, documents long, tokens long, width long, start long"
    ).coalesce(1).write.parquet(f"{folder}/manifest")


def _rows(folder: str, shard: str, width: int, start: int, step: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """(key, start, ids) of a shard's documents, found by their keys and read in parts of about ``step`` ids."""
    fs, at = _open(folder)
    with fs.open_input_file(f"{at}/{shard}.index") as f:
        index = ShardIndex.loaded(f)
    # The hash gives the first document of each key; those that share it follow in the file.
    places = index.find(index.keys) + np.arange(len(index.keys)) - np.searchsorted(index.keys, index.keys)
    bounds, i = np.append(index.bounds[places], index.bounds[-1]), 0
    with fs.open_input_file(f"{at}/{shard}.ids") as f:
        while i < len(index.keys):
            j = max(i + 1, int(np.searchsorted(bounds, bounds[i] + step, side="right")) - 1)
            data = np.frombuffer(f.read_at(int(bounds[j] - bounds[i]) * width, int(bounds[i]) * width), f"<u{width}").astype("<u4")
            cuts = ((bounds[i : j + 1] - bounds[i]) * 4).astype(np.int32)
            ids = pa.Array.from_buffers(pa.binary(), j - i, [None, pa.py_buffer(cuts), pa.py_buffer(data)])
            yield pa.RecordBatch.from_arrays([pa.array(index.keys[i:j]), pa.array(start + bounds[i:j]), ids], names=["key", "start", "ids"])
            i = j


def read_store(spark: SparkSession, folder: str) -> DataFrame:
    """(key, start, ids) of every document: its key, how many ids come before it in the store, its ids as binary."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield from _rows(folder, row["shard"], row["width"], row["start"])

    shards = spark.read.parquet(f"{folder}/manifest").select("shard", "width", "start")
    spread = shards.repartitionByRange(max(1, shards.count()), "start")  # a task for every shard
    return spread.mapInArrow(read, "key long, start long, ids binary")


def look_up(folder: str, shard: str, width: int, key: int) -> np.ndarray | None:
    """The ids of one document, by its key: a few reads whatever the shard's size; None if the shard doesn't have it."""
    fs, at = _open(folder)
    with fs.open_input_file(f"{at}/{shard}.index") as f:
        index = ShardIndex.in_file(f)
        place = int(index.find(np.array([key], np.int64))[0])
        if place < 0:
            return None
        start, end = index.bounds.slice(place, place + 2).tolist()
    with fs.open_input_file(f"{at}/{shard}.ids") as f:
        return np.frombuffer(f.read_at((end - start) * width, start * width), f"<u{width}")
