"""Near-duplicate documents: a Jaccard join over word shingles, without pairs of copies.

1. Documents with equal shingle sets form a class; one document stands for it from here on.
2. Two sets that are similar enough share some of the first few shingles of both, in any order of
   all shingles that the sets themselves did not choose (the order of their hashes, with shingles
   of widely shared passages last).  A document that shares too few of its first ones is unique.
3. The others lie in blocks of bounded size, ordered by a shared first shingle.  Each text goes to its
   block, and the first holder of a shingle also visits the blocks of its other holders; this connects
   large groups of near copies without comparing all their pairs.  Then only documents that share enough
   first shingles with some they are not connected to yet are compared, in blocks that keep connected ones together.  A token-group
   matrix keeps the union of shingles of each small group of similar documents in a block; a document's
   overlap with a union bounds its overlap with every member, and only groups that can hold a similar
   set are opened for exact counts.
4. Linked classes are joined into components.

Two similar sets share too few first shingles with a chance of MISS; all links found are exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.llm.arrow_text import each_batch, text_slices
from signalyard.llm.components import connected_components
from signalyard.llm.key_filter import with_maybe
from signalyard.operators.ranking import global_rank
from signalyard.session import checkpoint_root

WORDS = 5
#: Similar means 100 * intersection >= PERCENT * union.
PERCENT = 75
#: Chance that two similar sets share too few first shingles.
MISS = 1e-12
#: First shingles that two similar sets share at least, if they have so many.
SHARED = 4
#: Most members of a block.
BLOCK = 512
#: Bytes of text whose shingles are worked out at once: the arrays for it take some forty times as much.
SLICE = 1 << 18
#: Most shingles that go last in the order (8 MB to send); any choice gives the same result.
MAX_COMMON = 1 << 20

#: Shingles that fewer documents hold are not common.
LEAST_COMMON = 5

_FOLD = np.array([32 if b == 32 or 9 <= b <= 13 else b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * _B
    return (x ^ (x >> np.uint64(27))) * _A


_BYTE = _mix(np.arange(1, 257, dtype=np.uint64) * _A)


def shingle_sets(texts: list[str]) -> list[np.ndarray]:
    """For each text the sorted 64-bit hashes of its distinct shingles.

    A text of fewer than WORDS words has its whole sequence of words as the only one; a text
    without words has none.
    """
    encoded = [t.encode() for t in texts]
    data = _FOLD[np.frombuffer(b" ".join(encoded) + b" ", np.uint8)]
    inside = np.concatenate([[False], data != 32])
    starts, ends = np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(~inside[1:] & inside[:-1])
    # A word's hash: the sum over its bytes of a random number for the byte times one for its place.
    lengths = ends - starts
    place = np.arange(len(data)) - np.repeat(np.concatenate([[0], starts]), np.diff(np.concatenate([[0], starts, [len(data)]])))
    odd = _mix(np.arange(1, int(place.max(initial=0)) + 2, dtype=np.uint64) * _B) | np.uint64(1)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(np.where(inside[1:], _BYTE[data] * odd[place], np.uint64(0)))])
    words = _mix(total[ends] - total[starts] + lengths.astype(np.uint64))
    rolled = words.copy()
    for i in range(1, WORDS):
        rolled[: len(words) - i] = _mix(rolled[: len(words) - i] + _A) + words[i:]
    bounds = np.searchsorted(starts, np.cumsum([0, *(len(e) + 1 for e in encoded)]))
    sets = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= WORDS:
            own = np.sort(rolled[a : b - WORDS + 1])
            sets.append(own[np.concatenate([[True], own[1:] != own[:-1]])])
        else:
            whole = np.full(min(1, b - a), b - a, np.uint64)
            for w in words[a:b]:
                whole = _mix(whole + _A) + w
            sets.append(whole)
    return sets


def sets_in_turn(texts: pa.Array) -> Iterator[np.ndarray]:
    """The shingle set of each text, worked out for about SLICE bytes of text at a time."""
    for part in text_slices(texts, SLICE):
        yield from shingle_sets(part)


@lru_cache
def _draws(missing: float) -> int:
    """How many shingles to take so that SHARED of them are shared, if this part of them is missing in a similar set."""
    k = SHARED
    while sum(math.comb(k, i) * (1 - missing) ** i * missing ** (k - i) for i in range(SHARED)) > MISS / 2:
        k += 1
    return k


def first_shingles(own: np.ndarray, common: np.ndarray) -> np.ndarray:
    """The shingles by which a set finds every similar set: they share SHARED of them, or all that smaller sets must share.

    At most ``spare`` shingles of a set are missing in a similar one.  So SHARED of any spare + SHARED
    shingles are shared; and in random order, far fewer are enough but for a chance of MISS.
    """
    spare = len(own) * (100 - PERCENT) // 100
    if len(common) and len(own):
        is_common = common[np.minimum(np.searchsorted(common, own), len(common) - 1)] == own
        rare, own = np.count_nonzero(~is_common), np.concatenate([own[~is_common], own[is_common]])
    else:
        rare = len(own)
    enough = spare + SHARED
    if 0 < spare < rare / 2:
        enough = min(enough, _draws(math.ceil(64 * spare / rare) / 64))
    return own[:enough]


def repeated_shingles(sets: Iterable[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The shingles that several of the sets hold, and how many hold each.

    The sets are joined one by one and sorted in place, to take little more memory than they do.
    """
    joined = bytearray()
    for own in sets:
        joined += own.tobytes()
    found = np.frombuffer(joined, np.uint64)
    found.sort()
    again = np.concatenate([[False], found[1:] == found[:-1], [False]])
    starts, ends = np.flatnonzero(again[1:] & ~again[:-1]), np.flatnonzero(again[:-1] & ~again[1:])
    return found[starts], ends - starts + 1


def common_shingles(docs: DataFrame) -> np.ndarray:
    """The shingles that most documents hold.

    Each batch of documents counts its own and reports those it holds more than once, which covers
    all shingles but rare ones; then the most frequent MAX_COMMON of them are taken.
    """

    def repeated(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingles, counts = repeated_shingles(sets_in_turn(batch["text"]))
        columns = [pa.array(shingles.view(np.int64)), pa.array(counts.astype(np.int64))]
        return pa.RecordBatch.from_arrays(columns, names=["shingle", "n"])

    found = docs.select("text").mapInArrow(lambda batches: each_batch(repeated, batches), "shingle long, n long")
    counted = found.groupBy("shingle").agg(F.sum("n").alias("n")).checkpoint()
    least, total = LEAST_COMMON, 0
    for row in counted.where(F.col("n") >= LEAST_COMMON).groupBy("n").count().orderBy(F.desc("n")).toLocalIterator():
        total += row["count"]
        if total > MAX_COMMON:
            least = row["n"] + 1
            break
    top = counted.where(F.col("n") >= least).select("shingle").toArrow()
    return np.sort(top["shingle"].to_numpy().view(np.uint64))


def _sketches(docs: DataFrame, common: np.ndarray) -> DataFrame:
    """(id, n, set_id, first): number of shingles, a 128-bit hash of the set, and its first shingles."""
    shared = docs.sparkSession.sparkContext.broadcast(common)

    def sketch(batch: pa.RecordBatch) -> pa.RecordBatch:
        sizes, whole, first = [], [], []
        for s in sets_in_turn(batch["text"]):
            sizes.append(len(s))
            whole.append(np.array([np.bitwise_xor.reduce(_mix(s)), np.add.reduce(_mix(s ^ _B))], np.uint64).tobytes())
            first.append(first_shingles(s, shared.value).view(np.int64).copy())  # not a view that keeps the whole set
        return pa.RecordBatch.from_arrays(
            [batch["id"], pa.array(sizes, pa.int64()), pa.array(whole, pa.binary()), pa.array(first, pa.list_(pa.int64()))],
            names=["id", "n", "set_id", "first"],
        )

    return docs.mapInArrow(lambda batches: each_batch(sketch, batches), "id long, n long, set_id binary, first array<long>")


def _spans(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """All positions from each ``low`` up to its ``high``."""
    count = high - low
    return np.arange(count.sum()) + np.repeat(low - (np.cumsum(count) - count), count)


class TokenGroups:
    """A block's sets in groups of similar ones, and the matrix of which shingles each group holds.

    Sets with the same smallest shingle form a group: the more similar two sets are, the likelier they
    share it.  A cell of the matrix is a number: the group times the number of shingles, plus the shingle's.
    """

    def __init__(self, sets: list[np.ndarray]):
        sizes = np.array([len(s) for s in sets])
        names, group = np.unique([s[0] for s in sets], return_inverse=True)
        self.members, self.groups = len(sets), len(names)
        member = np.repeat(np.arange(len(sets)), sizes)
        self.shingles, shingle = np.unique(np.concatenate(sets), return_inverse=True)
        cells = group[member] * len(self.shingles) + shingle
        order = np.argsort(cells, kind="stable")
        self.cells, self.member = cells[order], member[order]
        holder, held = np.divmod(self.cells[np.concatenate([[True], np.diff(self.cells) > 0])], len(self.shingles))
        order = np.argsort(held, kind="stable")
        self.holders, self.first = holder[order], np.searchsorted(held[order], np.arange(len(self.shingles) + 1))

    def known(self, own: np.ndarray) -> np.ndarray:
        """The numbers of those shingles of a set that the block holds."""
        at = np.minimum(np.searchsorted(self.shingles, own), len(self.shingles) - 1)
        return at[self.shingles[at] == own]

    def opened(self, own: np.ndarray) -> np.ndarray:
        """The groups that share enough shingles with a set to hold a similar one."""
        known = self.known(own)
        bound = np.bincount(self.holders[_spans(self.first[known], self.first[known + 1])], minlength=self.groups)
        return np.flatnonzero(100 * bound >= PERCENT * len(own))

    def overlaps(self, own: np.ndarray) -> np.ndarray:
        """How many shingles a set shares with each member; 0 for members of groups that stay closed."""
        cells = (self.opened(own)[:, None] * len(self.shingles) + self.known(own)).ravel()
        found = _spans(np.searchsorted(self.cells, cells, "left"), np.searchsorted(self.cells, cells, "right"))
        return np.bincount(self.member[found], minlength=self.members)


def linked(own: list[tuple[int, np.ndarray]], visitors: Iterable[tuple[int, np.ndarray]]) -> Iterator[tuple[int, int]]:
    """Links between the (id, set) members of a block, and from visitors to them: enough to connect all that are similar.

    Visitors are taken one at a time and not held.
    """
    sizes = np.array([len(s) for _, s in own])
    groups = TokenGroups([s for _, s in own])
    label = np.arange(len(own))

    def similar(other: np.ndarray) -> np.ndarray:
        shared = groups.overlaps(other)
        return np.unique(label[100 * shared >= PERCENT * (sizes + len(other) - shared)])

    for _, member in own:
        old = similar(member)
        if len(old) > 1:
            label[np.isin(label, old)] = old[0]
    yield from ((own[i][0], own[to][0]) for i, to in enumerate(label.tolist()) if i != to)
    for visitor, other in visitors:
        yield from ((visitor, own[to][0]) for to in similar(other).tolist())


def _links(docs: DataFrame, places: DataFrame) -> DataFrame:
    """(a, b): the links found in each block; ``places`` are (id, block, visits), members of a block and its visitors."""

    def rows(batch: pa.RecordBatch) -> Iterator[tuple[tuple[int, bool], tuple[int, np.ndarray]]]:
        keys = zip(*(batch[name].to_pylist() for name in ("block", "visits", "id")))
        for own, (block, visits, name) in zip(sets_in_turn(batch["text"]), keys):
            yield (block, visits), (name, own)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, block in groupby(chain.from_iterable(each_batch(rows, batches)), key=lambda row: row[0][0]):
            sides = groupby(block, key=lambda row: row[0][1])
            visiting, first = next(sides)
            if visiting:
                continue  # no member shares enough with any visitor
            own = [member for _, member in first]
            visitors = (visitor for _, side in sides for _, visitor in side)
            found = list(linked(own, visitors))
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], names=["a", "b"])

    ordered = with_maybe(docs, places, "id").where("maybe").join(places, "id").select("block", "visits", "id", "text")
    return ordered.repartition("block").sortWithinPartitions("block", "visits").mapInArrow(compare, "a long, b long")


def _in_blocks(classes: DataFrame) -> DataFrame:
    """(id, least, shingle, block): the first shingles that several classes hold, and the block of each holder.

    ``least`` is the number of first shingles that a class shares with any similar one; classes that share
    fewer with all others together are left out.  Classes lie in the order of the smallest such shingle,
    so similar ones mostly share a block.
    """
    least = F.least(F.lit(SHARED), F.ceil(F.col("n") * PERCENT / 100)).cast("int").alias("least")
    held = classes.select(F.col("class_id").alias("id"), least, F.explode("first").alias("shingle"))
    several = held.groupBy("shingle").count().where("count > 1").select("shingle")
    shared = held.join(several, "shingle").checkpoint()
    classes = shared.groupBy("id").agg(F.min("shingle").alias("smallest"), F.count("*").alias("n"), F.min("least").alias("least"))
    ranked = global_rank(classes.where("n >= least").select("id", "smallest"), [F.col("smallest"), F.col("id")])
    blocks = ranked.select("id", F.floor((F.col("rank") - 1) / BLOCK).cast("int").alias("block"))
    return shared.join(blocks, "id").checkpoint()


def _visits(shared: DataFrame) -> DataFrame:
    """(id, block) of those classes that share enough first shingles with a block; rows are (id, least, shingle, block)."""
    found = shared.groupBy("id", "block").agg(F.countDistinct("shingle").alias("n"), F.min("least").alias("least"))
    return found.where("n >= least").select("id", "block")


def _with_hubs(placed: DataFrame) -> DataFrame:
    """(id, block, visits): every class in its block, and the first holder of each shingle as a visitor where others hold it."""
    hubs = placed.groupBy("shingle").agg(F.min(F.struct("id", "least", "block")).alias("hub"))
    visits = _visits(placed.join(hubs, "shingle").where("block <> hub.block").select("hub.id", "hub.least", "shingle", "block"))
    own = placed.select("id", "block").distinct()
    return own.withColumn("visits", F.lit(False)).unionByName(visits.withColumn("visits", F.lit(True)))


def _still_apart(placed: DataFrame, components: DataFrame) -> DataFrame:
    """(id, block, visits): classes that may be similar to one of another component.

    They get new blocks, in which a component's classes lie together.  Of two classes in different blocks
    one visits the other, never one of a component larger than a block that of a smaller one: so a text that
    is like a large group, but not linked to it, goes to the group's few blocks, and the group stays.
    """
    named = placed.drop("block").join(components.withColumnRenamed("node", "id"), "id", "left")
    named = named.withColumn("component", F.coalesce("component", "id"))
    mixed = named.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    named = named.join(mixed.select("shingle"), "shingle")
    open_ = named.groupBy("id").agg(F.count("*").alias("n"), F.min("least").alias("least")).where("n >= least")
    named = named.join(open_.select("id"), "id").checkpoint()

    groups = named.groupBy("component").agg(F.min("shingle").alias("smallest"), (F.countDistinct("id") > BLOCK).alias("large"))
    classes = named.select("id", "component").distinct().join(groups, "component")
    ranked = global_rank(classes.select("id", F.struct("large", "smallest", "component").alias("place")), [F.col("place.smallest"), F.col("place.component"), F.col("id")])
    blocks = ranked.select("id", "place", F.floor((F.col("rank") - 1) / BLOCK).cast("int").alias("block"))
    placed = named.select("id", "least", "shingle").join(blocks, "id").checkpoint()

    cells = placed.groupBy("shingle", "block").agg(F.min("place").alias("low"), F.max("place").alias("high")).checkpoint()
    others = cells.select("shingle", F.col("block").alias("other"), "high")
    pairs = placed.join(others, "shingle").where((F.col("place") < F.col("high")) & (F.col("block") != F.col("other")))
    visits = _visits(pairs.select("id", "least", "shingle", F.col("other").alias("block"))).checkpoint()
    visited = placed.select("id", "shingle").join(visits, "id").select("shingle", "block")
    compared = visited.unionByName(cells.where("low <> high").select("shingle", "block")).distinct()
    own = _visits(placed.join(compared, ["shingle", "block"]))
    return own.withColumn("visits", F.lit(False)).unionByName(visits.withColumn("visits", F.lit(True)))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_shingles, component_id) for every row: the smallest id that it reaches by links.

    Documents are linked when their sets of five-word shingles have a Jaccard similarity of 0.75
    or more.  Null, empty and blank texts have no shingles and are linked with nothing.  Ids are
    expected to be unique integers; rows without an id get no component.  Other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sketches = _sketches(docs, common_shingles(docs)).checkpoint()
    filled = sketches.where("n > 0 and id is not null")
    classes = filled.groupBy("set_id").agg(F.min("id").alias("class_id"), F.first("n").alias("n"), F.first("first").alias("first"))
    classes = classes.checkpoint()

    placed = _in_blocks(classes)
    components = connected_components(_links(docs, _with_hubs(placed).checkpoint()))
    apart = _links(docs, _still_apart(placed, components).checkpoint())
    joined = connected_components(components.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(apart))

    # Naming the set's size in the join too lets adaptive execution split a set with very many copies.
    named = classes.join(joined, classes["class_id"] == joined["node"], "left").select(
        "set_id", "n", F.coalesce("component", "class_id").alias("component_id")
    )
    return (
        filled.select("id", "n", "set_id")
        .join(named, ["set_id", "n"])
        .select("id", "n", "component_id")
        .unionByName(sketches.where("n = 0 or id is null").select("id", "n", F.when(F.col("n") == 0, F.col("id")).alias("component_id")))
        .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), "component_id")
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of every group of near duplicates, the one with the smallest id; all columns stay.

    Different texts under one id are different documents here.  Rows without an id stay.
    """

    def key() -> Column:
        return F.when(docs[id_col].isNotNull(), F.xxhash64(docs[id_col], docs[text_col]))

    keyed = docs.select(key().alias("key"), docs[id_col].alias("id"), docs[text_col].alias("text"))
    groups = near_duplicates(keyed, "key").where("component_id is not null").select("key", "component_id").distinct()
    ids = keyed.select("key", "id").distinct()
    members = groups.join(ids, "key").checkpoint()
    first = members.groupBy("component_id").agg(F.min(F.struct("id", "key"))["key"].alias("key"))
    gone = members.select("key").join(first, "key", "left_anti").checkpoint()
    rows = with_maybe(docs.select(F.struct("*").alias("row"), key().alias("key")), gone, "key")
    kept = rows.where("maybe").join(gone, "key", "left_anti")
    return rows.where(~F.col("maybe")).select("row.*").unionByName(kept.select("row.*"))
