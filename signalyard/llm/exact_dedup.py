"""Exact de-duplication of texts with a two-pass Bloom filter.

Texts are equal when they are identical after every run of white space becomes one space.  Each
text is read once and reduced to a digest row.  A first pass over the digests marks, in a bitmap
of fixed size, the slots that more than one row falls on.  In the second pass every row looks its
slots up: most rows fall on a slot of their own, are unique, and pass straight through; only the
rest shuffle by digest to find their groups.  The bitmap's size bounds what is broadcast.  More
rows than it can tell apart only send more digests through the shuffle; results stay the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.session import checkpoint_root

#: Slots of the filter: 2**26 bits are 8 MB broadcast and tell some ten million rows apart.
FILTER_SLOTS = 1 << 26


def normalised(text: Column) -> Column:
    """The text with each run of white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _slot(seed: int, slots: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), "digest"), F.lit(slots)) + 1


def repeated_slots(digests: DataFrame, slots: int) -> DataFrame:
    """First pass: (bucket, bits), the slots that at least two rows fall on, as 4 KB bitmaps."""
    return (
        digests.select(F.explode(F.array(_slot(1, slots), _slot(2, slots))).alias("slot"))
        .groupBy("slot")
        .count()
        .where("count > 1")
        .groupBy(F.expr("bitmap_bucket_number(slot)").alias("bucket"))
        .agg(F.expr("bitmap_construct_agg(bitmap_bit_position(slot))").alias("bits"))
    )


def _with_bit(rows: DataFrame, bitmaps: DataFrame, seed: int, slots: int) -> DataFrame:
    """Add ``bit<seed>``: whether the row's slot is set in the bitmaps."""
    at = F.expr(f"bitmap_bit_position(slot{seed})")
    octet = F.conv(F.hex(F.substring("bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (
        rows.withColumn(f"slot{seed}", _slot(seed, slots))
        .withColumn("bucket", F.expr(f"bitmap_bucket_number(slot{seed})"))
        .join(F.broadcast(bitmaps), "bucket", "left")
        .withColumn(f"bit{seed}", F.coalesce(octet.bitwiseAND(F.pow(F.lit(2), at % 8).cast("int")) > 0, F.lit(False)))
        .drop("bucket", "bits", f"slot{seed}")
    )


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(normalised(text), 256))


def _marked(rows: DataFrame, bitmaps: DataFrame, slots: int) -> DataFrame:
    """Rows (with ``digest``) and whether other rows may have the same digest, as ``maybe``."""
    both = _with_bit(_with_bit(rows, bitmaps, 1, slots), bitmaps, 2, slots)
    return both.withColumn("maybe", F.col("bit1") & F.col("bit2")).drop("bit1", "bit2")


def _digests(docs: DataFrame, id_col: str, text_col: str, slots: int) -> tuple[DataFrame, DataFrame]:
    """(id, digest, n) of every row, and the filter over them."""
    checkpoint_root(docs.sparkSession)
    length = F.length(normalised(F.col(text_col))).alias("n")
    digests = docs.select(F.col(id_col).alias("id"), _digest(F.col(text_col)).alias("digest"), length).checkpoint()
    return digests, repeated_slots(digests, slots).checkpoint()


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", slots: int = FILTER_SLOTS) -> DataFrame:
    """For every row: (id, keep_id, group_size, kept, text_sha256).

    ``keep_id`` is the smallest id among the rows with an equal text; that row stays.  Null and
    empty texts are equal.  Ids are expected to be unique: rows that repeat an id together with
    its text stay or go together, and rows without an id stay only where no equal text has one.
    Other columns of ``docs`` are ignored.
    """
    return _groups(*_digests(docs, id_col, text_col, slots), id_col, slots)


def _groups(digests: DataFrame, bitmaps: DataFrame, id_col: str, slots: int) -> DataFrame:
    marked = _marked(digests, bitmaps, slots)
    single = marked.where(~F.col("maybe")).select("id", "digest", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    repeated = marked.where("maybe").select("id", "digest", "n")
    # The join also names the length, so both sides are shuffled for the join alone and adaptive
    # execution can split the partition of a text with very many copies.
    groups = repeated.groupBy("digest").agg(
        F.min("id").alias("keep_id"), F.count("*").alias("group_size"), F.first("n").alias("n")
    )
    grouped = repeated.join(groups, ["digest", "n"]).select("id", "digest", "keep_id", "group_size")
    return single.unionByName(grouped).select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", slots: int = FILTER_SLOTS) -> DataFrame:
    """``docs`` without the rows whose text an earlier id already has; all columns stay.

    Rows go by id and text, so another text under the same id, or without one, stays.  Only rows that
    the filter can't tell to be unique are shuffled to look for copies.
    """
    digests, bitmaps = _digests(docs, id_col, text_col, slots)
    copies = _groups(digests, bitmaps, "id", slots).where(~F.col("kept"))
    gone = copies.select(F.col("id").alias("gone"), F.unhex("text_sha256").alias("gone_digest"))
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), _digest(F.col(text_col)).alias("digest"))
    marked = _marked(rows, bitmaps, slots)
    same = F.col("id").eqNullSafe(F.col("gone")) & (F.col("digest") == F.col("gone_digest"))
    kept = marked.where("maybe").join(gone, same, "left_anti")
    return marked.where(~F.col("maybe")).select("row.*").unionByName(kept.select("row.*"))
