"""Removing lines that many documents repeat (menus, licence texts, signatures).

A line's key is the line without white space at its ends and with A-Z in lower case.  Keys are
hashed inside each document first, so a line repeated within one document counts once and only
(hash, id) rows shuffle to be counted.  The frequent hashes then go back to the documents that
hold them, whose lines are put together again in their order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lines_of(text: Column) -> Column:
    """The lines of a text; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_key(line: Column) -> Column:
    return F.translate(F.btrim(line, F.lit(" \t\n\x0b\f\r")), UPPER, LOWER)


def _hash(line: Column, min_chars: int) -> Column:
    """The key's hash, null for keys that are too short to be dropped."""
    key = line_key(line)
    return F.when(F.length(key) >= min_chars, F.md5(key))


def frequent_lines(docs: DataFrame, id_col: str, text_col: str, min_chars: int, min_docs: int) -> tuple[DataFrame, DataFrame]:
    """(id, h) for every document and long line in it, and (h, last_id, twin) for the frequent ones."""
    hashes = F.array_distinct(F.transform(lines_of(F.col(text_col)), lambda x: _hash(x, min_chars)))
    held = docs.select(F.col(id_col).alias("id"), F.explode(F.array_compact(hashes)).alias("h"))
    counted = held.groupBy("h").agg(F.count("*").alias("docs"), F.max("id").alias("last_id"))
    return held, counted.where(F.col("docs") >= min_docs).select("h", "last_id", F.length("h").alias("size"))


def drop_frequent_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 40, min_docs: int = 5
) -> DataFrame:
    """(id, text, n_lines, n_dropped): every document without the lines that many documents hold.

    Lines whose key has at least ``min_chars`` characters and is found in at least ``min_docs``
    documents go, except in the document with the largest id that holds them.  All other lines
    stay, joined by a line feed.  Ids are expected to be unique: rows that repeat an id count as
    documents of their own but lose the same lines, and rows without an id never are the last
    holder.  Other columns of ``docs`` are ignored.
    """
    held, frequent = frequent_lines(docs, id_col, text_col, min_chars, min_docs)
    # Joining on the hash's length too shuffles both sides for the join alone, which lets adaptive
    # execution split the partition of a line that a large share of all documents holds.
    gone = (
        held.withColumn("size", F.length("h"))
        .join(frequent, ["h", "size"])
        .where(~F.col("id").eqNullSafe(F.col("last_id")))
        .groupBy(F.col("id").alias("_id"))
        .agg(F.collect_set("h").alias("_gone"))
    )
    own = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    lines = lines_of(F.col("text"))
    stay = F.filter(lines, lambda x: ~F.coalesce(F.array_contains("_gone", _hash(x, min_chars)), F.lit(False)))
    return (
        own.join(gone, own["id"].eqNullSafe(gone["_id"]), "left")
        .withColumn("_kept", F.when(F.col("_gone").isNull(), lines).otherwise(stay))
        .select(
            F.col("id").alias(id_col),
            F.array_join("_kept", "\n").alias("text"),
            F.size(lines).cast("long").alias("n_lines"),
            (F.size(lines) - F.size("_kept")).cast("long").alias("n_dropped"),
        )
    )
