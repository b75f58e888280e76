"""Telling most rows without a match apart before a join, so that they aren't shuffled.

The keys of the smaller side mark slots in a bitmap of fixed size, which is broadcast.  A row whose
slot isn't marked has no match.  More keys than the bitmap can tell apart only let more rows through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: 2**26 bits are 8 MB broadcast; ten million keys let a seventh of the other rows through.
SLOTS = 1 << 26


def _slot(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(SLOTS)) + 1


def with_maybe(rows: DataFrame, keys: DataFrame, name: str) -> DataFrame:
    """``rows`` with a column ``maybe``: false only where ``keys`` doesn't hold the row's value of column ``name``."""
    bitmaps = (
        keys.select(_slot(F.col(name)).alias("_slot"))
        .select(F.expr("bitmap_bucket_number(_slot)").alias("_bucket"), F.expr("bitmap_bit_position(_slot)").alias("_at"))
        .repartition("_bucket")
        .groupBy("_bucket")
        .agg(F.expr("bitmap_construct_agg(_at)").alias("_bits"))
    )
    at = F.expr("bitmap_bit_position(_slot)")
    octet = F.conv(F.hex(F.substring("_bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (
        rows.withColumn("_slot", _slot(F.col(name)))
        .withColumn("_bucket", F.expr("bitmap_bucket_number(_slot)"))
        .join(F.broadcast(bitmaps), "_bucket", "left")
        .withColumn("maybe", F.coalesce(octet.bitwiseAND(F.pow(F.lit(2), at % 8).cast("int")) > 0, F.lit(False)))
        .drop("_slot", "_bucket", "_bits")
    )
