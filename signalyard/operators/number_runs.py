"""Sets of numbers kept as runs: which offsets or pages of a partition or feed have been seen.

A topic partition is read from its start almost without holes, so its seen offsets are a few runs
``first .. last`` however many messages it has had.  Runs end at multiples of ``BUCKET``, which
spreads a busy partition over tasks and keeps the runs that a number is compared with few.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET = 1 << 20


def as_runs(rows: DataFrame, keys: list[str], number: str, *tops: str) -> DataFrame:
    """``*keys, bucket, first, last, *tops`` with a run for every row; see :func:`merge_runs`."""
    bucket = F.floor(F.col(number) / BUCKET).alias("bucket")
    return rows.select(*keys, bucket, F.col(number).alias("first"), F.col(number).alias("last"), *tops)


def merge_runs(runs: DataFrame, keys: list[str], *tops: str) -> DataFrame:
    """The same numbers in as few runs as possible, each with the highest value of the columns ``tops``."""
    part = Window.partitionBy(*keys, "bucket").orderBy("first", "last")
    covered = F.max("last").over(part.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("first") > covered + 1, F.lit(True)).cast("int")
    numbered = runs.withColumn("begins", begins).withColumn("run", F.sum("begins").over(part.rowsBetween(Window.unboundedPreceding, 0)))
    highest = [F.max(column).alias(column) for column in ("last", *tops)]
    return numbered.groupBy(*keys, "bucket", "run").agg(F.min("first").alias("first"), *highest).drop("run")


def outside_runs(rows: DataFrame, runs: DataFrame, keys: list[str], number: str) -> DataFrame:
    """The rows whose number is in none of the runs of their keys."""
    runs = runs.select(*[F.col(k).alias(f"_{k}") for k in keys], F.col("bucket").alias("_bucket"), "first", "last")
    same = F.floor(F.col(number) / BUCKET) == F.col("_bucket")
    for key in keys:
        same &= F.col(key) == F.col(f"_{key}")
    return rows.join(runs, same & F.col(number).between(F.col("first"), F.col("last")), "left_anti")
