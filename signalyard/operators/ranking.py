"""Distributed ranking.

``row_number()`` over a window without ``partitionBy`` moves every row into one task.  These
helpers keep the work spread: a global rank is computed from a range-partitioned sort plus a
per-partition offset table (one row per partition), and top-k uses Spark's distributed
``TakeOrderedAndProject`` before numbering the at most k survivors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalyard.session import checkpoint_root, cluster_cores

_PID = "__rank_pid"
_LOCAL = "__rank_local"


def global_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Number all rows 1..n in ``order`` (which must be total, i.e. break every tie).

    Rows are range-partitioned on the order, numbered within each partition, and shifted by the
    number of rows in earlier partitions.  Only the per-partition counts are broadcast; no task
    holds more than one range partition.  The partitioned rows are checkpointed: range bounds come
    from a sample, so working them out twice could place a row differently each time.
    """
    checkpoint_root(df.sparkSession)
    parts = cluster_cores(df.sparkSession)
    ranged = df.repartitionByRange(parts, *order).withColumn(_PID, F.spark_partition_id()).checkpoint()
    local = ranged.withColumn(
        _LOCAL, F.row_number().over(Window.partitionBy(_PID).orderBy(*order))
    )
    counts = ranged.groupBy(_PID).agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        _PID,
        (F.sum("__n").over(Window.orderBy(_PID)) - F.col("__n")).alias("__offset"),
    )
    # One row per shuffle partition: bounded by the partition count, safe to broadcast.
    return (
        local.join(F.broadcast(offsets), _PID)
        .withColumn(name, (F.col(_LOCAL) + F.col("__offset")).cast("int"))
        .drop(_PID, _LOCAL, "__offset")
    )


def rank_in_groups(df: DataFrame, group: str, order: list[Column], name: str = "rank") -> DataFrame:
    """Number the rows of every group 1..n in ``order`` (total within a group); groups are not null.

    Like :func:`global_rank`, with rows sorted by group first: a group of any size spreads over as many
    tasks as it needs.  Only groups that reach into a further partition need an offset there, at most one
    a partition, so the offsets are safe to broadcast.
    """
    checkpoint_root(df.sparkSession)
    parts = cluster_cores(df.sparkSession)
    ranged = df.repartitionByRange(parts, F.col(group), *order).withColumn(_PID, F.spark_partition_id()).checkpoint()
    local = ranged.withColumn(_LOCAL, F.row_number().over(Window.partitionBy(_PID, group).orderBy(*order)))
    earlier = F.sum("__n").over(Window.partitionBy(group).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1))
    counts = ranged.groupBy(_PID, group).agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(_PID, group, earlier.alias("__offset")).where("__offset is not null")
    return (
        local.join(F.broadcast(offsets), [_PID, group], "left")
        .withColumn(name, (F.col(_LOCAL) + F.coalesce("__offset", F.lit(0))).cast("int"))
        .drop(_PID, _LOCAL, "__offset")
    )


def top_k(df: DataFrame, order: list[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` (total), numbered 1..k."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(
    df: DataFrame, group: list[str], order: list[Column], k: int, name: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of every group in ``order``, numbered 1..k within the group."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("int")).where(F.col(name) <= k)
