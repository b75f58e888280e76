"""Writers shared by the batch and streaming jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def write_tuple_lines(df: DataFrame, first: Column, second: Column, order: list[Column], path: str) -> None:
    """Write ``(first,second)`` text lines in ``order``.

    The sort is range-partitioned, so part files read in name order give the global order
    without funnelling the report through one task.  An existing ``path`` is an error; nothing
    is replaced.
    """
    lines = df.orderBy(*order).select(
        F.format_string("(%s,%s)", first.cast("string"), second.cast("string")).alias("value")
    )
    lines.write.mode("errorifexists").text(path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "append") -> None:
    """Write Parquet files; with ``partition_by`` each value gets its own folder."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
