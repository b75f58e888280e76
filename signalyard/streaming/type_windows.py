"""Sliding counts by event type from a running stream, with a bound for late data.

The stream counts events per pane, one slide interval long, and type.  Spark keeps a pane's count, and
the positions of messages that may come again, until the watermark has passed them; later messages
are dropped.  Each batch writes the panes it changed.  Readers take the newest count of a pane and
add the panes of each window up, so an event is written once and not once for every window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.operators import activity as A
from signalyard.operators.windows import sliding_counts_from_panes
from signalyard.streaming.common import VERSION, read_versions, start_with_partitions, version_base, write_version

PANE_COUNT = "pane bigint, event_type string, c bigint"


def start_type_counts(
    messages: DataFrame, path: str, checkpoint: str, slide_s: int, lateness: str, trigger: dict | None = None, state_partitions: int | None = None
):
    """Start counting a stream of activity messages into the panes below ``path``.

    Every message counts that is at most ``lateness`` older than the newest of earlier batches.
    """
    spark = messages.sparkSession
    fresh = messages.withWatermark("timestamp", lateness).dropDuplicatesWithinWatermark(["topic", "partition", "offset"])
    events = A.valid_events(A.decode_activity(fresh, dedupe=False))
    counts = events.groupBy(F.window("timestamp", f"{slide_s} seconds").alias("w"), "event_type").agg(F.count(F.lit(1)).alias("c"))
    base = version_base(spark, checkpoint, [path])

    def store(batch: DataFrame, batch_id: int) -> None:
        write_version(batch.select(F.unix_millis("w.start").alias("pane"), "event_type", "c"), path, base + batch_id)

    writer = counts.writeStream.outputMode("update").foreachBatch(store).option("checkpointLocation", checkpoint)
    return start_with_partitions(spark, writer.trigger(**(trigger or {"processingTime": f"{slide_s} seconds"})), state_partitions)


def type_windows(spark: SparkSession, path: str, length_s: int, slide_s: int) -> DataFrame:
    """``window_end, event_type, n`` of all panes counted so far."""
    panes = read_versions(spark, path, PANE_COUNT).groupBy("pane", "event_type").agg(F.max_by("c", VERSION).alias("c"))
    return sliding_counts_from_panes(panes, ["event_type"], length_s * 1000, slide_s * 1000)
