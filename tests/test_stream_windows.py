"""Windowed counts run as streams over several micro-batches give the batch results."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from signalyard.operators import health as H
from signalyard.plans import health as QH
from signalyard.streaming.common import topic_archive_stream


def _as_files(spark, data_dir, name, folder, parts=3):
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    df.repartition(parts, "offset").write.parquet(folder)
    return df.schema


def _run(stream_df, name, mode="complete"):
    query = stream_df.writeStream.outputMode(mode).format("memory").queryName(name).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def test_alert_counts(spark, sf01, tmp_path):
    folder = str(tmp_path / "health")
    schema = _as_files(spark, sf01, "health_messages", folder)
    stream = topic_archive_stream(spark, folder, schema, max_files_per_trigger=1)
    stream = stream.dropDuplicates(["topic", "partition", "offset"])
    events = H.valid_events(H.decode_health(stream, dedupe=False))
    _run(H.critical_window_counts(events), "critical_stream")
    got = {tuple(r) for r in spark.table("critical_stream").collect()}
    assert got == {tuple(r) for r in QH.critical_window_counts(spark, sf01).collect()}
    assert len(os.listdir(folder)) >= 3
