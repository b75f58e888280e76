"""Named queries over the device health topic (``health_messages``) and its store (``event_store``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalyard.operators import health as H
from signalyard.operators import offsets as O
from signalyard.schemas import STORED_EVENT
from signalyard.session import new_work_dir
from signalyard.sources.stores import insert_absent, read_folder
from signalyard.sources.tables import EVENT_STORE, HEALTH_DELIVERIES, HEALTH_MESSAGES, read_table, read_topic
from signalyard.streaming.batches import BatchOutputs, replay_deliveries
from signalyard.streaming.common import run_to_end, topic_archive_stream
from signalyard.streaming.delivery_delays import delays_by_hour, start_delays
from signalyard.streaming.health_ingest import (
    IngestPaths,
    current_alerts,
    quarantined,
    run_ingest,
    start_alerts_query,
    stored,
    stored_alert_versions,
)

ALERT_WINDOW = "5 seconds"
ALERT_THRESHOLD = 10
ALERT_TOPIC = "health-alerts"
STORE_SCHEMA = STORED_EVENT


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_topic(spark, data_dir, HEALTH_MESSAGES)


def _decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.decode_health(_messages(spark, data_dir))


def _store(spark: SparkSession, data_dir: str) -> DataFrame:
    store = read_table(spark, data_dir, EVENT_STORE)
    return store.withColumn("ts", F.col("ts").cast("timestamp")).select(*H.STORED_COLUMNS)


def health_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed health events with their topic position."""
    return H.stored_events(_decoded(spark, data_dir))


def health_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Health messages that cannot be decoded, with position and reason."""
    return H.rejects(_decoded(spark, data_dir))


def health_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored events encoded as JSON messages keyed by client."""
    return H.encode_events(_store(spark, data_dir))


def critical_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Critical events per source and 5 s window of arrival time."""
    return H.critical_window_counts(H.valid_events(_decoded(spark, data_dir)), "timestamp", ALERT_WINDOW)


def _alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    events = H.valid_events(_decoded(spark, data_dir))
    return H.threshold_alerts(events, "timestamp", ALERT_WINDOW, ALERT_THRESHOLD)


def _messages_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    schema = read_table(spark, data_dir, HEALTH_MESSAGES).schema
    return topic_archive_stream(spark, data_dir, schema, glob=f"{HEALTH_MESSAGES}.parquet")


def _streamed_alerts(spark: SparkSession, data_dir: str, time_col: str) -> DataFrame:
    """The alert job run over the topic as a stream, and its store read back."""
    messages = _messages_stream(spark, data_dir)
    paths = IngestPaths(new_work_dir(spark, "alerts"))
    run_to_end(start_alerts_query(messages, paths, ALERT_WINDOW, ALERT_THRESHOLD, ALERT_TOPIC, {"availableNow": True}, time_col))
    return current_alerts(spark, paths)


def threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts on arrival-time windows."""
    return _streamed_alerts(spark, data_dir, "timestamp")


def alert_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every alert while its window gained events, from a job restarted after each delivery."""
    folder = new_work_dir(spark, "alert_history")
    paths = IngestPaths(f"{folder}/job")

    def start(rows: DataFrame):
        messages = rows.withColumn("timestamp", F.col("timestamp").cast("timestamp"))
        return start_alerts_query(messages, paths, ALERT_WINDOW, ALERT_THRESHOLD, ALERT_TOPIC, {"availableNow": True})

    replay_deliveries(read_table(spark, data_dir, HEALTH_DELIVERIES), f"{folder}/inbox", start)
    last = F.max("delivery").over(Window.partitionBy("source", "ts"))
    versions = stored_alert_versions(spark, paths).withColumn("current", F.col("delivery") == last)
    return versions.select("source", "ts", "delivery", "event_count", "current")


def event_time_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts on the devices' own event time."""
    return _streamed_alerts(spark, data_dir, "ts")


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bursts of a source: back-to-back alert windows merged into one episode."""
    return H.alert_episodes(_alerts(spark, data_dir))


def alert_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts as JSON messages keyed by source."""
    return H.alert_messages(_alerts(spark, data_dir), ALERT_TOPIC)


def source_health_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-source level counts and device-time range."""
    return H.source_summary(H.valid_events(_decoded(spark, data_dir)))


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event ids delivered at more than one position."""
    return H.duplicate_deliveries(H.valid_events(_decoded(spark, data_dir)))


def _resume(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.resume_offsets(_store(spark, data_dir), _messages(spark, data_dir))


def resume_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next offset to read for each topic partition."""
    return _resume(spark, data_dir)


def latest_per_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """The highest-offset stored row of each partition."""
    return O.latest_per_partition(_store(spark, data_dir), H.STORED_COLUMNS)


def topic_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """The health topic from each partition's resume offset on, one row per message."""
    messages = O.read_from(_messages(spark, data_dir), _resume(spark, data_dir))
    return messages.dropDuplicates(["topic", "partition", "offset"]).select("partition", "offset", "timestamp", "key", "value")


def partition_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the store is behind the topic, per partition."""
    return O.partition_lag(_resume(spark, data_dir), _messages(spark, data_dir))


def store_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of offsets missing from the store."""
    return O.offset_gaps(_store(spark, data_dir))


def event_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store after inserting every decoded event whose position is not stored yet.

    The given store is read-only here; new rows go to a fresh folder and the result is the
    union of both, one row per position.
    """
    base = _store(spark, data_dir)
    delta_path = new_work_dir(spark, "event_store")
    insert_absent(H.stored_events(_decoded(spark, data_dir)), base, delta_path)
    delta = read_folder(spark, delta_path, STORE_SCHEMA).select(*H.STORED_COLUMNS)
    return base.unionByName(delta)


def _ingested(spark: SparkSession, data_dir: str) -> IngestPaths:
    """The health job run once over the topic archive, continuing the given store."""
    stream = _messages_stream(spark, data_dir)
    partitions = _messages(spark, data_dir).select("partition").distinct()
    paths = IngestPaths(new_work_dir(spark, "health_ingest"))
    run_ingest(spark, stream, partitions, paths, prior=_store(spark, data_dir))
    return paths


def exactly_once_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole health job over the topic archive, continuing the given store; returns the store after it."""
    return stored(spark, _ingested(spark, data_dir), _store(spark, data_dir))


def ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine of the health job: messages after its restart that it could not decode."""
    return quarantined(spark, _ingested(spark, data_dir))


def client_silence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every client's last event and the longest time without one."""
    return H.longest_silence(H.valid_events(_decoded(spark, data_dir)))


def device_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """When every device was in critical health, for how long, and whether it still is."""
    return H.outages(H.valid_events(_decoded(spark, data_dir)))


def store_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The events store held against the topic: positions that match, differ, have no message, or are not stored.

    Every position is written with its kind, one folder per kind, so that a repair job reads only what it mends.
    """
    store, folder = _store(spark, data_dir), f"{new_work_dir(spark, 'store_audit')}/positions"
    H.audit_positions(health_decode(spark, data_dir), store).write.partitionBy("kind").parquet(folder)
    partitions = _messages(spark, data_dir).select("partition").union(store.select("partition"))
    return H.audit_summary(spark.read.schema("partition int, offset bigint, kind string").parquet(folder), partitions)


def delivery_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typical and worst delays between device and topic per source and hour, from the topic read as a stream."""
    folder = new_work_dir(spark, "delivery_delays")
    outputs = BatchOutputs(f"{folder}/job")
    run_to_end(start_delays(_messages_stream(spark, data_dir), outputs, f"{folder}/checkpoint", {"availableNow": True}))
    return delays_by_hour(spark, outputs)
