"""Named queries over the activity topic (``activity_messages``) and the repository lookup."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.operators import activity as A
from signalyard.session import cluster_cores, new_work_dir
from signalyard.sources.tables import ACTIVITY_DELIVERIES, ACTIVITY_MESSAGES, REPOSITORIES, read_table, read_topic
from signalyard.streaming.batches import BatchOutputs, replay_deliveries
from signalyard.streaming.common import run_to_end, topic_archive_stream
from signalyard.streaming.current_languages import language_counts, start_current_languages
from signalyard.streaming.language_trends import TrendPaths, language_events, run_language_trends
from signalyard.streaming.pane_counts import counted_windows, start_pane_counts
from signalyard.streaming.type_windows import start_type_counts, type_windows

REPO_PREFIX = "https://code.example.net/"
BATCH_MS = 2000
SLIDE_S = 2
TYPE_WINDOW_S = 20
EMOTION_WINDOW_S = 60
LANGUAGE_WINDOW_S = 180
HOUR_WINDOW_S = 3600
LATENESS = "10 minutes"


def _decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.decode_activity(read_topic(spark, data_dir, ACTIVITY_MESSAGES))


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.valid_events(_decoded(spark, data_dir))


def _repos(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, REPOSITORIES).select("repository_url", "repository_language")


def _enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.enrich_language(_events(spark, data_dir), _repos(spark, data_dir), REPO_PREFIX)


def activity_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed activity events, one per message position."""
    return _events(spark, data_dir)


def activity_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity messages that cannot be decoded, with the reason."""
    return A.rejects(_decoded(spark, data_dir))


def emotion_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per event and emotion label found in its text."""
    return A.emotions(_events(spark, data_dir)).select("partition", "offset", "id", "label")


def emotion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events carrying each emotion label."""
    return A.emotions(_events(spark, data_dir)).groupBy("label").agg(F.count(F.lit(1)).alias("n"))


def emotion_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emotion label counts by the event's own language field."""
    return (
        A.emotions(_events(spark, data_dir))
        .groupBy("language", "label")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def repo_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup rows for the repositories the events mention."""
    return A.repo_lookup(_repos(spark, data_dir), _events(spark, data_dir), REPO_PREFIX)


def language_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event with its resolved language."""
    return _enriched(spark, data_dir).select(
        "partition", "offset", "id", "repo_name", "matched", F.col("resolved_language").alias("language")
    )


def enriched_language_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per resolved language over the whole topic."""
    return (
        _enriched(spark, data_dir)
        .groupBy(A.shown_language().alias("language"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def batch_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per 2 s batch of arrival time."""
    return A.batch_counts(_events(spark, data_dir), [], BATCH_MS)


def batch_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per 2 s batch and event type."""
    return A.batch_counts(_events(spark, data_dir), ["event_type"], BATCH_MS)


def batch_language_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per 2 s batch and the event's own language."""
    return A.batch_counts(_events(spark, data_dir), ["language"], BATCH_MS)


def _messages_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    schema = read_table(spark, data_dir, ACTIVITY_MESSAGES).schema
    return topic_archive_stream(spark, data_dir, schema, glob=f"{ACTIVITY_MESSAGES}.parquet")


def _valid(messages: DataFrame) -> DataFrame:
    return A.valid_events(A.decode_activity(messages, dedupe=False)).withColumn("at", F.col("timestamp"))


def _windows(spark: SparkSession, data_dir: str, events: Callable[[DataFrame], DataFrame], key: str, length_s: int) -> DataFrame:
    """Sliding counts of all that a job on the stream of messages counted."""
    folder = new_work_dir(spark, f"{key}_windows")
    outputs = BatchOutputs(f"{folder}/job")
    messages = _messages_stream(spark, data_dir)
    run_to_end(start_pane_counts(messages, outputs, f"{folder}/checkpoint", events, key, SLIDE_S, {"availableNow": True}))
    return counted_windows(spark, outputs, key, length_s, SLIDE_S)


def type_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sliding 20 s counts by event type, every 2 s, of arrival time."""
    return _windows(spark, data_dir, _valid, "event_type", TYPE_WINDOW_S)


def emotion_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sliding 60 s counts by emotion label, every 2 s, of arrival time."""
    return _windows(spark, data_dir, lambda messages: A.emotions(_valid(messages)), "label", EMOTION_WINDOW_S)


def _language_windows(spark: SparkSession, data_dir: str, length_s: int) -> DataFrame:
    events = partial(language_events, _repos(spark, data_dir), REPO_PREFIX)
    return _windows(spark, data_dir, events, "language", length_s)


def language_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sliding 180 s counts by resolved language, every 2 s."""
    return _language_windows(spark, data_dir, LANGUAGE_WINDOW_S)


def incremental_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sliding one-hour counts by resolved language, every 2 s, summed from 2 s panes."""
    return _language_windows(spark, data_dir, HOUR_WINDOW_S)


def event_time_type_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sliding 20 s counts by event type on the events' own creation time."""

    def events(messages: DataFrame) -> DataFrame:
        return _valid(messages).withColumn("at", A.event_time(F.col("created_at"))).where(F.col("at").isNotNull())

    return _windows(spark, data_dir, events, "event_type", TYPE_WINDOW_S)


def trending_repositories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hour's repositories by the people active on them, with the rank of the hour before."""
    return A.trending_repositories(_events(spark, data_dir)).select("hour", "repo_name", "users", "events", "rank", "prev_rank")


def activity_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded events appended to a fresh Avro archive, read back whole."""
    from signalyard.sources.avro_archive import append_events, read_events

    path = new_work_dir(spark, "activity_archive")
    append_events(_events(spark, data_dir), path)
    return read_events(spark, path)


def language_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole streaming job over the topic archive: decoded, enriched, windowed, snapshotted."""
    paths = TrendPaths(new_work_dir(spark, "language_trends"))
    messages = _messages_stream(spark, data_dir)
    return run_language_trends(spark, messages, _repos(spark, data_dir), paths, REPO_PREFIX, length_s=LANGUAGE_WINDOW_S, slide_s=SLIDE_S)


def _replay(spark: SparkSession, data_dir: str, inbox: str, start: Callable[[DataFrame], object]) -> None:
    """Let a job that ``start`` starts on a stream of messages handle the activity deliveries one by one."""
    rows = read_table(spark, data_dir, ACTIVITY_DELIVERIES)
    replay_deliveries(rows, inbox, lambda s: start(s.withColumn("timestamp", F.col("timestamp").cast("timestamp"))))


def stream_type_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sliding 20 s counts by event type from a stream restarted after every delivery; late by over 10 minutes may be dropped."""
    folder = new_work_dir(spark, "stream_type_window")
    panes, checkpoint = f"{folder}/panes", f"{folder}/checkpoint"

    def start(messages: DataFrame):
        return start_type_counts(messages, panes, checkpoint, SLIDE_S, LATENESS, {"availableNow": True}, cluster_cores(spark))

    _replay(spark, data_dir, f"{folder}/inbox", start)
    return type_windows(spark, panes, TYPE_WINDOW_S, SLIDE_S)


def current_language_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per delivery and language, each with the lookup as the deliveries before it left it."""
    folder = new_work_dir(spark, "current_language_counts")
    outputs, repos = BatchOutputs(f"{folder}/job"), _repos(spark, data_dir)

    def start(messages: DataFrame):
        return start_current_languages(messages, repos, outputs, f"{folder}/checkpoint", REPO_PREFIX, {"availableNow": True})

    _replay(spark, data_dir, f"{folder}/inbox", start)
    return language_counts(spark, outputs)
