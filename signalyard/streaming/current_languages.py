"""Language counts from a stream whose repository lookup stays current.

Every batch reads the lookup afresh, gives its events their languages, and then updates the lookup:
a repository whose events name a language gets that of its latest event.  The updates are a log
over the table the lookup started from, committed with the counts and the offsets read so far.  So
a restart neither counts a message twice nor lets a batch see its own updates.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.operators import activity as A
from signalyard.schemas import REPOSITORY
from signalyard.streaming.batches import BatchOutputs, delivery_number, log_rows, start_batches, unread_messages

COUNTS = "delivery bigint, language string, n bigint"


def latest_entries(log: DataFrame) -> DataFrame:
    """The newest row of every URL by ``version``."""
    newest = F.max_by(F.struct("repository_language"), "version")
    return log.groupBy("repository_url").agg(newest.alias("entry")).select("repository_url", "entry.*")


def current_lookup(spark: SparkSession, outputs: BatchOutputs, repos: DataFrame, before: int | None = None) -> DataFrame:
    """The lookup as the batches (before a version) left it: ``repos`` and what they changed."""
    start = A.repo_dimension(repos).select("repository_url", F.col("repo_language").alias("repository_language"), F.lit(-1).cast("bigint").alias("version"))
    return latest_entries(start.unionByName(outputs.read_log(spark, "lookup", REPOSITORY, before)))


def count_languages(
    outputs: BatchOutputs, repos: DataFrame, prefix: str, batch: DataFrame, version: int, hold: Callable[[DataFrame], DataFrame]
) -> dict[str, DataFrame]:
    """The language counts of one micro-batch and its changes to the lookup."""
    spark = batch.sparkSession
    fresh, seen = unread_messages(outputs, batch, version)
    events = hold(A.valid_events(A.decode_activity(fresh, dedupe=False)).select("timestamp", "repo_name", "language"))
    known = A.enrich_language(events, current_lookup(spark, outputs, repos, version), prefix)
    counts = known.groupBy(A.shown_language().alias("language")).agg(F.count(F.lit(1)).alias("n"))
    latest = F.max_by("language", F.struct("timestamp", "language")).alias("repository_language")
    changed = events.where(F.col("language") != "").groupBy(A.repo_url(F.col("repo_name"), prefix).alias("repository_url")).agg(latest)

    def all_changes() -> DataFrame:
        now = changed.withColumn("version", F.lit(version).cast("bigint"))
        return latest_entries(outputs.read_log(spark, "lookup", REPOSITORY, version).unionByName(now))

    return {
        "counts": counts.withColumn("delivery", F.lit(delivery_number(batch, version)).cast("bigint")),
        "lookup": log_rows(version, changed, all_changes),
        "seen": seen,
    }


def start_current_languages(
    messages: DataFrame, repos: DataFrame, outputs: BatchOutputs, checkpoint: str, prefix: str, trigger: dict | None = None
):
    """Start the job over a stream of activity messages; ``repos`` is the lookup to begin with."""
    handle = partial(count_languages, outputs, repos, prefix)
    return start_batches(messages, outputs, checkpoint, handle, trigger or {"processingTime": "10 seconds"})


def language_counts(spark: SparkSession, outputs: BatchOutputs) -> DataFrame:
    """``delivery, language, n`` of every batch."""
    return outputs.read(spark, "counts", COUNTS).select("delivery", "language", "n")
