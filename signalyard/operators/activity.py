"""Code-hosting activity events: decoding, repository-language enrichment, emotions and counts.

Every transform here works on a static table and on a stream alike.  The repository lookup is a
static dimension made key-unique by URL before the join, so an event can never multiply; it is
broadcast where Spark finds it small, otherwise the join shuffles on the URL and AQE splits the
partition of a hot repository.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalyard.functions import json_checks as J
from signalyard.functions.emotions import emotion_labels
from signalyard.operators.messages import Field, decode_json_messages
from signalyard.operators.ranking import rank_in_groups

EVENT_COLUMNS = [
    "id",
    "created_at",
    "event_type",
    "login",
    "user_id",
    "avatar",
    "repo_id",
    "repo_name",
    "commit_messages",
    "comment_body",
    "pr_body",
    "language",
]

ACTIVITY_FIELDS = [
    Field("id", "id", J.INTEGER, "bigint"),
    Field("createdAt", "created_at", J.STRING, "string"),
    Field("eventType", "event_type", J.STRING, "string"),
    Field("login", "login", J.STRING, "string"),
    Field("userId", "user_id", J.INTEGER, "bigint"),
    Field("avatar", "avatar", J.STRING, "string"),
    Field("repoId", "repo_id", J.INTEGER, "bigint"),
    Field("repoName", "repo_name", J.STRING, "string"),
    Field("commitMessages", "commit_messages", "string_array", "array<string>"),
    Field("commentBody", "comment_body", J.STRING, "string"),
    Field("prBody", "pr_body", J.STRING, "string"),
    Field("language", "language", J.STRING, "string"),
]

UNKNOWN_LANGUAGE = "(Unknown)"
EVENT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ssX"
_EVENT_TIME_SHAPE = "^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"


def decode_activity(messages: DataFrame, dedupe: bool = True) -> DataFrame:
    """One row per message position: ``partition, offset, timestamp, reason`` and the twelve fields."""
    return decode_json_messages(messages, ACTIVITY_FIELDS, keep=["partition", "offset", "timestamp"], dedupe=dedupe)


def valid_events(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("reason").isNull()).select("partition", "offset", "timestamp", *EVENT_COLUMNS)


def rejects(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("reason").isNotNull()).select("partition", "offset", "reason")


def event_time(created_at: Column) -> Column:
    """``created_at`` (``yyyy-MM-ddTHH:mm:ssZ``) as a UTC timestamp; null when it does not parse.

    Only the ``Z`` form is accepted, and it is parsed as a zone, so the session's time zone does
    not matter.
    """
    return F.when(created_at.rlike(_EVENT_TIME_SHAPE), F.try_to_timestamp(created_at, F.lit(EVENT_TIME_FORMAT)))


def repo_url(repo_name: Column, prefix: str) -> Column:
    """The lookup key of an event's repository."""
    return F.concat(F.lit(prefix), repo_name)


def has_text(events: DataFrame) -> DataFrame:
    """Events with a comment, a PR body or at least one commit message."""
    return events.where(
        (F.length("comment_body") > 0) | (F.length("pr_body") > 0) | (F.size("commit_messages") > 0)
    )


def message_text(events_cols: tuple[str, str, str] = ("comment_body", "pr_body", "commit_messages")) -> Column:
    """Comment, PR body, then each commit message, joined by line feeds."""
    comment, pr, commits = events_cols
    return F.array_join(F.concat(F.array(F.col(comment), F.col(pr)), F.col(commits)), "\n")


def emotions(events: DataFrame, lexicon: dict[str, str] | None = None) -> DataFrame:
    """One row per event and emotion label found in its text (``label`` added)."""
    return has_text(events).withColumn("label", F.explode(emotion_labels(message_text(), lexicon)))


def repo_dimension(repos: DataFrame) -> DataFrame:
    """One row per URL: the greatest non-null language (null if all are null)."""
    return repos.groupBy("repository_url").agg(F.max("repository_language").alias("repo_language"))


def repo_lookup(repos: DataFrame, events: DataFrame, prefix: str) -> DataFrame:
    """Lookup rows whose URL some event mentions exactly; identical rows all stay."""
    urls = events.select(repo_url(F.col("repo_name"), prefix).alias("repository_url")).distinct()
    return repos.join(urls, "repository_url", "left_semi")


def enrich_language(events: DataFrame, repos: DataFrame, prefix: str) -> DataFrame:
    """Add ``matched`` and ``resolved_language``.

    A lookup hit wins even when its language is null; otherwise the event's own language, with
    ``''`` read as unknown (null).
    """
    dim = repo_dimension(repos).withColumn("__hit", F.lit(True))
    joined = events.join(dim, repo_url(events["repo_name"], prefix) == dim["repository_url"], "left")
    matched = F.coalesce(F.col("__hit"), F.lit(False))
    own = F.when(F.col("language") != "", F.col("language"))
    return joined.withColumn("matched", matched).withColumn(
        "resolved_language", F.when(matched, F.col("repo_language")).otherwise(own)
    ).drop("__hit", "repository_url", "repo_language")


def shown_language(col: str = "resolved_language") -> Column:
    """Resolved language with null shown as ``(Unknown)``."""
    return F.coalesce(F.col(col), F.lit(UNKNOWN_LANGUAGE))


def batch_start(ts: Column, interval_ms: int = 2000) -> Column:
    """Start of the ``interval_ms`` batch holding ``ts`` (aligned to the epoch)."""
    ms = F.unix_millis(ts)
    return F.timestamp_millis(ms - F.pmod(ms, F.lit(interval_ms)))


def batch_counts(events: DataFrame, keys: list[str], interval_ms: int = 2000) -> DataFrame:
    """``batch_start, *keys, n`` for batches (of envelope time) holding events."""
    return (
        events.groupBy(batch_start(F.col("timestamp"), interval_ms).alias("batch_start"), *keys)
        .agg(F.count(F.lit(1)).alias("n"))
    )


def trending_repositories(events: DataFrame, interval_ms: int = 3_600_000) -> DataFrame:
    """``hour, repo_name, users, events, rank, prev_rank``: repositories by the people active on them, hour by hour.

    ``events`` counts event ids, so an event published twice within the hour counts once.  Ranks go by
    users, then events, then name; ``prev_rank`` is that of the hour directly before.
    """
    hours = events.groupBy(batch_start(F.col("timestamp"), interval_ms).alias("hour"), "repo_name").agg(
        F.count_distinct("user_id").alias("users"), F.count_distinct("id").alias("events")
    )
    ranked = rank_in_groups(hours, "hour", [F.desc("users"), F.desc("events"), F.asc("repo_name")])
    by_hour = Window.partitionBy("repo_name").orderBy("hour")
    directly = F.unix_millis("hour") - F.unix_millis(F.lag("hour").over(by_hour)) == interval_ms
    return ranked.withColumn("prev_rank", F.when(directly, F.lag("rank").over(by_hour)))
