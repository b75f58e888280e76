"""Device health events: decoding, alerts, summaries and JSON encoding.

Health codes: 0 nominal, 1 warning, 2 critical.  An alert is raised when one source sends at
least ``threshold`` critical events inside one tumbling window.  Grouping is by source alone,
across clients and topic partitions.  Every aggregation here is a ``groupBy`` with map-side
partial aggregation, so a source sending a large share of all messages costs one partial row per
task and window, not a hot shuffle partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalyard.functions import json_checks as J
from signalyard.operators.messages import Field, decode_json_messages

NOMINAL, WARNING, CRITICAL = 0, 1, 2

# Epoch milliseconds that a Spark timestamp (microseconds in a long) can hold.
MAX_TS_MS = (2**63 - 1) // 1000
HEALTH_LEVELS = {NOMINAL: "nominal", WARNING: "warning", CRITICAL: "critical"}

STORED_COLUMNS = ["id", "ts", "partition", "offset", "source", "client", "health"]

HEALTH_FIELDS = [
    Field("id", "id", J.INTEGER, "bigint"),
    Field("ts", "ts_ms", J.INTEGER, "bigint"),
    Field("source", "source", J.STRING, "string"),
    Field("client", "client", J.STRING, "string"),
    Field("health", "health", J.INTEGER, "bigint"),
]


def decode_health(messages: DataFrame, dedupe: bool = True) -> DataFrame:
    """One row per message position with ``reason`` (null when valid) and the typed event.

    Columns: ``partition, offset, timestamp`` (the envelope's), ``reason``, then ``id``,
    ``ts`` (device time from epoch milliseconds), ``source``, ``client``, ``health``.
    """
    decoded = decode_json_messages(
        messages,
        HEALTH_FIELDS,
        keep=["partition", "offset", "timestamp"],
        domain_check=F.col("health").isin(list(HEALTH_LEVELS)),
        dedupe=dedupe,
    )
    # A ts no timestamp can hold is a wrong type; the conversions below never fail the job, and
    # the event fields are null on rejected messages.
    representable = F.col("ts_ms").between(-MAX_TS_MS, MAX_TS_MS)
    reason = F.when(F.col("reason").isNull() & ~representable, F.lit("type")).otherwise(F.col("reason"))
    staged = decoded.withColumn("reason", reason)
    ok = F.col("reason").isNull()
    return staged.select(
        "partition",
        "offset",
        "timestamp",
        "reason",
        F.when(ok, F.col("id")).alias("id"),
        F.when(ok, F.timestamp_millis("ts_ms")).alias("ts"),
        F.when(ok, F.col("source")).alias("source"),
        F.when(ok, F.col("client")).alias("client"),
        F.when(ok, F.col("health").try_cast("int")).alias("health"),
    )


def valid_events(decoded: DataFrame) -> DataFrame:
    """Decoded events with the envelope timestamp kept for arrival-time windows."""
    return decoded.where(F.col("reason").isNull()).drop("reason")


def stored_events(decoded: DataFrame) -> DataFrame:
    """Valid events projected to the seven stored columns."""
    return valid_events(decoded).select(*STORED_COLUMNS)


def rejects(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("reason").isNotNull()).select("partition", "offset", "reason")


def level_name(code_col: str = "health"):
    """Health code -> level name; other codes give null."""
    expr = F.lit(None).cast("string")
    for code, name in HEALTH_LEVELS.items():
        expr = F.when(F.col(code_col) == code, F.lit(name)).otherwise(expr)
    return expr


def level_code(name_col: str):
    """Level name -> health code; other names give null."""
    expr = F.lit(None).cast("int")
    for code, name in HEALTH_LEVELS.items():
        expr = F.when(F.col(name_col) == name, F.lit(code)).otherwise(expr)
    return expr


def at_least(events: DataFrame, level: int = CRITICAL) -> DataFrame:
    """Events whose health is ``level`` or worse (the filter ahead of the alert shuffle)."""
    return events.where(F.col("health") >= level)


def critical_window_counts(events: DataFrame, time_col: str = "timestamp", length: str = "5 seconds") -> DataFrame:
    """``window_end, source, n``: critical events per source and tumbling window."""
    return (
        at_least(events, CRITICAL)
        .groupBy(F.window(time_col, length).alias("w"), "source")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.col("w.end").alias("window_end"), "source", "n")
    )


def threshold_alerts(
    events: DataFrame, time_col: str = "timestamp", length: str = "5 seconds", threshold: int = 10
) -> DataFrame:
    """``ts, source, event_count``: windows with at least ``threshold`` critical events, stamped with the window end."""
    counts = critical_window_counts(events, time_col, length)
    return counts.where(F.col("n") >= threshold).select(
        F.col("window_end").alias("ts"), "source", F.col("n").alias("event_count")
    )


def alert_messages(alerts: DataFrame, topic: str = "health-alerts") -> DataFrame:
    """``topic, key, value``: alerts as JSON keyed by source (``ts`` in epoch milliseconds)."""
    body = F.struct(
        F.unix_millis("ts").alias("ts"), F.col("source").alias("source"), F.col("event_count").alias("eventCount")
    )
    return alerts.select(F.lit(topic).alias("topic"), F.col("source").alias("key"), F.to_json(body).alias("value"))


def encode_events(events: DataFrame) -> DataFrame:
    """``partition, offset, key, value``: stored events as JSON messages keyed by client."""
    body = F.struct(
        F.col("id").alias("id"),
        F.unix_millis("ts").alias("ts"),
        F.col("source").alias("source"),
        F.col("client").alias("client"),
        F.col("health").alias("health"),
    )
    return events.select("partition", "offset", F.col("client").alias("key"), F.to_json(body).alias("value"))


def source_summary(events: DataFrame) -> DataFrame:
    """Per source: nominal, warning and critical counts and the device-time range."""
    return events.groupBy("source").agg(
        F.count_if(F.col("health") == NOMINAL).alias("nominal"),
        F.count_if(F.col("health") == WARNING).alias("warning"),
        F.count_if(F.col("health") == CRITICAL).alias("critical"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def duplicate_deliveries(events: DataFrame) -> DataFrame:
    """Event ids found at two or more positions, with the envelope-time range of the copies."""
    return (
        events.groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("timestamp").alias("first_timestamp"),
            F.max("timestamp").alias("last_timestamp"),
        )
        .where(F.col("copies") >= 2)
    )


def longest_silence(events: DataFrame, bucket_ms: int = 3_600_000) -> DataFrame:
    """``client, last_ts, silence_start, silence_end, silence_ms``: each client's longest time between two events.

    The earliest counts where several are equally long; clients with a single time have none.  A
    client's times are summed up per ``bucket_ms``: first, last and longest silence.  Only these
    summaries, far fewer for a busy client than its events, are then put in order to add the silences
    between buckets.
    """
    ms = F.unix_millis("ts")
    times = events.select("client", F.floor(ms / bucket_ms).alias("bucket"), ms.alias("at")).distinct()

    def silence(start: Column, end: Column) -> Column:  # ordered by length, then the earlier first
        return F.when(start.isNotNull(), F.struct((end - start).alias("length"), (-start).alias("before")))

    within = Window.partitionBy("client", "bucket").orderBy("at")
    inside = times.withColumn("silence", silence(F.lag("at").over(within), F.col("at")))
    buckets = inside.groupBy("client", "bucket").agg(F.min("at").alias("first"), F.max("at").alias("last"), F.max("silence").alias("silence"))
    across = silence(F.lag("last").over(Window.partitionBy("client").orderBy("bucket")), F.col("first"))
    longest = buckets.withColumn("silence", F.greatest("silence", across)).groupBy("client").agg(F.max("last").alias("last"), F.max("silence").alias("silence"))
    start, length = -F.col("silence.before"), F.col("silence.length")
    return longest.select(
        "client",
        F.timestamp_millis("last").alias("last_ts"),
        F.timestamp_millis(start).alias("silence_start"),
        F.timestamp_millis(start + length).alias("silence_end"),
        length.alias("silence_ms"),
    )


def outages(events: DataFrame, bucket_ms: int = 3_600_000) -> DataFrame:
    """``client, start_ts, last_ts, end_ts, outage_ms, reports``: each client's times in critical health.

    A client's level at a device time is the worst it sent with it.  An outage is a run of critical
    times and ends with the next time after it; one without such a time is still open.

    Runs are first found within buckets of ``bucket_ms``.  Only a bucket's first and last run can go on
    in another, so no more than two rows per client and bucket are put in order across buckets.
    """
    ms = F.unix_millis("ts")
    levels = events.groupBy("client", F.floor(ms / bucket_ms).alias("bucket"), ms.alias("at")).agg((F.max("health") == CRITICAL).alias("critical"))
    within = Window.partitionBy("client", "bucket").orderBy("at")
    so_far = within.rowsBetween(Window.unboundedPreceding, 0)
    turns = F.coalesce(F.lag("critical").over(within) != F.col("critical"), F.lit(True)).cast("int")
    numbered = levels.withColumn("next", F.lead("at").over(within)).withColumn("turns", turns).withColumn("run", F.sum("turns").over(so_far))
    runs = numbered.groupBy("client", "bucket", "run", "critical").agg(
        F.min("at").alias("start"), F.max("at").alias("last"), F.max_by("next", "at").alias("end"), F.count(F.lit(1)).alias("reports")
    )
    # The first run of a bucket has number 1; nothing in the bucket follows the last one.
    edge = (F.col("run") == 1) | F.col("end").isNull()
    across = Window.partitionBy("client").orderBy("start")
    begins = (F.col("run") > 1) | F.coalesce(F.lag("critical").over(across) != F.col("critical"), F.lit(True))
    edges = runs.where(edge).withColumn("begins", begins.cast("int")).withColumn("end", F.coalesce("end", F.lead("start").over(across)))
    chained = edges.withColumn("chain", F.sum("begins").over(across.rowsBetween(Window.unboundedPreceding, 0))).where("critical")
    joined = chained.groupBy("client", "chain").agg(
        F.min("start").alias("start"), F.max("last").alias("last"), F.max_by("end", "start").alias("end"), F.sum("reports").alias("reports")
    )
    columns = ["client", "start", "last", "end", "reports"]
    return runs.where(F.col("critical") & ~edge).select(*columns).unionByName(joined.select(*columns)).select(
        "client",
        F.timestamp_millis("start").alias("start_ts"),
        F.timestamp_millis("last").alias("last_ts"),
        F.timestamp_millis("end").alias("end_ts"),
        (F.col("end") - F.col("start")).alias("outage_ms"),
        "reports",
    )


def audit_positions(events: DataFrame, store: DataFrame) -> DataFrame:
    """``partition, offset, kind`` of every position that has a valid message or a stored event.

    Kinds: ``matched``; ``altered``, stored with other values; ``stray``, stored without a valid message;
    ``missing``, not stored though a later position of the partition is; ``pending``, not stored yet.
    """
    key, values = ["partition", "offset"], F.struct("id", "ts", "source", "client", "health")
    sent = events.select(*key, values.alias("sent"))
    kept = store.select(*key, values.alias("kept"))
    reached = store.groupBy("partition").agg(F.max("offset").alias("reached"))
    kind = (
        F.when(F.col("sent").isNull(), "stray")
        .when(F.col("kept").isNotNull(), F.when(F.col("sent") == F.col("kept"), "matched").otherwise("altered"))
        .when(F.col("offset") < F.col("reached"), "missing")
        .otherwise("pending")
    )
    return sent.join(kept, key, "full").join(reached, "partition", "left").select(*key, kind.alias("kind"))


def audit_summary(positions: DataFrame, partitions: DataFrame) -> DataFrame:
    """``partition, matched, altered, stray, missing, pending``: positions of each kind in each of ``partitions``."""
    kinds = ["matched", "altered", "stray", "missing", "pending"]
    counts = positions.groupBy("partition").agg(*[F.count_if(F.col("kind") == kind).alias(kind) for kind in kinds])
    return partitions.select("partition").distinct().join(counts, "partition", "left").fillna(0, kinds)


def alert_episodes(alerts: DataFrame, window_ms: int = 5000) -> DataFrame:
    """Merge a source's alerts in back-to-back windows into episodes.

    ``source, first_ts, last_ts, windows, events``: an episode is a maximal run of alert windows
    whose ends are ``window_ms`` apart.  Alerts are few (one row per alerting source and
    window), so the per-source window over them is small.
    """
    by_time = Window.partitionBy("source").orderBy("ts")
    ms = F.unix_millis("ts")
    starts = F.coalesce((ms - F.lag(ms).over(by_time)) != window_ms, F.lit(True)).cast("int")
    numbered = alerts.withColumn("new", starts).withColumn(
        "episode", F.sum("new").over(by_time.rowsBetween(Window.unboundedPreceding, 0))
    )
    return numbered.groupBy("source", "episode").agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("windows"),
        F.sum("event_count").alias("events"),
    ).drop("episode")
