"""Streaming jobs over deliveries, against plain Python that takes the rows one delivery at a time."""

from __future__ import annotations

import json
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from signalyard.operators import activity as A
from signalyard.operators import health as H
from signalyard.operators.number_runs import BUCKET, as_runs, merge_runs, outside_runs
from signalyard.plans import activity, health
from signalyard.streaming.batches import COMPACT_EVERY, BatchOutputs, log_rows

EPOCH = datetime(1970, 1, 1)


def first_deliveries(spark, data_dir, name, decode):
    """(delivery, decoded event) of every valid message, taken from the first delivery that has it."""
    rows = spark.read.parquet(f"{data_dir}/{name}.parquet").withColumn("timestamp", F.col("timestamp").cast("timestamp"))
    first = {tuple(r[:2]): r[2] for r in rows.groupBy("partition", "offset").agg(F.min("delivery")).collect()}
    events = [(first[r.partition, r.offset], r) for r in decode(rows.drop("delivery")).collect()]
    return sorted(events, key=lambda e: e[0])


def test_alert_history(spark, data_dir):
    totals, expected = Counter(), {}
    events = first_deliveries(spark, data_dir, "health_deliveries", lambda m: H.valid_events(H.decode_health(m)))
    for delivery in sorted({d for d, _ in events}):
        gained = Counter()
        for d, e in events:
            if d == delivery and e.health == 2:
                seconds = (e.timestamp - EPOCH) // timedelta(seconds=5)
                gained[e.source, EPOCH + (seconds + 1) * timedelta(seconds=5)] += 1
        totals += gained
        expected |= {(*key, delivery): totals[key] for key in gained if totals[key] >= 10}
    last = {key[:2]: key[2] for key in sorted(expected)}
    got = {(r.source, r.ts, r.delivery): (r.event_count, r.current) for r in health.alert_history(spark, data_dir).collect()}
    assert got == {key: (n, last[key[:2]] == key[2]) for key, n in expected.items()}


def test_current_language_counts(spark, data_dir):
    lookup = {}
    for url, language in spark.read.parquet(f"{data_dir}/repositories.parquet").select("repository_url", "repository_language").collect():
        lookup[url] = max(filter(None, (language, lookup.get(url))), default=None)
    events = first_deliveries(spark, data_dir, "activity_deliveries", lambda m: A.valid_events(A.decode_activity(m)))
    expected = Counter()
    for delivery in sorted({d for d, _ in events}):
        latest = {}
        for d, e in events:
            if d == delivery:
                url = activity.REPO_PREFIX + e.repo_name
                expected[delivery, (lookup[url] if url in lookup else e.language) or "(Unknown)"] += 1
                if e.language:
                    latest[url] = max(latest.get(url, (e.timestamp, "")), (e.timestamp, e.language))
        lookup |= {url: language for url, (_, language) in latest.items()}
    got = activity.current_language_counts(spark, data_dir).collect()
    assert {(r.delivery, r.language): r.n for r in got} == expected


def test_type_windows_of_a_stream(spark, data_dir):
    rows = spark.read.parquet(f"{data_dir}/activity_deliveries.parquet")
    newest = dict(rows.groupBy("delivery").agg(F.max(F.col("timestamp").cast("timestamp"))).collect())
    every, in_time = Counter(), Counter()
    for delivery, e in first_deliveries(spark, data_dir, "activity_deliveries", lambda m: A.valid_events(A.decode_activity(m))):
        earlier = max((t for d, t in newest.items() if d < delivery), default=e.timestamp)
        start = EPOCH + (e.timestamp - EPOCH) // timedelta(seconds=2) * timedelta(seconds=2)
        for k in range(1, 11):
            key = (start + k * timedelta(seconds=2), e.event_type)
            every[key] += 1
            in_time[key] += e.timestamp >= earlier - timedelta(minutes=10)
    got = {(r.window_end, r.event_type): r.n for r in activity.stream_type_window(spark, data_dir).collect()}
    assert got.keys() <= every.keys()
    for key in every:
        assert in_time[key] <= got.get(key, 0) <= every[key]


# Made-up polls of one feed: the second overlaps the first, the third is no list of events.
def _poll(*ids):
    event = {"type": "PushEvent", "created_at": "2026-05-04T00:00:00Z", "actor": {"id": 1, "login": "a", "avatar_url": "u"}, "repo": {"id": 1, "name": "r"}, "payload": {}}
    return json.dumps([{"id": str(i), **event} for i in ids])


POLLS = [("f", 0, "r", _poll(3, 2, 1)), ("f", 1, "r", _poll(5, 4, 3)), ("f", 2, "r", "{}")]


def test_runs_of_numbers(spark):
    seen = [*range(5), 7, 8, 8, BUCKET - 1, BUCKET, BUCKET + 1]
    df = spark.createDataFrame([("a", n, n % 3) for n in seen] + [("b", 7, 1)], "k string, n long, top long")
    runs = merge_runs(as_runs(df, ["k"], "n", "top"), ["k"], "top")
    again = merge_runs(runs.unionByName(runs.where("first = 7")), ["k"], "top")
    for found in (runs, again):
        assert sorted(tuple(r) for r in found.select("k", "first", "last", "top").collect()) == [
            ("a", 0, 4, 2), ("a", 7, 8, 2), ("a", BUCKET - 1, BUCKET - 1, (BUCKET - 1) % 3), ("a", BUCKET, BUCKET + 1, max(BUCKET % 3, (BUCKET + 1) % 3)), ("b", 7, 7, 1),
        ]
    asked = spark.createDataFrame([(k, n) for k in "abc" for n in (4, 5, 7, BUCKET + 1)], "k string, n long")
    assert {tuple(r) for r in outside_runs(asked, runs, ["k"], "n").collect()} == {("a", 5), *(("b", n) for n in (4, 5, BUCKET + 1)), *(("c", n) for n in (4, 5, 7, BUCKET + 1))}


def test_logs_are_read_from_their_last_sum(spark, tmp_path):
    outputs = BatchOutputs(str(tmp_path))
    for version in (0, 1, 2, COMPACT_EVERY, COMPACT_EVERY + 1):
        earlier, added = outputs.read_log(spark, "log", "n bigint", version), spark.range(1).select(F.lit(1).cast("bigint").alias("n"))
        both = earlier.select("n").unionByName(added)
        outputs.write(spark, version, {"log": log_rows(version, added, lambda: both.agg(F.sum("n").alias("n")))})
    rows = outputs.read_log(spark, "log", "n bigint").collect()
    assert sorted((r.version, r.n) for r in rows) == [(COMPACT_EVERY, 4), (COMPACT_EVERY + 1, 1)]
