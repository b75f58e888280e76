"""Health decoding, alerts, offsets and the event store against plain-Python versions."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime, timezone

import pandas as pd
import pytest
from pyspark.sql import functions as F

import brute_health as B
from signalyard.operators import health as H
from signalyard.plans import health as Q


def _ms(ts) -> int:
    return int(pd.Timestamp(ts).tz_localize(None).value // 1_000_000) if pd.Timestamp(ts).tzinfo else int(pd.Timestamp(ts).value // 1_000_000)


def _expected(data_dir):
    df = pd.read_parquet(f"{data_dir}/health_messages.parquet")
    return B.decode_table(df)


def test_decode_and_rejects(spark, data_dir):
    exp = _expected(data_dir)
    got = {(r.partition, r.offset): r for r in Q.health_decode(spark, data_dir).collect()}
    valid = {k: v for k, v in exp.items() if v[0] is None}
    assert set(got) == set(valid)
    for k, (_, ev, _) in valid.items():
        g = got[k]
        assert (g.id, g.source, g.client, g.health) == (ev["id"], ev["source"], ev["client"], ev["health"])
        assert int(g.ts.replace(tzinfo=timezone.utc).timestamp() * 1000) == ev["ts"]
    rej = {(r.partition, r.offset): r.reason for r in Q.health_rejects(spark, data_dir).collect()}
    assert rej == {k: v[0] for k, v in exp.items() if v[0] is not None}


def _windows(data_dir, use_device_time):
    exp = _expected(data_dir)
    c = Counter()
    for (_, _), (reason, ev, ts) in exp.items():
        if reason is None and ev["health"] == 2:
            ms = ev["ts"] if use_device_time else _ms(ts)
            c[(ms // 5000 * 5000 + 5000, ev["source"])] += 1
    return c


def test_alerts(spark, data_dir):
    c = _windows(data_dir, False)
    got = {(int(r.window_end.replace(tzinfo=timezone.utc).timestamp() * 1000), r.source): r.n
           for r in Q.critical_window_counts(spark, data_dir).collect()}
    assert got == dict(c)
    alerts = {(int(r.ts.replace(tzinfo=timezone.utc).timestamp() * 1000), r.source): r.event_count
              for r in Q.threshold_alerts(spark, data_dir).collect()}
    assert alerts == {k: v for k, v in c.items() if v >= 10}
    ev = _windows(data_dir, True)
    got_ev = {(int(r.ts.replace(tzinfo=timezone.utc).timestamp() * 1000), r.source): r.event_count
              for r in Q.event_time_alerts(spark, data_dir).collect()}
    assert got_ev == {k: v for k, v in ev.items() if v >= 10}
    import json
    pub = Q.alert_publish(spark, data_dir).collect()
    assert {(r.key, json.loads(r.value)["ts"], json.loads(r.value)["eventCount"]) for r in pub} == {
        (s, t, n) for (t, s), n in alerts.items()
    }


def test_offsets(spark, data_dir):
    store = pd.read_parquet(f"{data_dir}/event_store.parquet")
    msgs = pd.read_parquet(f"{data_dir}/health_messages.parquet")
    stored_max = store.groupby("partition")["offset"].max().to_dict()
    exp_resume = {p: stored_max.get(p, -1) + 1 for p in msgs["partition"].unique()}
    got = {r.partition: r.next_offset for r in Q.resume_offsets(spark, data_dir).collect()}
    assert got == exp_resume
    ends = msgs.groupby("partition")["offset"].max().to_dict()
    lag = {r.partition: (r.next_offset, r.end_offset, r.lag) for r in Q.partition_lag(spark, data_dir).collect()}
    assert lag == {p: (n, ends[p] + 1, ends[p] + 1 - n) for p, n in exp_resume.items()}
    resumed = {(r.partition, r.offset) for r in Q.topic_resume(spark, data_dir).collect()}
    assert resumed == {(p, o) for p, o in zip(msgs["partition"], msgs["offset"]) if o >= exp_resume[p]}
    latest = {r.partition: r.offset for r in Q.latest_per_partition(spark, data_dir).collect()}
    assert latest == stored_max
    gaps = set()
    for p, grp in store.groupby("partition"):
        have = set(grp["offset"])
        o, top = 0, max(have)
        while o <= top:
            if o not in have:
                s = o
                while o not in have:
                    o += 1
                gaps.add((p, s, o - 1, o - s))
            o += 1
    got_gaps = {(r.partition, r.first_missing, r.last_missing, r.missing) for r in Q.store_offset_gaps(spark, data_dir).collect()}
    assert got_gaps == gaps


def test_upsert_and_summaries(spark, data_dir):
    exp = _expected(data_dir)
    store = pd.read_parquet(f"{data_dir}/event_store.parquet")
    merged = Q.event_upsert(spark, data_dir).collect()
    keys = [(r.partition, r.offset) for r in merged]
    assert len(keys) == len(set(keys))
    expected_keys = set(zip(store["partition"], store["offset"])) | {k for k, v in exp.items() if v[0] is None}
    assert set(keys) == expected_keys
    summary = {r.source: (r.nominal, r.warning, r.critical) for r in Q.source_health_summary(spark, data_dir).collect()}
    c = defaultdict(lambda: [0, 0, 0])
    for reason, ev, _ in exp.values():
        if reason is None:
            c[ev["source"]][ev["health"]] += 1
    assert summary == {k: tuple(v) for k, v in c.items()}
    ids = defaultdict(int)
    for reason, ev, _ in exp.values():
        if reason is None:
            ids[ev["id"]] += 1
    dup = {r.id: r.copies for r in Q.duplicate_deliveries(spark, data_dir).collect()}
    assert dup == {i: n for i, n in ids.items() if n >= 2}


def test_encode_round_trip(spark, data_dir):
    encoded = Q.health_encode(spark, data_dir)
    as_messages = encoded.select(
        F.lit("t").alias("topic"), "partition", "offset", F.current_timestamp().alias("timestamp"),
        F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
    )
    back = H.stored_events(H.decode_health(as_messages)).orderBy("partition", "offset").collect()
    store = spark.read.parquet(f"{data_dir}/event_store.parquet").orderBy("partition", "offset").collect()
    assert [tuple(r) for r in back] == [(r.id, r.ts, r.partition, r.offset, r.source, r.client, r.health) for r in store]


@pytest.mark.parametrize(
    "value,reason",
    [
        ('{"id": 1, "ts": 5, "source": "r", "client": "c", "health": 3}', "domain"),
        ('{"id": 1, "ts": 5, "source": "r", "client": "c", "health": "2"}', "type"),
        ('{"id": 1, "ts": 5, "source": "r", "client": "c", "health": 0.5}', "type"),
        ('{"id": 1, "ts": 5, "source": "r", "client": "c"}', "missing"),
        ('{"id": 1, "ts": 5, "source": null, "client": "c", "health": 2}', "missing"),
        ('{"id": 1, "ts": 5, "source": "r", "cli', "malformed"),
        ('[]', "malformed"),
        ('{"id": 1, "ts": 5, "source": "r", "client": "c", "health": 2} x', "malformed"),
        ('', "empty"),
        (None, "empty"),
        ('{"fw": "1.2", "health": 2, "client": "c", "source": "r", "ts": 5, "id": 1}', None),
    ],
)
def test_health_reasons(spark, value, reason):
    df = spark.createDataFrame([("t", 0, 0, datetime(2026, 5, 4), value)], "topic string, partition int, offset bigint, timestamp timestamp, v string")
    msgs = df.withColumn("value", F.col("v").cast("binary")).drop("v")
    assert H.decode_health(msgs).first().reason == reason


def test_alert_episodes(spark):
    rows = [(datetime(2026, 5, 4, 0, 0, s), "r", 10 + s) for s in (5, 10, 15, 30)] + [(datetime(2026, 5, 4, 0, 0, 10), "q", 12)]
    alerts = spark.createDataFrame(rows, "ts timestamp, source string, event_count bigint")
    got = sorted((r.source, r.first_ts.second, r.last_ts.second, r.windows, r.events) for r in H.alert_episodes(alerts).collect())
    assert got == [("q", 10, 10, 1, 12), ("r", 5, 15, 3, 60), ("r", 30, 30, 1, 40)]


def test_level_names_and_codes(spark):
    df = spark.createDataFrame([(0, "nominal"), (1, "warning"), (2, "critical"), (7, "unknown")], "health int, name string")
    rows = df.select(H.level_name("health").alias("n"), H.level_code("name").alias("c")).collect()
    assert [(r.n, r.c) for r in rows] == [("nominal", 0), ("warning", 1), ("critical", 2), (None, None)]


def test_kafka_starting_offsets_from_resume(spark, sf01):
    import json

    from signalyard.streaming.common import kafka_starting_offsets

    text = kafka_starting_offsets(Q.resume_offsets(spark, sf01), "device-health")
    offsets = json.loads(text)["device-health"]
    assert {int(p): o for p, o in offsets.items()} == {r.partition: r.next_offset for r in Q.resume_offsets(spark, sf01).collect()}
