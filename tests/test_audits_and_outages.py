"""Outages, delays and the audit of the events store against plain-Python versions."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import groupby

from pyspark.sql import functions as F
from signalyard.operators import health as H
from signalyard.plans import health

EPOCH = datetime(1970, 1, 1)
MS = timedelta(milliseconds=1)


def outages_of(events):
    """(client, start, last, end, ms, reports) from (client, time, health) triples."""
    levels = defaultdict(dict)
    for client, at, level in events:
        levels[client][at] = max(level, levels[client].get(at, 0))
    found = set()
    for client, by_time in levels.items():
        at = 0
        times = sorted(by_time)
        for critical, run in groupby(times, lambda t: by_time[t] == 2):
            run = list(run)
            at += len(run)
            end = times[at] if at < len(times) else None
            if critical:
                found.add((client, run[0], run[-1], end, (end - run[0]) // MS if end else None, len(run)))
    return found


def test_device_outages(spark, data_dir):
    events = [(r.client, r.ts, r.health) for r in health.health_decode(spark, data_dir).collect()]
    got = health.device_outages(spark, data_dir).collect()
    assert {tuple(r) for r in got} == outages_of(events)
    assert len(got) == len({(r.client, r.start_ts) for r in got})


def test_outages_over_many_buckets(spark):
    # Levels in long and short runs, so that some fill whole buckets of 50 ms and some lie inside one.
    events = [(f"c{n % 3}", EPOCH + 7 * n * MS, 2 if (n * n // 97) % 3 else n % 2) for n in range(900)]
    df = spark.createDataFrame(events, "client string, ts timestamp, health int")
    expected = outages_of(events)
    for bucket_ms in (50, 1000, 3_600_000):
        assert {tuple(r) for r in H.outages(df, bucket_ms).collect()} == expected


def test_store_audit(spark, data_dir):
    def by_position(rows):
        return {(r.partition, r.offset): (r.id, r.ts, r.source, r.client, r.health) for r in rows}

    sent = by_position(health.health_decode(spark, data_dir).collect())
    kept = by_position(health._store(spark, data_dir).collect())
    top = {p: max(o for q, o in kept if q == p) for p, _ in kept}
    expected = defaultdict(Counter)
    for at in sent.keys() | kept.keys():
        if at not in sent:
            kind = "stray"
        elif at in kept:
            kind = "matched" if sent[at] == kept[at] else "altered"
        else:
            kind = "missing" if at[1] < top.get(at[0], -1) else "pending"
        expected[at[0]][kind] += 1
    got = {r.partition: r for r in health.store_audit(spark, data_dir).collect()}
    assert expected.keys() <= got.keys()
    for partition, row in got.items():
        assert row.asDict() == {"partition": partition} | {k: expected[partition][k] for k in ("matched", "altered", "stray", "missing", "pending")}


def test_audit_finds_each_kind(spark):
    columns = "partition int, offset long, id long, ts timestamp, source string, client string, health int"
    row = [EPOCH, "r", "c", 0]
    events = spark.createDataFrame([(0, o, o, *row) for o in (0, 1, 2, 5)] + [(1, 0, 0, *row)], columns)
    store = spark.createDataFrame([(0, 0, 0, *row), (0, 1, 9, *row), (0, 3, 3, *row)], columns)
    positions = H.audit_positions(events, store)
    assert {(r.partition, r.offset): r.kind for r in positions.collect()} == {
        (0, 0): "matched", (0, 1): "altered", (0, 2): "missing", (0, 3): "stray", (0, 5): "pending", (1, 0): "pending"
    }
    partitions = spark.createDataFrame([(0,), (1,), (2,)], "partition int")
    assert sorted(map(tuple, H.audit_summary(positions, partitions).collect())) == [(0, 1, 1, 1, 1, 1), (1, 0, 0, 0, 0, 1), (2, 0, 0, 0, 0, 0)]


def check_delays(rows, events):
    delays = defaultdict(list)
    for e in events:
        delays[e.source, e.timestamp.replace(minute=0, second=0, microsecond=0)].append((e.timestamp - e.ts) // MS)
    assert {(r.source, r.hour): r.messages for r in rows} == {k: len(v) for k, v in delays.items()}
    for r in rows:
        own = delays[r.source, r.hour]
        for share, value in ((0.5, r.p50_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)):
            assert sum(d < value for d in own) <= (share + 0.01) * len(own)
            assert sum(d <= value for d in own) >= (share - 0.01) * len(own)


def test_delivery_delays(spark, data_dir):
    events = H.valid_events(H.decode_health(health._messages(spark, data_dir))).collect()
    check_delays(health.delivery_delays(spark, data_dir).collect(), events)


def deliveries(spark, data_dir, name):
    rows = spark.read.parquet(f"{data_dir}/{name}.parquet").withColumn("timestamp", F.col("timestamp").cast("timestamp"))
    return rows, [rows.where(F.col("delivery") == d) for d in range(6)]
