"""Hourly ranks, silences, answers and dump files against plain-Python versions."""

from __future__ import annotations

import os
from collections import defaultdict
from datetime import datetime, timedelta
from statistics import median

import brute_activity
import brute_posts
from pyspark.sql import functions as F

from signalyard.operators import posts as P
from signalyard.operators.health import longest_silence
from signalyard.operators.ranking import rank_in_groups
from signalyard.plans import activity, health, posts
from signalyard.sources.text_files import read_lines

TOPIC = posts.TOPIC


def test_ranks_of_groups_spread_over_tasks(spark):
    rows = [("a" if n % 9 else "b", n * 7919 % 1009) for n in range(3000)]
    df = spark.createDataFrame([(g, v, i) for i, (g, v) in enumerate(rows)], "g string, v long, i long")
    got = rank_in_groups(df, "g", [F.desc("v"), F.asc("i")]).collect()
    for group in "ab":
        order = sorted((-r.v, r.i, r.rank) for r in got if r.g == group)
        assert [rank for _, _, rank in order] == list(range(1, len(order) + 1))
    assert len(got) == 3000


def test_trending_repositories(spark, data_dir):
    people, ids = defaultdict(set), defaultdict(set)
    for e in brute_activity.events(data_dir)[0]:
        hour = datetime(1970, 1, 1) + timedelta(hours=e["ms"] // 3_600_000)
        people[hour, e["repoName"]].add(e["userId"])
        ids[hour, e["repoName"]].add(e["id"])
    rank, placed = {}, defaultdict(int)
    for hour, repo in sorted(people, key=lambda k: (k[0], -len(people[k]), -len(ids[k]), k[1])):
        placed[hour] += 1
        rank[hour, repo] = placed[hour]
    got = {(r.hour, r.repo_name): tuple(r)[2:] for r in activity.trending_repositories(spark, data_dir).collect()}
    assert got == {
        (hour, repo): (len(people[hour, repo]), len(ids[hour, repo]), n, rank.get((hour - timedelta(hours=1), repo))) for (hour, repo), n in rank.items()
    }


def test_client_silence(spark, data_dir):
    times = defaultdict(set)
    for r in health.health_decode(spark, data_dir).collect():
        times[r.client].add(r.ts)
    expected = {}
    for client, at in times.items():
        at = sorted(at)
        start, end = max(zip(at, at[1:]), key=lambda p: (p[1] - p[0], -p[0].timestamp()), default=(None, None))
        expected[client] = (at[-1], start, end, (end - start) // timedelta(milliseconds=1) if end else None)
    assert {r.client: tuple(r)[1:] for r in health.client_silence(spark, data_dir).collect()} == expected


def test_silence_over_and_within_buckets(spark):
    start = datetime(2026, 5, 4)
    rows = [("c", start + timedelta(milliseconds=m)) for m in (0, 0, 5, 30, 55, 58)] + [("once", start)]
    df = spark.createDataFrame(rows, "client string, ts timestamp")
    for bucket in (1, 10, 1000):
        got = {r.client: tuple(r)[1:] for r in longest_silence(df, bucket).collect()}
        assert got["c"] == (start + timedelta(milliseconds=58), start + timedelta(milliseconds=5), start + timedelta(milliseconds=30), 25)
        assert got["once"] == (start, None, None, None)


def _posts(spark, data_dir):
    rows = spark.read.parquet(f"{data_dir}/post_lines.parquet").select("line_no", "line").collect()
    return brute_posts.parse_all([tuple(r) for r in rows])[0]


def test_topic_experts(spark, data_dir):
    found = _posts(spark, data_dir)
    asked = {p["id"] for p in found if p["post_type_id"] == 1 and TOPIC in p["tags"]}
    scores, parents = defaultdict(dict), defaultdict(set)
    for p in found:
        if p["post_type_id"] == 2 and p["parent_id"] in asked and p["owner_user_id"] is not None:
            score, best = p["score"] or 0, scores[p["owner_user_id"]]
            best[p["id"]] = max(score, best.get(p["id"], score))
            parents[p["owner_user_id"]].add(p["parent_id"])
    got = {r.owner_user_id: tuple(r)[1:] for r in posts.topic_experts(spark, data_dir).collect()}
    assert got == {owner: (len(best), len(parents[owner]), sum(best.values())) for owner, best in scores.items()}


def test_answer_times_from_files(spark, data_dir, tmp_path):
    folder = str(tmp_path / "dump")
    spark.read.parquet(f"{data_dir}/post_lines.parquet").select("line").repartition(3).write.text(folder)
    distinct = {(p["id"], p["post_type_id"], p["parent_id"], p["creation_date"], tuple(p["tags"])) for p in _posts(spark, data_dir)}
    answers = defaultdict(list)
    for _, kind, parent, date, _ in distinct:
        if kind == 2:
            answers[parent].append(date)
    months = defaultdict(list)
    for post_id, kind, _, date, tags in distinct:
        if kind == 1 and TOPIC in tags:
            months[date.strftime("%Y-%m")].append((answers[post_id], date))
    got = {r.month: tuple(r)[1:] for r in posts.run_answer_times(spark, folder).collect()}
    assert got.keys() == months.keys()
    for month, asked in months.items():
        waits = [(min(found) - date) / timedelta(seconds=1) for found, date in asked if found]
        assert got[month][:3] == (len(asked), len(waits), sum(len(found) for found, _ in asked))
        assert got[month][3] is None if not waits else abs(got[month][3] - median(waits)) < 1e-6


def test_answer_times_read_each_post_once(spark):
    # Made-up posts: question 1 comes twice and has two answers, 2 has none, and 3 is on another topic; the last rows are odd.
    at = [datetime(2012, 3, 4, 5, minute) for minute in range(10)]
    asked = [(1, 1, None, at[0], [TOPIC]), (1, 1, None, at[0], [TOPIC]), (2, 1, None, at[1], [TOPIC]), (3, 1, None, at[2], ["jvm"])]
    given = [(4, 2, 1, at[5], []), (5, 2, 1, at[3], []), (5, 2, 1, at[3], []), (6, 2, 3, at[4], [])]
    odd = [(None, 1, None, at[6], [TOPIC]), (7, 2, None, at[7], []), (8, None, 1, at[8], [TOPIC]), (9, 1, None, at[9], None)]
    rows = spark.createDataFrame(asked + given + odd, "id long, post_type_id int, parent_id long, creation_date timestamp, tags array<string>")
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    got = P.topic_answer_times(rows.mapInArrow(counted, rows.schema), TOPIC).collect()
    assert [tuple(r) for r in got] == [("2012-03", 3, 1, 2, 180.0)]
    assert read.value == rows.count()


def test_topic_report_from_a_dump_file(spark, tmp_path):
    # A made-up dump of a few lines.
    row = '<row Id="{}" PostTypeId="1" CreationDate="2012-0{}-04T05:06:07.089" Tags="&lt;scala&gt;&lt;{}&gt;" größe="1" />'
    lines = ['<?xml version="1.0"?>', "<posts>", row.format(1, 3, "jvm"), row.format(2, 1, "jvm"), row.format(3, 1, "akka"), row.format("5&#10;", 1, "x"), "<row Id=", "</posts>"]
    (tmp_path / "Posts.xml").write_text("\r\n".join(lines), encoding="utf-8")
    out = str(tmp_path / "out")
    report = posts.run_topic_report(read_lines(spark, str(tmp_path / "Posts.xml")), out)
    assert {tuple(r) for r in report.collect()} == {
        ("questions", "scala", 3, 1), ("cotag", "jvm", 2, 1), ("cotag", "akka", 1, 2), ("month", "2012-01", 2, 1), ("month", "2012-03", 1, 2),
    }

    def text(name: str) -> list[str]:
        parts = sorted(f for f in os.listdir(f"{out}/{name}") if f.endswith(".txt"))
        return [line for part in parts for line in open(f"{out}/{name}/{part}", encoding="utf-8").read().splitlines()]

    assert text("cotags") == ["(2,jvm)", "(1,akka)"] and text("months") == ["(2012-01,2)", "(2012-03,1)"]
    assert sorted(r.reason for r in spark.read.parquet(f"{out}/rejects").collect()) == ["bad_id", "malformed"]


def test_rejects_after_the_restart(spark, data_dir):
    resume = {r.partition: r.next_offset for r in health.resume_offsets(spark, data_dir).collect()}
    expected = {tuple(r) for r in health.health_rejects(spark, data_dir).collect() if r.offset >= resume[r.partition]}
    got = [tuple(r) for r in health.ingest_rejects(spark, data_dir).collect()]
    assert set(got) == expected and len(got) == len(expected)


def test_resume_offsets_reach_the_scan(spark, sf01):
    plan = health.topic_resume(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(offset," in plan.split("PushedFilters")[1]
