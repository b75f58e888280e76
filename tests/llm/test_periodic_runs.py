"""Periodic runs against a comparison of every position with every other."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from signalyard.llm.periodic_runs import find_runs, periodic_runs


def by_comparing_all(words: list[bytes]) -> list[tuple[int, int, int]]:
    found, n = [], len(words)
    for period in range(1, n // 4 + 1):
        start = None
        for i in range(n - period + 1):
            same = i + period < n and words[i] == words[i + period]
            if same and start is None:
                start = i
            elif not same and start is not None:
                length = i + period - start
                smaller = any(words[start : start + length - p] == words[start + p : start + length] for p in range(1, period))
                if length >= max(6, 4 * period) and not smaller:
                    found.append((start, length, period))
                start = None
    return sorted(found)


def test_runs():
    for seed in range(1500):
        some, words = random.Random(seed), []
        while len(words) < seed % 60:
            words += some.choices([b"a", b"b", b"c"][: 1 + seed % 3], k=some.randint(1, 5)) * some.randint(1, 7)
        assert find_runs(words) == by_comparing_all(words)


def test_long_texts():
    assert find_runs([b"ha"] * 200_000) == [(0, 200_000, 1)]
    assert find_runs([b"%d" % (i % 3_000) for i in range(60_000)]) == [(0, 60_000, 3_000)]
    assert find_runs([b"%d" % i for i in range(60_000)]) == []


def test_columns(spark):
    texts = ["so la la la la la la\tdone", None, "", " \n", "a b\x0b" * 5 + "c", "one two"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string")
    rows = df.select("id", periodic_runs(F.col("text")).alias("found")).orderBy("id").collect()
    assert [[tuple(run) for run in r.found.runs] for r in rows] == [[(1, 6, 1)], [], [], [], [(0, 10, 2)], []]
    assert [r.found.collapsed for r in rows] == ["so la done", "", "", "", "a b c", "one two"]
    assert df.where("false").select(periodic_runs(F.col("text"))).count() == 0
