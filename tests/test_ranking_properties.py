"""Distributed ranking equals a plain sort, with heavy ties and many partitions."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from signalyard.operators.ranking import global_rank, top_k


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    counts=st.lists(st.integers(min_value=1, max_value=4), min_size=1, max_size=300),
    k=st.integers(min_value=1, max_value=50),
)
def test_global_rank_and_top_k_match_sorting(spark, counts, k):
    rows = [(f"t{i:04d}", n) for i, n in enumerate(counts)]
    df = spark.createDataFrame(rows, "tag string, n bigint").repartition(5)
    order = [F.desc("n"), F.asc("tag")]
    expected = [(i + 1, t, n) for i, (t, n) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])))]
    got = sorted((r["rank"], r.tag, r.n) for r in global_rank(df, order).collect())
    assert got == expected
    got_k = sorted((r["rank"], r.tag, r.n) for r in top_k(df, order, k).collect())
    assert got_k == expected[:k]


def test_global_rank_with_a_column_outside_the_order(spark):
    n = 20_000
    df = spark.range(n).select(
        (F.col("id") * 7919 % n).alias("key"), F.repeat(F.col("id").cast("string"), 5).alias("extra")
    ).repartition(7)
    assert global_rank(df, [F.asc("key")]).where(F.col("rank") != F.col("key") + 1).count() == 0
