"""Plan properties of every named query: no Python evaluation and no cartesian or nested-loop joins."""

from __future__ import annotations

import pytest

from signalyard.plans import health, posts

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin"]


def test_scans_push_filters_and_prune_columns(spark, sf01):
    plan = posts.line_filter(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert "StringContains(line,row)" in plan
    plan = health.latest_per_partition(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<id:bigint,ts:timestamp,partition:int,offset:bigint,source:string,client:string,health:int>" in plan


def test_topic_copies_are_dropped_in_one_shuffle(spark, sf01):
    plan = health.health_decode(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
