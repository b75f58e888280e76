"""Text after the JSON value makes a message or page invalid (all values here are made up for the test)."""

from __future__ import annotations

import datetime

import pytest

from signalyard.operators import health

HEALTH = '{"id": 1, "ts": 5, "source": "r", "client": "c", "health": 2}'
EVENT = '{"id": "12", "type": "T", "created_at": "2026-05-04T00:00:00Z", "actor": {"id": 1, "login": "a", "avatar_url": "u"}, "repo": {"id": 2, "name": "o/n"}}'


@pytest.mark.parametrize("tail", ["", " \n", HEALTH, " junk}", "\n{}", ', "x": 1', "], [1", '}, "v": {'])
def test_text_after_a_message(spark, tail):
    row = (None, (HEALTH + tail).encode(), "t", 0, 0, datetime.datetime(2026, 5, 4))
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    decoded = health.decode_health(spark.createDataFrame([row], schema)).first()
    assert decoded.reason == (None if not tail.strip() else "malformed")
