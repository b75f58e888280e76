"""Property tests: the JSON and XML parsers against Python's own readers on generated input."""

from __future__ import annotations

import json
from datetime import datetime
from xml.sax.saxutils import quoteattr

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import brute_health as BH
import brute_posts as BP
from signalyard.operators import health as H
from signalyard.operators import posts as P

SCALARS = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(min_value=-(2**70), max_value=2**70),
    st.floats(allow_nan=False, allow_infinity=False),
    st.text(max_size=6),
    st.lists(st.integers(), max_size=2),
)
FIELDS = ["id", "ts", "source", "client", "health"]


@st.composite
def health_payloads(draw):
    obj = {}
    for name in FIELDS:
        if draw(st.booleans()) or draw(st.booleans()):
            if name in ("id", "ts"):
                obj[name] = draw(st.one_of(st.integers(min_value=0, max_value=2**40), SCALARS))
            elif name == "health":
                obj[name] = draw(st.one_of(st.integers(min_value=-1, max_value=3), SCALARS))
            else:
                obj[name] = draw(st.one_of(st.text(max_size=8), SCALARS))
    if draw(st.booleans()):
        obj["fw"] = draw(SCALARS)
    text = json.dumps(obj, ensure_ascii=draw(st.booleans()))
    cut = draw(st.sampled_from(["none", "none", "truncate", "junk", "array"]))
    if cut == "truncate":
        text = text[: draw(st.integers(min_value=0, max_value=max(0, len(text) - 1)))]
    elif cut == "junk":
        text = text + " x"
    elif cut == "array":
        text = "[" + text + "]"
    return text


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(payloads=st.lists(health_payloads(), min_size=1, max_size=25))
def test_health_decoding_matches_json_module(spark, payloads):
    # Made-up messages for the test.
    rows = [("t", 0, i, datetime(2026, 5, 4), p) for i, p in enumerate(payloads)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, timestamp timestamp, v string")
    msgs = df.select("topic", "partition", "offset", "timestamp", F.col("v").cast("binary").alias("value"))
    decoded = H.decode_health(msgs).select("offset", "reason", "id", "source", "client", "health")
    got = {r.offset: (r.reason, r.id, r.source, r.client, r.health) for r in decoded.collect()}
    for i, p in enumerate(payloads):
        reason, event = BH.decode(p.encode("utf-8"))
        if reason:
            assert got[i][0] == reason, p
        else:
            assert got[i] == (None, event["id"], event["source"], event["client"], event["health"]), p


ATTR_TEXT = st.text(alphabet=st.characters(blacklist_categories=("Cs", "Cc")), max_size=12)


@st.composite
def post_lines(draw):
    attrs = []
    if draw(st.booleans()) or draw(st.booleans()):
        attrs.append(("Id", draw(st.sampled_from(["7", "-3", "x", "", "1.0", "99999999999999999999"]))))
    if draw(st.booleans()) or draw(st.booleans()):
        attrs.append(("PostTypeId", draw(st.sampled_from(["1", "2", "q", "", "+1"]))))
    if draw(st.booleans()) or draw(st.booleans()):
        attrs.append(("CreationDate", draw(st.sampled_from(
            ["2014-03-01T10:00:00.000", "2014-13-01T00:00:00.000", "2014-02-30T00:00:00.000", "2014-03-01 10:00:00.000", ""]))))
    if draw(st.booleans()):
        attrs.append(("Title", draw(ATTR_TEXT)))
    if draw(st.booleans()):
        tags = draw(st.lists(st.sampled_from(["s", "j", "S", "s-2", ""]), max_size=4))
        attrs.append(("Tags", "".join(f"<{t}>" for t in tags)))
    line = "  <row" + "".join(f" {k}={quoteattr(v, {chr(10): '&#xA;', chr(9): '&#x9;'})}" for k, v in attrs) + " />"
    damage = draw(st.sampled_from(["none", "none", "none", "truncate", "junk", "comment"]))
    if damage == "truncate":
        line = line[: draw(st.integers(min_value=5, max_value=max(5, len(line) - 1)))]
    elif damage == "junk":
        line = line + "ow"
    elif damage == "comment":
        line = "  <!-- row -->"
    return line


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(lines=st.lists(post_lines(), min_size=1, max_size=25))
def test_post_parsing_matches_elementtree(spark, lines):
    # Made-up dump lines for the test.
    rows = list(enumerate(lines))
    df = spark.createDataFrame(rows, "line_no bigint, line string")
    parsed = {r.line_no: r for r in P.parse_post_lines(df).collect()}
    for n, line in rows:
        if "row" not in line:
            assert n not in parsed
            continue
        reason, post = BP.parse_line(line)
        got = parsed[n]
        assert got.reason == reason, line
        if reason is None:
            assert (got.id, got.post_type_id, got.title, list(got.tags)) == (post["id"], post["post_type_id"], post["title"], post["tags"]), line
