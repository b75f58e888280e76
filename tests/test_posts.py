"""Posts and text queries against plain-Python versions, on the sample tables and on hand-made lines."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

import brute_posts as B
from signalyard.operators import posts as P
from signalyard.plans import posts as Q


def _lines(data_dir):
    return pd.read_parquet(f"{data_dir}/post_lines.parquet")


def _parsed(data_dir):
    df = _lines(data_dir)
    return B.parse_all(zip(df["line_no"], df["line"]))


def test_rejects_and_posts_cover_candidates(spark, data_dir):
    posts, rejects = _parsed(data_dir)
    got_rejects = {(r.line_no, r.reason) for r in Q.post_line_rejects(spark, data_dir).collect()}
    assert got_rejects == {(n, r) for n, r, _ in rejects}
    got = {r.line_no: r.asDict() for r in Q.post_ingest(spark, data_dir).collect()}
    assert set(got) == {p["line_no"] for p in posts}
    for p in posts:
        g = got[p["line_no"]]
        for key in ["id", "post_type_id", "parent_id", "creation_date", "score", "owner_user_id", "title", "body", "tags"]:
            assert g[key] == p[key], (p["line_no"], key, g[key], p[key])
    candidates = Q.line_filter(spark, data_dir).count()
    assert candidates == len(posts) + len(rejects)


def test_topic_report(spark, data_dir):
    posts, _ = _parsed(data_dir)
    rows = Q.topic_report(spark, data_dir).collect()
    cot = B.cotags(posts, Q.TOPIC)
    expected_cot = sorted(cot.items(), key=lambda kv: (-kv[1], kv[0]))
    got_cot = sorted((r.rank, r.label, r.n) for r in rows if r.report == "cotag")
    assert got_cot == [(i + 1, t, n) for i, (t, n) in enumerate(expected_cot)]
    mon = B.months(posts, Q.TOPIC)
    got_mon = sorted((r.rank, r.label, r.n) for r in rows if r.report == "month")
    assert got_mon == [(i + 1, m, mon[m]) for i, m in enumerate(sorted(mon))]
    total = [r for r in rows if r.report == "questions"]
    assert [(t.label, t.n, t.rank) for t in total] == [(Q.TOPIC, sum(mon.values()), 1)]


def test_top_k_and_monthly(spark, data_dir):
    posts, _ = _parsed(data_dir)
    cot = sorted(B.cotags(posts, Q.TOPIC).items(), key=lambda kv: (-kv[1], kv[0]))[: Q.TOP_K]
    got = sorted((r.rank, r.tag, r.n) for r in Q.cotag_top_k(spark, data_dir).collect())
    assert got == [(i + 1, t, n) for i, (t, n) in enumerate(cot)]
    monthly = Q.monthly_cotag_top_k(spark, data_dir).collect()
    by_month = {}
    for p in B.questions(posts):
        if Q.TOPIC in p["tags"]:
            tags = list(p["tags"])
            tags.remove(Q.TOPIC)
            m = p["creation_date"].strftime("%Y-%m")
            for t in tags:
                by_month.setdefault(m, {}).setdefault(t, 0)
                by_month[m][t] += 1
    expected = set()
    for m, c in by_month.items():
        for i, (t, n) in enumerate(sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[: Q.MONTHLY_TOP_K]):
            expected.add((m, i + 1, t, n))
    assert {(r.month, r.rank, r.tag, r.n) for r in monthly} == expected


def test_tag_tables(spark, data_dir):
    posts, _ = _parsed(data_dir)
    assert {(r.tag, r.n) for r in Q.tag_counts(spark, data_dir).collect()} == set(B.tag_counts(posts).items())
    assert {((r.tag_a, r.tag_b), r.n) for r in Q.tag_pair_counts(spark, data_dir).collect()} == set(
        B.pair_counts(posts).items()
    )
    tm = {}
    for p in B.questions(posts):
        for t in set(p["tags"]):
            key = (t, p["creation_date"].strftime("%Y-%m"))
            tm[key] = tm.get(key, 0) + 1
    assert {((r.tag, r.month), r.n) for r in Q.tag_monthly_counts(spark, data_dir).collect()} == set(tm.items())
    share = {r.month: (r.questions, r.topic_questions) for r in Q.topic_monthly_share(spark, data_dir).collect()}
    exp = {}
    for p in B.questions(posts):
        m = p["creation_date"].strftime("%Y-%m")
        q, t = exp.get(m, (0, 0))
        exp[m] = (q + 1, t + (Q.TOPIC in p["tags"]))
    assert share == exp


def test_sampling_is_repeatable_and_bounded(spark, data_dir):
    a = {r.line_no for r in Q.line_sample(spark, data_dir).collect()}
    b = {r.line_no for r in Q.line_sample(spark, data_dir).repartition(3).collect()}
    assert a == b
    n = len(_lines(data_dir))
    f = Q.SAMPLE_FRACTION
    assert abs(len(a) - f * n) <= 5 * (n * f * (1 - f)) ** 0.5 + 5
    posts, _ = _parsed(data_dir)
    true_cot = B.cotags(posts, Q.TOPIC)
    for r in Q.sampled_cotag_ranking(spark, data_dir).collect():
        assert r.tag in true_cot
        assert abs(r.est_n * f - round(r.est_n * f)) < 1e-9
    true_months = B.months(posts, Q.TOPIC)
    for r in Q.sampled_monthly_counts(spark, data_dir).collect():
        assert r.month in true_months


def test_text_jobs(spark, data_dir):
    doc = pd.read_parquet(f"{data_dir}/doc_lines.parquet")
    assert {(r.word, r.n) for r in Q.word_count(spark, data_dir).collect()} == set(B.word_counts(doc["line"]).items())
    got = {r.substring: r.n for r in Q.line_match_counts(spark, data_dir).collect()}
    assert got == {s: int(doc["line"].str.contains(s, regex=False).sum()) for s in Q.MATCH_SUBSTRINGS}


@pytest.mark.parametrize(
    "tags,expected",
    [("", []), ("<a>", ["a"]), ("<a><b>", ["a", "b"]), ("<>", []), ("<a><a><B>", ["a", "a", "B"])],
)
def test_split_tags(spark, tags, expected):
    from signalyard.functions.tags import split_tags

    got = spark.createDataFrame([(tags,)], "t string").select(split_tags(F.col("t")).alias("x")).first().x
    assert got == expected


def test_cotags_are_a_multiset_difference(spark):
    rows = [
        (1, '<row Id="1" PostTypeId="1" CreationDate="2014-03-01T00:00:00.000" Tags="&lt;s&gt;&lt;j&gt;&lt;s&gt;&lt;j&gt;" />'),
        (2, '<row Id="2" PostTypeId="1" CreationDate="2014-03-01T00:00:00.000" Tags="&lt;s&gt;" />'),
        (3, '<row Id="3" PostTypeId="1" CreationDate="2014-03-01T00:00:00.000" Tags="&lt;s-2&gt;&lt;j&gt;" />'),
        (4, '<row Id="4" PostTypeId="2" CreationDate="2014-03-01T00:00:00.000" Tags="&lt;s&gt;&lt;x&gt;" />'),
    ]
    lines = spark.createDataFrame(rows, "line_no bigint, line string")
    posts = P.valid_posts(P.parse_post_lines(lines))
    got = {(r.tag, r.n) for r in P.cotag_counts(posts, "s").collect()}
    assert got == {("j", 2), ("s", 1)}


def test_odd_lines_get_reasons(spark):
    rows = [
        (0, '<?xml version="1.0" encoding="utf-8"?>'),
        (1, '  <row Id="1" PostTypeId="1" CreationDate="2014-03-01T00:00:00.000" Body="x'),
        (2, '<row Id="2" CreationDate="2014-03-01T00:00:00.000" />'),
        (3, '<row Id="3" PostTypeId="1.0" CreationDate="2014-03-01T00:00:00.000" />'),
        (4, '<row Id="4" PostTypeId="1" CreationDate="2014-13-01T00:00:00.000" />'),
        (5, '<row Id="5" PostTypeId="1" CreationDate="2014-02-30T00:00:00.000" />'),
        (6, '<row Id="6" PostTypeId="1" CreationDate="2014-02-03 00:00:00.000" />'),
        (7, '<row Id="7" PostTypeId="1" CreationDate="2014-02-03T00:00:00" />'),
        (8, '<row Id="8" PostTypeId="1" CreationDate="2014-02-03T00:00:00.000" />ow'),
        (9, '<row Id="q" PostTypeId="1" CreationDate="2014-02-03T00:00:00.000" />'),
        (10, '  <!-- rows exported -->'),
        (11, '<row Id="11" PostTypeId="1" CreationDate="2014-02-03T00:00:00.000" Title="a &amp; b &#x1F600; &#65;" />  '),
    ]
    lines = spark.createDataFrame(rows, "line_no bigint, line string")
    parsed = P.parse_post_lines(lines)
    reasons = {r.line_no: r.reason for r in parsed.collect()}
    assert reasons == {
        1: "malformed", 2: "bad_type", 3: "bad_type", 4: "bad_date", 5: "bad_date", 6: "bad_date",
        7: "bad_date", 8: "malformed", 9: "bad_id", 10: "malformed", 11: None,
    }
    title = P.valid_posts(parsed).first().title
    assert title == "a & b \U0001F600 A"


def test_cotag_lift(spark, data_dir):
    posts, _ = _parsed(data_dir)
    qs = [set(p["tags"]) for p in B.questions(posts)]
    total = len(qs)
    topic_n = sum(Q.TOPIC in t for t in qs)
    got = {r.tag: (r.both, r.tag_questions, r.lift) for r in Q.cotag_lift(spark, data_dir).collect()}
    expected = {}
    for tag in {t for q in qs if Q.TOPIC in q for t in q if t != Q.TOPIC}:
        both = sum(Q.TOPIC in q and tag in q for q in qs)
        tag_n = sum(tag in q for q in qs)
        expected[tag] = (both, tag_n, (both / topic_n) / (tag_n / total))
    assert set(got) == set(expected)
    for tag, (both, tag_n, lift) in expected.items():
        assert got[tag][:2] == (both, tag_n)
        assert abs(got[tag][2] - lift) < 1e-9


def test_read_lines_keeps_every_line(spark, tmp_path):
    from signalyard.sources.text_files import read_lines

    (tmp_path / "a.txt").write_text("x  y\n\n\tz \n")
    rows = read_lines(spark, str(tmp_path)).collect()
    assert [r.line for r in rows] == ["x  y", "", "\tz "]
    assert all(r.path.endswith("a.txt") for r in rows)


def test_invalid_character_references_are_malformed_not_fatal(spark):
    refs = ["&#xD800;", "&#x110000;", "&#0;", "&#99999999999;", "&#x0000041;", "&#x1F600;"]
    rows = [(i, f'<row Id="{i}" PostTypeId="1" CreationDate="2014-03-01T10:00:00.000" Title="a {r} b" />') for i, r in enumerate(refs)]
    parsed = {r.line_no: (r.reason, r.title) for r in P.parse_post_lines(spark.createDataFrame(rows, "line_no bigint, line string")).collect()}
    assert [parsed[i][0] for i in range(4)] == ["malformed"] * 4
    assert parsed[4] == (None, "a A b")
    assert parsed[5] == (None, "a \U0001F600 b")


def test_attributes_are_read_by_their_place_in_the_element(spark):
    # Made-up lines: attribute text inside values, single quotes, a repeated name, a missing space.
    head = 'PostTypeId="1" CreationDate="2014-03-01T10:00:00.000"'
    rows = [
        (1, f'<row Id="1" {head} Body="see Tags=" Tags="&lt;scala&gt;" />'),
        (2, f'<row Id="2" {head} Body="set Title=" Title="real"/>'),
        (3, f"<row Id='3' {head} Title = 'say \"hi\" Id=9' />"),
        (4, f'<row Id="4" Id="5" {head} />'),
        (5, f'<row Id="5"{head} />'),
        (6, f'<rows Id="6" {head} />'),
        (7, f'<row Id="7" {head} Title="a\tb &amp;lt; &#38;lt; &#xA;" Tags="&lt;a&lt;b&gt;" />'),
    ]
    parsed = P.parse_post_lines(spark.createDataFrame(rows, "line_no bigint, line string")).collect()
    assert {r.line_no: (r.reason, r.id, r.title, r.tags) for r in parsed if r.reason is None} == {
        1: (None, 1, None, ["scala"]),
        2: (None, 2, "real", []),
        3: (None, 3, 'say "hi" Id=9', []),
        7: (None, 7, "a b &lt; &lt; \n", ["a<b"]),
    }
    assert {r.line_no for r in parsed if r.reason == "malformed"} == {4, 5, 6}
