"""Posts dump: parsing, quarantine and tag analytics.

Input is a DataFrame of dump lines ``(line_no bigint, line string)``.  Parsing is a narrow,
map-only stage; every count is a ``groupBy`` whose partial aggregation runs map-side, so hot tags
(one tag may sit on a large share of questions) only ever ship one partial count per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.functions.tags import (
    integer_text,
    month_key,
    other_tags,
    parse_post_date,
    split_tags,
)
from signalyard.functions.xml import (
    attribute_names,
    attribute_values,
    attributes,
    decoded_values,
    is_single_element,
)
from signalyard.operators.ranking import global_rank, rank_in_groups, top_k, top_k_per_group
from signalyard.session import checkpoint_root

POST_COLUMNS = [
    "line_no",
    "id",
    "post_type_id",
    "parent_id",
    "creation_date",
    "score",
    "owner_user_id",
    "title",
    "body",
    "tags",
]

QUESTION = 1
ANSWER = 2


def _int_or_null(text: Column, type_name: str) -> Column:
    return F.when(integer_text(text), text.try_cast(type_name))


def _with_evaluated(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are worked out once per row, however often later steps use them.

    The one-element array is a barrier: a later filter cannot be pushed below it, which would
    repeat the regular expressions in the filter.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))


def parse_post_lines(lines: DataFrame, marker: str = "row", with_text: bool = True) -> DataFrame:
    """Parse every line containing ``marker`` into post fields plus a rejection ``reason``.

    ``reason`` is null for a valid line, else the first of ``malformed`` (not exactly one
    complete ``<row .../>`` element), ``bad_id``, ``bad_type`` or ``bad_date``.  Lines without
    the marker (headers, root tags, blank lines) are skipped before any parsing.  With
    ``with_text=False`` title and body are not decoded (they come back null), which saves the
    work for analytics that only need ids, dates and tags.  Lines of plain files have no ``line_no``; it is then null.
    """
    if "line_no" not in lines.columns:
        lines = lines.withColumn("line_no", F.lit(None).cast("bigint"))
    wanted = ["Id", "PostTypeId", "CreationDate", "ParentId", "Score", "OwnerUserId", "Tags"]
    if with_text:
        wanted += ["Title", "Body"]
    attrs = F.col("attrs")
    found = _with_evaluated(lines.where(F.col("line").contains(marker)), attrs=attributes(F.col("line")))
    found = _with_evaluated(
        found,
        well_formed=is_single_element(F.col("line"), attrs),
        names=attribute_names(attrs),
        values=attribute_values(attrs),
    )
    extracted = _with_evaluated(found, texts=decoded_values(F.col("names"), F.col("values"), wanted))
    text = {name: F.col("texts")[i] for i, name in enumerate(wanted)}
    post_id = _int_or_null(text["Id"], "bigint")
    post_type = _int_or_null(text["PostTypeId"], "int")
    created = parse_post_date(text["CreationDate"])
    reason = (
        F.when(~F.col("well_formed"), F.lit("malformed"))
        .when(post_id.isNull(), F.lit("bad_id"))
        .when(post_type.isNull(), F.lit("bad_type"))
        .when(created.isNull(), F.lit("bad_date"))
    )
    return extracted.select(
        "line_no",
        "line",
        reason.alias("reason"),
        post_id.alias("id"),
        post_type.alias("post_type_id"),
        _int_or_null(text["ParentId"], "bigint").alias("parent_id"),
        created.alias("creation_date"),
        _int_or_null(text["Score"], "int").alias("score"),
        _int_or_null(text["OwnerUserId"], "bigint").alias("owner_user_id"),
        text.get("Title", F.lit(None).cast("string")).alias("title"),
        text.get("Body", F.lit(None).cast("string")).alias("body"),
        split_tags(text["Tags"]).alias("tags"),
    )


def valid_posts(parsed: DataFrame) -> DataFrame:
    """The typed posts table: one row per valid line."""
    return parsed.where(F.col("reason").isNull()).select(*POST_COLUMNS)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Quarantine: ``line_no, reason, line`` for every candidate line that is not a valid post."""
    return parsed.where(F.col("reason").isNotNull()).select("line_no", "reason", "line")


def questions(posts: DataFrame) -> DataFrame:
    return posts.where(F.col("post_type_id") == QUESTION)


def topic_questions(posts: DataFrame, topic: str) -> DataFrame:
    """Questions whose tags hold ``topic`` exactly (case-sensitive, no prefix match)."""
    return questions(posts).where(F.array_contains("tags", topic))


def cotag_counts(posts: DataFrame, topic: str) -> DataFrame:
    """``tag, n``: tags beside ``topic`` on its questions, as a multiset difference.

    Only the first copy of the topic is removed from each question, so repeats (a second topic
    tag included) count again.
    """
    return (
        topic_questions(posts, topic)
        .select(F.explode(other_tags(F.col("tags"), topic)).alias("tag"))
        .groupBy("tag")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def cotag_ranking(posts: DataFrame, topic: str) -> DataFrame:
    """``tag, n, rank``: co-tags by count descending, then tag ascending by code points."""
    return global_rank(cotag_counts(posts, topic), [F.desc("n"), F.asc("tag")])


def cotag_top_k(posts: DataFrame, topic: str, k: int) -> DataFrame:
    """``rank, tag, n`` for the first ``k`` co-tags."""
    ranked = top_k(cotag_counts(posts, topic), [F.desc("n"), F.asc("tag")], k)
    return ranked.select("rank", "tag", "n")


def monthly_counts(posts: DataFrame, topic: str) -> DataFrame:
    """``month, n``: the topic's questions per ``yyyy-MM``; months without questions are absent."""
    return (
        topic_questions(posts, topic)
        .groupBy(month_key(F.col("creation_date")).alias("month"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def monthly_cotag_top_k(posts: DataFrame, topic: str, k: int) -> DataFrame:
    """``month, rank, tag, n``: each month's first ``k`` co-tags of the topic."""
    counts = (
        topic_questions(posts, topic)
        .select(
            month_key(F.col("creation_date")).alias("month"),
            F.explode(other_tags(F.col("tags"), topic)).alias("tag"),
        )
        .groupBy("month", "tag")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    ranked = top_k_per_group(counts, ["month"], [F.desc("n"), F.asc("tag")], k)
    return ranked.select("month", "rank", "tag", "n")


def topic_report(posts: DataFrame, topic: str) -> DataFrame:
    """``report, label, n, rank``: the question count, the co-tag ranking and the timeline."""
    total = topic_questions(posts, topic).agg(
        F.lit("questions").alias("report"),
        F.lit(topic).alias("label"),
        F.count(F.lit(1)).alias("n"),
        F.lit(1).alias("rank"),
    )
    cotags = cotag_ranking(posts, topic).select(
        F.lit("cotag").alias("report"), F.col("tag").alias("label"), "n", "rank"
    )
    months = global_rank(monthly_counts(posts, topic), [F.asc("month")]).select(
        F.lit("month").alias("report"), F.col("month").alias("label"), "n", "rank"
    )
    return total.unionByName(cotags).unionByName(months)


def tag_counts(posts: DataFrame) -> DataFrame:
    """``tag, n``: questions carrying each tag; a tag repeated on one question counts once."""
    return (
        questions(posts)
        .select(F.explode(F.array_distinct("tags")).alias("tag"))
        .groupBy("tag")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def _ordered_pairs(tags: Column) -> Column:
    distinct = F.array_sort(F.array_distinct(tags))
    return F.flatten(
        F.transform(
            distinct,
            lambda a, i: F.transform(
                F.slice(distinct, i + 2, F.greatest(F.size(distinct), F.lit(1))),
                lambda b: F.struct(a.alias("tag_a"), b.alias("tag_b")),
            ),
        )
    )


def tag_pair_counts(posts: DataFrame) -> DataFrame:
    """``tag_a, tag_b, n`` with ``tag_a < tag_b``: questions holding both tags.

    Each question contributes its own distinct pairs, which the output has to list anyway;
    partial aggregation merges them before the shuffle.
    """
    return (
        questions(posts)
        .where(F.size("tags") > 1)
        .select(F.inline(_ordered_pairs(F.col("tags"))))
        .groupBy("tag_a", "tag_b")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def tag_monthly_counts(posts: DataFrame) -> DataFrame:
    """``tag, month, n``: questions per tag and month, once per question."""
    return (
        questions(posts)
        .select(
            F.explode(F.array_distinct("tags")).alias("tag"),
            month_key(F.col("creation_date")).alias("month"),
        )
        .groupBy("tag", "month")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def topic_monthly_share(posts: DataFrame, topic: str) -> DataFrame:
    """``month, questions, topic_questions, share`` for months with at least one question."""
    return (
        questions(posts)
        .groupBy(month_key(F.col("creation_date")).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("questions"),
            F.count_if(F.array_contains("tags", topic)).alias("topic_questions"),
        )
        .withColumn("share", F.col("topic_questions") / F.col("questions"))
    )


def cotag_lift(posts: DataFrame, topic: str) -> DataFrame:
    """``tag, both, tag_questions, topic_questions, questions, lift`` for tags seen with ``topic``.

    ``both`` counts questions carrying the tag and the topic (once per question); ``lift`` is
    ``(both / topic_questions) / (tag_questions / questions)``: how much more often the tag
    appears on the topic's questions than on questions overall.  All inputs are aggregates, so
    the joins are between per-tag rows, never between posts.
    """
    qs = questions(posts).select(
        F.array_distinct("tags").alias("tags"), F.array_contains("tags", topic).alias("has_topic")
    )
    # One pass: each question adds a row per distinct tag plus one null-tag row, so the null
    # group carries the totals (all questions, topic questions) next to the per-tag counts.
    per_tag = (
        qs.select(F.explode(F.concat("tags", F.array(F.lit(None).cast("string")))).alias("tag"), "has_topic")
        .groupBy("tag")
        .agg(F.count(F.lit(1)).alias("tag_questions"), F.count_if("has_topic").alias("both"))
    )
    # The totals are scalar subqueries reading the null-tag row of the same aggregate (no filter,
    # so the aggregate's exchange is shared); they are substituted as values, with no join.
    null_row = F.col("tag").isNull()
    totals = per_tag.select(
        F.struct(
            F.max(F.when(null_row, F.col("tag_questions"))).alias("questions"),
            F.max(F.when(null_row, F.col("both"))).alias("topic_questions"),
        )
    ).scalar()
    questions_n, topic_n = totals.getField("questions"), totals.getField("topic_questions")
    return (
        per_tag.where(F.col("tag").isNotNull() & (F.col("tag") != topic) & (F.col("both") > 0))
        .select(
            "tag",
            "both",
            "tag_questions",
            topic_n.alias("topic_questions"),
            questions_n.alias("questions"),
        )
        .withColumn(
            "lift", (F.col("both") / F.col("topic_questions")) / (F.col("tag_questions") / F.col("questions"))
        )
    )


def topic_experts(posts: DataFrame, topic: str) -> DataFrame:
    """``owner_user_id, answers, questions, score`` of everyone who answered the topic's questions.

    Repeated posts count once, by their id: with the highest score that the person's copies have.
    """
    asked = topic_questions(posts, topic).select(F.col("id").alias("parent_id")).distinct()
    answers = posts.where((F.col("post_type_id") == ANSWER) & F.col("owner_user_id").isNotNull()).join(asked, "parent_id", "left_semi")
    # Counted per person and answer or question first, so that one person's many answers spread.
    scores = answers.groupBy("owner_user_id", "id").agg(F.max(F.coalesce("score", F.lit(0))).alias("score"))
    earned = scores.groupBy("owner_user_id").agg(F.count(F.lit(1)).alias("answers"), F.sum("score").alias("score"))
    parents = answers.select("owner_user_id", "parent_id").distinct().groupBy("owner_user_id").agg(F.count(F.lit(1)).alias("questions"))
    return earned.join(parents, "owner_user_id").select("owner_user_id", "answers", "questions", "score")


def topic_answer_times(posts: DataFrame, topic: str) -> DataFrame:
    """``month, questions, answered, answers, median_wait_s`` of the topic's questions.

    A question waits from its date to that of its earliest answer.  Posts that are equal in id, type,
    parent, date and tags count once.  The median is exact: waits are ranked within their month.
    """
    checkpoint_root(posts.sparkSession)
    is_question = (F.col("post_type_id") == QUESTION) & F.array_contains("tags", topic)
    is_answer = (F.col("post_type_id") == ANSWER) & F.col("parent_id").isNotNull()
    # Questions and answers are kept from one reading of the posts, and so are the waits for the counts and the ranks.
    distinct = posts.where(is_question | is_answer).select("id", "post_type_id", "parent_id", "creation_date", "tags").distinct().checkpoint()
    answers = distinct.where(F.col("post_type_id") == ANSWER)
    first = answers.groupBy(F.col("parent_id").alias("id")).agg(F.count(F.lit(1)).alias("answers"), F.min("creation_date").alias("first"))
    asked = topic_questions(distinct, topic).join(first, "id", "left")
    wait = F.unix_millis("first") - F.unix_millis("creation_date")
    waits = asked.select(month_key(F.col("creation_date")).alias("month"), "answers", wait.alias("wait")).checkpoint()
    months = waits.groupBy("month").agg(
        F.count(F.lit(1)).alias("questions"), F.count("wait").alias("answered"), F.coalesce(F.sum("answers"), F.lit(0)).alias("answers")
    )
    ranked = rank_in_groups(waits.where("wait is not null").select("month", "wait"), "month", [F.col("wait")])
    middle = F.col("rank").isin(F.expr("(answered + 1) div 2"), F.expr("answered div 2 + 1"))
    medians = ranked.join(months.select("month", "answered"), "month").where(middle).groupBy("month").agg((F.avg("wait") / 1000).alias("median_wait_s"))
    return months.join(medians, "month", "left")
