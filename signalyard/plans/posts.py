"""Named queries over a posts dump (``post_lines``) and text files (``doc_lines``).

Each query takes ``(spark, data_dir)``, reads the tables it needs from the folder and returns a
DataFrame.  Jobs whose purpose includes writing (the posts table, quarantine, text reports) write
under a fresh folder in the session's checkpoint root and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.operators import posts as P
from signalyard.operators import text as T
from signalyard.operators.ranking import global_rank
from signalyard.operators.sampling import bernoulli_sample
from signalyard.session import new_work_dir
from signalyard.sources.sinks import write_table, write_tuple_lines
from signalyard.sources.text_files import read_lines
from signalyard.sources.tables import DOC_LINES, POST_LINES, read_table

TOPIC = "scala"
TOP_K = 100
MONTHLY_TOP_K = 10
SAMPLE_FRACTION = 0.1
SAMPLE_SEED = 7
ROW_MARKER = "row"
MATCH_SUBSTRINGS = ["a", "b"]


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, POST_LINES).select("line_no", "line")


def _posts(lines: DataFrame) -> DataFrame:
    """Valid posts without title and body, which the tag jobs do not use."""
    return P.valid_posts(P.parse_post_lines(lines, ROW_MARKER, with_text=False))


def run_post_ingest(lines: DataFrame, out_dir: str, marker: str = ROW_MARKER) -> tuple[str, str]:
    """Parse a dump once, write the posts table and the quarantine; return both paths."""
    parsed = P.parse_post_lines(lines, marker).persist(StorageLevel.MEMORY_AND_DISK)
    posts_path, rejects_path = f"{out_dir}/posts", f"{out_dir}/rejects"
    try:
        write_table(P.valid_posts(parsed), posts_path, mode="errorifexists")
        write_table(P.rejected_lines(parsed), rejects_path, mode="errorifexists")
    finally:
        parsed.unpersist()
    return posts_path, rejects_path


def post_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed posts table, written with its quarantine and read back."""
    posts_path, _ = run_post_ingest(_lines(spark, data_dir), new_work_dir(spark, "post_ingest"))
    return spark.read.parquet(posts_path)


def post_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate dump lines that are not valid posts, with the first failing check."""
    return P.rejected_lines(P.parse_post_lines(_lines(spark, data_dir), ROW_MARKER, with_text=False))


def line_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dump lines containing the row marker: the cheap test ahead of parsing."""
    return T.line_filter(_lines(spark, data_dir), ROW_MARKER)


def run_topic_report(lines: DataFrame, out_dir: str, topic: str = TOPIC) -> DataFrame:
    """The whole posts job: parse once, quarantine bad lines, build and write the reports.

    Writes ``rejects`` (Parquet), ``cotags`` as ``(n,tag)`` lines in rank order and ``months``
    as ``(month,n)`` lines in month order; returns the report table (also written, as ``report``).
    """
    parsed = P.parse_post_lines(lines, ROW_MARKER, with_text=False)
    rejected = F.col("reason").isNotNull()
    is_topic_question = (F.col("post_type_id") == P.QUESTION) & F.array_contains("tags", topic)
    # Kept for the several results: rejected lines with their text, topic questions without it.
    kept = parsed.where(rejected | is_topic_question).withColumn("line", F.when(rejected, F.col("line"))).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        write_table(P.rejected_lines(kept), f"{out_dir}/rejects", mode="errorifexists")
        write_table(P.topic_report(P.valid_posts(kept), topic), f"{out_dir}/report", mode="errorifexists")
    finally:
        kept.unpersist()
    spark = lines.sparkSession
    report = spark.read.parquet(f"{out_dir}/report")
    cotags = report.where(F.col("report") == "cotag")
    write_tuple_lines(cotags, F.col("n"), F.col("label"), [F.col("rank")], f"{out_dir}/cotags")
    months = report.where(F.col("report") == "month")
    write_tuple_lines(months, F.col("label"), F.col("n"), [F.col("rank")], f"{out_dir}/months")
    return report


def topic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question count, co-tag ranking and monthly timeline of the topic, with reports written."""
    return run_topic_report(_lines(spark, data_dir), new_work_dir(spark, "topic_report"))


def cotag_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """The k tags seen most often beside the topic tag."""
    return P.cotag_top_k(_posts(_lines(spark, data_dir)), TOPIC, TOP_K)


def monthly_cotag_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's k most frequent co-tags of the topic."""
    return P.monthly_cotag_top_k(_posts(_lines(spark, data_dir)), TOPIC, MONTHLY_TOP_K)


def tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Questions per tag over the whole dump."""
    return P.tag_counts(_posts(_lines(spark, data_dir)))


def tag_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Questions per unordered pair of distinct tags."""
    return P.tag_pair_counts(_posts(_lines(spark, data_dir)))


def tag_monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Questions per tag and month."""
    return P.tag_monthly_counts(_posts(_lines(spark, data_dir)))


def topic_monthly_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic's share of each month's questions."""
    return P.topic_monthly_share(_posts(_lines(spark, data_dir)), TOPIC)


def topic_experts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The people who answer the topic's questions, with their answers, questions and score."""
    return P.topic_experts(_posts(_lines(spark, data_dir)), TOPIC)


def run_answer_times(spark: SparkSession, paths: str | list[str], topic: str = TOPIC) -> DataFrame:
    """Per month, how many of the topic's questions get answers and how long the first one takes, from dump files."""
    return P.topic_answer_times(_posts(read_lines(spark, paths)), topic)


def cotag_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much more often each tag sits on the topic's questions than on questions overall."""
    return P.cotag_lift(_posts(_lines(spark, data_dir)), TOPIC)


def _sampled_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return bernoulli_sample(_lines(spark, data_dir), "line_no", SAMPLE_FRACTION, SAMPLE_SEED)


def line_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A repeatable sample of about a tenth of the dump lines."""
    return _sampled_lines(spark, data_dir)


def _sampled_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _posts(_sampled_lines(spark, data_dir))


def sampled_cotag_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic's co-tag ranking estimated from a tenth of the lines."""
    est = P.cotag_counts(_sampled_posts(spark, data_dir), TOPIC).select(
        "tag", (F.col("n") / F.lit(SAMPLE_FRACTION)).alias("est_n")
    )
    return global_rank(est, [F.desc("est_n"), F.asc("tag")]).select("tag", "est_n", "rank")


def sampled_monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic's questions per month estimated from a tenth of the lines."""
    return P.monthly_counts(_sampled_posts(spark, data_dir), TOPIC).select(
        "month", (F.col("n") / F.lit(SAMPLE_FRACTION)).alias("est_n")
    )


def _doc_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, DOC_LINES).select("line")


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of the text files, split on single spaces."""
    return T.word_count(_doc_lines(spark, data_dir))


def line_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines containing each of several substrings, in one pass."""
    return T.line_match_counts(_doc_lines(spark, data_dir), MATCH_SUBSTRINGS)
