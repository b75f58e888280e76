"""Cleaning a text corpus and encoding it for training.

``STAGES`` lists the steps in order.  Each is a function of (spark, docs, data_dir) that works on
what the step before it kept; ``run`` applies them to the ``documents`` table of a data folder,
writing each step's result as Parquet and reading it back for the next.  All steps but the last
return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.llm import byte_bpe, decontaminate, exact_dedup, language_id, near_dedup
from signalyard.session import new_work_dir
from signalyard.sources.tables import table_path


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in no language: without a text, or without a letter in it."""
    return language_id.drop_unidentified(docs, language_id.fit(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first of the documents that share a text."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of every group of near duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more comes from the ``benchmark`` table."""
    benchmark = spark.read.parquet(table_path(data_dir, "benchmark"))
    return decontaminate.drop_contaminated(docs, decontaminate.phrase_blocks(benchmark))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document (4 little-endian bytes each), and whether they decode to its text."""
    spec = byte_bpe.spec_from_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return docs.withColumn("trip", byte_bpe.round_trip(F.col("text"), spec)).select("*", "trip.*").select(
        "doc_id",
        "lang",
        "source",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        "ids",
        (F.col("decoded") == F.col("text").cast("binary")).alias("round_trip"),
    )


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_passages),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All steps over the ``documents`` table of ``data_dir``."""
    folder = new_work_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
