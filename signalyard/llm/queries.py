"""The package's jobs on the tables of a data folder, each a function of (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.llm import (
    byte_bpe,
    decontaminate,
    exact_dedup,
    language_id,
    line_dedup,
    main_text,
    near_dedup,
    piece_counts,
    quality,
    stream_bpe,
    token_store,
)
from signalyard.session import new_work_dir
from signalyard.sources.tables import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _tokenizer(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int) -> Column:
    """A document's fold, by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labelled ones."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    learned = labels.where(_fold(5) != 0).select("doc_id", F.col("quality").alias("label"))
    model = quality.fit(docs, learned)
    scored = docs.select("doc_id", (_fold(5) == 0).alias("held_out"), quality.score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays for every text that several documents share."""
    return exact_dedup.duplicate_groups(_table(spark, data_dir, "documents"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document loses when lines found in five or more documents are dropped."""
    cleaned = line_dedup.drop_frequent_lines(_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded to token ids and decoded again, as counts and digests."""
    spec = byte_bpe.spec_from_ranks(_tokenizer("byte_bpe_multi_50k.tiktoken"))
    tripped = _table(spark, data_dir, "documents").select("doc_id", byte_bpe.round_trip(F.col("text"), spec).alias("trip"))
    return tripped.select("doc_id", "trip.*").select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def streamed_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded as a stream, as counts and digests."""
    spec = stream_bpe.load_merges(_tokenizer("byte_bpe_50k.json"))
    tripped = _table(spark, data_dir, "documents").select("doc_id", stream_bpe.round_trip(F.col("text"), spec).alias("trip"))
    return tripped.select("doc_id", "trip.*").select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_store_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token ids, written to a store in the order of doc_id and read back."""
    folder = new_work_dir(spark, "token-store")
    spec = byte_bpe.spec_from_json(_tokenizer("byte_bpe_50k.json"))
    token_store.write_store(_table(spark, data_dir, "documents"), folder, spec)
    return token_store.read_store(spark, folder).select(
        F.col("key").alias("doc_id"),
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every page, without what surrounds it."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url", main_text.extract(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_dedup.near_duplicates(_table(spark, data_dir, "documents"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = _table(spark, data_dir, "documents")
    model = language_id.fit(docs.where(_fold(4) != 2))
    found = docs.select("doc_id", (_fold(4) == 2).alias("held_out"), language_id.predict(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many tokens each document has by greedy longest match."""
    vocab = piece_counts.load_vocabulary(_tokenizer("word_bpe_49k.json"))
    docs = _table(spark, data_dir, "documents")
    return docs.select("doc_id", piece_counts.count_tokens(F.col("text"), vocab).alias("n_tokens"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document comes from benchmark items, and from which."""
    blocks = decontaminate.phrase_blocks(_table(spark, data_dir, "benchmark"))
    found = _table(spark, data_dir, "documents").select("doc_id", decontaminate.find_passages(F.col("text"), blocks).alias("found"))
    return found.select(
        "doc_id",
        "found.n_words",
        decontaminate.hit_words(F.col("found")).alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        decontaminate.is_contaminated(F.col("found")).alias("contaminated"),
    )
