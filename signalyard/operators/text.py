"""Plain-text jobs: substring filters, word counts and one-pass line match counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def line_filter(lines: DataFrame, substring: str, column: str = "line") -> DataFrame:
    """Rows whose text contains ``substring`` (case-sensitive, exact code points)."""
    return lines.where(F.col(column).contains(substring))


def word_count(lines: DataFrame, column: str = "line") -> DataFrame:
    """``word, n``: pieces between single spaces (U+0020), empty pieces dropped, nothing else changed."""
    return (
        lines.select(F.explode(F.split(F.col(column), " ")).alias("word"))
        .where(F.col("word") != "")
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def line_match_counts(lines: DataFrame, substrings: list[str], column: str = "line") -> DataFrame:
    """``substring, n``: rows containing each substring, from a single scan and one global aggregate."""
    text = F.col(column)
    counts = lines.agg(
        *[F.count_if(text.contains(s)).alias(f"n{i}") for i, s in enumerate(substrings)]
    )
    return counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(s).alias("substring"), F.col(f"n{i}").alias("n"))
                    for i, s in enumerate(substrings)
                ]
            )
        )
    )
