"""Language identification by naive Bayes over hashed character n-grams.

Training counts the n-grams of all labelled texts where they lie; Spark adds the counts up, and
one row per language and bucket comes back.  The matrix of log-probabilities (languages times
buckets, however large the corpus) goes to the workers, which score texts in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.llm.arrow_text import each_batch, text_slices
from signalyard.llm.ngrams import character_buckets, characters, text_sums

GRAMS = (1, 2, 3)
BUCKETS = 1 << 14
UNKNOWN = "und"
#: Bytes of text that are counted or scored at once: the arrays for it take some hundred times as much.
SLICE = 1 << 18


def gram_counts(texts: list[str]) -> np.ndarray:
    """How often each bucket occurs in the texts."""
    codes, starts = characters([t.lower() for t in texts])
    # An n-gram may start in a text, not in what follows it.
    own = [np.arange(len(codes)) < np.repeat(starts[1:] - n, np.diff(starts)) for n in GRAMS]
    return sum(np.bincount(character_buckets(codes, n, BUCKETS)[keep], minlength=BUCKETS) for n, keep in zip(GRAMS, own))


@dataclass(frozen=True)
class LanguageModel:
    """``log_probs``: a row per bucket, a column per language."""

    languages: list[str]
    log_probs: np.ndarray

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its probability; UNKNOWN and 0 for texts without a letter.

        A model without languages has only UNKNOWN to choose from, so that is certain for texts with a letter.
        """
        lettered = np.fromiter((any(map(str.isalpha, t)) for t in texts), bool, len(texts))
        if not self.languages:
            return [UNKNOWN] * len(texts), lettered.astype(np.float64)
        codes, starts = characters([t.lower() for t in texts])
        total = sum(text_sums(self.log_probs[character_buckets(codes, n, BUCKETS)], starts, n) for n in GRAMS)
        best = total.argmax(axis=1)
        sure = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
        return [self.languages[b] if ok else UNKNOWN for b, ok in zip(best, lettered)], np.where(lettered, sure, 0.0)


def fit(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn from every row with a text and a language.  Without such rows all texts are UNKNOWN."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}

        def add(batch: pa.RecordBatch) -> None:
            for language in batch["lang"].unique().to_pylist():
                texts = batch["text"].filter(pa.compute.equal(batch["lang"], language))
                for part in text_slices(texts, SLICE):
                    totals[language] = totals.get(language, 0) + gram_counts(part)

        for _ in each_batch(add, batches):
            pass
        for language, counts in totals.items():
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * len(used), pa.string()), pa.array(used, pa.int32()), pa.array(counts[used], pa.int64())],
                names=["lang", "bucket", "n"],
            )

    labelled = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    counted = labelled.mapInArrow(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    table = counted.toArrow()
    languages = sorted(table["lang"].unique().to_pylist())
    counts = np.zeros((BUCKETS, len(languages)))
    counts[table["bucket"].to_numpy(), np.searchsorted(np.array(languages, object), table["lang"].to_numpy())] = table["n"].to_numpy()
    counts += 0.5
    return LanguageModel(languages, np.log(counts / counts.sum(axis=0)).astype(np.float32))


def predict(text: Column, model: LanguageModel) -> Column:
    """Struct of ``lang`` and ``score`` for a text; null texts are UNKNOWN."""
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64())])

    def score(texts: pa.Array) -> pa.Array:
        parts = [model.predict(part) for part in text_slices(texts, SLICE)]
        languages = pa.array([x for names, _ in parts for x in names], pa.string())
        return pa.StructArray.from_arrays([languages, pa.array(np.concatenate([[], *(s for _, s in parts)]))], fields=list(kind))

    @F.arrow_udf("struct<lang:string,score:double>")
    def predicted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return each_batch(score, batches)

    return predicted(text)


def drop_unidentified(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose text is in no language: null, empty, or without a letter."""
    return docs.where(predict(F.col(text_col), model)["score"] > 0)
