"""A quality classifier on learned subword vectors.

Every word and every character n-gram of a text hashes to a vector; a text is the mean of its
vectors, and a softmax layer on top gives the probability of each label.  Vectors and layer are
trained together by stochastic gradient descent on a bounded sample of labelled texts.  Since the
layer is linear, scoring needs only each vector's product with it: one number per bucket.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.llm.arrow_text import text_slices
from signalyard.llm.ngrams import character_buckets, characters, text_sums, word_buckets

GRAMS = (2, 3)
BUCKETS = 1 << 16


def subwords(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of a text's words and n-grams, each once, with their shares of all."""
    codes, starts = characters([text])
    end = starts[1]
    found = [character_buckets(codes, n, BUCKETS)[: end - n] for n in GRAMS] + [word_buckets(codes, BUCKETS)[1]]
    buckets, counts = np.unique(np.concatenate(found), return_counts=True)
    return buckets, (counts / counts.sum()).astype(np.float32)


@dataclass(frozen=True)
class QualityModel:
    """``weights``: what a bucket adds to the log-odds of label 1, times the number of subwords."""

    weights: np.ndarray
    bias: float

    def score(self, texts: list[str]) -> np.ndarray:
        """Probability of label 1 for each text."""
        codes, starts = characters(texts)
        total, count = np.zeros(len(texts)), np.zeros(len(texts))
        for n in GRAMS:
            total += text_sums(self.weights[character_buckets(codes, n, BUCKETS)], starts, n)
            count += np.diff(starts) - n
        at, buckets = word_buckets(codes, BUCKETS)
        text = np.searchsorted(starts, at, side="right") - 1
        total += np.bincount(text, self.weights[buckets], len(texts))
        count += np.bincount(text, minlength=len(texts))
        return 1 / (1 + np.exp(-np.clip(total / count + self.bias, -30, 30)))


def train(texts: list[str], labels: np.ndarray, dims: int = 8, epochs: int = 8, rate: float = 2.0, seed: int = 1) -> QualityModel:
    """Fit vectors and softmax layer, one text at a time, at a rate that falls to zero."""
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / dims, 1 / dims, (BUCKETS, dims)).astype(np.float32)
    layer, bias = np.zeros((dims, 2), np.float32), np.zeros(2, np.float32)
    bags = [subwords(t) for t in texts]
    order = np.concatenate([random.permutation(len(texts)) for _ in range(epochs)])
    for step, i in enumerate(order):
        buckets, share = bags[i]
        mean = share @ vectors[buckets]
        logits = mean @ layer + bias
        error = np.exp(logits - logits.max())
        error /= error.sum()
        error[labels[i]] -= 1
        now = rate * (1 - step / len(order))
        # Shares are small, so the vectors take larger steps than the layer above them.
        vectors[buckets] -= (now * 10 * share)[:, None] * (layer @ error)
        layer -= now * 0.1 * np.outer(mean, error)
        bias -= now * 0.05 * error
    return QualityModel((vectors @ (layer[:, 1] - layer[:, 0])).astype(np.float64), float(bias[1] - bias[0]))


def fit(docs: DataFrame, labels: DataFrame, max_texts: int = 6000, max_chars: int = 20_000) -> QualityModel:
    """Train on at most ``max_texts`` labelled texts of up to ``max_chars`` characters, picked by a hash of their ids.

    ``docs`` has doc_id and text, ``labels`` doc_id and label (0 or 1).  Rows without a label are
    left out.  With no rows, or one label only, the model scores by what it has seen: 0.5 or near it.
    """
    known = labels.where("doc_id is not null and label in (0, 1)").groupBy("doc_id").agg(F.max("label").alias("label"))
    short = docs.where(F.length("text") <= max_chars).select("doc_id")
    picked = known.join(short, "doc_id", "left_semi").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_texts)
    rows = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").where(F.length("text") <= max_chars)
    sample = rows.select("doc_id", "text", "label").toArrow().sort_by("doc_id")
    return train(sample["text"].to_pylist(), sample["label"].to_numpy().astype(int))


def score(text: Column, model: QualityModel) -> Column:
    """Probability of label 1; null texts count as empty."""

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([[], *(model.score(part) for part in text_slices(texts, 1 << 20))]))

    return scored(text)
