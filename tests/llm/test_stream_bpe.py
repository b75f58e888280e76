"""The streaming tokenizer against the tokenizers library, and its lookahead against all continuations."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from signalyard.llm import stream_bpe

PARTS = ["a", "the", "The", " ", "  ", "\n", "\t", "-", "'s", "'ll", "23", ".", "...", "é", "日本", "\U0001f600", "\x85", "　", "_", "<|endoftext|>"]


@pytest.fixture(scope="module")
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_ids_and_texts_are_the_librarys(path):
    library, spec = Tokenizer.from_file(path), stream_bpe.load_merges(path)
    own = stream_bpe.Encoder(spec)
    letters = random.Random(1)
    texts = ["", "x" * 30_000, " " * 40_000 + "y", "日本語" * 8_000, "".join(letters.choices("etaoinshr", k=40_000))]
    texts += ["".join(random.Random(i).choices(PARTS, k=i % 30)) for i in range(400)]
    for text in texts:
        ids = np.frombuffer(own.encode(text), "<u4")
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
        assert "".join(stream_bpe.decode_stream(ids, spec.tokens)) == text
    for i in range(300):  # tokens that end inside characters, also where no text has them so
        ids = np.array(letters.choices(range(94, 256), k=i % 9) + letters.choices(range(50_257), k=i % 5), "<u4")
        assert "".join(stream_bpe.decode_stream(ids, spec.tokens)) == library.decode(ids.tolist(), skip_special_tokens=False)


def tokens_of(text: str, rank: dict[tuple[str, str], int]) -> list[str]:
    tokens = list(text)
    while found := [(rank[pair], i) for i, pair in enumerate(zip(tokens, tokens[1:])) if pair in rank]:
        i = min(found)[1]
        tokens[i : i + 2] = [tokens[i] + tokens[i + 1]]
    return tokens


def test_nothing_past_the_lookahead_changes_a_token():
    for seed in range(2000):
        some = random.Random(seed)
        tokens, merges = list("abc"[: 1 + seed % 3]), []
        for _ in range(12):
            left, right = some.choice(tokens), some.choice(tokens)
            if left + right not in tokens and len(left + right) < 10:
                merges.append((left, right))
                tokens.append(left + right)
        lookahead = stream_bpe.sufficient_lookahead([(a.encode(), b.encode()) for a, b in merges])
        rank = {pair: i for i, pair in enumerate(merges)}
        text = "".join(some.choices(tokens[: 1 + seed % 3], k=24))
        ends = {n: {*np.cumsum([len(t) for t in tokens_of(text[:n], rank)]).tolist()} for n in range(1, 25)}
        for n in ends:
            assert {e for e in ends[n] if e <= n - lookahead} == {e for e in ends[24] if e <= n - lookahead}


def test_two_merges_to_one_token_are_refused():
    with pytest.raises(ValueError):
        stream_bpe.sufficient_lookahead([(b"a", b"a"), (b"aa", b"a"), (b"a", b"aa")])


def test_columns(spark, path):
    spec = stream_bpe.load_merges(path)
    df = spark.createDataFrame([("Hi there",), (None,), ("",)], "text string").withColumn("ids", stream_bpe.encode(F.col("text"), spec))
    rows = df.select("ids", stream_bpe.decode(F.col("ids"), spec).alias("back")).collect()
    assert [r.back for r in rows] == ["Hi there", "", ""] and [len(r.ids) for r in rows] == [8, 0, 0]
    assert df.where("false").count() == 0
