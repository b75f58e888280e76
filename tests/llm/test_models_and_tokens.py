"""Classifiers by held-out accuracy, tokenizers against their libraries, the token store by round trips."""

from __future__ import annotations

import base64
import os
import random
import unicodedata

import numpy as np
import pytest
import regex
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from signalyard.llm import byte_bpe, language_id, piece_counts, quality, token_store

PARTS = ["a", "the", "The", " ", "  ", "\n", "\t", "-", "'s", "'ll", "1", "23", ".", "...", ",", "é", "ß", "́", "日本", "\U0001f600", "\x1c", "\x85", " ", "　", "_", "<|endoftext|>"]
TEXTS = ["", " ", "x" * 30_000, *(" ".join(random.Random(i).choices(PARTS, k=i % 40)) for i in range(60))]
TEXTS += ["".join(random.Random(i).choices(PARTS, k=i % 30)) for i in range(300)]


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def json_spec():
    return byte_bpe.spec_from_json(vocabulary("byte_bpe_50k.json"))


def test_ids_of_a_rank_file_are_tiktokens():
    path = vocabulary("byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    other = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    own = byte_bpe.ByteBpe(byte_bpe.spec_from_ranks(path))
    for text in TEXTS:
        ids = own.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == other.encode_ordinary(text)
        assert own.decode(ids) == text.encode()


def test_ids_of_a_json_file_are_the_librarys(json_spec, monkeypatch):
    monkeypatch.setattr(byte_bpe, "MAX_CACHED", 20)  # words leave the cache all the time
    other = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    other.encode_special_tokens = True
    own = byte_bpe.ByteBpe(json_spec)
    for text in TEXTS:
        assert np.frombuffer(own.encode(text), "<u4").tolist() == other.encode(text, add_special_tokens=False).ids


def test_spans_cover_split_characters(spark, json_spec):
    text = "a 日 \U0001f600!"
    df = spark.createDataFrame([(text,), (None,), ("",)], "text string").withColumn("ids", byte_bpe.encode(F.col("text"), json_spec))
    rows = df.select("text", byte_bpe.token_spans(F.col("text"), F.col("ids"), json_spec).alias("spans")).collect()
    spans = [(s.start, s.end) for s in rows[0].spans]
    assert {i for a, b in spans for i in range(a, b)} == set(range(len(text)))
    assert spans == sorted(spans) and [r.spans for r in rows[1:]] == [[], []]


def test_greedy_piece_counts():
    vocab = piece_counts.load_vocabulary(vocabulary("word_bpe_49k.json"))
    known, pieces, chars = set(vocab), piece_counts.WordPieces(vocab), byte_bpe.byte_characters()
    for text in TEXTS[3:]:
        total = 0
        for word in regex.findall(piece_counts.WORDS, unicodedata.normalize("NFC", text).lower()):
            spelled, at = "".join(chars[b] for b in word.encode()), 0
            while at < len(spelled):
                fits = (e for e in range(len(spelled), at, -1) if spelled[at:e] + piece_counts.END * (e == len(spelled)) in known)
                at, total = next(fits), total + 1
        assert pieces.count(text) == total


def test_longest_match_leaves_partial_tokens():
    count = piece_counts.LongestMatch([[1], [2], [3], [1, 2], [1, 2, 3, 3], [2, 3], [3, 3, 1]]).count
    assert [count(x) for x in ([1, 2, 3, 3], [1, 2, 3, 1], [1, 2, 3, 3, 1], [2, 3, 3, 1], [9], [1, 9], [])] == [1, 3, 2, 3, 1, 1, 0]


def test_store_round_trip(spark, json_spec, tmp_path):
    """Repeated keys follow one another, rows without a key come first, and shards are cut where they are full."""
    texts = [(i * 37 % 101, f"document {i} " * (i % 5)) for i in range(101)] + [(50, "again"), (None, None), (None, "no key")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    folder = f"{tmp_path}/store"
    token_store.write_store(docs, folder, json_spec, end_id=0, shard_tokens=60)
    rows = sorted(token_store.read_store(spark, folder).collect(), key=lambda r: r.start)
    own, at = byte_bpe.ByteBpe(json_spec), 0
    assert [r.key for r in rows] == sorted(token_store.NO_KEY if k is None else k for k, _ in texts)
    for row in rows:
        assert row.start == at
        at += len(row.ids) // 4
    expected = sorted((token_store.NO_KEY if k is None else k, own.encode(t or "") + bytes(4)) for k, t in texts)
    assert sorted((r.key, bytes(r.ids)) for r in rows) == expected
    by_key = dict(expected)
    for shard in spark.read.parquet(f"{folder}/manifest").collect():
        found = {k: token_store.look_up(folder, shard.shard, shard.width, k) for k in (*by_key, 10**12)}
        held = [k for k, ids in found.items() if ids is not None]
        assert 1 <= len(held) <= shard.documents and 10**12 not in held
        assert all(found[k].astype("<u4").tobytes() == by_key[k] for k in held if k not in (50, token_store.NO_KEY))


def test_perfect_hash():
    keys = np.unique(np.random.default_rng(1).integers(-(1 << 60), 1 << 60, 5000))
    assert sorted(token_store.PerfectHash.over(keys).slots(keys).tolist()) == list(range(len(keys)))


def test_one_key_reads_little_of_an_index():
    class Counted:
        def __init__(self, data: bytes):
            self.data, self.read = data, 0

        def read_at(self, size: int, at: int) -> bytes:
            self.read += size
            return self.data[at : at + size]

    keys = np.unique(np.random.default_rng(2).integers(-(1 << 60), 1 << 60, 100_000))
    file = Counted(token_store.ShardIndex.over(keys, np.ones(len(keys), np.int64)).to_bytes())
    assert token_store.ShardIndex.in_file(file).find(keys[[7, 70_000]]).tolist() == [7, 70_000]
    assert file.read < 2_000 < len(file.data)
    assert (token_store.ShardIndex.loaded(file).find(keys) == np.arange(len(keys))).all()


def made_up(language: str, seed: int) -> str:
    letters = {"xx": "abcde", "yy": "cdefg"}[language]
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(letters, k=pick.randint(2, 7))) for _ in range(40))


def test_languages(spark):
    rows = [(i, made_up(lang, i), lang) for i in range(200) for lang in ("xx", "yy")]
    model = language_id.fit(spark.createDataFrame([*rows, (1, None, "xx"), (2, "abc", None)], "doc_id long, text string, lang string"))
    held_out = [made_up(lang, 1000 + i) for i in range(50) for lang in ("xx", "yy")]
    assert model.predict(held_out)[0] == ["xx", "yy"] * 50
    df = spark.createDataFrame([(None,), ("",), ("12 !?",), ("abab",)], "text string")
    found = [r.found for r in df.select(language_id.predict(F.col("text"), model).alias("found")).collect()]
    assert [f.lang for f in found] == ["und", "und", "und", "xx"] and all(0 <= f.score <= 1 for f in found)
    assert language_id.drop_unidentified(df, model).count() == 1


@pytest.mark.parametrize("label", [None, "und"])
def test_texts_stay_without_known_languages(spark, label):
    """Only texts without a letter go where no text has a language, or all have the label for unknown ones."""
    docs = spark.createDataFrame([(i, t, label) for i, t in enumerate(["some text", "\u65e5\u672c", None, "", "12 !?"])], "doc_id long, text string, lang string")
    kept = language_id.drop_unidentified(docs, language_id.fit(docs))
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1]


def test_quality(spark):
    """Texts full of marks are bad; the model must find that on texts it has not seen."""
    texts = [(i, made_up("xx", i).replace(" ", "!! " if i % 3 == 0 else " "), int(i % 3 > 0)) for i in range(600)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, label int")
    model = quality.fit(docs.select("doc_id", "text"), docs.where("doc_id < 400").select("doc_id", "label"))
    scores = docs.where("doc_id >= 400").select("label", quality.score(F.col("text"), model).alias("score")).collect()
    assert np.mean([(r.score > 0.5) == r.label for r in scores]) > 0.97
    odd = spark.createDataFrame([(None,), ("",), (" ",)], "text string").select(quality.score(F.col("text"), model).alias("s")).collect()
    assert all(0 <= r.s <= 1 for r in odd)
    empty = quality.fit(docs.select("doc_id", "text"), docs.where("false").select("doc_id", "label"))
    assert empty.score(["any text"]).tolist() == [0.5]
