"""Byte-level BPE encoding and decoding with the tokenizers library.

PATTERN splits a text into the pieces that are encoded separately.  Byte-level vocabularies spell every byte as one
printable character; encoding maps a piece's bytes to those characters, decoding maps them back,
so any text comes back unchanged, also where a token ends inside a character.

Words repeat, so each worker keeps the ids of the words it has seen (a bounded number) and only
asks the library for new ones.
"""

from __future__ import annotations

import base64
import functools
import itertools
import json
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from signalyard.llm.arrow_text import each_batch, text_slices

#: The published split pattern of this vocabulary family.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: No piece of PATTERN spans a space that is followed by something else than white space, except
#: by beginning with it; so a text may be cut before each such space.
_BEFORE_WORD = re.compile(r" (?=\S)")

#: Words in each of the two generations that a worker keeps, and the longest of them: about 40 MB a generation.
MAX_CACHED = 200_000
MAX_CACHED_CHARS = 48


@functools.cache
def byte_characters() -> list[str]:
    """The character that stands for each byte: printable bytes for themselves, the others, in order, from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


@dataclass(frozen=True)
class BpeSpec:
    """A vocabulary that can be sent to workers: the tokenizers library's JSON, for texts split by PATTERN."""

    model: str


def spec_from_json(path: str) -> BpeSpec:
    """A byte-level vocabulary in the tokenizers library's own format; special tokens are left out."""
    with open(path, encoding="utf-8") as f:
        model = json.load(f)["model"]
    return BpeSpec(json.dumps({"version": "1.0", "added_tokens": [], "model": model}))


def spec_from_ranks(path: str) -> BpeSpec:
    """A vocabulary of tokens with ranks, one ``base64 rank`` pair a line.

    Ranks say which pair of neighbours merges first: the one whose joined bytes have the lowest
    rank.  As merge rules, that is every way to cut a token into two known parts, by rank.
    """
    chars = byte_characters()
    with open(path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in f if line.strip())}
    spell = {token: "".join(chars[b] for b in token) for token in ranks}
    merges = [
        (spell[token[:i]], spell[token[i:]])
        for token in sorted(ranks, key=ranks.get)
        for i in range(1, len(token))
        if token[:i] in ranks and token[i:] in ranks
    ]
    bpe = models.BPE(vocab={spell[t]: r for t, r in ranks.items()}, merges=merges, ignore_merges=True)
    return BpeSpec(Tokenizer(bpe).to_str())


def vocabulary_size(spec: BpeSpec) -> int:
    return max(json.loads(spec.model)["model"]["vocab"].values()) + 1


class WhiteSpaceRun(Exception):
    """A space is followed by more white space, so it doesn't start a word."""


class WordIds(dict):
    """The ids of each word that follows a space, encoded when first asked for.

    Full, it becomes the older generation, of which only words that are asked for again are kept.
    """

    def __init__(self, spec: BpeSpec):
        super().__init__()
        self.tokenize = Tokenizer.from_str(spec.model).model.tokenize
        self.find_pieces = regex.compile(PATTERN).findall
        self.to_chars = dict(enumerate(byte_characters()))
        self.older: dict[str, bytes] = {}
        self.marks: dict[str, bytes] = {}

    def encode(self, piece: str) -> bytes:
        """The ids of one piece of the pattern."""
        if piece.isascii() and piece[1:].isalnum() and piece[0] == " ":  # only the space is spelled as another character
            spelled = self.to_chars[32] + piece[1:]
        else:
            spelled = piece.encode().decode("latin-1").translate(self.to_chars)
        return array("I", [t.id for t in self.tokenize(spelled)]).tobytes()

    def encode_mark(self, piece: str) -> bytes:
        """The ids of a piece that follows another one in a word: mostly one of few punctuation marks."""
        ids = self.marks.get(piece)
        if ids is None:
            ids = self.encode(piece)
            if len(self.marks) < MAX_CACHED // 4 and len(piece) <= MAX_CACHED_CHARS:
                self.marks[piece] = ids
        return ids

    def __missing__(self, word: str) -> bytes:
        ids = self.older.pop(word, None)
        if ids is None:
            letters = word.rstrip(".,;:!?")
            if letters.isalpha():  # the pattern takes letters and the space before them as one piece, marks as the next
                ids = self[letters] + self.encode_mark(word[len(letters) :]) if letters != word else self.encode(" " + word)
            elif not word or word[0].isspace():
                raise WhiteSpaceRun
            else:
                first, *others = self.find_pieces(" " + word)
                ids = (self[first[1:]] if first[1:].isalpha() else self.encode(first)) + b"".join(map(self.encode_mark, others))
                if "\n" in word:  # the end of one line and the start of the next: hardly ever seen again
                    return ids
        if len(word) > MAX_CACHED_CHARS:
            return ids
        if len(self) >= MAX_CACHED:
            self.older = dict(self)
            self.clear()
        self[word] = ids
        return ids


@functools.lru_cache(maxsize=2)
def token_bytes(spec: BpeSpec) -> list[bytes]:
    """The bytes of every token, by id: all that decoding needs."""
    to_byte = {c: b for b, c in enumerate(byte_characters())}
    vocab = json.loads(spec.model)["model"]["vocab"]
    tokens = [b""] * (max(vocab.values()) + 1)
    for token, i in vocab.items():
        tokens[i] = bytes(to_byte[c] for c in token)
    return tokens


def decode_ids(ids: bytes, tokens: list[bytes]) -> bytes:
    """The bytes that the ids stand for.  Decode them as text only as a whole: one character can span tokens."""
    return b"".join(map(tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


class ByteBpe:
    """Encodes texts to ids, as little-endian unsigned 32-bit integers, and back to bytes."""

    def __init__(self, spec: BpeSpec):
        self.words = WordIds(spec)
        self.tokens = token_bytes(spec)

    def encode(self, text: str) -> bytes:
        try:
            return self._join(text.split(" "))
        except WhiteSpaceRun:
            return self._join(_BEFORE_WORD.split(text))

    def _join(self, words: list[str]) -> bytes:
        """Ids of a text cut before each space that starts a word."""
        start = map(self.words.encode_mark, self.words.find_pieces(words[0]))
        return b"".join(itertools.chain(start, map(self.words.__getitem__, itertools.islice(words, 1, None))))

    def decode(self, ids: bytes) -> bytes:
        return decode_ids(ids, self.tokens)

    def spans(self, text: str, ids: bytes) -> np.ndarray:
        """(start, end) of each token in characters of the text.

        A token that holds part of a character covers that whole character, so neighbours may overlap.
        """
        ends = np.cumsum([len(self.tokens[i]) for i in np.frombuffer(ids, "<u4").tolist()], dtype=np.int64)
        starts = np.concatenate([[0], ends[:-1]]) if len(ends) else ends
        leads = (np.frombuffer(text.encode(), np.uint8) & 0xC0) != 0x80
        character = np.cumsum(leads) - 1  # of each byte
        return np.stack([character[starts], character[ends - 1] + 1], axis=1) if len(ends) else np.zeros((0, 2), np.int64)


@functools.lru_cache(maxsize=2)
def worker_bpe(spec: BpeSpec) -> ByteBpe:
    """One per worker process and vocabulary."""
    return ByteBpe(spec)


def encode(text: Column, spec: BpeSpec) -> Column:
    """The text's ids as binary, 4 little-endian bytes each; null texts have none."""

    @F.arrow_udf("binary")
    def ids_of(texts: pa.Array) -> pa.Array:
        encoded = worker_bpe(spec).encode  # once per batch: the look-up compares whole vocabularies
        return pa.array([encoded(t) for part in text_slices(texts) for t in part], pa.binary())

    # Marked so that the plan evaluates it once, however often its result is used further up.
    return ids_of.asNondeterministic()(text)


def decode(ids: Column, spec: BpeSpec) -> Column:
    """The bytes of the text that the ids stand for; null ids stand for none."""

    @F.arrow_udf("binary")
    def bytes_of(batch: pa.Array) -> pa.Array:
        tokens = token_bytes(spec)
        return pa.array([decode_ids(ids.as_py() or b"", tokens) for ids in batch], pa.binary())

    return bytes_of(ids)


def round_trip(text: Column, spec: BpeSpec) -> Column:
    """``ids`` as :func:`encode` gives them, and ``decoded``, the bytes that they stand for.

    One step does both, so that no second set of Python workers has to run beside the first.  The
    vocabulary and the words seen go with the task, to leave the worker's memory to other steps.
    """

    @F.arrow_udf("struct<ids:binary,decoded:binary>")
    def there_and_back(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = ByteBpe(spec)

        def trip(texts: list[str]) -> pa.Array:
            ids = [bpe.encode(t) for t in texts]
            decoded = pa.array([bpe.decode(i) for i in ids], pa.binary())
            return pa.StructArray.from_arrays([pa.array(ids, pa.binary()), decoded], ["ids", "decoded"])

        return each_batch(trip, itertools.chain.from_iterable(map(text_slices, batches)))

    return there_and_back.asNondeterministic()(text)


def token_spans(text: Column, ids: Column, spec: BpeSpec) -> Column:
    """Array of (start, end): the characters of the text that each id covers."""

    @F.arrow_udf("array<struct<start:int,end:int>>")
    def spans_of(texts: pa.Array, batch: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        bpe = worker_bpe(spec)
        rows = (bpe.spans(t.as_py() or "", i.as_py() or b"") for t, i in zip(texts, batch))
        return pa.array([[{"start": a, "end": b} for a, b in spans.tolist()] for spans in rows], kind)

    return spans_of(text, ids)
