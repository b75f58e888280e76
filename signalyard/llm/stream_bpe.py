"""Byte-level BPE as a stream: tokens leave as soon as no later text can change them.

A merge is only undone by an earlier merge to its right, which in turn hangs on a still earlier one
further right.  The longest such chain of a merge list says how many bytes past a token can matter
at all: its sufficient lookahead.  The encoder therefore holds a window of that size and not the
piece of text it is in, however long that is.  The decoder is a state machine over bytes that keeps
the unfinished part of a character until the next token brings the rest.
"""

from __future__ import annotations

import codecs
import functools
import itertools
import json
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from signalyard.llm.arrow_text import text_slices
from signalyard.llm.byte_bpe import PATTERN, byte_characters

#: Characters that are split into pieces at a time, and that enter the encoder's window at a time.
CHUNK = 1 << 14
STEP = 128
#: The longest pieces that are kept with their ids, and how many.
CACHED_CHARS = 48
MAX_CACHED = 250_000
#: Ids that are decoded at a time.
DECODED_IDS = 4096


def sufficient_lookahead(merges: list[tuple[bytes, bytes]]) -> int:
    """How many bytes after a token can decide whether it is one; ``merges`` come in order of rank.

    ``reach[t]`` is that number for a finished token t and the merges so far.  A merge of t with w
    needs all of w, and then hangs on what may take w, or the end of w while it was built, away.
    """
    reach: dict[bytes, int] = {}
    built: dict[bytes, int] = {}
    for left, right in merges:
        if left + right in built:
            raise ValueError(f"two merges make the token {left + right!r}")
        after = max(reach.get(right, 0), built.get(right, 0))
        built[left + right] = after
        reach[left] = max(reach.get(left, 0), len(right) + after)
    return max(reach.values(), default=0)


@dataclass(frozen=True)
class MergeList:
    """A byte-level vocabulary that can be sent to workers.  Compared by its path, so look-ups are cheap."""

    path: str
    tokens: tuple[bytes, ...] = field(compare=False, repr=False)
    merges: tuple[tuple[int, int, int], ...] = field(compare=False, repr=False)  # (left, right, joined) in order of rank
    special: tuple[tuple[str, int], ...] = ()
    lookahead: int = 0


def load_merges(path: str) -> MergeList:
    """A byte-level BPE vocabulary in the tokenizers library's JSON, with its special tokens."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    to_byte = {c: b for b, c in enumerate(byte_characters())}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    vocab = {t: i for t, i in spec["model"]["vocab"].items() if t not in special}
    tokens = [b""] * (max([*vocab.values(), *special.values()]) + 1)
    for token, i in vocab.items():
        tokens[i] = bytes(to_byte[c] for c in token)
    for token, i in special.items():
        tokens[i] = token.encode()
    pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
    merges = tuple((vocab[a], vocab[b], vocab[a + b]) for a, b in pairs)
    lookahead = sufficient_lookahead([(tokens[a], tokens[b]) for a, b, _ in merges])
    return MergeList(path, tuple(tokens), merges, tuple(special.items()), lookahead)


class Encoder(dict):
    """Texts to ids.  As a dictionary it has the ids of short pieces seen before, up to MAX_CACHED of them."""

    def __init__(self, spec: MergeList):
        super().__init__()
        self.lookahead, self.special = spec.lookahead, dict(spec.special)
        self.ranks = {(a, b): rank for rank, (a, b, _) in enumerate(spec.merges)}
        self.joined = [both for _, _, both in spec.merges]
        self.lengths = [len(t) for t in spec.tokens]
        taken = {i for _, i in spec.special}
        self.of_byte = {t[0]: i for i, t in enumerate(spec.tokens) if len(t) == 1 and i not in taken}
        self.pieces = regex.compile(PATTERN)
        self.find_special = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)").finditer

    def __missing__(self, piece: str) -> bytes:
        if len(piece) > CACHED_CHARS:
            return array("I", self.stream(piece, 0, len(piece))).tobytes()
        if len(self) >= MAX_CACHED:  # the older half of the pieces makes room
            for old in [*itertools.islice(self, MAX_CACHED // 2)]:
                del self[old]
        ids = self[piece] = array("I", self.merge(piece.encode())).tobytes()
        return ids

    def merge(self, data: bytes) -> list[int]:
        """The tokens of ``data`` on its own: always the merge of lowest rank first, then the leftmost."""
        ids = [self.of_byte[b] for b in data]
        rank, none = self.ranks.get, len(self.joined)
        ranks = [rank(pair, none) for pair in zip(ids, ids[1:])] + [none]  # of each token with the next
        while (best := min(ranks)) < none:
            i = ranks.index(best)
            ids[i] = self.joined[best]
            del ids[i + 1], ranks[i]
            if i:
                ranks[i - 1] = rank((ids[i - 1], ids[i]), none)
            ranks[i] = rank((ids[i], ids[i + 1]), none) if i + 1 < len(ids) else none
        return ids

    def stream(self, text: str, start: int, end: int) -> Iterator[int]:
        """The ids of one piece of the text, each as soon as it is certain."""
        window = b""
        for at in range(start, end, STEP):
            window += text[at : min(at + STEP, end)].encode()
            certain = len(window) - (self.lookahead if at + STEP < end else 0)
            done = 0
            for token in self.merge(window):
                if done + self.lengths[token] > certain:
                    break
                done += self.lengths[token]
                yield token
            window = window[done:]

    def _plain(self, text: str, start: int, end: int, out: bytearray) -> None:
        """Ids of a part of the text without special tokens, some pieces at a time."""
        while start < end:
            stop = min(start + CHUNK, end)
            pieces = self.pieces.findall(text, start, stop)
            if stop < end:
                stop -= len(pieces.pop())  # it may go on
            if stop > start:
                out += b"".join(map(self.__getitem__, pieces))
            else:  # one piece longer than a chunk
                stop = self.pieces.match(text, start, end).end()
                out += array("I", self.stream(text, start, stop)).tobytes()
            start = stop

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers; special tokens in the text become their ids."""
        out, start = bytearray(), 0
        for match in self.find_special(text):
            self._plain(text, start, match.start(), out)
            out += self.special[match.group()].to_bytes(4, "little")
            start = match.end()
        self._plain(text, start, len(text), out)
        return bytes(out)


def decode_stream(ids: np.ndarray, tokens: tuple[bytes, ...]) -> Iterator[str]:
    """The text of the ids, part by part; bytes that form no character become U+FFFD."""
    machine = codecs.getincrementaldecoder("utf-8")("replace")
    for at in range(0, len(ids), DECODED_IDS):
        yield machine.decode(b"".join(map(tokens.__getitem__, ids[at : at + DECODED_IDS].tolist())))
    yield machine.decode(b"", final=True)


@functools.lru_cache(maxsize=1)
def _encoder(spec: MergeList) -> Encoder:
    """One per worker process."""
    return Encoder(spec)


def encode(text: Column, spec: MergeList) -> Column:
    """The text's ids as binary, 4 little-endian bytes each; null texts have none."""

    @F.arrow_udf("binary")
    def ids_of(texts: pa.Array) -> pa.Array:
        encoder = _encoder(spec)
        return pa.array([encoder.encode(t) for part in text_slices(texts) for t in part], pa.binary())

    # Marked so that the plan evaluates it once, however often its result is used further up.
    return ids_of.asNondeterministic()(text)


def decode(ids: Column, spec: MergeList) -> Column:
    """The text that the ids stand for, special tokens included; null ids stand for the empty text."""
    tokens = spec.tokens

    @F.arrow_udf("string")
    def text_of(batch: pa.Array) -> pa.Array:
        return pa.array(["".join(decode_stream(np.frombuffer(i.as_py() or b"", "<u4"), tokens)) for i in batch], pa.string())

    return text_of(ids)


def round_trip(text: Column, spec: MergeList) -> Column:
    """``ids`` as :func:`encode` gives them, and ``decoded``, the text that they stand for.

    One step does both, so that no second set of Python workers has to run beside the first.
    """
    tokens = spec.tokens

    @F.arrow_udf("struct<ids:binary,decoded:string>")
    def there_and_back(texts: pa.Array) -> pa.Array:
        encoder = _encoder(spec)
        ids = [encoder.encode(t) for part in text_slices(texts) for t in part]
        decoded = pa.array(["".join(decode_stream(np.frombuffer(i, "<u4"), tokens)) for i in ids], pa.string())
        return pa.StructArray.from_arrays([pa.array(ids, pa.binary()), decoded], ["ids", "decoded"])

    return there_and_back.asNondeterministic()(text)
