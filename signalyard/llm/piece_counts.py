"""Token counts by greedy longest match, in one pass over each word.

The vocabulary is a trie.  Every node also knows how many tokens are complete once the walk falls
off it, and the node where the walk goes on (its failure link).  So counting the tokens of a word
reads each character once, never goes back, and builds no token.
"""

from __future__ import annotations

import functools
import json
import unicodedata

import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from signalyard.llm.arrow_text import text_slices
from signalyard.llm.byte_bpe import byte_characters

END = "</w>"
#: The vocabulary's own split of lower-case text into words.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"
#: How many counts a worker keeps, and the longest text between two spaces that it keeps one for.
MAX_CACHED = 500_000
MAX_CACHED_CHARS = 48


class LongestMatch:
    """Counts the tokens of words; the last byte of a word is a symbol of its own (byte + 256)."""

    def __init__(self, tokens: list[list[int]]):
        self.next: list[dict[int, int]] = [{}]
        ends = [False]
        for token in tokens:
            node = 0
            for symbol in token:
                if symbol not in self.next[node]:
                    self.next[node][symbol] = len(self.next)
                    self.next.append({})
                    ends.append(False)
                node = self.next[node][symbol]
            ends[node] = True
        self.fail, self.popped = [-1] * len(self.next), [0] * len(self.next)
        level = [0]
        while level:
            for node in level:
                for symbol, child in self.next[node].items():
                    if ends[child]:  # the whole path is a token
                        self.fail[child], self.popped[child] = 0, 1
                        continue
                    at, popped = self.fail[node], self.popped[node]
                    while at >= 0 and symbol not in self.next[at]:
                        at, popped = self.fail[at], popped + self.popped[at]
                    if at >= 0:
                        self.fail[child], self.popped[child] = self.next[at][symbol], popped
            level = [child for node in level for child in self.next[node].values()]

    def count(self, symbols: list[int]) -> int:
        """Tokens of one word; a word with a symbol that no token has counts as one unknown token."""
        node = total = 0
        for symbol in symbols:
            while symbol not in self.next[node]:
                total += self.popped[node]
                node = self.fail[node]
                if node < 0:
                    return 1
            node = self.next[node][symbol]
        while node > 0:
            total += self.popped[node]
            node = self.fail[node]
        return total if node == 0 else 1


class WordPieces(dict):
    """Token counts of texts.  As a dictionary it has the counts of what stood between two spaces before."""

    def __init__(self, vocab: tuple[str, ...]):
        super().__init__()
        byte_of = {c: b for b, c in enumerate(byte_characters())}
        tokens = []
        for token in vocab:
            symbols = [byte_of[c] for c in token.removesuffix(END)]
            if token.endswith(END):
                symbols[-1] += 256
            tokens.append(symbols)
        self.automaton = LongestMatch(tokens)
        self.find_words = regex.compile(WORDS).findall

    def __missing__(self, chunk: str) -> int:
        total = self._count_new(chunk)
        if len(chunk) <= MAX_CACHED_CHARS:
            if len(self) >= MAX_CACHED:
                self.clear()
            self[chunk] = total
        return total

    def _count_new(self, chunk: str) -> int:
        """Tokens of text between two spaces."""
        total = 0
        for word in self.find_words(unicodedata.normalize("NFC", chunk).lower()):
            symbols = list(word.encode())
            symbols[-1] += 256
            total += self.automaton.count(symbols)
        return total

    def count(self, text: str) -> int:
        return sum(map(self.__getitem__, text.split(" ")))


@functools.lru_cache(maxsize=2)
def _pieces(vocab: tuple[str, ...]) -> WordPieces:
    """One per worker process and vocabulary."""
    return WordPieces(vocab)


def load_vocabulary(path: str) -> tuple[str, ...]:
    """The tokens of a vocabulary with word ends, in the tokenizers library's JSON, without special tokens."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    special = {t["content"] for t in spec["added_tokens"]}
    return tuple(t for t in spec["model"]["vocab"] if t not in special)


def count_tokens(text: Column, vocab: tuple[str, ...]) -> Column:
    """Number of tokens of a text; null and empty texts have none."""

    @F.arrow_udf("long")
    def counted(texts: pa.Array) -> pa.Array:
        count = _pieces(vocab).count  # once per batch: the look-up compares whole vocabularies
        return pa.array([count(t) for part in text_slices(texts) for t in part], pa.int64())

    return counted(text)
