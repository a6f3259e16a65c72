"""Token counts of texts by byte-pair merging, without listing the tokens.

The vocabulary file gives ranked merges of byte strings. Each distinct word of
a text is merged with a heap of adjacent pairs over a linked list: the pair of
lowest rank is popped again and again, and the number of tokens is the number
of bytes less the number of merges. The tests compare with the tokenizers
library.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook.llm.batches import text_slices

#: How byte-level vocabularies cut a text before merging.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Distinct words a worker remembers; beyond that it starts afresh. Results do not depend on it.
REMEMBERED_WORDS = 400_000


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Remembered(dict):
    """The values of a function, each worked out when first asked for."""

    def __init__(self, value: Callable[[str], int]):
        super().__init__()
        self.value = value

    def __missing__(self, key: str) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[key] = n = self.value(key)
        return n


class TokenCounter:
    """Ranked merges of a vocabulary and the counts of the words seen so far."""

    def __init__(self, vocabulary: bytes):
        spec = json.loads(vocabulary)
        model, cut = spec["model"], spec["pre_tokenizer"]
        if model["type"] != "BPE" or cut["type"] != "ByteLevel" or cut["add_prefix_space"] or spec["normalizer"]:
            raise ValueError("only byte-level BPE vocabularies without normalisation or a space prefix are supported")
        letters = byte_letters()
        plain = lambda token: bytes(letters[c] for c in token)
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        pairs = [(plain(a), plain(b)) for a, b in pairs]
        symbol = {bytes([b]): b for b in range(256)}
        for left, right in pairs:
            symbol.setdefault(left + right, len(symbol))
        #: Rank of each pair of symbols, packed in one number, and the symbol that the merge of that rank makes.
        self.ranks = {symbol[a] << 32 | symbol[b]: i for i, (a, b) in enumerate(pairs)}
        self.made = [symbol[a + b] for a, b in pairs]
        special = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.words = regex.compile(WORDS)
        self.inner_space = regex.compile(r"(?<=\s) (?=\s)")
        self.of_word = Remembered(lambda word: self.merged(word.encode()))
        self.of_part = Remembered(lambda part: sum(map(self.of_word.__getitem__, self.words.findall(part))))

    def merged(self, word: bytes) -> int:
        """Bytes of the word less the merges that its pairs allow, lowest rank first, leftmost of equals."""
        rank_of, made = self.ranks.get, self.made
        symbols, n = list(word), len(word)
        # Rank and place in one number, which orders the heap by rank, then from the left.
        heap = [r << 32 | i for i in range(n - 1) if (r := rank_of(symbols[i] << 32 | symbols[i + 1])) is not None]
        if len(heap) > 1:
            heapify(heap)
        after, before, count = list(range(1, n + 1)), list(range(-1, n)), n
        while heap:
            top = heappop(heap)
            i, whole = top & 0xFFFFFFFF, made[top >> 32]
            j = after[i]
            # A pair is stale if one of its symbols has been merged since.
            if symbols[i] < 0 or j >= n or (r := rank_of(symbols[i] << 32 | symbols[j])) is None or made[r] != whole:
                continue
            symbols[i], symbols[j] = whole, -1
            after[i] = k = after[j]
            count -= 1
            if k < n:
                before[k] = i
                if (r := rank_of(whole << 32 | symbols[k])) is not None:
                    heappush(heap, r << 32 | i)
            if (h := before[i]) >= 0 and (r := rank_of(symbols[h] << 32 | whole)) is not None:
                heappush(heap, r << 32 | h)
        return count

    def count(self, text: str) -> int:
        """Tokens of a text; a special string inside it counts as one token."""
        if not self.special or not self.special.search(text):
            return self._plain(text)
        parts = self.special.split(text)
        return len(parts) - 1 + sum(map(self._plain, parts))

    def _plain(self, text: str) -> int:
        # No word spans a space, save where white space stands on both sides of it. So texts are cut at spaces,
        # which is much faster than the pattern, and the pattern sees each distinct part once.
        if self.inner_space.search(text):
            return sum(map(self.of_word.__getitem__, self.words.findall(text)))
        first, *rest = text.split(" ")
        return self.of_part[first] + sum(map(self.of_part.__getitem__, map(" ".__add__, rest)))


@lru_cache(2)
def _counter(vocabulary: bytes) -> TokenCounter:
    return TokenCounter(vocabulary)


def count_tokens(texts: DataFrame, vocabulary_path: str, text: str = "text", n_tokens: str = "n_tokens") -> DataFrame:
    """Add column ``n_tokens``: the tokens of the whole text, without begin or end tokens.

    A null or empty text has none. Other columns stay; one named like ``n_tokens`` is replaced.
    """
    with open(vocabulary_path, "rb") as f:
        vocabulary = SparkSession.active().sparkContext.broadcast(f.read())

    @F.arrow_udf("long")
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _counter(vocabulary.value)
        for batch in batches:
            for part in text_slices(batch):
                yield pa.array([counter.count(t) for t in part], pa.int64())

    return texts.withColumn(n_tokens, counted(F.col(text)))
