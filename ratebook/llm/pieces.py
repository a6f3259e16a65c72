"""SentencePiece encoding and decoding by vectorised merge rounds.

A text is cut into words that no piece of the vocabulary spans, each distinct
word is encoded once, and the words of a batch are encoded together: their
symbols lie in one flat array, every round finds the best-ranked adjacent pair
of each word, merges it in all words at once and closes the gaps, until no pair
of any word is a piece. The identifiers equal those of the sentencepiece
library, which the tests compare with.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from ratebook.llm.batches import offsets_of, ragged_take, release_memory, row_slices, text_slices

SPACE = "▁"
NO_PAIR = np.iinfo(np.int32).max
#: Distinct words a task remembers; beyond that it starts afresh. Results do not depend on it.
REMEMBERED_WORDS = 200_000
#: Words merged, and identifiers decoded, at once.
SLICE_WORDS, SLICE_IDS = 40_000, 400_000


class PieceModel:
    """Vocabulary, merge table and word memory of one SentencePiece BPE model."""

    def __init__(self, proto: bytes):
        spec = sentencepiece_model_pb2.ModelProto()
        spec.ParseFromString(proto)
        norm, kinds = spec.normalizer_spec, sentencepiece_model_pb2.ModelProto.SentencePiece
        unused = {kinds.UNUSED, kinds.USER_DEFINED} & {p.type for p in spec.pieces}
        if (
            spec.trainer_spec.model_type != spec.trainer_spec.BPE
            or not spec.trainer_spec.byte_fallback
            or unused
            or norm.precompiled_charsmap.strip(b"\0")
            or norm.remove_extra_whitespaces
            or not (norm.add_dummy_prefix and norm.escape_whitespaces)
            or spec.trainer_spec.treat_whitespace_as_suffix
        ):
            raise ValueError("only BPE models with byte fallback, a space prefix and no text normalisation are supported")
        self.size = len(spec.pieces)
        library = sentencepiece.SentencePieceProcessor(model_proto=proto)
        self.end_id = library.eos_id()
        self.unknown_surface = spec.trainer_spec.unk_surface
        normal = {p.piece: i for i, p in enumerate(spec.pieces) if p.type == kinds.NORMAL}
        self.single = {p: i for p, i in normal.items() if len(p) == 1}
        self.byte_ids = np.array([library.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        self._read_merges(spec, normal)
        self._read_surfaces(spec, kinds)
        joined = {c for p in normal if len(p) > 1 for c in p}
        apart = "".join(c for c in "\n\t\r" if c not in joined)
        if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in normal):
            self.words = re.compile(r"(?s).+")
        else:
            self.words = re.compile(f"{SPACE}*[^{SPACE}{apart}]+|{SPACE}+" + (f"|[{apart}]" if apart else ""))
        self.forget()

    def _read_merges(self, spec, normal: dict[str, int]) -> None:
        """The pairs of symbols that form a piece. A symbol is a piece, or a character outside the vocabulary."""
        scores = np.array([p.score for p in spec.pieces])
        _, dense = np.unique(-scores, return_inverse=True)
        self.rank = dense.astype(np.int32)
        pairs = {}
        for piece, i in normal.items():
            for cut in range(1, len(piece)):
                left, right = self._symbol(piece[:cut], normal), self._symbol(piece[cut:], normal)
                if left is not None and right is not None:
                    pairs[left << 32 | right] = i
        keys, made = np.array(list(pairs), np.int64), np.array(list(pairs.values()), np.int32)
        self._hash_pairs(keys, made)
        # A merge can expose a pair that ranks before it, or share its rank with another piece. Such pieces are
        # merged one at a time, so that the order stays that of a queue.
        self.one_by_one = np.bincount(self.rank, minlength=self.size)[self.rank] > 1
        for part in (keys >> 32, keys & 0xFFFFFFFF):
            known = part < self.size
            early = known & (self.rank[made] < self.rank[np.where(known, part, 0)])
            self.one_by_one[part[early]] = True

    def _hash_pairs(self, keys: np.ndarray, made: np.ndarray) -> None:
        """Lay the pairs out in a table, each in its hash's slot or the next free ones after it."""
        self.slot_bits = max(4, int(len(keys)).bit_length() + 2)
        self.slot_key = np.full(1 << self.slot_bits, -1, np.int64)
        self.slot_piece = np.zeros(1 << self.slot_bits, np.int32)
        slot, left = self._slot(keys), np.arange(len(keys))
        while len(left):
            free = left[self.slot_key[slot[left]] == -1]
            _, winner = np.unique(slot[free], return_index=True)
            placed = free[winner]
            self.slot_key[slot[placed]], self.slot_piece[slot[placed]] = keys[placed], made[placed]
            left = np.setdiff1d(left, placed, assume_unique=True)
            slot[left] = (slot[left] + 1) % len(self.slot_key)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self.slot_bits)).astype(np.int64)

    def _pieces_of(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The piece that each pair forms, and whether it forms one."""
        slot = self._slot(keys)
        there = self.slot_key[slot]
        astray = np.flatnonzero((there != keys) & (there != -1))
        while len(astray):
            slot[astray] = (slot[astray] + 1) % len(self.slot_key)
            there[astray] = self.slot_key[slot[astray]]
            astray = astray[(there[astray] != keys[astray]) & (there[astray] != -1)]
        return self.slot_piece[slot], there == keys

    def _symbol(self, text: str, normal: dict[str, int]) -> int | None:
        return normal.get(text, self.size + ord(text) if len(text) == 1 else None)

    def _read_surfaces(self, spec, kinds) -> None:
        """The bytes that each identifier stands for in decoded text."""
        surface = []
        for p in spec.pieces:
            if p.type == kinds.CONTROL:
                surface.append(b"")
            elif p.type == kinds.BYTE:
                surface.append(bytes([int(p.piece[3:5], 16)]))
            elif p.type == kinds.UNKNOWN:
                surface.append(self.unknown_surface.encode())
            else:
                surface.append(p.piece.replace(SPACE, " ").encode())
        self.surface = np.frombuffer(b"".join(surface), np.uint8)
        self.surface_size = np.array([len(s) for s in surface], np.int64)
        self.surface_start = np.cumsum(self.surface_size) - self.surface_size

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.word_ids = np.zeros(0, np.int32)
        self.word_start = np.zeros(0, np.int64)
        self.word_size = np.zeros(0, np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Flat identifiers of the texts, and how many each has, without an end identifier."""
        if len(self.known) > REMEMBERED_WORDS:
            self.forget()
        split = [self.words.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        new = list(set(chain.from_iterable(split)).difference(self.known))
        if new:
            ids, sizes = map(np.concatenate, zip(*(self.merge(new[i : i + SLICE_WORDS]) for i in range(0, len(new), SLICE_WORDS)), strict=True))
            self.word_start = np.concatenate([self.word_start, len(self.word_ids) + np.cumsum(sizes) - sizes])
            self.word_ids = np.concatenate([self.word_ids, ids])
            self.word_size = np.concatenate([self.word_size, sizes])
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new)), strict=True))
        counts = np.fromiter(map(len, split), np.int64, len(split))
        at = np.fromiter(map(self.known.__getitem__, chain.from_iterable(split)), np.int64, int(counts.sum()))
        sizes = self.word_size[at]
        ends = np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], np.cumsum(counts)])]
        return self.word_ids[ragged_take(self.word_start[at], sizes)], np.diff(ends)

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Flat identifiers of distinct words, and how many each has."""
        points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
        chars, at = np.unique(points, return_inverse=True)
        symbol = np.array([self._symbol(chr(c), self.single) for c in chars.tolist()], np.int64)[at]
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        word = np.repeat(np.arange(len(words)), sizes)
        done_symbols, done_words = [], []
        while len(symbol):
            piece, is_pair = self._pieces_of(symbol[:-1] << 32 | symbol[1:])
            is_pair &= word[:-1] == word[1:]
            rank = np.append(np.where(is_pair, self.rank[piece], NO_PAIR), NO_PAIR)
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            lengths = np.diff(np.append(first, len(word)))
            least = np.repeat(np.minimum.reduceat(rank, first), lengths)
            ended = least == NO_PAIR
            hit = np.flatnonzero((rank == least) & ~ended)
            if len(hit):
                # Of overlapping pairs the leftmost is merged, then every second one.
                run = np.maximum.accumulate(np.where(np.diff(hit, prepend=-2) > 1, np.arange(len(hit)), 0))
                leftmost = np.append(True, word[hit[1:]] != word[hit[:-1]])
                hit = hit[np.where(self.one_by_one[piece[hit]], leftmost, (np.arange(len(hit)) - run) % 2 == 0)]
                symbol[hit] = piece[hit]
            done_symbols.append(symbol[ended])
            done_words.append(word[ended])
            left = ~ended
            left[hit + 1] = False
            symbol, word = symbol[left], word[left]
        symbol, word = np.concatenate(done_symbols), np.concatenate(done_words)
        order = np.argsort(word, kind="stable")
        return self._with_bytes(symbol[order], word[order], len(words))

    def _with_bytes(self, symbol: np.ndarray, word: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Write characters outside the vocabulary as the identifiers of their bytes."""
        odd = np.flatnonzero(symbol >= self.size)
        if len(odd):
            spelled = [chr(c).encode() for c in (symbol[odd] - self.size).tolist()]
            repeats = np.ones(len(symbol), np.int64)
            repeats[odd] = [len(b) for b in spelled]
            is_byte = np.repeat(symbol >= self.size, repeats)
            symbol, word = np.repeat(symbol, repeats), np.repeat(word, repeats)
            symbol[is_byte] = self.byte_ids[np.frombuffer(b"".join(spelled), np.uint8)]
        return symbol.astype(np.int32), np.bincount(word, minlength=n).astype(np.int64)

    def decode(self, ids: np.ndarray, sizes: np.ndarray) -> list[str]:
        """The text of each run of identifiers."""
        if len(ids) and not 0 <= ids.min() <= ids.max() < self.size:
            raise ValueError("an identifier is not in the vocabulary")
        lengths = self.surface_size[ids]
        data = self.surface[ragged_take(self.surface_start[ids], lengths)].tobytes()
        ends = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(sizes)])].tolist()
        # Each byte that is no UTF-8 becomes one replacement character. The first space is the one encoding added.
        texts = (data[a:b].decode("utf-8", "surrogateescape") for a, b in zip(ends, ends[1:], strict=False))
        return [re.sub("[\udc80-\udcff]", "�", t).removeprefix(" ") for t in texts]


@lru_cache(2)
def _model(proto: bytes) -> PieceModel:
    return PieceModel(proto)


def _broadcast(model_path: str):
    """The model file, half a megabyte, read where the job starts and sent to the executors."""
    with open(model_path, "rb") as f:
        proto = f.read()
    _model(proto)
    return SparkSession.active().sparkContext.broadcast(proto)


def encode(texts: DataFrame, model_path: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add column ``ids``: the identifiers of the whole text and the end identifier.

    A null or empty text has the end identifier alone. Other columns stay; one named like ``ids`` is replaced.
    """
    proto = _broadcast(model_path)

    @F.arrow_udf("array<int>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = _model(proto.value)
        for batch in batches:
            for texts in text_slices(batch):
                flat, sizes = model.encode(texts)
                full = np.insert(flat, np.cumsum(sizes), model.end_id)
                yield pa.ListArray.from_arrays(offsets_of(sizes + 1), full.astype(np.int32))
        # The worker may go on to other work, which needs the memory.
        model.forget()
        release_memory()

    return texts.withColumn(ids, encoded(F.col(text)))


def decode(encoded: DataFrame, model_path: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add column ``text``: what the identifiers in ``ids`` spell; null or no identifiers give the empty text."""
    proto = _broadcast(model_path)

    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = _model(proto.value)
        for batch in batches:
            for part in row_slices(batch, SLICE_IDS):
                sizes = part.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
                yield pa.array(model.decode(part.flatten().to_numpy(zero_copy_only=False), sizes), pa.string())
        release_memory()

    return encoded.withColumn(text, decoded(F.col(ids)))
