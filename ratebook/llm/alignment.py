"""Which tokens of two tokenizers stand for the same text.

Both tokenizers cut the same bytes, the text after one space. Wherever a token
of either ends at the same byte, the text is cut into groups; the tokens of the
two in one group are linked. The byte-level tokenizer is called A, the
SentencePiece one B.

A stretch of text gives a ``Fragment``: its tokens with the bytes where they end
and the cuts found so far. What stands before the first cut is open, as is what
stands after the last; the groups between are closed. Joining two fragments only
looks at the open ends that meet, and joining is associative. So a very long
document is tokenized in parts by many tasks, and its fragments are joined in a
tree. Each tokenizer has its own places where a text can be cut without changing
its tokens, so the two need not end at the same byte in a part.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from ratebook.llm.batches import SLICE_BYTES, offsets_of, ragged_take, row_slices
from ratebook.llm.tables import written

#: Characters in a part of a very long document, and parts joined at once. Strings hold less than 2^31 bytes, so that
#: three steps join all parts of any document.
PART_CHARS, JOINED, STEPS = 1 << 16, 32, 3
#: Different links of documents whose counts are looked up together.
BATCH_LINKS = 2_000_000
SPACE = "▁"
#: How the byte-level tokenizer splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Where a text can be cut without changing A's tokens, and B's if no piece has a space after another character.
CUT_A, CUT_B = re.compile(r"(?<=\S)(?=[ \t\n\r])"), re.compile(f"(?<=[^ {SPACE}])(?= [^ {SPACE}])")
NOWHERE = re.compile(r"(?!)")

OPEN = "a_ids array<int>, a_ends array<long>, b_ids array<int>, b_ends array<long>, cuts array<long>, whole boolean"


def byte_characters() -> dict[str, int]:
    """The characters that byte-level vocabularies write bytes as: printable ones as themselves, the others from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Surfaces:
    """The bytes of each token of a vocabulary."""

    def __init__(self, surfaces: list[bytes]):
        self.size = np.fromiter(map(len, surfaces), np.int64, len(surfaces))
        self.start = np.cumsum(self.size) - self.size
        self.data = np.frombuffer(b"".join(surfaces), np.uint8)

    def joined(self, ids: np.ndarray) -> np.ndarray:
        return self.data[ragged_take(self.start[ids], self.size[ids])]


class Fragment(NamedTuple):
    """Tokens of a stretch of text, the bytes after which they end in the document, and the ends they share.

    ``whole`` is false if the tokens of either do not spell the text.
    """

    a_ids: np.ndarray
    a_ends: np.ndarray
    b_ids: np.ndarray
    b_ends: np.ndarray
    cuts: np.ndarray
    whole: bool = True


NOTHING = Fragment(*(np.zeros(0, np.int64) for _ in range(5)))


def common_ends(a_ends: np.ndarray, b_ends: np.ndarray) -> np.ndarray:
    """Ends that both have. Those of one tokenizer rise."""
    if not len(a_ends) or not len(b_ends):
        return a_ends[:0]
    at = np.searchsorted(b_ends, a_ends)
    return a_ends[b_ends[np.minimum(at, len(b_ends) - 1)] == a_ends]


def join(one: Fragment, other: Fragment) -> Fragment:
    """The fragment of both stretches, one after the other. Only the open ends that meet are searched for new cuts."""
    last = one.cuts[-1] if len(one.cuts) else -1
    first = other.cuts[0] if len(other.cuts) else np.iinfo(np.int64).max
    met = []
    for left, right in ((one.a_ends, other.a_ends), (one.b_ends, other.b_ends)):
        met.append(np.concatenate([left[np.searchsorted(left, last, "right") :], right[: np.searchsorted(right, first)]]))
    tokens = (np.concatenate(pair) for pair in zip(one[:4], other[:4], strict=True))
    return Fragment(*tokens, np.concatenate([one.cuts, common_ends(*met), other.cuts]), one.whole and other.whole)


class Tokenizers:
    """Both tokenizers, read from their vocabulary files."""

    def __init__(self, byte_level: bytes, pieces: bytes):
        self._read_byte_level(json.loads(byte_level))
        self._read_pieces(pieces)
        # Each token as text, with what stands after it: a comma in its group, else the end of its side.
        self.a_text = [f"{i}{end}" for end in ",|" for i in range(len(self.a.size))]
        self.b_text = [f"{i}{end}" for end in ",;" for i in range(len(self.b.size))]

    def _read_byte_level(self, spec: dict) -> None:
        added = {t["id"] for t in spec["added_tokens"]}
        tokens = {i: t for t, i in spec["model"]["vocab"].items() if i not in added}
        merged = [spec["model"]["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in spec["model"]["merges"]]
        if merged != sorted(merged) or "ByteLevel" != spec["pre_tokenizer"]["type"] or spec["normalizer"]:
            raise ValueError("only byte-level vocabularies in the order of their merges, without normalisation, are supported")
        of = byte_characters()
        surfaces = {i: bytes(of[c] for c in t) for i, t in tokens.items()}
        self.a = Surfaces([surfaces.get(i, b"") for i in range(max(surfaces) + 1)])
        self.byte_level = tiktoken.Encoding("byte level", pat_str=SPLIT, mergeable_ranks={t: i for i, t in surfaces.items()}, special_tokens={})

    def _read_pieces(self, proto: bytes) -> None:
        spec = sentencepiece_model_pb2.ModelProto()
        spec.ParseFromString(proto)
        if not spec.normalizer_spec.add_dummy_prefix or spec.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("only models that put a space before the text are supported")
        byte = sentencepiece_model_pb2.ModelProto.SentencePiece.BYTE
        self.b = Surfaces([bytes([int(p.piece[3:5], 16)]) if p.type == byte else p.piece.replace(SPACE, " ").encode() for p in spec.pieces])
        cleans = spec.normalizer_spec.remove_extra_whitespaces or spec.normalizer_spec.precompiled_charsmap.strip(b"\0")
        self.cut_b = NOWHERE if cleans or any(re.search(f"[^{SPACE}]{SPACE}", p.piece) for p in spec.pieces) else CUT_B
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=proto)

    def fragments(self, a_texts: list[str], b_texts: list[str], a_start: np.ndarray, b_start: np.ndarray) -> list[Fragment]:
        """A fragment for each pair of stretches, given where they start. Those of B begin with a space, which B adds itself."""
        a_lists = [self.byte_level.encode_to_numpy(t, disallowed_special=()) for t in a_texts]
        b_lists = [np.array(ids, np.int64) for ids in self.pieces.encode([t[1:] for t in b_texts], num_threads=1)]
        out = []
        for a_ids, b_ids, a_text, b_text, a_from, b_from in zip(a_lists, b_lists, a_texts, b_texts, a_start.tolist(), b_start.tolist(), strict=True):
            a_ids = a_ids.astype(np.int64)
            whole = self.a.joined(a_ids).tobytes() == a_text.encode() and self.b.joined(b_ids).tobytes() == b_text.encode()
            a_ends, b_ends = a_from + np.cumsum(self.a.size[a_ids]), b_from + np.cumsum(self.b.size[b_ids])
            out.append(Fragment(a_ids, a_ends, b_ids, b_ends, common_ends(a_ends, b_ends), whole))
        return out

    def parts(self, text: str, size: int) -> list[tuple[str, str, int, int]]:
        """A long text in parts of about ``size`` characters: A's and B's stretches, and the bytes where these start. Either may be empty."""
        edges = []
        for cut in (CUT_A, self.cut_b):
            places = [0]
            for at in range(size, len(text), size):
                if places[-1] < at:
                    found = cut.search(text, at)
                    places.append(found.start() if found else len(text))
                else:
                    places.append(places[-1])
            edges.append([*places, len(text)])
        stretches = [[text[i:j] for i, j in zip(e, e[1:])] for e in edges]
        starts = [[0, *accumulate(len(s.encode()) for s in side[:-1])] for side in stretches]
        return list(zip(*stretches, *starts, strict=True))

    def described(self, fragments: list[Fragment]) -> dict[str, pa.Array]:
        """Groups and links of whole documents."""
        n = len(fragments)
        fragments = [f if f.whole else NOTHING for f in fragments]
        flat = [np.concatenate([np.zeros(0, np.int64), *(f[i] for f in fragments)]) for i in (0, 2)]
        groups = np.array([len(f.cuts) for f in fragments], np.int64)
        # Tokens of A and of B in each group, over all documents.
        sizes = [np.concatenate([np.zeros(0, np.int64), *(np.diff(np.searchsorted(f[i], f.cuts, "right"), prepend=0) for f in fragments)]) for i in (1, 3)]
        first = [np.cumsum(s) - s for s in sizes]
        document = np.repeat(np.arange(n), groups)
        # Each A token of a group meets every B token of it.
        meets = np.repeat(sizes[1], sizes[0])
        links = np.repeat(flat[0], meets) * len(self.b.size) + flat[1][ragged_take(np.repeat(first[1], sizes[0]), meets)]
        n_links = np.bincount(document, sizes[0] * sizes[1], n).astype(np.int64)
        span = len(self.a.size) * len(self.b.size)
        different, times = np.unique(np.repeat(np.arange(n), n_links) * span + links, return_counts=True)
        held = np.searchsorted(different, np.arange(n + 1) * span)
        different %= span
        pairs = (different // len(self.b.size)) << 32 | different % len(self.b.size)
        lists = lambda values, kind: pa.ListArray.from_arrays(pa.array(held, pa.int32()), pa.array(values, kind))
        return {
            "n_a": pa.array([len(f.a_ids) for f in fragments], pa.int64()),
            "n_b": pa.array([len(f.b_ids) for f in fragments], pa.int64()),
            "n_groups": pa.array(groups, pa.int64()),
            "n_links": pa.array(n_links, pa.int64()),
            "groups": self._written_out(flat, sizes, groups),
            "links": lists(pairs, pa.int64()),
            "times": lists(times, pa.int32()),
        }

    def _written_out(self, flat: list[np.ndarray], sizes: list[np.ndarray], groups: np.ndarray) -> pa.Array:
        """``a1,a2|b1;a3|b2,b3`` for each document."""
        texts = []
        for ids, size, words in zip(flat, sizes, (self.a_text, self.b_text), strict=True):
            closes = np.zeros(len(ids), np.int64)
            closes[np.cumsum(size) - 1] = len(words) // 2
            texts.append(np.array(words, object)[ids + closes])
        # A group's tokens of A come before its tokens of B.
        place = [ragged_take(np.cumsum(sizes[0] + sizes[1]) - s, size) for s, size in ((sizes[0] + sizes[1], sizes[0]), (sizes[1], sizes[1]))]
        mixed = np.empty(len(flat[0]) + len(flat[1]), object)
        for at, text in zip(place, texts, strict=True):
            mixed[at] = text
        ends = np.concatenate([[0], np.cumsum(sizes[0] + sizes[1])])[np.concatenate([[0], np.cumsum(groups)])].tolist()
        mixed = mixed.tolist()
        return pa.array(["".join(mixed[i:j])[:-1] for i, j in zip(ends, ends[1:])], pa.string())


@lru_cache(1)
def _tokenizers(byte_level: bytes, pieces: bytes) -> Tokenizers:
    return Tokenizers(byte_level, pieces)


DESCRIBED = "n_a long, n_b long, n_groups long, n_links long, groups string, links array<long>, times array<int>, batch long"


class Batches:
    """Numbers for runs of a task's documents with a bounded number of links, different in every task."""

    def __init__(self):
        self.number, self.links = TaskContext.get().partitionId() << 32, 0

    def of(self, links: pa.ListArray) -> pa.Array:
        self.links += len(links.values)
        if self.links > BATCH_LINKS:
            self.number, self.links = self.number + 1, len(links.values)
        return pa.array([self.number] * len(links), pa.int64())


def align(
    documents: DataFrame, byte_level: str, pieces: str, key: str = "doc_id", text: str = "text", part_chars: int = PART_CHARS
) -> DataFrame:
    """For each document its tokens, groups and links under the vocabulary files ``byte_level`` (.json) and ``pieces`` (.model).

    Returns the ``key`` and ``n_a``, ``n_b``, ``n_groups``, ``n_links``; ``groups``, the tokens of both by group;
    ``links``, the different linked pairs as ``a * 2^32 + b``, with their ``times``; and ``batch``, for ``weigh_links``.
    Other columns are left out. Special tokens' strings are plain text. Null and empty texts, and texts that the tokens
    of either do not spell, have no tokens, groups or links. Keys may repeat or be null; each row is a document.
    Texts longer than ``part_chars`` are worked on in parts, with the same result.
    """
    contents = documents.sparkSession.read.format("binaryFile")
    files = tuple(documents.sparkSession.sparkContext.broadcast(bytes(contents.load(path).first()["content"])) for path in (byte_level, pieces))
    tokenizers = lambda: _tokenizers(*(f.value for f in files))
    kind = documents.schema[key].dataType.simpleString()
    rows = documents.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    long = F.length("text") > part_chars

    def of_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, numbers = tokenizers(), Batches()
        for batch in batches:
            start = 0
            for part in row_slices(batch["text"], SLICE_BYTES):
                texts = [" " + t if t else "" for t in part.to_pylist()]
                zero = np.zeros(len(texts), np.int64)
                done = both.described(both.fragments(texts, texts, zero, zero))
                columns = {"key": batch["key"].slice(start, len(texts))} | done | {"batch": numbers.of(done["links"])}
                yield pa.RecordBatch.from_pydict(columns)
                start += len(texts)

    def cut_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["key", "row", "part", "a_text", "b_text", "a_start", "b_start"]
        for batch in batches:
            for i in range(len(batch)):
                parts = tokenizers().parts(" " + batch["text"][i].as_py(), part_chars)
                same = [pa.array([batch[c][i].as_py()] * len(parts), batch[c].type) for c in ("key", "row")]
                yield pa.RecordBatch.from_arrays([*same, pa.array(range(len(parts)), pa.int32()), *map(pa.array, zip(*parts, strict=True))], names)

    def of_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1)
                texts = [row[c].to_pylist() for c in ("a_text", "b_text")]
                starts = [row[c].to_numpy() for c in ("a_start", "b_start")]
                yield _as_rows(row.select(["key", "row", "part"]), tokenizers().fragments(*texts, *starts))

    def of_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = Batches()
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1)
                done = tokenizers().described(list(_fragments(row)))
                yield pa.RecordBatch.from_pydict({"key": row["key"]} | done | {"batch": numbers.of(done["links"])})

    place = f"key {kind}, row long, part int"
    parts = rows.where(long).withColumn("row", F.monotonically_increasing_id())
    parts = parts.mapInArrow(cut_up, f"{place}, a_text string, b_text string, a_start long, b_start long")
    joined = parts.repartition("row", "part").mapInArrow(of_parts, f"{place}, {OPEN}")
    for _ in range(STEPS):
        joined = joined.groupBy("row", F.floor(F.col("part") / JOINED).alias("whole_part")).applyInArrow(_join_parts, joined.schema)
    described = f"key {kind}, {DESCRIBED}"
    short = rows.where(~long).mapInArrow(of_texts, described)
    return short.unionByName(joined.mapInArrow(of_fragments, described)).withColumnRenamed("key", key)


def _as_rows(place: pa.RecordBatch, fragments: list[Fragment]) -> pa.RecordBatch:
    """Fragments with the columns that tell where they belong."""
    columns = dict(zip(place.schema.names, place.columns, strict=True))
    for i, name in enumerate(Fragment._fields[:5]):
        values = [f[i] for f in fragments]
        offsets = pa.array(offsets_of(np.array([len(v) for v in values])), pa.int32())
        columns[name] = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(values), pa.int32() if name.endswith("ids") else pa.int64()))
    return pa.RecordBatch.from_pydict(columns | {"whole": pa.array([f.whole for f in fragments], pa.bool_())})


def _fragments(rows: pa.RecordBatch | pa.Table) -> Iterator[Fragment]:
    for values in zip(*(rows[c] for c in Fragment._fields), strict=True):
        yield Fragment(*(v.values.to_numpy() for v in values[:5]), values[5].as_py())


def _join_parts(rows: pa.Table) -> pa.Table:
    """Join neighbouring parts of one document, in pairs."""
    rows = rows.sort_by("part")
    fragments = list(_fragments(rows))
    while len(fragments) > 1:
        pairs = [fragments[i : i + 2] for i in range(0, len(fragments), 2)]
        fragments = [join(*p) if len(p) == 2 else p[0] for p in pairs]
    place = rows.slice(0, 1).select(["key", "row", "part"]).combine_chunks().to_batches()[0]
    place = place.set_column(2, "part", pa.array([place["part"][0].as_py() // JOINED], pa.int32()))
    return pa.Table.from_batches([_as_rows(place, fragments)])


def weigh_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` with ``n_best`` and ``count_sum`` in place of ``links``, ``times`` and ``batch``.

    A pair counts as often as documents hold it linked. ``count_sum`` adds up the counts of a document's links,
    repeated ones included; ``n_best`` is the number of links whose count is the highest of their A token, ties
    included. Without links both are 0. Rows may have any further columns, and each is written and dealt out once:
    drop the long ones before.
    """
    rows = written(aligned, "links")
    asked = rows.select("batch", F.explode("links").alias("link")).groupBy("batch", "link").agg(F.count("*").alias("held"))
    counts = asked.groupBy("link").agg(F.sum("held").alias("count"))
    # A vocabulary bounds the pairs of one token.
    best = F.max("count").over(Window.partitionBy(F.shiftright("link", 32)))
    counts = counts.withColumn("best", F.col("count") == best)
    facts = asked.select("batch", "link").join(counts, "link").select(F.col("batch").alias("asked_by"), "link", "count", "best")
    kept = [c for c in rows.columns if c not in ("links", "times", "batch")]
    schema = rows.select(*kept, F.lit(0).cast("long").alias("n_best"), F.lit(0).cast("long").alias("count_sum")).schema

    def weigh(documents: pa.Table, facts: pa.Table) -> pa.Table:
        known = facts["link"].to_numpy()
        order = np.argsort(known)
        known, count, best = known[order], facts["count"].to_numpy()[order], facts["best"].to_numpy()[order]
        sums = []
        for batch in documents.to_batches():
            links, times = batch["links"], batch["times"].flatten().to_numpy()
            at = np.searchsorted(known, links.flatten().to_numpy())
            row = np.repeat(np.arange(len(links)), links.value_lengths().to_numpy())
            totals = np.zeros((2, len(links)), np.int64)
            np.add.at(totals[0], row, times * best[at])
            np.add.at(totals[1], row, times * count[at])
            sums.append(totals)
        totals = np.concatenate([np.zeros((2, 0), np.int64), *sums], axis=1)
        return documents.select(kept).append_column("n_best", pa.array(totals[0])).append_column("count_sum", pa.array(totals[1]))

    return rows.groupBy("batch").cogroup(facts.groupBy("asked_by")).applyInArrow(weigh, schema)
