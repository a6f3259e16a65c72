"""Removes strings that stand more than once in a corpus, byte by byte.

Every string of the given length has an anchor: the run of 32 bytes inside it
with the smallest hash. Equal strings have equal anchors, so only strings with
the same anchor need comparing, and those whose anchor is unique are done. The
consecutive strings of one anchor make a stretch of text. Stretches that are
equal as a whole repeat all their strings. The others are gathered by anchor
into shards, and a suffix array of each shard brings equal strings together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ratebook.llm.batches import SLICE_BYTES, row_slices
from ratebook.llm.blocks import dealt, sampled
from ratebook.llm.chunks import WINDOW, gear_hashes, gear_table

#: Bytes of text sorted together, and stretches of one anchor that a task compares at once.
SHARD_BYTES, BLOCK = 2 << 20, 10_000


def anchored(texts: pa.Array, length: int) -> tuple[np.ndarray, ...]:
    """The stretches of texts: anchor hash, hash of the whole stretch, text, and first and last start of a string."""
    data = b"".join(t or b"" for t in texts.to_pylist())
    sizes = np.array([len(t or b"") for t in texts.to_pylist()], np.int64)
    begin = np.cumsum(sizes) - sizes
    text = np.repeat(np.arange(len(sizes)), np.maximum(sizes - length + 1, 0))
    if not len(text):
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    starts = np.arange(len(text)) + (begin - np.cumsum(np.maximum(sizes - length + 1, 0)) + np.maximum(sizes - length + 1, 0))[text]
    mixed = gear_hashes(np.frombuffer(data, np.uint8), gear_table())[WINDOW - 1 :] * np.uint32(0x9E3779B1)
    # Hash and place in one number: the smallest hash wins, and the leftmost of equals.
    least, span, places = mixed.astype(np.uint64) << np.uint64(32) | np.arange(len(mixed), dtype=np.uint64), 1, length - WINDOW + 1
    while span < places:
        step = min(span, places - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    anchor = (least[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.flatnonzero((np.diff(anchor, prepend=-1) != 0) | (np.diff(text, prepend=-1) != 0))
    first, last, at = starts[new], starts[np.append(new[1:], len(starts)) - 1], anchor[new]
    anchors = np.array([xxh64_intdigest(data[i : i + WINDOW]) for i in at.tolist()], np.uint64)
    wholes = np.array([xxh64_intdigest(data[a : b + length]) for a, b in zip(first.tolist(), last.tolist(), strict=True)], np.uint64)
    return anchors.view(np.int64), wholes.view(np.int64), text[new], first - begin[text[new]], last - begin[text[new]]


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Places in ``data`` in the order of all bytes from there on; shorter ends come first.

    Larsson-Sadakane refinement: places are grouped by their first bytes, and a round orders each group by the groups
    of the places just behind it, which doubles the bytes compared. Groups of one are left alone.
    """
    n = len(data)
    padded = np.concatenate([data.astype(np.uint64) + np.uint64(1), np.zeros(6, np.uint64)])
    key = np.zeros(n, np.uint64)
    for i in range(7):
        key = key << np.uint64(9) | padded[i : n + i]
    order = np.argsort(key, kind="stable")
    new = np.append(True, key[order][1:] != key[order][:-1])
    seen = 7
    head = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    rank = np.empty(n + 1, np.int64)
    rank[n], rank[order] = -1, head
    while True:
        grouped = np.flatnonzero(~(new & np.append(new[1:], True)))
        if not len(grouped):
            return order
        places = order[grouped]
        key = rank[places] * np.int64(n + 1) + rank[np.minimum(places + seen, n)] + 1
        by = np.argsort(key, kind="stable")
        order[grouped], key = places[by], key[by]
        new[grouped] = np.append(True, key[1:] != key[:-1])
        head = np.maximum.accumulate(np.where(new, np.arange(n), 0))
        rank[order[grouped]] = head[grouped]
        seen *= 2


def common_prefixes(data: np.ndarray, order: np.ndarray, parts: np.ndarray, depth: int) -> np.ndarray:
    """How many bytes, ``depth`` at most, each place of a suffix array shares with the one before it.

    Kasai's rule: the next place in the text shares at most one byte less. All parts of the text, given by their
    starts, are walked at the same time.
    """
    n = len(data)
    padded = np.concatenate([data.astype(np.int16), np.full(depth + 1, -1, np.int16)])
    before = np.empty(n, np.int64)
    before[order[1:]], before[order[0]] = order[:-1], n
    shared = np.zeros(n, np.int64)
    ends = np.append(parts[1:], n)
    at, known = parts.copy(), np.zeros(len(parts), np.int64)
    while len(at):
        other, grows = before[at], np.arange(len(at))
        while len(grows):
            i, j, k = at[grows], other[grows], known[grows]
            grows = grows[(k < depth) & (i + k < n) & (padded[i + k] == padded[np.minimum(j + k, n)])]
            known[grows] += 1
        shared[at] = known
        at, known = at + 1, np.maximum(known - 1, 0)
        inside = at < ends
        at, known, ends = at[inside], known[inside], ends[inside]
    return shared


class Shard:
    """Stretches of text with the suffix array over them."""

    def __init__(self, stretches: list[bytes], length: int):
        sizes = np.array([len(s) for s in stretches], np.int64)
        self.length = length
        self.data = np.frombuffer(b"".join(stretches), np.uint8)
        self.begin = np.cumsum(sizes) - sizes
        self.order = suffix_array(self.data)
        shared = common_prefixes(self.data, self.order, self.begin, length)
        # Strings that share all their bytes with the one before are equal to it. Only those inside a stretch count.
        self.kind = np.empty(len(self.data), np.int64)
        self.kind[self.order] = np.cumsum(shared[self.order] < length)
        starts = sizes - length + 1
        self.starts = np.arange(starts.sum()) + np.repeat(self.begin - (np.cumsum(starts) - starts), starts)
        counts = np.bincount(self.kind[self.starts], minlength=len(self.data) + 2)
        self.repeated = np.zeros(len(self.data), bool)
        self.repeated[self.starts] = counts[self.kind[self.starts]] > 1
        is_start = np.zeros(len(self.data), bool)
        is_start[self.starts] = True
        self.sorted = self.order[is_start[self.order]]

    def strings(self, places: np.ndarray) -> np.ndarray:
        return np.lib.stride_tricks.sliding_window_view(self.data, self.length)[places]

    def merge(self, other: Shard) -> None:
        """Mark the strings that both shards have: each of the other's is searched for among the sorted ones here."""
        for at in range(0, len(other.starts), 20_000):
            places = other.starts[at : at + 20_000]
            wanted = other.strings(places)
            low, high = np.zeros(len(places), np.int64), np.full(len(places), len(self.sorted))
            while (low < high).any():
                middle = np.minimum((low + high) // 2, len(self.sorted) - 1)
                here = self.strings(self.sorted[middle])
                first = (here != wanted).argmax(1)
                rows = np.arange(len(places))
                less = (here[rows, first] < wanted[rows, first]) & (low < high)
                low, high = np.where(less, middle + 1, low), np.where(less | (low >= high), high, middle)
            found = np.minimum(low, len(self.sorted) - 1)
            same = (self.strings(self.sorted[found]) == wanted).all(1)
            other.repeated[places[same]] = True
            kinds = np.zeros(len(self.data) + 2, bool)
            kinds[self.kind[self.sorted[found[same]]]] = True
            self.repeated[self.starts] |= kinds[self.kind[self.starts]]

    def spans(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Runs of repeated strings: the stretch, and the first and last start in it."""
        places = np.flatnonzero(self.repeated)
        stretch = np.searchsorted(self.begin, places, side="right") - 1
        new = np.flatnonzero((np.diff(places, prepend=-2) != 1) | (np.diff(stretch, prepend=-1) != 0))
        ends = np.append(new[1:], len(places)) - 1 if len(new) else new
        return stretch[new], places[new] - self.begin[stretch[new]], places[ends] - self.begin[stretch[new]]


def compare(groups: list[list[tuple[int, int, bytes]]], length: int) -> Iterator[pa.RecordBatch]:
    """Spans of repeated strings in stretches ``(row, first, text)``, of small groups together or of one large group."""
    shards, members, size = [], [[]], 0
    for stretch in (s for g in groups for s in g):
        if size > SHARD_BYTES and len(groups) == 1:
            members.append([])
            size = 0
        members[-1].append(stretch)
        size += len(stretch[2])
    for part in members:
        shards.append(Shard([s[2] for s in part], length))
        for earlier in shards[:-1]:
            earlier.merge(shards[-1])
    for part, shard in zip(members, shards, strict=True):
        stretch, first, last = shard.spans()
        rows = np.array([s[0] for s in part], np.int64)[stretch]
        offset = np.array([s[1] for s in part], np.int64)[stretch]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (rows, first + offset, last + offset)], ["row", "first", "last"])


def _stretches(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """All stretches of the texts. Of equal ones that meet here one goes on, and the others are known to repeat."""
    for batch in batches:
        done = 0
        for part in row_slices(batch["text"], SLICE_BYTES):
            anchor, whole, text, first, last = anchored(part, length)
            row = batch["row"].slice(done, len(part)).to_numpy(zero_copy_only=False)[text]
            done += len(part)
            _, one, at, counts = np.unique(anchor ^ (whole << 1), return_index=True, return_inverse=True, return_counts=True)
            times = np.minimum(counts[at], 2).astype(np.int32)
            more = np.ones(len(anchor), bool)
            more[one] = False
            # The others need no partner, so they get an anchor of their own and do not crowd the first one's task.
            anchor = np.where(more, row * 31 + first * 0x9E3779B1 + whole, anchor)
            columns = (anchor, whole, row, first, last, times)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "whole", "row", "first", "last", "times"])


def _texts_of(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The text of each stretch that is wanted of a row."""
    names = ["anchor", "row", "first", "stretch"]
    for batch in batches:
        for i, wanted in enumerate(batch["wanted"]):
            if wanted.is_valid and len(wanted):
                text, places = batch["text"][i].as_py(), wanted.as_py()
                columns = [
                    pa.array([p["anchor"] for p in places], pa.int64()),
                    pa.array([batch["row"][i].as_py()] * len(places), pa.int64()),
                    pa.array([p["first"] for p in places], pa.int64()),
                    pa.array([text[p["first"] : p["last"] + length] for p in places], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names)


def _compared(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Compares stretches that come sorted by anchor and pair of blocks."""
    groups, size, before = [], 0, None
    for batch in batches:
        for anchor, pair, row, first, text in zip(*(batch[c].to_pylist() for c in ("anchor", "pair", "row", "first", "stretch")), strict=True):
            if (anchor, pair) != before:
                if size > SHARD_BYTES:
                    yield from compare(groups, length)
                    groups, size = [], 0
                before = anchor, pair
                groups.append([])
            groups[-1].append((row, first, text))
            size += len(text)
            if size > SHARD_BYTES and len(groups) > 1:
                yield from compare(groups[:-1], length)
                groups = groups[-1:]
                size = sum(len(s[2]) for s in groups[0])
    if groups:
        yield from compare(groups, length)


def _cut(text: bytes, spans: list[dict], length: int) -> tuple[int, int, bytes]:
    """Bytes removed, runs removed, and what is left."""
    kept, done, removed, runs = [], 0, 0, 0
    for first, last in sorted((s["first"], s["last"]) for s in spans):
        end = last + length
        if first > done or not runs:
            kept.append(text[done:first])
            runs += 1
            removed += end - first
        elif end > done:
            removed += end - done
        done = max(done, end)
    return removed, runs, b"".join([*kept, text[done:]])


def remove_repeats(texts: DataFrame, length: int = 200, text: str = "text") -> DataFrame:
    """Add ``kept`` (binary), ``n_removed`` and ``n_spans``: the text without bytes of strings that also start elsewhere.

    Texts are compared as UTF-8, in strings of ``length`` bytes (at least 32) that never cross texts; overlapping
    strings of one text count too. Null texts are empty. Rows alike in all columns are repeats of each other. Other
    columns stay; those with these three names are replaced.
    """
    identity = F.xxhash64(*[F.col(c) for c in texts.columns])
    content = F.coalesce(F.col(text), F.lit("")).cast("binary")
    whole_rows = texts.select(identity.alias("row"), content.alias("text"), F.struct("*").alias("all"))
    rows = whole_rows.select("row", "text")
    shape = "anchor long, whole long, row long, first long, last long, times int"
    found = rows.mapInArrow(lambda b: _stretches(b, length), shape).repartition("anchor")
    same, alike = Window.partitionBy("anchor", "whole"), Window.partitionBy("anchor")
    found = found.withColumns({"times": F.sum("times").over(same), "place": F.row_number().over(same.orderBy("row", "first"))})
    found = found.withColumn("differ", F.min("whole").over(alike) != F.max("whole").over(alike))
    marks = found.select("anchor", "row", "first", "last", (F.col("times") > 1).alias("repeats"), (F.col("differ") & (F.col("place") == 1)).alias("open"))
    marks = marks.where("repeats or open").checkpoint()
    opened = marks.where("open")
    wanted = opened.groupBy("row").agg(F.collect_list(F.struct("anchor", "first", "last")).alias("wanted"))
    # Both joins of the texts have the same columns and type, so that Spark deals the texts out once for both.
    stretches = whole_rows.join(wanted, "row", "left")
    stretches = stretches.mapInArrow(lambda b: _texts_of(b, length), "anchor long, row long, first long, stretch binary")
    place = F.struct("row", "first")
    spread = dealt(stretches, opened.where(sampled(place)).select("anchor"), ["anchor"], place, BLOCK)
    spans = spread.mapInArrow(lambda b: _compared(b, length), "row long, first long, last long")
    spans = spans.unionByName(marks.where("repeats").select("row", "first", "last"))
    spans = spans.groupBy("row").agg(F.collect_list(F.struct("first", "last")).alias("spans"))

    def cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        kind = pa.struct([("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())])
        for texts, spans in batches:
            done = 0
            for part in row_slices(texts, SLICE_BYTES):
                pairs = zip(part.to_pylist(), spans.slice(done, len(part)).to_pylist(), strict=True)
                done += len(part)
                yield pa.array([dict(zip(("n_removed", "n_spans", "kept"), _cut(t, s or [], length), strict=True)) for t, s in pairs], kind)

    left = F.arrow_udf(cut, "struct<n_removed: long, n_spans: long, kept: binary>")(F.col("text"), F.col("spans"))
    done = whole_rows.join(spans, "row", "left").select("all.*", left.alias("cut"))
    return done.withColumns({c: F.col(f"cut.{c}") for c in ("n_removed", "n_spans", "kept")}).drop("cut")
