"""Benchmark items that training texts repeat, whole, in part or edited.

Rare three-word runs of the items, the seeds, are joined with the runs of all
texts. Where one stands in both, the item is aligned with the words around it by
the Smith-Waterman method, so that changed, dropped and added words cost a
little instead of hiding the copy.

Neither texts nor items pass through the driver. Two tables of fixed size do,
whatever the size of the benchmark: how usual words are, and a filter that tells
which runs may be seeds. The filter only saves work: what it lets through too
much finds no partner in the join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from ratebook.llm.batches import offsets_of, text_slices
from ratebook.llm.tables import written
from ratebook.llm.toxicity import words_of

RUN = 3
#: A run is rare if the product of its words' shares in all items is smaller than this.
RARE = 1e-8
#: Shares are taken as if so many other words stood in the items, so that few items make no word look usual.
OTHER_WORDS = 10_000
#: Of so many words in a row, an item keeps the rarest run at least, so that each part of it can be found.
STRETCH = 8
#: A part of an item is a copy in itself from this alignment score on: so many equal words, less the cost of edits.
PART = 13
#: Cost of a changed, dropped or added word; an equal word counts 1.
EDIT = 0.5
#: Words are counted in 2**20 places by their first bits. Two words that share a place look a little more usual.
PLACE_BITS = 20
#: The filter has 2**27 bits (16 MB), two of them for each seed.
FILTER_BITS = 27
FILTER_MASK = (1 << FILTER_BITS) - 1


def align(item: np.ndarray, words: np.ndarray) -> tuple[float, int]:
    """Best local alignment score of two word sequences, and the place in ``words`` after its last word."""
    best, end = 0.0, 0
    above, slope = np.zeros(len(words) + 1), EDIT * np.arange(len(words) + 1)
    for word in item:
        row = np.maximum(above - EDIT, 0)
        row[1:] = np.maximum(row[1:], above[:-1] + np.where(words == word, 1.0, -EDIT))
        # A gap carries the best score of all places before, less its length.
        above = np.maximum.accumulate(row + slope) - slope
        at = int(above.argmax())
        if above[at] > best + 1e-9:
            best, end = float(above[at]), at
    return best, end


def numbers_of(text: str) -> np.ndarray:
    """The words of a text as 64-bit hashes."""
    words = words_of(text)
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def padded(words: np.ndarray) -> np.ndarray:
    """One or two words as a run of their own, which no longer text holds."""
    return np.pad(words, (0, RUN - len(words))) if 0 < len(words) < RUN else words


def runs_of(words: np.ndarray) -> np.ndarray:
    """A hash of each ``RUN`` words in a row."""
    words = padded(words)
    runs = np.zeros(max(0, len(words) - RUN + 1), np.uint64)
    for k in range(RUN if len(runs) else 0):
        runs = (runs ^ words[k : k + len(runs)]) * np.uint64(0x9E3779B97F4A7C15)
        runs ^= runs >> np.uint64(32)
    return runs


def _places(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(64 - PLACE_BITS)).astype(np.int64)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch["text"]):
            place, count = np.unique(np.concatenate([_places(numbers_of(t)) for t in part]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(count.astype(np.int64))], ["place", "count"])


def seeds_in(words: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """Where the seeds of an item start: its rare runs, and the rarest run in each ``STRETCH`` words."""
    words = padded(words)
    if not len(words):
        return np.zeros(0, np.int64)
    chance = np.lib.stride_tricks.sliding_window_view(shares[_places(words)], RUN).prod(axis=1)
    taken = chance < RARE
    for start in range(0, len(chance), STRETCH):
        taken[start + chance[start : start + STRETCH - RUN + 1].argmin()] = True
    return np.flatnonzero(taken)


def _seed_finder(shares: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, text in zip(batch["item"].to_pylist(), batch["text"].to_pylist(), strict=True):
                words = numbers_of(text)
                at = seeds_in(words, shares.value)
                columns = [pa.array([item] * len(at), pa.string()), np.full(len(at), len(words)), runs_of(words)[at].view(np.int64), at]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["item", "size", "run", "place"])

    return find


def _seeds(items: DataFrame) -> DataFrame:
    """``item``, its ``size`` in words, and the ``run`` and ``place`` of each of its seeds."""
    counts = items.select("text").mapInArrow(_count_words, "place long, count long").groupBy("place").agg(F.sum("count").alias("count")).toArrow()
    shares = np.zeros(1 << PLACE_BITS)
    shares[counts["place"].to_numpy()] = counts["count"].to_numpy()
    shares /= shares.sum() + OTHER_WORDS
    sent = items.sparkSession.sparkContext.broadcast(shares)
    return items.mapInArrow(_seed_finder(sent), "item string, size long, run long, place long")


def _filter_of(seeds: DataFrame) -> np.ndarray:
    """The bits of all seeds' runs, as bytes."""
    # The built-in bitmaps count from 1.
    bits = [F.col("run").bitwiseAND(FILTER_MASK) + 1, F.shiftright("run", FILTER_BITS).bitwiseAND(FILTER_MASK) + 1]
    bits = seeds.select(F.explode(F.array(*bits)).alias("bit"))
    parts = bits.groupBy(F.bitmap_bucket_number("bit").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")).toArrow()
    found = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for part, bits in zip(parts["part"].to_pylist(), parts["bits"].to_pylist(), strict=True):
        found[(part - 1) * len(bits) : part * len(bits)] = np.frombuffer(bits, np.uint8)
    return found


def _searcher(seeds: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Keeps the texts with runs that may be seeds, and tells these runs and their places."""

    def known(bits: np.ndarray) -> np.ndarray:
        return (seeds.value[bits >> 3] >> (bits & 7).astype(np.uint8)) & 1 == 1

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch["text"]):
                texts, runs, places = [], [], []
                for text in part:
                    found = runs_of(numbers_of(text)).view(np.int64)
                    at = np.flatnonzero(known(found & FILTER_MASK))
                    at = at[known((found[at] >> FILTER_BITS) & FILTER_MASK)]
                    if len(at):
                        texts.append(text)
                        runs.append(found[at])
                        places.append(at)
                if texts:
                    offsets = pa.array(offsets_of(np.array([len(r) for r in runs])))
                    lists = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(x))) for x in (runs, places)]
                    yield pa.RecordBatch.from_arrays([pa.array(texts), *lists], ["text", "runs", "places"])

    return search


def _cut_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words around the seeds of each item in a text. Seeds whose copies would begin close together share a window."""
    for batch in batches:
        for copy, text, seeds in zip(batch["copy"], batch["text"], batch["seeds"], strict=True):
            words, rows = numbers_of(text.as_py()), []
            before, done = None, 0
            for seed in sorted(seeds.as_py(), key=lambda s: (s["item"], s["start"])):
                item, size, start = seed["item"], seed["size"], seed["start"]
                if item == before and start <= done:
                    continue
                first, before, done = max(0, start - size // 2), item, start + size // 2
                rows.append((item, first, words[first : done + size + size // 2]))
            items, firsts, windows = zip(*rows, strict=True)
            lists = pa.ListArray.from_arrays(pa.array(offsets_of(np.array([len(w) for w in windows]))), pa.array(np.concatenate(windows).view(np.int64)))
            columns = [pa.array([copy.as_py()] * len(rows)), pa.array(items), pa.array(firsts, pa.int64()), lists]
            yield pa.RecordBatch.from_arrays(columns, ["copy", "item", "first", "words"])


FOUND = "copy string, item string, share double, likeness double, first_word long, last_word long"


def _aligner(least: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def judge(text: str, first: int, words: np.ndarray) -> tuple[float, float, int, int] | None:
        item = numbers_of(text)
        score, end = align(item, words)
        share = score / len(item)
        if share < least and score < PART:
            return None
        score, back = align(item[::-1], words[:end][::-1])
        likeness = share if share >= least else score / back
        return (share, likeness, first + end - back, first + end - 1) if likeness >= least else None

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("copy", pa.string()), ("item", pa.string()), ("share", pa.float64()), ("likeness", pa.float64()), ("first_word", pa.int64()), ("last_word", pa.int64())])
        for batch in batches:
            rows = []
            for copy, item, text, first, words in zip(*(batch[c] for c in ("copy", "item", "text", "first", "words")), strict=True):
                found = judge(text.as_py(), first.as_py(), words.values.to_numpy().view(np.uint64))
                if found:
                    rows.append(dict(zip(schema.names, (copy.as_py(), item.as_py(), *found), strict=True)))
            yield pa.RecordBatch.from_pylist(rows, schema)

    return compare


def _distinct_texts(rows: DataFrame, text: str, name: str) -> DataFrame:
    return rows.where(F.col(text).isNotNull()).select(F.md5(text).alias(name), F.col(text).alias("text")).dropDuplicates([name])


def copies(texts: DataFrame, items: DataFrame, least: float = 0.5, text: str = "text", item_text: str = "text") -> DataFrame:
    """One row for each different text and benchmark item that it repeats, both named by their MD5 (``copy``, ``item``).

    ``likeness`` is the alignment score as a share of the item's words, ``least`` what counts as a copy; ``first_word``
    and ``last_word`` tell where it stands best. Where only a part of an item is repeated, with a score of ``PART`` or
    more, ``likeness`` is the share of the words in that part. Items of one or two words are found only as whole texts.
    Null and empty texts and items match nothing. The result is written to the shared folder.
    """
    known = written(_distinct_texts(items, item_text, "item"), "benchmark-items")
    seeds = written(_seeds(known), "benchmark-seeds")
    sent = texts.sparkSession.sparkContext.broadcast(_filter_of(seeds))
    near = texts.where(F.col(text).isNotNull()).select(F.col(text).alias("text"))
    near = near.mapInArrow(_searcher(sent), "text string, runs array<long>, places array<long>")
    near = written(near.withColumn("copy", F.md5("text")).dropDuplicates(["copy"]), "benchmark-candidates")
    runs = near.select("copy", F.explode(F.arrays_zip("runs", "places")).alias("at")).select("copy", F.col("at.runs").alias("run"), F.col("at.places").alias("at"))
    met = runs.join(seeds, "run").select("copy", F.struct("item", "size", (F.col("at") - F.col("place")).alias("start")).alias("seed"))
    met = met.groupBy("copy").agg(F.collect_list("seed").alias("seeds"))
    windows = near.select("copy", "text").join(met, "copy").mapInArrow(_cut_windows, "copy string, item string, first long, words array<long>")
    found = windows.join(known, "item").mapInArrow(_aligner(least), FOUND)
    best = found.groupBy("copy", "item").agg(F.max(F.struct("share", -F.col("first_word"), "likeness", "first_word", "last_word")).alias("best"))
    return written(best.select("copy", "item", "best.likeness", "best.first_word", "best.last_word"), "benchmark-copies")


def find_items(texts: DataFrame, items: DataFrame, least: float = 0.5, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each text and benchmark item (``item_id``, ``text``) it repeats; see ``copies``. Equal rows all count."""
    found = copies(texts, items, least, text).join(items.select(F.md5("text").alias("item"), "item_id"), "item")
    named = texts.select(F.col(key).alias("key"), F.md5(text).alias("copy")).join(found, "copy")
    return named.select(F.col("key").alias(key), "item_id", "likeness", "first_word", "last_word")


def without_copies(texts: DataFrame, items: DataFrame, least: float = 0.5, text: str = "text") -> DataFrame:
    """The texts that repeat no benchmark item, with all their columns; see ``copies``. Null and empty texts stay."""
    found = copies(texts, items, least, text)
    return texts.join(found, F.md5(texts[text]) == found["copy"], "left_anti")
