"""Near-duplicate documents by SimHash fingerprints.

Two fingerprints that differ in at most ``k`` bits are found through the ring
of their ``k + 3`` segments: somewhere on it a chain of segments begins whose
differences, added up segment by segment, never exceed their share of ``k``.
The first three equal segments of such a chain are the join key, and the chain
is checked before the full distance. Within a key only as many links are kept
as connect its fingerprints, so a group of a million copies gives a million
links and not their square.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ratebook.llm.batches import text_slices
from ratebook.llm.blocks import dealt, sampled
from ratebook.llm.components import connected

#: A-Z in lower case; all other bytes as they are.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
#: Different fingerprints of one key that a task compares; keys with more are dealt out in pairs of blocks.
BLOCK = 50_000


def simhash(text: str, shingle: int) -> int:
    """Bits set in over half the hashes of the word shingles; 0 without words. Words end at ASCII white space."""
    words = text.encode().translate(LOWER).split()
    if not words:
        return 0
    joined, n = b" ".join(words), max(1, len(words) - shingle + 1)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts, last = [0, *ends[: n - 1]], ends[-n:]
    hashes = np.array([xxh64_intdigest(joined[a : b - 1], 42) for a, b in zip(starts, last, strict=True)], "<u8")
    counts = np.zeros(64, np.int64)
    for at in range(0, n, 4096):
        counts += np.unpackbits(hashes[at : at + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<i8")[0])


def add_fingerprint(texts: DataFrame, shingle: int, text: str = "text", fingerprint: str = "fingerprint") -> DataFrame:
    """Add column ``fingerprint``, a long; null and empty texts have 0. A column of that name is replaced."""

    def hashed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for part in text_slices(batch):
                yield pa.array([simhash(t, shingle) for t in part], pa.int64())

    return texts.withColumn(fingerprint, F.arrow_udf(hashed, "long")(F.col(text)))


def segment_masks(distance: int) -> list[int]:
    """The 64 bits cut into ``distance + 3`` segments of almost equal length."""
    n = distance + 3
    cuts = [64 * i // n for i in range(n + 1)]
    return [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:], strict=False)]


def chain_keys(distance: int) -> list[tuple[int, int]]:
    """Each key as the segment its chain starts at and the mask of the three segments that must be equal."""
    masks = segment_masks(distance)
    n = len(masks)
    within = (e for e in product((0, 1), repeat=n) if all(s * n <= i * distance for i, s in enumerate(accumulate(e), 1)))
    equal = sorted({tuple(i for i, differs in enumerate(e) if not differs)[:3] for e in within})
    return [(start, sum(masks[(start + i) % n] for i in at)) for start in range(n) for at in equal]


def chain_budgets(distance: int, start: int) -> list[tuple[np.uint64, int]]:
    """Masks of the first two, three ... all segments from ``start`` on, and the bits in which they may differ."""
    masks = segment_masks(distance)
    n = len(masks)
    grown = accumulate(masks[(start + i) % n] for i in range(n))
    return [(np.uint64(m), i * distance // n) for i, m in enumerate(grown, 1) if i > 1]


def connecting_links(prints: np.ndarray, budgets: list[tuple[np.uint64, int]]) -> Iterator[tuple[np.uint64, np.ndarray]]:
    """Links that connect all fingerprints whose chains keep the budgets. Each fingerprint is reached once."""
    left = prints
    while len(left) > 1:
        reached, left = [left[:1]], left[1:]
        while reached and len(left):
            if not len(reached[-1]):
                reached.pop()
                continue
            one, reached[-1] = reached[-1][0], reached[-1][1:]
            differing, near = left ^ one, np.arange(len(left))
            for mask, most in budgets:
                near = near[np.bitwise_count(differing[near] & mask) <= most]
            if len(near):
                yield one, left[near]
                reached.append(left[near])
                left = np.delete(left, near)


def link(prints: DataFrame, distance: int) -> DataFrame:
    """Links ``a, b`` between fingerprints, enough to connect all that reach each other over near pairs.

    ``prints`` has one row for each different value of the long ``fingerprint``.
    """
    keys = chain_keys(distance)
    masks = F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m - (1 << 64) if m >> 63 else m)) for _, m in keys])
    keyed = prints.select("fingerprint", F.posexplode(masks).alias("key", "bits"))
    some = prints.where(sampled(F.col("fingerprint"))).select(F.posexplode(masks).alias("key", "bits"))
    spread = dealt(keyed, some, ["key", "bits"], F.col("fingerprint"), BLOCK).select("key", "bits", "pair", "fingerprint")
    budgets = [chain_budgets(distance, start) for start, _ in keys]

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[np.ndarray] = []  # rows of a group that the next batch may continue
        for batch in batches:
            rows = np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns])
            if kept and len(rows[0]) and (kept[0][:3, 0] == rows[:3, 0]).all() and (rows[:3] == rows[:3, :1]).all():
                kept.append(rows)
                continue
            rows = np.concatenate([*kept, rows], axis=1)
            starts = np.flatnonzero((np.diff(rows[:3], axis=1, prepend=rows[:3, :1] - 1) != 0).any(0))
            last = int(starts[-1]) if len(starts) else 0
            kept = [rows[:, last:]]
            yield from found(rows[:, :last], starts[:-1])
        if kept:
            yield from found(np.concatenate(kept, axis=1), np.zeros(1, np.int64))

    def found(rows: np.ndarray, starts: np.ndarray) -> Iterator[pa.RecordBatch]:
        ends = np.append(starts[1:], rows.shape[1])
        a, b = [], []
        for i in np.flatnonzero(ends - starts > 1):
            group = rows[3, starts[i] : ends[i]].view(np.uint64)
            for one, others in connecting_links(group, budgets[rows[0, starts[i]]]):
                a.append(np.full(len(others), one))
                b.append(others)
        if a:
            columns = [np.concatenate(x).view(np.int64) for x in (a, b)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["a", "b"])

    return spread.mapInArrow(links, "a long, b long").distinct()


def group_near_duplicates(
    texts: DataFrame, shingle: int = 4, distance: int = 4, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row for each text: ``key``, ``fingerprint`` (a long) and ``component``.

    Fingerprints that differ in at most ``distance`` bits are linked; ``component`` is the smallest key that can be
    reached over links, the row's own included. Texts without words have fingerprint 0 and are linked like others.
    Rows with a null key take part and get the smallest key of their group, which is null if none has one.
    """
    rows = add_fingerprint(texts.select(key, text), shingle, text).select(key, "fingerprint").checkpoint()
    prints = rows.groupBy("fingerprint").agg(F.min(key).alias("first")).checkpoint()
    roots = connected(link(prints.select("fingerprint"), distance)).withColumnRenamed("vertex", "fingerprint")
    rooted = prints.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    firsts = rooted.groupBy("root").agg(F.min("first").alias("component"))
    named = rooted.join(firsts, "root").select("fingerprint", "component")
    return rows.join(named, "fingerprint").select(key, "fingerprint", "component")
