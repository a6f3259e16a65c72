"""How far the sources of a corpus differ in the words they use.

Each language keeps the terms that enough of its documents hold. A source's
share of a term is its smoothed frequency in billionths, and one source differs
from another by the sum of ``(p - q)^2 / q`` over all kept terms, the chi-square
distance of their shares ``p`` and ``q``. All arithmetic is in whole numbers, so
results do not depend on how the work is dealt out.

Sources are compared in pairs. The kept terms are numbered in buckets of bounded
size, and a task gets the sorted term and count arrays of some sources in one
bucket. It merges each two of them once: terms of both, of either and of neither
are priced in both directions.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import combinations
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratebook.llm.batches import row_slices
from ratebook.llm.tables import written

#: Terms in a bucket and sources in a block, about. A task holds the terms of two blocks in one bucket.
BUCKET_TERMS, BLOCK_SOURCES = 32_768, 16
#: A task hands its counts on after so many terms or bytes of text.
COUNTED_TERMS, COUNTED_BYTES = 300_000, 1 << 27
TEXT_SLICE = 1 << 20
#: Shares are in billionths, worked out in three steps of a thousand so that no product outgrows 64 bits.
STEPS, STEP = 3, 1_000
#: Places that are searched for at once.
NEEDLES = 256

#: Lower-case letters and bytes beyond ASCII stay, A-Z becomes a-z, everything else parts terms.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def terms_of(text: str) -> list[bytes]:
    """Runs of ASCII letters, in lower case, and of all characters beyond ASCII."""
    return text.encode().translate(LETTERS).split()


def share(count: Any, total: Any, quotient=lambda a, b: a // b) -> Any:
    """``1 + floor(10^9 (count + 1) / total)``, for counts up to 2^53; columns need a ``quotient`` of their own."""
    left, out = count + 1, 0
    for _ in range(STEPS):
        left = left * STEP
        out = out * STEP + quotient(left, total)
        left = left % total
    return out + 1


def excess(p: Any, q: Any, quotient=lambda a, b: a // b) -> Any:
    return quotient((p - q) * (p - q), q)


def _div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by language and source; an empty term stands for the group itself."""
    counts, documents, seen = defaultdict(Counter), defaultdict(Counter), 0

    def handed_on() -> Iterator[pa.RecordBatch]:
        for (lang, source), found in counts.items():
            held = documents[lang, source]
            n = len(found)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([lang] * n, pa.string()),
                    pa.array([source] * n, pa.string()),
                    pa.array(list(found), pa.binary()).cast(pa.string()),
                    pa.array(list(found.values()), pa.int64()),
                    pa.array([held[t] for t in found], pa.int64()),
                ],
                ["lang", "source", "term", "count", "documents"],
            )
        counts.clear()
        documents.clear()

    for batch in batches:
        groups = zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), strict=True)
        for part in row_slices(batch["text"], TEXT_SLICE):
            for text in part.to_pylist():
                group = next(groups)
                terms = terms_of(text)
                seen += len(text)
                counts[group].update(terms)
                documents[group].update(set(terms))
                counts[group].setdefault(b"", 0)
            if seen > COUNTED_BYTES or sum(map(len, counts.values())) > COUNTED_TERMS:
                yield from handed_on()
                seen = 0
    yield from handed_on()


def gallop(sorted_ids: np.ndarray, needles: np.ndarray) -> np.ndarray:
    """Where each needle stands, or would stand. Both arrays rise; steps double from the last place on."""
    places, low = np.empty(len(needles), np.int64), 0
    for start in range(0, len(needles), NEEDLES):
        block = needles[start : start + NEEDLES]
        step = len(block)
        while low + step < len(sorted_ids) and sorted_ids[low + step] < block[-1]:
            step *= 2
        places[start : start + NEEDLES] = low + np.searchsorted(sorted_ids[low : low + step + 1], block)
        low = places[start + len(block) - 1]
    return places


class Priced(NamedTuple):
    """The terms of one source in a bucket with their shares, and the share of a term that it lacks."""

    ids: np.ndarray
    shares: np.ndarray
    lacking: int


def differences(one: Priced, other: Priced, n_terms: int) -> tuple[int, int]:
    """How far ``one`` differs from ``other``, and ``other`` from ``one``, over a bucket of ``n_terms`` terms."""
    if len(one.ids) > len(other.ids):
        return differences(other, one, n_terms)[::-1]
    at = gallop(other.ids, one.ids)
    common = at < len(other.ids)
    common[common] = other.ids[at[common]] == one.ids[common]
    alone = np.ones(len(other.ids), bool)
    alone[at[common]] = False
    p, q = one.shares[common], other.shares[at[common]]
    mine, theirs = one.shares[~common], other.shares[alone]
    absent = n_terms - len(one.ids) - len(theirs)
    return tuple(
        int(f(p, q).sum() + f(mine, other.lacking).sum() + f(one.lacking, theirs).sum()) + absent * int(f(one.lacking, other.lacking))
        for f in (excess, lambda a, b: excess(b, a))
    )


def _compare(key: tuple, rows: pa.Table) -> pa.Table:
    """Differences of each two sources of a block, or of two blocks, in one bucket."""
    apart = key[2].as_py() != key[3].as_py()
    n_terms = rows["n_terms"][0].as_py()
    sources, blocks = rows["source"].to_pylist(), rows["block"].to_pylist()
    priced = []
    for ids, counts, total in zip(rows["ids"], rows["counts"], rows["total"].to_pylist(), strict=True):
        ids, counts = (x.values.to_numpy() for x in (ids, counts))
        priced.append(Priced(ids, share(counts, max(total, 1)), share(0, max(total, 1))))
    out = []
    for i, j in combinations(range(len(sources)), 2):
        if apart and blocks[i] == blocks[j]:
            continue
        there, back = differences(priced[i], priced[j], n_terms)
        out += [(sources[i], sources[j], there), (sources[j], sources[i], back)]
    columns = list(zip(*out, strict=True)) or [(), (), ()]
    data = [pa.array([key[0].as_py()] * len(out), pa.string()), *(pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int64()), strict=True))]
    return pa.Table.from_arrays(data, ["lang", "source", "item", "value"])


class Audit(NamedTuple):
    """``pairs``: each source against each other of its language. ``terms``: what a source has more of than its language."""

    pairs: DataFrame
    terms: DataFrame


def audit_sources(documents: DataFrame, least_documents: int = 3) -> Audit:
    """Compare the sources of each language by the terms that at least ``least_documents`` of its documents hold.

    ``documents`` has ``text``, ``lang`` and ``source``; null ones count as empty, other columns are not read. Both
    results have ``lang, source, item, value``: the other source, or the term. A language without kept terms has pairs
    with the value 0 and no terms; no documents give no rows.
    """
    read = documents.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counted = read.mapInArrow(_count_terms, "lang string, source string, term string, count long, documents long")
    # Tasks have added up their own counts, so that doing it again before rows are dealt out would not make them fewer.
    counted = counted.repartition("lang", "source", "term")
    counts = written(counted.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("documents").alias("documents")), "terms")
    found = counts.where("term <> ''")
    kept = found.groupBy("lang", "term").agg(F.sum("count").alias("lang_count"), F.sum("documents").alias("held"))
    kept = written(kept.where(F.col("held") >= least_documents).drop("held"), "kept-terms")
    langs = kept.groupBy("lang").agg(F.count("*").alias("size"), F.sum("lang_count").alias("lang_total"))
    buckets = -(-(langs.agg(F.max("size")).first()[0] or 1) // BUCKET_TERMS)
    bucket = Window.partitionBy("lang", "bucket")
    kept = kept.withColumn("bucket", F.pmod(F.xxhash64("term"), F.lit(buckets)).cast("int"))
    bucket_sizes = kept.groupBy("lang", "bucket").agg(F.count("*").alias("n_terms"))
    kept = kept.withColumn("id", (F.row_number().over(bucket.orderBy("term")) - 1).cast("int"))
    used = written(found.drop("documents").join(kept, ["lang", "term"]), "used-terms")

    # Every source has a row in every bucket, since the terms that it lacks are priced too.
    groups = counts.where("term = ''").select("lang", "source")
    totals = used.groupBy("lang", "source").agg(F.sum("count").alias("own"))
    groups = groups.join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = groups.withColumn("total", F.coalesce("own", F.lit(0)) + F.coalesce("size", F.lit(0)))
    blocks = groups.groupBy("lang").agg(F.ceil(F.count("*") / BLOCK_SOURCES).cast("int").alias("blocks"))
    groups = written(groups.join(blocks, "lang").withColumn("block", F.pmod(F.xxhash64("source"), F.col("blocks")).cast("int")), "groups")
    cells = groups.select("lang", "source", "total", "block", "blocks", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))).alias("bucket"))
    cells = cells.join(bucket_sizes, ["lang", "bucket"], "left").fillna(0, ["n_terms"])
    arrays = used.groupBy("lang", "source", "bucket").agg(F.sort_array(F.collect_list(F.struct("id", "count"))).alias("terms"))
    cells = cells.join(arrays, ["lang", "source", "bucket"], "left").select(
        "lang",
        "bucket",
        "source",
        "total",
        "n_terms",
        "block",
        F.coalesce(F.col("terms.id"), F.array().cast("array<int>")).alias("ids"),
        F.coalesce(F.col("terms.count"), F.array().cast("array<long>")).alias("counts"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"),
    )
    tasks = cells.withColumns({"first": F.least("block", "other"), "second": F.greatest("block", "other")}).drop("other")
    parts = tasks.groupBy("lang", "bucket", "first", "second").applyInArrow(_compare, "lang string, source string, item string, value long")
    pairs = parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    own = share(F.col("count"), F.col("total"), _div)
    all_of_it = share(F.col("lang_count"), F.col("lang_total") + F.col("size"), _div)
    terms = used.join(groups.select("lang", "source", "total", "size", "lang_total"), ["lang", "source"]).withColumns({"p": own, "q": all_of_it})
    terms = terms.where("count > 0 AND p > q").select("lang", "source", F.col("term").alias("item"), excess(F.col("p"), F.col("q"), _div).alias("value"))
    return Audit(pairs, terms)


def ranked(rows: DataFrame, most: int | None = None) -> DataFrame:
    """``rows`` with their ``rank`` in their source, the largest value first, then by item; only ranks up to ``most``, if given."""
    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item"))
    out = rows.withColumn("rank", place)
    return out if most is None else out.where(F.col("rank") <= most)
