"""The nearest vectors of a set of queries, by exact search in blocks.

Queries and candidates are dealt out in blocks, and a task gets one block of
each. There the vectors are rounded to whole numbers of eight bits, and tiles of
their product tell all inner products to within a proven error. Only pairs that
may be among the nearest in spite of that error are worked out again from the
vectors as they are, in double precision. Each task returns sorted lists of the
nearest for its queries, which are merged by heaps.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import merge
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Numbers in the vectors of a block, at most about (64 MB), and queries and candidates in a tile.
BLOCK_NUMBERS = 1 << 24
TILE = (1_024, 2_048)
#: Largest whole number that a component is rounded to.
TOP = 127
#: Components multiplied at once: sums of so many products of two rounded ones are exact in single precision.
EXACT_SPAN = (1 << 24) // TOP**2
#: The rounding of the bounds themselves stays far below this share of the vectors' lengths.
SLACK = 1e-9


class Rounded:
    """Vectors as multiples of a step of their own, with what the rounding left out."""

    def __init__(self, vectors: np.ndarray):
        self.step = np.maximum(np.abs(vectors).max(axis=1), np.finfo(float).tiny) / TOP
        self.codes = np.rint(vectors / self.step[:, None]).astype(np.int8)
        rounded = self.codes * self.step[:, None]
        self.length = np.linalg.norm(rounded, axis=1)
        self.error = np.linalg.norm(vectors - rounded, axis=1)


def bounds(queries: Rounded, candidates: Rounded) -> tuple[np.ndarray, np.ndarray]:
    """The least and the largest value that each inner product can have."""
    near = np.zeros((len(queries.codes), len(candidates.codes)))
    for start in range(0, queries.codes.shape[1], EXACT_SPAN):
        left, right = (x.codes[:, start : start + EXACT_SPAN].astype(np.float32) for x in (queries, candidates))
        near += left @ right.T
    near *= queries.step[:, None] * candidates.step
    # <x, y> = <x', y'> + <x - x', y'> + <x', y - y'> + <x - x', y - y'>, each of the last three at most a product of lengths.
    off = np.outer(queries.error, candidates.length + candidates.error) + np.outer(queries.length, candidates.error)
    off += SLACK * np.outer(queries.length + queries.error, candidates.length + candidates.error)
    return near - off, near + off


def nearest_in_block(queries: np.ndarray, query_ids: np.ndarray, candidates: np.ndarray, ids: np.ndarray, most: int) -> Iterator[tuple]:
    """For each query its id and the ids and inner products of its nearest candidates but itself, best first.

    ``ids`` rise, so of equal products the smaller id comes first.
    """
    rounded = [Rounded(candidates[i : i + TILE[1]]) for i in range(0, len(candidates), TILE[1])]
    for start in range(0, len(queries), TILE[0]):
        tile, own = queries[start : start + TILE[0]], query_ids[start : start + TILE[0]]
        codes = Rounded(tile)
        # The least value that the last of the nearest can have, as far as seen.
        lows = np.full((len(tile), most), -np.inf)
        found = []
        for i, block in enumerate(rounded):
            low, high = bounds(codes, block)
            itself = own[:, None] == ids[i * TILE[1] : i * TILE[1] + len(block.codes)]
            low[itself] = high[itself] = -np.inf
            lows = np.partition(np.hstack([lows, low]), -most, axis=1)[:, -most:]
            row, column = np.nonzero((high >= lows[:, :1]) & (high > -np.inf))
            found.append((row, column + i * TILE[1], high[row, column]))
        row, column, high = (np.concatenate(c) for c in zip(*found, strict=True))
        keep = high >= lows[row, 0]
        row, column = row[keep], column[keep]
        exact = np.empty(len(row))
        for i in range(0, len(row), TILE[0] * 64):
            part = slice(i, i + TILE[0] * 64)
            exact[part] = np.einsum("ij,ij->i", tile[row[part]], candidates[column[part]])
        order = np.lexsort((column, -exact, row))
        begin = np.searchsorted(row[order], np.arange(len(tile) + 1))
        for n, query in enumerate(own.tolist()):
            best = order[begin[n] : begin[n + 1]][:most]
            yield query, ids[column[best]], exact[best]


def _matrix(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The vectors in the order of their ids, and these."""
    ids = rows["id"].to_numpy()
    order = np.argsort(ids, kind="stable")
    flat = rows["vector"].combine_chunks().flatten().to_numpy()
    return flat.reshape(len(ids), -1)[order].astype(np.float64), ids[order]


def _merged(most: int):
    def merged(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        """The best of several sorted lists of (-score, id)."""
        kind = pa.list_(pa.struct([("back", pa.float64()), ("id", pa.int64())]))
        for batch in batches:
            out = []
            for lists in batch.to_pylist():
                entries = [[(e["back"], e["id"]) for e in part] for part in lists]
                out.append([{"back": back, "id": i} for back, i in islice(merge(*entries), most)])
            yield pa.array(out, kind)

    return merged


def nearest_vectors(vectors: DataFrame, is_query: str, most: int = 20, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``query_id, rank, id, score``: the ``most`` candidates with the largest inner product for each query, best first.

    ``is_query`` is an SQL condition on the ``vectors`` that are searched for; candidates are all but the query's own.
    Equal scores are ranked by id. Vectors that are null, empty or zero or hold a null, infinite or undefined
    component take no part, nor do rows without a key. Of rows that share a key, the one with the least vector counts.
    Vectors are compared with those of their own length. A query without any candidate has no rows.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    known = vectors.where(F.col(key).isNotNull() & (F.size(vector) > 0) & finite & F.exists(vector, lambda x: x != 0))
    known = known.withColumn("asked", F.coalesce(F.expr(is_query), F.lit(False)))
    rows = known.groupBy(F.col(key).cast("long").alias("id")).agg(F.min(F.struct(F.col(vector).alias("vector"), "asked")).alias("row"))
    rows = rows.select("id", "row.*", F.size("row.vector").alias("size"))
    # Of equal vectors only those with the smallest ids can be among the nearest; one more, since a query may be one of them.
    alike = Window.partitionBy(F.xxhash64("vector"), "vector").orderBy("id")
    candidates = rows.drop("asked").withColumn("place", F.row_number().over(alike)).where(F.col("place") <= most + 1).drop("place")
    n_rows, longest = vectors.agg(F.count("*"), F.max(F.size(vector))).first()
    block = max(1, BLOCK_NUMBERS // max(1, longest or 0))
    # A block for each task of a shuffle, or more if they would grow too large. Results do not depend on it.
    n_candidates = max(int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-n_rows // block))
    n_queries = max(1, -(-n_rows // block))
    in_block = lambda seed, n: F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = rows.where("asked").select("id", "vector", "size", in_block(1, n_queries).alias("queries"), every(n_candidates).alias("candidates"))
    right = candidates.select("id", "vector", "size", every(n_queries).alias("queries"), in_block(2, n_candidates).alias("candidates"))

    entry = pa.struct([("back", pa.float64()), ("id", pa.int64())])

    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        out = []
        if len(queries) and len(candidates):
            for query, ids, scores in nearest_in_block(*_matrix(queries), *_matrix(candidates), most):
                out.append((query, [{"back": -s, "id": i} for s, i in zip(scores.tolist(), ids.tolist(), strict=True)]))
        columns = list(zip(*out, strict=True)) or [(), ()]
        return pa.table([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.list_(entry))], ["query_id", "best"])

    cell = ["size", "queries", "candidates"]
    lists = "array<struct<back: double, id: long>>"
    found = left.groupBy(*cell).cogroup(right.groupBy(*cell)).applyInArrow(search, f"query_id long, best {lists}")
    best = found.groupBy("query_id").agg(F.collect_list("best").alias("lists"))
    best = best.select("query_id", F.posexplode(F.arrow_udf(_merged(most), lists)("lists")).alias("place", "near"))
    return best.select("query_id", (F.col("place") + 1).alias("rank"), "near.id", (-F.col("near.back")).alias("score"))
