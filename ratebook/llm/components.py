"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.session import shared_dir


def connected(links: DataFrame) -> DataFrame:
    """The component of each vertex of ``links`` (``a, b``), as ``vertex`` and its smallest member ``root``.

    Alternating star contraction: every vertex hands its smallest neighbour to its larger ones, then to its smaller
    ones, until nothing changes. That takes steps in the order of the square of the logarithm of the longest path.
    Each step is written to the shared checkpoint folder. No links give no rows.
    """
    shared_dir(links.sparkSession)
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct().checkpoint()
    before = None
    while (state := _state(edges)) != before:
        before = state
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v")
        edges = small.unionByName(least.select("u", F.col("m").alias("v"))).distinct().checkpoint()
    roots = edges.groupBy(F.col("u").alias("vertex")).agg(F.min("v").alias("root"))
    return roots.unionByName(edges.select(F.col("v").alias("vertex"), F.col("v").alias("root")).distinct())


def _state(edges: DataFrame) -> tuple:
    """A digest of a set of edges."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.pmod(F.xxhash64("v", "u"), F.lit(1 << 20)))).first())
