"""Groups too large for one task, dealt out so that each two of their rows still meet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: One row in so many is counted to learn which groups are crowded. Results do not depend on it.
COUNTED = 64


def sampled(row: Column) -> Column:
    """Whether a row is one of those that are counted."""
    return F.pmod(F.xxhash64(row), F.lit(COUNTED)) == 0


def dealt(rows: DataFrame, counted: DataFrame, group: list[str], row: Column, size: int) -> DataFrame:
    """``rows`` with a column ``pair``, partitioned and sorted by ``group`` and ``pair``.

    A group of more than about ``size`` rows is cut into blocks by a hash of ``row``, and each row goes to every pair
    of blocks that holds its own. Other groups stay whole, as pair 0. ``counted`` has the groups of the rows that
    ``sampled`` picks.
    """
    crowded = counted.groupBy(*group).count().where(F.col("count") * COUNTED > size)
    crowded = crowded.select(*group, F.ceil(F.col("count") * COUNTED / size).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64(row, F.lit(1)), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: F.least(own, b) * F.col("blocks") + F.greatest(own, b))
    pair = F.explode(F.when(F.col("blocks").isNull(), F.array(F.lit(0))).otherwise(pairs))
    spread = rows.join(crowded, group, "left").withColumn("pair", pair).drop("blocks")
    return spread.repartition(*group, "pair").sortWithinPartitions(*group, "pair")
