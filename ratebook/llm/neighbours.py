"""The next row of a table in the order of a key, without sorting the table in one task."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


class Ordered(NamedTuple):
    """Rows dealt out by ranges of a key, the window in which ``lead`` finds the next row, and which rows to keep."""

    rows: DataFrame
    window: WindowSpec
    kept: Column


def _range_of(key: Column, tops: np.ndarray) -> Column:
    """The number of the range that a key lies in, by the greatest key of each."""

    def ranges(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(np.searchsorted(tops, batch.to_numpy(zero_copy_only=False)), pa.int32())

    return F.arrow_udf(ranges, "int")(key)


def in_falling_order(rows: DataFrame, key: str, tie: str) -> Ordered:
    """Deal the rows out once so that each finds the next one in falling order of the long ``key``.

    After the last row comes the first. Equal keys follow each other in the order of ``tie``; null keys come last.

    The keys are cut into ranges at some of their own values. The first row of each range is also given, at its end,
    to the range before, so every range finds its neighbours by itself. Those second copies are not among ``kept``.
    """
    order = F.coalesce(F.col(key).cast("long"), F.lit(np.iinfo(np.int64).min))
    n = 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = [float(x) for x in np.linspace(0, 1, n + 1)[1:]]
    found = rows.agg(F.percentile_approx(order, cuts, 10 * n)).first()[0]
    # The cuts are worked out in doubles, so large ones may be no key: the greatest key of each range takes their place.
    greatest = rows.select(order.alias("key")).groupBy(_range_of(F.col("key"), np.unique(np.array(found or [0], np.int64)))).agg(F.max("key"))
    tops = np.unique(np.array([top for _, top in greatest.collect()] or [0], np.int64))
    dealt = rows.withColumn("order_key", order).withColumn("order_range", _range_of(F.col("order_key"), tops))
    is_top = F.col("order_key") == F.element_at(F.lit([int(t) for t in tops]), F.col("order_range") + 1)
    dealt = dealt.withColumn("order_again", F.explode(F.when(is_top, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))))
    dealt = dealt.withColumn("order_range", (F.col("order_range") + F.col("order_again")) % len(tops))
    window = Window.partitionBy("order_range").orderBy("order_again", F.col("order_key").desc(), tie)
    return Ordered(dealt, window, F.col("order_again") == 0)
