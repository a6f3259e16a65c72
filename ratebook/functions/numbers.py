"""Exact decimal arithmetic for rates.

Rates are DECIMAL(7,3). Averages are computed on the integer number of
thousandths so that the mean is exact and rounds half away from zero, as
PostgreSQL's ``round(numeric, 3)`` does. Spark's ``avg`` on decimals and any
floating-point division would round some ties the other way.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def thousandths(rate: Column) -> Column:
    """A DECIMAL(7,3) rate as a BIGINT count of thousandths (exact)."""
    return (rate * F.lit(1000)).cast("bigint")


def int_div(a: Column, b: Column) -> Column:
    """Floor division of non-negative BIGINTs; NULL when ``b`` is 0."""
    return F.when(b > 0, F.call_function("div", a, b))


def rounded_mean(total_thousandths: Column, n: Column) -> Column:
    """Mean of ``n`` values summing to ``total_thousandths``, rounded half away from zero.

    Returns DECIMAL(7,3), or NULL when ``n`` is 0.
    """
    q = int_div(2 * F.abs(total_thousandths) + n, 2 * n)
    signed = F.when(total_thousandths < 0, -q).otherwise(q)
    return (signed.cast("decimal(18,0)") * F.lit(0.001).cast("decimal(4,3)")).cast("decimal(7,3)")
