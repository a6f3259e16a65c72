"""Order-insensitive comparison of query results, for checks and tests.

Values are normalised so that results from Spark and from other engines
compare equal when they hold the same data: decimals by value, dates and
timestamps in ISO form (timestamps in UTC), and NaN as NULL.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from collections.abc import Iterable, Sequence


def normalise(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return format(value.normalize(), "f") if value == value else None
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat(sep=" ")
    if isinstance(value, dt.date):
        return value.isoformat()
    if hasattr(value, "item"):  # numpy scalars
        return normalise(value.item())
    return value


def as_multiset(rows: Iterable[Sequence]) -> Counter:
    return Counter(tuple(normalise(v) for v in row) for row in rows)


def diff(left: Iterable[Sequence], right: Iterable[Sequence], limit: int = 5) -> str:
    """Empty string when both hold the same rows; otherwise a short description."""
    a, b = as_multiset(left), as_multiset(right)
    if a == b:
        return ""
    only_a = list((a - b).items())[:limit]
    only_b = list((b - a).items())[:limit]
    return (
        f"{sum(a.values())} vs {sum(b.values())} rows; only left: {only_a}; only right: {only_b}"
    )
