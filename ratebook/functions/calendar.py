"""The national working-day calendar as column expressions.

Working days are Monday to Friday except the public holidays below. Everything
is plain date arithmetic on the column, so it runs inside whole-stage codegen
with no join, lookup table or Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Public holidays on fixed dates, as (month, day): New Year, Labour Day,
# Liberation Day, Saints Cyril and Methodius, Jan Hus Day, Statehood Day,
# Independence Day, Freedom and Democracy Day, Christmas Eve, Christmas Day,
# St Stephen's Day.
FIXED_HOLIDAYS = [(1, 1), (5, 1), (5, 8), (7, 5), (7, 6), (9, 28), (10, 28), (11, 17), (12, 24), (12, 25), (12, 26)]

# Good Friday became a public holiday in this year.
GOOD_FRIDAY_FROM_YEAR = 2016


def _div(a: Column, b: int) -> Column:
    return F.floor(a / F.lit(b)).cast("int")


def easter_sunday(year: Column) -> Column:
    """Gregorian Easter Sunday of ``year`` (anonymous Gregorian algorithm, Meeus/Jones/Butcher)."""
    y = year.cast("int")
    a = F.pmod(y, F.lit(19))
    b = _div(y, 100)
    c = F.pmod(y, F.lit(100))
    d = _div(b, 4)
    e = F.pmod(b, F.lit(4))
    f = _div(b + 8, 25)
    g = _div(b - f + 1, 3)
    h = F.pmod(19 * a + b - d - g + 15, F.lit(30))
    i = _div(c, 4)
    k = F.pmod(c, F.lit(4))
    el = F.pmod(32 + 2 * e + 2 * i - h - k, F.lit(7))
    m = _div(a + 11 * h + 22 * el, 451)
    n = h + el - 7 * m + 114
    return F.make_date(y, _div(n, 31), F.pmod(n, F.lit(31)) + 1)


def week_day(date: Column) -> Column:
    """Monday 0 to Sunday 6, as SMALLINT."""
    return F.weekday(date).cast("smallint")


def is_fixed_holiday(date: Column) -> Column:
    md = F.month(date) * 100 + F.dayofmonth(date)
    return md.isin([m * 100 + d for m, d in FIXED_HOLIDAYS])


def is_holiday(date: Column) -> Column:
    # Easter is referenced once (as a day offset): repeating its large expression
    # would push the generated code past the size where Spark stops compiling it.
    from_easter = F.datediff(date, easter_sunday(F.year(date)))
    return (
        is_fixed_holiday(date)
        | (from_easter == 1)
        | ((F.year(date) >= GOOD_FRIDAY_FROM_YEAR) & (from_easter == -2))
    )


def is_working_day(date: Column) -> Column:
    """True on Monday-Friday dates that are not public holidays; NULL for a NULL date.

    Plain boolean logic on purpose: wrapping the holiday test in a CASE WHEN
    makes the generated code too large for Spark to compile, and evaluation
    falls back to the interpreter (about 25 times slower).
    """
    return (F.weekday(date) < 5) & ~is_holiday(date)
