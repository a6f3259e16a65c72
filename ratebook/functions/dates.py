"""Date helpers: UTC dates of timestamps, strict ISO parsing, backfill windows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Months of history a backfill reloads, ending the day before its run date.
BACKFILL_MONTHS = 3


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def parse_iso_date_strict(text: Column) -> Column:
    """``YYYY-MM-DD`` exactly (four-digit year, two-digit month and day, a real date); else NULL."""
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(text, "yyyy-MM-dd"))


def window_start(today: Column) -> Column:
    """First day of the backfill window: ``today`` minus three calendar months, clamped to month end."""
    return F.add_months(today, -BACKFILL_MONTHS)


def window_dates(today: Column) -> Column:
    """Array of every date from the window start through the day before ``today``."""
    start, end = window_start(today), F.date_sub(today, 1)
    return F.when(start <= end, F.sequence(start, end)).otherwise(
        F.array().cast("array<date>")
    )


def month_start(date: Column) -> Column:
    return F.trunc(date, "month")


def week_start(date: Column) -> Column:
    """Monday of the calendar week of ``date``."""
    return F.trunc(date, "week")
