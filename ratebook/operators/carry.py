"""Carry-forward of whole bulletins over the calendar, the filled daily detail and its weekly mart.

A publisher's weekend, holiday and missing days show the latest bulletin
published on or before them. This is a backward as-of join at day level:

1. publication days are the stored days served their own bulletin;
2. a per-publisher spine of calendar days gets, with a running ``max`` over
   the days in date order, the latest publication day ``p`` on or before it
   (one row per publisher-day: the window is bounded by the calendar span,
   however many rates a publisher quotes);
3. the spine is equi-joined on ``(source_id, p)`` to the rates of ``p``.

Rates are never filled per currency: a currency absent from ``p`` is absent on
the days that carry ``p``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratebook.functions.calendar import is_working_day, week_day
from ratebook.operators import weekly
from ratebook.operators.reports import calendar_spine, history_spans

DAY_KEY = ["source_id", "date_valid"]


def publication_days(days: DataFrame) -> DataFrame:
    """Distinct stored days that were served their own bulletin."""
    d = F.col("date_valid")
    return days.where(d.isNotNull() & (d == F.col("date_exchange_rate"))).select(*DAY_KEY).distinct()


def carried_days(days: DataFrame, until: Column | None = None) -> DataFrame:
    """Spine of each publisher's stored span with ``date_exchange_rate``, the publication day it carries.

    The spine goes on to the date ``until``, if that is later than the publisher's last stored day.
    """
    pub = publication_days(days).withColumn("is_pub", F.lit(True))
    spans = history_spans(days)
    if until is not None:
        spans = spans.withColumn("last_date", F.greatest("last_date", until))
    spine = calendar_spine(spans).join(pub, DAY_KEY, "left")
    upto = Window.partitionBy("source_id").orderBy("date_valid").rowsBetween(Window.unboundedPreceding, 0)
    carried = spine.withColumn(
        "date_exchange_rate", F.max(F.when(F.col("is_pub"), F.col("date_valid"))).over(upto)
    )
    return carried.where(F.col("date_exchange_rate").isNotNull()).select(*DAY_KEY, "date_exchange_rate")


FILLED_COLUMNS = [
    "source_id",
    "date_valid",
    "date_exchange_rate",
    "country_name",
    "currency_name",
    "currency_ammount",
    "currency_code",
    "exchange_rate_amount",
]
DAY_FACTS = ["week_day", "working_day", "correction_needed"]


def quotes_on(rates: DataFrame, carried: DataFrame) -> DataFrame:
    """The rates of the bulletin that each day of ``carried`` shows, with all columns of both."""
    quotes = rates.withColumnRenamed("date_valid", "date_exchange_rate")
    return quotes.join(carried, ["source_id", "date_exchange_rate"])


def carry_forward(rates: DataFrame, days: DataFrame, until: Column | None = None) -> DataFrame:
    """Every calendar day of each publisher's history with the whole latest bulletin on or before it; see ``carried_days``."""
    return quotes_on(rates, carried_days(days, until)).select(*FILLED_COLUMNS)


def with_day_facts(days: DataFrame) -> DataFrame:
    """Add weekday, working-day flag and stale flag computed from the dates."""
    d = F.col("date_valid")
    working = is_working_day(d)
    stale = working & (F.col("date_exchange_rate") != d)
    return days.select("*", *[c.alias(n) for c, n in zip((week_day(d), working, stale), DAY_FACTS, strict=True)])


def filled_daily_detail(rates: DataFrame, days: DataFrame) -> DataFrame:
    """The carried rates with recomputed day facts, which are worked out once a day, not for each rate."""
    return quotes_on(rates, with_day_facts(carried_days(days))).select(*FILLED_COLUMNS, *DAY_FACTS)


def weekly_mart_filled(rates: DataFrame, days: DataFrame) -> DataFrame:
    """Weekly mart over the filled daily detail, anchored on each publisher's first filled Monday.

    The anchor and the trim are decided on the day-level spine (days whose
    carried bulletin has at least one rate), before the expansion to rates.
    """
    quote_days = rates.select(F.col("source_id"), F.col("date_valid").alias("date_exchange_rate")).distinct()
    spine = carried_days(days).join(quote_days, ["source_id", "date_exchange_rate"], "left_semi")
    monday = F.when(F.weekday("date_valid") == 0, F.col("date_valid"))
    anchored = spine.withColumn("first_monday", F.min(monday).over(Window.partitionBy("source_id")))
    kept = anchored.where(F.col("date_valid") >= F.col("first_monday")).drop("first_monday")
    return weekly.to_mart(weekly.averages(weekly.week_sums(rates, with_day_facts(kept), quoted="date_exchange_rate")))
