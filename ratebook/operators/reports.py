"""Monitoring reports over the stored tables: gaps, orphans, stale days, unit and name changes.

Per-series orderings (previous date of a currency, calendar gaps of a
publisher) are computed on day-level rows: one row per publisher, currency and
date after a map-side partial aggregation. Their size per partition key is
bounded by the calendar span of the history, not by the number of rate rows,
so a publisher holding a large share of all rows does not make one task large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratebook.functions.dates import month_start

DAY_KEY = ["source_id", "date_valid"]


def orphan_rates(rates: DataFrame, days: DataFrame) -> DataFrame:
    """Publisher days with rates but no day row (``rates_only``) or the reverse (``days_only``)."""
    r = rates.where(F.col("date_valid").isNotNull()).groupBy(*DAY_KEY).agg(F.count(F.lit(1)).alias("n_r"))
    d = days.where(F.col("date_valid").isNotNull()).groupBy(*DAY_KEY).agg(F.count(F.lit(1)).alias("n_d"))
    both = r.join(d, DAY_KEY, "full_outer")
    return both.where(F.col("n_r").isNull() | F.col("n_d").isNull()).select(
        *DAY_KEY,
        F.when(F.col("n_d").isNull(), F.lit("rates_only")).otherwise(F.lit("days_only")).alias("side"),
        F.coalesce(F.col("n_r"), F.col("n_d")).alias("n_rows"),
    )


def history_spans(days: DataFrame) -> DataFrame:
    """Per publisher, its least and greatest non-NULL stored date."""
    return (
        days.where(F.col("date_valid").isNotNull())
        .groupBy("source_id")
        .agg(F.min("date_valid").alias("first_date"), F.max("date_valid").alias("last_date"))
    )


def calendar_spine(spans: DataFrame) -> DataFrame:
    """Every date from ``first_date`` to ``last_date`` of each publisher, as ``date_valid``."""
    return spans.select(
        "source_id",
        F.explode(F.sequence("first_date", "last_date")).alias("date_valid"),
    )


def missing_days(days: DataFrame) -> DataFrame:
    """Calendar days inside each publisher's stored span that have no day row."""
    stored = days.where(F.col("date_valid").isNotNull()).select(*DAY_KEY)
    return calendar_spine(history_spans(days)).join(stored, DAY_KEY, "left_anti")


def stale_days_report(days: DataFrame) -> DataFrame:
    """Per publisher and month: distinct working days, distinct stale days and their share."""
    per_day = (
        days.where(F.col("date_valid").isNotNull())
        .groupBy(*DAY_KEY)
        .agg(F.bool_or("working_day").alias("w"), F.bool_or("correction_needed").alias("c"))
    )
    monthly = per_day.groupBy("source_id", month_start(F.col("date_valid")).alias("month")).agg(
        F.count_if(F.col("w")).alias("working_days"), F.count_if(F.col("c")).alias("stale_days")
    )
    return monthly.select(
        "source_id",
        "month",
        "working_days",
        "stale_days",
        F.when(F.col("working_days") > 0, F.col("stale_days") / F.col("working_days")).alias("stale_share"),
    )


def _series_days(rates: DataFrame, **aggs) -> DataFrame:
    keyed = rates.where(F.col("date_valid").isNotNull() & F.col("currency_code").isNotNull())
    return keyed.groupBy("source_id", "currency_code", "date_valid").agg(
        *[expr.alias(name) for name, expr in aggs.items()]
    )


def series_order() -> Window:
    """Dates of one publisher's currency, in order."""
    return Window.partitionBy("source_id", "currency_code").orderBy("date_valid")


def unit_changes(rates: DataFrame) -> DataFrame:
    """Dates where a currency's (greatest) quoted unit differs from its previous date's."""
    daily = _series_days(rates, amount=F.max("currency_ammount"))
    with_prev = daily.withColumn("old_amount", F.lag("amount").over(series_order()))
    changed = with_prev.where(F.col("old_amount").isNotNull() & (F.col("old_amount") != F.col("amount")))
    return changed.select(
        "source_id", "currency_code", "date_valid", "old_amount", F.col("amount").alias("new_amount")
    )


def name_changes(rates: DataFrame) -> DataFrame:
    """Dates where the (least) country and currency names behind a code differ from the previous date's."""
    keyed = rates.where(F.col("date_valid").isNotNull() & F.col("currency_code").isNotNull())
    # Both steps share one shuffle and one sort: the first row of each date has its least names.
    series = Window.partitionBy("source_id", "currency_code").orderBy("date_valid", "country_name", "currency_name")
    ordered = keyed.select("source_id", "currency_code", "date_valid", "country_name", "currency_name")
    daily = ordered.withColumn("before", F.lag("date_valid").over(series)).where("before is null or before < date_valid")
    names = F.struct("country_name", "currency_name")
    changed = daily.withColumn("old", F.lag(names).over(series)).where(F.col("old").isNotNull() & (F.col("old") != names))
    return changed.select(
        "source_id",
        "currency_code",
        "date_valid",
        F.col("old.country_name").alias("old_country_name"),
        F.col("country_name").alias("new_country_name"),
        F.col("old.currency_name").alias("old_currency_name"),
        F.col("currency_name").alias("new_currency_name"),
    )


def currency_catalog(rates: DataFrame) -> DataFrame:
    """One row per publisher and code: span, days quoted, and latest names and unit."""
    keyed = rates.where(F.col("date_valid").isNotNull() & F.col("currency_code").isNotNull())
    series = ["source_id", "currency_code"]
    spans = keyed.select(*series, "date_valid").distinct().groupBy(*series).agg(
        F.min("date_valid").alias("first_date"), F.max("date_valid").alias("last_date"), F.count(F.lit(1)).alias("n_days")
    )
    # A code has few names and units, so almost all rows fold into one before they are shuffled.
    uses = keyed.groupBy(*series, "country_name", "currency_name", "currency_ammount").agg(F.max("date_valid").alias("last_date"))
    latest = uses.groupBy(*series, "last_date").agg(
        F.min(F.struct("country_name", "currency_name")).alias("names"), F.max("currency_ammount").alias("currency_ammount")
    )
    return spans.join(latest, [*series, "last_date"]).select(
        *series, "first_date", "last_date", "n_days", "names.country_name", "names.currency_name", "currency_ammount"
    )


def source_coverage(sources: DataFrame, days: DataFrame, rates: DataFrame, bulletins: DataFrame) -> DataFrame:
    """Per publisher: stored span and days, currencies quoted, landed files and last arrival."""
    day_stats = (
        days.where(F.col("date_valid").isNotNull())
        .groupBy("source_id")
        .agg(
            F.min("date_valid").alias("first_date"),
            F.max("date_valid").alias("last_date"),
            F.count_distinct("date_valid").alias("n_days"),
        )
    )
    codes = (
        rates.where(F.col("currency_code").isNotNull())
        .select("source_id", "currency_code")
        .distinct()
        .groupBy("source_id")
        .agg(F.count(F.lit(1)).alias("n_currencies"))
    )
    files = bulletins.groupBy("source_id").agg(
        F.count(F.lit(1)).alias("n_files"), F.max("landed_at").alias("last_landed")
    )
    joined = (
        sources.select("source_id", "source_name")
        .join(day_stats, "source_id", "left")
        .join(codes, "source_id", "left")
        .join(files, "source_id", "left")
    )
    return joined.select(
        "source_id",
        "source_name",
        "first_date",
        "last_date",
        F.coalesce("n_days", F.lit(0)).alias("n_days"),
        F.coalesce("n_currencies", F.lit(0)).alias("n_currencies"),
        F.coalesce("n_files", F.lit(0)).alias("n_files"),
        "last_landed",
    )


def latest_rates(rates: DataFrame, days: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Each publisher's stored rates of its latest day on or before ``as_of`` having both a day row and rates.

    Without ``as_of`` every stored day counts. Rates are taken per bulletin: currencies missing on that day are absent.
    """
    stored = days if as_of is None else days.where(F.col("date_valid") <= as_of)
    latest = complete_days(rates, stored).groupBy("source_id").agg(F.max("date_valid").alias("date_valid"))
    return rates.join(latest, DAY_KEY, "left_semi")


def complete_days(rates: DataFrame, days: DataFrame) -> DataFrame:
    """Publisher days that have both a day row and rates."""
    return days.select(*DAY_KEY).distinct().join(rates.select(*DAY_KEY).distinct(), DAY_KEY, "left_semi")
