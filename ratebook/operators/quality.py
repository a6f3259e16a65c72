"""Data checks on the stored tables. A check returns its offending keys or rows; it passes when empty.

All checks are one scan plus, for the uniqueness checks, one aggregation with a
map-side partial count, so they scale with the tables and are not affected by
hot keys (a repeated key shuffles one partial count per map task).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratebook.functions.calendar import is_working_day, week_day
from ratebook.functions.numbers import thousandths


def repeated_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keys (all non-NULL) found in more than one row, with ``n_records``."""
    present = df
    for k in keys:
        present = present.where(F.col(k).isNotNull())
    counted = present.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_records"))
    return counted.where(F.col("n_records") > 1)


def rows_with_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows with a NULL in any of ``columns``, all columns unchanged."""
    condition = F.lit(False)
    for c in columns:
        condition = condition | F.col(c).isNull()
    return df.where(condition)


def check_days_unique(days: DataFrame) -> DataFrame:
    return repeated_keys(days, ["source_id", "date_valid"])


def check_days_not_null(days: DataFrame) -> DataFrame:
    return rows_with_null(days, ["date_valid"])


def check_rates_unique(rates: DataFrame) -> DataFrame:
    return repeated_keys(rates, ["source_id", "date_valid", "currency_code"])


def check_rates_not_null(rates: DataFrame) -> DataFrame:
    return rows_with_null(rates, ["date_valid", "currency_code"])


def _flag_text(c: str) -> F.Column:
    return F.when(F.col(c).isNull(), F.lit(None)).otherwise(F.lower(F.col(c).cast("string")))


def check_days_calendar(days: DataFrame) -> DataFrame:
    """Stored day flags that disagree with the calendar or with each other, one row per issue."""
    d = F.col("date_valid")
    dated = days.where(d.isNotNull())
    # The calendar is worked out once for each date. There are at most as many rows as calendar days.
    calendar = dated.select(d).distinct().select(d, week_day(d).alias("real_week_day"), is_working_day(d).alias("real_working_day"))
    stale = F.col("working_day") & (F.col("date_exchange_rate") != d)
    checks = [
        ("week_day", F.col("week_day").eqNullSafe(F.col("real_week_day")), F.col("week_day").cast("string")),
        ("working_day", F.col("working_day").eqNullSafe(F.col("real_working_day")), _flag_text("working_day")),
        ("correction", F.col("correction_needed").eqNullSafe(stale), _flag_text("correction_needed")),
    ]
    issues = F.array(
        *[
            F.struct(F.lit(name).alias("issue"), (~agrees).alias("bad"), value.alias("stored_value"))
            for name, agrees, value in checks
        ]
    )
    flagged = dated.join(F.broadcast(calendar), "date_valid").select("source_id", "date_valid", F.explode(issues).alias("i"))
    return flagged.where(F.col("i.bad")).select(
        "source_id", "date_valid", F.col("i.issue").alias("issue"), F.col("i.stored_value").alias("stored_value")
    )


def suspect_rates(rates: DataFrame, days: int = 7, percent: int = 10) -> DataFrame:
    """Rates more than ``percent`` above or below the usual price of their currency around their day, with ``usual_rate``.

    The usual price of one unit is the median (of two middle values, the lower) of the same publisher's rates of that code
    up to ``days`` before and after, without the day itself; repeated rows count each time. Rows without a date or code or
    with an amount of 0 take no part. Rates are compared as whole thousandths, so that a difference of exactly
    ``percent`` is not suspect.

    A window holds the rows of one publisher and code, which the calendar bounds.
    """
    known = rates.where(F.col("date_valid").isNotNull() & F.col("currency_code").isNotNull() & (F.col("currency_ammount") != 0))
    units = F.abs(F.col("currency_ammount").cast("long"))
    milli = thousandths(F.col("exchange_rate_amount")) * F.signum("currency_ammount").cast("long")
    known = known.withColumns({"day": F.unix_date("date_valid"), "units": units, "milli": milli})
    around = Window.partitionBy("source_id", "currency_code").orderBy("day").rangeBetween(-days, days)
    quotes = F.collect_list(F.struct((F.col("milli") / F.col("units")).alias("price"), "milli", "units", "day")).over(around)
    near = known.withColumn("quotes", quotes).withColumn("near", F.array_sort(F.filter("quotes", lambda x: x["day"] != F.col("day"))))
    judged = near.withColumn("usual", F.get("near", F.floor((F.size("near") - 1) / 2).cast("int")))
    mine, usual = F.col("milli") * F.col("usual.units"), F.col("usual.milli") * F.col("units")
    suspect = (100 * mine > (100 + percent) * usual) | ((100 + percent) * mine < 100 * usual)
    return judged.where(suspect).select(
        "source_id",
        "date_valid",
        "currency_code",
        "currency_ammount",
        "exchange_rate_amount",
        (F.col("usual.price") / 1000 * F.col("currency_ammount")).alias("usual_rate"),
    )


def run_data_tests(rates: DataFrame, days: DataFrame) -> DataFrame:
    """The four key checks as counts: ``(check_name, failures, passed)``."""
    parts = [
        check_days_unique(days).agg(F.lit("days_unique").alias("check_name"), F.count(F.lit(1)).alias("failures")),
        check_days_not_null(days).agg(F.lit("days_not_null").alias("check_name"), F.count(F.lit(1)).alias("failures")),
        check_rates_unique(rates).agg(F.lit("rates_unique").alias("check_name"), F.count(F.lit(1)).alias("failures")),
        check_rates_not_null(rates).agg(F.lit("rates_not_null").alias("check_name"), F.count(F.lit(1)).alias("failures")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("check_name", "failures", (F.col("failures") == 0).alias("passed"))
