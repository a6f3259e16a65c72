"""Incremental maintenance of the weekly mart: only the week groups that changed days touch are worked on.

The mart is stored as the sums and counts that its averages come from. Those of
a newly stored day are added to its week's, so the week's other rates are not
read again. A day whose rates were replaced has its week summed up anew. If a
publisher's first loaded Monday moves, all its groups are. All other rows stay,
so the result equals a full rebuild. The mart is stored by month, and only the
files of months with a touched group are written again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook import schemas
from ratebook.functions.dates import week_start
from ratebook.operators import weekly
from ratebook.plans import loads
from ratebook.plans import sqlparts as q
from ratebook.plans.store import Store
from ratebook.sources import tables

DAY_KEY = ["source_id", "date_valid"]


def moved_anchors(old_days: DataFrame, new_days: DataFrame) -> DataFrame:
    """Publishers whose first Monday differs between two versions of the day table."""
    old = weekly.first_mondays(old_days).withColumnRenamed("first_monday", "old")
    new = weekly.first_mondays(new_days).withColumnRenamed("first_monday", "new")
    both = old.join(new, "source_id", "full_outer")
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select("source_id")


def touched_weeks(days: DataFrame) -> DataFrame:
    """Publisher and Monday of the calendar weeks that the dates in ``days`` belong to."""
    return days.select("source_id", week_start(F.col("date_valid")).alias("week")).distinct()


def sums_of(rates: DataFrame, days: DataFrame, due: DataFrame, key: str, moved: DataFrame) -> DataFrame:
    """Week sums over the days whose ``key`` (``week`` or ``date_valid``) is ``due``, and all days of the ``moved`` publishers.

    The day table is cut down first, so that only rates of these days are read into the sums.
    """
    dated = weekly.anchored_days(days).withColumn("week", week_start(F.col("date_valid")))
    dated = dated.join(due.select("source_id", key).distinct().withColumn("_due", F.lit(True)), ["source_id", key], "left")
    dated = dated.join(moved.withColumn("_moved", F.lit(True)), "source_id", "left")
    chosen = dated.where(F.col("_due") | F.col("_moved")).drop("week", "_due", "_moved")
    return weekly.week_sums(rates, chosen)


def mart_of_weeks(rates: DataFrame, days: DataFrame, weeks: DataFrame, moved: DataFrame) -> DataFrame:
    """The mart's rows of the given weeks and of all weeks of the ``moved`` publishers."""
    return weekly.to_mart(weekly.averages(sums_of(rates, days, weeks, "week", moved)))


def by_month(sums: DataFrame) -> DataFrame:
    """Week sums with the column that they are stored by, the month of their week's Monday as a number like 202401."""
    monday = F.col("week_key")
    return sums.withColumn("month", F.year(monday) * 100 + F.month(monday)).select(*schemas.STORED_MART.fieldNames())


def build_mart(store: Store) -> None:
    """Write the weekly mart anew from the stored tables."""
    sums = weekly.week_sums(store.rates(), weekly.anchored_days(store.days()))
    store.write_models({"weekly_mart": by_month(sums)}, partition="month")


def stored_mart(store: Store) -> DataFrame:
    return weekly.to_mart(weekly.averages(store.model("weekly_mart", schemas.STORED_MART)))


def written(store: Store, name: str, rows: DataFrame) -> DataFrame:
    """``rows`` worked out once and read back from a scratch folder of the store, so that Spark knows how few they are."""
    path = store.scratch(name)
    rows.write.parquet(path)
    return store.spark.read.schema(rows.schema).parquet(path)


def rates_to_add(store: Store, new_days: DataFrame, moved: DataFrame) -> DataFrame:
    """Rates that hold all those of ``new_days`` and of ``moved`` publishers, but few others.

    They were loaded since the mart's last update, or stored before without a day row, which kept them out of the mart.
    """
    included = store.included_commit() or ""
    if not store.loads_since(included).where("kind = 'replace'").isEmpty():
        return store.rates()
    before, rates = store.rates_around(included)
    early = written(store, "early", before.select(*DAY_KEY).distinct().join(new_days, DAY_KEY, "left_semi"))
    if not early.isEmpty():
        rates = rates.unionByName(before.join(early, DAY_KEY, "left_semi"))
    if not moved.isEmpty():
        rates = rates.join(moved, "source_id", "left_anti").unionByName(store.rates().join(moved, "source_id", "left_semi"))
    return rates


def merge_weeks(store: Store, changed_days: DataFrame, moved: DataFrame, only_new: bool = False) -> None:
    """Bring the stored mart up to date after ``changed_days`` were stored and the first Monday of ``moved`` publishers changed.

    ``only_new`` tells that none of these days was stored before; their sums are then added to those of their weeks. Else
    touched weeks are summed up anew. Months without any keep their files.
    """
    moved = written(store, "moved", moved)
    old = store.model("weekly_mart", schemas.STORED_MART)
    kept, due = old.join(moved, "source_id", "left_anti"), old.join(moved, "source_id", "left_semi").select("month")
    if only_new:
        sums = sums_of(rates_to_add(store, changed_days, moved), store.days(), changed_days, "date_valid", moved)
    else:
        weeks = touched_weeks(changed_days).withColumnRenamed("week", "week_key")
        sums = sums_of(store.rates(), store.days(), weeks.withColumnRenamed("week_key", "week"), "week", moved)
        due = due.union(old.join(weeks, ["source_id", "week_key"], "left_semi").select("month"))
        kept = kept.join(weeks, ["source_id", "week_key"], "left_anti")
    recomputed = written(store, "weeks", by_month(sums))
    # At most one value for each month of the calendar.
    months = lambda rows: {r.month for r in rows.select("month").distinct().collect()}
    new, gone = months(recomputed), months(due)
    left = gone - new and months(kept.where(F.col("month").isin(*(gone - new))))
    # Only sums of new days share a week with rows that are kept.
    merged = lambda rows: by_month(weekly.add_up(rows.unionByName(recomputed))) if only_new else rows.unionByName(recomputed)
    if gone - new - set(left):
        # A month lost all its rows, which replacing its files by new ones cannot express.
        store.write_models({"weekly_mart": merged(kept)}, partition="month")
    elif new | gone:
        store.update_model("weekly_mart", merged(kept.where(F.col("month").isin(*(new | gone)))), "month")


def load_missing_days(store: Store, bulletins: DataFrame) -> DataFrame:
    """Load every landed day absent from the store from its first ``ok`` file; returns the report of all landed days."""
    requested = bulletins.where(F.col("date_valid").isNotNull()).select(*DAY_KEY).distinct()
    return loads.load_requested(store, requested, bulletins)


def merge_new_days(store: Store, bulletins: DataFrame) -> DataFrame:
    """Load every landed day absent from the store and merge it into the stored mart; returns the mart."""
    old_days = store.days()
    added = load_missing_days(store, bulletins).where(F.col("status") == "loaded").select(*DAY_KEY)
    merge_weeks(store, added, moved_anchors(old_days, store.days()), only_new=True)
    return stored_mart(store)


def weekly_mart_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mart over the stored tables, then every landed day not yet stored merged into it."""
    store = Store.fresh(spark, "merge", base_dir=tables_dir)
    build_mart(store)
    return merge_new_days(store, tables.bulletins(spark, tables_dir))


def tables_after_loads() -> str:
    """SQL of the stored tables plus every landed day they lack, loaded from its first ok file."""
    from ratebook.plans.landing import PARSED_CTE, RANKED_AGAINST_STORED_CTE, RATES_OF_OK_FILES, _day_info_select

    return f"""{PARSED_CTE}, {RANKED_AGAINST_STORED_CTE},
chosen AS (SELECT file_id FROM ranked WHERE status = 'ok' AND rk = 1 AND NOT stored),
new_rates AS ({RATES_OF_OK_FILES} WHERE file_id IN (SELECT file_id FROM chosen)),
new_days AS ({_day_info_select()} AND file_id IN (SELECT file_id FROM chosen)),
fx_rates AS (
    SELECT * FROM main.fx_rates
    UNION ALL SELECT source_id, date_valid, country_name, currency_name, currency_ammount, currency_code,
        exchange_rate_amount FROM new_rates),
fx_days AS (
    SELECT * FROM main.fx_days
    UNION ALL SELECT source_id, date_valid, date_exchange_rate, annual_serial_number, week_day, working_day,
        correction_needed FROM new_days)"""


WEEKLY_MART_MERGE_SQL = q.weekly_sql_over(tables_after_loads(), q.CALENDAR_WEEK, q.WEEKLY_MART_SELECT)
