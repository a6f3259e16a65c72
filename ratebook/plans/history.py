"""Whole histories from the landed files: a load that goes on after a stop, and every version of each day's rates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratebook import schemas
from ratebook.functions.dates import month_start
from ratebook.operators import versions
from ratebook.plans import loads
from ratebook.plans.landing import PARSED_CTE
from ratebook.plans.store import Store
from ratebook.sources import tables

DAY_KEY = ["source_id", "date_valid"]
#: Months loaded as one unit. A stop costs the work of one such step at most.
MONTHS_AT_ONCE = 12
BEGIN, STEP, END = "history-begin", "history-step", "history-end"

MONTHS = T.StructType(
    [
        T.StructField("source_id", T.LongType()),
        T.StructField("month", T.DateType()),
        T.StructField("n_days", T.LongType()),
        T.StructField("n_loaded", T.LongType()),
        T.StructField("n_rates", T.LongType()),
    ]
)


def month_counts(report: DataFrame) -> DataFrame:
    """Requested and loaded days and written rates of each publisher and month of a load report."""
    return report.groupBy("source_id", month_start(F.col("date_valid")).alias("month")).agg(
        F.count(F.lit(1)).alias("n_days"), F.count_if(F.col("status") == "loaded").alias("n_loaded"), F.sum("n_rates").alias("n_rates")
    )


def months_between(first: dt.date, last: dt.date) -> list[dt.date]:
    """The first day of each month from that of ``first`` to that of ``last``."""
    numbers = range(first.year * 12 + first.month - 1, last.year * 12 + last.month)
    return [dt.date(n // 12, n % 12 + 1, 1) for n in numbers]


def run_history(store: Store, sources: DataFrame, bulletins: DataFrame, months_at_once: int = MONTHS_AT_ONCE) -> DataFrame:
    """Replace the stored tables by all days that each publisher's landed files span; returns ``MONTHS``.

    Finished months are recorded with the load that holds their days. If the last run was stopped, this one goes on with
    the months that it left; else it begins anew, with the files landed since.
    """
    begun = store.last_from(BEGIN)
    if begun <= store.last_from(END):
        store.reset(BEGIN)
        begun = store.last_from(BEGIN)
    span = [F.min("date_valid").alias("first_day"), F.max("date_valid").alias("last_day")]
    spans = bulletins.join(sources, "source_id", "left_semi").groupBy("source_id").agg(*span)
    first, last = spans.agg(F.min("first_day"), F.max("last_day")).first()
    finished = {r.month for r in store.extra("history", MONTHS, since=begun).select("month").distinct().collect()}
    left = [m for m in months_between(first, last) if m not in finished] if first else []
    for start in range(0, len(left), months_at_once):
        step = left[start : start + months_at_once]
        in_step = lambda day: day.between(F.lit(step[0]), F.last_day(F.lit(step[-1]))) & month_start(day).isin(step)
        days = spans.select("source_id", F.explode(F.sequence("first_day", "last_day")).alias("date_valid"))
        files = bulletins.where(in_step(F.col("date_valid")))
        loads.load_requested(store, days.where(in_step(F.col("date_valid"))), files, source=STEP, summaries={"history": month_counts})
    store.note(END)
    return store.extra("history", MONTHS, since=begun)


def load_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every publisher's landed history into fresh tables; one row for each publisher and month."""
    store = Store.fresh(spark, "history", base_dir=tables_dir)
    return run_history(store, tables.sources(spark, tables_dir), tables.bulletins(spark, tables_dir))


STORED_VERSIONS = T.StructType(
    [
        *schemas.RATES.fields,
        T.StructField("known_from", T.TimestampType()),
        T.StructField("known_to", T.TimestampType()),
        T.StructField("month", T.IntegerType()),
    ]
)


def by_month(rows: DataFrame) -> DataFrame:
    return rows.withColumn("month", F.year("date_valid") * 100 + F.month("date_valid"))


def build_versions(store: Store, bulletins: DataFrame) -> DataFrame:
    """Store every version of each day's rates, by month; returns the table."""
    store.write_models({"rate_versions": by_month(versions.rate_versions(bulletins))}, partition="month")
    return stored_versions(store)


def stored_versions(store: Store) -> DataFrame:
    return store.model("rate_versions", STORED_VERSIONS).drop("month")


def update_versions(store: Store, bulletins: DataFrame, landed: DataFrame) -> DataFrame:
    """Bring the stored versions up to date with newly ``landed`` files, late ones too; returns the table.

    The versions of their days are worked out again from all ``bulletins``. Months without such a day keep their files.
    """
    changed = landed.select(*DAY_KEY).distinct()
    path = store.scratch("versions")
    by_month(versions.rate_versions(bulletins.join(changed, DAY_KEY, "left_semi"))).write.parquet(path)
    new = store.spark.read.schema(STORED_VERSIONS).parquet(path)
    # At most one value for each month of the calendar.
    months = [r.month for r in new.select("month").distinct().collect()]
    if months:
        old = store.model("rate_versions", STORED_VERSIONS).where(F.col("month").isin(months))
        store.update_model("rate_versions", old.join(changed, DAY_KEY, "left_anti").unionByName(new), "month")
    return stored_versions(store)


def rate_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each day's rates, with the time from which and up to which it was known."""
    return build_versions(Store.fresh(spark, "versions"), tables.bulletins(spark, tables_dir))


LOAD_HISTORY_SQL = f"""WITH {PARSED_CTE},
spans AS (
    SELECT source_id, min(date_valid) AS first_day, max(date_valid) AS last_day FROM rate_bulletins
    WHERE source_id IN (SELECT source_id FROM rate_sources) GROUP BY source_id
), asked AS (
    SELECT source_id, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS date_valid FROM spans
), loaded AS (
    SELECT source_id, date_valid, arg_min(len(recs), (landed_at, file_path)) AS n_rates FROM parsed
    WHERE status = 'ok' GROUP BY ALL
)
SELECT source_id, CAST(date_trunc('month', date_valid) AS DATE) AS month,
    count(*) AS n_days, count(n_rates) AS n_loaded, CAST(coalesce(sum(n_rates), 0) AS BIGINT) AS n_rates
FROM asked LEFT JOIN loaded USING (source_id, date_valid) GROUP BY ALL"""

# A record is compared with the one of the file before; a version ends where the next file lacks or changes it.
RATE_VERSIONS_SQL = f"""WITH {PARSED_CTE},
files AS (
    SELECT source_id, date_valid, landed_at, arg_max(q, file_path) AS q FROM parsed WHERE status = 'ok' GROUP BY ALL
), numbered AS (
    SELECT *, row_number() OVER day AS place, lead(landed_at) OVER day AS next_at FROM files
    WINDOW day AS (PARTITION BY source_id, date_valid ORDER BY landed_at)
), records AS (
    SELECT source_id, date_valid, landed_at, next_at, place, unnest(q) AS r FROM numbered
), rates AS (
    SELECT source_id, date_valid, landed_at, next_at, place, r.country AS country_name, r.currency AS currency_name,
        r.amount AS currency_ammount, r.code AS currency_code, r.milli AS milli FROM records
), runs AS (
    SELECT *, place - row_number() OVER (
        PARTITION BY source_id, date_valid, country_name, currency_name, currency_ammount, currency_code, milli ORDER BY place) AS run
    FROM rates
)
SELECT source_id, date_valid, country_name, currency_name, currency_ammount, currency_code,
    CAST(CAST(milli AS DECIMAL(18,0)) * 0.001 AS DECIMAL(7,3)) AS exchange_rate_amount,
    min(landed_at) AS known_from, arg_max(struct_pack(t := next_at), place).t AS known_to
FROM runs GROUP BY source_id, date_valid, country_name, currency_name, currency_ammount, currency_code, milli, run"""
