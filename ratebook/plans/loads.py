"""Load jobs: backfill, increment, gated refresh, atomic appends, schema enforcement and replays.

Every job works on a ``Store`` (see ``plans.store``). The registered forms of
the jobs take a folder of tables, start a fresh store on top of its
``fx_rates`` and ``fx_days`` (or an empty one, for a backfill) under the
session's shared folder, and return the per-day report.

Decisions are fixed before anything is written: the parsed files are kept for
the job (``persist``), the report is written to the store's scratch folder and
read back, and the loaded rows are derived from that report. The store's
readers list their committed loads when built, so a report never sees its own
writes.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook import schemas
from ratebook.functions.dates import window_dates
from ratebook.operators import bulletins as B
from ratebook.operators import loads as L
from ratebook.operators import requests as R
from ratebook.operators import weekly
from ratebook.plans import calendar_jobs, models
from ratebook.plans.store import Store
from ratebook.sources import fetch, tables

DAY_KEY = ["source_id", "date_valid"]
REPORT_COLUMNS = ["source_id", "date_valid", "status", "n_rates"]


def requested_days(sources: DataFrame, dates: DataFrame) -> DataFrame:
    """Every publisher with every requested date.

    ``dates`` holds calendar dates (at most one row per day of the calendar),
    so it is broadcast; the product is exactly the report to produce.
    """
    return sources.select("source_id").crossJoin(F.broadcast(dates.select("date_valid").distinct()))


def load_days(
    store: Store,
    sources: DataFrame,
    bulletins: DataFrame,
    dates: DataFrame,
    *,
    replace: bool = False,
) -> DataFrame:
    """Load each publisher's first ``ok`` file for each requested date and report every requested day.

    With ``replace`` the stored tables are replaced by the loaded days (a
    backfill); otherwise days already stored are ``duplicate`` (an increment).
    """
    return load_requested(store, requested_days(sources, dates), bulletins, replace=replace)


def load_requested(
    store: Store,
    requested: DataFrame,
    bulletins: DataFrame,
    *,
    replace: bool = False,
    source: str | None = None,
    summaries: dict[str, Callable[[DataFrame], DataFrame]] | None = None,
) -> DataFrame:
    """``load_days`` for the publishers and dates in ``requested``.

    The load is marked with its ``source``. What ``summaries`` make of the report is stored with it, as one unit.
    """
    spark = store.spark
    candidates = bulletins.join(requested, DAY_KEY, "left_semi")
    parsed = B.parse_bulletins(candidates).drop("body").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stored = None if replace else store.days()
        report = L.load_report(requested, L.day_outcomes(parsed), stored)
        report_path = store.scratch("report")
        report.write.parquet(report_path)
        report = spark.read.parquet(report_path)
        rates, days = L.loaded_rows(parsed, report)
        extras = {name: summary(report) for name, summary in (summaries or {}).items()}
        store.append(rates, days, "replace" if replace else "append", source, extras)
    finally:
        parsed.unpersist()
    return report.select(*REPORT_COLUMNS)


def backfill_dates(spark: SparkSession, today: dt.date) -> DataFrame:
    base = spark.range(1).select(F.lit(today).cast("date").alias("today"))
    return base.select(F.explode(window_dates(F.col("today"))).alias("date_valid"))


def run_backfill(store: Store, sources: DataFrame, bulletins: DataFrame, today: dt.date) -> DataFrame:
    """Replace the stored tables with the three months before ``today``."""
    dates = backfill_dates(store.spark, today)
    window = bulletins.where(
        (F.col("date_valid") >= F.add_months(F.lit(today).cast("date"), -3))
        & (F.col("date_valid") < F.lit(today).cast("date"))
    )
    return load_days(store, sources, window, dates, replace=True)


def run_increment(store: Store, sources: DataFrame, bulletins: DataFrame, dates: DataFrame) -> DataFrame:
    """Append the requested dates of every publisher; first write wins."""
    return load_days(store, sources, bulletins, dates)


def run_gated_refresh(store: Store, sources: DataFrame, bulletins: DataFrame, dates: DataFrame) -> DataFrame:
    """Increment, then rebuild every model output if (and only if) a day loaded."""
    report = run_increment(store, sources, bulletins, dates)
    if report.where(F.col("status") == "loaded").limit(1).count() > 0:
        models.rebuild(store)
    return report


def run_fetch_and_load(store: Store, urls: DataFrame) -> DataFrame:
    """Fetch every ``(source_id, date_valid, url)``, load what came back, and refresh the models if a day loaded.

    Answers are landed in the store's folder with status and arrival time, and only these are loaded. A request that
    fails is reported as ``fetch_failed`` and stops no other.
    """
    landed = fetch.fetch_bulletins(urls, store.scratch("landed"))
    report = load_requested(store, urls.select(*DAY_KEY), landed)
    if not report.where(F.col("status") == "loaded").isEmpty():
        models.rebuild(store)
    return report


def fetch_and_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily run: today's bulletin of every publisher is fetched, landed, loaded and reported."""
    today = dt.datetime.now(dt.timezone.utc).date()
    urls = calendar_jobs.bulletin_urls(spark, tables_dir, today, today)
    return run_fetch_and_load(Store.fresh(spark, "daily", base_dir=tables_dir), urls)


def compact(store: Store) -> None:
    """Write the rows of both stored tables into few large files, which one marker puts in place of all loads so far.

    Readers see the same rows before and after. A stop part-way leaves the old files in use. They stay on disk.
    """
    store.append(store.rates(), store.days(), kind="replace")


def _today_after_landings(bulletins: DataFrame) -> dt.date:
    latest = bulletins.agg(F.max("date_valid")).first()[0]
    return (latest or dt.date.today()) + dt.timedelta(days=1)


def backfill(spark: SparkSession, tables_dir: str, today: dt.date | None = None) -> DataFrame:
    """Rebuild stored tables for the three months before ``today``.

    By default ``today`` is the day after the latest requested date landed,
    so the window covers the latest three months of files.
    """
    bulletins = tables.bulletins(spark, tables_dir)
    today = today or _today_after_landings(bulletins)
    store = Store.fresh(spark, "backfill", base_dir=tables_dir)
    return run_backfill(store, tables.sources(spark, tables_dir), bulletins, today)


def landed_dates(bulletins: DataFrame) -> DataFrame:
    return bulletins.select("date_valid").where(F.col("date_valid").isNotNull()).distinct()


def current_date(spark: SparkSession) -> DataFrame:
    return spark.range(1).select(F.current_date().alias("date_valid"))


def increment(spark: SparkSession, tables_dir: str, dates: DataFrame | None = None) -> DataFrame:
    """Load requested dates into the stored tables (default: the current date)."""
    bulletins = tables.bulletins(spark, tables_dir)
    store = Store.fresh(spark, "increment", base_dir=tables_dir)
    return run_increment(store, tables.sources(spark, tables_dir), bulletins, dates or current_date(spark))


def gated_refresh(spark: SparkSession, tables_dir: str, dates: DataFrame | None = None) -> DataFrame:
    """Load requested dates (default: the current date) and rebuild the models if a day loaded."""
    bulletins = tables.bulletins(spark, tables_dir)
    store = Store.fresh(spark, "refresh", base_dir=tables_dir)
    return run_gated_refresh(store, tables.sources(spark, tables_dir), bulletins, dates or current_date(spark))


def reset_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace stored rates and days with empty tables; views over them are dropped. Returns the rates."""
    store = Store.fresh(spark, "reset", base_dir=tables_dir)
    load_id = store.reset()
    models.drop_views(spark)
    for name, declared in (("rates", schemas.RATES), ("days", schemas.DAYS)):
        tables.check_schema(spark.read.parquet(f"{store.root}/{name}/load={load_id}").schema, declared, name)
    return store.rates()


def enforce_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected days of the stored tables, with the first reason and the number of offending rows."""
    _, _, rejects = L.enforce_schema(tables.rates(spark, tables_dir), tables.days(spark, tables_dir))
    return rejects


def run_append_days(store: Store, bulletins: DataFrame) -> DataFrame:
    """Append every accepted file's day (see ``load_verdicts``); returns the appended day rows."""
    spark = store.spark
    parsed = B.parse_bulletins(bulletins).drop("body").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        verdicts = B.load_verdicts(parsed, store.days())
        accepted_path = store.scratch("accepted")
        verdicts.where(F.col("verdict") == "accepted").select("file_id").write.parquet(accepted_path)
        picked = parsed.join(spark.read.parquet(accepted_path), "file_id", "left_semi")
        day_rows = B.day_info_of(picked).join(
            picked.select("file_id", F.col("n_rates")), "file_id"
        )
        summary_path = store.scratch("appended")
        day_rows.select(*schemas.DAY_COLUMNS, "n_rates").write.parquet(summary_path)
        store.append(B.rates_of(picked), B.day_info_of(picked))
    finally:
        parsed.unpersist()
    return spark.read.parquet(summary_path)


def append_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = Store.fresh(spark, "append", base_dir=tables_dir)
    return run_append_days(store, tables.bulletins(spark, tables_dir))


def stage_views_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the stage views hold of each year after all stored rows were laid out by year and the landed days appended.

    The views are published before the landed days load, and show them all the same. A read that bounds the views'
    ``year`` (see ``store.between``) opens only the files of those years.
    """
    store = Store.fresh(spark, "by-year")
    store.append(tables.rates(spark, tables_dir), tables.days(spark, tables_dir))
    models.publish_stage_views(store)
    run_append_days(store, tables.bulletins(spark, tables_dir))
    span = [F.count(F.lit(1)).alias("n_rows"), F.min("date_valid").alias("first_date"), F.max("date_valid").alias("last_date")]
    held = [spark.table(view).groupBy(F.lit(view).alias("view_name"), "year").agg(*span) for view in models.STAGE_VIEWS]
    return held[0].unionByName(held[1])


def weekly_from_bulletins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every landed day's first ``ok`` file into fresh tables and return their weekly mart."""
    store = Store.fresh(spark, "from-bulletins")
    parsed = B.parse_bulletins(tables.bulletins(spark, tables_dir)).drop("body").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rates, days = L.first_ok_loads(parsed)
        store.append(rates, days)
    finally:
        parsed.unpersist()
    return weekly.weekly_mart(store.rates(), store.days())


def resolve_load_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.resolve_load_requests(tables.load_requests(spark, tables_dir)).select(
        "request_id", "source_id", "command", "date_valid"
    )


def replay_load_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored days (with their rate counts) after replaying every load command in time order."""
    final_rates, final_days = R.replay_load_requests(
        tables.load_requests(spark, tables_dir),
        tables.bulletins(spark, tables_dir),
        tables.rates(spark, tables_dir),
        tables.days(spark, tables_dir),
    )
    return R.days_with_rate_counts(final_rates, final_days)


def _sql():
    """Statements of what the load jobs return, built on the parser statement."""
    from ratebook.plans.landing import PARSED_CTE, RATES_OF_OK_FILES, _day_info_select
    from ratebook.plans import sqlparts as q

    outcomes = """outcomes AS (
    SELECT source_id, date_valid,
        count(*) FILTER (WHERE status = 'ok') AS n_ok,
        arg_min(len(recs), (landed_at, file_path)) FILTER (WHERE status = 'ok') AS ok_rates,
        arg_min(file_id, (landed_at, file_path)) FILTER (WHERE status = 'ok') AS ok_file,
        arg_max(status, (landed_at, file_path)) AS last_status
    FROM parsed GROUP BY source_id, date_valid
)"""
    report = """SELECT r.source_id, r.date_valid,
    CASE WHEN o.n_ok > 0 {dup} THEN 'loaded' WHEN o.n_ok > 0 THEN 'duplicate'
         WHEN o.last_status IS NULL THEN 'fetch_failed' ELSE o.last_status END AS status,
    CAST(CASE WHEN o.n_ok > 0 {dup} THEN o.ok_rates ELSE 0 END AS INTEGER) AS n_rates
FROM req r LEFT JOIN outcomes o USING (source_id, date_valid)"""
    backfill = f"""WITH {PARSED_CTE}, {outcomes},
t AS (SELECT max(date_valid) + 1 AS today FROM rate_bulletins),
w AS (SELECT CAST(unnest(generate_series(CAST(today - INTERVAL 3 MONTH AS DATE), CAST(today - 1 AS DATE),
                                         INTERVAL 1 DAY)) AS DATE) AS date_valid FROM t),
req AS (SELECT s.source_id, w.date_valid FROM rate_sources s, w)
{report.format(dup='')}"""
    not_stored = (
        "AND NOT EXISTS (SELECT 1 FROM fx_days x WHERE x.source_id = r.source_id AND x.date_valid = r.date_valid)"
    )
    increment = f"""WITH {PARSED_CTE}, {outcomes},
req AS (SELECT s.source_id, d.date_valid FROM rate_sources s,
        (SELECT DISTINCT date_valid FROM rate_bulletins WHERE date_valid IS NOT NULL) d)
{report.format(dup=not_stored)}"""
    loaded = f"""{PARSED_CTE}, {outcomes},
chosen AS (SELECT ok_file AS file_id FROM outcomes WHERE n_ok > 0),
loaded_rates AS ({RATES_OF_OK_FILES} WHERE file_id IN (SELECT file_id FROM chosen)),
loaded_days AS ({_day_info_select()} AND file_id IN (SELECT file_id FROM chosen))"""
    weekly_from = q.weekly_sql_over(
        f"""{loaded},
fx_rates AS (SELECT source_id, date_valid, country_name, currency_name, currency_ammount, currency_code,
                    exchange_rate_amount FROM loaded_rates),
fx_days AS (SELECT source_id, date_valid, date_exchange_rate, annual_serial_number, week_day, working_day,
                   correction_needed FROM loaded_days)""",
        q.CALENDAR_WEEK,
        q.WEEKLY_MART_SELECT,
    )
    day = "CAST(requested_at AT TIME ZONE 'UTC' AS DATE)"
    resolve = f"""SELECT request_id, source_id, command,
    CAST(unnest(generate_series(CAST({day} - INTERVAL 3 MONTH AS DATE), CAST({day} - 1 AS DATE), INTERVAL 1 DAY)) AS DATE)
        AS date_valid
FROM load_requests WHERE command = 'init'
UNION ALL
SELECT request_id, source_id, command,
    CASE WHEN date_arg IS NULL THEN {day}
         WHEN regexp_full_match(date_arg, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              THEN CAST(try_strptime(date_arg, '%Y-%m-%d') AS DATE) END
FROM load_requests WHERE command = 'increment'"""
    enforce = """WITH faults AS (
    SELECT source_id, date_valid,
        CASE WHEN source_id IS NULL OR date_valid IS NULL OR country_name IS NULL OR currency_name IS NULL
                  OR currency_ammount IS NULL OR currency_code IS NULL OR exchange_rate_amount IS NULL THEN 0
             WHEN length(country_name) > 100 OR length(currency_name) > 100 THEN 1
             WHEN length(currency_code) > 3 THEN 2 END AS f
    FROM fx_rates
    UNION ALL
    SELECT source_id, date_valid,
        CASE WHEN source_id IS NULL OR date_valid IS NULL OR date_exchange_rate IS NULL OR annual_serial_number IS NULL
                  OR week_day IS NULL OR working_day IS NULL OR correction_needed IS NULL THEN 0 END
    FROM fx_days
)
SELECT source_id, date_valid, ['null', 'too_long', 'bad_code'][min(f) + 1] AS reason, count(*) AS n_bad_rows
FROM faults WHERE f IS NOT NULL GROUP BY source_id, date_valid"""
    return backfill, increment, weekly_from, resolve, enforce


BACKFILL_SQL, INCREMENT_SQL, WEEKLY_FROM_BULLETINS_SQL, RESOLVE_LOAD_REQUESTS_SQL, ENFORCE_SCHEMA_SQL = _sql()
GATED_REFRESH_SQL = INCREMENT_SQL
RESET_TABLES_SQL = "SELECT * FROM fx_rates WHERE false"


def _append_days_sql() -> str:
    from ratebook.plans.landing import PARSED_CTE, _day_info_select

    return f"""WITH {PARSED_CTE},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY source_id, date_valid ORDER BY landed_at, file_path) AS rk
    FROM parsed WHERE status = 'ok'
), accepted AS (
    SELECT file_id FROM ranked
    WHERE rk = 1 AND NOT EXISTS (
        SELECT 1 FROM fx_days d WHERE d.source_id = ranked.source_id AND d.date_valid = ranked.date_valid)
), info AS ({_day_info_select()} AND file_id IN (SELECT file_id FROM accepted))
SELECT i.source_id, i.date_valid, i.date_exchange_rate, i.annual_serial_number, i.week_day, i.working_day,
    i.correction_needed, CAST(len(p.recs) AS INTEGER) AS n_rates
FROM info i JOIN parsed p USING (file_id)"""


APPEND_DAYS_SQL = _append_days_sql()


def _stage_views_partitioned_sql() -> str:
    from ratebook.plans.landing import PARSED_CTE, RANKED_AGAINST_STORED_CTE, RATES_OF_OK_FILES

    span = "count(*) AS n_rows, min(date_valid) AS first_date, max(date_valid) AS last_date"
    return f"""WITH {PARSED_CTE}, {RANKED_AGAINST_STORED_CTE},
accepted AS (SELECT file_id, date_valid FROM ranked WHERE status = 'ok' AND rk = 1 AND NOT stored),
held AS (
    SELECT 'stage_rates' AS view_name, date_valid FROM fx_rates
    UNION ALL SELECT 'stage_rates', date_valid FROM ({RATES_OF_OK_FILES}) WHERE file_id IN (SELECT file_id FROM accepted)
    UNION ALL SELECT 'stage_days', date_valid FROM fx_days
    UNION ALL SELECT 'stage_days', date_valid FROM accepted
)
SELECT view_name, CAST(year(date_valid) AS INTEGER) AS year, {span} FROM held GROUP BY ALL"""


STAGE_VIEWS_PARTITIONED_SQL = _stage_views_partitioned_sql()
