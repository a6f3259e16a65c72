"""Data checks and monitoring reports over the stored tables, as jobs of ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook.operators import quality, reports
from ratebook.plans import sqlparts as q
from ratebook.sources import tables


def check_days_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_days_unique(tables.days(spark, tables_dir))


def check_days_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_days_not_null(tables.days(spark, tables_dir))


def check_rates_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_rates_unique(tables.rates(spark, tables_dir))


def check_rates_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_rates_not_null(tables.rates(spark, tables_dir))


def check_days_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_days_calendar(tables.days(spark, tables_dir))


def run_data_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.run_data_tests(tables.rates(spark, tables_dir), tables.days(spark, tables_dir))


def suspect_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rates that are probably misprints."""
    return quality.suspect_rates(tables.rates(spark, tables_dir))


def orphan_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.orphan_rates(tables.rates(spark, tables_dir), tables.days(spark, tables_dir))


def missing_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.missing_days(tables.days(spark, tables_dir))


def stale_days_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.stale_days_report(tables.days(spark, tables_dir))


def unit_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.unit_changes(tables.rates(spark, tables_dir))


def name_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.name_changes(tables.rates(spark, tables_dir))


def currency_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.currency_catalog(tables.rates(spark, tables_dir))


def source_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.source_coverage(
        tables.sources(spark, tables_dir),
        tables.days(spark, tables_dir),
        tables.rates(spark, tables_dir),
        tables.bulletins(spark, tables_dir),
    )


def latest_rates(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Current rates as of ``as_of`` (a date); by default as of the latest stored day."""
    bound = None if as_of is None else F.lit(as_of).cast("date")
    return reports.latest_rates(tables.rates(spark, tables_dir), tables.days(spark, tables_dir), bound)


SUSPECT_RATES_SQL = """WITH priced AS (
    SELECT *, exchange_rate_amount::DOUBLE * 1000 / currency_ammount AS price FROM fx_rates
    WHERE date_valid IS NOT NULL AND currency_code IS NOT NULL AND currency_ammount <> 0
), near AS (
    SELECT *, list_sort(list(struct_pack(price := price, rate := exchange_rate_amount, units := currency_ammount)) OVER (
        PARTITION BY source_id, currency_code ORDER BY date_valid
        RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 7 DAY FOLLOWING EXCLUDE GROUP)) AS quotes
    FROM priced
), usual AS (
    SELECT *, unnest(quotes[(len(quotes) + 1) // 2]) FROM (SELECT * EXCLUDE (price) FROM near)
), judged AS (
    SELECT *, CAST(exchange_rate_amount * 1000 AS BIGINT) * units AS mine, CAST(rate * 1000 AS BIGINT) * currency_ammount AS theirs
    FROM usual
)
SELECT source_id, date_valid, currency_code, currency_ammount, exchange_rate_amount,
    price / 1000 * currency_ammount AS usual_rate
FROM judged WHERE 10 * mine > 11 * theirs OR 11 * mine < 10 * theirs"""
CHECK_DAYS_UNIQUE_SQL = """SELECT source_id, date_valid, count(*) AS n_records FROM fx_days
WHERE date_valid IS NOT NULL GROUP BY source_id, date_valid HAVING count(*) > 1"""
CHECK_DAYS_NOT_NULL_SQL = "SELECT * FROM fx_days WHERE date_valid IS NULL"
CHECK_RATES_UNIQUE_SQL = """SELECT source_id, date_valid, currency_code, count(*) AS n_records FROM fx_rates
WHERE date_valid IS NOT NULL AND currency_code IS NOT NULL
GROUP BY source_id, date_valid, currency_code HAVING count(*) > 1"""
CHECK_RATES_NOT_NULL_SQL = "SELECT * FROM fx_rates WHERE date_valid IS NULL OR currency_code IS NULL"
CHECK_DAYS_CALENDAR_SQL = f"""WITH d AS (
    SELECT *, {q.week_day_sql('date_valid')} AS cal_week_day, {q.working_day_sql('date_valid')} AS cal_working
    FROM fx_days WHERE date_valid IS NOT NULL
)
SELECT source_id, date_valid, 'week_day' AS issue, CAST(week_day AS VARCHAR) AS stored_value FROM d
WHERE week_day IS DISTINCT FROM cal_week_day
UNION ALL
SELECT source_id, date_valid, 'working_day', lower(CAST(working_day AS VARCHAR)) FROM d
WHERE working_day IS DISTINCT FROM cal_working
UNION ALL
SELECT source_id, date_valid, 'correction', lower(CAST(correction_needed AS VARCHAR)) FROM d
WHERE correction_needed IS DISTINCT FROM (working_day AND date_exchange_rate <> date_valid)"""
RUN_DATA_TESTS_SQL = f"""SELECT check_name, failures, failures = 0 AS passed FROM (
    SELECT 'days_unique' AS check_name, (SELECT count(*) FROM ({CHECK_DAYS_UNIQUE_SQL})) AS failures
    UNION ALL SELECT 'days_not_null', (SELECT count(*) FROM fx_days WHERE date_valid IS NULL)
    UNION ALL SELECT 'rates_unique', (SELECT count(*) FROM ({CHECK_RATES_UNIQUE_SQL}))
    UNION ALL SELECT 'rates_not_null', (SELECT count(*) FROM ({CHECK_RATES_NOT_NULL_SQL}))
)"""
ORPHAN_RATES_SQL = """WITH r AS (SELECT source_id, date_valid, count(*) AS n FROM fx_rates WHERE date_valid IS NOT NULL GROUP BY ALL),
d AS (SELECT source_id, date_valid, count(*) AS n FROM fx_days WHERE date_valid IS NOT NULL GROUP BY ALL)
SELECT r.source_id, r.date_valid, 'rates_only' AS side, r.n AS n_rows FROM r ANTI JOIN d USING (source_id, date_valid)
UNION ALL
SELECT d.source_id, d.date_valid, 'days_only', d.n FROM d ANTI JOIN r USING (source_id, date_valid)"""
MISSING_DAYS_SQL = """WITH spans AS (
    SELECT source_id, min(date_valid) AS lo, max(date_valid) AS hi FROM fx_days WHERE date_valid IS NOT NULL GROUP BY source_id
), spine AS (
    SELECT source_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date_valid FROM spans
)
SELECT s.source_id, s.date_valid FROM spine s ANTI JOIN fx_days d USING (source_id, date_valid)"""
STALE_DAYS_REPORT_SQL = """WITH per_day AS (
    SELECT source_id, date_valid, bool_or(working_day) AS w, bool_or(correction_needed) AS c
    FROM fx_days WHERE date_valid IS NOT NULL GROUP BY source_id, date_valid
), m AS (
    SELECT source_id, CAST(date_trunc('month', date_valid) AS DATE) AS month,
        count(*) FILTER (WHERE w) AS working_days, count(*) FILTER (WHERE c) AS stale_days
    FROM per_day GROUP BY ALL
)
SELECT source_id, month, working_days, stale_days,
    CASE WHEN working_days > 0 THEN stale_days / working_days END AS stale_share FROM m"""
UNIT_CHANGES_SQL = """WITH daily AS (
    SELECT source_id, currency_code, date_valid, max(currency_ammount) AS amount FROM fx_rates
    WHERE date_valid IS NOT NULL AND currency_code IS NOT NULL GROUP BY ALL
), w AS (
    SELECT *, lag(amount) OVER (PARTITION BY source_id, currency_code ORDER BY date_valid) AS old_amount FROM daily
)
SELECT source_id, currency_code, date_valid, CAST(old_amount AS SMALLINT) AS old_amount,
    CAST(amount AS SMALLINT) AS new_amount
FROM w WHERE old_amount IS NOT NULL AND old_amount <> amount"""
NAME_CHANGES_SQL = """WITH ranked AS (
    SELECT source_id, currency_code, date_valid, country_name, currency_name,
        row_number() OVER (PARTITION BY source_id, currency_code, date_valid
                           ORDER BY country_name, currency_name) AS rn
    FROM fx_rates WHERE date_valid IS NOT NULL AND currency_code IS NOT NULL
), daily AS (SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1),
w AS (
    SELECT *, lag(country_name) OVER o AS old_country_name, lag(currency_name) OVER o AS old_currency_name,
        lag(date_valid) OVER o AS prev_date
    FROM daily WINDOW o AS (PARTITION BY source_id, currency_code ORDER BY date_valid)
)
SELECT source_id, currency_code, date_valid, old_country_name, country_name AS new_country_name,
    old_currency_name, currency_name AS new_currency_name
FROM w WHERE prev_date IS NOT NULL
    AND (old_country_name <> country_name OR old_currency_name <> currency_name)"""
CURRENCY_CATALOG_SQL = """WITH keyed AS (
    SELECT * FROM fx_rates WHERE date_valid IS NOT NULL AND currency_code IS NOT NULL
), spans AS (
    SELECT source_id, currency_code, min(date_valid) AS first_date, max(date_valid) AS last_date,
        count(DISTINCT date_valid) AS n_days FROM keyed GROUP BY ALL
), latest AS (
    SELECT k.source_id, k.currency_code, k.country_name, k.currency_name, k.currency_ammount,
        row_number() OVER (PARTITION BY k.source_id, k.currency_code ORDER BY k.country_name, k.currency_name) AS rn,
        max(k.currency_ammount) OVER (PARTITION BY k.source_id, k.currency_code) AS max_amount
    FROM keyed k JOIN spans s ON s.source_id = k.source_id AND s.currency_code = k.currency_code
    WHERE k.date_valid = s.last_date
)
SELECT s.source_id, s.currency_code, s.first_date, s.last_date, s.n_days, l.country_name, l.currency_name,
    CAST(l.max_amount AS SMALLINT) AS currency_ammount
FROM spans s JOIN latest l ON l.source_id = s.source_id AND l.currency_code = s.currency_code AND l.rn = 1"""
SOURCE_COVERAGE_SQL = """SELECT s.source_id, s.source_name, d.first_date, d.last_date, coalesce(d.n_days, 0) AS n_days,
    coalesce(r.n_currencies, 0) AS n_currencies, coalesce(b.n_files, 0) AS n_files, b.last_landed
FROM rate_sources s
LEFT JOIN (SELECT source_id, min(date_valid) AS first_date, max(date_valid) AS last_date,
                  count(DISTINCT date_valid) AS n_days FROM fx_days WHERE date_valid IS NOT NULL GROUP BY ALL) d
    ON d.source_id = s.source_id
LEFT JOIN (SELECT source_id, count(DISTINCT currency_code) AS n_currencies FROM fx_rates GROUP BY ALL) r
    ON r.source_id = s.source_id
LEFT JOIN (SELECT source_id, count(*) AS n_files, max(landed_at) AS last_landed FROM rate_bulletins GROUP BY ALL) b
    ON b.source_id = s.source_id"""
LATEST_RATES_SQL = """WITH bound AS (SELECT max(date_valid) AS as_of FROM fx_days),
complete AS (
    SELECT r.source_id, max(r.date_valid) AS d FROM fx_rates r, bound
    WHERE r.date_valid <= bound.as_of
      AND EXISTS (SELECT 1 FROM fx_days x WHERE x.source_id = r.source_id AND x.date_valid = r.date_valid)
    GROUP BY r.source_id
)
SELECT r.* FROM fx_rates r JOIN complete c ON c.source_id = r.source_id AND c.d = r.date_valid"""
