"""Model jobs over the stored tables: stage relations, pairs, weekly tables and marts.

Each job reads ``fx_rates`` and ``fx_days`` from ``tables_dir`` with their
declared schemas. The ``*_SQL`` constants state the same results in DuckDB
over views named like the tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratebook import schemas
from ratebook.operators import weekly
from ratebook.plans import sqlparts as q
from ratebook.sources import tables


def table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored rates exactly as stored, read with the declared schema."""
    return tables.rates(spark, tables_dir)


def stage_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage relation of the rates: the rate columns, every stored row."""
    return tables.rates(spark, tables_dir).select(*schemas.RATE_COLUMNS)


def stage_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage relation of the day facts: the day columns, every stored row."""
    return tables.days(spark, tables_dir).select(*schemas.DAY_COLUMNS)


def mondays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weekly.mondays(tables.days(spark, tables_dir))


def first_monday(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weekly.first_mondays(tables.days(spark, tables_dir))


def attach_week_anchor(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weekly.attach_week_anchor(tables.rates(spark, tables_dir), tables.days(spark, tables_dir))


def trim_leading_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weekly.trim_leading_week(tables.rates(spark, tables_dir), tables.days(spark, tables_dir))


def rates_with_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weekly.rates_with_calendar(tables.rates(spark, tables_dir), tables.days(spark, tables_dir))


def daily_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weekly.daily_detail(tables.rates(spark, tables_dir), tables.days(spark, tables_dir))


def weekly_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly core table over calendar weeks."""
    return weekly.weekly_rates(tables.rates(spark, tables_dir), tables.days(spark, tables_dir))


def weekly_rates_month_offset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly core table over the literal day-of-month-minus-weekday key."""
    return weekly.weekly_rates(
        tables.rates(spark, tables_dir), tables.days(spark, tables_dir), "month_offset"
    )


def weekly_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weekly_rates(spark, tables_dir).select(
        "source_id", "start_date", "end_date", "country_name", "currency_name", "currency_code"
    )


def weekly_quote_unit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weekly_rates(spark, tables_dir).select(
        "source_id", "start_date", "country_name", "currency_name", "currency_ammount", "currency_code"
    )


def weekly_avg_all_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weekly_rates(spark, tables_dir).select(
        "source_id", "start_date", "country_name", "currency_name", "currency_code",
        "exchange_rate_average_all_days",
    )


def weekly_avg_working_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weekly_rates(spark, tables_dir).select(
        "source_id", "start_date", "country_name", "currency_name", "currency_code",
        "exchange_rate_average_working_days",
    )


def weekly_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship: both weekly averages per publisher, currency and calendar week, labelled."""
    return weekly.weekly_mart(tables.rates(spark, tables_dir), tables.days(spark, tables_dir))


def weekly_mart_month_offset(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weekly.weekly_mart(
        tables.rates(spark, tables_dir), tables.days(spark, tables_dir), "month_offset"
    )


def weekly_mart_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-offset mart that fails when a group has no working day."""
    return weekly.weekly_mart_strict(tables.rates(spark, tables_dir), tables.days(spark, tables_dir))


def weekly_ordered(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weekly.weekly_ordered(weekly_rates(spark, tables_dir))


def week_drill_through(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weekly.week_drill_through(tables.rates(spark, tables_dir), tables.days(spark, tables_dir))


TABLE_SCAN_SQL = "SELECT * FROM fx_rates"
STAGE_RATES_SQL = "SELECT source_id, date_valid, country_name, currency_name, currency_ammount, currency_code, exchange_rate_amount FROM fx_rates"
STAGE_DAYS_SQL = "SELECT source_id, date_valid, date_exchange_rate, annual_serial_number, week_day, working_day, correction_needed FROM fx_days"
MONDAYS_SQL = "SELECT * FROM fx_days WHERE week_day = 0"
FIRST_MONDAY_SQL = f"WITH {q.ANCHOR_CTE} SELECT source_id, first_monday FROM anchor"
ATTACH_WEEK_ANCHOR_SQL = f"""WITH {q.ANCHOR_CTE}
SELECT r.*, a.first_monday FROM fx_rates r LEFT JOIN anchor a ON a.source_id = r.source_id"""
TRIM_LEADING_WEEK_SQL = f"""WITH {q.ANCHOR_CTE}
SELECT r.* FROM fx_rates r JOIN anchor a ON a.source_id = r.source_id WHERE r.date_valid >= a.first_monday"""
RATES_WITH_CALENDAR_SQL = """SELECT r.*, d.week_day, d.working_day
FROM fx_rates r JOIN fx_days d ON r.source_id = d.source_id AND r.date_valid = d.date_valid"""
DAILY_DETAIL_SQL = """SELECT r.*, d.annual_serial_number, d.week_day, d.working_day, d.correction_needed
FROM fx_rates r JOIN fx_days d ON r.source_id = d.source_id AND r.date_valid = d.date_valid"""
WEEKLY_RATES_SQL = q.weekly_sql(q.CALENDAR_WEEK, q.WEEKLY_SELECT)
WEEKLY_RATES_MONTH_OFFSET_SQL = q.weekly_sql(q.MONTH_OFFSET_WEEK, q.WEEKLY_SELECT)
WEEKLY_MART_SQL = q.weekly_sql(q.CALENDAR_WEEK, q.WEEKLY_MART_SELECT)
WEEKLY_MART_MONTH_OFFSET_SQL = q.weekly_sql(q.MONTH_OFFSET_WEEK, q.WEEKLY_MART_SELECT)
WEEKLY_BOUNDS_SQL = f"""SELECT source_id, start_date, end_date, country_name, currency_name, currency_code
FROM ({WEEKLY_RATES_SQL})"""
WEEKLY_QUOTE_UNIT_SQL = f"""SELECT source_id, start_date, country_name, currency_name, currency_ammount, currency_code
FROM ({WEEKLY_RATES_SQL})"""
WEEKLY_AVG_ALL_DAYS_SQL = f"""SELECT source_id, start_date, country_name, currency_name, currency_code,
    exchange_rate_average_all_days FROM ({WEEKLY_RATES_SQL})"""
WEEKLY_AVG_WORKING_DAYS_SQL = f"""SELECT source_id, start_date, country_name, currency_name, currency_code,
    exchange_rate_average_working_days FROM ({WEEKLY_RATES_SQL})"""
WEEK_DRILL_THROUGH_SQL = f"""WITH {q.ANCHOR_CTE},
{q.ANCHORED_PAIRS_CTE},
labelled AS (
    SELECT p.*,
        min(date_valid) OVER w AS start_date, max(date_valid) OVER w AS end_date
    FROM pairs p
    WINDOW w AS (PARTITION BY source_id, {q.CALENDAR_WEEK}, country_name, currency_name, currency_code)
)
SELECT source_id, {q.WEEK_DESC} AS week_desc, date_valid, country_name, currency_name, currency_code,
    currency_ammount, exchange_rate_amount, week_day, working_day, correction_needed
FROM labelled"""
