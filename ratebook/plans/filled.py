"""Gap-free daily rates: carry-forward, the filled daily detail and its weekly mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratebook.operators import carry
from ratebook.plans import sqlparts as q
from ratebook.sources import tables


def carry_forward(spark: SparkSession, tables_dir: str) -> DataFrame:
    return carry.carry_forward(tables.rates(spark, tables_dir), tables.days(spark, tables_dir))


def filled_daily_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    return carry.filled_daily_detail(tables.rates(spark, tables_dir), tables.days(spark, tables_dir))


def weekly_mart_filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return carry.weekly_mart_filled(tables.rates(spark, tables_dir), tables.days(spark, tables_dir))


CARRY_FORWARD_SQL = f"""WITH {q.CARRIED_DAYS_CTE}
{q.CARRY_FORWARD_SELECT}"""
FILLED_DAILY_DETAIL_SQL = f"""WITH {q.CARRIED_DAYS_CTE}, f AS ({q.CARRY_FORWARD_SELECT})
SELECT f.*, {q.week_day_sql('date_valid')} AS week_day, {q.working_day_sql('date_valid')} AS working_day,
    ({q.working_day_sql('date_valid')} AND date_exchange_rate <> date_valid) AS correction_needed
FROM f"""
WEEKLY_MART_FILLED_SQL = f"""WITH {q.CARRIED_DAYS_CTE}, f AS ({q.CARRY_FORWARD_SELECT}),
filled AS (
    SELECT f.*, isodow(date_valid) - 1 AS week_day, {q.working_day_sql('date_valid')} AS working_day FROM f
), anchor AS (
    SELECT source_id, min(date_valid) FILTER (WHERE week_day = 0) AS first_monday FROM filled GROUP BY source_id
), pairs AS (
    SELECT filled.* FROM filled JOIN anchor a ON a.source_id = filled.source_id WHERE date_valid >= a.first_monday
),
{q.weekly_groups_cte(q.CALENDAR_WEEK)}
SELECT {q.WEEKLY_MART_SELECT} FROM g"""
