"""The model jobs over the stored tables agree with their DuckDB statements."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ratebook import schemas
from ratebook.operators import weekly
from ratebook.plans import filled, marts
from ratebook.sources import tables
from tests.helpers import assert_matches_sql

CASES = [
    (marts.table_scan, marts.TABLE_SCAN_SQL),
    (marts.stage_rates, marts.STAGE_RATES_SQL),
    (marts.stage_days, marts.STAGE_DAYS_SQL),
    (marts.mondays, marts.MONDAYS_SQL),
    (marts.first_monday, marts.FIRST_MONDAY_SQL),
    (marts.attach_week_anchor, marts.ATTACH_WEEK_ANCHOR_SQL),
    (marts.trim_leading_week, marts.TRIM_LEADING_WEEK_SQL),
    (marts.rates_with_calendar, marts.RATES_WITH_CALENDAR_SQL),
    (marts.daily_detail, marts.DAILY_DETAIL_SQL),
    (marts.weekly_rates, marts.WEEKLY_RATES_SQL),
    (marts.weekly_rates_month_offset, marts.WEEKLY_RATES_MONTH_OFFSET_SQL),
    (marts.weekly_bounds, marts.WEEKLY_BOUNDS_SQL),
    (marts.weekly_quote_unit, marts.WEEKLY_QUOTE_UNIT_SQL),
    (marts.weekly_avg_all_days, marts.WEEKLY_AVG_ALL_DAYS_SQL),
    (marts.weekly_avg_working_days, marts.WEEKLY_AVG_WORKING_DAYS_SQL),
    (marts.weekly_mart, marts.WEEKLY_MART_SQL),
    (marts.weekly_mart_month_offset, marts.WEEKLY_MART_MONTH_OFFSET_SQL),
    (marts.week_drill_through, marts.WEEK_DRILL_THROUGH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, small_dir, job, sql):
    assert_matches_sql(job(spark, small_dir), sql, small_dir)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_with_odd_rows(spark, odd_dir, job, sql):
    assert_matches_sql(job(spark, odd_dir), sql, odd_dir)


def test_strict_mart_fails_on_group_without_working_day(spark):
    import datetime as dt
    from decimal import Decimal

    from ratebook import schemas
    from ratebook.operators import weekly

    # Made-up rates: Monday 2024-05-27 to Sunday 2024-06-02, one currency; June 1-2 form a weekend-only group.
    dates = [dt.date(2024, 5, 27) + dt.timedelta(days=i) for i in range(7)]
    values = [10, 11, 12, 13, 14, 14, 14]
    rates = spark.createDataFrame(
        [(1, d, "EMU", "euro", 1, "EUR", Decimal(v)) for d, v in zip(dates, values)], schemas.RATES
    )
    days = spark.createDataFrame(
        [(1, d, d, 1, d.weekday(), d.weekday() < 5, False) for d in dates], schemas.DAYS
    )
    lenient = weekly.weekly_mart(rates, days, "month_offset").collect()
    assert any(r.exchange_rate_average_working_days is None for r in lenient)
    with pytest.raises(Exception, match="no working day"):
        weekly.weekly_mart_strict(rates, days).count()
    calendar = weekly.weekly_mart(rates, days).collect()
    assert [(r.week_desc, str(r.exchange_rate_average_all_days), str(r.exchange_rate_average_working_days)) for r in calendar] == [
        ("2024-05-27_2024-06-02", "12.571", "12.000")
    ]


def _weekly_case(spark, rows, mode):
    """Weekly mart rows for one made-up currency given (date, rate, amount) rows; days hold exactly those dates."""
    from decimal import Decimal

    from ratebook import schemas
    from ratebook.functions.calendar import is_working_day
    from ratebook.operators import weekly
    from pyspark.sql import functions as F

    rates = spark.createDataFrame(
        [(1, d, "EMU", "euro", amount, "EUR", Decimal(rate)) for d, rate, amount in rows], schemas.RATES
    )
    dates = spark.createDataFrame([(d,) for d, _, _ in rows], "date_valid date")
    days = dates.select(
        F.lit(1).cast("bigint").alias("source_id"),
        "date_valid",
        F.col("date_valid").alias("date_exchange_rate"),
        F.lit(1).cast("smallint").alias("annual_serial_number"),
        F.weekday("date_valid").cast("smallint").alias("week_day"),
        is_working_day(F.col("date_valid")).alias("working_day"),
        F.lit(False).alias("correction_needed"),
    )
    out = weekly.weekly_mart(rates, days, mode).orderBy("start_date").collect()
    return [
        (r.week_desc, str(r.exchange_rate_average_all_days), str(r.exchange_rate_average_working_days)) for r in out
    ]


def _span(start, values, amount=1):
    import datetime as dt

    first = dt.date.fromisoformat(start)
    return [(first + dt.timedelta(days=i), v, amount) for i, v in enumerate(values)]


@pytest.mark.parametrize("mode", ["calendar", "month_offset"])
def test_leading_trim_holiday_and_rounding_tie(spark, mode):
    # 2023-12-30..2024-01-09: the Saturday and Sunday before the first Monday are dropped; 1 January is a holiday.
    values = ["24.700"] * 3 + ["24.680", "24.670", "24.660"] + ["24.650"] * 3 + ["24.500", "24.501"]
    got = _weekly_case(spark, _span("2023-12-30", values), mode)
    assert got == [("2024-01-01_2024-01-07", "24.666", "24.665"), ("2024-01-08_2024-01-09", "24.501", "24.501")]


def test_week_split_and_merge_by_mode(spark):
    split = _span("2024-01-29", ["10", "11", "12", "13", "14", "14", "14"])
    assert _weekly_case(spark, split, "calendar") == [("2024-01-29_2024-02-04", "12.571", "12.000")]
    assert _weekly_case(spark, split, "month_offset") == [
        ("2024-01-29_2024-01-31", "11.000", "11.000"),
        ("2024-02-01_2024-02-04", "13.750", "13.500"),
    ]
    import datetime as dt

    merged = [(dt.date(2023, 2, 6), "10", 1), (dt.date(2023, 3, 6), "20", 1)]
    assert _weekly_case(spark, merged, "calendar") == [
        ("2023-02-06_2023-02-06", "10.000", "10.000"),
        ("2023-03-06_2023-03-06", "20.000", "20.000"),
    ]
    assert _weekly_case(spark, merged, "month_offset") == [("2023-02-06_2023-03-06", "15.000", "15.000")]


def test_no_monday_gives_no_rows(spark):
    assert _weekly_case(spark, _span("2024-01-02", ["1"] * 6), "calendar") == []


def test_weekly_averages_come_in_reporting_order(spark, small_dir):
    rows = marts.weekly_ordered(spark, small_dir).collect()
    keys = [(r.start_date, r.country_name.encode(), r.currency_code is not None, r.currency_code or "") for r in rows]
    assert len(keys) > 100 and keys == sorted(keys)


#: Jobs that average over weeks; none may shuffle single rates, which are many times more than their weeks.
WEEKLY_JOBS = [
    marts.weekly_mart,
    marts.weekly_mart_month_offset,
    marts.weekly_rates_month_offset,
    marts.weekly_quote_unit,
    marts.weekly_avg_all_days,
    marts.weekly_rates,
    marts.weekly_avg_working_days,
    marts.weekly_bounds,
    marts.weekly_ordered,
    filled.weekly_mart_filled,
]


def plan_above_rates(spark, job, folder) -> list[str]:
    """The plan from its top down to the scan of single rates, without broadcast joins, as over large tables."""
    settings = {f"spark.sql.{name}utoBroadcastJoinThreshold": "-1" for name in ("a", "adaptive.a")}
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        plan = job(spark, folder)._jdf.queryExecution().executedPlan().toString().splitlines()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    return plan[: next(i for i, line in enumerate(plan) if "FileScan" in line and "country_name" in line)]


@pytest.mark.parametrize("job", WEEKLY_JOBS, ids=lambda job: job.__name__)
def test_rates_are_added_up_by_week_before_they_are_shuffled(spark, small_dir, job):
    plan = plan_above_rates(spark, job, small_dir)
    shuffle = max(i for i, line in enumerate(plan) if "Exchange" in line)
    assert any("MapInArrow" in line for line in plan[shuffle:])


@pytest.mark.parametrize("job", WEEKLY_JOBS, ids=lambda job: job.__name__)
def test_week_rows_are_shuffled_once_and_their_partitions_stay_small(spark, small_dir, job):
    plan = plan_above_rates(spark, job, small_dir)
    join = max(i for i, line in enumerate(plan) if "SortMergeJoin" in line)
    (shuffle,) = [line for line in plan[join:] if "Exchange" in line]
    # Spark merges no partitions whose number is given.
    assert "REPARTITION_BY_NUM" in shuffle


def test_weeks_added_up_in_portions_have_the_same_averages(spark, odd_dir, monkeypatch):
    for mode in weekly.WEEK_MODES:
        whole, portions = [], []
        for rows, at_once in ((whole, weekly.RATES_AT_ONCE), (portions, 100)):
            monkeypatch.setattr(weekly, "RATES_AT_ONCE", at_once)
            spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", min(at_once, 10_000))
            rates, days = tables.rates(spark, odd_dir).where("source_id % 4 = 0"), tables.days(spark, odd_dir)
            rows += sorted(map(repr, weekly.weekly_rates(rates, days, mode).collect()))
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
        assert len(whole) > 100 and portions == whole


def test_week_rows_are_flat(spark, small_dir):
    # A structure for each weekday makes the rows longer that the join with the days shuffles.
    by_week = weekly.rates_by_week(tables.rates(spark, small_dir))
    assert not any("struct" in kind for _, kind in by_week.dtypes)


def test_unit_changed_within_a_week_keeps_one_row(spark):
    # Made-up rates of Monday to Wednesday, the last for 100 units instead of 1.
    rates = [("2024-01-08", "10", 1), ("2024-01-09", "11", 1), ("2024-01-10", "900", 100)]
    rates = spark.createDataFrame([(1, dt.date.fromisoformat(d), "EMU", "euro", n, "EUR", Decimal(v)) for d, v, n in rates], schemas.RATES)
    days = spark.createDataFrame([(1, r.date_valid, r.date_valid, 1, r.date_valid.weekday(), True, False) for r in rates.collect()], schemas.DAYS)
    for mode in weekly.WEEK_MODES:
        (week,) = weekly.weekly_rates(rates, days, mode).collect()
        assert (week.currency_ammount, week.exchange_rate_average_all_days) == (100, Decimal("307.000"))
