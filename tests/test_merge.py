"""Merging new days into the weekly mart equals a full rebuild and keeps untouched rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ratebook import schemas
from ratebook.compare import diff
from ratebook.operators import weekly
from ratebook.plans import merge
from ratebook.plans.store import Store
from ratebook.sources import tables
from tests.conftest import spark_rows


def test_merge_equals_full_rebuild(spark, small_dir):
    store = Store.fresh(spark, "test-merge", base_dir=small_dir)
    merge.build_mart(store)
    before = spark_rows(merge.stored_mart(store))
    merged = merge.merge_new_days(store, tables.bulletins(spark, small_dir))
    full = weekly.weekly_mart(store.rates(), store.days())
    problem = diff(spark_rows(merged), spark_rows(full))
    assert not problem, problem
    assert len(before) < len(spark_rows(merged)) or before != spark_rows(merged)


def stored(spark, *dates):
    """Made-up rates and days of one publisher."""
    dates = [dt.date.fromisoformat(d) for d in dates]
    rates = spark.createDataFrame([(1, d, "Land", "crown", 1, "AAA", Decimal(d.day)) for d in dates], schemas.RATES)
    return rates, spark.createDataFrame([(1, d, d, 1, d.weekday(), True, False) for d in dates], schemas.DAYS)


def months_and_files(store):
    files = store.model("weekly_mart").select("month", "_metadata.file_name").distinct().collect()
    return {r.month: r.file_name for r in files}


def test_months_without_a_new_day_keep_their_files(spark):
    store = Store.fresh(spark, "test-months")
    store.append(*stored(spark, "2023-11-06", "2023-12-04", "2024-01-01"))
    merge.build_mart(store)
    before, old_days = months_and_files(store), store.days()
    added = stored(spark, "2023-12-05", "2024-02-05")
    store.append(*added)
    merge.merge_weeks(store, added[1], merge.moved_anchors(old_days, store.days()))
    after = months_and_files(store)
    assert set(after) == {202311, 202312, 202401, 202402}
    assert {m for m in before if before[m] == after[m]} == {202311, 202401}
    full = weekly.weekly_mart(store.rates(), store.days())
    assert not diff(spark_rows(merge.stored_mart(store)), spark_rows(full))
    assert store.included_commit() == store.last_commit()


def test_a_new_day_is_added_without_reading_its_week_again(spark):
    store = Store.fresh(spark, "test-added")
    store.append(*stored(spark, "2024-01-01", "2024-01-02"))
    merge.build_mart(store)
    # The week's old rates change unseen: the mart keeps their sums and adds those of the new day.
    old_days, added = store.days(), stored(spark, "2024-01-06")
    rates, days = stored(spark, "2024-01-01", "2024-01-02", "2024-01-06")
    store.append(rates.withColumn("exchange_rate_amount", rates.exchange_rate_amount * 3).to(schemas.RATES), days, kind="replace")
    merge.merge_weeks(store, added[1], merge.moved_anchors(old_days, store.days()), only_new=True)
    # (1 + 2 + 3 * 6) / 3
    assert [(str(r.end_date), str(r.exchange_rate_average_all_days)) for r in merge.stored_mart(store).collect()] == [("2024-01-06", "7.000")]


def test_only_rates_of_new_days_are_read_to_be_added(spark):
    # The 3rd has rates but no day row when the mart is built.
    store = Store.fresh(spark, "test-early")
    rates, days = stored(spark, "2024-01-01", "2024-01-02", "2024-01-03")
    store.append(rates, days.where("date_valid < '2024-01-03'"))
    merge.build_mart(store)
    old_days, (new_rates, _) = store.days(), stored(spark, "2024-01-04")
    added = stored(spark, "2024-01-03", "2024-01-04")[1]
    store.append(new_rates, added)
    moved = merge.moved_anchors(old_days, store.days())
    read = merge.rates_to_add(store, added, moved)
    assert sorted(r.date_valid.day for r in read.collect()) == [3, 4]
    merge.merge_weeks(store, added, moved, only_new=True)
    full = weekly.weekly_mart(store.rates(), store.days())
    assert not diff(spark_rows(merge.stored_mart(store)), spark_rows(full))


def test_a_month_that_loses_its_weeks_is_gone(spark):
    store = Store.fresh(spark, "test-gone")
    store.append(*stored(spark, "2023-11-06", "2024-01-01"))
    merge.build_mart(store)
    old_days = store.days()
    store.append(*stored(spark, "2024-01-01"), kind="replace")
    merge.merge_weeks(store, stored(spark, "2023-11-06")[1], merge.moved_anchors(old_days, store.days()))
    assert set(months_and_files(store)) == {202401}


def test_a_stopped_update_is_followed_by_a_full_build(spark, monkeypatch):
    store = Store.fresh(spark, "test-stopped")
    store.append(*stored(spark, "2024-01-01"))
    merge.build_mart(store)
    with pytest.raises(Exception, match="no_such_column"):
        store.update_model("weekly_mart", spark.range(1), "no_such_column")
    assert store.included_commit() == "" and store.models_lag()
