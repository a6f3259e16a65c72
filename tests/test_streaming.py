"""Streaming loads equal one batch over all files, survive restarts and never load a batch twice."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ratebook import schemas
from ratebook.compare import diff
from ratebook.operators import bulletins as B
from ratebook.operators import weekly
from ratebook.plans import merge
from ratebook.plans.store import Store
from ratebook.sources import tables
from ratebook.streaming import ingest, jobs
from tests.conftest import spark_rows
from tests.helpers import assert_matches_sql


def land_files(spark, tables_dir, landing, parts, only=None):
    """Copy the landed-file table into ``parts`` Parquet files in arrival order (oldest first)."""
    table = pq.read_table(tables.table_path(tables_dir, "rate_bulletins"))
    table = table.sort_by([("landed_at", "ascending"), ("file_path", "ascending")])
    size = -(-table.num_rows // parts)
    base = time.time() - 10_000
    for i in range(parts):
        if only is not None and i not in only:
            continue
        path = os.path.join(landing, f"landed-{i:04d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        os.utime(path, (base + i, base + i))


def test_stream_equals_one_batch_across_restart(spark, small_dir):
    landing = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    store = Store.fresh(spark, "test-stream", base_dir=small_dir)
    land_files(spark, small_dir, landing, 6, only={0, 1, 2})
    jobs.stream_ingest_into(store, landing, max_files_per_trigger=1)
    land_files(spark, small_dir, landing, 6, only={3, 4, 5})
    report = jobs.stream_ingest_into(store, landing, max_files_per_trigger=1)
    assert_matches_sql(report, jobs.STREAM_INGEST_SQL, small_dir)
    loaded = report.where(F.col("status") == "loaded").count()
    assert store.days().count() == tables.days(spark, small_dir).count() + loaded
    assert store.model("core_days").count() == store.days().count()


def test_replayed_batch_is_not_loaded_twice(spark, small_dir):
    store = Store.fresh(spark, "test-replay", base_dir=small_dir)
    batch = tables.bulletins(spark, small_dir)
    first = ingest.load_batch(store, batch, 7, "ingest")
    days_after = store.days().count()
    assert first is not None
    assert ingest.load_batch(store, batch, 7, "ingest") is None
    assert store.days().count() == days_after


def test_stream_rejects_once_each(spark, small_dir):
    landing = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="quarantine-", dir="/tmp")
    land_files(spark, small_dir, landing, 4, only={0, 1})
    jobs.stream_rejects_into(spark, landing, out, max_files_per_trigger=1)
    land_files(spark, small_dir, landing, 4, only={2, 3})
    got = jobs.stream_rejects_into(spark, landing, out, max_files_per_trigger=1)
    bull = tables.bulletins(spark, small_dir)
    expected = B.bulletin_rejects(bull).join(bull.select("file_id", "landed_at"), "file_id")
    problem = diff(spark_rows(got), spark_rows(expected.select(*got.columns)))
    assert not problem, problem


def test_stream_weekly_mart_equals_rebuild(spark, small_dir):
    landing = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    store = Store.fresh(spark, "test-stream-mart", base_dir=small_dir)
    land_files(spark, small_dir, landing, 3)
    mart = jobs.stream_weekly_mart_into(store, landing, max_files_per_trigger=1)
    full = weekly.weekly_mart(store.rates(), store.days())
    problem = diff(spark_rows(mart), spark_rows(full))
    assert not problem, problem


def test_registered_streams_match_sql(spark, small_dir):
    assert_matches_sql(jobs.stream_ingest(spark, small_dir), jobs.STREAM_INGEST_SQL, small_dir)
    assert_matches_sql(jobs.stream_rejects(spark, small_dir), jobs.STREAM_REJECTS_SQL, small_dir)
    assert_matches_sql(jobs.stream_weekly_mart(spark, small_dir), jobs.STREAM_WEEKLY_MART_SQL, small_dir)


def test_registered_merge_matches_sql(spark, odd_dir):
    assert_matches_sql(merge.weekly_mart_merge(spark, odd_dir), merge.WEEKLY_MART_MERGE_SQL, odd_dir)


def landed(spark, file_id, date, minute):
    """One landed bulletin of an invented publisher."""
    when = dt.date.fromisoformat(date)
    body = f"{when:%d.%m.%Y} #7\ncaption\nLand|crown|1|AAA|{file_id},500"
    return spark.createDataFrame([(file_id, 1, when, f"/in/{file_id}", dt.datetime(2024, 1, 9, 8, minute), 200, body)], schemas.BULLETINS)


def test_a_stream_stopped_before_its_marker_or_its_refresh_catches_up(spark, monkeypatch):
    landing = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    store = Store.fresh(spark, "test-stops")
    landed(spark, 1, "2024-01-08", 1).coalesce(1).write.mode("append").parquet(landing)
    commit = store._commit

    def stop(load_id, kind, *args, **more):
        if kind == "append":
            raise RuntimeError("stopped before the marker")
        commit(load_id, kind, *args, **more)

    monkeypatch.setattr(store, "_commit", stop)
    with pytest.raises(Exception, match="stopped before the marker"):
        jobs.stream_weekly_mart_into(store, landing)
    monkeypatch.undo()
    monkeypatch.setattr(jobs, "refresh_mart", lambda store: 1 / 0)
    with pytest.raises(Exception, match="division by zero"):
        jobs.stream_weekly_mart_into(store, landing)
    assert store.days().count() == 1 and store.model_version() is None
    monkeypatch.undo()
    mart = jobs.stream_weekly_mart_into(store, landing)
    assert [(str(r.start_date), str(r.exchange_rate_average_all_days)) for r in mart.collect()] == [("2024-01-08", "1.500")]
    assert store.days().count() == 1


ORDERS = [[[0, 1, 2, 3, 4]], [[1, 3], [2, 4], [0]]]


@pytest.mark.parametrize("order", ORDERS, ids=str)
def test_any_order_and_split_of_files_gives_one_result(spark, order):
    """Files 0 and 1 arrive at the same time for one day, file 2 later; files 3 and 4 are for another day."""
    store = Store.fresh(spark, "test-order")
    files = [landed(spark, i, day, minute) for i, (day, minute) in enumerate([("2024-01-08", 5), ("2024-01-08", 5), ("2024-01-08", 7), ("2024-01-09", 9), ("2024-01-09", 1)])]
    for batch_id, batch in enumerate(order):
        rows = files[batch[0]]
        for i in batch[1:]:
            rows = rows.unionByName(files[i])
        ingest.load_batch(store, rows, batch_id, "mart")
        jobs.refresh_mart(store)
    assert {r.file_id: (r.status, r.n_rates) for r in ingest.ingest_report(store, "mart").collect()} == {
        0: ("loaded", 1), 1: ("duplicate", 0), 2: ("duplicate", 0), 3: ("duplicate", 0), 4: ("loaded", 1)
    }
    assert sorted((str(r.date_valid), str(r.exchange_rate_amount)) for r in store.rates().collect()) == [("2024-01-08", "0.500"), ("2024-01-09", "4.500")]
    assert store.days().count() == 2
    assert [str(r.exchange_rate_average_all_days) for r in merge.stored_mart(store).collect()] == ["2.500"]


def test_a_day_stored_by_another_load_stays(spark):
    store = Store.fresh(spark, "test-taken")
    other = B.parse_bulletins(landed(spark, 9, "2024-01-08", 30))
    store.append(B.rates_of(other), B.day_info_of(other))
    for batch_id, file_id in enumerate([2, 1]):
        assert ingest.load_batch(store, landed(spark, file_id, "2024-01-08", file_id), batch_id, "ingest") is None
    assert {r.status for r in ingest.ingest_report(store).collect()} == {"duplicate"}
    assert [str(r.exchange_rate_amount) for r in store.rates().collect()] == ["9.500"]


def test_gap_free_rates_go_on_without_files_and_follow_late_bulletins(spark):
    store = Store.fresh(spark, "test-carry")
    shown = lambda: {str(r.date_valid): str(r.exchange_rate_amount) for r in jobs.rates_up_to_now(store).collect()}
    landing = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    for file_id, date in ((1, "2024-01-08"), (2, "2024-01-12")):
        landed(spark, file_id, date, file_id).write.mode("append").parquet(landing)
        stored = jobs.stream_carry_forward_into(store, landing)
    assert sorted((str(r.date_valid), str(r.exchange_rate_amount)) for r in stored.collect()) == [(f"2024-01-{n:02}", "1.500") for n in range(8, 12)] + [("2024-01-12", "2.500")]
    now = shown()
    yesterday = dt.datetime.now(dt.timezone.utc).date() - dt.timedelta(days=1)
    assert now[str(yesterday)] == "2.500" and len(now) == (yesterday - dt.date(2024, 1, 8)).days + 1
    # A late bulletin counts up to the next publication day.
    landed(spark, 3, "2024-01-10", 30).write.mode("append").parquet(landing)
    jobs.stream_carry_forward_into(store, landing)
    later = shown()
    assert {d: r for d, r in later.items() if now[d] != r} == {"2024-01-10": "3.500", "2024-01-11": "3.500"} and later.keys() == now.keys()
