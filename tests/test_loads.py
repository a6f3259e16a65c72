"""Load jobs: reports match their statements, loads are atomic and idempotent, replays match a simulation."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ratebook import schemas
from ratebook.compare import diff
from ratebook.operators import bulletins as B
from ratebook.operators import requests as R
from ratebook.plans import loads, models
from ratebook.plans.store import Store, between
from ratebook.sources import tables
from tests.conftest import spark_rows
from tests.helpers import assert_matches_sql

def increment(spark, tables_dir):
    return loads.increment(spark, tables_dir, loads.landed_dates(tables.bulletins(spark, tables_dir)))


def gated_refresh(spark, tables_dir):
    return loads.gated_refresh(spark, tables_dir, loads.landed_dates(tables.bulletins(spark, tables_dir)))


CASES = [
    (loads.backfill, loads.BACKFILL_SQL),
    (increment, loads.INCREMENT_SQL),
    (gated_refresh, loads.GATED_REFRESH_SQL),
    (loads.weekly_from_bulletins, loads.WEEKLY_FROM_BULLETINS_SQL),
    (loads.resolve_load_requests, loads.RESOLVE_LOAD_REQUESTS_SQL),
    (loads.enforce_schema, loads.ENFORCE_SCHEMA_SQL),
    (loads.reset_tables, loads.RESET_TABLES_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql(spark, small_dir, job, sql):
    assert_matches_sql(job(spark, small_dir), sql, small_dir)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql_with_odd_rows(spark, odd_dir, job, sql):
    assert_matches_sql(job(spark, odd_dir), sql, odd_dir)


def test_backfill_stores_exactly_the_loaded_days(spark, small_dir):
    store = Store.fresh(spark, "test-backfill", base_dir=small_dir)
    bulletins = tables.bulletins(spark, small_dir)
    report = loads.run_backfill(store, tables.sources(spark, small_dir), bulletins, dt.date(2024, 7, 1))
    loaded = report.where(F.col("status") == "loaded")
    stored_keys = store.days().select("source_id", "date_valid")
    assert not diff(spark_rows(stored_keys), spark_rows(loaded.select("source_id", "date_valid")))
    assert store.rates().count() == loaded.agg(F.sum("n_rates")).first()[0]
    # The window: 2024-04-01 through 2024-06-30 for each publisher.
    assert report.count() == 91 * tables.sources(spark, small_dir).count()


def test_increment_twice_changes_nothing(spark, small_dir):
    store = Store.fresh(spark, "test-increment", base_dir=small_dir)
    sources, bulletins = tables.sources(spark, small_dir), tables.bulletins(spark, small_dir)
    dates = loads.landed_dates(bulletins)
    first = loads.run_increment(store, sources, bulletins, dates)
    rates_after, days_after = spark_rows(store.rates()), spark_rows(store.days())
    second = loads.run_increment(store, sources, bulletins, dates)
    assert not diff(spark_rows(store.rates()), rates_after)
    assert not diff(spark_rows(store.days()), days_after)
    first_loaded = first.where(F.col("status") == "loaded").select("source_id", "date_valid")
    again = second.join(first_loaded, ["source_id", "date_valid"]).select("status").distinct().collect()
    assert [r.status for r in again] == ["duplicate"]
    assert second.where(F.col("status") == "loaded").count() == 0


def test_gated_refresh_skips_rebuild_without_loads(spark, small_dir):
    store = Store.fresh(spark, "test-gate", base_dir=small_dir)
    sources, bulletins = tables.sources(spark, small_dir), tables.bulletins(spark, small_dir)
    nothing = spark.createDataFrame([(dt.date(1990, 1, 1),)], "date_valid date")
    loads.run_gated_refresh(store, sources, bulletins, nothing)
    assert store.model_version() is None
    loads.run_gated_refresh(store, sources, bulletins, loads.landed_dates(bulletins))
    assert store.model_version() is not None
    assert store.model("core_days").count() == store.days().count()


def test_stop_between_writes_leaves_no_half_day(spark, small_dir, monkeypatch):
    store = Store.fresh(spark, "test-crash", base_dir=small_dir)
    sources, bulletins = tables.sources(spark, small_dir), tables.bulletins(spark, small_dir)
    dates = loads.landed_dates(bulletins)
    before_rates, before_days = store.rates().count(), store.days().count()

    def stop(*args, **kwargs):
        raise RuntimeError("stopped before the commit marker")

    monkeypatch.setattr(store, "_commit", stop)
    with pytest.raises(RuntimeError):
        loads.run_increment(store, sources, bulletins, dates)
    monkeypatch.undo()
    assert (store.rates().count(), store.days().count()) == (before_rates, before_days)
    report = loads.run_increment(store, sources, bulletins, dates)
    n_loaded = report.where(F.col("status") == "loaded").count()
    assert store.days().count() == before_days + n_loaded
    assert loads.run_increment(store, sources, bulletins, dates).where(F.col("status") == "loaded").count() == 0


def test_append_days_rerun_appends_nothing(spark, small_dir):
    store = Store.fresh(spark, "test-append", base_dir=small_dir)
    bulletins = tables.bulletins(spark, small_dir)
    first = loads.run_append_days(store, bulletins)
    assert first.count() > 0
    assert loads.run_append_days(store, bulletins).count() == 0
    assert first.columns == schemas.DAY_COLUMNS + ["n_rates"]


def test_reset_twice_is_empty_with_declared_schema(spark, small_dir):
    once = loads.reset_tables(spark, small_dir)
    twice = loads.reset_tables(spark, small_dir)
    assert once.count() == twice.count() == 0
    assert once.schema == twice.schema == schemas.RATES


def simulate_replay(spark, tables_dir):
    """Apply every command one at a time, in order, to an in-memory copy of the stored tables."""
    bull = tables.bulletins(spark, tables_dir)
    parsed = B.parse_bulletins(bull)
    files = {
        r.file_id: r
        for r in parsed.select("file_id", "source_id", "date_valid", "landed_at", "file_path", "status").collect()
    }
    rate_rows = {}
    for r in B.rates_of(parsed).collect():
        rate_rows.setdefault(r.file_id, []).append(tuple(r)[1:])
    day_rows = {r.file_id: tuple(r)[1:] for r in B.day_info_of(parsed).collect()}
    by_day = {}
    for f in files.values():
        by_day.setdefault((f.source_id, f.date_valid), []).append(f)
    state_days = {}
    state_rates = {}
    for r in tables.days(spark, tables_dir).collect():
        state_days.setdefault(r.source_id, []).append(tuple(r))
    for r in tables.rates(spark, tables_dir).collect():
        state_rates.setdefault(r.source_id, []).append(tuple(r))
    resolved = R.resolve_load_requests(tables.load_requests(spark, tables_dir)).collect()
    commands = {}
    for r in resolved:
        commands.setdefault((r.requested_at, r.request_id, r.source_id, r.command), []).append(r.date_valid)

    def first_ok(source, day, at):
        seen = [f for f in by_day.get((source, day), []) if f.landed_at <= at and f.status == "ok"]
        return min(seen, key=lambda f: (f.landed_at, f.file_path)) if seen else None

    for (at, _, source, command), dates in sorted(commands.items()):
        if command == "init":
            state_days[source], state_rates[source] = [], []
        for day in dates:
            if day is None:
                continue
            stored = {d[1] for d in state_days.get(source, [])}
            if day in stored:
                continue
            f = first_ok(source, day, at)
            if f is not None:
                state_days.setdefault(source, []).append(day_rows[f.file_id])
                state_rates.setdefault(source, []).extend(rate_rows.get(f.file_id, []))
    out = []
    for source, rows in state_days.items():
        counts = {}
        for r in state_rates.get(source, []):
            counts[r[1]] = counts.get(r[1], 0) + 1
        for d in rows:
            out.append(tuple(d) + ((counts.get(d[1], 0) if d[1] is not None else 0),))
    return out


def test_replay_matches_sequential_simulation(spark, small_dir):
    got = spark_rows(loads.replay_load_requests(spark, small_dir))
    problem = diff(got, simulate_replay(spark, small_dir))
    assert not problem, problem


def test_rebuild_models_outputs(spark, small_dir):
    mart = models.rebuild_models(spark, small_dir)
    names = {t.name for t in spark.catalog.listTables() if t.isTemporary}
    assert {"stage_rates", "stage_days", "daily_detail", "weekly_mart"} <= names
    assert mart.count() == spark.table("weekly_mart").count()


MODEL_CASES = [
    (models.core_snapshots, models.CORE_SNAPSHOTS_SQL),
    (models.rebuild_models, models.REBUILD_MODELS_SQL),
    (models.publish_views, models.PUBLISH_VIEWS_SQL),
    (loads.append_days, loads.APPEND_DAYS_SQL),
    (loads.stage_views_partitioned, loads.STAGE_VIEWS_PARTITIONED_SQL),
]


@pytest.mark.parametrize("job,sql", MODEL_CASES, ids=[c[0].__name__ for c in MODEL_CASES])
def test_models_match_sql(spark, small_dir, job, sql):
    assert_matches_sql(job(spark, small_dir), sql, small_dir)


def day(spark, source, date, serial=1):
    """One stored rate and its day, made up."""
    when = dt.date.fromisoformat(date)
    rates = spark.createDataFrame([(source, when, "Land", "crown", 1, "AAA", Decimal("1.500"))], schemas.RATES)
    return rates, spark.createDataFrame([(source, when, when, serial, when.weekday(), True, False)], schemas.DAYS)


def stored_days(store):
    return sorted((r.source_id, str(r.date_valid)) for r in store.days().collect())


def test_a_load_shows_in_the_stage_views_at_once(spark):
    store = Store.fresh(spark, "test-live")
    models.publish_stage_views(store)
    assert spark.table("stage_days").count() == 0
    before = store.days()
    store.append(*day(spark, 1, "2024-01-02"))
    assert [r.source_id for r in spark.table("stage_days").collect()] == [1]
    assert [str(r.date_valid) for r in spark.table("stage_rates").collect()] == ["2024-01-02"]
    assert before.count() == 0 and before.join(store.days(), "source_id", "full").count() == 1


def test_a_replacement_hides_everything_before_it(spark, small_dir):
    store = Store.fresh(spark, "test-replace", base_dir=small_dir)
    store.append(*day(spark, 1, "2024-01-02"), source="ingest-000000000001")
    store.append(*day(spark, 2, "2024-01-03"), kind="replace")
    store.append(*day(spark, 3, "2024-01-04"))
    assert stored_days(store) == [(2, "2024-01-03"), (3, "2024-01-04")]
    store.reset()
    assert stored_days(store) == [] and store.rates().count() == 0
    assert Store(spark, store.root, small_dir).days().count() == 0


def test_every_file_of_a_table_is_checked(spark, tmp_path):
    rates, _ = day(spark, 1, "2024-01-02")
    path = f"{tmp_path}/fx_rates.parquet"
    rates.coalesce(1).write.parquet(path)
    assert tables.rates(spark, str(tmp_path)).count() == 1
    rates.drop("exchange_rate_amount").coalesce(1).write.mode("append").parquet(path)
    with pytest.raises(tables.SchemaMismatch, match="missing column exchange_rate_amount"):
        tables.rates(spark, str(tmp_path))


def test_increment_loads_the_current_date_by_default(spark, small_dir):
    report = loads.increment(spark, small_dir).collect()
    assert len(report) == tables.sources(spark, small_dir).count()
    assert {r.date_valid for r in report} == {spark.sql("SELECT current_date()").first()[0]}


def test_a_read_between_two_dates_opens_only_files_of_their_years(spark, tmp_path):
    """The files of the other year are spoilt, so that opening them fails."""
    store = Store(spark, str(tmp_path))
    for source, date in enumerate(["2022-12-31", "2023-01-01", "2023-12-31", "2024-01-01"]):
        store.append(*day(spark, source, date))
    models.publish_stage_views(store)
    first, last = dt.date(2022, 12, 31), dt.date(2023, 12, 31)
    plain = spark.table("stage_rates").where(F.col("date_valid").between(first, last)).collect()
    for path in tmp_path.glob("*/*/year=2024/part-*"):
        path.write_bytes(b"spoilt")
    for view in models.STAGE_VIEWS:
        rows = between(spark.table(view), first, last).collect()
        assert sorted(str(r.date_valid) for r in rows) == ["2022-12-31", "2023-01-01", "2023-12-31"]
    assert sorted(map(tuple, between(spark.table("stage_rates"), first, last).collect())) == sorted(map(tuple, plain))
    with pytest.raises(Exception, match="spoilt|not a Parquet|CANNOT_READ_FILE_FOOTER|FAILED_READ_FILE"):
        spark.table("stage_days").collect()


def test_rows_without_a_date_are_kept_in_the_year_null(spark):
    store = Store.fresh(spark, "test-undated")
    rates, days = day(spark, 1, "2024-01-02")
    undated = [t.withColumn("date_valid", F.lit(None).cast("date")) for t in (rates, days)]
    store.append(*undated)
    models.publish_stage_views(store)
    assert [(r.source_id, r.date_valid, r.year) for r in spark.table("stage_days").collect()] == [(1, None, None)]
    store.append(rates, days)
    assert {r.year for r in spark.table("stage_rates").collect()} == {None, 2024}


def test_compaction_leaves_the_layout_to_the_store(spark, small_dir, monkeypatch):
    store, given = Store.fresh(spark, "test-compact-once", base_dir=small_dir), []
    monkeypatch.setattr(store, "append", lambda *tables, **_: given.extend(tables))
    loads.compact(store)
    # The store deals rows out by year; doing it here too would shuffle every row twice.
    assert [t.columns[0] for t in given] == ["source_id"] * 2
    assert not any("Rebalance" in t._jdf.queryExecution().analyzed().toString() for t in given)
