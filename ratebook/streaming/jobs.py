"""Registered streaming jobs over a folder of tables: the landing table is read as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook.operators import carry
from ratebook.plans import merge, models
from ratebook.plans import sqlparts as q
from ratebook.plans.store import Store
from ratebook.sources import tables
from ratebook.streaming import ingest


def refresh_models(store: Store) -> None:
    models.rebuild(store)


def stream_ingest_into(store: Store, landing_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the landing table at ``landing_path`` into ``store``; returns the per-file report."""
    stream = ingest.landing_stream(store.spark, landing_path, max_files_per_trigger)
    ingest.run_ingest(store, stream, f"{store.root}/checkpoints/ingest", after_load=refresh_models)
    return ingest.ingest_report(store)


def stream_rejects_into(spark: SparkSession, landing_path: str, out_dir: str, max_files_per_trigger=None) -> DataFrame:
    stream = ingest.landing_stream(spark, landing_path, max_files_per_trigger)
    ingest.run_rejects(stream, f"{out_dir}/quarantine", f"{out_dir}/checkpoints/rejects")
    return spark.read.schema(ingest.REJECTS).parquet(f"{out_dir}/quarantine")


def refresh_mart(store: Store) -> None:
    """Merge the days loaded since the last refresh into the live weekly mart.

    The mart is built in full when there is none yet, when an update of it was stopped, or when something other than
    this stream has changed the tables.
    """
    included = store.included_commit()
    loads = store.loads_since(included or "")
    others = loads.where(~F.coalesce(F.startswith("source", F.lit("mart-")), F.lit(False)))
    if not included or not others.isEmpty():
        merge.build_mart(store)
        return
    changed = ingest.loaded_files(store, "mart", since=included).select("source_id", "date_valid").distinct()
    days = store.days()
    # Without the changed days these are the previous ones, but for days whose file was replaced; those had the same date.
    before = days.join(changed, ["source_id", "date_valid"], "left_anti")
    merge.merge_weeks(store, changed, merge.moved_anchors(before, days), only_new=loads.where("kind = 'replace'").isEmpty())


def stream_weekly_mart_into(store: Store, landing_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    stream = ingest.landing_stream(store.spark, landing_path, max_files_per_trigger)
    ingest.run_ingest(store, stream, f"{store.root}/checkpoints/mart", query_name="mart", after_load=refresh_mart)
    if store.model_version() is None:
        refresh_mart(store)
    return merge.stored_mart(store)


def rates_up_to_now(store: Store) -> DataFrame:
    """Gap-free rates of each publisher up to yesterday, whether or not a file has landed since its last stored day.

    Carried rates are worked out when they are read. So a day appears once it has passed, a late bulletin shows at once
    in all days that carry it, and a stream that stops leaves nothing half corrected. What is worked out is one row for
    each publisher and day; a reader who bounds ``date_exchange_rate`` reads only the rates of these days.
    """
    return carry.carry_forward(store.rates(), store.days(), until=F.date_sub(F.current_date(), 1))


def stream_carry_forward_into(store: Store, landing_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the landing table into ``store``; returns the gap-free rates up to each publisher's last stored day."""
    stream = ingest.landing_stream(store.spark, landing_path, max_files_per_trigger)
    ingest.run_ingest(store, stream, f"{store.root}/checkpoints/carry", query_name="carry")
    return carry.carry_forward(store.rates(), store.days())


def stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the landed files of ``tables_dir`` into a store over its stored tables."""
    store = Store.fresh(spark, "stream-ingest", base_dir=tables_dir)
    return stream_ingest_into(store, tables.stream_glob(tables_dir, "rate_bulletins"))


def stream_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = Store.fresh(spark, "stream-rejects").root
    return stream_rejects_into(spark, tables.stream_glob(tables_dir, "rate_bulletins"), out)


def stream_weekly_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = Store.fresh(spark, "stream-mart", base_dir=tables_dir)
    return stream_weekly_mart_into(store, tables.stream_glob(tables_dir, "rate_bulletins"))


def stream_carry_forward(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = Store.fresh(spark, "stream-carry", base_dir=tables_dir)
    return stream_carry_forward_into(store, tables.stream_glob(tables_dir, "rate_bulletins"))


def _sql():
    """Statements of the final results: streaming is checked against one batch over all files."""
    from ratebook.plans.landing import PARSED_CTE, RANKED_AGAINST_STORED_CTE

    ingest_sql = f"""WITH {PARSED_CTE}, {RANKED_AGAINST_STORED_CTE}
SELECT file_id, source_id, date_valid,
    CASE WHEN status = 'ok' AND rk = 1 AND NOT stored THEN 'loaded' WHEN status = 'ok' THEN 'duplicate' ELSE status END
        AS status,
    CAST(CASE WHEN status = 'ok' AND rk = 1 AND NOT stored THEN len(recs) ELSE 0 END AS INTEGER) AS n_rates
FROM ranked"""
    rejects_sql = f"""WITH {PARSED_CTE}
SELECT file_id, source_id, date_valid, status, reason, landed_at FROM parsed WHERE status <> 'ok'"""
    return ingest_sql, rejects_sql, merge.WEEKLY_MART_MERGE_SQL


STREAM_INGEST_SQL, STREAM_REJECTS_SQL, STREAM_WEEKLY_MART_SQL = _sql()
STREAM_CARRY_FORWARD_SQL = f"""WITH {merge.tables_after_loads()}, {q.CARRIED_DAYS_CTE}
{q.CARRY_FORWARD_SELECT}"""
