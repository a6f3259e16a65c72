"""The model chain: stage views, core copies, the weekly table and the two marts.

Stage views read the stored tables; the core tables are full copies written
as a new version on every rebuild (never updated in place); the daily detail
and weekly mart views read the core copies, so a new load shows in them only
after the next rebuild: readers see a consistent model version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook.operators import weekly
from ratebook.plans.store import Store

STAGE_VIEWS = ("stage_rates", "stage_days")
MART_VIEWS = ("daily_detail", "weekly_mart")


def publish_stage_views(store: Store) -> None:
    """Publish the stage views. They are SQL over the stored folders, so later loads show in them at once."""
    for view, table in zip(STAGE_VIEWS, ("rates", "days"), strict=True):
        store.spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {view} AS {store.table_sql(table)}")


def write_core(store: Store) -> str:
    """Write the core copies of rates and days and the weekly core table as one new version."""
    rates, days = store.rates(), store.days()
    return store.write_models(
        {
            "core_rates": rates,
            "core_days": days,
            "weekly": weekly.weekly_rates(rates, days),
        }
    )


def publish_mart_views(store: Store) -> None:
    """(Re)publish the daily detail and weekly mart views over the latest core version."""
    core_rates, core_days = store.model("core_rates"), store.model("core_days")
    weekly.daily_detail(core_rates, core_days).createOrReplaceTempView("daily_detail")
    weekly.to_mart(store.model("weekly")).createOrReplaceTempView("weekly_mart")


def rebuild(store: Store) -> DataFrame:
    """Rebuild every model output from the stored tables; returns the weekly mart."""
    publish_stage_views(store)
    write_core(store)
    publish_mart_views(store)
    return store.spark.table("weekly_mart")


def drop_views(spark: SparkSession) -> None:
    for name in STAGE_VIEWS + MART_VIEWS:
        spark.catalog.dropTempView(name)


def view_counts(spark: SparkSession) -> DataFrame:
    """Row count of each published view."""
    counts = [
        spark.table(name).agg(F.lit(name).alias("view_name"), F.count(F.lit(1)).alias("n_rows"))
        for name in STAGE_VIEWS + MART_VIEWS
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def core_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write fresh core copies of the stored tables and the weekly core table; returns the latter."""
    store = Store.fresh(spark, "core", base_dir=tables_dir)
    write_core(store)
    return store.model("weekly")


def rebuild_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the whole chain over the stored tables; returns the weekly mart."""
    return rebuild(Store.fresh(spark, "models", base_dir=tables_dir))


def publish_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the four reporting views (core copies rebuilt first) and report their row counts."""
    rebuild(Store.fresh(spark, "views", base_dir=tables_dir))
    return view_counts(spark)


def _sql():
    from ratebook.plans.marts import DAILY_DETAIL_SQL, STAGE_DAYS_SQL, STAGE_RATES_SQL, WEEKLY_MART_SQL, WEEKLY_RATES_SQL

    counts = f"""SELECT 'stage_rates' AS view_name, (SELECT count(*) FROM ({STAGE_RATES_SQL})) AS n_rows
UNION ALL SELECT 'stage_days', (SELECT count(*) FROM ({STAGE_DAYS_SQL}))
UNION ALL SELECT 'daily_detail', (SELECT count(*) FROM ({DAILY_DETAIL_SQL}))
UNION ALL SELECT 'weekly_mart', (SELECT count(*) FROM ({WEEKLY_MART_SQL}))"""
    return WEEKLY_RATES_SQL, WEEKLY_MART_SQL, counts


CORE_SNAPSHOTS_SQL, REBUILD_MODELS_SQL, PUBLISH_VIEWS_SQL = _sql()
