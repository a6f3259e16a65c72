"""Continuous loading of landed bulletin files with Structured Streaming.

The landing table (one Parquet row per landed file, schema declared) is read
as a file stream. Each micro-batch is loaded with ``foreachBatch``:

* files are parsed and validated. Of all ``ok`` files of a publisher-day, the
  first by ``landed_at``, then ``file_path``, is to be stored, unless something
  else has stored that day before;
* rates, days and the per-file report are appended to the store as one
  committed load whose marker names the batch, so a batch replayed after a
  failure is recognised and not loaded twice;
* whenever the tables are ahead of the model outputs, these are refreshed, also
  for a load after which the query stopped.

Files may come late, in any order and in any batches: the report keeps the
arrival of each file, and a file that landed before the one whose day is stored
takes its place. Only such a batch writes the stored tables anew. The final
tables and the report equal one batch over all files. There is no watermark.

Progress lives in the checkpoint folder, so a restarted query resumes with
the first file it has not committed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratebook import schemas
from ratebook.operators import bulletins as B
from ratebook.plans.store import Store

DAY_KEY = ["source_id", "date_valid"]

#: What is kept of each file. ``n_rates`` counts the rates of an ``ok`` file; ``taken`` tells that its day was stored before
#: by something else, ``stores`` that its batch stored it.
ARRIVALS = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("source_id", T.LongType()),
        T.StructField("date_valid", T.DateType()),
        T.StructField("status", T.StringType()),
        T.StructField("n_rates", T.IntegerType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("taken", T.BooleanType()),
        T.StructField("stores", T.BooleanType()),
    ]
)

REJECTS = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("source_id", T.LongType()),
        T.StructField("date_valid", T.DateType()),
        T.StructField("status", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)


def landing_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landing table at ``path`` as a stream, with its declared schema."""
    reader = spark.readStream.schema(schemas.BULLETINS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def same_day(one: DataFrame, other: DataFrame) -> list[Column]:
    """Equal publisher and requested day; unknown days are one day."""
    return [one[k].eqNullSafe(other[k]) for k in DAY_KEY]


def first_arrivals(report: DataFrame) -> Column:
    """Whether a file is the first ``ok`` one of its publisher-day in a report."""
    ok = F.col("status") == "ok"
    place = F.row_number().over(Window.partitionBy(*DAY_KEY, ok).orderBy("landed_at", "file_path"))
    return ok & (place == 1)


def file_statuses(report: DataFrame) -> DataFrame:
    """Per-file outcome: validation status, turned into loaded or duplicate for ``ok`` files."""
    ranked = report.withColumn("first", first_arrivals(report))
    loads = F.col("first") & ~F.col("taken")
    status = F.when(loads, "loaded").when(F.col("status") == "ok", "duplicate").otherwise(F.col("status"))
    n_rates = F.when(loads, F.col("n_rates")).otherwise(F.lit(0)).cast("int")
    return ranked.select("file_id", "source_id", "date_valid", status.alias("status"), n_rates.alias("n_rates"))


def load_batch(store: Store, batch: DataFrame, batch_id: int, query_name: str) -> str | None:
    """Load one micro-batch into ``store``; returns the load id if a day was loaded. Idempotent per batch id."""
    source = f"{query_name}-{batch_id:012d}"
    if store.has_batch(source):
        return None
    spark = store.spark
    parsed = B.parse_bulletins(batch).drop("body").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        known = store.extra(f"{query_name}_report", ARRIVALS).where("status = 'ok'")
        known = known.groupBy(*DAY_KEY).agg(F.min(F.struct("landed_at", "file_path")).alias("earlier"), F.bool_or("taken").alias("was_taken"))
        stored = store.days().where(F.col("date_valid").isNotNull()).select(*DAY_KEY).distinct().withColumn("stored", F.lit(True))
        found = parsed.select(*[f for f in ARRIVALS.fieldNames() if f not in ("taken", "stores")])
        found = found.join(known, same_day(found, known), "left").drop(*[known[k] for k in DAY_KEY]).join(stored, DAY_KEY, "left")
        # A day is taken if it was stored by something else than this stream's files.
        found = found.withColumn("taken", F.coalesce("was_taken", "stored", F.lit(False)))
        comes_first = F.col("earlier").isNull() | (F.struct("landed_at", "file_path") < F.col("earlier"))
        found = found.withColumn("stores", first_arrivals(found) & ~F.col("taken") & comes_first)
        report_path = store.scratch(f"{query_name}-{batch_id}")
        found.select(*ARRIVALS.fieldNames(), F.col("earlier").isNotNull().alias("replaces")).write.parquet(report_path)
        report = spark.read.parquet(report_path)
        loaded = report.where("stores")
        picked = parsed.join(loaded.select("file_id"), "file_id", "left_semi")
        rates, days = B.rates_of(picked).select(*schemas.RATE_COLUMNS), B.day_info_of(picked).select(*schemas.DAY_COLUMNS)
        kind, kept = "note" if loaded.isEmpty() else "append", None
        replaced = loaded.where("replaces").select(*DAY_KEY)
        if not replaced.isEmpty():
            kind = "replace"
            kept = [old.join(replaced, same_day(old, replaced), "left_anti") for old in (store.rates(), store.days())]
        load_id = store.append(rates, days, kind, source, {f"{query_name}_report": report.drop("replaces")}, kept)
    finally:
        parsed.unpersist()
    return None if kind == "note" else load_id


def run_ingest(
    store: Store,
    stream: DataFrame,
    checkpoint: str,
    query_name: str = "ingest",
    after_load: Callable[[Store], None] | None = None,
    trigger_once: bool = True,
) -> None:
    """Run the continuous load until the files present now are processed (or forever when not ``trigger_once``)."""

    def each(batch: DataFrame, batch_id: int) -> None:
        load_batch(store, batch, batch_id, query_name)
        if after_load is not None and store.models_lag():
            after_load(store)

    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint).queryName(
        f"{query_name}_{abs(hash(checkpoint)) % 10**8}"
    )
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    query = writer.start()
    if trigger_once:
        query.awaitTermination()
        # A query that stopped after its last load has no batch left that would bring the models up to date.
        if after_load is not None and store.models_lag():
            after_load(store)


def ingest_report(store: Store, query_name: str = "ingest") -> DataFrame:
    """Per-file outcomes of every committed batch."""
    return file_statuses(store.extra(f"{query_name}_report", ARRIVALS))


def loaded_files(store: Store, query_name: str, since: str) -> DataFrame:
    """Files whose days were stored, or replaced another's, by batches committed after ``since``."""
    return store.extra(f"{query_name}_report", ARRIVALS, since).where("stores")


def run_rejects(stream: DataFrame, sink: str, checkpoint: str, trigger_once: bool = True) -> None:
    """Quarantine rejected files as they land: an exactly-once Parquet sink of their status and reason."""
    rejected = B.with_status(B.parse_bulletins(stream), *[s for s in B.STATUS_ORDER if s != "ok"])
    out = rejected.select("file_id", "source_id", "date_valid", "status", "reason", "landed_at")
    writer = out.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", sink)
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    query = writer.start()
    if trigger_once:
        query.awaitTermination()
