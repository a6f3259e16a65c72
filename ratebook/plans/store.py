"""The stored rates and days tables as a folder of immutable, atomically committed loads.

Plain Parquet has no transactions, so a load is made visible by a commit
marker written after its data:

    {root}/rates/load={id}/year={year}/  rate rows of one load
    {root}/days/load={id}/year={year}/   day rows of the same load
    {root}/commits/load={id}/            one row, written last, which publishes the load

Every writer keeps rows in the folder of the calendar year of their
``date_valid``, and rows without a date in that of the year NULL (``by_year``).
The tables thus have a column ``year``, and reads that bound it open only the
files of those years; ``between`` bounds both it and the date.

Every attempt to load writes new folders, so a job that stops before its
marker leaves files nobody reads and can simply run again. Readers see the
loads whose marker is there, from the latest ``replace`` marker on, and the
base tables if nothing replaced them. Markers are ordered by the time they were
written. Both tables are plain SQL over the folders (``table_sql``): a view with
that text shows a new load at once, while a DataFrame keeps the files that it
found, and the loads that were visible, when it was made.

Model outputs (core copies, weekly table) are versioned the same way under
``{root}/models/{version}/`` with markers in ``{root}/model_commits/`` that
name the version and the latest load it includes. ``update_model`` replaces
single partitions of the latest version in place.

One writer at a time is assumed.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratebook import schemas
from ratebook.session import new_work_dir
from ratebook.sources import tables

#: ``seq`` orders markers by time. ``kind`` is ``append`` or ``replace``, or ``note`` for a load without days; for models,
#: their version. ``source`` is the stream batch that was loaded, or the last load that the models include.
MARKER = "seq string, kind string, source string"
#: The year of rows without a date, as Spark names its folder.
NO_YEAR = "year=__HIVE_DEFAULT_PARTITION__"
#: Years that a task writes side by side. One with more of them sorts the rest.
OPEN_YEARS = 50
BASE_TABLES = {"rates": "fx_rates", "days": "fx_days"}
SCHEMAS = {"rates": schemas.RATES, "days": schemas.DAYS}


def new_id() -> str:
    """Time-ordered unique id: nanoseconds since the epoch, then random hex."""
    return f"t{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"


@contextmanager
def side_by_side(spark: SparkSession, files: int) -> Iterator[None]:
    """Tasks write up to so many partitions of a table side by side. Else each would sort all its rows first, on disk if they are many."""
    writers = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(writers)
    spark.conf.set(writers, str(files))
    try:
        yield
    finally:
        spark.conf.set(writers, before)


def by_year(rows: DataFrame, path: str, kept: DataFrame | None = None) -> None:
    """Write stored rows to a new folder, each year in one of its own and in files of a useful size.

    ``kept`` rows come from stored files, which have such a size, so they are written where they are read.
    """
    dated = rows.withColumn("year", F.year("date_valid")).hint("rebalance", "year")
    if kept is not None:
        dated = kept.withColumn("year", F.year("date_valid")).unionByName(dated)
    with side_by_side(rows.sparkSession, OPEN_YEARS):
        dated.write.partitionBy("year").parquet(path)


def between(rows: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """The rows of a stage view from ``first`` to ``last``, both included; only files of these years are opened."""
    return rows.where(F.col("year").between(first.year, last.year) & F.col("date_valid").between(first, last))


class Store:
    """Stored ``fx_rates`` and ``fx_days`` under ``root``, optionally on top of read-only base tables."""

    def __init__(self, spark: SparkSession, root: str, base_dir: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base_dir = base_dir
        self.ready = False

    @classmethod
    def fresh(cls, spark: SparkSession, purpose: str, base_dir: str | None = None) -> "Store":
        """A new, empty store under the session's shared folder."""
        return cls(spark, new_work_dir(spark, purpose), base_dir)

    # ----- markers ----------------------------------------------------
    def _markers(self, name: str = "commits") -> DataFrame:
        """One row for each committed load, with its id as ``load``."""
        schema = f"{MARKER}, load string"
        try:
            return self.spark.read.schema(schema).parquet(f"{self.root}/{name}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def _commit(self, load_id: str, kind: str, name: str = "commits", source: str | None = None) -> None:
        marker = self.spark.createDataFrame([(new_id(), kind, source)], MARKER)
        marker.coalesce(1).write.mode("errorifexists").parquet(f"{self.root}/{name}/load={load_id}")

    def has_batch(self, source: str) -> bool:
        """Whether a stream batch has been loaded."""
        return not self._markers().where(F.col("source") == source).isEmpty()

    def last_from(self, source: str) -> str:
        """The latest marker of ``source``; empty if it has none."""
        return self._markers().where(F.col("source") == source).agg(F.max("seq")).first()[0] or ""

    def last_commit(self) -> str:
        """The latest marker that changed the tables; empty if none did."""
        changes = self._markers().where(F.col("kind").isin("append", "replace"))
        return changes.agg(F.max("seq")).first()[0] or ""

    # ----- readers ----------------------------------------------------
    def _prepare(self) -> None:
        """Make sure that both tables exist and that the base tables are as declared."""
        if not self.ready:
            if self.base_dir:
                for name in BASE_TABLES.values():
                    tables.read_table(self.spark, self.base_dir, name)
            self.ready = True
            if self._markers().isEmpty():
                self._declare("note")

    def _declare(self, kind: str, source: str | None = None) -> str:
        """Commit a load of no rows, with files that hold the declared columns."""
        load_id = new_id()
        for name, schema in SCHEMAS.items():
            self.spark.createDataFrame([], schema).write.parquet(f"{self.root}/{name}/load={load_id}/{NO_YEAR}")
        self._commit(load_id, kind, source=source)
        return load_id

    def table_sql(self, table: str, until: str | None = None) -> str:
        """A SELECT of the rows of ``rates`` or ``days``, with their ``year``, that are visible when it runs.

        With ``until``, those that were visible at that marker. Base tables keep a layout of their own.
        """
        self._prepare()
        columns = ", ".join(SCHEMAS[table].fieldNames())
        commits = f"(SELECT * FROM parquet.`{self.root}/commits`" + (")" if until is None else f" WHERE seq <= '{until}')")
        text = f"""SELECT {columns}, CAST(year AS INT) AS year FROM parquet.`{self.root}/{table}` WHERE load IN (
    SELECT load FROM {commits}
    WHERE seq >= (SELECT coalesce(max(seq), '') FROM {commits} WHERE kind = 'replace'))"""
        if self.base_dir:
            base = tables.table_path(self.base_dir, BASE_TABLES[table])
            text += f"""
UNION ALL SELECT {columns}, year(date_valid) AS year FROM parquet.`{base}`
WHERE (SELECT count(*) FROM {commits} WHERE kind = 'replace') = 0"""
        return text

    def _now(self, table: str) -> DataFrame:
        # Spark takes two scans of one folder for the same, whatever files each has listed, and may reuse the older
        # one's rows. The marker in the text keeps readers made before and after a load apart.
        self._prepare()
        return self.spark.sql(self.table_sql(table, self._markers().agg(F.max("seq")).first()[0])).drop("year")

    def rates(self) -> DataFrame:
        return self._now("rates")

    def days(self) -> DataFrame:
        return self._now("days")

    def rates_around(self, commit: str) -> tuple[DataFrame, DataFrame]:
        """The rates that were visible at the marker ``commit``, and those of the loads appended after it."""
        before = self.spark.sql(self.table_sql("rates", commit)).drop("year")
        columns = ", ".join(schemas.RATE_COLUMNS)
        after = f"""SELECT {columns} FROM parquet.`{self.root}/rates`
WHERE load IN (SELECT load FROM parquet.`{self.root}/commits` WHERE seq > '{commit}')"""
        return before, self.spark.sql(after)

    # ----- writers ----------------------------------------------------
    def reset(self, source: str | None = None) -> str:
        """Replace both tables with empty ones of the declared schema; returns the load id."""
        return self._declare("replace", source)

    def note(self, source: str) -> None:
        """Record that ``source`` has come to its end. The tables stay as they are."""
        self._commit(new_id(), "note", source=source)

    def append(
        self,
        rates: DataFrame,
        days: DataFrame,
        kind: str = "append",
        source: str | None = None,
        extras: dict[str, DataFrame] | None = None,
        kept: tuple[DataFrame, DataFrame] | None = None,
    ) -> str:
        """Append rate rows and day rows as one visible unit; returns the load id.

        With ``kind="replace"`` the same single marker also hides everything
        stored before, so a full reload is atomic too; ``kept`` are the stored
        rates and days that are to stay. DataFrames made before
        the call (including the two given) are unaffected.
        """
        load_id = new_id()
        kept_rates, kept_days = kept or (None, None)
        by_year(rates.select(*schemas.RATE_COLUMNS), f"{self.root}/rates/load={load_id}", kept_rates)
        by_year(days.select(*schemas.DAY_COLUMNS), f"{self.root}/days/load={load_id}", kept_days)
        for name, df in (extras or {}).items():
            df.write.parquet(f"{self.root}/{name}/load={load_id}")
        self._commit(load_id, kind, source=source)
        return load_id

    def extra(self, name: str, schema: T.StructType, since: str = "") -> DataFrame:
        """Rows written under ``extras[name]`` with loads committed after ``since``, replaced ones included."""
        committed = self._markers().where((F.col("seq") > since) & F.col("source").isNotNull()).select("load")
        try:
            rows = self.spark.read.schema(T.StructType([*schema.fields, T.StructField("load", T.StringType())])).parquet(f"{self.root}/{name}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)
        return rows.join(committed, "load", "left_semi").select(*schema.fieldNames())

    def scratch(self, name: str) -> str:
        """A fresh folder inside the store for intermediate results of one job."""
        return f"{self.root}/scratch/{name}-{new_id()}"

    # ----- model outputs ----------------------------------------------
    def write_models(self, outputs: dict[str, DataFrame], partition: str | None = None) -> str:
        """Write a new version of the model outputs, by ``partition`` if given, and publish it with one marker."""
        version, included = new_id(), self.last_commit()
        for name, df in outputs.items():
            writer = df.write if partition is None else df.hint("rebalance", partition).write.partitionBy(partition)
            writer.parquet(f"{self.root}/models/{version}/{name}")
        self._commit_model(version, included)
        return version

    def update_model(self, name: str, rows: DataFrame, partition: str) -> None:
        """Put ``rows`` in place of those partitions of a model that they belong to. Files of all others stay.

        While files change, the marker says that the model includes no load, so that after a stop it is built anew.
        """
        version, included = self.model_version(), self.last_commit()
        self._commit_model(version, "")
        writer = rows.hint("rebalance", partition).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(partition).parquet(f"{self.root}/models/{version}/{name}")
        self._commit_model(version, included)

    def _commit_model(self, version: str, included: str) -> None:
        self._commit(new_id(), version, name="model_commits", source=included)

    def _latest_model(self):
        return self._markers("model_commits").orderBy(F.col("seq").desc()).first()

    def model_version(self) -> str | None:
        latest = self._latest_model()
        return latest.kind if latest else None

    def included_commit(self) -> str | None:
        """The latest load that the current models include, empty if their update was stopped; None without models."""
        latest = self._latest_model()
        return latest.source if latest else None

    def models_lag(self) -> bool:
        """Whether the tables have changed since the models were built."""
        return (self.included_commit() or "") < self.last_commit()

    def loads_since(self, commit: str) -> DataFrame:
        """Markers of the loads that changed the tables after ``commit``."""
        return self._markers().where((F.col("seq") > commit) & F.col("kind").isin("append", "replace"))

    def model(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """An output of the latest version. One stored in partitions needs its ``schema``, since it may have no files."""
        version = self.model_version()
        if version is None:
            raise LookupError(f"no model outputs have been built in {self.root}")
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(f"{self.root}/models/{version}/{name}")
