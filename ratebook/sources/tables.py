"""Scans of the stored tables with their declared schemas.

A table named ``name`` lives at ``{tables_dir}/{name}.parquet``. The schema is
always declared, never inferred; the schema of every file (read from its
footer, by tasks) must match it exactly, so that a missing column or a changed type
fails the read instead of being coerced into NULLs.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ratebook import schemas


class SchemaMismatch(ValueError):
    """A stored table does not have its declared columns and types."""


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def check_schema(actual: T.StructType, declared: T.StructType, what: str) -> None:
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))


def stream_glob(tables_dir: str, name: str) -> str:
    """A glob matching the table's file or folder, usable as a file-stream source path.

    A streaming file source lists a folder or a glob; a table stored as a
    single ``{name}.parquet`` file is matched by the glob, a folder of files by
    its ``/*`` children.
    """
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"


#: Values that no stored row has, beyond the others so that files' statistics rule them out. Both truth values are taken.
ABSENT = {
    T.LongType(): "-9223372036854775808L",
    T.ShortType(): "-32768S",
    T.DateType(): "DATE'0001-01-01'",
    T.TimestampType(): "TIMESTAMP'0001-01-01 00:00:00'",
    T.StringType(): "'\uffff absent'",
    T.DecimalType(7, 3): "-9999.999BD",
    T.BooleanType(): "NULL",
}


def files_lacking_columns(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Paths of the files at ``path`` that may lack a declared column; few others are among them.

    Spark fills a column that a file lacks with the column's existence default, here a value that no row has. Tasks
    find these files by their footers alone: statistics rule the value out in all others.
    """
    defaults = [T.StructField(f.name, f.dataType, True, {"EXISTS_DEFAULT": ABSENT[f.dataType]}) for f in schema]
    lacks = " OR ".join(f"{f.name} <=> {ABSENT[f.dataType]}" for f in schema)
    return spark.read.schema(T.StructType(defaults)).parquet(path).where(lacks).select("_metadata.file_path").distinct()


def read_parquet_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet at ``path`` with ``schema`` after checking that each of its files agrees with it.

    Footers are read by tasks: one job merges the schemas of all files, which fails if two disagree on a type, and one
    finds files without a declared column. Only those are opened from here, to name what they lack.
    """
    try:
        check_schema(spark.read.option("mergeSchema", True).parquet(path).schema, schema, path)
    except Py4JJavaError as error:
        problem = error.java_exception.getMessage()
        if "CANNOT_MERGE_SCHEMAS" not in problem:
            raise
        raise SchemaMismatch(f"{path}: {problem}") from error
    table = spark.read.schema(schema).parquet(path)
    if len(table.inputFiles()) > 1:
        for row in files_lacking_columns(spark, path, schema).toLocalIterator():
            check_schema(spark.read.parquet(row.file_path).schema, schema, row.file_path)
    return table


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one of the known tables (see ``schemas.TABLES``) with its declared schema."""
    return read_parquet_declared(spark, table_path(tables_dir, name), schemas.TABLES[name])


def rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "fx_rates")


def days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "fx_days")


def bulletins(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "rate_bulletins")


def sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "rate_sources")


def load_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "load_requests")
