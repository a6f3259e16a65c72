"""Scans accept a table only if every one of its files has the declared columns."""

from __future__ import annotations

import datetime as dt
import time
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ratebook import schemas
from ratebook.sources import tables


def made_rates(spark, files):
    """Made-up rates, some without a date or a code, in so many files."""
    row = (1, dt.date(2024, 1, 2), "Land", "crown", 1, "AAA", Decimal("1.500"))
    rows = [row, (2, None, "Übland", None, 1, None, Decimal("0.001"))]
    return spark.createDataFrame(rows * files, schemas.RATES).repartition(files)


def test_many_files_are_checked_in_two_jobs(spark, tmp_path):
    path = f"{tmp_path}/fx_rates.parquet"
    made_rates(spark, 600).write.parquet(path)
    assert tables.rates(spark, str(tmp_path)).count() == 1200
    started = time.perf_counter()
    tables.rates(spark, str(tmp_path))
    assert time.perf_counter() - started < 8
    assert tables.files_lacking_columns(spark, path, schemas.RATES).isEmpty()


@pytest.mark.parametrize("column", schemas.RATE_COLUMNS)
def test_one_file_without_a_column_is_named(spark, tmp_path, column):
    path = f"{tmp_path}/fx_rates.parquet"
    made_rates(spark, 3).write.parquet(path)
    made_rates(spark, 1).drop(column).write.mode("append").parquet(path)
    with pytest.raises(tables.SchemaMismatch, match=f"part-.*missing column {column}"):
        tables.rates(spark, str(tmp_path))


def test_one_file_without_a_truth_value_is_named(spark, tmp_path):
    rows = [(1, dt.date(2024, 1, 2), dt.date(2024, 1, 2), 1, 1, True, None)]
    days = spark.createDataFrame(rows, schemas.DAYS).coalesce(1)
    days.write.parquet(f"{tmp_path}/fx_days.parquet")
    days.write.mode("append").parquet(f"{tmp_path}/fx_days.parquet")
    assert tables.days(spark, str(tmp_path)).count() == 2
    days.drop("working_day").write.mode("append").parquet(f"{tmp_path}/fx_days.parquet")
    with pytest.raises(tables.SchemaMismatch, match="missing column working_day"):
        tables.days(spark, str(tmp_path))


def test_files_that_disagree_on_a_type_are_refused(spark, tmp_path):
    path = f"{tmp_path}/fx_rates.parquet"
    made_rates(spark, 2).write.parquet(path)
    made_rates(spark, 1).withColumn("source_id", F.col("source_id").cast("string")).write.mode("append").parquet(path)
    with pytest.raises(tables.SchemaMismatch, match="source_id"):
        tables.rates(spark, str(tmp_path))
