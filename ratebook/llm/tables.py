"""Intermediate results that later steps read more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ratebook.session import new_work_dir


def written(rows: DataFrame, purpose: str) -> DataFrame:
    """The same rows, read back from a new folder under the cluster's shared one.

    A lost executor then costs the reading of some files, not the work that led to them.
    """
    folder = new_work_dir(rows.sparkSession, purpose)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
