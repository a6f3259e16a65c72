"""Helpers to compare a Spark job with the DuckDB statement of what it returns."""

from __future__ import annotations

from ratebook.compare import diff
from tests.conftest import duck_rows, duckdb_over, spark_rows


def assert_matches_sql(df, sql: str, tables_dir: str) -> None:
    columns = df.columns
    con = duckdb_over(tables_dir)
    expected = duck_rows(con, sql, columns)
    problem = diff(spark_rows(df), expected)
    assert not problem, problem
