"""Helpers for comparing Spark and DuckDB results over the same Parquet tables."""

from __future__ import annotations

import math
import re
from collections.abc import Callable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tillhouse.crosscheck import crosscheck_sql, prepend_ctes
from tillhouse.sources.schemas import SOURCE_SCHEMAS

_SPARK_TYPE_NAMES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR[]": "array<string>",
}


def connect(folder: Path | str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in SOURCE_SCHEMAS:
        path = Path(folder, f"{table}.parquet")
        connection.sql(
            f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def fetch_sql_rows(folder: Path | str, sql: str) -> list[tuple]:
    """Run a query in DuckDB and return its rows. The query may reference the cross-check CTEs."""
    return connect(folder).sql(prepend_ctes(sql)).fetchall()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    return sort_rows(map(tuple, df.select(*columns or ["*"]).collect()))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string. Once the DataFrame has been collected, this is the final executed plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_matches_sql(actual_df: DataFrame, sql: str, folder: Path | str) -> None:
    """Assert that column names, types and rows match the DuckDB result. Doubles are compared with a tolerance."""
    connection = connect(folder)
    relation = connection.sql(sql)
    expected_types = [
        _SPARK_TYPE_NAMES.get(str(dtype), str(dtype).lower())
        for dtype in relation.types
    ]
    assert actual_df.dtypes == list(zip(relation.columns, expected_types))
    found = collect_sorted_rows(actual_df)
    expected = sort_rows(relation.fetchall())
    for found_row, expected_row in zip(found, expected):
        assert all(
            map(_values_match, found_row, expected_row)
        ), f"found {found_row}, expected {expected_row}"
    assert len(found) == len(expected)


def assert_matches_crosscheck(query: Callable, spark, folder: Path | str) -> None:
    """Assert that the query matches its cross-check SQL and uses no Cartesian product, nested loop join or Python UDF."""
    result_df = query(spark, str(folder))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", get_physical_plan(result_df)
    )
    assert_matches_sql(result_df, crosscheck_sql(query), folder)


def _values_match(found, expected) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-12)
    return found == expected
