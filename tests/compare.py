"""Helpers for comparing Spark results with DuckDB query results and with each other."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tillroll.sources.schemas import TABLE_TYPES
from tillroll.sources.tables import table_path

SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "VARCHAR": "string",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each standard table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLE_TYPES:
        path = Path(table_path(data_dir, name))
        pattern = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(pattern)).create_view(name)
    return connection


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    """Run ``sql`` in DuckDB against the tables in ``data_dir`` and return all rows."""
    with connect(data_dir) as connection:
        return connection.execute(sql).fetchall()


def assert_matches_sql(actual_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the columns, types and rows match the result of ``sql``, ignoring row order."""
    with connect(data_dir) as connection:
        cursor = connection.execute(sql)
        expected_dtypes = [
            (name, SPARK_TYPES[str(dtype)]) for name, dtype, *_ in cursor.description
        ]
        assert actual_df.dtypes == expected_dtypes
        assert_same_rows(actual_df.collect(), cursor.fetchall())


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert multiset equality within floating-point tolerance, treating NaNs as equal."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-8)
    return got == wanted


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first so that rounding errors don't change how rows are paired."""
    exact_values = [
        repr(value) if not isinstance(value, float) else "" for value in row
    ]
    doubles = [value for value in row if isinstance(value, float)]
    return exact_values, [
        (True, 0.0) if math.isnan(x) else (False, round(x, 6)) for x in doubles
    ]
