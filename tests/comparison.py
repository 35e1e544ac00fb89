"""Compare Spark results against DuckDB results or expected rows."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from cinetally.schema import TABLES

_SPARK_TYPES = {
    "INTEGER": "int",
    "VARCHAR": "string",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR[]": "array<string>",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection


def _normalize_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, (list, tuple))
        else value
    )


def _normalize_rows(rows: DataFrame | Iterable) -> list[tuple]:
    return [
        _normalize_value(row)
        for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    ]


def _sort_key(row: tuple) -> tuple:
    non_floats = [value for value in row if not isinstance(value, float)]
    return (
        repr(non_floats),
        [value is None for value in row],
        [value for value in row if isinstance(value, float)],
    )


def _values_equal(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(map(_values_equal, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def assert_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable, ordered: bool = False
) -> None:
    """Assert that rows match, with a 1e-9 relative tolerance for doubles. Row order is ignored unless ``ordered``."""
    actual_rows = _normalize_rows(actual)
    expected_rows = _normalize_rows(expected)
    if not ordered:
        actual_rows = sorted(actual_rows, key=_sort_key)
        expected_rows = sorted(expected_rows, key=_sort_key)
    for i, (a, b) in enumerate(zip(actual_rows, expected_rows)):
        assert _values_equal(
            a, b
        ), f"row {i} of {len(actual_rows)} found and {len(expected_rows)} wanted: {a} != {b}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(
    df: DataFrame, data_dir: str, sql: str, ordered: bool = False
) -> None:
    """Assert that ``df`` matches the DuckDB query's column names, non-struct column types and rows."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        assert df.columns == list(expected.columns)
        for (name, spark_type), duckdb_type in zip(df.dtypes, map(str, expected.types)):
            if "STRUCT" not in duckdb_type:
                assert spark_type == _SPARK_TYPES.get(
                    duckdb_type, duckdb_type.lower()
                ), name
        assert_rows(df, expected.fetchall(), ordered)
