"""Helpers for comparing a DataFrame with a DuckDB reference query over the same tables."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from riskframe.sources.tables import CSV_LINES, FEED, LABELS, PREDICTIONS, RECORDS

TABLES = (RECORDS, FEED, LABELS, CSV_LINES, PREDICTIONS)

_SPARK_TYPES = {"varchar": "string", "integer": "int"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database and load each input table found in ``data_dir``."""
    connection = duckdb.connect()
    for table in TABLES:
        path = Path(table.path(data_dir))
        if path.exists():
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(pattern)).create(table.name)
    return connection


def _sort_key(row: Sequence) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, with a relative tolerance of 1e-9 for floats."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``actual_df`` has the same column names, types and rows as the query result."""
    expected = connect(data_dir).sql(sql)
    types = (str(data_type).lower() for data_type in expected.types)
    expected_dtypes = zip(
        expected.columns, (_SPARK_TYPES.get(name, name) for name in types), strict=True
    )
    assert actual_df.dtypes == list(
        expected_dtypes
    ), f"{actual_df.dtypes} differ from {expected.description}"
    assert_same_rows(actual_df.collect(), expected.fetchall())
