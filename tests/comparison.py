"""Helpers for comparing a job's result with its SQL definition, run in DuckDB on the same files."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

from feedtide.definitions import render_sql_definition
from feedtide.sources.tables import SCHEMAS

SPARK_TYPES = {
    "VARCHAR": "string",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with the input tables registered as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(str(Path(data_dir, f"{name}.parquet"))).create_view(
            name
        )
    return connection


def run_sql_definition(name: str, data_dir: str) -> list[tuple]:
    """Run a SQL definition in DuckDB and return its sorted rows."""
    with connect(data_dir) as connection:
        return sort_rows(connection.sql(render_sql_definition(name)).fetchall())


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting only ``columns``."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def sort_rows(rows) -> list[tuple]:
    """Return rows as tuples sorted by their non-float values, since floats may differ by rounding."""
    return sorted(
        map(tuple, rows),
        key=lambda row: [
            (0,) if v is None or isinstance(v, float) else (1, v) for v in row
        ],
    )


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that two sorted row lists are equal, with a relative tolerance of 1e-9 for floats."""
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            approx_values = (
                pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
                for v in expected_row
            )
            assert actual_row == tuple(approx_values), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_definition(result: DataFrame, name: str, data_dir: str) -> None:
    """Assert that the result has the same schema and rows as its SQL definition."""
    with connect(data_dir) as connection:
        expected = connection.sql(render_sql_definition(name))
        expected_dtypes = [
            (c, SPARK_TYPES[str(t)]) for c, t in zip(expected.columns, expected.types)
        ]
        assert result.dtypes == expected_dtypes, f"{result.dtypes} != {expected_dtypes}"
        assert_same_rows(collect_sorted_rows(result), sort_rows(expected.fetchall()))
