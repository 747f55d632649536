"""Helpers for comparing job results against DuckDB queries or expected rows."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for path in filter(Path.is_file, Path(data_dir).glob("*.parquet")):
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')"
        )
    return connection


def _arrow_to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*[column.to_pylist() for column in table.columns]))


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, with timezone-aware timestamps."""
    return _arrow_to_tuples(df.toArrow())


def run_duckdb_query(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against the tables in ``data_dir`` and return its rows."""
    with connect_duckdb(data_dir) as connection:
        return _arrow_to_tuples(connection.sql(sql).to_arrow_table())


def _sort_key(row: Sequence) -> tuple:
    non_floats = [
        (value is None, value) for value in row if not isinstance(value, float | None)
    ]
    return (
        [value is None for value in row],
        non_floats,
        [v for v in row if isinstance(v, float)],
    )


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    rel_tol: float = 1e-9,
) -> None:
    """Assert that rows match, ignoring order. Floats use the relative tolerance ``rel_tol``."""
    actual = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        for left, right in zip(actual_row, expected_row, strict=True):
            if isinstance(left, float) and isinstance(right, float):
                assert math.isclose(
                    left, right, rel_tol=rel_tol
                ), f"{actual_row} instead of {expected_row}"
            else:
                assert left == right, f"{actual_row} instead of {expected_row}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same columns and rows as the result of a DuckDB query."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    assert df.columns == expected.column_names
    assert_same_rows(df, _arrow_to_tuples(expected))
