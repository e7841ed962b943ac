"""Helpers for comparing query results as multisets of rows."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from pathlib import Path
from typing import Any

import duckdb
from pyspark.sql import DataFrame

from trailhouse.sql_specs import build_spec_sql

Rows = list[tuple[Any, ...]]


def collect_dicts(df: DataFrame) -> list[dict[str, Any]]:
    """Collect rows as dictionaries, with timestamps converted to UTC."""
    return [
        {name: _normalise_value(value) for name, value in row.items()}
        for row in df.toArrow().to_pylist()
    ]


def collect_sorted_rows(df: DataFrame) -> Rows:
    """Collect rows as tuples in a deterministic order, with timestamps converted to UTC."""
    return in_order(row.values() for row in collect_dicts(df))


def in_order(rows: Iterable[Iterable[Any]]) -> Rows:
    """Sort rows by their non-float values first, so floating-point error does not reorder them."""

    def sort_key(row: Sequence[Any]) -> tuple[str, list[float]]:
        non_float_key = repr(
            [None if isinstance(value, float) else value for value in row]
        )
        return non_float_key, [value for value in row if isinstance(value, float)]

    return sorted((tuple(map(_normalise_value, row)) for row in rows), key=sort_key)


def assert_same_rows(
    actual: DataFrame | Iterable[Iterable[Any]], expected: Iterable[Iterable[Any]]
) -> None:
    """Assert that rows match in any order, comparing floats with a relative tolerance of 1e-9."""
    actual_rows = (
        collect_sorted_rows(actual)
        if isinstance(actual, DataFrame)
        else in_order(actual)
    )
    expected_rows = in_order(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"{len(actual_rows)} rows for {len(expected_rows)}; got {actual_row} for {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows for {len(expected_rows)}"


def run_sql(sql: str, data_dir: str) -> tuple[list[str], Rows]:
    """Run a DuckDB query against a dataset's tables and return the column names and sorted rows."""
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {file.stem} AS FROM '{file}'")
        result = connection.execute(sql)
        return [column[0] for column in result.description], in_order(result.fetchall())


def assert_matches_sql_spec(
    result_df: DataFrame, spec_name: str, data_dir: str
) -> None:
    """Assert that the result's columns and rows match the output of the named SQL spec."""
    expected_columns, expected_rows = run_sql(build_spec_sql(spec_name), data_dir)
    assert result_df.columns == expected_columns
    assert_same_rows(result_df, expected_rows)


def _normalise_value(value: Any) -> Any:
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def _is_close(one: Any, other: Any) -> bool:
    if isinstance(one, float) and isinstance(other, (int, float)):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other
