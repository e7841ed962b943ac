"""Helpers for quoting column names and avoiding repeated evaluation of expensive expressions."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    create_map,
    inline_outer,
    lit,
    struct,
    transform,
    when,
)


def quoted(name: str) -> str:
    """Quote a column name so that dots, spaces and backticks in it are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once no matter how often it is referenced."""
    return transform(array(value), lambda bound: body(bound))[0]


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are computed once per row.

    Catalyst inlines a projected expression into every filter that references it. It cannot inline the
    output of a generator, so a document is parsed only once no matter how many predicates use it.
    """
    temp_columns = {f"_draft_{name}": value for name, value in columns.items()}
    generator = inline_outer(array(struct(*temp_columns))).alias(*columns)
    return df.withColumns(temp_columns).select("*", generator).drop(*temp_columns)


def literal_map(entries: Mapping[Any, Any]) -> Column:
    """Build a literal map column for lookups."""
    return create_map(*(lit(part) for entry in entries.items() for part in entry))


def nulls_last_sort_key(name: str) -> list[Column]:
    """Return struct fields that sort a column's nulls last, so that ``min`` prefers non-null values."""
    return [col(name).isNull().alias(f"{name}_is_null"), col(name)]


def null_if_empty(value: Column) -> Column:
    """Replace empty strings with null."""
    return when(value != "", value)
