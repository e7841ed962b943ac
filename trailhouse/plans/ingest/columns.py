"""Schema evolution reports for the events table: columns that records would add, and usage of existing ones."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    explode,
    get,
    getbit,
    lit,
    nvl2,
    posexplode,
    transform,
    when,
    zeroifnull,
)

from trailhouse.functions.expressions import quoted
from trailhouse.functions.web import ascii_lower
from trailhouse.plans.ingest.decode import decode_records, filter_event_records
from trailhouse.schemas import get_original_key
from trailhouse.sources.frames import create_local_df

_MASK_BITS = 30


def preview_new_columns(
    records: DataFrame, existing_columns: Collection[str]
) -> DataFrame:
    """Return the keys that pending events would add to a table with ``existing_columns``, with usage counts.

    ``case_clash`` flags a key that differs only by case from an existing column or another new key.
    """
    name = col("column_name")
    usage = (
        filter_event_records(decode_records(records))
        .select("sequence_number", explode("data").alias("column_name", "value"))
        .filter(~name.isin(*existing_columns))
        .groupBy(name)
        .agg(
            count("*").alias("events"),
            count("value").alias("filled"),
            F.min("sequence_number").alias("first_sequence_number"),
        )
    )
    has_column_conflict = array_contains(
        transform(lit(list(existing_columns)), ascii_lower), ascii_lower(name)
    )
    has_key_conflict = count("*").over(Window.partitionBy(ascii_lower(name))) > 1
    return usage.withColumn("case_clash", has_column_conflict | has_key_conflict)


def column_usage(events: DataFrame) -> DataFrame:
    """Return each column's non-null and null row counts and the earliest event time with a non-null value."""
    keys = [get_original_key(field) for field in events.schema]
    column_names = create_local_df(
        events.sparkSession, [(key,) for key in keys], "column_name string"
    )
    counts = column_names.unionByName(
        _count_populated_columns(events, keys), allowMissingColumns=True
    )
    non_null_rows = zeroifnull(F.sum(when(col("is_filled"), col("rows"))))
    usage = counts.groupBy("column_name").agg(
        non_null_rows.alias("filled_rows"),
        F.min(when(col("is_filled"), col("first_time"))).alias("first_time"),
    )
    null_rows = events.agg(count("*")).scalar() - col("filled_rows")
    return usage.select(
        "column_name", "filled_rows", null_rows.alias("null_rows"), "first_time"
    )


def _count_populated_columns(events: DataFrame, keys: list[str]) -> DataFrame:
    """Return partial counts of null and non-null ``rows`` for each column, with their ``first_time``.

    Rows are grouped by a bitmask of their non-null columns. There are few distinct masks, so this is
    far cheaper than computing several aggregates for each column of a wide table.
    """
    bits = [
        nvl2(quoted(name), lit(1 << index % _MASK_BITS), lit(0))
        for index, name in enumerate(events.columns)
    ]
    masks = {
        f"mask_{start}": sum(bits[start : start + _MASK_BITS])
        for start in range(0, len(bits), _MASK_BITS)
    }
    col_index = col("place")
    is_populated = (
        getbit(
            get(array(*masks), (col_index / _MASK_BITS).cast("int")),
            col_index % _MASK_BITS,
        )
        == 1
    )
    return (
        events.groupBy(*(mask.alias(name) for name, mask in masks.items()))
        .agg(count("*").alias("rows"), F.min("event_time").alias("first_time"))
        .select("*", posexplode(lit(keys)).alias("place", "column_name"))
        .select("column_name", is_populated.alias("is_filled"), "rows", "first_time")
    )
