"""Ordered funnel analysis in a single scan, without joins between steps."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    unix_micros,
    when,
)

from trailhouse.functions.times import floor_div, to_micros
from trailhouse.operators.ordering import SLICE_WIDTH, Ordering

# Sorts before every timestamp. ``_OPEN_RUN_SENTINEL - n`` encodes an unknown start time for a run that
# still needs its first n steps from an earlier slice. Fewer missing steps allow a later start.
_OPEN_RUN_SENTINEL = -(2**62)


def find_fastest_runs(
    events: DataFrame,
    key: str,
    steps: Sequence[str],
    slice_width: timedelta = SLICE_WIDTH,
) -> DataFrame:
    """Return the shortest duration, ``span_micros``, from the first step to each ``step`` a key reaches.

    A run is a sequence of events matching ``steps`` with strictly increasing timestamps. The fastest run
    to an event is the one that started last, so only the latest start time is propagated between steps:
    first within each time slice of a key, then across the few summary rows per slice.
    """
    step_numbers = [
        when(col("event_type") == name, number)
        for number, name in enumerate(steps, start=1)
    ]
    df = (
        events.filter(col(key).isNotNull() & col("event_type").isin(*steps))
        .select(
            key,
            unix_micros("event_time").alias("at"),
            explode(array(*step_numbers)).alias("step"),
        )
        .filter(col("step").isNotNull())
    )
    df = (
        Ordering([key], ["at"], floor_div(col("at"), to_micros(slice_width)))
        .with_slices(df, "slice")
        .distinct()
    )
    return _merge_runs_across_slices(
        _find_runs_within_slices(df, key, len(steps)), key, len(steps)
    )


def _find_runs_within_slices(df: DataFrame, key: str, step_count: int) -> DataFrame:
    """Return the latest start, shortest duration and earliest event per key, slice, step and steps ``needed``."""
    step = col("step")
    start = col("start")
    event_time = col("at")
    preceding_window = (
        Window.partitionBy(key, "slice")
        .orderBy("at")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    df = df.withColumn(
        "start", when(step == 1, event_time).otherwise(_OPEN_RUN_SENTINEL - (step - 1))
    )
    for step_number in range(2, step_count + 1):
        latest_start = F.max(when(step == step_number - 1, start)).over(
            preceding_window
        )
        df = df.withColumn(
            "start", coalesce(when(step == step_number, latest_start), start)
        )

    known_start = when(start > _OPEN_RUN_SENTINEL, start)
    return df.groupBy(
        key,
        "slice",
        "step",
        greatest(_OPEN_RUN_SENTINEL - start, lit(0)).alias("needed"),
    ).agg(
        F.max(known_start).alias("start"),
        F.min(event_time - known_start).alias("span_micros"),
        F.min(event_time).alias("at"),
    )


def _merge_runs_across_slices(runs: DataFrame, key: str, step_count: int) -> DataFrame:
    """Complete each open run using the latest start that reached the required step in an earlier slice."""
    start = col("start")
    preceding_window = (
        Window.partitionBy(key)
        .orderBy("slice")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    for step_number in range(1, step_count):
        latest_start = F.max(when(col("step") == step_number, start)).over(
            preceding_window
        )
        runs = runs.withColumn(
            "start", when(col("needed") == step_number, latest_start).otherwise(start)
        )
    return (
        runs.filter(start.isNotNull())
        .groupBy(key, "step")
        .agg(F.min(coalesce("span_micros", col("at") - start)).alias("span_micros"))
    )
