"""Sessionization: group each key's events into visits separated by an inactivity gap."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from trailhouse.functions.times import to_micros, micros_between, time_bucket_index

VISIT_GAP = timedelta(minutes=30)


def build_activity_spans(
    events: DataFrame, key: str, gap: timedelta, /, **counts: Column
) -> DataFrame:
    """Aggregate events into one span, ``started_at`` to ``ended_at``, per key and time bucket of width ``gap``.

    Inactivity within a bucket cannot exceed the gap, so a span never needs to be split. Aggregation
    starts map-side and leaves at most one row per bucket, even for a hot key.
    """
    if gap <= timedelta(0):
        raise ValueError("The gap between visits must be positive.")
    return (
        events.filter(col(key).isNotNull())
        .groupBy(key, time_bucket_index("event_time", gap).alias("slot"))
        .agg(
            F.min("event_time").alias("started_at"),
            F.max("event_time").alias("ended_at"),
            *(count.alias(name) for name, count in counts.items()),
        )
        .drop("slot")
    )


def number_visits(spans: DataFrame, key: str, gap: timedelta) -> DataFrame:
    """Add each span's ``visit_number`` and, if it starts a visit after the first, the preceding ``pause_micros``.

    Spans may overlap. A span starts a new visit if it begins more than ``gap`` after all earlier spans ended.
    """
    window = Window.partitionBy(key).orderBy("started_at")
    last_active_at = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    pause = col("pause_micros")
    return (
        spans.withColumn("pause_micros", micros_between(last_active_at, "started_at"))
        .withColumn("pause_micros", when(pause > to_micros(gap), pause))
        .withColumn("visit_number", F.count(pause).over(window) + 1)
    )


def merge_visits(
    numbered_spans: DataFrame, key: str, count_cols: Sequence[str]
) -> DataFrame:
    """Return one row per visit with its start and end times, preceding pause and the sums of ``count_cols``."""
    return numbered_spans.groupBy(key, "visit_number").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        *(F.sum(name).alias(name) for name in count_cols),
        F.max("pause_micros").alias("pause_micros"),
    )
