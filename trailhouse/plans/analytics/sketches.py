"""Approximate aggregations using mergeable, bounded-size sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    inline_outer,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    trunc,
    xxhash64,
)

from trailhouse.functions.expressions import quoted
from trailhouse.functions.times import utc_day, week_start
from trailhouse.session import checkpoint_df
from trailhouse.sources.batch_log import BatchLog
from trailhouse.sources.loads import content_load_id

# Sketches with 2^14 entries estimate distinct counts with a standard error of about 0.8%.
LOG_SKETCH_SIZE = 14

HEAVY_HITTER_FIELDS = ("user_id", "session_id", "ip_address", "path")

# Tracking this many values keeps the frequent-items sketch error below 0.05% of the row count.
MAX_TRACKED_VALUES = 6_000

# Merge per-task sketches into this many groups first, so no single task receives all of them.
_MERGE_GROUPS = 256

_HOST_GROUPS = 16


class UniqueUserSketches:
    """HyperLogLog sketches of users per day and host that can be rolled up to longer periods."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.log = BatchLog(spark, path, "event_day date, host string, sketch binary")

    def add(self, events: DataFrame, load_id: str | None = None) -> None:
        """Store sketches for a batch of events. Overlapping loads do not double-count users."""
        sketches = (
            events.filter(col("user_id").isNotNull()).groupBy(
                utc_day("event_time").alias("event_day"), "host"
            )
            # Hash ids first because sketches ignore the empty string, which is a valid id.
            .agg(hll_sketch_agg(xxhash64("user_id"), LOG_SKETCH_SIZE).alias("sketch"))
        )
        self.log.append(sketches, load_id or content_load_id(events))

    def unique_users(self) -> DataFrame:
        """Estimate daily, weekly and monthly unique users per host without scanning events."""
        day = col("event_day")
        starts = {"day": day, "week": week_start(day), "month": trunc(day, "month")}
        periods = (
            struct(lit(name).alias("period"), start.alias("period_start"))
            for name, start in starts.items()
        )
        return (
            self.log.read()
            .select("host", "sketch", inline(array(*periods)))
            .groupBy("period", "period_start", "host")
            .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("users"))
        )


def audience_overlap(events: DataFrame) -> DataFrame:
    """Estimate the size of the user union and intersection for each pair of hosts.

    Events are scanned once to build a theta sketch per host. Only the sketches are paired, once per
    output row: hosts are hashed into buckets, and each bucket pair serves as an equi-join key.
    """
    sketches = checkpoint_df(
        events.dropna(subset=["host", "user_id"])
        .groupBy("host")
        .agg(theta_sketch_agg(xxhash64("user_id"), LOG_SKETCH_SIZE).alias("sketch"))
    )
    host_bucket = pmod(F.hash("host"), lit(_HOST_GROUPS))
    bucketed = sketches.select(
        "host", "sketch", host_bucket, explode(sequence(lit(0), lit(_HOST_GROUPS - 1)))
    )
    host_pairs = bucketed.toDF("host_a", "sketch_a", "group_a", "group_b").join(
        bucketed.toDF("host_b", "sketch_b", "group_b", "group_a"),
        ["group_a", "group_b"],
    )
    union_size = theta_sketch_estimate(
        theta_union("sketch_a", "sketch_b", LOG_SKETCH_SIZE)
    )
    intersection_size = theta_sketch_estimate(
        theta_intersection("sketch_a", "sketch_b")
    )
    return host_pairs.filter(col("host_a") < col("host_b")).select(
        "host_a",
        "host_b",
        union_size.alias("union_users"),
        least(intersection_size, union_size).alias("shared_users"),
    )


def heavy_hitters(
    events: DataFrame,
    fields: Sequence[str] = HEAVY_HITTER_FIELDS,
    min_share: float = 0.005,
) -> DataFrame:
    """Find values in at least ``min_share`` of a field's non-null rows and estimate their counts in one pass.

    The threshold is set 10% below ``min_share`` so that sketch error cannot cause false negatives.
    """
    threshold = 0.9 * min_share
    max_tracked = lit(max(MAX_TRACKED_VALUES, int(30 / min_share)))

    def build_field_sketch(field: str) -> Column:
        sketch = call_function("approx_top_k_accumulate", quoted(field), max_tracked)
        return struct(
            lit(field).alias("field"),
            sketch.alias("sketch"),
            count(quoted(field)).alias("rows"),
        )

    bucketed = events.select(*map(quoted, fields)).withColumn(
        "_group", spark_partition_id() % _MERGE_GROUPS
    )
    partial_sketches = bucketed.groupBy("_group").agg(
        array(*map(build_field_sketch, fields)).alias("fields")
    )
    merged_sketch = call_function("approx_top_k_combine", col("sketch"), max_tracked)
    top_values = call_function(
        "approx_top_k_estimate", merged_sketch, lit(int(2 / threshold))
    )
    return (
        partial_sketches.select(inline_outer("fields"))
        .groupBy("field")
        .agg(top_values.alias("top"), F.sum("rows").alias("field_rows"))
        .select(
            "field", inline_outer("top").alias("field_value", "events"), "field_rows"
        )
        .filter(
            col("field_value").isNotNull()
            & (col("events") >= threshold * col("field_rows"))
        )
    )
