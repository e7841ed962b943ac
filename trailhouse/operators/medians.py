"""Exact medians for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, get, shiftright, sort_array

from trailhouse.functions.times import floor_div

# Histogram bucket width: ten seconds, for values in microseconds.
RANGE_WIDTH = 10_000_000


def exact_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, bucket_width: int = RANGE_WIDTH
) -> DataFrame:
    """Return the count (``size``) and ``median`` of the non-null integers in ``value_col`` for each non-null key.

    Spark's built-in median holds all distinct values of a group in one task's memory. This uses a coarse
    histogram to find the one or two buckets containing the median ranks, and sorts only those.
    """
    value_counts = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(count("*").alias("copies"))
        .withColumn("range", floor_div(col(value_col), bucket_width))
    )
    group_window = Window.partitionBy(*keys)
    median_buckets = (
        value_counts.groupBy(*keys, "range")
        .agg(F.sum("copies").alias("copies"))
        .withColumn("last_rank", F.sum("copies").over(group_window.orderBy("range")))
        .withColumn("size", F.sum("copies").over(group_window))
        .filter(_contains_median_rank())
        .select(
            *keys,
            "range",
            "size",
            (col("last_rank") - col("copies")).alias("ranks_below"),
        )
    )
    bucket_window = Window.partitionBy(*keys, "range").orderBy(value_col)
    return (
        value_counts.join(median_buckets, [*keys, "range"])
        .withColumn(
            "last_rank", col("ranks_below") + F.sum("copies").over(bucket_window)
        )
        .filter(_contains_median_rank())
        .groupBy(*keys)
        .agg(F.max("size").alias("size"), avg(value_col).alias("median"))
    )


def median_of_array(values: Column) -> Column:
    """Return the median of a short, non-empty numeric array."""
    sorted_values = sort_array(values)
    size = F.size(values)
    return (
        get(sorted_values, shiftright(size - 1, 1))
        + get(sorted_values, shiftright(size, 1))
    ) / 2


def _contains_median_rank() -> Column:
    """Check that at most half of the group lies below this row's rank range, and at most half above."""
    last_rank = col("last_rank")
    size = col("size")
    return (2 * (last_rank - col("copies")) <= size) & (2 * last_rank >= size)
