"""Frequent sequential pattern mining over histories of any length."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from math import ceil

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    flatten,
    lag,
    size,
    sort_array,
    struct,
    unix_micros,
    when,
)

from trailhouse.functions.times import floor_div, to_micros
from trailhouse.operators.joins import Lookup, lookup_join
from trailhouse.operators.ordering import SLICE_WIDTH, Ordering
from trailhouse.session import checkpoint_df, checkpoint_with_metrics

# Histories of up to this many rows are mined without pruning.
SHORT_HISTORY_THRESHOLD = 200

# Maximum number of items in a projected database that PrefixSpan processes locally in one task.
MAX_LOCAL_ITEMS = 2_000_000


def mine_frequent_sequences(
    df: DataFrame,
    key: str,
    time_col: str,
    item_col: str,
    min_support: float,
    max_length: int,
    short_history_threshold: int = SHORT_HISTORY_THRESHOLD,
) -> DataFrame:
    """Find each ``pattern`` of items, at strictly increasing times, present in at least ``min_support`` of the keys.

    The result also has the count of matching ``keys`` and their fraction, ``support``. ``df`` must not contain
    nulls. PrefixSpan requires each history as a single array, so long histories are first pruned, without
    changing which patterns they contain, to a length that depends only on the number of frequent items.
    """
    df = df.select(
        col(key).alias("key"),
        col(item_col).alias("item"),
        unix_micros(time_col).alias("at"),
    )
    key_item_counts = checkpoint_df(df.groupBy("key", "item").count())
    history_lengths, input_metrics = checkpoint_with_metrics(
        key_item_counts.groupBy("key").agg(F.sum("count").alias("rows")),
        keys=count("*"),
    )
    total_keys = max(1, input_metrics["keys"])
    min_keys = max(1, ceil(Fraction(str(min_support)) * total_keys))
    frequent_items = (
        key_item_counts.groupBy("item")
        .count()
        .filter(col("count") >= min_keys)
        .select("item")
    )
    df = lookup_join(df, frequent_items, ["item"], "left_semi")

    long_history_keys = Lookup.of(
        history_lengths.filter(col("rows") > short_history_threshold).select("key")
    )
    pruned = prune_histories(
        long_history_keys.join_to(df, ["key"], "left_semi"), max_length
    )
    bounded = long_history_keys.join_to(df, ["key"], "left_anti").unionByName(pruned)
    itemsets = (
        bounded.repartition("key")
        .groupBy("key", "at")
        .agg(collect_set("item").alias("items"))
    )
    sorted_itemsets = sort_array(collect_list(struct("at", "items")))["items"]
    histories, history_metrics = checkpoint_with_metrics(
        itemsets.groupBy("key").agg(sorted_itemsets.alias("sequence")).drop("key"),
        keys=count("*"),
    )

    # PrefixSpan computes ceil(support * key count); subtract 0.5 so floating-point error cannot raise the threshold.
    adjusted_support = min(1.0, (min_keys - 0.5) / max(1, history_metrics["keys"]))
    miner = PrefixSpan(
        minSupport=adjusted_support,
        maxPatternLength=max_length,
        maxLocalProjDBSize=MAX_LOCAL_ITEMS,
    )
    frequent_patterns = miner.findFrequentSequentialPatterns(histories)
    pattern = flatten("sequence")
    return frequent_patterns.filter(size(pattern) == size("sequence")).select(
        pattern.alias("pattern"),
        col("freq").alias("keys"),
        (col("freq") / total_keys).alias("support"),
    )


def prune_histories(df: DataFrame, max_length: int) -> DataFrame:
    """Keep the rows that preserve each ``key``'s patterns. Prune per slice first so bursts cannot overload a task."""
    ordering = Ordering(["key"], ["at"], floor_div(col("at"), to_micros(SLICE_WIDTH)))
    per_slice = filter_earliest_match_rows(
        ordering.with_slices(df, "slice").distinct(), ["key", "slice"], max_length
    )
    return filter_earliest_match_rows(per_slice.drop("slice"), ["key"], max_length)


def filter_earliest_match_rows(
    df: DataFrame, group_cols: Sequence[str], max_length: int
) -> DataFrame:
    """Keep the rows used by the earliest match of any pattern within their group. Requires ``item`` and ``at``.

    Greedy matching takes the first occurrence of each item after the previously matched one. A row can
    therefore end a match of n items only if it is its item's first occurrence, or if a match of n - 1 items
    has ended since the item last occurred.
    """
    columns = df.columns
    event_time = col("at")
    last_occurred = col("last_occurred")
    item_window = Window.partitionBy(*group_cols, "item").orderBy(event_time)
    df = df.repartition(*group_cols).withColumn(
        "last_occurred", lag(event_time).over(item_window)
    )
    is_first = last_occurred.isNull()
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy(event_time)
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    df = df.withColumn("ends_match", is_first)
    for _ in range(max_length - 1):
        latest_prefix_end = F.max(when(col("ends_match"), event_time)).over(
            preceding_window
        )
        df = df.withColumn(
            "ends_match", is_first | (latest_prefix_end >= last_occurred)
        )
    return df.filter("ends_match").select(*columns)
