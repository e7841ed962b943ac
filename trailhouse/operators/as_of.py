"""An as-of join of a large table to a much smaller one. The large side is scanned once and never sorted."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    element_at,
    get,
    lit,
    size,
    sort_array,
    struct,
    zeroifnull,
)

from trailhouse.functions.expressions import quoted
from trailhouse.functions.times import floor_div
from trailhouse.operators.joins import Lookup, estimate_size_bytes
from trailhouse.operators.ordering import Ordering
from trailhouse.session import checkpoint_with_metrics

FAN_OUT = 32


def lookup_next_match(
    df: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
    time_col: str,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Add ``next``, the earliest candidate with matching keys at or after the row's time, as ``join_next`` does.

    Builds a B-tree-style index per join key, with sorted candidates in leaf pages of ``fan_out`` entries. If a key
    has several pages, a parent level indexes the last time in each. Rows descend from the root page with one lookup
    join per level, so each row scans few entries regardless of how many candidates its key has.
    """
    value_cols = [name for name in candidates.columns if name not in (*keys, time_col)]
    deduplicated = candidates.dropna(subset=[*keys, time_col]).groupBy(*keys, time_col)
    deduplicated = deduplicated.agg(
        F.min(struct(time_col, *value_cols)).alias("_entry")
    )
    numbered = Ordering.by_time(keys, time_col).with_running_sums(
        deduplicated, _number=lit(1)
    )
    entries = numbered.select(
        *keys, floor_div(col("_number") - 1, fan_out).alias("_page"), "_entry"
    )

    levels = []
    while True:
        pages = entries.groupBy(*keys, "_page").agg(
            sort_array(collect_list("_entry")).alias("_entries")
        )
        pages, metrics = checkpoint_with_metrics(
            pages, size=estimate_size_bytes(pages), last_page=F.max("_page")
        )
        levels.append(Lookup(pages, metrics["size"]))
        if not metrics["last_page"]:
            break
        # A key whose first page is not full has only that page, so it needs no entry in the parent level.
        parent_entry = struct(
            element_at("_entries", -1)[time_col].alias(time_col), "_page"
        ).alias("_entry")
        child_pages = pages.filter((col("_page") > 0) | (size("_entries") == fan_out))
        entries = child_pages.select(
            *keys, floor_div(col("_page"), fan_out).alias("_page"), parent_entry
        )

    result, page_id = df, lit(0).cast("long")
    for level in reversed(levels):
        joined = level.join_to(result.withColumn("_page", page_id), [*keys, "_page"])
        eligible_entries = F.filter(
            "_entries", lambda entry: entry[time_col] >= col(time_col)
        )
        result = joined.select(
            *map(quoted, df.columns), get(eligible_entries, 0).alias("next")
        )
        page_id = zeroifnull("next._page")
    return result
