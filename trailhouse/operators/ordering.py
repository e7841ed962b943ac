"""Skew-tolerant window functions that cover a key's full history without processing it in one task.

A standard window partitioned by user or session sends a hot key, such as a placeholder id or a kiosk, to a
single core. Here each key's rows are split into ordered slices and the window runs per slice. Only one or
two summary rows per slice are then sorted per key. The results are identical to the standard window's.

Slices are fixed time buckets, so a traffic burst or a stuck clock could still skew one. To handle this, a
bounded sample is taken first, and any slice larger than roughly one shuffle partition is split further,
using sampled rows as split points.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    from_json,
    get,
    lag,
    last,
    lead,
    lit,
    max_by,
    struct,
    to_json,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from trailhouse.functions.expressions import let
from trailhouse.functions.times import time_bucket_index
from trailhouse.session import SHUFFLE_PARTITIONS

SLICE_WIDTH = timedelta(minutes=15)

_SLICE = "_slice"
_SAMPLES_PER_PARTITION = 20


@dataclass(frozen=True)
class Ordering:
    """An ascending sort order for each key's rows. ``slice_number`` must be non-decreasing in that order.

    Values are not carried across slices for rows with a null key.
    """

    keys: Sequence[str]
    order: Sequence[str]
    slice_number: Column

    @classmethod
    def by_time(
        cls,
        keys: Sequence[str],
        time_col: str,
        *tiebreakers: str,
        slice_width: timedelta = SLICE_WIDTH,
    ) -> Ordering:
        """Order by ``time_col``, then by the ``tiebreakers``."""
        return cls(
            keys, [time_col, *tiebreakers], time_bucket_index(time_col, slice_width)
        )

    def with_slices(self, df: DataFrame, name: str = _SLICE) -> DataFrame:
        """Add a slice number that is non-decreasing in each key's sort order and equal for tied rows."""
        sort_key = struct(*self.keys, *self.order)
        splits = self._cuts(
            df.select(self.slice_number.alias(_SLICE), sort_key.alias("place"))
        )
        if not splits:
            return df.withColumn(name, self.slice_number)
        key_type = df.select(sort_key).schema[0].dataType
        offset = _binary_search_right(
            sort_key,
            from_json(lit(f"[{','.join(splits)}]"), ArrayType(key_type)),
            len(splits),
        )
        return df.withColumn(name, self.slice_number + offset)

    def with_neighbours(self, df: DataFrame, value_col: str) -> DataFrame:
        """Add ``previous`` and ``following``: the lag and lead of the non-null column ``value_col``.

        Only a slice's first and last rows need values from other slices, and those come from boundary rows too.
        """
        previous = col("previous")
        following = col("following")
        windowed = self.with_slices(df).withColumns(
            {
                "previous": lag(value_col).over(self._in_slice),
                "following": lead(value_col).over(self._in_slice),
            }
        )
        is_boundary = previous.isNull() | following.isNull()
        boundary_window = Window.partitionBy(*self.keys).orderBy(
            _SLICE, "_is_later_edge"
        )
        boundary_rows = (
            windowed.filter(is_boundary)
            .withColumn("_is_later_edge", previous.isNotNull())
            .withColumns(
                {
                    "previous": coalesce(
                        previous, lag(value_col).over(boundary_window)
                    ),
                    "following": coalesce(
                        following, lead(value_col).over(boundary_window)
                    ),
                }
            )
            .drop("_is_later_edge")
        )
        return windowed.filter(~is_boundary).unionByName(boundary_rows).drop(_SLICE)

    def with_running_sums(self, df: DataFrame, **amounts: Column) -> DataFrame:
        """Add one column per keyword argument: the running sum of a non-null amount, including the current row."""
        sliced = self.with_slices(df)
        slice_totals = sliced.groupBy(*self.keys, _SLICE).agg(
            *(F.sum(amount).alias(name) for name, amount in amounts.items())
        )
        running_window = self._in_slice.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        windowed = sliced.withColumns(
            {
                name: F.sum(amount).over(running_window)
                for name, amount in amounts.items()
            }
        )
        joined = self._join_carried(
            windowed, slice_totals, {name: F.sum(name) for name in amounts}
        )
        sums = {
            name: coalesce(col(name) + col(_carry_column_name(name)), col(name))
            for name in amounts
        }
        return joined.withColumns(sums).drop(*map(_carry_column_name, amounts))

    def with_earlier_values(self, df: DataFrame, **values: Column) -> DataFrame:
        """Add one column per keyword argument: the expression's last non-null value over the preceding rows."""
        sliced = self.with_slices(df)
        sort_key = struct(*self.order)
        latest_per_slice = sliced.groupBy(*self.keys, _SLICE).agg(
            *(
                max_by(value, when(value.isNotNull(), sort_key)).alias(name)
                for name, value in values.items()
            )
        )
        preceding_window = self._in_slice.rowsBetween(Window.unboundedPreceding, -1)
        windowed = sliced.withColumns(
            {
                name: last(value, ignorenulls=True).over(preceding_window)
                for name, value in values.items()
            }
        )
        joined = self._join_carried(
            windowed,
            latest_per_slice,
            {name: last(name, ignorenulls=True) for name in values},
        )
        filled_values = {
            name: coalesce(name, _carry_column_name(name)) for name in values
        }
        return joined.withColumns(filled_values).drop(*map(_carry_column_name, values))

    @property
    def _in_slice(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, _SLICE).orderBy(*self.order)

    def _cuts(self, sort_keys: DataFrame) -> list[str]:
        """Return sorted, JSON-encoded split points for oversized slices, at most two per shuffle partition."""
        sample_size = _SAMPLES_PER_PARTITION * int(
            sort_keys.sparkSession.conf.get(SHUFFLE_PARTITIONS)
        )
        slice_hash = xxhash64(_SLICE, *(col("place")[key] for key in self.keys))
        sample = (
            sort_keys.orderBy(xxhash64("place"))
            .limit(sample_size)
            .sortWithinPartitions("place")
        )
        encoded = sample.select(
            slice_hash,
            to_json("place", {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}),
        )
        slices = (
            [point for _, point in group]
            for _, group in groupby(encoded.collect(), itemgetter(0))
        )
        step = _SAMPLES_PER_PARTITION // 2
        return [
            point
            for points in slices
            if len(points) > _SAMPLES_PER_PARTITION
            for point in points[step::step]
        ]

    def _join_carried(
        self, df: DataFrame, summaries: DataFrame, aggs: dict[str, Column]
    ) -> DataFrame:
        """Join each row to ``aggs`` evaluated over the summaries of all preceding slices of its key."""
        window = (
            Window.partitionBy(*self.keys)
            .orderBy(_SLICE)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carried = summaries.select(
            *self.keys,
            _SLICE,
            *(
                agg.over(window).alias(_carry_column_name(name))
                for name, agg in aggs.items()
            ),
        ).dropna(how="all", subset=[_carry_column_name(name) for name in aggs])
        return df.join(carried, [*self.keys, _SLICE], "left").drop(_SLICE)


def join_next(
    df: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
    time_col: str,
    *,
    strictly_later: bool = False,
) -> DataFrame:
    """Forward as-of join: add ``next``, the earliest candidate with matching keys at or after the row's time.

    ``next`` is a struct of the candidate's time and non-key columns, or null if there is no match. Ties resolve
    to the smallest struct. Each input row is returned once, and row-candidate pairs are never materialized.
    """
    value_columns = [
        name for name in candidates.columns if name not in (*keys, time_col)
    ]
    deduplicated_candidates = (
        candidates.dropna(subset=list(keys))
        .groupBy(*keys, time_col)
        .agg(F.min(struct(time_col, *value_columns)).alias("_offer"))
    )
    is_left_row = col("_offer").isNull()
    timeline = df.unionByName(
        deduplicated_candidates, allowMissingColumns=True
    ).withColumns(
        {
            "_time_back": -unix_micros(time_col),
            "_comes_second": ~is_left_row if strictly_later else is_left_row,
        }
    )
    reverse_ordering = Ordering(
        keys, ["_time_back", "_comes_second"], -time_bucket_index(time_col, SLICE_WIDTH)
    )
    matched = reverse_ordering.with_earlier_values(timeline, next=col("_offer"))
    return matched.filter(is_left_row).select(*df.columns, "next")


def _binary_search_right(value: Column, sorted_array: Column, size: int) -> Column:
    """Count the elements of a sorted array that are less than or equal to ``value``, using binary search."""

    def search(target: Column) -> Column:
        def advance(count: Column, step: Column) -> Column:
            return when(
                get(sorted_array, count + step - 1) <= target, count + step
            ).otherwise(count)

        return aggregate(
            lit([2**power for power in reversed(range(size.bit_length()))]),
            lit(0),
            advance,
        )

    return let(value, search)


def _carry_column_name(name: str) -> str:
    return f"_carried_{name}"
