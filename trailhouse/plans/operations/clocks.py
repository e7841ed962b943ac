"""Offsets between client and server timestamps, caused by clock skew, delivery latency or both."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    count_if,
    inline,
    lit,
    percentile_approx,
    timestamp_micros,
    unix_micros,
    zeroifnull,
)

from trailhouse.functions.times import (
    MILLISECOND,
    MINUTE,
    to_micros,
    micros_between,
    utc_day,
)
from trailhouse.operators.joins import lookup_join
from trailhouse.operators.medians import exact_medians
from trailhouse.session import checkpoint_df

PERCENTILES = (1, 50, 90, 99)

# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1_000


def clock_skew_by_session(
    events: DataFrame, min_skew: timedelta = MINUTE, min_delay: timedelta = MINUTE
) -> DataFrame:
    """Find sessions whose median offset exceeds ``min_skew`` in magnitude, and count events delayed beyond it.

    The median can only exceed the threshold if at least half the offsets do, so only those sessions are sorted.
    """
    offset, median = col("offset"), col("median")
    offsets = events.filter(col("session_id").isNotNull()).select(
        "session_id", _offset_micros().alias("offset")
    )
    candidates = (
        offsets.groupBy("session_id")
        .agg(
            (2 * count_if(F.abs(offset) > to_micros(min_skew)) >= count("*")).alias(
                "is_suspect"
            )
        )
        .filter("is_suspect")
    )
    offsets = checkpoint_df(
        lookup_join(offsets, candidates, ["session_id"], "left_semi")
    )
    skewed_sessions = exact_medians(offsets, ["session_id"], "offset").filter(
        F.abs(median) > to_micros(min_skew)
    )
    return (
        lookup_join(offsets, skewed_sessions, ["session_id"], "inner")
        .groupBy("session_id")
        .agg(
            count("*").alias("events"),
            (F.max(median) / to_micros(MILLISECOND)).alias("median_offset_ms"),
            count_if(offset - median > to_micros(min_delay)).alias("delayed_events"),
        )
    )


def correct_client_times(events: DataFrame, min_skew: timedelta = MINUTE) -> DataFrame:
    """Return each event with a ``corrected_time``: its client timestamp adjusted for the session's clock skew.

    Unlike the server timestamp, this preserves the order and spacing of events whose delivery was delayed.
    """
    columns = ["event_time", "event_type", "user_id", "session_id", "client_event_time"]
    offset = F.round(col("median_offset_ms") * to_micros(MILLISECOND)).cast("long")
    offsets = clock_skew_by_session(events, min_skew).select(
        "session_id", offset.alias("offset")
    )
    corrected = timestamp_micros(
        unix_micros("client_event_time") + zeroifnull("offset")
    )
    return lookup_join(events.select(*columns), offsets, ["session_id"]).select(
        *columns, corrected.alias("corrected_time")
    )


def delay_percentiles(
    events: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute approximate daily delay percentiles using a mergeable sketch of bounded size."""
    quantiles = [percentile / 100 for percentile in percentiles]
    daily_stats = events.groupBy(utc_day("event_time").alias("event_day")).agg(
        count("*").alias("events"),
        percentile_approx(
            _offset_micros() / to_micros(MILLISECOND), quantiles, PERCENTILE_ACCURACY
        ).alias("delays"),
    )
    estimates = inline(arrays_zip(lit(list(percentiles)), "delays")).alias(
        "percentile", "delay_ms"
    )
    return daily_stats.select("event_day", "events", estimates).select(
        "event_day", "percentile", "events", "delay_ms"
    )


def _offset_micros() -> Column:
    return micros_between("client_event_time", "server_event_time")
