"""Behavioural segmentation and sampling of users."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

from trailhouse.plans.analytics.periods import DaySpan
from trailhouse.schemas import ORDER_COMPLETED, PRODUCT_ADDED, ensure_properties

_SAMPLE_BITS = 53


def undecided_shoppers(
    events: DataFrame, days: int = 28, min_products: int = 2
) -> DataFrame:
    """Find users who added at least ``min_products`` products in the table's last ``days`` and have not ordered since.

    Any event after a qualifying add is also in the period, so earlier events are not scanned.
    """
    event_time = col("event_time")
    is_add = (col("event_type") == PRODUCT_ADDED) & col("product_id").isNotNull()
    users = (
        ensure_properties(events, "product_id")
        .filter(
            col("user_id").isNotNull()
            & (event_time >= DaySpan.of(events).start_of_last(days))
        )
        .groupBy("user_id")
        .agg(
            count_distinct(when(is_add, col("product_id"))).alias("products"),
            F.max(when(is_add, event_time)).alias("last_added"),
            F.max(event_time).alias("last_seen"),
            F.max(when(col("event_type") == ORDER_COMPLETED, event_time)).alias(
                "last_ordered"
            ),
        )
    )
    has_not_ordered = col("last_ordered").isNull() | (
        col("last_ordered") < col("last_added")
    )
    return users.filter((col("products") >= min_products) & has_not_ordered).drop(
        "last_ordered"
    )


def sample_by_user(events: DataFrame, rate: float = 0.1) -> DataFrame:
    """Sample approximately ``rate`` of the users and return all of their events.

    Sampling hashes the user ID, so the same users are selected from any subset of the table, and a
    sample at a higher rate is a superset of one at a lower rate.
    """
    if not 0 <= rate <= 1:
        raise ValueError("A sampling rate lies between 0 and 1.")
    user_hash = shiftrightunsigned(
        xxhash64(lit("sample"), "user_id"), 64 - _SAMPLE_BITS
    )
    return events.filter(
        col("user_id").isNotNull() & (user_hash < int(rate * 2**_SAMPLE_BITS))
    )
