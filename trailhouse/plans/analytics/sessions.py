"""Session, visit and traffic source reports."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    substring_index,
    when,
)

from trailhouse.functions.expressions import null_if_empty, nulls_last_sort_key
from trailhouse.functions.times import MILLISECOND, floor_div, to_micros
from trailhouse.functions.web import ascii_lower, referring_site
from trailhouse.operators.visits import (
    VISIT_GAP,
    build_activity_spans,
    merge_visits,
    number_visits,
)
from trailhouse.schemas import ORDER_COMPLETED, PAGEVIEW


def session_summary(events: DataFrame) -> DataFrame:
    """Summarize time range, counts, and first and last paths per session. Sessions are cookie-based with no timeout."""
    timestamped_path = when(col("path").isNotNull(), struct("event_time", "path"))
    return (
        events.filter(col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(
            F.min("event_time").alias("started_at"),
            F.max("event_time").alias("ended_at"),
            count("*").alias("events"),
            count_if(col("event_type") == PAGEVIEW).alias("page_views"),
            count_distinct("user_id").alias("users"),
            F.min(timestamped_path)["path"].alias("first_path"),
            F.max(timestamped_path)["path"].alias("last_path"),
        )
    )


def split_visits(events: DataFrame, gap: timedelta = VISIT_GAP) -> DataFrame:
    """Split each session into visits wherever inactivity exceeds ``gap``."""
    spans = build_activity_spans(events, "session_id", gap, events=count("*"))
    visits = merge_visits(
        number_visits(spans, "session_id", gap), "session_id", ["events"]
    )
    return visits.withColumn(
        "pause_ms", floor_div(col("pause_micros"), to_micros(MILLISECOND))
    ).drop("pause_micros")


def referrer_sources(events: DataFrame) -> DataFrame:
    """Compute session counts and order rates by the referring site of each session's first page view.

    The source is "(direct)" if there is no referrer, "(internal)" if it is a tracked host and
    "(unknown)" if no site can be parsed from it.
    """
    event_type = col("event_type")
    first_pageview = F.min(
        when(
            event_type == PAGEVIEW,
            struct("event_time", *nulls_last_sort_key("referrer")),
        )
    )
    referrer = col("entry.referrer")
    site_counts = (
        events.filter(
            col("session_id").isNotNull() & event_type.isin(PAGEVIEW, ORDER_COMPLETED)
        )
        .groupBy("session_id")
        .agg(
            first_pageview.alias("entry"),
            bool_or(event_type == ORDER_COMPLETED).alias("ordered"),
        )
        .filter(col("entry").isNotNull())
        .groupBy(
            null_if_empty(referrer).isNull().alias("is_direct"),
            referring_site(referrer).alias("site"),
        )
        .agg(
            count("*").alias("sessions"), count_if("ordered").alias("ordering_sessions")
        )
    )
    hostname = ascii_lower(substring_index("host", ":", 1))
    internal_sites = (
        events.select("host")
        .distinct()
        .select(hostname.alias("site"), lit(True).alias("is_own"))
        .distinct()
    )
    source = (
        when(col("is_direct"), "(direct)")
        .when(col("is_own"), "(internal)")
        .otherwise(coalesce("site", lit("(unknown)")))
    )
    return (
        site_counts.join(internal_sites, "site", "left")
        .groupBy(source.alias("source"))
        .agg(
            F.sum("sessions").alias("sessions"),
            F.sum("ordering_sessions").alias("ordering_sessions"),
        )
        .withColumn("order_rate", col("ordering_sessions") / col("sessions"))
    )
