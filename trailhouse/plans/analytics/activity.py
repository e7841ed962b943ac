"""User activity and retention reports.

User-level reports first deduplicate events to one row per user and day or week. This happens largely on
the map side and limits skew, since even the busiest user ID has at most one row per period.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    date_add,
    date_diff,
    explode,
    inline,
    lag,
    lead,
    least,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_divide,
    when,
)

from trailhouse.functions.times import utc_day, week_start
from trailhouse.functions.web import browser_major_version, browser_name, device_kind
from trailhouse.plans.analytics.periods import DaySpan, weeks_between

ACTIVE_USER_WINDOWS = {"daily_users": 1, "weekly_users": 7, "monthly_users": 30}


def daily_activity(events: DataFrame) -> DataFrame:
    """Count events, users and sessions per day and event type."""
    return events.groupBy(utc_day("event_time").alias("event_day"), "event_type").agg(
        *_traffic_aggregates()
    )


def device_breakdown(events: DataFrame) -> DataFrame:
    """Count events, users and sessions per browser, major version and device type."""
    user_agent = col("user_agent")
    # A session nearly always has one user agent, so pre-aggregate to parse it once per session, not per event.
    sessions = events.groupBy(user_agent, "user_id", "session_id").agg(
        count("*").alias("events")
    )
    return sessions.groupBy(
        browser_name(user_agent).alias("browser"),
        browser_major_version(user_agent).alias("major_version"),
        device_kind(user_agent).alias("device"),
    ).agg(*_traffic_aggregates(F.sum("events")))


def rolling_active_users(events: DataFrame) -> DataFrame:
    """Compute exact trailing 1-, 7- and 30-day active user counts and stickiness (DAU/MAU) for each day.

    On any given day, a user is counted by their most recent active day. Each active day is therefore valid
    only until the user's next one, so the counts can be summed without double counting.
    """
    max_window_days = max(ACTIVE_USER_WINDOWS.values())
    day = col("period")
    next_active_day = lead(day).over(Window.partitionBy("user_id").orderBy(day))
    recency_counts = (
        _get_active_periods(events, utc_day("event_time"))
        .withColumn(
            "days_in_force",
            least(date_diff(next_active_day, day), lit(max_window_days)),
        )
        .groupBy(day, "days_in_force")
        .agg(count("*").alias("users"))
        .withColumn("days_since", explode(sequence(lit(0), col("days_in_force") - 1)))
    )
    counts = recency_counts.groupBy(date_add(day, "days_since").alias("event_day")).agg(
        *(
            F.sum(when(col("days_since") < days, col("users"))).alias(name)
            for name, days in ACTIVE_USER_WINDOWS.items()
        )
    )
    filled_counts = _fill_missing_periods(
        counts, DaySpan.of(events).each_day(), "event_day"
    )
    return filled_counts.withColumn(
        "stickiness", try_divide("daily_users", "monthly_users")
    )


def returning_users(events: DataFrame) -> DataFrame:
    """Compute weekly growth accounting: counts of new, retained, revived and lost (churned) users."""
    week = col("period")
    user_window = Window.partitionBy("user_id").orderBy("period")
    gap_weeks = weeks_between(lag(week).over(user_window), week)
    user_weeks = _get_active_periods(events, week_start(utc_day("event_time"))).select(
        week,
        when(gap_weeks.isNull(), "new")
        .when(gap_weeks == 1, "retained")
        .otherwise("revived")
        .alias("status"),
        lead(week).over(user_window).eqNullSafe(date_add(week, 7)).alias("stays"),
    )
    this_week = struct(week.alias("week_start"), "status")
    next_week = struct(
        date_add(week, 7).alias("week_start"),
        when(~col("stays"), "lost").alias("status"),
    )
    status = col("status")
    counts = (
        user_weeks.select(inline(array(this_week, next_week)))
        .groupBy("week_start")
        .agg(
            count_if(status != "lost").alias("active_users"),
            *(
                count_if(status == name).alias(f"{name}_users")
                for name in ("new", "retained", "revived", "lost")
            ),
        )
    )
    return _fill_missing_periods(counts, DaySpan.of(events).each_week(), "week_start")


def retention_cohorts(events: DataFrame) -> DataFrame:
    """Compute retention by week offset for cohorts of users first seen in the same week."""
    week = col("period")
    cohort_week = col("cohort_week")
    cohorts = (
        _get_active_periods(events, week_start(utc_day("event_time")))
        .withColumn("cohort_week", F.min(week).over(Window.partitionBy("user_id")))
        .groupBy(cohort_week, weeks_between(cohort_week, week).alias("week_offset"))
        .count()
        .groupBy(cohort_week)
        .agg(
            map_from_entries(collect_list(struct("week_offset", "count"))).alias(
                "active_by_offset"
            )
        )
    )
    active_by_offset = col("active_by_offset")
    return (
        cohorts.withColumn(
            "week_offset", explode(DaySpan.of(events).week_offsets_from(cohort_week))
        )
        .select(
            cohort_week,
            "week_offset",
            active_by_offset[0].alias("cohort_users"),
            coalesce(active_by_offset[col("week_offset")], lit(0)).alias(
                "active_users"
            ),
        )
        .withColumn("retention", col("active_users") / col("cohort_users"))
    )


def _traffic_aggregates(events: Column | None = None) -> list[Column]:
    return [
        (count("*") if events is None else events).alias("events"),
        count_distinct("user_id").alias("users"),
        count_distinct("session_id").alias("sessions"),
    ]


def _get_active_periods(events: DataFrame, period: Column) -> DataFrame:
    return (
        events.filter(col("user_id").isNotNull())
        .select("user_id", period.alias("period"))
        .distinct()
    )


def _fill_missing_periods(
    counts: DataFrame, periods: Column, period_col: str
) -> DataFrame:
    """Return one row per generated period, zero-filling the periods missing from ``counts``."""
    date_spine = counts.sparkSession.range(1, numPartitions=1).select(
        periods.alias(period_col)
    )
    return date_spine.join(counts, period_col, "left").fillna(0)
