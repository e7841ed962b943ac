"""Order and revenue reports. Order properties are stored as strings, and order events may be duplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    map_from_entries,
    struct,
    when,
)

from trailhouse.functions.expressions import nulls_last_sort_key
from trailhouse.functions.times import utc_day, week_start
from trailhouse.functions.web import ascii_upper
from trailhouse.plans.analytics.periods import DaySpan, weeks_between
from trailhouse.schemas import ORDER_COMPLETED, ensure_properties

MONEY_TYPE = "decimal(28,2)"

_AMOUNT_PATTERN = r"\A-?\d{1,12}(?:\.\d{1,2})?\z"


def orders(events: DataFrame) -> DataFrame:
    """Deduplicate to the earliest event per ``order_id``, uppercase the currency and null out invalid amounts."""
    tie_breakers = (
        field
        for name in ("amount", "currency", "user_id")
        for field in nulls_last_sort_key(name)
    )
    amount = col("first.amount")
    return (
        ensure_properties(events, "order_id", "amount", "currency")
        .filter((col("event_type") == ORDER_COMPLETED) & col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.min(struct("event_time", *tie_breakers)).alias("first"))
        .select(
            "order_id",
            "first.event_time",
            "first.user_id",
            ascii_upper(col("first.currency")).alias("currency"),
            when(amount.rlike(_AMOUNT_PATTERN), amount)
            .cast("decimal(14,2)")
            .alias("amount"),
        )
    )


def daily_revenue(events: DataFrame) -> DataFrame:
    """Aggregate orders, buyers and exact revenue by day and currency, without currency conversion."""
    return (
        orders(events)
        .groupBy(utc_day("event_time").alias("event_day"), "currency")
        .agg(
            count("*").alias("orders"),
            count_if(col("amount").isNull()).alias("invalid_amounts"),
            count_distinct("user_id").alias("buyers"),
            coalesce(F.sum("amount"), lit(0)).cast(MONEY_TYPE).alias("revenue"),
        )
    )


def cohort_revenue(events: DataFrame) -> DataFrame:
    """Compute lifetime value as cumulative revenue per weekly cohort and currency at every week offset."""
    cohort_week = col("cohort_week")
    cohort_keys = ["cohort_week", "currency"]
    user_cohorts = (
        events.filter(col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(week_start(utc_day(F.min("event_time"))).alias("cohort_week"))
    )
    weekly = (
        orders(events)
        .dropna(subset=["user_id", "currency", "amount"])
        .groupBy("user_id", "currency", week_start(utc_day("event_time")).alias("week"))
        .agg(F.sum("amount").alias("revenue"))
        .join(user_cohorts, "user_id")
        .groupBy(
            *cohort_keys, weeks_between(cohort_week, col("week")).alias("week_offset")
        )
        .agg(F.sum("revenue").alias("revenue"))
        .groupBy(*cohort_keys)
        .agg(
            map_from_entries(collect_list(struct("week_offset", "revenue"))).alias(
                "by_offset"
            )
        )
        .withColumn(
            "week_offset", explode(DaySpan.of(events).week_offsets_from(cohort_week))
        )
    )
    running_total = F.sum(col("by_offset")[col("week_offset")]).over(
        Window.partitionBy(*cohort_keys).orderBy("week_offset")
    )
    return (
        weekly.select(
            *cohort_keys,
            "week_offset",
            coalesce(running_total, lit(0))
            .cast(MONEY_TYPE)
            .alias("cumulative_revenue"),
        )
        .join(
            user_cohorts.groupBy(cohort_week).agg(count("*").alias("cohort_users")),
            "cohort_week",
        )
        .withColumn(
            "revenue_per_user",
            col("cumulative_revenue").cast("double") / col("cohort_users"),
        )
    )
