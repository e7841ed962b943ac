"""A/B test analysis."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, sqrt, struct, try_divide, when

from trailhouse.functions.times import DAY, to_micros, micros_between
from trailhouse.operators.ordering import join_next
from trailhouse.schemas import EXPERIMENT_VIEWED, FORM_SUBMITTED, ensure_properties
from trailhouse.session import checkpoint_df

CONTROL_ARM = "control"


def experiment_results(
    events: DataFrame, goal: str = FORM_SUBMITTED, time_limit: timedelta = DAY
) -> DataFrame:
    """Compute each arm's conversion rate and its pooled two-proportion z-score against the control arm.

    A user is assigned to the arm of their first exposure, and converts if a goal event follows that
    exposure within ``time_limit``.
    """
    first_exposures = (
        ensure_properties(events, "experiment", "arm")
        .filter(col("event_type") == EXPERIMENT_VIEWED)
        .dropna(subset=["user_id", "experiment", "arm"])
        .groupBy("user_id", "experiment")
        .agg(F.min(struct("event_time", "arm")).alias("first"))
        .select("user_id", "experiment", "first.*")
    )
    goal_events = events.filter(col("event_type") == goal).select(
        "user_id", "event_time"
    )
    is_converted = micros_between("event_time", "next.event_time") <= to_micros(
        time_limit
    )
    arm_stats = checkpoint_df(
        join_next(
            first_exposures, goal_events, ["user_id"], "event_time", strictly_later=True
        )
        .groupBy("experiment", "arm")
        .agg(count("*").alias("users"), count_if(is_converted).alias("converted"))
        .withColumn("rate", col("converted") / col("users"))
    )

    is_control = col("arm") == CONTROL_ARM
    control = col("control")
    controls = arm_stats.filter(is_control).select(
        "experiment", struct("users", "converted", "rate").alias("control")
    )
    pooled_rate = (col("converted") + control["converted"]) / (
        col("users") + control["users"]
    )
    standard_error = sqrt(
        pooled_rate * (1 - pooled_rate) * (1 / col("users") + 1 / control["users"])
    )
    z_score = when(
        ~is_control, try_divide(col("rate") - control["rate"], standard_error)
    )
    return arm_stats.join(controls, "experiment", "left").select(
        *arm_stats.columns, z_score.alias("z_score")
    )
