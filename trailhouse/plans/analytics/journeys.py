"""User journey analysis: funnels, conversion paths and frequent event sequences."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    lit,
    map_from_entries,
    posexplode,
    size,
    sort_array,
    struct,
    try_divide,
)

from trailhouse.functions.times import DAY, SECOND, to_micros
from trailhouse.operators.funnel import find_fastest_runs
from trailhouse.operators.joins import Lookup
from trailhouse.operators.medians import exact_medians
from trailhouse.operators.ranking import top_n_per_group
from trailhouse.operators.sequences import mine_frequent_sequences
from trailhouse.plans.analytics.pages import moves, page_views
from trailhouse.schemas import PURCHASE_STEPS, SIGNED_UP
from trailhouse.session import checkpoint_df

SEPARATOR = " > "


def conversion_funnel(
    events: DataFrame,
    steps: Sequence[str] = PURCHASE_STEPS,
    time_limit: timedelta = DAY,
) -> DataFrame:
    """Count the users who reach each step within ``time_limit`` of a first step, with their median elapsed time."""
    durations = checkpoint_df(
        find_steps_reached(events, "user_id", steps, time_limit).drop("user_id")
    )
    medians = exact_medians(durations, ["step"], "span_micros")
    return build_funnel_table(medians, steps).select(
        "step",
        "event_type",
        col("size").alias("users"),
        try_divide("size", "previous_size").alias("share_of_previous"),
        (col("counted.median") / to_micros(SECOND)).alias("median_seconds"),
    )


def find_steps_reached(
    events: DataFrame, key: str, steps: Sequence[str], time_limit: timedelta
) -> DataFrame:
    """Return one row per key and step reached within ``time_limit``, with the shortest duration as ``span_micros``."""
    return find_fastest_runs(events, key, steps).filter(
        col("span_micros") <= to_micros(time_limit)
    )


def build_funnel_table(counts: DataFrame, steps: Sequence[str]) -> DataFrame:
    """Build one row per funnel step, including steps that were never reached.

    ``counts`` must have a ``size`` column and at most one row per ``step``. Each output row has ``size``,
    ``previous_size`` and ``first_size``, plus the matching ``counts`` row as the ``counted`` struct.
    """
    step, by_step = col("step"), col("by_step")

    def get_step_size(step_number: Column) -> Column:
        return coalesce(by_step[step_number]["size"], lit(0))

    return (
        counts.agg(
            map_from_entries(collect_list(struct(step, struct("*")))).alias("by_step")
        )
        .select(by_step, posexplode(lit(list(steps))).alias("position", "event_type"))
        .withColumn("step", col("position") + 1)
        .select(
            step,
            "event_type",
            get_step_size(step).alias("size"),
            get_step_size(step - 1).alias("previous_size"),
            get_step_size(lit(1)).alias("first_size"),
            by_step[step].alias("counted"),
        )
    )


def paths_to_conversion(
    events: DataFrame, goal: str = SIGNED_UP, length: int = 4
) -> DataFrame:
    """Count converting sessions by the last ``length`` pages viewed before their first goal event."""
    goal_events = events.filter(
        (col("event_type") == goal) & col("session_id").isNotNull()
    )
    conversions = Lookup.of(
        goal_events.groupBy("session_id").agg(F.min("event_time").alias("converted_at"))
    )
    views = conversions.join_to(page_views(events), ["session_id"], "inner")
    prior_views = views.filter(col("event_time") < col("converted_at")).drop(
        "converted_at"
    )

    last_pages = top_n_per_group(
        moves(prior_views),
        ["session_id"],
        [desc("event_time"), desc("page")],
        length,
        "back",
    )
    ordered_pages = sort_array(collect_list(struct("back", "page")), asc=False)["page"]
    journeys = last_pages.groupBy("session_id").agg(
        array_join(ordered_pages, SEPARATOR).alias("journey")
    )
    return (
        conversions.rows.join(journeys, "session_id", "left")
        .groupBy(coalesce("journey", lit("")).alias("journey"))
        .agg(count("*").alias("sessions"))
        .withColumn(
            "share", col("sessions") / conversions.rows.agg(count("*")).scalar()
        )
    )


def frequent_event_sequences(
    events: DataFrame,
    min_support: float = 0.01,
    min_length: int = 2,
    max_length: int = 4,
) -> DataFrame:
    """Find the event type sequences, gaps allowed, that occur in at least ``min_support`` of sessions."""
    valid_events = events.filter(
        col("session_id").isNotNull() & (col("event_type") != "")
    )
    patterns = mine_frequent_sequences(
        valid_events, "session_id", "event_time", "event_type", min_support, max_length
    )
    return patterns.filter(size("pattern") >= min_length).select(
        array_join("pattern", SEPARATOR).alias("pattern"),
        size("pattern").alias("pattern_length"),
        col("keys").alias("sessions"),
        "support",
    )
