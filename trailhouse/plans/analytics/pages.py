"""Page view and navigation reports. A page is identified by its concatenated host and path."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from trailhouse.functions.times import SECOND, to_micros, micros_between
from trailhouse.operators.joins import with_group_totals
from trailhouse.operators.ordering import Ordering
from trailhouse.operators.random_walks import compute_expected_visits
from trailhouse.operators.ranking import top_n_per_group
from trailhouse.operators.visits import VISIT_GAP
from trailhouse.schemas import PAGEVIEW
from trailhouse.session import checkpoint_df
from trailhouse.sources.frames import create_local_df


def page_views(events: DataFrame) -> DataFrame:
    """Deduplicate page views by ``session_id``, ``event_time`` and ``page``, with the row count as ``copies``.

    Duplicates tie on every sort key, so they are aggregated on the map side before sorting.
    """
    views = events.filter(col("event_type") == PAGEVIEW).dropna(
        subset=["session_id", "host", "path"]
    )
    page = concat("host", "path").alias("page")
    return views.groupBy("session_id", "event_time", page).agg(
        count("*").alias("copies")
    )


def pageview_ordering() -> Ordering:
    """Return the ordering of page views within a session."""
    return Ordering.by_time(["session_id"], "event_time", "page")


def moves(views: DataFrame) -> DataFrame:
    """Collapse consecutive views of a page to the last one, with the ``following`` page (null at session end)."""
    return (
        pageview_ordering()
        .with_neighbours(views, "page")
        .filter(~col("page").eqNullSafe(col("following")))
    )


def top_pages(events: DataFrame, limit: int = 3) -> DataFrame:
    """Count views and users in total, per host, and for each host's most viewed paths."""
    views = events.filter(col("event_type") == PAGEVIEW).dropna(subset=["host", "path"])
    scope = (
        when(col("host").isNull(), "total")
        .when(col("path").isNull(), "host")
        .otherwise("path")
    )
    rollup = (
        views.rollup("host", "path")
        .agg(count("*").alias("views"), count_distinct("user_id").alias("users"))
        .withColumn("scope", scope)
    )
    # A rollup of empty input has no grand total, so add a fallback row that ranks below any real total.
    zero_total = create_local_df(
        events.sparkSession, [(None, None, 0, 0, "total")], rollup.schema
    )
    top = top_n_per_group(
        rollup.union(zero_total),
        ["scope", "host"],
        [desc("views"), asc("path")],
        limit,
        "place",
    )
    is_path = col("scope") == "path"
    rank = col("place")
    return top.filter(is_path | (rank == 1)).select(
        "scope",
        "host",
        "path",
        when(is_path, rank).alias("path_rank"),
        "views",
        "users",
    )


def page_engagement(
    events: DataFrame, longest_stay: timedelta = VISIT_GAP
) -> DataFrame:
    """Compute entries, exits, bounces and mean dwell time per page. The mean excludes gaps over ``longest_stay``."""
    views = pageview_ordering().with_neighbours(page_views(events), "event_time")
    is_entry = col("previous").isNull()
    is_exit = col("following").isNull()
    gap_micros = micros_between("event_time", "following")
    dwell_micros = when(gap_micros <= to_micros(longest_stay), gap_micros)
    # Duplicates share a timestamp, so each extra copy counts as a timed view with zero duration.
    timed_views = count(dwell_micros) + F.sum(col("copies") - 1)
    return views.groupBy("page").agg(
        F.sum("copies").alias("views"),
        count_if(is_entry).alias("entries"),
        count_if(is_exit).alias("exits"),
        count_if(is_entry & is_exit & (col("copies") == 1)).alias("bounces"),
        timed_views.alias("timed_views"),
        try_divide(
            zeroifnull(F.sum(dwell_micros / to_micros(SECOND))), timed_views
        ).alias("mean_seconds"),
    )


def page_transitions(events: DataFrame) -> DataFrame:
    """Count transitions between different pages. A null ``to_page`` marks a session exit."""
    transitions = checkpoint_df(
        moves(page_views(events))
        .groupBy(col("page").alias("from_page"), col("following").alias("to_page"))
        .agg(count("*").alias("moves"), count_distinct("session_id").alias("sessions"))
    )
    with_totals = with_group_totals(transitions, ["from_page"], total="moves")
    return with_totals.withColumn("share", col("moves") / col("total")).drop("total")


def page_importance(
    events: DataFrame, damping: float = 0.85, tolerance: float = 1e-11
) -> DataFrame:
    """Compute the PageRank and in-degree of each page in the graph of observed transitions.

    Each teleport restarts the random walk on a uniformly chosen page. The stationary distribution is
    therefore the expected visits between two teleports, normalised to sum to 1.
    """
    if not 0 <= damping < 1:
        raise ValueError("The damping factor must be at least 0 and below 1.")
    transition_counts = checkpoint_df(
        moves(page_views(events)).groupBy("page", "following").count()
    )
    edges = transition_counts.filter(col("following").isNotNull())
    transition_probs = with_group_totals(edges, ["page"], total="count").select(
        col("page").alias("source"),
        col("following").alias("target"),
        (damping * col("count") / col("total")).alias("chance"),
    )
    initial_mass = transition_counts.select(
        col("page").alias("state"), lit(1.0).alias("mass")
    )
    visits = compute_expected_visits(
        transition_probs, initial_mass.distinct(), tolerance
    )
    total_visits = visits.agg(F.sum("visits")).scalar()
    in_degrees = edges.groupBy(col("following").alias("page")).agg(
        count("*").alias("inbound_pages")
    )
    ranks = visits.select(
        col("state").alias("page"), (col("visits") / total_visits).alias("importance")
    )
    return ranks.join(in_degrees, "page", "left").fillna(0, "inbound_pages")
