"""Reports on directed identity links, and data quality checks for those links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
)

from trailhouse.operators.as_of import lookup_next_match
from trailhouse.operators.chains import resolve_chains
from trailhouse.operators.joins import Lookup
from trailhouse.operators.ordering import Ordering


def links(identifies: DataFrame) -> DataFrame:
    """Return identify calls where both user ids are non-empty."""
    return identifies.filter((col("prev_user_id") != "") & (col("new_user_id") != ""))


def filter_id_changes(identifies: DataFrame) -> DataFrame:
    """Return links where the previous and new user ids differ."""
    return links(identifies).filter(col("prev_user_id") != col("new_user_id"))


def latest_new_id() -> Column:
    """Return an aggregate expression for the latest ``new_user_id``, breaking ties by greatest id."""
    return F.max(struct("event_time", "new_user_id"))["new_user_id"]


def stitch_events(events: DataFrame, identifies: DataFrame) -> DataFrame:
    """Add the id and time of the visitor's next sign-in to each event, falling back to the event's user id."""
    sign_ins = identifies.filter(col("new_user_id") != "").select(
        col("prev_user_id").alias("user_id"), "event_time", "new_user_id"
    )
    event_columns = ["event_time", "event_type", "user_id", "session_id"]
    return lookup_next_match(
        events.select(*event_columns), sign_ins, ["user_id"], "event_time"
    ).select(
        *event_columns,
        coalesce("next.new_user_id", "user_id").alias("stitched_user_id"),
        col("next.event_time").alias("identified_at"),
    )


def current_identity(identifies: DataFrame) -> DataFrame:
    """Resolve each user id to its current id by following the latest links transitively."""
    changes = filter_id_changes(identifies)
    successors = changes.groupBy(col("prev_user_id").alias("node")).agg(
        latest_new_id().alias("successor")
    )
    chains = resolve_chains(successors)
    terminal_ids = (
        changes.select(col("new_user_id").alias("node"))
        .distinct()
        .join(chains, "node", "left_anti")
    )
    unchanged = terminal_ids.withColumns(
        {"end": col("node"), "hops": lit(0), "in_loop": lit(False)}
    )
    return chains.unionByName(unchanged).select(
        col("node").alias("user_id"),
        col("end").alias("current_id"),
        col("hops").cast("int"),
        "in_loop",
    )


def lost_identifies(events: DataFrame, identifies: DataFrame) -> DataFrame:
    """Find user id changes within a session that have no matching identify call.

    The browser switches to the new id before sending the call and never retries, so the link can be lost.
    """
    join_keys = ["session_id", "prev_user_id", "new_user_id"]
    valid_events = events.filter((col("session_id") != "") & (col("user_id") != ""))
    observed_ids = valid_events.select(
        "session_id", "client_event_time", "user_id"
    ).distinct()
    ordering = Ordering.by_time(["session_id"], "client_event_time", "user_id")
    id_changes = (
        ordering.with_neighbours(observed_ids, "user_id")
        .filter(col("previous") != col("user_id"))
        .groupBy(
            "session_id",
            col("previous").alias("prev_user_id"),
            col("user_id").alias("new_user_id"),
        )
        .agg(
            count("*").alias("switches"),
            F.min("client_event_time").alias("first_switch"),
        )
    )
    return id_changes.join(
        identifies.select(*join_keys).distinct(), join_keys, "left_anti"
    )


def shared_identity_audit(
    identifies: DataFrame, events: DataFrame, min_became: int = 2, min_partners: int = 5
) -> DataFrame:
    """Report ids linked to unusually many others, such as placeholders or shared devices, with their traffic."""

    def build_edge(id_column: str, partner_column: str, is_outgoing: bool) -> Column:
        return struct(
            col(id_column).alias("user_id"),
            col(partner_column).alias("partner"),
            lit(is_outgoing).alias("out"),
        )

    edges = array(
        build_edge("prev_user_id", "new_user_id", True),
        build_edge("new_user_id", "prev_user_id", False),
    )
    high_degree_ids = Lookup.of(
        filter_id_changes(identifies)
        .select(inline(edges))
        .groupBy("user_id", "partner")
        .agg(bool_or(~col("out")).alias("came_from"), bool_or("out").alias("became"))
        .groupBy("user_id")
        .agg(
            *(count_if(name).alias(name) for name in ("came_from", "became")),
            count("*").alias("partners"),
        )
        .filter((col("became") >= min_became) | (col("partners") >= min_partners))
    )
    traffic = (
        high_degree_ids.join_to(
            events.select("user_id", "user_agent", "event_time"),
            ["user_id"],
            "left_semi",
        )
        .groupBy("user_id")
        .agg(
            count("*").alias("events"),
            count_distinct("user_agent").alias("user_agents"),
        )
    )
    return high_degree_ids.rows.join(traffic, "user_id", "left").fillna(0)
