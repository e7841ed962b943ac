"""Person resolution. A person is a connected component of user ids in the undirected identity graph."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    try_divide,
    when,
)

from trailhouse.functions.times import DAY, utc_day, week_start
from trailhouse.operators.components import connected_components
from trailhouse.operators.joins import Lookup, lookup_join
from trailhouse.plans.analytics.journeys import build_funnel_table, find_steps_reached
from trailhouse.plans.identity.links import links
from trailhouse.schemas import PURCHASE_STEPS
from trailhouse.session import checkpoint_df
from trailhouse.sources.loads import content_load_id
from trailhouse.sources.upsert_table import UpsertTable

_LINK_ID_COLUMNS = ("prev_user_id", "new_user_id")


def resolve_persons(identifies: DataFrame) -> DataFrame:
    """Map each linked ``user_id`` to its ``person_id`` (the smallest id in its component) and component size."""
    return connected_components(links(identifies).select(*_LINK_ID_COLUMNS)).toDF(
        "user_id", "person_id", "person_ids"
    )


def with_person_id(df: DataFrame, persons: DataFrame) -> DataFrame:
    """Add ``person_id`` by joining on ``user_id``, falling back to the user id for unlinked users."""
    joined = lookup_join(df, persons.select("user_id", "person_id"), ["user_id"])
    return joined.withColumn("person_id", coalesce("person_id", "user_id"))


class PersonTable:
    """A persisted mapping of linked user ids to persons, updated incrementally without rereading old links."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = UpsertTable(
            spark, path, "user_id string, person_id string", ["user_id"]
        )

    def read(self) -> DataFrame:
        """Return a snapshot of the current ``person_id`` for each linked ``user_id``."""
        return self.table.read()

    def merge(self, identifies: DataFrame, load_id: str | None = None) -> None:
        """Idempotently merge a batch of identify calls.

        Each existing person id represents its whole component, so the graph size is bounded by the
        batch: it contains only the new links and an edge from each known id in the batch to its person id.
        """
        load_id = load_id or content_load_id(identifies)
        if self.table.has_load(load_id):
            return
        if self.table.is_new():
            self.table.upsert(resolve_persons(identifies), load_id)
            return

        new_links = checkpoint_df(
            links(identifies).select(*_LINK_ID_COLUMNS).distinct()
        )
        linked_ids = new_links.select(
            explode(array(*_LINK_ID_COLUMNS)).alias("user_id")
        ).distinct()
        memberships = checkpoint_df(self.table.read(matching=Lookup.of(linked_ids)))
        components = Lookup.of(
            connected_components(new_links.union(memberships)).drop("size")
        )

        remapped = components.renamed("person_id", "merged_into").join_to(
            self.read(), ["person_id"], "inner"
        )
        updates = remapped.filter(col("merged_into") != col("person_id")).select(
            "user_id", "merged_into"
        )
        existing_ids = memberships.select(
            explode(array("user_id", "person_id")).alias("user_id")
        )
        inserts = components.rows.toDF("user_id", "person_id").join(
            existing_ids.distinct(), "user_id", "left_anti"
        )
        self.table.upsert(inserts.union(updates), load_id)

    def rebuild(self, persons: Lookup, identifies: DataFrame) -> None:
        """Recompute the given persons from all remaining ``identifies`` and purge their old rows."""
        members = persons.join_to(self.read(), ["person_id"], "left_semi").select(
            col("user_id").alias(_LINK_ID_COLUMNS[0])
        )
        resolved = resolve_persons(
            lookup_join(
                identifies.select(*_LINK_ID_COLUMNS),
                members,
                _LINK_ID_COLUMNS[:1],
                "left_semi",
            )
        )
        unaffected = persons.join_to(self.read(), ["person_id"], "left_anti")
        self.table.purge(unaffected.unionByName(resolved.drop("person_ids")))


def diff_person_tables(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two person table snapshots, labeling each id in ``after`` as "added", "moved" or "same"."""
    old_person_id = col("old_person_id")
    change_kind = (
        when(old_person_id.isNull(), "added")
        .when(old_person_id != col("person_id"), "moved")
        .otherwise("same")
    )
    joined = after.join(
        before.withColumnRenamed("person_id", "old_person_id"), "user_id", "left"
    )
    return joined.select(
        "user_id", old_person_id, "person_id", change_kind.alias("change_kind")
    )


def person_weekly_activity(events: DataFrame, persons: DataFrame) -> DataFrame:
    """Count active ids, active persons, new persons and persons with multiple active ids per week."""
    week = col("week_start")
    active_ids = (
        events.filter(col("user_id").isNotNull())
        .select("user_id", week_start(utc_day("event_time")).alias("week_start"))
        .distinct()
    )
    return (
        active_ids.join(persons, "user_id", "left")
        .groupBy(coalesce("person_id", "user_id").alias("person"), week)
        .agg(count("*").alias("ids"))
        .withColumn("is_new", week == F.min(week).over(Window.partitionBy("person")))
        .groupBy(week)
        .agg(
            F.sum("ids").alias("active_ids"),
            count("*").alias("active_persons"),
            count_if("is_new").alias("new_persons"),
            count_if(col("ids") > 1).alias("multi_id_persons"),
        )
    )


def person_conversion_funnel(
    events: DataFrame,
    persons: DataFrame,
    steps: Sequence[str] = PURCHASE_STEPS,
    time_limit: timedelta = DAY,
) -> DataFrame:
    """Compute a person-level funnel, so signing in or switching devices does not count as a drop-off."""
    funnel_events = events.filter(
        col("user_id").isNotNull() & col("event_type").isin(*steps)
    )
    person_events = with_person_id(
        funnel_events.select("user_id", "event_time", "event_type"), persons
    )
    counts = (
        find_steps_reached(person_events, "person_id", steps, time_limit)
        .groupBy("step")
        .agg(count("*").alias("size"))
    )
    return build_funnel_table(counts, steps).select(
        "step",
        "event_type",
        col("size").alias("persons"),
        try_divide("size", "first_size").alias("share_of_first"),
    )
