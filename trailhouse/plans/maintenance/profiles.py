"""Incrementally maintain one profile per user ID."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    struct,
    when,
)

from trailhouse.operators.joins import Lookup
from trailhouse.schemas import ensure_properties
from trailhouse.session import checkpoint_df
from trailhouse.sources.loads import content_load_id
from trailhouse.sources.upsert_table import UpsertTable

_TIMED_VALUE_TYPE = "struct<time:timestamp, value:string>"
_PROFILE_SCHEMA = (
    "user_id string, first_seen timestamp, last_seen timestamp, events bigint, "
    f"first_campaign {_TIMED_VALUE_TYPE}, latest_plan {_TIMED_VALUE_TYPE}"
)


class UserProfiles:
    """User profile table. All aggregates are a min, max or sum, so loads may overlap in time or arrive out of order."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = UpsertTable(spark, path, _PROFILE_SCHEMA, ["user_id"])

    def merge(self, events: DataFrame, load_id: str | None = None) -> None:
        """Upsert the profiles of the users in ``events``. Idempotent per load."""
        load_id = load_id or content_load_id(events)
        if self.table.has_load(load_id):
            return
        incoming = checkpoint_df(_build_profiles(events))
        existing = self.table.read(matching=Lookup.of(incoming.select("user_id")))
        joined = incoming.alias("new").join(existing.alias("old"), "user_id", "left")
        merged = joined.select(
            "user_id",
            least("old.first_seen", "new.first_seen").alias("first_seen"),
            greatest("old.last_seen", "new.last_seen").alias("last_seen"),
            (coalesce("old.events", lit(0)) + col("new.events")).alias("events"),
            least("old.first_campaign", "new.first_campaign").alias("first_campaign"),
            greatest("old.latest_plan", "new.latest_plan").alias("latest_plan"),
        )
        self.table.upsert(merged, load_id)

    def rebuild(self, users: Lookup, events: DataFrame) -> None:
        """Rebuild the profiles of ``users`` from all their remaining ``events`` and purge their old profiles."""
        unaffected = users.join_to(self.table.read(), ["user_id"], "left_anti")
        self.table.purge(
            unaffected.unionByName(
                _build_profiles(users.join_to(events, ["user_id"], "left_semi"))
            )
        )

    def read(self) -> DataFrame:
        """Return the current profiles."""
        return self.table.read().withColumns(
            {name: col(name)["value"] for name in ("first_campaign", "latest_plan")}
        )


def _build_profiles(events: DataFrame) -> DataFrame:
    def to_timed_value(name: str) -> Column:
        return when(
            col(name) != "",
            struct(col("event_time").alias("time"), col(name).alias("value")),
        )

    return (
        ensure_properties(events, "campaign", "plan")
        .filter(col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
            count("*").alias("events"),
            F.min(to_timed_value("campaign")).alias("first_campaign"),
            F.max(to_timed_value("plan")).alias("latest_plan"),
        )
    )
