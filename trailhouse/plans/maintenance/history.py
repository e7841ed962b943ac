"""Incrementally maintain user property history as a Type 2 slowly changing dimension (SCD)."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, isnotnull, lit, when

from trailhouse.functions.expressions import quoted
from trailhouse.functions.times import shift_time
from trailhouse.operators.as_of import lookup_next_match
from trailhouse.operators.joins import Lookup
from trailhouse.operators.ordering import Ordering
from trailhouse.schemas import ensure_properties
from trailhouse.session import checkpoint_df
from trailhouse.sources.loads import content_load_id
from trailhouse.sources.upsert_table import IS_DELETED, UpsertTable

TRACKED_PROPERTIES = ("plan", "campaign")

_MAX_TIMESTAMP = datetime.max.replace(tzinfo=UTC)
_SERIES_KEYS = ["user_id", "property"]
_OBSERVATIONS_SCHEMA = (
    "user_id string, property string, event_time timestamp, property_value string"
)
_VERSIONS_SCHEMA = "user_id string, property string, version bigint, property_value string, valid_from timestamp, valid_to timestamp"


class PropertyHistory:
    """SCD Type 2 table with a new version for each change in a user's property value. Loads may arrive in any order.

    Observations are also stored, because late-arriving data can split a version, and the old value then
    resumes at its next observation.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        properties: Sequence[str] = TRACKED_PROPERTIES,
    ) -> None:
        self.properties = list(properties)
        self.table = UpsertTable(
            spark, f"{path}/versions", _VERSIONS_SCHEMA, [*_SERIES_KEYS, "version"]
        )
        keys = [*_SERIES_KEYS, "event_time", "property_value"]
        self._observations = UpsertTable(
            spark, f"{path}/observations", _OBSERVATIONS_SCHEMA, keys
        )

    def merge(self, events: DataFrame, load_id: str | None = None) -> None:
        """Recompute the versions of each user and property observed in ``events``. Idempotent per load."""
        load_id = load_id or content_load_id(events)
        if self.table.has_load(load_id):
            return
        unpivoted = ensure_properties(events, *self.properties).unpivot(
            ["user_id", "event_time"],
            [quoted(name) for name in self.properties],
            "property",
            "property_value",
        )
        observed = checkpoint_df(
            unpivoted.filter(
                isnotnull("user_id") & (col("property_value") != "")
            ).distinct()
        )
        affected_keys = Lookup.of(observed.select(*_SERIES_KEYS).distinct())
        self._observations.upsert(observed, load_id)

        versions = checkpoint_df(
            _build_versions(self._observations.read(matching=affected_keys))
        )
        stale = self.table.read(matching=affected_keys).join(
            versions, self.table.keys, "left_anti"
        )
        upserts = versions.withColumn(IS_DELETED, lit(False))
        deletes = stale.withColumn(IS_DELETED, lit(True))
        self.table.upsert(upserts.unionByName(deletes), load_id)

    def with_version(self, events: DataFrame) -> DataFrame:
        """Return one row per event and tracked ``property``, with the version and value as of event time, if any."""
        inclusive_end = coalesce(
            shift_time("valid_to", -timedelta.resolution), lit(_MAX_TIMESTAMP)
        )
        versions = (
            self.table.read().withColumn("event_time", inclusive_end).drop("valid_to")
        )
        exploded = events.withColumn("property", explode(lit(self.properties)))
        active_version = when(col("next.valid_from") <= col("event_time"), col("next"))
        joined = lookup_next_match(exploded, versions, _SERIES_KEYS, "event_time")
        return joined.withColumns(
            {name: active_version[name] for name in ("version", "property_value")}
        ).drop("next")

    def with_event_counts(self, events: DataFrame) -> DataFrame:
        """Return every version with a count of the user's ``events`` within its validity interval."""
        grouped = self.with_version(events.select("user_id", "event_time")).groupBy(
            *self.table.keys
        )
        return (
            self.table.read()
            .join(grouped.agg(count("*").alias("events")), self.table.keys, "left")
            .fillna(0)
        )


def _build_versions(observations: DataFrame) -> DataFrame:
    ordering = Ordering.by_time(_SERIES_KEYS, "event_time")
    value_column = "property_value"
    values = checkpoint_df(
        observations.groupBy(*_SERIES_KEYS, "event_time").agg(
            F.max(value_column).alias(value_column)
        )
    )
    changes = ordering.with_neighbours(values, value_column).filter(
        ~col("previous").eqNullSafe(col(value_column))
    )
    intervals = checkpoint_df(
        ordering.with_neighbours(
            checkpoint_df(changes.select(*values.columns)), "event_time"
        )
    )
    return ordering.with_running_sums(intervals, version=lit(1)).select(
        *_SERIES_KEYS,
        "version",
        value_column,
        col("event_time").alias("valid_from"),
        col("following").alias("valid_to"),
    )
