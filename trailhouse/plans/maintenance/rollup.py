"""A materialized summary by day and event type, refreshed incrementally for the days that changed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct

from trailhouse.functions.times import day_start
from trailhouse.sources.day_table import EVENT_DAY, DayPartitionedTable
from trailhouse.sources.files import VersionedJsonFile
from trailhouse.sources.warehouse import Warehouse

_SUMMARY_SCHEMA = "day_start timestamp, event_type string, events bigint, users bigint"


class DailyRollup:
    """Daily event and user counts. Distinct counts are not additive, so changed partitions are fully recomputed."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.events = warehouse.events
        self.table = DayPartitionedTable(
            warehouse.spark,
            f"{warehouse.path}/daily_rollup",
            _SUMMARY_SCHEMA,
            "day_start",
        )
        self._covered = VersionedJsonFile(self.table.location / "_covered")

    def refresh(self) -> set[date]:
        """Recompute the partitions appended to or rewritten since the last refresh, and return their dates."""
        changed_days, position = self.events.days_changed_since(self._covered.read())
        if changed_days:
            summary = (
                self.events.read_stored(changed_days)
                .groupBy(day_start(EVENT_DAY).alias("day_start"), "event_type")
                .agg(
                    count("*").alias("events"), count_distinct("user_id").alias("users")
                )
            )
            self.table.replace_days(
                self.table.with_layout(summary, "refresh"), changed_days
            )
            self._covered.write(position)
        return changed_days

    def read(self) -> DataFrame:
        """Return the summary as of the last refresh."""
        return self.table.read_stored().select(
            EVENT_DAY, "event_type", "events", "users"
        )
