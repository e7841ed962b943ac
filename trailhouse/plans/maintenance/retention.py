"""Enforce data retention by dropping expired day partitions and masking expired IP addresses."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from trailhouse.session import run_concurrently
from trailhouse.sources.day_table import EVENT_DAY
from trailhouse.sources.frames import create_local_df
from trailhouse.sources.warehouse import Warehouse

DROPPED = "dropped"
MASKED = "masked"
KEPT = "kept"


@dataclass(frozen=True)
class RetentionPolicy:
    """Retention periods in days for rows and IP addresses, relative to the latest stored day."""

    keep_days: int = 60
    keep_address_days: int = 30

    def __post_init__(self) -> None:
        if self.keep_days < 1 or self.keep_address_days < 0:
            raise ValueError("A policy must keep at least the latest day.")

    def outcome(self, day: date, latest_day: date) -> str:
        """Return whether a day partition should be dropped, masked or kept."""
        age_days = (latest_day - day).days
        if age_days >= self.keep_days:
            return DROPPED
        return MASKED if age_days >= self.keep_address_days else KEPT


def apply_retention(warehouse: Warehouse, policy: RetentionPolicy) -> DataFrame:
    """Apply a retention policy to events and identifies, and return the outcome and row counts per table and day.

    Idempotent: partitions that are kept or already masked are not rewritten.
    """
    counts_before = _count_rows_by_day(warehouse).collect()
    latest_day = max((row.event_day for row in counts_before), default=None)
    outcomes = {
        row.event_day: policy.outcome(row.event_day, latest_day)
        for row in counts_before
    }

    def apply_to_table(name: str) -> None:
        table = warehouse.tables[name]
        counts = [row for row in counts_before if row.table_name == name]
        days_to_drop = [
            row.event_day for row in counts if outcomes[row.event_day] == DROPPED
        ]
        days_to_mask = [
            row.event_day
            for row in counts
            if outcomes[row.event_day] == MASKED and row.rows_with_address
        ]
        masked_df = table.read_stored(days_to_mask).withColumn(
            "ip_address", lit(None).cast("string")
        )
        table.replace_days(masked_df, days_to_drop + days_to_mask)

    run_concurrently(
        warehouse.spark, *(partial(apply_to_table, name) for name in warehouse.tables)
    )
    outcomes_df = create_local_df(
        warehouse.spark,
        [
            (name, day, outcomes[day], row_count)
            for name, day, row_count, _ in counts_before
        ],
        f"table_name string, {EVENT_DAY} date, outcome string, rows_before bigint",
    )
    counts_after = _count_rows_by_day(warehouse).withColumnRenamed("rows", "rows_after")
    return outcomes_df.join(counts_after, ["table_name", EVENT_DAY], "left").fillna(0)


def _count_rows_by_day(warehouse: Warehouse) -> DataFrame:
    df = warehouse.read_both(EVENT_DAY, "ip_address")
    return df.groupBy("table_name", EVENT_DAY).agg(
        count("*").alias("rows"), count("ip_address").alias("rows_with_address")
    )
