"""Date range helpers for reports that must include periods without events."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_add,
    date_diff,
    date_sub,
    explode,
    lit,
    sequence,
    transform,
)

from trailhouse.functions.times import day_start, utc_day, week_start


@dataclass(frozen=True)
class DaySpan:
    """The first and last UTC day of a table. Both are None if the table is empty.

    The bounds are collected eagerly so that filters use literals, which are pushed down to the Parquet scan.
    """

    first_day: date | None
    last_day: date | None

    @classmethod
    def of(cls, events: DataFrame) -> DaySpan:
        """Compute the span from the minimum and maximum ``event_time``."""
        return cls(
            *events.agg(
                utc_day(F.min("event_time")), utc_day(F.max("event_time"))
            ).first()
        )

    @property
    def first(self) -> Column:
        return lit(self.first_day).cast("date")

    @property
    def last(self) -> Column:
        return lit(self.last_day).cast("date")

    def start_of_last(self, days: int) -> Column:
        """Return the start timestamp of the span's last ``days`` days."""
        return day_start(date_sub(self.last, days - 1))

    def each_day(self) -> Column:
        """Return a column that explodes to one row per day in the span."""
        return explode(sequence(self.first, self.last))

    def each_week(self) -> Column:
        """Return a column that explodes to the start date (Monday) of each week in the span."""
        start = week_start(self.first)
        return explode(
            transform(
                self.week_offsets_from(start),
                lambda offset: date_add(start, 7 * offset),
            )
        )

    def week_offsets_from(self, week: Column) -> Column:
        """Return the array of zero-based week offsets from ``week`` (a Monday) through the span's last week."""
        return sequence(lit(0), weeks_between(week, week_start(self.last)))


def weeks_between(start: Column, end: Column) -> Column:
    """Return the number of weeks from ``start`` to ``end``, both Mondays."""
    return (date_diff(end, start) / 7).cast("int")
