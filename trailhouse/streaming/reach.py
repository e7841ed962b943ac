"""The event-time range of a micro-batch, used to limit how much history a job scans."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, unix_micros

from trailhouse.functions.times import DAY, from_epoch_micros, utc_day
from trailhouse.sources.day_table import DayPartitionedTable


@dataclass(frozen=True)
class TimeRange:
    """An inclusive time range from ``start`` to ``end``, restricted to the dates in ``days``.

    The bounds let an on-time batch skip most of its day's data. Pruning partitions by ``days`` prevents a
    single late row from forcing a scan of every day in between.
    """

    days: frozenset[date]
    start: datetime
    end: datetime

    @classmethod
    def of(cls, df: DataFrame) -> TimeRange | None:
        """Return the ``event_time`` range of ``df``, or None if it is empty."""
        event_micros = unix_micros("event_time")
        days, start, end = df.agg(
            collect_set(utc_day("event_time")), F.min(event_micros), F.max(event_micros)
        ).first()
        return (
            cls(frozenset(days), from_epoch_micros(start), from_epoch_micros(end))
            if days
            else None
        )

    def including(self, timestamp: datetime) -> TimeRange:
        """Return this range extended to include a UTC timestamp."""
        return TimeRange(
            self.days | {timestamp.date()},
            min(self.start, timestamp),
            max(self.end, timestamp),
        )

    def widened(
        self, before: timedelta = timedelta(0), after: timedelta = timedelta(0)
    ) -> TimeRange:
        """Return this range extended by a lookback of ``before`` and a lookahead of ``after`` from each timestamp."""
        start, end = self.start - before, self.end + after
        day_offsets = range(-ceil(before / DAY), ceil(after / DAY) + 1)
        candidate_days = {
            day + offset * DAY for day in self.days for offset in day_offsets
        }
        return TimeRange(
            frozenset(
                day for day in candidate_days if start.date() <= day <= end.date()
            ),
            start,
            end,
        )

    def read(self, table: DayPartitionedTable) -> DataFrame:
        """Read the table's stored rows that fall within this range."""
        return table.read_stored(self.days).filter(
            col(table.time_column).between(self.start, self.end)
        )
