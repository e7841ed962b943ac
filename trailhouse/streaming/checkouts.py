"""Streaming detection of abandoned checkouts."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from trailhouse.functions.times import HOUR, to_micros, micros_between
from trailhouse.operators.ordering import join_next
from trailhouse.schemas import CHECKOUT_STARTED, ORDER_COMPLETED
from trailhouse.session import run_concurrently
from trailhouse.sources.day_table import DayPartitionedTable
from trailhouse.sources.files import Location, VersionedJsonFile
from trailhouse.sources.upsert_table import IS_DELETED
from trailhouse.streaming.jobs import StreamingTable
from trailhouse.streaming.reach import TimeRange

_CHECKOUT_EVENTS_SCHEMA = (
    "session_id string, event_time timestamp, event_type string, user_id string"
)


class AbandonedCheckouts(StreamingTable):
    """Tracks checkouts with no order within the timeout, retracting those that a late-arriving order completes.

    The job's clock is the maximum event time seen so far. Each batch re-evaluates only the checkouts it can
    affect: those shortly before its own events, and those that had not yet timed out.
    """

    schema = "session_id string, started_at timestamp, user_id string"
    keys = ("session_id", "started_at")

    def __init__(
        self, spark: SparkSession, path: str, timeout: timedelta = HOUR
    ) -> None:
        super().__init__(spark, path)
        self.patience = timeout
        self._signals = DayPartitionedTable(
            spark, f"{path}/signals", _CHECKOUT_EVENTS_SCHEMA
        )
        self._clock = VersionedJsonFile(Location(spark, f"{path}/clock"))

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("session_id", "event_time", "event_type", "user_id")

    def apply(self, batch: DataFrame, load_id: str) -> None:
        is_checkout_event = col("session_id").isNotNull() & col("event_type").isin(
            CHECKOUT_STARTED, ORDER_COMPLETED
        )
        time_range, _ = run_concurrently(
            batch.sparkSession,
            lambda: TimeRange.of(batch),
            lambda: self._signals.append(batch.filter(is_checkout_event), load_id),
        )
        if time_range is None:
            return
        if clock := self._clock.read():
            time_range = time_range.including(datetime.fromisoformat(clock["time"]))
        self.table.upsert(
            self._verdicts(
                time_range.widened(before=self.patience), now=time_range.end
            ),
            load_id,
        )
        self._clock.write({"time": time_range.end.isoformat()})

    def _verdicts(self, time_range: TimeRange, now: datetime) -> DataFrame:
        """Return the checkouts in range that are past the timeout, marked as deleted if an order followed in time."""
        event_type = col("event_type")
        checkouts = (
            time_range.read(self._signals)
            .filter(
                (event_type == CHECKOUT_STARTED)
                & (col("event_time") < now - self.patience)
            )
            .groupBy("session_id", "event_time")
            .agg(F.min("user_id").alias("user_id"))
        )
        orders = (
            time_range.widened(after=self.patience)
            .read(self._signals)
            .filter(event_type == ORDER_COMPLETED)
        )
        joined_df = join_next(
            checkouts,
            orders.select("session_id", "event_time"),
            ["session_id"],
            "event_time",
        )
        is_completed = coalesce(
            micros_between("event_time", "next.event_time") <= to_micros(self.patience),
            lit(False),
        )
        return joined_df.withColumns(
            {"started_at": col("event_time"), IS_DELETED: is_completed}
        )
