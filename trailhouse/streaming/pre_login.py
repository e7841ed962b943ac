"""Streaming join of events to the sign-ins that follow them."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, bool_and, col, explode

from trailhouse.functions.times import (
    MINUTE,
    to_micros,
    micros_between,
    time_bucket_index,
)
from trailhouse.operators.joins import lookup_join
from trailhouse.plans.identity.links import filter_id_changes
from trailhouse.session import run_concurrently
from trailhouse.sources.batch_log import BatchLog
from trailhouse.sources.day_table import LOAD_ID, DayPartitionedTable
from trailhouse.streaming.jobs import StreamJob
from trailhouse.streaming.reach import TimeRange

_VISITOR_KEYS = ["session_id", "prev_user_id"]
_EVENT_COLUMNS = [*_VISITOR_KEYS, "event_time", "event_type", "path"]
_SIGN_IN_COLUMNS = [*_VISITOR_KEYS, "event_time", "new_user_id"]
_SHARED_SCHEMA = "session_id string, prev_user_id string, event_time timestamp"
_PAIRS_SCHEMA = (
    "session_id string, prev_user_id string, new_user_id string, identified_at timestamp, "
    "event_time timestamp, event_type string, path string"
)


class PreLoginEvents(StreamJob):
    """Joins each sign-in to the visitor's events in the same session within the lookback window.

    Either side can arrive arbitrarily late, so a stream-stream join would keep every event in executor
    state indefinitely. Both sides are stored in day-partitioned tables instead. Each pair is appended
    exactly once, by the batch that contains whichever of its two rows arrives last.
    """

    def __init__(
        self, spark: SparkSession, path: str, lookback: timedelta = 30 * MINUTE
    ) -> None:
        super().__init__(spark, f"{path}/checkpoint")
        self.lookback = lookback
        self.pairs = BatchLog(spark, f"{path}/pairs", _PAIRS_SCHEMA)
        self._events = DayPartitionedTable(
            spark, f"{path}/events", f"{_SHARED_SCHEMA}, event_type string, path string"
        )
        self._sign_ins = DayPartitionedTable(
            spark, f"{path}/sign_ins", f"{_SHARED_SCHEMA}, new_user_id string"
        )

    @staticmethod
    def merged(events: DataFrame, identifies: DataFrame) -> DataFrame:
        """Union the two streams into the input for ``start``; only sign-ins have a ``new_user_id``."""
        activity_df = events.withColumn("prev_user_id", col("user_id")).select(
            *_EVENT_COLUMNS
        )
        combined_df = activity_df.unionByName(
            filter_id_changes(identifies).select(*_SIGN_IN_COLUMNS),
            allowMissingColumns=True,
        )
        return combined_df.filter(
            (col("session_id") != "") & (col("prev_user_id") != "")
        )

    def read(self) -> DataFrame:
        """Return the event and sign-in pairs matched so far."""
        return self.pairs.read()

    def apply(self, batch: DataFrame, load_id: str) -> None:
        is_sign_in = col("new_user_id").isNotNull()
        time_range, _, _ = run_concurrently(
            batch.sparkSession,
            lambda: TimeRange.of(batch),
            lambda: self._events.append(
                batch.filter(~is_sign_in).select(*_EVENT_COLUMNS), load_id
            ),
            lambda: self._sign_ins.append(
                batch.filter(is_sign_in).select(*_SIGN_IN_COLUMNS), load_id
            ),
        )
        if time_range:
            self.pairs.append(self._new_pairs(time_range, load_id), load_id)

    def _new_pairs(self, time_range: TimeRange, load_id: str) -> DataFrame:
        """Return this load's new pairs. The join key includes a time bucket to avoid skew from very long sessions."""
        is_new = col(LOAD_ID) == load_id
        time_bucket = time_bucket_index("event_time", self.lookback)
        events = time_range.widened(before=self.lookback).read(self._events)
        sign_ins = (
            time_range.widened(after=self.lookback)
            .read(self._sign_ins)
            .groupBy(*_SIGN_IN_COLUMNS)
            .agg(bool_and(is_new).alias("is_new_sign_in"))
            .withColumn("slot", explode(array(time_bucket - 1, time_bucket)))
            .withColumnRenamed("event_time", "identified_at")
        )
        in_lookback = micros_between("event_time", "identified_at").between(
            0, to_micros(self.lookback)
        )
        joined_df = lookup_join(
            events.withColumn("slot", time_bucket),
            sign_ins,
            [*_VISITOR_KEYS, "slot"],
            "inner",
        )
        return joined_df.filter(in_lookback & (is_new | col("is_new_sign_in")))
