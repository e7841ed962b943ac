"""Streaming sessionization of user events into visits."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    explode,
    unix_micros,
)

from trailhouse.functions.times import from_epoch_micros, shift_time
from trailhouse.operators.joins import Lookup
from trailhouse.operators.visits import VISIT_GAP, build_activity_spans, number_visits
from trailhouse.schemas import PAGEVIEW
from trailhouse.session import checkpoint_with_metrics
from trailhouse.sources.upsert_table import IS_DELETED
from trailhouse.streaming.jobs import StreamingTable


class UserVisits(StreamingTable):
    """Maintains each user's visits from an event stream, merging visits when a late event closes the gap.

    Spark's session windows cannot report which windows a merge superseded, so the table itself holds the
    state: each batch is aggregated into activity spans and merged with its users' recent stored visits.
    """

    schema = "user_id string, started_at timestamp, ended_at timestamp, events bigint, page_views bigint"
    keys = ("user_id", "started_at")
    cluster_by = "ended_at"

    def __init__(
        self, spark: SparkSession, path: str, gap: timedelta = VISIT_GAP
    ) -> None:
        super().__init__(spark, path)
        self.gap = gap

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(
            "user_id", "event_time", (col("event_type") == PAGEVIEW).alias("is_view")
        )

    def apply(self, batch: DataFrame, load_id: str) -> None:
        spans = build_activity_spans(
            batch,
            "user_id",
            self.gap,
            events=count("*"),
            page_views=count_if("is_view"),
        )
        spans, metrics = checkpoint_with_metrics(
            spans, earliest=F.min(unix_micros("started_at"))
        )
        if metrics["earliest"] is None:
            return
        cutoffs = Lookup.of(
            spans.groupBy("user_id").agg(
                shift_time(F.min("started_at"), -self.gap).alias("reach")
            )
        )
        users = Lookup(cutoffs.rows.select("user_id"), cutoffs.size_in_bytes)
        recent = self.table.read(
            col("ended_at") >= from_epoch_micros(metrics["earliest"]) - self.gap, users
        )
        stored = (
            cutoffs.join_to(recent, ["user_id"])
            .filter(col("ended_at") >= col("reach"))
            .drop("reach")
        )
        self.table.upsert(self._changes(spans, stored), load_id)

    def _changes(self, spans: DataFrame, stored: DataFrame) -> DataFrame:
        """Return upserts for visits with a new span, and tombstones for stored visits superseded by a merge."""
        all_spans = stored.withColumn("stored_start", col("started_at")).unionByName(
            spans, allowMissingColumns=True
        )
        merged = (
            number_visits(all_spans, "user_id", self.gap)
            .groupBy("user_id", "visit_number")
            .agg(
                F.min("started_at").alias("visit_start"),
                F.max("ended_at").alias("ended_at"),
                F.sum("events").alias("events"),
                F.sum("page_views").alias("page_views"),
                collect_list("stored_start").alias("stored_starts"),
                bool_or(col("stored_start").isNull()).alias("has_changed"),
            )
            .filter("has_changed")
        )
        start_times = explode(array_union(array("visit_start"), "stored_starts"))
        is_superseded = col("started_at") != col("visit_start")
        return merged.withColumn("started_at", start_times).withColumn(
            IS_DELETED, is_superseded
        )
