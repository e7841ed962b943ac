"""Streaming aggregations that upsert the groups changed by each batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_contains, col, count_if, explode

from trailhouse import schemas
from trailhouse.functions.expressions import with_columns_evaluated_once
from trailhouse.functions.json_text import non_string_valued_keys, drop_map_keys
from trailhouse.functions.times import HOUR, MINUTE, floor_time, shift_time
from trailhouse.plans.identity.links import filter_id_changes, latest_new_id
from trailhouse.plans.ingest.decode import (
    extract_data_json,
    decode_records,
    filter_event_records,
)
from trailhouse.plans.operations.gateway import is_server_error, parse_requests
from trailhouse.sources.upsert_table import IS_DELETED
from trailhouse.streaming.jobs import StreamingAggregate, StreamingDistinctCount


class EventCounts(StreamingAggregate):
    """Counts events per hour and event type from a stream of events."""

    schema = "hour_start timestamp, event_type string, events bigint, last_event_time timestamp"
    keys = ("hour_start", "event_type")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.groupBy(
            floor_time("event_time", HOUR).alias("hour_start"), "event_type"
        ).agg(
            F.count("*").alias("events"), F.max("event_time").alias("last_event_time")
        )


class ActiveUsers(StreamingDistinctCount):
    """Computes exact distinct user counts per host and sliding window from a stream of events."""

    schema = "window_start timestamp, host string, users bigint"
    item_schema = "window_start timestamp, host string, user_id string"
    keys = ("window_start", "host")
    length = 30 * MINUTE
    slide = 10 * MINUTE

    def prepare(self, stream: DataFrame) -> DataFrame:
        latest_start = floor_time("event_time", self.slide)
        window_starts = (
            shift_time(latest_start, -offset * self.slide)
            for offset in range(self.length // self.slide)
        )
        user_events = stream.filter(col("user_id").isNotNull())
        return user_events.select(
            explode(array(*window_starts)).alias("window_start"), "host", "user_id"
        )

    def count(self, items: DataFrame) -> DataFrame:
        return items.groupBy(*self.keys).agg(F.count("*").alias("users"))


class IdentityMap(StreamingAggregate):
    """Maps each previous user id to its latest new id from a stream of identifies."""

    schema = (
        "prev_user_id string, new_user_id string, identified_at timestamp, "
        "first_identified_at timestamp, links bigint"
    )
    keys = ("prev_user_id",)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            filter_id_changes(stream)
            .groupBy("prev_user_id")
            .agg(
                latest_new_id().alias("new_user_id"),
                F.max("event_time").alias("identified_at"),
                F.min("event_time").alias("first_identified_at"),
                F.count("*").alias("links"),
            )
        )


class PropertyCatalog(StreamingAggregate):
    """Profiles each event type's properties from a stream of records.

    Tracks the total, null and non-string value counts, and when each property was first and last seen.
    """

    schema = (
        "event_type string, property string, events bigint, null_values bigint, typed_values bigint, "
        "first_seen timestamp, last_seen timestamp"
    )
    keys = ("event_type", "property")

    def prepare(self, stream: DataFrame) -> DataFrame:
        properties = col("properties")
        events = filter_event_records(decode_records(stream)).withColumn(
            "properties", drop_map_keys(col("data"), schemas.EVENTS.names)
        )
        exploded_df = with_columns_evaluated_once(
            events,
            typed=non_string_valued_keys(extract_data_json(col("payload")), properties),
        ).select(
            col("data")["event_type"].alias("event_type"),
            "server_event_time",
            "typed",
            explode(properties).alias("property", "value"),
        )
        return exploded_df.groupBy(*self.keys).agg(
            F.count("*").alias("events"),
            count_if(col("value").isNull()).alias("null_values"),
            count_if(array_contains("typed", col("property"))).alias("typed_values"),
            F.min("server_event_time").alias("first_seen"),
            F.max("server_event_time").alias("last_seen"),
        )


class ErrorAlerts(StreamingDistinctCount):
    """Flags windows whose POST server errors reach the count and rate thresholds, from a gateway log stream.

    An alert is retracted when late-arriving log lines bring its window's error rate back below the threshold.
    """

    schema = "window_start timestamp, requests bigint, server_errors bigint, error_rate double"
    item_schema = "window_start timestamp, request_id string, has_failed boolean"
    keys = ("window_start",)
    length = 5 * MINUTE

    def __init__(
        self, spark: SparkSession, path: str, min_errors: int = 2, min_rate: float = 0.2
    ) -> None:
        super().__init__(spark, path)
        self.min_errors = min_errors
        self.min_rate = min_rate

    def prepare(self, stream: DataFrame) -> DataFrame:
        post_requests = parse_requests(stream).filter(col("http_method") == "POST")
        window_start = floor_time("request_time", self.length).alias("window_start")
        return post_requests.select(
            window_start, "request_id", is_server_error().alias("has_failed")
        )

    def count(self, items: DataFrame) -> DataFrame:
        error_count = col("server_errors")
        error_rate = col("error_rate")
        return (
            items.groupBy("window_start")
            .agg(
                F.count("*").alias("requests"),
                count_if("has_failed").alias("server_errors"),
            )
            .withColumn("error_rate", error_count / col("requests"))
            .withColumn(
                IS_DELETED,
                (error_count < self.min_errors) | (error_rate < self.min_rate),
            )
        )
