"""Run individual capture, collector and loader steps on a dataset directory.

Use these to inspect intermediate results when a row is not ingested as expected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, explode

from trailhouse import schemas
from trailhouse.functions.json_text import format_key_value_pairs
from trailhouse.functions.times import utc_day
from trailhouse.plans.ingest import capture, collect, decode
from trailhouse.plans.ingest.load import Loader
from trailhouse.plans.ingest.queries import build_warehouse_from_records
from trailhouse.sources import datasets
from trailhouse.sources.datasets import DATASET_LOAD
from trailhouse.sources.day_table import EVENT_DAY
from trailhouse.sources.frames import create_local_df
from trailhouse.sources.warehouse import Warehouse


def assign_visitor_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user ID and session ID of each logged action, with the source of each ID."""
    activity = capture.with_visitor_ids(datasets.browser_activity(spark, data_dir))
    return activity.select(
        "seq", "browser_id", "user_id", "user_source", "session_id", "session_source"
    )


def apply_current_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actions whose user ID was set by an identify call in the same browser."""
    activity = capture.with_visitor_ids(datasets.browser_activity(spark, data_dir))
    return activity.filter(col("user_source") == "identify").select(
        "seq", "browser_id", "action", "user_id"
    )


def page_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the client timestamp, host and path sent with each action."""
    activity = capture.with_page_context(datasets.browser_activity(spark, data_dir))
    return activity.select("seq", "client_event_time", "host", "path")


def stringify_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per custom event and property, with the value serialized as it is sent."""
    activity = capture.with_properties(datasets.browser_activity(spark, data_dir))
    return activity.select(
        "seq", explode("property_values").alias("property", "property_value")
    )


def derive_pageviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive page view events from page loads and in-page navigation."""
    return _automatic_events(spark, data_dir, [schemas.PAGEVIEW]).select(
        "seq", "action", "host", "path", "referrer"
    )


def derive_form_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive form events from submit, focus and blur actions. The events contain no form data."""
    return _automatic_events(spark, data_dir, schemas.FORM_EVENTS).select(
        "seq", "event_type", "host", "path"
    )


def build_track_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the JSON body of each /track request."""
    return _call_bodies(spark, data_dir, collect.TRACK_ROUTE)


def build_identifies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the JSON body of each /identify request."""
    return _call_bodies(spark, data_dir, collect.IDENTIFY_ROUTE)


def route_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record type each request is routed to, or the reason it is not routed."""
    routed_to = coalesce(collect.routing_verdict(), collect.record_type())
    return datasets.api_requests(spark, data_dir).select(
        "request_id", "method", "route", routed_to.alias("routed_to")
    )


def parse_event_body(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each routed request's body is a JSON object, along with its non-null fields."""
    routed = datasets.api_requests(spark, data_dir).filter(
        collect.routing_verdict().isNull()
    )
    fields = col("fields")
    return collect.validate_requests(routed).select(
        "request_id",
        fields.isNotNull().alias("is_object"),
        format_key_value_pairs(fields).alias("members"),
    )


def enrich_server_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-null fields of each accepted body after setting the server timestamp and IP address."""
    validated = collect.validate_requests(datasets.api_requests(spark, data_dir))
    members = format_key_value_pairs(collect.enriched_fields())
    return validated.filter(collect.is_accepted()).select(
        "request_id", members.alias("members")
    )


def track_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the partition key and JSON envelope of each accepted /track request."""
    return _envelopes(spark, data_dir, collect.TRACK_ROUTE)


def identify_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the partition key and JSON envelope of each accepted /identify request."""
    return _envelopes(spark, data_dir, collect.IDENTIFY_ROUTE)


def decode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stream record's type, validation result and non-null payload fields."""
    members = format_key_value_pairs(col("data")).alias("members")
    return _read_decoded_records(spark, data_dir).select(
        "sequence_number", "record_type", "verdict", members
    )


def split_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per shard and ``verdict``: loadable record type, unknown type or rejection reason."""
    return (
        _read_decoded_records(spark, data_dir)
        .groupBy("shard_id", "verdict")
        .agg(count("*").alias("records"))
    )


def normalize_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw and parsed server and client timestamps for records with a payload. Invalid values parse to null."""
    data = col("data")
    return (
        _read_decoded_records(spark, data_dir)
        .filter(data.isNotNull())
        .select(
            "sequence_number",
            data["server_event_time"].alias("sent_server_time"),
            "server_event_time",
            data["client_event_time"].alias("sent_client_time"),
            "client_event_time",
        )
    )


def assign_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event time, partition date and client-reported time of each loadable record."""
    loadable = _read_decoded_records(spark, data_dir).filter(
        decode.table_name().isNotNull()
    )
    time_columns = decode.table_columns(["event_time", "client_event_time"])
    event_times = loadable.select(
        decode.table_name().alias("table_name"), *time_columns
    )
    return event_times.withColumn(EVENT_DAY, utc_day("event_time"))


def evolve_events_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evolve the events schema to fit the stream records and return each property's column, flagging new ones."""
    table = Warehouse.new(spark).events
    existing_columns = table.widen(
        schemas.property_columns(datasets.stored_events(spark, data_dir))
    )
    table.conform(decode.to_event_rows(_read_decoded_records(spark, data_dir)))
    columns = [
        (key, name, key not in existing_columns)
        for key, name in table.property_columns().items()
    ]
    return create_local_df(
        spark, columns, "property string, column_name string, is_new boolean"
    )


def conform_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform event records to the wide table schema, combining the property columns into ``props``."""
    table = Warehouse.new(spark).events
    return table.fold_properties(
        table.conform(decode.to_event_rows(_read_decoded_records(spark, data_dir)))
    )


def conform_identifies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform identify records to the identifies table schema."""
    return decode.to_identify_rows(_read_decoded_records(spark, data_dir))


def ensure_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the tables of a warehouse that contains only identifies, and return row counts per table."""
    warehouse = Warehouse.new(spark)
    warehouse.identifies.append(
        datasets.stored_identifies(spark, data_dir), DATASET_LOAD
    )
    warehouse.create_tables()
    queries = (
        f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}"
        for name in warehouse.tables
    )
    return warehouse.sql(" UNION ALL ".join(queries))


def partition_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stream records and return the row count and time range of each day partition."""
    return (
        build_warehouse_from_records(spark, data_dir)
        .read_both(EVENT_DAY, "event_time")
        .groupBy("table_name", EVENT_DAY)
        .agg(
            count("*").alias("row_count"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
        )
    )


def append_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stream records twice with the same load ID and return row and session counts per table."""
    warehouse = build_warehouse_from_records(spark, data_dir)
    Loader(warehouse).run(datasets.stream_records(spark, data_dir), DATASET_LOAD)
    df = warehouse.read_both("session_id")
    return df.groupBy("table_name").agg(
        count("*").alias("row_count"), count_distinct("session_id").alias("sessions")
    )


def _automatic_events(
    spark: SparkSession, data_dir: str, event_types: Sequence[str]
) -> DataFrame:
    activity = datasets.browser_activity(spark, data_dir).withColumn(
        "event_type", capture.automatic_event_type()
    )
    return capture.with_page_context(
        activity.filter(col("event_type").isin(*event_types))
    )


def _call_bodies(spark: SparkSession, data_dir: str, route: str) -> DataFrame:
    requests = capture.build_capture_requests(
        datasets.browser_activity(spark, data_dir)
    )
    return requests.filter(col("route") == route).select(
        col("request_id").alias("seq"), "body"
    )


def _envelopes(spark: SparkSession, data_dir: str, route: str) -> DataFrame:
    validated = collect.validate_requests(
        datasets.api_requests(spark, data_dir).filter(col("route") == route)
    )
    accepted = validated.filter(collect.is_accepted())
    return accepted.select(
        "request_id", "partition_key", collect.envelope().alias("envelope")
    )


def _read_decoded_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode.decode_records(datasets.stream_records(spark, data_dir))
