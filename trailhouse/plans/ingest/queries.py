"""Run the ingestion jobs on a dataset directory. Each writes to a new staging directory and reads its output back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    from_json,
    lit,
    unbase64,
    when,
)

from trailhouse.functions.expressions import with_columns_evaluated_once
from trailhouse.functions.json_text import (
    STRING_MAP_TYPE,
    format_key_value_pairs,
    drop_map_keys,
)
from trailhouse.plans.ingest.capture import Capture, get_rejected_activity
from trailhouse.plans.ingest.collect import (
    IDENTIFY_ROUTE,
    DEFAULT_SHARD_COUNT,
    TRACK_ROUTE,
    Collector,
    process_requests,
)
from trailhouse.plans.ingest.columns import column_usage, preview_new_columns
from trailhouse.plans.ingest.decode import decode_records
from trailhouse.plans.ingest.end_to_end import backfill_activity, ingest_requests
from trailhouse.plans.ingest.legacy import LEGACY_ID, import_legacy
from trailhouse.plans.ingest.load import Loader, unknown_record_types
from trailhouse.plans.ingest.shards import ShardedStream, ShardReader
from trailhouse.session import new_staging_dir
from trailhouse.sources import datasets
from trailhouse.sources.datasets import DATASET_LOAD, RECORDS_PER_BATCH
from trailhouse.sources.day_table import EVENT_DAY
from trailhouse.sources.loads import split_into_loads
from trailhouse.sources.warehouse import EVENTS, IDENTIFIES, Warehouse


def capture_track_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the /track calls captured from the activity log, with generated ids replaced by null."""
    body = col("body")
    output_keys = ("host", "path", "referrer", "user_agent")
    standard_keys = (
        "event_type",
        "user_id",
        "session_id",
        "client_event_time",
        *output_keys,
    )
    return _captured_calls(spark, data_dir, TRACK_ROUTE).select(
        "seq",
        body["event_type"].alias("event_type"),
        _null_if_generated("user_id", "user_source"),
        _null_if_generated("session_id", "session_source"),
        *(body[key].alias(key) for key in output_keys),
        format_key_value_pairs(drop_map_keys(body, standard_keys)).alias("props"),
    )


def capture_identify_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the /identify calls captured from the activity log, with generated ids replaced by null."""
    body = col("body")
    return _captured_calls(spark, data_dir, IDENTIFY_ROUTE).select(
        "seq",
        _null_if_generated("prev_user_id", "user_source"),
        body["new_user_id"].alias("new_user_id"),
        _null_if_generated("session_id", "session_source"),
        *(body[key].alias(key) for key in ("client_event_time", "host", "path")),
    )


def reject_reserved_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the custom events that the capture job quarantines for using a reserved property name."""
    quarantine = Capture(spark, new_staging_dir(spark, "capture")).refused
    quarantine.append(
        get_rejected_activity(datasets.browser_activity(spark, data_dir)), DATASET_LOAD
    )
    return quarantine.read().select(
        "seq", "browser_id", "event_type", "reserved_keys", "properties"
    )


def collect_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records written by the collector, with the type and server fields parsed from each payload."""
    collector = Collector(spark, new_staging_dir(spark, "collector"))
    collector.run(datasets.api_requests(spark, data_dir), DATASET_LOAD)
    envelope_schema = (
        "type string, data struct<server_event_time:string, ip_address:string>"
    )
    envelope = from_json(unbase64("payload").cast("string"), envelope_schema)
    return with_columns_evaluated_once(
        collector.records.read(), envelope=envelope
    ).select(
        col("sequence_number").alias("request_id"),
        "partition_key",
        col("envelope.type").alias("record_type"),
        "envelope.data.*",
        "payload",
    )


def request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the collector's status, message and reason for every request."""
    outcomes = Collector(spark, new_staging_dir(spark, "collector")).outcomes
    outcomes.append(
        process_requests(datasets.api_requests(spark, data_dir)), DATASET_LOAD
    )
    return outcomes.read().drop("received_at")


def publish_records(
    spark: SparkSession, data_dir: str, shards: int = DEFAULT_SHARD_COUNT
) -> DataFrame:
    """Publish accepted requests to a sharded stream and return each record's shard and positions."""
    stream = ShardedStream(spark, new_staging_dir(spark, "shards"))
    stream.append(datasets.api_requests(spark, data_dir), DATASET_LOAD, shards)
    return stream.records.read().select(
        col("sequence_number").alias("request_id"),
        "partition_key",
        "shard",
        "shard_position",
        "key_position",
    )


def relay_record_stream(
    spark: SparkSession,
    data_dir: str,
    shards: int = DEFAULT_SHARD_COUNT,
    records_per_batch: int = RECORDS_PER_BATCH,
) -> DataFrame:
    """Append requests in loads with overlapping time ranges and return the records delivered to a consumer."""
    base_dir = new_staging_dir(spark, "shards")
    stream = ShardedStream(spark, f"{base_dir}/stream")
    reader = ShardReader(spark, f"{base_dir}/stream", f"{base_dir}/read")
    for load_id, requests in split_into_loads(
        datasets.api_requests(spark, data_dir), "request_id"
    ).items():
        stream.append(requests, load_id, shards)
        reader.take(records_per_batch)
    output_columns = (
        "partition_key",
        "append_number",
        "shard",
        "shard_position",
        "batch_number",
    )
    return reader.delivered.read().select(
        col("sequence_number").alias("request_id"), *output_columns
    )


def load_event_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stream records into a new warehouse and return the events table."""
    events = build_warehouse_from_records(spark, data_dir).events
    return events.fold_properties(events.read())


def load_identify_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stream records into a new warehouse and return the identifies table."""
    return build_warehouse_from_records(spark, data_dir).identifies.read()


def quarantine_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stream records that the loader quarantines, each with its reason."""
    loader = Loader(Warehouse.new(spark))
    loader.set_aside(
        decode_records(datasets.stream_records(spark, data_dir)), DATASET_LOAD
    )
    return loader.quarantine.read().select(
        "sequence_number", "partition_key", "reason", "payload"
    )


def count_unknown_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records of each unknown type that the loader drops."""
    return unknown_record_types(datasets.stream_records(spark, data_dir))


def discover_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns that the stream records would add to the stored events."""
    existing_columns = datasets.stored_events(spark, data_dir).columns
    return preview_new_columns(
        datasets.stream_records(spark, data_dir), existing_columns
    )


def append_records_to_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the stream records to the stored history and return column usage for the events table."""
    history = datasets.stored_events(spark, data_dir)
    warehouse = Warehouse.new(spark).import_history(
        history, datasets.stored_identifies(spark, data_dir)
    )
    Loader(warehouse).run(datasets.stream_records(spark, data_dir), DATASET_LOAD)
    is_new = ~col("column_name").isin(history.columns)
    return column_usage(warehouse.events.read()).select(
        "column_name", is_new.alias("is_new"), "filled_rows", "null_rows", "first_time"
    )


def ingest_requests_to_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the logged requests and query the events via SQL, with properties collapsed into ``props``."""
    warehouse = build_warehouse_from_requests(spark, data_dir)
    return warehouse.events.fold_properties(warehouse.sql("SELECT * FROM events"))


def select_all_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the logged requests and query the events via SQL: base columns, then one column per property."""
    return build_warehouse_from_requests(spark, data_dir).sql("SELECT * FROM events")


def backfill_activity_to_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill from the activity log, then count rows, users and sessions per table, day and event type."""
    warehouse = Warehouse.new(spark)
    backfill_activity(
        datasets.browser_activity(spark, data_dir), warehouse, DATASET_LOAD
    )
    events = warehouse.events.read_stored().select(
        lit(EVENTS).alias("table_name"),
        EVENT_DAY,
        "event_type",
        "user_id",
        "session_id",
    )
    identifies = warehouse.identifies.read_stored().select(
        lit(IDENTIFIES), EVENT_DAY, lit(None), "prev_user_id", "session_id"
    )
    return (
        events.union(identifies)
        .groupBy("table_name", EVENT_DAY, "event_type")
        .agg(
            count("*").alias("row_count"),
            count_distinct("user_id").alias("users"),
            count_distinct("session_id").alias("sessions"),
        )
    )


def import_legacy_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import a legacy tracker's export into a new warehouse and return the events table."""
    warehouse = Warehouse.new(spark)
    import_legacy(datasets.legacy_events(spark, data_dir), warehouse, DATASET_LOAD)
    events = warehouse.events
    return events.read().select(
        LEGACY_ID,
        "event_time",
        "event_type",
        "user_id",
        events.props(leave_out=[LEGACY_ID]).alias("props"),
    )


def build_warehouse_from_records(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a warehouse and load the dataset's stream records into it."""
    warehouse = Warehouse.new(spark)
    Loader(warehouse).run(datasets.stream_records(spark, data_dir), DATASET_LOAD)
    return warehouse


def build_warehouse_from_requests(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a warehouse and ingest the dataset's logged requests into it."""
    warehouse = Warehouse.new(spark)
    ingest_requests(datasets.api_requests(spark, data_dir), warehouse, DATASET_LOAD)
    return warehouse


def _captured_calls(spark: SparkSession, data_dir: str, route: str) -> DataFrame:
    capture = Capture(spark, new_staging_dir(spark, "capture"))
    capture.run(datasets.browser_activity(spark, data_dir), DATASET_LOAD)
    calls = capture.calls.read().filter(col("route") == route)
    return calls.withColumns(
        {"seq": col("request_id"), "body": from_json("body", STRING_MAP_TYPE)}
    )


def _null_if_generated(key: str, source_col: str) -> Column:
    return when(col(source_col) != "minted", col("body")[key]).alias(key)
