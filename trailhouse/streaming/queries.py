"""Streaming queries that replay a dataset table through each job in micro-batches, with one restart."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, get_json_object, lit, unbase64

from trailhouse import schemas
from trailhouse.session import new_staging_dir
from trailhouse.sources import datasets
from trailhouse.sources.datasets import RECORDS_PER_BATCH
from trailhouse.sources.warehouse import EVENTS, IDENTIFIES, Warehouse
from trailhouse.streaming.checkouts import AbandonedCheckouts
from trailhouse.streaming.counters import (
    ActiveUsers,
    ErrorAlerts,
    EventCounts,
    IdentityMap,
    PropertyCatalog,
)
from trailhouse.streaming.ingest import (
    CollectorStream,
    Deployment,
    LoaderStream,
    RecordRelay,
    RecordDeduplicator,
)
from trailhouse.streaming.jobs import StreamingTable
from trailhouse.streaming.pre_login import PreLoginEvents
from trailhouse.streaming.replay import Replay, replay
from trailhouse.streaming.visits import UserVisits

_POLL_INTERVAL = timedelta(milliseconds=100)


def collect_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming collector and return each request's status and output record counts."""
    job = CollectorStream(spark, new_staging_dir(spark, "collector"))
    replay(job.start, _replay_requests(spark, data_dir))
    record_type = get_json_object(unbase64("payload").cast("string"), "$.type")
    record_counts = (
        job.collector.records.read()
        .groupBy(
            col("sequence_number").alias("request_id"),
            "partition_key",
            record_type.alias("record_type"),
        )
        .agg(count("*").alias("records"))
    )
    outcomes = (
        job.collector.outcomes.read()
        .join(record_counts, "request_id", "left")
        .fillna(0, "records")
    )
    return outcomes.select(
        "request_id", "status", "records", "partition_key", "record_type"
    )


def read_record_stream(
    spark: SparkSession, data_dir: str, records_per_batch: int = RECORDS_PER_BATCH
) -> DataFrame:
    """Read all records in bounded micro-batches, starting from the oldest."""
    return _run_job(
        RecordRelay, spark, _replay_records(spark, data_dir, records_per_batch)
    )


def load_stream(
    spark: SparkSession, data_dir: str, records_per_batch: int = RECORDS_PER_BATCH
) -> DataFrame:
    """Run the streaming loader over all records, oldest first, and return the loaded events and identifies."""
    warehouse = Warehouse.new(spark)
    replay(
        LoaderStream(warehouse).start,
        _replay_records(spark, data_dir, records_per_batch),
    )
    events = warehouse.events.read()
    identifies = warehouse.identifies.read()
    loaded = events.select(
        lit(EVENTS), "event_time", "user_id", "session_id", warehouse.events.props()
    ).union(
        identifies.select(
            lit(IDENTIFIES), "event_time", "prev_user_id", "session_id", lit("")
        )
    )
    return loaded.toDF("table_name", "event_time", "user_id", "session_id", "props")


def ingest_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the collector and loader concurrently and return request outcomes per day."""
    deployment = Deployment(Warehouse.new(spark))
    replay(
        lambda requests: deployment.start(requests, _POLL_INTERVAL),
        _replay_requests(spark, data_dir),
    )
    return deployment.ledger()


def stream_drop_resent_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the record stream by partition key and payload."""
    deduplicated = _run_job(RecordDeduplicator, spark, _replay_records(spark, data_dir))
    return deduplicated.select(
        "partition_key", "payload", "sequence_number", "arrived_at"
    )


def stream_property_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the properties seen for each event type in the record stream."""
    return _run_job(PropertyCatalog, spark, _replay_records(spark, data_dir))


def stream_error_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five-minute windows with at least two failed POSTs and a POST failure rate of at least 20%."""
    return _run_job(
        ErrorAlerts, spark, Replay.dealt(datasets.gateway_log(spark, data_dir))
    )


def stream_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per hour and event type."""
    return _run_job(EventCounts, spark, _events(spark, data_dir, "event_type"))


def stream_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active users per host in 30-minute windows that slide every 10 minutes."""
    return _run_job(ActiveUsers, spark, _events(spark, data_dir, "host", "user_id"))


def stream_user_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events into visits, splitting on inactivity gaps longer than 30 minutes."""
    return _run_job(
        UserVisits, spark, _events(spark, data_dir, "event_type", "user_id")
    )


def stream_abandoned_checkouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return checkouts that were not followed by an order within an hour."""
    return _run_job(
        AbandonedCheckouts,
        spark,
        _events(spark, data_dir, "event_type", "user_id", "session_id"),
    )


def stream_identity_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each previous user ID to its latest new user ID."""
    return _run_job(IdentityMap, spark, _replay_identifies(spark, data_dir))


def stream_pre_login_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each sign-in to the visitor's events from the preceding 30 minutes."""
    job = PreLoginEvents(spark, new_staging_dir(spark, "live"))
    replay(
        lambda events, identifies: job.start(job.merged(events, identifies)),
        _events(spark, data_dir, "event_type", "user_id", "session_id", "path"),
        _replay_identifies(spark, data_dir),
    )
    return job.read()


def _run_job(
    job_type: type[StreamingTable | RecordRelay], spark: SparkSession, source: Replay
) -> DataFrame:
    job = job_type(spark, new_staging_dir(spark, "live"))
    replay(job.start, source)
    return job.read()


def _replay_requests(spark: SparkSession, data_dir: str) -> Replay:
    return Replay.dealt(datasets.api_requests(spark, data_dir))


def _replay_records(
    spark: SparkSession, data_dir: str, records_per_batch: int | None = None
) -> Replay:
    records = datasets.read_files(
        spark, f"{data_dir}/stream_records.parquet", schemas.RECORDS
    )
    return Replay.in_order(records, "sequence_number", records_per_batch)


def _events(spark: SparkSession, data_dir: str, *columns: str) -> Replay:
    return Replay.dealt(
        datasets.stored_events(spark, data_dir).select("event_time", *columns)
    )


def _replay_identifies(spark: SparkSession, data_dir: str) -> Replay:
    identifies = datasets.stored_identifies(spark, data_dir)
    return Replay.dealt(
        identifies.select("event_time", "prev_user_id", "new_user_id", "session_id")
    )
