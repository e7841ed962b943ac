"""Run the health reports on a dataset directory with their default parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trailhouse.plans.operations import clocks, gateway, intake, traffic
from trailhouse.session import new_staging_dir
from trailhouse.sources.datasets import (
    DATASET_LOAD,
    api_requests,
    gateway_log,
    stored_events,
    stored_identifies,
    stream_records,
)


def gateway_hourly_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the access log into a typed table, and report traffic and failures per hour and endpoint."""
    log = gateway.GatewayLog(spark, new_staging_dir(spark, "gateway"))
    log.load(gateway_log(spark, data_dir), DATASET_LOAD)
    return gateway.hourly_health(log.requests.read())


def reconcile_gateway_with_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile accepted requests with stored rows for each hour."""
    return gateway.reconcile(
        gateway_log(spark, data_dir),
        stored_events(spark, data_dir),
        stored_identifies(spark, data_dir),
    )


def traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each host's hourly traffic with the same hour of day over the previous two weeks."""
    return traffic.traffic_anomalies(stored_events(spark, data_dir))


def shard_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the volume, peak minute and hottest partition key per shard and day."""
    return traffic.shard_load(stream_records(spark, data_dir))


def address_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IP addresses that sent 30 or more events within 60 seconds."""
    return traffic.address_bursts(stored_events(spark, data_dir))


def clock_skew_by_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sessions with more than one minute of clock skew."""
    return clocks.clock_skew_by_session(stored_events(spark, data_dir))


def correct_client_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all events, correcting client timestamps where clock skew exceeds one minute."""
    return clocks.correct_client_times(stored_events(spark, data_dir))


def origin_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count collector requests and host mismatches per origin."""
    return intake.origin_audit(api_requests(spark, data_dir))


def late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late-arriving records and their maximum lateness for each event day."""
    return intake.late_records(stream_records(spark, data_dir))


def approx_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily percentiles of client-to-server delay."""
    return clocks.delay_percentiles(stored_events(spark, data_dir))
