"""Readers for raw inputs and datasets. A dataset is a directory with one ``<table>.parquet`` per table."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from trailhouse import schemas

# Load id for a full load of a dataset table.
DATASET_LOAD = "dataset"

BYTES_PER_BATCH = 2**30
RECORDS_PER_BATCH = 9_999
ROWS_PER_TASK = 100_000


def read_files(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Recursively read all Parquet files at a path with an explicit schema."""
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(path)


def repartition_for_parsing(df: DataFrame, min_partitions: int = 1) -> DataFrame:
    """Repartition a scan before parsing, to the larger of the default parallelism and ``min_partitions``.

    Compressed JSON is far more expensive to parse than its size suggests. A scan that already has more than
    half the target number of partitions is returned unchanged.
    """
    num_partitions = max(
        min_partitions, df.sparkSession.sparkContext.defaultParallelism
    )
    return (
        df.repartition(num_partitions)
        if 2 * df.rdd.getNumPartitions() <= num_partitions
        else df
    )


def repartition_by_row_count(df: DataFrame) -> DataFrame:
    """Apply ``repartition_for_parsing`` with a partition per ``ROWS_PER_TASK`` rows. ``df`` should be cheap to count.

    Spark sizes splits by compressed bytes, so one split can hold millions of rows, and gigabytes once parsed.
    """
    return repartition_for_parsing(df, ceil(df.count() / ROWS_PER_TASK))


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    *,
    files_per_batch: int | None = None,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream the Parquet files under a path, oldest first, in size-limited micro-batches.

    Each micro-batch is limited by ``files_per_batch`` if given, and otherwise by ``bytes_per_batch``.
    """
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": bytes_per_batch}
    )
    return (
        spark.readStream.schema(schema)
        .options(recursiveFileLookup=True, **rate_limit)
        .parquet(path)
    )


def browser_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read browser activity, the input to capture."""
    return read_files(spark, f"{data_dir}/browser_activity.parquet", schemas.ACTIVITY)


def api_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read logged HTTP requests, the input to the collector."""
    return repartition_by_row_count(
        read_files(spark, f"{data_dir}/api_requests.parquet", schemas.REQUESTS)
    )


def stream_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read pending stream records, the input to the loader."""
    return repartition_by_row_count(
        read_files(spark, f"{data_dir}/stream_records.parquet", schemas.RECORDS)
    )


def stored_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read an export of the events table, merging schemas because its property columns are not known in advance."""
    return spark.read.option("mergeSchema", True).parquet(
        f"{data_dir}/stored_events.parquet"
    )


def stored_identifies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read an export of the identifies table."""
    return read_files(
        spark, f"{data_dir}/stored_identifies.parquet", schemas.IDENTIFIES
    )


def gateway_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the HTTP gateway's access log, with all columns as strings."""
    return read_files(spark, f"{data_dir}/gateway_log.parquet", schemas.GATEWAY_LOG)


def erasure_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read requests to delete a user's data."""
    return read_files(
        spark, f"{data_dir}/erasure_requests.parquet", schemas.ERASURE_REQUESTS
    )


def legacy_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a legacy tracker's export, with ``event_id``, ``ts``, ``user_id``, ``event_type`` and ``props``."""
    return spark.read.parquet(f"{data_dir}/events.parquet")
