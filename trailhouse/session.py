"""Spark session setup, the shared staging directory, and helpers for running actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from trailhouse.sources.files import Location

CHECKPOINT_DIR = "spark.checkpoint.dir"
STAGE_IN_FILES = "spark.trailhouse.stageInFiles"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
MAX_CONCURRENT_ACTIONS = 8

# Spark's default timestamp encoding has no min/max statistics, which prevents data skipping on time filters.
PARQUET_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    **PARQUET_SETTINGS,
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Job results do not depend on these settings."""
    builder = SparkSession.builder.appName("trailhouse").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    current = {key: spark.conf.get(key, None) for key in settings}
    to_restore = {
        key: value for key, value in current.items() if value != settings[key]
    }
    for key in to_restore:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key, value in to_restore.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may go without the setting; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"Set {CHECKPOINT_DIR} to a folder that all executors share."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="trailhouse-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def new_staging_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique staging path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_df(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``rows`` and compute aggregate metrics in the same pass."""
    observation = Observation()
    checkpointed_df = checkpoint_df(
        rows.observe(observation, *(expr.alias(name) for name, expr in metrics.items()))
    )
    return checkpointed_df, observation.get


def stage_as_parquet(rows: DataFrame, prefix: str) -> DataFrame:
    """Write ``rows`` as Parquet to a new staging directory and read them back."""
    spark = rows.sparkSession
    path = new_staging_dir(spark, prefix)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` and unpersist on exit. Partitions lost with an executor are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Stage a parsed batch for reuse across the actions in a ``with`` block.

    The batch is cached on the executors by default. For backfills too large for executor disks, set
    ``spark.trailhouse.stageInFiles`` to write it to the shared directory instead and delete it on exit.
    """
    spark = rows.sparkSession
    if spark.conf.get(STAGE_IN_FILES, "false").lower() != "true":
        with cached(rows):
            yield rows
        return
    staging_dir = Location(spark, new_staging_dir(spark, "batch"))
    staging_dir.note_as_made()
    try:
        rows.write.parquet(staging_dir.path)
        yield spark.read.schema(rows.schema).parquet(staging_dir.path)
    finally:
        staging_dir.remove_if_made_in_this_run()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    All actions finish before any failure is raised, so no write is left running in the background.
    """
    with session_settings(spark, PARQUET_SETTINGS), ThreadPoolExecutor(
        MAX_CONCURRENT_ACTIONS
    ) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
