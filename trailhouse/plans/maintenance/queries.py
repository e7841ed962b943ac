"""Run each maintenance job on a new warehouse built from a dataset directory."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from trailhouse.functions.expressions import quoted
from trailhouse.plans.access.queries import build_warehouse_from_tables
from trailhouse.plans.ingest.decode import decode_records
from trailhouse.plans.ingest.load import Loader
from trailhouse.plans.ingest.queries import build_warehouse_from_records
from trailhouse.plans.maintenance import erasure
from trailhouse.plans.maintenance.compaction import compact
from trailhouse.plans.maintenance.duplicates import (
    COPY_COUNT_COLUMN,
    deduplicate_events,
)
from trailhouse.plans.maintenance.history import TRACKED_PROPERTIES, PropertyHistory
from trailhouse.plans.maintenance.profiles import UserProfiles
from trailhouse.plans.maintenance.replay import QuarantineReplay
from trailhouse.plans.maintenance.retention import RetentionPolicy, apply_retention
from trailhouse.plans.maintenance.retyping import TypedEvents
from trailhouse.plans.maintenance.rollup import DailyRollup
from trailhouse.plans.maintenance.side_tables import SideTables
from trailhouse.plans.maintenance.spellings import merge_case_variants
from trailhouse.session import checkpoint_df, new_staging_dir, stage_as_parquet
from trailhouse.sources import datasets
from trailhouse.sources.datasets import DATASET_LOAD
from trailhouse.sources.day_table import EVENT_DAY, LOAD_ID
from trailhouse.sources.frames import create_local_df
from trailhouse.sources.loads import split_into_loads
from trailhouse.sources.warehouse import Warehouse


def compact_event_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact an events table built from several unsorted appends and return row and file counts per day."""
    table = Warehouse.new(spark).events
    for load_id, batch_df in split_into_loads(
        datasets.stored_events(spark, data_dir), "event_time"
    ).items():
        table.append_columns(batch_df, load_id, sort=False)
    file_counts = create_local_df(
        spark,
        [(day, *counts) for day, counts in compact(table).items()],
        f"{EVENT_DAY} date, files_before bigint, files_after bigint",
    )
    events = table.read_stored().drop(LOAD_ID)
    return (
        events.groupBy(*map(quoted, events.columns))
        .agg(count("*").alias(COPY_COUNT_COLUMN))
        .groupBy(EVENT_DAY)
        .agg(
            F.sum(COPY_COUNT_COLUMN).alias("row_count"),
            count("*").alias("distinct_rows"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
        )
        .join(file_counts, EVENT_DAY)
    )


def remove_duplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deduplicated events table and return each event with its occurrence count."""
    deduplicated = checkpoint_df(
        deduplicate_events(datasets.stored_events(spark, data_dir))
    )
    Warehouse.new(spark).import_history(deduplicated.drop(COPY_COUNT_COLUMN))
    columns = (
        "event_time",
        "event_type",
        "user_id",
        "session_id",
        "client_event_time",
        "ip_address",
        "host",
        "path",
    )
    return deduplicated.select(*columns, col(COPY_COUNT_COLUMN).alias("copies"))


def erase_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the erasure requests and return original, erased and remaining row counts per table and day."""
    return erasure.erase_users(
        build_warehouse_from_tables(spark, data_dir),
        datasets.erasure_requests(spark, data_dir),
    )


def erase_users_from_side_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the erasure requests and return the remaining quarantine, profile and person entries."""
    side_tables = SideTables(build_warehouse_from_tables(spark, data_dir))
    Loader(side_tables.warehouse).set_aside(
        decode_records(datasets.stream_records(spark, data_dir)), DATASET_LOAD
    )
    side_tables.refresh()
    erasure.erase_users(
        side_tables.warehouse, datasets.erasure_requests(spark, data_dir)
    )
    null = lit(None)
    entries = (
        side_tables.quarantine.read().select(
            lit("quarantine"), col("sequence_number").cast("string"), null, null
        ),
        side_tables.profiles.read().select(lit("profiles"), "user_id", "events", null),
        side_tables.persons.read().select(lit("persons"), "user_id", null, "person_id"),
    )
    return reduce(DataFrame.union, entries).toDF(
        "table_name", "entry", "events", "person_id"
    )


def export_user_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all rows for the users in the erasure requests and return a listing of the exported rows."""
    user_data = erasure.find_personal_data(
        datasets.erasure_requests(spark, data_dir),
        datasets.stored_events(spark, data_dir),
        datasets.stored_identifies(spark, data_dir),
    )
    events, identifies = (
        stage_as_parquet(df, name).withColumn("_table", lit(name))
        for name, df in user_data.items()
    )
    exported = events.select("_table", "event_time", "user_id", "session_id").union(
        identifies.select("_table", "event_time", "prev_user_id", "session_id")
    )
    return exported.withColumnRenamed("_table", "table_name")


def expire_old_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply 60-day row retention and 30-day IP address retention, and return the outcome per table and day."""
    return apply_retention(
        build_warehouse_from_tables(spark, data_dir), RetentionPolicy()
    )


def replay_quarantined_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stream records, replay the quarantine and return the recovered records."""
    return QuarantineReplay(build_warehouse_from_records(spark, data_dir)).run()


def upsert_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user profiles built by merging the stored events in loads with overlapping time ranges."""
    profiles = UserProfiles(spark, new_staging_dir(spark, "profiles"))
    for load_id, batch_df in split_into_loads(
        datasets.stored_events(spark, data_dir), "event_time"
    ).items():
        profiles.merge(batch_df, load_id)
    return profiles.read()


def user_property_history(
    spark: SparkSession, data_dir: str, properties: Sequence[str] = TRACKED_PROPERTIES
) -> DataFrame:
    """Return each user's property versions with event counts, built from loads with overlapping time ranges."""
    events = datasets.stored_events(spark, data_dir)
    history = PropertyHistory(spark, new_staging_dir(spark, "history"), properties)
    for load_id, batch_df in split_into_loads(events, "event_time").items():
        history.merge(batch_df, load_id)
    return history.with_event_counts(events)


def retype_property_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a typed copy of the stored events and return all its property values."""
    typed_events = TypedEvents(
        Warehouse.new(spark).import_history(datasets.stored_events(spark, data_dir))
    )
    typed_events.refresh()
    return typed_events.values("event_time", "user_id")


def merge_property_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the property columns of the stored events and stream records after merging case variants."""
    warehouse = Warehouse.new(spark).import_history(
        datasets.stored_events(spark, data_dir)
    )
    Loader(warehouse).run(datasets.stream_records(spark, data_dir), DATASET_LOAD)
    return merge_case_variants(warehouse.events.read(), Warehouse.new(spark))


def refresh_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily rollup of the stored events, refreshed after loading the stream records."""
    warehouse = Warehouse.new(spark).import_history(
        datasets.stored_events(spark, data_dir)
    )
    rollup = DailyRollup(warehouse)
    rollup.refresh()
    Loader(warehouse).run(datasets.stream_records(spark, data_dir), DATASET_LOAD)
    refreshed_days = rollup.refresh()
    return rollup.read().withColumn("refreshed", col(EVENT_DAY).isin(*refreshed_days))
