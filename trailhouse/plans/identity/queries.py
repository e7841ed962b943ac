"""Identity resolution jobs, run with default parameters against a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trailhouse.plans.identity import links, persons
from trailhouse.plans.ingest.decode import decode_records, to_identify_rows
from trailhouse.session import new_staging_dir, stage_as_parquet
from trailhouse.sources.datasets import (
    DATASET_LOAD,
    stored_events,
    stored_identifies,
    stream_records,
)
from trailhouse.sources.warehouse import HISTORY_LOAD


def stitched_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stitch each event to the user id from its visitor's next sign-in."""
    return links.stitch_events(
        stored_events(spark, data_dir), stored_identifies(spark, data_dir)
    )


def current_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each linked user id to its current id."""
    return links.current_identity(stored_identifies(spark, data_dir))


def lost_identifies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user id changes that have no matching identify call."""
    return links.lost_identifies(
        stored_events(spark, data_dir), stored_identifies(spark, data_dir)
    )


def shared_identity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report user ids linked to unusually many others."""
    return links.shared_identity_audit(
        stored_identifies(spark, data_dir), stored_events(spark, data_dir)
    )


def identity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the mapping of linked user ids to persons."""
    return stage_as_parquet(
        persons.resolve_persons(stored_identifies(spark, data_dir)), "persons"
    )


def merge_new_identity_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the stream's identify calls into a person table built from history and return the diff."""
    table = persons.PersonTable(spark, new_staging_dir(spark, "persons"))
    table.merge(stored_identifies(spark, data_dir), HISTORY_LOAD)
    before = table.read()
    table.merge(
        to_identify_rows(decode_records(stream_records(spark, data_dir))), DATASET_LOAD
    )
    return persons.diff_person_tables(before, table.read())


def person_weekly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active and new persons per week."""
    resolved = persons.resolve_persons(stored_identifies(spark, data_dir))
    return persons.person_weekly_activity(stored_events(spark, data_dir), resolved)


def person_conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count persons who reach each purchase funnel step within a day of a page view."""
    resolved = persons.resolve_persons(stored_identifies(spark, data_dir))
    return persons.person_conversion_funnel(stored_events(spark, data_dir), resolved)
