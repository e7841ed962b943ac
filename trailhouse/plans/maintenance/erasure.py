"""Handle data subject requests to export or erase personal data."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from trailhouse.functions.expressions import quoted
from trailhouse.operators.joins import Lookup
from trailhouse.plans.ingest.decode import decode_records
from trailhouse.plans.maintenance.side_tables import SideTables, obsolete_folders
from trailhouse.session import run_concurrently
from trailhouse.sources.batch_log import PurgeableLog
from trailhouse.sources.day_table import EVENT_DAY, DayPartitionedTable
from trailhouse.sources.files import Location, VersionedJsonFile
from trailhouse.sources.frames import create_local_df
from trailhouse.sources.warehouse import EVENTS, IDENTIFIES, Warehouse

logger = logging.getLogger(__name__)

_ERASE_FLAG_COLUMN = "_erase"
_RECORDS = "records"
_PAYLOAD_ID_FIELDS = ("user_id", "prev_user_id", "new_user_id", "session_id")

# Adds the ``_erase`` flag column to a DataFrame.
ErasureMarker = Callable[[DataFrame], DataFrame]

# Maps each ISO date to (rows before erasure, rows erased).
DayCounts = dict[str, tuple[int, int]]


def erase_users(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Erase the users in ``requests.user_id`` from a warehouse and return daily row counts for events and identifies.

    Session activity that precedes a sign-in with a requested ID is also erased. Only affected partitions
    are rewritten. Side tables and events are processed first, because the identifies are needed to find
    those sessions. An interrupted run is therefore safe to retry, and the retry reports the full erasure.

    Replaced files are deleted if this run created them. Files from earlier runs are dropped from the tables
    but remain on disk until their owner deletes ``side_tables.obsolete_folders(warehouse)``.
    """
    markers = _build_erasure_markers(requests, warehouse.identifies.read())
    _erase_from_side_tables(SideTables(warehouse), requests.select("user_id"), markers)
    del markers[_RECORDS]
    counts = run_concurrently(
        warehouse.spark,
        *(
            partial(_count, warehouse.tables[name], mark)
            for name, mark in markers.items()
        ),
    )
    pending_counts = dict(zip(markers, counts))
    state_file = VersionedJsonFile(
        Location(warehouse.spark, f"{warehouse.path}/_erasure")
    )
    saved_counts = state_file.read() or {}
    totals = {
        name: _merge_interrupted_run_counts(
            pending_counts[name], saved_counts.get(name, {})
        )
        for name in markers
    }
    state_file.write(totals)

    for name, mark in markers.items():
        table = warehouse.tables[name]
        days = [
            date.fromisoformat(day)
            for day, (_, rows_to_erase) in pending_counts[name].items()
            if rows_to_erase
        ]
        if days:
            table.replace_days(
                mark(table.read_stored(days))
                .filter(~col(_ERASE_FLAG_COLUMN))
                .drop(_ERASE_FLAG_COLUMN),
                days,
            )
        table.remove_own_obsolete_folders()
    state_file.write({})
    if remaining := obsolete_folders(warehouse):
        logger.warning(
            "The erasure is complete once %d obsolete folders of earlier runs are removed.",
            len(remaining),
        )
    return _build_erasure_report(warehouse, totals)


def find_personal_data(
    requests: DataFrame, events: DataFrame, identifies: DataFrame
) -> dict[str, DataFrame]:
    """Return exactly the rows that erasing the requested IDs would remove, with all columns, keyed by table name."""
    markers = _build_erasure_markers(requests, identifies)
    return {
        name: markers[name](df)
        .filter(_ERASE_FLAG_COLUMN)
        .select(*map(quoted, df.columns))
        for name, df in ((EVENTS, events), (IDENTIFIES, identifies))
    }


def _build_erasure_markers(
    requests: DataFrame, identifies: DataFrame
) -> dict[str, ErasureMarker]:
    """Build the functions that flag rows for erasure in the record logs and each table, in rewrite order."""
    requested = Lookup.of(
        requests.filter(col("user_id") != "")
        .select("user_id", lit(True).alias("hit"))
        .distinct()
    )
    sign_ins = requested.renamed("new_user_id", "hit").join_to(
        identifies, ["new_user_id"], "inner"
    )
    pre_sign_in_ids = Lookup.of(
        sign_ins.select("session_id", "prev_user_id", "hit").distinct()
    )

    def with_erase_flag(
        df: DataFrame, lookups: list[tuple[Lookup, list[str]]]
    ) -> DataFrame:
        df = df.withColumn(_ERASE_FLAG_COLUMN, lit(False))
        for lookup, join_keys in lookups:
            df = lookup.renamed(*join_keys, "_hit").join_to(df, join_keys)
            df = df.withColumn(
                _ERASE_FLAG_COLUMN, coalesce("_hit", _ERASE_FLAG_COLUMN)
            ).drop("_hit")
        return df

    event_lookups = [
        (requested, ["user_id"]),
        (pre_sign_in_ids, ["session_id", "user_id"]),
    ]
    identify_lookups = [(requested, ["prev_user_id"]), (requested, ["new_user_id"])]
    return {
        _RECORDS: partial(
            with_erase_flag,
            lookups=[(requested, ["partition_key"]), *event_lookups, *identify_lookups],
        ),
        EVENTS: partial(with_erase_flag, lookups=event_lookups),
        IDENTIFIES: partial(with_erase_flag, lookups=identify_lookups),
    }


def _erase_from_side_tables(
    side_tables: SideTables, user_ids: DataFrame, markers: dict[str, ErasureMarker]
) -> None:
    """Purge flagged records and rebuild the affected profiles and persons from the remaining rows.

    The requested ``user_ids`` are also matched directly, because summaries persist after their source rows expire.
    """
    side_tables.replay.finish_stopped_run()
    if not (side_tables.profiles.table.is_new() and side_tables.persons.table.is_new()):
        side_tables.refresh()

    def read_with_flag(name: str) -> DataFrame:
        return markers[name](side_tables.warehouse.tables[name].read())

    def purge_records(log: PurgeableLog) -> None:
        payload_ids = (col("data")[key].alias(key) for key in _PAYLOAD_ID_FIELDS)
        records = markers[_RECORDS](
            decode_records(log.read()).select(*log.schema.names, *payload_ids)
        )
        if not records.filter(_ERASE_FLAG_COLUMN).isEmpty():
            log.purge(records.filter(~col(_ERASE_FLAG_COLUMN)))

    def purge_profiles() -> None:
        users = Lookup.of(
            read_with_flag(EVENTS)
            .filter(_ERASE_FLAG_COLUMN)
            .select("user_id")
            .union(user_ids)
            .distinct()
        )
        if users.size_in_bytes:
            side_tables.profiles.rebuild(
                users, read_with_flag(EVENTS).filter(~col(_ERASE_FLAG_COLUMN))
            )

    def purge_persons() -> None:
        unlinked_ids = Lookup.of(
            user_ids.union(
                read_with_flag(IDENTIFIES)
                .filter(_ERASE_FLAG_COLUMN)
                .select("prev_user_id")
            ).distinct()
        )
        persons = Lookup.of(
            side_tables.persons.table.read(matching=unlinked_ids)
            .select("person_id")
            .distinct()
        )
        if persons.size_in_bytes:
            side_tables.persons.rebuild(
                persons, read_with_flag(IDENTIFIES).filter(~col(_ERASE_FLAG_COLUMN))
            )

    summaries = (
        (side_tables.profiles.table, purge_profiles),
        (side_tables.persons.table, purge_persons),
    )
    run_concurrently(
        side_tables.warehouse.spark,
        *(
            partial(purge_records, log)
            for log in side_tables.record_logs
            if log.load_ids()
        ),
        *(purge for table, purge in summaries if not table.is_new()),
    )
    for folder in side_tables.obsolete_folders():
        Location(side_tables.warehouse.spark, folder).remove_if_made_in_this_run()


def _count(table: DayPartitionedTable, mark: ErasureMarker) -> DayCounts:
    id_columns = [
        name
        for name in table.schema().names
        if name in ("user_id", "prev_user_id", "new_user_id")
    ]
    flagged = mark(
        table.read_stored().select(EVENT_DAY, "event_time", "session_id", *id_columns)
    )
    daily_counts = flagged.groupBy(EVENT_DAY).agg(
        count("*"), count_if(_ERASE_FLAG_COLUMN)
    )
    return {
        day.isoformat(): (row_count, rows_to_erase)
        for day, row_count, rows_to_erase in daily_counts.collect()
    }


def _merge_interrupted_run_counts(
    pending_counts: DayCounts, saved_counts: DayCounts
) -> DayCounts:
    """Return the pending counts plus the rows already erased by an interrupted run."""
    totals = dict(pending_counts)
    for day, (_, planned_count) in saved_counts.items():
        row_count, rows_to_erase = pending_counts.get(day, (0, 0))
        if (already_erased := planned_count - rows_to_erase) > 0:
            totals[day] = (row_count + already_erased, rows_to_erase + already_erased)
    return totals


def _build_erasure_report(
    warehouse: Warehouse, totals: dict[str, DayCounts]
) -> DataFrame:
    totals_df = create_local_df(
        warehouse.spark,
        [
            (name, date.fromisoformat(day), *counts)
            for name, by_day in totals.items()
            for day, counts in by_day.items()
        ],
        f"table_name string, {EVENT_DAY} date, rows_before bigint, rows_erased bigint",
    )
    counts_after = (
        warehouse.read_both(EVENT_DAY)
        .groupBy("table_name", EVENT_DAY)
        .agg(count("*").alias("rows_after"))
    )
    return totals_df.join(counts_after, ["table_name", EVENT_DAY], "left").fillna(
        0, "rows_after"
    )
