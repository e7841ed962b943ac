"""A Parquet table partitioned by UTC day, with appends and rewrites that are safe to interrupt and retry.

    table_generation=0/event_day=2025-05-12/   data files; each row includes its load id
    _schema/        the table schema, so readers do not need to open Parquet footers
    _loads/         one marker file per load: null while in progress, then the days it wrote to
    _journal/       load ids in commit order, so a consumer only needs to track an offset
    _generations/   the committed generations, and the earliest valid generation of each rewritten day

Appends go to the latest generation. A rewrite writes the affected days to a new generation and then
commits it atomically, so no data file is ever overwritten. Concurrent writers are not supported.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable, Collection, Iterable
from datetime import UTC, date, datetime, timedelta
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, lit
from pyspark.sql.types import DateType, IntegerType, StringType, StructField, StructType

from trailhouse.functions.expressions import quoted
from trailhouse.functions.times import EPOCH, to_micros, utc_day
from trailhouse.session import PARQUET_SETTINGS, session_settings
from trailhouse.sources.files import Location, VersionedJsonFile
from trailhouse.sources.frames import as_schema, create_empty_df
from trailhouse.sources.loads import validate_load_id

LOAD_ID = "load_id"
GENERATION = "table_generation"
EVENT_DAY = "event_day"
LAYOUT_COLUMNS = {
    LOAD_ID: StringType(),
    GENERATION: IntegerType(),
    EVENT_DAY: DateType(),
}

# Each day gets its own file anyway, so coalescing many small days into one task would only reduce parallelism.
_WRITE_SETTINGS = {
    **PARQUET_SETTINGS,
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1kb",
}


class Partition(NamedTuple):
    """A partition directory, identified by generation and day."""

    generation: int
    day: date

    @classmethod
    def parse(cls, folder: str) -> Partition:
        generation, day = (segment.partition("=")[2] for segment in folder.split("/"))
        return cls(int(generation), date.fromisoformat(day))

    @property
    def folder(self) -> str:
        return f"{GENERATION}={self.generation}/{EVENT_DAY}={self.day.isoformat()}"


class Generations(NamedTuple):
    """The committed generations, and the earliest valid generation of each rewritten day, keyed by ISO date."""

    finished: list[int]
    first_of_day: dict[str, int]

    @property
    def latest(self) -> int:
        return max(self.finished)

    def include(self, partition: Partition) -> bool:
        """Return whether a partition is active: committed and not superseded by a rewrite."""
        min_generation = self.first_of_day.get(partition.day.isoformat(), 0)
        return (
            partition.generation >= min_generation
            and partition.generation in self.finished
        )

    def after_rewrite(self, generation: int, days: Iterable[date]) -> Generations:
        """Return the state after ``generation`` has replaced the given days."""
        rewritten = {day.isoformat(): generation for day in days}
        return Generations([*self.finished, generation], self.first_of_day | rewritten)

    def days_rewritten_after(self, generation: int) -> set[date]:
        """Return the days rewritten by a generation later than ``generation``."""
        return {
            date.fromisoformat(day)
            for day, first in self.first_of_day.items()
            if first > generation
        }


class DayPartitionedTable:
    """A table partitioned by the UTC day of ``time_column`` and sorted by time within each file."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        time_column: str = "event_time",
    ) -> None:
        self.spark = spark
        self.location = Location(spark, path)
        self.time_column = time_column
        self._first_schema = as_schema(schema)
        self._schema_note = VersionedJsonFile(self.location / "_schema")
        self._generations_note = VersionedJsonFile(self.location / "_generations")
        self._loads = self.location / "_loads"
        self._journal = VersionedJsonFile(self.location / "_journal")

    def create(self) -> None:
        """Create the table if it does not exist."""
        if self._schema_note.read() is None:
            self._schema_note.write(self._first_schema.jsonValue())

    def schema(self) -> StructType:
        """Return the schema exposed to readers."""
        schema_json = self._schema_note.read()
        return StructType.fromJson(schema_json) if schema_json else self._first_schema

    def stored_schema(self) -> StructType:
        """Return the reader schema followed by the layout columns."""
        return StructType(
            [
                *self.schema(),
                *(StructField(*column) for column in LAYOUT_COLUMNS.items()),
            ]
        )

    def add_columns(self, fields: Collection[StructField]) -> None:
        """Add columns atomically. This is a metadata-only change: the new columns are null for existing rows."""
        if fields:
            self._schema_note.write(StructType([*self.schema(), *fields]).jsonValue())

    def partitions(self) -> list[Partition]:
        """Return the table's active partitions."""
        return list(filter(self._generations().include, self._all_partitions()))

    def days(self) -> list[date]:
        """Return the sorted days that contain rows."""
        return sorted({partition.day for partition in self.partitions()})

    def obsolete_folders(self) -> list[str]:
        """Return the partition directories superseded or abandoned by rewrites. No reader uses them.

        The library only deletes directories created in the current run, so the table owner must clean up the
        rest. Generations newer than the last committed one are excluded, as their rewrite may still be running.
        """
        generations = self._generations()
        return [
            (self.location / partition.folder).path
            for partition in sorted(self._all_partitions())
            if partition.generation < generations.latest
            and not generations.include(partition)
        ]

    def load_ids(self) -> list[str]:
        """Return the ids of all started loads, committed or not."""
        return self._loads.names("[a-zA-Z0-9]*")

    def days_of_load(self, load_id: str) -> list[date] | None:
        """Return the days a load wrote to, or None if the load has not been committed."""
        days = (self._loads / validate_load_id(load_id)).read_json()
        return None if days is None else [date.fromisoformat(day) for day in days]

    def has_load(self, load_id: str) -> bool:
        """Return whether a load with this id has been committed."""
        return self.days_of_load(load_id) is not None

    def loads_since(self, offset: int | None) -> tuple[list[str], int]:
        """Return the load ids committed since a journal offset (all of them if None), and the next offset.

        Delivery is at-least-once: a load may be returned by two calls, but none is missed.
        """
        if offset is None:
            offset = max(len(self._journal) - 1, 0)
            existing_ids = self.load_ids()
        else:
            existing_ids = []
        entries = self._journal.read_after(offset)
        # Only the last entry can belong to an in-progress load. An interrupted load gets a new entry on retry.
        is_pending = bool(entries) and not (entries[-1] and self.has_load(*entries[-1]))
        candidate_ids = dict.fromkeys(
            [*existing_ids, *(load_id for [load_id] in filter(None, entries))]
        )
        return (
            list(filter(self.has_load, candidate_ids)),
            offset + len(entries) - is_pending,
        )

    def days_changed_since(
        self, cursor: dict[str, Any] | None
    ) -> tuple[set[date], dict[str, Any]]:
        """Return the days appended to or rewritten since ``cursor``, and the cursor for the next call."""
        cursor = cursor or {}
        (load_ids, next_offset), generations = (
            self.loads_since(cursor.get("journal")),
            self._generations(),
        )
        days = generations.days_rewritten_after(cursor.get("generation", 0)).union(
            *map(self.days_of_load, load_ids)
        )
        return days, {"journal": next_offset, "generation": generations.latest}

    def feed(
        self, merge: Callable[[DataFrame, str], None], bookmark: VersionedJsonFile
    ) -> None:
        """Call ``merge(df, load_id)`` for each load committed since the bookmark, then advance the bookmark.

        ``merge`` must be idempotent per load id.
        """
        [offset] = bookmark.read() or [None]
        load_ids, next_offset = self.loads_since(offset)
        for load_id in load_ids:
            merge(self.read_load(load_id), load_id)
        if next_offset != offset:
            bookmark.write([next_offset])

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the given days, or all days by default, without the layout columns."""
        return self.read_stored(days).drop(*LAYOUT_COLUMNS)

    def read_stored(self, days: Iterable[date] | None = None) -> DataFrame:
        """Like ``read``, but include ``load_id`` and ``event_day``."""
        requested_days = None if days is None else set(days)
        return self._read(
            [
                part
                for part in self.partitions()
                if requested_days is None or part.day in requested_days
            ]
        )

    def read_load(self, load_id: str) -> DataFrame:
        """Read the remaining rows of a committed load, scanning only the days it wrote to."""
        df = self.read_stored(self.days_of_load(load_id) or ())
        return df.filter(col(LOAD_ID) == load_id).drop(*LAYOUT_COLUMNS)

    def read_range(self, start: datetime, end: datetime) -> DataFrame:
        """Read the rows in ``[start, end)``, listing files only for the days in that range."""
        in_range, (first_day, last_day) = self.in_period(start, end), _to_date_range(
            start, end
        )
        df = self._read(
            [part for part in self.partitions() if first_day <= part.day <= last_day]
        )
        return df.filter(in_range).drop(*LAYOUT_COLUMNS)

    def in_period(self, start: datetime | None, end: datetime | None) -> str:
        """Build a SQL predicate for stored rows in ``[start, end)`` that enables partition pruning."""
        if any(bound and bound.tzinfo is None for bound in (start, end)):
            raise ValueError("The ends of a time range need a time zone.")
        time, (first_day, last_day) = quoted(self.time_column), _to_date_range(
            start or EPOCH, end or EPOCH
        )
        predicates = [
            start
            and f"{EVENT_DAY} >= DATE '{first_day}' AND {time} >= timestamp_micros({to_micros(start - EPOCH)})",
            end
            and f"{EVENT_DAY} <= DATE '{last_day}' AND {time} < timestamp_micros({to_micros(end - EPOCH)})",
        ]
        return " AND ".join(filter(None, predicates)) or "true"

    def data_files(self) -> DataFrame:
        """List the ``path``, ``length`` and ``event_day`` of every data file without reading its contents."""
        if not (partitions := self.partitions()):
            return create_empty_df(
                self.spark, f"path string, length bigint, {EVENT_DAY} date"
            )
        return self._load(self.spark.read.format("binaryFile"), partitions).select(
            "path", "length", EVENT_DAY
        )

    def append(self, df: DataFrame, load_id: str, *, sort: bool = True) -> None:
        """Append ``df`` exactly once per load id. It may have a subset of the table's columns.

        A committed load is skipped, even if its rows have since been compacted, erased or expired.
        Retrying an interrupted load writes only the missing rows. With ``sort=False``, sorting the
        files by time is deferred to compaction.
        """
        if self.has_load(load_id):
            return
        df = self.with_layout(df, load_id)
        marker = self._loads / load_id
        days = set()
        if marker.exists():
            days.update(distinct_days(df))
            existing_df = self.read_stored(days).filter(col(LOAD_ID) == load_id)
            df = df.exceptAll(existing_df.select(*map(quoted, df.columns)))
        else:
            marker.write_json(None)
        days.update(self._write(rebalance_by_day(df), self._generations().latest, sort))
        self._journal.write([load_id])
        marker.write_json(sorted(day.isoformat() for day in days))

    def with_layout(self, df: DataFrame, load_id: str) -> DataFrame:
        """Add the ``load_id`` and ``event_day`` layout columns to ``df``."""
        return df.withColumns(
            {LOAD_ID: lit(load_id), EVENT_DAY: utc_day(self.time_column)}
        )

    def replace_days(
        self, df: DataFrame, days: Collection[date], *, rebalance: bool = True
    ) -> None:
        """Replace all rows of ``days`` with ``df``, which must have the schema returned by ``read_stored``.

        Days with no rows are dropped from the table. Replaced directories are deleted if this run created
        them, and are otherwise reported by ``obsolete_folders``. With ``rebalance=False``, the caller's
        partitioning determines which rows share a file.
        """
        if not days:
            return
        generations = self._generations()
        generation = (
            max(
                [
                    generations.latest,
                    *(partition.generation for partition in self._all_partitions()),
                ]
            )
            + 1
        )
        if unexpected_days := set(
            self._write(rebalance_by_day(df) if rebalance else df, generation)
        ).difference(days):
            raise ValueError(
                f"The new content has rows of days that are not being replaced: {sorted(unexpected_days)}"
            )
        self._generations_note.write(
            generations.after_rewrite(generation, days)._asdict()
        )
        self.remove_own_obsolete_folders()

    def remove_own_obsolete_folders(self) -> None:
        """Delete the obsolete directories created by this run."""
        for path in self.obsolete_folders():
            Location(self.spark, path).remove_if_made_in_this_run()

    def _generations(self) -> Generations:
        state = self._generations_note.read()
        return Generations(**state) if state else Generations([0], {})

    def _all_partitions(self) -> set[Partition]:
        return set(
            map(Partition.parse, self.location.names(f"{GENERATION}=*/{EVENT_DAY}=*"))
        )

    def _read(self, partitions: Collection[Partition]) -> DataFrame:
        if not partitions:
            return create_empty_df(self.spark, self.stored_schema()).drop(GENERATION)
        return self._load(
            self.spark.read.format("parquet").schema(self.stored_schema()), partitions
        )

    def _load(
        self, reader: DataFrameReader, partitions: Collection[Partition]
    ) -> DataFrame:
        # Cap partition discovery parallelism. By default, Spark starts one listing task per directory.
        parallelism = str(self.spark.sparkContext.defaultParallelism)
        paths = [
            (self.location / partition.folder).path for partition in sorted(partitions)
        ]
        with session_settings(
            self.spark,
            {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism},
        ):
            return (
                reader.option("basePath", self.location.path)
                .load(paths)
                .drop(GENERATION)
            )

    def _write(self, df: DataFrame, generation: int, sort: bool = True) -> list[date]:
        """Append one file per task and day to a generation, and return the days written."""
        self.create()
        existing_partitions = self._all_partitions()
        observation = Observation()
        df = df.observe(
            observation, collect_set(EVENT_DAY).cast("array<string>").alias("days")
        )
        if sort:
            df = df.sortWithinPartitions(EVENT_DAY, self.time_column)
        # A unique attempt id prevents this job from committing task output left by a killed job.
        writer = df.write.mode("append").option(
            "mapreduce.job.application.attempt.id", secrets.randbits(31)
        )
        with session_settings(df.sparkSession, _WRITE_SETTINGS):
            writer.partitionBy(EVENT_DAY).parquet(
                f"{self.location.path}/{GENERATION}={generation}"
            )

        days = [date.fromisoformat(day) for day in observation.get["days"]]
        for partition in {
            Partition(generation, day) for day in days
        } - existing_partitions:
            (self.location / partition.folder).note_as_made()
        return days


def rebalance_by_day(df: DataFrame) -> DataFrame:
    """Rebalance ``df`` by ``event_day``. Adaptive execution splits skewed days across multiple tasks."""
    return df.hint("rebalance", EVENT_DAY)


def distinct_days(df: DataFrame) -> list[date]:
    """Return the sorted distinct ``event_day`` values. One row per calendar day is safe to collect."""
    return sorted(row[EVENT_DAY] for row in df.select(EVENT_DAY).distinct().collect())


def _to_date_range(start: datetime, end: datetime) -> tuple[date, date]:
    return (
        start.astimezone(UTC).date(),
        (end.astimezone(UTC) - timedelta.resolution).date(),
    )
