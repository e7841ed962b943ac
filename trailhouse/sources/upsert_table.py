"""A keyed Parquet table whose upsert cost scales with the changed rows rather than the table size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import BooleanType, IntegerType, StructField, StructType

from trailhouse.operators.joins import Lookup
from trailhouse.sources.batch_log import BatchLog
from trailhouse.sources.files import Location, VersionedJsonFile
from trailhouse.sources.frames import as_schema
from trailhouse.sources.loads import validate_load_id

IS_DELETED = "is_deleted"
CHANGES_PER_SNAPSHOT = 24

_VERSION = "change_number"


class UpsertTable:
    """A merge-on-read table: a snapshot plus later change batches, resolved to the latest row per key.

    Every ``changes_per_snapshot`` upserts are compacted into a new snapshot, range-partitioned by
    ``cluster_by``. Nothing is overwritten, so an interruption leaves the table as of its last
    committed upsert. The writing job can use ``bookmark`` to track its read position in the source.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        cluster_by: str | None = None,
        changes_per_snapshot: int = CHANGES_PER_SNAPSHOT,
    ) -> None:
        self.schema = as_schema(schema)
        self.keys = list(keys)
        self._cluster_by = [cluster_by, *keys] if cluster_by else self.keys
        self._changes_per_snapshot = changes_per_snapshot
        metadata_fields = [
            StructField(IS_DELETED, BooleanType()),
            StructField(_VERSION, IntegerType()),
        ]
        self._changes = BatchLog(
            spark, f"{path}/changes", StructType([*self.schema, *metadata_fields])
        )
        self._snapshots = BatchLog(spark, f"{path}/snapshots", self.schema)
        self.bookmark = VersionedJsonFile(Location(spark, f"{path}/bookmark"))
        self._purged_changes = Location(spark, f"{path}/purged/changes")
        self._purged_before = VersionedJsonFile(
            Location(spark, f"{path}/purged/snapshot")
        )

    def is_new(self) -> bool:
        """Return True if nothing has been upserted yet."""
        return self._current() == (0, [])

    def has_load(self, load_id: str) -> bool:
        """Return whether an upsert with this load id has been committed."""
        pattern = f"{'?' * len(_format_snapshot_id(0))}-{validate_load_id(load_id)}"
        return bool(
            self._changes.load_ids(pattern) or self._purged_changes.names(pattern)
        )

    def upsert(self, changes_df: DataFrame, load_id: str) -> None:
        """Insert or replace rows, one per key, and delete those whose optional ``is_deleted`` is true.

        Repeating a committed load id is a no-op.
        """
        if self.has_load(load_id):
            return
        snapshot_number, pending_batches = self._current()
        if len(pending_batches) >= self._changes_per_snapshot:
            snapshot_number = snapshot_number + 1
            pending_batches = []
            self._write_snapshot(snapshot_number, self.read())
        if IS_DELETED not in changes_df.columns:
            changes_df = changes_df.withColumn(IS_DELETED, lit(False))
        versioned_df = changes_df.withColumn(_VERSION, lit(len(pending_batches) + 1))
        self._changes.append(
            versioned_df, f"{_format_snapshot_id(snapshot_number)}-{load_id}"
        )

    def read(
        self, where: Column | None = None, matching: Lookup | None = None
    ) -> DataFrame:
        """Return the current rows, optionally semi-joined to ``matching``, whose columns must be key columns.

        Both filters are pushed down to the stored row versions before any shuffle, so ``where`` must not change from
        true to false between successive versions of a row. Only the pending changes are deduplicated by version;
        the snapshot is just anti-joined against their keys.
        """

        def apply_filters(df: DataFrame) -> DataFrame:
            df = df if where is None else df.filter(where)
            return (
                df
                if matching is None
                else matching.join_to(df, matching.rows.columns, "left_semi")
            )

        snapshot_number, pending_batches = self._current()
        latest_df = changes_df = apply_filters(self._changes.read(pending_batches))
        if len(pending_batches) > 1:
            latest_version = F.max(_VERSION).over(Window.partitionBy(*self.keys))
            latest_df = changes_df.withColumn(
                "is_latest", col(_VERSION) == latest_version
            ).filter("is_latest")
        current_df = latest_df.filter(~col(IS_DELETED)).select(*self.schema.names)
        if not snapshot_number:
            return current_df
        join_condition = [
            col(f"folded.{key}").eqNullSafe(col(f"changed.{key}")) for key in self.keys
        ]
        snapshot_df = apply_filters(
            self._snapshots.read([_format_snapshot_id(snapshot_number)])
        ).alias("folded")
        return current_df.unionByName(
            snapshot_df.join(changes_df.alias("changed"), join_condition, "left_anti")
        )

    def purge(self, df: DataFrame) -> None:
        """Replace the table with ``df`` and mark all earlier versions obsolete. Their load ids are still recognised."""
        snapshot_number = self._current()[0] + 1
        for name in self._changes.load_ids():
            (self._purged_changes / name).write_json(None)
        self._purged_before.write([snapshot_number])
        self._write_snapshot(snapshot_number, df.select(*self.schema.names))

    def obsolete_folders(self) -> list[str]:
        """Return the folders of versions superseded by a purge."""
        [purged_before] = self._purged_before.read() or [0]
        min_retained_id = _format_snapshot_id(min(purged_before, self._current()[0]))
        logs = (self._changes, self._snapshots)
        return [
            (log.location / name).path
            for log in logs
            for name in log.load_ids()
            if name < min_retained_id
        ]

    def _write_snapshot(self, snapshot_number: int, df: DataFrame) -> None:
        """Write a clustered snapshot, retaining the previous one for in-flight readers.

        The snapshot before that is no longer needed, and is removed if this run created it.
        """
        clustered_df = df.repartitionByRange(*self._cluster_by).sortWithinPartitions(
            *self._cluster_by
        )
        self._snapshots.append(clustered_df, _format_snapshot_id(snapshot_number))
        (
            self._snapshots.location / _format_snapshot_id(snapshot_number - 2)
        ).remove_if_made_in_this_run()

    def _current(self) -> tuple[int, list[str]]:
        """Return the latest snapshot number (0 if there is none) and the ids of the change batches written since."""
        snapshot_number = max(map(int, self._snapshots.load_ids()), default=0)
        return snapshot_number, self._changes.load_ids(
            f"{_format_snapshot_id(snapshot_number)}-*"
        )


def _format_snapshot_id(snapshot_number: int) -> str:
    return f"{snapshot_number:08d}"
