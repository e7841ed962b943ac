"""An append-only Parquet table with exactly-once writes per load id."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from trailhouse.session import PARQUET_SETTINGS, session_settings
from trailhouse.sources.files import Location
from trailhouse.sources.frames import as_schema, create_empty_df
from trailhouse.sources.loads import validate_load_id

_PURGE = "purge."


class BatchLog:
    """A log with one directory per batch, written to a hidden staging path and committed by rename.

    Commits are atomic for both batch and streaming readers, and committed files are immutable.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str
    ) -> None:
        self.spark = spark
        self.location = Location(spark, path)
        self.schema = as_schema(schema)

    def load_ids(self, pattern: str = "*") -> list[str]:
        """Return the sorted ids of the committed batches that match a glob pattern."""
        return [name for name in self.location.names(pattern) if name[0].isalnum()]

    def has_load(self, load_id: str) -> bool:
        """Return whether a batch with this id has been committed."""
        return (self.location / validate_load_id(load_id)).exists()

    def append(
        self, df: DataFrame, load_id: str, partition_columns: Sequence[str] = ()
    ) -> None:
        """Commit ``df`` as a batch with the log's columns, unless the load id already exists.

        ``partition_columns`` names additional columns by which to partition the batch's files.
        """
        if self.has_load(load_id):
            return
        staging_dir = self.location / f"_draft-{uuid.uuid4().hex}"
        with session_settings(df.sparkSession, PARQUET_SETTINGS):
            df.select(*self.schema.names, *partition_columns).write.partitionBy(
                *partition_columns
            ).parquet(staging_dir.path)
        batch_dir = self.location / load_id
        staging_dir.publish_as(batch_dir)
        batch_dir.note_as_made()

    def read(self, load_ids: Sequence[str] | None = None) -> DataFrame:
        """Read the given batches, or all currently committed batches by default."""
        if load_ids is None:
            paths = [self.location.path] if self.location.exists() else []
        else:
            paths = [(self.location / load_id).path for load_id in load_ids]
        if not paths:
            return create_empty_df(self.spark, self.schema)
        return (
            self.spark.read.schema(self.schema)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )


class PurgeableLog(BatchLog):
    """A small log that supports deleting rows through a full rewrite. It must not be read as a stream."""

    def load_ids(self, pattern: str = "*") -> list[str]:
        replaced_ids = self._replaced()
        return [name for name in super().load_ids(pattern) if name not in replaced_ids]

    def all_load_ids(self) -> list[str]:
        """Return the sorted ids of all batches ever appended, including purged ones."""
        return sorted(
            name
            for name in self._replaced().union(super().load_ids())
            if not name.startswith(_PURGE)
        )

    def has_load(self, load_id: str) -> bool:
        return super().has_load(load_id) or load_id in self._replaced()

    def read(self, load_ids: Sequence[str] | None = None) -> DataFrame:
        return super().read(self.load_ids() if load_ids is None else load_ids)

    def purge(self, df: DataFrame) -> None:
        """Replace all batches with ``df`` as a single batch. The replaced load ids still count as committed."""
        previous_ids = sorted(self._replaced().union(super().load_ids()))
        purge_id = f"{_PURGE}{len(previous_ids):010d}"
        (self.location / "_replaced" / purge_id).write_json(previous_ids)
        self.append(df, purge_id)

    def obsolete_folders(self) -> list[str]:
        """Return the directories of batches replaced by a purge."""
        return [
            (self.location / name).path
            for name in sorted(self._replaced().intersection(super().load_ids()))
        ]

    def _replaced(self) -> set[str]:
        purge_ids = super().load_ids(f"{_PURGE}*")
        return set(
            (self.location / "_replaced" / purge_ids[-1]).read_json()
            if purge_ids
            else ()
        )
