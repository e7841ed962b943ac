"""Base classes and helpers for streaming jobs: storage, checkpointing and exactly-once batch writes."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set
from pyspark.sql.streaming import StreamingQuery

from trailhouse.functions.times import MILLISECOND, utc_day
from trailhouse.operators import kernels
from trailhouse.operators.joins import lookup_join
from trailhouse.session import (
    PARQUET_SETTINGS,
    checkpoint_with_metrics,
    session_settings,
)
from trailhouse.sources.day_table import LOAD_ID, DayPartitionedTable
from trailhouse.sources.files import Location
from trailhouse.sources.upsert_table import UpsertTable

# State never expires, so keep it on disk and upload only its changelog after each batch.
STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress reports would cost an extra lookup on every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    **PARQUET_SETTINGS,
}


class StreamJob(ABC):
    """A streaming query that writes each batch under a load id, so replays after a restart are idempotent."""

    output_mode: ClassVar[str] = "append"

    def __init__(self, spark: SparkSession, checkpoint: str) -> None:
        self.checkpoint = Location(spark, checkpoint)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame, load_id: str) -> None:
        """Write one prepared batch. Must be idempotent, as it may be retried with the same batch and load id."""

    def start(
        self, stream: DataFrame, interval: timedelta | None = None
    ) -> StreamingQuery:
        """Start or resume the job, triggering every ``interval``. Without one, process the available data and stop."""
        writer = self.prepare(stream).writeStream.outputMode(self.output_mode)
        if interval is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(
                processingTime=f"{interval // MILLISECOND} milliseconds"
            )
        with session_settings(stream.sparkSession, STREAM_SETTINGS):
            return writer.foreachBatch(self._on_batch).start(
                checkpointLocation=self.checkpoint.path
            )

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Batch ids restart at 0 with a new checkpoint, so the load id also includes the checkpoint's query id.
        query_id = (self.checkpoint / "metadata").read_json()["id"]
        self.apply(batch, f"{query_id}-{batch_id:010d}")


class StreamingTable(StreamJob):
    """A streaming job that maintains one keyed result table."""

    schema: ClassVar[str]
    keys: ClassVar[Sequence[str]]
    cluster_by: ClassVar[str | None] = None

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, f"{path}/checkpoint")
        self.table = UpsertTable(
            spark, f"{path}/table", self.schema, self.keys, self.cluster_by
        )

    def read(self) -> DataFrame:
        """Return the result as of the last committed batch."""
        return self.table.read()


class StreamingAggregate(StreamingTable):
    """A table maintained by a streaming aggregation, whose changed groups are upserted after each batch."""

    output_mode = "update"

    def apply(self, batch: DataFrame, load_id: str) -> None:
        if self.table.has_load(load_id):
            advance_state(batch)
        else:
            self.table.upsert(batch, load_id)


class StreamingDistinctCount(StreamingTable):
    """A table of distinct counts per window that stays exact with duplicate and late-arriving items.

    Items are stored in a day-partitioned table rather than executor state, and a batch reads only the partitions
    it affects. ``prepare`` must return items matching ``item_schema``, including ``window_start``.
    """

    item_schema: ClassVar[str]

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self._items = DayPartitionedTable(
            spark, f"{path}/items", self.item_schema, "window_start"
        )

    @abstractmethod
    def count(self, items: DataFrame) -> DataFrame:
        """Aggregate all distinct items of the affected windows into result rows."""

    def apply(self, batch: DataFrame, load_id: str) -> None:
        if not self._items.has_load(load_id):
            days = collect_set(utc_day("window_start")).cast("array<string>")
            items, metrics = checkpoint_with_metrics(batch.distinct(), days=days)
            stored_df = self._items.read_stored(
                map(date.fromisoformat, metrics["days"])
            ).filter(col(LOAD_ID) != load_id)
            self._items.append(
                items.subtract(stored_df.select(*items.columns)), load_id
            )
        if changed_days := self._items.days_of_load(load_id):
            changed_windows = (
                self._items.read_load(load_id).select("window_start").distinct()
            )
            items = lookup_join(
                self._items.read(changed_days),
                changed_windows,
                ["window_start"],
                "left_semi",
            )
            self.table.upsert(self.count(items), load_id)


def advance_state(batch: DataFrame) -> None:
    """Run a replayed, already written batch into the noop sink; Spark commits state only if the batch executes."""
    batch.write.format("noop").mode("append").save()


def deduplicate_within_batches(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate rows by key within each Arrow batch, without a shuffle.

    Streaming deduplication has no map-side step, so every row of a hot key would otherwise go to one task.
    """
    return stream.mapInArrow(
        partial(kernels.first_of_each_key, keys=list(keys)), stream.schema
    )


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by key for the lifetime of its checkpoint."""
    return deduplicate_within_batches(stream, keys).dropDuplicates(list(keys))


def drain(*queries: StreamingQuery) -> None:
    """Process all available input for each query in order, then stop them all."""
    try:
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
