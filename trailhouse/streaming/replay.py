"""Replay a stored table through a streaming job for backfills or testing."""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, monotonically_increasing_id
from pyspark.sql.streaming import StreamingQuery

from trailhouse.functions.times import floor_div
from trailhouse.operators.joins import lookup_join
from trailhouse.operators.ordering import Ordering
from trailhouse.session import SHUFFLE_PARTITIONS, new_staging_dir, session_settings
from trailhouse.sources.datasets import stream_files
from trailhouse.sources.files import Location
from trailhouse.streaming.jobs import drain

NUM_PARTS = 3

_FILE_GLOB = "file=*/*.parquet"
_MIN_ROWS_PER_FILE = 1_000
_MAX_ROWS_PER_FILE = 100_000
_NUMBERS_PER_SLICE = 1_000_000


class Replay:
    """A table split into numbered parts that are published in order to a streaming input directory."""

    def __init__(self, df: DataFrame, files_per_part: int | None = None) -> None:
        """Stage ``df``, partitioned by its ``part`` number and its ``file`` number within each part."""
        self.spark = df.sparkSession
        staging_dir = Location(self.spark, new_staging_dir(self.spark, "replay"))
        self._waiting = staging_dir / "waiting"
        self._inbox = staging_dir / "inbox"
        self._schema = df.drop("part", "file").schema
        df.write.partitionBy("part", "file").parquet(self._waiting.path)
        self._parts = sorted(
            self._waiting.names("part=*"), key=lambda name: int(name.partition("=")[2])
        )
        file_counts = (
            self._waiting.count(f"{part}/{_FILE_GLOB}") for part in self._parts
        )
        self.files_per_part = files_per_part or max(file_counts, default=1)
        self._clock = time.time_ns() // 10**6
        self._inbox.make_folder()

    @classmethod
    def dealt(cls, df: DataFrame, num_parts: int = NUM_PARTS) -> Replay:
        """Split ``df`` into parts that overlap in time, for jobs that accept out-of-order input.

        Each task assigns large contiguous chunks of rows to parts round-robin. This avoids a shuffle, preserves
        data locality and gives every part one file per task.
        """
        chunk_size = max(
            1, df.count() // (num_parts * max(1, df.rdd.getNumPartitions()))
        )
        part = floor_div(monotonically_increasing_id(), chunk_size) % num_parts
        return cls(df.withColumns({"part": part, "file": lit(0)}))

    @classmethod
    def in_order(
        cls, df: DataFrame, sequence_col: str, rows_per_batch: int | None = None
    ) -> Replay:
        """Split ``df`` into parts ordered by a unique, increasing ``sequence_col``.

        Uses a few parts by default, or more if needed to stay within ``rows_per_batch``. Every batch has a fixed
        overhead, so leave the limit unset for jobs that do not hold the batch in memory. Each part is divided into
        files of bounded size, enough to use all cores.
        """
        rows_per_part = max(1, ceil(df.count() / NUM_PARTS))
        if rows_per_batch is not None:
            rows_per_part = max(1, min(rows_per_batch, rows_per_part))
        rows_per_core = ceil(
            rows_per_part / df.sparkSession.sparkContext.defaultParallelism
        )
        rows_per_file = min(max(rows_per_core, _MIN_ROWS_PER_FILE), _MAX_ROWS_PER_FILE)
        files_per_part = ceil(rows_per_part / rows_per_file)
        ordering = Ordering(
            [], [sequence_col], floor_div(col(sequence_col), _NUMBERS_PER_SLICE)
        )
        row_numbers = ordering.with_running_sums(df.select(sequence_col), place=lit(1))
        row_idx = col("place") - 1
        layout = {
            "part": floor_div(row_idx, rows_per_part),
            "file": floor_div(row_idx % rows_per_part, rows_per_file),
        }
        assigned_df = lookup_join(
            df, row_numbers.withColumns(layout).drop("place"), [sequence_col]
        )
        return cls(
            assigned_df.repartition(*layout).sortWithinPartitions(
                *layout, sequence_col
            ),
            files_per_part,
        )

    def deliver(self, num_deferred: int = 0) -> DataFrame:
        """Publish all but the last ``num_deferred`` parts and return a stream that reads one part per micro-batch."""
        while len(self._parts) > num_deferred:
            part, self._clock = self._parts.pop(0), self._clock + 1_000
            for name in (self._waiting / part).names(_FILE_GLOB):
                (self._waiting / part / name).set_modified(self._clock)
            (self._waiting / part).publish_as(self._inbox / part)
        return stream_files(
            self.spark,
            self._inbox.path,
            self._schema,
            files_per_batch=self.files_per_part,
        )


def replay(
    start_job: Callable[..., StreamingQuery | Sequence[StreamingQuery]],
    *sources: Replay,
) -> None:
    """Run a job over all parts of its sources, stopping and restarting it before the last part."""
    spark = sources[0].spark
    # Spark cannot adapt the number of state partitions, and each adds a fixed overhead to every batch.
    parallelism = max(
        spark.sparkContext.defaultParallelism,
        *(source.files_per_part for source in sources),
    )
    num_partitions = min(parallelism, int(spark.conf.get(SHUFFLE_PARTITIONS)))
    for num_deferred in (1, 0):
        with session_settings(spark, {SHUFFLE_PARTITIONS: str(num_partitions)}):
            queries = start_job(*(source.deliver(num_deferred) for source in sources))
        drain(*([queries] if isinstance(queries, StreamingQuery) else queries))
