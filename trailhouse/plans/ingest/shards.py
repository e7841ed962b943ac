"""A durable, file-backed, sharded record stream for consumers that need per-key ordering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when, zeroifnull
from pyspark.sql.types import IntegerType, StructType

from trailhouse import schemas
from trailhouse.functions.times import floor_div
from trailhouse.operators.joins import Lookup, lookup_join
from trailhouse.operators.ordering import Ordering
from trailhouse.plans.ingest.collect import (
    DEFAULT_SHARD_COUNT,
    get_accepted_records,
    process_requests,
    shard_number,
)
from trailhouse.session import stage_as_parquet
from trailhouse.sources.batch_log import BatchLog
from trailhouse.sources.datasets import RECORDS_PER_BATCH
from trailhouse.sources.files import Location, VersionedJsonFile
from trailhouse.sources.loads import validate_load_id, content_load_id
from trailhouse.sources.upsert_table import UpsertTable

RECORDS_PER_SEGMENT = 1_000_000

_POSITION_SCHEMA = schemas.build_schema(
    append_number=IntegerType(),
    shard=IntegerType(),
    shard_position=schemas.LONG,
    key_position=schemas.LONG,
)
SHARDED_RECORDS_SCHEMA = StructType([*schemas.RECORDS, *_POSITION_SCHEMA])
DELIVERED_RECORDS_SCHEMA = StructType(
    [*SHARDED_RECORDS_SCHEMA, *schemas.build_schema(batch_number=schemas.LONG)]
)


class ShardedStream:
    """A stream of numbered appends, each committed atomically. Positions are contiguous across appends.

    An append writes one sorted file per shard and segment of consecutive positions. This preserves shard order
    while many tasks write in parallel, even when the partition keys are heavily skewed.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.records = BatchLog(spark, f"{path}/records", SHARDED_RECORDS_SCHEMA)
        self._key_ends = UpsertTable(
            spark,
            f"{path}/keys",
            "partition_key string, key_end long",
            ["partition_key"],
        )
        self._shard_ends = VersionedJsonFile(Location(spark, f"{path}/shards"))

    def append(
        self,
        requests: DataFrame,
        load_id: str | None = None,
        shards: int = DEFAULT_SHARD_COUNT,
        segment_records: int = RECORDS_PER_SEGMENT,
    ) -> None:
        """Append the accepted requests in arrival order. Rerunning the same load is idempotent.

        Bodies are parsed once. Only ids, keys and timestamps are sorted to assign positions; payloads are joined later.
        """
        load_id = validate_load_id(load_id or content_load_id(requests))
        if self.records.load_ids(f"????????-{load_id}"):
            return
        append_ids = self.records.load_ids()
        shard_offsets = self._ends_after(append_ids, shards)
        records = stage_as_parquet(
            get_accepted_records(process_requests(requests, shards)), "records"
        )
        records = records.withColumn(
            "shard", shard_number(col("partition_key"), shards)
        )

        shard_positions = _assign_positions(records, "shard", "shard_position")
        key_positions = self._key_positions(records)
        shard_positions = shard_positions.withColumn(
            "shard_position", col("shard_position") + lit(shard_offsets)[col("shard")]
        )
        positions = shard_positions.drop("shard").join(key_positions, "sequence_number")
        partition_cols = {
            "in_shard": col("shard"),
            "segment": floor_div(col("shard_position") - 1, segment_records),
        }
        positioned = lookup_join(records, positions, ["sequence_number"]).withColumn(
            "append_number", lit(len(append_ids) + 1)
        )
        ordered = (
            positioned.withColumns(partition_cols)
            .repartition(*partition_cols)
            .sortWithinPartitions(*partition_cols, "shard_position")
        )
        self.records.append(
            ordered, f"{len(append_ids) + 1:08d}-{load_id}", list(partition_cols)
        )

    def _ends_after(self, append_ids: list[str], shards: int) -> list[int]:
        """Update the stored key and shard end offsets from the latest append, and return the shard offsets."""
        shard_offsets = self._shard_ends.read() or [0] * shards
        if len(shard_offsets) != shards:
            raise ValueError(
                f"The stream has {len(shard_offsets)} shards, not {shards}."
            )
        if append_ids:
            latest_append = self.records.read(append_ids[-1:])
            key_offsets = latest_append.groupBy("partition_key").agg(
                F.max("key_position").alias("key_end")
            )
            self._key_ends.upsert(key_offsets, append_ids[-1])
            latest_offsets = dict(
                latest_append.groupBy("shard").max("shard_position").collect()
            )
            shard_offsets = [
                latest_offsets.get(shard, offset)
                for shard, offset in enumerate(shard_offsets)
            ]
        self._shard_ends.write(shard_offsets)
        return shard_offsets

    def _key_positions(self, records: DataFrame) -> DataFrame:
        positions = _assign_positions(records, "partition_key", "key_position")
        if not self._key_ends.is_new():
            key_offsets = self._key_ends.read(
                matching=Lookup.of(records.select("partition_key").distinct())
            )
            positions = lookup_join(positions, key_offsets, ["partition_key"])
            positions = positions.withColumn(
                "key_position", col("key_position") + zeroifnull("key_end")
            )
        return positions.select("sequence_number", "key_position")


class ShardReader:
    """A consumer that keeps its own checkpoint, starting from each shard's earliest record.

    Consumed records go to ``delivered``, one file per shard and batch, where a loader can read them as a stream.
    """

    def __init__(self, spark: SparkSession, stream_path: str, path: str) -> None:
        self.delivered = BatchLog(spark, f"{path}/records", DELIVERED_RECORDS_SCHEMA)
        self._source = ShardedStream(spark, stream_path).records
        self._progress = VersionedJsonFile(Location(spark, f"{path}/progress"))

    def take(self, records_per_batch: int = RECORDS_PER_BATCH) -> None:
        """Consume each shard's unread records in order, in numbered batches. Only the last batch may be partial.

        Each delivery is atomic and named after its last append, so an interruption never loses or duplicates records.
        """
        append_ids = self._source.load_ids()
        last_delivery = self.delivered.load_ids()[-1:]
        if not (
            unread_ids := append_ids[int(last_delivery[0]) if last_delivery else 0 :]
        ):
            return
        end_offsets = (
            self.delivered.read(last_delivery)
            .groupBy("shard")
            .max("shard_position", "batch_number")
            .collect()
        )
        checkpoint = (self._progress.read() or {}) | {
            str(shard): offsets for shard, *offsets in end_offsets
        }
        self._progress.write(checkpoint)

        def get_checkpoint_value(index: int) -> Column:
            cases = (
                when(col("shard") == int(shard), offsets[index])
                for shard, offsets in checkpoint.items()
            )
            return coalesce(*cases, lit(0))

        batch_number = (
            get_checkpoint_value(1)
            + floor_div(
                col("shard_position") - get_checkpoint_value(0) - 1, records_per_batch
            )
            + 1
        )
        partition_cols = {"in_shard": col("shard"), "batch": batch_number}
        batches = self._source.read(unread_ids).withColumns(
            {"batch_number": batch_number, **partition_cols}
        )
        ordered = batches.repartition(*partition_cols).sortWithinPartitions(
            *partition_cols, "shard_position"
        )
        self.delivered.append(ordered, f"{len(append_ids):08d}", list(partition_cols))


def _assign_positions(
    records: DataFrame, group_col: str, position_col: str
) -> DataFrame:
    """Return each record's ``sequence_number``, group and one-based position in that group by arrival order."""
    arrival_order = Ordering.by_time([group_col], "arrived_at", "sequence_number")
    projected = records.select("sequence_number", "arrived_at", group_col)
    return arrival_order.with_running_sums(projected, **{position_col: lit(1)}).drop(
        "arrived_at"
    )
