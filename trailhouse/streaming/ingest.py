"""Streaming collector and loader stages, connected by a stream of record files."""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, sha2, unhex, when
from pyspark.sql.streaming import StreamingQuery

from trailhouse import schemas
from trailhouse.functions.times import MINUTE, utc_day
from trailhouse.plans.ingest.collect import (
    ACCEPTED,
    PREFLIGHT,
    Collector,
    process_requests,
)
from trailhouse.plans.ingest.decode import decode_records
from trailhouse.plans.ingest.load import Loader
from trailhouse.sources.batch_log import BatchLog
from trailhouse.sources.datasets import BYTES_PER_BATCH, stream_files
from trailhouse.sources.day_table import EVENT_DAY
from trailhouse.sources.warehouse import EVENTS, IDENTIFIES, Warehouse
from trailhouse.streaming.jobs import StreamJob, advance_state, deduplicate_stream


class CollectorStream(StreamJob):
    """Transforms a stream of requests into records and outcomes."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, f"{path}/checkpoints/collector")
        self.collector = Collector(spark, path)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return process_requests(stream, self.collector.shards)

    def apply(self, batch: DataFrame, load_id: str) -> None:
        self.collector.store(batch, load_id)


class LoaderStream(StreamJob):
    """Loads a stream of records. Properties are passed as a map, so the table schema can evolve between batches."""

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse.spark, f"{warehouse.path}/checkpoints/loader")
        self.loader = Loader(warehouse)
        warehouse.create_tables()

    def prepare(self, stream: DataFrame) -> DataFrame:
        return decode_records(stream)

    def apply(self, batch: DataFrame, load_id: str) -> None:
        self.loader.store(batch, load_id)


class RecordRelay(StreamJob):
    """Copies a stream of records, unchanged, into a folder that a loader can use as a streaming source."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, f"{path}/checkpoint")
        self.records = BatchLog(spark, f"{path}/records", schemas.RECORDS)

    def apply(self, batch: DataFrame, load_id: str) -> None:
        if self.records.has_load(load_id):
            advance_state(batch)
        else:
            self.records.append(batch, load_id)

    def read(self) -> DataFrame:
        """Return the records forwarded so far."""
        return self.records.read()


class RecordDeduplicator(RecordRelay):
    """A relay that deduplicates records by partition key and payload. Its state holds digests, not payloads."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        hashed_df = stream.withColumn("digest", unhex(sha2("payload", 256)))
        return deduplicate_stream(hashed_df, ["partition_key", "digest"]).drop("digest")


class Deployment:
    """Runs the collector and loader on one warehouse. Separate checkpoints let them stop and resume independently."""

    def __init__(
        self, warehouse: Warehouse, bytes_per_load: int = BYTES_PER_BATCH
    ) -> None:
        self.warehouse = warehouse
        self.bytes_per_load = bytes_per_load
        self.collecting = CollectorStream(warehouse.spark, warehouse.path)
        self.loading = LoaderStream(warehouse)

    def start(
        self, requests: DataFrame, interval: timedelta = MINUTE
    ) -> list[StreamingQuery]:
        """Start or resume the collector and the loader, and return their queries in that order."""
        return [
            self.collecting.start(requests, interval),
            self.loading.start(self.record_stream(), interval),
        ]

    def record_stream(self) -> DataFrame:
        """Return the collector's output records as a streaming DataFrame."""
        folder = self.collecting.collector.records.location
        folder.make_folder()
        return stream_files(
            folder.spark,
            folder.path,
            schemas.RECORDS,
            bytes_per_batch=self.bytes_per_load,
        )

    def ledger(self) -> DataFrame:
        """Return daily request and outcome counts for reconciliation, each taken from the table that stores it."""

        def select_outcomes(
            df: DataFrame, time_column: str, outcome: Column, is_request: bool = False
        ) -> DataFrame:
            return df.select(utc_day(time_column), outcome, lit(is_request)).toDF(
                EVENT_DAY, "fate", "is_request"
            )

        reason = col("reason")
        collector_outcome = when(reason == PREFLIGHT, "preflights").when(
            reason != ACCEPTED, "refused"
        )
        sources = [
            select_outcomes(
                self.collecting.collector.outcomes.read(),
                "received_at",
                collector_outcome,
                is_request=True,
            ),
            select_outcomes(
                self.loading.loader.quarantine.read(), "arrived_at", lit("quarantined")
            ),
            select_outcomes(
                self.warehouse.read_both("event_time"), "event_time", col("table_name")
            ),
        ]
        outcomes = ("preflights", "refused", "quarantined", EVENTS, IDENTIFIES)
        counts = (count_if(col("fate") == name).alias(name) for name in outcomes)
        grouped_by_day = reduce(DataFrame.union, sources).groupBy(EVENT_DAY)
        return grouped_by_day.agg(count_if("is_request").alias("requests"), *counts)
