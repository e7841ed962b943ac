"""Loader job: append stream records to the warehouse and quarantine invalid ones."""

from __future__ import annotations

import logging
from dataclasses import asdict, dataclass
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    map_keys,
    when,
)
from pyspark.sql.types import StructType

from trailhouse import schemas
from trailhouse.plans.ingest.collect import EVENT_RECORD, IDENTIFY_RECORD
from trailhouse.plans.ingest.decode import (
    UNKNOWN,
    decode_records,
    to_event_rows,
    to_identify_rows,
    is_bad,
)
from trailhouse.session import run_concurrently, staged
from trailhouse.sources.batch_log import PurgeableLog
from trailhouse.sources.files import Location
from trailhouse.sources.loads import validate_load_id, content_load_id
from trailhouse.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

QUARANTINE_SCHEMA = StructType(
    [*schemas.RECORDS, *schemas.build_schema(reason=schemas.TEXT, load_id=schemas.TEXT)]
)


@dataclass(frozen=True)
class LoadReport:
    """Record counts by outcome for one batch. The four counts sum to the batch's total record count."""

    load_id: str
    events: int
    identifies: int
    unknown: int
    quarantined: int


class Loader:
    """Loader job for one warehouse. Invalid records go to ``quarantine`` without blocking the rest."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse
        self.quarantine = PurgeableLog(
            warehouse.spark, f"{warehouse.path}/quarantine/records", QUARANTINE_SCHEMA
        )
        self._reports = Location(warehouse.spark, f"{warehouse.path}/load_reports")

    def run(self, records: DataFrame, load_id: str | None = None) -> LoadReport:
        """Load a batch of records. Rerunning the same batch is idempotent."""
        return self.store(decode_records(records), load_id or content_load_id(records))

    def store(self, decoded: DataFrame, load_id: str) -> LoadReport:
        """Write the result of ``decode_records``, staging it so that it is decoded once for all outputs."""
        with staged(drop_valid_payloads(decoded)) as batch:
            return self.store_staged(batch, load_id)

    def store_staged(self, batch: DataFrame, load_id: str) -> LoadReport:
        """Write decoded records that are already staged and so cheap to read repeatedly.

        Each output tracks the load id independently, so rerunning an interrupted load only does the missing writes.
        """
        if report := self.report(load_id):
            return report
        warehouse, (report, property_keys) = self.warehouse, _collect_batch_stats(
            batch, load_id
        )
        warehouse.create_tables()
        writes = [
            (
                report.events,
                lambda: warehouse.events.append_payloads(
                    to_event_rows(batch), load_id, property_keys
                ),
            ),
            (
                report.identifies,
                lambda: warehouse.identifies.append(to_identify_rows(batch), load_id),
            ),
            (report.quarantined, lambda: self.set_aside(batch, load_id)),
        ]
        run_concurrently(
            batch.sparkSession, *(write for row_count, write in writes if row_count)
        )
        (self._reports / load_id).write_json(asdict(report))
        logger.log(
            logging.WARNING if report.unknown or report.quarantined else logging.INFO,
            "%s",
            report,
        )
        return report

    def report(self, load_id: str) -> LoadReport | None:
        """Return the report for a load, or None if the load has not completed."""
        saved = (self._reports / validate_load_id(load_id)).read_json()
        return LoadReport(**saved) if saved else None

    def set_aside(self, decoded: DataFrame, load_id: str) -> None:
        """Quarantine the invalid records unchanged, along with their failure reason."""
        invalid = decoded.filter(is_bad()).withColumns(
            {"reason": col("verdict"), "load_id": lit(load_id)}
        )
        self.quarantine.append(invalid.hint("rebalance"), load_id)


def drop_valid_payloads(decoded: DataFrame) -> DataFrame:
    """Set the raw payload to null, except for records that will be quarantined."""
    return decoded.withColumn("payload", when(is_bad(), col("payload")))


def unknown_record_types(records: DataFrame) -> DataFrame:
    """Summarize the unknown record types that the loader drops, with counts and first and last arrival times."""
    return (
        decode_records(records)
        .filter(col("verdict") == UNKNOWN)
        .groupBy("record_type")
        .agg(
            count("*").alias("records"),
            count_distinct("partition_key").alias("partition_keys"),
            F.min("arrived_at").alias("first_arrival"),
            F.max("arrived_at").alias("last_arrival"),
        )
    )


def _collect_batch_stats(
    decoded: DataFrame, load_id: str
) -> tuple[LoadReport, list[str]]:
    """Collect a batch's record counts and event property keys in one pass. The null key holds the batch totals."""
    exploded_key, *count_exprs = _batch_stats_columns()
    exploded = decoded.select("verdict", exploded_key)
    counts_by_key = {
        key: counts
        for key, *counts in exploded.groupBy("key").agg(*count_exprs).collect()
    }
    return LoadReport(load_id, *counts_by_key.pop(None, (0, 0, 0, 0))), list(
        counts_by_key
    )


@cache
def _batch_stats_columns() -> tuple[Column, ...]:
    verdict = col("verdict")
    keys = when(
        verdict == EVENT_RECORD,
        array_except(map_keys("data"), lit(schemas.EVENTS.names)),
    )
    null_key = array(lit(None).cast("string"))
    count_exprs = [
        count_if(verdict == name) for name in (EVENT_RECORD, IDENTIFY_RECORD, UNKNOWN)
    ]
    return (
        explode(coalesce(concat(keys, null_key), null_key)).alias("key"),
        *count_exprs,
        count_if(is_bad()),
    )
