"""Rebuild a warehouse from a deployment's JSON Lines logs.

The supported formats are gateway proxy events, delivered stream batches and gateway access logs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    from_json,
    lit,
    timestamp_millis,
    when,
    xxhash64,
)

from trailhouse import schemas
from trailhouse.functions.expressions import with_columns_evaluated_once
from trailhouse.functions.json_text import is_object
from trailhouse.plans.ingest.end_to_end import ingest_requests
from trailhouse.plans.ingest.load import Loader, LoadReport
from trailhouse.plans.operations.gateway import GatewayLog
from trailhouse.sources.batch_log import BatchLog
from trailhouse.sources.datasets import repartition_for_parsing
from trailhouse.sources.loads import content_load_id
from trailhouse.sources.warehouse import Warehouse

_REQUEST_SCHEMA = (
    "httpMethod string, path string, body string, headers struct<origin: string>, "
    "requestContext struct<requestId: string, requestTimeEpoch: string, identity: struct<sourceIp: string>>"
)
_BATCH_SCHEMA = "Records array<struct<kinesis: struct<sequenceNumber: string, partitionKey: string, data: string>>>"


def ingest_json_logs(
    requests_path: str, batches_path: str, access_log_path: str, warehouse: Warehouse
) -> list[LoadReport]:
    """Load the logs at the three paths and return the load reports for the requests and the records.

    Lines that are not a single JSON object go to ``line_quarantine``. Reloading the same files is idempotent.
    """
    log_schema = ", ".join(
        f"{to_camel_case(name)} string" for name in schemas.GATEWAY_LOG.names
    )
    lines, load_id = _read_lines(warehouse, "access-log", access_log_path, log_schema)
    GatewayLog(warehouse.spark, warehouse.path).load(
        lines.toDF(*schemas.GATEWAY_LOG.names), load_id
    )

    lines, load_id = _read_lines(warehouse, "requests", requests_path, _REQUEST_SCHEMA)
    requests_report = ingest_requests(
        repartition_for_parsing(_to_requests(lines)), warehouse, load_id
    )
    lines, load_id = _read_lines(warehouse, "records", batches_path, _BATCH_SCHEMA)
    return [
        requests_report,
        Loader(warehouse).run(repartition_for_parsing(_to_records(lines)), load_id),
    ]


def line_quarantine(warehouse: Warehouse) -> BatchLog:
    """Return the quarantine log of malformed lines, with their ``raw`` text and source file ``kind``."""
    return BatchLog(
        warehouse.spark, f"{warehouse.path}/quarantine/lines", "kind string, raw string"
    )


def to_camel_case(name: str) -> str:
    """Convert a snake_case column name to the camelCase used in the access log."""
    first, *rest = name.split("_")
    return first + "".join(map(str.capitalize, rest))


def _read_lines(
    warehouse: Warehouse, kind: str, path: str, schema: str
) -> tuple[DataFrame, str]:
    """Return the parsed fields of the valid lines and a load id. Malformed lines are quarantined."""
    lines = warehouse.spark.read.text(path, recursiveFileLookup=True).toDF("raw")
    load_id = f"{kind}-{content_load_id(lines)}"
    validated = with_columns_evaluated_once(lines, is_good=is_object(col("raw")))
    line_quarantine(warehouse).append(
        validated.filter(~col("is_good")).withColumn("kind", lit(kind)), load_id
    )
    return (
        with_columns_evaluated_once(
            validated.filter("is_good"), line=from_json("raw", schema)
        ).select("line.*"),
        load_id,
    )


def _to_requests(lines: DataFrame) -> DataFrame:
    context = col("requestContext")
    millis = when(
        context["requestTimeEpoch"].rlike(r"\A-?\d{1,15}\z"),
        context["requestTimeEpoch"],
    ).cast("long")
    return lines.select(
        _to_numeric_id(context["requestId"]).alias("request_id"),
        timestamp_millis(millis).alias("received_at"),
        col("httpMethod").alias("method"),
        col("path").alias("route"),
        "body",
        context["identity"]["sourceIp"].alias("source_ip"),
        "headers.origin",
    )


def _to_records(lines: DataFrame) -> DataFrame:
    return lines.select(explode("Records.kinesis").alias("record")).select(
        _to_numeric_id(col("record.sequenceNumber")).alias("sequence_number"),
        lit(None).cast("string").alias("shard_id"),
        col("record.partitionKey").alias("partition_key"),
        lit(None).cast("timestamp").alias("arrived_at"),
        col("record.data").alias("payload"),
    )


def _to_numeric_id(identifier: Column) -> Column:
    """Cast an id to bigint, falling back to its hash if the cast fails."""
    return coalesce(identifier.try_cast("long"), xxhash64(identifier))
