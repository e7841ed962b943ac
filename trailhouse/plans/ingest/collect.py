"""Collector job: validate logged HTTP requests and wrap the accepted ones as records for the loader.

Every transformation is a projection or a filter, so there is no shuffle and the same functions work for
batch and streaming DataFrames.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    map_concat,
    map_contains_key,
    pmod,
    when,
    xxhash64,
)

from trailhouse import schemas
from trailhouse.functions.expressions import literal_map, with_columns_evaluated_once
from trailhouse.functions.json_text import (
    encode_base64,
    parse_object,
    set_json_fields,
    string_map,
    is_json_string,
    drop_map_keys,
)
from trailhouse.functions.times import format_iso_time
from trailhouse.session import staged
from trailhouse.sources.batch_log import BatchLog
from trailhouse.sources.loads import content_load_id

TRACK_ROUTE = "/track"
IDENTIFY_ROUTE = "/identify"
EVENT_RECORD = "event"
IDENTIFY_RECORD = "identify"
DEFAULT_SHARD_COUNT = 8

ACCEPTED = "accepted"
PREFLIGHT = "preflight"

# HTTP response status and message for each reason code.
RESPONSES = {
    ACCEPTED: (200, "Ok"),
    PREFLIGHT: (200, None),
    "bad_method": (400, "Bad Request"),
    "bad_route": (400, "Bad Request"),
    "bad_body": (400, "Bad Request"),
    "no_body": (500, None),
    "no_key": (500, None),
    "bad_key": (500, "Kinesis error"),
}

OUTCOMES_SCHEMA = "request_id bigint, received_at timestamp, status int, message string, reason string"


class Collector:
    """Collector job that writes ``records`` for the loader and ``outcomes`` for all requests."""

    def __init__(
        self, spark: SparkSession, path: str, shards: int = DEFAULT_SHARD_COUNT
    ) -> None:
        self.records = BatchLog(spark, f"{path}/records", schemas.RECORDS)
        self.outcomes = BatchLog(spark, f"{path}/outcomes", OUTCOMES_SCHEMA)
        self.shards = shards

    def run(self, requests: DataFrame, load_id: str | None = None) -> str:
        """Process a batch of requests and return its load id. Rerunning the same batch is idempotent."""
        load_id = load_id or content_load_id(requests)
        self.store(process_requests(requests, self.shards), load_id)
        return load_id

    def store(self, processed: DataFrame, load_id: str) -> None:
        """Write both outputs from the result of ``process_requests``, parsing each body once.

        Records are written first so that a request is never logged as accepted without its record.
        """
        with staged(processed) as batch:
            self.records.append(get_accepted_records(batch), load_id)
            self.outcomes.append(batch, load_id)


def process_requests(
    requests: DataFrame, shards: int = DEFAULT_SHARD_COUNT
) -> DataFrame:
    """Return each request's outcome and record columns. The record columns only apply to accepted requests."""
    return validate_requests(requests).select(*outcome_columns(shards))


def outcome_columns(shards: int) -> list[Column]:
    """Build the ``process_requests`` columns for validated requests. The request id is the sequence number."""
    reason = col("reason")
    partition_key = col("partition_key")
    statuses = literal_map({name: status for name, (status, _) in RESPONSES.items()})
    messages = literal_map({name: message for name, (_, message) in RESPONSES.items()})
    return [
        col("request_id"),
        col("received_at"),
        statuses[reason].alias("status"),
        messages[reason].alias("message"),
        reason,
        col("request_id").alias("sequence_number"),
        concat(lit("shard-"), shard_number(partition_key, shards).cast("string")).alias(
            "shard_id"
        ),
        partition_key,
        col("received_at").alias("arrived_at"),
        when(is_accepted(), encode_base64(envelope())).alias("payload"),
    ]


def get_accepted_records(processed: DataFrame) -> DataFrame:
    """Return the records for accepted requests."""
    return processed.filter(is_accepted()).select(*schemas.RECORDS.names)


def is_accepted() -> Column:
    """Return whether a validated request was accepted and so produces a record."""
    return col("reason") == ACCEPTED


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add the parsed body ``fields``, the response ``reason`` and, if accepted, the ``partition_key``.

    An identify is keyed by the previous user id so that it is ordered after the events sent with that id.
    """
    fields, reason, partition_key = _validation_columns()
    validated = with_columns_evaluated_once(
        with_columns_evaluated_once(requests, fields=fields), reason=reason
    )
    return validated.withColumn("partition_key", when(is_accepted(), partition_key))


@cache
def _validation_columns() -> tuple[Column, Column, Column]:
    """Build the expressions for a request's parsed fields, reason code and partition key."""
    body, fields = col("body"), col("fields")
    key_field = when(col("route") == TRACK_ROUTE, "user_id").otherwise("prev_user_id")
    key = fields[key_field]
    body_reason = (
        when(body.isNull(), "no_body")
        .when(fields.isNull(), "bad_body")
        .when(~map_contains_key(fields, key_field), "no_key")
        .when(~is_json_string(body, key_field, key) | (key == ""), "bad_key")
        .otherwise(ACCEPTED)
    )
    return (
        when(routing_verdict().isNull(), parse_object(body)),
        coalesce(routing_verdict(), body_reason),
        key,
    )


@cache
def routing_verdict() -> Column:
    """Return the reason code determined by method and route alone, or null for a POST to a known route."""
    method = col("method")
    is_known_route = coalesce(
        col("route").isin(TRACK_ROUTE, IDENTIFY_ROUTE), lit(False)
    )
    return (
        when(method == "OPTIONS", PREFLIGHT)
        .when(~method.eqNullSafe("POST"), "bad_method")
        .when(~is_known_route, "bad_route")
    )


def record_type() -> Column:
    """Return the record type for a request to a known route."""
    return when(col("route") == TRACK_ROUTE, EVENT_RECORD).otherwise(IDENTIFY_RECORD)


def server_fields() -> dict[str, Column]:
    """Return the body fields set by the server, which override any client-supplied values.

    The timestamp is the logged request time, not the processing time, so a replay produces the same record.
    """
    return {
        "server_event_time": format_iso_time("received_at"),
        "ip_address": col("source_ip"),
    }


def enriched_fields() -> Column:
    """Merge a validated body's parsed fields with the server fields to form the record's data."""
    overrides = server_fields()
    return map_concat(string_map(**overrides), drop_map_keys(col("fields"), overrides))


@cache
def envelope() -> Column:
    """Build the JSON envelope string for an accepted request's record."""
    data = set_json_fields(col("body"), col("fields"), **server_fields())
    return concat(lit('{"type":"'), record_type(), lit('","data":'), data, lit("}"))


def shard_number(partition_key: Column, shards: int) -> Column:
    """Hash a partition key to its zero-based shard number."""
    return pmod(xxhash64(partition_key), lit(shards)).cast("int")
