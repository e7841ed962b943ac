"""Decode stream records into event and identify rows, or flag why they cannot be loaded.

Every transformation is a projection or a filter, so the same functions work for batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    exists,
    lit,
    map_contains_key,
    map_values,
    struct,
    transform_values,
    when,
)

from trailhouse import schemas
from trailhouse.functions.expressions import (
    let,
    literal_map,
    with_columns_evaluated_once,
)
from trailhouse.functions.json_text import (
    STRING_MAP_TYPE,
    decode_base64,
    has_escaped_numbers,
    has_overridden_members,
    keep_last_values,
    parse_object,
    parse_strict_object,
    is_json_string,
    drop_map_keys,
)
from trailhouse.functions.times import parse_iso_time
from trailhouse.plans.ingest.collect import EVENT_RECORD, IDENTIFY_RECORD
from trailhouse.sources.warehouse import EVENTS, IDENTIFIES

UNKNOWN = "unknown"
BAD_CLIENT_TIME = "bad_client_time"

# Columns added by decode_records.
DECODED_COLUMNS = (
    "record_type",
    "data",
    "server_event_time",
    "client_event_time",
    "verdict",
)


def decode_records(records: DataFrame) -> DataFrame:
    """Add each record's ``record_type``, ``data``, parsed server and client timestamps, and ``verdict``.

    The verdict is "event" or "identify" for a valid record and "unknown" for an unrecognized record type.
    Any other value is a validation error code.
    """
    parsed = with_columns_evaluated_once(
        records.withColumn("json_text", decode_base64(col("payload"))),
        envelope=_parse_envelope(),
    )
    return validate_envelopes(parsed.drop("json_text"))


def envelope_struct(
    record_type: Column, data: Column, has_type: Column | bool = True
) -> Column:
    """Build the parsed envelope struct that the loader expects."""
    return struct(
        lit(has_type).alias("has_type"), record_type.alias("type"), data.alias("data")
    )


def validate_envelopes(df: DataFrame) -> DataFrame:
    """Add the ``decode_records`` columns to rows that already have an ``envelope_struct`` in ``envelope``."""
    envelope, data = col("envelope"), col("data")
    df = df.withColumns({"record_type": envelope["type"], "data": envelope["data"]})
    df = with_columns_evaluated_once(
        df,
        **{
            key: _parse_time_field(key)
            for key in ("server_event_time", "client_event_time")
        },
    )
    verdict = (
        when(envelope.isNull(), "undecodable")
        .when(~envelope["has_type"], "no_type")
        .when(
            ~coalesce(
                col("record_type").isin(EVENT_RECORD, IDENTIFY_RECORD), lit(False)
            ),
            UNKNOWN,
        )
        .when(data.isNull(), "no_data")
        .when(col("server_event_time").isNull(), "bad_server_time")
        .when(col("client_event_time").isNull(), BAD_CLIENT_TIME)
        .otherwise(col("record_type"))
    )
    return df.withColumn("verdict", verdict).drop("envelope")


@cache
def is_bad() -> Column:
    """Return whether a decoded record should be quarantined."""
    return ~col("verdict").isin(EVENT_RECORD, IDENTIFY_RECORD, UNKNOWN)


def filter_event_records(decoded: DataFrame) -> DataFrame:
    """Return the decoded records that are valid events."""
    return decoded.filter(_has_verdict(EVENT_RECORD))


def to_event_rows(decoded: DataFrame) -> DataFrame:
    """Select each event's base columns, with its remaining keys in the ``properties`` map."""
    return filter_event_records(decoded).select(*_event_columns())


def to_identify_rows(decoded: DataFrame) -> DataFrame:
    """Convert identify records to table rows, dropping keys that are not in the table schema."""
    return decoded.filter(_has_verdict(IDENTIFY_RECORD)).select(*_identify_columns())


def extract_data_json(payload: Column) -> Column:
    """Extract a valid record's ``data`` field as a JSON string, preserving value types."""
    return let(decode_base64(payload), parse_object)["data"]


def table_name() -> Column:
    """Return a decoded record's target table name, or null if it cannot be loaded."""
    return literal_map({EVENT_RECORD: EVENTS, IDENTIFY_RECORD: IDENTIFIES})[
        col("verdict")
    ]


def table_columns(names: Sequence[str]) -> list[Column]:
    """Build a decoded record's base columns. ``event_time`` uses server time as browser clocks are unreliable."""
    server_time = col("server_event_time")
    time_columns = {
        "event_time": server_time,
        "server_event_time": server_time,
        "client_event_time": col("client_event_time"),
    }
    return [time_columns.get(name, col("data")[name]).alias(name) for name in names]


# Cached because building an expression takes many JVM calls, which a stream would repeat in every micro-batch.
@cache
def _has_verdict(verdict: str) -> Column:
    return col("verdict") == verdict


@cache
def _event_columns() -> tuple[Column, ...]:
    properties = drop_map_keys(col("data"), schemas.EVENTS.names)
    return *table_columns(schemas.EVENTS.names), properties.alias("properties")


@cache
def _identify_columns() -> tuple[Column, ...]:
    return tuple(table_columns(schemas.IDENTIFIES.names))


@cache
def _parse_time_field(key: str) -> Column:
    return parse_iso_time(col("data")[key])


@cache
def _parse_envelope() -> Column:
    """Parse ``json_text`` into a struct of ``has_type``, ``type`` and ``data``; null unless it is one JSON object.

    Well-formed envelopes take a single-parse fast path. The rest are parsed field by field to find what is missing.
    """
    json_text = col("json_text")

    def parse_well_formed(
        parsed: Column, restore_numbers: Callable[[Column], Column]
    ) -> Column:
        has_nested_duplicates = exists(
            map_values(parsed["data"]), has_overridden_members
        ).eqNullSafe(True)
        is_well_formed = (
            parsed["type"].isin(EVENT_RECORD, IDENTIFY_RECORD)
            & parsed["data"].isNotNull()
            & ~has_nested_duplicates
        )
        data = transform_values(
            keep_last_values(parsed["data"]),
            lambda _, value: when(
                has_escaped_numbers(value), restore_numbers(value)
            ).otherwise(value),
        )
        return when(is_well_formed, envelope_struct(parsed["type"], data))

    def parse_fallback(fields: Column) -> Column:
        data = when(
            ~is_json_string(json_text, lit("data"), fields["data"]),
            parse_object(fields["data"]),
        )
        return when(
            fields.isNotNull(),
            envelope_struct(fields["type"], data, map_contains_key(fields, "type")),
        )

    fast_path = parse_strict_object(
        json_text,
        f"struct<type:string,data:{STRING_MAP_TYPE}>",
        "type",
        parse_well_formed,
    )
    return coalesce(fast_path, let(parse_object(json_text), parse_fallback))
