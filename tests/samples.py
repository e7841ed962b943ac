"""Builders for individual test rows. All IDs, addresses and text in the tests are synthetic."""

from __future__ import annotations

import base64
import json
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trailhouse import schemas
from trailhouse.sources.frames import create_local_df

Row = dict[str, Any]

# Falls on a Monday.
BASE_TIME = datetime(2025, 3, 3, tzinfo=UTC)

_id_counter = count(1)


def at(**offset: float) -> datetime:
    return BASE_TIME + timedelta(**offset)


def format_iso(timestamp: datetime) -> str:
    return timestamp.isoformat(timespec="milliseconds").replace("+00:00", "Z")


def event(time: datetime = BASE_TIME, **columns: Any) -> Row:
    times = dict.fromkeys(
        ("event_time", "client_event_time", "server_event_time"), time
    )
    return {
        **times,
        "event_type": "Pageview",
        "user_id": "u",
        "session_id": "s",
        "host": "h",
        "path": "/",
        **columns,
    }


def identify(
    prev_user_id: str | None,
    new_user_id: str | None,
    time: datetime = BASE_TIME,
    **columns: Any,
) -> Row:
    times = dict.fromkeys(
        ("event_time", "client_event_time", "server_event_time"), time
    )
    return {
        **times,
        "prev_user_id": prev_user_id,
        "new_user_id": new_user_id,
        "session_id": "s",
        **columns,
    }


def action(name: str | None, time: datetime = BASE_TIME, **columns: Any) -> Row:
    url = "https://shop.test/a"
    return {
        "seq": next(_id_counter),
        "browser_id": "b",
        "client_time": time,
        "action": name,
        "url": url,
        **columns,
    }


def request(
    body: Mapping[str, Any] | str | None, route: str | None = "/track", **columns: Any
) -> Row:
    return {
        "request_id": next(_id_counter),
        "received_at": BASE_TIME,
        "method": "POST",
        "route": route,
        "body": json.dumps(body) if isinstance(body, Mapping) else body,
        "source_ip": "192.0.2.1",
        **columns,
    }


def payload_of(text: str | bytes) -> str:
    return base64.b64encode(text.encode() if isinstance(text, str) else text).decode()


def raw_record(payload: str, **columns: Any) -> Row:
    metadata = {
        "sequence_number": next(_id_counter),
        "shard_id": "shard-0",
        "partition_key": "u",
        "arrived_at": BASE_TIME,
    }
    return {**metadata, "payload": payload, **columns}


def record(
    data: Mapping[str, Any] | None = None,
    record_type: Any = "event",
    time: datetime = BASE_TIME,
) -> Row:
    fields = {
        "user_id": "u",
        "server_event_time": format_iso(time),
        "client_event_time": format_iso(time),
        **(data or {}),
    }
    return raw_record(
        payload_of(json.dumps({"type": record_type, "data": fields})), arrived_at=time
    )


def events_schema(rows: Iterable[Row]) -> StructType:
    """Return the base events schema plus a string column for each additional key in ``rows``."""
    extra_columns = dict.fromkeys(
        name for row in rows for name in row if name not in schemas.EVENTS.names
    )
    return StructType(
        [
            *schemas.EVENTS,
            *schemas.build_schema(**dict.fromkeys(extra_columns, schemas.TEXT)),
        ]
    )


def create_df(
    spark: SparkSession, rows: Iterable[Row], schema: StructType
) -> DataFrame:
    return create_local_df(
        spark, [[row.get(name) for name in schema.names] for row in rows], schema
    )


def create_events_df(spark: SparkSession, rows: list[Row]) -> DataFrame:
    return create_df(spark, rows, events_schema(rows))


def write_parquet(path: Path, rows: list[Row], schema: StructType) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), path)
    return str(path)


def data_files(folder: str) -> set[Path]:
    """Return all Parquet files under ``folder``, recursively."""
    return set(Path(folder).rglob("*.parquet"))


def read_column_from_files(folder: str, column: str) -> set[Any]:
    """Return a column's distinct values from all Parquet files under ``folder``, even files no table references."""
    return {
        value
        for file in data_files(folder)
        for value in pq.ParquetFile(file).read([column])[0].to_pylist()
    }
