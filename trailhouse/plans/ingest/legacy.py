"""Import a legacy tracker's history into the events table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    create_map,
    lit,
    map_concat,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import TimestampNTZType

from trailhouse import schemas
from trailhouse.functions.json_text import (
    STRING_MAP_TYPE,
    parse_object,
    string_map,
    drop_map_keys,
)
from trailhouse.functions.times import MILLISECOND, floor_time
from trailhouse.session import run_concurrently, staged
from trailhouse.sources.batch_log import BatchLog
from trailhouse.sources.datasets import repartition_by_row_count
from trailhouse.sources.loads import content_load_id
from trailhouse.sources.warehouse import Warehouse

LEGACY_ID = "legacy_event_id"
LEGACY_PAGEVIEW = "view"


def legacy_quarantine(warehouse: Warehouse) -> BatchLog:
    """Return the quarantine log of exported rows missing a timestamp or user id, stored as JSON strings."""
    return BatchLog(
        warehouse.spark,
        f"{warehouse.path}/quarantine/legacy",
        "reason string, raw string",
    )


def import_legacy(
    export: DataFrame, warehouse: Warehouse, load_id: str | None = None
) -> str:
    """Append a legacy export and return its load id. Reimporting the same export is idempotent.

    The export has ``event_id``, ``ts``, ``user_id``, ``event_type`` and ``props`` (a JSON object). Each
    event keeps its original id in the ``legacy_event_id`` property.
    """
    load_id = load_id or f"legacy-{content_load_id(export)}"
    warehouse.create_tables()
    warehouse.events.widen([LEGACY_ID])
    reason = when(col("ts").isNull(), "no_time").when(
        col("user_id").isNull(), "no_user"
    )
    rejected = export.filter(reason.isNotNull()).select(
        reason.alias("reason"), to_json(struct("*")).alias("raw")
    )
    with staged(
        _to_events(repartition_by_row_count(export).filter(reason.isNull()))
    ) as events:
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.events.append_payloads(events, load_id),
            lambda: legacy_quarantine(warehouse).append(rejected, load_id),
        )
    return load_id


def _to_events(export: DataFrame) -> DataFrame:
    timestamp = col("ts")
    if isinstance(export.schema["ts"].dataType, TimestampNTZType):
        timestamp = concat(timestamp.cast("string"), lit("Z")).cast("timestamp")
    event_type = col("event_type")
    mapped_cols = {
        **dict.fromkeys(
            ("event_time", "client_event_time", "server_event_time"),
            floor_time(timestamp, MILLISECOND),
        ),
        "event_type": when(event_type == LEGACY_PAGEVIEW, schemas.PAGEVIEW).otherwise(
            event_type
        ),
        "user_id": col("user_id"),
    }
    legacy_properties = coalesce(
        parse_object(col("props")), create_map().cast(STRING_MAP_TYPE)
    )
    properties = map_concat(
        string_map(**{LEGACY_ID: col("event_id").cast("string")}),
        drop_map_keys(legacy_properties, [LEGACY_ID, *schemas.EVENTS.names]),
    )
    base_cols = (
        mapped_cols.get(field.name, lit(None)).cast(field.dataType).alias(field.name)
        for field in schemas.EVENTS
    )
    return export.select(*base_cols, properties.alias("properties"))
