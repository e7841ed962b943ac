"""Schemas for inputs and stored tables, and event type constants used by jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import (
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from trailhouse.functions.expressions import quoted

TEXT = StringType()
TIME = TimestampType()
LONG = LongType()

# Column metadata entry that stores a property's original key, exactly as it was sent.
ORIGINAL_KEY_METADATA = "key"


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


ACTIVITY = build_schema(
    seq=LONG,
    browser_id=TEXT,
    client_time=TIME,
    action=TEXT,
    url=TEXT,
    referrer=TEXT,
    user_agent=TEXT,
    cookie=TEXT,
    event_type=TEXT,
    properties=TEXT,
    new_user_id=TEXT,
)

REQUESTS = build_schema(
    request_id=LONG,
    received_at=TIME,
    method=TEXT,
    route=TEXT,
    body=TEXT,
    source_ip=TEXT,
    origin=TEXT,
)

RECORDS = build_schema(
    sequence_number=LONG,
    shard_id=TEXT,
    partition_key=TEXT,
    arrived_at=TIME,
    payload=TEXT,
)

GATEWAY_LOG = build_schema(
    request_id=TEXT,
    source_ip=TEXT,
    request_time=TEXT,
    protocol=TEXT,
    http_method=TEXT,
    resource_path=TEXT,
    route_key=TEXT,
    status=TEXT,
    response_length=TEXT,
    integration_error_message=TEXT,
)

ERASURE_REQUESTS = build_schema(erasure_id=LONG, user_id=TEXT, requested_at=TIME)

# Base columns of the events table. Any additional column is a custom property, stored as a string.
EVENTS = build_schema(
    event_time=TIME,
    event_type=TEXT,
    user_id=TEXT,
    session_id=TEXT,
    client_event_time=TIME,
    server_event_time=TIME,
    ip_address=TEXT,
    host=TEXT,
    path=TEXT,
    referrer=TEXT,
    user_agent=TEXT,
)

# Fixed schema of the identifies table (no schema evolution).
IDENTIFIES = build_schema(
    event_time=TIME,
    prev_user_id=TEXT,
    new_user_id=TEXT,
    session_id=TEXT,
    client_event_time=TIME,
    server_event_time=TIME,
    ip_address=TEXT,
    host=TEXT,
    path=TEXT,
    referrer=TEXT,
    user_agent=TEXT,
)

# Event types that browsers send automatically.
PAGEVIEW = "Pageview"
FORM_SUBMITTED = "Form Submitted"
FORM_FOCUSED = "Form Field Focused"
FORM_BLURRED = "Form Field Blurred"
FORM_EVENTS = (FORM_SUBMITTED, FORM_FOCUSED, FORM_BLURRED)

# Custom event types used by reports.
PRODUCT_ADDED = "Product Added"
CHECKOUT_STARTED = "Checkout Started"
ORDER_COMPLETED = "Order Completed"
SIGNED_UP = "Signed Up"
EXPERIMENT_VIEWED = "Experiment Viewed"
PURCHASE_STEPS = (PAGEVIEW, PRODUCT_ADDED, CHECKOUT_STARTED, ORDER_COMPLETED)


def property_columns(events: DataFrame) -> list[str]:
    """Return the names of the custom property columns in ``events``."""
    return [name for name in events.columns if name not in EVENTS.names]


def get_original_key(field: StructField) -> str:
    """Return a column's original property key, falling back to the column name."""
    return field.metadata.get(ORIGINAL_KEY_METADATA, field.name)


def get_property_columns(events: DataFrame) -> dict[str, str]:
    """Map each custom property's original key to its column name."""
    return {
        get_original_key(field): field.name
        for field in events.schema
        if field.name not in EVENTS.names
    }


def ensure_properties(events: DataFrame, *keys: str) -> DataFrame:
    """Return ``events`` with a column named after each property key, filled with null if the property is absent.

    A column whose name differs only by case holds a different property and is replaced.
    """
    columns = {get_original_key(field): field.name for field in events.schema}
    missing_keys = [key for key in keys if columns.get(key) != key]
    exprs = {
        key: col(quoted(columns[key])) if key in columns else lit(None).cast(TEXT)
        for key in missing_keys
    }
    return events.withColumns(exprs) if exprs else events
