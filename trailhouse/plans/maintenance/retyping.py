"""Maintain a copy of the events table with each property cast to its inferred type."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    create_map,
    inline,
    lit,
    map_filter,
    struct,
    try_element_at,
    when,
)
from pyspark.sql.types import BooleanType, DecimalType, MapType, StructField, StructType

from trailhouse import schemas
from trailhouse.functions.expressions import quoted
from trailhouse.functions.json_text import STRING_MAP_TYPE
from trailhouse.plans.analytics.properties import INTEGER_PATTERN, profile_properties
from trailhouse.sources.day_table import EVENT_DAY, LOAD_ID
from trailhouse.sources.files import VersionedJsonFile
from trailhouse.sources.warehouse import Warehouse

TYPED_EVENTS = "typed_events"
# Map of values that could not be cast to their property's type. The name cannot collide with a property column.
CAST_FAILURES_COLUMN = "_misfits"

TYPES = {
    "boolean": BooleanType(),
    "integer": schemas.LONG,
    "decimal": DecimalType(38, 18),
    "string": schemas.TEXT,
}

# Match strings that each type can represent without rounding. A plain cast also accepts values like "yes" and "1e3".
_TYPE_PATTERNS = {
    "boolean": r"\A(?:true|false)\z",
    "integer": INTEGER_PATTERN,
    "decimal": r"\A-?\d+(?:\.\d{1,18}0*)?\z",
}
_TYPE_NAME = "type"


class TypedEvents:
    """The ``typed_events`` table of a warehouse. A property's type is inferred when first seen and never changes."""

    def __init__(self, warehouse: Warehouse) -> None:
        initial_schema = StructType(
            [
                *schemas.EVENTS,
                StructField(CAST_FAILURES_COLUMN, MapType(schemas.TEXT, schemas.TEXT)),
            ]
        )
        self.events = warehouse.events
        self.table = warehouse.derived_table(TYPED_EVENTS, initial_schema, "event_time")
        self._covered = VersionedJsonFile(self.table.location / "_covered")

    def refresh(self) -> None:
        """Infer types for new properties and rebuild partitions appended to or rewritten since the last refresh."""
        self._add_new_columns()
        changed_days, position = self.events.days_changed_since(self._covered.read())
        if not changed_days:
            return
        typed_columns, failure_entries = [], []
        for field in self._property_fields():
            raw_value = col(quoted(field.name))
            pattern = _TYPE_PATTERNS.get(field.metadata[_TYPE_NAME])
            typed_value = (
                when(raw_value.rlike(pattern), raw_value.try_cast(field.dataType))
                if pattern
                else raw_value
            )
            typed_columns.append(typed_value.alias(field.name))
            if pattern:
                failure_entries += [
                    lit(schemas.get_original_key(field)),
                    when(typed_value.isNull(), raw_value),
                ]
        failures = map_filter(
            create_map(*failure_entries).cast(STRING_MAP_TYPE),
            lambda _, value: value.isNotNull(),
        ).alias(CAST_FAILURES_COLUMN)
        df = self.events.read_stored(changed_days).select(
            *schemas.EVENTS.names, failures, *typed_columns, LOAD_ID, EVENT_DAY
        )
        self.table.replace_days(df, changed_days)
        self._covered.write(position)

    def values(self, *columns: str) -> DataFrame:
        """Unpivot to one row per event and non-null ``property``.

        Each value appears in the column for its type, or in ``text_value`` if it could not be cast.
        """
        value_columns = {type_name: f"{type_name}_value" for type_name in TYPES} | {
            "string": "text_value"
        }

        def build_property_struct(
            key: str | None, property_type: str | None, value: Column
        ) -> Column:
            values = {
                "string": try_element_at(CAST_FAILURES_COLUMN, lit(key)),
                property_type: value,
            }
            value_fields = (
                values.get(type_name, lit(None)).cast(TYPES[type_name]).alias(name)
                for type_name, name in value_columns.items()
            )
            labels = {"property": key, "property_type": property_type}
            return struct(
                *(
                    lit(label).cast("string").alias(name)
                    for name, label in labels.items()
                ),
                *value_fields,
            )

        structs = [
            build_property_struct(
                schemas.get_original_key(field),
                field.metadata[_TYPE_NAME],
                col(quoted(field.name)),
            )
            for field in self._property_fields()
        ]
        unpivoted = self.table.read().select(
            *columns,
            inline(array(*structs or [build_property_struct(None, None, lit(None))])),
        )
        return unpivoted.dropna(how="all", subset=list(value_columns.values()))

    def _property_fields(self) -> list[StructField]:
        return [field for field in self.table.schema() if _TYPE_NAME in field.metadata]

    def _add_new_columns(self) -> None:
        existing = set(self.table.schema().names)
        if new_columns := {
            key: name
            for key, name in self.events.property_columns().items()
            if name not in existing
        }:
            profile = profile_properties(
                self.events.read().select(*map(quoted, new_columns.values()))
            )
            self.table.add_columns(
                [
                    StructField(
                        new_columns[key],
                        TYPES[type_name],
                        metadata={
                            schemas.ORIGINAL_KEY_METADATA: key,
                            _TYPE_NAME: type_name,
                        },
                    )
                    for key, type_name in sorted(
                        profile.select("property", "suggested_type").collect()
                    )
                ]
            )
