"""The events table: eleven base columns, plus one string column per custom property."""

from __future__ import annotations

import hashlib
from collections.abc import Collection
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    explode,
    lit,
    map_keys,
    try_element_at,
)
from pyspark.sql.types import StringType, StructField

from trailhouse import schemas
from trailhouse.functions.expressions import quoted
from trailhouse.sources.day_table import LAYOUT_COLUMNS, DayPartitionedTable


class EventTable(DayPartitionedTable):
    """A day-partitioned table whose schema evolves to add a column per property key, with no column limit."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, schemas.EVENTS)

    def property_columns(self) -> dict[str, str]:
        """Return a mapping from each original property key to its column name."""
        return {
            schemas.get_original_key(field): field.name
            for field in self.schema()
            if schemas.ORIGINAL_KEY_METADATA in field.metadata
        }

    def widen(self, keys: Collection[str]) -> dict[str, str]:
        """Add a string column for each new key, and return the full key-to-column mapping."""
        columns = self.property_columns()
        used_names = {
            _fold_case(name) for name in (*self.schema().names, *LAYOUT_COLUMNS)
        }
        new_fields = []
        # When keys differ only by case, the lowercase one gets the unsuffixed name.
        for key in sorted(
            set(keys) - set(columns), key=lambda key: (key.lower(), key.swapcase(), key)
        ):
            columns[key] = _resolve_column_name(key, used_names)
            used_names.add(_fold_case(columns[key]))
            new_fields.append(
                StructField(
                    columns[key],
                    StringType(),
                    metadata={schemas.ORIGINAL_KEY_METADATA: key},
                )
            )
        self.add_columns(new_fields)
        return columns

    def append_columns(
        self, events: DataFrame, load_id: str, *, sort: bool = True
    ) -> None:
        """Append events whose properties are already flattened into columns."""
        keys = {
            name: schemas.get_original_key(events.schema[name])
            for name in schemas.property_columns(events)
        }
        columns = self.widen(keys.values())
        properties = (
            col(quoted(name)).cast("string").alias(columns[key])
            for name, key in keys.items()
        )
        self.append(
            events.select(*schemas.EVENTS.names, *properties), load_id, sort=sort
        )

    def append_payloads(
        self, events: DataFrame, load_id: str, keys: Collection[str] | None = None
    ) -> None:
        """Append events that have the base columns and a ``properties`` map; see ``conform``."""
        if not self.has_load(load_id):
            self.append(self.conform(events, keys), load_id)

    def conform(
        self, events: DataFrame, keys: Collection[str] | None = None
    ) -> DataFrame:
        """Flatten the ``properties`` map into columns, adding any new ones to the table schema.

        Pass ``keys`` if they are already known to avoid an extra scan of the events.
        """
        if keys is None:
            keys = [
                key
                for [key] in events.select(explode(map_keys("properties")))
                .distinct()
                .collect()
            ]
        columns = self.widen(keys)
        return events.select(
            *schemas.EVENTS.names,
            *(_property_column(key, columns[key]) for key in sorted(keys)),
        )

    def props(self, leave_out: Collection[str] = ()) -> Column:
        """Serialize a stored row's non-null properties as ``key=value|key=value``, with keys in code point order."""
        columns = sorted(
            (key, name)
            for key, name in self.property_columns().items()
            if key not in leave_out
        )
        return concat_ws(
            "|", *(concat(lit(f"{key}="), quoted(name)) for key, name in columns)
        )

    def fold_properties(self, df: DataFrame) -> DataFrame:
        """Select the base columns and serialized ``props``, giving a fixed schema regardless of table width."""
        return df.select(*schemas.EVENTS.names, self.props().alias("props"))


@lru_cache(maxsize=4096)
def _property_column(key: str, name: str) -> Column:
    """Extract property ``key`` as column ``name``. Cached because every micro-batch needs the same expressions."""
    return try_element_at("properties", lit(key)).alias(name)


def _resolve_column_name(key: str, used_names: Collection[str]) -> str:
    """Return the key as a column name, adding a hash suffix if it is empty, reserved or already in use.

    Names with a leading underscore are reserved for the temporary columns that jobs use.
    """
    name = key
    while _fold_case(name) in used_names or (name == key and key[:1] in ("", "_")):
        name = f"{key}_{hashlib.sha256(name.encode()).hexdigest()[:8]}"
    return name


def _fold_case(name: str) -> str:
    """Normalize case so names that Spark resolves to the same column compare equal, including dotted and dotless i."""
    return name.upper().casefold().replace("\N{COMBINING DOT ABOVE}", "")
