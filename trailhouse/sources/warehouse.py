"""A deployment's tables and their SQL interface."""

from __future__ import annotations

import hashlib
import re
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from trailhouse import schemas
from trailhouse.session import new_staging_dir, run_concurrently, session_settings
from trailhouse.sources.day_table import (
    EVENT_DAY,
    GENERATION,
    LAYOUT_COLUMNS,
    DayPartitionedTable,
)
from trailhouse.sources.event_table import EventTable
from trailhouse.sources.files import Location
from trailhouse.sources.time_bounds import infer_time_bounds

EVENTS = "events"
IDENTIFIES = "identifies"
HISTORY_LOAD = "history"

_BY_DAY_SUFFIX = "_by_day"
_SELECT_WITHOUT_LAYOUT = f"SELECT * EXCEPT ({', '.join(LAYOUT_COLUMNS)}) FROM"


class Warehouse:
    """A folder containing the ``events`` and ``identifies`` tables, plus the jobs' auxiliary tables."""

    def __init__(
        self, spark: SparkSession, path: str, database: str | None = None
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.database = (
            database
            or f"trailhouse_{hashlib.sha256(self.path.encode()).hexdigest()[:12]}"
        )
        if not re.fullmatch(r"\w+", self.database, re.ASCII):
            raise ValueError(f"Not a database name: {self.database!r}")
        self.events = EventTable(spark, f"{self.path}/{EVENTS}")
        self.identifies = DayPartitionedTable(
            spark, f"{self.path}/{IDENTIFIES}", schemas.IDENTIFIES
        )
        self.tables: dict[str, DayPartitionedTable] = {
            EVENTS: self.events,
            IDENTIFIES: self.identifies,
        }
        self._derived = Location(spark, f"{self.path}/derived")

    @classmethod
    def new(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared staging directory."""
        return cls(spark, new_staging_dir(spark, "warehouse"))

    @classmethod
    def open(
        cls, spark: SparkSession, path: str, database: str | None = None
    ) -> Warehouse:
        """Open an existing warehouse. A mistyped path raises an error instead of yielding empty tables."""
        warehouse = cls(spark, path, database)
        if not warehouse.events.location.exists():
            raise FileNotFoundError(f"There is no warehouse at {path}.")
        return warehouse

    def create_tables(self) -> None:
        """Create the ``events`` and ``identifies`` tables if they do not exist."""
        for table in self.tables.values():
            table.create()

    def read_both(self, *columns: str) -> DataFrame:
        """Union the given stored columns of both tables, tagging each row with its ``table_name``."""
        events, identifies = (
            table.read_stored().select(lit(name).alias("table_name"), *columns)
            for name, table in self.tables.items()
        )
        return events.union(identifies)

    def obsolete_folders(self) -> list[str]:
        """Return the folders that neither table references any more. Deleting them is left to their owner."""
        return [
            folder
            for table in self.tables.values()
            for folder in table.obsolete_folders()
        ]

    def import_history(
        self,
        events: DataFrame | None = None,
        identifies: DataFrame | None = None,
        load_id: str = HISTORY_LOAD,
    ) -> Warehouse:
        """Append historical exports to the two tables and return the warehouse."""
        self.create_tables()
        exports = [
            (self.events.append_columns, events),
            (self.identifies.append, identifies),
        ]
        run_concurrently(
            self.spark,
            *(partial(append, df, load_id) for append, df in exports if df is not None),
        )
        return self

    def derived_table(
        self, name: str, schema: StructType, time_column: str
    ) -> DayPartitionedTable:
        """Get or create a derived day-partitioned table that SQL can query as ``name``."""
        if (
            not re.fullmatch("[a-z][a-z0-9_]*", name)
            or name in self.tables
            or name.endswith(_BY_DAY_SUFFIX)
        ):
            raise ValueError(f"Not a free table name: {name!r}")
        table = DayPartitionedTable(
            self.spark, (self._derived / name).path, schema, time_column
        )
        table.create()
        return table

    def publish(self) -> list[str]:
        """Register the tables' current schemas and partitions in the deployment's database; return the table names.

        Each name is a view that hides the layout columns, backed by a table such as ``events_by_day`` that exposes
        ``event_day``. No DDL runs for a table that is unchanged since it was last published.
        """
        self.create_tables()
        derived = (
            DayPartitionedTable(self.spark, (self._derived / name).path, StructType())
            for name in self._derived.names()
        )
        tables = self.tables | {
            table.location.path.rpartition("/")[2]: table
            for table in derived
            if table.schema()
        }
        # Column names are supplied by event producers, so "${...}" in a name must not be substituted.
        with session_settings(self.spark, {"spark.sql.variable.substitute": "false"}):
            if not self.spark.catalog.databaseExists(f"`{self.database}`"):
                folder = Location(self.spark, f"{self.path}/_catalog").qualified()
                self.spark.sql(
                    f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION {_quote_sql_string(folder)}"
                )
            run_concurrently(
                self.spark,
                *(partial(self._publish_table, *entry) for entry in tables.items()),
            )
        return list(tables)

    def sql(
        self, query: str, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        """Run a SQL query against this deployment's ``events``, ``identifies`` and derived tables.

        Day partitions are pruned using the query's ``event_time`` predicates; bounds relative to the current time
        are evaluated at call time. ``start`` (inclusive) and ``end`` (exclusive) restrict ``events`` and
        ``identifies`` to that time range. Add ``_by_day`` to a table name to also get ``event_day``.

        The names are scoped to this query, so session tables or views with the same name are
        neither read nor replaced. Queries are read-only: write statements fail to parse.
        """
        filters = dict.fromkeys(self.publish(), "true")
        filters |= {
            name: table.in_period(start, end) for name, table in self.tables.items()
        }
        unpruned_df = self._bound(query, filters)
        pruning_filters = {
            name: f"{filters[name]} AND {table.in_period(*bounds)}"
            for name, table in self.tables.items()
            if table.time_column in query.lower()
            and any(
                bounds := infer_time_bounds(
                    unpruned_df, name + _BY_DAY_SUFFIX, table.time_column
                )
            )
        }
        return (
            self._bound(query, filters | pruning_filters)
            if pruning_filters
            else unpruned_df
        )

    def _bound(self, query: str, filters: dict[str, str]) -> DataFrame:
        """Return the query's DataFrame, with each table name bound to a CTE that applies its filter."""
        ctes = []
        for name, predicate in filters.items():
            ctes.append(
                f"{name}{_BY_DAY_SUFFIX} AS (SELECT * FROM `{self.database}`.{name}{_BY_DAY_SUFFIX} WHERE {predicate})"
            )
            ctes.append(
                f"`{name}` AS ({_SELECT_WITHOUT_LAYOUT} {name}{_BY_DAY_SUFFIX})"
            )
        return self.spark.sql(
            f"WITH {', '.join(ctes)} (\n{query.strip().rstrip(';')}\n)"
        )

    def _publish_table(self, name: str, table: DayPartitionedTable) -> None:
        catalog = self.spark.catalog
        run_sql = self.spark.sql
        view = f"`{self.database}`.`{name}`"
        base_table = f"`{self.database}`.{name}{_BY_DAY_SUFFIX}"
        schema = table.stored_schema()
        partitions = sorted(table.partitions())
        location = table.location.qualified()
        version = f"Version {hashlib.sha256(repr((schema, partitions, location)).encode()).hexdigest()[:16]}"
        if catalog.tableExists(view) and catalog.getTable(view).description == version:
            # Existing partitions may have new files since Spark cached the file listing.
            catalog.refreshTable(base_table)
            return

        comment = f"Trailhouse {name}, partitioned by day"
        if catalog.tableExists(base_table):
            if catalog.getTable(base_table).description != comment:
                raise ValueError(
                    f"{base_table} belongs to someone else; choose another database."
                )
            # The table is external, so this drops only its schema and partition metadata, not its files.
            run_sql(f"DROP TABLE {base_table}")
        run_sql(
            f"CREATE TABLE {base_table} ({schema.toDDL()}) USING parquet PARTITIONED BY ({GENERATION}, {EVENT_DAY}) "
            f"LOCATION {_quote_sql_string(location)} COMMENT {_quote_sql_string(comment)}"
        )
        if partitions:
            specs = (
                f"PARTITION ({GENERATION}={generation}, {EVENT_DAY}='{day}')"
                for generation, day in partitions
            )
            run_sql(f"ALTER TABLE {base_table} ADD {' '.join(specs)}")
        run_sql(
            f"CREATE OR REPLACE VIEW {view} COMMENT {_quote_sql_string(version)} AS {_SELECT_WITHOUT_LAYOUT} {base_table}"
        )


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
