"""Warehouse queries. Each one first builds a warehouse from a dataset's stored tables."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, when

from trailhouse import schemas
from trailhouse.functions.expressions import quoted
from trailhouse.functions.times import start_of_day, utc_day
from trailhouse.plans.access.scheduled import find_nonempty_periods, run_report
from trailhouse.sources import datasets
from trailhouse.sources.event_table import EventTable
from trailhouse.sources.warehouse import Warehouse

RANGE_START = datetime(2025, 4, 7, 12, tzinfo=UTC)
RANGE_END = datetime(2025, 4, 10, 6, tzinfo=UTC)

# Traffic and signed-in session counts per host. Events are aggregated by session before the join,
# so that a very large session does not skew it.
HOST_TRAFFIC_SQL = """
WITH host_sessions AS (
    SELECT host, session_id, count(*) AS events FROM events GROUP BY host, session_id
), identified AS (
    SELECT DISTINCT session_id FROM identifies
), counts AS (
    SELECT host, sum(events) AS events, 0 AS identifies,
           count(s.session_id) AS sessions, count(i.session_id) AS identified_sessions
    FROM host_sessions s LEFT JOIN identified i ON s.session_id = i.session_id
    GROUP BY host
    UNION ALL
    SELECT host, 0, count(*), 0, 0 FROM identifies GROUP BY host
)
SELECT host, sum(events) AS events, sum(identifies) AS identifies,
       sum(sessions) AS sessions, sum(identified_sessions) AS identified_sessions
FROM counts
GROUP BY host
"""

# Event, user and signed-in user counts per event type.
EVENT_TYPE_SQL = """
SELECT event_type, sum(events) AS events, count(user_id) AS users, count(new_user_id) AS signed_in_users
FROM (SELECT event_type, user_id, count(*) AS events FROM events GROUP BY event_type, user_id)
LEFT JOIN (SELECT DISTINCT new_user_id FROM identifies) ON user_id = new_user_id
GROUP BY event_type
"""
DEFAULT_SCHEDULE_ORIGIN = datetime(2025, 1, 6, 6, tzinfo=UTC)


def scan_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all events via SQL from a table whose older files lack the newer property columns."""
    warehouse = Warehouse.new(spark)
    append_with_schema_evolution(
        datasets.stored_events(spark, data_dir), warehouse.events
    )
    return warehouse.events.fold_properties(warehouse.sql("SELECT * FROM events"))


def scan_identifies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all identify records (user ID changes) via SQL."""
    warehouse = Warehouse.new(spark).import_history(
        identifies=datasets.stored_identifies(spark, data_dir)
    )
    return warehouse.sql("SELECT * FROM identifies")


def scan_time_range(
    spark: SparkSession,
    data_dir: str,
    start: datetime = RANGE_START,
    end: datetime = RANGE_END,
) -> DataFrame:
    """Read the events in ``[start, end)``, scanning only the overlapping day partitions."""
    warehouse = Warehouse.new(spark).import_history(
        datasets.stored_events(spark, data_dir)
    )
    return warehouse.events.read_range(start, end).select(
        "event_time",
        "event_type",
        "user_id",
        "session_id",
        "client_event_time",
        "host",
        "path",
    )


def sql_query(
    spark: SparkSession, data_dir: str, query: str = HOST_TRAFFIC_SQL
) -> DataFrame:
    """Run a SQL query over ``events`` and ``identifies``. Defaults to traffic per host."""
    return build_warehouse_from_tables(spark, data_dir).sql(query)


def scheduled_sql_report(
    spark: SparkSession,
    data_dir: str,
    query: str = EVENT_TYPE_SQL,
    origin: datetime = DEFAULT_SCHEDULE_ORIGIN,
    interval: timedelta = timedelta(weeks=1),
) -> DataFrame:
    """Run a query for each period with events and return the report table. Defaults to event types per week."""
    warehouse = build_warehouse_from_tables(spark, data_dir)
    run_report(
        warehouse,
        "report",
        query,
        find_nonempty_periods(warehouse.events.read(), origin, interval),
        interval,
    )
    return warehouse.sql("SELECT * FROM report")


def build_warehouse_from_tables(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a warehouse from the dataset's stored events and identifies tables."""
    return Warehouse.new(spark).import_history(
        datasets.stored_events(spark, data_dir),
        datasets.stored_identifies(spark, data_dir),
    )


def append_with_schema_evolution(events: DataFrame, table: EventTable) -> None:
    """Append an export as if loaded daily, so each day's files contain only the properties seen so far."""
    columns = schemas.property_columns(events)
    first_seen_exprs = (
        F.min(when(isnotnull(quoted(name)), col("event_time"))) for name in columns
    )
    first_day, *first_seen_days = events.agg(
        *map(utc_day, (F.min("event_time"), *first_seen_exprs))
    ).first()
    first_seen: dict[str, date] = {
        name: day for name, day in zip(columns, first_seen_days) if day
    }

    for start, end in pairwise(
        [*sorted({first_day, *first_seen.values()} - {None}), None]
    ):
        batch = events.filter(col("event_time") >= start_of_day(start))
        if end:
            batch = batch.filter(col("event_time") < start_of_day(end))
        batch_properties = [
            quoted(name) for name, day in first_seen.items() if day <= start
        ]
        table.append_columns(
            batch.select(*schemas.EVENTS.names, *batch_properties), f"since-{start}"
        )
