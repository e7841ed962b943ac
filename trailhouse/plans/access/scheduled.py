"""Scheduled reports: tables populated by running a caller's SQL query once per period."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, unix_micros

from trailhouse.functions.times import EPOCH, floor_div, to_micros
from trailhouse.sources.warehouse import Warehouse

PERIOD_START = "period_start"

_PERIODS_PER_WRITE = 16


def run_report(
    warehouse: Warehouse,
    name: str,
    query: str,
    starts: Sequence[datetime],
    interval: timedelta,
) -> None:
    """Run a query on each period's rows and write the results to a table queryable as ``name``.

    Each period scans only the day partitions it overlaps. Rerunning a period overwrites only its own rows.
    """
    starts = sorted(set(starts))
    # Query a zero-length period, which has no rows, to get the output schema.
    schema = _query_period(warehouse, query, EPOCH, timedelta(0)).schema.toNullable()
    table = warehouse.derived_table(name, schema, PERIOD_START)
    if table.schema().simpleString() != schema.simpleString():
        raise ValueError(f"The report {name} has other columns than this query gives.")
    for offset in range(0, len(starts), _PERIODS_PER_WRITE):
        batch_starts = starts[offset : offset + _PERIODS_PER_WRITE]
        days = {start.astimezone(UTC).date() for start in batch_starts}
        results = reduce(
            DataFrame.union,
            (
                _query_period(warehouse, query, start, interval)
                for start in batch_starts
            ),
        )
        unchanged_rows = table.read_stored(days).filter(
            ~col(PERIOD_START).isin(batch_starts)
        )
        table.replace_days(table.with_layout(results, name).union(unchanged_rows), days)


def find_nonempty_periods(
    df: DataFrame, origin: datetime, interval: timedelta
) -> list[datetime]:
    """Return the sorted starts of the tumbling windows, aligned to ``origin``, that contain an ``event_time``."""
    period_index = floor_div(
        unix_micros("event_time") - to_micros(origin - EPOCH), to_micros(interval)
    )
    return sorted(
        origin + index * interval
        for [index] in df.select(period_index).distinct().collect()
    )


def _query_period(
    warehouse: Warehouse, query: str, start: datetime, interval: timedelta
) -> DataFrame:
    return warehouse.sql(query, start, start + interval).select(
        lit(start).alias(PERIOD_START), "*"
    )
