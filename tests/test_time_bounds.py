"""Tests that SQL time filters prune date partitions without changing query results."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import expr, lit

from tests.comparing import collect_sorted_rows
from trailhouse import schemas
from trailhouse.session import session_settings
from trailhouse.sources.warehouse import Warehouse

THIRD, FIFTH = (f"TIMESTAMP '2025-04-0{day} 00:00:00Z'" for day in (3, 5))
EVENT_TIMES_SQL = "SELECT event_time FROM events"


@pytest.fixture(scope="module")
def week(spark, tmp_path_factory) -> Warehouse:
    """Create a warehouse with one event every six hours from April 1 through April 7."""
    event_time = expr(
        "timestampadd(HOUR, CAST(6 * id AS INT), TIMESTAMP '2025-04-01 00:00:00Z')"
    )
    null_columns = {
        field.name: lit(None).cast(field.dataType) for field in schemas.EVENTS
    }
    events = (
        spark.range(28)
        .withColumns(null_columns | {"event_time": event_time})
        .drop("id")
    )
    return Warehouse(spark, str(tmp_path_factory.mktemp("week"))).import_history(events)


@pytest.mark.parametrize(
    ("query", "bounding_days"),
    [
        (
            f"{EVENT_TIMES_SQL} WHERE event_time >= {THIRD} AND event_time < {FIFTH}",
            {3, 4},
        ),
        (f"{EVENT_TIMES_SQL} WHERE event_time BETWEEN {THIRD} AND {FIFTH}", {3, 5}),
        (f"{EVENT_TIMES_SQL} WHERE {THIRD} + INTERVAL 1 DAY < EVENT_TIME", {4}),
        (
            f"{EVENT_TIMES_SQL} WHERE event_time = {THIRD} OR event_time = {FIFTH}",
            {3, 5},
        ),
        (f"{EVENT_TIMES_SQL} WHERE event_time < '2025-04-02 23:00'", {3}),
        (
            f"WITH e AS (SELECT event_time AS t FROM events) SELECT t FROM e WHERE t >= {FIFTH}",
            {5},
        ),
        (
            f"{EVENT_TIMES_SQL} WHERE event_time = {THIRD} UNION ALL {EVENT_TIMES_SQL} WHERE event_time >= {FIFTH}",
            {3},
        ),
        (f"{EVENT_TIMES_SQL} WHERE event_time >= {FIFTH} OR host IS NULL", set()),
        (f"{EVENT_TIMES_SQL} WHERE event_time NOT BETWEEN {THIRD} AND {FIFTH}", set()),
        (
            f"{EVENT_TIMES_SQL} WHERE event_time <= TIMESTAMP '9999-12-31 23:59:59.999999Z'",
            set(),
        ),
        (
            f"SELECT (SELECT count(*) FROM events) AS total FROM events WHERE event_time >= {FIFTH}",
            set(),
        ),
        (
            f"SELECT * FROM ({EVENT_TIMES_SQL} ORDER BY 1 LIMIT 10) WHERE event_time >= {THIRD}",
            set(),
        ),
        (
            f"SELECT * FROM (SELECT event_time, count(*) OVER () n FROM events) WHERE event_time >= {FIFTH}",
            set(),
        ),
    ],
)
def test_time_filters_prune_partitions_without_changing_results(
    spark, week, capsys, query, bounding_days
):
    result = week.sql(query)
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        result.explain()
    partition_filters = " ".join(
        re.findall(r"PartitionFilters: \[[^\]]*", capsys.readouterr().out)
    )
    assert (
        set(map(int, re.findall(r"2025-04-(\d\d)", partition_filters))) == bounding_days
    )
    unpruned = spark.sql(query.replace("FROM events", f"FROM {week.database}.events"))
    assert collect_sorted_rows(result) == collect_sorted_rows(unpruned) != []
