"""Remove duplicate events caused by loader retries and client resends."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

from trailhouse.functions.expressions import nulls_last_sort_key, quoted

# Excluded from the deduplication key because a resent event gets new values in these columns.
SERVER_COLUMNS = ("event_time", "server_event_time", "ip_address")
COPY_COUNT_COLUMN = "_copies"


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Return the earliest occurrence of each event, with all its columns and the occurrence count in ``_copies``.

    Map-side aggregation means a heavily duplicated event is shuffled only once per task. The client
    timestamp is the first grouping key because it resolves almost every comparison on its own.
    """
    other_keys = [
        quoted(name)
        for name in events.columns
        if name not in (*SERVER_COLUMNS, "client_event_time")
    ]
    earliest = F.min(
        struct("event_time", *nulls_last_sort_key("ip_address"), "server_event_time")
    )
    deduplicated = events.groupBy("client_event_time", *other_keys).agg(
        *(earliest[name].alias(name) for name in SERVER_COLUMNS),
        count("*").alias(COPY_COUNT_COLUMN),
    )
    return deduplicated.select(*map(quoted, events.columns), COPY_COUNT_COLUMN)
