"""Audit collector and loader input for request origins and late-arriving records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_diff,
    greatest,
    lit,
)

from trailhouse.functions.times import utc_day
from trailhouse.functions.web import ascii_lower, page_host
from trailhouse.plans.ingest.collect import PREFLIGHT, is_accepted, validate_requests
from trailhouse.plans.ingest.decode import decode_records, table_name


def origin_audit(requests: DataFrame) -> DataFrame:
    """Count requests per Origin header, including accepted requests whose reported host differs from the origin.

    The collector allows all origins, so this audit reveals sites that have copied the tracking script.
    """
    has_host_mismatch = ascii_lower(col("fields")["host"]) != ascii_lower(
        page_host(col("origin"))
    )
    return (
        validate_requests(requests)
        .groupBy("origin")
        .agg(
            count("*").alias("requests"),
            count_if(col("reason") == PREFLIGHT).alias("preflights"),
            count_if(is_accepted()).alias("accepted"),
            count_if(is_accepted() & has_host_mismatch).alias("claiming_other_host"),
            count_distinct("source_ip").alias("addresses"),
        )
    )


def late_records(records: DataFrame) -> DataFrame:
    """Report loadable records, arrivals on a later day and maximum lateness per table and event day.

    This shows how long a daily partition keeps changing, and so when to compact it or finalize its reports.
    """
    days_late = date_diff(utc_day("arrived_at"), utc_day("server_event_time"))
    return (
        decode_records(records)
        .filter(table_name().isNotNull())
        .groupBy(
            table_name().alias("table_name"),
            utc_day("server_event_time").alias("event_day"),
        )
        .agg(
            count("*").alias("records"),
            count_if(days_late > 0).alias("late_records"),
            greatest(F.max(days_late), lit(0)).alias("most_days_late"),
            F.max("arrived_at").alias("last_arrival"),
        )
    )
