"""Load the HTTP gateway's access log and reconcile it with the warehouse tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    nullif,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.types import IntegerType, StructField, StructType

from trailhouse import schemas
from trailhouse.functions.expressions import (
    literal_map,
    quoted,
    with_columns_evaluated_once,
)
from trailhouse.functions.times import (
    HOUR,
    floor_time,
    to_micros,
    parse_access_log_time,
)
from trailhouse.plans.ingest.collect import IDENTIFY_ROUTE, TRACK_ROUTE
from trailhouse.session import checkpoint_with_metrics, staged
from trailhouse.sources.batch_log import BatchLog
from trailhouse.sources.day_table import LOAD_ID, DayPartitionedTable, distinct_days
from trailhouse.sources.loads import content_load_id
from trailhouse.sources.warehouse import EVENTS, IDENTIFIES

# Placeholder that the gateway logs for a missing value.
NULL_MARKER = "-"
TABLE_BY_ROUTE = {TRACK_ROUTE: EVENTS, IDENTIFY_ROUTE: IDENTIFIES}

_COLUMN_TYPES = {
    "request_time": schemas.TIME,
    "status": IntegerType(),
    "response_length": schemas.LONG,
}
TYPED_LOG_SCHEMA = StructType(
    [
        StructField(name, _COLUMN_TYPES.get(name, schemas.TEXT))
        for name in schemas.GATEWAY_LOG.names
    ]
)
INVALID_LOG_SCHEMA = StructType(
    [*schemas.GATEWAY_LOG, StructField("reason", schemas.TEXT)]
)


class GatewayLog:
    """Access log storage: a typed, day-partitioned ``requests`` table and a ``quarantine`` for malformed lines."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.requests = DayPartitionedTable(
            spark, f"{path}/gateway_requests", TYPED_LOG_SCHEMA, "request_time"
        )
        self.quarantine = BatchLog(
            spark, f"{path}/quarantine/gateway", INVALID_LOG_SCHEMA
        )

    def load(self, log: DataFrame, load_id: str | None = None) -> None:
        """Load a batch of log lines, deduplicating requests by ``request_id`` within and across batches."""
        load_id = load_id or content_load_id(log)
        with staged(_validate_log(log.dropDuplicates(["request_id"]))) as validated:
            self.requests.append(
                self._unseen(_cast_valid_rows(validated), load_id), load_id
            )
            self.quarantine.append(validated.filter(col("reason").isNotNull()), load_id)

    def _unseen(self, requests: DataFrame, load_id: str) -> DataFrame:
        """Drop requests stored by other loads. Duplicates share a timestamp, so only the batch's days are scanned."""
        if not self.requests.days():
            return requests
        existing = self.requests.read_stored(
            distinct_days(self.requests.with_layout(requests, load_id))
        )
        return requests.join(
            existing.filter(col(LOAD_ID) != load_id), "request_id", "left_anti"
        )


def parse_requests(log: DataFrame) -> DataFrame:
    """Parse lines with a valid timestamp and a three-digit status into typed rows, with null for missing values."""
    return _cast_valid_rows(_validate_log(log))


def is_server_error() -> Column:
    """Return whether a parsed request has a 5xx status."""
    return col("status").between(500, 599)


def hourly_health(requests: DataFrame) -> DataFrame:
    """Aggregate parsed requests into traffic and error metrics per hour and endpoint."""
    path = col("resource_path")
    endpoint = when(path.isin(*TABLE_BY_ROUTE), path).otherwise("other")
    return (
        requests.groupBy(
            floor_time("request_time", HOUR).alias("hour_start"),
            endpoint.alias("endpoint"),
        )
        .agg(
            count("*").alias("requests"),
            count_if(col("http_method") == "OPTIONS").alias("preflights"),
            count_if(col("status").between(400, 499)).alias("client_errors"),
            count_if(is_server_error()).alias("server_errors"),
            count_if(col("integration_error_message") != "").alias("handler_faults"),
            coalesce(F.sum("response_length"), lit(0)).alias("response_bytes"),
        )
        .withColumn(
            "error_rate",
            (col("client_errors") + col("server_errors")) / col("requests"),
        )
    )


def reconcile(log: DataFrame, events: DataFrame, identifies: DataFrame) -> DataFrame:
    """Count accepted requests and stored, duplicate and missing rows per table for each hour the log covers.

    Only stored rows in that time range are read.
    """
    join_keys = ["table_name", "hour_start"]
    hour = unix_micros("hour_start")
    is_accepted = (col("http_method") == "POST") & (col("status") == 200)
    table_name = when(is_accepted, literal_map(TABLE_BY_ROUTE)[col("resource_path")])
    accepted, time_range = checkpoint_with_metrics(
        parse_requests(log)
        .groupBy(
            table_name.alias("table_name"),
            floor_time("request_time", HOUR).alias("hour_start"),
        )
        .agg(count_distinct("request_id").alias("accepted")),
        start=coalesce(F.min(hour), lit(0)),
        end=coalesce(F.max(hour) + to_micros(HOUR), lit(0)),
    )

    def count_stored_rows(name: str, df: DataFrame) -> DataFrame:
        start, end = (
            timestamp_micros(lit(time_range[bound])) for bound in ("start", "end")
        )
        return (
            df.filter((col("event_time") >= start) & (col("event_time") < end))
            .groupBy(*map(quoted, df.columns))
            .agg(count("*").alias("_copies"))
            .groupBy(
                lit(name).alias("table_name"),
                floor_time("event_time", HOUR).alias("hour_start"),
            )
            .agg(
                F.sum("_copies").alias("stored_rows"),
                F.sum(col("_copies") - 1).alias("repeated"),
            )
        )

    time_spine = log.sparkSession.range(
        time_range["start"], time_range["end"], to_micros(HOUR)
    ).select(
        explode(lit([EVENTS, IDENTIFIES])).alias("table_name"),
        timestamp_micros("id").alias("hour_start"),
    )
    stored = count_stored_rows(EVENTS, events).union(
        count_stored_rows(IDENTIFIES, identifies)
    )
    counts = (
        time_spine.join(accepted, join_keys, "left")
        .join(stored, join_keys, "left")
        .fillna(0)
    )
    return counts.withColumn(
        "missing", col("accepted") - col("stored_rows") + col("repeated")
    )


def _validate_log(log: DataFrame) -> DataFrame:
    """Add ``parsed_time`` and a rejection ``reason``, which is null for valid lines."""
    has_valid_status = coalesce(col("status").rlike(r"\A\d{3}\z"), lit(False))
    reason = when(col("parsed_time").isNull(), "bad_time").when(
        ~has_valid_status, "bad_status"
    )
    return with_columns_evaluated_once(
        log, parsed_time=parse_access_log_time(col("request_time"))
    ).withColumn("reason", reason)


def _cast_valid_rows(validated: DataFrame) -> DataFrame:
    length = col("response_length")
    typed = {
        "request_id": col("request_id"),
        "request_time": col("parsed_time"),
        "status": col("status").try_cast("int"),
        "response_length": when(length.rlike(r"\A\d{1,12}\z"), length).cast("long"),
    }
    columns = (
        typed.get(name, nullif(name, lit(NULL_MARKER))).alias(name)
        for name in TYPED_LOG_SCHEMA.names
    )
    return validated.filter(col("reason").isNull()).select(*columns)
