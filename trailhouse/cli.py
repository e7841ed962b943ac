"""Command-line interface: run ``python -m trailhouse <job> ...``, or pass the same arguments via ``spark-submit``.

Each job is a function in this module. Its parameters after ``spark`` become CLI arguments: those without a
default are positional, and the others are options.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from trailhouse import schemas
from trailhouse.plans.access.scheduled import run_report
from trailhouse.plans.ingest.capture import Capture
from trailhouse.plans.ingest.collect import DEFAULT_SHARD_COUNT, Collector
from trailhouse.plans.ingest.columns import preview_new_columns
from trailhouse.plans.ingest.end_to_end import backfill_activity, ingest_requests
from trailhouse.plans.ingest.json_logs import ingest_json_logs
from trailhouse.plans.ingest.legacy import import_legacy
from trailhouse.plans.ingest.load import Loader
from trailhouse.plans.ingest.shards import ShardedStream, ShardReader
from trailhouse.plans.maintenance import compaction
from trailhouse.plans.maintenance.duplicates import (
    COPY_COUNT_COLUMN,
    deduplicate_events,
)
from trailhouse.plans.maintenance.erasure import erase_users, find_personal_data
from trailhouse.plans.maintenance.history import TRACKED_PROPERTIES, PropertyHistory
from trailhouse.plans.maintenance.replay import QuarantineReplay
from trailhouse.plans.maintenance.retention import RetentionPolicy, apply_retention
from trailhouse.plans.maintenance.retyping import TypedEvents
from trailhouse.plans.maintenance.rollup import DailyRollup
from trailhouse.plans.maintenance.side_tables import SideTables, obsolete_folders
from trailhouse.plans.maintenance.spellings import merge_case_variants
from trailhouse.plans.operations import gateway
from trailhouse.plans.reports import AUDITS, REPORTS
from trailhouse.session import build_session
from trailhouse.sources.datasets import (
    BYTES_PER_BATCH,
    RECORDS_PER_BATCH,
    read_files,
    stream_files,
)
from trailhouse.sources.loads import content_load_id
from trailhouse.sources.warehouse import Warehouse
from trailhouse.streaming.catalog import STREAM_JOBS
from trailhouse.streaming.ingest import Deployment

MEGABYTE = 2**20
MAX_DISPLAY_ROWS = 200

Job = Callable[..., None]
JOBS: dict[str, Job] = {}

# Allowed values for positional arguments, keyed by argument name.
_ARGUMENT_CHOICES = {
    "report_name": REPORTS,
    "audit_name": AUDITS,
    "live_job": STREAM_JOBS,
}


def job(function: Job) -> Job:
    """Register a function as a CLI subcommand, replacing underscores in its name with dashes."""
    JOBS[function.__name__.replace("_", "-")] = function
    return function


@job
def capture(spark: SparkSession, activity: str, output: str, load_id: str = "") -> None:
    """Convert a browser activity log into /track and /identify requests."""
    print(
        Capture(spark, output).run(
            read_files(spark, activity, schemas.ACTIVITY), load_id
        )
    )


@job
def collect(spark: SparkSession, requests: str, output: str, load_id: str = "") -> None:
    """Convert logged requests into records and request outcomes."""
    print(
        Collector(spark, output).run(
            read_files(spark, requests, schemas.REQUESTS), load_id
        )
    )


@job
def publish(
    spark: SparkSession,
    requests: str,
    record_stream: str,
    load_id: str = "",
    shards: int = DEFAULT_SHARD_COUNT,
) -> None:
    """Append accepted requests to a record stream of ordered shards."""
    ShardedStream(spark, record_stream).append(
        read_files(spark, requests, schemas.REQUESTS), load_id, shards
    )


@job
def consume(
    spark: SparkSession,
    record_stream: str,
    output: str,
    batch_records: int = RECORDS_PER_BATCH,
) -> None:
    """Write a record stream's unconsumed records to OUTPUT/records, oldest first and in bounded batches."""
    ShardReader(spark, record_stream, output).take(batch_records)


@job
def preview(
    spark: SparkSession, records: str, warehouse: str, output: str = ""
) -> None:
    """List the columns that loading the given records would add."""
    existing_columns = [
        *schemas.EVENTS.names,
        *Warehouse(spark, warehouse).events.property_columns(),
    ]
    _write_or_show(
        preview_new_columns(
            read_files(spark, records, schemas.RECORDS), existing_columns
        ),
        output,
    )


@job
def load(spark: SparkSession, records: str, warehouse: str, load_id: str = "") -> None:
    """Append records to the events and identifies tables."""
    print(
        Loader(Warehouse(spark, warehouse)).run(
            read_files(spark, records, schemas.RECORDS), load_id
        )
    )


@job
def ingest(
    spark: SparkSession, requests: str, warehouse: str, load_id: str = ""
) -> None:
    """Collect and load logged requests in a single job."""
    print(
        ingest_requests(
            read_files(spark, requests, schemas.REQUESTS),
            Warehouse(spark, warehouse),
            load_id,
        )
    )


@job
def ingest_json(
    spark: SparkSession,
    requests: str,
    record_batches: str,
    access_log: str,
    warehouse: str,
) -> None:
    """Load logged requests, delivered record batches and an access log from JSON Lines files."""
    print(
        *ingest_json_logs(
            requests, record_batches, access_log, Warehouse(spark, warehouse)
        ),
        sep="\n",
    )


@job
def backfill(
    spark: SparkSession, activity: str, warehouse: str, load_id: str = ""
) -> None:
    """Capture, collect and load a browser activity log in a single job."""
    print(
        backfill_activity(
            read_files(spark, activity, schemas.ACTIVITY),
            Warehouse(spark, warehouse),
            load_id,
        )
    )


@job
def import_history(
    spark: SparkSession, events: str, identifies: str, warehouse: str, load_id: str = ""
) -> None:
    """Append Parquet exports to the events and identifies tables."""
    exports = spark.read.option("mergeSchema", True).parquet(events), read_files(
        spark, identifies, schemas.IDENTIFIES
    )
    Warehouse(spark, warehouse).import_history(
        *exports, load_id or "-".join(map(content_load_id, exports))
    )


@job
def import_tracker(
    spark: SparkSession, export: str, warehouse: str, load_id: str = ""
) -> None:
    """Append another tracker's export to the events table."""
    print(
        import_legacy(spark.read.parquet(export), Warehouse(spark, warehouse), load_id)
    )


@job
def deploy(
    spark: SparkSession,
    requests: str,
    warehouse: str,
    every_seconds: int = 60,
    batch_megabytes: int = BYTES_PER_BATCH // MEGABYTE,
) -> None:
    """Run the collector and loader as streaming jobs over a folder of incoming requests."""
    batch_bytes = batch_megabytes * MEGABYTE
    request_stream = stream_files(
        spark, requests, schemas.REQUESTS, bytes_per_batch=batch_bytes
    )
    Deployment(Warehouse(spark, warehouse), batch_bytes).start(
        request_stream, timedelta(seconds=every_seconds)
    )
    spark.streams.awaitAnyTermination()


@job
def stream(
    spark: SparkSession,
    live_job: str,
    output: str,
    *inputs: str,
    every_seconds: int = 0,
    batch_megabytes: int = BYTES_PER_BATCH // MEGABYTE,
) -> None:
    """Run a streaming job over Parquet folders until all available data is processed, or on a trigger interval."""
    spec = STREAM_JOBS[live_job]
    streams = [
        stream_files(spark, path, schema, bytes_per_batch=batch_megabytes * MEGABYTE)
        for path, schema in zip(inputs, spec.inputs, strict=True)
    ]
    spec.create(spark, output).start(
        spec.merge(*streams), timedelta(seconds=every_seconds) or None
    ).awaitTermination()


@job
def sql(
    spark: SparkSession,
    warehouse: str,
    query: str,
    start: str = "",
    end: str = "",
    database: str = "",
    output: str = "",
) -> None:
    """Run a SQL query on the warehouse, optionally reading only the day partitions between two ISO timestamps."""
    time_bounds = (
        datetime.fromisoformat(bound) if bound else None for bound in (start, end)
    )
    _write_or_show(
        Warehouse.open(spark, warehouse, database).sql(query, *time_bounds), output
    )


@job
def schedule(
    spark: SparkSession,
    warehouse: str,
    table: str,
    query: str,
    start: str,
    hours: int = 168,
    periods: int = 1,
) -> None:
    """Run a SQL query for consecutive periods starting at an ISO timestamp, saving the results as a queryable table."""
    period_length = timedelta(hours=hours)
    period_starts = [
        datetime.fromisoformat(start) + i * period_length for i in range(periods)
    ]
    run_report(
        Warehouse.open(spark, warehouse), table, query, period_starts, period_length
    )


@job
def scan(
    spark: SparkSession, warehouse: str, start: str, end: str, output: str = ""
) -> None:
    """Read the events between two ISO timestamps (start inclusive, end exclusive)."""
    events = Warehouse.open(spark, warehouse).events
    _write_or_show(
        events.read_range(datetime.fromisoformat(start), datetime.fromisoformat(end)),
        output,
    )


@job
def report(spark: SparkSession, report_name: str, warehouse: str, output: str) -> None:
    """Write a report or a model's scores to OUTPUT/result. Models are saved alongside the result."""
    _write_or_show(
        REPORTS[report_name](Warehouse.open(spark, warehouse), output),
        f"{output}/result",
    )


@job
def audit(spark: SparkSession, audit_name: str, files: str, output: str = "") -> None:
    """Audit logged requests or pending records without loading them."""
    audit_fn, schema = AUDITS[audit_name]
    _write_or_show(audit_fn(read_files(spark, files, schema)), output)


@job
def gateway_health(
    spark: SparkSession, log: str, warehouse: str, load_id: str = "", output: str = ""
) -> None:
    """Load a gateway access log, and report traffic and failures per hour."""
    gateway_log = gateway.GatewayLog(spark, warehouse)
    gateway_log.load(read_files(spark, log, schemas.GATEWAY_LOG), load_id)
    _write_or_show(gateway.hourly_health(gateway_log.requests.read()), output)


@job
def reconcile(spark: SparkSession, log: str, warehouse: str, output: str = "") -> None:
    """Reconcile a gateway access log against the warehouse tables by hour."""
    table_dfs = (
        table.read() for table in Warehouse.open(spark, warehouse).tables.values()
    )
    _write_or_show(
        gateway.reconcile(read_files(spark, log, schemas.GATEWAY_LOG), *table_dfs),
        output,
    )


@job
def refresh(spark: SparkSession, warehouse: str) -> None:
    """Refresh the daily rollup, the user profiles and the person table from new loads."""
    tables = Warehouse.open(spark, warehouse)
    DailyRollup(tables).refresh()
    SideTables(tables).refresh()


@job
def compact(
    spark: SparkSession,
    warehouse: str,
    file_megabytes: int = compaction.TARGET_FILE_BYTES // MEGABYTE,
) -> None:
    """Compact the small files in each day partition into fewer, sorted files."""
    for table in Warehouse.open(spark, warehouse).tables.values():
        compaction.compact(table, file_megabytes * MEGABYTE)


@job
def deduplicate(spark: SparkSession, warehouse: str, clean_warehouse: str) -> None:
    """Copy a warehouse to a new one, deduplicating events by keeping the first occurrence."""
    source = Warehouse.open(spark, warehouse)
    target = Warehouse(spark, clean_warehouse)
    if target.events.days():
        raise FileExistsError(f"{clean_warehouse} holds events already.")
    existing_columns = target.events.schema().names
    target.events.add_columns(
        [
            field
            for field in source.events.schema()
            if field.name not in existing_columns
        ]
    )
    target.identifies.append(source.identifies.read(), "deduplicated")
    target.events.append(
        deduplicate_events(source.events.read()).drop(COPY_COUNT_COLUMN), "deduplicated"
    )


@job
def retype(spark: SparkSession, warehouse: str) -> None:
    """Refresh the typed_events table, which stores properties as typed columns."""
    TypedEvents(Warehouse.open(spark, warehouse)).refresh()


@job
def merge_columns(
    spark: SparkSession, warehouse: str, clean_warehouse: str, output: str = ""
) -> None:
    """Copy a warehouse to a new one, merging property columns whose names differ only by case."""
    source = Warehouse.open(spark, warehouse)
    target = Warehouse(spark, clean_warehouse)
    merged_df = merge_case_variants(source.events.read(), target)
    target.import_history(identifies=source.identifies.read())
    _write_or_show(merged_df, output)


@job
def history(
    spark: SparkSession,
    warehouse: str,
    output: str,
    properties: str = ",".join(TRACKED_PROPERTIES),
) -> None:
    """Merge a warehouse's new loads into a history of user property values and their validity periods (SCD Type 2)."""
    property_history = PropertyHistory(spark, output, properties.split(","))
    Warehouse.open(spark, warehouse).events.feed(
        property_history.merge, property_history.table.bookmark
    )


@job
def export_users(
    spark: SparkSession, requests: str, warehouse: str, output: str
) -> None:
    """Export the rows that erasing the listed users would remove to OUTPUT/events and OUTPUT/identifies."""
    table_dfs = (
        table.read() for table in Warehouse.open(spark, warehouse).tables.values()
    )
    for name, df in find_personal_data(
        read_files(spark, requests, schemas.ERASURE_REQUESTS), *table_dfs
    ).items():
        _write_or_show(df, f"{output}/{name}")


@job
def erase(spark: SparkSession, requests: str, warehouse: str, output: str = "") -> None:
    """Erase the listed users' data from all tables. Exits with an error if obsolete folders remain."""
    tables = Warehouse.open(spark, warehouse)
    _write_or_show(
        erase_users(tables, read_files(spark, requests, schemas.ERASURE_REQUESTS)),
        output,
    )
    _check_no_leftover_folders(tables)


@job
def expire(
    spark: SparkSession,
    warehouse: str,
    keep_days: int = RetentionPolicy.keep_days,
    keep_address_days: int = RetentionPolicy.keep_address_days,
    output: str = "",
) -> None:
    """Drop expired day partitions and redact expired IP addresses. Exits with an error if obsolete folders remain."""
    tables = Warehouse.open(spark, warehouse)
    _write_or_show(
        apply_retention(tables, RetentionPolicy(keep_days, keep_address_days)), output
    )
    _check_no_leftover_folders(tables)


@job
def replay(spark: SparkSession, warehouse: str, output: str = "") -> None:
    """Load the records that were quarantined only because of their client timestamp."""
    _write_or_show(QuarantineReplay(Warehouse.open(spark, warehouse)).run(), output)


@job
def obsolete(spark: SparkSession, warehouse: str) -> None:
    """List the folders that were superseded by rewrites and are safe to delete, one per line."""
    for folder in obsolete_folders(Warehouse.open(spark, warehouse)):
        print(folder)


def run(
    argv: Sequence[str] | None,
    session_factory: Callable[[], SparkSession] = build_session,
) -> None:
    """Parse CLI arguments and run the selected job. The Spark session is only created if the arguments are valid."""
    options = vars(_build_parser().parse_args(argv))
    function = JOBS[options["job"]]
    args = []
    kwargs = {}
    for parameter in _get_job_parameters(function):
        if parameter.kind is parameter.VAR_POSITIONAL:
            args.extend(options[parameter.name])
        elif parameter.default is parameter.empty:
            args.append(options[parameter.name])
        else:
            kwargs[parameter.name] = options[parameter.name]
    function(session_factory(), *args, **kwargs)


def main() -> None:
    """Run the job named on the command line, logging its progress."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("trailhouse").setLevel(logging.INFO)
    run(None)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="trailhouse", description="Event tracking and analytics jobs for Spark."
    )
    commands = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, function in JOBS.items():
        command = commands.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        for parameter in _get_job_parameters(function):
            if parameter.kind is parameter.VAR_POSITIONAL:
                command.add_argument(parameter.name, nargs="+")
            elif parameter.default is parameter.empty:
                command.add_argument(
                    parameter.name, choices=_ARGUMENT_CHOICES.get(parameter.name)
                )
            else:
                flag = f"--{parameter.name.replace('_', '-')}"
                command.add_argument(
                    flag, type=type(parameter.default), default=parameter.default
                )
    return parser


def _get_job_parameters(function: Job) -> list[inspect.Parameter]:
    return list(inspect.signature(function).parameters.values())[1:]


def _check_no_leftover_folders(warehouse: Warehouse) -> None:
    """Exit with an error if obsolete folders from earlier runs remain, since they keep deleted data on disk."""
    if folders := obsolete_folders(warehouse):
        raise SystemExit(
            "\n".join(
                ["The tables are rewritten. To finish, remove these folders:", *folders]
            )
        )


def _write_or_show(df: DataFrame, output: str) -> None:
    """Write ``df`` as Parquet to ``output``, which must not exist yet, or show its first rows if no path is given."""
    if output:
        df.write.parquet(output)
    else:
        df.show(MAX_DISPLAY_ROWS, truncate=False)
