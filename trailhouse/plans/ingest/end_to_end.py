"""End-to-end batch jobs that chain the ingestion stages. Rerunning an interrupted job completes the remaining work."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import when

from trailhouse.functions.expressions import with_columns_evaluated_once
from trailhouse.plans.ingest.capture import Capture
from trailhouse.plans.ingest.collect import (
    Collector,
    outcome_columns,
    enriched_fields,
    is_accepted,
    validate_requests,
    record_type,
)
from trailhouse.plans.ingest.decode import (
    DECODED_COLUMNS,
    validate_envelopes,
    envelope_struct,
)
from trailhouse.plans.ingest.load import Loader, LoadReport, drop_valid_payloads
from trailhouse.session import staged
from trailhouse.sources.datasets import repartition_by_row_count
from trailhouse.sources.loads import content_load_id
from trailhouse.sources.warehouse import Warehouse


def ingest_requests(
    requests: DataFrame, warehouse: Warehouse, load_id: str | None = None
) -> LoadReport:
    """Collect and load logged requests, and write the outcome of each.

    There is no stream between the stages, so the loader reuses the bodies parsed by the collector. Payloads
    are only encoded for the few records that are quarantined.
    """
    load_id = load_id or content_load_id(requests)
    collector = Collector(warehouse.spark, warehouse.path)
    loader = Loader(warehouse)
    envelope = when(is_accepted(), envelope_struct(record_type(), enriched_fields()))
    validated = validate_envelopes(
        with_columns_evaluated_once(validate_requests(requests), envelope=envelope)
    )
    processed = validated.select(*outcome_columns(collector.shards), *DECODED_COLUMNS)
    with staged(drop_valid_payloads(processed)) as batch:
        collector.outcomes.append(batch, load_id)
        return loader.store_staged(batch.filter(is_accepted()), load_id)


def backfill_activity(
    activity: DataFrame, warehouse: Warehouse, load_id: str | None = None
) -> LoadReport:
    """Capture, collect and load a browser activity log, using browser timestamps as the server time."""
    capture = Capture(warehouse.spark, warehouse.path)
    load_id = capture.run(activity, load_id)
    return ingest_requests(
        repartition_by_row_count(capture.calls.read([load_id])), warehouse, load_id
    )
