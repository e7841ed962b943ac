"""The reports and models that can be run by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from trailhouse import schemas
from trailhouse.plans.analytics import (
    activity,
    attribution,
    audiences,
    experiments,
    forms,
    journeys,
    pages,
    properties,
    revenue,
    sessions,
    sketches,
)
from trailhouse.plans.identity import links, persons
from trailhouse.plans.ingest.columns import column_usage
from trailhouse.plans.ingest.load import unknown_record_types
from trailhouse.plans.models import (
    bots,
    churn,
    conversion,
    devices,
    forecast,
    recommendations,
    segments,
)
from trailhouse.plans.operations import clocks, intake, traffic
from trailhouse.sources.warehouse import Warehouse

# Takes a warehouse and a folder for whatever it saves beside its result.
Report = Callable[[Warehouse, str], DataFrame]

_INPUTS: dict[str, Callable[[Warehouse, str], DataFrame | str]] = {
    "events": lambda warehouse, _: warehouse.events.read(),
    "identifies": lambda warehouse, _: warehouse.identifies.read(),
    "persons": lambda warehouse, _: persons.resolve_persons(
        warehouse.identifies.read()
    ),
    "output": lambda _, output: output,
}


def _build_reports(
    inputs: list[str], *functions: Callable[..., DataFrame]
) -> dict[str, Report]:
    """Reports, by function name, that pass the named inputs to each function."""

    def report(function: Callable[..., DataFrame]) -> Report:
        return lambda warehouse, output: function(
            **{name: _INPUTS[name](warehouse, output) for name in inputs}
        )

    return {function.__name__: report(function) for function in functions}


REPORTS: dict[str, Report] = {
    **_build_reports(
        ["events"],
        activity.daily_activity,
        activity.device_breakdown,
        activity.rolling_active_users,
        activity.returning_users,
        activity.retention_cohorts,
        column_usage,
        properties.profile_properties,
        properties.top_property_values,
        properties.segment_cube,
        audiences.undecided_shoppers,
        audiences.sample_by_user,
        sessions.session_summary,
        sessions.split_visits,
        sessions.referrer_sources,
        pages.top_pages,
        pages.page_engagement,
        pages.page_transitions,
        pages.page_importance,
        forms.form_abandonment,
        forms.form_field_dwell,
        journeys.conversion_funnel,
        journeys.paths_to_conversion,
        journeys.frequent_event_sequences,
        revenue.daily_revenue,
        revenue.cohort_revenue,
        attribution.campaign_attribution,
        attribution.markov_attribution,
        experiments.experiment_results,
        sketches.audience_overlap,
        sketches.heavy_hitters,
        traffic.traffic_anomalies,
        traffic.address_bursts,
        clocks.clock_skew_by_session,
        clocks.correct_client_times,
        clocks.delay_percentiles,
        bots.detect_bot_sessions,
    ),
    **_build_reports(["identifies"], links.current_identity, persons.resolve_persons),
    **_build_reports(
        ["events", "identifies"],
        links.stitch_events,
        links.lost_identifies,
        links.shared_identity_audit,
    ),
    **_build_reports(
        ["events", "persons"],
        persons.person_weekly_activity,
        persons.person_conversion_funnel,
    ),
    **_build_reports(
        ["events", "output"],
        churn.predict_churn,
        conversion.predict_session_conversion,
        segments.segment_users,
        recommendations.recommend_product_pages,
        forecast.forecast_hourly_traffic,
    ),
    **_build_reports(
        ["events", "identifies", "output"], devices.match_unlinked_devices
    ),
}

# Reports on raw input, each with the schema that it reads.
AUDITS = {
    "origins": (intake.origin_audit, schemas.REQUESTS),
    "late_records": (intake.late_records, schemas.RECORDS),
    "shard_load": (traffic.shard_load, schemas.RECORDS),
    "unknown_records": (unknown_record_types, schemas.RECORDS),
}
