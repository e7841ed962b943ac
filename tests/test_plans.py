"""Tests for physical query plans: pruning and pushdown, repeated JSON parsing, and shuffle partitioning."""

from __future__ import annotations

import re

import pytest

from trailhouse.operators.funnel import find_fastest_runs
from trailhouse.plans.access import queries as access
from trailhouse.plans.analytics import queries as analytics
from trailhouse.plans.identity import queries as identity
from trailhouse.plans.ingest import collect, decode, steps
from trailhouse.schemas import PURCHASE_STEPS
from trailhouse.session import session_settings
from trailhouse.sources import datasets
from trailhouse.sources.upsert_table import UpsertTable


def purchase_runs(spark, data_dir):
    return find_fastest_runs(
        datasets.stored_events(spark, data_dir), "user_id", PURCHASE_STEPS
    )


@pytest.fixture
def plan_of(spark, capsys):
    def get_physical_plan(df):
        capsys.readouterr()
        with session_settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
            df.explain()
        return capsys.readouterr().out

    return get_physical_plan


def test_collect_and_decode_avoid_shuffles_and_python_udfs(spark, awkward_dir, plan_of):
    requests_df = spark.read.parquet(f"{awkward_dir}/api_requests.parquet")
    records_df = collect.get_accepted_records(collect.process_requests(requests_df))
    assert not re.search(
        "Exchange|Python|Arrow",
        plan_of(decode.to_event_rows(decode.decode_records(records_df))),
    )


def test_filters_do_not_reparse_json(spark, awkward_dir, plan_of):
    decoded_df = decode.decode_records(
        spark.read.parquet(f"{awkward_dir}/stream_records.parquet")
    )
    plan = plan_of(
        decode.to_event_rows(decoded_df).filter(
            "user_id = 'u' AND event_time > '2025-01-01'"
        )
    )
    assert sum("from_json" in line for line in plan.splitlines()) == 1


def test_time_range_scan_uses_partition_pruning_and_predicate_pushdown(
    spark, awkward_dir, plan_of
):
    plan = plan_of(access.scan_time_range(spark, awkward_dir))
    assert re.search(r"PartitionFilters: \[[^\]]*2025-04-07[^\]]*2025-04-10", plan)
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(event_time", plan)


def test_sql_time_range_prunes_partitions_of_both_tables(spark, awkward_dir, plan_of):
    warehouse = access.build_warehouse_from_tables(spark, awkward_dir)
    query = "SELECT host FROM events UNION ALL SELECT host FROM identifies"
    plan = plan_of(warehouse.sql(query, access.RANGE_START, access.RANGE_END))
    assert (
        len(re.findall(r"PartitionFilters: \[[^\]]*2025-04-07[^\]]*2025-04-10", plan))
        == 2
    )
    by_day_plan = plan_of(
        warehouse.sql("SELECT host FROM events_by_day WHERE event_day = '2025-04-08'")
    )
    assert re.search(r"PartitionFilters: \[[^\]]*2025-04-08", by_day_plan)


def test_report_uses_column_pruning_and_predicate_pushdown(spark, awkward_dir, plan_of):
    plan = plan_of(analytics.top_pages(spark, awkward_dir))
    assert (
        "ReadSchema: struct<event_type:string,user_id:string,host:string,path:string>"
        in plan
    )
    assert "EqualTo(event_type,Pageview)" in plan
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_merging_pending_changes_does_not_shuffle_or_rank_snapshot(
    spark, tmp_path, plan_of
):
    table = UpsertTable(spark, str(tmp_path), "id long", ["id"], changes_per_snapshot=2)
    for i in range(4):
        table.upsert(spark.range(i + 1), f"load-{i}")
    changes_plan, _, snapshot_plan = plan_of(table.read()).partition("LeftAnti")
    assert "Window" in changes_plan and "/snapshots/" not in changes_plan
    assert "/snapshots/" in snapshot_plan and not re.search(
        "Window|Exchange hashpartitioning", snapshot_plan
    )


def test_identity_stitching_scans_events_once_without_window_or_shuffle(
    spark, awkward_dir, plan_of
):
    plan = plan_of(identity.stitched_events(spark, awkward_dir))
    assert plan.count("FileScan") == 1
    assert not re.search("Window|Exchange hashpartitioning", plan)


@pytest.mark.parametrize(
    "query",
    [
        steps.assign_visitor_ids,
        analytics.page_engagement,
        analytics.form_field_dwell,
        purchase_runs,
        identity.lost_identifies,
    ],
)
def test_windows_over_raw_rows_are_partitioned_by_slice(
    spark, awkward_dir, without_broadcasts, plan_of, query
):
    plan = plan_of(query(spark, awkward_dir))
    assert not re.search("CartesianProduct|BroadcastNestedLoopJoin|Python", plan)
    assert re.search(r"Exchange hashpartitioning\([^)]*slice", plan)
