"""End-to-end CLI tests covering the warehouse lifecycle."""

from __future__ import annotations

from unittest.mock import patch

import pytest

from tests.comparing import collect_sorted_rows
from tests.samples import (
    action,
    at,
    event,
    create_events_df,
    identify,
    format_iso,
    record,
    request,
    read_column_from_files,
    write_parquet,
)
from trailhouse import cli, schemas
from trailhouse.plans.identity.persons import PersonTable
from trailhouse.plans.maintenance.profiles import UserProfiles
from trailhouse.plans.reports import REPORTS
from trailhouse.sources import files
from trailhouse.sources.warehouse import Warehouse


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args):
        cli.run([str(arg) for arg in args], lambda: spark)
        return capsys.readouterr().out

    return run_cli


def test_end_to_end_from_ingestion_to_reports(spark, run, tmp_path, warehouse):
    body = {
        "event_type": "Pageview",
        "user_id": "u",
        "client_event_time": format_iso(at()),
    }
    request_rows = [
        request(body),
        request(body),
        request({**body, "user_id": "leaver"}),
        request({**body, "Plan": "pro", "client_event_time": "soon"}),
        request({**body, "prev_user_id": "u", "new_user_id": "account"}, "/identify"),
    ]
    requests_path = write_parquet(
        tmp_path / "requests.parquet", request_rows, schemas.REQUESTS
    )
    erasures_path = write_parquet(
        tmp_path / "erasures.parquet", [{"user_id": "leaver"}], schemas.ERASURE_REQUESTS
    )

    assert "events=3, identifies=1, unknown=0, quarantined=1" in run(
        "ingest", requests_path, warehouse.path
    )
    assert "soon" in run("replay", warehouse.path)
    assert "claiming_other_host" in run("audit", "origins", requests_path)
    run("export-users", erasures_path, warehouse.path, tmp_path / "export")
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "export/events")).select("user_id")
    ) == [("leaver",)]
    run("erase", erasures_path, warehouse.path)
    run("compact", warehouse.path)
    assert "kept" in run("expire", warehouse.path, "--keep-days", 7)
    assert run("obsolete", warehouse.path) == ""
    assert "|3  |" in run("sql", warehouse.path, "select count(*) n from events;")
    assert "pro" in run(
        "scan", warehouse.path, format_iso(at()), format_iso(at(days=1))
    )

    run("refresh", warehouse.path)
    profiles_df = UserProfiles(spark, f"{warehouse.path}/user_profiles").read()
    assert collect_sorted_rows(profiles_df.select("user_id", "events")) == [("u", 3)]
    assert PersonTable(spark, f"{warehouse.path}/persons").read().count() == 2
    run("retype", warehouse.path)
    assert "|3  |" in run("sql", warehouse.path, "select count(*) n from typed_events")
    assert "Plan" in run("merge-columns", warehouse.path, tmp_path / "merged")
    run("history", warehouse.path, tmp_path / "history", "--properties", "Plan")
    assert read_column_from_files(tmp_path / "history/versions", "property_value") == {
        "pro"
    }
    run("deduplicate", warehouse.path, tmp_path / "clean")
    run("report", "daily_activity", tmp_path / "clean", tmp_path / "report")
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "report/result"))) == [
        (at().date(), "Pageview", 2, 1, 0)
    ]


def test_runs_pipeline_stages_individually(spark, run, tmp_path, warehouse):
    activity_rows = [action("track", properties='{"size":1}')]
    activity_path = write_parquet(
        tmp_path / "activity.parquet", activity_rows, schemas.ACTIVITY
    )
    run("capture", activity_path, tmp_path / "captured")
    run("collect", tmp_path / "captured/calls", tmp_path / "collected")
    run("publish", tmp_path / "captured/calls", tmp_path / "shards", "--shards", 2)
    assert "size" in run("preview", tmp_path / "collected/records", warehouse.path)
    run("consume", tmp_path / "shards", tmp_path / "consumed")
    assert "events=1" in run("load", tmp_path / "consumed/records", warehouse.path)

    events_path = write_parquet(tmp_path / "events.parquet", [event()], schemas.EVENTS)
    identifies_path = write_parquet(
        tmp_path / "identifies.parquet", [identify("a", "b")], schemas.IDENTIFIES
    )
    run("import-history", events_path, identifies_path, warehouse.path)
    write_parquet(tmp_path / "inbox/records.parquet", [record()], schemas.RECORDS)
    run("stream", "loader", warehouse.path, tmp_path / "inbox")
    assert (warehouse.events.read().count(), warehouse.identifies.read().count()) == (
        3,
        1,
    )


def test_gateway_log_ingestion_is_idempotent_across_load_ids(
    spark, run, tmp_path, awkward_dir, warehouse
):
    log_path = f"{awkward_dir}/gateway_log.parquet"
    for name in ("first", "second"):
        run(
            "gateway-health",
            log_path,
            warehouse.path,
            "--load-id",
            name,
            "--output",
            tmp_path / name,
        )
    first, second = (
        collect_sorted_rows(spark.read.parquet(str(tmp_path / name)))
        for name in ("first", "second")
    )
    assert first == second != []
    warehouse.create_tables()
    assert "missing" in run("reconcile", log_path, warehouse.path)


def test_erase_and_expire_fail_when_partition_dirs_from_previous_run_remain(
    spark, run, tmp_path, warehouse
):
    with patch.object(files, "_made_in_this_run", set()):
        warehouse.import_history(
            create_events_df(
                spark, [event(at(days=day), user_id=f"u{day}") for day in range(3)]
            )
        )
    erasures_path = write_parquet(
        tmp_path / "erasures.parquet", [{"user_id": "u1"}], schemas.ERASURE_REQUESTS
    )
    with pytest.raises(SystemExit, match="event_day=2025-03-04"):
        run("erase", erasures_path, warehouse.path)
    with pytest.raises(SystemExit, match="event_day=2025-03-03"):
        run("expire", warehouse.path, "--keep-days", 1)


def test_rerunning_scheduled_report_overwrites_period(spark, run, warehouse):
    events_df = create_events_df(
        spark, [event(at(hours=hour)) for hour in (0, 6, 11.9, 12)]
    )
    args = (
        "schedule",
        warehouse.import_history(events_df).path,
        "totals",
        "select count(*) n from events",
        format_iso(at()),
    )
    run(*args, "--hours", 6, "--periods", 2)
    warehouse.import_history(events_df, load_id="again")
    run(*args, "--hours", 6)
    assert collect_sorted_rows(warehouse.sql("select * from totals")) == [
        (at(), 2),
        (at(hours=6), 2),
    ]


def test_nonexistent_warehouse_path_raises(run, tmp_path):
    with pytest.raises(FileNotFoundError):
        run("compact", tmp_path / "nowhere")


@pytest.mark.parametrize("name", REPORTS)
def test_every_report_runs_on_empty_warehouse(spark, tmp_path, name):
    REPORTS[name](
        Warehouse(spark, str(tmp_path / "new")), str(tmp_path / "output")
    ).collect()
