"""Tests for warehouse tables: storage layout, schema evolution and crash recovery."""

from __future__ import annotations

from datetime import timedelta, timezone
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import ParseException
from pyspark.sql.functions import desc, lit

from tests.comparing import collect_sorted_rows
from tests.samples import (
    at,
    data_files,
    event,
    create_events_df,
    create_df,
    identify,
    record,
    read_column_from_files,
)
from tests.stopping import stopped_at
from trailhouse import schemas
from trailhouse.plans.ingest.load import Loader
from trailhouse.sources import files
from trailhouse.sources.batch_log import BatchLog
from trailhouse.sources.files import Location, VersionedJsonFile
from trailhouse.sources.frames import create_local_df
from trailhouse.sources.loads import content_load_id
from trailhouse.sources.upsert_table import UpsertTable
from trailhouse.sources.warehouse import Warehouse

THREE_DAY_EVENTS = [
    event(at(days=day, hours=hour), user_id=f"u{day}")
    for hour in (23.9, 0, 12, 12)
    for day in range(3)
]


def test_files_are_partitioned_by_utc_day_and_sorted_by_time(spark, warehouse):
    warehouse.import_history(create_events_df(spark, THREE_DAY_EVENTS))
    for file in data_files(warehouse.path):
        parquet = pq.ParquetFile(file)
        times = parquet.read()["event_time"].to_pylist()
        assert times == sorted(times)
        assert {f"event_day={time.date()}" for time in times} == {file.parent.name}
        assert parquet.metadata.row_group(0).column(0).statistics.has_min_max


def test_retry_after_interrupted_commit_is_idempotent(spark, warehouse):
    events_df = create_events_df(spark, THREE_DAY_EVENTS)
    with stopped_at(
        Location,
        "write_json",
        lambda location, value: "_loads" in location.path and value,
    ):
        warehouse.events.append(create_events_df(spark, THREE_DAY_EVENTS[:8]), "first")
    assert not warehouse.events.has_load("first")
    for _ in range(2):
        warehouse.events.append(events_df, "first")
        assert collect_sorted_rows(warehouse.events.read()) == collect_sorted_rows(
            events_df
        )


def test_loads_since_includes_late_commits(spark, warehouse):
    table = warehouse.events
    events_df = create_events_df(spark, THREE_DAY_EVENTS[:1])
    with stopped_at(
        Location,
        "write_json",
        lambda location, value: "_loads" in location.path and value,
    ):
        table.append(events_df, "stopped")
    assert table.loads_since(None) == ([], 0)
    table.append(events_df, "whole")
    assert table.loads_since(0) == (["whole"], 2)
    table.append(events_df, "stopped")
    assert (table.loads_since(2), table.loads_since(3)) == ((["stopped"], 3), ([], 3))


def test_output_of_killed_job_is_never_committed(spark, warehouse):
    warehouse.events.append(create_events_df(spark, THREE_DAY_EVENTS[:1]), "first")
    [data_file] = data_files(warehouse.path)
    stale_file = (
        data_file.parent.parent
        / "_temporary/0/task_1_0001_m_000000"
        / data_file.parent.name
        / "part-stale.parquet"
    )
    stale_file.parent.mkdir(parents=True)
    stale_file.write_bytes(data_file.read_bytes())
    warehouse.events.append(create_events_df(spark, THREE_DAY_EVENTS[1:2]), "second")
    assert warehouse.events.read().count() == 2


def test_read_range_prunes_partitions(spark, warehouse):
    table = warehouse.import_history(create_events_df(spark, THREE_DAY_EVENTS)).events
    noon = at(days=1, hours=12).astimezone(timezone(timedelta(hours=14)))
    before_df = table.read_range(at(), noon)
    after_df = table.read_range(noon, at(days=2))
    assert (before_df.count(), after_df.count()) == (5, 3)
    assert {Path(file).parent.name for file in after_df.inputFiles()} == {
        "event_day=2025-03-04"
    }
    with pytest.raises(ValueError, match="time zone"):
        table.read_range(at().replace(tzinfo=None), noon)


def test_replace_days_deletes_only_files_created_in_current_run(spark, warehouse):
    table = warehouse.events
    with patch.object(files, "_made_in_this_run", set()):
        table.append(
            create_events_df(spark, [event(at(), user_id="earlier run")]), "earlier"
        )
    table.append(
        create_events_df(spark, [event(at(days=1), user_id="this run")]), "later"
    )

    table.replace_days(
        table.read_stored().withColumn("user_id", lit("new")), table.days()
    )
    assert collect_sorted_rows(table.read().select("user_id")) == [("new",), ("new",)]
    assert collect_sorted_rows(warehouse.sql("SELECT user_id FROM events")) == [
        ("new",),
        ("new",),
    ]
    assert read_column_from_files(warehouse.path, "user_id") == {"new", "earlier run"}
    [obsolete_folder] = warehouse.obsolete_folders()
    assert read_column_from_files(obsolete_folder, "user_id") == {"earlier run"}


def test_replace_days_rejects_rows_outside_target_partitions(spark, warehouse):
    table = warehouse.import_history(create_events_df(spark, THREE_DAY_EVENTS)).events
    with pytest.raises(ValueError, match="not being replaced"):
        table.replace_days(table.read_stored(), table.days()[:1])
    assert table.read().count() == len(THREE_DAY_EVENTS)


def test_colliding_property_keys_map_to_distinct_columns(spark, warehouse):
    keys = [
        "plan",
        "Plan",
        "PLAN",
        "User_Id",
        "event_day",
        "LOAD_ID",
        "",
        "_hit",
        "id",
        "İD",
        "a.b",
    ]
    columns = warehouse.events.widen(keys)
    assert {key for key in keys if columns[key] == key} == {"plan", "id", "a.b"}
    assert Warehouse(spark, warehouse.path).events.widen(reversed(keys)) == columns
    assert len(warehouse.sql("SELECT * FROM events").columns) == len(
        schemas.EVENTS
    ) + len(keys)


def test_property_keys_do_not_depend_on_batch_boundaries(spark, tmp_path):
    records = [
        record({"z": "1", "A": "2"}),
        record({"z": "3", "b": 4}),
        record({"d": None, "a": "7"}),
    ]
    for name, batches in (("whole", [records]), ("split", [records[:1], records[1:]])):
        warehouse = Warehouse(spark, str(tmp_path / name))
        for batch in batches:
            Loader(warehouse).run(create_df(spark, batch, schemas.RECORDS))
        assert warehouse.events.property_columns().keys() == {"A", "a", "b", "d", "z"}
        assert collect_sorted_rows(
            warehouse.events.read().select(warehouse.events.props())
        ) == [("A=2|z=1",), ("a=7",), ("b=4|z=3",)]


def test_sql_does_not_affect_temp_view_with_same_name(spark, warehouse):
    warehouse.import_history(
        create_events_df(spark, THREE_DAY_EVENTS),
        create_df(spark, [identify("a", "b")], schemas.IDENTIFIES),
    )
    spark.range(99).createTempView("events")
    try:
        ordered_df = warehouse.sql(
            "WITH u AS (SELECT DISTINCT user_id FROM events) SELECT * FROM u ORDER BY 1 DESC;"
        )
        assert [row.user_id for row in ordered_df.collect()] == ["u2", "u1", "u0"]
        assert spark.table("events").count() == 99
        assert (
            spark.table(f"{warehouse.database}.identifies").columns
            == schemas.IDENTIFIES.names
        )
        with pytest.raises(ParseException):
            warehouse.sql("DROP VIEW events")
    finally:
        spark.catalog.dropTempView("events")


def test_sql_discovers_new_partitions_and_columns(spark, warehouse):
    assert warehouse.sql("select * from events").count() == 0
    warehouse.import_history(create_events_df(spark, [event(plan="pro")]))
    assert collect_sorted_rows(
        warehouse.sql("select plan from events -- a comment")
    ) == [("pro",)]


def test_sql_reads_new_rows_in_existing_partitions_without_rerunning_ddl(
    spark, warehouse
):
    warehouse.import_history(create_events_df(spark, [event()]))
    assert warehouse.sql("select * from events").count() == 1
    warehouse.import_history(create_events_df(spark, [event()]), load_id="more")
    with patch.object(spark, "sql", wraps=spark.sql) as sql_spy:
        assert warehouse.sql("select * from events").count() == 2
    assert sql_spy.call_count == 1


def test_batch_log_append_is_atomic_and_idempotent(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), "id long")
    with stopped_at(Location, "publish_as"):
        log.append(spark.range(3), "one")
    assert (log.load_ids(), log.read().count()) == ([], 0)
    log.append(spark.range(3), "one")
    log.append(spark.range(3), "one")
    assert (log.load_ids(), log.read().count()) == (["one"], 3)
    with pytest.raises(ValueError, match="load id"):
        log.append(spark.range(3), "../elsewhere")


def test_snapshot_compaction_preserves_upserts_and_deletes(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), "key string, value int", ["key"], changes_per_snapshot=2
    )
    expected = {}
    for i, (key, deleted_key) in enumerate(
        [("a", None), ("b", "a"), (None, "c"), ("a", "b"), ("c", "b")] * 2
    ):
        changes = [(key, i, False), (deleted_key, i, True)]
        table.upsert(
            create_local_df(
                spark, changes, "key string, value int, is_deleted boolean"
            ),
            f"load-{i}",
        )
        expected[key] = i
        expected.pop(deleted_key, None)
        assert dict(table.read().collect()) == expected
    table.upsert(create_local_df(spark, [("a", -1)], "key string, value int"), "load-0")
    assert dict(table.read().collect()) == expected
    assert len(list((tmp_path / "snapshots").iterdir())) == 2


def test_truncated_json_file_falls_back_to_previous_version(spark, tmp_path):
    json_file = VersionedJsonFile(Location(spark, str(tmp_path)))
    json_file.write({"n": 1})
    (tmp_path / "00000002.json").write_text('{"n"')
    assert json_file.read() == {"n": 1}
    json_file.write({"n": 3})
    assert json_file.read() == {"n": 3}


def test_content_load_id_ignores_row_order_but_not_duplicates(spark):
    df = spark.range(50)
    assert content_load_id(df) == content_load_id(df.orderBy(desc("id")).repartition(3))
    assert (
        len(
            {
                content_load_id(df),
                content_load_id(df.union(df)),
                content_load_id(spark.range(1, 51)),
            }
        )
        == 3
    )


def test_content_load_id_distinguishes_null_positions(spark):
    null_y_df, null_x_df = (
        create_local_df(spark, [row], "x string, y string")
        for row in (("a", None), (None, "a"))
    )
    assert content_load_id(null_y_df) != content_load_id(null_x_df)
