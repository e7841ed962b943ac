"""Tests for maintenance jobs: which files they rewrite, recovery after interruption, and idempotency."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_same_rows, collect_sorted_rows, run_sql
from tests.samples import (
    at,
    data_files,
    event,
    create_events_df,
    create_df,
    identify,
    raw_record,
    record,
    read_column_from_files,
)
from tests.stopping import stopped_at
from trailhouse import schemas
from trailhouse.plans.identity.persons import PersonTable
from trailhouse.plans.ingest.load import Loader
from trailhouse.plans.maintenance import queries
from trailhouse.plans.maintenance.compaction import compact, summarize_files_by_day
from trailhouse.plans.maintenance.duplicates import (
    COPY_COUNT_COLUMN,
    deduplicate_events,
)
from trailhouse.plans.maintenance.erasure import erase_users
from trailhouse.plans.maintenance.history import PropertyHistory
from trailhouse.plans.maintenance.profiles import UserProfiles
from trailhouse.plans.maintenance.replay import QuarantineReplay
from trailhouse.plans.maintenance.retention import RetentionPolicy, apply_retention
from trailhouse.plans.maintenance.retyping import TypedEvents
from trailhouse.plans.maintenance.rollup import DailyRollup
from trailhouse.plans.maintenance.side_tables import SideTables
from trailhouse.plans.maintenance.spellings import merge_case_variants
from trailhouse.sources import datasets
from trailhouse.sources.day_table import DayPartitionedTable
from trailhouse.sources.files import Location
from trailhouse.sources.warehouse import Warehouse


def day(offset):
    return at(days=offset).date()


def partition_files(warehouse, day_offset):
    return {
        file
        for file in data_files(warehouse.path)
        if file.parent.name == f"event_day={day(day_offset)}"
    }


def is_sorted(file):
    event_times = pq.ParquetFile(file).read()["event_time"].to_pylist()
    return event_times == sorted(event_times)


@pytest.fixture
def scattered(spark, warehouse):
    """Return an events table with three files on day 0, one sorted file on day 1 and one unsorted file on day 2."""
    table = warehouse.events
    for file_index in range(3):
        rows = [
            event(at(seconds=i * 7919 % 1000), path=f"/{file_index}/{i}")
            for i in range(200)
        ]
        table.append(create_events_df(spark, rows), f"part-{file_index}", sort=False)
    table.append(create_events_df(spark, [event(at(days=1))]), "sorted")
    unsorted_df = create_events_df(
        spark, [event(at(days=2, hours=hour)) for hour in (2, 3, 1)]
    ).coalesce(1)
    table.append(unsorted_df, "unsorted", sort=False)
    return table


def test_compaction_rewrites_only_fragmented_or_unsorted_partitions(
    warehouse, scattered
):
    rows_before = collect_sorted_rows(scattered.read())
    untouched_files = partition_files(warehouse, 1)
    assert compact(scattered) == {day(0): (3, 1), day(1): (1, 1), day(2): (1, 1)}
    assert collect_sorted_rows(scattered.read()) == rows_before
    assert partition_files(warehouse, 1) == untouched_files

    compacted_files = data_files(warehouse.path)
    assert len(compacted_files) == 3 and all(map(is_sorted, compacted_files))
    compact(scattered)
    scattered.append(scattered.read(), "part-0")
    assert data_files(warehouse.path) == compacted_files


def test_partition_above_target_size_compacts_to_multiple_files(scattered):
    target_size = summarize_files_by_day(scattered)[day(0)].size * 2 // 3
    assert compact(scattered, target_size)[day(0)] == (3, 2)


def test_interrupted_compaction_does_not_lose_or_duplicate_rows(scattered):
    rows_before = collect_sorted_rows(scattered.read())
    with stopped_at(
        Location, "write_json", lambda location, _: "_generations" in location.path
    ):
        compact(scattered)
    assert collect_sorted_rows(scattered.read()) == rows_before
    assert scattered.obsolete_folders() == []
    with stopped_at(DayPartitionedTable, "remove_own_obsolete_folders"):
        compact(scattered)
    assert collect_sorted_rows(scattered.read()) == rows_before
    assert set(compact(scattered).values()) == {(1, 1)}


def test_compaction_report(spark, awkward_dir):
    report_df = queries.compact_event_days(spark, awkward_dir)
    _, expected = run_sql(
        "SELECT timezone('UTC', event_time)::DATE, count(*), count(DISTINCT stored_events), "
        "min(event_time), max(event_time), 1 FROM stored_events GROUP BY 1",
        awkward_dir,
    )
    assert_same_rows(report_df.drop("files_before"), expected)
    assert max(row.files_before for row in report_df.collect()) > 1


def test_deduplication_is_idempotent(spark, awkward_dir):
    deduped_df = deduplicate_events(datasets.stored_events(spark, awkward_dir)).drop(
        COPY_COUNT_COLUMN
    )
    assert collect_sorted_rows(
        deduplicate_events(deduped_df).drop(COPY_COUNT_COLUMN)
    ) == collect_sorted_rows(deduped_df)


@pytest.mark.parametrize("stop_before", [None, "identifies"])
def test_erasure_removes_user_data_from_all_files(spark, warehouse, stop_before):
    events = [
        event(at(days=0), user_id="anonymous", session_id="signed in"),
        event(at(days=0), user_id="anonymous", session_id="other"),
        event(at(days=1), user_id="leaver", session_id="signed in"),
        event(at(days=2), user_id="stayer"),
    ]
    identifies = [
        identify("anonymous", "leaver", session_id="signed in"),
        identify("x", "stayer", at(days=2)),
    ]
    warehouse.import_history(
        create_events_df(spark, events),
        create_df(spark, identifies, schemas.IDENTIFIES),
    )
    requests_df = create_df(spark, [{"user_id": "leaver"}], schemas.ERASURE_REQUESTS)
    untouched_files = partition_files(warehouse, 2)

    if stop_before:
        with stopped_at(
            DayPartitionedTable,
            "replace_days",
            lambda table, *_: table is warehouse.tables[stop_before],
        ):
            erase_users(warehouse, requests_df)
    assert collect_sorted_rows(erase_users(warehouse, requests_df)) == [
        ("events", day(0), 2, 1, 1),
        ("events", day(1), 1, 1, 0),
        ("events", day(2), 1, 0, 1),
        ("identifies", day(0), 1, 1, 0),
        ("identifies", day(2), 1, 0, 1),
    ]
    assert read_column_from_files(warehouse.path, "session_id") == {"other", "s"}
    assert partition_files(warehouse, 2) == untouched_files


def test_erasure_propagates_to_side_tables_and_later_replays(spark, warehouse):
    events = [
        event(at(days=0), user_id="kiosk", session_id="signed in", campaign="secret"),
        event(at(days=1), user_id="kiosk", campaign="open"),
        event(at(days=2), user_id="a leaver"),
    ]
    identifies = [
        identify("kiosk", "a leaver", session_id="signed in"),
        identify("kiosk", "x"),
        identify("y", "z"),
    ]
    identifies.append(identify("a leaver", "y"))
    repairable_records = [
        record({"user_id": user, "client_event_time": "soon"})
        for user in ("a leaver", "stayer")
    ]
    records_df = create_df(
        spark,
        [*repairable_records, raw_record("!", partition_key="a leaver")],
        schemas.RECORDS,
    )
    side_tables = SideTables(
        warehouse.import_history(
            create_events_df(spark, events),
            create_df(spark, identifies, schemas.IDENTIFIES),
        )
    )
    Loader(warehouse).run(records_df, "records")
    side_tables.refresh()

    requests_df = create_df(spark, [{"user_id": "a leaver"}], schemas.ERASURE_REQUESTS)
    with stopped_at(PersonTable, "rebuild"):
        erase_users(warehouse, requests_df)
    erase_users(warehouse, requests_df)
    side_tables.refresh()
    assert side_tables.quarantine.has_load("records")
    assert collect_sorted_rows(side_tables.profiles.read()) == [
        ("kiosk", at(days=1), at(days=1), 1, "open", None)
    ]
    assert dict(side_tables.persons.read().collect()) == {
        "kiosk": "kiosk",
        "x": "kiosk",
        "y": "y",
        "z": "y",
    }
    assert read_column_from_files(f"{warehouse.path}/quarantine", "payload") == {
        repairable_records[1]["payload"]
    }
    for table_name in ("user_profiles", "persons"):
        assert "a leaver" not in read_column_from_files(
            f"{warehouse.path}/{table_name}", "user_id"
        )
    assert collect_sorted_rows(side_tables.replay.run().select("user_id")) == [
        ("stayer",)
    ]


def test_retention_modifies_only_old_partitions_and_is_idempotent(spark, warehouse):
    events = [
        event(at(days=offset), ip_address=f"192.0.2.{offset}") for offset in range(4)
    ]
    identifies_df = create_df(
        spark, [identify("a", "b", at(days=4))], schemas.IDENTIFIES
    )
    warehouse.import_history(create_events_df(spark, events), identifies_df)
    policy = RetentionPolicy(keep_days=4, keep_address_days=2)
    untouched_files = partition_files(warehouse, 3)
    outcomes = collect_sorted_rows(
        apply_retention(warehouse, policy).select("event_day", "outcome", "rows_after")
    )
    assert [row[1:] for row in outcomes] == [
        ("dropped", 0),
        ("masked", 1),
        ("masked", 1),
        ("kept", 1),
        ("kept", 1),
    ]
    assert read_column_from_files(warehouse.path, "ip_address") == {None, "192.0.2.3"}
    assert (partition_files(warehouse, 0), partition_files(warehouse, 3)) == (
        set(),
        untouched_files,
    )

    files_before = data_files(warehouse.path)
    apply_retention(warehouse, policy)
    assert data_files(warehouse.path) == files_before


def test_replay_loads_each_repairable_record_exactly_once(spark, warehouse):
    loader = Loader(warehouse)
    replay = QuarantineReplay(warehouse)
    loader.run(
        create_df(
            spark,
            [record({"client_event_time": 5, "fresh": "x"}), raw_record("!")],
            schemas.RECORDS,
        )
    )
    with stopped_at(Loader, "store"):
        replay.run()
    loader.run(
        create_df(
            spark,
            [record({"client_event_time": None}, time=at(days=1))],
            schemas.RECORDS,
        )
    )
    assert (replay.run().count(), replay.run().count()) == (1, 0)
    assert_same_rows(
        warehouse.events.read().select("client_event_time", "fresh"),
        [(at(), "x"), (at(days=1), None)],
    )
    assert collect_sorted_rows(replay.still_quarantined().select("reason")) == [
        ("undecodable",)
    ]


def test_profile_merge_is_order_independent_and_idempotent(spark, tmp_path):
    early_df = create_events_df(
        spark,
        [
            event(at(), campaign="first", plan="free"),
            event(at(days=2), campaign="", plan=""),
        ],
    )
    late_df = create_events_df(
        spark, [event(at(days=1), campaign="second", plan="pro")]
    )
    for name, batches in (
        ("forwards", [early_df, late_df, early_df]),
        ("backwards", [late_df, early_df]),
    ):
        profiles = UserProfiles(spark, str(tmp_path / name))
        for batch_df in batches:
            profiles.merge(batch_df)
        assert collect_sorted_rows(profiles.read()) == [
            ("u", at(), at(days=2), 3, "first", "pro")
        ]


def test_new_identity_links_merge_existing_persons(spark, tmp_path):
    persons = PersonTable(spark, str(tmp_path))
    old_links_df = create_df(
        spark,
        [identify("b", "y"), identify("c", "z"), identify("m", "n")],
        schemas.IDENTIFIES,
    )
    new_links_df = create_df(
        spark, [identify("y", "z"), identify("z", "a")], schemas.IDENTIFIES
    )
    for links_df, load_id in (
        (old_links_df, "old"),
        (new_links_df, "new"),
        (new_links_df, "new-again"),
    ):
        persons.merge(links_df, load_id)
    assert_same_rows(
        persons.read(), [*((user, "a") for user in "abcyz"), ("m", "m"), ("n", "m")]
    )


def test_rollup_refreshes_incrementally_after_appends_and_rewrites(spark, warehouse):
    rollup = DailyRollup(warehouse)
    table = warehouse.events
    warehouse.import_history(
        create_events_df(spark, [event(at(days=offset)) for offset in range(3)])
    )
    assert rollup.refresh() == {day(0), day(1), day(2)}
    untouched_files = partition_files(warehouse, 2)

    table.append(
        create_events_df(spark, [event(at(days=1)), event(at(days=1), user_id="late")]),
        "late",
    )
    table.replace_days(table.read_stored([]), [day(0)])
    assert (rollup.refresh(), rollup.refresh()) == ({day(0), day(1)}, set())
    assert collect_sorted_rows(rollup.read()) == [
        (day(1), "Pageview", 3, 2),
        (day(2), "Pageview", 1, 1),
    ]
    assert partition_files(warehouse, 2) == untouched_files


def test_retyping_preserves_uncastable_values_as_strings_and_is_idempotent(
    spark, warehouse
):
    edge_cases = [
        ("007", "0." + "1" * 19),
        (str(2**63), "1.5" + "0" * 30),
        ("", "1" * 21),
    ]
    rows = [event(user_id="usual", n="1", d="2.5")] * 3 + [
        event(n=n, d=d) for n, d in edge_cases
    ]
    typed_events = TypedEvents(warehouse.import_history(create_events_df(spark, rows)))
    typed_events.refresh()
    assert_same_rows(
        warehouse.sql(
            "SELECT n, d::double, _misfits['n'], _misfits['d'] FROM typed_events WHERE user_id = 'u'"
        ),
        [
            (7, None, None, edge_cases[0][1]),
            (None, 1.5, edge_cases[1][0], None),
            (None, None, *edge_cases[2]),
        ],
    )
    files_before = data_files(warehouse.path)
    typed_events.refresh()
    assert data_files(warehouse.path) == files_before


def test_case_variants_merge_into_most_frequent_and_conflicts_are_recorded(
    spark, warehouse, tmp_path
):
    payloads = [
        {"Plan": "a"},
        {"Plan": "b", "plan": "c"},
        {"Plan": "a", "PLAN": "a"},
        {"plan": "", "Host": "x", "é": None},
    ]
    Loader(warehouse).run(
        create_df(spark, [*map(record, payloads), record({"É": "y"})], schemas.RECORDS)
    )
    target = Warehouse(spark, str(tmp_path / "clean"))
    with stopped_at(
        DayPartitionedTable, "append", lambda table, *_: table is target.events
    ):
        merge_case_variants(warehouse.events.read(), target)
    assert_same_rows(
        merge_case_variants(warehouse.events.read(), target),
        [
            ("Plan", 3, 4, 3, 1, 1),
            ("Host", 1, 1, 1, 0, 0),
            ("é", 1, 0, 0, 0, 0),
            ("É", 1, 1, 1, 0, 0),
        ],
    )
    assert_same_rows(
        target.sql("SELECT Plan FROM events"), [("a",), ("b",), ("a",), ("",), (None,)]
    )
    assert collect_sorted_rows(
        target.sql("SELECT property, spelling, value FROM property_conflicts")
    ) == [("Plan", "plan", "c")]


def test_late_arriving_events_split_and_merge_history_versions(spark, tmp_path):
    history = PropertyHistory(spark, str(tmp_path), ["plan"])

    def merge_and_read(*observations):
        history.merge(
            create_events_df(
                spark,
                [event(at(days=offset), plan=plan) for offset, plan in observations],
            )
        )
        return collect_sorted_rows(
            history.table.read().select("version", "property_value", "valid_to")
        )

    assert merge_and_read((0, "pro"), (2, "pro")) == [(1, "pro", None)]
    assert merge_and_read((1, "free")) == [
        (1, "pro", at(days=1)),
        (2, "free", at(days=2)),
        (3, "pro", None),
    ]
    assert (
        merge_and_read((1, "pro")) == merge_and_read((1, "free")) == [(1, "pro", None)]
    )
