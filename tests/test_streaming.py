"""Tests for streaming jobs across micro-batches: late data, restarts and batch replay after an interruption."""

from __future__ import annotations

from itertools import count
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, sequence, transform

from tests.comparing import assert_same_rows, collect_sorted_rows, run_sql
from tests.samples import (
    at,
    event,
    create_df,
    identify,
    raw_record,
    record,
    request,
    write_parquet,
)
from tests.stopping import stopped_after
from trailhouse import schemas
from trailhouse.sources.datasets import stream_files
from trailhouse.sources.warehouse import Warehouse
from trailhouse.streaming import queries
from trailhouse.streaming.catalog import STREAM_JOBS
from trailhouse.streaming.counters import PropertyCatalog
from trailhouse.streaming.ingest import LoaderStream, RecordRelay
from trailhouse.streaming.jobs import StreamJob
from trailhouse.streaming.replay import Replay, replay


class StreamingJobHarness:
    """Runs a named job on each batch, using a new job instance that can only recover state from disk."""

    def __init__(self, spark, folder, job_name):
        self.spark = spark
        self.folder = folder
        self.live = STREAM_JOBS[job_name]
        self.deliveries = count()
        self.output = str(folder / "output")

    def deliver(self, *inputs):
        """Write rows to each input, interrupt the batch between its write and commit, then replay it."""
        batch_number = next(self.deliveries)
        for input_index, (rows, schema) in enumerate(
            zip(inputs, self.live.inputs, strict=True)
        ):
            write_parquet(
                self.folder / f"input{input_index}" / f"{batch_number}.parquet",
                rows,
                schema,
            )
        with stopped_after(StreamJob, "_on_batch"):
            self._run()
        return self._run()

    def _run(self):
        job = self.live.create(self.spark, self.output)
        streams = (
            stream_files(self.spark, str(self.folder / f"input{input_index}"), schema)
            for input_index, schema in enumerate(self.live.inputs)
        )
        job.start(self.live.merge(*streams)).awaitTermination()
        return job


@pytest.fixture
def feed(spark, tmp_path):
    return lambda job_name: StreamingJobHarness(spark, tmp_path, job_name)


def test_collector_processes_each_request_exactly_once(feed):
    collector = (
        feed("collector").deliver([request({"user_id": "u"}), request("{")]).collector
    )
    assert (collector.records.read().count(), collector.outcomes.read().count()) == (
        1,
        2,
    )


def test_loader_evolves_schema_between_batches(spark, feed):
    harness = feed("loader")
    harness.deliver([record({"Plan": "a"}), record(record_type="identify")])
    harness.deliver([record({"plan": "b"}, time=at(days=-9)), raw_record("!")])
    warehouse = Warehouse(spark, harness.output)
    assert collect_sorted_rows(
        warehouse.events.read().select(warehouse.events.props())
    ) == [("Plan=a",), ("plan=b",)]
    assert warehouse.identifies.read().count() == 1


def test_later_batch_builds_expressions_only_for_new_keys(
    spark, warehouse, monkeypatch
):
    loader = LoaderStream(warehouse).loader
    loader.run(
        create_df(spark, [record({"seen_before": "a"})], schemas.RECORDS), "first"
    )
    spies = {
        name: Mock(wraps=getattr(F, name))
        for name in ("try_element_at", "map_filter", "count_if")
    }
    for name, spy in spies.items():
        monkeypatch.setattr(F, name, spy)
    loader.run(
        create_df(
            spark, [record({"seen_before": "b", "unseen": "c"})], schemas.RECORDS
        ),
        "second",
    )
    assert [spy.call_count for spy in spies.values()] == [1, 0, 0]
    stored_df = warehouse.events.read().select(warehouse.events.props())
    assert collect_sorted_rows(stored_df) == [
        ("seen_before=a",),
        ("seen_before=b|unseen=c",),
    ]


def test_batches_are_bounded_and_start_at_oldest_record(spark, tmp_path):
    for i in range(3):
        write_parquet(
            tmp_path / f"in/{i}.parquet", [record(time=at(days=i))], schemas.RECORDS
        )
    job = STREAM_JOBS["loader"].create(spark, str(tmp_path / "out"))
    job.start(
        stream_files(spark, str(tmp_path / "in"), schemas.RECORDS, files_per_batch=2)
    ).awaitTermination()
    table = job.loader.warehouse.events
    assert [
        [day.day for day in table.days_of_load(load_id)] for load_id in table.load_ids()
    ] == [[3, 4], [5]]


def test_replay_emits_ordered_bounded_batches_across_restart(spark, tmp_path):
    template_df = create_df(spark, [raw_record("")], schemas.RECORDS).drop(
        "sequence_number"
    )
    squares = transform(sequence(lit(10_000), lit(1)), lambda n: (n * n).cast("long"))
    records_df = template_df.withColumn("sequence_number", explode(squares))
    relay = RecordRelay(spark, str(tmp_path))
    replay(relay.start, Replay.in_order(records_df, "sequence_number", 2_100))
    batches = [
        sorted(row[0] for row in relay.records.read([load_id]).collect())
        for load_id in relay.records.load_ids()
    ]
    assert list(map(len, batches)) == [2_100] * 4 + [1_600]
    assert [n for batch in batches for n in batch] == [n**2 for n in range(1, 10_001)]


def test_property_catalog_batch_count_does_not_grow_with_backlog(
    spark, tmp_path, monkeypatch
):
    template_df = create_df(spark, [record({"seats": 2})], schemas.RECORDS).drop(
        "sequence_number"
    )
    backlog_df = spark.range(31_000).toDF("sequence_number").crossJoin(template_df)
    backlog_df.write.parquet(str(tmp_path / "stream_records.parquet"))
    load_ids = []
    original_apply = PropertyCatalog.apply

    def apply_spy(job, batch_df, load_id):
        load_ids.append(load_id)
        original_apply(job, batch_df, load_id)

    monkeypatch.setattr(PropertyCatalog, "apply", apply_spy)
    catalog_df = queries.stream_property_catalog(spark, str(tmp_path))
    assert collect_sorted_rows(
        catalog_df.select("property", "events", "typed_values")
    ) == [("seats", 31_000, 31_000)]
    assert len(load_ids) == 3


def test_duplicates_are_dropped_after_restart(feed):
    harness = feed("resend_filter")
    harness.deliver([raw_record("same"), raw_record("same"), raw_record("")])
    job = harness.deliver(
        [raw_record("same"), raw_record("same", partition_key="other")]
    )
    assert_same_rows(
        job.read().select("partition_key", "payload"),
        [("u", "same"), ("u", ""), ("other", "same")],
    )


def test_deduplication_keeps_one_unmodified_copy_of_each_record(spark, awkward_dir):
    deduplicated_rows = collect_sorted_rows(
        queries.stream_drop_resent_records(spark, awkward_dir)
    )
    _, input_rows = run_sql(
        "SELECT partition_key, payload, sequence_number, arrived_at FROM stream_records",
        awkward_dir,
    )
    assert set(deduplicated_rows) <= set(input_rows)
    assert sorted(row[:2] for row in deduplicated_rows) == sorted(
        {row[:2] for row in input_rows}
    )


def test_late_event_updates_hourly_count(feed):
    harness = feed("event_counts")
    harness.deliver([event(at(minutes=5)), event(at(days=30))])
    job = harness.deliver([event(at(minutes=1))])
    assert_same_rows(
        job.read(),
        [
            (at(), "Pageview", 2, at(minutes=5)),
            (at(days=30), "Pageview", 1, at(days=30)),
        ],
    )


def test_user_is_counted_once_across_batches_without_state_store(feed):
    harness = feed("active_users")
    harness.deliver([event(at(minutes=5), host=None)])
    job = harness.deliver(
        [
            event(at(minutes=6), host=None),
            event(at(minutes=7), host=None, user_id="late"),
        ]
    )
    assert_same_rows(
        job.read(), [(at(minutes=start), None, 2) for start in (-20, -10, 0)]
    )
    assert not (job.checkpoint / "state").exists()


def test_older_identity_link_does_not_overwrite_newer_link(feed):
    harness = feed("identity_map")
    harness.deliver([identify("a", "new", at(days=1))])
    assert collect_sorted_rows(
        harness.deliver([identify("a", "old", at())]).read()
    ) == [("a", "new", at(days=1), at(), 2)]


def test_alert_is_retracted_when_late_successes_lower_error_rate(feed):
    def make_logs(status, request_ids):
        base_log = {
            "request_time": "03/Mar/2025:00:01:00 +0000",
            "http_method": "POST",
            "status": status,
        }
        return [
            {**base_log, "request_id": str(request_id)} for request_id in request_ids
        ]

    harness = feed("error_alerts")
    assert collect_sorted_rows(
        harness.deliver(
            make_logs("500", [0, 1]) + make_logs("200", range(2, 10))
        ).read()
    ) == [(at(), 10, 2, 0.2)]
    assert (
        collect_sorted_rows(
            harness.deliver(make_logs("500", [0, 1]) + make_logs("200", [10])).read()
        )
        == []
    )


def test_late_event_merges_two_visits(feed):
    harness = feed("user_visits")
    assert (
        harness.deliver([event(at(days=-1)), event(at()), event(at(minutes=60))])
        .read()
        .count()
        == 3
    )
    job = harness.deliver([event(at(minutes=30), event_type="Clicked")])
    assert_same_rows(
        job.read(),
        [("u", at(days=-1), at(days=-1), 1, 1), ("u", at(), at(minutes=60), 3, 2)],
    )


def test_pre_login_join_matches_regardless_of_arrival_order(feed):
    harness = feed("pre_login_events")
    sign_in = identify("u", "account", at(minutes=10))
    harness.deliver(
        [
            event(at(minutes=-20), path="/early"),
            event(at(minutes=-21), path="/too-early"),
        ],
        [],
    )
    assert harness.deliver([], [sign_in]).read().count() == 1
    job = harness.deliver([event(at(minutes=-1), path="/late")], [sign_in])
    assert collect_sorted_rows(job.read().select("path")) == [("/early",), ("/late",)]


def test_checkout_transitions_from_pending_to_abandoned_to_completed(feed):
    harness = feed("abandoned_checkouts")
    started_at = at(minutes=-30)
    checkout = event(started_at, event_type="Checkout Started")
    assert (
        collect_sorted_rows(harness.deliver([checkout, event(at(minutes=30))]).read())
        == []
    )
    assert collect_sorted_rows(
        harness.deliver([event(at(days=5), session_id="someone else")]).read()
    ) == [("s", started_at, "u")]
    assert (
        collect_sorted_rows(
            harness.deliver(
                [event(at(minutes=30), event_type="Order Completed")]
            ).read()
        )
        == []
    )
