"""Tests for capture, collector and loader output that the SQL specs cannot express."""

from __future__ import annotations

import base64
import json
import re
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tests.comparing import (
    assert_same_rows,
    collect_dicts,
    collect_sorted_rows,
    run_sql,
)
from tests.samples import (
    action,
    at,
    data_files,
    event,
    create_events_df,
    create_df,
    format_iso,
    raw_record,
    record,
    request,
)
from tests.stopping import stopped_at
from trailhouse import schemas
from trailhouse.plans.analytics.revenue import daily_revenue
from trailhouse.plans.ingest import queries, steps
from trailhouse.plans.ingest.capture import (
    Capture,
    build_capture_requests,
    with_visitor_ids,
)
from trailhouse.plans.ingest.collect import Collector, process_requests, shard_number
from trailhouse.plans.ingest.columns import column_usage
from trailhouse.plans.ingest.end_to_end import backfill_activity, ingest_requests
from trailhouse.plans.ingest.json_logs import ingest_json_logs, line_quarantine
from trailhouse.plans.ingest.legacy import import_legacy, legacy_quarantine
from trailhouse.plans.ingest.load import Loader
from trailhouse.plans.ingest.shards import ShardedStream, ShardReader
from trailhouse.plans.operations.gateway import GatewayLog
from trailhouse.session import STAGE_IN_FILES, session_settings
from trailhouse.sources import datasets
from trailhouse.sources.batch_log import BatchLog
from trailhouse.sources.day_table import DayPartitionedTable
from trailhouse.sources.warehouse import Warehouse
from trailhouse.sql_specs import build_spec_sql


def accepted_requests(data_dir):
    columns = "request_id, partition_key, record_type, received_at, source_ip, body"
    return run_sql(
        f"SELECT {columns} FROM ({build_spec_sql('screened_requests')}) WHERE reason = 'accepted'",
        data_dir,
    )[1]


def expected_envelopes(data_dir):
    return {
        request_id: {
            "type": record_type,
            "data": {
                **json.loads(body),
                "server_event_time": format_iso(ts),
                "ip_address": ip,
            },
        }
        for request_id, _, record_type, ts, ip, body in accepted_requests(data_dir)
    }


def test_assigns_visitor_ids(spark, awkward_dir):
    _, expected_rows = run_sql(
        f"SELECT seq, user_id, user_set_by, session_id FROM ({build_spec_sql('actions')})",
        awkward_dir,
    )
    rows_by_seq = {
        row["seq"]: row
        for row in collect_dicts(steps.assign_visitor_ids(spark, awkward_dir))
    }
    generated_ids = defaultdict(set)
    assert len(rows_by_seq) == len(expected_rows)
    for seq, user_id, set_by, session_id in expected_rows:
        row = rows_by_seq[seq]
        assert (
            row["user_source"]
            == {"load": "cookie", "identify": "identify", None: "minted"}[set_by]
        )
        assert row["session_source"] == ("cookie" if session_id else "minted")
        for column, expected in (("user_id", user_id), ("session_id", session_id)):
            if expected:
                assert row[column] == expected
            else:
                generated_ids[row["browser_id"], column].add(row[column])
    ids = [generated_id for [generated_id] in generated_ids.values()]
    assert len(set(ids)) == len(ids) > 0
    assert all(re.fullmatch("[0-9a-z]{1,9}", generated_id) for generated_id in ids)


def test_generated_id_is_independent_of_other_log_rows(spark):
    rows = [action("load", browser_id=browser_id) for browser_id in "abc"]
    single_df, full_df = (
        with_visitor_ids(create_df(spark, batch, schemas.ACTIVITY))
        for batch in (rows[:1], rows)
    )
    assert collect_sorted_rows(single_df) == collect_sorted_rows(
        full_df.filter("browser_id = 'a'")
    )


def test_browser_hash_collisions_resolve_to_distinct_deterministic_ids(spark):
    def generate_user_ids(*browser_ids):
        activity_df = create_df(
            spark,
            [action("load", browser_id=browser_id) for browser_id in browser_ids],
            schemas.ACTIVITY,
        )
        return dict(
            with_visitor_ids(activity_df).select("browser_id", "user_id").collect()
        )

    user_ids = generate_user_ids("b10919418", "b12062760")
    assert (
        generate_user_ids("b12062760")["b12062760"]
        == user_ids["b10919418"]
        != user_ids["b12062760"]
    )
    assert generate_user_ids("b12062760", "b10919418") == user_ids


def test_identify_calls_chain_from_previous_user_id(spark):
    actions = [
        action("load", referrer=""),
        action(
            "identify",
            at(hours=1),
            new_user_id="a",
            referrer="r",
            user_agent="x",
            properties='{"k":1}',
        ),
        action("identify", at(hours=2), new_user_id="b"),
        action(
            "track",
            at(hours=2),
            event_type="Clicked",
            properties='{"n":1,"gone":null,"host":"mine"}',
        ),
    ]
    calls = (
        build_capture_requests(create_df(spark, actions, schemas.ACTIVITY))
        .orderBy("request_id")
        .collect()
    )
    pageview, first_identify, second_identify, click = (
        json.loads(call.body) for call in calls
    )
    context = {"session_id": pageview["session_id"], "path": "/a", "host": "shop.test"}
    assert [call.route for call in calls] == [
        "/track",
        "/identify",
        "/identify",
        "/track",
    ]
    assert first_identify.pop("client_event_time") == format_iso(at(hours=1))
    assert first_identify == {
        "prev_user_id": pageview["user_id"],
        "new_user_id": "a",
        **context,
    }
    assert (second_identify["prev_user_id"], click["user_id"], click["session_id"]) == (
        "a",
        "b",
        pageview["session_id"],
    )
    assert (pageview["referrer"], click["n"], click["gone"], click["host"]) == (
        "",
        "1",
        None,
        "mine",
    )


def test_call_bodies_are_flat_objects_of_strings(spark, awkward_dir):
    specs = {
        steps.build_track_events: "capture_track_calls",
        steps.build_identifies: "capture_identify_calls",
    }
    for step, spec in specs.items():
        bodies = {
            seq: json.loads(body) for seq, body in step(spark, awkward_dir).collect()
        }
        _, expected = run_sql(
            f"SELECT seq, host, path FROM ({build_spec_sql(spec)})", awkward_dir
        )
        assert_same_rows(
            [(seq, body["host"], body["path"]) for seq, body in bodies.items()],
            expected,
        )
        assert {type(value) for body in bodies.values() for value in body.values()} == {
            str,
            type(None),
        }


def test_collector_returns_expected_response_per_request_type(spark):
    body = {"user_id": "u", "prev_user_id": "p"}
    cases = [
        (request(None, "/anywhere", method="OPTIONS"), 200, None, None),
        (request(body, method="GET"), 400, "Bad Request", None),
        (request(body, "/invalid"), 400, "Bad Request", None),
        (request('"a string"'), 400, "Bad Request", None),
        (request(None), 500, None, None),
        (request({"user_id": "u"}, "/identify"), 500, None, None),
        (request({"user_id": 42}), 500, "Kinesis error", None),
        (request({"user_id": "42"}), 200, "Ok", "42"),
        (request(body), 200, "Ok", "u"),
        (request(body, "/identify"), 200, "Ok", "p"),
    ]
    responses_df = process_requests(
        create_df(spark, [case[0] for case in cases], schemas.REQUESTS)
    )
    expected = [
        (request_row["request_id"], *response) for request_row, *response in cases
    ]
    assert_same_rows(
        responses_df.select("request_id", "status", "message", "partition_key"),
        expected,
    )


def test_payloads_contain_body_and_server_fields(spark, awkward_dir):
    expected = expected_envelopes(awkward_dir)
    partition_keys = {row[0]: row[1] for row in accepted_requests(awkward_dir)}
    records = queries.collect_requests(spark, awkward_dir).collect()
    assert sorted(row.request_id for row in records) == sorted(expected)
    for (
        request_id,
        partition_key,
        record_type,
        server_time,
        ip_address,
        payload,
    ) in records:
        envelope = json.loads(base64.b64decode(payload, validate=True))
        assert envelope == expected[request_id]
        assert (partition_key, record_type) == (
            partition_keys[request_id],
            envelope["type"],
        )
        assert (server_time, ip_address) == (
            envelope["data"]["server_event_time"],
            envelope["data"]["ip_address"],
        )


def test_all_ingest_paths_preserve_numeric_values_and_types(spark, tmp_path):
    numbers = ["12345678901234567.89", "1e-400", "1e400", "12345678.50"]
    values = {
        f"n{index}": text
        for index, text in enumerate([*numbers, f'{{"k":[{",".join(numbers)}]}}'])
    }
    members = ",".join(f'"{key}": {text}' for key, text in values.items())
    expected = json.loads(f"{{{members}}}", parse_float=Decimal)

    [call] = build_capture_requests(
        create_df(
            spark, [action("track", properties=f"{{{members}}}")], schemas.ACTIVITY
        )
    ).collect()
    assert json.loads(call.body).items() >= values.items()

    standard_fields = f'"user_id":"u","client_event_time":"{format_iso(at())}"'
    bodies = [
        f"{{{standard_fields},{members}{spoofed_ip}}}"
        for spoofed_ip in ("", ',"ip_address":"forged"')
    ]
    requests_df = create_df(spark, map(request, bodies), schemas.REQUESTS)
    collector = Collector(spark, str(tmp_path / "collector"))
    collector.run(requests_df)
    for [payload] in collector.records.read().select("payload").collect():
        assert (
            json.loads(base64.b64decode(payload), parse_float=Decimal)["data"].items()
            >= expected.items()
        )

    staged_warehouse, direct_warehouse = (
        Warehouse(spark, str(tmp_path / name)) for name in ("staged", "fused")
    )
    Loader(staged_warehouse).run(collector.records.read())
    ingest_requests(requests_df, direct_warehouse)
    for warehouse in (staged_warehouse, direct_warehouse):
        assert collect_dicts(warehouse.events.read().select(*values)) == [values] * 2


def test_envelopes_by_route(spark, awkward_dir):
    expected = expected_envelopes(awkward_dir)
    for step, record_type in (
        (steps.track_envelopes, "event"),
        (steps.identify_envelopes, "identify"),
    ):
        actual = {
            row.request_id: json.loads(row.envelope)
            for row in step(spark, awkward_dir).collect()
        }
        assert actual == {
            request_id: envelope
            for request_id, envelope in expected.items()
            if envelope["type"] == record_type
        }


def test_record_write_failure_fails_batch_and_retry_completes_it(spark, tmp_path):
    collector = Collector(spark, str(tmp_path))
    requests_df = create_df(
        spark, [request({"user_id": "u"}), request("{")], schemas.REQUESTS
    )
    with stopped_at(BatchLog, "append", lambda log, *_: log is collector.records):
        collector.run(requests_df)
    for _ in range(2):
        collector.run(requests_df)
        assert (
            collector.records.read().count(),
            collector.outcomes.read().count(),
        ) == (1, 2)


def test_shard_assignment_and_per_key_order_are_preserved_across_appends(
    spark, awkward_dir, tmp_path
):
    stream = ShardedStream(spark, str(tmp_path))
    requests_df = datasets.api_requests(spark, awkward_dir)
    for batch_index in (0, 1, 0, 2):
        stream.append(
            requests_df.filter(col("request_id") % 3 == batch_index),
            shards=3,
            segment_records=20,
        )
    with pytest.raises(ValueError, match="3 shards"):
        stream.append(requests_df, shards=4)
    published_df = stream.records.read().select(
        "*", "_metadata.file_path", "_metadata.row_index"
    )
    rows_by_seq = {row["sequence_number"]: row for row in collect_dicts(published_df)}
    accepted = sorted(
        accepted_requests(awkward_dir), key=lambda req: (req[0] % 3, req[3], req[0])
    )
    counts, shard_by_key = Counter(), {}
    assert len(rows_by_seq) == published_df.count() == len(accepted)
    for request_id, key, *_ in accepted:
        row = rows_by_seq[request_id]
        counts.update([key, row["shard"], row["file_path"]])
        assert (row["append_number"], row["shard"]) == (
            request_id % 3 + 1,
            shard_by_key.setdefault(key, row["shard"]),
        )
        assert (row["key_position"], row["shard_position"]) == (
            counts[key],
            counts[row["shard"]],
        )
        assert f"/segment={(row['shard_position'] - 1) // 20}/" in row["file_path"]
        assert row["row_index"] + 1 == counts[row["file_path"]]


def test_shard_reader_delivers_records_exactly_once_in_bounded_batches(spark, tmp_path):
    def create_reader(name):
        return ShardReader(spark, str(tmp_path / "stream"), str(tmp_path / name))

    def get_batch_numbers(name):
        return [
            row.batch_number
            for row in create_reader(name)
            .delivered.read()
            .orderBy("shard_position")
            .collect()
        ]

    for num_requests in (3, 4):
        requests_df = create_df(
            spark,
            [request({"user_id": "u"}) for _ in range(num_requests)],
            schemas.REQUESTS,
        )
        ShardedStream(spark, str(tmp_path / "stream")).append(requests_df)
        with stopped_at(BatchLog, "append"):
            create_reader("early").take(2)
        for _ in range(2):
            create_reader("early").take(2)
    create_reader("late").take(2)
    assert (get_batch_numbers("early"), get_batch_numbers("late")) == (
        [1, 1, 2, 3, 3, 4, 4],
        [1, 1, 2, 2, 3, 3, 4],
    )


def test_keys_are_evenly_distributed_across_shards(spark):
    shard_sizes = dict(
        spark.range(800)
        .groupBy(shard_number(col("id").cast("string"), 8))
        .count()
        .collect()
    )
    assert sorted(shard_sizes) == list(range(8))
    assert max(shard_sizes.values()) <= 200


def test_load_reconciles_record_counts_and_is_idempotent(spark, awkward_dir, warehouse):
    records_df = datasets.stream_records(spark, awkward_dir)
    loader = Loader(warehouse)
    report = loader.run(records_df)
    row_counts = (
        warehouse.events.read().count(),
        warehouse.identifies.read().count(),
        loader.quarantine.read().count(),
    )
    assert row_counts == (report.events, report.identifies, report.quarantined)
    assert sum(row_counts) + report.unknown == records_df.count()
    assert warehouse.identifies.read().columns == schemas.IDENTIFIES.names

    files_before = data_files(warehouse.path)
    assert loader.run(records_df.repartition(2)) == report
    assert data_files(warehouse.path) == files_before


def test_loader_handles_boundary_timestamps(spark, warehouse):
    timestamps = ["0001-01-01", "1582-10-10T12:00Z", "9999-12-31T23:59:59Z"]
    timestamps += ["0001-01-01T00:00+01:00", "9999-12-31T23:59-01:00"]
    records = [
        record({"server_event_time": ts, "client_event_time": ts}) for ts in timestamps
    ]
    report = Loader(warehouse).run(create_df(spark, records, schemas.RECORDS))
    assert (report.events, report.quarantined) == (3, 2)
    assert [day.isoformat() for day in warehouse.events.days()] == [
        ts[:10] for ts in timestamps[:3]
    ]
    assert warehouse.events.read_load(report.load_id).count() == 3


def test_wide_payload_retains_all_keys_and_does_not_block_new_ones(spark, warehouse):
    wide_payload = {f"key{index}": index for index in range(1_500)}
    order = {
        "event_type": "Order Completed",
        "order_id": "o",
        "amount": "10.00",
        "currency": "USD",
    }
    for data in (wide_payload, order):
        Loader(warehouse).run(create_df(spark, [record(data)], schemas.RECORDS))
    usage = {
        row.column_name: row.filled_rows
        for row in column_usage(warehouse.events.read()).collect()
    }
    assert warehouse.events.property_columns().keys() == {*wide_payload, *order} - {
        "event_type"
    }
    assert {usage[key] for key in wide_payload} == {1}
    assert collect_sorted_rows(
        daily_revenue(warehouse.events.read()).select("currency", "revenue")
    ) == [("USD", Decimal(10))]
    assert collect_sorted_rows(
        warehouse.sql("SELECT max(order_id), max(key1499) FROM events")
    ) == [("o", "1499")]


def test_empty_batch_creates_both_tables(spark, warehouse):
    Loader(warehouse).run(create_df(spark, [], schemas.RECORDS))
    assert all(
        table.location.exists() and table.read().count() == 0
        for table in warehouse.tables.values()
    )


def test_new_keys_evolve_schema_without_rewriting_existing_files(spark, warehouse):
    warehouse.import_history(create_events_df(spark, [event(plan="old")]))
    files_before = data_files(warehouse.path)
    Loader(warehouse).run(
        create_df(spark, [record({"size": 3, "unset": None})] * 2, schemas.RECORDS)
    )
    stored_df = warehouse.events.read().select("plan", "size", "unset")
    assert_same_rows(
        stored_df, [("old", None, None), (None, "3", None), (None, "3", None)]
    )
    assert files_before < data_files(warehouse.path)
    assert len({file.parent for file in data_files(warehouse.path)}) == 1


@pytest.mark.parametrize("table", ["events", "identifies"])
def test_retry_after_partial_load_writes_no_duplicates(spark, warehouse, table):
    records_df = create_df(
        spark,
        [record(), record(record_type="identify"), raw_record("")],
        schemas.RECORDS,
    )
    with stopped_at(
        DayPartitionedTable,
        "append",
        lambda target, *_: target is warehouse.tables[table],
    ):
        Loader(warehouse).run(records_df)
    Loader(warehouse).run(records_df)
    assert collect_sorted_rows(warehouse.read_both()) == [("events",), ("identifies",)]
    assert Loader(warehouse).quarantine.read().count() == 1


@pytest.mark.parametrize("stage_in_files", ["false", "true"])
def test_accepted_request_with_invalid_client_time_is_quarantined(
    spark, warehouse, stage_in_files
):
    requests = [
        request({"user_id": "u", "client_event_time": ts})
        for ts in (format_iso(at()), "Invalid Date")
    ]
    with session_settings(spark, {STAGE_IN_FILES: stage_in_files}):
        report = ingest_requests(
            create_df(spark, requests, schemas.REQUESTS), warehouse
        )
    assert (
        warehouse.events.read().count(),
        Loader(warehouse).quarantine.read().count(),
    ) == (1, 1)
    assert (report.events, report.quarantined) == (1, 1)


def test_json_log_ingest_is_idempotent_and_quarantines_only_bad_lines_and_records(
    spark, warehouse, tmp_path
):
    body = json.dumps(
        {"user_id": "u", "client_event_time": format_iso(at()), "size": 3}
    )
    context = {
        "requestId": "not a number",
        "requestTimeEpoch": int(at().timestamp() * 1_000),
    }
    payloads = (record()["payload"], record(record_type="other")["payload"], "!")
    lines = {
        "requests": {
            "httpMethod": "POST",
            "path": "/track",
            "body": body,
            "requestContext": context,
        },
        "records": {
            "Records": [
                {"kinesis": {"sequenceNumber": n, "data": data}}
                for n, data in enumerate(payloads)
            ]
        },
        "access-log": {
            "requestId": "a",
            "requestTime": "03/Mar/2025:00:01:00 +0000",
            "status": "200",
        },
    }
    for log_type, line in lines.items():
        (tmp_path / log_type).write_text(f"[1]\n{json.dumps(line)}\n{{}} trailing\n")
    for _ in range(2):
        reports = ingest_json_logs(
            *(str(tmp_path / log_type) for log_type in lines), warehouse
        )
    assert [
        (report.events, report.unknown, report.quarantined) for report in reports
    ] == [(1, 0, 0), (1, 1, 1)]
    assert_same_rows(
        warehouse.events.read().select("event_time", "size"),
        [(at(), "3"), (at(), None)],
    )
    bad_lines = [
        (log_type, raw_line)
        for log_type in lines
        for raw_line in ("[1]", "{} trailing")
    ]
    assert_same_rows(line_quarantine(warehouse).read(), bad_lines)
    assert GatewayLog(spark, warehouse.path).requests.read().count() == 1
    assert Collector(spark, warehouse.path).outcomes.read().count() == 1


def test_backfill_is_idempotent(spark, warehouse):
    actions = [
        action("load"),
        action("identify", new_user_id="a"),
        action("track", properties='{"path":1}'),
    ]
    backfill_activity(create_df(spark, actions, schemas.ACTIVITY), warehouse)
    files_before = data_files(warehouse.path)
    report = backfill_activity(
        create_df(spark, reversed(actions), schemas.ACTIVITY), warehouse
    )
    assert (report.events, report.identifies, data_files(warehouse.path)) == (
        1,
        1,
        files_before,
    )
    rejected_df = Capture(spark, warehouse.path).refused.read()
    assert collect_sorted_rows(rejected_df.select("properties", "reason")) == [
        ('{"path":1}', "reserved_property")
    ]


def test_legacy_rows_are_imported_or_quarantined_exactly_once(
    spark, awkward_dir, warehouse
):
    export_df = datasets.legacy_events(spark, awkward_dir)
    for _ in range(2):
        import_legacy(export_df, warehouse)
    quarantined_df = legacy_quarantine(warehouse).read()
    assert warehouse.events.read().count() + quarantined_df.count() == export_df.count()
    assert collect_sorted_rows(quarantined_df.select("reason").distinct()) == [
        ("no_time",),
        ("no_user",),
    ]


def test_schema_evolution_adds_columns_for_discovered_keys(spark, awkward_dir):
    columns = steps.evolve_events_schema(spark, awkward_dir).collect()
    _, discovered = run_sql(build_spec_sql("discover_columns"), awkward_dir)
    assert {row.property for row in columns if row.is_new} == {
        row[0] for row in discovered
    }
    assert len({row.column_name.lower() for row in columns}) == len(columns)


def test_large_export_is_parsed_in_partitions_of_bounded_size(
    spark, warehouse, tmp_path, monkeypatch
):
    num_rows = 100 * spark.sparkContext.defaultParallelism
    path = str(tmp_path / "export")
    columns = (
        "id event_id",
        "timestamp_seconds(id) ts",
        "id user_id",
        "'view' event_type",
        "'{}' props",
    )
    spark.range(num_rows, numPartitions=1).selectExpr(*columns).write.parquet(path)
    partition_sizes = []
    original_append = warehouse.events.append_payloads

    def spy_append(events_df, load_id):
        partition_sizes.extend(
            count
            for _, count in events_df.groupBy(spark_partition_id()).count().collect()
        )
        original_append(events_df, load_id)

    monkeypatch.setattr(datasets, "ROWS_PER_TASK", 25, raising=False)
    monkeypatch.setattr(warehouse.events, "append_payloads", spy_append)
    import_legacy(spark.read.parquet(path), warehouse)
    assert max(partition_sizes) <= 50
    assert warehouse.events.read().count() == num_rows
