"""Check reports with no SQL equivalent (fixed points, estimates and samples) against brute-force results."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations, pairwise
from math import ceil, floor, sqrt

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    timestamp_millis,
    timestamp_seconds,
    unix_millis,
    when,
)

from tests.comparing import assert_same_rows, collect_dicts, collect_sorted_rows
from tests.samples import at, event, create_events_df
from trailhouse.plans.analytics import attribution, audiences, queries, sketches
from trailhouse.plans.operations import clocks
from trailhouse.sources import datasets


@pytest.fixture(params=["awkward", "generated"])
def data_dir(request, awkward_dir, data_root):
    return awkward_dir if request.param == "awkward" else f"{data_root}/sf0.01"


@pytest.fixture
def stored(data_dir):
    return pq.read_table(f"{data_dir}/stored_events.parquet").to_pylist()


@pytest.fixture(params=["awkward", "crowded"], scope="module")
def sketched(request, spark, awkward_dir):
    """Return an events DataFrame and its rows. In the "crowded" case, cardinality is too high for exact sketches."""
    if request.param == "awkward":
        events_df = datasets.stored_events(spark, awkward_dir)
    else:
        row_id = col("id")
        time = timestamp_seconds(at(days=26).timestamp() + row_id * 2)
        events_df = spark.range(200_000).select(
            time.alias("event_time"),
            time.alias("server_event_time"),
            timestamp_millis(unix_millis(time) - F.hash(row_id) % 10_000).alias(
                "client_event_time"
            ),
            when(row_id % 3 == 0, "guest")
            .otherwise((F.hash(row_id) % 40_000).cast("string"))
            .alias("user_id"),
            F.floor(200_000 / (row_id + 1)).cast("string").alias("session_id"),
            when(row_id % 200 == 0, "edge")
            .otherwise(row_id.cast("string"))
            .alias("ip_address"),
            lit(None).cast("string").alias("path"),
            (F.hash(row_id, lit(1)) % 2).cast("string").alias("host"),
        )
    return events_df, collect_dicts(events_df)


def test_page_importance_matches_reference_pagerank(spark, data_dir, stored):
    session_views = defaultdict(list)
    for row in stored:
        if row["event_type"] == "Pageview" and None not in (
            row["session_id"],
            row["host"],
            row["path"],
        ):
            session_views[row["session_id"]].append(
                (row["event_time"], row["host"] + row["path"])
            )
    pages = {
        page: i
        for i, page in enumerate(
            {page for views in session_views.values() for _, page in views}
        )
    }
    weights = np.zeros((len(pages), len(pages)))
    for views in session_views.values():
        for (_, src), (_, dst) in pairwise(sorted(views)):
            weights[pages[src], pages[dst]] += src != dst

    outgoing = weights.sum(axis=1, keepdims=True)
    transitions = np.where(
        outgoing > 0,
        0.85 * weights / np.maximum(outgoing, 1) + 0.15 / len(pages),
        1 / len(pages),
    )
    ranks = np.full(len(pages), 1 / len(pages))
    for _ in range(250):
        ranks = ranks @ transitions
    expected = [
        (page, float(ranks[i]), int((weights[:, i] > 0).sum()))
        for page, i in pages.items()
    ]
    assert_same_rows(queries.page_importance(spark, data_dir), expected)


def test_removal_effects_match_reference_markov_chain(spark, data_dir, stored):
    orders = defaultdict(list)
    touchpoints = defaultdict(set)
    for row in stored:
        if row["event_type"] == "Order Completed":
            orders[row["user_id"]].append(row["event_time"])
        if row["user_id"] is not None and row["campaign"]:
            touchpoints[row["user_id"]].add((row["event_time"], row["campaign"]))
    start = 0
    converted = 1
    not_converted = 2
    transitions = Counter()
    for user, user_touchpoints in touchpoints.items():
        if journey := [
            name
            for time, name in sorted(user_touchpoints)
            if time <= min(orders[user], default=time)
        ]:
            transitions.update(
                pairwise(
                    [start, *journey, converted if orders[user] else not_converted]
                )
            )
    campaigns = sorted({state for state, _ in transitions} - {start})
    states = [start, converted, not_converted, *campaigns]

    def compute_conversion_prob(removed_campaign=None):
        counts = np.array(
            [
                [transitions[src, dst] * (src != removed_campaign) for dst in states]
                for src in states
            ]
        )
        probabilities = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        return float(
            np.linalg.inv(np.eye(len(states)) - probabilities)[start, converted]
        )

    baseline = compute_conversion_prob()
    expected = [
        (
            name,
            baseline,
            compute_conversion_prob(name),
            1 - compute_conversion_prob(name) / baseline,
        )
        for name in campaigns
    ]
    assert_same_rows(queries.markov_attribution(spark, data_dir), expected)


def test_removal_effect_is_zero_without_orders(spark):
    events_df = create_events_df(
        spark, [event(campaign="a"), event(at(days=1), campaign="a")]
    )
    assert collect_sorted_rows(attribution.markov_attribution(events_df)) == [
        ("a", 0.0, 0.0, 0.0)
    ]


def test_unique_user_estimates(spark, tmp_path, sketched):
    events_df, rows = sketched
    users = defaultdict(set)
    for row in rows:
        day = row["event_time"].date()
        for period in (
            ("day", day),
            ("week", day - timedelta(day.weekday())),
            ("month", day.replace(day=1)),
        ):
            if row["user_id"] is not None:
                users[*period, row["host"]].add(row["user_id"])
    daily_sketches = sketches.UniqueUserSketches(spark, str(tmp_path))
    daily_sketches.add(events_df, "all")
    daily_sketches.add(events_df.filter("user_id > '5'"), "some-again")
    estimates = {
        row[:3]: row[3] for row in collect_sorted_rows(daily_sketches.unique_users())
    }
    assert estimates == {
        key: pytest.approx(len(ids), rel=0.05, abs=2) for key, ids in users.items()
    }


def test_audience_overlap_estimates(sketched):
    events_df, rows = sketched
    users_by_host = defaultdict(set)
    for row in rows:
        if None not in (row["host"], row["user_id"]):
            users_by_host[row["host"]].add(row["user_id"])
    pairs = collect_sorted_rows(sketches.audience_overlap(events_df))
    assert sorted(pair[:2] for pair in pairs) == list(
        combinations(sorted(users_by_host), 2)
    )
    for host_a, host_b, union_size, intersection_size in pairs:
        tolerance = max(2, 0.05 * len(users_by_host[host_a] | users_by_host[host_b]))
        assert (
            abs(union_size - len(users_by_host[host_a] | users_by_host[host_b]))
            <= tolerance
        )
        assert (
            abs(intersection_size - len(users_by_host[host_a] & users_by_host[host_b]))
            <= tolerance
        )
        assert 0 <= intersection_size <= union_size


def test_heavy_hitters(sketched):
    events_df, rows = sketched
    actual = collect_sorted_rows(sketches.heavy_hitters(events_df))
    for field in sketches.HEAVY_HITTER_FIELDS:
        counts = Counter(row[field] for row in rows if row[field] is not None)
        total, heavy_hitters = counts.total(), {
            row[1]: row[2:] for row in actual if row[0] == field
        }
        assert {
            value for value, count in counts.items() if count >= 0.005 * total
        } <= heavy_hitters.keys()
        for value, (estimate, field_rows) in heavy_hitters.items():
            assert (
                counts[value] >= 0.004 * total
                and abs(estimate - counts[value]) <= 0.001 * total
            )
            assert field_rows == total


def test_delay_percentiles(sketched):
    events_df, rows = sketched
    delays = defaultdict(list)
    for row in rows:
        delay = (row["server_event_time"] - row["client_event_time"]) / timedelta(
            milliseconds=1
        )
        delays[row["event_time"].date()].append(delay)
    actual = collect_sorted_rows(clocks.delay_percentiles(events_df))
    assert len(actual) == len(delays) * len(clocks.PERCENTILES)
    for day, percentile, count, estimate in actual:
        sorted_delays = sorted(delays[day])
        quantile = percentile / 100
        min_rank = max(1, floor((quantile - 0.005) * count))
        max_rank = min(count, ceil((quantile + 0.005) * count) + 1)
        assert count == len(sorted_delays)
        assert sorted_delays[min_rank - 1] <= estimate <= sorted_delays[max_rank - 1]


def test_samples_ten_percent_of_users_with_all_their_events(spark, data_dir, stored):
    times = defaultdict(list)
    for row in stored:
        times[row["user_id"]].append(row["event_time"])
    sample = collect_sorted_rows(queries.sample_users(spark, data_dir))
    num_users = len(times.keys() - {None})
    assert abs(len(sample) - num_users / 10) <= 1.2 * sqrt(num_users) + 1
    assert all(
        stats == [len(times[user]), min(times[user]), max(times[user])]
        for user, *stats in sample
    )


def test_higher_sampling_rate_returns_superset_of_users(spark):
    users_df = spark.range(2000).select(col("id").cast("string").alias("user_id"))
    empty_sample, small_sample, large_sample, full_sample = (
        set(collect_sorted_rows(audiences.sample_by_user(users_df, rate)))
        for rate in (0, 0.1, 0.3, 1)
    )
    assert (
        set()
        == empty_sample
        < small_sample
        < large_sample
        < full_sample
        == set(collect_sorted_rows(users_df))
    )
