"""Tests comparing the generic operators with brute-force results on random input with one hot key."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations, pairwise
from random import Random
from statistics import median

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    floor,
    lag,
    last,
    lead,
    lit,
    pmod,
    spark_partition_id,
    timestamp_micros,
    when,
    xxhash64,
)

from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.samples import at
from trailhouse.functions.times import to_micros
from trailhouse.operators.as_of import lookup_next_match
from trailhouse.operators.chains import resolve_chains
from trailhouse.operators.components import connected_components
from trailhouse.operators.funnel import find_fastest_runs
from trailhouse.operators.joins import lookup_join, with_group_totals
from trailhouse.operators.medians import exact_medians
from trailhouse.operators.ordering import Ordering, join_next
from trailhouse.operators.random_walks import (
    compute_expected_visits,
    compute_visits_per_origin,
)
from trailhouse.operators.sequences import (
    filter_earliest_match_rows,
    mine_frequent_sequences,
    prune_histories,
)
from trailhouse.session import session_settings
from trailhouse.sources.frames import create_local_df

TIMELINE_SCHEMA = "key string, event_time timestamp, id int, event_type string"


def generate_timeline(count, seed=0, keys=12, minutes=200):
    rng = Random(seed)
    return [
        (
            rng.choice(["hot", f"k{rng.randrange(keys)}", f"k{rng.randrange(keys)}"]),
            at(minutes=5 * rng.randrange(-minutes // 10, minutes // 10)),
            row_id,
            rng.choice("abc"),
        )
        for row_id in range(count)
    ]


@pytest.mark.parametrize("slice_minutes", [1, 15, 10_000])
def test_sliced_windows_match_plain_windows(spark, slice_minutes):
    df = create_local_df(spark, generate_timeline(400), TIMELINE_SCHEMA)
    ordering = Ordering.by_time(
        ["key"], "event_time", "id", slice_width=timedelta(minutes=slice_minutes)
    )
    window = Window.partitionBy("key").orderBy("event_time", "id")
    sparse_id = when(col("id") % 11 == 0, col("id"))

    lag_lead_df = df.select("*", lag("id").over(window), lead("id").over(window))
    assert_same_rows(
        ordering.with_neighbours(df, "id"), collect_sorted_rows(lag_lead_df)
    )
    running_sums_df = df.select("*", F.sum("id").over(window))
    assert_same_rows(
        ordering.with_running_sums(df, total=col("id")),
        collect_sorted_rows(running_sums_df),
    )
    last_non_null_df = df.select(
        "*",
        last(sparse_id, True).over(window.rowsBetween(Window.unboundedPreceding, -1)),
    )
    assert_same_rows(
        ordering.with_earlier_values(df, latest=sparse_id),
        collect_sorted_rows(last_non_null_df),
    )


@pytest.mark.parametrize("micros_apart", [0, 10])
def test_burst_within_one_slice_is_spread_across_partitions(spark, micros_apart):
    event_time = timestamp_micros(col("id") * micros_apart).alias("event_time")
    df = spark.range(30_000).select(lit("kiosk").alias("key"), event_time, "id")
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        numbered_df = Ordering.by_time(["key"], "event_time", "id").with_running_sums(
            df, number=lit(1)
        )
        mismatch_count = count_if(col("number") != col("id") + 1)
        partition_stats = (
            numbered_df.groupBy(spark_partition_id())
            .agg(F.count("*"), mismatch_count)
            .collect()
        )
    assert len(partition_stats) >= 4
    assert all(
        size < 15_000 and mismatches == 0 for _, size, mismatches in partition_stats
    )


@pytest.mark.parametrize("fan_out", [3, 32])
def test_lookup_next_match_equals_join_next(spark, fan_out):
    df, candidates_df = (
        create_local_df(
            spark, [*generate_timeline(n, n), (None, at(), -1, "a")], TIMELINE_SCHEMA
        )
        for n in (200, 80)
    )
    expected = collect_sorted_rows(join_next(df, candidates_df, ["key"], "event_time"))
    assert_same_rows(
        lookup_next_match(df, candidates_df, ["key"], "event_time", fan_out), expected
    )


@pytest.mark.parametrize("strictly_later", [False, True])
def test_join_next_finds_earliest_candidate(spark, strictly_later):
    rows = generate_timeline(200) + [(None, at(), -1, "a")]
    candidates = generate_timeline(80, seed=1) + [(None, at(), -1, "a")]

    def find_next_match(key, time):
        key_matches = [
            (ts, row_id)
            for candidate_key, ts, row_id, _ in candidates
            if key and candidate_key == key
        ]
        eligible = [
            match
            for match in key_matches
            if (match[0] > time if strictly_later else match[0] >= time)
        ]
        return min(eligible, default=None)

    input_dfs = (
        create_local_df(spark, data, TIMELINE_SCHEMA) for data in (rows, candidates)
    )
    joined_df = join_next(
        *input_dfs, ["key"], "event_time", strictly_later=strictly_later
    )
    expected = [
        (row_id, *(find_next_match(key, time) or (None, None)))
        for key, time, row_id, _ in rows
    ]
    assert_same_rows(
        joined_df.select("id", "next.event_time", col("next.id").alias("next_id")),
        expected,
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, without_broadcasts, how):
    df = create_local_df(
        spark, generate_timeline(300) + [(None, at(), 0, "a")], TIMELINE_SCHEMA
    )
    lookup_df = create_local_df(
        spark,
        [("hot", 1), ("hot", 2), ("k1", 3), ("absent", 4), (None, 5)],
        "key string, value int",
    )
    assert_same_rows(
        lookup_join(df, lookup_df, ["key"], how),
        collect_sorted_rows(df.join(lookup_df, "key", how)),
    )


def test_salting_spreads_hot_key_across_partitions(spark, without_broadcasts):
    df = spark.range(30_000).select(
        "id", when(col("id") % 3 > 0, col("id")).otherwise(0).alias("key")
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = lookup_join(df, spark.range(30_000).toDF("key"), ["key"])
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 30_000
    assert max(partition_sizes) < 10_000


def test_group_totals(spark):
    df = create_local_df(spark, generate_timeline(200), TIMELINE_SCHEMA)
    expected_df = df.select("*", F.sum("id").over(Window.partitionBy("key")))
    assert_same_rows(
        with_group_totals(df, ["key"], total="id"), collect_sorted_rows(expected_df)
    )


@pytest.mark.parametrize("range_width", [1, 7, 10**6])
def test_exact_medians(spark, range_width):
    rng = Random(0)
    groups = {
        f"g{size}": [rng.randint(-20, 20) for _ in range(size)] for size in range(1, 40)
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    medians_df = exact_medians(
        create_local_df(spark, rows, "key string, value long"),
        ["key"],
        "value",
        range_width,
    )
    assert_same_rows(
        medians_df,
        [(key, len(values), float(median(values))) for key, values in groups.items()],
    )


@pytest.mark.parametrize(
    ("steps", "slice_minutes"), [("abca", 1), ("abca", 15), ("aab", 40), ("c", 15)]
)
def test_find_fastest_runs(spark, steps, slice_minutes):
    rows = generate_timeline(900, keys=70)
    min_durations = {}
    for key, start, _, first_type in rows:
        time = start if first_type == steps[0] else None
        for step in range(1, len(steps) + 1):
            if time is None:
                break
            min_durations[key, step] = min(
                min_durations.get((key, step), timedelta.max), time - start
            )
            next_times = (
                ts
                for row_key, ts, _, event_type in rows
                if (row_key, event_type) == (key, steps[step % len(steps)])
            )
            time = min((ts for ts in next_times if ts > time), default=None)
    runs_df = find_fastest_runs(
        create_local_df(spark, rows, TIMELINE_SCHEMA),
        "key",
        steps,
        timedelta(minutes=slice_minutes),
    )
    assert_same_rows(
        runs_df,
        [
            (*key_and_step, to_micros(duration))
            for key_and_step, duration in min_durations.items()
        ],
    )


@pytest.mark.parametrize("short_history", [0, 200])
def test_mine_frequent_sequences(spark, short_history):
    rows = generate_timeline(130, keys=30, minutes=100)
    histories = defaultdict(set)
    for key, time, _, event_type in rows:
        histories[key].add((time, event_type))
    support = Counter(
        pattern
        for history in histories.values()
        for pattern in {
            tuple(event_type for _, event_type in subsequence)
            for length in (1, 2, 3)
            for subsequence in combinations(sorted(history), length)
            if all(
                previous[0] < current[0] for previous, current in pairwise(subsequence)
            )
        }
    )
    result_df = mine_frequent_sequences(
        create_local_df(spark, rows, TIMELINE_SCHEMA),
        "key",
        "event_time",
        "event_type",
        0.1,
        3,
        short_history,
    )
    num_keys = len(histories)
    assert_same_rows(
        result_df,
        [
            (list(pattern), n, n / num_keys)
            for pattern, n in support.items()
            if 10 * n >= num_keys
        ],
    )


def test_long_history_is_pruned_to_earliest_matches(spark):
    df = (
        spark.range(20_000)
        .select(lit("kiosk"), "id", col("id") % 3)
        .toDF("key", "at", "item")
    )
    assert filter_earliest_match_rows(df, ["key"], 4).count() == 12


def test_sliced_pruning_of_burst_matches_unsliced_pruning(spark):
    item = when(col("id") % 4_999 == 7, 3).otherwise(pmod(xxhash64("id"), lit(3)))
    df = (
        spark.range(20_000)
        .select(lit("kiosk"), floor(col("id") / 2), item)
        .toDF("key", "at", "item")
    )
    assert_same_rows(
        prune_histories(df, 4),
        collect_sorted_rows(filter_earliest_match_rows(df.distinct(), ["key"], 4)),
    )


@pytest.mark.parametrize("links_per_piece", [25, 10**6])
def test_connected_components(spark, links_per_piece):
    rng = Random(0)
    edges = [(f"n{rng.randrange(300)}", f"n{rng.randrange(300)}") for _ in range(170)]
    edges += [(f"chain{i:03d}", f"chain{i + 1:03d}") for i in range(200)]
    edges += [(f"leaf{i}", "zhub") for i in range(150)] + [
        ("\U0001f600", "～"),
        ("self", "self"),
    ] * 2
    components = {node: {node} for edge in edges for node in edge}
    for source, target in edges:
        merged = components[source] | components[target]
        components.update(dict.fromkeys(merged, merged))
    result_df = connected_components(
        create_local_df(spark, edges, "a string, b string"), links_per_piece
    )
    assert_same_rows(
        result_df,
        [
            (node, min(component), len(component))
            for node, component in components.items()
        ],
    )


def test_resolve_chains(spark):
    rng = Random(0)
    successors = {f"n{i}": f"n{rng.randrange(210)}" for i in range(200)}
    successors |= {f"chain{i}": f"chain{i + 1}" for i in range(1100)}
    for size in (2, 8, 37):
        successors |= {
            f"ring{size}-{position}": f"ring{size}-{(position + 1) % size}"
            for position in range(size)
        }
    successors |= {"a0": "a1", "a1": "a2", "a2": "ring8-5"}

    def traverse_chain(node):
        visited = {}
        while node in successors and node not in visited:
            visited[node] = len(visited)
            node = successors[node]
        return (
            (min(list(visited)[visited[node] :]), None, True)
            if node in visited
            else (node, len(visited), False)
        )

    result_df = resolve_chains(
        create_local_df(spark, successors.items(), "node string, successor string")
    )
    assert_same_rows(result_df, [(node, *traverse_chain(node)) for node in successors])


def generate_markov_chain(spark, num_states, continue_probability):
    rng = Random(0)
    matrix = np.zeros((num_states, num_states))
    for source in range(num_states):
        matrix[source, [0, *rng.sample(range(1, num_states), 3)]] = (
            continue_probability / 4
        )
    transitions = [
        (str(source), str(target), matrix[source, target])
        for source, target in zip(*matrix.nonzero())
    ]
    transitions_df = create_local_df(
        spark, transitions, "source string, target string, chance double"
    )
    return transitions_df, np.linalg.inv(np.eye(num_states) - matrix)


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize(
    ("states", "going_on", "moves_per_salt"),
    [(30, 0.999, 10), (30, 0.05, 1), (1_501, 0.85, 10)],
)
def test_expected_visits(spark, states, going_on, moves_per_salt):
    transitions_df, expected = generate_markov_chain(spark, states, going_on)
    start_states_df = create_local_df(
        spark, [(str(state), 1.0) for state in range(3)], "state string, mass double"
    )
    visits = dict(
        compute_expected_visits(
            transitions_df, start_states_df, moves_per_salt=moves_per_salt
        ).collect()
    )
    np.testing.assert_allclose(
        [visits[str(state)] for state in range(states)],
        expected[:3].sum(axis=0),
        atol=1e-9,
    )


def test_visits_per_origin_spans_partitions_and_returns_one_row_per_origin(spark):
    transitions_df, expected = generate_markov_chain(spark, 1_000, 0.85)
    origins_df = spark.range(1_000).select(col("id").cast("string").alias("state"))
    rows = (
        compute_visits_per_origin(transitions_df, origins_df, goal="0")
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert len(rows) == 1_000 and len({row.task for row in rows}) >= 4
    for state, self_visits, goal_visits, _ in rows:
        assert [self_visits, goal_visits] == pytest.approx(
            expected[int(state), [int(state), 0]], abs=1e-9
        )
