from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.comparing import assert_same_rows, collect_sorted_rows
from trailhouse.llm import queries, tables
from trailhouse.llm.multi_index import (
    CODE_BITS,
    HammingBall,
    MultiIndex,
    binary_codes,
    learn_rotations,
)
from trailhouse.llm.neighbours import IndexSettings, nearest_neighbours
from trailhouse.sources.frames import create_local_df


def embeddings(spark, rows):
    return create_local_df(spark, rows, "vec_id long, embedding array<double>")


def recall(neighbours, vectors: np.ndarray, count: int) -> float:
    scores = vectors @ vectors.T
    assert all(
        score == pytest.approx(scores[query_id, vec_id], rel=1e-12)
        for query_id, _, vec_id, score in neighbours
    )
    np.fill_diagonal(scores, -math.inf)
    query_ids = range(0, len(vectors), 20)
    ground_truth = {
        (query_id, vec_id)
        for query_id in query_ids
        for vec_id in np.argsort(-scores[query_id], kind="stable")[:count]
    }
    assert len(neighbours) == len(ground_truth)
    return len(
        ground_truth & {(query_id, vec_id) for query_id, _, vec_id, _ in neighbours}
    ) / len(ground_truth)


def test_probing_retrieves_exactly_the_codes_at_each_hamming_radius():
    vectors = np.random.default_rng(0).standard_normal((2_000, 6))
    codes = binary_codes(vectors, learn_rotations(vectors, seed=0))
    distances = np.bitwise_count(codes ^ codes[0]).sum(axis=1)
    ball = HammingBall(MultiIndex(codes), codes[0])
    for radius in range(CODE_BITS + 1):
        assert (
            ball.grow_to(radius).tolist()
            == np.flatnonzero(distances == radius).tolist()
        )


def test_learned_rotations_are_orthogonal_and_quantise_better_than_random():
    rng = np.random.default_rng(0)
    random_rotation = np.linalg.qr(rng.standard_normal((16, 16)))[0]
    vectors = rng.choice([-1.0, 1.0], (500, 16)) @ random_rotation
    learned_rotation = learn_rotations(vectors, seed=1)[:, :16]
    assert learned_rotation.T @ learned_rotation == pytest.approx(np.eye(16), abs=1e-9)
    assert (
        np.abs(vectors @ learned_rotation).mean()
        > 1.02 * np.abs(vectors @ random_rotation).mean()
    )


def test_recall_on_generated_vectors(spark, data_root):
    rows = tables.embeddings(spark, f"{data_root}/sf0.1").orderBy("vec_id").collect()
    neighbours = collect_sorted_rows(
        queries.nearest_vectors(spark, f"{data_root}/sf0.1")
    )
    assert recall(neighbours, np.array([row.embedding for row in rows]), 20) >= 0.95


def test_recall_with_varying_norms_across_shards_and_blocks(spark):
    rng = np.random.default_rng(0)
    vectors = (rng.standard_normal((1_500, 24)) + 0.5) * rng.lognormal(size=(1_500, 1))
    settings = IndexSettings(sample_rows=200, shard_rows=600, block_queries=30)
    neighbours_df = nearest_neighbours(
        embeddings(spark, enumerate(vectors.tolist())),
        col("vec_id") % 20 == 0,
        10,
        settings,
    )
    assert recall(collect_sorted_rows(neighbours_df), vectors, 10) >= 0.95


def test_handles_ties_duplicates_and_invalid_vectors(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (2, [2.0, 5.0]),
        (1, [-1.0, 0.0]),
        (4, [0.5]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        *valid_rows,
        (None, [9.0, 9.0]),
        *((20 * i, vector) for i, vector in enumerate(invalid_vectors, 1)),
    ]
    neighbours_df = nearest_neighbours(
        embeddings(spark, rows), col("vec_id") % 20 == 0, 20
    )
    assert_same_rows(
        neighbours_df, [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 4, 0.5), (0, 4, 1, -1.0)]
    )


def test_identical_vectors_are_ranked_by_id(spark):
    embeddings_df = embeddings(spark, [(i, [0.3, -0.7, 0.1]) for i in range(300)])
    neighbours_df = nearest_neighbours(
        embeddings_df, col("vec_id") == 1, 3, IndexSettings(shard_rows=50)
    )
    assert_same_rows(neighbours_df.drop("score"), [(1, 1, 0), (1, 2, 2), (1, 3, 3)])
