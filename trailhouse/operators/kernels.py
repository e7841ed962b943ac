"""NumPy and Arrow kernels that operators run inside a task, on a bounded chunk of their input."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle these functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def first_of_each_key(
    batches: Iterator[pa.RecordBatch], keys: list[str]
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each batch by ``keys``, keeping the first occurrence."""
    for batch in batches:
        indexed = pa.Table.from_batches([batch.select(keys)]).append_column(
            "_row", [np.arange(len(batch))]
        )
        first_rows = indexed.group_by(keys, use_threads=False).aggregate(
            [("_row", "min")]
        )
        yield batch.take(first_rows["_row_min"].combine_chunks())


def local_roots(
    batches: Iterator[pa.RecordBatch], max_links: int
) -> Iterator[pa.RecordBatch]:
    """Yield every ``node`` with the ``root`` of its component, for each chunk of about ``max_links`` edges."""
    chunk, num_edges = [], 0
    for batch in batches:
        for offset in range(0, batch.num_rows, max_links):
            chunk.append(batch.slice(offset, max_links))
            num_edges += chunk[-1].num_rows
            if num_edges >= max_links:
                yield from _find_partition_roots(
                    pa.Table.from_batches(chunk)
                ).to_batches()
                chunk, num_edges = [], 0
    if chunk:
        yield from _find_partition_roots(pa.Table.from_batches(chunk)).to_batches()


def _find_partition_roots(edges: pa.Table) -> pa.Table:
    """Map each node to its component's lowest-ranked node. Nodes are indexed by rank, so roots are minimum indices."""
    endpoints = [
        edges.select([side, f"{side}_rank"]).rename_columns(["node", "rank"])
        for side in ("near", "far")
    ]
    ranked = (
        pa.concat_tables(endpoints, promote_options="default")
        .group_by(["rank", "node"])
        .aggregate([])
    )
    nodes = ranked.sort_by([("rank", "ascending"), ("node", "ascending")])[
        "node"
    ].combine_chunks()
    src = _find_indices(edges["near"], nodes)
    dst = _find_indices(edges["far"], nodes)

    parent = np.arange(len(nodes))
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        roots_differ = parent[src] != parent[dst]
        src = parent[src[roots_differ]]
        dst = parent[dst[roots_differ]]
    return pa.table({"node": nodes, "root": nodes.take(parent)})


def compute_step_weights(
    gram: np.ndarray, rhs: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return two candidate weightings of successive mass vectors: the plain sum and the least-squares optimum.

    ``gram`` holds the inner products of the step-to-step mass differences with each other, and ``rhs`` their inner
    products with the initial mass. Each candidate is a pair of visit weights and residual weights.
    """
    scale = 1 / np.sqrt(np.maximum(gram.diagonal(), 1e-300))
    solution = (
        scale
        * np.linalg.lstsq(gram * scale[:, None] * scale, rhs * scale, rcond=1e-12)[0]
    )
    candidates = (np.ones(len(solution)), solution)
    return [
        (np.append(weights, 0), np.append(1, weights) - np.append(weights, 0))
        for weights in candidates
    ]


def visits_to_self_and_goal(
    origins: pa.Table, moves: pa.Table, *, goal: str, steps: int, tolerance: float
) -> pa.Table:
    """Compute the expected visits to the origin and to ``goal`` for a random walk from each origin ``state``."""
    state_chunks = [
        pa.array([goal]),
        *origins["state"].chunks,
        *moves["source"].chunks,
        *moves["target"].chunks,
    ]
    states = pa.chunked_array(state_chunks, pa.string()).unique()
    source = _find_indices(moves["source"], states)
    target = _find_indices(moves["target"], states)
    probabilities = moves["chance"].to_numpy()
    results = np.zeros((2, len(origins)))
    for walk_index, origin in enumerate(_find_indices(origins["state"], states)):
        visits, masses = np.zeros(len(states)), np.zeros((steps + 1, len(states)))
        masses[0, origin] = 1
        while np.abs(masses[0]).sum() > tolerance:
            for step in range(steps):
                masses[step + 1] = np.bincount(
                    target, masses[step, source] * probabilities, len(states)
                )
            deltas = masses[:-1] - masses[1:]
            candidates = compute_step_weights(deltas @ deltas.T, deltas @ masses[0])
            visit_weights, residual_weights = min(
                candidates, key=lambda pair: np.abs(pair[1] @ masses).sum()
            )
            visits += visit_weights @ masses
            masses[0] = residual_weights @ masses
        results[:, walk_index] = visits[[origin, 0]]
    return pa.table(
        {"state": origins["state"], "to_self": results[0], "to_goal": results[1]}
    )


def predict_log_odds(features: Sequence[np.ndarray], weights: np.ndarray) -> np.ndarray:
    """Compute a logistic model's log odds from feature arrays. The last weight is the intercept."""
    weighted_sum = np.zeros(features[0].shape)
    for feature, weight in zip(features, weights[:-1], strict=True):
        weighted_sum += weight * feature
    return weighted_sum + weights[-1]


def clipped_sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities, clipped to lie strictly between 0 and 1."""
    return (1 / (1 + np.exp(-log_odds.clip(-40, 40)))).clip(1e-16, 1 - 1e-16)


def compute_irls_statistics(
    features: Sequence[np.ndarray], labels: np.ndarray, weights: np.ndarray | None
) -> np.ndarray:
    """Compute the sufficient statistics for one IRLS iteration; ``weights`` is None on the first iteration.

    The result is the weighted Gram matrix of the features, the working response and a constant 1, in that order.
    """
    if weights is None:
        response = np.where(labels, np.log(3), -np.log(3))
        variance = 1.0
    else:
        probabilities = clipped_sigmoid(log_odds := predict_log_odds(features, weights))
        variance = probabilities * (1 - probabilities)
        response = log_odds + (labels - probabilities) / variance
    terms = np.vstack([*features, response, np.ones(len(labels))])
    terms *= np.sqrt(variance)
    return terms @ terms.T


def _find_indices(values: pa.ChunkedArray, value_set: pa.Array) -> np.ndarray:
    return pc.index_in(values, value_set).to_numpy().astype(np.int64)
