"""NumPy kernels that compare the devices in a tile pairwise and return only the results needed downstream.

Each tile row is a device at an IP address. Query rows are compared with candidate rows, flagged by ``is_other``.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from trailhouse.operators import kernels

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

USER_AGENT_ATTRIBUTES = ("agent", "browser", "kind")
TRAITS = ("agent", "hour", "section", "hour_and_section")

# Compare query rows in small batches so their pairwise matrices fit in the CPU cache.
_ROWS_PER_STRIP = 32
_LEVELS_PER_LOG_ODDS = 1024


class _TileStrip(NamedTuple):
    """Pairwise matrices for a batch of query rows and their candidates. ``row`` and ``column`` are tile offsets."""

    row: int
    column: int
    is_pair: np.ndarray
    same_person: np.ndarray
    shared_addresses: np.ndarray
    features: list[np.ndarray]


def best_matches(
    tile: pa.Table, features: Sequence[str], weights: np.ndarray
) -> pa.Table:
    """Return each query row's top-scoring match in the tile and the pair's features. Ties go to the smallest id."""
    match_batches = [np.empty((3, 0), np.int64)]
    feature_batches = [np.empty((len(features), 0))]
    for strip in _iter_strips(tile := _sort_tile(tile), features):
        rows = np.flatnonzero(strip.is_pair.any(axis=1))
        columns = np.where(
            strip.is_pair, kernels.predict_log_odds(strip.features, weights), -np.inf
        ).argmax(axis=1)[rows]
        match_batches.append(
            [
                strip.row + rows,
                strip.column + columns,
                strip.shared_addresses[rows, columns],
            ]
        )
        feature_batches.append([feature[rows, columns] for feature in strip.features])
    query_indices, match_indices, shared_counts = np.hstack(match_batches)
    return pa.table(
        {name: tile[name].take(query_indices) for name in ("user_id", "crowd")}
        | {
            f"matched_{name}": tile[name].take(match_indices)
            for name in ("user_id", "person_id")
        }
        | {
            "shared_addresses": shared_counts,
            **dict(zip(features, np.hstack(feature_batches), strict=True)),
        }
    )


def examples(tile: pa.Table, features: Sequence[str], _weights: None) -> pa.Table:
    """Return the features and ``same_person`` label of every pair in the tile."""
    batches = [np.empty((len(features) + 1, 0))]
    for strip in _iter_strips(_sort_tile(tile), features):
        batches.append(
            [values[strip.is_pair] for values in (strip.same_person, *strip.features)]
        )
    labels, *feature_values = np.hstack(batches)
    return pa.table(
        {"same_person": labels > 0, **dict(zip(features, feature_values, strict=True))}
    )


def training_sums(
    tile: pa.Table, features: Sequence[str], weights: np.ndarray | None
) -> pa.Table:
    """Sum ``kernels.compute_irls_statistics`` over all pairs in the tile, as a ``total`` per matrix ``cell``."""
    stats = np.zeros((len(features) + 2) ** 2)
    for strip in _iter_strips(_sort_tile(tile), features):
        feature_values = [feature[strip.is_pair] for feature in strip.features]
        stats += kernels.compute_irls_statistics(
            feature_values, strip.same_person[strip.is_pair], weights
        ).ravel()
    return pa.table({"cell": np.arange(len(stats)), "total": stats})


def score_levels(
    tile: pa.Table, features: Sequence[str], weights: np.ndarray
) -> pa.Table:
    """Return the number of ``pairs`` and their ``total`` score per label and narrow log-odds bin (``level``)."""
    log_odds = [np.empty(0)]
    labels = [np.empty(0, bool)]
    for strip in _iter_strips(_sort_tile(tile), features):
        log_odds.append(
            kernels.predict_log_odds(strip.features, weights)[strip.is_pair]
        )
        labels.append(strip.same_person[strip.is_pair])
    log_odds = np.concatenate(log_odds)
    group_keys = {
        "same_person": np.concatenate(labels),
        "level": np.floor(log_odds * _LEVELS_PER_LOG_ODDS).astype(np.int64),
    }
    grouped = pa.table(
        group_keys | {"score": kernels.clipped_sigmoid(log_odds)}
    ).group_by(list(group_keys), use_threads=False)
    histogram = grouped.aggregate([("score", "count"), ("score", "sum")])
    return histogram.select([*group_keys, "score_count", "score_sum"]).rename_columns(
        [*group_keys, "pairs", "total"]
    )


def _sort_tile(tile: pa.Table) -> pa.Table:
    return tile.sort_by(
        [(name, "ascending") for name in ("is_other", "ip_address", "user_id")]
    )


def _iter_strips(tile: pa.Table, features: Sequence[str]) -> Iterator[_TileStrip]:
    """Yield batched comparisons of query rows with the candidates at their IP addresses. The tile must be sorted."""
    is_candidate = tile["is_other"].to_numpy()
    n_queries = int((~is_candidate).sum())
    codes = {
        name: _ordinal_encode(tile[name], is_candidate)
        for name in {
            "ip_address",
            "user_id",
            "person_id",
            *USER_AGENT_ATTRIBUTES,
            *TRAITS,
        }
    }
    block_sizes = {"address": tile["crowd"]} | {
        name: tile[f"with_{name}"].fill_null(0) for name in TRAITS
    }
    uniqueness = {
        name: 1 / np.maximum(size.to_numpy()[:, None] - 1, 1)
        for name, size in block_sizes.items()
    }
    hours, sections = (
        pc.list_flatten(tile[name]).to_numpy().reshape(len(tile), -1).T.copy()
        for name in ("hours", "sections")
    )
    first_day = tile["first_day"].to_numpy()
    ip_codes = codes["ip_address"]
    other_large_ips = tile["other_crowds"].to_pylist()
    colocated_devices = tile["companions"][:n_queries].to_pylist()
    index_by_key = {
        key: index
        for index, key in enumerate(zip(ip_codes.tolist(), tile["user_id"].to_pylist()))
    }
    candidates_by_ip_pair = {}
    for index in range(n_queries, len(tile)):
        for large_ip in other_large_ips[index] or ():
            candidates_by_ip_pair.setdefault((ip_codes[index], large_ip), []).append(
                index
            )
    candidates_by_ip_pair = {
        key: np.array(indices) for key, indices in candidates_by_ip_pair.items()
    }

    for row_start in range(0, n_queries, _ROWS_PER_STRIP):
        rows = slice(row_start, min(row_start + _ROWS_PER_STRIP, n_queries))
        col_start, col_end = n_queries + np.searchsorted(
            ip_codes[n_queries:], [ip_codes[row_start], ip_codes[rows.stop - 1] + 1]
        )
        if col_start == col_end:
            continue
        is_equal = {
            name: code[rows, None] == code[col_start:col_end]
            for name, code in codes.items()
        }
        shared_counts = np.ones(is_equal["user_id"].shape, np.int64)
        for row, index in enumerate(range(row_start, rows.stop)):
            for large_ip in other_large_ips[index] or ():
                if (
                    candidate_indices := candidates_by_ip_pair.get(
                        (ip_codes[index], large_ip)
                    )
                ) is not None:
                    shared_counts[row, candidate_indices - col_start] += 1
            for device in colocated_devices[index] or ():
                if (
                    candidate_index := index_by_key.get(
                        (ip_codes[index], device["matched_user_id"]), -1
                    )
                ) >= n_queries:
                    shared_counts[row, candidate_index - col_start] = device[
                        "shared_addresses"
                    ]
        address_uniqueness = np.broadcast_to(
            uniqueness["address"][rows], shared_counts.shape
        )
        block_uniqueness = address_uniqueness.copy()
        for name in TRAITS:
            np.maximum(
                block_uniqueness,
                is_equal[name] * uniqueness[name][rows],
                out=block_uniqueness,
            )
        pair_features = {
            "address_privacy": address_uniqueness,
            "block_privacy": block_uniqueness,
            "log_shared_addresses": np.log(np.arange(shared_counts.max() + 1).clip(1))[
                shared_counts
            ],
            **{f"same_{name}": is_equal[name] for name in USER_AGENT_ATTRIBUTES},
            "similar_hours": _histogram_intersection(
                hours[:, rows], hours[:, col_start:col_end]
            ),
            "similar_sections": _histogram_intersection(
                sections[:, rows], sections[:, col_start:col_end]
            ),
            "nearness_in_time": np.fmax(
                1
                / (
                    1 + np.abs(first_day[rows, None] - first_day[col_start:col_end]) / 7
                ),
                0,
            ),
        }
        is_pair = is_equal["ip_address"] & ~is_equal["user_id"]
        yield _TileStrip(
            row_start,
            col_start,
            is_pair,
            is_equal["person_id"],
            shared_counts,
            [pair_features[name] for name in features],
        )


def _ordinal_encode(values: pa.ChunkedArray, is_candidate: np.ndarray) -> np.ndarray:
    """Encode values as dense ranks. Candidate-side nulls become -1, so nulls never match across the two sides."""
    ranks = (
        pc.rank(values.combine_chunks(), tiebreaker="dense").to_numpy().astype(np.int32)
    )
    return np.where(values.is_null().to_numpy() & is_candidate, -1, ranks)


def _histogram_intersection(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the pairwise intersection, from 0 to 1, of two sets of normalized histograms."""
    overlap = np.zeros((left.shape[1], right.shape[1]))
    for left_bin, right_bin in zip(left, right, strict=True):
        if len(nonzero_indices := left_bin.nonzero()[0]):
            overlap[nonzero_indices] += np.fmin(
                left_bin[nonzero_indices, None], right_bin
            )
    return np.fmax(overlap, 0, out=overlap)
