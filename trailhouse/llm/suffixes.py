"""Suffix arrays, longest previous factors and minimizers for a bounded block of text."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from trailhouse.llm.arrays import concat_ranges, run_starts

_CHUNK_BYTES = 2**15
_SUFFIXES_PER_CHUNK = 2**12
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def longest_previous_factors(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> np.ndarray:
    """Return the length of each suffix's longest match with an earlier one in ``starts``, capped at ``depth`` bytes.

    Of all earlier suffixes, the best match is one of the two that are nearest in suffix order: the previous
    and the next smaller value in the suffix array. See Crochemore and Ilie, "Computing Longest Previous Factor
    in Linear Time and Applications" (2008). Each suffix must be at least ``depth`` bytes long.
    """
    prefixes = sliding_window_view(data, depth)[starts]
    suffix_array = np.argsort(prefixes.view(f"S{depth}").ravel(), kind="stable")
    factors = np.zeros(len(starts), np.int64)
    for order in (suffix_array, suffix_array[::-1]):
        nearest = previous_smaller(order)
        later = order[nearest >= 0]
        earlier = order[nearest[nearest >= 0]]
        factors[later] = np.maximum(
            factors[later], _common_prefix_lengths(prefixes, later, earlier)
        )
    return factors


def previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of the nearest smaller value to the left of each value, or -1 if there is none.

    Values must be distinct and non-negative. Uses binary lifting over a sparse table of range minima, so every
    input takes log n steps.
    """
    sparse_table = [np.concatenate([[-1], values]).astype(np.int32)]
    while (width := 2 ** (len(sparse_table) - 1)) < len(values):
        prev_level = sparse_table[-1]
        sparse_table.append(
            np.concatenate(
                [
                    prev_level[:width],
                    np.minimum(prev_level[width:], prev_level[:-width]),
                ]
            )
        )
    targets = sparse_table[0][1:]
    cursor = np.arange(len(values))
    for level in reversed(range(len(sparse_table))):
        cursor -= (sparse_table[level][cursor] > targets) * 2**level
    return cursor - 1


class MinimizerRuns(NamedTuple):
    """Runs of consecutive suffixes that share a minimizer. Suffixes within a run can match only if ``may_repeat``."""

    starts: np.ndarray
    lengths: np.ndarray
    minimizers: np.ndarray
    may_repeat: np.ndarray


def minimizer_runs(data: np.ndarray, offsets: np.ndarray, depth: int) -> MinimizerRuns:
    """Group suffixes with at least ``depth`` bytes left in their text into minimizer runs of length at most ``depth``.

    A suffix's minimizer is the smallest hash of the short substrings within its first ``depth`` bytes, so suffixes
    with the same ``depth``-byte prefix have the same minimizer.
    """
    width = 2 ** (max(depth // 3, 1).bit_length() - 1)
    is_valid_start = np.zeros(len(data), bool)
    for begin, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        is_valid_start[begin : max(begin, end - depth + 1)] = True

    chunk_runs = [np.zeros((4, 0), np.int64)]
    for base in range(0, len(data) - depth + 1, _CHUNK_BYTES):
        hashes = _substring_hashes(
            data[base : base + _CHUNK_BYTES + depth - 1], width
        ) | np.uint64(1)
        minima = _sliding_extremum(np.minimum, hashes, depth - width + 1)
        recurring = _recurring_minima(hashes, minima)
        minima = minima * is_valid_start[base : base + len(minima)]
        starts = run_starts(minima)
        lengths = np.diff(starts, append=len(minima))
        values = minima[starts]
        is_recurring = np.searchsorted(recurring, values, "right") > np.searchsorted(
            recurring, values, "left"
        )
        chunk_runs.append(
            np.stack([base + starts, lengths, values.view(np.int64), is_recurring])[
                :, values != 0
            ]
        )
    starts, lengths, values, may_repeat = np.concatenate(chunk_runs, axis=1)

    splits = -(-lengths // depth)
    split_offsets = concat_ranges(np.zeros_like(splits), splits) * depth
    lengths = np.minimum(lengths.repeat(splits) - split_offsets, depth)
    return MinimizerRuns(
        starts.repeat(splits) + split_offsets,
        lengths,
        values.repeat(splits),
        may_repeat.repeat(splits) > 0,
    )


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_first = np.ones(len(starts), bool)
    is_first[1:] = starts[1:] > ends[:-1]
    return starts[is_first], ends[np.roll(is_first, -1)]


def _common_prefix_lengths(
    prefixes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    lengths = np.empty(len(left), np.int64)
    for base in range(0, len(left), _SUFFIXES_PER_CHUNK):
        chunk = slice(base, base + _SUFFIXES_PER_CHUNK)
        mismatches = prefixes.take(left[chunk], axis=0) != prefixes.take(
            right[chunk], axis=0
        )
        first_mismatch = mismatches.argmax(axis=1)
        lengths[chunk] = np.where(
            (first_mismatch > 0) | mismatches[:, 0], first_mismatch, prefixes.shape[1]
        )
    return lengths


def _substring_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash every substring of length ``width`` by prefix doubling. ``width`` must be a power of two."""
    hashes = (data.astype(np.uint64) + np.uint64(1)) * _HASH_MULTIPLIER
    current_width = 1
    while current_width < width:
        left = hashes[:-current_width]
        mixed = left >> np.uint64(29)
        mixed ^= left
        mixed += hashes[current_width:]
        mixed *= _HASH_MULTIPLIER
        hashes, current_width = mixed, 2 * current_width
    return hashes


def _recurring_minima(hashes: np.ndarray, minima: np.ndarray) -> np.ndarray:
    """Return the sorted hashes that are a window minimum at more than one position."""
    padding = len(hashes) - len(minima)
    minimizers = np.sort(
        hashes[
            hashes
            == _sliding_extremum(np.maximum, np.pad(minima, padding), padding + 1)
        ]
    )
    return minimizers[1:][minimizers[1:] == minimizers[:-1]]


def _sliding_extremum(op: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = op(values[:-step], values[step:])
        current_width = current_width + step
    return values
