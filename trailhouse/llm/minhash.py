"""Shingling, circulant MinHash signatures and exact Jaccard verification for one batch or block within a task."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from trailhouse.llm.arrays import (
    flatten_bytes,
    list_array,
    split_lowercase_words,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    splitmix64,
)

_UNIVERSE_BITS = 20
_SHINGLES_PER_CHUNK = 512


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings. Texts match if their word shingles have a Jaccard similarity of at least ``min_percent``.

    The number of LSH bands is chosen so that a pair at the threshold is missed with probability at most ``miss_rate``.
    """

    shingle_words: int = 5
    min_percent: int = 80
    band_rows: int = 6
    miss_rate: float = 1e-6
    seed: int = 0

    @property
    def bands(self) -> int:
        """The number of LSH bands per signature."""
        band_miss_prob = 1 - (self.min_percent / 100) ** self.band_rows
        return (
            math.ceil(math.log(self.miss_rate) / math.log(band_miss_prob))
            if band_miss_prob
            else 1
        )


def shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield each text's sorted, distinct 64-bit shingle hashes. Too-short texts have one shingle, empty texts none."""
    words, text_indices = split_lowercase_words(texts)
    offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
    words_left = offsets[text_indices + 1] - np.arange(len(text_indices))
    padded_hashes = np.append(_hash_words(words), np.zeros(shingle_words, np.uint64))
    shingles = np.zeros(len(text_indices), np.uint64)
    for shift in range(shingle_words):
        shingles = splitmix64(
            shingles
            + padded_hashes[shift : shift + len(text_indices)] * (words_left > shift)
        )
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        sorted_shingles = np.sort(
            shingles[start : max(end - shingle_words + 1, min(start + 1, end))]
        )
        yield sorted_shingles[run_starts(sorted_shingles)]


def c_minhash_signature(
    shingles: np.ndarray, coordinates: int, seed: int
) -> np.ndarray:
    """Compute the C-MinHash signature of a non-empty set, using two permutations instead of one per coordinate.

    The first permutation breaks up any structure in the set. Coordinate k is then the minimum over all elements
    of the second permutation, circularly shifted by k. See Li and Li, "C-MinHash: Improving Minwise Hashing
    with Circulant Permutation" (2022).
    """
    initial_perm, shifted_perms = _permutations(coordinates, seed)
    positions = initial_perm[
        (shingles >> np.uint64(64 - _UNIVERSE_BITS)).astype(np.intp)
    ]
    chunk_starts = range(0, len(positions), _SHINGLES_PER_CHUNK)
    return np.minimum.reduce(
        [
            shifted_perms[positions[i : i + _SHINGLES_PER_CHUNK]].min(axis=0)
            for i in chunk_starts
        ]
    )


def sign(texts: pa.Array, similarity: SimilarityConfig) -> list[pa.Array]:
    """Return each text's shingle set digest, shingle count and LSH buckets (one per signature band)."""
    coordinates = similarity.bands * similarity.band_rows
    signatures = np.zeros((len(texts), coordinates), np.uint64)
    digests, sizes = [], []
    for row, shingles in enumerate(shingle_sets(texts, similarity.shingle_words)):
        digests.append(hashlib.blake2b(shingles, digest_size=16).digest())
        sizes.append(len(shingles))
        if len(shingles):
            signatures[row] = c_minhash_signature(
                shingles, coordinates, similarity.seed
            )

    buckets = splitmix64(
        np.tile(np.arange(similarity.bands, dtype=np.uint64), len(texts))
    )
    for band_row in signatures.reshape(-1, similarity.band_rows).T:
        buckets = splitmix64(buckets + band_row)
    bucket_lists = list_array(
        buckets.view(np.int64), np.arange(len(texts) + 1) * similarity.bands
    )
    return [pa.array(digests, pa.binary()), pa.array(sizes, pa.int64()), bucket_lists]


def shingle_lists(texts: pa.Array, similarity: SimilarityConfig) -> list[pa.Array]:
    """Return each text's full shingle set as an Arrow list column."""
    sets = list(shingle_sets(texts, similarity.shingle_words))
    return [
        list_array(
            np.concatenate(sets).view(np.int64),
            lengths_to_offsets([len(shingles) for shingles in sets]),
        )
    ]


def merge_similar_clusters(
    sets: pa.ListArray, labels: np.ndarray, min_percent: int
) -> np.ndarray:
    """Merge the integer cluster labels of a block of non-empty sets by exact Jaccard similarity.

    Each pass compares one set with all others. The loop stops once the remaining sets are all in one cluster, so
    a group of near duplicates takes a few passes rather than one per member.
    """
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    offsets = lengths_to_offsets(sizes)
    _, shingle_ids, doc_freqs = np.unique(
        sets.flatten().to_numpy(), return_inverse=True, return_counts=True
    )
    n_shared = np.add.reduceat(doc_freqs[shingle_ids] > 1, offsets[:-1], dtype=np.int64)
    labels = labels.copy()
    pending = np.flatnonzero(100 * n_shared >= min_percent * sizes)
    while len(pending):
        outliers = pending[labels[pending] != np.bincount(labels[pending]).argmax()]
        if not len(outliers):
            break
        probe = outliers[0]
        in_probe = np.zeros(len(doc_freqs), bool)
        in_probe[shingle_ids[offsets[probe] : offsets[probe + 1]]] = True
        intersection_sizes = np.add.reduceat(
            in_probe[shingle_ids], offsets[:-1], dtype=np.int64
        )
        matched_labels = labels[
            100 * intersection_sizes
            >= min_percent * (sizes + sizes[probe] - intersection_sizes)
        ]
        labels[np.isin(labels, matched_labels)] = matched_labels.min()
        pending = pending[pending != probe]
    return labels


def _hash_words(words: pa.Array) -> np.ndarray:
    """Hash each word to 64 bits by summing the hashes of its (position, byte) pairs."""
    encoded = words.dictionary_encode()
    data, offsets = flatten_bytes(encoded.dictionary)
    lengths = np.diff(offsets)
    position_byte_pairs = (
        concat_ranges(np.zeros_like(lengths), lengths) << 8 | data
    ).view(np.uint64)
    return np.add.reduceat(splitmix64(position_byte_pairs), offsets[:-1])[
        encoded.indices.to_numpy()
    ]


@lru_cache(maxsize=2)
def _permutations(coordinates: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the first permutation and a view of the second, indexed by position and circular shift."""
    rng = np.random.default_rng(seed)
    first, second = (
        rng.permutation(2**_UNIVERSE_BITS).astype(np.int32) for _ in range(2)
    )
    return first, sliding_window_view(
        np.append(second, second[: coordinates - 1]), coordinates
    )
