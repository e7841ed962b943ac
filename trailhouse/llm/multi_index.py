"""Learned binary codes and multi-index hashing over one bounded shard of vectors.

A code is split into m substrings, each keying a hash table. Two codes that differ in fewer than m(r + 1)
bits differ in at most r bits of some substring, so probing every table up to r bits away retrieves all codes
within that radius. See Norouzi et al., "Fast Search in Hamming Space with Multi-Index Hashing" (2012).
"""

from __future__ import annotations

import math

import numpy as np

from trailhouse.llm.arrays import lengths_to_offsets, concat_ranges

SUBSTRINGS = 16
SUBSTRING_BITS = 12
CODE_BITS = SUBSTRINGS * SUBSTRING_BITS

_ROTATION_ITERATIONS = 20
_KEYS = np.arange(2**SUBSTRING_BITS)
_FLIP_MASKS = [
    _KEYS[np.bitwise_count(_KEYS) == bits] for bits in range(SUBSTRING_BITS + 1)
]
_TABLE_OFFSETS = np.arange(SUBSTRINGS) << SUBSTRING_BITS


def learn_rotations(sample: np.ndarray, seed: int) -> np.ndarray:
    """Learn a projection matrix of horizontally stacked orthogonal rotations, with one column per code bit.

    Each rotation is randomly initialised, then refined to align the sample with the hypercube vertices, minimising
    quantisation error. See Gong and Lazebnik, "Iterative Quantization" (2011).
    """
    rng = np.random.default_rng(seed)
    unit_vectors = sample / vector_norms(sample)[:, None]
    dimensions = sample.shape[1]
    bits_per_rotation = min(dimensions, CODE_BITS)
    rotations = []
    for _ in range(math.ceil(CODE_BITS / bits_per_rotation)):
        rotation = np.linalg.qr(rng.standard_normal((dimensions, bits_per_rotation)))[0]
        for _ in range(_ROTATION_ITERATIONS):
            signs = np.where(unit_vectors @ rotation > 0, 1.0, -1.0)
            # Add the current rotation to preserve directions that the sample does not constrain.
            u, _, vt = np.linalg.svd(
                unit_vectors.T @ signs + rotation, full_matrices=False
            )
            rotation = u @ vt
        rotations.append(rotation)
    return np.hstack(rotations)[:, :CODE_BITS]


def binary_codes(vectors: np.ndarray, rotations: np.ndarray) -> np.ndarray:
    """Encode each vector as a binary code, packed into one integer per substring."""
    bits = (vectors @ rotations > 0).reshape(len(vectors), SUBSTRINGS, SUBSTRING_BITS)
    return bits @ (1 << np.arange(SUBSTRING_BITS, dtype=np.uint16))


def vector_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the L2 norms of non-zero vectors, rescaling first to avoid underflow."""
    scales = np.abs(vectors).max(axis=-1, keepdims=True)
    return np.linalg.norm(vectors / scales, axis=-1) * scales[..., 0]


class MultiIndex:
    """One hash table per substring, mapping substring values to row indices."""

    def __init__(self, codes: np.ndarray) -> None:
        keys = (codes + _TABLE_OFFSETS).ravel()
        self._rows = np.argsort(keys, kind="stable") // SUBSTRINGS
        self._counts = np.bincount(keys, minlength=SUBSTRINGS << SUBSTRING_BITS)
        self._starts = lengths_to_offsets(self._counts)
        self._words = np.ascontiguousarray(codes.view(np.uint64).T)

    def __len__(self) -> int:
        return self._words.shape[1]

    def probe(self, code: np.ndarray, first_step: int, last_step: int) -> np.ndarray:
        """Return the rows retrieved from ``first_step`` to ``last_step`` inclusive, without deduplicating.

        Step s probes table s mod m with s div m flipped bits. Steps 0 to r retrieve every code within r bits.
        """
        query_keys = (code + _TABLE_OFFSETS).tolist()
        steps = (divmod(step, SUBSTRINGS) for step in range(first_step, last_step + 1))
        keys = np.concatenate(
            [query_keys[table] ^ _FLIP_MASKS[bits] for bits, table in steps]
        )
        return self._rows[concat_ranges(self._starts[keys], self._counts[keys])]

    def distances(self, code: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Return the Hamming distance from ``code`` to the code of each given row."""
        return sum(
            np.bitwise_count(words[rows] ^ query_word)
            for words, query_word in zip(self._words, code.view(np.uint64))
        )


class HammingBall:
    """Incremental range search around a query code. The radius may only increase."""

    def __init__(self, index: MultiIndex, code: np.ndarray) -> None:
        self.radius = -1
        self._index, self._code = index, code
        self._is_retrieved = np.zeros(len(index), bool)

    def grow_to(self, radius: int) -> np.ndarray:
        """Expand to ``radius`` and return the rows within it that were outside the previous radius."""
        self._is_retrieved[self._index.probe(self._code, self.radius + 1, radius)] = (
            True
        )
        rows = np.flatnonzero(self._is_retrieved)
        distances = self._index.distances(self._code, rows)
        previous_radius, self.radius = self.radius, radius
        return rows[(distances > previous_radius) & (distances <= radius)]


class VectorShard:
    """An indexed shard of vectors for maximum inner product search."""

    def __init__(self, vectors: np.ndarray, rotations: np.ndarray) -> None:
        self._vectors = vectors
        self._longest = vector_norms(vectors).max()
        self._index = MultiIndex(binary_codes(vectors, rotations))

    def search(
        self,
        query: np.ndarray,
        code: np.ndarray,
        count: int,
        slack: float,
        excluded: slice,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``count`` rows outside ``excluded`` and their exact scores, by descending score, then row index.

        The Hamming ball grows until it holds ``count`` rows, which are reranked by exact inner product. A better vector
        must lie within a certain angle of the query, so each bit of its code differs with probability at most
        angle / pi. The radius then grows to that expected distance plus ``slack`` standard deviations.
        """
        ball = HammingBall(self._index, code)
        score_bound = vector_norms(query) * self._longest
        rows = np.zeros(0, np.int64)
        scores = np.zeros(0)
        target_radius = CODE_BITS
        while ball.radius < target_radius:
            candidates = ball.grow_to(
                min(target_radius, max(ball.radius + SUBSTRINGS, CODE_BITS // 4))
            )
            candidates = candidates[
                (candidates < excluded.start) | (candidates >= excluded.stop)
            ]
            rows = np.append(rows, candidates)
            scores = np.append(scores, (self._vectors[candidates] * query).sum(axis=1))
            top_indices = np.lexsort((rows, -scores))[:count]
            rows = rows[top_indices]
            scores = scores[top_indices]
            if len(rows) == count and 0 < score_bound < math.inf:
                flip_prob = (
                    math.acos(min(max(scores[-1] / score_bound, -1), 1)) / math.pi
                )
                stddev = math.sqrt(CODE_BITS * flip_prob * (1 - flip_prob))
                target_radius = min(
                    math.ceil(CODE_BITS * flip_prob + slack * stddev), CODE_BITS
                )
        return rows, scores
