"""Executor-side subword segmentation lattice for a batch of words.

A word's probability is the sum, over its segmentations, of the product of their pieces' probabilities (Kudo,
"Subword Regularization", 2018). The forward algorithm computes that sum in log space, vectorised across all words
in the batch.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from trailhouse.llm.arrays import flatten_bytes, concat_ranges

# The end-of-text piece. It is empty and is always the first vocabulary entry.
END_PIECE = b""

_WORD_START_MARKER = "▁"
_CHUNK_BYTES = 2**15


@dataclass(frozen=True)
class SubwordModel:
    """UTF-8 subword pieces and their natural log probabilities. Word-initial pieces have a leading space."""

    pieces: Sequence[bytes]
    log_probabilities: np.ndarray

    @classmethod
    def from_file(cls, path: str) -> SubwordModel:
        """Load the non-special pieces of a SentencePiece model, weighted by their scores."""
        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        ids = (
            i
            for i in range(processor.get_piece_size())
            if not any(check(i) for check in special_checks)
        )
        return cls.from_scores(
            {processor.id_to_piece(i): processor.get_score(i) for i in ids}
        )

    @classmethod
    def from_scores(cls, vocabulary: Mapping[str, float]) -> SubwordModel:
        """Build a model from scores, adding ``END_PIECE`` and byte fallbacks at minimum weight to cover any text.

        Unigram scores are log probabilities and are used directly. BPE scores are negated integer
        ranks and are converted to probabilities using Zipf's law.
        """
        scores = np.array(list(vocabulary.values()))
        ranks = np.argsort(np.argsort(-scores, kind="stable")) + 1
        weights = (
            1 / ranks if np.array_equal(scores, scores.round()) else np.exp(scores)
        )

        merged = defaultdict(
            float,
            {
                piece: weights.min()
                for piece in (END_PIECE, *(bytes([b]) for b in range(256)))
            },
        )
        for piece, weight in zip(vocabulary, weights):
            merged[piece.replace(_WORD_START_MARKER, " ").encode()] += weight
        totals = np.array(list(merged.values()))
        return cls(list(merged), np.log(totals / totals.sum()))

    def updated(self, counts: np.ndarray, prior_strength: float) -> SubwordModel:
        """Return a model re-estimated from ``counts`` plus ``prior_strength`` pseudo-counts from the current model."""
        totals = counts + prior_strength * np.exp(self.log_probabilities)
        return SubwordModel(self.pieces, np.log(totals / totals.sum()))

    def log_likelihoods(self, words: pa.Array) -> np.ndarray:
        """Return each word's natural log probability, marginalised over all segmentations."""
        data, starts, ends = _pack_words(words)
        return self._forward(self._trie, data, starts, ends)[ends]

    def expected_counts(self, words: pa.Array, frequencies: np.ndarray) -> np.ndarray:
        """Compute expected piece counts with the forward-backward algorithm, weighting words by frequency."""
        data, starts, ends = _pack_words(words)
        alpha = self._forward(self._trie, data, starts, ends)
        reversed_data = data[::-1].copy()
        beta = self._forward(
            self._mirrored_trie,
            reversed_data,
            len(data) - ends[::-1],
            len(data) - starts[::-1],
        )[::-1]
        beta = beta[:-1] + (np.log(frequencies) - alpha[ends]).repeat(ends - starts + 1)
        counts = np.zeros(len(self.pieces))
        for chunk_start in range(0, len(data), _CHUNK_BYTES):
            offsets = np.arange(chunk_start, min(chunk_start + _CHUNK_BYTES, len(data)))
            for length, stops, piece_ids in self._trie.matches(data, offsets):
                edge_counts = np.exp(
                    alpha[stops - length]
                    + self.log_probabilities[piece_ids]
                    + beta[stops]
                )
                counts += np.bincount(piece_ids, edge_counts, len(counts))
        return counts

    def _forward(
        self, trie: _SuffixTrie, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the forward log probability of the word prefix ending at each offset."""
        alpha = np.full(len(data) + 1, -np.inf)
        alpha[starts] = 0.0
        prefix_ends = concat_ranges(starts + 1, ends - starts)
        depths = concat_ranges(np.zeros_like(starts), ends - starts)
        for chunk_start in range(0, len(prefix_ends), _CHUNK_BYTES):
            # Offsets at the same depth within their word or this chunk are independent and can be computed together.
            stops = prefix_ends[chunk_start : chunk_start + _CHUNK_BYTES]
            steps = np.minimum(
                depths[chunk_start : chunk_start + _CHUNK_BYTES], np.arange(len(stops))
            ).astype(np.uint16)
            edges = list(trie.matches(data, stops))
            weights = np.full((len(edges), stops[-1] + 1 - stops[0]), -np.inf)
            for row, (_, matched_stops, piece_ids) in zip(weights, edges):
                row[matched_stops - stops[0]] = self.log_probabilities[piece_ids]
            lengths = np.array([length for length, _, _ in edges])[:, None]
            for offsets in np.split(
                stops[np.argsort(steps, kind="stable")],
                np.cumsum(np.bincount(steps))[:-1],
            ):
                terms = alpha.take(offsets - lengths, mode="clip") + weights.take(
                    offsets - stops[0], axis=1
                )
                max_term = terms.max(axis=0)
                alpha[offsets] = max_term + np.log(np.exp(terms - max_term).sum(axis=0))
        return alpha

    @cached_property
    def _trie(self) -> _SuffixTrie:
        return _SuffixTrie(self.pieces)

    @cached_property
    def _mirrored_trie(self) -> _SuffixTrie:
        return _SuffixTrie([piece[::-1] for piece in self.pieces])


class _SuffixTrie:
    """Finds the pieces that end at given offsets, using a vectorised backward traversal."""

    def __init__(self, pieces: Sequence[bytes]) -> None:
        children: dict[int, int] = {}
        piece_id_by_node: dict[int, int] = {}
        for piece_id, piece in enumerate(pieces):
            if b"\n" not in piece:
                node = 0
                for byte in reversed(piece):
                    node = children.setdefault(node << 8 | byte, len(children) + 1)
                piece_id_by_node[node] = piece_id
        self._edges = pd.Index(list(children), dtype=np.int64)
        self._pieces = np.array(
            [piece_id_by_node.get(node, -1) for node in range(len(children) + 1)]
        )

    def matches(
        self, data: np.ndarray, stops: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield ``(length, end offsets, piece ids)`` for each piece length that has a match."""
        nodes, length = np.zeros(len(stops), np.int64), 1
        while len(stops):
            nodes = (
                self._edges.get_indexer(
                    nodes << 8 | data.take(stops - length, mode="clip")
                )
                + 1
            )
            active = np.flatnonzero((nodes > 0) & (stops >= length))
            stops, nodes = stops[active], nodes[active]
            piece_ids = self._pieces[nodes]
            if len(matched := np.flatnonzero(piece_ids >= 0)):
                yield length, stops[matched], piece_ids[matched]
            length += 1


def _pack_words(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return packed bytes, starts and ends. Each word gets a leading space and a newline that no piece can span."""
    data, offsets = flatten_bytes(pc.binary_join_element_wise(" ", words, "\n", ""))
    return data, offsets[:-1], offsets[1:] - 1
