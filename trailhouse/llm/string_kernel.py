"""Gap-weighted subsequence kernel for words and sentences, computed per batch within a task.

Word similarity is based on shared character subsequences, with a decay applied for each skipped character
(Lodhi et al., "Text Classification using String Kernels", 2002). Subsequences with many gaps have negligible
weight and are ignored. The kernel of two sentences is the sum of the kernel over all their word pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from trailhouse.llm.arrays import (
    binary_array,
    flatten_bytes,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    splitmix64,
)

SUBSEQUENCE_LENGTH = 4
MAX_GAPS = 2
GAP_DECAY = 0.8
# Exponent applied to the normalised kernel to downweight words that only share a syllable.
KERNEL_EXPONENT = 2
MIN_SIMILARITY = 0.1

MAX_SENTENCE_WORDS = 24
MAX_WORD_CHARACTERS = 48
MIN_SPACED_LETTERS = 4

_WORDS_PER_CHUNK = 256
_SENTENCES_PER_CHUNK = 2_048
_BUCKET_BITS = 18
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class SentenceBatch:
    """Dictionary-encoded sentences from a batch of texts. Each is a range of ``codes`` that index into ``words``."""

    words: pa.Array
    codes: np.ndarray
    starts: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> SentenceBatch:
        """Split texts into sentences at newlines and terminal punctuation, chunking overlong words and sentences.

        Words are lowercased and stripped of non-alphanumeric characters. Spaced-out letters are merged into a word.
        """
        token_lists = pc.ascii_split_whitespace(pc.replace_substring(texts, "\n", ". "))
        encoded = token_lists.flatten().dictionary_encode()
        token_ids = encoded.indices.to_numpy()
        text_indices = pc.list_parent_indices(token_lists).to_numpy()
        is_sentence_end = pc.not_equal(
            pc.ascii_rtrim(encoded.dictionary, ".!?"), encoded.dictionary
        ).to_numpy(False)[token_ids]
        words = _strip_non_alphanumeric(encoded.dictionary)

        is_single_char = (pc.utf8_length(words).to_numpy() == 1)[token_ids]
        single_char_indices = np.flatnonzero(is_single_char)
        run_offsets = run_starts(
            single_char_indices
            - np.arange(len(single_char_indices))
            + text_indices[single_char_indices]
        )
        lengths = np.diff(run_offsets, append=len(single_char_indices))
        run_offsets = single_char_indices[run_offsets[lengths >= MIN_SPACED_LETTERS]]
        lengths = lengths[lengths >= MIN_SPACED_LETTERS]
        merged_words = pc.binary_join(
            list_array(
                words.take(token_ids[concat_ranges(run_offsets, lengths)]),
                lengths_to_offsets(lengths),
            ),
            "",
        )
        token_ids = token_ids.copy()
        token_ids[run_offsets] = len(words) + np.arange(len(merged_words))

        word_chunks, chunks_per_word = _split_long_words(
            pa.concat_arrays([words, merged_words])
        )
        chunks_per_token = chunks_per_word[token_ids]
        chunks_per_token[concat_ranges(run_offsets + 1, lengths - 1)] = 0
        sentence_ids = (lengths_to_offsets(is_sentence_end)[:-1] + text_indices).repeat(
            chunks_per_token
        )
        starts = run_starts(sentence_ids)
        chunks_per_sentence = -(
            -np.diff(starts, append=len(sentence_ids)) // MAX_SENTENCE_WORDS
        )
        starts = starts.repeat(
            chunks_per_sentence
        ) + MAX_SENTENCE_WORDS * concat_ranges(
            np.zeros_like(chunks_per_sentence), chunks_per_sentence
        )
        encoded_chunks = word_chunks.dictionary_encode()
        codes = encoded_chunks.indices.to_numpy()[
            concat_ranges(
                lengths_to_offsets(chunks_per_word)[token_ids], chunks_per_token
            )
        ]
        return cls(
            encoded_chunks.dictionary,
            codes,
            starts,
            text_indices.repeat(chunks_per_token)[starts],
        )

    def rejoined(
        self, word_scores: np.ndarray, score_fn: Callable[[pa.Array], np.ndarray]
    ) -> SentenceBatch:
        """Merge adjacent words in a text when the merged word's score exceeds both of their scores and their sum.

        If two merges overlap, the higher-scoring one is applied. A word merged across a sentence boundary is
        assigned to the earlier sentence.
        """
        sentence_ids = np.arange(len(self.starts)).repeat(self.lengths)
        positions = np.flatnonzero(np.diff(self.owners[sentence_ids]) == 0)
        pair_ids, unique_pairs = pd.factorize(
            self.codes[positions].astype(np.int64) << 32 | self.codes[positions + 1]
        )
        left_codes = unique_pairs >> 32
        right_codes = unique_pairs & 0xFFFFFFFF
        merged_words = pc.binary_join_element_wise(
            self.words.take(left_codes), self.words.take(right_codes), ""
        )
        merged_scores = score_fn(merged_words)
        left_scores = word_scores[left_codes]
        right_scores = word_scores[right_codes]
        scores = np.full(len(self.codes), -np.inf)
        scores[positions] = np.where(
            merged_scores
            > np.maximum.reduce(
                [left_scores, right_scores, left_scores + right_scores]
            ),
            merged_scores,
            -np.inf,
        )[pair_ids]
        should_merge = (scores[positions] > scores[positions - 1]) & (
            scores[positions] >= scores[positions + 1]
        )

        selected_pairs, inverse = np.unique(pair_ids[should_merge], return_inverse=True)
        words = pa.concat_arrays(
            [self.words, merged_words.take(selected_pairs)]
        ).dictionary_encode()
        codes = self.codes.copy()
        codes[positions[should_merge]] = words.indices.to_numpy()[
            len(self.words) + inverse
        ]
        codes, sentence_ids = (
            np.delete(values, positions[should_merge] + 1)
            for values in (codes, sentence_ids)
        )
        starts = run_starts(sentence_ids)
        return SentenceBatch(
            words.dictionary, codes, starts, self.owners[sentence_ids[starts]]
        )

    def without_repeats(self) -> SentenceBatch:
        """Deduplicate words per sentence and sentences per text so that repetition does not inflate scores."""
        sentence_ids = np.arange(len(self.starts)).repeat(self.lengths)
        is_new_word = ~pd.Index(
            sentence_ids * len(self.words) + self.codes
        ).duplicated()
        sentence_hashes = np.add.reduceat(
            splitmix64(self.codes.astype(np.uint64) + 1) * is_new_word, self.starts
        )
        is_new_sentence = ~pd.Index(
            splitmix64(sentence_hashes) + self.owners.astype(np.uint64)
        ).duplicated()
        keep_mask = is_new_word & is_new_sentence[sentence_ids]
        return SentenceBatch(
            self.words,
            self.codes[keep_mask],
            lengths_to_offsets(keep_mask)[self.starts[is_new_sentence]],
            self.owners[is_new_sentence],
        )

    @property
    def lengths(self) -> np.ndarray:
        """Number of words in each sentence."""
        return np.diff(self.starts, append=len(self.codes))

    def sums(self, word_scores: np.ndarray) -> np.ndarray:
        """Sum the word scores within each sentence."""
        return np.add.reduceat(word_scores[self.codes], self.starts)

    def word_lists(self, indices: np.ndarray) -> pa.ListArray:
        """Return the words of the sentences at the given indices."""
        lengths = self.lengths[indices]
        return list_array(
            self.words.take(self.codes[concat_ranges(self.starts[indices], lengths)]),
            lengths_to_offsets(lengths),
        )


class LandmarkIndex:
    """Inverted subsequence index over a small set of landmark words, for comparing a word with all of them at once."""

    def __init__(self, words: pa.Array) -> None:
        self.words = words
        features = [
            (word_indices[rows], keys, weights)
            for word_indices, rows, keys, weights in _subsequence_features(words)
        ]
        landmark_indices, keys, weights = map(np.concatenate, zip(*features))
        order = np.argsort(keys, kind="stable")
        starts = run_starts(keys[order])
        self._keys = pd.Index(keys[order][starts])
        self._holders = landmark_indices[order]
        self._weights = weights[order]
        self._starts = starts
        self._counts = np.diff(starts, append=len(order))

    def kernel(self, words: pa.Array) -> np.ndarray:
        """Compute the kernel matrix between ``words`` and the landmarks."""
        matrix = np.zeros((len(words), len(self.words)), np.float32)
        for word_indices, block in self._kernel_blocks(words):
            matrix[word_indices] = block
        return matrix

    def sentence_kernel(self, sentences: pa.ListArray) -> np.ndarray:
        """Compute the kernel matrix between ``sentences`` (non-empty word lists) and the landmarks."""
        matrix = np.zeros((len(sentences), len(self.words)), np.float32)
        for chunk_start in range(0, len(sentences), _SENTENCES_PER_CHUNK):
            chunk = sentences[chunk_start : chunk_start + _SENTENCES_PER_CHUNK]
            encoded = chunk.flatten().dictionary_encode()
            word_kernel = self.kernel(encoded.dictionary)
            offsets = lengths_to_offsets(chunk.value_lengths().to_numpy())
            for row, codes in enumerate(
                np.split(encoded.indices.to_numpy(), offsets[1:-1]), chunk_start
            ):
                matrix[row] = word_kernel[codes].sum(axis=0)
        return matrix

    def expansion(self, words: pa.Array, coefficients: np.ndarray) -> np.ndarray:
        """Compute ``kernel(words) @ coefficients`` without materialising the full matrix."""
        scores = np.zeros(len(words))
        for word_indices, block in self._kernel_blocks(words):
            scores[word_indices] = block @ coefficients
        return scores

    def expansion_above(
        self, words: pa.Array, coefficients: np.ndarray, floor: float
    ) -> np.ndarray:
        """Return ``expansion`` where it exceeds ``floor``, and ``-inf`` elsewhere.

        By Minkowski's inequality, a sum over a word's subsequences gives a cheap upper bound on its expansion.
        Words are pruned by this bound before being compared with the landmarks.
        """
        contributions = (
            coefficients.clip(0)[self._holders] * self._weights**KERNEL_EXPONENT
        )
        bucket_bounds = np.zeros(2**_BUCKET_BITS, np.float32)
        buckets = self._keys.to_numpy() >> (30 - _BUCKET_BITS)
        np.maximum.at(
            bucket_bounds,
            buckets,
            np.add.reduceat(contributions, self._starts) ** (1 / KERNEL_EXPONENT),
        )
        upper_bounds = np.zeros(len(words))
        for word_indices, hashes, gaps in _hash_subsequences(words):
            # Duplicate subsequences can only increase a word's true norm, so the bound still holds.
            weights = GAP_DECAY**gaps / np.linalg.norm(GAP_DECAY**gaps)
            upper_bounds[word_indices] = weights.astype(
                np.float32
            ) @ bucket_bounds.take(hashes >> (32 - _BUCKET_BITS))
        # The 0.1% tolerance allows for float32 rounding error.
        candidates = np.flatnonzero((1.001 * upper_bounds) ** KERNEL_EXPONENT > floor)
        scores = np.full(len(words), -np.inf)
        scores[candidates] = self.expansion(words.take(candidates), coefficients)
        return np.where(scores > floor, scores, -np.inf)

    def pooled(
        self, words: pa.Array, values: np.ndarray, variances: np.ndarray
    ) -> np.ndarray:
        """Return each landmark's kernel-weighted sum of ``values`` over similar words, and the variance of that sum."""
        sums = np.zeros((2, len(self.words)))
        for word_indices, block in self._kernel_blocks(words):
            rows, landmarks = np.nonzero(block >= MIN_SIMILARITY)
            weights = block[rows, landmarks]
            sums[0] += np.bincount(
                landmarks, weights * values[word_indices[rows]], len(self.words)
            )
            sums[1] += np.bincount(
                landmarks, weights**2 * variances[word_indices[rows]], len(self.words)
            )
        return sums

    def _kernel_blocks(
        self, words: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for word_indices, rows, keys, weights in _subsequence_features(words):
            key_indices = self._keys.get_indexer(keys)
            matches = np.flatnonzero(key_indices >= 0)
            counts = self._counts[key_indices[matches]]
            postings = concat_ranges(self._starts[key_indices[matches]], counts)
            flat_indices = (rows[matches] * len(self.words)).repeat(
                counts
            ) + self._holders[postings]
            products = weights[matches].repeat(counts) * self._weights[postings]
            block = np.bincount(
                flat_indices, products, len(word_indices) * len(self.words)
            )
            block **= KERNEL_EXPONENT
            yield word_indices, block.reshape(len(word_indices), -1)


def _subsequence_features(
    words: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield word indices and sparse L2-normalised features (rows, keys, weights) per chunk of equal-length words."""
    for word_indices, hashes, gaps in _hash_subsequences(words):
        # Pack the gap count into the two lowest bits so that a single sort groups a word's identical subsequences.
        packed = np.sort(
            np.ascontiguousarray(hashes.T) & ~np.uint32(3) | gaps, axis=1
        ).ravel()
        keys = packed >> 2
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        is_group_start[:: len(gaps)] = True
        group_starts = np.flatnonzero(is_group_start)
        weights = np.bincount(
            np.cumsum(is_group_start) - 1, (GAP_DECAY ** np.arange(4)).take(packed & 3)
        )
        rows = group_starts // len(gaps)
        yield word_indices, rows, keys[group_starts], weights / np.sqrt(
            np.bincount(rows, weights**2)
        )[rows]


def _hash_subsequences(
    words: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield word indices, subsequence hashes and gap counts per chunk of equal-length words.

    The hash matrix has one column per word and one row per subsequence, with one gap count per row.
    """
    padded_words = pc.binary_join_element_wise("^", words, "$", "")
    code_points = np.frombuffer(
        flatten_bytes(padded_words)[0].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    lengths = pc.utf8_length(padded_words).to_numpy()
    starts = lengths_to_offsets(lengths)
    for length in np.unique(lengths[lengths >= SUBSEQUENCE_LENGTH]).tolist():
        positions, gaps = _subsequence_positions(length)
        length_group = np.flatnonzero(lengths == length)
        for word_indices in np.split(
            length_group, range(_WORDS_PER_CHUNK, len(length_group), _WORDS_PER_CHUNK)
        ):
            characters = code_points[starts[word_indices] + np.arange(length)[:, None]]
            hashes = np.zeros((len(gaps), len(word_indices)), np.uint32)
            for char_indices in positions[::-1]:
                characters *= _HASH_MULTIPLIER
                hashes += characters.take(char_indices, axis=0)
            yield word_indices, hashes, gaps


@cache
def _subsequence_positions(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions (one row per character) and gap counts of all subsequences for a given word length."""
    max_span = SUBSEQUENCE_LENGTH + MAX_GAPS
    positions = np.array(
        [
            (first, *rest)
            for first in range(length)
            for rest in combinations(
                range(first + 1, min(first + max_span, length)), SUBSEQUENCE_LENGTH - 1
            )
        ]
    ).T
    return positions, (positions[-1] - positions[0] + 1 - SUBSEQUENCE_LENGTH).astype(
        np.uint32
    )


def _strip_non_alphanumeric(tokens: pa.Array) -> pa.Array:
    words = pc.ascii_rtrim(pc.utf8_lower(tokens), ".,!?")
    needs_cleaning = pc.invert(pc.utf8_is_alnum(words))
    return pc.replace_with_mask(
        words,
        needs_cleaning,
        pc.replace_substring_regex(words.filter(needs_cleaning), r"[^\pL\pN]", ""),
    )


def _split_long_words(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split words into bounded-length chunks. Return the chunks and the count per word (zero for empty words)."""
    data = flatten_bytes(words)[0]
    lengths = pc.utf8_length(words).to_numpy()
    counts = -(-lengths // MAX_WORD_CHARACTERS)
    char_offsets = lengths_to_offsets(lengths)[:-1].repeat(
        counts
    ) + MAX_WORD_CHARACTERS * concat_ranges(np.zeros_like(counts), counts)
    byte_offsets = np.append(
        np.flatnonzero((data & 0xC0) != 0x80)[char_offsets], len(data)
    )
    return binary_array(data, byte_offsets).cast(pa.string()), counts
