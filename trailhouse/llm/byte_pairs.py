"""Executor-side byte-level BPE tokenization for a batch of texts."""

from __future__ import annotations

import base64
import heapq
from array import array
from functools import cached_property
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from trailhouse.llm.arrays import (
    StringCache,
    binary_array,
    flatten_bytes,
    list_array,
    lengths_to_offsets,
)
from trailhouse.llm.pretokenize import slice_offsets

# Slices up to this length use a vectorised, quadratic-time merge; longer ones are merged individually with a heap.
_SHORT_SLICE_BYTES = 48
_NO_TOKEN = np.iinfo(np.int32).max


class BytePairTokenizer:
    """A BPE tokenizer whose token ids are also merge ranks. The vocabulary must contain every single byte."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self._ranks = ranks
        self._byte_ids = np.array(
            [ranks[bytes([value])] for value in range(256)], np.int64
        )

    @classmethod
    def from_file(cls, path: str) -> BytePairTokenizer:
        """Load a vocabulary file with one base64-encoded token and its rank per line."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}
        )

    def encode(self, texts: pa.Array) -> list[pa.Array]:
        """Return the token ids for each text and each token's starting byte offset within that text."""
        data, text_offsets = flatten_bytes(texts)
        ids = self._cached_merge(
            binary_array(data, slice_offsets(data, text_offsets))
        ).flatten()
        token_offsets = lengths_to_offsets(self._token_lengths[ids.to_numpy()])
        list_offsets = np.searchsorted(token_offsets, text_offsets)
        relative_offsets = token_offsets[:-1] - text_offsets[:-1].repeat(
            np.diff(list_offsets)
        )
        return [
            list_array(ids, list_offsets),
            list_array(relative_offsets.astype(np.int32), list_offsets),
        ]

    def decode(self, id_lists: pa.ListArray) -> list[pa.Array]:
        """Decode each list of token ids to bytes. Raise ``ValueError`` for a null or unknown id."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        in_range = (ids >= 0) & (ids < len(self._tokens))
        if not in_range.all() or (tokens := self._tokens.take(ids)).null_count:
            raise ValueError("A token id is null or not in the vocabulary.")
        data, token_offsets = flatten_bytes(tokens)
        return [
            binary_array(
                data,
                token_offsets[
                    lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
                ],
            )
        ]

    def _merge(self, slices: pa.Array) -> pa.ListArray:
        """Return the token ids for each slice. Ids are written to a flat buffer starting at the slice's byte offset."""
        data, offsets = flatten_bytes(slices)
        exact_match_ids = (
            pc.index_in(slices, self._tokens).fill_null(_NO_TOKEN).to_numpy()
        )
        ids = np.full(len(data), _NO_TOKEN, np.int32)
        ids[offsets[:-1]] = exact_match_ids
        starts = offsets[:-1][exact_match_ids == _NO_TOKEN]
        lengths = np.diff(offsets)[exact_match_ids == _NO_TOKEN]

        for start, length in zip(
            starts[lengths > _SHORT_SLICE_BYTES], lengths[lengths > _SHORT_SLICE_BYTES]
        ):
            merged = self._merge_by_heap(data[start : start + length].tobytes())
            ids[start : start + len(merged)] = merged

        # Each iteration merges the lowest-rank pair in every slice with ``width`` parts, moving it to ``width - 1``.
        max_width = lengths[lengths <= _SHORT_SLICE_BYTES].max(initial=1)
        row_starts, parts = np.zeros(0, np.int64), np.zeros((0, max_width), np.int64)
        for width in range(max_width, 1, -1):
            new_starts = starts[lengths == width]
            columns = np.arange(width)
            row_starts = np.append(row_starts, new_starts)
            parts = np.concatenate(
                [parts, self._byte_ids[data[new_starts[:, None] + columns]]]
            )
            pairs, pair_ranks = self._pairs
            ranks = pair_ranks[
                pairs.get_indexer((parts[:, :-1] << 32 | parts[:, 1:]).ravel())
            ].reshape(-1, width - 1)
            min_pos = ranks.argmin(axis=1)
            min_rank = ranks[np.arange(len(ranks)), min_pos]
            is_done = min_rank == _NO_TOKEN
            ids[row_starts[is_done, None] + columns] = parts[is_done]
            row_starts, parts, min_pos, min_rank = (
                arr[~is_done] for arr in (row_starts, parts, min_pos, min_rank)
            )
            parts = np.where(
                columns[:-1] < min_pos[:, None], parts[:, :-1], parts[:, 1:]
            )
            parts[np.arange(len(parts)), min_pos] = min_rank
        return list_array(
            ids[ids != _NO_TOKEN], lengths_to_offsets(ids != _NO_TOKEN)[offsets]
        )

    def _merge_by_heap(self, text: bytes) -> list[int]:
        """Merge parts in a linked list indexed by start offset. A heap entry is stale if its offset's rank changed."""
        size, heap = len(text), []
        next_start = array("q", range(1, size + 2))
        prev_start = array("q", range(-1, size))
        rank_at = array("q", [_NO_TOKEN]) * size

        def push_pair(start: int) -> None:
            end = next_start[next_start[start]]
            rank_at[start] = (
                self._ranks.get(text[start:end], _NO_TOKEN)
                if end <= size
                else _NO_TOKEN
            )
            if rank_at[start] != _NO_TOKEN:
                heapq.heappush(heap, rank_at[start] * size + start)

        for start in range(size):
            push_pair(start)
        while heap:
            rank, start = divmod(heapq.heappop(heap), size)
            if rank_at[start] == rank:
                right_start = next_start[start]
                rank_at[right_start], next_start[start] = (
                    _NO_TOKEN,
                    next_start[right_start],
                )
                prev_start[next_start[start]] = start
                push_pair(start)
                if start:
                    push_pair(prev_start[start])
        ids, start = [], 0
        while start < size:
            ids.append(self._ranks[text[start : next_start[start]]])
            start = next_start[start]
        return ids

    @cached_property
    def _cached_merge(self) -> StringCache:
        return StringCache(self._merge)

    @cached_property
    def _pairs(self) -> tuple[pd.Index, np.ndarray]:
        """An index of mergeable token id pairs and their ranks, with a trailing sentinel rank for unknown pairs."""
        ranks = self._ranks
        pair_ranks = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        return pd.Index(list(pair_ranks), dtype=np.int64), np.array(
            [*pair_ranks.values(), _NO_TOKEN], np.int32
        )

    @cached_property
    def _tokens(self) -> pa.Array:
        tokens_by_id = {rank: token for token, rank in self._ranks.items()}
        return pa.array(
            [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 1)],
            pa.binary(),
        )

    @cached_property
    def _token_lengths(self) -> np.ndarray:
        return np.diff(flatten_bytes(self._tokens)[1])
