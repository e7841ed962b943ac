"""Exact substring deduplication using longest previous factor (LPF) arrays.

A byte is removed if it is within the first ``min_bytes`` of a suffix whose LPF is at least that long.
A suffix array of the full corpus would not fit on one node, so suffixes are partitioned by minimizer (Li et
al., "Memory Efficient Minimum Substring Partitioning", 2013), which co-locates all suffixes that share their
first ``min_bytes``:

1. Hash-partition documents into shards of a few megabytes. Each byte is addressed by shard and offset.
2. Count minimizers across all shards. A suffix whose minimizer occurs only once cannot have a match.
3. Shuffle the remaining suffixes by minimizer, packing consecutive ones into a single excerpt. Sort them
   within each partition and compute their LPFs from the previous and next smaller positions.
4. Shuffle the duplicate spans back to their shards for removal.

Hashes are only used for partitioning; matching compares the actual bytes. To prevent skew from frequent
passages, each shard deduplicates its excerpts before the shuffle, and the suffixes of a skewed minimizer are
distributed individually. Their duplicates, at most one per shard, are streamed and compared with the earliest
occurrence, so they are never all in memory at once. The texts are shuffled once, and every step reuses that
shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnotnull,
    isnull,
    length,
    lit,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from trailhouse.functions.expressions import quoted
from trailhouse.llm.arrays import (
    binary_array,
    flatten_bytes,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
)
from trailhouse.llm.columns import empty_if_null
from trailhouse.llm.suffixes import (
    longest_previous_factors,
    merge_spans,
    minimizer_runs,
)
from trailhouse.llm.tasks import map_groups

SHARD_BYTES = 4 * 2**20
SKEW_THRESHOLD_RUNS = 8_192

_SUFFIXES_PER_SORT = 2**14
_CORPUS_ORDER = [("doc_id", "ascending"), ("start", "ascending")]
_OFFSET_BITS = 32
_MAX_ID = np.iinfo(np.int64).max
_COUNTS_SCHEMA = "minimizer long, shard long, runs long"
_EXCERPTS_SCHEMA = "minimizer long, doc_id long, start long, length int, excerpt binary"
_RESULT_SCHEMA = (
    "n_bytes long, kept binary, removed_spans array<struct<start: long, end: long>>"
)


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = 100,
    *,
    whole_characters: bool = False,
    shard_bytes: int = SHARD_BYTES,
    crowded_runs: int = SKEW_THRESHOLD_RUNS,
) -> DataFrame:
    """Return ``docs`` with ``text`` replaced by ``n_bytes``, the ``kept`` bytes and the maximal ``removed_spans``.

    A UTF-8 byte is removed if it is part of a substring of length ``min_bytes`` that also starts earlier in the
    input, either in a document with a smaller integer ``doc_id`` or in the same document. Occurrences may overlap
    but never cross document boundaries. ``whole_characters`` widens the spans so that the output is valid UTF-8.

    Null texts are treated as empty, and null IDs sort last. Rows with the same ID, including duplicate rows, are
    treated as separate documents in an arbitrary but deterministic order, so only one retains their shared content.
    """
    result_schema = StructType.fromDDL(_RESULT_SCHEMA)
    passthrough_cols = [
        name
        for name in docs.columns
        if name.lower() not in ("text", *result_schema.names)
    ]
    shard_count = math.ceil(
        (docs.agg(F.sum(octet_length("text"))).first()[0] or 1) / shard_bytes
    )

    def shard_documents() -> DataFrame:
        return docs.select(
            pmod(xxhash64("doc_id", "text"), lit(shard_count)).alias("shard"),
            col("doc_id").cast("long").alias("doc_id"),
            empty_if_null("text").cast("binary").alias("text"),
            *(
                col(quoted(name)).alias(f"_{i}")
                for i, name in enumerate(passthrough_cols)
            ),
        )

    def cogroup_with_shards(
        rows: DataFrame, func: Callable[..., pa.Table], schema: StructType | str
    ) -> DataFrame:
        return (
            shard_documents()
            .groupBy("shard")
            .cogroup(rows.groupBy("shard"))
            .applyInArrow(func, schema)
        )

    repeated = (
        map_groups(
            shard_documents(),
            ["shard"],
            partial(_count_minimizers, depth=min_bytes),
            _COUNTS_SCHEMA,
        )
        .withColumn("runs", F.sum("runs").over(Window.partitionBy("minimizer")))
        .filter(col("runs") > 1)
        .select("shard", "minimizer", (col("runs") > crowded_runs).alias("is_crowded"))
    )
    fallback_bucket = when(isnull("excerpt"), col("start")).otherwise(
        xxhash64("excerpt")
    )
    spans = (
        cogroup_with_shards(
            repeated, partial(_extract_excerpts, depth=min_bytes), _EXCERPTS_SCHEMA
        )
        .select(
            coalesce("minimizer", fallback_bucket).alias("bucket"),
            "doc_id",
            "start",
            "length",
            "excerpt",
        )
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(
            partial(_find_duplicate_spans, depth=min_bytes),
            "shard long, start long, end long",
        )
    )
    schema = StructType([*shard_documents().schema.fields[3:], *result_schema.fields])
    deduplicated = cogroup_with_shards(
        spans, partial(_remove_spans, whole_characters=whole_characters), schema
    )
    return deduplicated.toDF(*passthrough_cols, *result_schema.names)


def deduplicate_passages(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Remove duplicate passages from ``text`` and drop documents that become empty as a result.

    Characters that partly overlap a removed span are removed entirely. Texts with no duplicates, including null
    texts, are unchanged.
    """
    text_placeholder = when(isnotnull("text"), "")
    packed = docs.select(
        "doc_id", "text", struct("*").withField("text", text_placeholder).alias("row")
    )
    deduplicated = remove_repeated_passages(packed, min_bytes, whole_characters=True)
    restored_row = col("row").withField(
        "text", concat("row.text", col("kept").cast("string"))
    )
    return (
        deduplicated.filter((length("kept") > 0) | (col("n_bytes") == 0))
        .select(restored_row.alias("row"))
        .select("row.*")
    )


class _Shard:
    """A shard's documents, concatenated in a deterministic order so that offsets are stable across reads."""

    def __init__(self, rows: pa.Table) -> None:
        self.rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = rows["shard"][0].as_py()
        self.address = self.number << _OFFSET_BITS
        self.data, self.offsets = flatten_bytes(self.rows["text"].combine_chunks())

    def documents_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def slices(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        text = self.data.tobytes()
        return pa.array(
            (
                text[start:end]
                for start, end in zip(starts.tolist(), (starts + lengths).tolist())
            ),
            pa.binary(),
        )


def _count_minimizers(rows: pa.Table, *, depth: int) -> pa.Table:
    """Count the shard's suffix runs per minimizer."""
    shard = _Shard(rows)
    runs = minimizer_runs(shard.data, shard.offsets, depth)
    minimizers, counts = np.unique(
        runs.minimizers.repeat(1 + runs.may_repeat), return_counts=True
    )
    return pa.table(
        {
            "minimizer": minimizers,
            "shard": np.full(len(minimizers), shard.number),
            "runs": counts,
        }
    )


def _extract_excerpts(rows: pa.Table, repeated: pa.Table, *, depth: int) -> pa.Table:
    """Extract excerpts with candidate duplicate suffixes. Duplicates within the shard are emitted without bytes."""
    shard = _Shard(rows)
    starts, counts, minimizers, _ = minimizer_runs(shard.data, shard.offsets, depth)
    is_candidate = np.isin(minimizers, repeated["minimizer"].to_numpy())
    starts, lengths, minimizers = (
        starts[is_candidate],
        counts[is_candidate] + depth - 1,
        minimizers[is_candidate],
    )
    is_first = _is_first_occurrence(shard.slices(starts, lengths))
    is_skewed = np.isin(
        minimizers, repeated.filter(repeated["is_crowded"])["minimizer"].to_numpy()
    )

    suffix_starts = concat_ranges(
        starts[is_first & is_skewed], lengths[is_first & is_skewed] - depth + 1
    )
    suffix_lengths = np.full(len(suffix_starts), depth)
    is_first_suffix = _is_first_occurrence(shard.slices(suffix_starts, suffix_lengths))
    duplicate_starts, duplicate_ends = merge_spans(
        np.concatenate([starts[~is_first], suffix_starts[~is_first_suffix]]),
        np.concatenate(
            [(starts + lengths)[~is_first], suffix_starts[~is_first_suffix] + depth]
        ),
    )
    doc_ids = shard.rows["doc_id"].fill_null(_MAX_ID).to_numpy()

    def build_table(
        starts: np.ndarray,
        lengths: np.ndarray,
        keys: np.ndarray | None,
        with_bytes: bool,
    ) -> pa.Table:
        return pa.table(
            {
                "minimizer": (
                    pa.nulls(len(starts), pa.int64()) if keys is None else keys
                ),
                "doc_id": doc_ids[shard.documents_at(starts)],
                "start": shard.address + starts,
                "length": lengths.astype(np.int32),
                "excerpt": (
                    shard.slices(starts, lengths)
                    if with_bytes
                    else pa.nulls(len(starts), pa.binary())
                ),
            }
        )

    is_unsplit = is_first & ~is_skewed
    return pa.concat_tables(
        [
            build_table(
                starts[is_unsplit],
                lengths[is_unsplit],
                minimizers[is_unsplit],
                with_bytes=True,
            ),
            build_table(
                suffix_starts[is_first_suffix],
                suffix_lengths[is_first_suffix],
                None,
                with_bytes=True,
            ),
            build_table(
                duplicate_starts,
                duplicate_ends - duplicate_starts,
                None,
                with_bytes=False,
            ),
        ]
    )


def _find_duplicate_spans(
    batches: Iterator[pa.RecordBatch], *, depth: int
) -> Iterator[pa.RecordBatch]:
    """Yield the duplicate spans to remove. The input excerpts must be sorted by bucket."""
    for excerpts in _pieces(batches, depth):
        known_duplicates = excerpts.filter(excerpts["excerpt"].is_null())
        suffix_starts = _find_duplicate_suffixes(excerpts.drop_null(), depth)
        known_starts = known_duplicates["start"].to_numpy()
        starts, ends = merge_spans(
            np.concatenate([known_starts, suffix_starts]),
            np.concatenate(
                [
                    known_starts + known_duplicates["length"].to_numpy(),
                    suffix_starts + depth,
                ]
            ),
        )
        yield pa.record_batch(
            {"shard": starts >> _OFFSET_BITS, "start": starts, "end": ends}
        )


def _remove_spans(
    rows: pa.Table, spans: pa.Table, *, whole_characters: bool
) -> pa.Table:
    """Remove the given byte spans from the shard's documents."""
    shard = _Shard(rows)
    starts, ends = (spans[name].to_numpy() - shard.address for name in ("start", "end"))
    if whole_characters:
        is_continuation_byte = np.append((shard.data & 0xC0) == 0x80, False)
        is_continuation_byte[shard.offsets] = False
        for _ in range(3):
            starts, ends = (
                starts - is_continuation_byte[starts],
                ends + is_continuation_byte[ends],
            )
    starts, ends = merge_spans(starts, ends)

    # Adjacent spans may have been merged across document boundaries, so split them again by document.
    first_doc_indices = shard.documents_at(starts)
    docs_per_span = shard.documents_at(ends - 1) - first_doc_indices + 1
    doc_indices = concat_ranges(first_doc_indices, docs_per_span)
    starts = np.maximum(starts.repeat(docs_per_span), shard.offsets[doc_indices])
    ends = np.minimum(ends.repeat(docs_per_span), shard.offsets[doc_indices + 1])
    doc_indices, starts, ends = (
        values[starts < ends] for values in (doc_indices, starts, ends)
    )

    segment_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(shard.data)
    )
    keep_mask = (np.arange(len(segment_lengths)) % 2 == 0).repeat(segment_lengths)
    span_offsets = np.searchsorted(doc_indices, np.arange(len(shard.offsets)))
    kept_bytes = binary_array(
        shard.data[keep_mask],
        shard.offsets - lengths_to_offsets(ends - starts)[span_offsets],
    )
    doc_starts = shard.offsets[doc_indices]
    removed_spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    result_cols = {
        "n_bytes": np.diff(shard.offsets),
        "kept": kept_bytes,
        "removed_spans": list_array(removed_spans, span_offsets),
    }
    return pa.table(
        {name: shard.rows[name] for name in rows.column_names[3:]} | result_cols
    )


def _find_duplicate_suffixes(excerpts: pa.Table, depth: int) -> np.ndarray:
    """Return the addresses of suffixes whose longest previous factor is at least ``depth``."""
    if not len(excerpts):
        return np.zeros(0, np.int64)
    excerpts = excerpts.sort_by(_CORPUS_ORDER)
    data, offsets = flatten_bytes(excerpts["excerpt"].combine_chunks())
    suffix_counts = np.diff(offsets) - depth + 1
    lpf = longest_previous_factors(
        data, concat_ranges(offsets[:-1], suffix_counts), depth
    )
    return concat_ranges(excerpts["start"].to_numpy(), suffix_counts)[lpf >= depth]


def _is_first_occurrence(values: pa.Array) -> np.ndarray:
    """Return a mask of first occurrences. Relies on dictionary codes increasing with each new value."""
    return (
        np.diff(
            np.maximum.accumulate(values.dictionary_encode().indices.to_numpy()),
            prepend=-1,
        )
        > 0
    )


def _pieces(batches: Iterator[pa.RecordBatch], depth: int) -> Iterator[pa.Table]:
    """Yield bucket-sorted excerpts in chunks small enough to sort within the CPU cache.

    A bucket is only split when it contains many duplicates. The earliest occurrence of each excerpt is then
    carried over to the next chunk, where it produces every match that its duplicates would have.
    """
    pending = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = rows if pending is None else pa.concat_tables([pending, rows])
        bucket_starts = run_starts(rows["bucket"].to_numpy())
        suffix_offsets = lengths_to_offsets(rows["length"].to_numpy() - depth + 1)[
            bucket_starts
        ]
        chunk_starts = bucket_starts[run_starts(suffix_offsets // _SUFFIXES_PER_SORT)]
        yield from (
            rows[start:end] for start, end in zip(chunk_starts[:-1], chunk_starts[1:])
        )
        pending = rows[chunk_starts[-1] :]
        if len(pending) > _SUFFIXES_PER_SORT:
            yield pending
            last_bucket = rows[bucket_starts[-1] :].drop_null().sort_by(_CORPUS_ORDER)
            pending = last_bucket.filter(
                _is_first_occurrence(last_bucket["excerpt"].combine_chunks())
            )
    if pending:
        yield pending
