from __future__ import annotations

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_same_rows, collect_dicts
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, edited, generate_text
from trailhouse.llm import substring_dedup, tables
from trailhouse.llm.substring_dedup import (
    remove_repeated_passages,
    deduplicate_passages,
)
from trailhouse.llm.suffixes import longest_previous_factors, previous_smaller


def brute_force_dedup(
    texts: dict[int, str | None], length: int
) -> dict[int, tuple[bytes, list[tuple[int, int]]]]:
    seen, results = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if (window := data[start : start + length]) in seen:
                removal_mask[start : start + length] = b"\1" * length
            seen.add(window)
        retained_bytes = bytes(
            value for value, is_removed in zip(data, removal_mask) if not is_removed
        )
        results[doc_id] = retained_bytes, [
            match.span() for match in re.finditer(b"\1+", removal_mask)
        ]
    return results


def collect_dedup_results(deduped_df):
    return {
        row["doc_id"]: (
            row["kept"],
            [(span["start"], span["end"]) for span in row["removed_spans"]],
        )
        for row in collect_dicts(deduped_df)
    }


@given(st.integers(1, 70).flatmap(lambda n: st.permutations(range(n))))
@settings(deadline=None)
def test_previous_smaller_values(values):
    expected = [
        max((j for j in range(i) if values[j] < value), default=-1)
        for i, value in enumerate(values)
    ]
    assert previous_smaller(np.array(values)).tolist() == expected


@given(st.lists(st.sampled_from([0, 1, 255]), min_size=6, max_size=60).map(bytes))
@settings(deadline=None)
def test_longest_previous_factors(data):
    windows = [data[start : start + 6] for start in range(len(data) - 5)]
    expected = [
        max(
            (
                len(os.path.commonprefix([window, prev_window]))
                for prev_window in windows[:i]
            ),
            default=0,
        )
        for i, window in enumerate(windows)
    ]
    assert (
        longest_previous_factors(
            np.frombuffer(data, np.uint8), np.arange(len(windows)), 6
        ).tolist()
        == expected
    )


@pytest.mark.parametrize("layout", [{}, {"shard_bytes": 4_000, "crowded_runs": 3}])
def test_dedup_matches_brute_force(spark, layout):
    passage = generate_text(0, 60)
    long_text = generate_text(1, 12_000)
    ascii_text = generate_text(2, 80).encode("ascii", "ignore").decode()
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        edited(long_text, 3, 300),
        *(
            generate_text(seed, seed) + passage + generate_text(-seed, 20)
            for seed in range(10, 30)
        ),
        *(ascii_text[:size] for size in (99, 99, 100, 100, 101)),
        *(ascii_text[200:260], ascii_text[260:320], ascii_text[200:320]),
        *(
            unit * (size // len(unit))
            for unit, size in (("q", 100), ("r", 101), ("st", 102), ("uvwxyz", 108))
        ),
    ]
    ids = random.Random(0).sample(range(-500, 500), len(texts))
    deduped_df = remove_repeated_passages(documents(spark, texts, ids=ids), **layout)
    assert collect_dedup_results(deduped_df) == brute_force_dedup(
        dict(zip(ids, texts)), 100
    )


@pytest.mark.parametrize("length", [1, 12])
def test_dedup_matches_brute_force_on_small_alphabet(spark, length):
    rng = random.Random(length)
    texts = ["".join(rng.choices("ab\0", k=rng.randint(0, 90))) for _ in range(150)]
    deduped_df = remove_repeated_passages(
        documents(spark, texts), length, shard_bytes=500, crowded_runs=40
    )
    assert collect_dedup_results(deduped_df) == brute_force_dedup(
        dict(enumerate(texts)), length
    )


def test_generated_documents_are_shuffled_once(spark, data_root):
    docs_df = tables.documents(spark, f"{data_root}/sf0.001")
    deduped_df = remove_repeated_passages(docs_df, shard_bytes=100_000)
    assert collect_dedup_results(deduped_df) == brute_force_dedup(
        dict(docs_df.select("doc_id", "text").collect()), 100
    )
    final_plan = (
        deduped_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert final_plan.count("ReusedExchange") == 2


def test_dedup_respects_utf8_character_boundaries(spark):
    shared = "0123456789abcdefghijklmnopqrstuvwxyz".join("ABCD")
    docs_df = documents(spark, [f"é{shared}é", f"x©{shared}èy", shared, None, ""])
    expected = [(0, f"é{shared}é"), (1, "xy"), (3, None), (4, "")]
    assert_same_rows(deduplicate_passages(docs_df).select("doc_id", "text"), expected)


def test_duplicate_rows_retain_text_once_and_null_ids_sort_last(spark):
    text = generate_text(0, 50)
    deduped_df = remove_repeated_passages(
        documents(spark, [text] * 3, ids=[None, 7, 7])
    )
    assert_same_rows(
        deduped_df.select("doc_id", "kept"), [(None, b""), (7, b""), (7, text.encode())]
    )


def test_cross_shard_duplicates_stream_in_batches_excluding_first_occurrence():
    shards = np.arange(100_000)
    ids = np.random.default_rng(0).permutation(len(shards))
    excerpts = pa.table(
        {
            "bucket": np.zeros_like(shards),
            "doc_id": ids,
            "start": shards << 32,
            "length": np.full(len(shards), 8, np.int32),
            "excerpt": [b"a footer", b"a header"] * (len(shards) // 2),
        }
    )
    batches = list(
        substring_dedup._find_duplicate_spans(iter(excerpts.to_batches(3_000)), depth=8)
    )
    first_occurrence_shards = {2 * ids[0::2].argmin(), 2 * ids[1::2].argmin() + 1}
    assert {shard for batch in batches for shard in batch["shard"].to_pylist()} == set(
        shards
    ) - first_occurrence_shards
    assert max(map(len, batches)) < len(shards) / 4
