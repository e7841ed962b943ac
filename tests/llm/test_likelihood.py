from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.comparing import assert_same_rows, collect_dicts
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text, split_words
from trailhouse.llm.columns import in_fold
from trailhouse.llm.lattice import SubwordModel
from trailhouse.llm.likelihood import select_frequent_words, score_documents
from trailhouse.sources.frames import create_local_df


def enumerate_segmentations(data: bytes, piece_ids: dict[bytes, int]):
    if not data:
        yield []
    for end in range(1, len(data) + 1):
        if data[:end] in piece_ids:
            yield from (
                [piece_ids[data[:end]], *rest]
                for rest in enumerate_segmentations(data[end:], piece_ids)
            )


def reference_forward_score(word: str, log_probs: dict[bytes, float]) -> float:
    data, forward = f" {word}".encode(), [0.0]
    for end in range(1, len(data) + 1):
        starts = (
            start
            for start in range(max(0, end - 48), end)
            if data[start:end] in log_probs
        )
        forward.append(
            np.logaddexp.reduce(
                [forward[start] + log_probs[data[start:end]] for start in starts]
            )
        )
    return forward[-1]


def test_unigram_scores_are_treated_as_log_probabilities():
    probs = {
        "▁ab": 0.1,
        "▁a": 0.2,
        "▁": 0.1,
        "a": 0.2,
        "b": 0.3,
        "ab": 0.1,
        "rare": 1e-12,
    }
    model = SubwordModel.from_scores(
        {piece: math.log(prob) for piece, prob in probs.items()}
    )
    expected = 0.1 + 0.2 * 0.3 + 0.1 * 0.1 + 0.1 * 0.2 * 0.3
    assert np.exp(model.log_likelihoods(pa.array(["ab"]))) == pytest.approx([expected])


def test_lattice_sums_over_all_segmentations(subword_model):
    words = ["a", "nation", "héé", "😀", "aaaaaa"]
    frequencies = np.array([1, 2, 3, 4, 5])
    piece_ids = {piece: piece_id for piece_id, piece in enumerate(subword_model.pieces)}
    expected_log_likelihoods = []
    expected_counts = np.zeros(len(piece_ids))
    for word, frequency in zip(words, frequencies):
        segmentations = list(enumerate_segmentations(f" {word}".encode(), piece_ids))
        probs = [
            math.exp(subword_model.log_probabilities[segmentation].sum())
            for segmentation in segmentations
        ]
        expected_log_likelihoods.append(math.log(sum(probs)))
        for segmentation, prob in zip(segmentations, probs):
            np.add.at(expected_counts, segmentation, frequency * prob / sum(probs))
    assert np.exp(subword_model.log_probabilities).sum() == pytest.approx(1)
    np.testing.assert_allclose(
        subword_model.log_likelihoods(pa.array(words)), expected_log_likelihoods
    )
    np.testing.assert_allclose(
        subword_model.expected_counts(pa.array(words), frequencies), expected_counts
    )


def test_long_word_does_not_underflow_or_affect_adjacent_words(subword_model):
    words = ["before", "".join(generate_text(0, 8_000).split()), "after"]
    log_probs = dict(zip(subword_model.pieces, subword_model.log_probabilities))
    expected = [reference_forward_score(word, log_probs) for word in words]
    np.testing.assert_allclose(subword_model.log_likelihoods(pa.array(words)), expected)


@pytest.mark.parametrize("frequent_words", [0, 20, 10**5])
def test_scores_match_brute_force(spark, subword_model, frequent_words):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 80) for seed in range(30)),
        "twice rare",
        "twice rare",
        "other",
        "no id",
    ]
    ids = [*range(len(texts) - 4), 900, 900, 900, None]
    held_out = [i is not None and zlib.crc32(str(i).encode()) % 7 == 2 for i in ids]
    tokenized_docs = [[*split_words(text, lower=True), None] for text in texts]
    counts = Counter(
        token
        for tokens, is_held_out in zip(tokenized_docs, held_out)
        if not is_held_out
        for token in tokens
    )
    log_probs = dict(zip(subword_model.pieces, subword_model.log_probabilities))
    expected = [
        (
            *(
                doc_id,
                is_held_out,
                len(tokens),
                sum(token in counts for token in tokens),
                counts.total(),
            ),
            sum(
                math.log10((counts[token] + 1) / (counts.total() + len(counts) + 1))
                for token in tokens
            ),
            float(
                log_probs[b""]
                + sum(reference_forward_score(word, log_probs) for word in tokens[:-1])
            )
            / math.log(10),
        )
        for doc_id, is_held_out, tokens in zip(ids, held_out, tokenized_docs)
    ]
    docs = documents(spark, texts, ids=ids)
    scored_df = score_documents(
        docs,
        subword_model,
        in_fold(7, 2),
        adaptation_steps=0,
        frequent_words=frequent_words,
    )
    assert any(held_out)
    assert_same_rows(scored_df, expected)


def test_adaptation_improves_in_domain_scores_without_held_out_leakage(
    spark, subword_model
):
    def compute_scores(held_out_texts, steps):
        docs = documents(
            spark, [*(generate_text(seed, 500) for seed in range(20)), *held_out_texts]
        )
        rows = collect_dicts(
            score_documents(
                docs, subword_model, col("doc_id") >= 20, adaptation_steps=steps
            )
        )
        return {row["doc_id"]: row["score"] for row in rows}

    in_domain = generate_text(99, 100)
    out_of_domain = "the quick brown fox " * 500
    baseline = compute_scores([in_domain, out_of_domain], 0)
    adapted = compute_scores([in_domain, out_of_domain], 2)
    in_domain_only = compute_scores([in_domain], 2)
    assert adapted[20] > 0.7 * baseline[20] and adapted[21] < baseline[21]
    assert adapted[20] == pytest.approx(in_domain_only[20], rel=1e-9)


@pytest.mark.parametrize(("slots", "expected"), [(1, 1), (3, 2), (4, 3), (1_000, 3)])
def test_frequent_word_lookup_includes_long_words_that_fit(spark, slots, expected):
    counts = [("the", 900), ("x" * 100, 800), ("rare", 2), ("y" * 100_000, 50)]
    assert_same_rows(
        select_frequent_words(
            create_local_df(spark, counts, "word string, count long"), slots
        ),
        counts[:expected],
    )
