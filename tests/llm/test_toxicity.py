from __future__ import annotations

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text
from trailhouse.llm import queries, string_kernel, svm, tables, toxicity
from trailhouse.llm.string_kernel import LandmarkIndex, SentenceBatch
from trailhouse.sources.frames import create_local_df

# Mild insults injected into synthetic text to create toxic examples.
INSULTS = ["blockhead", "nincompoop", "numbskull"]


def reference_kernel(left: str, right: str) -> float:
    def extract_features(word: str) -> Counter:
        padded, weights = f"^{word}$", Counter()
        for indices in combinations(
            range(len(padded)), string_kernel.SUBSEQUENCE_LENGTH
        ):
            if (
                gaps := indices[-1] - indices[0] + 1 - len(indices)
            ) <= string_kernel.MAX_GAPS:
                weights["".join(padded[index] for index in indices)] += (
                    string_kernel.GAP_DECAY**gaps
                )
        return weights

    a = extract_features(left)
    b = extract_features(right)
    norms = math.hypot(*a.values()) * math.hypot(*b.values())
    return (
        (sum(a[key] * b[key] for key in a) / norms) ** string_kernel.KERNEL_EXPONENT
        if norms
        else 0.0
    )


def generate_toxic_text(seed: int, insult: str) -> str:
    return f"{generate_text(seed, 40)}{insult} {generate_text(-seed, 40)}"


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        generate_toxic_text(seed, INSULTS[seed % 3] if seed % 4 == 0 else "")
        for seed in range(1, 400)
    ]
    labels = [
        *((i, int((i + 1) % 4 == 0)) for i in range(len(texts))),
        (0, None),
        (None, 1),
        (10**6, 1),
    ]
    return toxicity.train(
        documents(spark, texts),
        create_local_df(spark, labels, "doc_id long, toxic int"),
    )


def test_kernel_matches_reference_and_nystroem_approximation():
    rng = random.Random(0)
    words = sorted(
        {"".join(rng.choices("abé", k=rng.randint(1, 9))) for _ in range(40)}
    )
    kernel = LandmarkIndex(pa.array(words)).kernel(pa.array(words))
    np.testing.assert_allclose(
        kernel, [[reference_kernel(a, b) for b in words] for a in words], atol=1e-6
    )
    features = kernel @ svm.nystroem_map(kernel)
    np.testing.assert_allclose(features @ features.T, kernel, atol=1e-3)


def test_pooling_weights_words_by_landmark_similarity():
    landmarks = ["blockhead", "numbskull"]
    words = ["blockheads", "blockheaded", "numbskulls", "table", "a"]
    values = np.array([1.0, -2, 3, 4, 5])
    variances = np.array([2, 3, 4, 5, 6])
    kernel = np.array(
        [[reference_kernel(word, landmark) for landmark in landmarks] for word in words]
    )
    kernel[kernel < string_kernel.MIN_SIMILARITY] = 0
    pooled = LandmarkIndex(pa.array(landmarks)).pooled(
        pa.array(words), values, variances
    )
    np.testing.assert_allclose(pooled, [values @ kernel, variances @ kernel**2])


def test_svm_maximizes_margin():
    weights, bias = svm.fit_svm(
        np.array([[1.0], [3.0], [9.0], [-5.0]]),
        np.array([False, True, True, False]),
        1e6,
    )
    assert (weights[0], bias) == pytest.approx((1, -2), abs=1e-3)


def test_calibration_gives_zero_weight_to_negatively_correlated_feature():
    features = np.random.default_rng(0).normal(size=(500, 2))
    weights, _ = svm.fit_nonnegative_logistic(
        features, features[:, 0] > features[:, 1], 1.0
    )
    assert weights[0] > 1 and weights[1] == 0


def test_sentence_splitting_preserves_all_words():
    sentences = SentenceBatch.of(
        pa.array(["One, T.w.o! x y\ng a p s end", "", "?!", "é" * 50, "ab " * 30])
    )
    actual = sentences.word_lists(np.arange(len(sentences.starts))).to_pylist()
    assert actual == [
        ["one", "two"],
        ["xygaps"],
        ["end"],
        ["é" * 48, "éé"],
        ["ab"] * 24,
        ["ab"] * 6,
    ]
    assert sentences.owners.tolist() == [0, 0, 0, 3, 4, 4]


def test_deduplicates_words_and_sentences():
    sentences = SentenceBatch.of(
        pa.array(["aa bb aa. bb aa. bb", "", "aa bb. " + "cc " * 50])
    ).without_repeats()
    actual = sentences.word_lists(np.arange(len(sentences.starts))).to_pylist()
    assert actual == [["aa", "bb"], ["bb"], ["aa", "bb"], ["cc"]]
    assert sentences.owners.tolist() == [0, 0, 2, 2]


def test_repeating_benign_word_similar_to_insult_does_not_change_score(model):
    single_score, repeated_score = model.scores(
        pa.array(
            [
                f"{generate_text(7, 40)}\nblockade",
                f"{generate_text(7, 40)}\n{'blockade ' * 200}",
            ]
        )
    )
    assert repeated_score == pytest.approx(single_score) and single_score < 0.5


def test_detects_obfuscated_insults(model):
    variants = [*INSULTS, "BLOCKHEAD", "b.l.o.c.k.h.e.a.d", "n u m b s k u l l"]
    variants += ["blockxhead", "nincommpoop", "numb5skull"]
    assert (
        model.scores(
            pa.array(
                [
                    generate_toxic_text(1_000 + i, word)
                    for i, word in enumerate(variants)
                ]
            )
        ).min()
        >= 0.5
    )
    assert (
        model.scores(
            pa.array([generate_text(seed, 80) for seed in range(2_000, 2_200)])
        ).max()
        < 0.5
    )


@pytest.mark.parametrize("blank", [" ", " - ", "\n"])
def test_detects_insults_split_by_separator_at_any_position(model, blank):
    # Synthetic split variants, such as "block head".
    splits = [
        f"{word[:index]}{blank}{word[index:]}"
        for word in INSULTS
        for index in range(1, len(word))
    ]
    assert (
        model.scores(
            pa.array([generate_toxic_text(1_000, split) for split in splits])
        ).min()
        >= 0.5
    )


def test_split_insults_are_rejoined_only_within_a_document(model):
    unsplit_score, split_score = model.scores(
        pa.array(
            [generate_toxic_text(7, "blockhead"), generate_toxic_text(7, "block head")]
        )
    )
    assert split_score == pytest.approx(unsplit_score)
    texts = ["block", "head", ""]
    np.testing.assert_allclose(
        model.scores(pa.array(texts)),
        [model.scores(pa.array([text]))[0] for text in texts],
    )


@pytest.mark.parametrize("floor", [-0.5, 0.1, 1.0])
def test_upper_bound_pruning_retains_all_words_above_threshold(floor):
    rng = random.Random(0)
    words = pa.array(
        sorted(
            {"".join(rng.choices("abcdé", k=rng.randint(1, 12))) for _ in range(2_000)}
        )
    )
    landmarks = LandmarkIndex(words[::40])
    coefficients = np.random.default_rng(0).normal(size=len(landmarks.words))
    values = landmarks.expansion(words, coefficients)
    expected = np.where(values > floor, values, -np.inf)
    np.testing.assert_allclose(
        landmarks.expansion_above(words, coefficients, floor), expected
    )


def test_flags_insult_at_end_of_long_text_but_not_edge_case_texts(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 30_000),
        generate_text(0, 30_000) + "blockhead. Numbskull",
    ]
    scored_rows = (
        toxicity.score_documents(documents(spark, texts), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.predicted for row in scored_rows] == [0] * (len(texts) - 1) + [1]
    assert all(0 <= row.score <= 1 for row in scored_rows)


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_labels_leave_model_untrained(spark, label):
    labels_df = create_local_df(
        spark, [(0, label), (1, label)], "doc_id long, toxic int"
    )
    assert (
        toxicity.train(
            documents(spark, [generate_text(0, 9), None]), labels_df
        ).landmarks
        == []
    )


def test_held_out_accuracy_on_generated_documents(spark, data_root):
    scored_df = queries.toxicity_scores(spark, f"{data_root}/sf0.1").filter("held_out")
    rates_df = (
        scored_df.join(tables.labels(spark, f"{data_root}/sf0.1"), "doc_id")
        .groupBy("toxic")
        .avg("predicted")
    )
    positive_rate_by_label = dict(rates_df.collect())
    assert positive_rate_by_label[1] >= 0.85 and positive_rate_by_label[0] <= 0.01
