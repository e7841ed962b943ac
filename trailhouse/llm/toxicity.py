"""Document toxicity classification with a sentence-level string-kernel support vector machine.

Labels are given per document, and sentences inherit them as in multiple-instance learning (Andrews et al.,
"Support Vector Machines for Multiple-Instance Learning", 2002). Every sentence of a clean document is clean.
In a toxic document, the highest-scoring sentence is toxic, as is any other that the current model predicts
to be. Each pass labels sentences in Spark and fits the SVM to one sentence per document. Toxic examples are
augmented by inserting a character into their highest-scoring word, which widens the margin around insults.
During scoring, two adjacent words are merged if their concatenation alone makes a sentence toxic, so splitting
an insult with a space does not evade detection.

The Nyström landmarks are the words most associated with toxic documents, plus hard negatives: clean words
that the model confuses with them. A document's score is a logistic function of its top sentence margins, its
sentence count and its mean margin. Scoring covers every sentence and needs no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, make_valid_utf8, sqrt, xxhash64

from trailhouse.llm import svm
from trailhouse.llm.arrays import StringCache, run_starts, splitmix64
from trailhouse.llm.columns import empty_if_null
from trailhouse.llm.string_kernel import LandmarkIndex, SentenceBatch
from trailhouse.llm.tasks import map_batches, with_batch_columns
from trailhouse.operators.joins import lookup_join
from trailhouse.session import checkpoint_df, checkpoint_with_metrics, stage_as_parquet

TOP_MARGINS = 2

_EXAMPLES_SCHEMA = (
    "is_toxic boolean, words array<string>, worst string, worst_value double"
)
_OBFUSCATION_CHAR = "_"
_NEGLIGIBLE_INCREASE = 0.02
_PRIOR_DOCUMENTS = 5


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. ``documents_per_class`` caps the labelled sample and thus the data on the driver."""

    documents_per_class: int = 3_000
    candidate_words: int = 2_000
    toxic_landmarks: int = 320
    clean_landmarks_per_pass: int = 48
    passes: int = 3
    cost: float = 1.0
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier in which a sentence's margin is ``bias`` plus the kernel expansion of each of its words.

    An untrained model gives every text a low score.
    """

    landmarks: list[str] = field(default_factory=list)
    coefficients: np.ndarray = field(default_factory=lambda: np.zeros(0))
    bias: float = -1.0
    summary_weights: np.ndarray = field(
        default_factory=lambda: np.append(np.ones(TOP_MARGINS), [0, 0])
    )
    intercept: float = 0.0

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        return svm.sigmoid(
            self.summaries(texts) @ self.summary_weights + self.intercept
        )

    def summaries(self, texts: pa.Array) -> np.ndarray:
        """Return each text's calibration features, computed from sentence margins clipped to [-1, 1].

        The features are the top margins, the negative log of the sentence count, and the log of the mean margin
        increase above -1. The count and the mean are smoothed.
        """
        sentences = self._rejoined(SentenceBatch.of(texts)).without_repeats()
        margins = (
            sentences.sums(self.word_values(sentences.words).to_numpy()) + self.bias
        ).clip(-1, 1)
        top_indices, ranks = _top_sentences_per_text(sentences, margins, TOP_MARGINS)
        top_margins = np.full((len(texts), TOP_MARGINS), -1.0)
        top_margins[sentences.owners[top_indices], ranks] = margins[top_indices]
        smoothed_counts = np.bincount(sentences.owners, minlength=len(texts)) + 1
        mean_increases = (
            np.bincount(sentences.owners, margins + 1, len(texts)) / smoothed_counts
        )
        return np.column_stack(
            [
                top_margins,
                -np.log(smoothed_counts),
                np.log(mean_increases + _NEGLIGIBLE_INCREASE),
            ]
        )

    @cached_property
    def word_values(self) -> StringCache:
        """A cached lookup of each word's contribution to its sentence's margin."""
        if not self.landmarks:
            return StringCache(lambda words: pa.array(np.zeros(len(words))))
        return StringCache(
            lambda words: pa.array(self._index.expansion(words, self.coefficients))
        )

    @cached_property
    def _index(self) -> LandmarkIndex:
        return LandmarkIndex(pa.array(self.landmarks))

    def _rejoined(self, sentences: SentenceBatch) -> SentenceBatch:
        if not self.landmarks:
            return sentences
        score_toxic_words = partial(
            self._index.expansion_above,
            coefficients=self.coefficients,
            floor=-self.bias,
        )
        return sentences.rejoined(
            self.word_values(sentences.words).to_numpy(), score_toxic_words
        )


def train(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on the documents whose ``toxic`` label is 0 or 1.

    Other labels, including nulls, are ignored. For duplicate ids, the toxic label takes precedence and the
    lexicographically greatest text is used. Returns an untrained model if no words discriminate between the classes.
    """
    valid_labels = labels.filter(col("toxic").isin(0, 1)).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    doc_labels, class_sizes = checkpoint_with_metrics(
        valid_labels.groupBy("doc_id").agg((F.max("toxic") == 1).alias("is_toxic")),
        toxic=count_if("is_toxic"),
        clean=count_if(~col("is_toxic")),
    )
    sample = _sample_labelled_documents(docs, doc_labels, config)
    landmarks, z_scores = _select_toxic_words(
        _compute_excess_toxic_counts(sample), config
    )
    if not landmarks:
        return ToxicityModel()

    # The initial model only ranks sentences. Cubing lets one strongly predictive word outweigh several weak ones.
    model, negatives = (
        ToxicityModel(
            landmarks, _interpolation_coefficients(landmarks, z_scores**3), bias=-np.inf
        ),
        [],
    )
    for _ in range(config.passes):
        examples = (
            map_batches(
                sample,
                lambda batch: _extract_training_examples(model, batch),
                _EXAMPLES_SCHEMA,
            )
            .toArrow()
            .to_pylist()
        )
        examples.sort(key=lambda example: (-example["worst_value"], example["words"]))
        positives = [example for example in examples if example["is_toxic"]]
        hard_negatives = dict.fromkeys(
            example["worst"] for example in examples if not example["is_toxic"]
        )
        landmarks = list(
            dict.fromkeys(
                [*landmarks, *list(hard_negatives)[: config.clean_landmarks_per_pass]]
            )
        )
        negatives += [
            example["words"] for example in examples if not example["is_toxic"]
        ]
        obfuscated = [
            _obfuscate_sentence(example["words"], example["worst"], i)
            for i, example in enumerate(positives)
        ]
        model = _fit_model(
            landmarks,
            [example["words"] for example in positives] + obfuscated,
            negatives,
            config.cost,
        )
    return _calibrate_model(model, sample, class_sizes["toxic"] / class_sizes["clean"])


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Replace ``text`` with a toxicity ``score`` from 0 to 1 and ``predicted``: 1 if the score is at least 0.5, else 0.

    Only the text is used. A null or empty text is scored as having no toxic sentences. Words are deduplicated
    within each sentence, and sentences within each text.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(replace(model))
    text = make_valid_utf8(empty_if_null("text"))
    keep_cols = docs.drop("text").columns
    scored = with_batch_columns(
        docs,
        text,
        lambda texts: [broadcast_model.value.scores(texts)],
        "score double",
        keep_cols,
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def _sample_labelled_documents(
    docs: DataFrame, doc_labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    toxic_labels, clean_labels = (
        doc_labels.filter(col("is_toxic") == label)
        .orderBy(xxhash64(lit(config.seed), "doc_id"))
        .limit(config.documents_per_class)
        for label in (True, False)
    )
    sampled_docs = lookup_join(
        docs.select("doc_id", "text"),
        toxic_labels.union(clean_labels),
        ["doc_id"],
        "inner",
    )
    repartitioned = sampled_docs.repartition(
        docs.sparkSession.sparkContext.defaultParallelism, "doc_id"
    )
    texts = repartitioned.groupBy("doc_id", "is_toxic").agg(
        make_valid_utf8(F.max(empty_if_null("text"))).alias("text")
    )
    return stage_as_parquet(texts.drop("doc_id"), "labelled-sample")


def _compute_excess_toxic_counts(sample: DataFrame) -> DataFrame:
    """Return each word's document frequency (``documents``) and observed minus expected toxic count (``excess``)."""

    def count(batch: pa.RecordBatch) -> list[np.ndarray | pa.Array]:
        sentences = SentenceBatch.of(batch["text"])
        vocab_size = len(sentences.words)
        pairs = np.sort(
            sentences.owners.repeat(sentences.lengths) * vocab_size + sentences.codes
        )
        doc_indices, codes = np.divmod(pairs[run_starts(pairs)], max(vocab_size, 1))
        toxic_codes = codes[
            batch["is_toxic"].to_numpy(zero_copy_only=False)[doc_indices]
        ]
        return [
            sentences.words,
            np.bincount(toxic_codes, minlength=vocab_size),
            np.bincount(codes, minlength=vocab_size),
        ]

    toxic_count = col("toxic")
    doc_count = col("documents")
    counts = map_batches(
        sample, count, "word string, toxic long, documents long"
    ).groupBy("word")
    counts = checkpoint_df(
        counts.agg(
            F.sum(toxic_count).alias("toxic"), F.sum(doc_count).alias("documents")
        )
    )
    base_rate = counts.agg(F.sum(toxic_count) / F.sum(doc_count)).scalar()
    return counts.filter(F.length("word") > 1).select(
        "word", (toxic_count - base_rate * doc_count).alias("excess"), doc_count
    )


def _select_toxic_words(
    word_stats: DataFrame, config: TrainingConfig
) -> tuple[list[str], np.ndarray]:
    """Return the words most significantly overrepresented in toxic documents, with their approximate z-scores.

    Candidates are selected by their own counts, then ranked by counts pooled over all similar words. This lets
    inflections of an insult share evidence, even if each occurs only once.
    """
    z_score = col("excess") / sqrt(col("documents") + _PRIOR_DOCUMENTS)
    ranked = word_stats.filter(col("excess") > 0).orderBy(
        z_score.desc(), xxhash64("word")
    )
    words = ranked.limit(config.candidate_words).toArrow()["word"].combine_chunks()
    if not len(words):
        return [], np.zeros(0)

    def pool_counts(batch: pa.RecordBatch) -> list[np.ndarray]:
        sums = LandmarkIndex(words).pooled(
            batch["word"], batch["excess"].to_numpy(), batch["documents"].to_numpy()
        )
        return [np.arange(len(words)), *sums]

    pooled = map_batches(
        word_stats, pool_counts, "candidate long, excess double, documents double"
    ).groupBy("candidate")
    pooled = pooled.agg(
        F.sum("excess").alias("excess"), F.sum("documents").alias("documents")
    )
    z_scores = (
        pooled.select(z_score, "candidate").toArrow().sort_by("candidate")[0].to_numpy()
    )
    # Round so that tie-breaking does not depend on the floating-point summation order across tasks.
    top_indices = np.argsort(-z_scores.round(9), kind="stable")[
        : config.toxic_landmarks
    ]
    top_indices = top_indices[z_scores[top_indices] > 0]
    return words.take(top_indices).to_pylist(), z_scores[top_indices]


def _interpolation_coefficients(words: list[str], targets: np.ndarray) -> np.ndarray:
    """Return the coefficients whose kernel expansion interpolates ``targets`` at the landmarks."""
    landmarks = LandmarkIndex(pa.array(words))
    feature_map = svm.nystroem_map(landmarks.kernel(landmarks.words))
    return feature_map @ (targets @ feature_map)


def _extract_training_examples(
    model: ToxicityModel, batch: pa.RecordBatch
) -> list[np.ndarray | pa.Array]:
    """Select one labelled sentence per document, by default the highest-scoring one.

    If several sentences of a toxic document are predicted toxic, one of those is picked pseudorandomly.
    """
    sentences = SentenceBatch.of(batch["text"]).without_repeats()
    word_scores = model.word_values(sentences.words).to_numpy()
    scores = sentences.sums(word_scores)
    is_toxic = batch["is_toxic"].to_numpy(zero_copy_only=False)[sentences.owners]
    # Always picking the highest-scoring sentence would only reinforce the insults the model already detects best.
    jitter = (
        splitmix64(
            sentences.sums(pc.binary_length(sentences.words).to_numpy()).astype(
                np.uint64
            )
        )
        % 1_000
    )
    priorities = np.where(
        is_toxic & (scores + model.bias > 0), scores.max(initial=0) + 1 + jitter, scores
    )
    selected, _ = _top_sentences_per_text(sentences, priorities, 1)
    starts = sentences.starts[selected]
    lengths = sentences.lengths[selected]
    sentence_codes = (
        sentences.codes[start : start + length]
        for start, length in zip(starts, lengths)
    )
    top_codes = np.array(
        [codes[word_scores[codes].argmax()] for codes in sentence_codes], np.int64
    )
    return [
        is_toxic[selected],
        sentences.word_lists(selected),
        sentences.words.take(top_codes),
        word_scores[top_codes],
    ]


def _obfuscate_sentence(
    words: list[str], target_word: str, example_index: int
) -> list[str]:
    """Insert a character near the middle of ``target_word``, where it breaks the most subsequences."""
    mid = (len(target_word) + example_index % 2) // 2
    return [
        f"{word[:mid]}{_OBFUSCATION_CHAR}{word[mid:]}" if word == target_word else word
        for word in words
    ]


def _fit_model(
    words: list[str],
    positives: list[list[str]],
    negatives: list[list[str]],
    cost: float,
) -> ToxicityModel:
    landmarks = LandmarkIndex(pa.array(words))
    feature_map = svm.nystroem_map(landmarks.kernel(landmarks.words))
    features = landmarks.sentence_kernel(
        pa.array(positives + negatives)
    ) @ feature_map.astype(np.float32)
    weights, bias = svm.fit_svm(
        features, np.arange(len(features)) < len(positives), cost
    )
    return ToxicityModel(words, feature_map @ weights, bias)


def _calibrate_model(
    model: ToxicityModel, sample: DataFrame, toxic_odds: float
) -> ToxicityModel:
    """Calibrate scores on the sample, then correct the intercept to match the class prior of the full label set.

    Feature weights are non-negative, so a text far longer than those in the sample is not penalised for its length.
    """
    schema = ", ".join(
        [
            "is_toxic boolean",
            *(f"figure_{n} double" for n in range(len(model.summary_weights))),
        ]
    )
    features_df = map_batches(
        sample,
        lambda batch: [batch["is_toxic"], *model.summaries(batch["text"]).T],
        schema,
    )
    is_toxic, *features = (
        column.to_numpy() for column in features_df.toArrow().columns
    )
    weights, intercept = svm.fit_nonnegative_logistic(
        np.column_stack(features), is_toxic, cost=1.0
    )
    prior_correction = np.log(toxic_odds * (~is_toxic).sum() / is_toxic.sum())
    return replace(
        model, summary_weights=weights, intercept=intercept + prior_correction
    )


def _top_sentences_per_text(
    sentences: SentenceBatch, scores: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and zero-based ranks of each text's ``count`` highest-scoring sentences."""
    ranks = np.arange(len(scores)) - np.searchsorted(sentences.owners, sentences.owners)
    return np.lexsort((-scores, sentences.owners))[ranks < count], ranks[ranks < count]
