"""Score documents with a language model, using the marginal probability over all subword segmentations.

The subword pieces and their initial weights come from an existing vocabulary, and the pieces stay fixed.
Expectation maximisation (EM) over the word counts of all training documents then adapts the weights to the
corpus. Scores from a word unigram model with add-one smoothing are also returned as a baseline.

Document text is never shuffled, and tasks pre-aggregate their word counts. The counts of the most frequent
words are broadcast, so only rare words are joined with their counts, which avoids skewed join keys.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    log10,
    octet_length,
    when,
)

from trailhouse.llm.arrays import StringCache, list_array, split_lowercase_words
from trailhouse.llm.columns import document_key, empty_if_null
from trailhouse.llm.lattice import SubwordModel
from trailhouse.llm.tasks import map_batches, prepare_workers, with_batch_columns
from trailhouse.session import stage_as_parquet

MAX_FREQUENT_WORDS = 2**18
PRIOR_PSEUDOCOUNT = 10_000.0

_BYTES_PER_SLOT = 64
_COUNT_BUFFER_BYTES = 16 * 2**20
_END_TOKEN = ""
_SUMMARY_SCHEMA = "n_words long, n_frequent long, frequent_logs double, log_likelihood double, rare array<string>"


def score_documents(
    docs: DataFrame,
    model: SubwordModel,
    held_out: Column,
    *,
    adaptation_steps: int = 1,
    frequent_words: int = MAX_FREQUENT_WORDS,
) -> DataFrame:
    """Train on the rows not held out and return ``doc_id``, ``held_out`` and log10 probabilities for every row.

    A document's ``n_tokens`` tokens are its ASCII-lowercased words plus an end token; ``n_known`` of them occur among
    the ``train_tokens`` training tokens. ``score`` is the lattice marginal and ``base_score`` the word unigram score.
    With ``adaptation_steps=0`` the vocabulary's scores are used unchanged. ``frequent_words`` only affects performance.

    Null or empty text yields only the end token. Rows where ``held_out`` is null are used for training. Duplicate rows
    are each counted. If there are no training rows, the model keeps its weights and every ``base_score`` is 0.
    """
    spark = docs.sparkSession
    is_held_out = coalesce(held_out, lit(False)).alias("held_out")
    texts = docs.select(
        document_key("text").alias("key"),
        is_held_out,
        empty_if_null("text").alias("text"),
    )
    token_counts = word_counts(texts.filter(~col("held_out")))
    end_count = F.sum(when(col("word") == _END_TOKEN, col("count"))).alias("ends")
    n_train_tokens, vocab_size, n_end_tokens = (
        token_counts.agg(F.sum("count"), count("*"), end_count).fillna(0).first()
    )
    word_freqs = token_counts.filter(col("word") != _END_TOKEN)
    model = adapt_model(model, word_freqs, n_end_tokens, adaptation_steps)
    scorer = spark.sparkContext.broadcast(
        _BatchScorer(model, select_frequent_words(word_freqs, frequent_words).toArrow())
    )

    summarised = with_batch_columns(
        texts,
        col("text"),
        lambda batch: scorer.value(batch),
        _SUMMARY_SCHEMA,
        ["key", "held_out"],
    )
    summaries = stage_as_parquet(summarised, "document-summaries")
    scored = summaries.drop("rare").join(
        _aggregate_rare_words(summaries, word_freqs), "key", "left"
    )
    n_tokens = col("n_words") + 1
    log_count_sum = (
        col("frequent_logs")
        + coalesce("rare_logs", lit(0.0))
        + math.log10(n_end_tokens + 1)
    )
    return scored.select(
        "key.doc_id",
        "held_out",
        n_tokens.alias("n_tokens"),
        (col("n_frequent") + coalesce("n_rare", lit(0)) + int(n_end_tokens > 0)).alias(
            "n_known"
        ),
        lit(n_train_tokens).cast("long").alias("train_tokens"),
        (log_count_sum - n_tokens * math.log10(n_train_tokens + vocab_size + 1)).alias(
            "base_score"
        ),
        (
            (col("log_likelihood") + float(model.log_probabilities[0])) / math.log(10)
        ).alias("score"),
    )


def word_counts(docs: DataFrame) -> DataFrame:
    """Return the ``count`` of each lowercased ``word``, staged as Parquet. The empty string is the end token."""
    prepare_workers(docs.sparkSession)
    partial_counts = docs.select(empty_if_null("text")).mapInArrow(
        _count_words, "word string, count long"
    )
    return stage_as_parquet(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")), "word-counts"
    )


def adapt_model(
    prior: SubwordModel, word_freqs: DataFrame, n_end_tokens: int, steps: int
) -> SubwordModel:
    """Adapt the model with ``steps`` EM iterations. Each collects one count per vocabulary piece to the driver."""
    model = prior
    for _ in range(steps):
        broadcast_model = word_freqs.sparkSession.sparkContext.broadcast(model)

        def run_e_step(batch: pa.RecordBatch) -> list[np.ndarray]:
            expected_counts = broadcast_model.value.expected_counts(
                batch["word"], batch["count"].to_numpy()
            )
            return [
                np.flatnonzero(expected_counts),
                expected_counts[expected_counts > 0],
            ]

        totals = (
            map_batches(word_freqs, run_e_step, "piece long, uses double")
            .groupBy("piece")
            .sum("uses")
            .toArrow()
        )
        piece_counts = np.bincount(
            totals[0].to_numpy(), totals[1].to_numpy(), len(prior.pieces)
        )
        piece_counts[0] = n_end_tokens
        model = prior.updated(piece_counts, PRIOR_PSEUDOCOUNT)
    return model


def select_frequent_words(word_freqs: DataFrame, max_slots: int) -> DataFrame:
    """Select the words with the highest ``count`` per slot that fit into ``max_slots`` slots of 64 bytes.

    Long words take several slots, so frequent ones (such as a footer URL) qualify while the total size stays bounded.
    The cutoff comes from a histogram, which is small: n tokens have fewer than sqrt(2n) distinct counts.
    """
    slots = floor(octet_length("word") / _BYTES_PER_SLOT) + 1
    density = floor(col("count") / slots)
    histogram = (
        word_freqs.groupBy(density.alias("density"))
        .agg(F.sum(slots))
        .orderBy(desc("density"))
        .limit(max_slots + 1)
    )
    densities, slot_totals = (
        column.to_numpy() for column in histogram.toArrow().columns
    )
    return word_freqs.filter(
        density > int(densities[np.cumsum(slot_totals) > max_slots].max(initial=0))
    )


def _aggregate_rare_words(summaries: DataFrame, word_freqs: DataFrame) -> DataFrame:
    """For each document key, count the rare words seen in training and sum their log10(count + 1)."""
    tokens = (
        summaries.select("key", "rare")
        .dropDuplicates(["key"])
        .select("key", explode("rare").alias("word"))
    )
    aggregates = count("*").alias("n_rare"), F.sum(log10(col("count") + 1)).alias(
        "rare_logs"
    )
    return tokens.join(word_freqs, "word").groupBy("key").agg(*aggregates)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def merge_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        totals = (
            pa.concat_tables(tables)
            .group_by("word", use_threads=False)
            .aggregate([("count", "sum")])
        )
        return totals.rename_columns({"count_sum": "count"}).to_batches()

    buffer: list[pa.Table] = []
    for batch in batches:
        batch_counts = pc.value_counts(split_lowercase_words(batch[0])[0])
        buffer.append(
            pa.table(
                {
                    "word": batch_counts.field("values"),
                    "count": batch_counts.field("counts"),
                }
            )
        )
        buffer.append(pa.table({"word": [_END_TOKEN], "count": [len(batch)]}))
        if sum(table.nbytes for table in buffer) >= _COUNT_BUFFER_BYTES:
            yield from merge_counts(buffer)
            buffer = []
    if buffer:
        yield from merge_counts(buffer)


@dataclass(frozen=True)
class _BatchScorer:
    """Computes summary statistics for each text in a batch and lists the words missing from ``frequent``."""

    model: SubwordModel
    frequent: pa.Table

    def __call__(self, texts: pa.Array) -> list[np.ndarray | pa.Array]:
        words, text_indices = split_lowercase_words(texts)
        encoded = words.dictionary_encode()
        unique_words = encoded.dictionary
        word_ids = encoded.indices.to_numpy()
        counts = (
            self.frequent["count"]
            .take(pc.index_in(unique_words, self.frequent["word"]))
            .fill_null(0)
            .to_numpy()
        )
        is_rare = (counts == 0)[word_ids]

        def sum_per_text(values: np.ndarray) -> np.ndarray:
            return np.bincount(text_indices, values[word_ids], len(texts)).astype(
                np.float64
            )

        return [
            np.bincount(text_indices, minlength=len(texts)),
            np.bincount(text_indices[~is_rare], minlength=len(texts)),
            sum_per_text(np.log10(counts + 1)),
            sum_per_text(self._log_likelihoods(unique_words).to_numpy()),
            list_array(
                words.filter(is_rare),
                np.searchsorted(text_indices[is_rare], np.arange(len(texts) + 1)),
            ),
        ]

    @cached_property
    def _log_likelihoods(self) -> StringCache:
        return StringCache(lambda words: pa.array(self.model.log_likelihoods(words)))
