"""Queries that run each corpus operator over a full dataset table with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    inline,
    length,
    lit,
    sha2,
    size,
    struct,
)

from trailhouse.llm import (
    likelihood,
    mixing,
    near_dedup,
    neighbours,
    quality,
    substring_dedup,
    tables,
    tokens,
    toxicity,
    url_filter,
    warc,
)
from trailhouse.llm.columns import in_fold
from trailhouse.llm.lattice import SubwordModel
from trailhouse.llm.minhash import SimilarityConfig
from trailhouse.session import new_staging_dir

SUBWORD_FILE = "piece_bpe_32k.model"
RANKS_FILE = "byte_bpe_50k.tiktoken"

# Each rule is (host, path prefix, verdict).
URL_RULES = [
    ("org", "/", url_filter.ALLOW),
    ("example.org", "/es/", url_filter.BLOCK),
    ("example.org", "/en/1", url_filter.BLOCK),
    ("com", "/fr/", url_filter.ALLOW),
    ("com", "/de/", url_filter.BLOCK),
]
MIX_CONFIG = mixing.MixConfig(weights=(5, 2, 1), budget=1.5, max_epochs=2)


def get_tokenizer_path(filename: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], filename)


def lattice_likelihood(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Score each document's likelihood under subword and word models, holding out one of seven folds."""
    model = SubwordModel.from_file(get_tokenizer_path(SUBWORD_FILE, tokenizer_dir))
    return likelihood.score_documents(
        tables.documents(spark, data_dir), model, held_out=in_fold(7, 2)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings and return each document's removal counts and a hash of its remaining bytes."""
    deduplicated = substring_dedup.remove_repeated_passages(
        tables.documents(spark, data_dir).select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed or blocked, along with the matching rule."""
    rules_array = array(*(struct(*map(lit, rule)) for rule in URL_RULES))
    rules = (
        spark.range(1, numPartitions=1)
        .select(inline(rules_array))
        .toDF("host", "path", "verdict")
    )
    return url_filter.evaluate_url_rules(
        tables.pages(spark, data_dir).select("page_id", "url"), rules
    ).drop("url")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity classifier on four of five folds and score every document."""
    docs = tables.documents(spark, data_dir)
    held_out = in_fold(5, 0)
    model = toxicity.train(docs, tables.labels(spark, data_dir).filter(~held_out))
    return toxicity.score_documents(
        docs.select("doc_id", held_out.alias("held_out"), "text"), model
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at 85% three-word shingle similarity and flag the first document in each cluster."""
    config = SimilarityConfig(shingle_words=3, min_percent=85)
    return near_dedup.cluster_near_duplicates(tables.documents(spark, data_dir), config)


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and hashes of the token IDs and decoded text."""
    ranks_path = get_tokenizer_path(RANKS_FILE, tokenizer_dir)
    encoded = tokens.encode_documents(
        tables.documents(spark, data_dir).select("doc_id", "text"), ranks_path
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        "token_ids",
    )
    return (
        tokens.decode_documents(encoded, ranks_path)
        .withColumn("decoded_sha256", sha2("decoded", 256))
        .drop("decoded")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a weighted mix of sources."""
    return mixing.plan_mix(tables.documents(spark, data_dir), MIX_CONFIG).drop("slices")


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it is kept, given its source's failure rate."""
    return quality.evaluate_quality(tables.documents(spark, data_dir))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th vector, excluding self-matches."""
    return neighbours.nearest_neighbours(
        tables.embeddings(spark, data_dir), col("vec_id") % 20 == 0, count=20
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to single-stream WARC archives, normalise them to be seekable, and return the page inventory."""
    staging_dir = new_staging_dir(spark, "archives")
    warc.write_pages(tables.pages(spark, data_dir), f"{staging_dir}/monolithic")
    warc.normalise_archives(
        spark, f"{staging_dir}/monolithic", f"{staging_dir}/seekable"
    )
    return warc.page_inventory(spark, f"{staging_dir}/seekable")
