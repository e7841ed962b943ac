"""Pipeline that converts raw documents into token ids for training.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Its result is
written to shared storage as Parquet and read back, so losing an executor recomputes at most part of one stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, sha2, size

from trailhouse.llm import mixing, near_dedup, quality, substring_dedup, tables, tokens
from trailhouse.llm.queries import MIX_CONFIG, RANKS_FILE, get_tokenizer_path
from trailhouse.session import build_session, stage_as_parquet


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short or repetitive documents, and all documents from sources that mostly fail the rules."""
    return quality.drop_low_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (80% Jaccard similarity on five-word shingles)."""
    return near_dedup.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all but the first occurrence of each 100-byte passage, and drop documents that end up empty."""
    return _with_length(substring_dedup.deduplicate_passages(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share. A document sampled twice produces two rows."""
    return _with_length(mixing.mix_documents(docs, MIX_CONFIG))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its ``token_ids``; ``round_trips`` flags whether decoding restores the original."""
    ranks_path = get_tokenizer_path(RANKS_FILE)
    hashed_df = docs.withColumn("text_sha256", sha2(coalesce("text", lit("")), 256))
    encoded_df = tokens.encode_documents(hashed_df, ranks_path).drop("token_offsets")
    return (
        tokens.decode_documents(encoded_df, ranks_path, keep_ids=True)
        .withColumn("n_tokens", size("token_ids").cast("long"))
        .withColumn("round_trips", sha2("decoded", 256) == col("text_sha256"))
        .drop("decoded")
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a dataset's documents table."""
    docs = tables.documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stage_as_parquet(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="From raw documents to token ids for training."
    )
    parser.add_argument("dataset", help="a folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the tokenized documents")
    args = parser.parse_args()
    run(build_session(), args.dataset).write.parquet(args.output)


def _with_length(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long"))


if __name__ == "__main__":
    main()
