"""Readers for the corpus tables of a dataset: a directory with one ``<table>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trailhouse.sources.files import Location

ROW_GROUP_BYTES = 128 * 2**20


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return _read_with_parallelism(spark, f"{data_dir}/documents.parquet")


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the crawled web pages: ``page_id``, ``url`` and ``html``."""
    return _read_with_parallelism(spark, f"{data_dir}/pages.parquet")


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, which cover a subset of the documents: ``doc_id``, ``quality`` and ``toxic``."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embedding vectors: ``vec_id`` and ``embedding``."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def _read_with_parallelism(spark: SparkSession, path: str) -> DataFrame:
    """Read a table, repartitioning only if it is a single small file that would otherwise run as one task."""
    df = spark.read.parquet(path)
    if len(df.inputFiles()) == 1 and Location(spark, path).size() <= ROW_GROUP_BYTES:
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df
