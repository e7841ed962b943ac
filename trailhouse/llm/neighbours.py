"""Approximate nearest neighbour search by inner product, using multi-index hashing.

Rotations are learned on a bounded sample. Vectors are hash-partitioned by id into shards, so duplicate vectors
cause no skew, and queries are partitioned into blocks. Each task indexes one shard and searches it for one block
of queries; the top results from all shards are then ranked per query.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bool_or,
    col,
    count_if,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from trailhouse.llm.multi_index import VectorShard, binary_codes, learn_rotations
from trailhouse.llm.tasks import prepare_workers
from trailhouse.operators.ranking import top_n_per_group
from trailhouse.session import checkpoint_with_metrics
from trailhouse.sources.frames import create_empty_df


@dataclass(frozen=True)
class IndexSettings:
    """Index settings. ``sample_rows`` caps the rotation training set; higher ``slack`` increases search radius and recall."""

    sample_rows: int = 2_048
    shard_rows: int = 16_384
    block_queries: int = 2_048
    slack: float = 1.5
    seed: int = 0


def nearest_neighbours(
    embeddings: DataFrame,
    is_query: Column,
    count: int,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """For each row matching ``is_query``, find the approximate top ``count`` other rows by inner product.

    Returns ``query_id``, a one-based ``rank``, ``vec_id`` and the exact ``score`` in double precision. Ties go to the
    smaller id, and a query with fewer than ``count`` candidates gets them all. Rows with a null id are ignored, as are
    vectors that are null, zero or contain a null or non-finite element. Shorter vectors are zero-padded. Rows are
    deduplicated by id, keeping the lexicographically smallest vector.
    """
    spark = embeddings.sparkSession
    vector = col("embedding")
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    valid_embeddings = embeddings.filter(
        isnotnull("vec_id") & is_finite & exists(vector, lambda x: x != 0)
    )
    vectors, metrics = checkpoint_with_metrics(
        valid_embeddings.groupBy(col("vec_id").cast("long").alias("id")).agg(
            F.min(vector).alias("vector"), bool_or(is_query).alias("is_query")
        ),
        vectors=F.count("*"),
        queries=count_if("is_query"),
        dimensions=F.max(size("vector")),
    )
    if not metrics["queries"]:
        return create_empty_df(
            spark, "query_id long, rank int, vec_id long, score double"
        )

    sample = (
        vectors.orderBy(xxhash64(lit(settings.seed), "id"))
        .limit(settings.sample_rows)
        .toArrow()
    )
    rotations = learn_rotations(
        _to_matrix(sample, metrics["dimensions"]), settings.seed
    )
    partition_counts = {
        "shard": math.ceil(metrics["vectors"] / settings.shard_rows),
        "block": math.ceil(metrics["queries"] / settings.block_queries),
    }

    def partition_and_replicate(
        df: DataFrame, partition_col: str, replica_col: str
    ) -> DataFrame:
        partition_id = pmod(xxhash64("id"), lit(partition_counts[partition_col])).cast(
            "int"
        )
        replica_id = explode(sequence(lit(0), lit(partition_counts[replica_col] - 1)))
        return df.select(
            partition_id.alias(partition_col),
            replica_id.alias(replica_col),
            "id",
            "vector",
        )

    prepare_workers(spark)
    search = partial(
        _search_shard, rotations=rotations, count=count, slack=settings.slack
    )
    candidates = (
        partition_and_replicate(vectors, "shard", "block")
        .groupBy(*partition_counts)
        .cogroup(
            partition_and_replicate(
                vectors.filter("is_query"), "block", "shard"
            ).groupBy(*partition_counts)
        )
        .applyInArrow(search, "query_id long, vec_id long, score double")
    )
    ranked = top_n_per_group(
        candidates, ["query_id"], [desc("score"), asc("vec_id")], count, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def _search_shard(
    rows: pa.Table,
    queries: pa.Table,
    *,
    rotations: np.ndarray,
    count: int,
    slack: float,
) -> pa.Table:
    results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if len(rows) and len(queries):
        rows = rows.sort_by("id")
        ids = rows["id"].to_numpy()
        shard = VectorShard(_to_matrix(rows, len(rotations)), rotations)
        query_vectors = _to_matrix(queries, len(rotations))
        for query_id, query, code in zip(
            queries["id"].to_numpy(),
            query_vectors,
            binary_codes(query_vectors, rotations),
        ):
            self_match = slice(
                ids.searchsorted(query_id, "left"), ids.searchsorted(query_id, "right")
            )
            top_rows, scores = shard.search(query, code, count, slack, self_match)
            results.append((np.full(len(top_rows), query_id), ids[top_rows], scores))
    return pa.table(
        [np.concatenate(column) for column in zip(*results)],
        ["query_id", "vec_id", "score"],
    )


def _to_matrix(rows: pa.Table, dimensions: int) -> np.ndarray:
    vectors = rows["vector"].combine_chunks()
    matrix = np.zeros((len(vectors), dimensions))
    matrix[np.arange(dimensions) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix
