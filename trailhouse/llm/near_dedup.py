"""Cluster near-duplicate documents using circulant MinHash, LSH banding and exact Jaccard verification.

1. Documents with identical shingle sets are collapsed into one node, so exact duplicates add no further cost.
2. Shared buckets are grouped by their minimum node hash. This merges the many buckets shared by the same
   near duplicates, and only these candidates' shingle sets are ever stored or shuffled.
3. Groups are split into blocks of bounded size. A task verifies a block on the full sets and returns a
   spanning forest rather than all pairs. The connected components of the forests are the clusters.
4. A split group may still have undetected edges between blocks. Each outlier (a member outside the group's
   largest cluster) is therefore compared with every block, unless it has too many unique shingles to match.

No candidate is dropped. Step 4 does no comparisons for a large cluster of near duplicates or for documents that
share only a passage; its cost is the number of borderline outliers in a group times the group's size.
"""

from __future__ import annotations

from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    first,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from trailhouse.llm import minhash
from trailhouse.llm.columns import document_key, empty_if_null
from trailhouse.llm.minhash import SimilarityConfig
from trailhouse.llm.tasks import map_groups, with_batch_columns
from trailhouse.operators.components import connected_components
from trailhouse.operators.joins import Lookup, lookup_join
from trailhouse.session import checkpoint_df, stage_as_parquet

SHINGLES_PER_BLOCK = 2**18


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = SHINGLES_PER_BLOCK,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in its cluster) and ``kept`` flag.

    Text is split on ASCII whitespace and ASCII-lowercased. A text with too few words forms a single
    shingle. Texts that are null or have no words never match anything, including each other.

    Null ids sort last. Rows that share an id are separate documents. Identical rows get the same result.
    """
    signatures, duplicates = _compute_signatures_and_duplicates(
        docs, similarity, block_shingles
    )
    canonical_key = coalesce("first", "key")
    return lookup_join(signatures.drop("buckets"), duplicates, ["node"]).select(
        "key.doc_id",
        "n_shingles",
        canonical_key.doc_id.alias("component_id"),
        (col("key") == canonical_key).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = SHINGLES_PER_BLOCK,
) -> DataFrame:
    """Return the rows kept by ``cluster_near_duplicates``, unchanged. Identical rows are deduplicated if they have words."""
    signatures, duplicates = _compute_signatures_and_duplicates(
        docs, similarity, block_shingles
    )
    dedup_actions = (
        lookup_join(signatures.select("key", "node"), duplicates, ["node"], "inner")
        .groupBy("key", (col("key") == col("first")).alias("stays_once"))
        .count()
        .filter(~col("stays_once") | (col("count") > 1))
    )
    keyed_docs = docs.select(
        document_key("text").alias("key"), struct("*").alias("row")
    )
    affected_keys = Lookup.of(dedup_actions.drop("count"))
    deduped = affected_keys.join_to(keyed_docs, ["key"], "left_anti")
    if not (repeated_keys := affected_keys.rows.filter("stays_once")).isEmpty():
        deduped = deduped.unionByName(
            lookup_join(keyed_docs, repeated_keys, ["key"], "left_semi").dropDuplicates(
                ["key"]
            )
        )
    return deduped.select("row.*")


def _compute_signatures_and_duplicates(
    docs: DataFrame, similarity: SimilarityConfig, block_shingles: int
) -> tuple[DataFrame, DataFrame]:
    """Return row signatures with ``key`` and ``node``, and the canonical key (``first``) per node in a multi-row cluster."""
    texts = docs.select(
        document_key("text").alias("key"), empty_if_null("text").alias("text")
    )
    compute_signatures = partial(minhash.sign, similarity=similarity)
    schema = "node binary, n_shingles long, buckets array<long>"
    signatures = stage_as_parquet(
        with_batch_columns(texts, col("text"), compute_signatures, schema, ["key"]),
        "signatures",
    )
    nodes = stage_as_parquet(
        signatures.filter(col("n_shingles") > 0)
        .groupBy("node", "n_shingles")
        .agg(
            F.min("key").alias("key"),
            F.count("*").alias("copies"),
            first("buckets").alias("buckets"),
        ),
        "distinct-sets",
    )

    candidates = _build_candidate_groups(texts, nodes, similarity, block_shingles)
    blocks = candidates.select(
        "group",
        _block_id("blocks").alias("block"),
        col("node").alias("label"),
        "shingles",
    )
    clusters = connected_components(_find_verified_edges(blocks, similarity))
    if not (split_groups := candidates.filter(col("blocks") > 1)).isEmpty():
        cross_block_edges = _find_verified_edges(
            _build_cross_block_tiles(
                split_groups, clusters, similarity, block_shingles
            ),
            similarity,
        )
        if not cross_block_edges.isEmpty():
            clusters = connected_components(
                cross_block_edges.union(clusters.select("node", "component"))
            )

    labelled = _with_cluster_label(nodes.drop("buckets"), clusters)
    canonical_keys = labelled.groupBy("label").agg(
        F.min("key").alias("first"), F.sum("copies").alias("rows")
    )
    return signatures, lookup_join(
        labelled, canonical_keys.filter(col("rows") > 1), ["label"], "inner"
    ).select("node", "first")


def _build_candidate_groups(
    texts: DataFrame,
    nodes: DataFrame,
    similarity: SimilarityConfig,
    block_shingles: int,
) -> DataFrame:
    """Return one row per ``group`` and member ``node``, with its ``shingles`` and the group's number of ``blocks``."""
    node_buckets = nodes.select(
        xxhash64("node").alias("rank"),
        explode("buckets").alias("bucket"),
        "key",
        "n_shingles",
    )
    bucket_stats = node_buckets.groupBy("bucket").agg(
        F.min("rank").alias("group"), F.count("*").alias("nodes")
    )
    members = checkpoint_df(
        lookup_join(
            node_buckets,
            bucket_stats.filter(col("nodes") > 1).drop("nodes"),
            ["bucket"],
            "inner",
        )
        .select("key", "n_shingles", "group")
        .distinct()
    )
    n_blocks = _num_blocks(F.count("*"), F.sum("n_shingles"), block_shingles)
    groups = members.groupBy("group").agg(n_blocks.alias("blocks"))
    members_by_key = lookup_join(members, groups, ["group"]).groupBy("key")
    memberships = members_by_key.agg(
        collect_list(struct("group", "blocks")).alias("seats")
    ).join(nodes["key", "node"], "key")
    candidate_texts = lookup_join(texts, memberships, ["key"], "inner").dropDuplicates(
        ["node"]
    )
    compute_shingles = partial(minhash.shingle_lists, similarity=similarity)
    shingle_sets = with_batch_columns(
        candidate_texts,
        col("text"),
        compute_shingles,
        "shingles array<long>",
        ["node", "seats"],
    )
    return stage_as_parquet(shingle_sets, "candidate-sets").select(
        "node", "shingles", inline("seats")
    )


def _filter_candidate_members(
    split_groups: DataFrame,
    shingle_sets: DataFrame,
    clusters: DataFrame,
    min_percent: int,
) -> DataFrame:
    """Keep members with enough shared shingles to match, adding ``label`` and the maximum matchable set size (``reach``)."""
    size = col("n_shingles")
    unique_shingles = (
        shingle_sets.select(
            xxhash64("node").alias("rank"), explode("shingles").alias("shingle")
        )
        .groupBy("shingle")
        .agg(F.min("rank").alias("rank"), F.count("*").alias("holders"))
        .filter(col("holders") == 1)
    )
    members = split_groups.select(
        "group",
        "node",
        xxhash64("node").alias("rank"),
        F.size("shingles").alias("n_shingles"),
    )
    n_shared = size - coalesce("count", lit(0))
    candidates = members.join(
        unique_shingles.groupBy("rank").count(), "rank", "left"
    ).filter(100 * n_shared >= min_percent * size)
    max_match_size = n_shared * (100 + min_percent) / min_percent - size
    return checkpoint_df(
        _with_cluster_label(
            candidates.select("group", "node", size, max_match_size.alias("reach")),
            clusters,
        )
    )


def _build_cross_block_tiles(
    split_groups: DataFrame,
    clusters: DataFrame,
    similarity: SimilarityConfig,
    block_shingles: int,
) -> DataFrame:
    """Build the blocks that compare each split group's outliers with all of its candidate members."""
    size = col("n_shingles")
    shingle_sets = split_groups.select("node", "shingles").dropDuplicates(["node"])
    members = _filter_candidate_members(
        split_groups, shingle_sets, clusters, similarity.min_percent
    )
    cluster_stats = members.groupBy("group", "label").agg(
        F.count("*").alias("nodes"),
        F.sum(size).alias("total"),
        F.min(size).alias("least"),
    )
    group_stats = cluster_stats.groupBy("group").agg(
        F.max(struct("total", "label")).label.alias("main"),
        F.min("least").alias("least"),
        _num_blocks(F.sum("nodes"), F.sum("total"), block_shingles).alias("blocks"),
    )
    is_outlier = (col("label") != col("main")) & (col("reach") >= col("least"))
    members = lookup_join(members, group_stats, ["group"]).withColumn(
        "is_outsider", is_outlier
    )
    n_grid_rows = _num_blocks(F.count("*"), F.sum(size), block_shingles)
    outlier_groups = (
        members.filter("is_outsider").groupBy("group").agg(n_grid_rows.alias("rows"))
    )
    members = lookup_join(members, outlier_groups, ["group"], "inner")

    # Tiles form a grid: replicate each member to every tile in its column, and each outlier also across its row.
    n_grid_cols = col("blocks")
    column_tiles = transform(
        sequence(lit(0), col("rows") - 1),
        lambda row: row * n_grid_cols + _block_id("blocks"),
    )
    row_tiles = sequence(
        _block_id("rows") * n_grid_cols, (_block_id("rows") + 1) * n_grid_cols - 1
    )
    tiles = when(col("is_outsider"), array_union(column_tiles, row_tiles)).otherwise(
        column_tiles
    )
    return members.join(shingle_sets, "node").select(
        "group", explode(tiles).alias("block"), "label", "shingles"
    )


def _find_verified_edges(blocks: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    find_edges = partial(_find_edges_in_block, min_percent=similarity.min_percent)
    return checkpoint_df(
        map_groups(
            blocks, ["group", "block"], find_edges, "label binary, other binary"
        ).distinct()
    )


def _find_edges_in_block(block: pa.Table, *, min_percent: int) -> pa.Table:
    labels = block["label"].combine_chunks()
    encoded = labels.dictionary_encode()
    merged_ids = minhash.merge_similar_clusters(
        block["shingles"].combine_chunks(), encoded.indices.to_numpy(), min_percent
    )
    merged_labels = encoded.dictionary.take(merged_ids)
    return pa.table({"label": labels, "other": merged_labels}).filter(
        pc.not_equal(labels, merged_labels)
    )


def _with_cluster_label(nodes: DataFrame, clusters: DataFrame) -> DataFrame:
    joined = lookup_join(nodes, clusters.select("node", "component"), ["node"])
    return joined.withColumn("label", coalesce("component", "node")).drop("component")


def _num_blocks(n_nodes: Column, n_shingles: Column, block_shingles: int) -> Column:
    """Return the block count, capped at the node count because an oversized set still needs only one block."""
    return least(n_nodes, ceil(n_shingles / block_shingles))


def _block_id(count: str) -> Column:
    return pmod(xxhash64("group", "node"), col(count))
