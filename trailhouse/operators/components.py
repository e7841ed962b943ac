"""Connected components by iterative graph contraction.

Each iteration shuffles the edges by node, and every task contracts its local components into their
roots. A node assigned different roots in different tasks produces edges between those roots, which form
the next, much smaller graph. Roots are chosen by a hash of the id, so a constant fraction of the nodes
is eliminated per iteration regardless of how ids are assigned. See Lulli et al., "Fast Connected
Components Computation in Large Graphs by Vertex Pruning" (2017).

High-degree nodes need no skew handling: their edges are split across tasks, and each emits one row per node.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    first,
    inline,
    row_number,
    struct,
    xxhash64,
)

from trailhouse.operators import kernels
from trailhouse.operators.joins import lookup_join
from trailhouse.session import checkpoint_df, checkpoint_with_metrics

EDGES_PER_PARTITION = 2_000_000


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_PARTITION
) -> DataFrame:
    """Return each ``node`` with its ``component`` and component ``size``, given two columns of non-null ids.

    A component's id is its smallest node. ``edges_per_chunk`` bounds the memory used by each task.
    """
    leader_mappings = []
    while edges is not None:
        leaders, edges = _contract_graph(edges, edges_per_chunk)
        leader_mappings.append(leaders)

    leaders = leader_mappings.pop()
    for previous_leaders in reversed(leader_mappings):
        merged = lookup_join(
            previous_leaders, leaders.toDF("leader", "later_leader"), ["leader"]
        )
        leaders = checkpoint_df(
            merged.select("node", coalesce("later_leader", "leader").alias("leader"))
        )

    components = leaders.groupBy("leader").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return lookup_join(leaders, components, ["leader"], "inner").select(
        "node", "component", "size"
    )


def _contract_graph(
    edges: DataFrame, edges_per_chunk: int
) -> tuple[DataFrame, DataFrame | None]:
    """Run one contraction and return each node's leader and the remaining edges between leaders, if any."""
    src, dst = map(col, edges.columns)
    id_type = edges.dtypes[0][1]
    bidirectional_edges = array(
        struct(src.alias("near"), dst.alias("far")),
        struct(dst.alias("near"), src.alias("far")),
    )
    roots = (
        edges.select(inline(bidirectional_edges))
        .hint("rebalance", "near")
        .sortWithinPartitions("near")
        .withColumns({"near_rank": xxhash64("near"), "far_rank": xxhash64("far")})
        .mapInArrow(
            partial(kernels.local_roots, max_links=edges_per_chunk),
            f"node {id_type}, root {id_type}",
        )
    )
    rank_window = Window.partitionBy("node").orderBy(xxhash64("root"), "root")
    ranked = roots.withColumns(
        {
            "leader": first("root").over(rank_window),
            "place": row_number().over(rank_window),
        }
    )
    is_edge = col("root") != col("leader")
    contracted, metrics = checkpoint_with_metrics(
        ranked.filter(is_edge | (col("place") == 1)).drop("place"),
        links=count_if(is_edge),
    )
    next_edges = (
        contracted.filter(is_edge).select("root", "leader").distinct()
        if metrics["links"]
        else None
    )
    return contracted.filter(~is_edge).select("node", "leader"), next_edges
