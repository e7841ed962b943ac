"""Resolve successor chains by pointer jumping, in a number of iterations logarithmic in the longest chain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if, least, lit, when

from trailhouse.operators.joins import Lookup, estimate_size_bytes
from trailhouse.session import checkpoint_df, checkpoint_with_metrics, stage_as_parquet

# A checkpoint preserves the optimizer's size estimate, which every self-join squares. Staging to Parquet
# resets the estimate before it grows large enough to slow down query planning.
_PASSES_PER_TABLE = 10


def resolve_chains(successors: DataFrame) -> DataFrame:
    """Find the terminal node of the chain starting at each ``node``, given one ``successor`` per node.

    The result has ``node``, ``end``, ``hops`` and ``in_loop``. A chain that enters a cycle resolves to
    the cycle's smallest node and has null ``hops``. Most nodes have no predecessor; they are excluded
    from the iterations and resolved with a single join at the end.
    """
    initial_paths = checkpoint_df(
        successors.select(
            "node",
            col("successor").alias("end"),
            lit(1).cast("long").alias("hops"),
            col("successor").alias("smallest"),
            lit(True).alias("is_open"),
        )
    )
    successor_nodes = initial_paths.select(col("end").alias("node")).distinct()
    paths = _extend_walks(
        initial_paths,
        _extend_walks_until_done(
            initial_paths.join(successor_nodes, "node", "left_semi")
        ),
    )
    return paths.select("node", "end", "hops", col("hops").isNull().alias("in_loop"))


def _extend_walks_until_done(paths: DataFrame) -> Lookup:
    """Double each unresolved path by appending the path that starts at its end, until all are resolved."""
    iteration = 0
    while True:
        paths, metrics = checkpoint_with_metrics(
            paths, open=count_if("is_open"), size=estimate_size_bytes(paths)
        )
        path_lookup = Lookup(paths, metrics["size"])
        if not metrics["open"]:
            return path_lookup
        paths = _extend_walks(paths, path_lookup)
        iteration = iteration + 1
        if iteration % _PASSES_PER_TABLE == 0:
            paths = stage_as_parquet(paths, "chains")


def _extend_walks(paths: DataFrame, path_lookup: Lookup) -> DataFrame:
    """Append the next path to each unresolved path. If both have the same smallest node, a cycle was found."""
    next_paths = path_lookup.renamed(
        "joint", "next_end", "next_hops", "next_smallest", "next_is_open"
    )
    joined = next_paths.join_to(
        paths.withColumn("joint", when(col("is_open"), col("end"))), ["joint"]
    )
    has_next = col("next_end").isNotNull()
    is_cycle = has_next & (col("smallest") == col("next_smallest"))
    return joined.select(
        "node",
        when(is_cycle, col("smallest"))
        .otherwise(coalesce("next_end", "end"))
        .alias("end"),
        when(~has_next, col("hops"))
        .when(~is_cycle, col("hops") + col("next_hops"))
        .alias("hops"),
        least("smallest", "next_smallest").alias("smallest"),
        (has_next & ~is_cycle & col("next_is_open")).alias("is_open"),
    )
