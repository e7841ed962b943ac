"""Expected visit counts for random walks, the linear system behind PageRank and absorbing Markov chains.

``transitions`` has string states ``source`` and ``target``, and a probability ``chance``. A state's stopping
probability is 1 minus the sum of its outgoing probabilities, and every walk must eventually terminate.
Graphs of all sizes use the same code path.
"""

from __future__ import annotations

from functools import partial, reduce
from math import ceil
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnull,
    lit,
    pmod,
    posexplode,
    sequence,
    when,
    xxhash64,
)

from trailhouse.operators import kernels
from trailhouse.operators.joins import lookup_join
from trailhouse.session import (
    SHUFFLE_PARTITIONS,
    checkpoint_df,
    checkpoint_with_metrics,
    session_settings,
)

TOLERANCE = 1e-13
STEPS_PER_PASS = 12
TRANSITIONS_PER_SALT = 100_000
EDGES_PER_PARTITION = 250_000
WALKS_PER_TASK = 128

_LOOP_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.codegen.useIdInClassName": "false",
}


def compute_expected_visits(
    transitions: DataFrame,
    initial_mass: DataFrame,
    tolerance: float = TOLERANCE,
    moves_per_salt: int = TRANSITIONS_PER_SALT,
) -> DataFrame:
    """Compute the expected ``visits`` to every ``state``, given the starting ``mass`` per state in ``initial_mass``.

    Each step is a join and a sum that propagate the mass by one transition; high-degree states are salted. After
    a few steps, the linear combination that minimizes the residual is used (restarted GMRES), unless their plain
    sum leaves less residual mass. This takes a fraction of the steps of power iteration, and only a small matrix
    of sums is collected to the driver. Iteration stops once the relative residual is within ``tolerance``.
    """
    spark, zero = transitions.sparkSession, lit(0.0)
    transitions, transition_metrics = checkpoint_with_metrics(
        transitions, moves=count("*")
    )
    state_occurrences = (
        initial_mass.select("state", "mass", lit(0).alias("moves"))
        .union(transitions.select("source", zero, lit(1)))
        .union(transitions.select("target", zero, lit(0)))
    )
    num_salts = greatest(F.ceil(F.sum("moves") / moves_per_salt), lit(1)).alias("salts")
    states, state_metrics = checkpoint_with_metrics(
        state_occurrences.groupBy("state").agg(
            num_salts, zero.alias("visits"), F.sum("mass").alias("mass_0")
        ),
        mass=coalesce(F.sum("mass_0"), zero),
        states=count("*"),
        hubs=count_if(col("salts") > 1),
    )
    with_salt_counts = lookup_join(
        transitions, states.select(col("state").alias("source"), "salts"), ["source"]
    )
    # Each state gets a self-loop with a null ``chance``, which carries its existing values to the next step.
    edges = (
        with_salt_counts.select(
            "source", pmod(xxhash64("target"), col("salts")), "target", "chance"
        )
        .union(states.select("state", lit(0), "state", lit(None)))
        .toDF("state", "salt", "target", "chance")
    )
    # All steps have the same plan, so partition once. The checkpointed edges keep that layout and are not reshuffled.
    num_partitions = (
        2
        + (transition_metrics["moves"] + state_metrics["states"]) // EDGES_PER_PARTITION
    )
    keys = ["state", "salt"] if state_metrics["hubs"] else ["state"]
    with session_settings(
        spark, {**_LOOP_SETTINGS, SHUFFLE_PARTITIONS: str(num_partitions)}
    ):
        edges = checkpoint_df(edges.repartition(*keys).sortWithinPartitions(*keys))
        residual = state_metrics["mass"]
        while residual > tolerance * state_metrics["mass"]:
            states, residual = _run_propagation_pass(states, edges, keys)
    return states.select("state", "visits")


def compute_visits_per_origin(
    transitions: DataFrame,
    origins: DataFrame,
    goal: str,
    walks_per_task: int = WALKS_PER_TASK,
) -> DataFrame:
    """Compute expected visits ``to_self`` (including the initial visit) and ``to_goal`` from each origin ``state``.

    Each walk is an independent linear system. Walks are distributed across tasks, which each hold all transitions
    and return two values per walk. ``transitions`` must therefore be an aggregate that fits in one task's memory,
    such as the transitions between campaigns.
    """
    origins, metrics = checkpoint_with_metrics(origins, walks=count("*"))
    num_buckets = max(
        ceil(metrics["walks"] / walks_per_task),
        origins.sparkSession.sparkContext.defaultParallelism,
    )
    bucketed = origins.withColumn("lane", pmod(F.hash("state"), lit(num_buckets)))
    replicated = transitions.withColumn(
        "lane", explode(sequence(lit(0), lit(num_buckets - 1)))
    )
    walks, graph = (
        side.repartition(num_buckets, "lane").groupBy("lane")
        for side in (bucketed, replicated)
    )
    solve = partial(
        kernels.visits_to_self_and_goal,
        goal=goal,
        steps=STEPS_PER_PASS,
        tolerance=TOLERANCE,
    )
    return walks.cogroup(graph).applyInArrow(
        solve, "state string, to_self double, to_goal double"
    )


def _run_propagation_pass(
    states: DataFrame, edges: DataFrame, keys: list[str]
) -> tuple[DataFrame, float]:
    """Run ``STEPS_PER_PASS`` propagation steps and return the updated states and the residual mass."""
    mass_cols = [f"mass_{step}" for step in range(STEPS_PER_PASS + 1)]
    all_salts = sequence(lit(0), col("salts") - 1)
    carried = [
        F.max(when(isnull("chance"), col(name)))
        for name in ("salts", "visits", *mass_cols)
    ]
    incoming_mass = coalesce(F.sum(col(mass_cols[-1]) * col("chance")), lit(0.0))
    # Rotate the masses through zero-initialized columns so that every step reuses the same generated code.
    rotated = zip(
        [*carried[:2], *carried[3:], carried[2] + incoming_mass],
        ("salts", "visits", *mass_cols),
    )
    step_aggs = [value.alias(name) for value, name in rotated]
    states = states.withColumns(
        {**dict.fromkeys(mass_cols[:-1], lit(0.0)), mass_cols[-1]: col(mass_cols[0])}
    )
    for _ in range(STEPS_PER_PASS):
        source_states = (
            states.withColumn("salt", explode(all_salts)) if "salt" in keys else states
        )
        joined = edges.join(source_states.hint("merge"), keys)
        states = joined.groupBy(col("target").alias("state")).agg(*step_aggs)

    states = checkpoint_df(states)
    masses = [col(name) for name in mass_cols]
    deltas = array(
        *(mass - next_mass for mass, next_mass in zip(masses, masses[1:])), masses[0]
    ).alias("drops")
    grouped = states.select(deltas).select("drops", posexplode("drops")).groupBy("pos")
    gram_rows = grouped.agg(
        *(F.sum(col("col") * col("drops")[index]) for index in range(len(mass_cols)))
    ).collect()
    gram = np.array([row[1:] for row in sorted(gram_rows)])
    candidates = kernels.compute_step_weights(gram[:-1, :-1], gram[:-1, -1])

    def combine_masses(weights: np.ndarray) -> Column:
        return reduce(
            add, (mass * weight for mass, weight in zip(masses, weights.tolist()))
        )

    residuals = states.agg(
        *(F.sum(F.abs(combine_masses(weights))) for _, weights in candidates)
    ).first()
    visit_weights, residual_weights = candidates[np.argmin(residuals)]
    visits = (col("visits") + combine_masses(visit_weights)).alias("visits")
    return states.select(
        "state", "salts", visits, combine_masses(residual_weights).alias("mass_0")
    ), min(residuals)
