"""Weighted PageRank of an undirected graph."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    monotonically_increasing_id,
)

from textpulse.operators.joins import repeated_join, salted_join
from textpulse.operators.staging import stage, stage_with_metrics

# The state is staged and checked for convergence after this many iterations.
STEPS_PER_STAGE = 6


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Compute ``(node, neighbors, strength, rank)`` from edges ``(src, dst, weight)`` listed in both directions.

    Iterates until the relative residual of every rank is at most ``tolerance``. An undirected graph
    allows Chebyshev acceleration (Golub and Varga, 1961), which needs about a third as many
    iterations as standard power iteration.
    """
    if not 0 < damping < 1:
        raise ValueError("Damping must lie between 0 and 1.")
    edges = stage(edges)
    degrees = edges.groupBy(col("src").alias("node")).agg(
        count("*").alias("neighbors"), F.sum("weight").alias("strength")
    )
    nodes, graph_metrics = stage_with_metrics(
        degrees.withColumn("number", monotonically_increasing_id()), nodes=count("*")
    )
    state = nodes.selectExpr(
        "number AS src",
        "1D AS value",
        "1D AS earlier",
        "CAST(NULL AS DOUBLE) AS factor",
    )
    unconverged_count = count_if(col("residual") > tolerance * col("value"))
    with repeated_join(
        stage(_transition_probabilities(edges, nodes)),
        "src",
        "dst",
        graph_metrics["nodes"],
    ) as join_edges:
        for _ in range(_max_stages(damping, tolerance, graph_metrics["nodes"])):
            for _ in range(STEPS_PER_STAGE):
                state = _update_ranks(join_edges(state), damping)
            state, metrics = stage_with_metrics(state, unsettled=unconverged_count)
            if not metrics["unsettled"]:
                rank = (col("value") / max(graph_metrics["nodes"], 1)).alias("rank")
                return nodes.join(state, col("number") == col("src")).select(
                    *degrees.columns, rank
                )
    raise ArithmeticError(f"PageRank did not reach a tolerance of {tolerance}.")


def _transition_probabilities(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Compute the transition probability (``share``) from ``src`` to ``dst``, using numeric IDs for faster joins.

    Zero-weight self-loops carry each node's state forward, so an iteration needs only one join and one aggregation.
    """
    sources = nodes.selectExpr("node AS src", "number AS src_number", "strength")
    targets = nodes.selectExpr("node AS dst", "number AS dst_number")
    indexed_edges = salted_join(
        salted_join(edges, sources, "src", "dst"), targets, "dst", "src"
    )
    transitions = indexed_edges.selectExpr(
        "src_number AS src", "dst_number AS dst", "weight / strength AS share"
    )
    return transitions.union(nodes.selectExpr("number", "number", "0D"))


def _update_ranks(contributions: DataFrame, damping: float) -> DataFrame:
    """Compute each node's next state from the transitions joined to their source node's state.

    ``value`` is the rank scaled by the node count, and ``earlier`` is its previous value. ``factor`` is the
    Chebyshev weight applied to the power iteration update (``plain``); it starts as null and is then the same
    in every row. Storing it as a column rather than a literal lets all iterations reuse the generated code.
    """
    state_cols = [
        expr(f"max(if(share = 0, {name}, NULL)) AS {name}")
        for name in ("value", "earlier", "factor")
    ]
    power_update = expr(f"1 - {damping}D + {damping}D * sum(value * share) AS plain")
    return (
        contributions.groupBy("dst")
        .agg(power_update, *state_cols)
        .selectExpr(
            "dst AS src",
            "earlier + coalesce(factor, 1) * (plain - earlier) AS value",
            "value AS earlier",
            f"1 / (1 - {damping**2}D * coalesce(factor, 2) / 4) AS factor",
            "abs(plain - value) AS residual",
        )
    )


def _max_stages(damping: float, tolerance: float, num_nodes: int) -> int:
    """Return an upper bound on the stages needed to converge, even without acceleration."""
    iterations = math.log(
        tolerance * (1 - damping) / (4 * max(num_nodes, 1))
    ) / math.log(damping)
    return math.ceil(iterations / STEPS_PER_STAGE) + 1
