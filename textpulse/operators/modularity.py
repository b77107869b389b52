"""Community detection on a weighted graph.

Implements a parallel variant of the Louvain method (Blondel et al., 2008): nodes move to the neighboring
community with the highest modularity gain, each community is contracted to one node, and the process repeats.
Moves depend only on integer weights and hashes, so the result is deterministic.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from textpulse.operators.joins import LookupTable, repeated_join, salted_join
from textpulse.operators.ordering import with_row_number
from textpulse.operators.staging import stage, stage_with_metrics

# A level has converged when the total modularity gain of the candidate moves is below this threshold.
MIN_GAIN = 0.005
# Raise an error if a level does not converge within this many sweeps.
MAX_SWEEPS = 500


def cluster_by_modularity(edges: DataFrame) -> DataFrame:
    """Return ``(node, strength, group)`` for a symmetric edge list ``(src, dst, weight)``.

    Each community (``group``) is labeled with its smallest node and stays within one connected component.
    Levels are added until one converges on its first sweep.
    """
    edges, metrics = stage_with_metrics(edges, weight=F.sum("weight"))
    strengths = edges.groupBy(col("src").alias("node")).agg(
        F.sum("weight").alias("strength")
    )
    # Start with one community per node. Later steps operate on the numeric community ids.
    assignments = level_nodes = with_row_number(strengths, ["node"], "group")
    for level in count() if metrics["weight"] else ():
        edges, level_nodes = _contract_graph(edges, level_nodes)
        level_nodes, num_sweeps = _run_local_moves(
            edges, level_nodes, metrics["weight"], level
        )
        assignments = _relabel(assignments, "group", level_nodes, spread_by="node")
        if num_sweeps == 1:
            break
    assignments = stage(assignments)
    labels = assignments.groupBy("group").agg(F.min("node")).toDF("node", "group")
    return _relabel(assignments, "group", labels, spread_by="node").select(
        "node", "strength", "group"
    )


def _contract_graph(edges: DataFrame, nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Contract each community to one node. A zero-weight self-loop keeps each node's own community a candidate."""
    group_edges = _relabel(
        _relabel(edges, "src", nodes, spread_by="dst"), "dst", nodes, spread_by="src"
    )
    self_loops = nodes.selectExpr("group AS src", "group AS dst", "0 AS weight")
    merged = (
        group_edges.filter("src <> dst")
        .unionByName(self_loops)
        .groupBy("src", "dst")
        .agg(F.sum("weight").alias("weight"))
    )
    groups = nodes.groupBy("group").agg(F.sum("strength").alias("strength"))
    return stage(merged), groups.withColumn("node", col("group"))


def _run_local_moves(
    edges: DataFrame, nodes: DataFrame, total_weight: int, level: int
) -> tuple[DataFrame, int]:
    """Run the local moving phase to convergence. Return the updated nodes and the number of sweeps."""
    with repeated_join(edges, "dst", "src", nodes.count()) as join_edges:
        for sweep in range(1, MAX_SWEEPS + 1):
            candidates = join_edges(nodes.selectExpr("node AS dst", "group AS option"))
            best_moves = _find_best_groups(
                candidates.groupBy("src", "option").agg(
                    F.sum("weight").alias("weight")
                ),
                nodes,
                total_weight,
            )
            # Move only half of the nodes per sweep, or neighbors would oscillate between each other's communities.
            is_active = (
                f"pmod(xxhash64(src, {level}, {(sweep + 1) // 2}), 2) = {sweep % 2}"
            )
            updated = best_moves.selectExpr(
                "src AS node",
                "strength",
                f"if({is_active}, best, group) AS group",
                "gain",
            )
            nodes, metrics = stage_with_metrics(updated, gain=F.sum("gain"))
            if 2 * metrics["gain"] < MIN_GAIN * total_weight:
                return nodes, sweep
    raise RuntimeError(f"The groups did not settle in {MAX_SWEEPS} sweeps.")


def _find_best_groups(
    candidates: DataFrame, nodes: DataFrame, total_weight: int
) -> DataFrame:
    """Return each node's ``best`` community and the ``gain`` from moving, given its ``weight`` to each candidate."""
    volumes = nodes.groupBy(col("group").alias("option")).agg(
        F.sum("strength").alias("volume")
    )
    expected_weight = (
        f"strength * ((volume - if(option = group, strength, 0)) / {total_weight})"
    )
    return (
        LookupTable(volumes, "option")
        .join(candidates, "inner")
        .join(nodes.selectExpr("node AS src", "strength", "group"), "src")
        .selectExpr(
            "*", f"weight - {expected_weight} AS merit", "option = group AS stays"
        )
        .groupBy("src", "strength", "group")
        .agg(
            expr("max_by(option, struct(merit, stays, option)) AS best"),
            # Decimal sums are order-independent, which keeps the convergence check deterministic.
            expr(
                "CAST(max(merit) - max(if(stays, merit, NULL)) AS DECIMAL(28, 3)) AS gain"
            ),
        )
    )


def _relabel(df: DataFrame, column: str, nodes: DataFrame, spread_by: str) -> DataFrame:
    """Replace each node id in ``column`` with its community id."""
    labels = nodes.selectExpr(f"node AS {column}", "group AS label")
    return (
        salted_join(df, labels, column, spread_by)
        .drop(column)
        .withColumnRenamed("label", column)
    )
