"""Roots, depths and subtree sums of a forest given by parent pointers."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, struct, when

from textpulse.operators.joins import salted_join
from textpulse.operators.staging import stage, stage_with_metrics


def aggregate_subtrees(nodes: DataFrame, sum_cols: Sequence[str]) -> DataFrame:
    """Return ``(id, root_id, depth)`` for each node, with ``sum_cols`` summed over the node and its descendants.

    ``nodes`` must have one row per ``id``. A node is a root if its ``parent_id`` matches no node. Nodes in a
    cycle and their descendants are omitted.

    Uses pointer doubling, so a chain of depth d takes log2(d) iterations and no task has to hold a whole tree.
    Nodes leave the working set as soon as their results are final.
    """
    nodes = stage(nodes)
    parents = nodes.select(col("id").alias("parent_id"), col("id").alias("top"))
    initial_state = salted_join(nodes, parents, "parent_id", "id", "left").select(
        "id",
        coalesce("top", "id").alias("top"),
        col("top").isNotNull().cast("long").alias("depth"),
        *[col(name).cast("long") for name in sum_cols],
    )
    stride, finalized = 1, []
    state, metrics = stage_with_metrics(
        initial_state, climbing=count_if(col("depth") == stride)
    )
    unresolved_count = metrics["climbing"]
    previous_count = None
    while unresolved_count and unresolved_count != previous_count:
        next_state = _pointer_doubling_step(state, stride, sum_cols)
        stride *= 2
        next_state, metrics = stage_with_metrics(
            next_state, climbing=count_if(col("depth") == stride)
        )
        unresolved_count, previous_count = metrics["climbing"], unresolved_count
        is_active = (col("depth") == stride) | col("reached")
        finalized.append(next_state.filter(~is_active).drop("reached"))
        state = next_state.filter(is_active).drop("reached")
    # If an iteration resolves no node's root, the remaining unresolved nodes are in a cycle or descend from one.
    resolved = reduce(
        DataFrame.unionByName, finalized, state.filter(col("depth") < stride)
    )
    return resolved.select(
        "id", col("top").alias("root_id"), col("depth").cast("int"), *sum_cols
    )


def _pointer_doubling_step(
    state: DataFrame, stride: int, sum_cols: Sequence[str]
) -> DataFrame:
    """Advance the state from ``stride`` to ``2 * stride``.

    ``top`` is the ancestor ``stride`` levels up, or the root if that is closer, and ``depth`` is the distance
    to it. The sums cover descendants fewer than ``stride`` levels down.
    """
    state = state.withColumn("ancestor", when(col("depth") == stride, col("top")))
    descendant_sums = (
        state.filter(col("ancestor").isNotNull())
        .groupBy(col("ancestor").alias("id"))
        .agg(struct(*[F.sum(name).alias(name) for name in sum_cols]).alias("below"))
    )
    ancestors = state.select(
        col("id").alias("ancestor"), struct("top", "depth").alias("above")
    )
    return (
        salted_join(state, ancestors, "ancestor", "id", "left")
        .join(descendant_sums, "id", "left")
        .select(
            "id",
            coalesce("above.top", "top").alias("top"),
            (col("depth") + coalesce("above.depth", lit(0))).alias("depth"),
            *[
                (col(name) + coalesce(f"below.{name}", lit(0))).alias(name)
                for name in sum_cols
            ],
            col("below").isNotNull().alias("reached"),
        )
    )
