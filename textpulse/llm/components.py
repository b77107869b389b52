"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each step is an aggregation and a
salted join, so no task holds a node's full adjacency list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    when,
)

from textpulse.operators.joins import salted_join_with_counts, salted_join
from textpulse.operators.staging import stage, stage_with_metrics


def find_connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each node connected to another in ``edge_list``, which has two ID columns.

    The component ID is its smallest node ID. Every iteration is staged to the shared directory.
    """
    src_col, dst_col = edge_list.columns
    edges = edge_list.select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    )
    while True:
        edges = stage(edges.filter(col("high") != col("low")).distinct())
        is_inner_node = (col("lowest") != col("node")) & (col("degree") > 1)
        node_stats, metrics = stage_with_metrics(
            _compute_node_stats(edges), inner=count_if(is_inner_node)
        )
        if not metrics["inner"]:
            return node_stats.select("node", col("lowest").alias("component"))
        edges = _small_star(_large_star(edges, node_stats))


def _compute_node_stats(edges: DataFrame) -> DataFrame:
    """Compute each node's degree and the minimum ID among the node and its neighbours."""
    endpoints = edges.select(explode(array("high", "low")).alias("node"), "low")
    return endpoints.groupBy("node").agg(
        F.min("low").alias("lowest"), count("*").alias("degree")
    )


def _large_star(edges: DataFrame, node_stats: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = salted_join_with_counts(
        edges.withColumnRenamed("low", "node"),
        node_stats,
        "node",
        "high",
        size="degree",
    )
    return stage(joined.select("high", col("lowest").alias("low")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    joined = salted_join(edges, min_neighbours, "high", "low")
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined.select(new_high.alias("high"), col("lowest").alias("low"))
