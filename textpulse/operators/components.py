"""Connected components, computed in a number of iterations logarithmic in component size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, least

from textpulse.operators.joins import salted_join
from textpulse.operators.staging import stage, stage_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node linked to another by the undirected edges ``(src, dst)``.

    Each component is labeled with its smallest node. Large-star and small-star steps alternate until every
    component is a star (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014).
    """
    src = col("src")
    dst = col("dst")
    min_node = col("lowest")
    oriented_edges = edges.select(
        greatest(src, dst).alias("src"), least(src, dst).alias("dst")
    )
    while True:
        oriented_edges = stage(oriented_edges.filter(src != dst).distinct())
        symmetric_edges = oriented_edges.union(oriented_edges.select("dst", "src"))
        node_stats = symmetric_edges.groupBy("src").agg(
            least(src, F.min(dst)).alias("lowest"), count("*").alias("degree")
        )
        nodes, metrics = stage_with_metrics(
            node_stats, off_star=count_if((min_node != src) & (col("degree") > 1))
        )
        if not metrics["off_star"]:
            return nodes.select(src.alias("node"), min_node.alias("component"))
        reversed_edges = oriented_edges.select(dst.alias("src"), src.alias("dst"))
        large_star = salted_join(reversed_edges, nodes, "src", "dst").select(
            dst.alias("src"), min_node.alias("dst")
        )
        oriented_edges = _small_star(stage(large_star))


def _small_star(oriented_edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the minimum node among them."""
    min_neighbors = oriented_edges.groupBy("src").agg(F.min("dst").alias("lowest"))
    neighbor_edges = salted_join(oriented_edges, min_neighbors, "src", "dst").select(
        "dst", "lowest"
    )
    return min_neighbors.union(neighbor_edges).toDF("src", "dst")
