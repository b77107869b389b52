"""Entity graph analysis: centrality, clustering and entity resolution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    explode,
    inline,
    lit,
    when,
)

from textpulse.functions import arrays, entities
from textpulse.operators.components import connected_components
from textpulse.operators.joins import salted_join
from textpulse.operators.modularity import cluster_by_modularity
from textpulse.operators.pagerank import pagerank
from textpulse.operators.pairs import cooccurrence_graph
from textpulse.operators.results import get_valid_results
from textpulse.operators.staging import stage
from textpulse.sources.dataset import Dataset


def influence(results: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each entity's degree, weighted degree and PageRank in the co-occurrence graph."""
    itemsets = get_valid_results(
        results.withColumn("items", entities.distinct_values(col("entity"), "name"))
    )
    return pagerank(cooccurrence_graph(itemsets), damping).withColumnsRenamed(
        {"node": "entity_name", "rank": "influence"}
    )


def detect_themes(results: DataFrame) -> DataFrame:
    """Cluster linked entities by modularity, returning weighted degree and ``theme`` (the cluster's first name)."""
    linked_names = F.filter(
        entities.entries(col("entity"), "mid"), lambda entry: entry["mid"].isNotNull()
    )["name"]
    graph = cooccurrence_graph(
        get_valid_results(results.withColumn("items", linked_names))
    )
    return cluster_by_modularity(graph).withColumnsRenamed(
        {"node": "entity_name", "group": "theme"}
    )


def identity_groups(results: DataFrame) -> DataFrame:
    """Group knowledge-base ids and article links into connected components, linking those on the same entity record."""

    def build_node(kind: str) -> Column:
        return when(
            col(kind).isNotNull(), arrays.struct(link=col(kind), link_kind=lit(kind))
        )

    links = arrays_zip(
        *[col("entity")[kind].alias(kind) for kind in entities.LINK_KEYS]
    )
    pairs = results.select(inline(links)).distinct()
    edges = stage(
        pairs.select(
            build_node("mid").alias("src"), build_node("wikipedia").alias("dst")
        )
    )
    nodes = (
        edges.select(explode(array("src", "dst")).alias("node"))
        .filter(col("node").isNotNull())
        .distinct()
    )
    components = connected_components(edges)
    components_with_size = salted_join(
        components, components.groupBy("component").count(), "component", "node"
    )
    return nodes.join(components_with_size, "node", "left").select(
        "node.link_kind",
        "node.link",
        coalesce("component.link", "node.link").alias("group_id"),
        coalesce("count", lit(1)).alias("group_size"),
    )


def entity_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank entities by centrality in the co-occurrence graph.

    Edge weight is the number of results that contain both names. Returns one row per name with an edge: its
    ``neighbors``, its weighted degree (``strength``), and its ``influence``, a PageRank normalised to sum to 1.
    """
    return influence(Dataset(spark, data_dir)["scored_posts"])


def entity_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster linked entities into themes by co-occurrence.

    Returns one row per name that has a knowledge-base id and co-occurs with another such name: its weighted
    degree (``strength``) and its ``theme``, labelled with the first name in the cluster.
    """
    return detect_themes(Dataset(spark, data_dir)["scored_posts"])


def entity_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve knowledge-base ids and article links that refer to the same entity.

    An entity record with both connects the two, and connections are transitive. Returns one row per ``link_kind``
    and ``link``: its ``group_id``, which is the group's first link, and the ``group_size``.
    """
    return identity_groups(Dataset(spark, data_dir)["scored_posts"])
