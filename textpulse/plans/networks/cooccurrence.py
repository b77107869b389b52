"""Entity co-occurrence statistics and community similarity based on shared entities."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, count, explode, transform, when

from textpulse.functions import arrays, entities, sentiment
from textpulse.operators.pairs import generate_item_pairs, drop_infrequent_names
from textpulse.operators.results import (
    join_results_to_posts,
    get_valid_results,
    deduplicate_entities,
)
from textpulse.operators.similarity import nearest_by_cosine
from textpulse.operators.staging import stage_with_metrics
from textpulse.sources.dataset import Dataset


def associated_pairs(results: DataFrame, min_posts: int = 2) -> DataFrame:
    """Compute lift and opposite-polarity counts for entity pairs that co-occur in at least ``min_posts`` results."""
    items = transform(
        "entity",
        lambda e: arrays.struct(name=e["name"], leaning=sentiment.leaning(e["score"])),
    )
    with_entities = get_valid_results(deduplicate_entities(results, "score")).filter(
        F.size("entity") > 0
    )
    itemsets, metrics = stage_with_metrics(
        with_entities.select("id", items.alias("items")), results=count("*")
    )
    support_product = F.max(col("a.holders").cast("double") * col("b.holders"))
    return (
        _group_by_entity_pair(
            generate_item_pairs(drop_infrequent_names(itemsets, min_posts))
        )
        .agg(
            F.sum("copies").alias("posts"),
            (F.sum("copies") * float(metrics["results"]) / support_product).alias(
                "lift"
            ),
            F.sum(
                when(col("a.leaning") * col("b.leaning") < 0, col("copies")).otherwise(
                    0
                )
            ).alias("opposed"),
        )
        .filter(col("posts") >= min_posts)
    )


def frequent_pairs(results: DataFrame, support_divisor: int = 5_000) -> DataFrame:
    """Return counts for the entity pairs that account for at least ``1 / support_divisor`` of all pair occurrences.

    The total pair count is derived from the array sizes alone. Names below the resulting support threshold are
    pruned before pair generation, which leaves few enough pairs to count exactly.
    """
    with_items = results.withColumn(
        "items",
        arrays_zip(entities.distinct_values(col("entity"), "name").alias("name")),
    )
    size = F.size("items").cast("long")
    multi_entity_results = (
        get_valid_results(with_items).filter(size > 1).select("id", "items")
    )
    itemsets, metrics = stage_with_metrics(
        multi_entity_results, ordered_pairs=F.sum(size * (size - 1))
    )
    threshold = -(-(metrics["ordered_pairs"] or 0) // (2 * support_divisor))
    counts = _group_by_entity_pair(
        generate_item_pairs(drop_infrequent_names(itemsets, threshold))
    ).agg(F.sum("copies").alias("posts"))
    return counts.filter(col("posts") >= threshold)


def _group_by_entity_pair(pairs: DataFrame) -> GroupedData:
    return pairs.groupBy(
        col("a.name").alias("entity_a"), col("b.name").alias("entity_b")
    )


def nearest_communities(
    results: DataFrame, posts: DataFrame, top_n: int = 5
) -> DataFrame:
    """Find each community's ``top_n`` nearest neighbours by cosine similarity of post counts per knowledge-base id."""
    posts_with_mids = join_results_to_posts(
        results.withColumn("mids", entities.distinct_values(col("entity"), "mid")),
        posts,
    )
    feature_counts = (
        posts_with_mids.filter(col("community").isNotNull())
        .select(col("community").alias("key"), explode("mids").alias("feature"))
        .groupBy("key", "feature")
        .agg(count("*").alias("value"))
    )
    return nearest_by_cosine(feature_counts, top_n).withColumnRenamed(
        "key", "community"
    )


def entity_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how strongly entities co-occur and how often they have opposite sentiment.

    Returns one row per pair of names that co-occur in two or more results: the number of ``posts``, the ``lift``
    relative to independence, and ``opposed``, the posts clearly positive on one and negative on the other.
    """
    return associated_pairs(Dataset(spark, data_dir)["scored_posts"])


def approx_frequent_entity_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequently co-occurring entity pairs in the whole archive.

    Returns each pair of names that accounts for at least 1/5,000 of all pair occurrences, with its ``posts`` count.
    """
    return frequent_pairs(Dataset(spark, data_dir)["scored_posts"])


def similar_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each community's five most similar communities, based on the linked entities they mention.

    Returns one row per ``community`` and rank (``place``): the ``neighbor``, the ``cosine`` similarity of their
    post counts per knowledge-base id, and the number of ``shared`` ids.
    """
    data = Dataset(spark, data_dir)
    return nearest_communities(data["scored_posts"], data["posts"])
