"""Common transformations of the results table, shared across jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, inline, lit, posexplode_outer, when

from textpulse.functions import entities, sentiment
from textpulse.operators.latest import get_latest_crawls, get_latest_results

DELETED_AUTHOR = "[deleted]"
# Placeholder for a rolled-up dimension in subtotal rows.
ALL = "(all)"
# Placeholder for a null community, used where those posts must still be counted.
NO_COMMUNITY = "(none)"


def get_valid_results(results: DataFrame) -> DataFrame:
    """Return each post's latest result, dropping it if the score is the failure sentinel or out of range."""
    return get_latest_results(results).filter(sentiment.is_valid_score(col("score")))


def join_results_to_posts(results: DataFrame, posts: DataFrame) -> DataFrame:
    """Join valid results to the latest crawl of each post. Both sides are shuffled once, by id."""
    return get_valid_results(results).join(get_latest_crawls(posts).hint("merge"), "id")


def deduplicate_entities(results: DataFrame, *fields: str) -> DataFrame:
    """Deduplicate ``entity`` by name, keeping the last occurrence, and prune it to ``fields`` before any shuffle."""
    return results.withColumn("entity", entities.entries(col("entity"), *fields))


def explode_entities(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per entity with ``columns``, ``entity_name`` and the entity's fields."""
    return (
        df.select(*columns, inline("entity"))
        .withColumnRenamed("name", "entity_name")
        .drop("position")
    )


def explode_entities_with_position(results: DataFrame, *columns: str) -> DataFrame:
    """Flatten to one row per entity with a 1-based ``place``. A result without entities gets one row with place 0."""
    element = col("element")
    exploded = results.select("*", posexplode_outer("entity").alias("index", "element"))
    return exploded.select(
        *columns,
        "id",
        "score",
        "magnitude",
        coalesce(col("index") + 1, lit(0)).alias("place"),
        element["name"].alias("entity_name"),
        element["salience"].alias("salience"),
        element["magnitude"].alias("entity_magnitude"),
        element["score"].alias("entity_score"),
        element["wikipedia"].alias("wikipedia"),
        element["mid"].alias("mid"),
    )


def fill_failures(
    df: DataFrame, is_failed: Column, sentinel: float = sentiment.FAILURE_SENTINEL
) -> DataFrame:
    """Set score and magnitude to ``sentinel`` for failed posts, so that they count as finished."""
    return df.withColumns(
        {
            name: when(is_failed, sentinel).otherwise(col(name))
            for name in ("score", "magnitude")
        }
    )
