"""Backfill missing article links and knowledge-base ids on stored entities."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    greatest,
    lit,
    lower,
    map_from_entries,
    posexplode,
    struct,
    transform,
    when,
)

from textpulse.functions import arrays
from textpulse.functions.entities import LINK_KEYS, extract_entity_links
from textpulse.operators.joins import LookupTable
from textpulse.operators.staging import stage
from textpulse.sources.dataset import Dataset
from textpulse.sources.results import ResultTable


def find_new_links(
    results: DataFrame, aliases: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return ``(insert_id, place, entity_name, wikipedia, mid)`` for entities the catalog can add a link to.

    Entities are looked up by lowercase name. If an existing link conflicts with the catalog, the entity is
    treated as a different one with the same name and skipped.
    """
    links = arrays.struct(**extract_entity_links(col("metadata"))).alias("listed")
    link_lookup = LookupTable(
        aliases.join(catalog, "entity_name").select("phrase", links), "phrase"
    )
    element = col("element")
    catalog_links = col("listed")
    exploded_df = results.select(
        "insert_id", posexplode("entity").alias("index", "element")
    )
    has_new_link = greatest(
        *[
            element[link].isNull() & catalog_links[link].isNotNull()
            for link in LINK_KEYS
        ]
    )
    has_conflict = greatest(
        lit(False), *[element[link] != catalog_links[link] for link in LINK_KEYS]
    )
    return (
        link_lookup.join(
            exploded_df.withColumn("phrase", lower(element["name"])), "inner"
        )
        .filter(has_new_link & ~has_conflict)
        .select(
            "insert_id",
            (col("index") + 1).alias("place"),
            element["name"].alias("entity_name"),
            *[
                coalesce(element[link], catalog_links[link]).alias(link)
                for link in LINK_KEYS
            ],
        )
    )


def relink(aliases: DataFrame, catalog: DataFrame, target: str) -> DataFrame:
    """Backfill ``target`` with the links from ``find_new_links`` and return them. Other values are unchanged."""
    table = ResultTable(aliases.sparkSession, target)
    new_links_df = stage(find_new_links(table.read(), aliases, catalog))
    links_by_position = map_from_entries(
        collect_list(struct("place", struct(*LINK_KEYS)))
    )
    patches_df = new_links_df.groupBy("insert_id").agg(links_by_position.alias("patch"))

    def fill_missing_links(element: Column, index: Column) -> Column:
        for link in LINK_KEYS:
            element = element.withField(
                link, coalesce(element[link], col("patch")[index + 1][link])
            )
        return element

    entity = when(col("patch").isNull(), col("entity")).otherwise(
        transform("entity", fill_missing_links)
    )
    table.rewrite(
        lambda df: df.join(patches_df, "insert_id", "left").withColumn("entity", entity)
    )
    return new_links_df


def relink_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing links in a copy of the results from the current catalog, and list the updated entities.

    Existing links are never overwritten. Returns one row per updated entity: its result's ``insert_id``, its
    1-based position (``place``), its name, and both links after the update.
    """
    data = Dataset(spark, data_dir)
    return relink(
        data["entity_aliases"], data["entity_catalog"], data.copy_of_results()
    )
