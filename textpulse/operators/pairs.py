"""Entity co-occurrence counts.

Pairs are generated within each result's entity list, never across the results of an entity, so the cost
of a frequent entity is linear in its mentions. Identical lists are expanded once, and long lists are split
into tiles that are distributed across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    inline,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from textpulse.operators.joins import salted_join
from textpulse.session import shuffle_partitions

TILE_SIZE = 64


def generate_item_pairs(item_lists: DataFrame, tile_size: int = TILE_SIZE) -> DataFrame:
    """Return ``(a, b, copies)`` for every pair in each distinct sorted ``items`` array, with ``a`` before ``b``."""

    def slice_tile(index_col: str) -> Column:
        return F.slice("items", col(index_col) * tile_size + 1, tile_size)

    last_tile = floor((size("items") - 1) / tile_size).cast("int")
    tiles = (
        item_lists.filter(size("items") > 1)
        .groupBy("items")
        .agg(count("*").alias("copies"))
        .withColumn("left_no", explode(sequence(lit(0), last_tile)))
        .withColumn("right_no", explode(sequence("left_no", last_tile)))
        .select(
            "copies",
            slice_tile("left_no").alias("left"),
            when(col("right_no") > col("left_no"), slice_tile("right_no")).alias(
                "right"
            ),
        )
        .repartition(shuffle_partitions(item_lists.sparkSession))
    )
    right_items = coalesce("right", F.slice("left", col("index") + 2, tile_size))
    exploded = tiles.select("*", posexplode("left").alias("index", "a"))
    return exploded.select("a", explode(right_items).alias("b"), "copies")


def drop_infrequent_names(item_lists: DataFrame, min_support: int) -> DataFrame:
    """Drop names that occur in fewer than ``min_support`` lists from ``(id, items)``, and sort the remaining items.

    A pair's support cannot exceed that of either name, so no pair that meets the threshold is lost. Each
    remaining item gains a ``holders`` field with its support count.
    """
    exploded = item_lists.select("id", inline("items"))
    frequent_names = (
        exploded.groupBy("name")
        .agg(count("*").alias("holders"))
        .filter(col("holders") >= min_support)
    )
    item = struct(
        "name",
        "holders",
        *[field for field in exploded.columns if field not in ("id", "name")],
    )
    frequent_items = salted_join(exploded, frequent_names, "name", "id")
    return frequent_items.groupBy("id").agg(
        sort_array(collect_list(item)).alias("items")
    )


def cooccurrence_graph(item_lists: DataFrame) -> DataFrame:
    """Build edges ``(src, dst, weight)`` in both directions, weighted by the number of arrays containing both names."""
    edges = generate_item_pairs(
        item_lists.select(sort_array("items").alias("items"))
    ).groupBy("a", "b")
    directions = array(
        *[
            struct(col(src).alias("src"), col(dst).alias("dst"))
            for src, dst in ("ab", "ba")
        ]
    )
    return edges.agg(F.sum("copies").alias("weight")).select(
        inline(directions), "weight"
    )
