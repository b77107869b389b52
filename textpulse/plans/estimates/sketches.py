"""Estimate distinct authors per entity and quantiles per community using fixed-size sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    xxhash64,
)

from textpulse import schemas
from textpulse.functions import arrays, entities, sentiment
from textpulse.operators.results import ALL, DELETED_AUTHOR, join_results_to_posts
from textpulse.sources.dataset import Dataset
from textpulse.sources.tables import Table

# 2**13 registers give a standard error of about 1.2%, in at most 8 KB.
REGISTER_BITS = 13
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000
PERCENTS = (10, 50, 90, 99)

REACH_SUMMARY_SCHEMA = schemas.record(
    entity_name=schemas.STRING,
    shard=schemas.STRING,
    posts=schemas.LONG,
    sketch=schemas.BINARY,
)


def write_reach_summaries(
    results: DataFrame, posts: DataFrame, target: str
) -> DataFrame:
    """Write the post count and a HyperLogLog sketch of authors for each entity and shard."""
    with_entity_names = results.withColumn(
        "names", entities.distinct_values(col("entity"), "name")
    )
    with_author = join_results_to_posts(with_entity_names, posts).filter(
        col("author") != DELETED_AUTHOR
    )
    table = Table(
        results.sparkSession, target, REACH_SUMMARY_SCHEMA, partition_by="shard"
    )
    table.replace(
        with_author.select(
            "shard",
            xxhash64("author").alias("author"),
            explode("names").alias("entity_name"),
        )
        .groupBy("entity_name", "shard")
        .agg(
            count("*").alias("posts"),
            hll_sketch_agg("author", REGISTER_BITS).alias("sketch"),
        )
    )
    return table.read()


def reach(summaries: DataFrame) -> DataFrame:
    """Return each entity's post count and estimated distinct authors across the months in ``summaries``."""
    author_count = hll_sketch_estimate(hll_union_agg("sketch"))
    return summaries.groupBy("entity_name").agg(
        F.sum("posts").alias("posts"), author_count.alias("authors")
    )


def sentiment_quantiles(
    scored_posts: DataFrame, percentiles: Sequence[int] = PERCENTS
) -> DataFrame:
    """Return approximate score and magnitude percentiles, with one row per community, measure and percentile."""

    def estimate_quantiles(measure: str) -> Column:
        values = percentile_approx(
            measure, [pct / 100 for pct in percentiles], QUANTILE_ACCURACY
        )
        return arrays.struct(
            measure=lit(measure),
            estimates=map_from_arrays(lit(list(percentiles)), values),
        )

    return (
        scored_posts.filter(
            col("community").isNotNull() & sentiment.is_finite(col("magnitude"))
        )
        .groupBy("community")
        .agg(
            count("*").alias("posts"),
            array(estimate_quantiles("score"), estimate_quantiles("magnitude")).alias(
                "measures"
            ),
        )
        .select("community", "posts", inline("measures"))
        .select(
            "community",
            "measure",
            "posts",
            explode("estimates").alias("pct", "estimate"),
        )
        .select("community", "measure", "pct", "posts", "estimate")
    )


def approx_entity_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct authors mentioning each entity, per month and overall.

    Returns one row per entity name and ``shard``, plus an ``(all)`` rollup row per name: the exact number of
    ``posts`` by known authors, and the number of ``authors`` to within a few percent.
    """
    data = Dataset(spark, data_dir)
    summaries = write_reach_summaries(
        data["scored_posts"], data["posts"], data.output("reach")
    )
    monthly = summaries.select(
        "entity_name", "shard", "posts", hll_sketch_estimate("sketch").alias("authors")
    )
    return monthly.unionByName(reach(summaries).withColumn("shard", lit(ALL)))


def approx_sentiment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate score and magnitude percentiles for setting per-community thresholds.

    Returns one row per ``community``, ``measure`` and ``pct`` (10, 50, 90 and 99): the number of ``posts`` and
    the ``estimate``, an observed value with a relative rank error of at most 0.1%.
    """
    data = Dataset(spark, data_dir)
    return sentiment_quantiles(
        join_results_to_posts(data["scored_posts"], data["posts"])
    )
