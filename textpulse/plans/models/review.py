"""Report the prediction drift and cost of an external model run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    avg,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    least,
    length,
    lit,
    size,
    try_divide,
    when,
)

from textpulse.functions import entities, sentiment, text
from textpulse.operators.language import UNDETERMINED
from textpulse.operators.latest import get_latest_crawls
from textpulse.operators.model_calls import ANALYSES, aggregate_calls_by_post, succeeded
from textpulse.operators.results import NO_COMMUNITY, get_valid_results
from textpulse.sources.dataset import Dataset

# Hosted models bill each successful call in units of this many characters of text, rounded up.
CHARACTERS_PER_UNIT = 1_000


def drift_by_language(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Measure drift per language between the responses in ``calls`` and the stored ``results`` for the same posts."""
    entity_names = entities.distinct_values(
        coalesce("entity", entities.empty_entities()), "name"
    )
    baseline_df = get_valid_results(results.withColumn("names", entity_names))
    responses_df = aggregate_calls_by_post(calls).filter(
        col("answered") & sentiment.is_valid_score(col("score"))
    )
    score_delta = col("score") - col("old_score")
    intersection_size, union_size = (
        F.sum(size(set_op("names", "old_names")))
        for set_op in (array_intersect, array_union)
    )
    return (
        responses_df.withColumn("names", entity_names)
        .join(
            baseline_df.selectExpr("id", "score AS old_score", "names AS old_names"),
            "id",
        )
        .groupBy(coalesce("lang", lit(UNDETERMINED)).alias("lang"))
        .agg(
            count("*").alias("posts"),
            avg(score_delta).alias("mean_shift"),
            avg(F.abs(score_delta)).alias("mean_abs_shift"),
            count_if(
                sentiment.leaning(col("score")) * sentiment.leaning(col("old_score"))
                < 0
            ).alias("reversed"),
            try_divide(intersection_size, union_size).alias("name_overlap"),
        )
    )


def spend_by_community(
    calls: DataFrame, posts: DataFrame, characters_per_unit: int = CHARACTERS_PER_UNIT
) -> DataFrame:
    """Aggregate successful calls, billed units and wasted units (those that produced no result) per community."""
    billed_calls_df = (
        calls.filter(succeeded())
        .selectExpr("post_id AS id", "call_id", "analysis")
        .distinct()
    )
    is_complete = least(
        *[bool_or(col("analysis") == analysis) for analysis in ANALYSES]
    )
    useful_calls = when(is_complete, len(ANALYSES)).otherwise(0)
    call_counts_df = billed_calls_df.groupBy("id").agg(
        count("*").alias("calls"), (count("*") - useful_calls).alias("wasted_calls")
    )
    priced_posts_df = get_latest_crawls(
        posts.withColumn("price", ceil(length(text.body()) / characters_per_unit))
    )
    return (
        call_counts_df.join(priced_posts_df, "id", "left")
        .fillna({"price": 1})
        .groupBy(coalesce("community", lit(NO_COMMUNITY)).alias("community"))
        .agg(
            count("*").alias("posts"),
            F.sum("calls").alias("paid_calls"),
            F.sum(col("calls") * col("price")).alias("units"),
            F.sum(col("wasted_calls") * col("price")).alias("wasted_units"),
        )
    )


def model_answer_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a newer model run with the stored results, to decide whether merging it would break trends.

    Covers posts with a valid score on both sides. Returns one row per ``lang`` detected by the new run:
    its ``posts``, the ``mean_shift`` and ``mean_abs_shift`` of their score, how many were ``reversed`` from
    clearly positive to clearly negative or vice versa, and ``name_overlap``, the share of entity names found by both.
    """
    data = Dataset(spark, data_dir)
    return drift_by_language(data["model_calls"], data["scored_posts"])


def model_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute the cost of successful external model calls to communities, and report how much was wasted.

    Returns one row per ``community``: its ``posts`` with a successful call, their ``paid_calls`` and the ``units`` of
    1,000 characters billed. ``wasted_units`` covers duplicate responses and posts where only one of the two analyses
    succeeded. Calls for posts missing from the archive are attributed to ``(none)``, at the minimum of one unit each.
    """
    data = Dataset(spark, data_dir)
    return spend_by_community(data["model_calls"], data["posts"])
