"""Reuse existing results for pending posts with identical text to avoid paying for duplicate model calls."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, isnull, unix_seconds, when

from textpulse import schemas
from textpulse.functions import arrays, entities, sentiment, text
from textpulse.operators.joins import salted_join
from textpulse.operators.latest import get_latest_crawls, get_latest_results
from textpulse.operators.staging import stage
from textpulse.sources.dataset import Dataset
from textpulse.sources.results import ResultTable

log = logging.getLogger(__name__)


def find_reusable_results(posts: DataFrame, results: DataFrame) -> DataFrame:
    """Return a result for each pending post whose text was already analysed, with the source id in ``copied_from``.

    A post's latest result is reusable if it has a valid score and was written at or after the latest crawl, so
    that it matches the current text. If several posts qualify, the newest result is used. Texts are compared by
    SHA-256 digest to avoid shuffling them.
    """
    hashed_posts = get_latest_crawls(
        posts.withColumn("digest", text.digest(text.body()))
    )
    is_reusable = sentiment.is_valid_score(col("score")) & (
        col("retrieved_on") <= unix_seconds("loaded_at")
    )
    statuses = stage(
        hashed_posts.join(get_latest_results(results), "id", "left").select(
            "id",
            "digest",
            isnull("insert_id").alias("pending"),
            when(is_reusable, col("insert_id")).alias("lent"),
        )
    )
    by_digest = statuses.groupBy("digest").agg(
        F.max("lent").alias("insert_id"), bool_or("pending").alias("wanted")
    )
    source_results = stage(by_digest.filter("wanted AND insert_id IS NOT NULL")).join(
        results, "insert_id"
    )
    entity = coalesce("entity", entities.empty_entities()).alias("entity")
    reusable = source_results.select(
        "digest", col("id").alias("copied_from"), "score", "magnitude", entity
    )
    return salted_join(
        statuses.filter("pending").select("id", "digest"), reusable, "digest", "id"
    ).drop("digest")


def reuse_results(posts: DataFrame, target: str) -> DataFrame:
    """Append the output of ``find_reusable_results`` to ``target``, excluding purged posts. Returns the added rows."""
    table = ResultTable(posts.sparkSession, target, copied_from=schemas.STRING)
    is_new = table.newer_than_now()
    reusable = find_reusable_results(posts, table.read()).join(
        table.withdrawn_ids(), "id", "left_anti"
    )
    log.info("Reused %d results in %s", table.append(reusable), target)
    return table.read().filter(is_new)


def reuse_results_of_equal_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy results to pending posts whose exact text was already analysed under another id, such as bot posts.

    Works on a copy of the results. Returns one row per added post: its ``id``, the source post's id as
    ``copied_from``, and the copied ``score``, ``magnitude`` and number of ``entities``.
    """
    data = Dataset(spark, data_dir)
    reused = reuse_results(data["posts"], data.copy_of_results())
    return reused.select(
        "id",
        "copied_from",
        "score",
        "magnitude",
        arrays.length("entity.score").alias("entities"),
    )
