"""Remove superseded results and results for deleted posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, struct

from textpulse import schemas
from textpulse.functions import arrays, entities, sentiment
from textpulse.operators.latest import get_latest_records, get_latest_crawls
from textpulse.operators.staging import stage
from textpulse.sources.dataset import Dataset
from textpulse.sources.results import ResultTable, get_purged_ids_path
from textpulse.sources.tables import Table

# Placeholders the site shows for text deleted by its author or removed by a moderator.
DELETED_TEXT_MARKERS = ("[deleted]", "[removed]")


def compact(spark: SparkSession, target: str, quarantine: str) -> DataFrame:
    """Deduplicate results to one row per post, keeping the latest row with a valid score.

    A post with no valid score keeps its latest row, so it does not become pending again. Rows with a null id
    move to ``quarantine``. Returns the compacted table with each id's count of ``dropped`` rows.
    """
    table = ResultTable(spark, target)
    has_id = col("id").isNotNull()
    dropped_counts_df = stage(
        table.read().groupBy("id").agg((count("*") - 1).alias("dropped"))
    )

    def quarantine_and_deduplicate(df: DataFrame) -> DataFrame:
        quarantine_table = ResultTable(spark, quarantine)
        quarantine_table.append(
            df.filter(~has_id).join(quarantine_table.read(), "insert_id", "left_anti")
        )
        deduplicated_df = get_latest_records(
            df.filter(has_id),
            "id",
            struct(sentiment.is_valid_score(col("score")), "insert_id"),
        )
        return deduplicated_df.withColumn(
            "entity", coalesce("entity", entities.empty_entities())
        )

    table.rewrite(quarantine_and_deduplicate)
    return table.read().join(dropped_counts_df, "id")


def purge_deleted_post_results(posts: DataFrame, target: str) -> None:
    """Purge the results of deleted and removed posts from ``target``, and record their ids in a companion table.

    Backlog jobs skip the recorded ids. Only files that contain a purged row are rewritten, and the old files
    remain outside the table until retention removes its ``unused_folders``.
    """
    spark = posts.sparkSession
    flagged_df = get_latest_crawls(
        posts.withColumn("gone", col("selftext").isin(*DELETED_TEXT_MARKERS))
    )
    deleted_ids_df = stage(flagged_df.filter("gone").select("id"))
    purged_ids_table = Table(spark, get_purged_ids_path(target), schemas.POST_ID)
    if (
        not deleted_ids_df.union(purged_ids_table.read())
        .groupBy("id")
        .count()
        .filter("count = 1")
        .isEmpty()
    ):
        purged_ids_table.replace(deleted_ids_df)
    ResultTable(spark, target).delete(deleted_ids_df)


def compact_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a copy of the results and report the retained rows.

    Returns one row per post: the retained row's ``insert_id``, ``score``, ``magnitude`` and number of ``entities``,
    and how many other rows were ``dropped``. No post becomes pending again.
    """
    data = Dataset(spark, data_dir)
    return compact(spark, data.copy_of_results(), data.output("quarantine")).select(
        "id",
        "insert_id",
        "score",
        "magnitude",
        arrays.length("entity.score").alias("entities"),
        "dropped",
    )


def purge_deleted_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge deleted posts from a copy of the results and report the remaining rows.

    A post counts as deleted if the text of its latest crawl is ``[deleted]`` or ``[removed]``. Returns the
    ``insert_id``, ``id``, ``score`` and ``magnitude`` of all remaining rows, including those that match no post.
    """
    data = Dataset(spark, data_dir)
    target = data.copy_of_results()
    purge_deleted_post_results(data["posts"], target)
    return (
        ResultTable(spark, target)
        .read()
        .select("insert_id", "id", "score", "magnitude")
    )
