"""Convert an external model's call log into results and rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from textpulse import schemas
from textpulse.functions import arrays, entities
from textpulse.operators.joins import prefilter_by_keys
from textpulse.operators.latest import get_latest_results
from textpulse.operators.model_calls import (
    DOCUMENT,
    MAX_ATTEMPTS,
    aggregate_calls_by_post,
)
from textpulse.operators.results import explode_entities_with_position, fill_failures
from textpulse.operators.staging import stage
from textpulse.operators.tokens import post_documents
from textpulse.sources.dataset import Dataset
from textpulse.sources.results import ResultTable
from textpulse.sources.tables import Table

FAILED_POST_SCHEMA = schemas.record(
    id=schemas.STRING,
    reason=schemas.STRING,
    attempts=schemas.INT,
    last_error=schemas.STRING,
    payload=schemas.STRING,
)


def get_successful_results(calls: DataFrame) -> DataFrame:
    """Return a result row for each post whose document and entity analysis both succeeded."""
    return (
        aggregate_calls_by_post(calls).filter("answered").select(*schemas.RESULT.names)
    )


def get_failed_posts(calls: DataFrame) -> DataFrame:
    """Return posts that were not fully analysed, with the ``reason``, highest attempt number and last error."""
    reason = (
        when(col("unsupported"), "unsupported_language")
        .when(col("attempts") >= MAX_ATTEMPTS, "retries_exhausted")
        .when(col("had_error"), "failed")
        .otherwise("incomplete")
    )
    return (
        aggregate_calls_by_post(calls)
        .filter(~col("answered"))
        .select("id", reason.alias("reason"), "attempts", "last_error")
    )


def load_model_responses(calls: DataFrame, target: str, rejects: str) -> None:
    """Append fully analysed posts to ``target`` and the rest to ``rejects``."""
    ResultTable(calls.sparkSession, target).append(get_successful_results(calls))
    Table(calls.sparkSession, rejects, FAILED_POST_SCHEMA).append(
        get_failed_posts(calls)
    )


def write_failures(calls: DataFrame, posts: DataFrame, rejects: str) -> DataFrame:
    """Overwrite ``rejects`` with the failed posts and their payloads for retrying. Returns the written rows."""
    table = Table(calls.sparkSession, rejects, FAILED_POST_SCHEMA)
    failures_df = stage(get_failed_posts(calls))
    payloads_df = post_documents(
        prefilter_by_keys(posts, failures_df, "id")
    ).withColumnRenamed("body", "payload")
    table.replace(failures_df.join(payloads_df, "id", "left"))
    return table.read()


def load_sentiment_marking_failures(calls: DataFrame, target: str) -> DataFrame:
    """Append the sentiment, or the failure sentinel, for every post whose document analysis was attempted.

    Returns the appended rows, which are stored with a ``failed`` flag.
    """
    attempted_df = aggregate_calls_by_post(
        calls.filter(col("analysis") == DOCUMENT)
    ).withColumn("failed", ~col("has_sentiment"))
    table = ResultTable(calls.sparkSession, target, failed=schemas.BOOLEAN)
    is_new = table.newer_than_now()
    table.append(
        fill_failures(attempted_df, col("failed")).withColumn(
            "entity", entities.empty_entities()
        )
    )
    return table.read().filter(is_new)


def merge_answers(calls: DataFrame, target: str) -> DataFrame:
    """Upsert successful results into ``target`` by id. Returns the updated table with each row's ``outcome``.

    Results identical to the stored ones are skipped, and only files that contain a changed post are rewritten.
    """
    table = ResultTable(calls.sparkSession, target)
    values = struct("score", "magnitude", "entity")
    existing_df = get_latest_results(table.read()).select("id", values.alias("stored"))
    outcome = when(col("stored").isNull(), "inserted").otherwise("updated")
    comparison_df = get_successful_results(calls).join(existing_df, "id", "left")
    incoming_df = stage(
        comparison_df.withColumns(
            {"same": values.eqNullSafe(col("stored")), "outcome": outcome}
        ).drop("stored")
    )
    table.upsert(incoming_df.filter(~col("same")))
    return (
        table.read()
        .join(incoming_df.select("id", "outcome"), "id", "left")
        .fillna({"outcome": "kept"})
    )


def results_from_model_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the logged responses into a new result table, and return it exploded by entity.

    Both analyses must have succeeded for a post, and the latest response for each is used. Other posts are
    recorded in a separate table. Returns rows like ``enrich_posts_batch``, with entities in the model's
    order.
    """
    data = Dataset(spark, data_dir)
    target = data.output("results")
    load_model_responses(data["model_calls"], target, data.output("unanswered"))
    return explode_entities_with_position(ResultTable(spark, target).read())


def model_failure_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the posts that the model never fully analysed, with the reason and the payload to retry.

    Returns the rejects table, one row per post: the ``reason``, which is ``unsupported_language``,
    ``retries_exhausted``, ``failed`` or ``incomplete``, its ``attempts``, its ``last_error``, and its body as
    ``payload``, which is null if the post is not in the archive.
    """
    data = Dataset(spark, data_dir)
    return write_failures(data["model_calls"], data["posts"], data.output("rejects"))


def fill_failed_with_sentinel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store document sentiment for every attempted post, marking failures so that later runs skip them.

    Returns one row per post: the ``score`` and ``magnitude`` of its latest successful document response, or 9999
    for both if every call ``failed``.
    """
    data = Dataset(spark, data_dir)
    results_df = load_sentiment_marking_failures(
        data["model_calls"], data.output("results")
    )
    return results_df.select("id", "score", "magnitude", "failed")


def upsert_model_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the logged responses into a table of each post's latest result, and report each post's outcome.

    Returns the whole table, one row per post: its ``outcome``, which is ``updated``, ``inserted`` or ``kept``,
    and its ``score``, ``magnitude`` and number of ``entities``.
    """
    data = Dataset(spark, data_dir)
    target = data.output("results")
    ResultTable(spark, target).replace(get_latest_results(data["scored_posts"]))
    merged_df = merge_answers(data["model_calls"], target)
    return merged_df.select(
        "id",
        "outcome",
        "score",
        "magnitude",
        arrays.length("entity.score").alias("entities"),
    )
