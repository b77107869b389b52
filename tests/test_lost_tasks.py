"""Tests that retrying a partially completed task does not affect tables, topics or counts."""

from __future__ import annotations

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import count, count_distinct

from textpulse.operators import messages
from textpulse.operators.staging import stage_with_metrics
from textpulse.session import settings_applied
from textpulse.sources.results import ResultTable
from textpulse.sources.topics import FolderTopic

NUM_POSTS = 4_000
NUM_TASKS = 2


@pytest.fixture
def dying_posts(spark, tmp_path):
    """Yield a posts DataFrame whose tasks fail on their first attempt after emitting some rows."""
    failure_marker_dir = tmp_path / "deaths"
    failure_marker_dir.mkdir()

    def fail_first_attempt(batches):
        task_context = TaskContext.get()
        for batch_index, batch in enumerate(batches):
            if batch_index == 10 and task_context.attemptNumber() == 0:
                failure_marker_dir.joinpath(str(task_context.partitionId())).touch()
                raise ConnectionError("executor lost")
            yield batch

    posts_df = spark.range(NUM_POSTS, numPartitions=NUM_TASKS).selectExpr(
        "string(id)", "'good' AS title", "'' AS selftext"
    )
    with settings_applied(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}
    ):
        yield posts_df.mapInArrow(fail_first_attempt, posts_df.schema)
    assert len(list(failure_marker_dir.iterdir())) == NUM_TASKS


def assert_exactly_once(df, *columns):
    assert tuple(df.agg(count("*"), *map(count_distinct, columns)).first()) == (
        NUM_POSTS,
    ) * (1 + len(columns))


def test_results_are_written_exactly_once_with_unique_insert_ids(
    spark, path, dying_posts
):
    results = ResultTable(spark, path("results"))
    assert results.append(dying_posts) == NUM_POSTS
    assert_exactly_once(results.read(), "id", "insert_id")
    assert results.read().filter(results.newer_than_now()).isEmpty()


def test_messages_are_published_and_counted_exactly_once(spark, path, dying_posts):
    topic = FolderTopic(spark, path("topic"))
    assert topic.publish(dying_posts) == NUM_POSTS
    assert_exactly_once(messages.decode(topic.read()), "id", "message_id")


def test_staging_metrics_count_rows_exactly_once(dying_posts):
    staged_df, metrics = stage_with_metrics(dying_posts, posts=count("*"))
    assert metrics == {"posts": NUM_POSTS}
    assert_exactly_once(staged_df, "id")
