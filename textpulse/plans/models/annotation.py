"""Annotate posts with a custom model or hosted service, writing to a result table and a rejects table."""

from __future__ import annotations

import logging
from collections.abc import Callable
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from textpulse import schemas
from textpulse.functions.entities import empty_entities
from textpulse.operators.annotate import (
    ANNOTATION,
    SCORED,
    Model,
    RetryPolicy,
    annotate,
)
from textpulse.operators.backlog import in_runs, pending, select_batch_by_id
from textpulse.operators.latest import get_latest_crawls
from textpulse.operators.results import fill_failures
from textpulse.operators.staging import stage
from textpulse.operators.tokens import documents
from textpulse.plans.backlog.scoring import RUN_CAP
from textpulse.sources.hosted import HostedModel
from textpulse.sources.posts import read_month
from textpulse.sources.results import ResultTable
from textpulse.sources.tables import Table

log = logging.getLogger(__name__)

POSTS_PER_RUN = 1_000_000


def annotate_posts(
    posts: DataFrame,
    model_factory: Callable[[], Model],
    target: str,
    rejects: str,
    *,
    attempts: int = 40,
    pause: float = 5.0,
    backoff: float = 1.0,
    max_concurrent_calls: int | None = None,
    calls_per_task: int = 1,
    mark_failures: bool = False,
    entities: bool = True,
    cap: int | None = None,
    posts_per_run: int = POSTS_PER_RUN,
) -> DataFrame:
    """Apply a model to the ``posts`` (one row per id) that are not yet in the target. Returns all outcomes.

    Each run's responses are staged once and written to both tables before the next run starts, so a restart
    repeats the calls of at most one run. With ``mark_failures``, a rejected post is also written to the target
    with the failure sentinel and is not retried later. Repeated failures do not create duplicate rejects.

    ``cap`` limits the job to that many pending ids, lowest first. If ``entities`` is false, only document
    sentiment is stored.
    """
    retry_policy = RetryPolicy(attempts, pause, backoff)
    results_table = ResultTable(posts.sparkSession, target)
    rejects_table = Table(posts.sparkSession, rejects, schemas.REJECTED_POST)
    existing_rejects_df = rejects_table.read()
    is_failed = col("outcome") != SCORED

    def annotate_and_write(docs: DataFrame) -> DataFrame:
        outcomes_df = stage(
            annotate(
                docs, model_factory, retry_policy, max_concurrent_calls, calls_per_task
            )
        )
        new_failures_df = pending(outcomes_df.filter(is_failed), existing_rejects_df)
        reject_count = rejects_table.append(
            new_failures_df.withColumnRenamed("outcome", "reason")
        )
        results_df = (
            fill_failures(outcomes_df, is_failed)
            if mark_failures
            else outcomes_df.filter(~is_failed)
        )
        result_count = results_table.append(
            results_df
            if entities
            else results_df.withColumn("entity", empty_entities())
        )
        log.info(
            "Wrote %d results to %s and %d rejects to %s",
            result_count,
            target,
            reject_count,
            rejects,
        )
        return outcomes_df

    pending_df = documents(pending(posts, results_table.settled_ids()), "id")
    if cap is not None:
        pending_df = select_batch_by_id(pending_df, cap)
    if (
        cap is not None and cap <= posts_per_run
    ) or pending_df.count() <= posts_per_run:
        return annotate_and_write(pending_df)
    staged_files = [
        file
        for batch_df in in_runs(pending_df, posts_per_run)
        for file in annotate_and_write(batch_df).inputFiles()
    ]
    return posts.sparkSession.read.schema(ANNOTATION).parquet(
        *map(unquote, staged_files)
    )


def annotate_month(
    posts: DataFrame,
    model_factory: Callable[[], Model],
    month: str,
    target: str,
    rejects: str,
    cap: int = RUN_CAP,
    **options: Any,
) -> DataFrame:
    """Score document sentiment for a month's first ``cap`` pending posts, passing ``options`` to ``annotate_posts``.

    For a hosted service, use ``HostedModel(endpoint, language=None, entities=False)`` to make one call per post.
    """
    month_posts_df = get_latest_crawls(read_month(posts, month))
    return annotate_posts(
        month_posts_df,
        model_factory,
        target,
        rejects,
        entities=False,
        cap=cap,
        **options,
    )


def enrich_with_service(
    posts: DataFrame,
    service: HostedModel,
    target: str,
    rejects: str,
    max_concurrent_calls: int = 64,
    calls_per_task: int = 8,
    **retry_options: float,
) -> DataFrame:
    """Run ``annotate_posts`` with a hosted language service, staying within its concurrency quota."""
    return annotate_posts(
        posts,
        lambda: service,
        target,
        rejects,
        max_concurrent_calls=max_concurrent_calls,
        calls_per_task=calls_per_task,
        **retry_options,
    )
