"""Score document sentiment for the whole backlog with an external model, month by month."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from textpulse import schemas
from textpulse.operators.annotate import ANNOTATION, SCORED, RetryPolicy, annotate
from textpulse.operators.backlog import pending
from textpulse.operators.services import Service, ServiceModel
from textpulse.operators.staging import stage
from textpulse.plans.backlog.scoring import RUN_CAP, iter_backlog_batches, last_run_no
from textpulse.sources.results import ResultTable
from textpulse.sources.tables import Table, get_companion_path, is_catalog_table

log = logging.getLogger(__name__)

RUN_COLUMNS = {"shard": schemas.STRING, "run_no": schemas.INT}


def score_months(
    posts: DataFrame,
    service_factory: Callable[[], Service],
    target: str,
    months: Sequence[str] | None = None,
    run_size: int = RUN_CAP,
    attempts: int = 40,
    pause: float = 5.0,
    *,
    rejects: str | None = None,
    checkpoint: str | None = None,
    max_concurrent_calls: int | None = None,
    calls_per_task: int = 1,
) -> DataFrame:
    """Request document sentiment from a service for every unattempted post in ``months`` (default: all months).

    Shards are processed in name order, ``run_size`` ids at a time, with no language specified. Scored posts
    are appended to ``target``. Those that fail all ``attempts`` go to ``rejects`` instead, and are not retried.

    Each run's responses are saved to ``checkpoint`` before either table is written, so a restart produces the same
    tables and repeats only the in-flight calls. Rejects and checkpoint default to companion paths of the target.

    Returns the stored outcomes of all runs so far: ``id``, ``shard``, ``run_no``, ``outcome``, ``attempts``, and the
    ``score`` and ``magnitude`` of scored posts.
    """
    spark = posts.sparkSession
    retry_policy = RetryPolicy(attempts, pause)
    if is_catalog_table(target) and not checkpoint:
        raise ValueError("Runs into a catalog table need a checkpoint folder.")
    runs = _Runs(
        spark,
        target,
        rejects or get_companion_path(target, "rejects"),
        checkpoint or get_companion_path(target, "answers"),
    )
    runs.complete_interrupted()
    selected_posts_df = (
        posts if months is None else posts.filter(col("shard").isin(list(months)))
    )
    concurrency = (
        spark.sparkContext.defaultParallelism
        if max_concurrent_calls is None
        else max_concurrent_calls
    )

    def make_model() -> ServiceModel:
        return ServiceModel(service_factory(), language=None, entities=False)

    for batch_df in iter_backlog_batches(
        selected_posts_df, runs.results, run_size, runs.tried_ids()
    ):
        runs.add(
            annotate(batch_df, make_model, retry_policy, concurrency, calls_per_task)
        )
    return runs.outcomes()


class _Runs:
    """Checkpoint each run's responses and load them into the result and rejects tables."""

    def __init__(self, spark: SparkSession, target: str, rejects: str, checkpoint: str):
        self.results = ResultTable(spark, target, attempts=schemas.INT, **RUN_COLUMNS)
        self._rejected = Table(
            spark, rejects, schemas.record(schemas.REJECTED_POST, **RUN_COLUMNS)
        )
        self._checkpoint = checkpoint
        self._last = max(last_run_no(self.results), last_run_no(self._rejected))

    def tried_ids(self) -> DataFrame:
        """Return the ids of posts that need no further model calls."""
        return self.results.settled_ids().union(self._rejected.read().select("id"))

    def complete_interrupted(self) -> None:
        """Recover from checkpoints: the last run may have written only one table, and the next run neither."""
        for run_no in (self._last, self._last + 1):
            if (
                checkpoint_table := self._answers(run_no)
            ).exists() and not checkpoint_table.read().isEmpty():
                self._store(
                    stage(pending(checkpoint_table.read(), self.tried_ids())), run_no
                )

    def add(self, annotations: DataFrame) -> None:
        """Execute the next run's calls and store their outcomes. An empty run does not consume a run number."""
        run_no = self._last + 1
        checkpoint_table = self._answers(run_no)
        if checkpoint_table.append(annotations.withColumn("run_no", lit(run_no))):
            self._store(checkpoint_table.read(), run_no)

    def outcomes(self) -> DataFrame:
        """Return the union of the results and rejects written by the runs."""
        common_cols = ["id", *RUN_COLUMNS]
        scored_df = self.results.read().select(
            *common_cols, lit(SCORED).alias("outcome"), "attempts", "score", "magnitude"
        )
        failed_df = self._rejected.read().select(
            *common_cols, col("reason").alias("outcome"), "attempts"
        )
        return scored_df.unionByName(failed_df, allowMissingColumns=True).dropna(
            subset=["run_no", "attempts"]
        )

    def _answers(self, run_no: int) -> Table:
        return Table(
            self.results.spark,
            f"{self._checkpoint}/{run_no}",
            schemas.record(ANNOTATION, **RUN_COLUMNS),
        )

    def _store(self, outcomes: DataFrame, run_no: int) -> None:
        is_scored = col("outcome") == SCORED
        result_count = self.results.append(outcomes.filter(is_scored))
        reject_count = self._rejected.append(
            outcomes.filter(~is_scored).withColumnRenamed("outcome", "reason")
        )
        self._last = run_no
        log.info(
            "Run %d stored %d results and %d rejects",
            run_no,
            result_count,
            reject_count,
        )
