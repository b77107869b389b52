"""Helpers for materializing intermediate results and balancing partitions."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if

from textpulse.session import new_run_folder

SMALL_INPUT_BYTES_PER_CORE = 4 << 20
# Bytes of uncompressed text that one task can hold once exploded to one row per word.
PARTITION_BYTES = 4 << 20
# For jobs with many staged steps: delete shuffle files as each step ends instead of waiting for garbage collection.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def stage(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet in shared storage and read it back.

    The staged table survives executor loss, truncates the lineage, and gives the planner accurate size statistics.
    """
    path = new_run_folder(rows.sparkSession, "stage")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def stage_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Stage a DataFrame and return it with the aggregate metrics observed during the write."""
    observation = Observation()
    staged = stage(
        rows.observe(
            observation, *[expr.alias(name) for name, expr in aggregates.items()]
        )
    )
    return staged, observation.get


class BlockStage:
    """Stages multi-megabyte rows, one per file, so that no reader or writer buffers several at once.

    Each table replaces the previous one, so disk usage does not grow with the number of iterations.
    """

    def __init__(self) -> None:
        self._written: str | None = None

    def store(
        self, rows: DataFrame, **aggregates: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Stage a DataFrame like ``stage_with_metrics``, then delete the previous call's output."""
        spark = rows.sparkSession
        observation = Observation()
        path = new_run_folder(spark, "blocks")
        metric_exprs = [
            expr.alias(name)
            for name, expr in {"count": count("*"), **aggregates}.items()
        ]
        rows.observe(observation, *metric_exprs).write.option(
            "maxRecordsPerFile", 1
        ).parquet(path)
        if self._written:
            previous_path = spark._jvm.org.apache.hadoop.fs.Path(self._written)
            previous_path.getFileSystem(
                spark._jsparkSession.sessionState().newHadoopConf()
            ).delete(previous_path, True)
        self._written = path
        return spark.read.schema(rows.schema).parquet(path), observation.get


def observe_condition(
    rows: DataFrame, condition: Column
) -> tuple[DataFrame, Callable[[], bool]]:
    """Return the observed DataFrame and a function that reports whether any row may have matched ``condition``.

    Call the function only after an action has consumed all rows.
    """
    observation = Observation()

    def may_have_matches() -> bool:
        # Spark reports no metrics if it optimizes the observed node out of a plan with an empty result.
        return not observation._jo.getRow().length() or observation.get["met"] > 0

    return rows.observe(observation, count_if(condition).alias("met")), may_have_matches


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def with_constants(rows: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add literal columns whose values change between runs, such as a timestamp.

    Spark inlines literals in generated code, so upstream operators would be recompiled and warmed up for every
    run and micro-batch. An observation acts as a whole-stage codegen boundary, letting their code be reused.
    """
    return rows.observe(f"rows_{uuid.uuid4().hex}", count("*")).withColumns(
        dict(columns)
    )


def input_bytes(rows: DataFrame) -> int:
    """Return the total size of a DataFrame's source files and cached tables, without triggering a job."""
    leaves = rows._jdf.queryExecution().withCachedData().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def stage_with_partition_count(rows: DataFrame, size: Column) -> tuple[DataFrame, int]:
    """Stage a DataFrame and return it with a partition count that bounds the total text ``size`` per partition.

    Spark sizes tasks by compressed input bytes, which are a poor predictor of the number of rows produced.
    """
    staged, metrics = stage_with_metrics(rows, size=F.sum(size))
    num_partitions = math.ceil((metrics["size"] or 0) / PARTITION_BYTES)
    return staged, max(
        num_partitions, rows.sparkSession.sparkContext.defaultParallelism
    )


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work.

    Spark reads a few megabytes in a single task. A large input has enough splits and is left unshuffled.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(cores)
        if input_bytes(rows) < cores * SMALL_INPUT_BYTES_PER_CORE
        else rows
    )
