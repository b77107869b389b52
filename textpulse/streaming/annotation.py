"""Streaming jobs that annotate a topic's posts with a user-supplied model or a hosted service."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, get, lit, when
from pyspark.sql.streaming import StreamingQuery

from textpulse import schemas
from textpulse.operators import messages
from textpulse.operators.annotate import (
    ANNOTATION,
    SCORED,
    Model,
    RetryPolicy,
    annotate,
)
from textpulse.operators.services import Service, ServiceModel
from textpulse.sources.results import ResultTable
from textpulse.sources.tables import Batch, Table, conform_to_schema
from textpulse.streaming.runner import deduplicate_messages, start_stream

REJECTED = "refused"

ANNOTATED_MESSAGE = schemas.record(
    ANNOTATION, message_id=schemas.LONG, publish_time=schemas.TIMESTAMP
)
FAILED_MESSAGE = schemas.record(
    schemas.REJECTED_MESSAGE,
    id=schemas.STRING,
    error=schemas.STRING,
    attempts=schemas.INT,
)


def start_annotation(
    stream_df: DataFrame,
    model_factory: Callable[[], Model],
    target: str,
    rejects_path: str,
    checkpoint: str,
    interval: str | None = None,
    retry: RetryPolicy = RetryPolicy(),
    max_concurrent_calls: int | None = None,
    calls_per_task: int = 1,
) -> StreamingQuery:
    """Start a query that appends each message's annotation exactly once, with its ``message_id`` and ``attempts``.

    Messages that contain no post or fail annotation are written to ``rejects_path``. Each micro-batch's annotations
    are saved under the checkpoint before either table is written, so a restart avoids the cost of recomputing them.
    """
    spark = stream_df.sparkSession
    results_table = ResultTable(
        spark, target, message_id=schemas.LONG, attempts=schemas.INT
    )
    rejects_table = Table(spark, rejects_path, FAILED_MESSAGE)
    is_scored = col("outcome") == SCORED

    def write_batch(decoded_df: DataFrame, batch: Batch) -> None:
        staging = Table(
            spark, f"{checkpoint}/answers/{batch.number}", ANNOTATED_MESSAGE
        )
        if not staging.exists():
            docs_df = messages.message_documents(decoded_df)
            staging.append(
                annotate(
                    docs_df, model_factory, retry, max_concurrent_calls, calls_per_task
                )
            )
        results_table.append(staging.read().filter(is_scored), batch)
        failed_df = conform_to_schema(
            staging.read().filter(~is_scored).withColumnRenamed("outcome", "reason"),
            FAILED_MESSAGE,
        )
        rejects_table.append(
            conform_to_schema(messages.refused(decoded_df), FAILED_MESSAGE).union(
                failed_df
            ),
            batch,
        )

    return start_stream(
        messages.decode(deduplicate_messages(stream_df)),
        checkpoint,
        write_batch,
        interval,
    )


def start_service_enrichment(
    stream_df: DataFrame,
    service_factory: Callable[[], Service],
    target: str,
    rejects_path: str,
    checkpoint: str,
    interval: str | None = None,
    language: str | None = "en",
    retry: RetryPolicy = RetryPolicy(attempts=1),
    **limits: int,
) -> StreamingQuery:
    """Start a query that requests document and then entity sentiment from a service for each message.

    A message fails if either call fails. See ``start_annotation`` for the output tables and concurrency ``limits``.
    """

    def create_model() -> ServiceModel:
        return ServiceModel(service_factory(), language)

    return start_annotation(
        stream_df,
        create_model,
        target,
        rejects_path,
        checkpoint,
        interval,
        retry,
        **limits,
    )


def read_outcomes(spark: SparkSession, target: str, rejects_path: str) -> DataFrame:
    """Return one row per message in the results and rejects tables, with its ``outcome`` and any model output.

    Messages that contained no post have the outcome ``refused``. ``entities`` is the size of the stored entity array,
    and ``first_entity`` is the name of its first element.
    """
    results_df = ResultTable(
        spark, target, read_only=True, message_id=schemas.LONG
    ).read()
    scored_df = results_df.filter(col("message_id").isNotNull()).select(
        "message_id",
        "id",
        lit(SCORED).alias("outcome"),
        "score",
        "magnitude",
        array_size("entity").alias("entities"),
        get("entity", 0)["name"].alias("first_entity"),
    )
    outcome = (
        when(col("id").isNull(), REJECTED).otherwise(col("reason")).alias("outcome")
    )
    rejected_df = (
        Table(spark, rejects_path, FAILED_MESSAGE, read_only=True)
        .read()
        .select("message_id", "id", outcome)
    )
    return scored_df.unionByName(rejected_df, allowMissingColumns=True)
