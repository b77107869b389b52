"""Stream-stream join of an external model's document and entity responses for each post."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit, make_dt_interval
from pyspark.sql.streaming import StreamingQuery

from textpulse import schemas
from textpulse.functions import arrays, utc
from textpulse.operators.model_calls import DOCUMENT, ENTITY, succeeded
from textpulse.sources.dataset import Dataset
from textpulse.sources.tables import Table
from textpulse.streaming.replay import replay
from textpulse.streaming.runner import deduplicate_by_keys, start_stream

RESPONSE_PAIR = schemas.record(
    document_call_id=schemas.LONG,
    entity_call_id=schemas.LONG,
    post_id=schemas.STRING,
    score=schemas.DOUBLE,
    magnitude=schemas.DOUBLE,
    entities=schemas.INT,
)


def join_responses(calls: DataFrame, max_delay_seconds: int = utc.MINUTE) -> DataFrame:
    """Join document responses to entity responses for the same post and attempt up to ``max_delay_seconds`` later.

    On a stream either side may arrive first and at any time, so both are buffered in the join state, projected
    to a few columns. The join key includes a time bucket, so only calls close in time are compared.
    A watermark on ``called_at`` bounds the state, but calls that arrive behind it are dropped.
    """

    def select_responses(analysis: str, *columns: Column | str) -> DataFrame:
        successful_calls = calls.filter(succeeded() & (col("analysis") == analysis))
        projected = successful_calls.select(
            "call_id", "post_id", "attempt", "called_at", *columns
        )
        deduplicated = deduplicate_by_keys(projected, "call_id", "called_at")
        return deduplicated.withColumnsRenamed(
            {"call_id": f"{analysis}_call_id", "called_at": f"{analysis}_at"}
        )

    deadline = col("document_at") + make_dt_interval(secs=lit(max_delay_seconds))
    buckets = array(
        utc.floor_timestamp("document_at", max_delay_seconds),
        utc.floor_timestamp(deadline, max_delay_seconds),
    )
    document_responses = select_responses(
        DOCUMENT, "sentiment.score", "sentiment.magnitude"
    ).withColumn("slot", explode(buckets))
    entity_responses = select_responses(
        ENTITY, arrays.length("entities.salience").alias("entities")
    )
    entity_responses = entity_responses.withColumn(
        "slot", utc.floor_timestamp("entity_at", max_delay_seconds)
    )
    joined = document_responses.join(entity_responses, ["post_id", "attempt", "slot"])
    return joined.filter(col("entity_at").between(col("document_at"), deadline)).select(
        *RESPONSE_PAIR.names
    )


def start_response_join(
    calls: DataFrame, target: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that appends each response pair to ``target`` exactly once."""
    return start_stream(
        join_responses(calls),
        checkpoint,
        Table(calls.sparkSession, target, RESPONSE_PAIR).append,
        interval,
    )


def stream_pair_model_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the external model's document and entity responses as they arrive on two streams.

    Two responses match if they are for the same post and attempt, and the entity call came within a minute after
    the document call. Returns one row per pair: both call ids, the ``post_id``, the document's ``score`` and
    ``magnitude``, and the number of ``entities``.
    """
    dataset = Dataset(spark, data_dir)
    target = dataset.output("pairs")
    start_response_join(
        replay(dataset, "model_calls"), target, dataset.output("checkpoint")
    ).awaitTermination()
    return Table(spark, target, RESPONSE_PAIR).read()
