"""Hourly streaming aggregates of the topic's sentiment and message outcomes."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    first,
    lit,
    octet_length,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from textpulse import schemas
from textpulse.functions import sentiment, utc
from textpulse.operators import messages
from textpulse.operators.analyzer import Analyzer
from textpulse.sources.dataset import Dataset
from textpulse.sources.tables import Batch, Table
from textpulse.streaming.replay import replay_topic
from textpulse.streaming.runner import (
    deduplicate_messages,
    start_stream,
    parse_unique_documents,
)
from textpulse.streaming.views import DailyTable, summed

HOURLY_SENTIMENT = schemas.record(
    hour_start=schemas.TIMESTAMP,
    **dict.fromkeys(
        ["messages", "positive", "negative", "sentences", "net", "gross"], schemas.LONG
    ),
)
HOURLY_OUTCOME = schemas.record(
    hour_start=schemas.TIMESTAMP,
    outcome=schemas.STRING,
    **dict.fromkeys(["deliveries", "messages", "payload_bytes"], schemas.LONG),
)


def start_hourly_mood(
    stream: DataFrame,
    analyzer: Analyzer,
    target: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that aggregates counts and sentiment totals of accepted messages by publish hour."""
    table = DailyTable(stream.sparkSession, target, HOURLY_SENTIMENT, "hour_start")
    keys = ["hour_start"]

    def aggregate_by_hour(docs: DataFrame) -> DataFrame:
        contributions = analyzer.tally(docs).select(
            _hour_start(),
            lit(1).alias("messages"),
            (col("net") > 0).cast("int").alias("positive"),
            (col("net") < 0).cast("int").alias("negative"),
            "sentences",
            "net",
            "gross",
        )
        return summed(contributions, keys)

    return start_stream(
        parse_unique_documents(stream),
        checkpoint,
        partial(table.add_up, keys=keys),
        interval,
        prepare=aggregate_by_hour,
    )


def read_hourly_sentiment(spark: SparkSession, target: str) -> DataFrame:
    """Read the hourly aggregates and compute their sentiment score and magnitude."""
    hourly_totals = Table(spark, target, HOURLY_SENTIMENT, read_only=True).read()
    return hourly_totals.select(
        "hour_start", "messages", "positive", "negative", *sentiment.measures()
    )


def start_hourly_outcomes(
    stream: DataFrame,
    target: str,
    rejects_target: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that counts deliveries, distinct messages and bytes per hour and outcome.

    Each rejected message is written to ``rejects_target`` once.
    """
    table = DailyTable(stream.sparkSession, target, HOURLY_OUTCOME, "hour_start")
    rejects_table = Table(stream.sparkSession, rejects_target, schemas.REJECTED_MESSAGE)
    # Keep every delivery with its payload, and add a payload-free marker row the first time a message is seen.
    deliveries = stream.drop("attributes").withColumn("is_new", lit(False))
    first_seen_markers = deduplicate_messages(stream.drop("payload")).withColumn(
        "is_new", lit(True)
    )
    is_new = col("is_new")

    def deduplicate_and_decode(batch_df: DataFrame) -> DataFrame:
        deduplicated = batch_df.groupBy("message_id", "publish_time").agg(
            first("payload", ignorenulls=True).alias("payload"),
            count_if(~is_new).alias("deliveries"),
            bool_or(is_new).alias("is_new"),
        )
        return messages.decode(deduplicated).drop(*schemas.POST.names)

    def write_outcomes(decoded: DataFrame, batch: Batch) -> None:
        rejects_table.append(messages.refused(decoded.filter(is_new)), batch)
        contributions = decoded.select(
            _hour_start(),
            "outcome",
            "deliveries",
            is_new.cast("int").alias("messages"),
            coalesce(when(is_new, octet_length("payload")), lit(0)).alias(
                "payload_bytes"
            ),
        )
        table.add_up(contributions, batch, ["hour_start", "outcome"])

    combined = deliveries.unionByName(first_seen_markers, allowMissingColumns=True)
    return start_stream(
        combined, checkpoint, write_outcomes, interval, prepare=deduplicate_and_decode
    )


def _hour_start() -> Column:
    return utc.floor_timestamp("publish_time", utc.HOUR).alias("hour_start")


def stream_hourly_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain an hourly streaming view of the topic's message volume and sentiment.

    Returns one row per ``hour_start``: the number of accepted ``messages``, how many are net ``positive`` and
    ``negative``, and the ``score`` and ``magnitude`` over all sentences in that hour.
    """
    dataset = Dataset(spark, data_dir)
    target = dataset.output("hours")
    stream = replay_topic(dataset).stream()
    analyzer = Analyzer(dataset["lexicon"])
    start_hourly_mood(
        stream, analyzer, target, dataset.output("checkpoint")
    ).awaitTermination()
    return read_hourly_sentiment(spark, target)


def stream_message_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor topic health with hourly counts of accepted, rejected and redelivered messages.

    Returns one row per ``hour_start`` and ``outcome``: total ``deliveries``, distinct ``messages``,
    and those messages' ``payload_bytes``.
    """
    dataset = Dataset(spark, data_dir)
    target = dataset.output("outcomes")
    stream = replay_topic(dataset).stream()
    start_hourly_outcomes(
        stream, target, dataset.output("rejects"), dataset.output("checkpoint")
    ).awaitTermination()
    return DailyTable(spark, target, HOURLY_OUTCOME, "hour_start").read().drop("day")
