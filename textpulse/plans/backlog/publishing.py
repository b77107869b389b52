"""Backfill archived posts into the topic for the streaming job to analyse."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, get, size, struct

from textpulse import schemas
from textpulse.functions.messages import decode_payload
from textpulse.operators import messages
from textpulse.operators.analyzer import Analyzer
from textpulse.operators.backlog import (
    validate_cap,
    in_runs,
    get_next_batch,
    pending,
    select_newest_posts,
)
from textpulse.operators.joins import prefilter_by_keys
from textpulse.operators.latest import get_latest_crawls
from textpulse.operators.staging import stage, stage_with_metrics
from textpulse.plans.enrichment.enrich import build_full_analyzer
from textpulse.sources.dataset import Dataset
from textpulse.sources.posts import read_months
from textpulse.sources.results import ResultTable
from textpulse.sources.topics import FolderTopic, Topic
from textpulse.streaming.enrichment import TopicEnrichment

log = logging.getLogger(__name__)

DEFAULT_YEAR = "2017"
# Maximum number of posts published per backfill.
BACKFILL_CAP = 1_000_000
# Number of messages per batch for ordered publishing.
WAVE_SIZE = 100_000
# The backfill loop fails after this many consecutive passes that produce no results.
MAX_PASSES_WITHOUT_PROGRESS = 3


def backfill(
    posts: DataFrame,
    results: DataFrame,
    topic: Topic,
    prefix: str,
    cap: int | None = BACKFILL_CAP,
) -> int:
    """Publish the first ``cap`` pending posts from the shards that start with ``prefix``.

    Only the ``id`` column of ``results`` is used, so callers can include other ids to skip, such as withdrawn
    posts. Returns the number of messages published.
    """
    return topic.publish(get_next_batch(read_months(posts, prefix), results, cap))


def backfill_newest(
    posts: DataFrame,
    results: DataFrame,
    topic: Topic,
    prefix: str,
    cap: int = BACKFILL_CAP,
    wave_size: int = WAVE_SIZE,
) -> DataFrame:
    """Like ``backfill``, but publish the most recently created posts first. Returns them with ``send_order``.

    Tasks write in parallel, so batches of ``wave_size`` are published sequentially to preserve arrival order.
    Each batch is also sorted.
    """
    newest_posts = select_newest_posts(
        pending(get_latest_crawls(read_months(posts, prefix)), results), cap
    )
    send_order = col("send_order")
    projected = newest_posts.select(
        "id", "send_order", "created_utc", "title", "selftext"
    )
    staged_posts, metrics = stage_with_metrics(
        projected.sortWithinPartitions(send_order), posts=count("*")
    )
    for start in range(1, metrics["posts"] + 1, wave_size):
        topic.publish(
            staged_posts.filter(
                send_order.between(start, start + wave_size - 1)
            ).orderBy(send_order)
        )
    return staged_posts


def backfill_until_done(
    posts: DataFrame,
    analyzer: Analyzer,
    topic: Topic,
    target: str,
    prefix: str,
    cap: int = BACKFILL_CAP,
) -> list[int]:
    """Alternate backfill and stream enrichment until nothing is pending. Returns each backfill's message count.

    Each pass anti-joins the archive with the target once and publishes all pending posts in batches of ``cap``.
    Progress is tracked only in the target, so the next pass retries posts whose messages were lost. The topic is
    drained first so that a restart does not republish in-flight messages.
    """
    validate_cap(cap)
    stream = TopicEnrichment(topic, analyzer, target)
    archived_posts = get_latest_crawls(read_months(posts, prefix)).select(
        *schemas.POST.names
    )
    stream.start().awaitTermination()
    published_counts: list[int] = []
    backlog_sizes: list[int] = []
    while True:
        backlog, metrics = stage_with_metrics(
            pending(archived_posts, stream.results.settled_ids()), posts=count("*")
        )
        if not metrics["posts"]:
            return [*published_counts, 0]
        if backlog_sizes.count(metrics["posts"]) == MAX_PASSES_WITHOUT_PROGRESS:
            raise RuntimeError(
                f"Messages published to {topic.path} are not reaching {target}."
            )
        backlog_sizes.append(metrics["posts"])
        for batch in [backlog] if metrics["posts"] <= cap else in_runs(backlog, cap):
            published_counts.append(topic.publish(batch))
            stream.start().awaitTermination()


def find_lost_messages(archive: DataFrame, results: DataFrame) -> DataFrame:
    """Return each post's latest accepted message, with ``times_sent``, if no result was written at or after it."""
    accepted = (
        messages.accepted(messages.decode(archive))
        .select("id", "publish_time", "message_id")
        .distinct()
    )
    latest_message = F.max(struct("publish_time", "message_id"))
    latest_per_post = accepted.groupBy("id").agg(
        latest_message.alias("last"), count("*").alias("times_sent")
    )
    latest_loads = results.groupBy("id").agg(F.max("loaded_at").alias("loaded_at"))
    lost = stage(
        latest_per_post.join(latest_loads, "id", "left")
        .filter(
            col("loaded_at").isNull() | (col("loaded_at") < col("last.publish_time"))
        )
        .select("last.message_id", "times_sent")
    )
    payloads = (
        prefilter_by_keys(archive, lost, "message_id")
        .dropDuplicates(["message_id"])
        .join(lost, "message_id")
    )
    return messages.decode(payloads).select(
        "id", "message_id", "publish_time", "title", "selftext", "times_sent"
    )


def _create_topic(data: Dataset) -> Topic:
    return FolderTopic(data.spark, data.output("topic")).create()


def backfill_topic(
    spark: SparkSession,
    data_dir: str,
    prefix: str = DEFAULT_YEAR,
    cap: int = BACKFILL_CAP,
) -> DataFrame:
    """Replay a year's pending posts into a new topic and read the messages back as a subscriber would.

    Publishes the ``cap`` smallest pending ids. Returns one row per message: its ``payload`` as a string, and the
    decoded ``id``, ``title`` and ``selftext``.
    """
    data = Dataset(spark, data_dir)
    topic = _create_topic(data)
    backfill(data["posts"], data["scored_posts"], topic, prefix, cap)
    return messages.decode(topic.read()).select(
        "id", "title", "selftext", col("payload").cast("string")
    )


def backfill_newest_first(
    spark: SparkSession,
    data_dir: str,
    prefix: str = DEFAULT_YEAR,
    cap: int = BACKFILL_CAP,
) -> DataFrame:
    """Replay a year's pending posts newest first, so that results for recent posts are available sooner.

    Posts with no creation time sort last, and ties are broken by id. Returns one row per published post: its
    1-based ``send_order``, ``created_utc``, ``title`` and ``selftext``.
    """
    data = Dataset(spark, data_dir)
    return backfill_newest(
        data["posts"], data["scored_posts"], _create_topic(data), prefix, cap
    )


def backfill_and_enrich_loop(
    spark: SparkSession,
    data_dir: str,
    prefix: str = DEFAULT_YEAR,
    cap: int = BACKFILL_CAP,
) -> DataFrame:
    """Backfill all of a year's pending posts through the topic into a copy of the results.

    Returns one row per added post: its ``score``, ``magnitude`` and number of ``entities``, and the most
    mentioned entity as ``top_entity``.
    """
    data = Dataset(spark, data_dir)
    table = ResultTable(spark, data.copy_of_results())
    is_new = table.newer_than_now()
    backfill_until_done(
        data["posts"],
        build_full_analyzer(data),
        _create_topic(data),
        table.path,
        prefix,
        cap,
    )
    summary_cols = [
        size("entity.name").alias("entities"),
        get("entity.name", 0).alias("top_entity"),
    ]
    return table.read().filter(is_new).select("id", "score", "magnitude", *summary_cols)


def publish_with_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every post with message attributes copied from its payload, and read the attributes back.

    Attributes let subscribers filter without decoding. Returns one row per message and attribute: the payload's
    ``id``, ``attribute_key`` and ``attribute_value``. Null fields produce no attribute.
    """
    data = Dataset(spark, data_dir)
    topic = _create_topic(data)
    topic.publish(get_latest_crawls(data["posts"]), attributes=True)
    received = topic.read().select(
        decode_payload(col("payload"))["id"].alias("id"), "attributes"
    )
    return received.select(
        "id", explode("attributes").alias("attribute_key", "attribute_value")
    )


def republish_lost_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish posts whose latest message never produced a result.

    Returns one row per republished post: the lost message's ``message_id``, ``publish_time``, ``title`` and
    ``selftext``, and ``times_sent``, the number of messages previously published for the post.
    """
    data = Dataset(spark, data_dir)
    lost = stage(find_lost_messages(data["topic_messages"], data["scored_posts"]))
    _create_topic(data).publish(lost)
    return lost
