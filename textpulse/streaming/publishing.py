"""Publish a stream of posts, such as low-rate probes, to a topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from textpulse.sources.topics import Topic
from textpulse.streaming.runner import start_stream


def start_publishing(
    posts: DataFrame,
    topic: Topic,
    checkpoint: str,
    interval: str | None = None,
    attributes: bool = False,
) -> StreamingQuery:
    """Start a query that publishes one message per post.

    Delivery is at-least-once: a topic cannot detect a retry, so a batch interrupted by a crash may be sent twice.
    """
    return start_stream(
        posts,
        checkpoint,
        lambda batch_df, _: topic.publish(batch_df, attributes),
        interval,
    )
