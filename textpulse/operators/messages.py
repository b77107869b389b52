"""Decode topic messages and split them into accepted posts and rejected messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from textpulse.functions import arrays
from textpulse.functions.messages import ACCEPTED, decode_payload
from textpulse.operators.tokens import documents


def decode(messages: DataFrame) -> DataFrame:
    """Add each message's ``outcome`` and, if it is accepted, its ``id``, ``title`` and ``selftext``."""
    return messages.select("*", arrays.unpack(decode_payload(col("payload")))).drop(
        "attributes"
    )


def accepted(decoded: DataFrame) -> DataFrame:
    """Return the accepted posts with their message id and publish time."""
    return decoded.filter(col("outcome") == ACCEPTED).select(
        "message_id", "publish_time", "id", "title", "selftext"
    )


def message_documents(decoded: DataFrame) -> DataFrame:
    """Return ``message_id``, ``publish_time``, ``id`` and ``body`` for each accepted message."""
    return documents(accepted(decoded), "message_id", "publish_time", "id")


def refused(decoded: DataFrame) -> DataFrame:
    """Return the rejected messages with their raw payload and rejection reason."""
    reason = col("outcome")
    return decoded.filter(reason != ACCEPTED).select(
        "message_id", "publish_time", "payload", reason.alias("reason")
    )
