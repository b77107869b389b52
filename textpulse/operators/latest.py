"""Deduplicate rows, keeping the latest record per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, struct


def get_latest_records(
    df: DataFrame, keys: str | Sequence[str], order_by: Column | str
) -> DataFrame:
    """Return the row with the highest ``order_by`` value for each key. Tied rows must be exact duplicates.

    Uses an aggregation, so each task shuffles one row per key regardless of the number of duplicates, and
    columns unused downstream are pruned from the scan.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    agg_exprs = [
        max_by(name, order_by).alias(name) for name in df.columns if name not in keys
    ]
    return df.groupBy(*keys).agg(*agg_exprs)


def get_latest_crawls(crawls: DataFrame) -> DataFrame:
    """Return the most recently retrieved row for each post or comment."""
    return get_latest_records(crawls, "id", "retrieved_on")


def get_latest_results(results: DataFrame) -> DataFrame:
    """Return the most recently written result for each non-null id."""
    return get_latest_records(results.filter(col("id").isNotNull()), "id", "insert_id")


def get_latest_messages(posts: DataFrame) -> DataFrame:
    """Return the most recently published version of each post, breaking ties by highest message id."""
    return get_latest_records(posts, "id", struct("publish_time", "message_id"))
