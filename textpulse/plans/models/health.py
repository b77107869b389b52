"""Report an external model's load, errors, latency and outages from its call log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    make_dt_interval,
    sequence,
)

from textpulse.functions import utc
from textpulse.operators.model_calls import INVALID_ARGUMENT, MAX_ATTEMPTS, succeeded
from textpulse.operators.ordering import exact_quantiles, merge_spans
from textpulse.operators.staging import stage
from textpulse.sources.dataset import Dataset

MIN_CALLS_PER_OUTAGE_MINUTE = 3


def hourly_health(calls: DataFrame) -> DataFrame:
    """Count calls, posts, failures and retries per hour and analysis, with exact latency quantiles for successes."""
    group_cols = ["hour_start", "analysis"]
    distinct_calls_df = calls.select(
        "call_id",
        utc.floor_timestamp("called_at", utc.HOUR).alias("hour_start"),
        "analysis",
        "post_id",
        "attempt",
        succeeded().alias("ok"),
        "latency_ms",
    ).distinct()
    counts_df = distinct_calls_df.groupBy(*group_cols).agg(
        count("*").alias("calls"),
        count_distinct("post_id").alias("posts"),
        count_if(~col("ok")).alias("failed"),
        count_if(col("attempt") > 1).alias("retries"),
    )
    latency_df = exact_quantiles(
        distinct_calls_df.filter("ok"),
        group_cols,
        "latency_ms",
        median_ms=50,
        p95_ms=95,
    )
    return counts_df.join(latency_df, group_cols, "left")


def detect_outages(
    calls: DataFrame, min_calls: int = MIN_CALLS_PER_OUTAGE_MINUTE
) -> DataFrame:
    """Find intervals of consecutive minutes in which most calls failed, and count the affected calls and posts.

    Calls rejected as invalid are excluded because they do not reflect the model's availability.
    """
    distinct_calls_df = (
        calls.filter(col("status") != INVALID_ARGUMENT)
        .select(
            "call_id",
            utc.floor_timestamp("called_at", utc.MINUTE).alias("minute"),
            "post_id",
            "attempt",
            "status",
        )
        .distinct()
    )
    is_outage = (count("*") >= min_calls) & (2 * count_if(~succeeded()) > count("*"))
    outage_minutes_df = (
        distinct_calls_df.groupBy("minute").agg(is_outage.alias("bad")).filter("bad")
    )
    retries_exhausted = col("attempt") >= MAX_ATTEMPTS
    return (
        distinct_calls_df.filter(~succeeded())
        .join(stage(_with_interval_bounds(outage_minutes_df)), "minute")
        .groupBy("start_time", "end_time", "post_id")
        .agg(count("*").alias("calls"), bool_or(retries_exhausted).alias("exhausted"))
        .groupBy("start_time", "end_time")
        .agg(
            F.sum("calls").alias("failed_calls"),
            count("*").alias("posts"),
            count_if("exhausted").alias("exhausted_posts"),
        )
    )


def _with_interval_bounds(minutes: DataFrame) -> DataFrame:
    """Add the bounds of each minute's contiguous interval. Intervals are merged per day, then across midnight."""
    one_minute = make_dt_interval(mins=lit(1))
    intervals_df = minutes.select(
        utc.timestamp_to_date("minute").alias("day"),
        col("minute").alias("first_time"),
        col("minute").alias("last_time"),
    )
    return merge_spans(
        merge_spans(intervals_df, ["day"], utc.MINUTE), [], utc.MINUTE
    ).select(
        explode(sequence("first_time", "last_time", one_minute)).alias("minute"),
        col("first_time").alias("start_time"),
        (col("last_time") + one_minute).alias("end_time"),
    )


def model_call_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the external model's load, errors, retries and latency by hour.

    Returns one row per ``hour_start`` and ``analysis``: the number of ``calls``, distinct ``posts``,
    ``failed`` calls and ``retries``, and the exact ``median_ms`` and ``p95_ms`` latency of successful calls.
    """
    return hourly_health(Dataset(spark, data_dir)["model_calls"])


def model_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the external model's outages, and how many posts exhausted their retries in each.

    An outage is an interval of consecutive minutes that each had three or more calls, of which most failed. Returns
    one row per outage: ``start_time``, ``end_time``, its ``failed_calls``, the affected ``posts``, and the
    ``exhausted_posts`` whose last allowed attempt failed during the outage.
    """
    return detect_outages(Dataset(spark, data_dir)["model_calls"])
