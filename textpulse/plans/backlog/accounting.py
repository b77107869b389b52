"""Reports on backlog size, post processing outcomes and enrichment latency."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    floor,
    least,
    length,
    lit,
    unix_micros,
    when,
)

from textpulse.functions import sentiment, text, utc
from textpulse.operators import messages
from textpulse.operators.backlog import mark_finished
from textpulse.operators.latest import get_latest_crawls, get_latest_results
from textpulse.operators.model_calls import aggregate_calls_by_post
from textpulse.operators.ordering import exact_quantiles, with_running_aggregate
from textpulse.operators.staging import stage
from textpulse.plans.backlog.scoring import RUN_CAP
from textpulse.sources.dataset import Dataset


def backlog_by_shard(
    posts: DataFrame, results: DataFrame, max_posts_per_run: int = RUN_CAP
) -> DataFrame:
    """Summarize each shard: total and pending posts, pending characters, oldest pending timestamp and runs needed."""

    def if_pending(column: str) -> Column:
        return when(~col("finished"), col(column))

    latest_posts = get_latest_crawls(
        posts.withColumn("characters", length(text.body()))
    )
    return (
        mark_finished(latest_posts, results)
        .groupBy("shard")
        .agg(
            count("*").alias("posts"),
            count(if_pending("id")).alias("pending"),
            coalesce(F.sum(if_pending("characters")), lit(0)).alias("characters"),
            F.min(if_pending("created_utc")).alias("oldest_created_utc"),
        )
        .withColumn("runs_needed", ceil(col("pending") / max_posts_per_run))
    )


def post_outcomes(
    posts: DataFrame, results: DataFrame, calls: DataFrame, archive: DataFrame
) -> DataFrame:
    """Return ``(id, shard, outcome)``, where ``outcome`` is the furthest pipeline state each post has reached."""
    latest_scores = get_latest_results(results).select("id", "score")
    call_statuses = aggregate_calls_by_post(calls).select(
        "id", "answered", "unsupported"
    )
    published = (
        messages.accepted(messages.decode(archive))
        .select("id")
        .distinct()
        .withColumn("published", lit(True))
    )
    outcome = (
        when(col("score") == sentiment.FAILURE_SENTINEL, "marked_failed")
        .when(col("score").isNotNull(), "scored")
        .when(col("answered"), "answered")
        .when(col("unsupported"), "skipped")
        .when(col("answered").isNotNull(), "failed")
        .when(col("published"), "published")
        .otherwise("untouched")
    )
    joined = (
        get_latest_crawls(posts)
        .join(latest_scores, "id", "left")
        .join(call_statuses, "id", "left")
        .join(published, "id", "left")
    )
    return joined.select("id", "shard", outcome.alias("outcome"))


def message_lags(archive: DataFrame, results: DataFrame) -> DataFrame:
    """Return ``(id, publish_time, lag_ms)`` per accepted message: the latency to the post's next result, or null.

    Messages and results are unioned into one timeline per post and scanned in reverse chronological order,
    which avoids a many-to-many join for posts that have many of both.
    """
    published = (
        messages.accepted(messages.decode(archive))
        .select("message_id", "id", "publish_time")
        .distinct()
    )
    load_times = (
        results.filter(col("id").isNotNull()).select("id", "loaded_at").distinct()
    )
    timeline = published.unionByName(load_times, allowMissingColumns=True)
    timeline = timeline.withColumn(
        "age", -unix_micros(coalesce("publish_time", "loaded_at"))
    )
    minute = floor(col("age") / (utc.MINUTE * utc.MICROS_PER_SECOND))
    with_next_result = with_running_aggregate(
        timeline, ["id"], minute, ["age"], col("loaded_at"), F.min
    )
    lag_micros = unix_micros(least("in_block", "before_block")) - unix_micros(
        "publish_time"
    )
    lag_ms = floor(lag_micros / 1000).alias("lag_ms")
    return with_next_result.filter(col("message_id").isNotNull()).select(
        "id", "publish_time", lag_ms
    )


def lag_by_hour(archive: DataFrame, results: DataFrame) -> DataFrame:
    """Return total and unanswered message counts and the exact median and maximum latency per publish hour."""
    hour = utc.floor_timestamp("publish_time", utc.HOUR).alias("hour_start")
    lags = stage(message_lags(archive, results).select(hour, "lag_ms"))
    hourly_stats = lags.groupBy("hour_start").agg(
        count("*").alias("messages"),
        count_if(col("lag_ms").isNull()).alias("unanswered"),
        F.max("lag_ms").alias("max_lag_ms"),
    )
    medians = exact_quantiles(lags, ["hour_start"], "lag_ms", median_lag_ms=50)
    return hourly_stats.join(medians, "hour_start", "left").select(
        "hour_start", "messages", "unanswered", "median_lag_ms", "max_lag_ms"
    )


def pending_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size each month's backlog before paying for a run.

    Returns one row per ``shard`` with the total ``posts`` and ``pending`` counts, the ``characters`` and
    ``oldest_created_utc`` of the pending posts, and the ``runs_needed`` to score them at the per-run cap.
    """
    dataset = Dataset(spark, data_dir)
    return backlog_by_shard(dataset["posts"], dataset["scored_posts"])


def post_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each month's posts by processing outcome.

    Outcomes in order of precedence: ``marked_failed`` or ``scored``, from the latest result; ``answered``,
    ``skipped`` (unsupported language) or ``failed``, from the model call log; ``published`` to the topic;
    otherwise ``untouched``. Returns the number of ``posts`` per ``shard`` and ``outcome``.
    """
    dataset = Dataset(spark, data_dir)
    outcomes = post_outcomes(
        dataset["posts"],
        dataset["scored_posts"],
        dataset["model_calls"],
        dataset["topic_messages"],
    )
    return outcomes.groupBy("shard", "outcome").agg(count("*").alias("posts"))


def enrichment_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly enrichment latency for published posts.

    Latency runs from publish time until the post's next result is written. Returns one row per ``hour_start`` with
    the accepted ``messages`` and ``unanswered`` counts, and the median and maximum latency of answered messages in ms.
    """
    dataset = Dataset(spark, data_dir)
    return lag_by_hour(dataset["topic_messages"], dataset["scored_posts"])
