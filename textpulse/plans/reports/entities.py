"""Entity mention and sentiment reports by community and over time.

Every report pre-aggregates to one row per entity and community, day or month before applying window
functions, so even an entity mentioned in a third of all posts does not skew the window partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    desc,
    lag,
    least,
    lit,
    sqrt,
    struct,
    trunc,
    try_divide,
    unix_date,
    var_samp,
    when,
)

from textpulse.functions import sentiment, utc
from textpulse.operators.joins import salted_join
from textpulse.operators.ordering import rank_by_count, top_per_group
from textpulse.operators.results import (
    join_results_to_posts,
    explode_entities,
    get_valid_results,
    deduplicate_entities,
)
from textpulse.operators.staging import stage
from textpulse.sources.dataset import Dataset

DAYS_PER_WEEK = 7
MIN_ENTRIES = 2
MIN_STANDARD_ERROR = 1e-6


def get_post_entities(results: DataFrame, posts: DataFrame) -> DataFrame:
    """Return one row per analysed post and entity: ``community``, ``created_day``, ``entity_name`` and ``score``.

    ``score`` is the entity-level score, or null if the stored value is out of range.
    """
    day = utc.epoch_to_date(col("created_utc")).alias("created_day")
    post_entities = explode_entities(
        join_results_to_posts(deduplicate_entities(results, "score"), posts),
        "community",
        day,
    )
    return post_entities.withColumn(
        "score", when(sentiment.is_valid_score(col("score")), col("score"))
    )


def build_leaderboard(results: DataFrame) -> DataFrame:
    """Rank entities by post count and compute their mean scores and polarization."""
    score = col("score")
    salience = col("salience")
    totals = stage(
        explode_entities(
            get_valid_results(deduplicate_entities(results, "score", "salience"))
        )
        .filter(sentiment.is_valid_score(score) & sentiment.is_valid_salience(salience))
        .groupBy("entity_name")
        .agg(
            count("*").alias("posts"),
            avg(score).alias("mean_score"),
            try_divide(F.sum(score * salience), F.sum(salience)).alias(
                "weighted_score"
            ),
            *sentiment.polarity_counts(score),
        )
        .withColumn("polarization", 2 * least("positive", "negative") / col("posts"))
    )
    ranked = salted_join(totals, rank_by_count(totals, "posts"), "posts", "entity_name")
    return ranked.select("entity_name", "place", *totals.columns[1:])


def top_entities(post_entities: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each community's ``top_n`` entities by post count, with their mean scores in that community."""
    totals = (
        post_entities.filter(col("community").isNotNull())
        .groupBy("community", "entity_name")
        .agg(count("*").alias("posts"), avg("score").alias("mean_score"))
    )
    top = top_per_group(totals, ["community"], [desc("posts"), "entity_name"], top_n)
    return top.select("community", "place", "entity_name", "posts", "mean_score")


def rolling_weekly_sentiment(post_entities: DataFrame) -> DataFrame:
    """Count scored posts per entity and day, with the count and mean score over a trailing seven-day window."""
    week_window = _day_range_window(1 - DAYS_PER_WEEK, 0)
    daily_stats = (
        post_entities.dropna(subset=["created_day", "score"])
        .groupBy("entity_name", "created_day")
        .agg(count("*").alias("posts"), F.sum("score").alias("total"))
    )
    return daily_stats.select(
        "entity_name",
        "created_day",
        "posts",
        F.sum("posts").over(week_window).alias("posts_7d"),
        (F.sum("total").over(week_window) / F.sum("posts").over(week_window)).alias(
            "mean_score_7d"
        ),
    )


def top_trending_entities(post_entities: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's ``top_n`` entities whose post count, scaled to a weekly rate, most exceeds the prior week's."""
    daily_stats = (
        post_entities.filter(col("created_day").isNotNull())
        .groupBy("entity_name", "created_day")
        .agg(count("*").alias("posts"), avg("score").alias("mean_score"))
        .withColumn(
            "prior_posts",
            coalesce(
                F.sum("posts").over(_day_range_window(-DAYS_PER_WEEK, -1)), lit(0)
            ),
        )
        .withColumn("rise", DAYS_PER_WEEK * col("posts") - col("prior_posts"))
    )
    top = top_per_group(
        daily_stats.filter(col("rise") > 0),
        ["created_day"],
        [desc("rise"), "entity_name"],
        top_n,
    )
    return top.select(
        "created_day",
        "place",
        "entity_name",
        "posts",
        "prior_posts",
        "rise",
        "mean_score",
    )


def _day_range_window(start: int, end: int) -> WindowSpec:
    """Return a per-entity range window from ``start`` to ``end`` calendar days relative to the current row."""
    return (
        Window.partitionBy("entity_name")
        .orderBy(unix_date("created_day"))
        .rangeBetween(start, end)
    )


def monthly_shift(post_entities: DataFrame) -> DataFrame:
    """Compute Welch's t-statistic for each entity's monthly mean score against the previous calendar month."""
    monthly_stats = (
        post_entities.dropna(subset=["created_day", "score"])
        .groupBy("entity_name", trunc("created_day", "month").alias("month_start"))
        .agg(
            count("*").alias("posts"),
            avg("score").alias("mean_score"),
            (var_samp("score") / count("*")).alias("variance_of_mean"),
        )
        .filter(col("posts") >= MIN_ENTRIES)
    )
    prior = lag(struct(*monthly_stats.columns[1:])).over(
        Window.partitionBy("entity_name").orderBy("month_start")
    )
    standard_error = sqrt(col("variance_of_mean") + col("prior.variance_of_mean"))
    score_change = col("mean_score") - col("prior.mean_score")
    return (
        monthly_stats.withColumn("prior", prior)
        .filter(add_months("prior.month_start", 1) == col("month_start"))
        .select(
            "entity_name",
            "month_start",
            "posts",
            "mean_score",
            col("prior.posts").alias("prior_posts"),
            col("prior.mean_score").alias("prior_score"),
            when(
                standard_error >= MIN_STANDARD_ERROR, score_change / standard_error
            ).alias("t_value"),
        )
    )


def compare_community_stances(post_entities: DataFrame) -> DataFrame:
    """Compare each community's mean score for an entity with the pooled mean of all other communities."""
    community_totals = stage(
        post_entities.dropna(subset=["community", "score"])
        .groupBy("community", "entity_name")
        .agg(count("*").alias("posts"), F.sum("score").alias("total"))
    )
    entity_totals = community_totals.groupBy("entity_name").agg(
        F.sum("posts").alias("all_posts"), F.sum("total").alias("all_total")
    )
    other_posts = col("all_posts") - col("posts")
    return (
        salted_join(
            community_totals.filter(col("posts") >= MIN_ENTRIES),
            entity_totals,
            "entity_name",
            "community",
        )
        .filter(other_posts >= MIN_ENTRIES)
        .select(
            "community",
            "entity_name",
            "posts",
            (col("total") / col("posts")).alias("mean_score"),
            other_posts.alias("other_posts"),
            ((col("all_total") - col("total")) / other_posts).alias("other_score"),
        )
        .withColumn("gap", col("mean_score") - col("other_score"))
    )


def _entries(spark: SparkSession, data_dir: str) -> DataFrame:
    data = Dataset(spark, data_dir)
    return get_post_entities(data["scored_posts"], data["posts"])


def entity_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank entities by post count, with their sentiment and polarization.

    Returns one row per name: its rank (``place``) by ``posts``, with ties sharing a rank, its unweighted and
    salience-weighted mean scores, its clearly ``positive`` and ``negative`` post counts, and its ``polarization``,
    which is 1 when half the posts are positive and half are negative.
    """
    return build_leaderboard(Dataset(spark, data_dir)["scored_posts"])


def top_entities_per_community(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten most mentioned entities in each community.

    Returns one row per ``community`` and rank (``place``): the entity's name, and its ``posts`` count and
    ``mean_score`` in that community.
    """
    return top_entities(_entries(spark, data_dir))


def entity_rolling_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each entity's post volume and sentiment over a trailing seven-day window.

    Returns one row per name and ``created_day`` on which it was mentioned: that day's ``posts``, and ``posts_7d``
    and ``mean_score_7d`` over that day and the preceding six calendar days.
    """
    return rolling_weekly_sentiment(_entries(spark, data_dir))


def trending_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten entities with the largest increase in post volume each day.

    Returns one row per ``created_day`` and rank (``place``): the entity's ``posts`` and ``mean_score`` that day, its
    ``prior_posts`` in the preceding seven days, and the ``rise``, computed as ``7 * posts - prior_posts``.
    """
    return top_trending_entities(_entries(spark, data_dir))


def entity_monthly_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether sentiment towards an entity changed from one month to the next.

    Returns one row per name and month with two or more posts in both that month and the previous one: both counts
    and mean scores, and the ``t_value`` of the change, which is null if the scores do not vary.
    """
    return monthly_shift(_entries(spark, data_dir))


def community_entity_stance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show where a community's sentiment towards an entity differs from that of all other communities.

    Returns one row per ``community`` and name with two or more posts both inside and outside the community: the
    count and mean score of each group, and the ``gap`` between the means.
    """
    return compare_community_stances(_entries(spark, data_dir))
