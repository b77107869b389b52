"""Community and author sentiment reports. The transformations take the output of ``join_results_to_posts``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    desc,
    grouping,
    lag,
    lit,
    log1p,
    stddev_pop,
    try_divide,
    when,
)

from textpulse.functions import sentiment, utc
from textpulse.operators.joins import salted_join
from textpulse.operators.ordering import top_per_group
from textpulse.operators.results import (
    ALL,
    DELETED_AUTHOR,
    NO_COMMUNITY,
    join_results_to_posts,
)
from textpulse.operators.staging import stage
from textpulse.sources.dataset import Dataset


def daily_mood(analysed_posts: DataFrame) -> DataFrame:
    """Compute daily means and polarity counts per community, with the score change since its previous active day."""
    posts_with_day = analysed_posts.withColumn(
        "created_day", utc.epoch_to_date(col("created_utc"))
    )
    daily_stats = (
        posts_with_day.dropna(subset=["community", "created_day"])
        .groupBy("community", "created_day")
        .agg(
            count("*").alias("posts"),
            avg("score").alias("mean_score"),
            avg("magnitude").alias("mean_magnitude"),
            *sentiment.polarity_counts(col("score")),
        )
    )
    previous_score = lag("mean_score").over(
        Window.partitionBy("community").orderBy("created_day")
    )
    return daily_stats.withColumn("score_change", col("mean_score") - previous_score)


def class_counts(analysed_posts: DataFrame) -> DataFrame:
    """Count posts in each sentiment class per shard and community, with shard subtotals and a grand total."""
    has_no_polarity = sentiment.leaning(col("score")) == 0
    has_high_magnitude = col("magnitude") >= sentiment.MIXED_MAGNITUDE_THRESHOLD
    base_counts = analysed_posts.groupBy(
        "shard", coalesce("community", lit(NO_COMMUNITY)).alias("community")
    ).agg(
        count("*").alias("posts"),
        *sentiment.polarity_counts(col("score")),
        count_if(has_no_polarity & has_high_magnitude).alias("mixed"),
        count_if(has_no_polarity & ~has_high_magnitude).alias("neutral"),
    )
    count_cols = base_counts.columns[2:]
    grain = (
        when(grouping("shard") == 1, "total")
        .when(grouping("community") == 1, "shard")
        .otherwise("community")
    )
    rollup = base_counts.rollup("shard", "community").agg(
        grain.alias("grain"), *[F.sum(c).alias(c) for c in count_cols]
    )
    return rollup.fillna(ALL, ["shard", "community"]).select(
        "grain", "shard", "community", *count_cols
    )


def author_profiles(analysed_posts: DataFrame) -> DataFrame:
    """Compute each author's score statistics and expected score, the post-weighted mean of community baselines."""
    community_posts = analysed_posts.filter(col("community").isNotNull())
    activity = stage(
        community_posts.groupBy("author", "community").agg(
            count("*").alias("posts"),
            F.sum("score").alias("total"),
            F.min("score").alias("min_score"),
            F.max("score").alias("max_score"),
        )
    )
    baselines = activity.groupBy("community").agg(
        (F.sum("total") / F.sum("posts")).alias("baseline")
    )
    return (
        salted_join(
            activity.filter(col("author") != DELETED_AUTHOR),
            baselines,
            "community",
            "author",
        )
        .groupBy("author")
        .agg(
            F.sum("posts").alias("posts"),
            count("*").alias("communities"),
            (F.sum("total") / F.sum("posts")).alias("mean_score"),
            F.min("min_score").alias("min_score"),
            F.max("max_score").alias("max_score"),
            (F.sum(col("baseline") * col("posts")) / F.sum("posts")).alias(
                "expected_score"
            ),
        )
    )


def engagement(analysed_posts: DataFrame, min_posts: int = 10) -> DataFrame:
    """Correlate score and magnitude with log-transformed vote and comment counts for each community."""
    has_valid_metrics = (
        sentiment.is_finite(col("magnitude"))
        & (col("votes") >= 0)
        & (col("num_comments") >= 0)
    )
    score = col("score")
    magnitude = col("magnitude")
    log_votes = log1p("votes")
    log_comments = log1p("num_comments")
    return (
        analysed_posts.filter(col("community").isNotNull() & has_valid_metrics)
        .groupBy("community")
        .agg(
            count("*").alias("posts"),
            _correlation(score, log_votes).alias("score_votes"),
            _correlation(magnitude, log_votes).alias("magnitude_votes"),
            _correlation(magnitude, log_comments).alias("magnitude_comments"),
        )
        .filter(col("posts") >= min_posts)
    )


def _correlation(x: Column, y: Column) -> Column:
    """Return Pearson's r, or null if either column is constant, where ``corr`` would raise in ANSI mode."""
    r = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(
        (F.min(x) < F.max(x)) & (F.min(y) < F.max(y)) & r.isNotNull(),
        sentiment.clamp(r, -1.0, 1.0),
    )


def extreme_posts(analysed_posts: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each community's ``top_n`` most positive and most negative posts, breaking ties by higher magnitude."""
    nonzero_posts = analysed_posts.filter(
        col("community").isNotNull() & (col("score") != 0)
    )
    nonzero_posts = nonzero_posts.withColumn(
        "side", sentiment.polarity_label(col("score"))
    )
    top = top_per_group(
        nonzero_posts,
        ["community", "side"],
        [F.abs("score").desc(), desc("magnitude"), "id"],
        top_n,
    )
    return top.select("community", "side", "place", "id", "title", "score", "magnitude")


def _load_analysed_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    data = Dataset(spark, data_dir)
    return join_results_to_posts(data["scored_posts"], data["posts"])


def community_daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each community's daily sentiment.

    Returns one row per ``community`` and ``created_day`` with analysed posts: the post count, mean score and
    magnitude, clearly ``positive`` and ``negative`` counts, and the ``score_change`` since its previous active day.
    """
    return daily_mood(_load_analysed_posts(spark, data_dir))


def sentiment_class_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts per sentiment class by month and community, with subtotals.

    A post that is not clearly ``positive`` or ``negative`` is ``mixed`` if its magnitude is at least 1, otherwise
    ``neutral``. Returns rows at ``community``, ``shard`` and ``total`` ``grain``, with ``(all)`` in the
    rolled-up columns.
    """
    return class_counts(_load_analysed_posts(spark, data_dir))


def author_sentiment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each author's average sentiment with the baseline of their communities.

    Returns one row per known ``author``: their ``posts`` and ``communities`` counts, their mean, minimum and maximum
    score, and the ``expected_score``, the community means weighted by the author's post count in each.
    """
    return author_profiles(_load_analysed_posts(spark, data_dir))


def sentiment_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how post sentiment correlates with votes and comments in each community.

    Returns one row per ``community`` with ten or more posts with valid metrics: the correlations ``score_votes``,
    ``magnitude_votes`` and ``magnitude_comments``, each null if either variable is constant.
    """
    return engagement(_load_analysed_posts(spark, data_dir))


def extreme_posts_per_community(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each community's five most positive and five most negative posts.

    Returns one row per ``community``, polarity (``side``) and rank (``place``), with the post's ``id``, ``title``,
    ``score`` and ``magnitude``.
    """
    return extreme_posts(_load_analysed_posts(spark, data_dir))
