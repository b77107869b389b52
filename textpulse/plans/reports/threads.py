"""Sentiment reports for comment threads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from textpulse.functions import sentiment
from textpulse.operators.analyzer import Analyzer
from textpulse.operators.latest import get_latest_crawls
from textpulse.operators.staging import stage
from textpulse.operators.tokens import documents
from textpulse.operators.trees import aggregate_subtrees
from textpulse.sources.dataset import Dataset


def comment_sentiment_by_post(
    posts: DataFrame, comments: DataFrame, analyzer: Analyzer
) -> DataFrame:
    """Compute the post score, pooled comment score and comment polarity counts for each post with comments."""
    thread_stats = (
        _tally_comment_sentiment(comments, analyzer, "post_id")
        .groupBy(col("post_id").alias("id"))
        .agg(
            sentiment.score(F.sum("net"), F.sum("sentences")).alias("comment_score"),
            count("*").alias("comment_count"),
            count_if(col("net") > 0).alias("positive"),
            count_if(col("net") < 0).alias("negative"),
        )
    )
    post_tallies = analyzer.tally(
        documents(
            get_latest_crawls(posts).join(thread_stats, "id"), *thread_stats.columns
        )
    )
    return post_tallies.select(
        "id", sentiment.score().alias("post_score"), *thread_stats.columns[1:]
    )


def tone_transitions(
    posts: DataFrame, comments: DataFrame, analyzer: Analyzer
) -> DataFrame:
    """Count parent-to-reply polarity transitions per community, with their share of replies to each parent polarity."""
    tallies = _tally_comment_sentiment(comments, analyzer, "post_id", "parent_id")
    labelled = stage(
        tallies.select(
            "id",
            "post_id",
            "parent_id",
            sentiment.polarity_label(col("net")).alias("reply_tone"),
        )
    )
    parents = labelled.select(
        col("id").alias("parent_id"), col("reply_tone").alias("parent_tone")
    )
    communities = (
        get_latest_crawls(posts)
        .select(col("id").alias("post_id"), "community")
        .dropna()
    )
    reply_count = F.sum("replies").alias("replies")
    # Pre-aggregate before each join to avoid skew from large threads and comments with many replies.
    counts = (
        labelled.filter(col("parent_id") != col("id"))
        .groupBy("parent_id", "post_id", "reply_tone")
        .agg(count("*").alias("replies"))
        .join(parents, "parent_id")
        .groupBy("post_id", "parent_tone", "reply_tone")
        .agg(reply_count)
        .join(communities, "post_id")
        .groupBy("community", "parent_tone", "reply_tone")
        .agg(reply_count)
    )
    parent_tone_total = F.sum("replies").over(
        Window.partitionBy("community", "parent_tone")
    )
    return counts.withColumn("reply_share", col("replies") / parent_tone_total)


def subtree_sentiment(comments: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Compute each comment's root and depth, and the aggregate sentiment of the comment and its descendants."""
    nodes = _tally_comment_sentiment(comments, analyzer, "parent_id").withColumn(
        "comments", lit(1)
    )
    return aggregate_subtrees(nodes, ["comments", "sentences", "net", "gross"]).select(
        "id",
        "root_id",
        "depth",
        (col("comments") - 1).alias("descendants"),
        sentiment.score().alias("branch_score"),
        sentiment.magnitude().alias("branch_magnitude"),
    )


def _tally_comment_sentiment(
    comments: DataFrame, analyzer: Analyzer, *columns: str
) -> DataFrame:
    return analyzer.tally(get_latest_crawls(comments).select("id", *columns, "body"))


def thread_reception(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each post's sentiment with that of its comments.

    Returns one row per post that has comments: its ``post_score``, the ``comment_score`` across all comment
    sentences, the ``comment_count``, and the number of net ``positive`` and net ``negative`` comments.
    """
    data = Dataset(spark, data_dir)
    return comment_sentiment_by_post(
        data["posts"], data["post_comments"], Analyzer(data["lexicon"])
    )


def reply_sentiment_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure sentiment transitions from parent comments to their replies in each community.

    Returns one row per ``community``, ``parent_tone`` and ``reply_tone``: the number of ``replies``, and their
    ``reply_share`` of all replies with the same ``community`` and ``parent_tone``.
    """
    data = Dataset(spark, data_dir)
    return tone_transitions(
        data["posts"], data["post_comments"], Analyzer(data["lexicon"])
    )


def comment_thread_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the reply trees and aggregate sentiment over each comment's subtree.

    A comment whose parent is missing is a root; comments in a cycle and their descendants are excluded. Returns one
    row per comment: its ``root_id``, ``depth`` and ``descendants``, and the score and magnitude of its subtree.
    """
    data = Dataset(spark, data_dir)
    return subtree_sentiment(data["post_comments"], Analyzer(data["lexicon"]))
