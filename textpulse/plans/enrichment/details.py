"""Sentence-level sentiment and individual entity mentions that explain a post's result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from textpulse.functions import sentiment
from textpulse.operators.analyzer import Analyzer
from textpulse.operators.tokens import post_documents
from textpulse.sources.dataset import Dataset


def sentence_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each sentence to show how it contributes to the post's sentiment.

    Returns one row per sentence of each post's latest version: its 1-based ``sentence_no``, number of
    ``tokens``, ``score`` and ``magnitude``. Posts without tokens produce no rows.
    """
    data = Dataset(spark, data_dir)
    sentences = Analyzer(data["lexicon"]).sentences(post_documents(data["posts"]))
    score = sentiment.score("value", lit(1))
    magnitude = sentiment.magnitude(F.abs("value"))
    return sentences.select(
        "id",
        "sentence_no",
        "tokens",
        score.alias("score"),
        magnitude.alias("magnitude"),
    )


def entity_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every mention of a known entity from the posts.

    Returns one row per mention: its ``sentence_no`` and starting ``token_no`` (both 1-based), the matched
    ``phrase``, and the entity's name and ``kind``. Mentions may overlap but are never nested.
    """
    data = Dataset(spark, data_dir)
    analyzer = Analyzer(aliases=data["entity_aliases"], catalog=data["entity_catalog"])
    return analyzer.mentions(post_documents(data["posts"]))
