"""Detect each post's language and score only the languages that the lexicon supports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from textpulse import schemas
from textpulse.operators.analyzer import Analyzer
from textpulse.operators.annotate import SCORED, SKIPPED
from textpulse.operators.language import detect_languages, with_language
from textpulse.operators.staging import cached
from textpulse.operators.tokens import post_documents
from textpulse.sources.dataset import Dataset
from textpulse.sources.results import ResultTable
from textpulse.sources.tables import Table

SKIPPED_POST_SCHEMA = schemas.record(id=schemas.STRING, lang=schemas.STRING)


def score_languages(
    posts: DataFrame,
    analyzer: Analyzer,
    target: str,
    skipped_target: str,
    stopwords: DataFrame | None = None,
    supported: Sequence[str] = ("en",),
    forced: str | None = None,
) -> None:
    """Append results for posts in a ``supported`` language to ``target`` and record the rest in ``skipped_target``.

    If set, ``forced`` overrides language detection for every post and ``stopwords`` is not required.
    """
    spark = posts.sparkSession
    is_supported = col("lang").isin(list(supported))
    docs = with_language(post_documents(posts), stopwords, forced)
    # Skipped posts go through the analyzer with a null body so that a single pass feeds both tables.
    with cached(
        analyzer.enrich(docs.withColumn("body", when(is_supported, col("body"))))
    ) as enriched:
        ResultTable(spark, target, lang=schemas.STRING).append(
            enriched.filter(is_supported)
        )
        Table(spark, skipped_target, SKIPPED_POST_SCHEMA).append(
            enriched.filter(~is_supported)
        )


def detect_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each post's language by counting stopword matches.

    Returns one row per post: the ``lang`` with the most stopword ``hits``, or ``und`` if there are none, and the
    post's number of ``tokens``. A stopword shared by several languages counts towards each of them.
    """
    data = Dataset(spark, data_dir)
    return detect_languages(post_documents(data["posts"]), data["language_stopwords"])


def score_supported_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score English posts, skip the rest and report the outcome for each post.

    Returns one row per post: its detected ``lang``, its ``outcome`` (``scored`` or ``skipped``), and for scored
    posts the ``score`` and ``magnitude``.
    """
    data = Dataset(spark, data_dir)
    target = data.output("results")
    skipped_target = data.output("skipped")
    score_languages(
        data["posts"],
        Analyzer(data["lexicon"]),
        target,
        skipped_target,
        data["language_stopwords"],
    )
    scored = ResultTable(spark, target).read().withColumn("outcome", lit(SCORED))
    skipped = (
        Table(spark, skipped_target, SKIPPED_POST_SCHEMA)
        .read()
        .withColumn("outcome", lit(SKIPPED))
    )
    return scored.unionByName(skipped, allowMissingColumns=True).select(
        "id", "lang", "outcome", "score", "magnitude"
    )
