"""Estimate word valences from an external model's scores or from co-occurrence with lexicon terms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    when,
)

from textpulse.functions import sentiment
from textpulse.learning import features
from textpulse.learning.regression import Solver, TermRegression
from textpulse.learning.sentiment import sentence_terms
from textpulse.operators.joins import LookupTable, repeated_join
from textpulse.operators.results import join_results_to_posts
from textpulse.operators.staging import (
    cached,
    repartition_if_small,
    stage,
    stage_with_metrics,
)
from textpulse.operators.tokens import documents, post_documents
from textpulse.sources.dataset import Dataset

PROPAGATION_STEPS = 10
# Polarities with an absolute value below this are treated as rounding error and set to 0.
EPSILON = 1e-9


def fit_valences(
    docs: DataFrame, min_posts: int = 5, solver: Solver = Solver()
) -> DataFrame:
    """Estimate ``(term, posts, valence)`` from ``(body, score)`` for terms in at least ``min_posts`` posts.

    A valence is the term's regression weight on the lexicon scale, i.e. its contribution to a sentence's value.
    """
    model = TermRegression.fit(sentence_terms(docs), solver, score=col("score"))
    frequent_terms = (
        docs.select(explode(features.distinct_words("body")).alias("term"))
        .groupBy("term")
        .agg(count("*").alias("posts"))
        .filter(col("posts") >= min_posts)
    )
    # Use a sort-merge join: both sides grow with the vocabulary, however small Spark estimates them to be.
    weighted_terms = frequent_terms.join(model.weights.hint("merge"), "term")
    valence = sentiment.MAX_VALENCE * sentiment.clamp(col("predicted_score"), -1.0, 1.0)
    return weighted_terms.select("term", "posts", valence.alias("valence"))


def propagate_valences(
    docs: DataFrame,
    lexicon: DataFrame,
    stopwords: DataFrame,
    steps: int = PROPAGATION_STEPS,
) -> DataFrame:
    """Return ``(term, posts, polarity)`` for out-of-lexicon words in ``body``, excluding stopwords.

    Each label propagation step sets a post's value to the mean of its terms, then an unknown term's value to
    the mean of its posts. Lexicon valences are fixed, so they are pre-aggregated into one value per post.
    """
    unknown_terms = stage(_extract_unknown_terms(docs, lexicon, stopwords))
    term_stats = unknown_terms.groupBy("term").agg(
        count("*").alias("posts"), avg("listed_part").alias("polarity")
    )
    terms, metrics = stage_with_metrics(
        term_stats.withColumn("term_no", monotonically_increasing_id()),
        terms=count("*"),
    )
    edges = stage(
        LookupTable(terms.select("term", "term_no"), "term")
        .join(unknown_terms, "inner")
        .drop("term")
    )
    mean = (F.max("listed_part") + F.sum(col("polarity") / col("size"))).alias("mean")
    polarities = terms.select("term_no", "polarity")
    with (
        repeated_join(edges, "term_no", "post_no", metrics["terms"]) as join_edges,
        cached(
            edges.repartition("post_no").select("post_no", "term_no")
        ) as edges_by_post,
    ):
        edges_by_post.count()
        # The first step was computed above: unknown terms start at 0, so a post's mean equals its listed_part.
        for _ in range(steps - 1):
            post_means = join_edges(polarities).groupBy("post_no").agg(mean)
            contributions = edges_by_post.join(
                post_means.hint("shuffle_hash"), "post_no"
            )
            polarities = stage(
                contributions.groupBy("term_no").agg(avg("mean").alias("polarity"))
            )
    polarity = when(F.abs("polarity") < EPSILON, 0.0).otherwise(col("polarity"))
    return (
        terms.drop("polarity")
        .join(polarities, "term_no")
        .select("term", "posts", polarity.alias("polarity"))
    )


def _extract_unknown_terms(
    docs: DataFrame, lexicon: DataFrame, stopwords: DataFrame
) -> DataFrame:
    """Return one row per post and out-of-lexicon ``term``.

    ``size`` is the post's term count and ``listed_part`` is the lexicon terms' contribution to its mean.
    """
    ignored_terms = (
        lexicon.filter("negator")
        .select("term")
        .union(stopwords.select("stopword"))
        .distinct()
    )
    known_terms = lexicon.select("term", "valence").join(
        ignored_terms.withColumn("ignored", lit(True)), "term", "full"
    )
    # Numeric keys join faster than string IDs. Sorting first keeps them deterministic across task retries.
    posts = docs.sortWithinPartitions("id").withColumn(
        "post_no", monotonically_increasing_id()
    )
    words = posts.select(
        "id", "post_no", explode(features.distinct_words("body")).alias("term")
    )
    post_window = Window.partitionBy("id")
    return (
        LookupTable(known_terms, "term")
        .join(words)
        .filter(col("ignored").isNull())
        .select(
            "*",
            count("*").over(post_window).alias("size"),
            F.sum("valence").over(post_window).alias("listed_sum"),
        )
        .filter(col("valence").isNull())
        .selectExpr(
            "post_no", "term", "size", "coalesce(listed_sum, 0) / size AS listed_part"
        )
    )


def learn_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a valence for every frequent word from the stored scores, for comparison with the lexicon.

    Returns one row per ``term`` found in five or more analysed ``posts``: its learned ``valence`` in [-4, 4], and
    the lexicon's ``listed_valence``, which is not used in training.
    """
    data = Dataset(spark, data_dir)
    docs = repartition_if_small(
        documents(join_results_to_posts(data["scored_posts"], data["posts"]), "score")
    )
    lexicon_valences = data["lexicon"].select(
        "term", col("valence").alias("listed_valence")
    )
    return fit_valences(docs).join(lexicon_valences, "term", "left")


def spread_term_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate polarities for out-of-lexicon words from the lexicon terms in the same posts.

    Requires no labels. Returns one row per out-of-lexicon ``term``, excluding stopwords: the number of ``posts``
    containing it, and its ``polarity`` in [-4, 4] after ten propagation steps.
    """
    data = Dataset(spark, data_dir)
    return propagate_valences(
        post_documents(data["posts"]), data["lexicon"], data["language_stopwords"]
    )
