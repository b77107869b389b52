"""Entity embeddings trained on the context words around each mention.

The vectors factorise the positive pointwise mutual information (PPMI) of entities and words (Levy and Goldberg,
"Neural Word Embedding as Implicit Matrix Factorization", 2014). The texts are scanned once to count
co-occurrences; the factorisation uses only those counts and keeps both factor matrices distributed.
"""

from __future__ import annotations

import logging

from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    explode,
    greatest,
    lit,
    sqrt,
    try_divide,
    zip_with,
)

from textpulse.operators.analyzer import Analyzer
from textpulse.operators.joins import salted_join
from textpulse.operators.neighbors import nearest_vectors
from textpulse.operators.ordering import with_row_number
from textpulse.operators.staging import stage, stage_with_metrics
from textpulse.operators.tokens import post_documents
from textpulse.sources.dataset import Dataset

log = logging.getLogger(__name__)

DIMENSIONS = 32
CONTEXT_TOKENS = 8
INITIAL_ITERATIONS = 4
NUM_NEIGHBORS = 10


def count_context_words(
    posts: DataFrame, analyzer: Analyzer, reach: int = CONTEXT_TOKENS
) -> DataFrame:
    """Return ``(entity_name, word, count)`` for words within ``reach`` tokens of a mention in the same sentence."""
    mentions = analyzer.mentions(post_documents(posts), context=reach)
    words = mentions.select("entity_name", explode("near").alias("word")).dropna()
    return words.groupBy("entity_name", "word").count()


def train_embeddings(
    counts: DataFrame,
    path: str,
    dimensions: int = DIMENSIONS,
    tolerance: float = 0.05,
    max_iterations: int = 64,
    seed: int = 1,
) -> DataFrame:
    """Train and return ``(entity_name, vector)`` for every entity with context words, saving it to a new folder.

    The iteration count doubles until the mean cosine distance between successive fits is below ``tolerance``.
    Training stops with a warning if that would require more than ``max_iterations``.
    """
    spark = counts.sparkSession
    counts, metrics = stage_with_metrics(counts, total=F.sum("count"))
    entities = with_row_number(
        counts.groupBy("entity_name").agg(F.sum("count").alias("of_entity")),
        ["entity_name"],
        "id",
    )
    words = with_row_number(
        counts.groupBy("word").agg(F.sum("count").alias("of_word")), ["word"], "item"
    )
    vectors = entities.select(
        "entity_name", array().cast("array<float>").alias("vector")
    )
    if metrics["total"]:
        lift = (
            col("count") * float(metrics["total"]) / col("of_entity") / col("of_word")
        )
        with_entity_totals = stage(salted_join(counts, entities, "entity_name", "word"))
        ratings = salted_join(with_entity_totals, words, "word", "id").select(
            col("id").alias("user"),
            "item",
            greatest(F.log(lift), lit(0.0)).alias("rating"),
        )
        num_blocks = spark.sparkContext.defaultParallelism
        als = ALS(rank=dimensions, implicitPrefs=True, seed=seed).setNumBlocks(
            num_blocks
        )
        factors = _fit_until_converged(als, stage(ratings), tolerance, max_iterations)
        vectors = entities.join(factors, "id").select("entity_name", "vector")
    vectors.write.parquet(path)
    return spark.read.schema(vectors.schema).parquet(path)


def _fit_until_converged(
    als: ALS, ratings: DataFrame, tolerance: float, max_iterations: int
) -> DataFrame:
    """Refit ALS with doubling iteration counts and return the final ``(id, vector)`` factors.

    Spark's ALS has no warm start, but with a fixed seed a longer fit repeats the iterations of a shorter one.
    """

    def fit_factors(iterations: int) -> DataFrame:
        return stage(
            als.setMaxIter(iterations).fit(ratings).userFactors.toDF("id", "vector")
        )

    def dot(left: str, right: str) -> Column:
        return aggregate(
            zip_with(left, right, lambda a, b: a * b), lit(0.0), lambda acc, x: acc + x
        )

    cosine = try_divide(
        dot("vector", "earlier"),
        sqrt(dot("vector", "vector") * dot("earlier", "earlier")),
    )
    iterations = min(INITIAL_ITERATIONS, max_iterations)
    factors = fit_factors(iterations)
    while (iterations := 2 * iterations) <= max_iterations:
        previous_factors = factors.toDF("id", "earlier")
        factors = fit_factors(iterations)
        if (
            factors.join(previous_factors, "id").agg(avg(1 - cosine)).first()[0] or 0.0
        ) < tolerance:
            return factors
    log.warning("The entity vectors did not converge in %d iterations", max_iterations)
    return factors


def entity_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an embedding for each mentioned entity and list its ten nearest neighbours by cosine similarity.

    Returns one row per entity and rank (``place``), with the ``neighbor`` and its ``cosine`` similarity. Close
    neighbours are candidates for the same alias group or theme.
    """
    data = Dataset(spark, data_dir)
    counts = count_context_words(
        data["posts"], Analyzer(aliases=data["entity_aliases"])
    )
    vectors = train_embeddings(counts, data.output("vectors")).withColumnRenamed(
        "entity_name", "key"
    )
    return nearest_vectors(vectors, NUM_NEIGHBORS).withColumnRenamed(
        "key", "entity_name"
    )
