"""Topic clustering of posts, using k-means with cosine distance on TF-IDF vectors."""

from __future__ import annotations

import logging

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    avg,
    broadcast,
    col,
    count,
    desc,
    explode,
    lit,
    max_by,
    pmod,
    struct,
    transform,
    when,
    xxhash64,
)

from textpulse.learning.features import distinct_words
from textpulse.operators.ordering import top_per_group
from textpulse.operators.results import join_results_to_posts
from textpulse.operators.staging import cached, repartition_if_small, stage_with_metrics
from textpulse.operators.tokens import documents
from textpulse.sources.dataset import Dataset

log = logging.getLogger(__name__)

NUM_TOPICS = 20
NUM_TOP_WORDS = 10
BUCKETS_PER_WORD = 4
MIN_NUM_FEATURES = 1 << 12


def train_topics(
    docs: DataFrame,
    path: str,
    topics: int = NUM_TOPICS,
    max_features: int = 1 << 17,
    min_posts: int = 0,
    tolerance: float = 1e-3,
    max_iterations: int = 100,
    seed: int = 1,
) -> None:
    """Train a topic model on ``body`` and save it along with a ``words`` table of each topic's top words.

    All words are hashed into at most ``max_features`` buckets; ``min_posts`` sets a minimum document frequency.
    Texts are deduplicated so that a bot cannot dominate topics. Training stops when no centroid moves by a cosine
    distance of ``tolerance``, or with a warning after ``max_iterations``.
    """
    empty_doc = docs.sparkSession.range(1, numPartitions=1).select(array())
    with cached(
        docs.select(distinct_words("body").alias("words")).union(empty_doc).distinct()
    ) as unique_docs:
        counts = (
            unique_docs.select(explode("words").alias("word")).groupBy("word").count()
        )
        word_counts, metrics = stage_with_metrics(counts, words=count("*"))
        num_features = min(
            max(BUCKETS_PER_WORD * metrics["words"], MIN_NUM_FEATURES), max_features
        )
        hashing_tf = HashingTF(
            inputCol="codes", outputCol="counts", numFeatures=num_features, binary=True
        )
        hashed_docs = _with_word_hashes(unique_docs).select("codes")
        # Add one row without the sentinel token so that the sentinel gets a small, nonzero IDF weight.
        term_frequencies = hashing_tf.transform(hashed_docs.union(empty_doc))
        idf_model = IDF(
            inputCol="counts", outputCol="features", minDocFreq=min_posts
        ).fit(term_frequencies)
        kmeans = KMeans(
            k=topics,
            distanceMeasure="cosine",
            tol=tolerance,
            maxIter=max_iterations,
            seed=seed,
        )
        kmeans_model = kmeans.setPredictionCol("topic").fit(
            idf_model.transform(hashing_tf.transform(hashed_docs))
        )
    if kmeans_model.summary.numIter == max_iterations:
        log.warning("The topics did not converge in %d iterations", max_iterations)
    PipelineModel([hashing_tf, idf_model, kmeans_model]).save(f"{path}/model")
    _get_top_words(kmeans_model.clusterCenters(), word_counts).coalesce(
        1
    ).write.parquet(f"{path}/words")


def _get_top_words(centroids: list[np.ndarray], word_counts: DataFrame) -> DataFrame:
    """Return the most frequent word in each of a topic's highest-weighted hash buckets, for every topic."""
    top_buckets = [
        (topic, int(bucket), float(centroid[bucket]))
        for topic, centroid in enumerate(centroids)
        for bucket in np.argsort(-centroid, kind="stable")[: NUM_TOP_WORDS + 1]
        if centroid[bucket] > 0
    ]
    buckets = word_counts.sparkSession.createDataFrame(
        top_buckets, "topic int, slot int, weight double"
    )
    bucket_words = (
        word_counts.join(
            broadcast(buckets),
            pmod(F.hash(xxhash64("word")), lit(len(centroids[0]))) == col("slot"),
        )
        .groupBy("topic", "slot", "weight")
        .agg(max_by("word", struct("count", "word")).alias("word"))
    )
    ranked = top_per_group(
        bucket_words, ["topic"], [desc("weight"), "word"], NUM_TOP_WORDS
    )
    return ranked.select("topic", "place", "word", "weight")


def assign_topics(docs: DataFrame, path: str) -> DataFrame:
    """Replace ``body`` with the ID of the nearest ``topic``."""
    hashed_docs = _with_word_hashes(docs.withColumn("words", distinct_words("body")))
    return (
        PipelineModel.load(f"{path}/model")
        .transform(hashed_docs)
        .select(*docs.drop("body").columns, "topic")
    )


def _with_word_hashes(docs: DataFrame) -> DataFrame:
    """Hash ``words`` into ``codes``, appending a sentinel token so that empty posts have a nonzero vector."""
    return docs.withColumn(
        "codes", transform(array_append("words", ""), lambda word: xxhash64(word))
    )


def post_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the analysed posts into topics and attach the topic's mean score to each post.

    Returns one row per analysed post: its stored ``score``, its ``topic`` from 0 to 19, learned from text only,
    and ``topic_score``, the mean score of all posts in that topic.
    """
    dataset = Dataset(spark, data_dir)
    path = dataset.output("topics")
    docs = repartition_if_small(
        documents(
            join_results_to_posts(dataset["scored_posts"], dataset["posts"]),
            "id",
            "score",
        )
    )
    train_topics(docs, path)
    topic_means = array(
        *[avg(when(col("topic") == topic, col("score"))) for topic in range(NUM_TOPICS)]
    )
    assigned, metrics = stage_with_metrics(assign_topics(docs, path), means=topic_means)
    return assigned.withColumn(
        "topic_score", lit(metrics["means"]).cast("array<double>")[col("topic")]
    )
