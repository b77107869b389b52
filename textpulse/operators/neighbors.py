"""Approximate cosine nearest neighbors of dense vectors at a target recall (random hyperplane LSH; Charikar, 2002)."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    desc,
    exists,
    explode,
    floor,
    greatest,
    least,
    lit,
    pandas_udf,
    pmod,
    sequence,
    xxhash64,
)

from textpulse.operators.joins import salted_join
from textpulse.operators.ordering import top_per_group
from textpulse.operators.staging import stage, stage_with_metrics

BUCKET_SIZE = 1_024
RECALL = 0.95


def nearest_vectors(
    vectors: DataFrame,
    k: int,
    bucket_size: int = BUCKET_SIZE,
    recall: float = RECALL,
    seed: int = 1,
) -> DataFrame:
    """Return the top ``k`` ``(key, place, neighbor, cosine)`` rows per ``(key, vector)``. Keys must be unique strings.

    Each hash table assigns similar vectors to buckets of about ``bucket_size``, within which all pairs are compared.
    The collision probability of two vectors depends on their angle. Tables are added until the mean collision
    probability of the neighbors found so far reaches ``recall``. The true neighbors are at least as close, so their
    expected recall is at least as high. A zero vector has no direction and gets neighbors from its own bucket.
    """
    if not 0 < recall < 1:
        raise ValueError("recall must lie between 0 and 1.")
    flagged = vectors.select(
        "key", "vector", exists("vector", lambda x: x != 0).alias("directed")
    )
    vectors, metrics = stage_with_metrics(
        flagged, vectors=F.count("*"), directed=count_if("directed")
    )
    num_bits = math.ceil(math.log2(max(metrics["vectors"] / bucket_size, 1)))
    expected_pairs = metrics["directed"] * min(k, metrics["vectors"] - 1)
    nearest, tables = None, range(num_bits + 1)
    while tables:
        pairs = _find_bucket_neighbors(vectors, k, bucket_size, num_bits, tables, seed)
        pairs = pairs if nearest is None else pairs.unionByName(nearest.drop("place"))
        unique_pairs = pairs.groupBy("key", "directed", "neighbor").agg(
            F.max("cosine").alias("cosine")
        )
        nearest = stage(
            top_per_group(unique_pairs, ["key"], [desc("cosine"), "neighbor"], k)
        )
        histogram = (
            nearest.where("directed")
            .groupBy(floor(col("cosine") * 100) / 100)
            .count()
            .collect()
        )
        # Early estimates are too high because they use poor candidates, so at most double the table count per round.
        tables = range(
            tables.stop,
            _estimate_num_tables(
                histogram, expected_pairs, num_bits, recall, at_most=2 * tables.stop
            ),
        )
    return nearest.select("key", "place", "neighbor", "cosine")


def _estimate_num_tables(
    histogram: list[tuple[float, int]],
    expected_pairs: int,
    num_bits: int,
    recall: float,
    at_most: int,
) -> int:
    """Estimate the hash tables needed for ``recall`` from a cosine histogram. Missing neighbors count as cosine 0."""
    cosines, counts = np.array(
        [*histogram, (0, expected_pairs - sum(count for _, count in histogram))], float
    ).T
    miss_prob = 1 - (1 - np.arccos(cosines.clip(-0.99, 1)) / np.pi) ** num_bits
    return next(
        (
            n
            for n in range(1, at_most)
            if counts @ miss_prob**n <= (1 - recall) * expected_pairs
        ),
        at_most,
    )


def _find_bucket_neighbors(
    vectors: DataFrame,
    k: int,
    bucket_size: int,
    num_bits: int,
    tables: range,
    seed: int,
) -> DataFrame:
    """Find each vector's nearest neighbors in its buckets. Large buckets are split into chunks, compared pairwise."""

    @pandas_udf("array<long>")
    def hash_to_buckets(batch: pd.Series) -> pd.Series:
        points = np.stack(batch)
        planes = np.random.default_rng([seed, tables.start]).standard_normal(
            (points.shape[1], len(tables) * num_bits)
        )
        sign_bits = (points @ planes > 0).reshape(len(points), len(tables), num_bits)
        return pd.Series(
            list(
                (sign_bits @ (1 << np.arange(num_bits))) * len(tables)
                + np.arange(len(tables))
            )
        )

    def find_tile_neighbors(tile: pd.DataFrame) -> pd.DataFrame:
        tile = tile.sort_values("key")
        keys = tile["key"].to_numpy()
        points = np.stack(tile["vector"]).astype(float)
        points /= np.maximum(
            np.linalg.norm(points, axis=1, keepdims=True), np.finfo(float).tiny
        )
        cosines = (points @ points.T).round(12)
        np.fill_diagonal(cosines, -np.inf)
        top_indices = np.argsort(-cosines, axis=1, kind="stable")[
            :, : min(k, len(keys) - 1)
        ]
        rows = np.arange(len(keys)).repeat(top_indices.shape[1])
        columns = top_indices.ravel()
        return tile.iloc[rows][["key", "directed"]].assign(
            neighbor=keys[columns], cosine=cosines[rows, columns]
        )

    hashed = stage(vectors.withColumn("bucket", explode(hash_to_buckets("vector"))))
    chunk_counts = hashed.groupBy("bucket").agg(
        ceil(F.count("*") / bucket_size).alias("parts")
    )
    chunk_id = pmod(xxhash64("key"), "parts")
    return (
        salted_join(hashed, chunk_counts, "bucket", "key")
        .withColumn("other", explode(sequence(lit(0), col("parts") - 1)))
        .groupBy("bucket", least(chunk_id, "other"), greatest(chunk_id, "other"))
        .applyInPandas(
            find_tile_neighbors,
            "key string, directed boolean, neighbor string, cosine double",
        )
    )
