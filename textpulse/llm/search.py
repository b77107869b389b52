"""Exact top-k search by integer inner product. Scores query blocks against candidate shards and merges the results."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    desc,
    explode,
    floor,
    forall,
    inline,
    lit,
    map_entries,
    map_filter,
    map_from_entries,
    pmod,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)

from textpulse.llm.batches import list_array
from textpulse.llm.maxscore import IndexShard
from textpulse.operators.ordering import top_per_group
from textpulse.operators.staging import stage_with_metrics
from textpulse.session import shuffle_partitions


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    exclude_own_id: bool = False,
    shard_entries: int = 600_000,
    block_entries: int = 100_000,
) -> DataFrame:
    """Return each query's top ``k`` candidates (all if fewer) as ``query_id``, ``rank``, ``id`` and ``score``.

    Both inputs have an ``id`` and ``terms``, a map from term id to integer weight. Weights may be negative, and a
    missing or null weight is 0. Ties are broken by ascending id. Rows with a null id or map are dropped, and rows are
    deduplicated by id, keeping the maximum map. Weights that could overflow a 64-bit score raise an error.

    Each task holds one candidate shard and one query block, with roughly ``shard_entries`` and ``block_entries`` map
    entries respectively.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    queries, n_blocks = _assign_partitions(queries, block_entries, "block")
    candidates, n_shards = _assign_partitions(candidates, shard_entries, "shard")

    def search_shard(query_block: pa.Table, shard_rows: pa.Table) -> pa.Table:
        shard = IndexShard(shard_rows)
        ids = []
        scores = []
        for query_id, entries in zip(
            query_block["id"].to_pylist(), query_block["entries"]
        ):
            query = list(
                zip(*[field.to_pylist() for field in entries.values.flatten()])
            )
            top_ids, top_scores = shard.search(
                query, k, query_id if exclude_own_id else None
            )
            ids.append(top_ids)
            scores.append(top_scores)
        return pa.table(
            {
                "query_id": query_block["id"],
                "id": list_array(ids, np.int64),
                "score": list_array(scores, np.int64),
            }
        )

    def replicate_and_group(df: DataFrame, partition_column: str, n_partitions: int):
        replicated = df.withColumn(
            partition_column,
            explode(sequence(lit(0).cast("long"), lit(n_partitions - 1))),
        )
        return replicated.repartition(
            shuffle_partitions(df.sparkSession), "block", "shard"
        ).groupBy("block", "shard")

    cogrouped = replicate_and_group(queries, "shard", n_shards).cogroup(
        replicate_and_group(candidates, "block", n_blocks)
    )
    shard_results = cogrouped.applyInArrow(
        search_shard, "query_id long, id array<long>, score array<long>"
    )
    hits = shard_results.select("query_id", inline(arrays_zip("id", "score")))
    merged = top_per_group(hits, ["query_id"], [desc("score"), "id"], k)
    return merged.select("query_id", col("place").alias("rank"), "id", "score")


def quantise_vectors(
    vectors: DataFrame,
    scale: float,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Quantise vectors for ``top_k``: component ``x`` at index ``i`` becomes term ``i`` with weight floor(scale * x).

    Vectors that are null or contain a null or non-finite component are dropped.
    """
    vector = col(vector_column).cast("array<double>")
    is_finite = forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    entries = transform(vector, lambda x, i: struct(i, floor(x * float(scale))))
    return vectors.filter(is_finite).select(
        col(id_column).alias("id"), map_from_entries(entries).alias("terms")
    )


def _assign_partitions(
    df: DataFrame, entries_per_partition: int, partition_column: str
) -> tuple[DataFrame, int]:
    """Return one row per id, with its non-zero entries and hash partition id, along with the partition count."""
    nonzero_terms = map_filter(
        col("terms").cast("map<long, long>"), lambda _, weight: weight != 0
    )
    deduplicated = (
        df.filter(col("id").isNotNull() & col("terms").isNotNull())
        .groupBy(col("id").cast("long").alias("id"))
        .agg(F.max(map_entries(nonzero_terms)).alias("entries"))
    )
    staged, metrics = stage_with_metrics(deduplicated, load=F.sum(size("entries") + 1))
    n_partitions = (metrics["load"] or 0) // entries_per_partition + 1
    return (
        staged.withColumn(partition_column, pmod(xxhash64("id"), lit(n_partitions))),
        n_partitions,
    )
