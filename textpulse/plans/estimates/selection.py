"""Select posts for a paid model at low cost, using Bloom filters and stratified sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import ceil, col, count, lit, shiftright, xxhash64

from textpulse.operators import bloom
from textpulse.operators.backlog import pending
from textpulse.operators.latest import get_latest_crawls
from textpulse.operators.ordering import with_running_total
from textpulse.operators.staging import stage_with_metrics
from textpulse.sources.dataset import Dataset
from textpulse.sources.tables import Table

ROWS_PER_BLOCK = 50_000


def write_finished_bloom_filter(results: DataFrame, filter_path: str) -> None:
    """Write a Bloom filter of processed ids, using about three bytes per id."""
    Table(results.sparkSession, filter_path, bloom.FILTER_SCHEMA).replace(
        bloom.build_filter(results, "id")
    )


def find_definitely_pending(posts: DataFrame, filter_path: str) -> DataFrame:
    """Return ``(id, shard)`` for posts absent from the Bloom filter. False positives exclude a few pending posts."""
    filter_table = Table(
        posts.sparkSession, filter_path, bloom.FILTER_SCHEMA, read_only=True
    )
    if not filter_table.exists():
        raise FileNotFoundError(f"There is no summary at {filter_path}.")
    return bloom.filter_definitely_absent(
        get_latest_crawls(posts).select("id", "shard"), "id", filter_table.read()
    )


def stratified_sample(
    posts: DataFrame, stratum_col: str, one_in: int = 10, seed: int = 0
) -> DataFrame:
    """Sample exactly ``ceil(n / one_in)`` posts from each stratum of size ``n`` and add a sampling ``weight``.

    Posts are selected in order of a seeded hash of their id. The hash range is split into blocks so that ranking
    a large stratum is distributed across tasks.
    """
    hashed, metrics = stage_with_metrics(
        posts.withColumn("lot", xxhash64(lit(seed), "id")), posts=count("*")
    )
    block_bits = max((metrics["posts"] // ROWS_PER_BLOCK).bit_length(), 1)
    ranked = with_running_total(
        hashed, [stratum_col], shiftright("lot", 64 - block_bits), ["lot", "id"], lit(1)
    )
    sample_size = ceil(col("overall") / one_in)
    return ranked.filter(col("so_far") <= sample_size).select(
        *posts.columns, (col("overall") / sample_size).alias("weight")
    )


def approx_pending_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select pending posts using a Bloom filter of processed ids. Processed posts are never selected.

    Returns the ``id`` and ``shard`` of each selected post. About 3 in 10,000 pending posts are missed.
    """
    data = Dataset(spark, data_dir)
    filter_path = data.output("finished")
    write_finished_bloom_filter(data["scored_posts"], filter_path)
    return find_definitely_pending(data["posts"], filter_path)


def sample_posts_for_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 10% of each community's pending posts to estimate sentiment at low cost.

    Returns one row per sampled post: its ``community``, ``shard`` and ``weight``, the number of posts it
    represents. The sample is deterministic for a given archive.
    """
    data = Dataset(spark, data_dir)
    pending_posts = pending(get_latest_crawls(data["posts"]), data["scored_posts"])
    return stratified_sample(
        pending_posts.select("id", "community", "shard"), "community"
    )
