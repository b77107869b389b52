"""Post sources: SQL queries, monthly shards and synthetic probe posts."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, concat_ws, lit, md5, regexp_replace

from textpulse import schemas
from textpulse.sources.tables import conform_to_schema

# A probe's title and text are these prefixes followed by its id.
PROBE_TITLE = "title_"
PROBE_TEXT = "selftext happy "
# Probes are distinguished from real posts by their UUID-formatted id.
PROBE_ID = r"^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}\z"


def read_query(
    spark: SparkSession, query: str, tables: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    """Read posts with a SQL query over catalog tables or ``tables``, which are registered as temporary views."""
    for name, df in (tables or {}).items():
        df.createOrReplaceTempView(name)
    return to_posts(spark.sql(query))


def to_posts(df: DataFrame) -> DataFrame:
    """Select ``id``, ``title`` and ``selftext`` as strings, filling missing columns with null."""
    return conform_to_schema(df, schemas.POST)


def read_month(posts_df: DataFrame, month: str) -> DataFrame:
    """Filter posts to one monthly shard, such as ``2017_04``."""
    return posts_df.filter(col("shard") == month)


def read_months(posts_df: DataFrame, prefix: str) -> DataFrame:
    """Filter posts to the shards whose names start with ``prefix``, such as a year."""
    return posts_df.filter(col("shard").startswith(prefix))


def generate_probe_posts(
    spark: SparkSession, count: int, seed: str | None = None, streaming: bool = False
) -> DataFrame:
    """Generate synthetic posts with known positive sentiment for end-to-end deployment checks.

    Returns ``count`` posts (at least one). With ``streaming``, emits that many per micro-batch.
    """
    count = max(1, count)
    seed = seed or uuid.uuid4().hex
    if streaming:
        sequence_df = (
            spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", count)
            .load()
        )
    else:
        sequence_df = spark.range(count).toDF("value")
    return sequence_df.select(generate_probe_id(seed, col("value")).alias("id")).select(
        "id",
        concat(lit(PROBE_TITLE), "id").alias("title"),
        concat(lit(PROBE_TEXT), "id").alias("selftext"),
    )


def generate_probe_id(seed: str, number: Column) -> Column:
    """Build a deterministic UUID-formatted id from ``seed`` and ``number``, so task retries produce the same ids."""
    digest = md5(concat_ws(":", lit(seed), number.cast("string")))
    return regexp_replace(digest, "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5")
