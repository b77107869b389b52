"""Helpers for reading and filtering corpus tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    crc32,
    lit,
    make_valid_utf8,
    min_by,
    struct,
    to_json,
    xxhash64,
)

from textpulse.operators import joins
from textpulse.operators.staging import stage_with_metrics


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``conversations`` or ``embeddings``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def sanitize_text(col_name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(col_name).cast("string"), lit(""))).alias(
        col_name
    )


def text_hash() -> Column:
    """Hash ``text`` to distinguish rows that share a ``doc_id`` but have different texts."""
    return xxhash64(col("text").cast("string")).alias("text_hash")


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the ``doc_id`` string modulo ``num_folds`` is ``fold``. Null IDs are in no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def filter_kept_rows(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Filter ``docs`` using ``keep_flags`` (``doc_id``, ``text_hash``, ``kept``; one row per input row).

    Rows are deduplicated by ID and text. Only rejected or duplicate keys are joined with the documents, so the
    texts are not shuffled as long as those keys are few enough to broadcast.
    """
    key_stats = keep_flags.groupBy(struct("doc_id", "text_hash").alias("key")).agg(
        bool_or("kept").alias("kept"), count("*").alias("times")
    )
    rejected_or_duplicate_keys, metrics = stage_with_metrics(
        key_stats.filter(~col("kept") | (col("times") > 1)),
        keys=count("*"),
        repeated=count_if("kept"),
    )
    if metrics["keys"] <= joins.MAX_BROADCAST_ROWS:
        rejected_or_duplicate_keys = broadcast(rejected_or_duplicate_keys)
    keyed_docs = docs.select(
        struct(doc_id(), text_hash()).alias("key"), struct("*").alias("row")
    )
    filtered_docs = keyed_docs.join(rejected_or_duplicate_keys, "key", "left_anti")
    if metrics["repeated"]:
        duplicate_docs = keyed_docs.join(
            rejected_or_duplicate_keys.filter("kept"), "key", "left_semi"
        )
        filtered_docs = filtered_docs.union(
            duplicate_docs.groupBy("key").agg(min_by("row", to_json("row")))
        )
    return filtered_docs.select("row.*")
