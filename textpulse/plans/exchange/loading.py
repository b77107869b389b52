"""Validate raw input and load it into post tables, quarantining invalid records."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    struct,
    to_json,
    when,
)

from textpulse import schemas
from textpulse.functions import utc
from textpulse.functions.messages import ACCEPTED, KEEP_NULLS
from textpulse.operators import messages
from textpulse.operators.latest import get_latest_crawls
from textpulse.operators.staging import cached, stage
from textpulse.sources.dataset import Dataset
from textpulse.sources.tables import Table

DUMP_LINE_SCHEMA = schemas.record(schemas.CRAWLED_POST, unreadable=schemas.STRING)
QUARANTINED_LINE_SCHEMA = schemas.record(
    shard=schemas.STRING, id=schemas.STRING, reason=schemas.STRING, line=schemas.STRING
)
DECODED_POST_SCHEMA = schemas.record(
    schemas.POST, message_id=schemas.LONG, publish_time=schemas.TIMESTAMP
)


def post_table(spark: SparkSession, path: str) -> Table:
    """Return a post table partitioned by ``shard``, so reads of a month or year can prune partitions."""
    return Table(spark, path, schemas.CRAWLED_POST, partition_by="shard")


def load_dumps(
    spark: SparkSession, dumps_dir: str, target: str, quarantine: str
) -> DataFrame:
    """Build the post table from the folders ``dumps/shard=MONTH`` of JSON lines, and account for every line.

    Each id keeps its latest crawl across all months; its other lines are *superseded*. Lines that cannot
    be read or lack their key, and posts without any text, are *rejected* into the quarantine. Both tables
    are replaced, so loading the same dumps again changes nothing.
    """
    raw_df = stage(
        spark.read.schema(DUMP_LINE_SCHEMA).json(
            dumps_dir, columnNameOfCorruptRecord="unreadable"
        )
    )
    reject_reason = when(col("unreadable").isNotNull(), "unreadable").when(
        col("id").isNull() | col("retrieved_on").isNull(), "missing_key"
    )
    line = coalesce(
        "unreadable", to_json(struct(*schemas.CRAWLED_POST.names), KEEP_NULLS)
    )
    no_text_line = when(col("title").isNull() & col("selftext").isNull(), line)
    latest_df = get_latest_crawls(
        raw_df.filter(reject_reason.isNull()).withColumn("line", no_text_line)
    )

    posts_table = post_table(spark, target)
    rejects_table = Table(spark, quarantine, QUARANTINED_LINE_SCHEMA)
    invalid_df = raw_df.filter(reject_reason.isNotNull()).select(
        "shard", "id", reject_reason.alias("reason"), line.alias("line")
    )
    rejects_table.replace(
        invalid_df.union(
            latest_df.filter(col("line").isNotNull()).select(
                "shard", "id", lit("no_text"), "line"
            )
        )
    )
    posts_table.replace(latest_df.filter(col("line").isNull()))

    is_late = utc.month_label(utc.epoch_to_date(col("created_utc"))) != col("shard")
    char_count = length(concat_ws("", "title", "selftext"))
    # Superseded = valid lines minus latest crawls, so add 1 for each valid line and -1 for each latest crawl.
    return _sum_by_shard(
        _select_shard_counters(
            raw_df, rows_read=lit(1), superseded=reject_reason.isNull()
        ),
        _select_shard_counters(latest_df, superseded=lit(-1)),
        _select_shard_counters(rejects_table.read(), rejected=lit(1)),
        _select_shard_counters(
            posts_table.read(), loaded=lit(1), late=is_late, characters=char_count
        ),
    )


def _select_shard_counters(df: DataFrame, **counters: Column) -> DataFrame:
    return df.select(
        "shard",
        *[counter.cast("int").alias(name) for name, counter in counters.items()],
    )


def _sum_by_shard(*counter_dfs: DataFrame) -> DataFrame:
    combined_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        counter_dfs,
    )
    sums = [
        coalesce(F.sum(name), lit(0)).alias(name)
        for name in combined_df.columns
        if name != "shard"
    ]
    return combined_df.groupBy("shard").agg(*sums)


def decode_archive(archive: DataFrame, target: str, rejects: str) -> None:
    """Deduplicate and decode messages, writing posts to ``target`` and the rest, with raw bytes, to ``rejects``."""
    spark = archive.sparkSession
    with cached(
        messages.decode(archive.drop("attributes").dropDuplicates(["message_id"]))
    ) as decoded_df:
        Table(spark, target, DECODED_POST_SCHEMA).replace(messages.accepted(decoded_df))
        Table(spark, rejects, schemas.REJECTED_MESSAGE).replace(
            messages.refused(decoded_df)
        )


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the archived topic messages into posts and rejects, and report each message's outcome.

    Returns one row per ``message_id``. Its ``outcome`` is ``malformed`` if the payload is not a single JSON object,
    ``missing_id`` if it has no id, and otherwise ``accepted``, with the post's ``id``, ``title`` and ``selftext``.
    """
    data = Dataset(spark, data_dir)
    target = data.output("posts")
    rejects = data.output("rejects")
    decode_archive(data["topic_messages"], target, rejects)
    posts_df = Table(spark, target, DECODED_POST_SCHEMA).read()
    rejected_df = Table(spark, rejects, schemas.REJECTED_MESSAGE).read()
    return posts_df.select(
        "message_id", lit(ACCEPTED).alias("outcome"), *schemas.POST.names
    ).unionByName(
        rejected_df.select("message_id", col("reason").alias("outcome")),
        allowMissingColumns=True,
    )
