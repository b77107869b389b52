"""Select and batch the posts that still need analysis."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_set,
    desc_nulls_last,
    floor,
    input_file_name,
    lit,
)

from textpulse.operators.joins import LookupTable
from textpulse.operators.latest import get_latest_crawls
from textpulse.operators.ordering import with_row_number
from textpulse.operators.staging import stage


def mark_finished(posts: DataFrame, results: DataFrame) -> DataFrame:
    """Add a ``finished`` flag that is true if the post's id has any result."""
    finished_ids = results.select("id").distinct().withColumn("finished", lit(True))
    return posts.join(finished_ids, "id", "left").withColumn(
        "finished", col("finished").isNotNull()
    )


def pending(
    posts: DataFrame, results: DataFrame, null_aware: bool = False
) -> DataFrame:
    """Return the posts whose id has no result.

    Null ids in ``results`` are ignored by default. ``null_aware`` applies SQL ``NOT IN`` semantics instead,
    where a null id in ``results`` excludes every post, without broadcasting the results.
    """
    # Spark would push an anti join below the crawl deduplication and shuffle every duplicate.
    unfinished = mark_finished(posts, results).filter(~col("finished")).drop("finished")
    if not null_aware:
        return unfinished
    has_null_id = results.agg(bool_or(col("id").isNull())).scalar()
    return unfinished.filter(
        has_null_id.isNull() | (~has_null_id & col("id").isNotNull())
    )


def select_batch_by_id(posts: DataFrame, cap: int) -> DataFrame:
    """Return the ``cap`` posts with the smallest ids. Expects one row per id.

    Only the ids are sorted. The cutoff is applied as a filter on ``id``, which is pushed down to the scans.
    """
    validate_cap(cap)
    cutoff_row = (
        with_row_number(posts.select("id"), ["id"], "position")
        .filter(col("position") == cap)
        .first()
    )
    return posts if cutoff_row is None else posts.filter(col("id") <= cutoff_row["id"])


def select_newest_posts(posts: DataFrame, cap: int) -> DataFrame:
    """Return the ``cap`` most recently created posts with a 1-based ``send_order``. Expects one row per id."""
    validate_cap(cap)
    ranked = with_row_number(
        posts.select("id", "created_utc"),
        [desc_nulls_last("created_utc"), "id"],
        "send_order",
    )
    return posts.join(ranked.filter(col("send_order") <= cap).drop("created_utc"), "id")


def get_next_batch(crawls: DataFrame, results: DataFrame, cap: int | None) -> DataFrame:
    """Return the latest crawl of the first ``cap`` pending ids, or of all pending ids if ``cap`` is None."""
    backlog = pending(get_latest_crawls(crawls), results)
    return (
        backlog
        if cap is None or validate_cap(cap) >= crawls.count()
        else select_batch_by_id(backlog, cap)
    )


def in_runs(
    posts: DataFrame, cap: int, within: Sequence[str] = ()
) -> Iterator[DataFrame]:
    """Yield all posts in batches of at most ``cap``, in id order. Expects one row per id.

    If ``within`` lists grouping columns, each group is batched in turn and no batch spans two groups. The
    posts are sorted and staged once, and each batch reads only the files that contain its rows.
    """
    validate_cap(cap)
    ordered = with_row_number(posts, [*within, "id"], "position").withColumn(
        "file", input_file_name()
    )
    ordered = ordered.withColumn("group", array(*within).cast("array<string>"))
    offsets = LookupTable(
        stage(ordered.groupBy("group").agg(F.min("position").alias("start"))), "group"
    )
    run_no = floor((col("position") - col("start")) / cap).alias("run_no")
    runs = (
        offsets.join(ordered)
        .groupBy("start", run_no, *within)
        .agg(F.min("id"), F.max("id"), collect_set("file"))
    )
    for _, _, *group_values, min_id, max_id, files in runs.orderBy(
        "start", "run_no"
    ).toLocalIterator():
        batch = posts.sparkSession.read.schema(posts.schema).parquet(
            *map(unquote, files)
        )
        for name, value in zip(within, group_values):
            batch = batch.filter(col(name).eqNullSafe(value))
        yield batch.filter(col("id").between(min_id, max_id)).repartition("id")


def validate_cap(cap: int) -> int:
    """Return ``cap``, raising ValueError if it is below 1 because no run could make progress."""
    if cap < 1:
        raise ValueError(f"The cap must be at least 1, not {cap}.")
    return cap
