"""Score the archive month by month in size-limited batches that can be resumed or rerun."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, lit, min_by, struct

from textpulse import schemas
from textpulse.operators.analyzer import Analyzer
from textpulse.operators.backlog import in_runs, get_next_batch, pending
from textpulse.operators.latest import get_latest_crawls, get_latest_results
from textpulse.operators.staging import stage, with_constants
from textpulse.operators.tokens import documents
from textpulse.sources.dataset import Dataset
from textpulse.sources.posts import read_month
from textpulse.sources.results import ResultTable
from textpulse.sources.tables import Batch, Table

log = logging.getLogger(__name__)

# Maximum number of posts scored and committed per run.
RUN_CAP = 100_000
DEFAULT_MONTH = "2017_04"


def score_month(
    posts: DataFrame,
    analyzer: Analyzer,
    month: str,
    target: str,
    cap: int | None = RUN_CAP,
) -> DataFrame:
    """Append results for a month's first ``cap`` pending ids to the target. Returns the added rows."""
    table = ResultTable(posts.sparkSession, target)
    batch = get_next_batch(read_month(posts, month), table.settled_ids(), cap)
    is_new = table.newer_than_now()
    written_count = table.append(analyzer.enrich(documents(batch, "id")))
    log.info("Scored %d posts of %s", written_count, month)
    return table.read().filter(is_new)


def drain_backlog(
    posts: DataFrame, analyzer: Analyzer, target: str, cap: int = RUN_CAP
) -> DataFrame:
    """Score every post missing from the target, shard by shard, committing in batches of up to ``cap`` posts.

    Rows are stored with their ``shard`` and ``run_no``, and numbering resumes after a restart. Returns the rows
    from all runs.
    """
    table = ResultTable(
        posts.sparkSession, target, shard=schemas.STRING, run_no=schemas.INT
    )
    writer_id = uuid.uuid4().hex
    run_no = last_run_no(table) + 1
    for docs in iter_backlog_batches(posts, table, cap, table.settled_ids()):
        results = with_constants(analyzer.enrich(docs), {"run_no": lit(run_no)})
        if written_count := table.append(results, Batch(writer_id, run_no)):
            log.info("Run %d scored %d posts", run_no, written_count)
            run_no += 1
    return table.read().filter(col("run_no").isNotNull())


def iter_backlog_batches(
    posts: DataFrame, table: ResultTable, cap: int, skip_ids: DataFrame
) -> Iterator[DataFrame]:
    """Yield per-shard batches of up to ``cap`` posts not in ``skip_ids``, with ``id``, ``shard`` and ``body``.

    The archive is anti-joined with ``skip_ids`` once. Each batch also excludes ids that concurrent writers have
    since added to ``table``. The table is reread only after such writes, so the cost of a batch does not grow
    with the number of earlier batches.
    """
    is_new = table.newer_than_now()
    seen_writes = table.outside_writes()
    backlog = documents(
        pending(_latest_crawls_in_first_shard(posts), skip_ids), "id", "shard"
    )
    new_skip_ids = None
    for batch in in_runs(backlog, cap, within=["shard"]):
        if (external_writes := table.outside_writes()) != seen_writes:
            added_ids = table.read().filter(is_new).select("id")
            seen_writes = external_writes
            new_skip_ids = stage(added_ids.union(table.withdrawn_ids()))
        yield batch if new_skip_ids is None else pending(batch, new_skip_ids)


def last_run_no(table: Table) -> int:
    """Return the highest ``run_no`` in a table, or 0 before the first run."""
    return table.read().agg(F.max("run_no")).first()[0] or 0


def _latest_crawls_in_first_shard(posts: DataFrame) -> DataFrame:
    """Return each post's latest crawl within the earliest shard that contains it."""
    crawl = min_by(
        struct("shard", "title", "selftext"),
        struct("shard", bitwise_not("retrieved_on")),
    )
    return posts.groupBy("id").agg(crawl.alias("crawl")).select("id", "crawl.*")


def monthly_result_table(spark: SparkSession, target: str) -> ResultTable:
    """Return a result table partitioned by ``shard``."""
    return ResultTable(spark, target, partition_by="shard", shard=schemas.STRING)


def write_results_by_month(results: DataFrame, posts: DataFrame, target: str) -> None:
    """Initialise a monthly table with each post's latest result, partitioned by the shard of its latest crawl."""
    shards = get_latest_crawls(posts).select("id", "shard")
    monthly_result_table(posts.sparkSession, target).replace(
        get_latest_results(results).drop("shard").join(shards, "id")
    )


def replace_month(
    posts: DataFrame, analyzer: Analyzer, month: str, target: str
) -> None:
    """Rescore all posts in a month and overwrite that partition. Other partitions are unchanged.

    A post belongs to the shard of its latest crawl. Text is read only from that shard.
    """
    month_post_ids = get_latest_crawls(posts).filter(col("shard") == month).select("id")
    docs = documents(
        get_latest_crawls(read_month(posts, month)).join(month_post_ids, "id"),
        "id",
        "shard",
    )
    monthly_result_table(posts.sparkSession, target).replace(
        analyzer.enrich(docs), [month]
    )


def score_month_incremental(
    spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH, cap: int = RUN_CAP
) -> DataFrame:
    """Append document sentiment for a month's next batch of pending posts to a copy of the results.

    A post is pending if no result has its id. The ``cap`` smallest pending ids are selected. Returns the
    ``id``, ``score`` and ``magnitude`` of the rows added by this run.
    """
    data = Dataset(spark, data_dir)
    new_results = score_month(
        data["posts"], Analyzer(data["lexicon"]), month, data.copy_of_results(), cap
    )
    return new_results.select("id", "score", "magnitude")


def drain_backlog_by_month(
    spark: SparkSession, data_dir: str, cap: int = RUN_CAP
) -> DataFrame:
    """Score the entire backlog into a copy of the results and report which run scored each post.

    Shards are processed in name order, so a post in multiple shards is scored from the first. Returns one row
    per added post: its ``shard``, 1-based ``run_no``, ``score`` and ``magnitude``.
    """
    data = Dataset(spark, data_dir)
    new_results = drain_backlog(
        data["posts"], Analyzer(data["lexicon"]), data.copy_of_results(), cap
    )
    return new_results.select("id", "shard", "run_no", "score", "magnitude")


def replace_month_results(
    spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH
) -> DataFrame:
    """Partition the stored results by month, recompute one month and return the full table.

    Document sentiment is recomputed for every post in the month, even if already scored. Results whose post is
    not in the archive have no month and are dropped. Returns one row per post: ``id``, ``shard``, ``score`` and
    ``magnitude``.
    """
    data = Dataset(spark, data_dir)
    target = data.output("results")
    write_results_by_month(data["scored_posts"], data["posts"], target)
    replace_month(data["posts"], Analyzer(data["lexicon"]), month, target)
    return (
        monthly_result_table(spark, target)
        .read()
        .select("id", "shard", "score", "magnitude")
    )
