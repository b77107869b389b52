"""Write results to a SQL-queryable catalog table shared by the streaming job, the batch job and other writers."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from textpulse import schemas
from textpulse.operators import messages
from textpulse.operators.analyzer import Enricher
from textpulse.plans.enrichment.enrich import (
    build_full_analyzer,
    store_distinct_versions,
)
from textpulse.sources.dataset import Dataset
from textpulse.sources.named_table import CatalogTable
from textpulse.sources.posts import read_query
from textpulse.sources.tables import Batch, Table
from textpulse.sources.topics import Topic
from textpulse.streaming.replay import replay_topic
from textpulse.streaming.runner import (
    deduplicate_messages,
    start_stream,
    get_topic_key,
    await_termination,
)

log = logging.getLogger(__name__)

# Deduplicate both sides by id before the join so that heavily repeated ids do not cause skew.
PENDING_POSTS_QUERY = """
    SELECT post.*
    FROM (
        SELECT id, max_by(title, retrieved_on) AS title, max_by(selftext, retrieved_on) AS selftext
        FROM posts
        GROUP BY id
    ) post
    LEFT JOIN (SELECT DISTINCT id FROM {target}) finished ON post.id = finished.id
    WHERE finished.id IS NULL
"""


def enrich_named_table(
    spark: SparkSession,
    analyzer: Enricher,
    database: str,
    table_name: str,
    *,
    topic: Topic | None = None,
    query: str | None = None,
    tables: Mapping[str, DataFrame] | None = None,
    checkpoint: str | None = None,
) -> None:
    """Append results to ``database.table_name`` for new messages in ``topic``, then for the posts from ``query``.

    See ``CatalogTable`` for the target. The query runs after the topic is drained and may reference the target, other
    catalog tables and the keys of ``tables``. Stream progress is stored in ``checkpoint``, by default under the table's
    location, so reruns are idempotent if the query selects only posts missing from the target.

    Invalid records are written to ``TABLE_rejected_messages`` and ``TABLE_rejects`` in the same database.
    """
    if not query and not topic:
        raise ValueError("Give a query or a topic to read posts from.")
    target = CatalogTable(spark, database, table_name, schemas.RESULT)
    if topic:
        checkpoint = (
            checkpoint
            or f"{target.hidden_folder('checkpoints')}/{get_topic_key(topic)}"
        )
        _append_topic_results(topic, analyzer, target, checkpoint)
    if query:
        posts = read_query(spark, query, tables)
        rejects = target.companion("rejects")
        written, rejected = store_distinct_versions(
            posts, lambda docs: target.append(analyzer.enrich(docs)), rejects
        )
        log.info(
            "Enriched %d posts into %s and rejected %d", written, target.name, rejected
        )


def _append_topic_results(
    topic: Topic, analyzer: Enricher, target: CatalogTable, checkpoint: str
) -> None:
    rejects_table = Table(
        topic.spark, target.companion("rejected_messages"), schemas.REJECTED_MESSAGE
    )

    def write_batch(decoded: DataFrame, batch: Batch) -> None:
        target.append(
            analyzer.enrich(messages.message_documents(decoded)),
            f"{checkpoint}/receipts/{batch.number}",
        )
        rejects_table.append(messages.refused(decoded), batch)

    await_termination(
        start_stream(
            messages.decode(deduplicate_messages(topic.stream())),
            checkpoint,
            write_batch,
        )
    )


def enrich_into_named_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a catalog table with the stored results, then append results for the topic and any remaining posts.

    Returns every row of the table as queried through SQL, including duplicates and null ids: ``id``, ``score``,
    ``magnitude`` and the number of ``entities``.
    """
    data = Dataset(spark, data_dir)
    database = f"textpulse_{uuid.uuid4().hex}"
    target = f"{database}.results"
    location = data.output("tables").replace("'", r"\'")
    spark.sql(f"CREATE DATABASE {database} LOCATION '{location}'")
    data["scored_posts"].select(*schemas.RESULT.names).write.saveAsTable(target)
    enrich_named_table(
        spark,
        build_full_analyzer(data),
        database,
        "results",
        topic=replay_topic(data),
        query=PENDING_POSTS_QUERY.format(target=target),
        tables={"posts": data["posts"]},
    )
    return spark.sql(
        f"SELECT id, score, magnitude, coalesce(array_size(entity), 0) AS entities FROM {target}"
    )
