"""Main enrichment job: read posts from a SQL query or topic and write nested document and entity sentiment."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit, size, xxhash64

from textpulse import schemas
from textpulse.functions import text
from textpulse.functions.messages import MISSING_ID
from textpulse.operators.analyzer import Analyzer, Enricher
from textpulse.operators.backlog import pending
from textpulse.operators.latest import get_latest_crawls
from textpulse.operators.results import explode_entities_with_position
from textpulse.operators.staging import observe_condition
from textpulse.operators.tokens import documents
from textpulse.sources.dataset import Dataset
from textpulse.sources.posts import read_query
from textpulse.sources.results import ResultTable
from textpulse.sources.tables import Table, get_companion_path
from textpulse.sources.topics import Topic, open_topic
from textpulse.streaming.enrichment import TopicEnrichment
from textpulse.streaming.replay import replay_topic
from textpulse.streaming.runner import await_termination

log = logging.getLogger(__name__)

ALL_POSTS_QUERY = """
    SELECT id, max_by(title, retrieved_on) AS title, max_by(selftext, retrieved_on) AS selftext
    FROM posts
    GROUP BY id
"""


def enrich(
    spark: SparkSession,
    analyzer: Enricher,
    *,
    query: str | None = None,
    topic: Topic | str | None = None,
    target: str | None = None,
    rejects: str | None = None,
    tables: Mapping[str, DataFrame] | None = None,
    only_pending: bool = False,
    checkpoint: str | None = None,
    interval: str | None = None,
    lateness: str | None = None,
) -> None:
    """Enrich posts from ``query``, or from ``topic`` if there is no query, and append the results to ``target``.

    The target is a Parquet directory or ``catalog:NAME``, and is created if it does not exist. The query may
    reference catalog tables and the keys of ``tables``. With ``only_pending``, queried posts that already have a
    result or were purged are skipped.

    A topic is consumed from the last checkpoint until it is drained, or indefinitely with a trigger ``interval``
    such as ``"1 minute"``. See ``TopicEnrichment`` for ``checkpoint`` and ``lateness``.

    Invalid records are written to ``rejects``, by default ``TARGET_rejects`` or ``TARGET_rejected_messages``.
    """
    query = (query or "").strip()
    if not target:
        raise ValueError("Name a target table.")
    if not query and not topic:
        raise ValueError("Give a query or a topic to read posts from.")
    if query:
        rejects = rejects or get_companion_path(target, "rejects")
        enrich_posts(
            read_query(spark, query, tables), analyzer, target, rejects, only_pending
        )
    else:
        source = topic if isinstance(topic, Topic) else open_topic(spark, topic)
        await_termination(
            TopicEnrichment(source, analyzer, target, rejects, checkpoint).start(
                interval, lateness
            )
        )


def enrich_posts(
    posts: DataFrame,
    analyzer: Enricher,
    target: str,
    rejects: str,
    only_pending: bool = False,
) -> None:
    """Append one result per distinct (id, text) pair in ``posts``. Rows with a null id are written to ``rejects``."""
    table = ResultTable(posts.sparkSession, target)

    def write_results(docs: DataFrame) -> int:
        return table.append(
            analyzer.enrich(
                pending(docs, table.settled_ids()) if only_pending else docs
            )
        )

    written, rejected = store_distinct_versions(posts, write_results, rejects)
    log.info("Enriched %d posts into %s and rejected %d", written, target, rejected)


def store_distinct_versions(
    posts: DataFrame, write_fn: Callable[[DataFrame], int], rejects: str
) -> tuple[int, int]:
    """Deduplicate posts by id and text and pass them to ``write_fn`` as documents.

    Rows with a null id are written to ``rejects``. Returns the written and rejected row counts.
    """
    has_id = col("id").isNotNull()
    observed_posts, saw_null_id = observe_condition(posts, ~has_id)
    docs = documents(observed_posts.filter(has_id), "id")
    written = write_fn(
        docs.withColumn("digest", xxhash64("body")).dropDuplicates(["id", "digest"])
    )
    invalid = posts.filter(~has_id).select(
        text.body().alias("payload"), lit(MISSING_ID).alias("reason")
    )
    return written, (
        Table(posts.sparkSession, rejects, schemas.REJECTED_POST).append(invalid)
        if saw_null_id()
        else 0
    )


def build_full_analyzer(data: Dataset) -> Analyzer:
    """Build an analyzer for sentiment and entity linking from a dataset's word lists."""
    return Analyzer(data["lexicon"], data["entity_aliases"], data["entity_catalog"])


def enrich_posts_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the latest version of every post into a new result table and return it exploded by entity.

    Returns one row per post and mentioned entity, as read back from the table: the post's ``score`` and
    ``magnitude``, and the entity's salience rank (``place``), measures and links. A post without entities
    produces a single row with ``place`` 0.
    """
    data = Dataset(spark, data_dir)
    target = data.output("results")
    enrich(
        spark,
        build_full_analyzer(data),
        query=ALL_POSTS_QUERY,
        tables={"posts": data["posts"]},
        target=target,
    )
    return explode_entities_with_position(ResultTable(spark, target).read())


def enrich_topic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the archived topic as a deduplicated stream and return the results exploded by entity.

    The output matches ``enrich_posts_batch`` plus ``message_id``, so a post published in multiple messages
    appears once per message. Messages without a valid post are written to a rejects table.
    """
    data = Dataset(spark, data_dir)
    target = data.output("results")
    enrich(
        spark,
        build_full_analyzer(data),
        query="",
        topic=replay_topic(data),
        target=target,
    )
    return explode_entities_with_position(
        ResultTable(spark, target, message_id=schemas.LONG).read(), "message_id"
    )


def enrich_comment_table(
    comments: DataFrame, analyzer: Analyzer, target: str
) -> DataFrame:
    """Append a result, including ``post_id``, for the latest version of each comment. Returns the full table."""
    table = ResultTable(comments.sparkSession, target, post_id=schemas.STRING)
    table.append(
        analyzer.enrich(get_latest_crawls(comments).select("id", "post_id", "body"))
    )
    return table.read()


def enrich_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich comments in the same way as posts and return each one's sentiment and most mentioned entity.

    Returns one row per comment: its ``post_id``, ``score``, ``magnitude`` and number of ``entities``, and the
    ``top_entity`` with its salience and score, which are null if the comment has no entities.
    """
    data = Dataset(spark, data_dir)
    top_entity = get("entity", 0)
    return enrich_comment_table(
        data["post_comments"], build_full_analyzer(data), data.output("comment_results")
    ).select(
        "id",
        "post_id",
        "score",
        "magnitude",
        size("entity").alias("entities"),
        top_entity["name"].alias("top_entity"),
        top_entity["salience"].alias("top_salience"),
        top_entity["score"].alias("top_score"),
    )
