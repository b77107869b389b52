"""Tests for streaming jobs under crashes, message redelivery and late-arriving data."""

from __future__ import annotations

import json
import math
import shutil
import uuid
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from tests.comparing import assert_same_rows, get_physical_plan
from textpulse import schemas
from textpulse.operators import messages
from textpulse.plans.enrichment.enrich import enrich_topic_stream
from textpulse.sources.posts import generate_probe_posts
from textpulse.sources.tables import Table
from textpulse.sources.topics import FolderTopic
from textpulse.streaming import entities, model_answers, traffic
from textpulse.streaming.publishing import start_publishing
from textpulse.streaming.runner import (
    start_stream,
    parse_unique_documents,
    await_termination,
)
from textpulse.streaming.views import PostTable

MIDNIGHT = datetime(2017, 6, 6, tzinfo=timezone.utc)
REJECT_TABLES = {
    enrich_topic_stream: "results_rejected_messages",
    traffic.stream_message_outcomes: "rejects",
}


@pytest.fixture(scope="module")
def odd_in_files(odd_dir, tmp_path_factory) -> str:
    """Copy the edge-case dataset, splitting its two log tables into part files so streams can read them in place."""
    output_dir = tmp_path_factory.mktemp("files")
    for source in Path(odd_dir).iterdir():
        if source.stem in ("topic_messages", "model_calls"):
            arrow_table = pq.read_table(source)
            output_dir.joinpath(source.name).mkdir()
            for part in range(3):
                pq.write_table(
                    arrow_table[part::3], output_dir / source.name / f"{part}.parquet"
                )
        else:
            shutil.copy(source, output_dir)
    return str(output_dir)


@pytest.fixture
def deliver(spark, analyzer, path):
    """Return a helper that publishes records, runs a streaming query to completion and reads its output view.

    Each record is ``(message_id, minutes after midnight, post_id, title)``.
    """
    topic = FolderTopic(spark, path("topic")).create()

    def publish_and_process(start_query, *records, watermark_delay=None):
        rows = [
            {
                "message_id": message_id,
                "publish_time": MIDNIGHT + timedelta(minutes=minutes),
                "payload": json.dumps({"id": post_id, "title": title}).encode(),
            }
            for message_id, minutes, post_id, title in records
        ]
        arrow_table = pa.Table.from_pylist(rows, to_arrow_schema(schemas.MESSAGE))
        pq.write_table(arrow_table, f"{topic.path}/{uuid.uuid4()}.parquet")
        stream_df = (
            topic.stream().withWatermark("publish_time", watermark_delay)
            if watermark_delay
            else topic.stream()
        )
        await_termination(
            start_query(stream_df, analyzer, path("view"), path("checkpoint"))
        )
        return Table(spark, path("view"), schemas.record()).read()

    return publish_and_process


def test_probe_stream_publishes_unique_posts_across_batches(spark, path):
    topic = FolderTopic(spark, path("topic")).create()
    query = start_publishing(
        generate_probe_posts(spark, 4, streaming=True),
        topic,
        path("checkpoint"),
        "1 second",
    )
    try:
        while len(query.recentProgress) < 2:
            query.awaitTermination(0.2)
    finally:
        query.stop()
    ids = [row.id for row in messages.decode(topic.read()).collect()]
    assert len(set(ids)) == len(ids) >= 8


def test_late_message_merges_bursts_across_midnight(deliver):
    start_query = entities.start_entity_bursts
    assert (
        deliver(start_query, (1, -20, "a", "paris"), (2, 40, "b", "paris")).count() == 2
    )
    bursts_df = deliver(start_query, (3, 10, "c", "paris good"), (1, -20, "a", "paris"))
    assert bursts_df.select("messages", "net").collect() == [(3, 2)]


def test_late_messages_trigger_update_and_retract_alert(deliver):
    def publish_and_get_alerts(*records):
        return [
            row.message_id
            for row in deliver(entities.start_negative_alerts, *records).collect()
        ]

    day_minutes = 24 * 60
    assert (
        publish_and_get_alerts(
            (1, -9 * day_minutes, "a", "paris bad"),
            (2, -3 * day_minutes, "b", "paris bad"),
        )
        == []
    )
    assert publish_and_get_alerts((3, 0, "c", "paris bad")) == [3]
    assert publish_and_get_alerts((4, -5 * day_minutes, "d", "paris bad")) == [2]
    assert publish_and_get_alerts((5, -4 * day_minutes, "e", "paris")) == []


def test_entity_totals_apply_edits_and_ignore_stale_versions(deliver):
    def publish_and_get_totals(*records):
        return (
            deliver(entities.start_entity_totals, *records)
            .select("entity_name", "posts", "net")
            .collect()
        )

    assert publish_and_get_totals((1, 5, "a", "paris good")) == [("Paris", 1, 2)]
    assert publish_and_get_totals((2, 5, "a", "london bad")) == [("London", 1, -2)]
    assert publish_and_get_totals((3, 4, "a", "york"), (2, 5, "a", "london bad")) == [
        ("London", 1, -2)
    ]
    assert publish_and_get_totals((4, 6, "a", "nothing")) == []


@pytest.mark.parametrize(
    "start",
    [
        entities.start_entity_bursts,
        entities.start_negative_alerts,
        entities.start_entity_totals,
    ],
)
def test_late_message_does_not_rewrite_files_of_other_entities(deliver, start):
    london_files = deliver(
        start, *[(n, n, f"p{n}", "london bad") for n in range(3)]
    ).inputFiles()
    all_files = deliver(
        start, *[(n, n, f"p{n}", "paris bad") for n in range(3, 6)]
    ).inputFiles()
    assert (
        set(all_files) & set(deliver(start, (6, -1, "late", "paris bad")).inputFiles())
        == set(london_files)
        != set()
    )


def test_lookup_prunes_files_by_id_range(spark, path):
    table = PostTable(spark, path("posts"), schemas.POST_ID)
    table.append(
        spark.createDataFrame(
            [(f"5{char}00a{n}",) for char in "abcdef" for n in range(3)],
            schemas.POST_ID,
        )
    )
    result_df = table.look_up(
        spark.createDataFrame([("5c00a1",), ("5czzzz",), ("600000",)], schemas.POST_ID)
    )
    assert (
        len(result_df.inputFiles()) == 1
        and ("5c00a1",) in result_df.select("id").collect()
    )


def test_batch_enrichment_reuses_deduplication_partitioning(spark, analyzer, path):
    topic = FolderTopic(spark, path("topic"))
    plans = []
    topic.publish(generate_probe_posts(spark, 8))

    def capture_plan(docs_df, batch):
        plans.append(get_physical_plan(analyzer.enrich(docs_df)))

    await_termination(
        start_stream(
            parse_unique_documents(topic.stream()), path("checkpoint"), capture_plan
        )
    )
    assert len(plans) == 1 and "Exchange hashpartitioning(message_id" not in plans[0]


def test_watermark_evicts_response_join_state(spark, path):
    Path(path("calls")).mkdir()
    for day in range(3):
        call = {
            "post_id": "a",
            "attempt": 1,
            "status": "OK",
            "called_at": MIDNIGHT + timedelta(days=day),
        }
        calls = [
            call | {"call_id": 2 * day + n, "analysis": name}
            for n, name in enumerate(["document", "entity"])
        ]
        pq.write_table(
            pa.Table.from_pylist(calls, to_arrow_schema(schemas.MODEL_CALL)),
            path(f"calls/{day}.parquet"),
        )
    stream_df = (
        spark.readStream.schema(schemas.MODEL_CALL)
        .parquet(path("calls"))
        .withWatermark("called_at", "1 hour")
    )
    query = model_answers.start_response_join(
        stream_df, path("pairs"), path("checkpoint")
    )
    query.awaitTermination()
    pairs_df = Table(spark, path("pairs"), model_answers.RESPONSE_PAIR).read()
    assert_same_rows(
        pairs_df.select("document_call_id", "entity_call_id").collect(),
        [(0, 1), (2, 3), (4, 5)],
    )
    assert [
        operator.numRowsRemoved > 0 for operator in query.lastProgress.stateOperators
    ] == [True] * 3


def test_drops_and_logs_messages_older_than_watermark(deliver, caplog):
    def publish_and_get_hourly_counts(*records):
        view_df = deliver(
            traffic.start_hourly_mood, *records, watermark_delay="2 hours"
        )
        return [row.messages for row in view_df.orderBy("hour_start").collect()]

    assert publish_and_get_hourly_counts((1, 600, "a", "good")) == [1]
    assert publish_and_get_hourly_counts(
        (1, 600, "a", "good"), (2, 540, "b", "good"), (3, 0, "c", "good")
    ) == [1, 1]
    assert "dropped 1 rows" in caplog.text
