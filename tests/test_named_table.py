"""Tests for a catalog result table shared by the streaming job, the batch job and external writers."""

from __future__ import annotations

import uuid

import pytest

from tests.comparing import assert_same_rows
from textpulse import cli, schemas
from textpulse.plans.enrichment.shared_table import (
    PENDING_POSTS_QUERY,
    enrich_named_table,
)
from textpulse.sources import files
from textpulse.sources.named_table import CatalogTable
from textpulse.sources.topics import FolderTopic


@pytest.fixture
def dataset(spark) -> str:
    name = f"forum_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {name}")
    return name


def test_raises_if_dataset_does_not_exist(spark, analyzer):
    with pytest.raises(ValueError, match="does not exist"):
        enrich_named_table(
            spark, analyzer, "absent", "results", query="SELECT 'a' AS id"
        )


def test_rejects_table_with_incompatible_schema(spark, dataset):
    spark.range(1).write.saveAsTable(f"{dataset}.results")
    with pytest.raises(ValueError, match="entity, magnitude, score"):
        CatalogTable(spark, dataset, "results", schemas.RESULT)


def test_creates_missing_table_with_nested_schema(spark, dataset, odd_dir):
    query = "SELECT * FROM VALUES ('a', 'good'), (NULL, 'nameless') AS post(id, title)"
    cli.main(
        [
            "enrich-table",
            "--data",
            odd_dir,
            "--dataset",
            dataset,
            "--table",
            "results",
            "--query",
            query,
        ],
        spark,
    )
    assert spark.table(f"{dataset}.results").schema == schemas.RESULT
    assert [
        spark.table(f"{dataset}.{name}").count()
        for name in ("results", "results_rejects")
    ] == [1, 1]


def test_enrichment_preserves_existing_schema_and_is_idempotent(
    spark, analyzer, dataset, path
):
    target = f"{dataset}.results"
    topic = FolderTopic(spark, path("topic"))
    existing_df = spark.createDataFrame(
        [("old", 0.1, 0.1, None), (None, 0.2, 0.2, None)], schemas.RESULT
    )
    existing_df = existing_df.selectExpr(
        "entity", "'theirs' AS note", "magnitude", "score", "id"
    )
    existing_df.write.saveAsTable(target)
    topic.publish(
        spark.createDataFrame(
            [("sent", "I love Paris", None), (None, "nameless", None)], schemas.POST
        )
    )
    crawls = [(post_id, "bad", None, 1) for post_id in ("old", "sent", "new")] + [
        ("new", "good", None, 2)
    ]
    tables = {
        "posts": spark.createDataFrame(
            crawls, schemas.record(schemas.POST, retrieved_on=schemas.LONG)
        )
    }
    query = PENDING_POSTS_QUERY.format(target=target)
    expected = [
        ("old", 0.1, None),
        (None, 0.2, None),
        ("sent", 0.75, "/x/paris"),
        ("new", 0.5, None),
    ]
    for _ in range(2):
        enrich_named_table(
            spark, analyzer, dataset, "results", topic=topic, query=query, tables=tables
        )
        assert_same_rows(
            spark.sql(f"SELECT id, score, get(entity, 0).mid FROM {target}").collect(),
            expected,
        )
    assert spark.table(f"{target}_rejected_messages").count() == 1
    existing_df.write.insertInto(target)
    assert spark.table(target).filter("note = 'theirs'").count() == 4


def test_append_with_receipt_writes_exactly_once_despite_identical_rows(
    spark, dataset, path, monkeypatch
):
    df = spark.createDataFrame([("a", 0.5, 0.5, [])], schemas.RESULT)
    create_text = files.create_text

    def append(receipt_path=None):
        return CatalogTable(spark, dataset, "results", schemas.RESULT).append(
            df, receipt_path
        )

    def create_and_crash(*args):
        create_text(*args)
        raise SystemError("injected crash")

    append()
    with monkeypatch.context() as patch, pytest.raises(SystemError):
        patch.setattr(files, "create_text", create_and_crash)
        append(path("receipt"))
    assert [append(path("receipt")), append(path("receipt"))] == [1, 0]
    assert spark.table(f"{dataset}.results").count() == 2
