"""Tests for using trained models in place of the external model. Posts and labels are synthetic."""

from __future__ import annotations

import logging
import re

import pytest
from textpulse import cli, schemas
from textpulse.sources.topics import FolderTopic

CRAWL_SCHEMA = schemas.record(schemas.POST, retrieved_on=schemas.LONG)
LABEL_SCHEMA = schemas.record(schemas.RESULT, insert_id=schemas.LONG)


def element(name, salience=1.0, score=0.0, mid=None):
    return (
        name,
        salience,
        score and abs(score),
        score,
        mid and f"https://wiki.example{mid}",
        mid,
    )


@pytest.fixture(scope="module")
def models(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("learned")
    examples = [
        (name, word, score)
        for name in ("Paris", "Oslo")
        for word, score in [("fine", 0.8), ("grim", -0.8)]
    ] * 10
    posts = [
        (str(n), f"so {name} is {word}", None, 1)
        for n, (name, word, _) in enumerate(examples)
    ]
    labels = [
        (str(n), score, 0.8, [element(name, 1.0, score, f"/{name}")], n)
        for n, (name, _, score) in enumerate(examples)
    ]
    spark.createDataFrame(posts, CRAWL_SCHEMA).write.parquet(
        f"{data_dir}/posts.parquet"
    )
    spark.createDataFrame(labels, LABEL_SCHEMA).write.parquet(
        f"{data_dir}/scored_posts.parquet"
    )
    cli.main(
        ["train", "--data", str(data_dir), "--models", f"{data_dir}/models"], spark
    )
    return f"{data_dir}/models"


def test_stream_loads_saved_models_and_recovers_from_crashes(
    spark, models, path, despite_crashes
):
    posts = [("a", "so Oslo is fine", None), (None, "nameless", None)]
    FolderTopic(spark, path("topic")).publish(
        spark.createDataFrame(posts, schemas.POST)
    )
    command = [
        "enrich",
        "--topic",
        path("topic"),
        "--target",
        path("results"),
        "--models",
        models,
    ]
    despite_crashes(lambda: cli.main(command, spark))
    (result,) = spark.read.parquet(path("results")).collect()
    (entity,) = result["entity"]
    assert (entity["name"], entity["mid"], entity["wikipedia"]) == (
        "oslo",
        "/Oslo",
        "https://wiki.example/Oslo",
    )
    assert [result["score"], entity["score"], entity["magnitude"]] == pytest.approx(
        [0.8] * 3, abs=0.2
    )
    assert spark.read.parquet(path("results_rejected_messages")).count() == 1
