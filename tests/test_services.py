"""Tests for streaming enrichment and monthly backfills with a user-supplied service, using fake responses."""

from __future__ import annotations

import uuid
from collections import Counter
from pathlib import Path

import pytest

from tests.comparing import assert_same_rows
from textpulse import cli, schemas
from textpulse.plans.models.months import score_months
from textpulse.sources.results import ResultTable
from textpulse.sources.topics import FolderTopic
from textpulse.streaming.annotation import start_service_enrichment, read_outcomes

PARIS = {
    "name": "Paris",
    "salience": 1.0,
    "magnitude": 0.5,
    "score": -0.5,
    "wikipedia": "article",
    "mid": "/x/paris",
}
CRAWL_SCHEMA = (
    "id string, shard string, retrieved_on long, title string, selftext string"
)


def fake_service_factory(log_dir: Path):
    """Return a fake service class that writes one file per call and fails on titles starting with "no <analysis>"."""
    log_dir.mkdir()

    class FakeService:
        def document_sentiment(self, post_id, body, language):
            return self._answer(
                "document",
                post_id,
                body,
                language,
                {"score": 0.5, "magnitude": len(body)},
            )

        def entity_sentiment(self, post_id, body, language):
            return self._answer("entity", post_id, body, language, [PARIS, PARIS])

        def _answer(self, analysis, post_id, body, language, response):
            log_dir.joinpath(
                f"{post_id} {analysis} {language}.{uuid.uuid4().hex}"
            ).touch()
            if body.startswith(f"no {analysis}"):
                raise TimeoutError("no answer")
            return response

    return FakeService


def calls(log_dir: Path) -> Counter:
    return Counter(file.stem for file in log_dir.iterdir())


def test_stream_calls_service_once_per_analysis_despite_crashes(
    spark, path, tmp_path, despite_crashes
):
    topic = FolderTopic(spark, path("topic"))
    service = fake_service_factory(tmp_path / "log")
    posts = [
        ("a", "fine", None),
        ("b", "no document", None),
        ("c", "no entity", None),
        (None, "nameless", None),
    ]
    topic.publish(spark.createDataFrame(posts, schemas.POST))
    table_paths = path("results"), path("rejects")
    despite_crashes(
        lambda: start_service_enrichment(
            topic.stream(), service, *table_paths, path("c")
        ).awaitTermination()
    )

    unscored = [
        (*outcome, None, None, None, None)
        for outcome in [("b", "failed"), ("c", "failed"), (None, "refused")]
    ]
    outcomes = read_outcomes(spark, *table_paths).drop("message_id").collect()
    assert_same_rows(outcomes, [("a", "scored", 0.5, 6.0, 2, "Paris"), *unscored])
    assert spark.read.parquet(path("results")).first()["entity"][0].asDict() == PARIS
    assert (
        spark.read.parquet(path("rejects"))
        .filter("payload IS NULL OR reason IS NULL")
        .isEmpty()
    )
    expected_calls = [
        "a document en",
        "a entity en",
        "b document en",
        "c document en",
        "c entity en",
    ]
    assert calls(tmp_path / "log") == Counter(expected_calls)


def test_monthly_backfill_recovers_from_crashes(spark, path, tmp_path, despite_crashes):
    crawls = [
        ("a", "2017_01", 1, "outdated", None),
        ("a", "2017_01", 2, "new", None),
        ("a", "2017_02", 3, "in a later shard", None),
        ("b", "2017_01", 1, None, None),
        ("c", "2017_01", 1, "no document", None),
        ("c", "2017_02", 2, "would succeed", None),
        ("d", "2017_02", 1, "x", "y"),
        ("done", "2017_01", 1, "x", None),
    ]
    posts_df = spark.createDataFrame(crawls, CRAWL_SCHEMA)
    service = fake_service_factory(tmp_path / "log")
    existing_df = spark.createDataFrame(
        [("done", 0.1, 0.1, None), (None, 0.2, 0.2, None)], schemas.RESULT
    )
    ResultTable(spark, path("results")).append(existing_df)
    outcomes_df = despite_crashes(
        lambda: score_months(
            posts_df, service, path("results"), run_size=2, attempts=3, pause=0
        )
    )

    expected = [
        ("a", "2017_01", 1, "scored", 1, 0.5, 5.0),
        ("b", "2017_01", 1, "scored", 1, 0.5, 2.0),
        ("c", "2017_01", 2, "failed", 3, None, None),
        ("d", "2017_02", 3, "scored", 1, 0.5, 4.0),
    ]
    assert_same_rows(outcomes_df.collect(), expected)
    assert calls(tmp_path / "log") == {
        f"{post_id} document None": attempts for post_id, *_, attempts, _, _ in expected
    }
    stored_rows = (
        spark.read.parquet(path("results"))
        .selectExpr("id", "array_size(entity)")
        .collect()
    )
    assert_same_rows(
        stored_rows, [("a", 0), ("b", 0), ("d", 0), ("done", None), (None, None)]
    )
    rejected_rows = (
        spark.read.parquet(path("results_rejects")).select("id", "error").collect()
    )
    assert_same_rows(rejected_rows, [("c", "TimeoutError: no answer")])


def test_scores_only_selected_months(spark, path, tmp_path, monkeypatch):
    crawls = [("a", "2017_01", 1, "x", None), ("b", "2017_02", 1, "x", None)]
    spark.createDataFrame(crawls, CRAWL_SCHEMA).write.parquet(path("posts.parquet"))
    service = fake_service_factory(tmp_path / "log")
    monkeypatch.setattr(cli.pkgutil, "resolve_name", lambda name: service)
    options = [
        "--data",
        str(tmp_path),
        "--target",
        path("results"),
        "--service",
        "own:make",
        "--months",
        "2017_02",
    ]
    cli.main(["annotate-months", *options], spark)
    assert calls(tmp_path / "log") == {"b document None": 1}


def test_empty_archive_returns_no_outcomes(spark, path):
    assert score_months(
        spark.createDataFrame([], CRAWL_SCHEMA), object, path("results")
    ).isEmpty()


def test_catalog_target_requires_checkpoint(spark):
    with pytest.raises(ValueError, match="checkpoint"):
        score_months(spark.createDataFrame([], CRAWL_SCHEMA), object, "catalog:results")
