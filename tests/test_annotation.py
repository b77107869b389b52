"""Tests for annotation with a user-supplied model or a hosted service. Service responses and the token are fake."""

from __future__ import annotations

import http.client
import json
import time
import uuid
from collections import Counter
from pathlib import Path
from unittest.mock import Mock

import pytest

from tests.comparing import assert_same_rows
from textpulse import schemas
from textpulse.operators.annotate import (
    PermanentError,
    RetryPolicy,
    UnsupportedPost,
    annotate,
)
from textpulse.plans.models.annotation import (
    annotate_month,
    annotate_posts,
    enrich_with_service,
)
from textpulse.session import settings_applied
from textpulse.sources.hosted import HostedModel
from textpulse.sources.results import ResultTable
from textpulse.sources.tables import Table
from textpulse.sources.topics import FolderTopic
from textpulse.streaming.annotation import start_annotation

ENDPOINT = "https://language.example/v1"


def make_posts(spark, post_ids):
    return spark.createDataFrame(
        [(post_id, post_id, None) for post_id in post_ids], schemas.POST
    )


def fake_model_factory(log_dir: Path):
    """Return a factory for fake models that succeed or fail based on the post ID and write one marker file per call."""
    log_dir.mkdir()

    def model(post_id, body):
        log_dir.joinpath(f"{post_id}.{uuid.uuid4().hex}").touch()
        if post_id == "down" or (
            post_id == "flaky" and len(list(log_dir.glob("flaky.*"))) < 3
        ):
            raise TimeoutError("no answer")
        if post_id in ("foreign", "invalid"):
            raise (
                UnsupportedPost("klingon")
                if post_id == "foreign"
                else PermanentError("too long")
            )
        return {
            "score": "high" if post_id == "garbled" else 0.5,
            "magnitude": 1,
            "entity": [{"name": body}],
        }

    return lambda: model


def test_failures_are_retried_and_isolated_per_post(spark, path, tmp_path):
    expected_calls = {
        "fine": 1,
        "flaky": 3,
        "down": 4,
        "garbled": 4,
        "foreign": 1,
        "invalid": 1,
    }
    model = fake_model_factory(tmp_path / "log")
    outcomes = annotate_posts(
        make_posts(spark, expected_calls),
        model,
        path("results"),
        path("rejects"),
        attempts=4,
        pause=0,
    )
    assert {row.id: row.attempts for row in outcomes.collect()} == expected_calls
    stored = (
        ResultTable(spark, path("results"))
        .read()
        .select("id", "score", "magnitude", "entity.name")
    )
    assert_same_rows(
        stored.collect(),
        [("fine", 0.5, 1.0, ["fine\n\n"]), ("flaky", 0.5, 1.0, ["flaky\n\n"])],
    )
    assert_same_rows(
        Table(spark, path("rejects"), schemas.REJECTED_POST).read().collect(),
        [
            ("down", "down\n\n", "failed", "TimeoutError: no answer", 4),
            (
                "garbled",
                "garbled\n\n",
                "failed",
                "ValueError: could not convert string to float: 'high'",
                4,
            ),
            ("foreign", "foreign\n\n", "skipped", "UnsupportedPost: klingon", 1),
            ("invalid", "invalid\n\n", "failed", "PermanentError: too long", 1),
        ],
    )
    assert Counter(file.stem for file in (tmp_path / "log").iterdir()) == expected_calls


def test_rerun_skips_marked_failures(spark, path, tmp_path):
    posts = make_posts(spark, ["fine", "down"])
    model = fake_model_factory(tmp_path / "log")
    for _ in range(2):
        annotate_posts(
            posts,
            model,
            path("results"),
            path("rejects"),
            attempts=1,
            mark_failures=True,
        )
    stored = (
        ResultTable(spark, path("results")).read().select("id", "score", "magnitude")
    )
    assert_same_rows(stored.collect(), [("fine", 0.5, 1.0), ("down", 9999.0, 9999.0)])
    assert len(list((tmp_path / "log").iterdir())) == 2


def test_restart_does_not_reprocess_committed_runs(
    spark, path, tmp_path, despite_crashes
):
    posts = make_posts(spark, "abcde")
    model = fake_model_factory(tmp_path / "log")
    despite_crashes(
        lambda: annotate_posts(
            posts, model, path("results"), path("rejects"), posts_per_run=2
        )
    )
    assert_same_rows(
        ResultTable(spark, path("results")).read().select("id").collect(), "abcde"
    )
    assert len(list((tmp_path / "log").iterdir())) <= 5 + 2


def test_returns_outcomes_from_all_runs(spark, path, tmp_path):
    posts = make_posts(spark, "abcde")
    model = fake_model_factory(tmp_path / "log")
    outcomes = annotate_posts(
        posts, model, path("results"), path("rejects"), posts_per_run=2
    )
    assert_same_rows(outcomes.select("id").collect(), "abcde")


def test_retry_backoff_is_capped():
    assert list(RetryPolicy(attempts=5, pause=100, backoff=2).pauses()) == [
        0,
        100,
        200,
        300,
        300,
    ]
    assert list(RetryPolicy().pauses()) == [0] + [5] * 39


def test_failing_posts_share_retry_delays_and_model_is_closed(spark, tmp_path):
    def log_event(event):
        with open(tmp_path / "events", "a") as event_log:
            print(event, file=event_log)

    class UnavailableModel:
        def __call__(self, post_id, body):
            raise TimeoutError

        def close(self):
            log_event("closed")

    docs = spark.createDataFrame(
        [(str(n), "") for n in range(20)], "id string, body string"
    )
    retry = RetryPolicy(3, 1.0, 2.0, sleep=log_event, clock=lambda: 0.0)
    assert annotate(docs, UnavailableModel, retry, max_concurrent_calls=1).count() == 20
    assert (tmp_path / "events").read_text().split() == ["1.0", "2.0", "closed"]


def test_failing_post_does_not_block_later_batches(spark):
    delays = []

    def model(post_id, body):
        if post_id.endswith("0"):
            raise TimeoutError
        return {"score": 0, "magnitude": sum(delays)}

    def fake_sleep(seconds):
        delays.append(seconds)
        assert sum(delays) <= 39 * 5

    docs = spark.range(50, numPartitions=1).selectExpr("string(id)", "'' AS body")
    with settings_applied(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}
    ):
        outcomes = annotate(
            docs,
            lambda: model,
            RetryPolicy(sleep=fake_sleep, clock=lambda: sum(delays)),
        ).collect()
    assert Counter((row.attempts, row.magnitude) for row in outcomes) == {
        (1, 0): 45,
        (40, None): 5,
    }


def test_rerun_does_not_duplicate_rejects(spark, path, tmp_path):
    posts = make_posts(spark, ["down"])
    model = fake_model_factory(tmp_path / "log")
    for _ in range(2):
        annotate_posts(posts, model, path("results"), path("rejects"), attempts=1)
    assert spark.read.parquet(path("rejects")).count() == 1


def test_annotate_month_respects_cap_and_omits_entities(spark, path, tmp_path):
    rows = [
        (post_id, post_id, None, "2017_05" if post_id == "b" else "2017_04", 1)
        for post_id in "abcd"
    ]
    posts = spark.createDataFrame(
        rows,
        schemas.record(schemas.POST, shard=schemas.STRING, retrieved_on=schemas.LONG),
    )
    model = fake_model_factory(tmp_path / "log")
    for expected_ids in ("ac", "acd", "acd"):
        annotate_month(posts, model, "2017_04", path("results"), path("rejects"), cap=2)
        stored = spark.read.parquet(path("results")).select("id", "entity")
        assert_same_rows(stored.collect(), [(post_id, []) for post_id in expected_ids])
    assert len(list((tmp_path / "log").iterdir())) == 3


def test_stream_restart_does_not_repeat_calls_for_stored_responses(
    spark, path, tmp_path, despite_crashes
):
    expected_calls = {"fine": 1, "flaky": 3, "down": 4, "foreign": 1}
    topic = FolderTopic(spark, path("topic"), files_per_batch=1)
    model = fake_model_factory(tmp_path / "log")
    for post_ids in (["fine", "down", None], ["flaky", "foreign"]):
        topic.publish(make_posts(spark, post_ids).coalesce(1))
    output_paths = [path(name) for name in ("results", "rejects", "checkpoint")]
    retry = RetryPolicy(4, pause=0)
    despite_crashes(
        lambda: start_annotation(
            topic.stream(), model, *output_paths, retry=retry
        ).awaitTermination()
    )
    assert Counter(file.stem for file in (tmp_path / "log").iterdir()) == expected_calls
    results = spark.read.parquet(path("results")).select("id", "attempts")
    assert_same_rows(results.collect(), [("fine", 1), ("flaky", 3)])
    rejects = spark.read.parquet(path("rejects")).select("id", "reason")
    assert_same_rows(
        rejects.collect(),
        [("down", "failed"), ("foreign", "skipped"), (None, "missing_id")],
    )


def test_throttled_entity_call_does_not_repeat_document_call(spark):
    call_counts = Counter()

    def transport(request, timeout):
        call_counts[request.full_url] += 1
        if request.full_url.endswith(":analyzeSentiment"):
            return (
                200,
                json.dumps(
                    {"documentSentiment": {"magnitude": call_counts[request.full_url]}}
                ).encode(),
            )
        return (429, b"quota") if call_counts[request.full_url] < 5 else (200, b"{}")

    docs = spark.createDataFrame([("a", "text")], "id string, body string")
    outcomes = annotate(
        docs, lambda: HostedModel(ENDPOINT, transport=transport), RetryPolicy(pause=0)
    )
    assert outcomes.select("attempts", "magnitude").collect() == [(5, 1)]


def test_respects_max_concurrent_calls(spark):
    def slow_model(post_id, body):
        start = time.time()
        time.sleep(0.05)
        return {"score": start, "magnitude": time.time()}

    docs = spark.createDataFrame(
        [(str(n), "") for n in range(60)], "id string, body string"
    )
    outcomes = annotate(
        docs, lambda: slow_model, max_concurrent_calls=5, calls_per_task=2
    )
    intervals = outcomes.select("score", "magnitude").collect()
    assert (
        2
        <= max(
            sum(start <= timestamp < end for start, end in intervals)
            for timestamp, _ in intervals
        )
        <= 5
    )


def test_post_requires_both_service_calls_to_succeed(spark, path):
    def transport(request, timeout):
        document = json.loads(request.data)["document"]
        assert (document["type"], document["language"]) == ("PLAIN_TEXT", "en")
        assert request.get_header("Authorization") == "Bearer made-up"
        post_id = document["content"].strip()
        if post_id == "foreign":
            return 400, b"The language xx is not supported."
        if request.full_url == f"{ENDPOINT}/documents:analyzeSentiment":
            return 200, b'{"documentSentiment": {"magnitude": 1.5}}'
        entity = {
            "name": "Paris",
            "salience": 1,
            "sentiment": {"score": -0.5},
            "metadata": {"wikipedia_url": "u"},
        }
        return (
            (429, b"quota")
            if post_id == "throttled"
            else (200, json.dumps({"entities": [entity]}).encode())
        )

    service = HostedModel(
        ENDPOINT, lambda: {"Authorization": "Bearer made-up"}, transport=transport
    )
    posts = make_posts(spark, ["fine", "foreign", "throttled"])
    outcomes = enrich_with_service(
        posts, service, path("results"), path("rejects"), attempts=2, pause=0
    )
    expected = [
        ("fine", "scored", 1),
        ("foreign", "skipped", 1),
        ("throttled", "failed", 2),
    ]
    assert_same_rows(outcomes.select("id", "outcome", "attempts").collect(), expected)
    stored = ResultTable(spark, path("results")).read().select(*schemas.RESULT.names)
    assert stored.collect() == [
        ("fine", 0.0, 1.5, [("Paris", 1.0, 0.0, -0.5, "u", None)])
    ]


@pytest.mark.parametrize(
    "status, error",
    [(503, ConnectionError), (401, ConnectionError), (400, PermanentError)],
)
def test_http_errors_indicate_retryability_and_connection_is_reused(
    monkeypatch, status, error
):
    mock_connect = Mock()
    mock_connect.return_value.getresponse.return_value = Mock(
        status=status, read=lambda: b"because"
    )
    monkeypatch.setattr(http.client, "HTTPSConnection", mock_connect)
    service = HostedModel(ENDPOINT)
    for _ in range(2):
        with pytest.raises(error, match=f"{status}: because"):
            service("id", "text")
    service.close()
    assert (mock_connect.call_count, mock_connect.return_value.close.call_count) == (
        1,
        1,
    )
