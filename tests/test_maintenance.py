"""Tests for the output and idempotency of the maintenance, loading and export jobs."""

from __future__ import annotations

import json
from pathlib import Path

import pytest
from pyspark.sql.functions import col, expr

from tests.comparing import assert_same_rows, sql_rows
from textpulse import schemas
from textpulse.operators.backlog import pending
from textpulse.operators.latest import get_latest_results
from textpulse.operators.staging import stage
from textpulse.plans.exchange import exports, loading
from textpulse.plans.maintenance import audit, cleanup, linking, rescoring
from textpulse.plans.models import answers
from textpulse.sources.dataset import Dataset
from textpulse.sources.results import ResultTable
from textpulse.sources.tables import Table


@pytest.fixture
def results(odd):
    return ResultTable(odd.spark, Dataset(odd.spark, odd.folder).copy_of_results())


def assert_tables_equal(left_df, right_df):
    assert left_df.count() == right_df.count() and left_df.exceptAll(right_df).isEmpty()


def test_compaction_quarantines_null_ids_exactly_once(odd, results, path):
    partial_quarantine_df = odd["scored_posts"].filter("id IS NULL AND insert_id < 500")
    ResultTable(odd.spark, path("quarantine")).append(partial_quarantine_df)
    cleanup.compact(odd.spark, results.path, path("quarantine"))
    assert_tables_equal(
        ResultTable(odd.spark, path("quarantine")).read(),
        odd["scored_posts"].filter("id IS NULL"),
    )
    assert (
        odd.spark.read.parquet(results.path)
        .filter("id IS NULL OR entity IS NULL")
        .isEmpty()
    )


def test_purge_records_withdrawn_ids_and_is_idempotent(odd, results, as_if_large):
    cleanup.purge_deleted_post_results(odd["posts"], results.path)
    first_run_df = results.read()
    first_run_paths = set(Path(results.path.removeprefix("file:")).parent.rglob("*"))
    cleanup.purge_deleted_post_results(odd["posts"], results.path)
    withdrawn_df = results.withdrawn_ids()
    expected = sql_rows(
        "SELECT id FROM latest_posts WHERE selftext IN ('[deleted]', '[removed]')",
        odd.folder,
    )
    assert_same_rows(withdrawn_df.collect(), expected)
    assert_tables_equal(
        first_run_df, odd["scored_posts"].join(withdrawn_df, "id", "left_anti")
    )
    assert_tables_equal(odd.spark.read.parquet(results.path), first_run_df)
    assert (
        first_run_paths
        and set(Path(results.path.removeprefix("file:")).parent.rglob("*"))
        == first_run_paths
    )


def test_refresh_replaces_stale_results_and_is_idempotent(odd, results, scorer):
    refreshed_df = rescoring.refresh_stale_results(
        odd["posts"], scorer, results.path
    ).select("id", "score")
    assert not refreshed_df.isEmpty()
    assert_tables_equal(
        results.read().join(refreshed_df, "id", "left_semi").select("id", "score"),
        refreshed_df,
    )
    assert_tables_equal(
        *(
            df.join(refreshed_df, "id", "left_anti")
            for df in (results.read(), odd["scored_posts"])
        )
    )
    assert rescoring.refresh_stale_results(odd["posts"], scorer, results.path).isEmpty()


def test_lexicon_edits_preserve_negators(odd, path):
    rescoring.apply_lexicon_edits(
        odd["posts"],
        odd["lexicon"],
        odd["lexicon_edits"],
        path("lexicon"),
        path("changes"),
    )
    revised_df = Table(odd.spark, path("lexicon"), schemas.LEXICON).read()
    changed_rows = revised_df.exceptAll(odd["lexicon"]).collect()
    assert_same_rows(
        changed_rows, [("bad", 0, False), ("zonk", 3, False), ("not", 1, True)]
    )
    assert revised_df.count() == odd["lexicon"].count() + 1


def test_relink_updates_only_reported_links(odd, results):
    new_links = linking.relink(
        odd["entity_aliases"], odd["entity_catalog"], results.path
    ).collect()
    expected = {
        row.insert_id: row.asDict(recursive=True)
        for row in odd["scored_posts"].collect()
    }
    for link in new_links:
        expected[link.insert_id]["entity"][link.place - 1].update(
            wikipedia=link.wikipedia, mid=link.mid
        )
    actual = [row.asDict(recursive=True) for row in results.read().collect()]
    assert new_links and sorted(map(repr, actual)) == sorted(
        map(repr, expected.values())
    )
    assert linking.relink(
        odd["entity_aliases"], odd["entity_catalog"], results.path
    ).isEmpty()


@pytest.mark.parametrize("column, value", [("score", "float(score)"), ("extra", "1")])
def test_audit_raises_on_schema_mismatch(odd, path, column, value):
    with pytest.raises(ValueError, match=column):
        audit.audit_results(
            odd["scored_posts"].withColumn(column, expr(value)),
            odd["posts"],
            path("quarantine"),
        )


def test_merge_answers_is_idempotent(odd, path):
    table = ResultTable(odd.spark, path("results"))
    table.append(get_latest_results(odd["scored_posts"]))
    first_run_df, second_run_df = (
        stage(answers.merge_answers(odd["model_calls"], table.path).drop("outcome"))
        for _ in range(2)
    )
    assert_tables_equal(first_run_df, second_run_df)


def test_each_requested_post_is_written_to_results_or_unanswered(odd, path):
    answers.load_model_responses(
        odd["model_calls"], path("results"), path("unanswered")
    )
    output_dfs = [
        Table(odd.spark, path(name), schemas.record()).read().select("id")
        for name in ("results", "unanswered")
    ]
    assert_tables_equal(
        output_dfs[0].union(output_dfs[1]),
        odd["model_calls"].select("post_id").distinct(),
    )


def test_marked_failures_are_no_longer_pending(odd, path):
    results_df = answers.load_sentiment_marking_failures(
        odd["model_calls"], path("results")
    )
    attempted_df = (
        odd["model_calls"]
        .filter("analysis = 'document'")
        .select(col("post_id").alias("id"))
    )
    assert pending(
        attempted_df, ResultTable(odd.spark, path("results")).read()
    ).isEmpty()
    assert {len(row.entity) for row in results_df.collect()} == {0}


def test_rejected_messages_preserve_raw_payload(odd, path):
    loading.decode_archive(odd["topic_messages"], path("posts"), path("rejects"))
    rejects_df = (
        Table(odd.spark, path("rejects"), schemas.REJECTED_MESSAGE)
        .read()
        .drop("publish_time")
    )
    expected = sql_rows(
        "SELECT message_id, payload, outcome FROM decoded WHERE id IS NULL", odd.folder
    )
    assert_same_rows(rejects_df.collect(), expected)


def test_reports_key_entities_by_name_and_keep_last_duplicate(spark, path):
    entities = [
        ("a", 0.1, 1.0, 0.5, "u", "m"),
        ("b", 0.2, None, 0.0, None, None),
        None,
        ("a", 0.3, 2.0, -0.5, None, "n"),
    ]
    rows = [("p", 0.5, 2.0, entities, 1, None), ("q", 0.0, 0.0, None, 2, None)]
    exports.write_reports(
        spark.createDataFrame(rows, schemas.STORED_RESULT), path("reports")
    )
    records = [
        json.loads(row.value) for row in spark.read.text(path("reports")).collect()
    ]
    assert {record["id"]: record["report"] for record in records} == {
        "p": {
            "score": 0.5,
            "magnitude": 2.0,
            "entity_metadata": {"a": {"mid": "n"}, "b": {}},
            "entity_measures": {
                "a": {"salience": 0.3, "magnitude": 2.0, "score": -0.5},
                "b": {"salience": 0.2, "magnitude": None, "score": 0.0},
            },
        },
        "q": {
            "score": 0.0,
            "magnitude": 0.0,
            "entity_metadata": {},
            "entity_measures": {},
        },
    }


def test_load_dumps_reconciles_line_counts(spark, path):
    last_second_of_march = 1491004799
    post = {
        "id": "a",
        "title": "😀",
        "selftext": " x\r\n",
        "retrieved_on": 2,
        "created_utc": last_second_of_march,
    }
    # The truncated line and the line with a type mismatch are synthetic.
    dumps = {
        "2017_03": [
            json.dumps(post | {"retrieved_on": 1}),
            '{"id": "cut',
            '{"id": "b", "retrieved_on": 1}',
        ],
        "2017_04": [
            json.dumps(post),
            json.dumps(post),
            '{"title": "no id"}',
            '{"id": "c", "retrieved_on": "soon"}',
        ],
    }
    for shard, lines in dumps.items():
        shard_dir = Path(path(f"dumps/shard={shard}"))
        shard_dir.mkdir(parents=True)
        shard_dir.joinpath("posts.json").write_text("\n".join(lines))
    for _ in range(2):
        load_stats_df = loading.load_dumps(
            spark, path("dumps"), path("posts"), path("quarantine")
        )
        assert_same_rows(
            load_stats_df.collect(),
            [("2017_03", 3, 1, 2, 0, 0, 0), ("2017_04", 4, 1, 2, 1, 1, 5)],
        )
        assert loading.post_table(spark, path("posts")).read().select(
            *post
        ).collect() == [tuple(post.values())]
        reasons = (
            Table(spark, path("quarantine"), loading.QUARANTINED_LINE_SCHEMA)
            .read()
            .select("reason")
            .collect()
        )
        assert sorted(row.reason for row in reasons) == [
            "missing_key",
            "no_text",
            "unreadable",
            "unreadable",
        ]


def test_catalog_export_appends_all_rows_from_two_sources_exactly_once(spark, path):
    sources = [ResultTable(spark, path(name)) for name in ("one", "other")]
    for source in sources:
        source.append(spark.range(5))
    for source in sources * 2:
        exports.append_to_catalog(source.read(), "from_two_sources")
    assert spark.table("from_two_sources").count() == 10
