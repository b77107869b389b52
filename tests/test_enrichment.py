"""Tests for the enrichment job's entry point and the language filter."""

from __future__ import annotations

import pytest

from tests.comparing import assert_same_rows
from textpulse import schemas
from textpulse.plans.enrichment.enrich import enrich
from textpulse.plans.enrichment.languages import SKIPPED_POST_SCHEMA, score_languages
from textpulse.sources.posts import generate_probe_posts
from textpulse.sources.results import ResultTable
from textpulse.sources.tables import Table
from textpulse.sources.topics import FolderTopic


def scores(spark, target):
    return ResultTable(spark, target).read().select("id", "score").collect()


@pytest.mark.parametrize(
    "arguments", [{"query": "SELECT 1"}, {"target": "t"}, {"target": "t", "query": " "}]
)
def test_fails_fast_without_source_or_target(arguments):
    with pytest.raises(ValueError):
        enrich(None, None, **arguments)


def test_query_overrides_topic_and_columns_are_cast_to_string(spark, analyzer, path):
    values_sql = "(7, 'good', 1), (7, 'good', 2), (7, 'bad', 3), (NULL, 'lost', 4)"
    query = f"SELECT * FROM VALUES {values_sql} AS t(ID, title, other)"
    enrich(
        spark,
        analyzer,
        query=query,
        topic=path("no such topic"),
        target=path("results"),
    )
    assert_same_rows(scores(spark, path("results")), [("7", 0.5), ("7", -0.5)])
    rejects_df = Table(spark, path("results_rejects"), schemas.REJECTED_POST).read()
    assert rejects_df.select("payload", "reason").collect() == [
        ("lost\n\n", "missing_id")
    ]


def test_second_run_appends_results(spark, analyzer, path):
    for post_id in "ab":
        enrich(
            spark, analyzer, query=f"SELECT '{post_id}' AS id", target=path("results")
        )
    results_df = ResultTable(spark, path("results")).read()
    assert_same_rows(
        results_df.select("id", "entity").collect(), [("a", []), ("b", [])]
    )


def test_query_is_passed_to_spark_unchanged(spark, analyzer, path):
    posts_df = spark.createDataFrame(
        [("a", "good in 2017", None), ("b", "good at 17", None)], schemas.POST
    )
    query = "SELECT * FROM posts WHERE title RLIKE '[0-9]{4}'"
    enrich(
        spark, analyzer, query=query, tables={"posts": posts_df}, target=path("results")
    )
    assert scores(spark, path("results")) == [("a", 0.5)]


def test_rejects_are_written_when_all_ids_are_null(spark, analyzer, path):
    for null_id_expr in ("NULL", "if(id < 0, id, NULL)"):
        enrich(
            spark,
            analyzer,
            query=f"SELECT {null_id_expr} AS id FROM range(2)",
            target=path("results"),
        )
    assert spark.read.parquet(path("results_rejects")).count() == 4


def test_results_are_appended_to_existing_parquet(spark, odd, analyzer, path):
    odd["scored_posts"].write.parquet(path("results"))
    enrich(
        spark,
        analyzer,
        query="SELECT 'new' AS id, 'good' AS title",
        target=path("results"),
    )
    results_df = spark.read.parquet(path("results"))
    assert results_df.count() == odd["scored_posts"].count() + 1
    assert results_df.selectExpr("max_by(id, insert_id)").first() == ("new",)


def test_query_and_topic_results_are_appended_to_existing_catalog_table(
    spark, analyzer, path
):
    spark.createDataFrame([("old", 0.25, 1.0, [])], schemas.RESULT).write.saveAsTable(
        "sentiments"
    )
    topic = FolderTopic(spark, path("topic"))
    for post_id in "ab":
        enrich(
            spark,
            analyzer,
            query=f"SELECT '{post_id}' AS id, 'good' AS title",
            target="catalog:sentiments",
        )
        topic.publish(generate_probe_posts(spark, 1))
        enrich(
            spark,
            analyzer,
            topic=topic,
            target="catalog:sentiments",
            checkpoint=path("checkpoint"),
        )
    results_df = spark.sql("SELECT score FROM sentiments ORDER BY insert_id")
    assert [row.score for row in results_df.collect()] == [0.25, 0.5, 0.375, 0.5, 0.375]


def test_only_pending_skips_already_scored_posts(spark, analyzer, path):
    for values_sql in ("('a', 'good')", "('a', 'bad'), ('b', 'bad')"):
        query = f"SELECT * FROM VALUES {values_sql} AS t(id, title)"
        enrich(spark, analyzer, query=query, target=path("results"), only_pending=True)
    assert_same_rows(scores(spark, path("results")), [("a", 0.5), ("b", -0.5)])


@pytest.mark.parametrize(
    "options, scored, skipped",
    [
        ({"supported": ["de", "und"]}, ["b", "c"], [("a", "en")]),
        ({"forced": "en"}, ["a", "b", "c"], []),
        ({"forced": "fr"}, [], [("a", "fr"), ("b", "fr"), ("c", "fr")]),
    ],
)
def test_language_filter_respects_supported_and_forced_options(
    spark, odd, analyzer, path, options, scored, skipped
):
    rows = [
        ("a", "the good", None, 1),
        ("b", "der good", None, 1),
        ("c", "good", None, 1),
    ]
    posts_df = spark.createDataFrame(
        rows, schemas.record(schemas.POST, retrieved_on=schemas.LONG)
    )
    score_languages(
        posts_df,
        analyzer,
        path("results"),
        path("skipped"),
        odd["language_stopwords"],
        **options,
    )
    assert_same_rows(
        scores(spark, path("results")), [(post_id, 0.5) for post_id in scored]
    )
    assert_same_rows(
        Table(spark, path("skipped"), SKIPPED_POST_SCHEMA).read().collect(), skipped
    )
