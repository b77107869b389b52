"""Tests for the machine learning jobs, evaluated on held-out labels."""

from __future__ import annotations

import json
import logging
import shutil

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, collect_list, sort_array

from tests.comparing import assert_same_rows, run_sql
from textpulse.definitions import with_ctes
from textpulse.learning import embeddings, language, lexicon, topics
from textpulse.learning.regression import Solver, TermRegression, bag_of_terms

ENTRIES_SQL = (
    "SELECT e.*, insert_id % 5 = 0 AS held_out FROM entries e JOIN analysed USING (id)"
)


def query_expected(sql: str, data_dir: str) -> pd.DataFrame:
    return run_sql(with_ctes(sql), data_dir).to_pandas()


def test_language_identifier_marks_unrecognized_text_as_undetermined(spark, path):
    train_rows = [("the dog and the cat", "en"), ("der hund und die katze", "de")] * 20
    language.train_language_identifier(
        spark.createDataFrame(train_rows, "body string, lang string"), path("model")
    )
    test_rows = [
        ("a", "the cat"),
        ("b", "die katze"),
        ("c", "123 !!"),
        ("d", "совсем другой язык без знакомых букв"),
    ]
    predictions_df = language.identify_languages(
        spark.createDataFrame(test_rows, "id string, body string"), path("model")
    )
    assert dict(predictions_df.collect()) == {
        "a": "en",
        "b": "de",
        "c": "und",
        "d": "und",
    }


def test_topic_model_groups_cooccurring_words(spark, path):
    texts = [
        (f"{a} {b} filler{n}",)
        for a, b in [("cat", "dog"), ("tea", "milk")]
        for n in range(6)
    ]
    docs_df = spark.createDataFrame(texts, "body string")
    topics.train_topics(docs_df, path("topics"), topics=2, min_posts=3)
    words_df = (
        spark.read.parquet(path("topics/words"))
        .groupBy("topic")
        .agg(sort_array(collect_list("word")))
    )
    assert sorted(row[1] for row in words_df.collect()) == [
        ["cat", "dog"],
        ["milk", "tea"],
    ]


def test_regression_matches_closed_form_solution_or_logs_non_convergence(spark, caplog):
    rows = [
        ("aab", 2, 1.0),
        ("bc", 1, -0.5),
        ("a", 3, 0.25),
        ("", 1, 0.5),
        ("z", 1, -1.0),
    ]
    train_df = spark.createDataFrame(
        [(list(t), *rest) for t, *rest in rows], "t array<string>, units int, y double"
    )
    train_df = train_df.withColumn("terms", bag_of_terms(col("t")))
    design_matrix = np.array(
        [
            [*map(terms.count, "abcz"), units] / np.sqrt(units)
            for terms, units, _ in rows
        ]
    )
    targets = np.array([label * np.sqrt(units) for _, units, label in rows])
    expected = np.linalg.solve(
        design_matrix.T @ design_matrix + 2 * np.eye(5), design_matrix.T @ targets
    )
    model = TermRegression.fit(train_df, Solver(tolerance=1e-6), y=col("y"))
    assert dict(model.weights.collect()) == pytest.approx(
        dict(zip([*"abcz", "<bias>"], expected))
    )
    assert "did not converge" not in caplog.text
    TermRegression.fit(train_df, Solver(max_steps=1), y=col("y"))
    assert "did not converge" in caplog.text


def test_token_with_apostrophe_gets_separate_valence(spark):
    docs_df = spark.createDataFrame(
        [("we won", 0.9), ("we won't", -0.9)] * 10, "body string, score double"
    )
    valences = {
        row.term: row.valence for row in lexicon.fit_valences(docs_df).collect()
    }
    assert valences["won"] > 1 > -1 > valences["won't"]


def test_context_window_counts_nearby_words_within_sentence(spark, analyzer):
    crawls = [("a", "one two three New York four. five", "two Paris", 1)]
    posts_df = spark.createDataFrame(
        crawls, "id string, title string, selftext string, retrieved_on long"
    )
    counts = embeddings.count_context_words(posts_df, analyzer, reach=2).collect()
    assert_same_rows(
        counts,
        [
            *[("New York", word, 1) for word in ("two", "three", "four")],
            ("Paris", "two", 1),
        ],
    )


def test_entities_with_similar_contexts_get_similar_embeddings(spark, path):
    contexts = {
        "pet": ["barks", "purrs", "sleeps", "eats"],
        "drink": ["brews", "pours", "steams", "cools"],
    }
    counts = [
        (f"{category} without {omitted_word}", word, 3)
        for category, words in contexts.items()
        for omitted_word in words
        for word in words
        if word != omitted_word
    ]
    counts_df = spark.createDataFrame(
        counts, "entity_name string, word string, count long"
    )
    vectors_df = embeddings.train_embeddings(
        counts_df, path("vectors"), dimensions=2
    ).toDF("key", "vector")
    neighbors = embeddings.nearest_vectors(vectors_df, 3).collect()
    assert len(neighbors) == 24 and all(
        row.key.split()[0] == row.neighbor.split()[0] for row in neighbors
    )
