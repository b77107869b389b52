"""Tests for the quality, toxicity and language classifiers on held-out labels and edge-case rows."""

from __future__ import annotations

import zlib
from itertools import cycle

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_same_rows
from tests.llm.helpers import (
    CONFLICTING_COLUMNS,
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    table,
    with_conflicting_columns,
)
from textpulse.llm.corpus import read_table
from textpulse.llm.language_id import LanguageIdentifier
from textpulse.llm.network import FeedForwardNetwork
from textpulse.llm.queries import language_predictions, quality_scores, toxicity_scores
from textpulse.llm.random_indexing import DIMENSIONS, WordVectors
from textpulse.llm.training import fit_temperature, sample_labelled_docs, sigmoid

JOBS = [(quality_scores, 3, 1), (toxicity_scores, 5, 0), (language_predictions, 5, 0)]
TABLE_SCHEMAS = {
    "documents": pa.schema(
        [
            *DOCUMENT_SCHEMA,
            *[(name, pa.string()) for name in ["lang", *CONFLICTING_COLUMNS]],
        ]
    ),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
}


def write_corpus(corpus_dir, **tables: list[dict]) -> str:
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            corpus_dir / f"{name}.parquet",
        )
    return str(corpus_dir)


@pytest.mark.parametrize(
    "job, label, floor",
    [(quality_scores, "quality", 0.98), (toxicity_scores, "toxic", 0.9)],
)
def test_predicts_held_out_labels_with_calibrated_scores(
    spark, large_dir, job, label, floor
):
    scored = (
        job(spark, large_dir)
        .join(read_table(spark, large_dir, "labels"), "doc_id")
        .where("held_out")
        .toPandas()
    )
    for value in (0, 1):
        assert (scored.predicted[scored[label] == value] == value).mean() >= floor
        assert (scored[label][scored.predicted == value] == value).mean() >= 0.97
    assert scored.score.mean() == pytest.approx(scored[label].mean(), abs=0.01)
    assert ((scored.score - scored[label]) ** 2).mean() < 0.015


def test_identifies_long_and_short_texts_and_rejects_unknown_languages(
    spark, sample_dir
):
    docs = read_table(spark, sample_dir, "documents")
    identifier = LanguageIdentifier.fit(docs.where("doc_id % 4 > 0"))
    held_out_df = docs.where("doc_id % 4 = 0").selectExpr(
        "lang", "text", "right(text, 40) AS ending"
    )
    predictions = held_out_df.select(
        "lang", identifier.identify(), identifier.identify("ending")
    ).collect()
    assert (
        np.mean([full_pred.language == lang for lang, full_pred, _ in predictions])
        >= 0.99
    )
    assert (
        np.mean([suffix_pred.best == lang for lang, _, suffix_pred in predictions])
        >= 0.9
    )
    unknown_df = table(
        spark, enumerate(["это другой язык", "これは別の言語です", "12 + 3", None])
    )
    unknown_predictions = sorted(
        unknown_df.select("doc_id", identifier.identify()).collect()
    )
    russian, japanese, *non_alphabetic = (row[1] for row in unknown_predictions)
    assert russian.language == japanese.language == "und" != russian.best
    assert non_alphabetic == [("und", 0, "und")] * 2


@pytest.mark.parametrize("job, folds, fold", JOBS)
def test_held_out_labels_do_not_leak_into_predictions(
    spark, sample_dir, tmp_path, job, folds, fold
):
    tables = {
        name: pq.read_table(f"{sample_dir}/{name}.parquet").to_pylist()
        for name in TABLE_SCHEMAS
    }
    for row in tables["documents"] + tables["labels"]:
        if zlib.crc32(str(row["doc_id"]).encode()) % folds == fold:
            row.update(lang="xx", quality=0, toxic=1)
    assert_same_rows(
        job(spark, write_corpus(tmp_path, **tables)).collect(),
        job(spark, sample_dir).collect(),
    )


@pytest.mark.parametrize("job", [job for job, *_ in JOBS])
@pytest.mark.parametrize("labelled", [True, False])
def test_edge_case_rows_are_scored_and_duplicate_texts_score_equally(
    spark, tmp_path, job, labelled
):
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
                "Many words. " * 200_000,
                "x" * 100_000,
            ]
        ),
        (None, "a"),
        (3, "a"),
    ]
    docs = [
        dict.fromkeys(CONFLICTING_COLUMNS, "extra")
        | {"doc_id": i, "text": text, "lang": [None, "en", "fr"][n % 3 * labelled]}
        for n, (i, text) in enumerate(rows)
    ]
    labels = [
        {"doc_id": i, "quality": label, "toxic": label}
        for (i, _), label in zip(rows, cycle([0, 1, None]))
    ]
    actual = job(
        spark, write_corpus(tmp_path, documents=docs, labels=labels * labelled)
    ).collect()
    assert len(actual) == len(rows) and all(0 <= row.score <= 1 for row in actual)
    scores = {row.doc_id: row.score for row in actual}
    assert all(
        scores[i] == pytest.approx(scores[i + len(EDGE_CASE_TEXTS)])
        for i in range(len(EDGE_CASE_TEXTS))
    )
    assert scores[0] == pytest.approx(scores[1]) and scores[None] == pytest.approx(
        scores[3]
    )


@pytest.mark.parametrize("job", [job for job, *_ in JOBS])
def test_handles_empty_input(spark, tmp_path, job):
    assert job(spark, write_corpus(tmp_path)).collect() == []


def test_sample_respects_limit_and_excludes_null_or_conflicting_labels(spark):
    docs = with_conflicting_columns(
        table(spark, [(1, "a"), (1, "b"), (2, None), (3, "c"), (4, "d"), (None, "e")])
    )
    labels = [(1, 1), (1, 1), (2, 0), (3, 0), (3, 1), (4, None), (5, 1), (None, 1)]
    labels = spark.createDataFrame(labels, "doc_id long, label int")
    assert_same_rows(
        sample_labelled_docs(docs, labels, 10, seed=0).collect(),
        [(1, 1, "b"), (2, 0, "")],
    )
    assert sample_labelled_docs(docs, labels, 1, seed=0).count() == 1


def test_balanced_sample_keeps_all_minority_class_rows(spark):
    labelled_df = spark.range(3000).selectExpr(
        "id AS doc_id", "'a' AS text", "if(id < 5, 'rare', 'common') AS label"
    )
    sample = sample_labelled_docs(labelled_df, labelled_df, 50, seed=0, balanced=True)
    assert dict(sample.groupBy("label").count().collect()) == {"rare": 5, "common": 45}


def test_words_in_same_context_get_similar_vectors(spark):
    docs = table(
        spark,
        enumerate(
            [
                "we feed cats each day",
                "we feed dogs each day",
                "old iron ships rust fast",
            ]
        ),
    )
    cats, dogs, ships = WordVectors.learn(docs).pooled(
        pa.array(["cats", "dogs", "ships"])
    )[:, :DIMENSIONS]
    assert cats @ dogs > 0.6 > 0.4 > cats @ ships


def test_network_learns_nonlinear_decision_boundary():
    points = np.random.default_rng(0).normal(size=(600, 2))
    labels = (points[:, 0] * points[:, 1] > 0).astype(int)
    network = FeedForwardNetwork.fit(
        points[:400], labels[:400], units=8, seed=0, tolerance=1e-3
    )
    assert ((network.logits(points[400:]) > 0) == labels[400:]).mean() > 0.95


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(len(logits)) < sigmoid(logits)).astype(int)
    assert fit_temperature(
        np.column_stack([0 * logits, 3 * logits]), labels
    ) == pytest.approx(3, rel=0.06)
