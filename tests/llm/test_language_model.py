"""Tests for the deleted interpolation language model, checked against brute-force n-gram counts."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from tests.comparing import assert_same_rows
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    lowercase_words,
    table,
    with_conflicting_columns,
)
from textpulse.llm import count_exchange, language_model, ngram_counts
from textpulse.llm.language_model import fit_weights, score_texts
from textpulse.llm.queries import language_model_scores

START, END = object(), object()


@pytest.fixture
def learned_weights(monkeypatch) -> list:
    """Capture the interpolation weights fitted during a run, lowest n-gram order first."""
    captured = []

    def fit_and_capture(*args):
        captured.append(fit_weights(*args))
        return captured[-1]

    monkeypatch.setattr(language_model, "fit_weights", fit_and_capture)
    return captured


def brute_force(rows, is_train, weights) -> list[tuple]:
    def extract_ngrams(text):
        padded = [*[START] * len(weights), *lowercase_words(text), END]
        ends = range(len(weights) + 1, len(padded) + 1)
        return [
            [tuple(padded[end - n - 1 : end]) for n in range(len(weights))]
            for end in ends
        ]

    train_ngrams = [
        gram
        for doc_id, text in rows
        if is_train(doc_id)
        for grams in extract_ngrams(text)
        for gram in grams
    ]
    counts = Counter(train_ngrams)
    context_counts = Counter(gram[:-1] for gram in train_ngrams)
    total_tokens = context_counts[()]
    vocab_size = sum(len(gram) == 1 for gram in counts)

    def interpolate_probability(grams):
        probability = 1 / (vocab_size + 1)
        for gram, bucket_weights in zip(grams, weights):
            if context_count := context_counts[gram[:-1]]:
                weight = bucket_weights[int(2 * math.log2(context_count)) + 1]
                probability = (
                    weight * counts[gram] / context_count + (1 - weight) * probability
                )
        return probability

    def score_tokens(tokens):
        base_score = math.fsum(
            math.log10((counts[grams[0]] + 1) / (total_tokens + vocab_size + 1))
            for grams in tokens
        )
        score = math.fsum(
            math.log10(interpolate_probability(grams)) for grams in tokens
        )
        return (
            len(tokens),
            sum(grams[0] in counts for grams in tokens),
            total_tokens,
            base_score,
            score,
        )

    return [
        (doc_id, not is_train(doc_id), *score_tokens(extract_ngrams(text)))
        for doc_id, text in rows
    ]


def test_job_matches_brute_force_and_beats_baseline_on_held_out_texts(
    spark, sample_dir, learned_weights
):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    actual = language_model_scores(spark, sample_dir).collect()
    rows = list(zip(docs["doc_id"], docs["text"]))
    assert_same_rows(
        actual,
        brute_force(
            rows, lambda i: zlib.crc32(str(i).encode()) % 7 != 2, learned_weights
        ),
    )
    held_out = [row for row in actual if row.held_out]
    assert sum(row.score - row.base_score for row in held_out) > 0.3 * sum(
        row.n_tokens for row in held_out
    )


def test_sharded_trigrams_handle_edge_case_rows_in_one_or_two_exchange_steps(
    spark, monkeypatch, learned_weights
):
    monkeypatch.setattr(ngram_counts, "SHARD_TOKENS", 4000)
    rng = random.Random(0)
    texts = [
        " ".join(rng.choices("a A b c d </s>".split(), k=rng.randrange(9)))
        for _ in range(200)
    ]
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *texts, "a long text " * 10_000]
        ),
        (None, "a b"),
        (3, "a"),
        (3, "a"),
    ]
    docs = with_conflicting_columns(table(spark, rows))
    actual = score_texts(docs, col("doc_id") % 4 != 0, order=3, tune_one_in=4).collect()
    assert_same_rows(
        actual,
        brute_force(rows, lambda i: i is not None and i % 4 != 0, learned_weights),
    )
    monkeypatch.setattr(count_exchange, "MAX_FAN_OUT", 3)
    assert_same_rows(
        score_texts(docs, col("doc_id") % 4 != 0, order=3, tune_one_in=4).collect(),
        actual,
    )


def test_expectation_maximisation_recovers_mixture_weights():
    higher = np.array([0.9, 0.1, 0.0])
    lower = np.array([0.2, 0.3, 0.5])
    token_counts = np.concatenate(
        [1e6 * (weight * higher + (1 - weight) * lower) for weight in (0.3, 0.7)]
    )
    weights = fit_weights(
        np.repeat([2, 4], 3), np.tile(higher / lower, 2), token_counts
    )
    assert weights[:6] == pytest.approx([0, 0.3, 0.3, 0.5, 0.7, 0.7], abs=1e-4)


def test_handles_empty_training_set_and_empty_input(spark):
    assert score_texts(table(spark, [(1, "a b")]), lit(False)).collect() == [
        (1, True, 3, 0, 0, 0.0, 0.0)
    ]
    assert score_texts(table(spark, []), lit(True)).collect() == []
