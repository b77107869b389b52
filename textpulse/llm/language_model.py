"""Text scoring with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

    P_n(w | h) = weight * count(h w) / count(h) + (1 - weight) * P_(n-1)(w | h without its first word)

``P_0`` is uniform over the vocabulary plus one unknown token. Each weight depends on the order and on the bucket of
``count(h)``. The weights are fitted by expectation-maximisation on training texts that are held out from the counts
for this purpose. Scoring then uses the counts from all training texts.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64

from textpulse.llm.corpus import doc_id, sanitize_text
from textpulse.llm.ngram_counts import CountedChunk, NgramCounts
from textpulse.llm.words import previous

# Bucket 0 is for unseen contexts. The rest cover 63-bit counts on a log scale, with two buckets per power of two.
BUCKETS = 128
# Held-out tokens are binned by the ratio of the two estimates, with this many bins per power of two.
RATIO_STEPS = 32
WEIGHT_TOLERANCE = 1e-7
SCORES_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def score_texts(
    docs: DataFrame,
    trains: Column,
    order: int = 2,
    tune_one_in: int = 16,
    seed: int = 0,
) -> DataFrame:
    """Score each row of ``docs`` (``doc_id``, ``text``) with a model trained on the rows where ``trains`` is true.

    Tokens are words with A-Z lowercased, followed by an end token. Null texts are treated as empty. The output columns
    are ``doc_id``, ``held_out`` (not used for training), ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10 probability under a unigram model with add-one smoothing) and ``score``
    (log10 probability under the interpolated model).

    One in ``tune_one_in`` training texts is used to tune the weights, selected by text hash so that duplicates fall in
    the same split. Repeated rows and rows with a null id are counted like any other. If there are no training texts,
    both scores are 0. N-grams are identified by 64-bit hashes.
    """
    if order < 1 or tune_one_in < 2:
        raise ValueError("order must be at least 1, and tune_one_in at least 2.")
    texts_df = docs.select(
        doc_id(), sanitize_text(), coalesce(trains, lit(False)).alias("trains")
    )
    is_tuning = col("trains") & (
        pmod(xxhash64(lit(seed), "text"), lit(tune_one_in)) == 0
    )
    counts = NgramCounts(texts_df.withColumn("tuning", is_tuning), order)
    weights: list[np.ndarray] = []
    for _ in range(order):
        events_df = counts.map_tuning(
            partial(_count_events, tuple(weights)),
            "bucket long, ratio double, tokens long",
        )
        histogram = (
            events_df.groupBy("bucket", "ratio")
            .agg(F.sum("tokens").alias("tokens"))
            .toArrow()
        )
        histogram = histogram.sort_by([("bucket", "ascending"), ("ratio", "ascending")])
        weights.append(
            fit_weights(*[column.to_numpy() for column in histogram.columns])
        )
    return counts.map_all(partial(_scores, weights), SCORES_SCHEMA)


def fit_weights(
    buckets: np.ndarray, ratios: np.ndarray, tokens: np.ndarray
) -> np.ndarray:
    """Fit each bucket's higher-order interpolation weight by expectation-maximisation.

    ``tokens`` holds the held-out token counts by bucket and by ratio of the higher- to the lower-order estimate. A
    pseudocount of 0.5 per component keeps weights in (0, 1). Empty buckets are interpolated from their neighbours.
    """
    weights, max_delta = np.full(BUCKETS, 0.5), 1.0
    totals = np.bincount(buckets, tokens, BUCKETS)
    while max_delta > WEIGHT_TOLERANCE:
        weighted_ratios = weights[buckets] * ratios
        expected = np.bincount(
            buckets,
            tokens * weighted_ratios / (weighted_ratios + 1 - weights[buckets]),
            BUCKETS,
        )
        new_weights = (expected + 0.5) / (totals + 1)
        weights, max_delta = new_weights, np.abs(new_weights - weights).max()
    if len(nonempty_buckets := np.flatnonzero(totals)):
        weights = np.interp(
            np.arange(BUCKETS), nonempty_buckets, weights[nonempty_buckets]
        )
    weights[0] = 0
    return weights


def _compute_mle(chunk: CountedChunk, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's maximum-likelihood estimate for the given order, and the bucket of its context count."""
    if order == 1:
        context_counts = np.full(chunk.offsets[-1], chunk.totals.tokens)
    else:
        context_counts = previous(
            chunk.counts[order - 2], chunk.offsets, chunk.totals.texts
        )
    divisors = context_counts.clip(min=1)
    return chunk.counts[order - 1] / divisors, (2 * np.log2(divisors)).astype(
        np.int64
    ) + (context_counts > 0)


def _interpolate_probabilities(
    chunk: CountedChunk, weights: Sequence[np.ndarray]
) -> np.ndarray:
    """Return each token's probability, interpolated over the orders with fitted weights."""
    probs = np.full(chunk.offsets[-1], 1 / (chunk.totals.distinct + 1))
    for order, bucket_weights in enumerate(weights, 1):
        estimates, buckets = _compute_mle(chunk, order)
        probs += bucket_weights[buckets] * (estimates - probs)
    return probs


def _count_events(weights: Sequence[np.ndarray], chunk: CountedChunk) -> pa.Table:
    """Build the token histogram for the next order to fit. Its size is bounded by buckets times ratio bins."""
    estimates, buckets = _compute_mle(chunk, len(weights) + 1)
    ratios = estimates / _interpolate_probabilities(chunk, weights)
    seen = ratios > 0
    ratios[seen] = np.exp2(np.round(np.log2(ratios[seen]) * RATIO_STEPS) / RATIO_STEPS)
    events = pa.table({"bucket": buckets, "ratio": ratios}).filter(buckets > 0)
    histogram = events.group_by(["bucket", "ratio"], use_threads=False).aggregate(
        [([], "count_all")]
    )
    return histogram.rename_columns({"count_all": "tokens"})


def _scores(weights: Sequence[np.ndarray], chunk: CountedChunk) -> pa.Table:
    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, chunk.offsets[:-1])

    totals, counts = chunk.totals, chunk.counts[0]
    return pa.table(
        {
            "doc_id": chunk.doc_ids,
            "held_out": pc.invert(chunk.trains),
            "n_tokens": np.diff(chunk.offsets),
            "n_known": sum_per_text((counts > 0).astype(np.int64)),
            "train_tokens": np.full(len(chunk.doc_ids), totals.tokens),
            "base_score": sum_per_text(
                np.log10((counts + 1) / (totals.tokens + totals.distinct + 1))
            ),
            "score": sum_per_text(np.log10(_interpolate_probabilities(chunk, weights))),
        }
    )
