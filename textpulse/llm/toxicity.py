"""Toxicity scoring using a learned lexicon, fuzzy matching and context weighting.

A *spelling* is a (term, edit distance) pair. Its weight is the probability that it is abusive, given the toxic and
clean examples that contain it. Misspellings of an abusive term therefore count unless the data shows them to be
ordinary words. A text's *abuse score* is the sum of its mentions' weights times their context factors. Logistic
regression on that sum and its density gives the final score.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, explode

from textpulse.llm.batches import (
    list_array,
    struct_array,
    make_text_udf,
    slice_text_batches,
)
from textpulse.llm.corpus import sanitize_text
from textpulse.llm.levenshtein import Trie
from textpulse.llm.mentions import ContextWeights, Mentions, split_at_punctuation
from textpulse.llm.minhash import MinHash
from textpulse.llm.training import sample_labelled_docs, sigmoid
from textpulse.llm.words import sorted_distinct
from textpulse.operators.staging import stage, stage_with_metrics

SCORE_SLICE_BYTES = 4 << 20
# Priors: the expected number of abusive words, and their relative frequency in clean texts.
EXPECTED_TERMS = 100
CLEAN_RATIO = 1 / 20
# Prior log odds of being abusive, for caller-supplied terms and for spellings at edit distances 1 and 2.
GIVEN_TERM_ODDS = 5.0
MISSPELLING_ODDS = (1.5, 0.0)
SPELLINGS = 1 + len(MISSPELLING_ODDS)
# Minimum log odds for a word seen in multiple toxic texts to enter the lexicon, weighted by its probability.
MIN_TERM_ODDS = -3.0
# Prior regression coefficients (intercept, abuse score, density) and the L2 regularisation strength towards them.
PRIOR_COEFFICIENTS = np.array([-4.0, 3.0, 3.0])
PRIOR_STRENGTH = 0.2
# Added to the word count so that one low-weight mention does not give a short text a high density.
DENSITY_SMOOTHING_WORDS = 20
# Examples that share an LSH band of this signature are treated as near duplicates and counted once.
DEDUP_MINHASH = MinHash(shingle_words=3, bands=24, band_rows=3)


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon-based toxicity classifier. ``weights`` has one row per term and one column per edit distance."""

    terms: list[str]
    weights: np.ndarray
    curve: np.ndarray
    context: ContextWeights

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        given_terms: Sequence[str] = (),
        max_examples: int = 30_000,
        context: ContextWeights = ContextWeights(),
        seed: int = 0,
    ) -> ToxicityModel:
        """Train on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``label``: 1 is toxic, 0 is clean).

        The model is fitted on at most ``max_examples`` rows from ``sample_labelled_docs``. The lexicon combines
        ``given_terms`` (single words known to be abusive) with the terms learned from the sample.
        No terms are learned unless the sample contains both labels.
        """
        examples = _deduplicate_texts(
            stage(sample_labelled_docs(docs, labels, max_examples, seed))
        )
        evidence, learned_terms = _learn_terms(examples)
        given_priors = dict.fromkeys(
            (term.lower() for term in given_terms if term), GIVEN_TERM_ODDS
        )
        priors = dict.fromkeys(learned_terms, evidence.prior) | given_priors
        lexicon = Trie(list(priors))
        spelling_priors = np.array(
            [(prior, *MISSPELLING_ODDS) for prior in priors.values()]
        ).reshape(-1, SPELLINGS)

        schema = "n_words long, spellings array<int>, factors array<double>"
        mention_totals = make_text_udf(
            partial(_aggregate_mentions, lexicon, context), schema
        )("text")
        mentions = (
            examples.withColumn("summed", mention_totals)
            .select("doc_id", "toxic", "summed.*")
            .toArrow()
            .sort_by("doc_id")
        )
        weights, abuse_scores = _fit_spelling_weights(
            mentions, spelling_priors, evidence
        )
        coefs = _fit_logistic_regression(
            _build_features(abuse_scores, mentions["n_words"].to_numpy()),
            mentions["toxic"].to_numpy(),
        )
        return cls(list(priors), weights, coefs, context)

    def score(self, column: str = "text") -> Column:
        """Return the probability that each text is toxic. Null and empty texts score like texts with no mentions."""
        return make_text_udf(
            partial(self._scores, Trie(self.terms)), "double", SCORE_SLICE_BYTES
        )(sanitize_text(column))

    def _scores(self, lexicon: Trie, texts: pa.Array) -> pa.Array:
        mentions = Mentions.find(texts, lexicon, self.context)
        abuse_scores = np.bincount(
            mentions.texts,
            self.weights[mentions.terms, mentions.edits] * mentions.factors,
            len(texts),
        )
        return pa.array(
            sigmoid(_build_features(abuse_scores, mentions.n_words) @ self.curve)
        )


@dataclass(frozen=True)
class _TermLogOdds:
    """Log odds that a word is abusive: a ``prior`` plus an increment for each toxic or clean text containing it."""

    prior: float
    per_toxic: float
    per_clean: float


def _deduplicate_texts(sample: DataFrame) -> DataFrame:
    """Drop exact and near duplicates so that rare words in a heavily duplicated toxic text do not look abusive."""
    signatures = sample.select(
        "doc_id",
        "label",
        DEDUP_MINHASH.sketch(col("text"))["signature"].alias("signature"),
    )
    buckets = signatures.select(
        "doc_id",
        "label",
        explode(DEDUP_MINHASH.buckets(col("signature"))).alias("bucket"),
    )
    min_id_counts = (
        buckets.groupBy("bucket", "label")
        .agg(F.min("doc_id").alias("doc_id"))
        .groupBy("doc_id")
        .count()
    )
    deduplicated = sample.join(
        broadcast(min_id_counts.filter(col("count") == DEDUP_MINHASH.bands)), "doc_id"
    )
    return stage(
        deduplicated.select(
            "doc_id", "text", (col("label").cast("double") > 0).alias("toxic")
        )
    )


def _learn_terms(examples: DataFrame) -> tuple[_TermLogOdds, list[str]]:
    partial_counts = examples.mapInArrow(
        _word_counts, "word string, toxic long, texts long"
    )
    doc_freqs, totals = stage_with_metrics(
        partial_counts.groupBy("word").agg(
            F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts")
        ),
        distinct=count("*"),
        toxic=F.sum("toxic"),
        texts=F.sum("texts"),
    )
    prior = math.log(EXPECTED_TERMS / max(totals["distinct"], 100 * EXPECTED_TERMS))
    if not totals["toxic"] or totals["toxic"] == totals["texts"]:
        return _TermLogOdds(prior, 0.0, 0.0), []
    base_rate = totals["toxic"] / totals["texts"]
    evidence = _TermLogOdds(
        prior,
        math.log((1 - (1 - base_rate) * CLEAN_RATIO) / base_rate),
        math.log(CLEAN_RATIO),
    )
    log_odds = (
        prior
        + col("toxic") * evidence.per_toxic
        + (col("texts") - col("toxic")) * evidence.per_clean
    )
    terms = doc_freqs.filter(
        (log_odds >= MIN_TERM_ODDS) & (col("toxic") > 1) & col("word").rlike(r"\p{L}")
    )
    return evidence, [
        word
        for (word,) in terms.orderBy(log_odds.desc(), "word").select("word").collect()
    ]


def _word_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each word's toxic and total document frequencies per batch slice."""
    for batch in slice_text_batches(batches, SCORE_SLICE_BYTES):
        words, stripped_words = split_at_punctuation(batch["text"])
        encoded = stripped_words.dictionary_encode()
        codes = encoded.indices.to_numpy().astype(np.int64)[words.codes]
        codes, text_indices = np.divmod(
            sorted_distinct(codes * len(batch) + words.owners()), len(batch)
        )
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[text_indices]
        n_toxic, n_texts = (
            np.bincount(ids, minlength=len(encoded.dictionary))
            for ids in (codes[is_toxic], codes)
        )
        yield pa.record_batch(
            {
                "word": encoded.dictionary.cast(pa.string()),
                "toxic": n_toxic,
                "texts": n_texts,
            }
        )


def _aggregate_mentions(
    lexicon: Trie, context: ContextWeights, texts: pa.Array
) -> pa.StructArray:
    """Sum context factors per text and spelling. Spellings are returned as indices into the flattened weights."""
    mentions = Mentions.find(texts, lexicon, context)
    keys, inverse = np.unique(
        mentions.texts << 32 | mentions.terms * SPELLINGS + mentions.edits,
        return_inverse=True,
    )
    boundaries = (keys >> 32).searchsorted(np.arange(1, len(texts)))
    return struct_array(
        n_words=mentions.n_words,
        spellings=list_array(np.split(keys & 0xFFFFFFFF, boundaries), np.int32),
        factors=list_array(
            np.split(np.bincount(inverse, mentions.factors), boundaries), np.float64
        ),
    )


def _fit_spelling_weights(
    examples: pa.Table, priors: np.ndarray, evidence: _TermLogOdds
) -> tuple[np.ndarray, np.ndarray]:
    """Return the spelling weights and each example's leave-one-out abuse score."""
    spellings = examples["spellings"].combine_chunks()
    example_indices = spellings.value_parent_indices().to_numpy()
    terms, edits = np.divmod(spellings.flatten().to_numpy(), SPELLINGS)
    contributions = np.where(
        examples["toxic"].to_numpy()[example_indices],
        evidence.per_toxic,
        evidence.per_clean,
    )
    log_odds = priors.copy()
    np.add.at(log_odds, (terms, edits), contributions)
    weights = sigmoid(log_odds)
    leave_one_out_weights = sigmoid(log_odds[terms, edits] - contributions) * np.where(
        edits > 0, weights[terms, 0], 1
    )
    weights[:, 1:] *= weights[:, :1]
    factors = examples["factors"].combine_chunks().flatten().to_numpy()
    return weights, np.bincount(
        example_indices, leave_one_out_weights * factors, len(examples)
    )


def _build_features(abuse_scores: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [
            np.ones(len(abuse_scores)),
            np.log1p(abuse_scores),
            np.log1p(100 * abuse_scores / (n_words + DENSITY_SMOOTHING_WORDS)),
        ]
    )


def _fit_logistic_regression(features: np.ndarray, is_toxic: np.ndarray) -> np.ndarray:
    """Fit logistic regression, L2-regularised towards the prior, by Newton's method with backtracking line search."""

    def loss(weights: np.ndarray) -> float:
        log_loss = np.logaddexp(0, features @ weights * np.where(is_toxic, -1, 1)).sum()
        return (
            log_loss
            + PRIOR_STRENGTH / 2 * np.square(weights - PRIOR_COEFFICIENTS).sum()
        )

    coefs = PRIOR_COEFFICIENTS
    while True:
        probs = sigmoid(features @ coefs)
        gradient = features.T @ (probs - is_toxic) + PRIOR_STRENGTH * (
            coefs - PRIOR_COEFFICIENTS
        )
        hessian = features.T * (
            probs * (1 - probs)
        ) @ features + PRIOR_STRENGTH * np.eye(len(coefs))
        step = np.linalg.solve(hessian, gradient)
        while loss(coefs - step) > loss(coefs):
            step /= 2
        if loss(coefs) - loss(coefs - step) < 1e-9:
            return coefs
        coefs = coefs - step
