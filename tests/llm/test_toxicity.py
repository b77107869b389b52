"""Tests for fuzzy term matching and context weighting. All insults and texts are synthetic test data."""

from __future__ import annotations

import random
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.helpers import table
from textpulse.llm.levenshtein import NO_TERM, Trie, edits_by_length
from textpulse.llm.mentions import ContextWeights, Mentions
from textpulse.llm.toxicity import ToxicityModel


@cache
def distance(one: str, other: str) -> int:
    if not one or not other:
        return len(one) + len(other)
    substitution_cost = distance(one[1:], other[1:]) + (one[0] != other[0])
    return min(
        substitution_cost, distance(one[1:], other) + 1, distance(one, other[1:]) + 1
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text("abé", min_size=1, max_size=10), unique=True),
    st.lists(st.text("abé", max_size=12)),
    st.sampled_from([edits_by_length, lambda term: 2]),
)
def test_trie_lookup_matches_brute_force(terms, words, max_edits):
    for word, term_index, edits in zip(
        words,
        *Trie(terms, max_edits).nearest(pa.array(words, pa.string())),
        strict=True,
    ):
        candidates = [
            (distance(word, t), i)
            for i, t in enumerate(terms)
            if distance(word, t) <= max_edits(t)
        ]
        assert (
            (edits, term_index) == min(candidates)
            if candidates
            else term_index == NO_TERM
        )


def test_context_factors_match_hand_computed_values():
    cases = {
        "what a Nitwit.": 1,
        "you,nitw1t!!": 1.5,
        'the sign read "you big nitwit" in red': 0.1,
        "il a mis « nitwit » là": 0.1,
        "they called me a nitwit": 0.3,
        "the word 'nitwit', sadly": 0.03,
        '"fine" nitwit "fine"': 1,
        "ends with said": None,
        "nitwit": 1,
        "you a b c d e f nitwit": 1,
    }
    mentions = Mentions.find(pa.array(list(cases)), Trie(["nitwit"]), ContextWeights())
    expected = {i: factor for i, factor in enumerate(cases.values()) if factor}
    assert dict(zip(mentions.texts, mentions.factors)) == pytest.approx(expected)


def test_flags_misspellings_but_not_quotes_benign_words_or_terms_from_duplicate_docs(
    spark,
):
    rng = random.Random(0)

    def make_text(*extra_words: str) -> str:
        return " ".join([*[f"w{rng.randrange(60)}" for _ in range(25)], *extra_words])

    toxic = [make_text(rng.choice(["nitwit", "loser", "blockhead"])) for _ in range(45)]
    toxic += [make_text("nitwit", "teapot")] * 30
    clean = [make_text("closer") for _ in range(10)] + [make_text() for _ in range(300)]
    labels = [
        (doc_id, int(doc_id < len(toxic))) for doc_id in range(len(toxic + clean))
    ]
    docs = table(spark, enumerate(toxic + clean))
    labels = spark.createDataFrame(labels, "doc_id long, label int")
    model = ToxicityModel.fit(docs, labels, given_terms=["Dunce"])
    assert sorted(model.terms) == ["blockhead", "dunce", "loser", "nitwit"]
    abusive = ["NITWIT!", "n1twit", "nitwitt", "blokhed", "you dunce"]
    harmless = ['the word "nitwit"', "they called me a loser", "closer", "teapot", ""]
    scored = table(spark, enumerate(map(make_text, abusive + harmless))).select(
        "doc_id", model.score() >= 0.5
    )
    assert [flag for _, flag in sorted(scored.collect())] == [True] * len(abusive) + [
        False
    ] * len(harmless)
