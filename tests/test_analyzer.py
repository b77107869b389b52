"""Tests for text analysis, using hand-computed examples and a pure Python reference implementation."""

from __future__ import annotations

import re
from collections import Counter

import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_same_rows, get_physical_plan
from textpulse import schemas
from textpulse.operators import joins
from textpulse.operators.analyzer import Analyzer
from textpulse.operators.language import detect_languages
from textpulse.operators.tokens import documents, post_documents
from textpulse.session import settings_applied
from textpulse.sources.posts import generate_probe_posts
from textpulse.sources.starter_lexicon import build_starter_lexicon

PARIS = ("https://wiki.example/Paris", "/x/paris")
POSTS = [
    ("opposite", "Great trip", "I love Paris. London was bad."),
    ("mixed", "Mixed", "Paris is great! Paris is awful!"),
    ("negated", "Not good", None),
    ("no text", None, None),
    ("aliases", "New York", "I love NYC. York is bad. The hotel is good."),
    ("no tokens", "★★★", "HTTPS://example.com/bad.html"),
    ("clamped", "great great great", ""),
    ("negator ends sentence", "not", "good"),
]


def make_docs(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "id int, body string")


@pytest.fixture(scope="module")
def enriched(spark, analyzer):
    results = analyzer.enrich(
        documents(spark.createDataFrame(POSTS, schemas.POST), "id")
    )
    assert results.schema.simpleString() == schemas.RESULT.simpleString()
    return {row.id: row for row in results.collect()}


def test_document_sentiment(enriched):
    assert {
        post_id: (row.score, row.magnitude) for post_id, row in enriched.items()
    } == {
        "opposite": (1 / 3, 2.0),
        "mixed": (0.0, 1.5),
        "negated": (-0.5, 0.5),
        "no text": (0.0, 0.0),
        "aliases": (0.1875, 1.75),
        "no tokens": (0.0, 0.0),
        "clamped": (1.0, 1.0),
        "negator ends sentence": (0.25, 0.5),
    }


def test_entities_are_sorted_scored_and_linked(enriched):
    assert {
        post_id: row.entity for post_id, row in enriched.items() if row.entity != []
    } == {
        "opposite": [
            ("London", 0.5, 0.5, -0.5, "https://wiki.example/London", None),
            ("Paris", 0.5, 0.75, 0.75, *PARIS),
        ],
        "mixed": [("Paris", 1.0, 1.5, 0.0, *PARIS)],
        "aliases": [
            ("New York", 0.5, 0.75, 0.375, None, None),
            ("York", 0.25, 0.5, -0.5, None, "/x/york"),
            ("hotel", 0.25, 0.5, 0.5, None, None),
        ],
    }


def test_keeps_overlapping_mentions_and_drops_nested_mentions(spark, analyzer):
    mentions = analyzer.mentions(
        make_docs(spark, ["... New York City! new. York", "the new york hotel"])
    )
    assert_same_rows(
        mentions.select("id", "sentence_no", "token_no", "phrase", "kind").collect(),
        [
            (0, 1, 1, "new york", None),
            (0, 1, 2, "york city", None),
            (0, 3, 1, "york", "LOCATION"),
            (1, 1, 2, "new york", None),
            (1, 1, 4, "hotel", None),
        ],
    )


def test_language_detection_breaks_ties_by_smallest_code(spark):
    stopwords = [
        ("en", "the"),
        ("en", "is"),
        ("nl", "is"),
        ("de", "ist"),
        ("de", "ist"),
    ]
    docs = make_docs(spark, ["IS is", "ist the ist", "the ist", "nothing known", None])
    actual = detect_languages(docs, spark.createDataFrame(stopwords, schemas.STOPWORD))
    expected = [
        (0, "en", 2, 2),
        (1, "de", 2, 3),
        (2, "de", 1, 2),
        (3, "und", 0, 2),
        (4, "und", 0, 0),
    ]
    assert_same_rows(actual.select("id", "lang", "hits", "tokens").collect(), expected)


def test_long_sentence_is_not_truncated(spark, analyzer):
    # Synthetic input: a single line of URLs, symbols, markup and replacement characters.
    noise = "NEW ★★ �� “york” &amp; 😀 https://example.com/bad " * 20_000
    (row,) = analyzer.enrich(make_docs(spark, [noise + "paris is not awful"])).collect()
    assert row.score == 0.75
    assert [(e.name, e.salience) for e in row.entity] == [
        ("New York", 20_000 / 20_001),
        ("Paris", 1 / 20_001),
    ]


TEXT_FRAGMENTS = [
    "good",
    "BAD",
    "not",
    "never",
    "new",
    "York",
    "city",
    "nyc",
    "http://a.b/good",
    "'",
    "’",
    "é",
    "7",
]
TEXTS = st.lists(
    st.tuples(
        st.sampled_from(TEXT_FRAGMENTS),
        st.sampled_from([" ", " ", " ", "", ".", "?!", "\r\n", "-"]),
    )
)


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        TEXTS.map(lambda pairs: "".join(a + b for a, b in pairs)),
        min_size=60,
        max_size=60,
    )
)
def test_enrichment_matches_reference_implementation(
    spark, analyzer, word_lists, texts
):
    valences = {row.term: row.valence for row in word_lists["lexicon"].collect()}
    aliases = dict(word_lists["aliases"].collect())
    for row in analyzer.enrich(make_docs(spark, texts)).collect():
        sentences = re.split(
            r"[.!?\n]+", re.sub(r"https?://[^ \t\r\n]+", "", texts[row.id].lower())
        )
        sentence_scores, mentions = [], Counter()
        for words in filter(
            None,
            (
                regex.findall(r"[\p{L}\p{N}]+(?:'\p{L}+)?", sentence)
                for sentence in sentences
            ),
        ):
            total = sum(
                valences.get(w, 0) * (-1 if prev in ("not", "never") else 1)
                for prev, w in zip(["", *words], words)
            )
            sentence_scores.append(max(-4, min(4, total)))
            ngram_spans = [
                (a, b) for b in range(len(words) + 1) for a in range(max(b - 3, 0), b)
            ]
            alias_spans = [
                (a, b) for a, b in ngram_spans if " ".join(words[a:b]) in aliases
            ]
            maximal_spans = [
                (a, b)
                for a, b in alias_spans
                if sum(c <= a and b <= d for c, d in alias_spans) == 1
            ]
            mentions.update(aliases[" ".join(words[a:b])] for a, b in maximal_spans)
        assert row.score == (
            sum(sentence_scores) / (4 * len(sentence_scores)) if sentence_scores else 0
        )
        assert row.magnitude == sum(map(abs, sentence_scores)) / 4
        assert {e.name: e.salience for e in row.entity} == {
            name: n / mentions.total() for name, n in mentions.items()
        }


def test_enrichment_shuffles_posts_once_without_python_udfs(odd, analyzer):
    plan = get_physical_plan(analyzer.enrich(post_documents(odd["posts"])))
    assert plan.count("Exchange hashpartitioning(id") == 1
    assert (
        "SortMergeJoin" not in plan and "Python" not in plan and "community" not in plan
    )


def test_results_match_when_word_lists_exceed_broadcast_limit(
    spark, word_lists, enriched, monkeypatch, eager_salting
):
    monkeypatch.setattr(joins, "SURELY_SMALL_BYTES", 0)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    with settings_applied(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        results = Analyzer(**word_lists).enrich(
            documents(spark.createDataFrame(POSTS, schemas.POST), "id")
        )
        assert "Broadcast" not in get_physical_plan(results)
        assert {row.id: row for row in results.collect()} == enriched


def test_error_names_missing_word_list(spark, scorer):
    with pytest.raises(ValueError, match="aliases"):
        scorer.mentions(make_docs(spark, ["paris"]))


def test_probe_posts_are_positive_and_deterministic(spark):
    probes = generate_probe_posts(spark, 3, "seed")
    assert (
        probes.collect()
        == generate_probe_posts(spark, 3, "seed").collect()
        != generate_probe_posts(spark, 3).collect()
    )
    assert generate_probe_posts(spark, 0).count() == 1
    assert generate_probe_posts(spark, 3, streaming=True).isStreaming
    for post in probes.collect():
        assert re.fullmatch(r"\w{8}(-\w{4}){3}-\w{12}", post.id)
        assert (post.title, post.selftext) == (
            f"title_{post.id}",
            f"selftext happy {post.id}",
        )
    scored = Analyzer(build_starter_lexicon(spark)).enrich(documents(probes, "id"))
    assert [row.score for row in scored.collect()] == [0.375] * 3
