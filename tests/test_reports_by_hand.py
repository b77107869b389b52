"""Boundary tests that compare reports on small synthetic datasets with manually calculated results."""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta, timezone

import pytest

from tests.comparing import assert_same_rows
from tests.odd_tables import write_tables
from textpulse.catalog import discover_jobs

NOON = datetime(2017, 6, 5, 12, tzinfo=timezone.utc)
MARCH_25 = date(2017, 3, 25)
MARCH_31 = date(2017, 3, 31)
APRIL_1 = date(2017, 4, 1)
APRIL_8 = date(2017, 4, 8)


def make_post(post_id, title, community=None, author=None, created_at="04-01", votes=0):
    created_utc = int(
        datetime.fromisoformat(f"2017-{created_at}")
        .replace(tzinfo=timezone.utc)
        .timestamp()
    )
    return post_id, title, None, "2017_04", created_utc, 1, community, author, votes, 0


def make_result(number, post_id, score, magnitude, seconds=0.0, **entities):
    entity_rows = [
        (name, salience, 0.0, sentiment, None, None)
        for name, (sentiment, salience) in entities.items()
    ]
    return (
        post_id,
        score,
        magnitude,
        entity_rows,
        number,
        NOON + timedelta(seconds=seconds),
    )


def make_call(
    number,
    post_id,
    status,
    minute=0,
    latency=None,
    attempt=1,
    analysis="document",
    score=None,
    names=(),
):
    entities = [(name, None, 1.0, None, None) for name in names]
    called_at = NOON + timedelta(minutes=minute)
    return (
        number,
        post_id,
        analysis,
        attempt,
        called_at,
        latency,
        status,
        None,
        "en",
        (score, 0.0),
        entities,
    )


def make_message(number, post_id, attributes=None):
    return (
        number,
        NOON,
        json.dumps({"id": post_id, "title": "good"}).encode(),
        attributes,
    )


# Two outage minutes, then one with a failure rate of exactly 50%, and one with too few eligible calls.
CALLS = [
    *[("p0", "INTERNAL", 0), ("p1", "INTERNAL", 0), ("p2", "OK", 0, 100)],
    *[
        ("p0", "UNAVAILABLE", 1),
        ("p1", "UNAVAILABLE", 1),
        ("p2", "UNAVAILABLE", 1, 9000, 40),
    ],
    *[
        ("p0", "OK", 2, 200),
        ("p1", "OK", 2, 300),
        ("p2", "INTERNAL", 2),
        ("p3", "INTERNAL", 2),
    ],
    *[
        ("p0", "INTERNAL", 3),
        ("p1", "INTERNAL", 3),
        ("p2", "INVALID_ARGUMENT", 3),
        ("p0", "OK", 4, 400),
    ],
]
THRESHOLD_TABLES = {
    "lexicon": [
        ("good", 2, False),
        ("bad", -2, False),
        ("rare", 1, False),
        ("not", 0, True),
    ],
    "entity_aliases": [("paris", "Paris")],
    "posts": [
        make_post("a", "Paris good", "north", "ann", "03-25"),
        make_post("b", "Paris not good", "north", "ann", "03-31T23:59:59"),
        make_post("c", "bad. plain", "south", "ann", "04-01"),
        make_post("d", "Paris", "south", "bob", "04-01T12:00"),
        make_post("e", "plain", None, "[deleted]", "04-08"),
        make_post("f", "Paris good", "north", "ann", "04-01"),
    ],
    "scored_posts": [
        make_result(1, "a", 0.25, 0.5, 0, Paris=(0.25, 0.5)),
        make_result(2, "b", 0.75, 1.0, 1.9999, Paris=(0.75, 0.25)),
        make_result(3, "c", -0.25, 0.5, -0.001, Paris=(-0.25, 0.25), Rome=(0.2, 0.0)),
        make_result(4, "d", 0.2, 1.0, Paris=(0.25, 0.0)),
        make_result(5, "e", -0.2, 0.99, Rome=(2.0, 1.0)),
        make_result(6, "f", 9999.0, 9999.0, Paris=(1.0, 1.0)),
    ],
    "post_comments": [
        (*comment, 0, 1, None, 0)
        for comment in [
            ("x", "a", None, "good"),
            ("y", "a", "x", "bad"),
            ("z", "a", "x", "so"),
            ("w", "?", "?", None),
        ]
    ],
    "topic_messages": [
        make_message(1, "a", {"id": "other", "title": "good"}),
        *[make_message(2, "b")] * 2,
        make_message(3, "c"),
        make_message(4, "00000000-0000-0000-0000-000000000000"),
        make_message(5, None),
    ],
    "model_calls": [
        make_call(call_id, *call_args) for call_id, call_args in enumerate(CALLS)
    ],
}
EXPECTED_AT_THRESHOLDS = {
    "community_daily_sentiment": [
        ("north", MARCH_25, 1, 0.25, 0.5, 1, 0, None),
        ("north", MARCH_31, 1, 0.75, 1.0, 1, 0, 0.5),
        ("south", APRIL_1, 2, -0.025, 0.75, 0, 1, None),
    ],
    "sentiment_class_rollup": [
        ("community", "2017_04", "north", 2, 2, 0, 0, 0),
        ("community", "2017_04", "south", 2, 0, 1, 1, 0),
        ("community", "2017_04", "(none)", 1, 0, 0, 0, 1),
        ("shard", "2017_04", "(all)", 5, 2, 1, 1, 1),
        ("total", "(all)", "(all)", 5, 2, 1, 1, 1),
    ],
    "author_sentiment_profile": [
        ("ann", 3, 2, 0.25, -0.25, 0.75, 0.325),
        ("bob", 1, 1, 0.2, 0.2, 0.2, -0.025),
    ],
    "entity_leaderboard": [
        ("Paris", 1, 4, 0.25, 0.25, 3, 1, 0.5),
        ("Rome", 2, 1, 0.2, None, 0, 0, 0.0),
    ],
    "community_entity_stance": [
        ("north", "Paris", 2, 0.5, 2, 0.0, 0.5),
        ("south", "Paris", 2, 0.0, 2, 0.5, -0.5),
    ],
    "entity_monthly_shift": [("Paris", APRIL_1, 2, 0.0, 2, 0.5, -(2**0.5))],
    "entity_rolling_sentiment": [
        ("Paris", MARCH_25, 1, 1, 0.25),
        ("Paris", MARCH_31, 1, 2, 0.5),
        ("Paris", APRIL_1, 2, 3, 0.25),
        ("Rome", APRIL_1, 1, 1, 0.2),
    ],
    "trending_entities": [
        (MARCH_25, 1, "Paris", 1, 0, 7, 0.25),
        (MARCH_31, 1, "Paris", 1, 1, 6, 0.75),
        (APRIL_1, 1, "Paris", 2, 2, 12, 0.0),
        (APRIL_1, 2, "Rome", 1, 0, 7, 0.2),
        (APRIL_8, 1, "Rome", 1, 1, 6, None),
    ],
    "lexicon_model_agreement": [("north", 2, 1, 1, 0.75), ("south", 2, 2, 0, 0.1)],
    "entity_detection_agreement": [("Paris", 3, 0, 1, 0.75)],
    "entity_opinion_terms": [
        ("Paris", 1, "good", False, 2),
        ("Paris", 2, "good", True, 1),
    ],
    "lexicon_term_impact": [
        ("good", 3, 1, 3, 2),
        ("bad", 1, 0, 1, -2),
        ("rare", 0, 0, 0, 0),
    ],
    "missing_alias_candidates": [("rome", 2, "Rome", None, 0)],
    "thread_reception": [("a", 0.5, 0.0, 3, 1, 1)],
    "reply_sentiment_transitions": [
        ("north", "positive", sentiment, 1, 0.5)
        for sentiment in ("negative", "neutral")
    ],
    "comment_thread_sentiment": [
        ("x", "x", 0, 2, 0.0, 1.0),
        ("y", "x", 1, 0, -0.5, 0.5),
        ("z", "x", 1, 0, 0.0, 0.0),
        ("w", "w", 0, 0, 0.0, 0.0),
    ],
    "model_outages": [(NOON, NOON + timedelta(minutes=2), 5, 3, 1)],
    "model_call_health": [(NOON, "document", 14, 4, 10, 1, 200, 400)],
    "enrichment_lag": [(NOON, 4, 2, 0, 1999)],
    "probe_health": [(NOON.date(), 1, 0, 1)],
    "audit_message_attributes": [(1, "a", "id", "other", "a")],
}

# Communities with exactly ten and nine posts, and bodies of exactly 1,000 and 1,001 characters.
MEMBERS = [
    (community, n)
    for community, size in [("ten", 10), ("nine", 9)]
    for n in range(size)
]
CUTOFF_TABLES = {
    "posts": [
        *[
            make_post(f"{community}{n}", None, community, votes=2**n - 1)
            for community, n in MEMBERS
        ],
        *[
            make_post(f"long{length}", "x" * (length - 2), "long")
            for length in (1000, 1001)
        ],
    ],
    "scored_posts": [
        make_result(
            insert_id,
            f"{community}{n}",
            n / 8 - 0.25,
            9.0 - n,
            **{f"E{n}": (0.5, 1.0), "Z": (None, 1.0)},
        )
        for insert_id, (community, n) in enumerate(MEMBERS)
    ],
    "model_calls": [
        *[
            make_call(call_id, post_id, "OK")
            for call_id, post_id in enumerate(["long1000", "long1001", "not archived"])
        ],
        *[
            make_call(3, "ten0", "OK", score=1.0),
            make_call(4, "ten0", "OK", score=0.25),
            make_call(5, "ten4", "OK", score=-0.125),
        ],
        *[
            make_call(6 + n, f"ten{n}", "OK", analysis="entity", names=["E0", "Z"])
            for n in (0, 4)
        ],
    ],
}
EXPECTED_AT_CUTOFFS = {
    "sentiment_engagement": [("ten", 10, 1.0, -1.0, None)],
    "extreme_posts_per_community": [
        (community, polarity, rank, f"{community}{n}", None, n / 8 - 0.25, 9.0 - n)
        for community, most_positive in [
            ("ten", [9, 8, 7, 6, 5]),
            ("nine", [8, 7, 6, 5, 4]),
        ]
        for polarity, post_indices in [
            ("positive", most_positive),
            ("negative", [0, 1]),
        ]
        for rank, n in enumerate(post_indices, 1)
    ],
    "top_entities_per_community": [
        *[("ten", 1, "Z", 10, None), ("nine", 1, "Z", 9, None)],
        *[
            (community, n + 2, f"E{n}", 1, 0.5)
            for community in ("ten", "nine")
            for n in range(9)
        ],
    ],
    "model_spend": [("long", 2, 2, 3, 3), ("(none)", 1, 1, 1, 1), ("ten", 2, 5, 5, 1)],
    "model_answer_drift": [("en", 2, 0.0625, 0.4375, 1, 0.6)],
}


@pytest.mark.parametrize("job", EXPECTED_AT_THRESHOLDS | EXPECTED_AT_CUTOFFS)
def test_report_returns_expected_rows_at_boundaries(spark, tmp_path, job):
    tables, expected = (
        (THRESHOLD_TABLES, EXPECTED_AT_THRESHOLDS)
        if job in EXPECTED_AT_THRESHOLDS
        else (CUTOFF_TABLES, EXPECTED_AT_CUTOFFS)
    )
    rows = (
        discover_jobs()[job](spark, write_tables(tmp_path, tables))
        .toArrow()
        .to_pylist()
    )
    assert_same_rows([row.values() for row in rows], expected[job])
