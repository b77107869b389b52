"""Generate a small dataset covering the edge cases that the input tables allow.

All data is synthetic, including the malformed payloads and the garbled text.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from textpulse.sources.dataset import TABLES

NAN, INF = float("nan"), float("inf")
START = datetime(2017, 3, 30, 22, tzinfo=timezone.utc)

LEXICON = [
    ("good", 2, False),
    ("great", 4, False),
    ("bad", -2, False),
    ("awful", -4, False),
    ("naïve", -1, False),
]
LEXICON += [
    ("not", 0, True),
    ("isn't", 0, True),
    ("hardly", -1, True),
    ("unused", 3, False),
    ("so", 0, False),
]
ALIASES = {
    "ab": "Ab",
    "ab cd": "Ab Cd",
    "ab cd ef": "Long",
    "cd ef": "Éf",
    "cd": "cd",
    "ef gh": "Éf",
    "gh": "Gh",
}
ALIASES |= {"great wall": "Wall", "a b c d": "Never", "o'hara": "O'Hara", "7": "Seven"}
WORDS = "good GREAT bad bad awful naïve not isn't isn’t hardly so ab cd ef gh AB wall O'Hara 7 the der de".split()
WORDS += [
    "ab cd ef gh",
    "a b c d",
    "zonk",
    "blip",
    "é",
    "😀",
    "�",
    "&amp;",
    "Привет",
    "https://x.example/bad.good",
]
NAMES = ["Ab", "ab", "AB CD", "Éf", "Gh", "cd", "Zed", "zed", "😀", "￮", "", None]
SCORES = [-1.0, -0.5, -0.25, -0.1, 0.0, 0.0, 0.1, 0.25, 0.5, 1.0]
MIDS = ["/x/1", "/x/2", "/x/3", "/x/4", "/x/5", "shared", None]
COMMUNITIES = ["town", "town", "town", "Town", "quiet", "(none)", "(all)", "été", None]
MALFORMED_PAYLOADS = [
    None,
    b"",
    b"null",
    b"7",
    b"plain",
    b'[{"id":"p1"}]',
    b'{"id":',
    b'{"id":"p1"} x',
    b"{}",
]
MALFORMED_PAYLOADS += [
    b'{"id":null}',
    b'{"id":7,"title":true}',
    b'{"ID":"p1"}',
    b'{"id":""}',
]
MALFORMED_PAYLOADS += [b'{"id":"p2","title":"Caf\xe9 bad \xe3\x81"}']
PROBE_IDS = [f"0123abcd-0000-4000-8000-00000000000{n}" for n in range(3)]


def write_tables(folder: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write each input table to ``folder`` as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    folder.mkdir(exist_ok=True)
    for table, schema in TABLES.items():
        records = [
            dict(zip(schema.names, row, strict=True))
            for row in rows_by_table.get(table, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(schema)),
            folder / f"{table}.parquet",
        )
    return str(folder)


def generate_edge_case_rows(seed: int = 7) -> dict[str, list[tuple]]:
    """Return rows for every table, keyed by table name, including duplicate and shuffled rows."""
    rng = random.Random(seed)
    post_ids = [f"p{n}" for n in range(150)] + ["P1", "é", ""]
    links = [
        {"wikipedia_url": "u1", "mid": "/x/1"},
        {"mid": "/x/2"},
        {"wikipedia_url": "u3", "mid": None},
        {},
        None,
    ]
    rows_by_table = {
        "posts": _generate_posts(rng, post_ids),
        "post_comments": _generate_comments(rng, post_ids),
        "topic_messages": _generate_messages(rng, post_ids),
        "model_calls": _generate_calls(rng, post_ids),
        "language_stopwords": [
            ("en", "the"),
            ("de", "der"),
            ("nl", "de"),
            ("fr", "de"),
            ("en", "so"),
            ("de", "so"),
        ],
    }
    for rows in rows_by_table.values():
        rows += rng.choices(rows, k=len(rows) // 4)
        rng.shuffle(rows)
    return rows_by_table | {
        "scored_posts": _generate_results(rng, post_ids),
        "lexicon": LEXICON,
        "lexicon_edits": [("good", 2), ("bad", 0), ("zonk", 3), ("not", 1)],
        "entity_aliases": list(ALIASES.items()),
        "entity_catalog": list(
            zip(
                ["Ab", "Ab Cd", "Gh", "cd", "Éf"],
                ["PERSON", None] + ["OTHER"] * 3,
                links,
            )
        ),
    }


def _random_text(rng: random.Random) -> str | None:
    if rng.random() < 0.25:
        return rng.choice([None, None, "", " ", "...", "[deleted]", "[removed]"])
    separators = [" "] * 8 + [". ", "!?", "\r\n", ", ", "\t"]
    return "".join(
        rng.choice(WORDS) + rng.choice(separators) for _ in range(rng.randint(1, 14))
    )


def _time(rng: random.Random) -> datetime:
    """Return a random timestamp, usually aligned to a half hour to produce ties and exact boundary intervals."""
    return START + timedelta(
        minutes=30 * rng.randrange(150), microseconds=rng.choice([0, 0, 0, 1, 999_999])
    )


def _generate_posts(rng: random.Random, post_ids: list[str]) -> list[tuple]:
    rows = []
    for post_id in post_ids:
        created = rng.choice(
            [None] + [int(START.timestamp()) + 3600 * rng.randrange(-200, 200)] * 9
        )
        community = rng.choice(COMMUNITIES)
        author = rng.choice(["ann", "Ann", "bo", "", "[deleted]", None])
        for retrieved in {
            int(_time(rng).timestamp()) for _ in range(rng.choice([1, 1, 2, 3]))
        }:
            shard = rng.choice(["2016_12", "2017_03", "2017_04", "2017_04"])
            votes = rng.choice([None, -1, 0, 1, 5, 80, 900])
            replies = 3 if community == "town" else rng.choice([0, 9])
            rows.append(
                (
                    post_id,
                    _random_text(rng),
                    _random_text(rng),
                    shard,
                    created,
                    retrieved,
                    community,
                    author,
                    votes,
                    replies,
                )
            )
    return rows


def _generate_comments(rng: random.Random, post_ids: list[str]) -> list[tuple]:
    parents = {f"c{n}": f"c{n - 1}" for n in range(20)}
    parents |= {
        f"c{n}": rng.choice([None, "lost", "c3", f"c{rng.randrange(n)}"])
        for n in range(20, 120)
    }
    parents |= {
        "self": "self",
        "ring1": "ring2",
        "ring2": "ring3",
        "ring3": "ring1",
        "under_ring": "ring1",
    }
    return [
        (
            comment_id,
            rng.choice(post_ids[:12] + ["unknown"]),
            parent_id,
            _random_text(rng),
            None,
            retrieved,
            None,
            -1,
        )
        for comment_id, parent_id in parents.items()
        for retrieved in range(rng.choice([1, 1, 2]))
    ]


def _generate_messages(rng: random.Random, post_ids: list[str]) -> list[tuple]:
    posts = [
        {
            "id": rng.choice(post_ids[90:] + PROBE_IDS),
            "title": _random_text(rng),
            "selftext": _random_text(rng),
        }
        for _ in range(250)
    ]
    payloads = [
        json.dumps(post, ensure_ascii=rng.random() < 0.5).encode() for post in posts
    ]
    payloads += payloads[:20] + MALFORMED_PAYLOADS
    attributes = [None, {}, {"id": "p99", "title": ""}]
    return [
        (n, _time(rng), payload, rng.choice(attributes))
        for n, payload in enumerate(payloads)
    ]


def _generate_results(rng: random.Random, post_ids: list[str]) -> list[tuple]:
    def random_entity() -> dict | None:
        mid = rng.choice(MIDS)
        wikipedia_urls = [
            None,
            f"u{MIDS.index(mid) // 2}",
            f"u{rng.randrange(300)}",
            None if mid else "shared",
        ]
        return (
            None
            if rng.random() < 0.03
            else {
                "name": rng.choice(NAMES),
                "salience": rng.choice([0.0, 0.2, 0.5, 1.0] * 4 + [None, NAN, 1.5]),
                "magnitude": rng.choice([0.0, 2.0] * 8 + [None, INF, -1.0]),
                "score": rng.choice(SCORES * 2 + [None, NAN, 7.0]),
                "wikipedia": rng.choice(wikipedia_urls),
                "mid": mid,
            }
        )

    return [
        (
            rng.choice(post_ids[:125] + [PROBE_IDS[0], None, None, None]),
            rng.choice(SCORES * 3 + [9999.0, 9999.0, NAN, -40.0]),
            rng.choice([0.0, 0.5, 1.0, 2.5] * 8 + [INF, -1.0]),
            (
                None
                if rng.random() < 0.1
                else [random_entity() for _ in range(rng.randrange(7))]
            ),
            insert_id,
            _time(rng),
        )
        for insert_id in rng.sample(range(1, 1000), 260)
    ]


def _generate_calls(rng: random.Random, post_ids: list[str]) -> list[tuple]:
    def random_sentiment() -> dict | None:
        return (
            None
            if rng.random() < 0.15
            else {"score": rng.choice([None, *SCORES]), "magnitude": 0.7}
        )

    def random_entity() -> dict | None:
        metadata = rng.choice(
            [None, {}, {"mid": "/x/1"}, {"wikipedia_url": "u1", "mid": "/x/2"}]
        )
        entity = {
            "name": rng.choice(NAMES),
            "salience": 0.3,
            "sentiment": random_sentiment(),
            "metadata": metadata,
        }
        return rng.choice([entity] * 9 + [None])

    rows = []
    for call_id in range(320):
        status = rng.choice(
            ["OK"] * 4 + ["INTERNAL", "UNAVAILABLE"] * 2 + ["INVALID_ARGUMENT"]
        )
        errors = [None, "Is Not Supported", "it is not supported"] + ["broke"] * 6
        error = None if status == "OK" else rng.choice(errors)
        called_at = START + timedelta(
            minutes=105,
            seconds=20 * rng.randrange(100),
            microseconds=rng.choice([0, 0, 1]),
        )
        post_id = rng.choice(post_ids[110:] + ["stranger"] + ["p140"] * 30)
        analysis = rng.choice(["document", "entity"])
        attempt = rng.choice([1] * 8 + [2, 40])
        latency = rng.choice([None, 5, 5, rng.randrange(90_000)])
        response = (
            rng.choice(["en", "de", None]),
            random_sentiment(),
            rng.choice([None, [], [random_entity(), random_entity()]]),
        )
        rows.append(
            (
                call_id,
                post_id,
                analysis,
                attempt,
                called_at,
                latency,
                status,
                error,
                *response,
            )
        )
    return rows
