"""Tests for near-duplicate detection, checked against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, size

from tests.comparing import assert_same_rows
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    assert_matches_definition,
    lowercase_words,
    table,
    with_conflicting_columns,
)
from textpulse.llm.components import find_connected_components
from textpulse.llm.corpus import text_hash, sanitize_text
from textpulse.llm.minhash import MINHASH_DTYPE, MinHash
from textpulse.llm.near_dedup import (
    _SimilarityJoin,
    drop_near_duplicates,
    near_duplicates,
)
from textpulse.llm.queries import minhash_near_dedup
from textpulse.operators.staging import stage


def brute_force_components(edges) -> dict:
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    return {node: min(nodes) for node, nodes in components.items()}


def brute_force(rows, width: int) -> list[tuple]:
    def extract_shingles(text):
        words = lowercase_words(text)
        return {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        }

    shingle_sets = [(doc_id, extract_shingles(text)) for doc_id, text in rows]
    pairs = combinations(
        [
            (doc_id, shingles)
            for doc_id, shingles in shingle_sets
            if shingles and doc_id is not None
        ],
        2,
    )
    roots = brute_force_components(
        (i, j) for (i, a), (j, b) in pairs if 5 * len(a & b) >= 4 * len(a | b)
    )
    return [
        (i, len(shingles), roots.get(i, i), roots.get(i, i) == i)
        for i, shingles in shingle_sets
    ]


def edited(words: list[str], num_edits: int, rng: random.Random) -> str:
    words = list(words)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(3)}"
    return " ".join(words)


def numbered_words(start: int, end: int) -> list[str]:
    return [f"w{i}" for i in range(start, end)]


def test_job_matches_sql_definition(spark, sample_dir):
    assert_matches_definition(spark, minhash_near_dedup, sample_dir)


def test_handles_edge_case_rows_and_similarity_threshold(spark):
    long_text = numbered_words(1000, 201_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A",
        "école École İstanbul ΣΑΣ",
        *[" ".join(numbered_words(0, end)) for end in (104, 84, 67)],
        " ".join(long_text),
        " ".join(long_text[:-5000]),
        " ".join(long_text[:100_000]),
    ]
    rows = [
        *enumerate(texts),
        (None, "a"),
        (None, None),
        (3, "a"),
        (-7, "b"),
        (50, "b"),
        (50, "c"),
        (51, "c"),
    ]
    actual = (
        near_duplicates(with_conflicting_columns(table(spark, rows)))
        .drop("text_hash")
        .collect()
    )
    assert_same_rows(actual, brute_force(rows, 5))
    assert [
        row.component_id
        for row in sorted(row for row in actual if row.doc_id in (22, 23, 24))
    ] == [22, 22, 24]


def test_finds_all_matches_in_oversized_candidate_group(spark, as_if_large):
    rng = random.Random(1)
    texts = [
        edited(numbered_words(0, 60), rng.randrange(2, 7), rng) for _ in range(150)
    ]
    rows = list(enumerate(texts + texts[:1] * 80))
    actual_df = near_duplicates(
        table(spark, rows), MinHash(shingle_words=2), block_shingles=1200
    )
    expected = brute_force(rows, 2)
    assert 10 < sum(is_kept for *_, is_kept in expected) < 140
    assert_same_rows(actual_df.drop("text_hash").collect(), expected)


def with_boilerplate(doc_id: int, num_unique_words: int) -> tuple[int, str]:
    return doc_id, " ".join(
        [*numbered_words(0, 81), *[f"d{doc_id}x{i}" for i in range(num_unique_words)]]
    )


def test_shared_boilerplate_does_not_replicate_texts_to_every_block(spark, monkeypatch):
    original_compare = _SimilarityJoin._compare
    replication_factors = []

    def record_replication(self, members):
        replication_factors.append(
            members.agg(F.sum(size("tiles")) / count("*")).first()[0]
        )
        return original_compare(self, members)

    monkeypatch.setattr(_SimilarityJoin, "_compare", record_replication)
    rows = [with_boilerplate(doc_id, 11 + doc_id % 15) for doc_id in range(400)]
    actual_df = near_duplicates(
        table(spark, rows), MinHash(shingle_words=2), block_shingles=3000
    )
    assert actual_df.filter("kept").count() == len(rows)
    assert len(replication_factors) == 2 and max(replication_factors) < 1.5


def test_pruning_keeps_candidates_outside_main_component_at_exact_threshold(spark):
    # With 80 shared shingles, similarity is exactly 80% if each text has 10 unique shingles, or one has 20 and the
    # other is pure boilerplate.
    for unique_word_counts, expected in [
        ([30, 10, 10, 11, 11, 21], {1: 1, 2: 1}),
        ([0, 20, 20, 21], {0: 0, 1: 0, 2: 0}),
        ([30, 20, 21, 0], {1: 1, 3: 1}),
    ]:
        docs = table(
            spark, [with_boilerplate(*row) for row in enumerate(unique_word_counts)]
        )
        minhash = MinHash(shingle_words=2)
        sketched_df = docs.withColumn("sketch", minhash.sketch(sanitize_text()))
        sketches = stage(
            sketched_df.select("doc_id", text_hash(), "sketch.*", lit(0).alias("group"))
        )
        # Duplicate the first text so that it becomes the main component.
        members = sketches.union(sketches.filter("doc_id = 0"))
        components = spark.range(1).select(
            col("id").alias("node"), col("id").alias("component")
        )
        edges = _SimilarityJoin(
            docs, sketches, minhash, block_shingles=1
        )._links_of_strays(members, components)
        assert brute_force_components(edges.collect()) == expected


def test_keeps_one_row_per_component_and_preserves_schema(spark):
    text = " ".join(numbered_words(0, 50))
    rows = [
        (4, text),
        (2, text + " end"),
        (2, text + " end"),
        (7, None),
        (8, None),
        (None, "other"),
    ]
    docs = with_conflicting_columns(table(spark, rows))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert_same_rows(deduped_df.select("doc_id", "text").collect(), rows[2:])


def test_handles_empty_input(spark):
    assert drop_near_duplicates(table(spark, [])).collect() == []


def test_signatures_estimate_jaccard_similarity(spark):
    minhash = MinHash(shingle_words=1)
    rows = [
        (start, " ".join(numbered_words(start, start + 90)))
        for start in range(0, 1000, 10)
    ]
    sketches = (
        table(spark, rows)
        .select("doc_id", minhash.sketch(sanitize_text())["signature"])
        .collect()
    )
    signatures = np.array(
        [np.frombuffer(signature, MINHASH_DTYPE) for _, signature in sorted(sketches)]
    )
    similarities = (signatures[1:] == signatures[:-1]).mean(axis=1)
    assert similarities.mean() == pytest.approx(0.8, abs=0.01)
    assert similarities.std() < 0.035
    assert minhash.miss_probability < 1e-5


def test_finds_connected_components_of_path_and_star_graphs(spark):
    nodes = random.Random(2).sample(range(40), 40)
    edges = [
        *zip(nodes, nodes[1:]),
        *[(500, leaf) for leaf in range(100, 200)],
        (7, 7),
        (900, 901),
        (901, 900),
    ]
    actual_df = find_connected_components(
        spark.createDataFrame(edges, "a long, b long")
    )
    assert dict(actual_df.collect()) == brute_force_components(edges)
