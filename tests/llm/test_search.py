"""Tests comparing MaxScore search with brute-force scoring."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_same_rows
from tests.llm.helpers import assert_matches_definition, table, with_conflicting_columns
from textpulse.llm import maxscore
from textpulse.llm.queries import top_k_search
from textpulse.llm.search import quantise_vectors, top_k

VECTOR_SCHEMA = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})
SPARSE_VECTOR_TYPE = pa.list_(pa.struct({"key": pa.int64(), "value": pa.int64()}))
sparse_vectors = st.dictionaries(
    st.integers(0, 7), st.integers(-4, 4) | st.sampled_from([1, -(2**20), 2**20])
)


def shard(vectors: dict[int, dict]) -> maxscore.IndexShard:
    entries = pa.array(
        [list(vector.items()) for vector in vectors.values()], SPARSE_VECTOR_TYPE
    )
    return maxscore.IndexShard(
        pa.table({"id": pa.array(list(vectors), pa.int64()), "entries": entries})
    )


def brute_force(
    query: dict, vectors: dict[int, dict], k: int, excluded_id: int | None
) -> list[tuple[int, int]]:
    scores = {
        i: sum(weight * vector.get(term, 0) for term, weight in query.items())
        for i, vector in vectors.items()
    }
    return sorted(
        (item for item in scores.items() if item[0] != excluded_id),
        key=lambda item: (-item[1], item[0]),
    )[:k]


def test_search_job_matches_reference_definition(spark, sample_dir):
    assert_matches_definition(spark, top_k_search, sample_dir)


@settings(max_examples=300, deadline=None)
@given(
    sparse_vectors,
    st.dictionaries(st.integers(-5, 80), sparse_vectors, max_size=60),
    st.integers(1, 5),
)
def test_shard_returns_exact_top_k_with_ties_and_negative_weights(query, vectors, k):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(maxscore, "FIRST_WINDOW", 2)
        patch.setattr(maxscore, "WINDOW_GROWTH", 2)
        actual = shard(vectors).search(list(query.items()), k, excluded=0)
    assert list(zip(*actual)) == brute_force(query, vectors, k, 0)


def test_skips_most_postings_for_common_terms():
    vectors = {
        i: {0: 1, 1: 1 + i % 2} | ({2: 10 + i % 7} if i % 50 == 0 else {})
        for i in range(16_000)
    }
    index, query = shard(vectors), {0: 1, 1: 1, 2: 3}
    assert list(zip(*index.search(list(query.items()), 10, None))) == brute_force(
        query, vectors, 10, None
    )
    assert index.postings_read < sum(map(len, vectors.values())) / 10


def test_top_k_handles_edge_case_rows_across_shards_and_blocks(spark):
    components = np.random.default_rng(0).integers(-3, 4, (60, 4)) / 128
    valid_rows = [
        *enumerate(components.tolist()),
        (60, []),
        (61, [0.5]),
        (-20, [0.0] * 4),
    ]
    invalid_rows = [
        (70, None),
        (71, [0.5, None]),
        (72, [math.nan]),
        (73, [-math.inf]),
        (None, [1.0]),
        valid_rows[3],
    ]
    quantised = quantise_vectors(
        with_conflicting_columns(
            table(spark, valid_rows + invalid_rows, VECTOR_SCHEMA)
        ),
        64,
    )
    actual = top_k(
        quantised,
        with_conflicting_columns(quantised),
        5,
        exclude_own_id=True,
        shard_entries=30,
        block_entries=90,
    )
    vectors = {
        i: {term: math.floor(64 * x) for term, x in enumerate(vector)}
        for i, vector in valid_rows
    }
    expected = [
        (i, rank, *hit)
        for i, query in vectors.items()
        for rank, hit in enumerate(brute_force(query, vectors, 5, i), 1)
    ]
    assert_same_rows(actual.collect(), expected)


def test_top_k_handles_fewer_than_k_candidates_and_empty_input(spark):
    vectors, empty = (
        quantise_vectors(table(spark, rows, VECTOR_SCHEMA), 1)
        for rows in ([(1, [2.0]), (2, [-3.0])], [])
    )
    assert_same_rows(
        top_k(vectors, vectors, 20).collect(),
        [(1, 1, 1, 4), (1, 2, 2, -6), (2, 1, 2, 9), (2, 2, 1, -6)],
    )
    assert (
        top_k(vectors, empty, 20).collect() == top_k(empty, vectors, 20).collect() == []
    )
