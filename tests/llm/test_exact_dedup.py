"""Tests for exact deduplication and its hash index."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.comparing import assert_same_rows
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    assert_matches_definition,
    table,
    with_conflicting_columns,
)
from textpulse.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from textpulse.llm.hash_directory import HashDirectory
from textpulse.llm.queries import exact_dedup

ROWS = [
    *enumerate(
        [
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
            "a b",
            "ab",
            " ab",
            "AB",
            "é" * 900_000,
            "é" * 900_000 + "\n",
            "é" * 899_999,
        ]
    ),
    *[
        (100 + i, "much copied " * 50 if i % 3 == 0 else f"text {i % 170}")
        for i in range(600)
    ],
    *[
        (None, "a"),
        (None, "only null ids"),
        (None, "only null ids"),
        (3, "a"),
        (3, "another text"),
    ],
]


def brute_force(rows) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in sorted(
        rows, key=lambda row: (-len(row[1] or ""), row[0] is None, row[0] or 0)
    ):
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append(doc_id)
    return [
        (
            doc_id,
            ids[0],
            len(ids),
            rank == 0,
            hashlib.sha256(normalized_text.encode()).hexdigest(),
        )
        for normalized_text, ids in groups.items()
        for rank, doc_id in enumerate(ids)
    ]


def test_job_matches_sql_definition(spark, sample_dir):
    assert_matches_definition(spark, exact_dedup, sample_dir)


@pytest.mark.parametrize("key_bits", [63, 3])
def test_handles_edge_case_rows_with_bucket_splits_overflow_pages_and_key_collisions(
    spark, tmp_path, key_bits
):
    docs = with_conflicting_columns(table(spark, ROWS))
    actual_df = exact_duplicates(
        docs, bucket_bytes=1000, key_bits=key_bits, index_folder=str(tmp_path)
    )
    assert_same_rows(actual_df.drop("text_hash").collect(), brute_force(ROWS))
    directory = pq.read_table(tmp_path / "directory").to_pydict()
    assert len(set(directory["local_depth"])) > 1 and max(directory["pages"]) > 1
    keys_by_file = [
        pq.read_table(file)["key"].to_pylist()
        for file in sorted(tmp_path.glob("buckets/*.parquet"))
    ]
    keys = [key for key_range in keys_by_file for key in key_range]
    assert len(keys_by_file) > 1 and keys == sorted(keys)


def test_keeps_one_row_per_text_and_preserves_schema(spark, as_if_large):
    docs = with_conflicting_columns(table(spark, ROWS))
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert_same_rows(
        deduped_df.select("doc_id").collect(),
        [row[:1] for row in brute_force(ROWS) if row[3]],
    )


def test_handles_empty_input(spark):
    assert drop_exact_duplicates(table(spark, [])).collect() == []


def test_splits_only_buckets_over_capacity():
    directory = HashDirectory.grown(np.array([6, 6, 1, 1, 1, 1, 1, 1]), capacity=10)
    assert directory.local_depths.tolist() == [3, 3, 2, 2, 1, 1, 1, 1]
    assert directory.buckets().tolist() == [0, 1, 2, 2, 4, 4, 4, 4]


@given(st.lists(st.integers(0, 50), min_size=32, max_size=32), st.integers(1, 400))
def test_buckets_are_within_capacity_or_at_max_depth(loads, capacity):
    loads = np.array(loads)
    directory = HashDirectory.grown(loads, capacity)
    assert ((directory.loads(loads) <= capacity) | (directory.local_depths == 5)).all()
    assert directory.depth == directory.local_depths.max()
    owners = directory.assigned(loads, capacity, 3)["owner"].to_pylist()
    assert owners == sorted(owners) and set(owners) <= {0, 1, 2}
