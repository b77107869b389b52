"""Tests for source mixing with the capped water-filling algorithm."""

from __future__ import annotations

from collections import Counter, defaultdict
from fractions import Fraction

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_same_rows, get_physical_plan
from tests.llm.helpers import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    lowercase_words,
    table,
    with_conflicting_columns,
)
from textpulse.llm.mixing import plan_mix
from textpulse.llm.queries import mix_sources, plan_training_mix

SOURCED_DOCUMENT_SCHEMA = DOCUMENT_SCHEMA.append(pa.field("source", pa.string()))


def exact_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sorted_sources)
    }
    targets = {}
    while True:
        remaining_budget = Fraction(3, 2) * sum(sizes.values()) - sum(targets.values())
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source for source, share in shares.items() if share > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            del weights[source]


def assert_meets_targets(allocation, rows) -> None:
    source_and_size_by_id = {
        doc_id: (source, len(lowercase_words(text))) for doc_id, text, source in rows
    }
    rows_by_source = defaultdict(list)
    for row in allocation:
        source, size = source_and_size_by_id[row.doc_id]
        assert (row.size, row.taken) == (size, size * row.copies)
        rows_by_source[source].append(row)
    assert len(allocation) == len(rows)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in exact_targets(sizes).items():
        source_rows = rows_by_source[source]
        assert {row.source_size for row in source_rows} == {sizes[source]}
        assert all(row.target == pytest.approx(float(target)) for row in source_rows)
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        copies = {row.copies for row in source_rows}
        assert max(copies) <= 2 and max(copies) - min(copies) <= 1


def test_job_meets_targets_without_python_udfs(spark, sample_dir):
    docs = pq.read_table(
        f"{sample_dir}/documents.parquet", columns=SOURCED_DOCUMENT_SCHEMA.names
    )
    allocation = mix_sources(spark, sample_dir)
    assert_meets_targets(
        allocation.collect(), [tuple(row.values()) for row in docs.to_pylist()]
    )
    assert not any(
        name in get_physical_plan(allocation) for name in ("Python", "Arrow", "Pandas")
    )


def test_handles_edge_case_rows_with_skewed_source(spark, as_if_large):
    rows = [(i, text, "odd") for i, text in enumerate(EDGE_CASE_TEXTS)]
    sources = [None, "", "hot", "hot", "hot", "Z", "￿", "🙂"]
    rows += [(100 + i, "word " * (i % 23), sources[i % 8]) for i in range(400)]
    rows += [
        (None, "no id", "hot"),
        (3, "a", "odd"),
        (900, None, "wordless"),
        (901, "long " * 3000, "hot"),
    ]
    docs = with_conflicting_columns(table(spark, rows, SOURCED_DOCUMENT_SCHEMA))
    mix = plan_training_mix(docs)
    allocation = mix.allocation().collect()
    mixed = mix.apply(docs)
    assert_meets_targets(allocation, rows)
    assert mixed.dtypes == docs.dtypes
    assert_same_rows(
        mixed.select("doc_id").collect(),
        [(row.doc_id,) for row in allocation for _ in range(row.copies)],
    )


def test_redistributes_excess_and_samples_deterministically_by_seed(spark):
    sources = ["small"] * 10 + ["middle"] * 30 + ["large"] * 150 + ["unlisted"] * 10
    docs = table(
        spark,
        [(i, "word", source) for i, source in enumerate(sources)],
        SOURCED_DOCUMENT_SCHEMA,
    )
    weights = spark.createDataFrame(
        [("small", 2), ("middle", 1), ("large", 1)], "source string, weight int"
    )

    def get_copy_counts(df, seed):
        return dict(
            plan_mix(df, weights, seed=seed)
            .allocation()
            .select("doc_id", "copies")
            .collect()
        )

    baseline = get_copy_counts(docs, 1)
    source_counts = Counter(
        sources[doc_id] for doc_id, copies in baseline.items() for _ in range(copies)
    )
    assert source_counts == {"small": 20, "middle": 60, "large": 120}
    assert (
        baseline == get_copy_counts(docs.repartition(3), 1) != get_copy_counts(docs, 2)
    )


def test_handles_empty_input(spark):
    docs = table(spark, [], SOURCED_DOCUMENT_SCHEMA)
    mix = plan_training_mix(docs)
    assert mix.allocation().collect() == mix.apply(docs).collect() == []
