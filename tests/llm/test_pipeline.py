"""Tests for each stage of the corpus pipeline."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.helpers import EDGE_CASE_TEXTS, with_conflicting_columns
from textpulse.operators.staging import stage

COPY, NEAR_COPY, JUNK = -1, 100_001, 100_002


def test_each_stage_transforms_previous_stage_output(spark, sample_dir):
    sample_docs = pq.read_table(f"{sample_dir}/documents.parquet")
    labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    }
    original = next(
        row
        for row in sample_docs.to_pylist()
        if labels.get(row["doc_id"]) and row["n_chars"] > 2000
    )
    # Synthetic rows: duplicates with extra spaces, a near-duplicate with one extra word, a garbled copy, and edge cases.
    synthetic_rows = [
        *[original | {"doc_id": COPY, "text": original["text"].replace(" ", "  ")}] * 2,
        original | {"doc_id": NEAR_COPY, "text": original["text"] + " the"},
        original | {"doc_id": JUNK, "text": original["text"].replace(" ", "$$$ ")},
        *[{"text": text} for text in EDGE_CASE_TEXTS],
    ]
    docs = pa.concat_tables(
        [sample_docs, pa.Table.from_pylist(synthetic_rows, sample_docs.schema)]
    )
    outputs = [stage(with_conflicting_columns(spark.createDataFrame(docs)))]
    for _, transform in corpus_pipeline.STAGES:
        outputs.append(stage(transform(spark, outputs[-1], sample_dir)))
    assert all(output.dtypes == outputs[0].dtypes for output in outputs[:-1])
    filtered, deduped, near_deduped, mixed, encoded = (
        Counter(i for (i,) in df.select("doc_id").collect()) for df in outputs[1:]
    )

    assert JUNK not in filtered and sum(
        (i in filtered) == bool(label) for i, label in labels.items()
    ) >= 0.98 * len(labels)
    assert (
        filtered[COPY] == 2 and deduped[COPY] == 1 and original["doc_id"] not in deduped
    )
    assert (
        NEAR_COPY in deduped and NEAR_COPY not in near_deduped and COPY in near_deduped
    )
    assert (
        filtered > deduped > near_deduped
        and near_deduped.total() > 0.8 * filtered.total()
    )
    assert (
        mixed <= near_deduped + near_deduped
        and mixed.total() > 1.4 * near_deduped.total()
    )
    assert encoded == mixed and outputs[-1].filter("NOT round_trip").isEmpty()


def test_empty_corpus_returns_no_rows(spark, sample_dir, tmp_path):
    for name in ("documents", "labels"):
        pq.write_table(
            pq.read_schema(f"{sample_dir}/{name}.parquet").empty_table(),
            tmp_path / f"{name}.parquet",
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
