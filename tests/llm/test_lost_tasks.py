"""Tests that operator results are unchanged when tasks fail midway and are retried."""

from __future__ import annotations

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import lit

from tests.comparing import assert_same_rows
from tests.llm.helpers import table
from textpulse.llm.exact_dedup import exact_duplicates
from textpulse.llm.language_model import score_texts
from textpulse.llm.near_dedup import near_duplicates
from textpulse.operators import staging

OPERATORS = {
    "exact duplicates": exact_duplicates,
    "near duplicates": near_duplicates,
    "language model": lambda docs: score_texts(docs, lit(True)),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_task_retry_produces_same_rows(spark, monkeypatch, tmp_path, name):
    monkeypatch.setattr(staging, "SMALL_INPUT_BYTES_PER_CORE", 0)

    def fail_first_attempt(batches):
        for batch in batches:
            yield batch[: len(batch) // 2]
            if TaskContext.get().attemptNumber() == 0:
                tmp_path.joinpath("died").touch()
                raise ConnectionError("executor lost")
            yield batch[len(batch) // 2 :]

    docs = table(
        spark, [(i, f"text number {i % 30} of a few words") for i in range(200)]
    )
    operator = OPERATORS[name]
    assert_same_rows(
        operator(docs.mapInArrow(fail_first_attempt, docs.schema)).collect(),
        operator(docs).collect(),
    )
    assert tmp_path.joinpath("died").exists()
