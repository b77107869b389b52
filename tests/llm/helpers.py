"""Test data builders and pure-Python reference implementations for the corpus operator tests."""

from __future__ import annotations

import re
import string
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.comparing import assert_matches_sql
from textpulse.llm.definitions import load_job_sql

DOCUMENT_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
# Synthetic texts covering nulls, blanks, unusual whitespace and special characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "a",
    "  leading and trailing  ",
    "no break\x1cand em space",
    "ÉCOLE École İstanbul ΣΑΣ",
    "emoji 🙂👍🏽 and é and 漢字",
    "nul \x00 and �",
    "12345 !!! ???",
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "row",
    "key",
    "kept",
    "size",
    "score",
    "group",
    "node",
    "text_hash",
    "copies",
    "draw",
    "salt",
    "label",
]


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: pa.Schema = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a multi-partition DataFrame from ``rows``."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def lowercase_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, lowercasing only A-Z."""
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    return re.findall(r"[^\x20\x09-\x0D]+", lowered)


def assert_matches_definition(spark: SparkSession, job, data_dir: str) -> None:
    """Assert that a job's output matches that of the SQL file with the same name."""
    assert_matches_sql(job(spark, data_dir), load_job_sql(job.__name__), data_dir)
