"""Aggregate the call log of an external model, which analyzes each post in two calls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, max_by, when

from textpulse.functions import entities

OK = "OK"
INVALID_ARGUMENT = "INVALID_ARGUMENT"
DOCUMENT = "document"
ENTITY = "entity"
ANALYSES = (DOCUMENT, ENTITY)
# Substring of the error message the model returns for an unsupported language.
UNSUPPORTED_LANGUAGE = "is not supported"
# The caller stops retrying a post after this many attempts.
MAX_ATTEMPTS = 40


def succeeded() -> Column:
    """Return a predicate that matches successful calls."""
    return col("status") == OK


def aggregate_calls_by_post(calls: DataFrame) -> DataFrame:
    """Return one row per submitted post, with its latest responses as result columns and a call status summary.

    Every aggregate is a maximum, so duplicate log entries have no effect and need no separate deduplication.
    """

    def latest_value(column: str, condition: Column) -> Column:
        return max_by(column, when(condition, col("call_id")))

    document_ok, entity_ok = (
        succeeded() & (col("analysis") == analysis) for analysis in ANALYSES
    )
    return calls.groupBy(col("post_id").alias("id")).agg(
        latest_value("sentiment.score", document_ok).cast("double").alias("score"),
        latest_value("sentiment.magnitude", document_ok)
        .cast("double")
        .alias("magnitude"),
        entities.from_model_response(latest_value("entities", entity_ok)).alias(
            "entity"
        ),
        latest_value("lang", document_ok).alias("lang"),
        bool_or(document_ok).alias("has_sentiment"),
        (bool_or(document_ok) & bool_or(entity_ok)).alias("answered"),
        bool_or(col("error_text").contains(UNSUPPORTED_LANGUAGE)).alias("unsupported"),
        bool_or(~succeeded()).alias("had_error"),
        F.max("attempt").alias("attempts"),
        latest_value("error_text", ~succeeded()).alias("last_error"),
    )
