"""Validate stored results against their schema, data quality rules and the post archive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    exists,
    explode,
    lit,
    size,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from textpulse import schemas
from textpulse.functions import entities, sentiment
from textpulse.operators.joins import salted_join
from textpulse.sources.dataset import Dataset
from textpulse.sources.tables import Table


def validate_schema(df: DataFrame, expected_schema: StructType) -> None:
    """Raise ``ValueError`` if column names or types differ from the expected schema. Column order is ignored."""
    actual, expected = (
        {field.simpleString() for field in schema}
        for schema in (df.schema, expected_schema)
    )
    if actual != expected:
        raise ValueError(
            f"Unexpected columns: {sorted(actual - expected)}. Missing: {sorted(expected - actual)}."
        )


def audit_results(
    results: DataFrame,
    posts: DataFrame,
    quarantine: str,
    expected_schema: StructType = schemas.STORED_RESULT,
) -> DataFrame:
    """Overwrite ``quarantine`` with the results that violate a rule, and return them with their ``problems``."""
    validate_schema(results, expected_schema)
    archived_ids_df = posts.select("id").distinct().withColumn("archived", lit(True))
    id_lookup_df = (
        results.groupBy("id")
        .agg(F.max("insert_id").alias("last_insert_id"))
        .join(archived_ids_df, "id", "left")
    )
    violations = array_compact(
        array(
            *[when(is_violated, name) for name, is_violated in _audit_rules().items()]
        )
    )
    audited_df = salted_join(
        results, id_lookup_df, "id", "insert_id", "left"
    ).withColumn("problems", violations)
    table = Table(
        results.sparkSession,
        quarantine,
        schemas.record(expected_schema, problems=ArrayType(schemas.STRING)),
    )
    table.replace(audited_df.filter(size("problems") > 0))
    return table.read()


def _audit_rules() -> dict[str, Column]:
    score, entity = col("score"), col("entity")
    return {
        "null_id": col("id").isNull(),
        "unknown_post": col("id").isNotNull() & col("archived").isNull(),
        "superseded": col("insert_id") < col("last_insert_id"),
        "failure_mark": score == sentiment.FAILURE_SENTINEL,
        "score_range": _is_false_or_null(
            sentiment.is_valid_score(score) | (score == sentiment.FAILURE_SENTINEL)
        ),
        "magnitude_range": _is_false_or_null(_is_valid_magnitude(col("magnitude"))),
        "nameless_entity": exists(entity["name"], lambda name: name.isNull()),
        "repeated_name": size(array_compact(entity["name"]))
        > size(entities.distinct_values(entity, "name")),
        "entity_range": exists(
            entity,
            lambda element: element.isNotNull()
            & _is_false_or_null(_is_entity_in_range(element)),
        ),
    }


def _is_entity_in_range(element: Column) -> Column:
    return (
        sentiment.is_valid_salience(element["salience"])
        & sentiment.is_valid_score(element["score"])
        & _is_valid_magnitude(element["magnitude"])
    )


def _is_valid_magnitude(value: Column) -> Column:
    return sentiment.is_finite(value) & (value >= 0)


def _is_false_or_null(condition: Column) -> Column:
    return ~coalesce(condition, lit(False))


def validate_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the stored results, returning one row per rule violation.

    Raises on a schema mismatch. Returns the ``insert_id``, ``id`` and ``problem`` of the quarantined rows:
    a null, unknown or superseded id, a failure sentinel, an out-of-range value, or an unnamed, duplicate
    or out-of-range entity.
    """
    data = Dataset(spark, data_dir)
    invalid_df = audit_results(
        data.as_stored("scored_posts"), data["posts"], data.output("quarantine")
    )
    return invalid_df.select("insert_id", "id", explode("problems").alias("problem"))
