"""Lexicon-based sentiment scoring.

A sentence's *value* is the sum of its words' valences, clamped to [-4, 4]. Any group of sentences, such as
a post, a thread or an hour of traffic, is summarised by three integers: the sentence count, the ``net``
value and the ``gross`` (absolute) value. These aggregate exactly in any order, so jobs shuffle and store
them, deriving score and magnitude only in the final step.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    try_divide,
    when,
)

MAX_VALENCE = 4
POLARITY_THRESHOLD = 0.25
MIXED_MAGNITUDE_THRESHOLD = 1.0
# Stored as the score and magnitude of a post that could not be analysed, so that later runs skip it.
FAILURE_SENTINEL = 9999.0


def apply_negation(valence_col: str) -> Column:
    """Return a token's valence, with its sign flipped if the token is ``negated``."""
    return when(col("negated"), -col(valence_col)).otherwise(col(valence_col))


def sentence_score(valence_sum: Column) -> Column:
    """Clamp a sentence's sum of signed valences to the valence range, treating null (no valences) as 0."""
    return clamp(coalesce(valence_sum, lit(0)), -MAX_VALENCE, MAX_VALENCE)


def score(net: Column | str = "net", count: Column | str = "sentences") -> Column:
    """Compute polarity in [-1, 1], or 0 if the count is zero or either input is null."""
    return coalesce(try_divide(net, count) / MAX_VALENCE, lit(0.0))


def magnitude(gross: Column | str = "gross") -> Column:
    """Compute total sentiment strength, regardless of sign."""
    return try_divide(gross, lit(MAX_VALENCE))


def measures(count: str = "sentences") -> list[Column]:
    """Derive the ``score`` and ``magnitude`` columns from ``count``, ``net`` and ``gross``."""
    return [score(count=count).alias("score"), magnitude().alias("magnitude")]


def is_valid_score(value: Column) -> Column:
    """Check that a score is in [-1, 1], which excludes failure sentinels, NaN and null."""
    return value.between(-1, 1)


def is_valid_salience(value: Column) -> Column:
    """Check that a salience value is in [0, 1]."""
    return value.between(0, 1)


def is_finite(value: Column) -> Column:
    """Check that a number is neither infinite nor NaN."""
    return F.abs(value) < float("inf")


def leaning(value: Column) -> Column:
    """Return the sign (1 or -1) of a valid score that reaches the polarity threshold, and 0 otherwise."""
    return (
        when(value.between(POLARITY_THRESHOLD, 1), 1)
        .when(value.between(-1, -POLARITY_THRESHOLD), -1)
        .otherwise(0)
    )


def polarity_counts(value: Column) -> list[Column]:
    """Return aggregates counting the ``positive`` and ``negative`` scores that reach the polarity threshold."""
    return [
        count_if(leaning(value) == 1).alias("positive"),
        count_if(leaning(value) == -1).alias("negative"),
    ]


def polarity_label(net: Column) -> Column:
    """Label a net value as positive, negative or neutral based on its sign."""
    return when(net > 0, "positive").when(net < 0, "negative").otherwise("neutral")


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to ``[low, high]``."""
    return greatest(lit(low), least(lit(high), value))
