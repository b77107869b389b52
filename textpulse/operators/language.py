"""Stopword-based language detection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    explode_outer,
    lit,
    min_by,
    posexplode_outer,
    struct,
)

from textpulse.functions import text
from textpulse.operators.joins import LookupTable
from textpulse.operators.tokens import get_key_columns

UNDETERMINED = "und"


def detect_languages(docs: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Return each document's detected ``lang``, that language's stopword ``hits`` and the ``tokens`` count.

    Picks the language with the most hits, breaking ties by smallest language code. Defaults to ``und`` with no hits.
    """
    keys = get_key_columns(docs)
    languages_by_word = stopwords.groupBy(col("stopword").alias("word")).agg(
        collect_set("lang").alias("languages")
    )
    words = (
        docs.select(*keys, text.tokens(text.plain("body")).alias("words"))
        .select(*keys, "words", posexplode_outer("words").alias("index", "word"))
        .select(
            *keys,
            "word",
            coalesce("index", lit(0)).alias("index"),
            array_size("words").alias("tokens"),
        )
    )
    return (
        LookupTable(languages_by_word, "word")
        .join(words)
        .filter(col("languages").isNotNull() | (col("index") == 0))
        .select(*keys, "tokens", explode_outer("languages").alias("lang"))
        .groupBy(*keys, "lang")
        .agg(count("lang").alias("hits"), F.max("tokens").alias("tokens"))
        .groupBy(*keys)
        .agg(
            coalesce(
                min_by("lang", struct(-col("hits"), "lang")), lit(UNDETERMINED)
            ).alias("lang"),
            F.max("hits").cast("int").alias("hits"),
            coalesce(F.max("tokens"), lit(0)).alias("tokens"),
        )
    )


def with_language(
    docs: DataFrame, stopwords: DataFrame | None, lang_override: str | None = None
) -> DataFrame:
    """Add a ``lang`` column, set to ``lang_override`` if given and otherwise detected from stopwords."""
    if lang_override:
        return docs.withColumn("lang", lit(lang_override))
    if stopwords is None:
        raise ValueError("Give stopwords or force a language.")
    return docs.join(
        detect_languages(docs, stopwords).select(*get_key_columns(docs), "lang"),
        get_key_columns(docs),
    )
