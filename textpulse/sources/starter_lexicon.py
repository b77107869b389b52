"""A small English lexicon for trying out the jobs before a curated one is available."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textpulse import schemas

WORDS_BY_VALENCE = {
    4: "amazing brilliant excellent fantastic flawless outstanding perfect superb wonderful",
    3: "beautiful delighted enjoy glad great happy impressive love loved lovely",
    2: "appreciate friendly fun good helpful like nice pleasant recommend reliable thanks useful",
    1: "decent fair fine interesting okay",
    -1: "awkward dull meh odd slow",
    -2: "annoying bad boring broken dislike poor rude sad unfair wrong",
    -3: "angry awful disappointing hate hated miserable shameful terrible useless",
    -4: "appalling atrocious disgusting dreadful horrible worst",
}
NEGATORS = "aren't can't didn't doesn't don't hardly isn't never no not wasn't won't"


def build_starter_lexicon(spark: SparkSession) -> DataFrame:
    """Build a lexicon DataFrame from ``WORDS_BY_VALENCE`` and ``NEGATORS``."""
    terms = [
        (word, valence, False)
        for valence, words in WORDS_BY_VALENCE.items()
        for word in words.split()
    ]
    return spark.createDataFrame(
        terms + [(word, 0, True) for word in NEGATORS.split()], schemas.LEXICON
    )
