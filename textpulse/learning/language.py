"""Language identification using word suffixes and non-ASCII letters as features."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_position,
    col,
    collect_set,
    explode_outer,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    when,
)

from textpulse.functions import text
from textpulse.learning import features
from textpulse.operators.language import UNDETERMINED
from textpulse.operators.latest import get_latest_records, get_latest_crawls
from textpulse.operators.model_calls import succeeded
from textpulse.operators.staging import cached, repartition_if_small
from textpulse.operators.tokens import documents
from textpulse.sources.dataset import Dataset

# Match the last three letters of a word (the whole word for most stopwords), or any non-ASCII letter.
FEATURE_PATTERN = r"\p{L}{1,3}(?!\p{L})|[\p{L}&&[^a-z]]"
NUM_FEATURES = 1 << 16


def train_language_identifier(docs: DataFrame, path: str) -> None:
    """Train a naive Bayes language classifier on ``(body, lang)`` and save it to ``path``.

    An extra ``und`` class is trained on an empty document, giving it a uniform feature distribution. It is
    predicted for text that resembles none of the training languages.
    """
    und_example = docs.sparkSession.range(1, numPartitions=1).select(
        array().cast("array<string>"), lit(UNDETERMINED)
    )
    with cached(
        docs.select(_extract_features().alias("clues"), "lang").union(und_example)
    ) as examples:
        occurrences = examples.select("lang", explode_outer("clues").alias("clue"))
        languages, vocab_size = occurrences.agg(
            sort_array(collect_set("lang")), approx_count_distinct("clue")
        ).first()
        stages = [
            HashingTF(
                inputCol="clues",
                outputCol="features",
                numFeatures=NUM_FEATURES,
                binary=True,
            ),
            # Unseen features share a total pseudocount equal to the vocabulary size (Witten and Bell, 1991).
            NaiveBayes(smoothing=(vocab_size + 1) / NUM_FEATURES),
            IndexToString(
                inputCol="prediction", outputCol="likeliest", labels=languages
            ),
        ]
        label = array_position(lit(languages), col("lang")) - 1
        Pipeline(stages=stages).fit(examples.withColumn("label", label)).save(path)


def identify_languages(docs: DataFrame, path: str) -> DataFrame:
    """Replace ``body`` with the predicted ``lang``, or ``und`` for text with no letters or in an unknown language."""
    predictions = PipelineModel.load(path).transform(
        docs.withColumn("clues", _extract_features())
    )
    lang = when(size("clues") > 0, col("likeliest")).otherwise(UNDETERMINED)
    return predictions.select(*docs.drop("body").columns, lang.alias("lang"))


def _extract_features() -> Column:
    return regexp_extract_all(text.plain("body"), lit(FEATURE_PATTERN), 0)


def learn_language_identifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on the external model's responses and label the whole archive.

    Returns one row per post: its ``subset``, which is ``train``, ``test`` or ``unlabelled``, and its predicted
    ``lang``, or ``und``.
    """
    data = Dataset(spark, data_dir)
    path = data.output("model")
    responses = (
        data["model_calls"]
        .filter(succeeded() & col("lang").isNotNull())
        .withColumnRenamed("post_id", "id")
    )
    labelled = get_latest_crawls(data["posts"]).join(
        get_latest_records(responses, "id", "call_id"), "id", "left"
    )
    docs = repartition_if_small(
        documents(labelled, "id", features.subset("call_id").alias("subset"), "lang")
    )
    train_language_identifier(docs.filter(col("subset") == features.TRAIN), path)
    return identify_languages(docs.drop("lang"), path)
