"""Turn raw documents into training tokens: quality filtering, exact and near deduplication, mixing and tokenization.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory. All but the last return rows of
``docs`` with their columns unchanged. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textpulse.llm.corpus import read_table
from textpulse.llm.exact_dedup import drop_exact_duplicates
from textpulse.llm.minhash import MinHash
from textpulse.llm.near_dedup import drop_near_duplicates
from textpulse.llm.queries import encode_documents, quality_model, plan_training_mix
from textpulse.operators.staging import stage


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in ``sf_dir``. Null text is treated as empty."""
    return quality_model(spark, sf_dir).accepted(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring whitespace. Keep the longest, then the smallest id. Null text counts as empty."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping the smallest id in each connected component.

    Documents are linked when their five-word shingles have a Jaccard similarity of at least 80%. Rows with no words
    or a null id are always kept.
    """
    return drop_near_duplicates(docs, MinHash(shingle_words=5, percent=80))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample to the training mix, emitting zero to two copies of each row. Null is treated as a separate source."""
    return plan_training_mix(docs).apply(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as SentencePiece ids and check that they decode back to it. Null text yields null ids."""
    return encode_documents(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", drop_copies),
    ("minhash_near_dedup", drop_near_copies),
    ("mix_sources", mix_to_target_weights),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs
