"""Named corpus jobs. Each applies one operator, with its production settings, to a directory of tables.

Jobs that train a model hold out one fold of the documents, flagged in the ``held_out`` column. Tokenizer files are
loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, col, lit

from textpulse.llm.chat import ChatFormatter
from textpulse.llm.corpus import in_fold, read_table
from textpulse.llm.exact_dedup import exact_duplicates
from textpulse.llm.language_id import LanguageIdentifier
from textpulse.llm.language_model import score_texts
from textpulse.llm.minhash import MinHash
from textpulse.llm.mixing import MixPlan, cyclic_weights, plan_mix
from textpulse.llm.near_dedup import near_duplicates
from textpulse.llm.piece_model import PieceModel
from textpulse.llm.pieces import PieceCodec
from textpulse.llm.quality import QualityModel
from textpulse.llm.search import quantise_vectors, top_k
from textpulse.llm.toxicity import ToxicityModel
from textpulse.operators.staging import repartition_if_small

PIECE_MODEL_FILE = "piece_bpe_32k.model"
CHAT_TOKENIZER_FILE = "byte_bpe_50k.json"


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's class of near duplicates, linked by 80% of their two-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicates(docs, MinHash(shingle_words=2, percent=80)).drop("text_hash")


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace differences."""
    return exact_duplicates(read_table(spark, data_dir, "documents")).drop("text_hash")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality. A third of the labels are held out."""
    docs = read_table(spark, data_dir, "documents")
    return _classify_held_out(
        docs, _in_quality_holdout(), quality_model(spark, data_dir).score()
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic. A fifth of the labels are held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(5, 0)
    return _classify_held_out(
        docs,
        held_out,
        ToxicityModel.fit(
            docs, _read_training_labels(spark, data_dir, "toxic", held_out)
        ).score(),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag low-confidence predictions. A fifth of the documents are held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(5, 0)
    prediction = LanguageIdentifier.fit(docs.filter(~held_out)).identify()
    return (
        repartition_if_small(docs.select("doc_id", "text"))
        .withColumn("found", prediction)
        .select(
            "doc_id",
            held_out.alias("held_out"),
            col("found.best").alias("lang_pred"),
            "found.score",
            (col("found.language") != col("found.best")).alias("rejected"),
        )
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under interpolated bigram and unigram models, holding out a seventh."""
    return score_texts(read_table(spark, data_dir, "documents"), trains=~in_fold(7, 2))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation in the training mix."""
    return plan_training_mix(read_table(spark, data_dir, "documents")).allocation()


def sentencepiece_encoding(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as piece ids and check that they decode to the original text."""
    return encode_documents(read_table(spark, data_dir, "documents"), tokenizer_dir)


def formatted_conversations(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Format each conversation for training as text, token ids and a loss mask."""
    formatter = ChatFormatter(
        resolve_tokenizer_path(CHAT_TOKENIZER_FILE, tokenizer_dir)
    )
    return formatter.format(read_table(spark, data_dir, "conversations"))


def top_k_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 other embeddings by inner product for every 20th embedding, quantising in steps of 1/64."""
    vectors = quantise_vectors(read_table(spark, data_dir, "embeddings"), scale=64)
    neighbours = top_k(
        vectors.filter(col("id") % 20 == 0), vectors, k=20, exclude_own_id=True
    )
    return neighbours.withColumnRenamed("id", "vec_id")


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on a corpus directory's documents and two thirds of its labels."""
    docs = read_table(spark, data_dir, "documents")
    return QualityModel.fit(
        docs, _read_training_labels(spark, data_dir, "quality", _in_quality_holdout())
    )


def plan_training_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix 1.5 times the corpus size, cycling source weights 5, 2 and 1, with at most two epochs per source."""
    return plan_mix(docs, cyclic_weights(docs, (5, 2, 1)), volume=1.5, max_epochs=2)


def encode_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return ``doc_id``, ``n_pieces``, ``piece_ids`` and ``round_trip`` for each row. Null text yields null ids."""
    codec = PieceCodec(
        PieceModel.read(resolve_tokenizer_path(PIECE_MODEL_FILE, tokenizer_dir))
    )
    encoded = repartition_if_small(docs.select("doc_id", "text")).withColumn(
        "found", codec.encode_checked(col("text"))
    )
    n_pieces = coalesce(array_size("found.piece_ids"), lit(0)).cast("long")
    return encoded.select("doc_id", n_pieces.alias("n_pieces"), "found.*")


def compute_chat_digests(
    turns: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Format conversations for training and summarise the resulting tokens and loss masks."""
    formatter = ChatFormatter(
        resolve_tokenizer_path(CHAT_TOKENIZER_FILE, tokenizer_dir)
    )
    return formatter.read_back(formatter.format(turns))


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path to a tokenizer file. The file only needs to exist on the driver."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            "Name the folder of the tokenizer files, as an argument or in TOKENIZER_DIR."
        )
    return Path(directory, filename)


def _in_quality_holdout() -> Column:
    return in_fold(3, 1)


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_column: str, held_out: Column
) -> DataFrame:
    return (
        read_table(spark, data_dir, "labels")
        .filter(~held_out)
        .select("doc_id", col(label_column).alias("label"))
    )


def _classify_held_out(docs: DataFrame, held_out: Column, score: Column) -> DataFrame:
    scored = repartition_if_small(docs.select("doc_id", "text")).select(
        "doc_id", held_out.alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))
