"""Tests for SentencePiece encoding: parity with the ``sentencepiece`` library and round-trip decoding."""

from __future__ import annotations

from dataclasses import replace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from tests.llm.helpers import EDGE_CASE_TEXTS, table, with_conflicting_columns
from textpulse.llm.piece_model import PieceModel
from textpulse.llm.pieces import PieceCodec
from textpulse.llm.queries import (
    PIECE_MODEL_FILE,
    encode_documents,
    sentencepiece_encoding,
    resolve_tokenizer_path,
)
from textpulse.llm.viterbi import Viterbi


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return PieceModel.read(resolve_tokenizer_path(PIECE_MODEL_FILE))


@pytest.fixture(scope="module")
def codec(model) -> PieceCodec:
    return PieceCodec(model)


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(PIECE_MODEL_FILE))
    )


def test_encoding_job_matches_sentencepiece_ids(spark, sample_dir, library):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id")
    actual = (
        sentencepiece_encoding(spark, sample_dir)
        .toArrow()
        .sort_by("doc_id")
        .to_pydict()
    )
    assert actual["piece_ids"] == library.encode(
        docs["text"].to_pylist(), num_threads=1
    )
    assert actual["n_pieces"] == list(map(len, actual["piece_ids"])) and all(
        actual["round_trip"]
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.text(st.characters(codec="utf-8", exclude_characters="▁"))
        | st.text("aelnt =-.\né"),
        min_size=1,
    )
)
def test_arbitrary_text_matches_sentencepiece_and_round_trips(codec, library, texts):
    ids = codec.encode_batch(pa.array(["before", *texts])[1:])
    assert ids.to_pylist() == library.encode(texts, num_threads=1)
    assert codec.decode_batch(ids).to_pylist() == [text.encode() for text in texts]


@settings(deadline=None)
@given(
    st.dictionaries(st.text("ab", min_size=1, max_size=4), st.integers(-9, -1)),
    st.text("ab", max_size=9),
)
def test_viterbi_finds_optimal_unigram_segmentation(model, piece_scores, text):
    scores = {"a": -5, "b": -5} | piece_scores

    def best_score(suffix: str) -> float:
        return max(
            (
                score + best_score(suffix[len(p) :])
                for p, score in scores.items()
                if suffix.startswith(p)
            ),
            default=0,
        )

    _, path = Viterbi(replace(model, scores=scores, merges=False)).best_paths(
        ["abab", text]
    )
    assert "".join(path) == text and sum(map(scores.get, path)) == best_score(text)


def test_edge_case_texts_round_trip(spark, codec):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a ▁ sign",
        "<s> is only text </s>",
        "ab" * 30_000,
        "many words " * 300_000,
    ]
    docs = with_conflicting_columns(table(spark, [(None, text) for text in texts]))
    text_pairs = docs.select("text", codec.decode(codec.encode(col("text")))).collect()
    assert len(text_pairs) == len(texts) and all(
        original == decoded for original, decoded in text_pairs
    )
    rows = encode_documents(docs).select("n_pieces", "round_trip").collect()
    assert (
        all(row.round_trip for row in rows)
        and sum(row.n_pieces == 0 for row in rows) == 4
    )


def test_decode_handles_control_ids_invalid_ids_and_malformed_utf8(spark, codec, model):
    world_id = model.ids[" world"]
    id_lists = [
        [1, world_id, 2],
        [world_id, None, 99_999],
        [model.byte_ids[0xFF]],
        [],
        None,
    ]
    decoded = spark.createDataFrame(
        enumerate(id_lists), "n int, ids array<int>"
    ).select("n", codec.decode(col("ids")))
    assert [text for _, text in sorted(decoded.collect())] == [
        "world",
        "world ⁇  ⁇ ",
        "�",
        "",
        None,
    ]


def test_empty_input_returns_no_rows(spark):
    assert encode_documents(table(spark, [])).collect() == []
