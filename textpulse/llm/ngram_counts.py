"""Annotate each token of a corpus with the training counts of the n-grams that end at it.

One row per n-gram would shuffle several times the corpus size. Instead, texts are stored once as *chunks* of token
ids. Each chunk sends its distinct n-gram hashes and local counts through ``count_exchange`` and receives the global
counts. An n-gram is sent once per chunk regardless of its frequency, and nothing is pruned or broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, shiftright
from pyspark.sql.pandas.types import from_arrow_schema

from textpulse.llm.batches import lengths_to_offsets, slice_text_batches
from textpulse.llm.count_exchange import (
    REQUEST_SCHEMA,
    ExchangeStep,
    dealt,
    concat_counts,
    pack,
    unpack,
)
from textpulse.llm.words import TokenizedTexts, ngram_hashes
from textpulse.operators.staging import repartition_if_small, stage_with_metrics

CHUNK_BYTES = 3 << 20
SHARD_TOKENS = 1 << 20
# monotonically_increasing_id() stores the row number in this many low bits and the partition id in the bits above.
SERIAL_BITS = 33
# Hash of the end-of-text token.
END_HASH = np.uint64(0)

CHUNK_SCHEMA = pa.schema(
    {
        "tuning": pa.bool_(),
        "doc_ids": pa.list_(pa.int64()),
        "trains": pa.list_(pa.bool_()),
        "lengths": pa.list_(pa.int64()),
        "tokens": pa.int64(),
        "train_tokens": pa.int64(),
        "train_texts": pa.int64(),
        "vocabulary": pa.binary(),
        "codes": pa.binary(),
    }
)


@dataclass(frozen=True)
class CorpusTotals:
    """The total number of texts, tokens and distinct tokens counted."""

    texts: int
    tokens: int
    distinct: int


@dataclass(frozen=True)
class CountedChunk:
    """A chunk with its counts. Text ``i`` starts at ``offsets[i]``; ``counts[n - 1]`` holds per-token n-gram counts."""

    doc_ids: pa.Array
    trains: pa.Array
    offsets: np.ndarray
    counts: list[np.ndarray]
    totals: CorpusTotals


class NgramCounts:
    """N-gram counts up to ``order`` over texts (``doc_id``, ``text``, ``trains``, ``tuning``). Only the id is nullable.

    Tokens are the ASCII-lowercased words followed by an end-of-text token. There are two sets of counts: one over all
    training texts, and the *retained* counts, which exclude the training texts held out for tuning.
    """

    def __init__(self, texts: DataFrame, order: int):
        chunks = repartition_if_small(texts).mapInArrow(
            _chunks, from_arrow_schema(CHUNK_SCHEMA)
        )
        is_retained = (~col("tuning")).cast("long")
        self._chunks, chunk_metrics = stage_with_metrics(
            chunks.withColumn("chunk", monotonically_increasing_id()),
            last_serial=F.max(col("chunk") % (1 << SERIAL_BITS)),
            all_tokens=F.sum("tokens"),
            texts=F.sum("train_texts"),
            tokens=F.sum("train_tokens"),
            retained_texts=F.sum(col("train_texts") * is_retained),
            retained_tokens=F.sum(col("train_tokens") * is_retained),
        )
        step = ExchangeStep.first(
            (chunk_metrics["all_tokens"] or 0) // SHARD_TOKENS + 1
        )
        requests = self._chunks.mapInArrow(
            lambda batches: _questions(batches, order, step),
            from_arrow_schema(REQUEST_SCHEMA),
        )
        responses, vocab_metrics = step.answers(requests)
        self._answers = responses.withColumnRenamed("sender", "chunk")
        self._sums = {
            name: value or 0 for name, value in (chunk_metrics | vocab_metrics).items()
        }
        self._order = order

    def map_all(
        self, func: Callable[[CountedChunk], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``func`` to every chunk, using the counts from all training texts."""
        totals = CorpusTotals(
            self._sums["texts"], self._sums["tokens"], self._sums["distinct"]
        )
        return self._map(
            self._chunks, self._answers.where(~col("retained")), totals, func, schema
        )

    def map_tuning(
        self, func: Callable[[CountedChunk], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``func`` to every chunk of tuning texts, using the retained counts."""
        totals = CorpusTotals(
            self._sums["retained_texts"],
            self._sums["retained_tokens"],
            self._sums["retained_distinct"],
        )
        return self._map(
            self._chunks.where("tuning"),
            self._answers.where("retained"),
            totals,
            func,
            schema,
        )

    def _map(
        self,
        chunks: DataFrame,
        responses: DataFrame,
        totals: CorpusTotals,
        func: Callable[[CountedChunk], pa.Table],
        schema: str,
    ) -> DataFrame:
        order = self._order

        def process_chunk(chunk: pa.Table, chunk_responses: pa.Table) -> pa.Table:
            (row,) = chunk.to_struct_array()
            chunk_responses = chunk_responses.sort_by("shard")
            counts = []
            for ngram_order, keys in enumerate(_ngram_keys(row, order), 1):
                _, inverse = np.unique(keys, return_inverse=True)
                counts.append(
                    concat_counts(chunk_responses, "order", ngram_order)[inverse]
                )
            return func(
                CountedChunk(
                    row["doc_ids"].values,
                    row["trains"].values,
                    _chunk_offsets(row),
                    counts,
                    totals,
                )
            )

        partition_offset = shiftright("chunk", SERIAL_BITS) * (
            self._sums["last_serial"] + 1
        )
        chunk_index = partition_offset + col("chunk") % (1 << SERIAL_BITS)
        cogrouped = dealt(chunks, chunk_index, "chunk").cogroup(
            dealt(responses, chunk_index, "chunk")
        )
        return cogrouped.applyInArrow(process_chunk, schema)


def _chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    split_batches = (
        batch.filter(pc.equal(batch["tuning"], is_tuning))
        for batch in batches
        for is_tuning in (False, True)
    )
    for texts in slice_text_batches(split_batches, CHUNK_BYTES):
        words = TokenizedTexts.of(pc.ascii_lower(texts["text"]))
        hashes = np.append(words.vocabulary_hashes(), END_HASH)
        codes = np.insert(words.codes, words.offsets[1:], len(words.vocabulary))
        # Assign the smallest ids to the most frequent tokens, since small values compress best.
        by_frequency = np.argsort(-np.bincount(codes))
        lengths = words.lengths + 1
        train_mask = texts["trains"].to_numpy(zero_copy_only=False)
        chunk = {
            "tuning": texts["tuning"][0].as_py(),
            "doc_ids": texts["doc_id"].to_pylist(),
            "trains": train_mask,
            "lengths": lengths,
            "tokens": len(codes),
            "train_tokens": lengths[train_mask].sum(),
            "train_texts": train_mask.sum(),
            "vocabulary": hashes[by_frequency].tobytes(),
            "codes": pack(np.argsort(by_frequency)[codes]),
        }
        yield pa.RecordBatch.from_pylist([chunk], CHUNK_SCHEMA)


def _chunk_offsets(chunk: pa.StructScalar) -> np.ndarray:
    return lengths_to_offsets(chunk["lengths"].values.to_numpy())


def _ngram_keys(chunk: pa.StructScalar, order: int) -> Iterator[np.ndarray]:
    vocabulary = np.frombuffer(chunk["vocabulary"].as_py(), np.uint64)
    return ngram_hashes(
        vocabulary[unpack(chunk["codes"])], _chunk_offsets(chunk), order
    )


def _questions(
    batches: Iterable[pa.RecordBatch], order: int, step: ExchangeStep
) -> Iterator[pa.RecordBatch]:
    for chunk in (chunk for batch in batches for chunk in batch.to_struct_array()):
        train_mask = (
            chunk["trains"]
            .values.to_numpy(zero_copy_only=False)
            .repeat(np.diff(_chunk_offsets(chunk)))
        )
        for ngram_order, keys in enumerate(_ngram_keys(chunk, order), 1):
            distinct_keys, inverse = np.unique(keys, return_inverse=True)
            counts = np.bincount(inverse[train_mask], minlength=len(distinct_keys))
            tuning_counts = counts if chunk["tuning"].as_py() else None
            yield from step.questions(
                ngram_order,
                chunk["chunk"].as_py(),
                distinct_keys,
                counts,
                tuning_counts,
            ).to_batches()
