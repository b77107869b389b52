"""Random-indexing word vectors (Kanerva et al., 2000; Sahlgren, 2005) and per-text pooling.

Every word has a sparse random *index vector*. Its *context vector* is the sum of the index vectors in the windows
around its occurrences, including its own. Words are hashed into a fixed number of rows, so the embedding table's size
is independent of the corpus and no word is out of vocabulary. Each word shape, such as "capitals, then symbols", gets
a vector in the same way, which provides a representation for rare words.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from textpulse.llm.batches import pack_bytes, slice_text_batches
from textpulse.llm.corpus import sanitize_text
from textpulse.llm.words import TokenizedTexts
from textpulse.operators.staging import repartition_if_small

DIMENSIONS = 48
INDEX_SIGNS = (1, 1, -1, -1)
# Byte classes used in word shapes. All other ASCII bytes are symbols, and class 0 is padding.
BYTE_CLASSES = [
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".,;:?'-",
]
NON_ASCII = len(BYTE_CLASSES) + 1
SYMBOL = len(BYTE_CLASSES) + 2
WORD_ROWS = 1 << 15
ROWS = WORD_ROWS + 2 * (SYMBOL + 1) ** 4
POOLED_WIDTH = 2 * DIMENSIONS + 5


@dataclass(frozen=True)
class WordVectors:
    """An embedding table of L2-normalised context vectors. Rows unused by the corpus are zero."""

    table: np.ndarray

    @classmethod
    def learn(cls, docs: DataFrame, window: int = 2, seed: int = 0) -> WordVectors:
        """Build context vectors from the ``text`` column of ``docs``, using ``window`` words on each side.

        Each task computes partial sums. These are integers, so the result does not depend on partitioning.
        """
        columns = [f"d{dimension}" for dimension in range(DIMENSIONS)]
        schema = ", ".join(f"{name} long" for name in ["row", *columns])
        partial_sums = repartition_if_small(docs.select(sanitize_text())).mapInArrow(
            partial(_sum_context_vectors, window, seed, columns), schema
        )
        sums = partial_sums.groupBy("row").sum(*columns).toArrow()
        table = np.zeros((ROWS, DIMENSIONS))
        table[sums["row"].to_numpy()] = np.column_stack(
            [column.to_numpy() for column in sums.columns[1:]]
        )
        return cls(
            (table / np.linalg.norm(table, axis=1, keepdims=True).clip(min=1)).astype(
                np.float32
            )
        )

    def pooled(self, texts: pa.Array) -> np.ndarray:
        """Return one pooled feature vector per text, or zeros for a text with no words.

        The features are the mean word vector, the mean shape vector, their norms (high for repetitive text), the
        fractions of distinct words and of consecutive repeats, and the inverse square root of the word count.
        """
        words = TokenizedTexts.of(texts)
        word_indices, shape_indices = _embedding_indices(words)
        pooled = np.zeros((len(texts), POOLED_WIDTH), np.float32)
        for features, (start, end) in zip(pooled, pairwise(words.offsets)):
            if n_words := end - start:
                word_mean, n_distinct = self._mean(word_indices[start:end])
                shape_mean, _ = self._mean(shape_indices[start:end])
                n_repeats = np.count_nonzero(
                    words.codes[start + 1 : end] == words.codes[start : end - 1]
                )
                norms = (word_mean @ word_mean) ** 0.5, (shape_mean @ shape_mean) ** 0.5
                stats = [
                    *norms,
                    n_distinct / n_words,
                    n_repeats / n_words,
                    n_words**-0.5,
                ]
                features[:] = np.concatenate([word_mean, shape_mean, stats])
        return pooled

    def _mean(self, indices: np.ndarray) -> tuple[np.ndarray, int]:
        distinct, counts = np.unique(indices, return_counts=True)
        return counts.astype(np.float32) @ self.table.take(distinct, axis=0) / len(
            indices
        ), len(distinct)


def _embedding_indices(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the embedding table indices of each word and of its shape."""
    word_indices = (words.vocabulary_hashes() % WORD_ROWS).astype(np.int32)
    return (
        word_indices[words.codes],
        (WORD_ROWS + _word_shape_codes(words.vocabulary))[words.codes],
    )


def _word_shape_codes(vocabulary: pa.Array) -> np.ndarray:
    """Encode each word's shape as an integer: a has-symbol flag and the classes of its first two and last two bytes."""
    byte_to_class = np.where(np.arange(256) < 128, SYMBOL, NON_ASCII).astype(np.int32)
    for class_id, characters in enumerate(BYTE_CLASSES, 1):
        byte_to_class[list(characters.encode())] = class_id
    data, offsets = pack_bytes(vocabulary)
    classes = byte_to_class[data]
    starts = offsets[:-1]
    ends = offsets[1:]
    shapes = np.logical_or.reduceat(classes == SYMBOL, starts).astype(np.int32)
    for pos in (starts, starts + 1, ends - 2, ends - 1):
        shapes = shapes * (SYMBOL + 1) + classes.take(pos, mode="clip") * (
            (starts <= pos) & (pos < ends)
        )
    return shapes


def _sum_context_vectors(
    window: int, seed: int, columns: list[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    nonzero_dims = np.random.default_rng(seed).integers(
        DIMENSIONS, size=(len(INDEX_SIGNS), ROWS + 1)
    )
    # Padding between texts accumulates in an extra row and column, which are discarded.
    nonzero_dims[:, ROWS] = DIMENSIONS
    sums = np.zeros((ROWS + 1, DIMENSIONS + 1), np.int64)
    for batch in slice_text_batches(batches):
        words = TokenizedTexts.of(batch["text"])
        word_positions = np.arange(len(words.codes)) + window * (words.owners() + 1)
        padded = np.full(len(words.codes) + window * (len(batch) + 1), ROWS)
        for indices in _embedding_indices(words):
            padded[word_positions] = indices
            centre_offsets = padded[window : len(padded) - window] * sums.shape[1]
            for sign, dims in zip(INDEX_SIGNS, nonzero_dims.take(padded, axis=1)):
                for shift in range(2 * window + 1):
                    np.add.at(
                        sums.ravel(),
                        centre_offsets + dims[shift : shift + len(centre_offsets)],
                        sign,
                    )
    nonzero_rows = np.flatnonzero(sums[:ROWS, :DIMENSIONS].any(axis=1))
    yield pa.record_batch(
        [nonzero_rows, *sums[nonzero_rows, :DIMENSIONS].T], names=["row", *columns]
    )
