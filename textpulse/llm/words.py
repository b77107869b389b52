"""Word tokenization and n-gram hashing. A word is a run of characters other than ASCII whitespace."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count

from textpulse.llm.batches import lengths_to_offsets

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Count the words in each text, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD)), lit(0)).cast("long")


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words: text ``i`` is ``codes[offsets[i]:offsets[i + 1]]``, as indices into ``vocabulary``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize texts on ASCII whitespace. The texts must not be null."""
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        is_word = pc.binary_length(tokens).to_numpy() > 0
        words = tokens.filter(is_word).dictionary_encode()
        return cls(
            words.dictionary,
            words.indices.to_numpy(),
            lengths_to_offsets(is_word)[token_lists.offsets.to_numpy()],
        )

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary entry, deterministic across tasks."""
        entries = self.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, entries), np.uint64, len(entries)
        )


def previous(values: np.ndarray, offsets: np.ndarray, fill_value: int) -> np.ndarray:
    """Lag ``values`` by one position, using ``fill_value`` at the start of each text."""
    shifted = np.roll(values, 1)
    shifted[offsets[offsets < len(values)]] = fill_value
    return shifted


def ngram_hashes(
    word_hashes: np.ndarray, offsets: np.ndarray, max_n: int
) -> Iterator[np.ndarray]:
    """Yield hashes of the n-grams ending at each position for n from 1 to ``max_n``, left-padding each text."""
    hashes = word_hashes
    yield hashes
    for _ in range(1, max_n):
        hashes = mix64(previous(hashes, offsets, 1)) + word_hashes
        yield hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 bit mixer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
