"""MinHash signatures over word shingles, and near-duplicate verification within a bounded block of texts."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import array, lit, substring, xxhash64

from textpulse.llm.batches import (
    list_array,
    lengths_to_offsets,
    pack_bytes,
    struct_array,
    make_text_udf,
)
from textpulse.llm.words import (
    TokenizedTexts,
    ngram_hashes,
    previous,
    mix64,
    sorted_distinct,
)

# Small enough for a slice's shingles to stay in the CPU cache across all hash functions.
SKETCH_SLICE_BYTES = 256 << 10
# Each minimum is truncated to this type in the signature.
MINHASH_DTYPE = np.dtype(np.uint16)
# Prune a pair if its signature agreement is this many standard deviations below that expected at the threshold.
SIGNATURE_MARGIN = 5


@dataclass(frozen=True)
class MinHash:
    """What makes two texts near duplicates, and how many hash functions look for them.

    A text's set holds its distinct runs of ``shingle_words`` words, with A-Z in lower case. A shorter text is
    one shingle, and a text without words has none. Two texts are linked if the intersection of their sets is at
    least ``percent`` of the union. The signature has ``bands`` times ``band_rows`` minima.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 42
    band_rows: int = 6
    seed: int = 0

    def __post_init__(self):
        if (
            min(self.shingle_words, self.bands, self.band_rows) < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError(
                f"{self} needs positive sizes and a percentage from 1 to 100."
            )

    @property
    def size(self) -> int:
        """The number of hash functions."""
        return self.bands * self.band_rows

    @property
    def miss_probability(self) -> float:
        """The probability that a pair exactly at the threshold shares no band. It drops sharply as similarity rises."""
        return (1 - (self.percent / 100) ** self.band_rows) ** self.bands

    def sketch(self, text: Column) -> Column:
        """Return a struct of the shingle set's size (``n_shingles``), 128-bit ``digest`` and MinHash ``signature``."""
        schema = "n_shingles long, digest binary, signature binary"
        return make_text_udf(self._sketches, schema, SKETCH_SLICE_BYTES)(text)

    def shingles(self, text: Column) -> Column:
        """Return the 64-bit hashes of a text's distinct shingles."""
        return make_text_udf(
            lambda texts: list_array(self._hashed_sets(texts), np.int64), "array<long>"
        )(text)

    def buckets(self, signature: Column) -> Column:
        """Return one LSH bucket key per signature band."""
        band_bytes = self.band_rows * MINHASH_DTYPE.itemsize
        bands = [
            substring(signature, band * band_bytes + 1, band_bytes)
            for band in range(self.bands)
        ]
        return array(*[xxhash64(lit(index), band) for index, band in enumerate(bands)])

    def spanning_links(self, block: pa.Table) -> pa.Table:
        """Return ``(node, root)`` edges spanning each component of a block (``node``, ``signature``, ``text``).

        Rows with the same node are treated as already connected. The traversal compares each row only with unvisited
        rows, filtering by set size and signature before checking the exact Jaccard similarity.
        """
        block = block.sort_by("node")
        nodes = block["node"].to_numpy()
        signatures = (
            pack_bytes(block["signature"].combine_chunks())[0]
            .view(MINHASH_DTYPE)
            .reshape(len(nodes), -1)
        )
        shingle_sets, n_distinct = self._numbered_sets(block["text"].combine_chunks())
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        shingle_mask = np.zeros(n_distinct, bool)

        def find_matches(row: int, candidates: np.ndarray) -> np.ndarray:
            smaller = np.minimum(sizes[candidates], sizes[row])
            larger = np.maximum(sizes[candidates], sizes[row])
            candidates = candidates[100 * smaller >= self.percent * larger]
            candidates = candidates[
                (signatures[candidates] == signatures[row]).sum(axis=1)
                >= self._least_agreement
            ]
            shingle_mask[shingle_sets[row]] = True
            overlap = np.array(
                [
                    np.count_nonzero(shingle_mask[shingle_sets[candidate]])
                    for candidate in candidates
                ]
            )
            shingle_mask[shingle_sets[row]] = False
            return candidates[
                100 * overlap
                >= self.percent * (sizes[row] + sizes[candidates] - overlap)
            ]

        roots = nodes.copy()
        unvisited = np.arange(len(nodes))
        while len(unvisited):
            root = nodes[unvisited[0]]
            frontier = list(unvisited[nodes[unvisited] == root])
            unvisited = unvisited[nodes[unvisited] != root]
            while frontier and len(unvisited):
                if len(matches := find_matches(frontier.pop(), unvisited)):
                    reached = np.isin(nodes[unvisited], nodes[matches])
                    roots[unvisited[reached]] = root
                    frontier.extend(unvisited[reached])
                    unvisited = unvisited[~reached]
        return pa.table({"node": nodes[roots != nodes], "root": roots[roots != nodes]})

    @property
    def _least_agreement(self) -> float:
        threshold = self.percent / 100
        return self.size * threshold - SIGNATURE_MARGIN * math.sqrt(
            self.size * threshold * (1 - threshold)
        )

    def _hashed_sets(self, texts: pa.Array) -> list[np.ndarray]:
        words = TokenizedTexts.of(pc.ascii_lower(texts))
        *_, hashes = ngram_hashes(
            words.vocabulary_hashes()[words.codes], words.offsets, self.shingle_words
        )
        return self._sets(mix64(hashes), words.offsets)

    def _sketches(self, texts: pa.Array) -> pa.StructArray:
        shingle_sets = self._hashed_sets(texts)
        return struct_array(
            n_shingles=[len(shingles) for shingles in shingle_sets],
            digest=[xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
            signature=[row.tobytes() for row in self._signatures(shingle_sets)],
        )

    def _signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Compute each set's MinHash signature using the universal multiply-add hash family modulo 2^64."""
        multipliers, increments = np.random.default_rng(self.seed).integers(
            1 << 64, size=(2, self.size), dtype=np.uint64
        )
        offsets = lengths_to_offsets([len(shingles) for shingles in shingle_sets])
        non_empty = np.flatnonzero(np.diff(offsets))
        starts = offsets[non_empty]
        shingles = np.concatenate(shingle_sets)
        hashed = np.empty_like(shingles)
        minima = np.zeros((self.size, len(shingle_sets)), np.uint64)
        for row, multiplier, increment in zip(minima, multipliers | 1, increments):
            np.multiply(shingles, multiplier, out=hashed)
            hashed += increment
            row[non_empty] = np.minimum.reduceat(hashed, starts)
        return mix64(minima.T).astype(MINHASH_DTYPE)

    def _numbered_sets(self, texts: pa.Array) -> tuple[list[np.ndarray], int]:
        """Dictionary-encode the shingle sets so that hash collisions cannot cause false positives."""
        words = TokenizedTexts.of(pc.ascii_lower(texts))
        ngram_ids = words.codes.astype(np.int64)
        for _ in range(1, self.shingle_words):
            ngram_keys = (
                previous(ngram_ids, words.offsets, -1) * len(words.vocabulary)
                + words.codes
            )
            ngram_ids = (
                pa.array(ngram_keys)
                .dictionary_encode()
                .indices.to_numpy()
                .astype(np.int64)
            )
        return self._sets(ngram_ids, words.offsets), int(ngram_ids.max(initial=0)) + 1

    def _sets(self, shingle_ids: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        """Return each text's distinct full-length shingles, or its last padded shingle if the text is too short."""
        per_text = np.split(shingle_ids, offsets[1:-1])
        return [
            sorted_distinct(ids[min(self.shingle_words, len(ids)) - 1 :])
            for ids in per_text
        ]
