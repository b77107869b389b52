"""Exact top-k inner product search within one shard using MaxScore (Turtle and Flood, 1995), with signed weights."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa

# The first window of rows only establishes a threshold. Each later window multiplies the rows covered by WINDOW_GROWTH.
FIRST_WINDOW = 1024
WINDOW_GROWTH = 16


@dataclass(frozen=True)
class Postings:
    """A term's posting list: its rows in ascending order, their weights, and the weight bounds.

    Terms that occur in most rows use a dense, zero-filled array so that lookups need no binary search.
    """

    rows: np.ndarray | slice
    weights: np.ndarray
    lowest: int
    highest: int

    @classmethod
    def of(cls, rows: np.ndarray, weights: np.ndarray, num_rows: int) -> Postings:
        """Build a term's posting list for a window of ``num_rows`` rows."""
        bounds = int(weights.min(initial=0)), int(weights.max(initial=0))
        weights = weights.astype(_select_int_dtype(max(map(abs, bounds))))
        if 2 * len(rows) < num_rows:
            return cls(rows, weights, *bounds)
        dense = np.zeros(num_rows, weights.dtype)
        dense[rows] = weights
        return cls(slice(None), dense, *bounds)

    def probe(self, rows: np.ndarray) -> np.ndarray:
        """Look up the weights of the given rows, returning 0 for rows without the term."""
        if isinstance(self.rows, slice):
            return self.weights.take(rows)
        positions = self.rows.searchsorted(rows).clip(max=len(self.rows) - 1)
        return self.weights[positions] * (self.rows[positions] == rows)


class IndexShard:
    """An inverted index over rows (``id``, ``entries`` of term and weight), split into windows by ascending id.

    ``postings_read`` counts the postings that searches have traversed or probed.
    """

    def __init__(self, table: pa.Table):
        table, boundaries = table.sort_by("id"), [0, FIRST_WINDOW]
        while boundaries[-1] < len(table):
            boundaries.append(boundaries[-1] * WINDOW_GROWTH)
        self._windows = [
            _build_inverted_index(table[start:end])
            for start, end in pairwise(boundaries)
        ]
        self.postings_read = 0

    def search(
        self, query: Sequence[tuple[int, int]], k: int, excluded: int | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` ids and scores, omitting ``excluded``, sorted by descending score then ascending id."""
        ids, scores = np.empty((2, 0), np.int64)
        for window_ids, index in self._windows:
            terms = [(weight, index[term]) for term, weight in query if term in index]
            rows, window_scores = self._above(
                int(scores[-1]) if len(ids) == k else None, terms, len(window_ids)
            )
            is_eligible = window_ids[rows] != excluded
            ids = np.append(ids, window_ids[rows][is_eligible])
            scores = np.append(scores, window_scores[is_eligible])
            top_k = np.argsort(-scores, kind="stable")[:k]
            ids, scores = ids[top_k], scores[top_k]
        return ids, scores

    def _above(
        self, threshold: int | None, terms: list[tuple[int, Postings]], num_rows: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a window's rows that score above the threshold, with their scores. Ties favour earlier windows."""
        abs_score_bound = sum(
            abs(weight) * (postings.highest - postings.lowest + 1)
            for weight, postings in terms
        )
        if abs_score_bound >> 62:
            raise OverflowError("The weights are too large for 64-bit scores.")
        terms = sorted(terms, key=_score_upper_bound)
        cumulative_bounds = [0, *accumulate(map(_score_upper_bound, terms))]
        # Non-essential terms alone cannot raise a row's score above the threshold.
        num_non_essential = (
            0
            if threshold is None
            else sum(bound <= threshold for bound in cumulative_bounds[1:])
        )
        score_dtype = _select_int_dtype(abs_score_bound)
        scores = np.zeros(num_rows, score_dtype)
        for weight, postings in terms[num_non_essential:]:
            scores[postings.rows] += score_dtype(weight) * postings.weights
            self.postings_read += len(postings.weights)
        if threshold is None:
            return np.arange(num_rows), scores
        rows = np.flatnonzero(scores > threshold - cumulative_bounds[num_non_essential])
        scores = scores[rows]
        for term_index in reversed(range(num_non_essential)):
            if not len(rows):
                break
            weight, postings = terms[term_index]
            scores += score_dtype(weight) * postings.probe(rows)
            self.postings_read += len(rows)
            competitive = (
                scores > threshold - cumulative_bounds[term_index]
            ).nonzero()[0]
            rows = rows.take(competitive)
            scores = scores.take(competitive)
        return rows, scores


def _select_int_dtype(max_abs_value: int) -> type:
    """Return int32 if the values fit, since it is faster and equally exact; otherwise return int64."""
    return np.int64 if max_abs_value >> 31 else np.int32


def _score_upper_bound(term: tuple[int, Postings]) -> int:
    """Return a non-negative upper bound on a query term's contribution to any row's score."""
    weight, postings = term
    return weight * (postings.highest if weight > 0 else postings.lowest)


def _build_inverted_index(table: pa.Table) -> tuple[np.ndarray, dict[int, Postings]]:
    entries = table["entries"].combine_chunks()
    terms, weights = (field.to_numpy() for field in entries.flatten().flatten())
    rows = np.repeat(np.arange(len(table)), entries.value_lengths().to_numpy())
    term_order = np.argsort(terms, kind="stable")
    unique_terms, starts = np.unique(terms[term_order], return_index=True)
    postings = (
        Postings.of(rows[idx], weights[idx], len(table))
        for idx in np.split(term_order, starts[1:])
    )
    return table["id"].to_numpy(), dict(zip(unique_terms.tolist(), postings))
