"""Batch fuzzy matching of words against a lexicon, using Levenshtein automata intersected with a trie.

The state of a word's automaton is the band of edit distances around the diagonal (Ukkonen, 1985; Schulz and Mihov,
2002). A single trie traversal advances the automata of all words together, pruning each once it can no longer match.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa

from textpulse.llm.batches import to_code_points

NO_TERM = -1


def edits_by_length(term: str) -> int:
    """Return the maximum edit distance for a term: 0 for up to four characters, 1 for up to eight, otherwise 2."""
    return (len(term) > 4) + (len(term) > 8)


class Trie:
    """A trie of distinct terms, each with a maximum edit distance (insertions, deletions and substitutions)."""

    def __init__(
        self, terms: Sequence[str], tolerance: Callable[[str], int] = edits_by_length
    ):
        self._tolerances = [tolerance(term) for term in terms]
        self._children: list[dict[int, int]] = [{}]
        self._term_at: dict[int, int] = {}
        self._most_edits_below = [max(self._tolerances, default=0)]
        for term_id, term in enumerate(terms):
            node = 0
            for code_point in map(ord, term):
                node = self._children[node].setdefault(code_point, len(self._children))
                if node == len(self._children):
                    self._children.append({})
                    self._most_edits_below.append(0)
                self._most_edits_below[node] = max(
                    self._most_edits_below[node], self._tolerances[term_id]
                )
            self._term_at[node] = term_id

    @property
    def most_edits(self) -> int:
        """The largest edit distance allowed for any term."""
        return self._most_edits_below[0]

    def nearest(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's first closest term within tolerance (its index, or ``NO_TERM``) and the edit distance."""
        max_edits = self.most_edits
        code_points, offsets = to_code_points(words)
        code_points = np.append(code_points, np.uint32(0))
        lengths = np.diff(offsets)
        term_ids = np.full(len(words), NO_TERM)
        edits = np.full(len(words), max_edits + 1)
        # At depth d, row j of the states is the distance to the word's first d + diagonals[j] characters.
        diagonals = np.arange(-max_edits, max_edits + 1)[:, None]
        initial_states = (
            np.where(diagonals < 0, max_edits + 1, diagonals)
            .astype(np.int8)
            .repeat(len(words), axis=1)
        )
        stack = [(0, 0, np.arange(len(words)), initial_states)]
        while stack:
            node, depth, active, states = stack.pop()
            if (term_id := self._term_at.get(node)) is not None:
                distances = np.where(
                    depth + diagonals == lengths[active], states, max_edits + 1
                ).min(axis=0)
                is_better = (distances < edits[active]) | (
                    (distances == edits[active]) & (term_id < term_ids[active])
                )
                is_match = is_better & (distances <= self._tolerances[term_id])
                term_ids[active[is_match]], edits[active[is_match]] = (
                    term_id,
                    distances[is_match],
                )
            next_chars = code_points.take(
                offsets[active] + (depth + diagonals), mode="clip"
            )
            for code_point, child in self._children[node].items():
                next_states = _advance_states(states, next_chars != code_point)
                candidates = np.flatnonzero(
                    next_states.min(axis=0) <= self._most_edits_below[child]
                )
                if len(candidates):
                    stack.append(
                        (
                            child,
                            depth + 1,
                            active[candidates],
                            next_states.take(candidates, axis=1),
                        )
                    )
        return term_ids, edits


def _advance_states(states: np.ndarray, mismatches: np.ndarray) -> np.ndarray:
    """Advance the automata by one term character, taking the cheapest of match/substitution, deletion and insertion."""
    next_states = states + mismatches
    np.minimum(next_states[:-1], states[1:] + 1, out=next_states[:-1])
    for row in range(1, len(next_states)):
        np.minimum(next_states[row], next_states[row - 1] + 1, out=next_states[row])
    return next_states
