"""Optimal subword segmentation using a single-pass Viterbi search driven by an Aho-Corasick automaton.

For a unigram model, a path's score is the sum of its pieces' log probabilities. A BPE model's scores only rank its
merges. Its encoding is the unique path where every adjacent pair of pieces would remain separate under BPE (Berglund
and van der Merwe, 2023), so a transition scores 0 if that holds and negative infinity otherwise. In both cases the
search reproduces the model's own encoding.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import pairwise

from textpulse.llm.aho_corasick import ROOT, Automaton
from textpulse.llm.piece_model import PieceModel

NEG_INF = -math.inf
# An out-of-vocabulary character scores this much lower than the rarest piece.
UNKNOWN_PENALTY = 10.0
# The transition score cache is cleared when it reaches this many entries.
MEMO_STEPS = 300_000


class Viterbi:
    """Searches the lattice of a model's pieces. Out-of-vocabulary characters are emitted unchanged."""

    def __init__(self, model: PieceModel):
        self._scores = model.scores
        self._merges = model.merges
        self._unknown_score = (
            0.0 if model.merges else min(model.scores.values()) - UNKNOWN_PENALTY
        )
        self._automaton = Automaton(model.scores)
        self._steps: dict[tuple[str, str], float] = {}
        self._histories: dict[str, list[tuple[str, str, float]]] = {}

    def best_paths(self, texts: Iterable[str]) -> Iterator[list[str]]:
        """Yield each text's best segmentation, following output links to find all pieces ending at each position.

        The lattice is reused for the prefix shared with the previous text, so sorted input is fastest.
        """
        step = self._automaton.step
        pattern = self._automaton.pattern
        output_link = self._automaton.output_link
        transition_cache = self._steps
        vocabulary = self._scores
        # One entry per position: (best score, last piece on that path, automaton state, character).
        lattice = [(0.0, "", ROOT, "")]
        for text in texts:
            prefix_len = 0
            max_prefix_len = min(len(text), len(lattice) - 1)
            while (
                prefix_len < max_prefix_len
                and lattice[prefix_len + 1][3] == text[prefix_len]
            ):
                prefix_len += 1
            del lattice[prefix_len + 1 :]
            state = lattice[-1][2]
            for char in text[prefix_len:]:
                best_score = (
                    NEG_INF
                    if char in vocabulary
                    else lattice[-1][0] + self._unknown_score
                )
                best_piece = char
                state = step(state, char)
                match = state if pattern[state] else output_link[state]
                # Stop early at 0, the maximum possible path score.
                while match != ROOT and best_score < 0:
                    piece = pattern[match]
                    score, prev_piece, _, _ = lattice[-len(piece)]
                    cached_score = transition_cache.get((prev_piece, piece))
                    score += (
                        self._step_score(prev_piece, piece)
                        if cached_score is None
                        else cached_score
                    )
                    if score > best_score:
                        best_score, best_piece = score, piece
                    match = output_link[match]
                lattice.append((best_score, best_piece, state, char))
            path, end = [], len(text)
            while end:
                path.append(lattice[end][1])
                end -= len(path[-1])
            yield path[::-1]

    def _step_score(self, prev_piece: str, piece: str) -> float:
        if not self._merges:
            return self._scores[piece]
        if len(self._steps) >= MEMO_STEPS:
            self._steps.clear()
        score = self._steps[prev_piece, piece] = (
            0.0 if self._stay_apart(prev_piece, piece) else NEG_INF
        )
        return score

    def _stay_apart(self, left: str, right: str) -> bool:
        """Return whether BPE builds both pieces without merging across their boundary. The leftmost merge wins ties."""
        left_history = iter(self._history(left))
        right_history = iter(self._history(right))
        (_, left_end, left_score), (right_start, _, right_score) = next(
            left_history
        ), next(right_history)
        while True:
            boundary_score = (
                self._scores.get(left_end + right_start, NEG_INF) if left else NEG_INF
            )
            if left_score < boundary_score >= right_score:
                return False
            if left_score == right_score == NEG_INF:
                return right_start == right
            if left_score >= right_score:
                _, left_end, left_score = next(left_history)
            else:
                right_start, _, right_score = next(right_history)

    def _history(self, piece: str) -> list[tuple[str, str, float]]:
        """Return (first symbol, last symbol, next merge score) for each step of merging a piece's characters."""
        if piece not in self._histories:
            symbols, history = list(piece) or [""], []
            while True:
                scores = [
                    self._scores.get(left + right, NEG_INF)
                    for left, right in pairwise(symbols)
                ]
                best_score = max(scores, default=NEG_INF)
                history.append((symbols[0], symbols[-1], best_score))
                if best_score == NEG_INF:
                    break
                merge_index = scores.index(best_score)
                symbols[merge_index] += symbols.pop(merge_index + 1)
            self._histories[piece] = history
        return self._histories[piece]
