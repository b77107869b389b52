"""Single-pass, multi-pattern string matching (Aho and Corasick, 1975)."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable

ROOT = 0


class Automaton:
    """Aho-Corasick automaton with integer states starting at ``ROOT``.

    ``pattern[state]`` is the pattern that ends exactly at that state, or an empty string. ``output_link[state]`` is
    the state of the next shorter pattern that ends at the same position, or ``ROOT``.
    """

    def __init__(self, patterns: Iterable[str]):
        self._edges: list[dict[str, int]] = [{}]
        self.pattern = [""]
        for pattern in patterns:
            state = ROOT
            for character in pattern:
                state = self._edges[state].setdefault(character, len(self._edges))
                if state == len(self._edges):
                    self._edges.append({})
                    self.pattern.append("")
            self.pattern[state] = pattern

        self._failure_link = [ROOT] * len(self._edges)
        self.output_link = [ROOT] * len(self._edges)
        queue = deque(self._edges[ROOT].values())
        while queue:
            state = queue.popleft()
            for character, child in self._edges[state].items():
                suffix = self._failure_link[child] = self.step(
                    self._failure_link[state], character
                )
                self.output_link[child] = (
                    suffix if self.pattern[suffix] else self.output_link[suffix]
                )
                queue.append(child)

    def step(self, state: int, character: str) -> int:
        """Return the next state after consuming ``character``."""
        while state != ROOT and character not in self._edges[state]:
            state = self._failure_link[state]
        return self._edges[state].get(character, ROOT)
