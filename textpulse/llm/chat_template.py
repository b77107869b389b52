"""Chat template for rendering conversation turns as a single string and parsing them back."""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property


@dataclass(frozen=True)
class Template:
    """Renders each turn as ``opening``, the role, ``separator``, the text and ``closing``.

    The three markers and the ``reserved`` strings are control strings. To prevent turn injection, control strings in
    a role or text are escaped with a backslash after their first character, and existing backslashes are doubled.
    """

    opening: str = "<s>"
    separator: str = "<|text|>"
    closing: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]")

    def __post_init__(self):
        controls = self.markers + self.reserved
        first_chars = {control[:1] for control in controls}
        if len(set(self.markers)) < 3 or any(
            len(c) < 2 or "\\" in c or first_chars & set(c[1:]) for c in controls
        ):
            raise ValueError(
                "Control strings must differ, hold no backslash, and begin with a sign that none repeats."
            )

    @property
    def markers(self) -> tuple[str, ...]:
        """The control strings that delimit turns."""
        return self.opening, self.separator, self.closing

    def render(
        self, turns: Iterable[tuple[str, str]]
    ) -> tuple[str, list[tuple[int, int]]]:
        """Render ``(role, text)`` turns, returning the string and the span of each turn's text in code points."""
        parts, spans, offset = [], [], 0
        for role, text in turns:
            header = self.opening + self.escape(role) + self.separator
            body = self.escape(text)
            spans.append((offset + len(header), offset + len(header) + len(body)))
            parts.append(header + body + self.closing)
            offset += len(parts[-1])
        return "".join(parts), spans

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse a string produced by ``render`` back into ``(role, text)`` turns."""
        turns = (
            turn.removeprefix(self.opening).split(self.separator)
            for turn in formatted.split(self.closing)[:-1]
        )
        return [(self.unescape(role), self.unescape(text)) for role, text in turns]

    def escape(self, text: str) -> str:
        """Escape all control strings and backslashes in ``text``."""
        return self._controls.sub(
            lambda match: f"{match[0][0]}\\{match[0][1:]}", text.replace("\\", "\\\\")
        )

    @staticmethod
    def unescape(text: str) -> str:
        """Restore the original text. Inverse of ``escape``."""
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    @cached_property
    def _controls(self) -> re.Pattern:
        return re.compile("|".join(map(re.escape, self.markers + self.reserved)))
