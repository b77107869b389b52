"""Fuzzy matching of lexicon terms in text, with each mention weighted by its surrounding context."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from textpulse.llm.batches import unpack_bytes, pack_bytes
from textpulse.llm.levenshtein import NO_TERM, Trie
from textpulse.llm.words import TokenizedTexts

QUOTE_CHARS = "\"'`‘’‚“”„«»"
# Characters that replace letters in obfuscated words. Other ASCII punctuation, except quotes, delimits words.
MASK_CHARS = "*@$!"
# Reported-speech markers and second-person words in English, German, French and Spanish.
REPORTING_WORDS = (
    *"said says wrote writes called calls calling quoted quotes word words term slur".split(),
    *"sagte schrieb nannte wort begriff".split(),
    *"dit écrit traité mot terme".split(),
    *"dijo escribió llamó palabra término".split(),
)
SECOND_PERSON_WORDS = (
    *"you your you're yourself".split(),
    *"du dich dir dein".split(),
    *"tu toi vous".split(),
    *"tú eres usted".split(),
)


@dataclass(frozen=True)
class ContextWeights:
    """Multipliers applied to a mention's weight, based on the ``window`` words on either side.

    ``quoted`` applies inside quotation marks that open and close within the window, and ``reported`` applies after
    a reported-speech marker. If neither applies, ``addressed`` applies near a second-person word.
    """

    window: int = 6
    quoted: float = 0.1
    reported: float = 0.3
    addressed: float = 1.5
    reporting_words: tuple[str, ...] = REPORTING_WORDS
    addressing_words: tuple[str, ...] = SECOND_PERSON_WORDS

    def factors(
        self,
        words: TokenizedTexts,
        normalized_vocab: pa.Array,
        positions: np.ndarray,
        text_indices: np.ndarray,
    ) -> np.ndarray:
        """Return the multiplier for each mention, given its position in ``words`` and the index of its text."""
        distances = np.arange(-self.window, self.window + 1)
        windows = positions[:, None] + distances
        in_text = (words.offsets[text_indices, None] <= windows) & (
            windows < words.offsets[text_indices + 1, None]
        )
        codes = words.codes.take(windows, mode="clip").ravel()

        def to_mask(flags: pa.Array) -> np.ndarray:
            return flags.to_numpy(zero_copy_only=False).reshape(windows.shape) & in_text

        def find_last_offset(mask: np.ndarray) -> np.ndarray:
            return np.where(mask, distances, -self.window - 1).max(axis=1)

        tokens = pc.utf8_trim(words.vocabulary.take(codes), MASK_CHARS)
        normalized = normalized_vocab.take(codes)
        opens_quote = to_mask(
            pc.match_substring_regex(tokens, f"^([{QUOTE_CHARS}].|«$)")
        )
        closes_quote = to_mask(
            pc.match_substring_regex(tokens, f"[{QUOTE_CHARS}]$")
        ) & ~to_mask(pc.equal(tokens, "«"))
        has_open_quote = find_last_offset(
            opens_quote & (distances <= 0)
        ) > find_last_offset(closes_quote & (distances < 0))
        quoted = has_open_quote & (closes_quote & (distances >= 0)).any(axis=1)
        reported = (
            to_mask(pc.is_in(normalized, pa.array(self.reporting_words, pa.string())))
            & (distances < 0)
        ).any(axis=1)
        addressed = to_mask(
            pc.is_in(normalized, pa.array(self.addressing_words, pa.string()))
        ).any(axis=1)
        return (
            self.quoted**quoted
            * self.reported**reported
            * self.addressed ** (addressed & ~quoted & ~reported)
        )


@dataclass(frozen=True)
class Mentions:
    """The text index, term, edit distance and context multiplier of each mention, plus the word count of each text."""

    texts: np.ndarray
    terms: np.ndarray
    edits: np.ndarray
    factors: np.ndarray
    n_words: np.ndarray

    @classmethod
    def find(cls, texts: pa.Array, lexicon: Trie, context: ContextWeights) -> Mentions:
        """Find mentions of lexicon terms, looking up each distinct word only once."""
        words, normalized_vocab = split_at_punctuation(texts)
        encoded = normalized_vocab.dictionary_encode()
        terms, edits = (
            values[encoded.indices.to_numpy()]
            for values in lexicon.nearest(encoded.dictionary)
        )
        positions = np.flatnonzero((terms != NO_TERM)[words.codes])
        text_indices = words.offsets.searchsorted(positions, "right") - 1
        codes = words.codes[positions]
        return cls(
            text_indices,
            terms[codes],
            edits[codes],
            context.factors(words, normalized_vocab, positions, text_indices),
            words.lengths,
        )


def split_at_punctuation(texts: pa.Array) -> tuple[TokenizedTexts, pa.Array]:
    """Return the tokens with quotes preserved, and their vocabulary lowercased and trimmed of punctuation."""
    delimiters = "".join(
        char for char in string.punctuation if char not in QUOTE_CHARS + MASK_CHARS
    )
    translation_table = bytes.maketrans(
        (string.ascii_uppercase + delimiters).encode(),
        (string.ascii_lowercase + " " * len(delimiters)).encode(),
    )
    data, offsets = pack_bytes(texts)
    translated = unpack_bytes(
        np.frombuffer(data.tobytes().translate(translation_table), np.uint8), offsets
    )
    words = TokenizedTexts.of(translated.view(pa.large_string()))
    return words, pc.utf8_trim(
        pc.utf8_lower(words.vocabulary), QUOTE_CHARS + MASK_CHARS + "¡¿…"
    )
