"""Text normalisation, sentence splitting and tokenisation for posts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    contains,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    sha2,
    unhex,
    when,
)

TITLE_SEPARATOR = "\n\n"
URL_PATTERN = r"https?://[^ \t\r\n]+"
# A sentence runs from its first token to the next full stop, exclamation mark, question mark or line end.
SENTENCE_PATTERN = r"[\p{L}\p{N}][^.!?\n]*"
TOKEN_PATTERN = r"[\p{L}\p{N}]+(?:'\p{L}+)?"


def body(title: Column | str = "title", selftext: Column | str = "selftext") -> Column:
    """Build the text to analyse by joining title and selftext with a blank line. Nulls are treated as empty."""
    return concat(
        coalesce(title, lit("")), lit(TITLE_SEPARATOR), coalesce(selftext, lit(""))
    )


def digest(text: Column | str) -> Column:
    """Return the SHA-256 digest, so texts can be compared without shuffling their full content."""
    return unhex(sha2(text, 256))


def plain(text: Column | str) -> Column:
    """Lowercase the text and strip URLs."""
    lowered = lower(text)
    # Most texts contain no URL, and a substring check is much faster than the regex.
    return when(
        contains(text, lit("://")), regexp_replace(lowered, URL_PATTERN, "")
    ).otherwise(lowered)


def sentences(text: Column | str) -> Column:
    """Split text into sentences that contain at least one token."""
    return regexp_extract_all(text, lit(SENTENCE_PATTERN), 0)


def tokens(text: Column | str) -> Column:
    """Split text into word and number tokens."""
    return regexp_extract_all(text, lit(TOKEN_PATTERN), 0)
