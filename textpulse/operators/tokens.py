"""Tokenization to one row per token, and lookup joins against lexicons and phrase lists.

A *document* is a row with a ``body``. Its other columns, the *keys*, must uniquely identify it.
Tokenization, lookup and filtering run in one codegen loop, so unmatched tokens are never materialized.
Downstream steps group by the keys, which needs no shuffle if the documents are already partitioned by them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat_ws,
    expr,
    lit,
    posexplode_outer,
    sort_array,
    split,
    when,
)

from textpulse.functions import text
from textpulse.operators.joins import LookupTable
from textpulse.operators.latest import get_latest_crawls

MAX_PHRASE_TOKENS = 3


def documents(posts: DataFrame, *keys: Column | str) -> DataFrame:
    """Select the given key columns and the ``body`` of each post."""
    return posts.select(*keys, text.body().alias("body"))


def post_documents(crawls: DataFrame) -> DataFrame:
    """Return the ``id`` and ``body`` of the latest version of each post."""
    return documents(get_latest_crawls(crawls), "id")


def get_key_columns(docs: DataFrame) -> list[str]:
    """Return the names of the columns that identify a document."""
    return [name for name in docs.columns if name != "body"]


def tokenize_documents(
    docs: DataFrame, context_size: int = MAX_PHRASE_TOKENS - 1
) -> DataFrame:
    """Explode each document's plain text into one row per token.

    Each row has the keys, the document's sentence count (``sentences``), a 1-based ``sentence_no`` and the
    columns from ``explode_words``. A document without tokens keeps one row with null token columns.
    """
    keys = [f"`{name}`" for name in get_key_columns(docs)]
    sentences = (
        docs.withColumn("pieces", text.sentences(text.plain("body")))
        .selectExpr(*keys, "coalesce(array_size(pieces), 0) AS sentences", "pieces")
        .selectExpr(*keys, "sentences", "posexplode_outer(pieces) AS (index, piece)")
        .withColumn("words", text.tokens("piece"))
        .selectExpr(*keys, "sentences", "index + 1 AS sentence_no", "words")
    )
    return explode_words(sentences, context_size)


def is_first_token() -> Column:
    """Flag exactly one token row per document. Include it in filters to retain documents with no matches."""
    return expr("token_no IS NULL OR (token_no = 1 AND sentence_no = 1)")


def explode_words(sentences: DataFrame, context_size: int) -> DataFrame:
    """Explode ``words`` into a 1-based ``token_no``, the ``word``, the sentence ``length`` and context words.

    Only ``context_size`` words on each side are kept for ``word_at``, so row size is independent of sentence length.
    """
    offsets = [offset for offset in range(-context_size, context_size + 1) if offset]
    return sentences.select(
        "*", posexplode_outer("words").alias("index", "word")
    ).selectExpr(
        *[f"`{name}`" for name in sentences.columns if name != "words"],
        "index + 1 AS token_no",
        "word",
        "array_size(words) AS length",
        *[
            f"get(words, index + {offset}) AS {_word_column(offset)}"
            for offset in offsets
        ],
    )


def word_at(offset: int) -> Column:
    """Return the token at ``offset`` from the current one, or null if that is outside the sentence."""
    return col(_word_column(offset))


def _word_column(offset: int) -> str:
    return (
        f"word_{'after' if offset > 0 else 'before'}_{abs(offset)}"
        if offset
        else "word"
    )


def sentence_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by sentence and ordered by token position, with longer matches first."""
    return Window.partitionBy(*keys, "sentence_no").orderBy("token_no", "match_no")


class Lexicon:
    """Looks up tokens in a table of ``term``, ``negator``, ``valence`` and any additional valence columns."""

    def __init__(self, terms: DataFrame):
        self._valences = LookupTable(
            terms.drop("negator").withColumnRenamed("term", "word"), "word"
        )
        negators = terms.filter("negator").select(
            col("term").alias("previous"), "negator"
        )
        self._negators = LookupTable(negators, "previous")

    def annotate(self, tokens: DataFrame) -> DataFrame:
        """Add the valence columns (null for out-of-vocabulary words) and a ``negated`` flag for matched words."""
        with_valences = self._valences.join(tokens).withColumn(
            "previous", when(col("valence").isNotNull(), word_at(-1))
        )
        return self._negators.join(with_valences).withColumn(
            "negated", col("negator").isNotNull()
        )


class PhraseMatcher:
    """Matches n-grams of up to ``max_tokens`` tokens against a table with a unique ``phrase`` column."""

    def __init__(self, phrases: DataFrame, max_tokens: int = MAX_PHRASE_TOKENS):
        phrase_tokens = split("phrase", " ")
        eligible_phrases = phrases.filter(F.size(phrase_tokens) <= max_tokens)
        sizes = sort_array(collect_set(F.size(phrase_tokens)), asc=False).alias("sizes")
        self._longest = max_tokens
        self._starts = LookupTable(
            eligible_phrases.groupBy(phrase_tokens[0].alias("word")).agg(sizes), "word"
        )
        self._phrases = LookupTable(eligible_phrases, "phrase")

    def annotate(self, tokens: DataFrame, how: str = "left") -> DataFrame:
        """Add ``size``, ``phrase`` and the phrase table's other columns, which are null where nothing matches.

        Only the lengths of phrases that start with the current word are tried. Each candidate produces a row
        with a 0-based ``match_no``. With ``how="inner"``, only matches are returned.
        """
        size = col("size")
        ngram = concat_ws(
            " ",
            "word",
            *[
                when(size > offset, word_at(offset))
                for offset in range(1, self._longest)
            ],
        )
        fits_in_sentence = col("token_no") + size - 1 <= col("length")
        candidates = (
            self._starts.join(tokens, how)
            .select(
                *tokens.columns, posexplode_outer("sizes").alias("match_no", "size")
            )
            .withColumns(
                {
                    "match_no": coalesce("match_no", lit(0)),
                    "phrase": when(fits_in_sentence, ngram),
                }
            )
        )
        return self._phrases.join(candidates, how)


def is_outermost(is_match: Column, keys: Sequence[str]) -> Column:
    """Flag matches that are not contained in a longer match. Partially overlapping matches both qualify."""
    end = when(is_match, col("token_no") + col("size"))
    max_previous_end = F.max(end).over(
        sentence_window(keys).rowsBetween(Window.unboundedPreceding, -1)
    )
    return end > coalesce(max_previous_end, lit(0))
