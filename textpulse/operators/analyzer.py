"""Lexicon-based text analysis: post-level and entity-level sentiment."""

from __future__ import annotations

from typing import Protocol, TypeVar

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    count,
    lit,
    row_number,
    sort_array,
    struct,
    transform,
    when,
)

from textpulse.functions import arrays, entities, sentiment
from textpulse.functions.entities import LINK_KEYS
from textpulse.operators.joins import LookupTable
from textpulse.operators.tokens import (
    MAX_PHRASE_TOKENS,
    Lexicon,
    PhraseMatcher,
    sentence_window,
    is_outermost,
    get_key_columns,
    is_first_token,
    tokenize_documents,
    word_at,
)

WordList = TypeVar("WordList", Lexicon, PhraseMatcher)


class Enricher(Protocol):
    """Interface used by the enrichment jobs, for both lexicon-based and model-based analyzers."""

    def enrich(self, docs: DataFrame) -> DataFrame:
        """Return the key columns, ``score``, ``magnitude`` and ``entity`` for each document."""


class Analyzer:
    """Analyzes documents, which are rows with a ``body`` and unique key columns. Key columns are preserved.

    Each method scans the text once. Pass only the lookup tables you need: ``lexicon`` for sentiment,
    ``aliases`` for entities, and ``catalog`` for entity kinds and links.
    """

    def __init__(
        self,
        lexicon: DataFrame | None = None,
        aliases: DataFrame | None = None,
        catalog: DataFrame | None = None,
    ):
        self._lexicon = (
            None
            if lexicon is None
            else Lexicon(lexicon.select("term", "valence", "negator"))
        )
        self._aliases = (
            None
            if aliases is None
            else PhraseMatcher(aliases.select("phrase", "entity_name"))
        )
        self._catalog = None if catalog is None else _build_catalog_lookup(catalog)

    def enrich(self, docs: DataFrame) -> DataFrame:
        """Return each document's ``score``, ``magnitude`` and ``entity`` array (empty without aliases)."""
        keys = get_key_columns(docs)
        if self._aliases is None:
            return self.tally(docs).select(
                *keys, *sentiment.measures(), entities.empty_entities().alias("entity")
            )
        # Structs sort field by field, so entities are ordered by mention count descending, then by name.
        entity_stats = struct(
            -col("mentions"),
            "entity_name",
            "mentions",
            "entity_net",
            "entity_gross",
            *LINK_KEYS,
        )
        posts = (
            self._describe(self._by_entity(docs))
            .groupBy(*keys, "sentences")
            .agg(
                F.sum("net").alias("net"),
                F.sum("gross").alias("gross"),
                F.sum("mentions").alias("all_mentions"),
                sort_array(collect_list(when(col("mentions") > 0, entity_stats))).alias(
                    "tallies"
                ),
            )
        )
        entity = transform(
            "tallies", lambda stats: _build_entity_struct(stats, col("all_mentions"))
        )
        return posts.select(*keys, *sentiment.measures(), entity.alias("entity"))

    def tally(self, docs: DataFrame) -> DataFrame:
        """Return each document's ``sentences`` count and its signed (``net``) and absolute (``gross``) score sums."""
        sentence_scores = self._by_sentence(docs, also=is_first_token())
        return sentence_scores.groupBy(*get_key_columns(docs), "sentences").agg(
            *_signed_and_absolute_sums(col("value"))
        )

    def sentences(self, docs: DataFrame) -> DataFrame:
        """Return one row per sentence with ``sentence_no``, the ``tokens`` count and the sentiment ``value``."""
        return self._by_sentence(docs, also=col("token_no") == 1).drop("sentences")

    def opinions(self, docs: DataFrame) -> DataFrame:
        """Return ``sentence_no``, ``term`` and the ``negated`` flag for each token with nonzero valence."""
        opinion_tokens = self._valued(tokenize_documents(docs)).filter(_has_valence())
        return opinion_tokens.select(
            *get_key_columns(docs), "sentence_no", col("word").alias("term"), "negated"
        )

    def mentions(self, docs: DataFrame, context: int = 0) -> DataFrame:
        """Return each mention's ``sentence_no``, starting ``token_no``, ``phrase``, ``entity_name`` and ``kind``.

        If ``context`` is set, ``near`` holds that many words on each side, null-padded at sentence boundaries.
        """
        keys = get_key_columns(docs)
        max_offset = MAX_PHRASE_TOKENS - 1 + context
        matches = _require_word_list(self._aliases, "aliases").annotate(
            tokenize_documents(docs, max_offset), "inner"
        )
        columns = [*keys, "sentence_no", "token_no", "phrase", "entity_name", "kind"]
        if context:
            lookbehind, lookahead = (
                array(*map(word_at, offsets))
                for offsets in (range(-context, 0), range(max_offset + 1))
            )
            columns.append(
                concat(lookbehind, F.slice(lookahead, col("size") + 1, context)).alias(
                    "near"
                )
            )
        outermost = matches.withColumn(
            "outermost", is_outermost(lit(True), keys)
        ).filter("outermost")
        return self._describe(outermost).select(*columns)

    def entity_tallies(self, docs: DataFrame) -> DataFrame:
        """Return the ``mentions`` count and ``net`` and ``gross`` sentiment per document and ``entity_name``.

        Every document has at least one row, and may include one with a null name and zero mentions.
        """
        entity_sums = [col(f"entity_{name}").alias(name) for name in ("net", "gross")]
        return self._by_entity(docs).select(
            *get_key_columns(docs), "entity_name", "mentions", *entity_sums
        )

    def evidence(self, docs: DataFrame) -> DataFrame:
        """Return tokens that have nonzero ``valence``, start an ``entity_name`` mention or start a document.

        Every row includes its sentence's ``value``, and ``leads`` flags the first row of each sentence.
        """
        keys = get_key_columns(docs)
        has_entity = col("entity_name").isNotNull()
        is_first_match = col("match_no") == 0
        tokens = _require_word_list(self._aliases, "aliases").annotate(
            self._valued(tokenize_documents(docs))
        )
        full_window = sentence_window(keys).rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        total_valence = F.sum(
            when(is_first_match, sentiment.apply_negation("valence"))
        ).over(full_window)
        return tokens.filter(
            has_entity | (is_first_match & (_has_valence() | is_first_token()))
        ).withColumns(
            {
                "entity_name": when(is_outermost(has_entity, keys), col("entity_name")),
                "value": sentiment.sentence_score(total_valence),
                "leads": row_number().over(sentence_window(keys)) == 1,
            }
        )

    def _valued(self, tokens: DataFrame) -> DataFrame:
        return _require_word_list(self._lexicon, "lexicon").annotate(tokens)

    def _by_sentence(self, docs: DataFrame, also: Column) -> DataFrame:
        """Compute ``value`` for each sentence with a token that has nonzero valence or satisfies ``also``."""
        tokens = self._valued(tokenize_documents(docs)).filter(_has_valence() | also)
        value = sentiment.sentence_score(
            F.sum(sentiment.apply_negation("valence"))
        ).alias("value")
        return tokens.groupBy(*get_key_columns(docs), "sentences", "sentence_no").agg(
            F.max("length").alias("tokens"), value
        )

    def _by_entity(self, docs: DataFrame) -> DataFrame:
        """Aggregate by document and entity. ``net`` and ``gross`` are partial sums of the document totals."""
        value = col("value")
        return (
            self.evidence(docs)
            .groupBy(*get_key_columns(docs), "sentences", "entity_name")
            .agg(
                count("entity_name").alias("mentions"),
                *_signed_and_absolute_sums(value, prefix="entity_"),
                *_signed_and_absolute_sums(when(col("leads"), value).otherwise(0)),
            )
        )

    def _describe(self, df: DataFrame) -> DataFrame:
        """Add ``kind`` and the link columns for ``entity_name``, with nulls where the catalog has no value."""
        if self._catalog is None:
            return df.withColumns(
                dict.fromkeys(["kind", *LINK_KEYS], lit(None).cast("string"))
            )
        return self._catalog.join(df)


def _require_word_list(word_list: WordList | None, name: str) -> WordList:
    if word_list is None:
        raise ValueError(f"This analysis needs an analyzer with {name}.")
    return word_list


def _has_valence() -> Column:
    return col("valence") != 0


def _signed_and_absolute_sums(value: Column, prefix: str = "") -> list[Column]:
    return [
        F.sum(value).alias(f"{prefix}net"),
        F.sum(F.abs(value)).alias(f"{prefix}gross"),
    ]


def _build_entity_struct(stats: Column, total_mentions: Column) -> Column:
    return arrays.struct(
        name=stats["entity_name"],
        salience=stats["mentions"] / total_mentions,
        magnitude=sentiment.magnitude(stats["entity_gross"]),
        score=sentiment.score(stats["entity_net"], stats["mentions"]),
        **{link: stats[link] for link in LINK_KEYS},
    )


def _build_catalog_lookup(catalog: DataFrame) -> LookupTable:
    links = [
        link.alias(name)
        for name, link in entities.extract_entity_links(col("metadata")).items()
    ]
    return LookupTable(catalog.select("entity_name", "kind", *links), "entity_name")
