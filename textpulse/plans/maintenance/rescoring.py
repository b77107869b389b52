"""Refresh results after a post's text or the lexicon has changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    count,
    current_timestamp,
    greatest,
    lit,
    max_by,
    struct,
    timestamp_seconds,
    to_json,
    unix_seconds,
    when,
)

from textpulse import schemas
from textpulse.functions import arrays, sentiment, text
from textpulse.operators.analyzer import Analyzer
from textpulse.operators.joins import prefilter_by_keys, salted_join
from textpulse.operators.latest import get_latest_crawls, get_latest_results
from textpulse.operators.staging import stage, stage_with_metrics
from textpulse.operators.tokens import (
    Lexicon,
    documents,
    is_first_token,
    post_documents,
    tokenize_documents,
)
from textpulse.sources.dataset import Dataset
from textpulse.sources.results import ResultTable
from textpulse.sources.tables import Table

CHANGED_RESULT_SCHEMA = schemas.record(
    id=schemas.STRING,
    old_score=schemas.DOUBLE,
    old_magnitude=schemas.DOUBLE,
    score=schemas.DOUBLE,
    magnitude=schemas.DOUBLE,
)


def find_stale_results(posts: DataFrame, results: DataFrame) -> DataFrame:
    """Return ``(id, old_score)`` for posts whose current text differs from the latest crawl at scoring time.

    Compares SHA-256 digests to avoid shuffling the full text.
    """
    digest = text.digest(to_json(struct("title", "selftext")))
    crawls_df = posts.groupBy("id", "retrieved_on").agg(
        any_value(digest).alias("digest")
    )
    scored_df = get_latest_results(results).select(
        "id", col("score").alias("old_score"), "loaded_at"
    )
    prior_crawl_time = when(
        col("retrieved_on") <= unix_seconds("loaded_at"), col("retrieved_on")
    )
    is_edited = max_by("digest", "retrieved_on") != max_by("digest", prior_crawl_time)
    crawls_by_post = salted_join(crawls_df, scored_df, "id", "retrieved_on").groupBy(
        "id"
    )
    return (
        crawls_by_post.agg(
            F.max("old_score").alias("old_score"), is_edited.alias("edited")
        )
        .filter("edited")
        .drop("edited")
    )


def refresh_stale_results(
    posts: DataFrame, analyzer: Analyzer, target: str
) -> DataFrame:
    """Rescore edited posts and upsert one row per post into ``target``. Returns the new rows with ``old_score``."""
    table = ResultTable(posts.sparkSession, target)
    stale_df = stage(find_stale_results(posts, table.read()))
    edited_posts_df = get_latest_crawls(prefilter_by_keys(posts, stale_df, "id")).join(
        stale_df, "id"
    )
    # Guard against clock skew: a result's timestamp must not precede its source crawl.
    loaded_at = greatest(current_timestamp(), timestamp_seconds("retrieved_on")).alias(
        "loaded_at"
    )
    rescored_df, metrics = stage_with_metrics(
        analyzer.enrich(documents(edited_posts_df, "id", "old_score", loaded_at)),
        posts=count("*"),
    )
    if metrics["posts"]:
        table.upsert(rescored_df)
    return rescored_df


def revise_lexicon(lexicon: DataFrame, edits: DataFrame) -> DataFrame:
    """Merge edited valences into the lexicon. ``negator`` is false for new terms and unchanged for existing ones."""
    return lexicon.join(
        edits.withColumnRenamed("valence", "edited"), "term", "full"
    ).select(
        "term",
        coalesce("edited", "valence").alias("valence"),
        coalesce("negator", lit(False)).alias("negator"),
    )


def diff_lexicon_scores(
    posts: DataFrame, lexicon: DataFrame, revised_lexicon: DataFrame
) -> DataFrame:
    """Return the old and new sentiment of posts that score differently under the revised lexicon.

    Each text is tokenized once and scored with both lexicons.
    """
    combined_lexicon = Lexicon(
        revised_lexicon.join(
            lexicon.select("term", col("valence").alias("old_valence")), "term", "left"
        )
    )
    tokens_df = combined_lexicon.annotate(tokenize_documents(post_documents(posts)))

    def score_sentence(valence_col: str) -> Column:
        return sentiment.sentence_score(F.sum(sentiment.apply_negation(valence_col)))

    def sum_scores(score_col: str) -> Column:
        return arrays.struct(net=F.sum(score_col), gross=F.sum(F.abs(score_col))).alias(
            score_col
        )

    return (
        tokens_df.filter(col("valence").isNotNull() | is_first_token())
        .groupBy("id", "sentences", "sentence_no")
        .agg(
            score_sentence("old_valence").alias("old"),
            score_sentence("valence").alias("new"),
        )
        .groupBy("id", "sentences")
        .agg(sum_scores("old"), sum_scores("new"))
        .filter(col("old") != col("new"))
        .select(
            "id",
            sentiment.score("old.net").alias("old_score"),
            sentiment.magnitude("old.gross").alias("old_magnitude"),
            sentiment.score("new.net").alias("score"),
            sentiment.magnitude("new.gross").alias("magnitude"),
        )
    )


def apply_lexicon_edits(
    posts: DataFrame,
    lexicon: DataFrame,
    edits: DataFrame,
    revised_path: str,
    changes_path: str,
) -> DataFrame:
    """Write the revised lexicon and a table of changed results, one row per id. Returns the changed results."""
    spark = posts.sparkSession
    revised_table = Table(spark, revised_path, schemas.LEXICON)
    changes_table = Table(spark, changes_path, CHANGED_RESULT_SCHEMA)
    revised_table.replace(revise_lexicon(lexicon, edits))
    changes_table.replace(diff_lexicon_scores(posts, lexicon, revised_table.read()))
    return changes_table.read()


def rescore_edited_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore posts that were edited after scoring, updating a copy of the results, and report the changes.

    Returns one row per rescored post: its ``old_score``, and the ``score`` and ``magnitude`` of its current
    text.
    """
    data = Dataset(spark, data_dir)
    rescored_df = refresh_stale_results(
        data["posts"], Analyzer(data["lexicon"]), data.copy_of_results()
    )
    return rescored_df.select("id", "old_score", "score", "magnitude")


def rescore_after_lexicon_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the pending lexicon edits and output only the posts whose sentiment changes.

    Returns the table of changes, one row per post: ``old_score`` and ``old_magnitude`` under the current lexicon,
    and ``score`` and ``magnitude`` under the revised one.
    """
    data = Dataset(spark, data_dir)
    return apply_lexicon_edits(
        data["posts"],
        data["lexicon"],
        data["lexicon_edits"],
        data.output("lexicon"),
        data.output("changes"),
    )
