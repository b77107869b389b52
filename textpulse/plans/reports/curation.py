"""Reports for lexicon and alias maintainers: term impact, alias coverage and agreement with an external model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    inline,
    lit,
    lower,
    min_by,
    struct,
    when,
)

from textpulse.functions import sentiment
from textpulse.operators.analyzer import Analyzer
from textpulse.operators.joins import LookupTable
from textpulse.operators.ordering import top_per_group
from textpulse.operators.results import join_results_to_posts, get_valid_results
from textpulse.operators.staging import stage
from textpulse.operators.tokens import documents, post_documents
from textpulse.sources.dataset import Dataset


def term_impact(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Compute match, negation and post counts and the total contribution of each term with non-zero valence."""
    counts = (
        Analyzer(lexicon)
        .opinions(post_documents(posts))
        .groupBy("term")
        .agg(
            count("*").alias("hits"),
            count_if("negated").alias("negated"),
            count_distinct("id").alias("posts"),
        )
    )
    contribution = col("valence") * (col("hits") - 2 * col("negated"))
    term_stats = (
        lexicon.filter(col("valence") != 0).join(counts, "term", "left").fillna(0)
    )
    return term_stats.select(
        "term", "hits", "negated", "posts", contribution.alias("contribution")
    )


def opinion_terms(posts: DataFrame, analyzer: Analyzer, top_n: int = 5) -> DataFrame:
    """Return each entity's ``top_n`` opinion terms by sentence co-occurrence, counting negated uses separately."""
    opinion = when(col("valence") != 0, struct(col("word").alias("term"), "negated"))
    cooccurrences = (
        analyzer.evidence(post_documents(posts))
        .groupBy("id", "sentence_no")
        .agg(
            collect_set(opinion).alias("opinions"),
            collect_set("entity_name").alias("names"),
        )
        .select("opinions", explode("names").alias("entity_name"))
        .select("entity_name", inline("opinions"))
        .groupBy("entity_name", "term", "negated")
        .agg(count("*").alias("sentence_count"))
    )
    top = top_per_group(
        cooccurrences,
        ["entity_name"],
        [desc("sentence_count"), "term", "negated"],
        top_n,
    )
    return top.select("entity_name", "place", "term", "negated", "sentence_count")


def score_agreement(
    posts: DataFrame, results: DataFrame, analyzer: Analyzer
) -> DataFrame:
    """Compare lexicon and stored model scores per community by polarity agreement and mean absolute error."""
    community_posts = join_results_to_posts(results, posts).filter(
        col("community").isNotNull()
    )
    model_score = col("score")
    lexicon_score = sentiment.score()
    return (
        analyzer.tally(documents(community_posts, "id", "community", "score"))
        .groupBy("community")
        .agg(
            count("*").alias("posts"),
            count_if(
                sentiment.leaning(model_score) == sentiment.leaning(lexicon_score)
            ).alias("same_class"),
            count_if(
                sentiment.leaning(model_score) * sentiment.leaning(lexicon_score) < 0
            ).alias("opposite"),
            avg(F.abs(model_score - lexicon_score)).alias("mean_abs_error"),
        )
    )


def detection_agreement(
    posts: DataFrame, results: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Count the posts in which each entity was detected by alias matching, the external model or both."""
    analysed_posts = join_results_to_posts(
        results.withColumn("named", col("entity.name")), posts
    ).filter(col("named").isNotNull())
    alias_mentions = (
        Analyzer(aliases=aliases)
        .mentions(documents(analysed_posts, "id"))
        .select("id", "entity_name")
    )
    phrases = analysed_posts.select("id", explode("named").alias("name")).withColumn(
        "phrase", lower("name")
    )
    model_mentions = (
        LookupTable(aliases, "phrase")
        .join(phrases, "inner")
        .select("id", "entity_name")
    )
    by_matching = col("by_matching")
    by_model = col("by_model")
    return (
        alias_mentions.withColumn("matched", lit(True))
        .union(model_mentions.withColumn("matched", lit(False)))
        .groupBy("entity_name", "id")
        .agg(
            bool_or("matched").alias("by_matching"),
            bool_or(~col("matched")).alias("by_model"),
        )
        .groupBy("entity_name")
        .agg(
            count_if(by_matching & by_model).alias("found_by_both"),
            count_if(~by_model).alias("matching_only"),
            count_if(~by_matching).alias("model_only"),
            (count_if(by_matching & by_model) / count("*")).alias("agreement"),
        )
    )


def find_names_without_alias(results: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return lower-cased names with no alias, with their post count and most common spelling and knowledge-base id."""
    projected = results.withColumn("entity", arrays_zip("entity.name", "entity.mid"))
    mentions = (
        get_valid_results(projected)
        .select("id", inline("entity"))
        .filter(col("name").isNotNull())
    )
    unmatched = stage(
        LookupTable(aliases, "phrase").join(
            mentions.withColumn("phrase", lower("name")), "left_anti"
        )
    )

    def get_mode_per_phrase(
        column: str, mode_col: str, distinct_count_col: str
    ) -> DataFrame:
        counts = (
            unmatched.filter(col(column).isNotNull()).groupBy("phrase", column).count()
        )
        mode = min_by(column, struct(-col("count"), column))
        return counts.groupBy("phrase").agg(
            mode.alias(mode_col), count("*").alias(distinct_count_col)
        )

    return (
        unmatched.groupBy("phrase")
        .agg(count_distinct("id").alias("posts"))
        .join(get_mode_per_phrase("name", "spelling", "spellings"), "phrase")
        .join(get_mode_per_phrase("mid", "mid", "mids"), "phrase", "left")
        .select(
            "phrase", "posts", "spelling", "mid", coalesce("mids", lit(0)).alias("mids")
        )
    )


def lexicon_term_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which lexicon terms drive the scores, how often they are negated, and which are never used.

    Returns one row per ``term`` with non-zero valence: its ``hits``, how many are ``negated``, the number of
    ``posts`` that contain it, and its ``contribution``, the sum of its signed valences.
    """
    data = Dataset(spark, data_dir)
    return term_impact(data["posts"], data["lexicon"])


def entity_opinion_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain each entity's sentiment with the five lexicon terms that most often co-occur with it.

    Returns one row per entity and rank (``place``): the ``term``, whether it was ``negated``, and
    ``sentence_count``, the number of sentences that contain both.
    """
    data = Dataset(spark, data_dir)
    return opinion_terms(
        data["posts"], Analyzer(data["lexicon"], data["entity_aliases"])
    )


def lexicon_model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between lexicon scores and external model scores for each community.

    Returns one row per ``community``: the number of analysed ``posts``, how many have scores in the ``same_class``
    or of clearly ``opposite`` polarity, and the ``mean_abs_error`` between the two scores.
    """
    data = Dataset(spark, data_dir)
    return score_agreement(
        data["posts"], data["scored_posts"], Analyzer(data["lexicon"])
    )


def entity_detection_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the entities detected by alias matching with those detected by the external model.

    The model's names are mapped to entities through the alias table. Returns one row per entity: the post counts
    ``found_by_both``, ``matching_only`` and ``model_only``, and ``agreement``, the fraction found by both.
    """
    data = Dataset(spark, data_dir)
    return detection_agreement(
        data["posts"], data["scored_posts"], data["entity_aliases"]
    )


def missing_alias_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List names detected by the external model that are missing from the alias table.

    Returns one row per lower-cased ``phrase``: the number of ``posts`` that contain it, its most common ``spelling``
    and ``mid``, and its number of distinct ``mids``, where more than one suggests an ambiguous name.
    """
    data = Dataset(spark, data_dir)
    return find_names_without_alias(data["scored_posts"], data["entity_aliases"])
