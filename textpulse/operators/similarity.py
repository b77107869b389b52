"""Exact cosine k-nearest neighbours of sparse vectors, without a full self-join on frequent features.

Rare features are joined directly. For frequent features, only the highest-weighted vectors are compared at
first. This gives each vector a threshold (``bar``), a lower bound on the similarity of its top k neighbours.
Remaining candidates are pruned unless an upper bound from both vectors' residual norms meets that threshold
(Anastasiu and Karypis, "L2Knng", 2015), so no true neighbour is missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    hypot,
    least,
    lit,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
)

from textpulse.operators.joins import salted_join
from textpulse.operators.ordering import with_running_total, top_per_group
from textpulse.operators.staging import stage, stage_with_metrics

MAX_DIRECT_FEATURE_FREQUENCY = 256
TIE_DECIMALS = 9
_COSINE_TOLERANCE = 2 * 10**-TIE_DECIMALS
_LENGTH_BANDS = 32
_PAIR_COLUMNS = ["key", "neighbor", "norms"]


def nearest_by_cosine(
    entries: DataFrame, k: int, max_direct_frequency: int = MAX_DIRECT_FEATURE_FREQUENCY
) -> DataFrame:
    """Return each vector's ``k`` nearest neighbours as ``(key, place, neighbor, cosine, shared)``.

    ``entries`` holds ``(key, feature, value)`` rows with positive values. Neighbours must share at least one
    feature. They are ranked by cosine similarity rounded to nine decimals, with ties broken by key.
    """
    entries, metrics = stage_with_metrics(
        _describe(stage(entries), max_direct_frequency), popular=count_if("popular")
    )
    rare = entries.filter(~col("popular"))
    frequent = entries.filter("popular")
    pairs = _join_on_feature(rare, rare)
    if metrics["popular"]:
        pairs = _complete(pairs, frequent, k)
    similarities = pairs.groupBy(*_PAIR_COLUMNS).agg(
        least(F.sum("dot") / col("norms"), lit(1.0)).alias("cosine"),
        F.sum("shared").alias("shared"),
    )
    order_by = [F.round("cosine", TIE_DECIMALS).desc(), "neighbor"]
    return top_per_group(similarities, ["key"], order_by, k).select(
        "key", "place", "neighbor", "cosine", "shared"
    )


def _describe(entries: DataFrame, max_direct_frequency: int) -> DataFrame:
    """Add the feature frequency (``holders``), the vector's L2 ``norm`` and its norm over frequent features."""
    squared_value = F.pow("value", 2)
    frequencies = entries.groupBy("feature").agg(count("*").alias("holders"))
    flagged = salted_join(entries, frequencies, "feature", "key").withColumn(
        "popular", col("holders") > max_direct_frequency
    )
    norms = flagged.groupBy("key").agg(
        sqrt(F.sum(squared_value)).alias("norm"),
        sqrt(F.sum(when(col("popular"), squared_value).otherwise(0.0))).alias(
            "popular_norm"
        ),
    )
    return salted_join(flagged, norms, "key", "feature").withColumn(
        "weight", col("value") / col("norm")
    )


def _join_on_feature(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return one dot product term per pair and shared feature. ``right`` must have a bounded row count per feature."""
    neighbors = right.select(
        "feature", struct("key", "value", "norm", "popular_norm").alias("other")
    )
    return (
        salted_join(left, neighbors, "feature", "key")
        .filter(col("key") != col("other.key"))
        .select(
            "key",
            col("other.key").alias("neighbor"),
            _product("norm").alias("norms"),
            _product("value").alias("dot"),
            lit(1).alias("shared"),
            _product("popular_norm").alias("headroom"),
            "popular",
        )
    )


def _complete(rare_terms: DataFrame, frequent: DataFrame, k: int) -> DataFrame:
    """Return all dot product terms for every candidate pair that could rank in the top ``k``."""
    top_entries = top_per_group(frequent, ["feature"], [desc("weight"), "key"], k + 1)
    partial_scores = stage(
        rare_terms.union(_join_on_feature(frequent, top_entries))
        .groupBy(*_PAIR_COLUMNS, "headroom")
        .agg(
            (F.sum("dot") / col("norms")).alias("at_least"),
            F.sum(when(~col("popular"), col("dot")).otherwise(0.0)).alias("dot"),
            count_if(~col("popular")).alias("shared"),
        )
    )
    kth_score = when(count("*") == k, F.min("at_least")).otherwise(0.0)
    top_k = top_per_group(partial_scores, ["key"], [desc("at_least")], k)
    thresholds = stage(
        top_k.groupBy("key").agg((kth_score - _COSINE_TOLERANCE).alias("bar"))
    )
    upper_bound = (col("dot") + col("headroom")) / col("norms")
    seed_pairs = (
        salted_join(partial_scores, thresholds, "key", "neighbor")
        .filter(upper_bound >= col("bar"))
        .select(*_PAIR_COLUMNS, "dot", "shared")
    )
    frequent_pairs = _find_frequent_feature_pairs(frequent, thresholds, k).withColumns(
        {"dot": lit(0.0), "shared": lit(0)}
    )
    candidates = stage(
        seed_pairs.union(frequent_pairs)
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.sum("dot").alias("dot"), F.sum("shared").alias("shared"))
    )
    query_entries = salted_join(
        candidates.select(*_PAIR_COLUMNS),
        frequent.select("key", "feature", "value"),
        "key",
        "neighbor",
    )
    probes = query_entries.withColumn(
        "cell", struct(col("neighbor").alias("key"), "feature")
    )
    neighbor_entries = frequent.select(
        struct("key", "feature").alias("cell"), struct("value").alias("other")
    )
    frequent_terms = salted_join(probes, neighbor_entries, "cell", "key").select(
        *_PAIR_COLUMNS, _product("value"), lit(1)
    )
    return candidates.union(frequent_terms)


def _find_frequent_feature_pairs(
    frequent: DataFrame, thresholds: DataFrame, k: int
) -> DataFrame:
    """Find pairs that could meet the similarity threshold on frequent features alone.

    A pair is found through its rarest shared feature. Its cosine is then at most the product of the two
    suffix norms (``tail``): the norms of the unit vectors from that feature onward.
    """
    squared_value = F.pow("value", 2)
    cumulative = with_running_total(
        frequent, ["key"], -col("holders"), ["feature"], squared_value
    )
    suffix_norms = stage(
        cumulative.withColumn(
            "rest",
            sqrt(greatest(col("so_far") - squared_value, lit(0.0))) / col("norm"),
        )
    )
    suffix_norms = suffix_norms.withColumn("tail", hypot("weight", "rest"))
    inverted_index = suffix_norms.join(
        _prune_tied_vectors(frequent, k + 1), "key", "left_semi"
    ).select(
        "feature",
        _length_band(col("tail")).alias("band"),
        struct("key", "norm", "weight", "rest").alias("other"),
    )
    bands = sequence(_length_band(col("bar") / col("tail")), lit(_LENGTH_BANDS))
    probes = (
        suffix_norms.join(thresholds, "key")
        .filter(col("tail") >= col("bar"))
        .withColumn("band", explode(bands))
    )
    join_key = struct("feature", "band").alias("slot")
    return (
        salted_join(
            probes.select("*", join_key),
            inverted_index.select(join_key, "other"),
            "slot",
            "key",
        )
        .filter(
            (col("key") != col("other.key"))
            & (_product("weight") + _product("rest") >= col("bar"))
        )
        .select(
            "key", col("other.key").alias("neighbor"), _product("norm").alias("norms")
        )
    )


def _prune_tied_vectors(frequent: DataFrame, n: int) -> DataFrame:
    """Keep the first ``n`` keys among vectors with identical frequent-feature weights, since ties are broken by key."""
    hashes = [bit_xor(xxhash64(lit(seed), "feature", "weight")) for seed in range(2)]
    signatures = frequent.groupBy("key").agg(array(*hashes).alias("signature"))
    return top_per_group(signatures, ["signature"], ["key"], n).select("key")


def _length_band(length: Column) -> Column:
    return floor(length * _LENGTH_BANDS)


def _product(column: str) -> Column:
    return col(column).cast("double") * col(f"other.{column}")
