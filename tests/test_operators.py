"""Tests that skew-handling operators return the same results as their standard Spark equivalents."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc_nulls_last,
    expr,
    floor,
    lag,
    spark_partition_id,
)

from tests.comparing import assert_same_rows, get_physical_plan
from textpulse.operators import ordering
from textpulse.operators.backlog import pending
from textpulse.operators.joins import repeated_join, salted_join
from textpulse.operators.latest import get_latest_crawls
from textpulse.session import settings_applied

NO_BROADCAST_OR_AQE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


@pytest.fixture(scope="module")
def facts(spark):
    rng = random.Random(1)
    keys = ["hot"] * 8 + [None, None, "warm"]
    rows = [
        (n, rng.choice([*keys, f"rare{n}"]), rng.randrange(-9, 9) ** 7)
        for n in range(400)
    ]
    return spark.createDataFrame(rows, "n int, key string, value long")


@pytest.fixture(scope="module")
def lookup(spark):
    return spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("warm", 3), (None, 4), ("unused", 5)],
        "key string, tag int",
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_standard_join(facts, lookup, eager_salting, how):
    assert_same_rows(
        salted_join(facts, lookup, "key", "n", how).collect(),
        facts.join(lookup, "key", how).collect(),
    )


def test_salting_distributes_hot_key_across_partitions(
    spark, facts, lookup, eager_salting
):
    with settings_applied(spark, NO_BROADCAST_OR_AQE_CONF):
        by_partition = salted_join(facts, lookup, "key", "n").groupBy(
            spark_partition_id()
        )
        partition_sizes = [size for _, size in by_partition.count().collect()]
    assert max(partition_sizes) < 0.45 * sum(partition_sizes)


def test_repeated_join_matches_standard_join(facts, lookup, eager_salting):
    with repeated_join(facts, "key", "n") as join:
        assert_same_rows(join(lookup).collect(), facts.join(lookup, "key").collect())


def test_row_numbers_are_consecutive_across_partitions(spark, facts):
    order_by = [desc_nulls_last("key"), col("n")]
    with settings_applied(spark, NO_BROADCAST_OR_AQE_CONF):
        numbered = ordering.with_row_number(facts, order_by, "position").collect()
    assert_same_rows(
        numbered,
        [
            (*row, n)
            for n, row in enumerate(facts.orderBy(*order_by).collect(), start=1)
        ],
    )


def test_running_total_matches_window_sum_across_blocks(facts):
    window = Window.partitionBy("key")
    expected_df = facts.select(
        "n", F.sum("value").over(window.orderBy("n")), F.sum("value").over(window)
    )
    actual_df = ordering.with_running_total(
        facts, ["key"], floor(col("n") / 7), ["n"], col("value")
    )
    assert_same_rows(
        actual_df.select("n", "so_far", "overall").collect(), expected_df.collect()
    )


def test_exact_quantiles_match_percentile_disc(facts):
    quantiles = [
        expr(f"percentile_disc({q}) WITHIN GROUP (ORDER BY value)::long")
        for q in (0.5, 0.95)
    ]
    expected_df = facts.groupBy("key").agg(*quantiles)
    assert_same_rows(
        ordering.exact_quantiles(facts, ["key"], "value", median=50, high=95).collect(),
        expected_df.collect(),
    )


@pytest.mark.parametrize("block_size", [1, 5, 40])
def test_lagged_values_match_window_lag_across_blocks(facts, block_size):
    lags = [
        lag("value", offset).over(Window.partitionBy("key").orderBy("n"))
        for offset in (1, 2, 3)
    ]
    actual_df = ordering.with_lagged_values(
        facts, "key", floor(col("n") / block_size), ["n"], "value", 3
    )
    assert_same_rows(actual_df.collect(), facts.select("*", array(*lags)).collect())


def test_top_per_group_applies_limit_before_shuffle(facts):
    assert "row_number(), 3, Partial" in get_physical_plan(
        ordering.top_per_group(facts, ["key"], ["n"], 3)
    )


def test_posts_are_deduplicated_before_shuffle(odd):
    plan = get_physical_plan(
        pending(get_latest_crawls(odd["posts"]), odd["scored_posts"])
    )
    assert plan.index("Join") < plan.index("Exchange") < plan.index("partial_max_by")


@pytest.mark.parametrize(
    "finished, by_default, as_not_in",
    [
        ([], {"a", "b", None}, {"a", "b", None}),
        (["a"], {"b", None}, {"b"}),
        (["a", "a", None], {"b", None}, set()),
    ],
)
def test_pending_uses_not_in_semantics_only_when_null_aware(
    spark, finished, by_default, as_not_in
):
    posts_df = spark.createDataFrame([("a",), ("b",), (None,)], "id string")
    results_df = spark.createDataFrame(
        [(post_id,) for post_id in finished], "id string"
    )
    assert {row.id for row in pending(posts_df, results_df).collect()} == by_default
    assert {
        row.id for row in pending(posts_df, results_df, null_aware=True).collect()
    } == as_not_in
