"""Tests that sketches and samples stay within their error bounds relative to exact results."""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import col, desc, when

from tests.comparing import assert_same_rows, sql_rows
from textpulse.plans.estimates import selection, sketches

DATASETS = pytest.mark.parametrize("dataset", ["odd_dir", "large_dir", "empty_dir"])
PENDING_SQL = (
    "SELECT id, community, shard FROM latest_posts SEMI JOIN pending_crawls USING (id)"
)


@DATASETS
def test_approx_reach_is_close_to_exact_distinct_count(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    exact_sql = """
        SELECT entity_name, coalesce(shard, '(all)'), count(*), count(DISTINCT author)
        FROM entries JOIN analysed USING (id) WHERE author <> '[deleted]' GROUP BY entity_name, ROLLUP (shard)
    """
    author_counts = {row[:3]: row[3] for row in sql_rows(exact_sql, data_dir)}
    rows = sketches.approx_entity_reach(spark, data_dir).collect()
    assert_same_rows([row[:3] for row in rows], author_counts)
    assert all(
        abs(row.authors - author_counts[row[:3]])
        <= max(1, 0.05 * author_counts[row[:3]])
        for row in rows
    )


def test_reach_for_month_range_is_computed_from_stored_sketches(odd, path):
    summaries_df = sketches.write_reach_summaries(
        odd["scored_posts"], odd["posts"], path("reach")
    )
    exact_sql = """
        SELECT entity_name, count(*), count(DISTINCT author) FROM entries JOIN analysed USING (id)
        WHERE author <> '[deleted]' AND shard >= '2017_03' GROUP BY entity_name
    """
    assert_same_rows(
        sketches.reach(summaries_df.filter("shard >= '2017_03'")).collect(),
        sql_rows(exact_sql, odd.folder),
    )


@DATASETS
def test_approx_quantiles_are_observed_values_within_rank_error(
    spark, request, dataset
):
    data_dir = request.getfixturevalue(dataset)
    exact_sql = """
        SELECT community, unnest(['score', 'magnitude']), unnest([list(score), list(magnitude)])
        FROM analysed WHERE community IS NOT NULL AND isfinite(magnitude) GROUP BY community
    """
    values_by_key = {row[:2]: row[2] for row in sql_rows(exact_sql, data_dir)}
    rows = sketches.approx_sentiment_quantiles(spark, data_dir).collect()
    expected = [
        (*key, percentile, len(values))
        for key, values in values_by_key.items()
        for percentile in (10, 50, 90, 99)
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    for row in rows:
        values = values_by_key[row[:2]]
        assert row.estimate in values
        assert (
            sum(value < row.estimate for value in values)
            <= (row.pct + 1) / 100 * row.posts + 1
        )
        assert (
            sum(value <= row.estimate for value in values)
            >= (row.pct - 1) / 100 * row.posts - 1
        )


@DATASETS
def test_bloom_filter_selects_only_pending_posts_with_high_recall(
    spark, request, dataset
):
    data_dir = request.getfixturevalue(dataset)
    pending = Counter(
        (post_id, shard) for post_id, _, shard in sql_rows(PENDING_SQL, data_dir)
    )
    selected = Counter(selection.approx_pending_posts(spark, data_dir).collect())
    assert selected <= pending and selected.total() >= 0.995 * pending.total()


def test_bloom_filter_uses_under_four_bytes_per_id(spark, path):
    num_ids = 300_000
    selection.write_finished_bloom_filter(
        spark.range(3 * num_ids).select(
            (col("id") % num_ids).cast("string").alias("id")
        ),
        path("s"),
    )
    assert sum(file.stat().st_size for file in Path(path("s")).rglob("*")) < 4 * num_ids


def test_missing_bloom_filter_raises_file_not_found(odd, path):
    with pytest.raises(FileNotFoundError):
        selection.find_definitely_pending(odd["posts"], path("missing"))


@DATASETS
def test_sample_contains_ten_percent_of_each_community(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    pending = sql_rows(PENDING_SQL, data_dir)
    stratum_sizes = Counter(community for _, community, _ in pending)
    sample = selection.sample_posts_for_model(spark, data_dir).collect()
    assert Counter(row[:3] for row in sample) <= Counter(pending)
    assert Counter(row.community for row in sample) == {
        name: math.ceil(size / 10) for name, size in stratum_sizes.items()
    }
    assert all(
        row.weight
        == stratum_sizes[row.community] / math.ceil(stratum_sizes[row.community] / 10)
        for row in sample
    )
    if len(pending) >= 10_000:
        for shard, size in Counter(shard for _, _, shard in pending).items():
            assert abs(
                sum(row.weight for row in sample if row.shard == shard) - size
            ) <= 0.05 * len(pending)


def test_stratified_sample_is_independent_of_row_order_and_block_size(
    spark, monkeypatch
):
    posts_df = spark.range(500).withColumn("stratum", when(col("id") > 100, "large"))
    baseline = selection.stratified_sample(posts_df, "stratum").collect()
    monkeypatch.setattr(selection, "ROWS_PER_BLOCK", 4)
    assert_same_rows(
        selection.stratified_sample(posts_df.orderBy(desc("id")), "stratum").collect(),
        baseline,
    )
