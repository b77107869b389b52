"""Ranking, running aggregates and lags that avoid sorting an entire group in a single task."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    lag,
    lead,
    lit,
    make_dt_interval,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    when,
)

from textpulse.operators.staging import stage

Order = Sequence[Column | str]

QUANTILE_BLOCK_BITS = 14


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based row number in ``place``.

    Spark applies the limit in every task before the shuffle, so no single task receives all of a large group.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def with_row_number(df: DataFrame, order_by: Order, output_col: str) -> DataFrame:
    """Add a global, 1-based row number following the total order ``order_by``.

    Range partitions are sorted in parallel and staged. Only per-partition statistics are collected to the driver.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    staged = stage(
        sorted_df.withColumns(
            {"range": spark_partition_id(), "serial": monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        staged.groupBy("range").agg(F.min("serial"), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1]["range"] + 1 if partition_stats else 1)
    next_row_number = 1
    for partition_id, min_serial, row_count in partition_stats:
        offsets[partition_id] = next_row_number - min_serial
        next_row_number += row_count
    offset = expr(f"array({', '.join(map(str, offsets))})[range]")
    return staged.select(*df.columns, (col("serial") + offset).alias(output_col))


def with_running_aggregate(
    df: DataFrame,
    group_cols: Sequence[str],
    block: Column,
    order_by: Order,
    value: Column,
    agg_func: Callable[[Column | str], Column] = F.sum,
) -> DataFrame:
    """Compute the partial aggregates of a running sum, minimum or maximum per group.

    ``block`` subpartitions each group and must be non-decreasing in ``order_by``. Adds ``in_block``, the running
    aggregate within the block, including ties; ``before_block``, the aggregate of all preceding blocks (null if
    there are none); and ``overall``, the aggregate of the whole group. Null group keys are treated as regular values.
    """
    df = df.withColumn("block", block)
    keys = [*group_cols, "block"]
    group_window = Window.partitionBy(*group_cols).orderBy("block")
    block_aggregates = (
        df.groupBy(*keys)
        .agg(agg_func(value).alias("part"))
        .select(
            *[col(key).alias(f"its_{key}") for key in keys],
            agg_func("part")
            .over(group_window.rowsBetween(Window.unboundedPreceding, -1))
            .alias("before_block"),
            agg_func("part").over(Window.partitionBy(*group_cols)).alias("overall"),
        )
    )
    join_condition = reduce(
        and_, [col(key).eqNullSafe(col(f"its_{key}")) for key in keys]
    )
    running_df = df.withColumn(
        "in_block", agg_func(value).over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return running_df.join(block_aggregates, join_condition).drop(
        "block", *[f"its_{key}" for key in keys]
    )


def with_running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    block: Column,
    order_by: Order,
    value: Column,
) -> DataFrame:
    """Add each group's running total of ``value`` (``so_far``, including the current row) and its ``overall`` sum."""
    total = col("in_block") + coalesce("before_block", lit(0))
    return (
        with_running_aggregate(df, group_cols, block, order_by, value)
        .withColumn("so_far", total)
        .drop("in_block", "before_block")
    )


def exact_quantiles(
    df: DataFrame, group_cols: Sequence[str], value_col: str, **percentiles: int
) -> DataFrame:
    """Compute exact nearest-rank percentiles of an integer column per group, one output column per keyword.

    Nulls are ignored, and groups that contain only nulls are omitted.
    """
    histogram = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*group_cols, value_col)
        .agg(count("*").alias("times"))
    )
    cumulative = with_running_total(
        histogram,
        group_cols,
        shiftright(value_col, QUANTILE_BLOCK_BITS),
        [value_col],
        col("times"),
    )
    return cumulative.groupBy(*group_cols).agg(
        *[
            F.min(
                when(col("so_far") * 100 >= col("overall") * percentile, col(value_col))
            ).alias(name)
            for name, percentile in percentiles.items()
        ]
    )


def rank_by_count(df: DataFrame, count_col: str) -> DataFrame:
    """Rank the distinct values of a positive count column. ``place`` is 1 plus the number of rows with a higher count.

    Counts that sum to n have fewer than sqrt(2n) distinct values, and only those are sorted.
    """
    preceding_window = Window.orderBy(desc(count_col)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    histogram = df.groupBy(count_col).agg(count("*").alias("times"))
    return histogram.select(
        count_col,
        (coalesce(F.sum("times").over(preceding_window), lit(0)) + 1).alias("place"),
    )


def with_lagged_values(
    df: DataFrame,
    key: str,
    block: Column,
    order_by: Order,
    value_col: str,
    num_lags: int,
) -> DataFrame:
    """Add ``previous``, an array of lags 1 to ``num_lags`` of ``value_col`` per key, padded with nulls.

    ``block`` subpartitions each key's rows and must be non-decreasing in ``order_by``. Only the rows at
    block boundaries are sorted across blocks.
    """
    block_window = Window.partitionBy(key, "block").orderBy(*order_by)
    key_window = Window.partitionBy(key).orderBy(*order_by)

    def build_lag_array(window) -> Column:
        return array(
            *[lag(value_col, offset).over(window) for offset in range(1, num_lags + 1)]
        )

    flagged = df.withColumn("block", block).withColumns(
        {
            "previous": build_lag_array(block_window),
            "opens_block": F.row_number().over(block_window) <= num_lags,
            "closes_block": lead(lit(False), num_lags, True).over(block_window),
        }
    )
    boundary_rows = flagged.filter(col("opens_block") | col("closes_block")).withColumn(
        "previous", build_lag_array(key_window)
    )
    return (
        flagged.filter(~col("opens_block"))
        .union(boundary_rows.filter("opens_block"))
        .select(*df.columns, "previous")
    )


def merge_spans(
    spans: DataFrame,
    group_cols: Sequence[str],
    gap_seconds: int,
    sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Merge each group's time spans (``first_time``, ``last_time``) that are at most ``gap_seconds`` apart.

    Pre-aggregate events to one span per time bucket, so that the number of buckets bounds the group size.
    """
    time_window = Window.partitionBy(*group_cols).orderBy("first_time")
    max_previous_end = F.max("last_time").over(
        time_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_span = col("first_time") > max_previous_end + make_dt_interval(
        secs=lit(gap_seconds)
    )
    return (
        spans.withColumn("opens", is_new_span)
        .withColumn("span_no", count_if("opens").over(time_window))
        .groupBy(*group_cols, "span_no")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            *[F.sum(name).alias(name) for name in sum_cols],
        )
        .drop("span_no")
    )
