"""Tests that table writes are atomic, idempotent and compatible with standard Spark readers."""

from __future__ import annotations

from itertools import count
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, raise_error

from tests.comparing import get_physical_plan
from textpulse import schemas
from textpulse.operators.staging import stage
from textpulse.session import SHARED_FOLDER_SETTING, settings_applied, get_shared_folder
from textpulse.sources import files
from textpulse.sources.dataset import Dataset
from textpulse.sources.posts import read_month, read_months
from textpulse.sources.results import ResultTable
from textpulse.sources.tables import Batch, Table

ROW_SCHEMA = schemas.record(id=schemas.STRING, shard=schemas.STRING)


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(
        [tuple(value.split(":")) for value in values], ROW_SCHEMA
    )


@pytest.fixture
def table(spark, path):
    return Table(spark, path("table"), ROW_SCHEMA, partition_by="shard")


def ids(df) -> list[str]:
    return sorted(row.id for row in df.collect())


def test_missing_table_reads_as_empty_and_is_created_on_append(table, rows):
    assert ids(table.read()) == []
    assert (table.append(rows("a:1")), table.append(rows("b:1", "c:2"))) == (1, 2)
    assert ids(Table(table.spark, table.path, ROW_SCHEMA).read()) == ["a", "b", "c"]


def test_replace_overwrites_only_specified_partitions(table, rows):
    table.append(rows("a:01", "b:x/y=*", "c:3"))
    table.replace(rows("d:x/y=*", "e:4"), ["x/y=*", "3", "4"])
    assert sorted(table.read().collect()) == [("a", "01"), ("d", "x/y=*"), ("e", "4")]
    assert table.partitions() == ["01", "4", "x/y=*"]
    assert ids(table.spark.read.parquet(table.path)) == ["a", "d", "e"]
    assert ids(table.spark.read.parquet(*table.unused_folders())) == ["b", "c"]


def test_writes_are_atomic_and_stale_reads_fail(table, rows):
    table.append(rows("a:1"))
    stale_df = table.read()
    with pytest.raises(Exception, match="made to fail"):
        table.rewrite(lambda df: df.withColumn("id", raise_error("made to fail")))
    assert ids(table.read()) == ["a"]
    table.replace(rows("b:1"))
    assert ids(table.read()) == ["b"]
    with pytest.raises(Exception, match="FILE_NOT_EXIST"):
        stale_df.collect()


@pytest.mark.parametrize(
    "partitions, expected", [(None, ["d", "e"]), (["1", "2"], ["c", "d", "e"])]
)
def test_replace_is_atomic_and_recovers_from_crash_at_any_step(
    spark, path, rows, partitions, expected
):
    original_move = files.move
    for crash_step in count():
        table, step_counter = (
            Table(spark, path(f"table{crash_step}"), ROW_SCHEMA, "shard"),
            count(),
        )
        table.append(rows("a:1", "b:2", "c:3"))

        def move_or_crash(*args):
            if next(step_counter) == crash_step:
                raise SystemError
            original_move(*args)

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(files, "move", move_or_crash)
            try:
                table.replace(rows("d:1", "e:2"), partitions)
                break
            except SystemError:
                pass
        if Path(table.path).exists():
            assert ids(spark.read.parquet(table.path)) in (["a", "b", "c"], expected)
        else:
            with pytest.raises(RuntimeError, match="being changed"):
                Table(spark, table.path, ROW_SCHEMA, read_only=True).read()
        assert ids(Table(spark, table.path, ROW_SCHEMA).read()) == (
            expected if crash_step else ["a", "b", "c"]
        )
    assert crash_step > 4


def test_delete_and_upsert_rewrite_only_affected_files(spark, path, rows):
    results = ResultTable(spark, path("my results"), "shard", shard=schemas.STRING)
    for values in (["a:x y", "b:x y"], ["c:x y"], ["d:2"]):
        results.append(rows(*values))
    original_files = set(results.read().inputFiles())
    results.delete(rows("absent:1"))
    assert set(results.read().inputFiles()) == original_files
    results.upsert(rows("a:2", "e:2"))
    assert len(original_files - set(results.read().inputFiles())) == 1
    stored_df = spark.read.parquet(results.path).select("id", "shard")
    assert sorted(stored_df.collect()) == [
        ("a", "2"),
        ("b", "x y"),
        ("c", "x y"),
        ("d", "2"),
        ("e", "2"),
    ]


@pytest.mark.parametrize("catalog_name", [None, "catalog:batches"])
def test_batch_append_is_idempotent(table, rows, catalog_name):
    table = Table(table.spark, catalog_name or table.path, ROW_SCHEMA)
    for batch in [Batch("one", 0), Batch("one", 0), Batch("two", 0), Batch("one", 1)]:
        Table(table.spark, table.path, ROW_SCHEMA).append(
            rows(f"{batch.writer}{batch.number}:1"), batch
        )
    assert ids(table.read()) == ["one0", "one1", "two0"]


def test_small_batch_writes_single_file(spark, path):
    table = Table(spark, path("table"), ROW_SCHEMA)
    table.append(spark.range(100, numPartitions=20), Batch("stream", 0))
    assert len(table.read().inputFiles()) == 1


def test_rewrite_detects_conflict_and_preserves_concurrent_append(table, rows):
    table.append(rows("a:1"))

    def simulate_concurrent_append(df):
        Table(table.spark, table.path, ROW_SCHEMA).append(rows("b:1"))
        return df

    with pytest.raises(RuntimeError, match="Another job"):
        table.rewrite(simulate_concurrent_append)
    assert ids(table.read()) == ["a", "b"]


def test_schema_evolution_preserves_added_columns_and_rejects_type_conflicts(
    table, rows
):
    evolved_table = Table(
        table.spark, table.path, schemas.record(ROW_SCHEMA, note=schemas.INT)
    )
    evolved_table.append(rows("a:1").withColumn("note", lit(7)))
    Table(table.spark, table.path, ROW_SCHEMA).rewrite(lambda df: df)
    assert evolved_table.read().collect() == [("a", "1", 7)]
    with pytest.raises(ValueError, match="note"):
        Table(table.spark, table.path, schemas.record(note=schemas.STRING)).read()


@pytest.mark.parametrize("partition_by", [None, "shard"])
def test_append_preserves_existing_parquet_partitioning(
    spark, path, rows, partition_by
):
    rows("a:1").write.parquet(path("table"), partitionBy=partition_by)
    Table(spark, path("table"), ROW_SCHEMA).append(rows("b:1", "c:2"))
    assert ids(spark.read.parquet(path("table"))) == ["a", "b", "c"]


def test_rejects_directory_with_streaming_metadata_log(table):
    Path(table.path, "_spark_metadata").mkdir(parents=True)
    with pytest.raises(ValueError, match="plain Parquet"):
        table.read()


def test_month_filters_use_partition_pruning(table, rows):
    table.append(rows("a:2016_12", "b:2017_01", "c:2017_04"))
    april_df = read_month(table.read(), "2017_04")
    year_df = read_months(table.read(), "2017")
    for filtered_df, expected in [(april_df, ["c"]), (year_df, ["b", "c"])]:
        assert "PartitionFilters: [isnotnull(shard" in get_physical_plan(filtered_df)
        assert ids(filtered_df) == expected


def test_append_assigns_increasing_insert_ids_and_load_timestamp(spark, path, rows):
    results = ResultTable(spark, path("scored_posts.parquet"))
    results.append(rows("old:1").withColumn("insert_id", lit(10**12)))
    is_new = results.newer_than_now()
    results.append(rows("a:1", "b:1"))
    assert ids(results.read().filter(is_new & col("loaded_at").isNotNull())) == [
        "a",
        "b",
    ]
    assert (
        Dataset(spark, path(""))["scored_posts"].select("insert_id").distinct().count()
        == 3
    )


def test_staging_writes_to_shared_folder(spark, path):
    with settings_applied(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with settings_applied(spark, {SHARED_FOLDER_SETTING: path("shared")}):
            assert get_shared_folder(spark) == path("shared")
            assert stage(spark.range(3)).count() == 3
    assert list(Path(path("shared")).rglob("*.parquet"))


def test_table_with_uri_path_round_trips_rows(spark, tmp_path):
    results = ResultTable(spark, (tmp_path / "results").as_uri())
    results.append(spark.createDataFrame([("a",), ("b",)], "id string"))
    assert sorted(row.id for row in results.read().collect()) == ["a", "b"]
