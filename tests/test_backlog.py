"""Tests for backlog processing: capped runs, restarts and backfills."""

from __future__ import annotations

import re
from datetime import datetime, timezone

import pytest
from pyspark.sql.functions import col, raise_error, size

from tests.comparing import assert_matches_sql, assert_same_rows, sql_rows
from textpulse import schemas
from textpulse.definitions import load_job_sql
from textpulse.operators import messages
from textpulse.operators.analyzer import Analyzer
from textpulse.operators.backlog import in_runs
from textpulse.plans.backlog import publishing, reuse, scoring
from textpulse.sources.dataset import Dataset
from textpulse.sources.results import ResultTable
from textpulse.sources.stores import ParquetFolder
from textpulse.sources.topics import FolderTopic


@pytest.fixture
def target(odd):
    return Dataset(odd.spark, odd.folder).copy_of_results()


class LossyTopic(FolderTopic):
    """A topic that drops messages matching ``drop_condition`` during the first ``times`` publishes."""

    def __init__(self, spark, path, drop_condition, times):
        super().__init__(spark, path)
        self.losses = [drop_condition] * times

    def _send(self, df):
        super()._send(df.filter(~self.losses.pop()) if self.losses else df)


def job_sql_with_cap(job, cap: int) -> str:
    """Return the job's SQL with its default cap (the last 100000 or 1000000 literal) replaced by ``cap``."""
    return re.sub(
        r"(?s)(.*)\b10{5,6}\b", rf"\g<1>{cap}", load_job_sql(job.__name__), count=1
    )


@pytest.mark.parametrize(
    "job",
    [
        scoring.score_month_incremental,
        scoring.drain_backlog_by_month,
        publishing.backfill_topic,
        publishing.backfill_newest_first,
    ],
)
def test_small_cap_selects_first_posts(spark, odd_dir, job):
    assert_matches_sql(job(spark, odd_dir, cap=9), job_sql_with_cap(job, 9), odd_dir)


def test_capped_runs_match_full_run_on_new_target(odd, scorer, path):
    full_run = scoring.score_month(
        odd["posts"], scorer, "2017_03", path("whole"), cap=None
    )
    full_run = full_run.select("id", "score", "entity")
    run_sizes = [
        scoring.score_month(
            odd["posts"], scorer, "2017_03", path("parts"), cap=40
        ).count()
        for _ in range(3)
    ]
    assert run_sizes == [40, full_run.count() - 40, 0]
    assert_same_rows(
        ResultTable(odd.spark, path("parts"))
        .read()
        .select(*full_run.columns)
        .collect(),
        full_run.collect(),
    )
    assert all(row.entity == [] for row in full_run.collect())


def test_rejects_zero_cap(odd, scorer, path):
    with pytest.raises(ValueError, match="cap"):
        scoring.score_month(odd["posts"], scorer, "2017_03", path("results"), cap=0)


def test_drain_produces_same_table_after_restart(odd, target, despite_crashes):
    added = despite_crashes(
        lambda: scoring.drain_backlog(
            odd["posts"], Analyzer(odd["lexicon"]), target, cap=9
        )
    )
    capped_sql = job_sql_with_cap(scoring.drain_backlog_by_month, 9)
    assert_matches_sql(
        added.select("id", "shard", "run_no", "score", "magnitude"),
        capped_sql,
        odd.folder,
    )
    existing = (
        ResultTable(odd.spark, target)
        .read()
        .filter("run_no IS NULL")
        .select(*odd["scored_posts"].columns)
    )
    assert (
        existing.count() == odd["scored_posts"].count()
        and existing.exceptAll(odd["scored_posts"]).isEmpty()
    )


def test_drain_skips_posts_written_by_another_job_between_runs(
    spark, scorer, path, monkeypatch
):
    rows = [(post_id, "good", None, "2017_04", 1) for post_id in "abc"]
    posts = spark.createDataFrame(
        rows,
        schemas.record(schemas.POST, shard=schemas.STRING, retrieved_on=schemas.LONG),
    )

    def in_runs_with_concurrent_write(*args, **kwargs):
        first_run, *remaining_runs = in_runs(*args, **kwargs)
        yield first_run
        ResultTable(spark, path("results")).append(posts.filter("id = 'b'"))
        yield from remaining_runs

    monkeypatch.setattr(scoring, "in_runs", in_runs_with_concurrent_write)
    added = scoring.drain_backlog(posts, scorer, path("results"), cap=1)
    assert_same_rows(added.select("id", "run_no").collect(), [("a", 1), ("c", 2)])


def test_replace_month_is_idempotent_and_preserves_data_on_failure(odd, scorer, path):
    table = scoring.monthly_result_table(odd.spark, path("results"))

    def read_rows():
        return (
            table.read()
            .select("id", "shard", "score", "magnitude", size("entity"))
            .collect()
        )

    scoring.replace_month(odd["posts"], scorer, "2017_03", table.path)
    assert table.partitions() == ["2017_03"] and {row[-1] for row in read_rows()} == {0}
    scoring.replace_month(odd["posts"], scorer, "2017_04", table.path)
    expected_rows = read_rows()
    march_files = table.read(["2017_03"]).inputFiles()
    with pytest.raises(Exception, match="made to fail"):
        failing_posts = odd["posts"].withColumn(
            "title", raise_error("made to fail").cast("string")
        )
        scoring.replace_month(failing_posts, scorer, "2017_04", table.path)
    assert_same_rows(read_rows(), expected_rows)
    scoring.replace_month(odd["posts"], scorer, "2017_04", table.path)
    assert_same_rows(read_rows(), expected_rows)
    assert table.read(["2017_03"]).inputFiles() == march_files


def test_reuses_only_valid_results_for_current_text(spark, path, eager_salting):
    rows = [(f"bot{n}", "same", None, 1) for n in range(20)]
    rows += [
        ("edited", "new", None, 99),
        ("like edited", "new", None, 1),
        ("failed", "x", "", 1),
        ("y", "x", "", 1),
    ]
    scores = {"bot0": 0.1, "bot1": 0.2, "edited": 0.3, "failed": 9999.0}
    loaded_at = datetime.fromtimestamp(50, timezone.utc)
    stored = [
        (post_id, score, 1.0, None, n, loaded_at)
        for n, (post_id, score) in enumerate(scores.items())
    ]
    ResultTable(spark, path("results")).append(
        spark.createDataFrame(stored, schemas.STORED_RESULT)
    )
    posts = spark.createDataFrame(
        rows, schemas.record(schemas.POST, retrieved_on=schemas.LONG)
    )
    added = reuse.reuse_results(posts, path("results")).select(
        "id", "copied_from", "score", "entity"
    )
    assert_same_rows(
        added.collect(), [(f"bot{n}", "bot1", 0.2, []) for n in range(2, 20)]
    )
    assert reuse.reuse_results(posts, path("results")).isEmpty()


def test_publishes_newest_posts_first(odd, path):
    topic = FolderTopic(odd.spark, path("topic"))
    sent = publishing.backfill_newest(
        odd["posts"], odd["scored_posts"], topic, "2017", wave_size=16
    )
    received = messages.decode(topic.read()).orderBy("publish_time", "message_id")
    assert (
        received.select("id").collect()
        == sent.orderBy("send_order").select("id").collect()
    )


def get_added_ids(spark, target):
    return (
        ResultTable(spark, target)
        .read()
        .filter("message_id IS NOT NULL")
        .select("id")
        .collect()
    )


def test_backfill_republishes_lost_posts(odd, analyzer, target, path):
    topic = LossyTopic(odd.spark, path("topic"), col("id") < "p135", times=1).create()
    pending = sql_rows("SELECT id FROM pending_of_2017", odd.folder)
    published_counts = publishing.backfill_until_done(
        odd["posts"], analyzer, topic, target, "2017"
    )
    assert published_counts == [
        len(pending),
        sum(post_id < "p135" for (post_id,) in pending),
        0,
    ]
    assert_same_rows(get_added_ids(odd.spark, target), pending)


def test_backfill_raises_when_no_messages_are_delivered(odd, analyzer, target, path):
    topic = LossyTopic(
        odd.spark, path("topic"), col("id").isNotNull(), times=99
    ).create()
    with pytest.raises(RuntimeError, match="not reaching"):
        publishing.backfill_until_done(odd["posts"], analyzer, topic, target, "2017")


def test_restarted_backfill_writes_each_post_exactly_once(
    odd, scorer, target, path, despite_crashes
):
    topic = FolderTopic(odd.spark, path("topic"))
    assert (
        publishing.backfill(odd["posts"], odd["scored_posts"], topic, "2017", cap=5)
        == 5
    )
    despite_crashes(
        lambda: publishing.backfill_until_done(
            odd["posts"], scorer, topic, target, "2017", cap=25
        )
    )
    assert_same_rows(
        get_added_ids(odd.spark, target),
        sql_rows("SELECT id FROM pending_of_2017", odd.folder),
    )


def drain(posts, scorer, path, cap):
    return (
        scoring.drain_backlog(posts, scorer, path("results"), cap)
        .select("run_no")
        .distinct()
        .count()
    )


def loop(posts, scorer, path, cap):
    topic = FolderTopic(posts.sparkSession, path("topic")).create()
    return (
        len(
            publishing.backfill_until_done(
                posts, scorer, topic, path("results"), "2017", cap
            )
        )
        - 1
    )


@pytest.mark.parametrize("work_off", [drain, loop])
def test_archive_and_target_scans_do_not_grow_with_round_count(
    spark, scorer, path, monkeypatch, work_off
):
    rows_read = spark.sparkContext.accumulator(0)
    target_scans = []
    original_scan = ParquetFolder.scan
    monkeypatch.setattr(
        ParquetFolder,
        "scan",
        lambda *args: target_scans.append(1) or original_scan(*args),
    )

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    columns = [
        "string(id)",
        "'good' AS title",
        "'' AS selftext",
        "'2017_01' AS shard",
        "1L AS retrieved_on",
    ]
    archive = spark.range(20, numPartitions=1).selectExpr(*columns)
    cumulative_counts = []
    for cap, expected_rounds in [(10, 2), (1, 20)]:
        posts = archive.mapInArrow(count_rows, archive.schema)
        assert (
            work_off(posts, scorer, lambda name: path(f"{name}{cap}"), cap)
            == expected_rounds
        )
        cumulative_counts.append((rows_read.value, len(target_scans)))
    assert cumulative_counts[1] == (
        2 * cumulative_counts[0][0],
        2 * cumulative_counts[0][1],
    )
