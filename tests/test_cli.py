"""End-to-end tests for the CLI. Service responses and the auth token are fake."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from tests.comparing import assert_same_rows, sql_rows
from textpulse import cli, schemas
from textpulse.catalog import discover_jobs
from textpulse.operators import messages
from textpulse.plans.backlog.publishing import backfill_until_done
from textpulse.plans.exchange.exports import read_reports
from textpulse.plans.models import annotation
from textpulse.sources.dataset import Dataset
from textpulse.sources.results import ResultTable
from textpulse.sources.tables import Table
from textpulse.sources.topics import FolderTopic


@pytest.fixture
def run(odd, path):
    """Return a function that runs a CLI command against the `odd` dataset and a shared result table."""
    return lambda *args: cli.main(
        [*args, "--data", odd.folder, "--target", path("results")], odd.spark
    )


def scores(spark, target):
    return ResultTable(spark, target).read().select("id", "score").collect()


def test_enrich_scores_published_probes(spark, path):
    cli.main(["probe", "--topic", path("topic"), "--count", "4"], spark)
    cli.main(
        [
            "enrich",
            "--data",
            path("no lists"),
            "--topic",
            path("topic"),
            "--target",
            path("results"),
        ],
        spark,
    )
    assert [row.score for row in scores(spark, path("results"))] == [0.375] * 4


def test_command_sequence_scores_entire_archive(spark, odd, path, run):
    run("import-results")
    run("score-month", "--month", "2016_12", "--cap", "3")
    run(
        "backfill",
        "--topic",
        path("topic"),
        "--prefix",
        "2017",
        "--cap",
        "5",
        "--newest-first",
    )
    run("enrich", "--topic", path("topic"))
    run("reuse")
    run("drain")
    existing_ids = [row.id for row in odd["scored_posts"].collect()]
    new_ids = {row.id for row in odd["posts"].collect()} - set(existing_ids)
    assert_same_rows(
        [row[:1] for row in scores(spark, path("results"))],
        [(post_id,) for post_id in [*existing_ids, *new_ids]],
    )


def test_named_jobs_run_from_cli_and_are_documented(spark, odd_dir, path):
    cli.main(
        ["run", "pending_backlog", "--data", odd_dir, "--output", path("out")], spark
    )
    assert spark.read.parquet(path("out")).count() == 3
    readme = Path(__file__).parents[1].joinpath("README.md").read_text(encoding="utf-8")
    assert [
        name
        for name, job in discover_jobs().items()
        if not job.__doc__ or f"`{name}`" not in readme
    ] == []


def test_jobs_are_listed_and_described_without_spark_session(capsys):
    cli.main(["jobs"])
    assert [
        line.partition(":")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(discover_jobs())
    cli.main(["jobs", "model_outages"])
    assert "Returns one row per outage" in " ".join(capsys.readouterr().out.split())


def test_maintenance_deduplicates_results_and_backfill_skips_purged_posts(
    spark, odd, path, run, capsys
):
    for command in (
        "import-results",
        "merge-answers",
        "refresh",
        "relink",
        "purge",
        "compact",
    ):
        run(command)
    withdrawn_sql = (
        "SELECT id FROM latest_posts WHERE selftext IN ('[deleted]', '[removed]')"
    )
    finished_sql = "SELECT id FROM latest_results UNION SELECT id FROM answers"
    expected_ids = sql_rows(f"{finished_sql} EXCEPT {withdrawn_sql}", odd.folder)
    assert_same_rows([row[:1] for row in scores(spark, path("results"))], expected_ids)

    run("export-reports", "--output", path("reports"))
    assert_same_rows(
        read_reports(spark, path("reports")).select("id").collect(), expected_ids
    )

    run("backfill", "--topic", path("topic"))
    published_ids = (
        messages.decode(FolderTopic(spark, path("topic")).read()).select("id").collect()
    )
    assert_same_rows(
        published_ids,
        sql_rows(
            f"SELECT id FROM posts EXCEPT ({finished_sql} UNION {withdrawn_sql})",
            odd.folder,
        ),
    )

    run("unused-folders")
    unused_folders = capsys.readouterr().out.split()
    active_files = ResultTable(spark, path("results")).read().inputFiles()
    assert len(unused_folders) == 5 and not any(
        folder in file for folder in unused_folders for file in active_files
    )


def test_backlog_commands_do_not_reinsert_purged_posts(
    spark, odd, scorer, path, run, monkeypatch
):
    monkeypatch.setitem(
        globals(), "neutral", lambda: lambda post_id, body: {"score": 0, "magnitude": 0}
    )
    run("import-results")
    run("purge")
    run("reuse")
    run("score-month", "--month", "2017_03")
    topic = FolderTopic(spark, path("topic")).create()
    backfill_until_done(odd["posts"], scorer, topic, path("results"), "2017")
    run("annotate", "--model", f"{__name__}:neutral")
    run("drain")
    run("enrich", "--query", "SELECT * FROM posts", "--only-pending")
    table = ResultTable(spark, path("results"))
    assert (
        not table.withdrawn_ids().isEmpty()
        and table.read().join(table.withdrawn_ids(), "id").isEmpty()
    )


def test_replace_month_overwrites_partition_of_imported_table(spark, odd, path, run):
    run("import-results", "--by-month")
    run("replace-month", "--month", "2017_03")
    stored_ids = (
        ResultTable(spark, path("results")).read(["2017_03"]).select("id").collect()
    )
    assert_same_rows(
        stored_ids,
        sql_rows("SELECT id FROM latest_posts WHERE shard = '2017_03'", odd.folder),
    )
    with pytest.raises(SystemExit, match="exists already"):
        run("import-results")


def test_load_dumps_populates_dataset_posts_table(spark, path):
    dump_dir = Path(path("dumps/shard=2017_04"))
    dump_dir.mkdir(parents=True)
    dump_dir.joinpath("posts.json").write_text(
        json.dumps({"id": "a", "title": "good", "retrieved_on": 1})
    )
    cli.main(
        [
            "load-dumps",
            "--dumps",
            path("dumps"),
            "--target",
            Dataset(spark, path("data")).path("posts"),
        ],
        spark,
    )
    cli.main(
        [
            "score-month",
            "--data",
            path("data"),
            "--month",
            "2017_04",
            "--target",
            path("results"),
        ],
        spark,
    )
    assert scores(spark, path("results")) == [("a", 0.5)]


def test_annotate_loads_custom_model_by_module_and_function(
    spark, odd, path, run, monkeypatch
):
    def by_length():
        return lambda post_id, body: {"score": 0, "magnitude": len(body)}

    monkeypatch.setitem(globals(), "by_length", by_length)
    run("annotate", "--model", f"{__name__}:by_length")
    actual = (
        ResultTable(spark, path("results"))
        .read()
        .selectExpr("id", "int(magnitude)")
        .collect()
    )
    assert_same_rows(
        actual,
        sql_rows(
            "SELECT id, length(concat(title, selftext)) + 2 FROM latest_posts",
            odd.folder,
        ),
    )


def test_service_token_is_read_at_request_time(run, monkeypatch):
    services = []
    monkeypatch.setattr(
        annotation,
        "annotate_posts",
        lambda posts, make_model, *_, **__: services.append(make_model()),
    )
    run(
        "annotate",
        "--endpoint",
        "https://language.example/v1",
        "--token-variable",
        "SERVICE_TOKEN",
    )
    monkeypatch.setenv("SERVICE_TOKEN", "made-up")
    assert services[0].headers() == {"Authorization": "Bearer made-up"}
    with pytest.raises(SystemExit, match="model or an endpoint"):
        run("annotate")


def test_export_table_appends_each_result_exactly_once(spark, path, run):
    for post_id in "ab":
        run("enrich", "--query", f"SELECT '{post_id}' AS id, 'good' AS title")
        run("export-table", "--table", "exported")
    run("export-table", "--table", "exported")
    assert_same_rows(
        spark.table("exported").select("id", "score").collect(),
        [("a", 0.5), ("b", 0.5)],
    )


def test_watch_resumes_from_checkpoint(spark, path, run):
    for _ in range(2):
        cli.main(["probe", "--topic", path("topic"), "--count", "3"], spark)
        run("watch", "hourly-mood", "--topic", path("topic"), "--lateness", "1 day")
    hourly_df = Table(spark, path("results"), schemas.record()).read()
    assert sum(row.messages for row in hourly_df.collect()) == 6
