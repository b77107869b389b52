"""Shared fixtures."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.odd_tables import generate_edge_case_rows, write_tables
from textpulse.operators import joins
from textpulse.operators.analyzer import Analyzer
from textpulse.session import build_session, settings_applied
from textpulse.sources import files
from textpulse.sources.dataset import Dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session that retries failed tasks and uses an unusual time zone, which must not affect results."""
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "6g",
    }
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds the datasets sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_rows())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def odd(spark, odd_dir) -> Dataset:
    return Dataset(spark, odd_dir)


@pytest.fixture
def path(tmp_path):
    """Return a function that builds paths in the test's temporary directory."""
    return lambda name: str(tmp_path / name)


@pytest.fixture
def eager_salting(monkeypatch):
    """Lower the salting thresholds so that a few rows are enough to make a hot key."""
    monkeypatch.setattr(joins, "SALT_FROM_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 5)


@pytest.fixture
def as_if_large(spark, monkeypatch, eager_salting):
    """Force large-table query plans by disabling broadcast joins and salting hot keys."""
    for limit in (
        "SURELY_SMALL_BYTES",
        "MAX_BROADCAST_BYTES",
        "MAX_BROADCAST_ROWS",
        "MAX_NARROWING_BYTES",
    ):
        monkeypatch.setattr(joins, limit, 0)
    with settings_applied(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def despite_crashes(monkeypatch):
    """Return a runner that injects a crash after each commit and restarts the job until it succeeds."""
    original_move = files.move

    def commit_and_crash(spark, source, target):
        original_move(spark, source, target)
        if target.endswith("/pending"):
            raise SystemError("injected crash")

    def run_with_restarts(job):
        with monkeypatch.context() as patch:
            patch.setattr(files, "move", commit_and_crash)
            for restarts in range(50):
                try:
                    result = job()
                except (SystemError, StreamingQueryException) as error:
                    assert "injected crash" in str(error)
                else:
                    assert restarts > 0
                    return result
        raise AssertionError("The job makes no progress.")

    return run_with_restarts


@pytest.fixture(scope="session")
def word_lists(spark, tmp_path_factory) -> dict:
    """Return lexicon, alias and catalog tables small enough to verify results by hand."""
    valences = {
        "love": 3,
        "great": 3,
        "happy": 3,
        "good": 2,
        "bad": -2,
        "awful": -3,
        "not": 0,
        "never": 0,
    }
    aliases = {
        "paris": "Paris",
        "london": "London",
        "new york": "New York",
        "nyc": "New York",
        "york": "York",
    }
    aliases |= {
        "hotel": "hotel",
        "york city": "York City",
        "the new york hotel": "Too Long",
    }
    catalog = [
        (
            "Paris",
            "LOCATION",
            {"wikipedia_url": "https://wiki.example/Paris", "mid": "/x/paris"},
        ),
        ("London", "LOCATION", {"wikipedia_url": "https://wiki.example/London"}),
        ("York", "LOCATION", {"mid": "/x/york"}),
        ("hotel", None, None),
    ]
    tables = {
        "lexicon": [
            (term, valence, valence == 0) for term, valence in valences.items()
        ],
        "entity_aliases": list(aliases.items()),
        "entity_catalog": catalog,
    }
    dataset = Dataset(spark, write_tables(tmp_path_factory.mktemp("lists"), tables))
    return {
        name: dataset[table]
        for name, table in zip(["lexicon", "aliases", "catalog"], tables)
    }


@pytest.fixture(scope="session")
def analyzer(word_lists) -> Analyzer:
    return Analyzer(**word_lists)


@pytest.fixture(scope="session")
def scorer(word_lists) -> Analyzer:
    """Return an analyzer that only scores document sentiment."""
    return Analyzer(word_lists["lexicon"])
