"""Command-line interface: ``python -m textpulse COMMAND --help``.

Commands read their input tables from the dataset at ``--data`` and operate on the table at ``--target``.
Side outputs, such as rejected records, are written to a table next to the target.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import os
import pkgutil
import re
from collections.abc import Callable, Sequence
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

import textpulse
from textpulse import schemas
from textpulse.catalog import discover_jobs
from textpulse.learning.analysis import (
    LearnedAnalyzer,
    labelled_documents,
    train_analysis,
)
from textpulse.operators.analyzer import Analyzer, Enricher
from textpulse.operators.annotate import RetryPolicy
from textpulse.operators.latest import get_latest_crawls
from textpulse.operators.staging import repartition_if_small, stage
from textpulse.plans.backlog import publishing, reuse, scoring
from textpulse.plans.enrichment.enrich import enrich
from textpulse.plans.enrichment.shared_table import enrich_named_table
from textpulse.plans.exchange import exports, loading
from textpulse.plans.maintenance import cleanup, linking, rescoring
from textpulse.plans.models import annotation, answers, months
from textpulse.session import build_session, new_run_folder
from textpulse.sources.dataset import TABLES, Dataset
from textpulse.sources.hosted import HostedModel
from textpulse.sources.posts import generate_probe_posts, read_months
from textpulse.sources.results import ResultTable
from textpulse.sources.starter_lexicon import build_starter_lexicon
from textpulse.sources.tables import Table, get_companion_path
from textpulse.sources.topics import open_topic
from textpulse.streaming import enrichment, entities, traffic
from textpulse.streaming.annotation import start_annotation
from textpulse.streaming.publishing import start_publishing
from textpulse.streaming.runner import get_default_checkpoint_path, await_termination

log = logging.getLogger(__name__)

LIVE_VIEWS = {
    "current-results": enrichment.start_current_results,
    "hourly-mood": traffic.start_hourly_mood,
    "entity-windows": entities.start_entity_windows,
    "entity-totals": entities.start_entity_totals,
    "entity-bursts": entities.start_entity_bursts,
    "negative-alerts": entities.start_negative_alerts,
}


class Option(NamedTuple):
    """A flag or positional argument with its ``argparse`` settings."""

    name: str
    settings: dict[str, Any]


Handler = Callable[[Dataset, argparse.Namespace], None]
_COMMANDS: dict[str, tuple[Handler, Sequence[Option]]] = {}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = argparse.ArgumentParser(prog="textpulse", description=textpulse.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for option in (DATA, *options):
            subparser.add_argument(option.name, **option.settings)
    jobs_parser = subparsers.add_parser(
        "jobs", help=_describe_jobs.__doc__, description=_describe_jobs.__doc__
    )
    jobs_parser.add_argument("job", nargs="?", choices=discover_jobs(), metavar="JOB")
    jobs_parser.set_defaults(handler=None)

    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(textpulse.__name__).setLevel(logging.INFO)
    if args.handler:
        args.handler(Dataset(spark or build_session(), args.data), args)
    else:
        _describe_jobs(args.job)


def _option(name: str, help: str, **settings: Any) -> Option:
    return Option(name, {"help": help, **settings})


def _command(name: str, *options: Option) -> Callable[[Handler], Handler]:
    def register(handler: Handler) -> Handler:
        _COMMANDS[name] = (handler, options)
        return handler

    return register


DATA = _option(
    "--data", "folder of input tables (default: the current one)", default="."
)
TARGET = _option(
    "--target",
    "the table to work on: a Parquet folder, or catalog:NAME to append to",
    required=True,
)
TOPIC = _option("--topic", "a folder, or kafka://HOST:PORT/NAME", required=True)
MONTH = _option("--month", "a shard, such as 2017_04", required=True)
PREFIX = _option(
    "--prefix",
    "start of the shard names, such as a year (default: all shards)",
    default="",
)
INTERVAL = _option(
    "--interval",
    "keep following the topic, as in '1 minute' (default: stop when caught up)",
)
LATENESS = _option(
    "--lateness",
    "bound the state by dropping later messages, as in '3 days' (default: accept all)",
)
CHECKPOINT = _option(
    "--checkpoint", "folder for the stream's progress (default: beside the target)"
)
RUN_CAP = _option(
    "--cap",
    "most posts per run (default: %(default)s)",
    type=int,
    default=scoring.RUN_CAP,
)
QUERY = _option(
    "--query",
    "SQL giving id, title and selftext; it may name the dataset's tables, such as posts",
)
MODELS = _option(
    "--models",
    "analyse with the models that 'train' saved in this folder (default: the word lists)",
)
ATTEMPTS = _option(
    "--attempts",
    "most calls per post (default: %(default)s)",
    type=int,
    default=RetryPolicy.attempts,
)
PAUSE = _option(
    "--pause",
    "seconds before a retry (default: %(default)s)",
    type=float,
    default=RetryPolicy.pause,
)
CONCURRENT_CALLS = _option(
    "--max-concurrent-calls", "over the whole cluster (default: one per task)", type=int
)


@_command(
    "load-dumps",
    TARGET,
    _option("--dumps", "folder of the folders shard=MONTH", required=True),
)
def _load_dumps(data: Dataset, args: argparse.Namespace) -> None:
    """Build the posts table from monthly JSON Lines dumps."""
    load_stats = loading.load_dumps(
        data.spark,
        args.dumps,
        args.target,
        get_companion_path(args.target, "quarantine"),
    )
    for shard in load_stats.orderBy("shard").collect():
        log.info("Loaded %s", shard.asDict())


@_command(
    "import-results",
    TARGET,
    _option("--by-month", "divide it, for replace-month", action="store_true"),
)
def _import_results(data: Dataset, args: argparse.Namespace) -> None:
    """Create a result table from the dataset's stored results."""
    table = ResultTable(data.spark, args.target)
    if table.exists():
        raise SystemExit(f"{args.target} exists already.")
    if args.by_month:
        scoring.write_results_by_month(data["scored_posts"], data["posts"], args.target)
    else:
        table.append(data["scored_posts"])


@_command(
    "enrich",
    TARGET,
    QUERY,
    MODELS,
    _option(
        "--only-pending",
        "skip the query's posts that already have a result",
        action="store_true",
    ),
    _option("--topic", "a folder or kafka://HOST:PORT/NAME, read if there is no query"),
    CHECKPOINT,
    INTERVAL,
    LATENESS,
)
def _enrich(data: Dataset, args: argparse.Namespace) -> None:
    """Add sentiment and entities to posts from a SQL query or a topic."""
    enrich(
        data.spark,
        _build_enricher(data, args.models),
        target=args.target,
        query=args.query,
        tables=_get_referenced_tables(args.query, data),
        only_pending=args.only_pending,
        topic=args.topic,
        checkpoint=args.checkpoint,
        interval=args.interval,
        lateness=args.lateness,
    )


@_command(
    "enrich-table",
    _option(
        "--dataset",
        "a database of the session's catalog, which must exist",
        required=True,
    ),
    _option("--table", "the result table in it, created if absent", required=True),
    _option("--topic", "a folder or kafka://HOST:PORT/NAME, read before the query"),
    QUERY,
    MODELS,
    _option(
        "--checkpoint",
        "folder for the stream's progress (default: hidden in the table's location)",
    ),
)
def _enrich_table(data: Dataset, args: argparse.Namespace) -> None:
    """Append results to a catalog table shared with other writers, without changing its schema."""
    enrich_named_table(
        data.spark,
        _build_enricher(data, args.models),
        args.dataset,
        args.table,
        topic=args.topic and open_topic(data.spark, args.topic),
        query=args.query,
        tables=_get_referenced_tables(args.query, data),
        checkpoint=args.checkpoint,
    )


@_command("train", _option("--models", "a new folder for the models", required=True))
def _train(data: Dataset, args: argparse.Namespace) -> None:
    """Train local models on all stored results to approximate the external model's full analysis."""
    train_analysis(
        stage(
            repartition_if_small(
                labelled_documents(data["posts"], data["scored_posts"])
            )
        ),
        args.models,
    )


@_command(
    "annotate",
    TARGET,
    PREFIX,
    _option("--model", "MODULE:FUNCTION that makes your model"),
    _option("--endpoint", "address of a hosted service, used if there is no model"),
    _option(
        "--token-variable",
        "the executors' environment variable that holds the service's bearer token",
    ),
    _option("--language", "language to tell the service (default: it detects one)"),
    ATTEMPTS,
    PAUSE,
    _option(
        "--backoff",
        "growth of the pause (default: %(default)s)",
        type=float,
        default=RetryPolicy.backoff,
    ),
    CONCURRENT_CALLS,
    _option(
        "--mark-failures",
        "store failed posts with the failure mark",
        action="store_true",
    ),
    _option(
        "--document-only",
        "neither ask for entities nor store them",
        action="store_true",
    ),
    _option("--cap", "most posts to analyse (default: all that are pending)", type=int),
    _option(
        "--topic",
        "analyse the messages of this folder or kafka://HOST:PORT/NAME instead of the archive",
    ),
    CHECKPOINT,
    INTERVAL,
)
def _annotate(data: Dataset, args: argparse.Namespace) -> None:
    """Annotate pending posts, or posts from a topic, with a custom model or a hosted service."""
    if args.model:
        model_factory = pkgutil.resolve_name(args.model)
    elif args.endpoint:
        get_headers = partial(_bearer_token, args.token_variable)
        model_factory = partial(
            HostedModel,
            args.endpoint,
            get_headers,
            args.language,
            entities=not args.document_only,
        )
    else:
        raise SystemExit("Give a model or an endpoint.")
    rejects_path = get_companion_path(
        args.target, "rejected_messages" if args.topic else "rejects"
    )
    if args.topic:
        if (
            args.cap is not None
            or args.prefix
            or args.mark_failures
            or args.document_only
        ):
            raise SystemExit(
                "--cap, --prefix, --mark-failures and --document-only are for the archive, not a topic."
            )
        topic = open_topic(data.spark, args.topic)
        retry = RetryPolicy(args.attempts, args.pause, args.backoff)
        paths = (
            args.target,
            rejects_path,
            args.checkpoint or get_default_checkpoint_path(args.target, topic),
        )
        concurrency = args.max_concurrent_calls
        await_termination(
            start_annotation(
                topic.stream(), model_factory, *paths, args.interval, retry, concurrency
            )
        )
        return
    annotation.annotate_posts(
        get_latest_crawls(read_months(data["posts"], args.prefix)),
        model_factory,
        args.target,
        rejects_path,
        attempts=args.attempts,
        pause=args.pause,
        backoff=args.backoff,
        max_concurrent_calls=args.max_concurrent_calls,
        mark_failures=args.mark_failures,
        entities=not args.document_only,
        cap=args.cap,
    )


@_command(
    "annotate-months",
    TARGET,
    _option(
        "--service",
        "MODULE:FUNCTION that makes an object with a document_sentiment method",
        required=True,
    ),
    _option("--months", "the shards to work off (default: all)", nargs="+"),
    _option(
        "--checkpoint", "folder for each run's answers (default: beside the target)"
    ),
    RUN_CAP,
    ATTEMPTS,
    PAUSE,
    CONCURRENT_CALLS,
)
def _annotate_months(data: Dataset, args: argparse.Namespace) -> None:
    """Get document sentiment for all unattempted posts from a custom service, in resumable runs by month."""
    months.score_months(
        data["posts"],
        pkgutil.resolve_name(args.service),
        args.target,
        args.months,
        args.cap,
        args.attempts,
        args.pause,
        checkpoint=args.checkpoint,
        max_concurrent_calls=args.max_concurrent_calls,
    )


@_command("score-month", TARGET, MONTH, RUN_CAP)
def _score_month(data: Dataset, args: argparse.Namespace) -> None:
    """Score the next batch of pending posts for one month."""
    scoring.score_month(
        data["posts"], Analyzer(_lexicon(data)), args.month, args.target, args.cap
    )


@_command("drain", TARGET, RUN_CAP)
def _drain(data: Dataset, args: argparse.Namespace) -> None:
    """Score all pending posts, month by month, in size-limited batches."""
    scoring.drain_backlog(
        data["posts"], Analyzer(_lexicon(data)), args.target, args.cap
    )


@_command("replace-month", TARGET, MONTH)
def _replace_month(data: Dataset, args: argparse.Namespace) -> None:
    """Rescore all posts for one month in a table partitioned by month."""
    scoring.replace_month(
        data["posts"], Analyzer(_lexicon(data)), args.month, args.target
    )


@_command("reuse", TARGET)
def _reuse(data: Dataset, args: argparse.Namespace) -> None:
    """Reuse existing results for pending posts with identical text."""
    reuse.reuse_results(data["posts"], args.target)


@_command(
    "backfill",
    TARGET,
    TOPIC,
    PREFIX,
    _option(
        "--cap",
        "most posts to publish (default: %(default)s)",
        type=int,
        default=publishing.BACKFILL_CAP,
    ),
    _option(
        "--newest-first",
        "send the most recently written posts first",
        action="store_true",
    ),
)
def _backfill(data: Dataset, args: argparse.Namespace) -> None:
    """Publish posts without a result to a topic, excluding purged posts."""
    publish = publishing.backfill_newest if args.newest_first else publishing.backfill
    excluded_ids = ResultTable(data.spark, args.target, read_only=True).settled_ids()
    publish(
        data["posts"],
        excluded_ids,
        open_topic(data.spark, args.topic),
        args.prefix,
        args.cap,
    )


@_command("merge-answers", TARGET)
def _merge_answers(data: Dataset, args: argparse.Namespace) -> None:
    """Merge responses from the dataset's model call log into the results."""
    answers.merge_answers(data["model_calls"], args.target)


@_command("refresh", TARGET)
def _refresh(data: Dataset, args: argparse.Namespace) -> None:
    """Reanalyse posts that were edited after they were scored."""
    rescoring.refresh_stale_results(data["posts"], _build_analyzer(data), args.target)


@_command("relink", TARGET)
def _relink(data: Dataset, args: argparse.Namespace) -> None:
    """Backfill missing links on stored entities from the entity catalog."""
    linking.relink(data["entity_aliases"], data["entity_catalog"], args.target)


@_command("purge", TARGET)
def _purge(data: Dataset, args: argparse.Namespace) -> None:
    """Remove the results of posts that were deleted at the source."""
    cleanup.purge_deleted_post_results(data["posts"], args.target)


@_command("compact", TARGET)
def _compact(data: Dataset, args: argparse.Namespace) -> None:
    """Deduplicate the result table, keeping the best row per post."""
    cleanup.compact(
        data.spark, args.target, get_companion_path(args.target, "quarantine")
    )


@_command("unused-folders", TARGET)
def _unused_folders(data: Dataset, args: argparse.Namespace) -> None:
    """List a table's folders left by overwritten data and abandoned writes, for retention cleanup."""
    for folder in Table(
        data.spark, args.target, schemas.record(), read_only=True
    ).unused_folders():
        print(folder)


@_command(
    "export-reports",
    TARGET,
    _option("--output", "new folder for the JSON lines", required=True),
)
def _export_reports(data: Dataset, args: argparse.Namespace) -> None:
    """Write a JSON report of each post's latest result."""
    exports.write_reports(
        ResultTable(data.spark, args.target, read_only=True).read(), args.output
    )


@_command(
    "export-table",
    TARGET,
    _option("--table", "name of a table in the session's catalog", required=True),
    _option("--format", "its data source (default: %(default)s)", default="parquet"),
)
def _export_table(data: Dataset, args: argparse.Namespace) -> None:
    """Append the results written since the last export to a catalog table."""
    results = ResultTable(data.spark, args.target, read_only=True).read()
    exports.append_to_catalog(results, args.table, format=args.format)


@_command(
    "watch",
    _option("view", "one of: %(choices)s", choices=LIVE_VIEWS, metavar="VIEW"),
    TARGET,
    TOPIC,
    INTERVAL,
    LATENESS,
)
def _watch(data: Dataset, args: argparse.Namespace) -> None:
    """Run a streaming query that maintains a live view of a topic."""
    stream = open_topic(data.spark, args.topic).stream()
    if args.lateness:
        stream = stream.withWatermark("publish_time", args.lateness)
    start_query = LIVE_VIEWS[args.view]
    await_termination(
        start_query(
            stream,
            _build_analyzer(data),
            args.target,
            get_companion_path(args.target, "checkpoint"),
            args.interval,
        )
    )


@_command(
    "probe",
    TOPIC,
    _option("--count", "how many (default: %(default)s)", type=int, default=10),
    _option("--seed", "gives the same ids each time (default: new ones)"),
    _option(
        "--interval",
        "keep publishing that many at this pace, as in '1 minute' (default: once)",
    ),
)
def _probe(data: Dataset, args: argparse.Namespace) -> None:
    """Publish posts with known positive sentiment to smoke-test a deployment."""
    topic = open_topic(data.spark, args.topic)
    probes = generate_probe_posts(
        data.spark, args.count, args.seed, streaming=bool(args.interval)
    )
    if args.interval:
        checkpoint = new_run_folder(data.spark, "probes")
        start_publishing(
            probes, topic, checkpoint, args.interval, attributes=True
        ).awaitTermination()
    else:
        topic.publish(probes, attributes=True)


@_command(
    "run",
    _option(
        "job",
        "a name that the command jobs lists",
        choices=discover_jobs(),
        metavar="JOB",
    ),
    _option(
        "--output",
        "new folder for the result as Parquet (default: show its first rows)",
    ),
)
def _run(data: Dataset, args: argparse.Namespace) -> None:
    """Run a named job on the dataset and show or save its result."""
    result = discover_jobs()[args.job](data.spark, data.folder)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _describe_jobs(name: str | None) -> None:
    """List the named jobs, or describe one in full."""
    if name:
        print(inspect.getdoc(discover_jobs()[name]))
        return
    for job in discover_jobs().values():
        print(f"{job.__name__}: {job.__doc__.splitlines()[0]}")


def _get_referenced_tables(query: str | None, data: Dataset) -> dict[str, DataFrame]:
    table_names = TABLES.keys() & re.findall(r"\w+", (query or "").lower())
    return {name: df for name in table_names if (df := data.get(name)) is not None}


def _build_enricher(data: Dataset, models_dir: str | None) -> Enricher:
    return LearnedAnalyzer(models_dir) if models_dir else _build_analyzer(data)


def _build_analyzer(data: Dataset) -> Analyzer:
    return Analyzer(
        _lexicon(data), data.get("entity_aliases"), data.get("entity_catalog")
    )


def _lexicon(data: Dataset) -> DataFrame:
    lexicon = data.get("lexicon")
    if lexicon is not None:
        return lexicon
    log.warning("There is no %s; using the starter lexicon.", data.path("lexicon"))
    return build_starter_lexicon(data.spark)


def _bearer_token(variable: str | None) -> dict[str, str]:
    """Build auth headers from the executor's environment, so the token is never serialized with a task."""
    return {"Authorization": f"Bearer {os.environ[variable]}"} if variable else {}
