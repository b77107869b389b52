"""Streaming views of entity sentiment: sliding windows, running totals, bursts and alerts."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    create_map,
    desc,
    explode,
    expr,
    inline,
    lit,
    make_dt_interval,
    struct,
    transform,
    unix_seconds,
    when,
    window,
)
from pyspark.sql.types import ArrayType, StructType
from pyspark.sql.streaming import StreamingQuery

from textpulse import schemas
from textpulse.functions import sentiment, utc
from textpulse.operators import messages
from textpulse.operators.analyzer import Analyzer
from textpulse.operators.joins import LookupTable
from textpulse.operators.latest import get_latest_messages
from textpulse.operators.ordering import merge_spans, top_per_group, with_lagged_values
from textpulse.operators.staging import cached
from textpulse.schemas import BOOLEAN, LONG, STRING, TIMESTAMP
from textpulse.sources.dataset import Dataset
from textpulse.sources.tables import Batch, Table
from textpulse.streaming.replay import replay_topic
from textpulse.streaming.runner import start_stream, parse_unique_documents
from textpulse.streaming.views import DailyTable, LatestPostTable, summed

ENTITY_WINDOW = schemas.record(
    window_start=TIMESTAMP, entity_name=STRING, messages=LONG, mentions=LONG, net=LONG
)
ENTITY_CONTRIBUTION = schemas.record(
    entity_name=STRING, mentions=LONG, net=LONG, gross=LONG
)
POST_CONTRIBUTIONS = schemas.record(
    id=STRING,
    message_id=LONG,
    publish_time=TIMESTAMP,
    shares=ArrayType(ENTITY_CONTRIBUTION),
)
ENTITY_TOTAL = schemas.record(
    entity_name=STRING, posts=LONG, mentions=LONG, net=LONG, gross=LONG
)
ENTITY_BURST = schemas.record(
    entity_name=STRING,
    first_time=TIMESTAMP,
    last_time=TIMESTAMP,
    messages=LONG,
    mentions=LONG,
    net=LONG,
)
ENTITY_ALERT = schemas.record(
    entity_name=STRING, message_id=LONG, id=STRING, publish_time=TIMESTAMP
)
ENTITY_POLARITY = schemas.record(ENTITY_ALERT, negative=BOOLEAN)


def start_entity_windows(
    stream: DataFrame,
    analyzer: Analyzer,
    target: str,
    checkpoint: str,
    interval: str | None = None,
    length: str = "6 hours",
    slide: str = "2 hours",
) -> StreamingQuery:
    """Start a query that aggregates entity mentions over sliding windows."""
    table = DailyTable(stream.sparkSession, target, ENTITY_WINDOW, "window_start")
    keys = ["window_start", "entity_name"]

    def aggregate_by_window(docs: DataFrame) -> DataFrame:
        window_start = window("publish_time", length, slide)["start"].alias(
            "window_start"
        )
        contributions = _extract_entity_mentions(docs, analyzer).select(
            window_start, "entity_name", lit(1).alias("messages"), "mentions", "net"
        )
        return summed(contributions, keys)

    return start_stream(
        parse_unique_documents(stream),
        checkpoint,
        partial(table.add_up, keys=keys),
        interval,
        prepare=aggregate_by_window,
    )


def start_entity_totals(
    stream: DataFrame,
    analyzer: Analyzer,
    target: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that maintains per-entity totals over the latest version of each post.

    A ledger table in the checkpoint records each post's contribution so it can be retracted when a newer
    version arrives. The totals are committed first, so a retry of that write sees the ledger unchanged.
    In both tables, only the files that contain one of the batch's keys are rewritten.
    """
    totals_table = Table(stream.sparkSession, target, ENTITY_TOTAL)
    ledger_table = LatestPostTable(
        stream.sparkSession, f"{checkpoint}/ledger", POST_CONTRIBUTIONS
    )

    def compute_latest_contributions(docs: DataFrame) -> DataFrame:
        contributions = collect_list(
            when(col("mentions") > 0, struct(*ENTITY_CONTRIBUTION.names))
        ).alias("shares")
        return (
            analyzer.entity_tallies(get_latest_messages(docs))
            .groupBy("id", "message_id", "publish_time")
            .agg(contributions)
        )

    def update_totals(incoming: DataFrame, batch: Batch) -> None:
        with cached(_changes(incoming, ledger_table.look_up(incoming))) as deltas:
            totals_table.amend(
                lambda existing: existing.join(deltas, "entity_name", "left_semi"),
                lambda existing: summed(
                    deltas.unionByName(existing), ["entity_name"]
                ).filter(col("posts") > 0),
                batch=batch,
            )
        ledger_table.merge(incoming, batch)

    docs = messages.message_documents(messages.decode(stream))
    return start_stream(
        docs, checkpoint, update_totals, interval, prepare=compute_latest_contributions
    )


def _changes(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return per-entity deltas: the contributions of new or updated posts minus those of the versions they replace."""
    version = struct("publish_time", "message_id")
    previous = existing.select(
        "id", version.alias("earlier"), col("shares").alias("earlier_shares")
    )
    updates = incoming.join(previous, "id", "left").filter(
        col("earlier").isNull() | (version > col("earlier"))
    )
    contributions_by_sign = create_map(lit(1), "shares", lit(-1), "earlier_shares")
    contributions = updates.select(
        explode(contributions_by_sign).alias("posts", "shares")
    ).select("posts", inline("shares"))
    deltas = contributions.withColumns(
        {name: col(name) * col("posts") for name in ENTITY_CONTRIBUTION.names[1:]}
    )
    return summed(deltas, ["entity_name"])


def start_entity_bursts(
    stream: DataFrame,
    analyzer: Analyzer,
    target: str,
    checkpoint: str,
    interval: str | None = None,
    gap_seconds: int = 30 * utc.MINUTE,
) -> StreamingQuery:
    """Start a query that sessionizes each entity's messages into bursts, split at gaps over ``gap_seconds``.

    Messages in the same ``gap_seconds`` time bucket always share a burst, so they are pre-aggregated per bucket.
    A late bucket can extend or merge existing bursts. Only bursts within one gap of the entity's time range in the
    batch are recomputed.
    """
    table = DailyTable(stream.sparkSession, target, ENTITY_BURST, "last_time")

    def aggregate_by_bucket(docs: DataFrame) -> DataFrame:
        return (
            _extract_entity_mentions(docs, analyzer)
            .groupBy("entity_name", utc.floor_timestamp("publish_time", gap_seconds))
            .agg(
                F.min("publish_time").alias("first_time"),
                F.max("publish_time").alias("last_time"),
                count("*").alias("messages"),
                F.sum("mentions").alias("mentions"),
                F.sum("net").alias("net"),
            )
            .select(*ENTITY_BURST.names)
        )

    def update_bursts(buckets: DataFrame, batch: Batch) -> None:
        gap = make_dt_interval(secs=lit(gap_seconds))
        bounds = [
            (F.min("first_time") - gap).alias("since"),
            (F.max("last_time") + gap).alias("until"),
        ]
        affected_ranges = LookupTable(
            buckets.groupBy("entity_name").agg(*bounds), "entity_name"
        )
        is_affected = expr(
            "coalesce(last_time >= since AND first_time <= until, false)"
        )

        def merge_bursts(existing: DataFrame) -> DataFrame:
            affected, unaffected = (
                affected_ranges.join(existing)
                .filter(condition)
                .select(*ENTITY_BURST.names)
                for condition in (is_affected, ~is_affected)
            )
            merged = merge_spans(
                buckets.union(affected),
                ["entity_name"],
                gap_seconds,
                ["messages", "mentions", "net"],
            )
            return merged.unionByName(unaffected)

        days = table.days_from(_get_start_partition(buckets, "first_time", gap_seconds))
        table.amend(
            lambda existing: affected_ranges.join(existing).filter(is_affected),
            merge_bursts,
            days,
            batch,
        )

    return start_stream(
        parse_unique_documents(stream),
        checkpoint,
        update_bursts,
        interval,
        prepare=aggregate_by_bucket,
    )


def start_negative_alerts(
    stream: DataFrame,
    analyzer: Analyzer,
    target: str,
    checkpoint: str,
    interval: str | None = None,
    streak: int = 3,
) -> StreamingQuery:
    """Start a query that maintains one alert per run of ``streak`` or more negative messages about an entity.

    A late message can create, move or cancel an alert, so each entity's alerts are recomputed from the day of its
    earliest message in the batch. To support this, the checkpoint stores all polarity records, partitioned by day.
    A second table stores the last ``streak`` records per entity and day, which is enough lookback for earlier days.
    """
    spark = stream.sparkSession
    alerts_table = DailyTable(spark, target, ENTITY_ALERT, "publish_time")
    polarity_table = DailyTable(
        spark, f"{checkpoint}/verdicts", ENTITY_POLARITY, "publish_time"
    )
    lookback_table = DailyTable(
        spark, f"{checkpoint}/day_ends", ENTITY_POLARITY, "publish_time"
    )
    newest_first = [desc("publish_time"), desc("message_id")]

    def classify_polarity(docs: DataFrame) -> DataFrame:
        return _extract_entity_mentions(docs, analyzer).select(
            *ENTITY_ALERT.names, (col("net") < 0).alias("negative")
        )

    def update_alerts(incoming: DataFrame, batch: Batch) -> None:
        polarity_table.append(incoming, batch)
        lookback_table.merge(
            incoming,
            lambda df: top_per_group(df, ["entity_name", "day"], newest_first, streak),
            batch,
        )
        start_day = _get_start_partition(incoming, "publish_time")
        since = F.min(utc.timestamp_to_date("publish_time")).alias("since")
        affected_ranges = LookupTable(
            incoming.groupBy("entity_name").agg(since), "entity_name"
        )
        is_affected = expr("coalesce(day >= since, false)")
        affected = affected_ranges.join(
            polarity_table.read(polarity_table.days_from(start_day)), "inner"
        ).filter(is_affected)
        lookback = affected_ranges.join(lookback_table.read(), "inner").filter(
            ~is_affected
        )
        alerts = (
            _detect_negative_streaks(affected.union(lookback), streak)
            .filter(is_affected)
            .select(*ENTITY_ALERT.names)
        )
        alerts_table.amend(
            lambda existing: affected_ranges.join(existing).filter(is_affected),
            lambda existing: alerts.union(
                affected_ranges.join(existing)
                .filter(~is_affected)
                .select(*ENTITY_ALERT.names)
            ),
            alerts_table.days_from(start_day),
            batch,
        )

    return start_stream(
        parse_unique_documents(stream),
        checkpoint,
        update_alerts,
        interval,
        prepare=classify_polarity,
    )


def _detect_negative_streaks(polarities: DataFrame, streak: int) -> DataFrame:
    """Return the negative rows immediately preceded by exactly ``streak - 1`` negative rows for the same entity."""
    minute = utc.floor_timestamp("publish_time", utc.MINUTE)
    lagged = with_lagged_values(
        polarities,
        "entity_name",
        minute,
        ["publish_time", "message_id"],
        "negative",
        streak,
    )
    previous_flags = transform(
        "previous", lambda is_negative: coalesce(is_negative, lit(False))
    )
    return lagged.filter(
        col("negative") & (array_position(previous_flags, False) == streak)
    )


def _extract_entity_mentions(docs: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Return one row per message and mentioned entity."""
    return analyzer.entity_tallies(docs).filter(col("mentions") > 0)


def _get_start_partition(
    df: DataFrame, time_col: str, lookback_seconds: int = 0
) -> str:
    """Return the day partition value for the earliest ``time_col`` minus ``lookback_seconds``."""
    return str(
        df.agg(
            utc.epoch_to_date(unix_seconds(F.min(time_col)) - lookback_seconds)
        ).first()[0]
    )


def _replay_archived_topic(
    spark: SparkSession, data_dir: str, start_query: Callable, schema: StructType
) -> DataFrame:
    """Replay the archived topic through a streaming query and return its output table."""
    dataset = Dataset(spark, data_dir)
    target = dataset.output("view")
    analyzer = Analyzer(dataset["lexicon"], dataset["entity_aliases"])
    start_query(
        replay_topic(dataset).stream(), analyzer, target, dataset.output("checkpoint")
    ).awaitTermination()
    return Table(spark, target, schema).read()


def stream_entity_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor mentions and sentiment per entity over six-hour windows that slide every two hours.

    Returns one row per ``window_start`` and entity: the number of ``messages`` that mention it, its total
    ``mentions``, and their ``score``.
    """
    windows = _replay_archived_topic(
        spark, data_dir, start_entity_windows, ENTITY_WINDOW
    )
    score = sentiment.score(count="mentions").alias("score")
    return windows.select("window_start", "entity_name", "messages", "mentions", score)


def stream_entity_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running totals per entity, retracting a post's contribution when a newer version arrives.

    Returns one row per entity mentioned in any post's latest message: its ``posts``, its ``mentions``, and their
    ``score`` and ``magnitude``.
    """
    totals = _replay_archived_topic(spark, data_dir, start_entity_totals, ENTITY_TOTAL)
    return totals.select(
        "entity_name", "posts", "mentions", *sentiment.measures("mentions")
    )


def stream_entity_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the messages about each entity into bursts and score their sentiment.

    A gap of more than 30 minutes ends a burst. Returns one row per burst, open or closed: its ``first_time``
    and ``last_time``, its ``messages``, and the ``score`` of the entity's mentions.
    """
    bursts = _replay_archived_topic(spark, data_dir, start_entity_bursts, ENTITY_BURST)
    score = sentiment.score(count="mentions").alias("score")
    return bursts.select("entity_name", "first_time", "last_time", "messages", score)


def stream_negative_entity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise an alert when three consecutive messages about an entity are negative.

    Returns one row per negative streak, regardless of its length: the entity, and the third message's
    ``message_id``, post ``id`` and ``publish_time``.
    """
    return _replay_archived_topic(
        spark, data_dir, start_negative_alerts, ENTITY_ALERT
    ).select(*ENTITY_ALERT.names)
