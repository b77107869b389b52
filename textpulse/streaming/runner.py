"""Run streaming queries with exactly-once table writes."""

from __future__ import annotations

import hashlib
import logging
import uuid
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from textpulse.operators import messages
from textpulse.operators.staging import cached
from textpulse.session import settings_applied
from textpulse.sources import files
from textpulse.sources.tables import Batch, get_companion_path, is_catalog_table
from textpulse.sources.topics import Topic

log = logging.getLogger(__name__)

# Applied unless set on the session. State grows with the number of messages, so it is kept off-heap in RocksDB.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
REPORT_INTERVAL_SECONDS = 10


def start_stream(
    stream: DataFrame,
    checkpoint: str,
    write_batch: Callable[[DataFrame, Batch], object],
    interval: str | None = None,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query, triggered every ``interval`` or with ``availableNow`` if none is given.

    ``prepare`` transforms each micro-batch and may use any batch operation. The result is cached and,
    unless empty, passed to ``write_batch``, which can read it repeatedly without recomputing it.

    After a crash Spark retries the last micro-batch. ``write_batch`` forwards the ``Batch`` to its
    table writes, which stay idempotent by skipping batches they have already committed.
    """
    spark = stream.sparkSession
    writer_id = _get_or_create_writer_id(spark, checkpoint)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Spark disables adaptive query execution for streams. Re-enable it, as each micro-batch runs as a batch job.
        with (
            settings_applied(
                batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
            ),
            cached(prepare(batch_df) if prepare else batch_df) as prepared_df,
        ):
            # The count also forces the stateful operators to run in full, even if every write is then skipped.
            if row_count := prepared_df.count():
                write_batch(prepared_df, Batch(writer_id, batch_id))
                log.info(
                    "Stored batch %d of %s from %d rows",
                    batch_id,
                    checkpoint,
                    row_count,
                )

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    missing_defaults = {
        name: value
        for name, value in STATE_DEFAULTS.items()
        if spark.conf.get(name, None) is None
    }
    with settings_applied(spark, missing_defaults):
        return (
            stream.writeStream.foreachBatch(process_batch)
            .trigger(**trigger)
            .start(checkpointLocation=checkpoint)
        )


def await_termination(query: StreamingQuery) -> int:
    """Block until the query terminates, warn about rows dropped by the watermark, and return their count."""
    total_dropped = 0
    last_reported_batch_id = -1
    is_terminated = False
    while not is_terminated:
        is_terminated = query.awaitTermination(REPORT_INTERVAL_SECONDS)
        for progress in query.recentProgress:
            num_dropped = sum(
                operator.numRowsDroppedByWatermark
                for operator in progress.stateOperators
            )
            if num_dropped and progress.batchId > last_reported_batch_id:
                log.warning(
                    "Batch %d dropped %d rows that came after the watermark",
                    progress.batchId,
                    num_dropped,
                )
                total_dropped = total_dropped + num_dropped
                last_reported_batch_id = progress.batchId
    return total_dropped


def get_default_checkpoint_path(target: str, topic: Topic) -> str:
    """Return the default checkpoint directory for a stream from ``topic``, located next to ``target``."""
    if is_catalog_table(target):
        raise ValueError("A stream into a catalog table needs a checkpoint folder.")
    return f"{get_companion_path(target, 'checkpoints')}/{get_topic_key(topic)}"


def get_topic_key(topic: Topic) -> str:
    """Return a short hash of the topic path for use as its checkpoint directory name."""
    return hashlib.sha256(topic.path.encode()).hexdigest()[:16]


def deduplicate_messages(stream: DataFrame) -> DataFrame:
    """Drop redelivered messages from a topic stream, regardless of how late they arrive.

    This requires one state entry per message. To bound the state, pass a stream with a watermark on
    ``publish_time``; messages that arrive behind the watermark are then dropped and reported by ``await_termination``.
    """
    return deduplicate_by_keys(stream.drop("attributes"), "message_id", "publish_time")


def deduplicate_by_keys(stream: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate a stream by ``keys`` across all micro-batches.

    Each micro-batch stays partitioned by the keys, so grouping by them needs no further shuffle. Spark's stateful
    operator sends all duplicates of a key to one task, so input tasks first deduplicate locally to limit skew.
    """

    def deduplicate_arrow_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(keys)).append_column(
                "_row", [np.arange(len(batch))]
            )
            first_indices = indexed.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_indices["_row_min"].combine_chunks())

    return stream.mapInArrow(deduplicate_arrow_batches, stream.schema).dropDuplicates(
        list(keys)
    )


def parse_unique_documents(stream: DataFrame) -> DataFrame:
    """Deduplicate and decode a topic stream, returning one document per accepted message."""
    return messages.message_documents(messages.decode(deduplicate_messages(stream)))


def _get_or_create_writer_id(spark: SparkSession, checkpoint: str) -> str:
    """Return the checkpoint's writer id, creating it on first use.

    Batch ids restart with a new checkpoint, so the writer id that scopes them is stored inside it.
    """
    path = f"{checkpoint}/writer"
    if not files.exists(spark, path):
        files.create_text(spark, path, uuid.uuid4().hex)
    return files.read_text(spark, path)
