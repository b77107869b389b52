"""Message topics that publishers write to and streaming jobs consume."""

from __future__ import annotations

import logging
import secrets
from abc import ABC, abstractmethod
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    current_timestamp,
    map_entries,
    map_from_entries,
    monotonically_increasing_id,
    shiftleft,
    sort_array,
    transform,
)

from textpulse import schemas
from textpulse.functions import arrays
from textpulse.functions.messages import encode_payload, message_attributes
from textpulse.sources import files

log = logging.getLogger(__name__)

BYTES_PER_BATCH = 16 << 30
MESSAGES_PER_BATCH = 50_000_000


class Topic(ABC):
    """Base class for a topic at ``path`` whose messages have ``message_id, publish_time, payload, attributes``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def publish(self, posts_df: DataFrame, attributes: bool = False) -> int:
        """Publish one message per post and return the message count. Raises if the write fails."""
        attributes_col = (message_attributes() if attributes else create_map()).cast(
            schemas.STRING_MAP
        )
        messages_df = posts_df.select(
            "id", encode_payload().alias("payload"), attributes_col.alias("attributes")
        )
        observation = Observation()
        self._send(messages_df.observe(observation, count("*").alias("sent")))
        sent_count = observation.get["sent"]
        log.info("Published %d messages to %s", sent_count, self.path)
        return sent_count

    @abstractmethod
    def read(self) -> DataFrame:
        """Read all messages published so far."""

    @abstractmethod
    def stream(self) -> DataFrame:
        """Stream all existing and future messages in bounded micro-batches."""

    @abstractmethod
    def _send(self, messages_df: DataFrame) -> None:
        """Write rows of post ``id``, ``payload`` and ``attributes`` to the topic."""


class FolderTopic(Topic):
    """A brokerless topic backed by a Parquet folder. Each publish appends new files.

    ``files_per_batch`` limits micro-batch size by file count instead of by bytes.
    """

    def __init__(
        self, spark: SparkSession, path: str, files_per_batch: int | None = None
    ):
        super().__init__(spark, path)
        self._files_per_batch = files_per_batch

    def create(self) -> FolderTopic:
        """Create the topic folder so it can be read before anything is published."""
        files.make_folder(self.spark, self.path)
        return self

    def read(self) -> DataFrame:
        return self.spark.read.schema(schemas.MESSAGE).parquet(
            self.path, recursiveFileLookup=True
        )

    def stream(self) -> DataFrame:
        reader = self.spark.readStream.schema(schemas.MESSAGE)
        if self._files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self._files_per_batch)
        else:
            reader = reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)
        return reader.parquet(self.path, recursiveFileLookup=True)

    def _send(self, messages_df: DataFrame) -> None:
        # Ids increase in row order from a random offset, so publishers do not need to coordinate.
        first_id = secrets.randbits(62)
        staging_path = f"{self.path}/_drafts/{first_id:016x}"
        messages_df.select(
            (monotonically_increasing_id() + first_id).alias("message_id"),
            current_timestamp().alias("publish_time"),
            "payload",
            "attributes",
        ).write.parquet(staging_path)
        files.move_data_files(self.spark, staging_path, self.path)


class KafkaTopic(Topic):
    """A Kafka topic at ``kafka://HOST:PORT/NAME``. Requires Spark's Kafka connector and passes ``options`` to it."""

    def __init__(self, spark: SparkSession, path: str, **options: str):
        super().__init__(spark, path)
        address = urlsplit(self.path)
        self._name = address.path.lstrip("/")
        self._options = {
            "kafka.bootstrap.servers": address.netloc,
            "includeHeaders": "true",
            **options,
        }

    def read(self) -> DataFrame:
        return from_kafka(
            self.spark.read.load(format="kafka", subscribe=self._name, **self._options)
        )

    def stream(self) -> DataFrame:
        reader = self.spark.readStream.options(
            startingOffsets="earliest", maxOffsetsPerTrigger=MESSAGES_PER_BATCH
        )
        return from_kafka(
            reader.load(format="kafka", subscribe=self._name, **self._options)
        )

    def _send(self, messages_df: DataFrame) -> None:
        to_kafka(messages_df).write.save(
            format="kafka", topic=self._name, **self._options
        )


def open_topic(spark: SparkSession, path: str) -> Topic:
    """Return a ``KafkaTopic`` for a ``kafka://`` address, otherwise a ``FolderTopic``."""
    return (
        KafkaTopic(spark, path)
        if path.startswith("kafka://")
        else FolderTopic(spark, path)
    )


def to_kafka(messages_df: DataFrame) -> DataFrame:
    """Convert messages to Kafka records, keyed by post id so each post's versions stay in order."""
    headers = map_entries(col("attributes").cast("map<string,binary>"))
    return messages_df.select(
        col("id").alias("key"), col("payload").alias("value"), headers.alias("headers")
    )


def from_kafka(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to messages.

    The message id is derived from the partition and offset. For duplicate header keys, the last value is kept.
    """

    def index_header(header: Column, position: Column) -> Column:
        return arrays.struct(key=header["key"], position=position, entry=header)

    headers = arrays.last_per_run(
        sort_array(transform("headers", index_header)), "key"
    )["entry"]
    return records_df.select(
        (shiftleft(col("partition").cast("long"), 48) + col("offset")).alias(
            "message_id"
        ),
        col("timestamp").alias("publish_time"),
        col("value").alias("payload"),
        map_from_entries(headers).cast(schemas.STRING_MAP).alias("attributes"),
    )
