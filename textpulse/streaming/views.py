"""Partitioned tables that streams update incrementally, avoiding a full rewrite for every micro-batch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import left, length, lit, pmod, when
from pyspark.sql.types import StructType

from textpulse import schemas
from textpulse.functions import utc
from textpulse.operators.joins import prefilter_by_keys
from textpulse.operators.latest import get_latest_messages
from textpulse.sources.tables import Batch, Transform, Table

NUM_ID_RANGES = 4096


def summed(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and sum all other columns."""
    return df.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in df.columns if name not in keys]
    )


class DailyTable(Table):
    """A table partitioned by the UTC ``day`` of ``time_col``, so late rows rewrite only their own partition."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, time_col: str
    ):
        super().__init__(
            spark, path, schemas.record(schema, day=schemas.DATE), partition_by="day"
        )
        self._time = time_col

    def merge(self, df: DataFrame, combine: Transform, batch: Batch) -> None:
        """Overwrite the affected day partitions with ``combine`` applied to their existing and incoming rows.

        ``df`` is read twice, so it should be cached.
        """
        incoming = self._with_day(df)
        days = [str(day) for (day,) in incoming.select("day").distinct().collect()]
        self.rewrite(
            lambda existing: combine(incoming.unionByName(existing)), days, batch
        )

    def add_up(self, df: DataFrame, batch: Batch, keys: Sequence[str]) -> None:
        """Upsert rows by ``keys``, adding their non-key columns to the existing totals."""
        self.merge(df, lambda combined: summed(combined.drop("day"), keys), batch)

    def days_from(self, start_day: str) -> list[str]:
        """Return the existing day partitions on or after ``start_day``."""
        return [day for day in self.partitions() if day >= start_day]

    def _with_day(self, df: DataFrame) -> DataFrame:
        return df.withColumn("day", utc.timestamp_to_date(self._time))

    def _exchange(
        self, partitions: list[str], transform: Transform, batch: Batch | None
    ) -> int:
        return super()._exchange(
            partitions, lambda existing: self._with_day(transform(existing)), batch
        )


class PostTable(Table):
    """A table partitioned by post ``id`` range, so a batch reads only the partitions that contain its posts.

    Post ids are sequential base-36 numbers, so a batch touches few partitions regardless of table size.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        super().__init__(
            spark,
            path,
            schemas.record(schema, id_range=schemas.INT),
            partition_by="id_range",
        )

    def look_up(self, ids: DataFrame) -> DataFrame:
        """Return the rows for the given ids, possibly along with others. ``ids`` should be cached."""
        return prefilter_by_keys(self.read(self._ranges_of(ids)), ids, "id")

    def _ranges_of(self, ids: DataFrame) -> list[str]:
        return [
            str(id_range)
            for (id_range,) in ids.select(_id_range()).distinct().collect()
        ]

    def _exchange(
        self, partitions: list[str], transform: Transform, batch: Batch | None
    ) -> int:
        return super()._exchange(
            partitions,
            lambda existing: transform(existing).withColumn("id_range", _id_range()),
            batch,
        )


class LatestPostTable(PostTable):
    """A table of the latest row per post ``id`` by ``publish_time``, with ties broken by highest ``message_id``."""

    def merge(self, df: DataFrame, batch: Batch) -> None:
        """Upsert rows, which must have unique ids. Only the files that contain one of those ids are rewritten."""
        self.amend(
            lambda existing: prefilter_by_keys(existing, df, "id").join(
                df, "id", "left_semi"
            ),
            lambda existing: get_latest_messages(
                df.unionByName(existing.drop("id_range"))
            ),
            self._ranges_of(df),
            batch,
        )


def _id_range() -> Column:
    """Compute the partition for a post ``id`` by hashing all but its last four characters.

    Ids longer than 12 characters are too long to treat as sequential and all share one partition.
    """
    prefix = when(length("id") <= 12, left("id", length("id") - 4))
    return pmod(F.hash(prefix), lit(NUM_ID_RANGES))
