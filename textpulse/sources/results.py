"""The result table, which stores one nested row per analysed post and so also tracks processed ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    greatest,
    lit,
    monotonically_increasing_id,
)
from pyspark.sql.types import DataType

from textpulse import schemas
from textpulse.operators.joins import LookupTable
from textpulse.operators.staging import with_constants
from textpulse.sources.tables import Table, get_companion_path, conform_to_schema


class ResultTable(Table):
    """Table with the columns ``id, score, magnitude, entity`` plus any ``extra_columns``.

    New rows get a ``loaded_at`` timestamp and a monotonically increasing ``insert_id``, which readers use to
    find the latest result for each id. Existing values in these audit columns are preserved.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        read_only: bool = False,
        **extra_columns: DataType,
    ):
        super().__init__(
            spark,
            path,
            schemas.record(schemas.STORED_RESULT, **extra_columns),
            partition_by,
            read_only,
        )

    def upsert(self, updates_df: DataFrame) -> None:
        """Upsert by ``id``, replacing all existing rows for a matching id. ``updates_df`` must have one row per id."""
        ids = LookupTable(updates_df.select("id"), "id")
        self.amend(
            lambda df: ids.join(df.drop("entity"), "left_semi"),
            lambda df: ids.join(df, "left_anti").unionByName(
                conform_to_schema(updates_df, df.schema)
            ),
        )

    def delete(self, posts_df: DataFrame) -> None:
        """Delete all rows for the ids in ``posts_df``, which must be distinct. Skips the write if no rows match."""
        ids = LookupTable(posts_df.select("id"), "id")
        if affected_files := self._files_holding(
            lambda df: ids.join(df.drop("entity"), "left_semi")
        ):
            self._exchange(affected_files, lambda df: ids.join(df, "left_anti"), None)

    def withdrawn_ids(self) -> DataFrame:
        """Return the ids of posts whose results were purged and that must not be analysed again."""
        return Table(
            self.spark, get_purged_ids_path(self.path), schemas.POST_ID, read_only=True
        ).read()

    def settled_ids(self) -> DataFrame:
        """Return the ids to skip because they already have a result or were purged. May contain duplicates."""
        return self.read().select("id").union(self.withdrawn_ids())

    def last_insert_id(self) -> int:
        """Return the maximum ``insert_id``, or 0 for a new table."""
        return self._remembered("last_insert_id", self._highest_stored)

    def newer_than_now(self) -> Column:
        """Return a predicate that matches only rows assigned an ``insert_id`` after this call."""
        return col("insert_id") > self.last_insert_id()

    def _highest_stored(self) -> int:
        if not self.exists():
            return 0
        return self.read().agg(F.max("insert_id")).first()[0] or 0

    def _complete(self, df: DataFrame) -> DataFrame:
        next_id = lit(self.last_insert_id() + 1) + monotonically_increasing_id()
        audit_columns = {"insert_id": next_id, "loaded_at": current_timestamp()}
        return with_constants(
            df,
            {name: coalesce(name, default) for name, default in audit_columns.items()},
        )

    def _noted(self) -> dict[str, Column]:
        return {
            "last_insert_id": greatest(F.max("insert_id"), lit(self.last_insert_id()))
        }


def get_purged_ids_path(target: str) -> str:
    """Return the path of the table that lists the ids purged from a result table."""
    return get_companion_path(target, "withdrawn")
