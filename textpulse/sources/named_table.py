"""Append to a catalog table shared with other writers, without altering its schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from textpulse.operators.staging import stage_with_metrics
from textpulse.sources import files
from textpulse.sources.stores import CATALOG_PREFIX


class CatalogTable:
    """The table ``dataset.table``, where ``dataset`` is an existing database in the session catalog.

    A missing table is created with ``schema``. An existing table must have those columns, in any order; its other
    columns are written as null. Unlike a ``catalog:NAME`` target, it gets no metadata columns, so inserts from other
    writers keep working.
    """

    def __init__(
        self, spark: SparkSession, dataset: str, table: str, schema: StructType
    ):
        if not spark.catalog.databaseExists(dataset):
            raise ValueError(f"The dataset {dataset} does not exist.")
        self.name = f"{dataset}.{table}"
        self._spark = spark
        self._schema = schema
        self._size: int | None = None
        if not spark.catalog.tableExists(self.name):
            spark.catalog.createTable(self.name, schema=schema)
        if missing_columns := set(schema.names) - {
            name.lower() for name in spark.table(self.name).columns
        }:
            raise ValueError(
                f"{self.name} lacks the columns {', '.join(sorted(missing_columns))}."
            )

    def companion(self, suffix: str) -> str:
        """Return the target for a companion table in the same dataset, such as a rejects table."""
        return f"{CATALOG_PREFIX}{self.name}_{suffix}"

    def hidden_folder(self, name: str) -> str:
        """Return a hidden folder path in the table location. Readers skip it; dropping a managed table deletes it."""
        details = self._spark.sql(
            "DESCRIBE TABLE EXTENDED IDENTIFIER(:name)", {"name": self.name}
        ).collect()
        locations = [
            row["data_type"] for row in details if row["col_name"] == "Location"
        ]
        if not locations:
            raise ValueError(f"{self.name} has no location to keep {name} in.")
        return f"{locations[-1]}/_{name}"

    def append(self, df: DataFrame, marker_path: str | None = None) -> int:
        """Append rows and return the number written. Passing ``marker_path`` makes the write idempotent.

        The marker file records the table's row count before the write. A retry is skipped if the table has since grown
        by at least the input row count and contains every input row. Atomicity depends on the table format.
        """
        staged_df, metrics = stage_with_metrics(
            df.select(*self._schema.names).hint("rebalance"), size=count("*")
        )
        if marker_path and not files.exists(self._spark, marker_path):
            self._size = self._current().count() if self._size is None else self._size
            files.create_text(self._spark, marker_path, str(self._size))
        elif marker_path and self._holds(
            staged_df, int(files.read_text(self._spark, marker_path)) + metrics["size"]
        ):
            return 0
        if metrics["size"]:
            staged_df.to(self._spark.table(self.name).schema).write.insertInto(
                self.name
            )
            # A micro-batch writes through its own session, so this session's cached file listing may be stale.
            self._spark.catalog.refreshTable(self.name)
        if self._size is not None:
            self._size += metrics["size"]
        return metrics["size"]

    def _holds(self, df: DataFrame, min_row_count: int) -> bool:
        existing_df = self._current().to(self._schema)
        return (
            existing_df.count() >= min_row_count and df.exceptAll(existing_df).isEmpty()
        )

    def _current(self) -> DataFrame:
        self._spark.catalog.refreshTable(self.name)
        return self._spark.table(self.name)
