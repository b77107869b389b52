"""Table storage backends: plain Parquet folders and session catalog tables."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from textpulse import schemas
from textpulse.sources import files

CATALOG_PREFIX = "catalog:"
WHOLE_TABLE = "."
# A folder containing one of these is read through a transaction log, which would not track the files we write.
_FOREIGN_METADATA_DIRS = ("_spark_metadata", "_delta_log", "_versions")


class ParquetFolder:
    """Storage in a plain folder that contains only the current rows and works with any Parquet reader.

    Each write is staged under ``PATH_changes``. Renaming the staging folder to ``pending`` is the commit point, and
    further renames apply the commit; after a crash, the next writer replays them. The table folder is moved away
    while files are replaced, so readers get the old rows, the new rows or an error, never a mix. Nothing is deleted.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._changes = f"{path}_changes"
        self._pending = f"{self._changes}/pending"

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self._exists(self._path) or self._exists(self._pending)

    def stamp(self) -> object:
        """Return a version token that changes after every write."""
        return [
            files.modified_at(self._spark, folder)
            for folder in (self._path, f"{self._changes}/done")
        ]

    def holds(self, batch_id: str) -> bool:
        """Return whether the commit for ``batch_id`` has been applied."""
        return self._exists(f"{self._changes}/done/{batch_id}")

    def layout(self) -> tuple[StructType, list[str]]:
        """Return the schema of the data files and the partition column names."""
        if not self.exists():
            return schemas.record(), []
        if not self._exists(self._path):
            raise RuntimeError(
                f"{self._path} is being changed. If no job is writing, start the last one again."
            )
        has_log = any(
            self._exists(f"{self._path}/{name}") for name in _FOREIGN_METADATA_DIRS
        )
        if has_log or not files.is_folder(self._spark, self._path):
            raise ValueError(f"{self._path} is not a folder of plain Parquet files.")
        partition_cols: list[str] = []
        while entry_name := files.first_glob_match(
            self._spark, self._path, "*=*/" * len(partition_cols) + "[^_.]*"
        ):
            if "=" not in entry_name:
                existing_df = self._spark.read.parquet(
                    self._path, mergeSchema=True
                ).drop(*partition_cols)
                return existing_df.schema, partition_cols
            partition_cols.append(entry_name.partition("=")[0])
        return schemas.record(), partition_cols

    def scan(self, schema: StructType, relative_paths: Sequence[str]) -> DataFrame:
        """Read the files or partition folders at the given paths, relative to the table root."""
        reader = self._spark.read.schema(schema).option("basePath", self._path)
        # Spark finds no files under a URI that ends in "/.".
        paths = [
            self._path if path == WHOLE_TABLE else f"{self._path}/{path}"
            for path in relative_paths
        ]
        return reader.parquet(*paths).select(*schema.names)

    def partition_folders(self) -> list[str]:
        """List the top-level partition folders."""
        return [
            name for name in files.list_folder(self._spark, self._path) if "=" in name
        ]

    def write(
        self,
        df: DataFrame,
        partition_by: Sequence[str],
        replaced_paths: Sequence[str],
        batch_id: str | None,
        should_commit: Callable[[], bool],
    ) -> None:
        """Stage ``df``, then commit it in place of ``replaced_paths`` if ``should_commit`` returns True."""
        name = uuid.uuid4().hex
        staging = f"{self._changes}/drafts/{name}"
        df.write.parquet(f"{staging}/new", partitionBy=list(partition_by) or None)
        if should_commit():
            files.create_text(
                self._spark,
                f"{staging}/plan",
                json.dumps({"name": batch_id or name, "retired": replaced_paths}),
            )
            files.move(self._spark, staging, self._pending)
            self.finish()

    def finish(self) -> None:
        """Apply the pending commit, if any. Every step is idempotent."""
        if not self._exists(self._pending):
            return
        plan = json.loads(files.read_text(self._spark, f"{self._pending}/plan"))
        folder = f"{self._pending}/table" if plan["retired"] else self._path
        if plan["retired"] and not self._exists(folder) and self._exists(self._path):
            files.move(self._spark, self._path, folder)
        for path in plan["retired"]:
            if not self._exists(f"{self._pending}/old/{path}"):
                files.move(
                    self._spark, f"{folder}/{path}", f"{self._pending}/old/{path}"
                )
        files.move_data_files(self._spark, f"{self._pending}/new", folder)
        if plan["retired"]:
            files.move(self._spark, folder, self._path)
        files.move(self._spark, self._pending, f"{self._changes}/done/{plan['name']}")

    def unused_folders(self) -> list[str]:
        """List the folders that contain replaced data or uncommitted staged writes."""
        done = f"{self._changes}/done"
        staging = f"{self._changes}/drafts"
        replaced = [
            f"{done}/{name}/old" for name in files.list_folder(self._spark, done)
        ]
        return [
            *filter(self._exists, replaced),
            *[f"{staging}/{name}" for name in files.list_folder(self._spark, staging)],
        ]

    def _exists(self, path: str) -> bool:
        return files.exists(self._spark, path)


class CatalogTable:
    """Append-only storage in a session catalog table of any format. The schema evolves to include new columns.

    A write with a batch id stores it in the ``batch_id`` column. Atomicity depends on the table format.
    """

    def __init__(self, spark: SparkSession, name: str):
        self._spark = spark
        self._name = name
        self._has_written = False

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self._spark.catalog.tableExists(self._name)

    def stamp(self) -> object:
        """Return None, since the catalog offers no version token for detecting external writes."""
        return None

    def holds(self, batch_id: str) -> bool:
        """Return whether the batch was already written. Only the first batch after a restart can be a replay."""
        if self._has_written or "batch_id" not in self.layout()[0].names:
            return False
        self._spark.catalog.refreshTable(self._name)
        return (
            not self._spark.table(self._name)
            .filter(col("batch_id") == batch_id)
            .isEmpty()
        )

    def layout(self) -> tuple[StructType, list[str]]:
        """Return the table schema and an empty partition column list, since the catalog manages partitioning."""
        return (
            self._spark.table(self._name).schema if self.exists() else schemas.record()
        ), []

    def scan(self, schema: StructType, relative_paths: Sequence[str]) -> DataFrame:
        """Read the whole table with ``schema``, filling missing columns with null."""
        return self._spark.table(self._name).to(schema)

    def write(
        self,
        df: DataFrame,
        partition_by: Sequence[str],
        replaced_paths: Sequence[str],
        batch_id: str | None,
        should_commit: Callable[[], bool],
    ) -> None:
        """Append rows, creating the table if it does not exist."""
        spark = df.sparkSession
        df = df.withColumn("batch_id", lit(batch_id)) if batch_id else df
        if self.exists():
            if new_fields := df.drop(
                *spark.table(self._name).columns
            ).schema.toNullable():
                spark.sql(
                    f"ALTER TABLE IDENTIFIER(:name) ADD COLUMNS ({new_fields.toDDL()})",
                    {"name": self._name},
                )
            df.to(spark.table(self._name).schema).write.insertInto(self._name)
        else:
            df.write.saveAsTable(self._name, partitionBy=list(partition_by) or None)
        # A micro-batch writes through its own session, so this session's cached file listing may be stale.
        self._spark.catalog.refreshTable(self._name)
        self._has_written = True

    def finish(self) -> None:
        """Do nothing, since catalog tables have no pending commits."""
