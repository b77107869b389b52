"""Job output tables, backed by plain Parquet folders or by catalog tables addressed as ``catalog:NAME``."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from typing import Any, NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, input_file_name, lit, substring_index
from pyspark.sql.types import StructField, StructType

from textpulse import schemas
from textpulse.sources.stores import (
    CATALOG_PREFIX,
    WHOLE_TABLE,
    CatalogTable,
    ParquetFolder,
)

Transform = Callable[[DataFrame], DataFrame]


class Batch(NamedTuple):
    """Idempotency key for a write that may be replayed after a restart: a writer and its batch number."""

    writer: str
    number: int

    def __str__(self) -> str:
        return f"{self.writer}-{self.number}"


class Table:
    """The table at ``path`` with at least the columns of ``schema``. A missing table reads as empty.

    Writes match columns by name and fill missing ones with null. A failed write leaves the table unchanged, and
    passing a ``batch`` makes a write idempotent.

    Only one writer at a time is supported, and opening a table completes any commit interrupted by a crash. Jobs that
    only read must therefore open it with ``read_only`` if another job may be writing.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: str | None = None,
        read_only: bool = False,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self._declared = schema
        self._partition_by = [partition_by] if partition_by else []
        name = self.path.removeprefix(CATALOG_PREFIX)
        self._store = (
            CatalogTable(spark, name)
            if is_catalog_table(path)
            else ParquetFolder(spark, name)
        )
        if not read_only:
            self._store.finish()
        self._stamp = self._store.stamp()
        self._known: dict[str, Any] = {}
        self._outside_writes = 0

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self._store.exists()

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the table or the given partitions. The DataFrame is valid until the table is next rewritten."""
        return self._scan(self._parts(partitions))

    def partitions(self) -> list[str]:
        """Return the partition values as sorted strings."""
        return sorted(map(_parse_partition_value, self._folder().partition_folders()))

    def append(self, df: DataFrame, batch: Batch | None = None) -> int:
        """Append rows and return the number written, creating the table if it does not exist."""
        return 0 if self.holds(batch) else self._exchange([], lambda _: df, batch)

    def replace(
        self,
        df: DataFrame,
        partitions: Iterable[str] | None = None,
        batch: Batch | None = None,
    ) -> int:
        """Overwrite the table or the given partitions with ``df``."""
        return self.rewrite(lambda _: df, partitions, batch)

    def rewrite(
        self,
        transform: Transform,
        partitions: Iterable[str] | None = None,
        batch: Batch | None = None,
    ) -> int:
        """Overwrite the table or the given partitions with the result of applying ``transform`` to their rows."""
        self._folder()
        return (
            0
            if self.holds(batch)
            else self._exchange(self._parts(partitions), transform, batch)
        )

    def amend(
        self,
        row_filter: Transform,
        transform: Transform,
        partitions: Iterable[str] | None = None,
        batch: Batch | None = None,
    ) -> int:
        """Like ``rewrite``, but rewrite only the files that contain a row matching ``row_filter``."""
        return (
            0
            if self.holds(batch)
            else self._exchange(
                self._files_holding(row_filter, partitions), transform, batch
            )
        )

    def holds(self, batch: Batch | None) -> bool:
        """Return whether the batch has already been written."""
        return batch is not None and self._store.holds(str(batch))

    def outside_writes(self) -> int:
        """Return a counter that increases if an external write occurred since the last call. No rows are read."""
        if (version := self._store.stamp()) != self._stamp:
            self._stamp, self._known = version, {}
            self._outside_writes += 1
        return self._outside_writes

    def unused_folders(self) -> list[str]:
        """List the folders of replaced data and uncommitted writes. They are safe to delete while no job is running."""
        return self._folder().unused_folders()

    def _complete(self, df: DataFrame) -> DataFrame:
        """Populate the columns managed by the table."""
        return df

    def _noted(self) -> dict[str, Column]:
        """Return extra metrics to observe during a write. Their values are cached by name for ``_remembered``."""
        return {}

    def _remembered(self, key: str, compute: Callable[[], Any]) -> Any:
        """Return a cached metadata value, recomputing it only after an external write."""
        self.outside_writes()
        if key not in self._known:
            self._known[key] = compute()
        return self._known[key]

    def _exchange(
        self, replaced_paths: list[str], transform: Transform, batch: Batch | None
    ) -> int:
        (schema, partition_by), external_writes, existed = (
            self._layout(),
            self.outside_writes(),
            self.exists(),
        )
        df = conform_to_schema(transform(self._scan(replaced_paths)), schema)
        if partition_by or batch:
            # Rebalance to avoid writing one small file per task, partition and batch.
            df = df.hint("rebalance", *partition_by)
        observation = Observation()
        metrics = [
            metric.alias(name)
            for name, metric in {"written": count("*"), **self._noted()}.items()
        ]

        def should_commit() -> bool:
            if self.outside_writes() != external_writes:
                raise RuntimeError(
                    f"Another job changed {self.path} meanwhile; nothing was committed."
                )
            return bool(observation.get["written"] or replaced_paths or not existed)

        observed_df = self._complete(df).observe(observation, *metrics)
        self._store.write(
            observed_df,
            partition_by,
            replaced_paths,
            batch and str(batch),
            should_commit,
        )
        self._stamp = self._store.stamp()
        self._known |= observation.get
        return self._known["written"]

    def _scan(self, relative_paths: Sequence[str]) -> DataFrame:
        schema, _ = self._layout()
        return (
            self._store.scan(schema, relative_paths)
            if relative_paths
            else empty(self.spark, schema)
        )

    def _layout(self) -> tuple[StructType, list[str]]:
        return self._remembered("layout", self._find_layout)

    def _find_layout(self) -> tuple[StructType, list[str]]:
        """Return the merged schema and the partition columns.

        Declared columns come first, then any other stored columns, so no job drops columns added by another.
        """
        stored_schema, partition_cols = self._store.layout()
        if (
            self._partition_by
            and (stored_schema or partition_cols)
            and partition_cols != self._partition_by
        ):
            raise ValueError(f"{self.path} is not divided by {self._partition_by[0]}.")
        types = {field.name: field.dataType for field in self._declared}
        for field in stored_schema:
            if (
                types.setdefault(field.name, field.dataType).simpleString()
                != field.dataType.simpleString()
            ):
                raise ValueError(
                    f"Column {field.name} of {self.path} is not a {types[field.name].simpleString()}."
                )
        undeclared_types = {
            name: schemas.STRING for name in partition_cols if name not in types
        }
        return (
            schemas.record(**types, **undeclared_types),
            partition_cols or self._partition_by,
        )

    def _parts(self, partitions: Iterable[str] | None) -> list[str]:
        if partitions is None:
            return [WHOLE_TABLE] if self.exists() else []
        if not self._layout()[1]:
            raise ValueError(f"{self.path} has no partitions.")
        requested = set(partitions)
        return [
            folder
            for folder in self._folder().partition_folders()
            if _parse_partition_value(folder) in requested
        ]

    def _files_holding(
        self, row_filter: Transform, partitions: Iterable[str] | None = None
    ) -> list[str]:
        self._folder()
        relative_path = substring_index(
            input_file_name(), "/", -1 - len(self._layout()[1])
        )
        files_df = (
            row_filter(self.read(partitions).withColumn("_file", relative_path))
            .select("_file")
            .distinct()
        )
        return sorted(unquote(name) for (name,) in files_df.collect())

    def _folder(self) -> ParquetFolder:
        if not isinstance(self._store, ParquetFolder):
            raise ValueError(
                f"This needs a Parquet folder; {self.path} can only be read whole and appended to."
            )
        return self._store


def is_catalog_table(path: str) -> bool:
    """Return whether ``path`` refers to a catalog table rather than a folder."""
    return path.startswith(CATALOG_PREFIX)


def get_companion_path(path: str, suffix: str) -> str:
    """Return the default path of a companion table, such as ``results_rejects`` for ``results``."""
    return f"{path.rstrip('/')}_{suffix}"


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns of ``schema`` by name, filling missing columns with null and dropping extras."""
    source_types = {name.lower(): dtype for name, dtype in df.dtypes}

    def conform_column(field: StructField) -> Column:
        source_type = source_types.get(field.name.lower())
        if source_type == field.dataType.simpleString():
            return df[field.name]
        return (df[field.name] if source_type else lit(None)).cast(field.dataType)

    return df.select(*map(conform_column, schema)).toDF(*schema.names)


def empty(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with ``schema`` that the optimizer recognizes as empty."""
    return spark.range(0).limit(0).drop("id").to(schema)


def _parse_partition_value(folder: str) -> str:
    return unquote(folder.rpartition("=")[2])
