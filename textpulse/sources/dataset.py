"""Access to a directory of input tables, each stored as a Parquet file or directory named ``NAME.parquet``."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from textpulse import schemas
from textpulse.session import new_run_folder
from textpulse.sources import files
from textpulse.sources.results import ResultTable

TABLES = {
    "posts": schemas.CRAWLED_POST,
    "post_comments": schemas.CRAWLED_COMMENT,
    "topic_messages": schemas.MESSAGE,
    "scored_posts": schemas.STORED_RESULT,
    "model_calls": schemas.MODEL_CALL,
    "lexicon": schemas.LEXICON,
    "lexicon_edits": schemas.LEXICON_EDIT,
    "entity_aliases": schemas.ENTITY_ALIAS,
    "entity_catalog": schemas.CATALOG_ENTRY,
    "language_stopwords": schemas.STOPWORD,
}


class Dataset:
    """Reads tables by name, as in ``dataset["posts"]``.

    The input directory is never modified. Job output goes to a new run directory under the shared directory.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def __getitem__(self, table: str) -> DataFrame:
        return (
            self.spark.read.schema(TABLES[table])
            .parquet(self.path(table))
            .select(*TABLES[table].names)
        )

    def get(self, table: str) -> DataFrame | None:
        """Read the table, or return None if it does not exist."""
        return self[table] if files.exists(self.spark, self.path(table)) else None

    def as_stored(self, table: str) -> DataFrame:
        """Read the table with the merged schema of its Parquet files instead of the declared schema."""
        return self.spark.read.parquet(self.path(table), mergeSchema=True)

    def path(self, table: str) -> str:
        """Return the path of an input table."""
        return f"{self.folder}/{table}.parquet"

    def output(self, name: str) -> str:
        """Return the path for one of this run's outputs."""
        return f"{self._run_folder}/{name}"

    def copy_of_results(self) -> str:
        """Copy the stored results to a result table that a job can modify, and return its path."""
        target = self.output("results")
        ResultTable(self.spark, target).replace(self["scored_posts"])
        return target

    @cached_property
    def _run_folder(self) -> str:
        return new_run_folder(self.spark, "run")
