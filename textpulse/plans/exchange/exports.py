"""Export results for downstream tools as JSON reports, a flat entity table or a catalog table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, map_entries, posexplode, struct, zip_with
from pyspark.sql.types import MapType

from textpulse import schemas
from textpulse.functions import arrays, entities
from textpulse.functions.messages import KEEP_NULLS
from textpulse.operators.latest import get_latest_results
from textpulse.operators.results import explode_entities_with_position
from textpulse.operators.staging import repartition_if_small
from textpulse.sources.dataset import Dataset
from textpulse.sources.tables import Table

LINKS_SCHEMA = schemas.record(
    **dict.fromkeys(entities.LINK_KEYS.values(), schemas.STRING)
)
MEASURES_SCHEMA = schemas.record(**dict.fromkeys(entities.MEASURES, schemas.DOUBLE))
REPORT_SCHEMA = schemas.record(
    score=schemas.DOUBLE,
    magnitude=schemas.DOUBLE,
    entity_metadata=MapType(schemas.STRING, LINKS_SCHEMA),
    entity_measures=MapType(schemas.STRING, MEASURES_SCHEMA),
)
REPORT_LINE_SCHEMA = schemas.record(id=schemas.STRING, report=REPORT_SCHEMA)
FLAT_ENTITY_SCHEMA = schemas.record(
    insert_id=schemas.LONG,
    id=schemas.STRING,
    place=schemas.INT,
    entity_name=schemas.STRING,
    **{field.name: field.dataType for field in schemas.ENTITY if field.name != "name"},
)


def write_reports(results: DataFrame, path: str) -> None:
    """Write each post's latest result to a new directory as a JSON line with ``id`` and ``report``."""
    report = entities.report(col("score"), col("magnitude"), col("entity"))
    repartition_if_small(get_latest_results(results)).select(
        "id", report.alias("report")
    ).write.options(**KEEP_NULLS).json(path)


def read_reports(spark: SparkSession, path: str) -> DataFrame:
    """Read exported reports back as result rows, with entities ordered by name."""

    def build_entity(measures_entry: Column, metadata_entry: Column) -> Column:
        measures = {name: measures_entry["value"][name] for name in entities.MEASURES}
        links = {
            field: metadata_entry["value"][key]
            for field, key in entities.LINK_KEYS.items()
        }
        return arrays.struct(name=measures_entry["key"], **measures, **links)

    # Both maps are written with the same keys in the same order.
    entity = zip_with(
        map_entries("entity_measures"), map_entries("entity_metadata"), build_entity
    )
    reports = (
        spark.read.schema(REPORT_LINE_SCHEMA)
        .json(path, mode="FAILFAST")
        .select("id", "report.*")
    )
    return reports.select("id", "score", "magnitude", entity.alias("entity"))


def write_entity_table(results: DataFrame, target: str) -> DataFrame:
    """Overwrite ``target`` with one row per element of each result's entity array. Returns the written table."""
    exploded = results.select(
        "insert_id", "id", posexplode("entity").alias("index", "element")
    )
    flattened = exploded.select(
        "insert_id", "id", (col("index") + 1).alias("place"), "element.*"
    )
    table = Table(results.sparkSession, target, FLAT_ENTITY_SCHEMA)
    table.replace(flattened.withColumnRenamed("name", "entity_name"))
    return table.read()


def append_to_catalog(
    results: DataFrame, table_name: str, **writer_options: str
) -> None:
    """Append results that are not already in a catalog table, creating the table if it does not exist.

    Rows are matched on ``(id, insert_id, loaded_at)``, so multiple result tables can be exported to the same
    table and repeated calls are idempotent. Updates and purges at the source are not propagated.
    """
    spark = results.sparkSession
    key = struct("id", "insert_id", "loaded_at").alias("key")
    if spark.catalog.tableExists(table_name):
        results = results.withColumn("key", key).join(
            spark.table(table_name).select(key), "key", "left_anti"
        )
    results.select(*schemas.STORED_RESULT.names).write.saveAsTable(
        table_name, mode="append", **writer_options
    )


def export_entity_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a JSON report per analysed post, then read the reports back and explode them by entity.

    Reports key entities by name, so the last occurrence of a duplicate name is kept. Returns one row per post and
    name, with ``place`` ordered by name. A report without entities produces a single row with ``place`` 0.
    """
    data = Dataset(spark, data_dir)
    path = data.output("reports")
    write_reports(data["scored_posts"], path)
    return explode_entities_with_position(read_reports(spark, path)).withColumnRenamed(
        "wikipedia", "wikipedia_url"
    )


def flatten_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the nested results into an entity table for SQL users.

    No cleaning or deduplication is applied. Returns one row per entity element of every stored result: the
    result's ``insert_id`` and ``id``, and the element's 1-based ``place`` and fields.
    """
    data = Dataset(spark, data_dir)
    return write_entity_table(data["scored_posts"], data.output("entities"))
