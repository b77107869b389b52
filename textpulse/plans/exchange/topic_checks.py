"""Topic health checks: attribute consistency and end-to-end probe delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_if, inline, lit, size

from textpulse import schemas
from textpulse.functions import arrays, utc
from textpulse.operators import messages
from textpulse.operators.analyzer import Analyzer
from textpulse.operators.backlog import mark_finished
from textpulse.sources.dataset import Dataset
from textpulse.sources.posts import PROBE_ID


def find_attribute_mismatches(archive: DataFrame) -> DataFrame:
    """Return the attributes of accepted messages that differ from the payload's post field of the same name."""
    with_attributes_df = archive.filter(size("attributes") > 0).dropDuplicates(
        ["message_id"]
    )
    decoded_df = messages.decode(
        with_attributes_df.withColumn("stated", col("attributes"))
    ).filter(col("id").isNotNull())
    fields = [
        arrays.struct(
            attribute_key=lit(name),
            attribute_value=col("stated")[name],
            payload_value=col(name),
        )
        for name in schemas.POST.names
    ]
    attribute_value = col("attribute_value")
    comparison_df = decoded_df.select("message_id", "id", inline(array(*fields)))
    return comparison_df.filter(
        attribute_value.isNotNull() & ~attribute_value.eqNullSafe(col("payload_value"))
    )


def probes_by_day(
    archive: DataFrame, results: DataFrame, analyzer: Analyzer
) -> DataFrame:
    """Count probe messages per day: the total, those with a result, and those the lexicon scores as positive."""
    probes_df = messages.message_documents(messages.decode(archive)).filter(
        col("id").rlike(PROBE_ID)
    )
    return (
        mark_finished(analyzer.tally(probes_df.dropDuplicates(["message_id"])), results)
        .groupBy(utc.timestamp_to_date("publish_time").alias("publish_day"))
        .agg(
            count("*").alias("probes"),
            count_if("finished").alias("answered"),
            count_if(col("net") > 0).alias("positive"),
        )
    )


def audit_message_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the attributes that would mislead a subscriber that filters without decoding the payload.

    Returns one row per accepted message and attribute that differs from the payload's field of the same name,
    with both values.
    """
    return find_attribute_mismatches(Dataset(spark, data_dir)["topic_messages"])


def probe_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each day's known-positive probes reach the result table and still score as positive.

    Returns one row per ``publish_day``: the ``probes`` sent, those ``answered`` with a stored result, and those
    that the lexicon scores as ``positive``.
    """
    data = Dataset(spark, data_dir)
    return probes_by_day(
        data["topic_messages"], data["scored_posts"], Analyzer(data["lexicon"])
    )
