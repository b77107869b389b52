"""Exact deduplication using an extendible hash index stored in the shared folder.

The index consists of three Parquet tables:

- ``records``: normalised texts and their hash keys. Duplicates within an input slice are combined into one record
  that lists its member rows. Member lists are never shuffled.
- ``directory``: maps each key prefix to its bucket and to the task that owns the bucket.
- ``buckets``: one entry per distinct text, with its canonical row (``winner``) and its record ids. Each owner task
  writes the file for its key range. Hash collisions are resolved by chaining, and a record is merged into an entry
  only if their bytes are equal.

Bucket splits cannot separate the records of a heavily duplicated text. Such a skewed bucket gets overflow pages,
which are pre-aggregated by separate tasks before the owner reads them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    shiftright,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from textpulse.llm.batches import slice_text_batches
from textpulse.llm.corpus import doc_id, filter_kept_rows, text_hash, sanitize_text
from textpulse.llm.hash_directory import HashDirectory
from textpulse.llm.rows import batches_to_dicts, map_rows, dicts_to_batches
from textpulse.session import new_run_folder, shuffle_partitions

KEY_BITS = 63
# The directory has at most 2 ** MAX_DEPTH slots, which bounds the data collected and broadcast.
MAX_DEPTH = 20
# Buckets may be split this many bits beyond the depth needed for uniformly distributed keys.
DEPTH_HEADROOM = 3
BUCKETS_PER_PARTITION = 4
MIN_BUCKET_BYTES = 64 << 10
COMBINE_BYTES = 16 << 20

MEMBER_TYPE = pa.struct(
    {"doc_id": pa.int64(), "text_hash": pa.int64(), "length": pa.int64()}
)
RECORD_SCHEMA = pa.schema(
    {
        "key": pa.int64(),
        "content": pa.binary(),
        "text_sha256": pa.string(),
        "members": pa.list_(MEMBER_TYPE),
    }
)
ENTRY_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        "key": pa.int64(),
        "content": pa.binary(),
        "group_size": pa.int64(),
        "winner": MEMBER_TYPE,
        "winning_record": pa.int64(),
        "records": pa.list_(pa.int64()),
    }
)


def without_white_space(text: bytes) -> bytes:
    """Remove spaces, tabs, line endings, vertical tabs and form feeds."""
    return text.translate(None, b" \t\n\v\f\r")


def exact_duplicates(
    docs: DataFrame,
    normalise: Callable[[bytes], bytes] = without_white_space,
    bucket_bytes: int | None = None,
    key_bits: int = KEY_BITS,
    index_folder: str | None = None,
) -> DataFrame:
    """Map each row of ``docs`` (``doc_id``, ``text``) to the canonical row of its duplicate group.

    Texts are duplicates if ``normalise`` returns the same bytes for their UTF-8 encodings. The text with the most code
    points is kept, with ties broken by smallest id. The output columns are ``doc_id``, ``keep_id``, ``group_size``,
    ``kept``, ``text_sha256`` (of the normalised text) and ``text_hash``.

    Null texts are treated as empty, and null ids sort last in ties. Repeated rows are all counted, and exactly one row
    per group is kept. Neither ``bucket_bytes`` (by default a fraction of the input size) nor ``key_bits`` affects the
    result. ``index_folder`` is a new folder for the index, created inside the shared folder by default.
    """
    folder = index_folder or new_run_folder(docs.sparkSession, "hash-index")
    combined_df = (
        docs.select(doc_id(), text_hash(), sanitize_text())
        .mapInArrow(
            partial(_build_records, normalise, key_bits),
            from_arrow_schema(RECORD_SCHEMA),
        )
        .withColumns(
            {
                "record": monotonically_increasing_id(),
                "load": octet_length("content") + 64,
            }
        )
    )
    observation = Observation()
    records_df = _materialize(
        combined_df.observe(observation, F.sum("load").alias("load")),
        f"{folder}/records",
    )
    num_tasks = shuffle_partitions(docs.sparkSession)
    total_bytes = observation.get["load"] or 0
    num_buckets = min(
        num_tasks * BUCKETS_PER_PARTITION, 1 << (MAX_DEPTH - DEPTH_HEADROOM)
    )
    capacity = bucket_bytes or max(MIN_BUCKET_BYTES, total_bytes // num_buckets)

    loads = _compute_prefix_loads(
        records_df,
        min(MAX_DEPTH, (total_bytes // capacity).bit_length() + DEPTH_HEADROOM),
    )
    directory = HashDirectory.grown(loads, capacity)
    slots = directory.assigned(loads, capacity, num_tasks)
    slots_df = _materialize(
        docs.sparkSession.createDataFrame(slots).coalesce(1), f"{folder}/directory"
    )
    entries = _partition_and_merge(
        records_df,
        slots_df,
        directory.depth,
        num_tasks,
        pc.max(slots["pages"]).as_py() > 1,
    )
    return _lookup_entries(records_df, _materialize(entries, f"{folder}/buckets"))


def drop_exact_duplicates(
    docs: DataFrame, normalise: Callable[[bytes], bytes] = without_white_space
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row that ``exact_duplicates`` selects for each distinct text."""
    return filter_kept_rows(docs, exact_duplicates(docs, normalise))


def _materialize(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _key_prefix(bits: int) -> Column:
    return shiftright("key", KEY_BITS - bits)


def _compute_prefix_loads(records_df: DataFrame, bits: int) -> np.ndarray:
    totals = (
        records_df.groupBy(_key_prefix(bits).alias("prefix"))
        .agg(F.sum("load").alias("load"))
        .toArrow()
    )
    loads = np.zeros(1 << bits, np.int64)
    loads[totals["prefix"].to_numpy()] = totals["load"].to_numpy()
    return loads


def _partition_and_merge(
    records_df: DataFrame,
    slots_df: DataFrame,
    depth: int,
    num_tasks: int,
    has_overflow: bool,
) -> DataFrame:
    """Partition records by their owner task in the directory, then merge them into entries."""

    def join_directory(entries: DataFrame) -> DataFrame:
        return entries.join(broadcast(slots_df), _key_prefix(depth) == col("slot"))

    def merge_entries(entries: DataFrame, schema: pa.Schema) -> DataFrame:
        return map_rows(
            entries.sortWithinPartitions("key").select(*ENTRY_SCHEMA.names),
            _merge_sorted_entries,
            schema,
        )

    entries = join_directory(
        records_df.select(
            "key",
            "content",
            size("members").cast("long").alias("group_size"),
            col("members")[0].alias("winner"),
            col("record").alias("winning_record"),
            array("record").alias("records"),
        )
    )
    if has_overflow:
        page = pmod(xxhash64("winning_record"), col("pages"))
        reduced_df = merge_entries(
            entries.where("pages > 1").repartition(num_tasks, "bucket", page),
            ENTRY_SCHEMA,
        )
        entries = entries.where("pages = 1").unionByName(
            join_directory(reduced_df.drop("bucket"))
        )
    return merge_entries(
        entries.repartitionById(num_tasks, "owner"),
        ENTRY_SCHEMA.remove(ENTRY_SCHEMA.get_field_index("content")),
    )


def _lookup_entries(records_df: DataFrame, entries: DataFrame) -> DataFrame:
    """Join each record to its index entry and explode it into one row per member."""
    joined_df = records_df.join(
        entries.withColumn("record", explode("records")), "record"
    )
    return joined_df.select("*", posexplode("members").alias("place", "member")).select(
        "member.doc_id",
        col("winner.doc_id").alias("keep_id"),
        "group_size",
        ((col("record") == col("winning_record")) & (col("place") == 0)).alias("kept"),
        "text_sha256",
        "member.text_hash",
    )


def _member_sort_key(member: dict) -> tuple:
    return (
        -member["length"],
        member["doc_id"] is None,
        member["doc_id"] or 0,
        member["text_hash"],
    )


def _build_records(
    normalise: Callable[[bytes], bytes],
    key_bits: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Combine duplicate texts within each slice into one record, with the highest-ranked member first."""

    def build_record(content: bytes, members: list[dict]) -> dict:
        digest = hashlib.sha256(content).digest()
        key = int.from_bytes(digest[:8]) >> (64 - key_bits) << (KEY_BITS - key_bits)
        return {
            "key": key,
            "content": content,
            "text_sha256": digest.hex(),
            "members": sorted(members, key=_member_sort_key),
        }

    for batch in slice_text_batches(batches, COMBINE_BYTES):
        metadata = batch.drop_columns("text").append_column(
            "length", pc.utf8_length(batch["text"])
        )
        groups: dict[bytes, list[dict]] = {}
        for text, member in zip(
            batch["text"].cast(pa.large_binary()), batches_to_dicts([metadata])
        ):
            groups.setdefault(normalise(text.as_py()), []).append(member)
        yield from dicts_to_batches(
            (build_record(*group) for group in groups.items()), RECORD_SCHEMA
        )


def _merge_sorted_entries(entries: Iterable[dict]) -> Iterator[dict]:
    """Merge entries with identical content. Input is sorted by key, so only one collision chain is held in memory."""
    for _, key_entries in groupby(entries, itemgetter("key")):
        chain: list[dict] = []
        for entry in key_entries:
            existing = next(
                (
                    candidate
                    for candidate in chain
                    if candidate["content"] == entry["content"]
                ),
                None,
            )
            if existing is None:
                chain.append(entry)
                continue
            existing["group_size"] += entry["group_size"]
            existing["records"] += entry["records"]
            if _member_sort_key(entry["winner"]) < _member_sort_key(existing["winner"]):
                existing.update(
                    winner=entry["winner"], winning_record=entry["winning_record"]
                )
        yield from chain
