"""Helpers for streaming a sorted partition through a stateful, row-by-row Python transform."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

READ_BYTES = 256 << 10
# Flush an output batch once its strings and lists reach this many elements in total.
WRITE_ELEMENTS = 1 << 20


def map_rows(
    df: DataFrame,
    transform: Callable[[Iterator[dict]], Iterable[dict]],
    schema: pa.Schema,
) -> DataFrame:
    """Apply ``transform`` to each partition's rows as dicts, streaming them in Arrow batches to bound memory use."""

    def transform_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return dicts_to_batches(transform(batches_to_dicts(batches)), schema)

    return df.mapInArrow(transform_batches, from_arrow_schema(schema))


def batches_to_dicts(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield each row of the record batches as a dict."""
    for batch in batches:
        chunk_size = max(1, len(batch) * READ_BYTES // (batch.nbytes + 1))
        for start in range(0, len(batch), chunk_size):
            yield from batch.slice(start, chunk_size).to_pylist()


def dicts_to_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Convert dict rows to record batches of bounded size, keeping only the fields in ``schema``."""
    buffer, n_elements = [], 0
    for row in rows:
        buffer.append(row)
        n_elements += sum(
            len(value) if hasattr(value, "__len__") else 8 for value in row.values()
        )
        if n_elements >= WRITE_ELEMENTS:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, n_elements = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
