"""Helpers for vectorized text processing in Spark tasks, using size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

SLICE_BYTES = 2 << 20


def slice_by_size(sizes: pa.Array, limit: int) -> Iterator[slice]:
    """Group consecutive rows into slices with a total size of at most ``limit`` plus one row. Rows are never split."""
    sizes = sizes.fill_null(0).to_numpy().astype(np.int64)
    slice_ids = (np.cumsum(sizes) - sizes) // limit
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(sizes)]))


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices with about ``limit`` bytes of ``text`` each."""
    for batch in batches:
        for row_slice in slice_by_size(pc.binary_length(batch["text"]), limit):
            yield batch[row_slice]


def make_text_udf(
    batch_fn: Callable[[pa.Array], pa.Array], return_type: str, limit: int = SLICE_BYTES
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that calls ``batch_fn`` on about ``limit`` bytes of text at a time."""
    return make_sliced_udf(batch_fn, return_type, pc.binary_length, limit)


def make_sliced_udf(
    batch_fn: Callable[[pa.Array], pa.Array],
    return_type: str,
    size_fn: Callable[[pa.Array], pa.Array],
    limit: int,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that calls ``batch_fn`` on slices of about ``limit`` in size, as measured by ``size_fn``."""

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for row_slice in slice_by_size(size_fn(values), limit):
                yield batch_fn(values[row_slice])

    return arrow_udf(apply_to_slices, return_type)


def struct_array(**fields: Sequence) -> pa.StructArray:
    """Build an Arrow struct array from named columns."""
    arrays = [
        values if isinstance(values, pa.Array) else pa.array(values)
        for values in fields.values()
    ]
    return pa.StructArray.from_arrays(arrays, names=list(fields))


def list_array(rows: Sequence[np.ndarray], dtype: type) -> pa.ListArray:
    """Build an Arrow list array with one list per NumPy array."""
    values = np.concatenate([np.empty(0, dtype), *rows], dtype=dtype, casting="unsafe")
    return pa.ListArray.from_arrays(
        lengths_to_offsets([len(row) for row in rows]), values
    )


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def pack_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unpack_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build an Arrow binary array from concatenated bytes and offsets. Inverse of ``pack_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of ``texts`` and their offsets."""
    data, _ = pack_bytes(texts)
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    return code_points, lengths_to_offsets(pc.utf8_length(texts).to_numpy())
