"""Utilities for processing a text column in size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from exitcast.functions.columns import column

SLICE_BYTES = 2 << 20
# Per-row overhead added to each value's size, so that long runs of empty values are also split.
ROW_BYTES = 32


def sanitize_text(col_name: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column(col_name).cast("string")), F.lit(""))


def split_by_size(sizes: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield ``(start, stop)`` ranges whose sizes total at most ``max_size``. An oversized item gets its own range."""
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(ends):
        stop = max(
            int(np.searchsorted(ends, ends[start] - sizes[start] + max_size, "right")),
            start + 1,
        )
        yield start, stop
        start = stop


def rebatch_by_bytes(
    batches: Iterator[pa.RecordBatch],
    col_name: str,
    target_bytes: int,
    min_rows: int = 1,
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows in order, flushing once a batch reaches both ``target_bytes`` in ``col_name`` and ``min_rows``."""
    pending, n_rows, n_bytes = [], 0, 0
    for batch in batches:
        offsets = sizes_to_offsets(
            pc.binary_length(batch[col_name]).to_numpy() + ROW_BYTES
        )
        start = 0
        while start < len(batch):
            stop = max(
                int(np.searchsorted(offsets, offsets[start] + target_bytes - n_bytes)),
                start + min_rows - n_rows,
            )
            pending.append(batch.slice(start, stop - start))
            if stop <= len(batch):
                yield pa.concat_batches(pending)
                pending, n_rows, n_bytes = [], 0, 0
            else:
                n_rows = n_rows + len(batch) - start
                n_bytes = n_bytes + offsets[-1] - offsets[start]
            start = stop
    if pending:
        yield pa.concat_batches(pending)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous bytes and value offsets of a string or binary array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array without copying ``data``. Inverse of :func:`get_bytes_and_offsets`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def release_memory() -> None:
    """Release unused memory from Arrow's pool, which the worker process would otherwise retain across jobs."""
    pa.default_memory_pool().release_unused()


def make_batched_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable:
    """Wrap ``func``, which maps an Arrow array without nulls to one result per value, as an Arrow UDF.

    ``func`` receives about ``slice_bytes`` per call, or a single oversized value. Its peak memory
    therefore scales with the longest text rather than the partition size.
    """

    def apply_in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            is_list = pa.types.is_list(values.type) or pa.types.is_large_list(
                values.type
            )
            sizes = (
                pc.list_value_length(values) if is_list else pc.binary_length(values)
            )
            for start, stop in split_by_size(sizes.to_numpy(), slice_bytes):
                yield func(values.slice(start, stop - start))
                release_memory()

    return F.arrow_udf(apply_in_slices, return_type)
