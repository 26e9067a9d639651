"""Helpers for ragged arrays within a task, stored as a flat NumPy array of values plus row offsets."""

import ctypes
import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# Bytes of text that a task processes at once. A longer document gets its own slice and is not split.
SLICE_BYTES = 3 * 2**20

# By default, both the JVM and the Python worker buffer Arrow batches of up to 64 MB.
SMALL_ARROW_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(SLICE_BYTES * 7 // 8)
}

# Per-row overhead added to the text size, so that a slice of empty strings is also bounded.
ROW_BYTES = 64

ArrowColumn = pa.Array | pa.ChunkedArray


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each element, given the row lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous row in any column."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of consecutive rows with a total size of at most ``max_size``. A larger row gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1, int(offsets.searchsorted(offsets[start] + max_size, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def to_contiguous_array(column: ArrowColumn) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def unpack_binary(
    column: ArrowColumn, dtype: type | str = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a string or binary column into flat ``dtype`` values and row offsets, treating nulls as empty."""
    rows = to_contiguous_array(column.cast(pa.large_binary())).fill_null(b"")
    if len(rows) == 0:
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets_buffer, data_buffer = rows.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(rows) + 1, 8 * rows.offset)
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column whose rows contain the bytes of ``values`` between consecutive ``offsets``."""
    byte_offsets = pa.array(np.asarray(offsets) * values.itemsize).cast(pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_lists(column: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a numeric list column into flat values and row offsets, treating null lists as empty."""
    rows = to_contiguous_array(column)
    return rows.flatten().to_numpy(), lengths_to_offsets(
        rows.value_lengths().fill_null(0).to_numpy()
    )


def pack_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list column from flat ``values`` and row ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets).cast(pa.int32()), values)


def concat_lists(lists: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate each group of ``lists`` between consecutive ``offsets`` into a single list."""
    values, inner_offsets = unpack_lists(lists)
    return pack_lists(values, inner_offsets[offsets])


def interleave_by_mask(
    mask: np.ndarray, if_true: pa.Array, if_false: pa.Array
) -> pa.Array:
    """Merge rows that were split by a boolean mask back into their original order."""
    indices = np.where(mask, mask.cumsum(), len(if_true) + (~mask).cumsum()) - 1
    return pa.concat_arrays([if_true, if_false]).take(indices)


def to_matrix(vectors: ArrowColumn, dtype: type = np.float64) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix."""
    return unpack_lists(vectors)[0].astype(dtype).reshape(len(vectors), -1)


def iter_text_slices(
    texts: ArrowColumn, max_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield slices of consecutive rows that contain about ``max_bytes`` of text each."""
    return slice_by_size(np.diff(unpack_binary(texts)[1]) + ROW_BYTES, max_bytes)


def split_record_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches to about ``max_bytes`` of ``text`` each, releasing unused memory after each input batch."""
    for batch in batches:
        yield from (
            batch[row_slice] for row_slice in iter_text_slices(batch["text"], max_bytes)
        )
        release_free_memory()


def split_text_batches(
    batches: Iterable[pa.Array], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Like :func:`split_record_batches`, but for a single text column."""
    return (
        batch["text"]
        for batch in split_record_batches(
            (pa.record_batch({"text": texts}) for texts in batches), max_bytes
        )
    )


def release_free_memory() -> None:
    """Release unused allocator memory. Workers are reused across tasks and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)
