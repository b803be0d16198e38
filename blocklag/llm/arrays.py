"""Helpers for processing Arrow batches within a task in chunks of bounded size.

Variable-length rows are represented as a flat array plus offsets: row i is `values[offsets[i]:offsets[i + 1]]`.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

T = TypeVar("T")

SLICE_BYTES = 2**20


def chunk_ranges(sizes: np.ndarray, chunk_size: int) -> Iterator[tuple[int, int]]:
    """Split items into consecutive (start, stop) ranges. A chunk may exceed `chunk_size` by less than its last item."""
    starts = np.flatnonzero(
        np.diff(offsets_from_sizes(sizes)[:-1] // chunk_size, prepend=-1)
    )
    return pairwise([*starts.tolist(), len(sizes)])


def chunk_ranges_by_bytes(
    values: pa.Array, chunk_bytes: int = SLICE_BYTES
) -> Iterator[tuple[int, int]]:
    """Apply `chunk_ranges` to the byte lengths of string or binary values."""
    return chunk_ranges(pc.binary_length(values).fill_null(0).to_numpy(), chunk_bytes)


def slice_batches(
    batches: Iterator[pa.RecordBatch], column: str, chunk_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices containing about `chunk_bytes` bytes of `column`."""
    for batch in _iter_with_memory_release(batches):
        for start, stop in chunk_ranges_by_bytes(batch[column], chunk_bytes):
            yield batch.slice(start, stop - start)


def sliced_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = SLICE_BYTES,
) -> Callable[[Column], Column]:
    """Build an Arrow UDF over strings or bytes whose memory use scales with `chunk_bytes`, not Spark's batch size."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in _iter_with_memory_release(batches):
            for start, stop in chunk_ranges_by_bytes(values, chunk_bytes):
                yield func(values[start:stop])

    return arrow_udf(apply, return_type)


def offsets_from_sizes(sizes: np.ndarray) -> np.ndarray:
    """Compute row offsets from row sizes."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def positions_within_rows(sizes: np.ndarray) -> np.ndarray:
    """Return each element's index within its row, given the row sizes."""
    offsets = offsets_from_sizes(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def row_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Sum each row along the first axis of `values`. Empty rows sum to zero."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype or values.dtype)
    non_empty_rows = np.flatnonzero(np.diff(offsets))
    sums[non_empty_rows] = np.add.reduceat(
        values, offsets[non_empty_rows], axis=0, dtype=sums.dtype
    )
    return sums


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat byte array and offsets of non-null string or binary values, without copying the bytes."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one value per row, without copying the bytes."""
    byte_offsets = pa.array(offsets * values.itemsize).cast(pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets.buffers()[1], pa.py_buffer(values)],
    )


def build_byte_table(map_byte: Callable[[int], int]) -> bytes:
    """Build a 256-entry lookup table for `translate_bytes`."""
    return bytes(map_byte(byte) for byte in range(256))


def translate_bytes(data: np.ndarray, table: bytes) -> np.ndarray:
    """Map each byte through a lookup table. NumPy indexing would first upcast every byte to a 64-bit index."""
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def _iter_with_memory_release(batches: Iterator[T]) -> Iterator[T]:
    """Release unused Arrow memory after each batch. Reused Spark workers would otherwise retain their peak memory."""
    for batch in batches:
        yield batch
        pa.default_memory_pool().release_unused()
