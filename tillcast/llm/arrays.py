"""NumPy and Arrow helpers for executor-side code."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Target bytes of text per batch. Intermediate arrays use roughly 20x this much memory.
BATCH_BYTES = 2 * 2**20

# Fixed overhead added to each row's size, which also caps the number of rows per batch.
ROW_OVERHEAD_BYTES = 256


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split Arrow batches so that each holds about `BATCH_BYTES` of a string or binary column.

    Python workers are reused across tasks, so unused memory is released before and after processing.
    """
    release_memory()
    for batch in batches:
        sizes = (
            pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
            + ROW_OVERHEAD_BYTES
        )
        starts = find_run_starts(counts_to_offsets(sizes)[:-1] // BATCH_BYTES)
        for start, stop in pairwise([*starts, len(batch)]):
            yield batch.slice(start, stop - start)
    release_memory()


def release_memory() -> None:
    """Release unused memory to the OS. Arrow and NumPy use separate allocators that do not share freed memory."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `[start, start + count)` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def counted(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    values = np.sort(values)
    starts = find_run_starts(values)
    return values[starts], np.diff(starts, append=len(values))


def lookup_indices(
    values: np.ndarray | pa.Array, lookup_table: np.ndarray | pa.Array
) -> np.ndarray:
    """Return the index of each value's first occurrence in `lookup_table`, or -1 if it is absent."""
    return (
        pc.index_in(pa.array(values), pa.array(lookup_table)).fill_null(-1).to_numpy()
    )


def pack_binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack `values` into a binary column, with one row of raw bytes per slice between consecutive `offsets`."""
    offsets_buffer = pa.array(offsets * values.itemsize).cast(pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def unpack_binary_column(
    column: pa.Array | pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary column with no nulls into flat values and row offsets. Inverse of `pack_binary_column`."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if not len(column):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    column = column.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def encode_utf8(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Encode each string as UTF-8. Nulls become empty bytes."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
