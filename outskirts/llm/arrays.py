"""Helpers for flat NumPy arrays and their Arrow representations, used by operators inside tasks."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Tasks process about this much text at a time, so memory scales with the longest text rather than the batch size.
CHUNK_BYTES = 1 << 20


def iter_chunks(rows, sizes: np.ndarray) -> Iterator:
    """Yield consecutive slices of an Arrow array or batch whose `sizes` sum to about `CHUNK_BYTES`.

    Rows are never split.
    """
    split_points = (
        np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // CHUNK_BYTES)) + 1
    )
    for start, stop in pairwise([0, *split_points, len(rows)]):
        yield rows.slice(start, stop - start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment `lengths` to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def as_lists(values, lengths: np.ndarray) -> pa.ListArray:
    """Split flat `values` into lists of the given `lengths`."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def as_structs(**fields) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def as_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from row tuples."""
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit integers."""
    values = values * np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> np.uint64(32)
    return values
