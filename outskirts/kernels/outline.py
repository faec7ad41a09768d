"""Downsampling of weighted points to one per cell, using the finest power-of-two grid within a cell limit."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from outskirts.kernels.distances import coordinates

FIELDS = "point_id bigint, x double, y double, weight bigint, level bigint"

# The cell size is 2**level, except at EXACT_LEVEL, where each distinct location is its own cell. At
# TOP_LEVEL, four cells cover all valid coordinates.
EXACT_LEVEL = -600
TOP_LEVEL = 30


def downsample_batches(
    batches: Iterable[pa.RecordBatch], max_cells: int
) -> Iterator[pa.RecordBatch]:
    """Reduce batches with schema `FIELDS` to at most `max_cells` rows, loading one batch at a time."""
    downsampled = []
    for batch in filter(len, batches):
        downsampled = thin(
            pa.Table.from_batches([*downsampled, batch]), max_cells
        ).to_batches()
    yield from downsampled


def thin(points: pa.Table, max_cells: int) -> pa.Table:
    """Return the lowest-id point and total weight of each cell, at a grid level no finer than any input row's."""
    points = points.sort_by("point_id")
    x, y = coordinates(points)

    def get_cell_keys(level: int) -> np.ndarray:
        if level == EXACT_LEVEL:
            return x + 1j * y
        return np.floor_divide(x, 2.0**level) + 1j * np.floor_divide(y, 2.0**level)

    def fits_cell_limit(level: int) -> bool:
        return len(np.unique(get_cell_keys(level))) <= max_cells

    level = int(points["level"].to_numpy().max())
    if not fits_cell_limit(level):
        level += bisect_left(range(level, TOP_LEVEL), True, key=fits_cell_limit)
    _, first_rows, cell_idx = np.unique(
        get_cell_keys(level), return_index=True, return_inverse=True
    )
    weights = np.bincount(cell_idx, points["weight"].to_numpy()).astype(np.int64)
    columns = [
        *points.select(["point_id", "x", "y"]).take(first_rows).columns,
        weights,
        np.full(len(first_rows), level),
    ]
    return pa.table(columns, schema=points.schema)
