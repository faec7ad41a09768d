"""Kernels for covering weighted cells with K disks. Each handles one batch of cells or one layout of centers."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa

from outskirts.kernels.distances import Coordinates, coordinates, nearest

RING_FIELDS = "layout bigint, center bigint, ring double, weight bigint, d2 double, x double, y double"
NEAREST_FIELDS = "spot bigint, d2 double, x double, y double"

# Ring radii around a center grow geometrically, by about 1% per ring.
RINGS_PER_DOUBLING = 64


def select_separated_cells(cells: pa.Table, k: int, min_distance: float) -> Coordinates:
    """Greedily select up to `k` cells, in input order, that are more than `min_distance` apart."""
    (x, y), is_candidate, selected = (
        coordinates(cells),
        np.ones(cells.num_rows, bool),
        [],
    )
    while len(selected) < k and is_candidate.any():
        selected.append(idx := is_candidate.argmax())
        is_candidate &= np.hypot(x - x[idx], y - y[idx]) > min_distance
    return x[selected], y[selected]


def assign_rings(
    cells: pa.RecordBatch, layout_id: int, centers: Coordinates
) -> pa.RecordBatch:
    """Assign each cell to its nearest `center` in a layout and a distance `ring`, returning `RING_FIELDS`."""
    center_idx, squared_dist = nearest(coordinates(cells), centers)
    with np.errstate(divide="ignore"):
        ring = np.floor(np.log2(squared_dist) * RINGS_PER_DOUBLING / 2)
    cell_cols = {
        "weight": cells["weight"],
        "d2": squared_dist,
        "x": cells["x"],
        "y": cells["y"],
    }
    return pa.record_batch(
        {
            "layout": np.full(len(cells), layout_id),
            "center": center_idx,
            "ring": ring,
            **cell_cols,
        }
    )


def propose_centers(clusters: pd.DataFrame, k: int) -> Coordinates:
    """Return the cluster midpoints, padded up to `k` centers with the farthest cells of the widest clusters."""
    widest_clusters = clusters.nlargest(k - len(clusters), "d2")
    return tuple(
        np.concatenate([clusters[f"mid_{axis}"], widest_clusters[axis]])
        for axis in "xy"
    )


def find_nearest_cells(
    query_points: Coordinates, cells: pa.RecordBatch
) -> pa.RecordBatch:
    """Return `NEAREST_FIELDS` for each query point's nearest cell in the batch, breaking ties by lowest (`x`, `y`)."""
    x, y = coordinates(cells.sort_by([("x", "ascending"), ("y", "ascending")]))
    cell_idx, squared_dist = nearest(query_points, (x, y))
    return pa.record_batch(
        {
            "spot": np.arange(len(cell_idx)),
            "d2": squared_dist,
            "x": x[cell_idx],
            "y": y[cell_idx],
        }
    )
