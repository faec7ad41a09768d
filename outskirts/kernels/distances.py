"""Distances between batches of points and a list of centers.

Bounding boxes prune most pairs. Their bounds round the same way as the distances, so results match brute force.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Distance matrices are computed in blocks of this many entries so that each block fits in the CPU cache.
BLOCK_ENTRIES = 32_768

# Sets of up to this many points are not split further.
LEAF_POINTS = 48

Coordinates = tuple[np.ndarray, np.ndarray]


def coordinates(points: pa.Table | pa.RecordBatch) -> Coordinates:
    """Return the `x` and `y` columns as NumPy arrays."""
    return points["x"].to_numpy(), points["y"].to_numpy()


def squared_distance_blocks(
    points: Coordinates, others: Coordinates
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield the squared distance matrix from `points` to `others` as (row slice, block) pairs."""
    rows_per_block = max(1, BLOCK_ENTRIES // max(1, len(others[0])))
    for start in range(0, len(points[0]), rows_per_block):
        rows = slice(start, start + rows_per_block)
        dx = points[0][rows, None] - others[0]
        dy = points[1][rows, None] - others[1]
        dx *= dx
        dy *= dy
        dx += dy
        yield rows, dx


def nearest(points: Coordinates, centers: Coordinates) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest center and the squared distance to it. Ties go to the first center.

    The points are split recursively, pruning centers that cannot be nearest to anything in a half's bounding box.
    """
    indices = np.empty(len(points[0]), np.int64)
    sq_dists = np.empty(len(points[0]))
    if _should_brute_force(points, centers) or len(centers[0]) <= LEAF_POINTS:
        for rows, block in squared_distance_blocks(points, centers):
            indices[rows] = block.argmin(axis=1)
            sq_dists[rows] = block[np.arange(len(block)), indices[rows]]
        return indices, sq_dists
    for half in _split_at_median(points):
        subset = _take(points, half)
        min_sq_dists, max_sq_dists = _squared_distances_to_box(centers, subset)
        candidates = np.flatnonzero(~(min_sq_dists > max_sq_dists.min()))
        best, sq_dists[half] = nearest(subset, _take(centers, candidates))
        indices[half] = candidates[best]
    return indices, sq_dists


def sum_weights_within(
    points: Coordinates, others: Coordinates, weights: np.ndarray, sq_radius: float
) -> np.ndarray:
    """For each point, sum the `weights` of the `others` at a squared distance of at most `sq_radius`.

    `others` is split recursively. A point only descends into halves whose bounding box is partly within its radius.
    """
    totals = np.zeros(len(points[0]), np.int64)
    if _should_brute_force(others, points):
        for rows, block in squared_distance_blocks(others, points):
            totals += np.einsum("ij,i->j", block <= sq_radius, weights[rows])
        return totals
    for half in _split_at_median(others):
        subset = _take(others, half)
        min_sq_dists, max_sq_dists = _squared_distances_to_box(points, subset)
        totals += (max_sq_dists <= sq_radius) * weights[half].sum()
        partial_overlap = np.flatnonzero(
            (min_sq_dists <= sq_radius) & (max_sq_dists > sq_radius)
        )
        totals[partial_overlap] += sum_weights_within(
            _take(points, partial_overlap), subset, weights[half], sq_radius
        )
    return totals


def neighbor_blocks(
    points: Coordinates, m: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Iterate over blocks of (point indices, candidate indices, squared distances). Requires more than `m` points.

    The candidates cover each point's `m` + 1 nearest neighbors, counting the point itself, plus any ties.
    """
    all_rows = np.arange(len(points[0]))
    bounds = np.empty(len(points[0]))
    leaf_size = LEAF_POINTS + 2 * m

    def compute_bounds(rows: np.ndarray) -> None:
        subset = _take(points, rows)
        if len(rows) > leaf_size:
            for half in _split_at_median(subset):
                compute_bounds(rows[half])
        else:
            for row_slice, block in squared_distance_blocks(subset, subset):
                bounds[rows[row_slice]] = np.partition(block, m, axis=1)[:, m]

    def search(
        rows: np.ndarray, candidates: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        subset = _take(points, rows)
        min_sq_dists, _ = _squared_distances_to_box(_take(points, candidates), subset)
        candidates = candidates[min_sq_dists <= bounds[rows].max()]
        if len(rows) > leaf_size:
            for half in _split_at_median(subset):
                yield from search(rows[half], candidates)
        else:
            for row_slice, block in squared_distance_blocks(
                subset, _take(points, candidates)
            ):
                yield rows[row_slice], candidates, block

    compute_bounds(all_rows)
    return search(all_rows, all_rows)


def _should_brute_force(points_to_split: Coordinates, others: Coordinates) -> bool:
    """Return whether comparing all pairs is cheaper than splitting again."""
    return (
        len(points_to_split[0]) <= LEAF_POINTS
        or len(points_to_split[0]) * len(others[0]) <= BLOCK_ENTRIES
    )


def _split_at_median(points: Coordinates) -> list[np.ndarray]:
    """Split the points at the median of their wider axis and return the indices of each half."""
    middle = len(points[0]) // 2
    return np.split(np.argpartition(max(points, key=np.ptp), middle), [middle])


def _take(points: Coordinates, indices: np.ndarray) -> Coordinates:
    return points[0][indices], points[1][indices]


def _squared_distances_to_box(
    points: Coordinates, box_points: Coordinates
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum and maximum squared distance from each point to the bounding box of `box_points`."""
    min_sq_dists = max_sq_dists = 0.0
    for coords, box_coords in zip(points, box_points):
        below = box_coords.min() - coords
        above = coords - box_coords.max()
        min_sq_dists += np.square(np.maximum(np.maximum(below, above), 0.0))
        max_sq_dists += np.square(np.minimum(below, above))
    return min_sq_dists, max_sq_dists
