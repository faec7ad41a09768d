"""Local outlier factor (LOF) scores for a subset of locations, limited to those that other locations cannot affect."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from outskirts.kernels.distances import Coordinates, coordinates, neighbor_blocks

MEASURES = ("span", "sparseness", "score")

# To bound the pairs in memory, a location is left unresolved if ties give it more than this times M + 1 neighbors.
MAX_NEIGHBORHOODS = 4


def add_lof_measures(
    locations: pa.Table,
    m: int,
    is_final: Callable[[Coordinates, np.ndarray], np.ndarray],
) -> pa.Table:
    """Append the `MEASURES` columns to weighted locations, with nulls for unresolved values.

    `is_final` takes the coordinates and local k-distances, and flags those with no outside location in that range.
    """
    measures = (
        _compute_lof_measures(locations, m, is_final)
        if len(locations) > m
        else np.full((len(MEASURES), len(locations)), np.nan)
    )
    for name, values in zip(MEASURES, measures):
        locations = locations.append_column(
            name, pa.array(values, mask=np.isnan(values))
        )
    return locations


def _compute_lof_measures(
    locations: pa.Table, m: int, is_final: Callable
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute the k-distance (`span`), mean reachability distance (`sparseness`) and LOF (`score`).

    An unresolved k-distance is NaN, which propagates to every value derived from it.
    """
    points = coordinates(locations)
    k_distances, location_idx, neighbor_idx, distances = _k_distances_and_neighbors(
        points, m
    )
    pair_weights = locations["weight"].to_numpy()[neighbor_idx] - (
        location_idx == neighbor_idx
    )
    n_neighbors = np.bincount(location_idx, pair_weights, len(locations))
    is_unresolved = (n_neighbors == 0) | ~is_final(points, k_distances)
    k_distances, n_neighbors = np.where(
        is_unresolved, np.nan, (k_distances, n_neighbors)
    )

    def average_over_neighbors(values: np.ndarray) -> np.ndarray:
        return (
            np.bincount(location_idx, values * pair_weights, len(locations))
            / n_neighbors
        )

    mean_reach_dists = average_over_neighbors(
        np.maximum(distances, k_distances[neighbor_idx])
    )
    return (
        k_distances,
        mean_reach_dists,
        mean_reach_dists * average_over_neighbors(1 / mean_reach_dists[neighbor_idx]),
    )


def _k_distances_and_neighbors(points: Coordinates, m: int) -> tuple[np.ndarray, ...]:
    """Return all k-distances, plus the location index, neighbor index and distance of each pair within k-distance.

    A location gets no pairs if it has too many neighbors, or if its k-distance is 0, which avoids a mean
    reachability distance of 0.
    """
    k_distances, pairs = np.empty(len(points[0])), []
    for rows, candidates, block in neighbor_blocks(points, m):
        sq_k_distances = np.partition(block, m, axis=1)[:, m]
        k_distances[rows] = np.sqrt(sq_k_distances)
        is_neighbor = block <= sq_k_distances[:, None]
        is_neighbor[
            (sq_k_distances == 0)
            | (is_neighbor.sum(axis=1) > MAX_NEIGHBORHOODS * (m + 1))
        ] = False
        row_idx, col_idx = np.nonzero(is_neighbor)
        pairs.append(
            (rows[row_idx], candidates[col_idx], np.sqrt(block[row_idx, col_idx]))
        )
    return k_distances, *map(np.concatenate, zip(*pairs))
