"""Outliers among clusters of unequal density: the local outlier factor (Breunig et al., SIGMOD 2000).

- The *span* of a point is the distance to its M-th nearest other location. Counting locations instead of points
  keeps a heap of coincident points from being infinitely dense.
- Its *peers* are all other points within its span, coincident and tied ones included.
- Its *sparseness* is the mean, over its peers, of the larger of the distance to the peer and the peer's span.
- Its *score* is the mean, over its peers, of its own sparseness divided by the peer's.

All work is done on weighted locations, sorted along a space-filling curve. A task scores a stretch of the curve at a
time, which settles every location but those on its rim. Only these are searched for in the leaves of all stretches,
and only their peers become rows of a table. In the plane a location is the peer of at most about 6M others, so
grouping by the peer has no hot key.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    nth_value,
    sqrt,
    try_divide,
    when,
)

from outskirts.arguments import validate_count
from outskirts.kernels.curve import is_neighborhood_contained
from outskirts.kernels.distances import Coordinates
from outskirts.kernels.local_outliers import MEASURES, add_lof_measures
from outskirts.kernels.traversal import coalesce_batches
from outskirts.limits import STRETCH_PAIRS, TASK_ROWS
from outskirts.operators.joins import lookup
from outskirts.operators.leaves import SMALLEST_DISTANCE, LeafIndex, max_abs_coordinate
from outskirts.operators.neighbors import SEARCH_RADIUS_FACTOR, aggregate_by_location
from outskirts.sources.results import empty_dataframe
from outskirts.sources.scratch import checkpoint_with_metrics, write_scratch


def local_outlier_scores(points: DataFrame, m: int) -> DataFrame:
    """Return the `point_id`, k-distance (`span`) and LOF `score` of every point. Scores well above 1 mark outliers.

    A score is null if a neighbor's mean reachability distance is 0. With `m` locations or fewer, the result is empty.
    """
    validate_count("M", m, 1)
    sites = aggregate_by_location(points).withColumnRenamed("point_id", "site")
    has_duplicates = col("weight") > 1
    sites, metrics = checkpoint_with_metrics(
        sites,
        n_sites=count("*"),
        n_heaps=count_if(has_duplicates),
        magnitude=max_abs_coordinate(),
    )
    if metrics.n_sites <= m:
        return empty_dataframe(
            points.sparkSession, "point_id bigint, span double, score double"
        )

    leaf_index = LeafIndex(
        sites, m, metrics.magnitude, partial(_score_within_partitions, m=m)
    )
    interior_scores = (
        leaf_index.members()
        .filter(col("score").isNotNull())
        .drop("sparseness", "bound")
    )
    scores = interior_scores.unionByName(_score_boundary_locations(leaf_index, m))

    shared_sites = scores.filter(has_duplicates).select(
        "x", "y", "weight", "span", "score"
    )
    duplicate_scores = lookup(
        points.select("point_id", "x", "y"),
        shared_sites,
        ["x", "y"],
        table_rows=metrics.n_heaps,
        size="weight",
    )
    unique_scores = scores.filter(~has_duplicates).select(
        col("site").alias("point_id"), "span", "score"
    )
    return unique_scores.unionByName(duplicate_scores.drop("x", "y", "weight"))


def _score_within_partitions(ordered: DataFrame, magnitude: float, m: int) -> DataFrame:
    """Add `span`, `sparseness` and `score` to Z-ordered locations, or null where the chunk alone is insufficient."""
    chunk_size = max(
        min(STRETCH_PAIRS.of(ordered) // (m + 1), TASK_ROWS.of(ordered)), 1
    )

    def is_final(chunk: Coordinates, k_distances: np.ndarray) -> np.ndarray:
        return is_neighborhood_contained(
            chunk, k_distances * SEARCH_RADIUS_FACTOR + SMALLEST_DISTANCE, magnitude
        )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in coalesce_batches(batches, chunk_size):
            yield from add_lof_measures(chunk, m, is_final).to_batches()

    measures_ddl = ", ".join(f"{name} double" for name in MEASURES)
    return ordered.mapInArrow(
        score_batches, f"{ordered.schema.toNullable().toDDL()}, {measures_ddl}"
    )


def _score_boundary_locations(leaf_index: LeafIndex, m: int) -> DataFrame:
    """Compute `span` and `score` for the locations that could not be scored within their chunk.

    Neighbor pairs are partitioned alternately by `peer` and by `site`, so they are computed once and never persisted.
    """
    neighbors = _find_nearest_neighbors(
        leaf_index, leaf_index.members().filter(col("score").isNull()), m
    )
    site_window = Window.partitionBy("site")
    neighbor_window = Window.partitionBy("peer")
    n_points = col("n_points")

    # If several locations share an id, a neighbor with an unresolved k-distance counts once for each of them.
    multiplicity = when(
        col("peer_span").isNull(), count("span").over(neighbor_window)
    ).otherwise(1)
    with_reachability = neighbors.withColumns(
        {
            "reach": greatest("distance", _coalesce_neighbor_measure("span")),
            "n_reaches": n_points * multiplicity,
        }
    )
    mean_reachability = _weighted_mean(col("reach"), col("n_reaches"))
    with_sparseness = with_reachability.withColumn(
        "sparseness", when(col("site") == col("peer"), mean_reachability)
    )

    with_divisor = with_sparseness.withColumn(
        "divisor", when(n_points > 0, _coalesce_neighbor_measure("sparseness"))
    )
    divisor = col("divisor")
    mean_density = when(
        F.min(divisor).over(site_window) > 0,
        _weighted_mean(try_divide(lit(1.0), divisor), n_points),
    )
    scores = with_divisor.select(
        "site",
        "x",
        "y",
        "weight",
        "span",
        (col("sparseness") * mean_density).alias("score"),
    )
    return write_scratch(scores.filter(col("x").isNotNull()))


def _find_nearest_neighbors(
    leaf_index: LeafIndex, sites: DataFrame, m: int
) -> DataFrame:
    """Pair each `site` with every location (`peer`) within its k-distance, including itself.

    `n_points` is the number of neighbors that a point of the site has at that location, `distance` away, and `weight`
    is the location's total point count. `peer_span` and `peer_sparseness` are null unless they were resolved within
    the neighbor's chunk. `x`, `y` and `span` are set only on the row that pairs a site with itself.
    """
    _, candidates = leaf_index.search(sites, col("site"), ["score"])
    is_self = col("site") == col("visitor")
    candidates = candidates.withColumns(
        {axis: when(is_self & (col("d2") == 0), col(axis)) for axis in "xy"}
    )
    distance_window = Window.partitionBy("visitor").orderBy("d2")
    unbounded_window = distance_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with_k_distance = candidates.withColumn(
        "squared_span", nth_value("d2", m + 1).over(unbounded_window)
    )
    return with_k_distance.filter(col("d2") <= col("squared_span")).select(
        col("visitor").alias("site"),
        col("site").alias("peer"),
        col("span").alias("peer_span"),
        col("sparseness").alias("peer_sparseness"),
        sqrt("d2").alias("distance"),
        (col("weight") - is_self.cast("int")).alias("n_points"),
        "weight",
        "x",
        "y",
        when(is_self, sqrt("squared_span")).alias("span"),
    )


def _coalesce_neighbor_measure(measure: str) -> Column:
    """Return the neighbor's `measure` as computed in its chunk, falling back to the row that pairs it with itself."""
    return coalesce(f"peer_{measure}", F.max(measure).over(Window.partitionBy("peer")))


def _weighted_mean(value: Column, weight: Column) -> Column:
    """Return the weighted mean of `value` over a window partitioned by `site`."""
    site_window = Window.partitionBy("site")
    return F.sum(value * weight).over(site_window) / F.sum(weight).over(site_window)
