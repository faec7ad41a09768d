"""k-nearest-neighbor (kNN) outlier detection, which needs no distance threshold.

A point's kNN distance (`reach`) is the distance to its M-th nearest other point; it is an outlier for any smaller D.
`leaves` provides a cheap upper bound on it, so exact distances are computed only for points with the largest bounds.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    sqrt,
)

from outskirts.arguments import validate_count, validate_fraction
from outskirts.functions.counting import total
from outskirts.functions.geometry import POINT_COLUMNS
from outskirts.operators.joins import lookup
from outskirts.operators.leaves import LeafIndex, max_abs_coordinate
from outskirts.operators.neighbors import aggregate_by_location
from outskirts.operators.ranking import nth_largest, top_k, top_per_group
from outskirts.sources.results import empty_dataframe
from outskirts.sources.scratch import checkpoint_with_count, checkpoint_with_metrics

# The first pass evaluates this multiple of the requested point count, so a second pass is rarely needed.
FIRST_PASS_FACTOR = 4

_REACHES = "x double, y double, squared_reach double"


def top_knn_outliers(points: DataFrame, m: int, k: int) -> DataFrame:
    """Return the `k` points with the largest kNN distance (`reach`), ranked, breaking ties by smallest ID."""
    validate_count("M", m, 1)
    validate_count("K", k, 0)
    search = _KnnDistanceSearch(points, m)
    distances, n_distances = search.largest(k)
    # More than M coincident points all have a kNN distance of 0. Include them only if there are too few others.
    how = "left" if n_distances < k and search.n_points > m else "inner"
    scored = lookup(
        points.select(*POINT_COLUMNS),
        distances.distinct(),
        ["x", "y"],
        how,
        table_rows=n_distances,
    )
    ranked = top_k(
        scored.fillna(0.0, ["squared_reach"]), k, [desc("squared_reach"), "point_id"]
    )
    return ranked.select("rank", *POINT_COLUMNS, sqrt("squared_reach").alias("reach"))


def distances_for_outlier_rates(
    points: DataFrame, m: int, percents: Sequence[int]
) -> DataFrame:
    """Return the distance `d` below which each `target_percent` of the points, rounded up, are outliers."""
    validate_count("M", m, 1)
    rates = [
        validate_fraction("target percent / 100", Fraction(percent, 100))
        for percent in percents
    ]
    search = _KnnDistanceSearch(points, m)
    if search.n_points <= m:
        return empty_dataframe(points.sparkSession, "target_percent bigint, d double")
    ranks = [math.ceil(rate * search.n_points) for rate in rates]
    distances, n_rows = search.largest(max(ranks))
    cutoffs = [
        (
            math.sqrt(nth_largest(distances, "squared_reach", rank))
            if rank <= n_rows
            else 0.0
        )
        for rank in ranks
    ]
    return points.sparkSession.createDataFrame(
        pa.table({"target_percent": percents, "d": cutoffs})
    )


class _KnnDistanceSearch:
    """Find the largest kNN distances in a set of points using a `LeafIndex`."""

    def __init__(self, points: DataFrame, m: int) -> None:
        locations, metrics = checkpoint_with_metrics(
            aggregate_by_location(points),
            n_points=total("weight"),
            magnitude=max_abs_coordinate(),
        )
        self.n_points = metrics.n_points
        self._m = m
        self._spark = points.sparkSession
        # A kNN distance depends only on the nearest M + 1 points, so keep at most that many copies of a location.
        copies = explode(sequence(lit(1), least("weight", lit(m + 1))))
        self._leaves = LeafIndex(
            locations.select("x", "y", copies).select("x", "y"), m, metrics.magnitude
        )

    def largest(self, top_n: int) -> tuple[DataFrame, int]:
        """Return candidate points (`x`, `y` and a positive `squared_reach`) and their row count.

        The result includes the `top_n` points by kNN distance and all ties, except those with a distance of 0.
        """
        n_candidates = self._leaves.n_apart
        if self.n_points <= self._m or not n_candidates or not top_n:
            return empty_dataframe(self._spark, _REACHES), 0
        points = self._leaves.members()
        bound = col("bound")
        initial_cutoff = nth_largest(
            points, "bound", min(FIRST_PASS_FACTOR * top_n, n_candidates)
        )
        distances, n_distances = self._measure(points.filter(bound >= initial_cutoff))
        cutoff = (
            nth_largest(distances, "squared_reach", top_n)
            if n_distances >= top_n
            else 0
        )
        if cutoff >= initial_cutoff or FIRST_PASS_FACTOR * top_n >= n_candidates:
            return distances, n_distances
        extra, n_extra = self._measure(
            points.filter((bound > 0) & (bound >= cutoff) & (bound < initial_cutoff))
        )
        return distances.union(extra), n_distances + n_extra

    def _measure(self, points: DataFrame) -> tuple[DataFrame, int]:
        """Compute exact squared kNN distances, each at most its `bound`. Return the positive ones and their count."""
        queries, candidates = self._leaves.search(points, monotonically_increasing_id())
        nearest = top_per_group(
            candidates.select("visitor", "d2"), self._m + 1, ["d2"], ["visitor"]
        )
        distances = nearest.filter((col("rank") > self._m) & (col("d2") > 0)).join(
            queries, "visitor"
        )
        return checkpoint_with_count(
            distances.select("x", "y", col("d2").alias("squared_reach"))
        )
