"""Exact distance-based outliers: the points with at most M points within distance D, themselves included."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
)

from outskirts.arguments import validate_count, validate_distance
from outskirts.functions.counting import total
from outskirts.functions.draws import DEFAULT_SEED
from outskirts.functions.geometry import (
    MAX_PRECISE_CELL_INDEX,
    Distance,
    cell_columns,
    coordinate_aggregates,
)
from outskirts.operators import grid
from outskirts.operators.joins import lookup
from outskirts.operators.neighbors import join_sparse
from outskirts.operators.ranking import top_k
from outskirts.operators.reservoir import uniform_sample
from outskirts.sources.scratch import checkpoint_with_count, checkpoint_with_metrics

# Cell side as a fraction of D. Slightly below 1/sqrt(2), so all points in a cell are neighbors of each other.
CLIQUE_SIDE_RATIO = 0.69


def with_clique_cells(points: DataFrame, distance: Distance) -> DataFrame:
    """Add cell indices `i` and `j` for a grid fine enough that all points in a cell are neighbors."""
    return points.withColumns(
        cell_columns(distance * CLIQUE_SIDE_RATIO, MAX_PRECISE_CELL_INDEX)
    )


def exact_outliers(
    points: DataFrame,
    distance: Distance,
    max_neighbors: int | Column,
    by: Sequence[str] = (),
    *,
    suspects: DataFrame | None = None,
) -> DataFrame:
    """Return the outliers with their `n_neighbors`, checking only the subset `suspects` if it is given.

    A point that shares its clique cell with M others is pruned by the cell count alone. That leaves at most M
    candidates per cell, so the work is linear in the number of points regardless of density.
    """
    validate_distance("D", distance)
    validate_count("M", max_neighbors, 0)
    cell_keys = [*by, "i", "j"]
    cell_points = query_points = with_clique_cells(points, distance)
    if suspects is not None:
        query_points = with_clique_cells(suspects, distance)
        cell_points = lookup(
            cell_points, query_points.select(*cell_keys).distinct(), cell_keys, "semi"
        )
    is_sparse = col("count") <= max_neighbors
    cells, metrics = checkpoint_with_metrics(
        cell_points.groupBy(*cell_keys).count(),
        thin=count_if(is_sparse),
        dense=count_if(~is_sparse),
        candidates=total("count", is_sparse),
    )
    if metrics.thin <= metrics.dense:
        candidates = lookup(
            query_points,
            cells.filter(is_sparse).select(*cell_keys),
            cell_keys,
            "semi",
            table_rows=metrics.thin,
        )
    else:
        candidates = lookup(
            query_points,
            cells.filter(~is_sparse).select(*cell_keys),
            cell_keys,
            "anti",
            table_rows=metrics.dense,
        )
    neighbor_counts = count_neighbors(
        candidates.drop("i", "j"), points, distance, by, n_candidates=metrics.candidates
    )
    return neighbor_counts.filter(col("n_neighbors") <= max_neighbors)


def exact_outliers_from_grid(
    points: DataFrame,
    cells: DataFrame,
    n_candidates: int,
    distance: float,
    max_neighbors: int,
) -> DataFrame:
    """Compute `exact_outliers` from stored `grid.classify_cells` output that leaves `n_candidates` points to check."""
    candidate_cells = cells.filter(col("verdict") != "inlier").select("i", "j")
    candidates = lookup(
        grid.assign_cells(points, distance),
        candidate_cells,
        ["i", "j"],
        "semi",
        table_rows=n_candidates,
    )
    neighbor_counts = count_neighbors(
        candidates.drop("i", "j"), points, distance, n_candidates=n_candidates
    )
    return neighbor_counts.filter(col("n_neighbors") <= max_neighbors)


def count_neighbors(
    candidates: DataFrame,
    points: DataFrame,
    distance: Distance,
    by: Sequence[str] = (),
    *,
    n_candidates: int | None = None,
    squared: float | None = None,
) -> DataFrame:
    """Count the `points` within `distance` of each candidate as `n_neighbors`.

    The `candidates` must be spatially sparse. Those without any neighbors are dropped.
    """
    pairs = join_sparse(
        points, candidates, distance, n_others=n_candidates, by=by, squared=squared
    )
    candidate_columns = [
        col(name if name in by else f"other_{name}").alias(name)
        for name in candidates.columns
    ]
    group_keys = [name for name in candidates.columns if name not in ("x", "y")]
    neighbor_counts = (
        pairs.select(*candidate_columns)
        .groupBy(*group_keys)
        .agg(*coordinate_aggregates(), count("*").alias("n_neighbors"))
    )
    return neighbor_counts.select(*candidates.columns, "n_neighbors")


def top_outliers(
    outliers: DataFrame, k: int, tie_breakers: Sequence[str] = ("point_id",)
) -> DataFrame:
    """Return the `k` exact `outliers` with the fewest neighbors, ranked."""
    return top_k(outliers, k, ["n_neighbors", *tie_breakers])


def outlier_totals(
    points: DataFrame,
    distance: Distance,
    max_neighbors: int | Column,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return `n_points`, the exact `n_outliers`, and the grid-based counts `n_sure` and `n_uncertain`."""
    bounds = grid.outlier_bounds(points, distance, max_neighbors, by)
    outliers = exact_outliers(points, distance, max_neighbors, by).select(
        *by, lit(1).alias("n_outliers")
    )
    counts = (
        total(name).alias(name)
        for name in ("n_points", "n_outliers", "n_sure", "n_uncertain")
    )
    return (
        bounds.unionByName(outliers, allowMissingColumns=True).groupBy(*by).agg(*counts)
    )


def outlier_curve(points: DataFrame, distance: float, max_threshold: int) -> DataFrame:
    """Count the points with exactly `m` and at most `m` neighbors, for each `m` from 0 to `max_threshold`."""
    outliers = exact_outliers(points, distance, max_threshold)
    observed = outliers.select(col("n_neighbors").alias("m"), lit(1).alias("n"))
    thresholds = points.sparkSession.range(max_threshold + 1, numPartitions=1).select(
        "id", lit(0)
    )
    counts = observed.union(thresholds).groupBy("m").agg(total("n").alias("n_exactly"))
    return counts.withColumn("n_outliers", F.sum("n_exactly").over(Window.orderBy("m")))


def verdict_accuracy(
    points: DataFrame, distance: float, max_neighbors: int
) -> DataFrame:
    """Return `n_points` and the exact `n_outliers` for each grid `verdict`."""
    outliers = exact_outliers(points, distance, max_neighbors)
    outliers_per_cell = grid.cell_sizes(outliers, distance).withColumnRenamed(
        "size", "n_outliers"
    )
    cells = grid.classify_cells(points, distance, max_neighbors).join(
        outliers_per_cell, ["i", "j"], "left"
    )
    verdict_totals = [
        struct(
            lit(verdict).alias("verdict"),
            total("size", col("verdict") == verdict).alias("n_points"),
            total("n_outliers", col("verdict") == verdict).alias("n_outliers"),
        )
        for verdict in grid.VERDICTS
    ]
    return cells.agg(array(*verdict_totals).alias("rows")).select(inline("rows"))


def resolve_verdicts(
    points: DataFrame, squared_distance: float, max_neighbors: int
) -> DataFrame:
    """Return the points the grid does not classify as inliers, with their `verdict` and exact `is_outlier` flag."""
    distance = math.sqrt(squared_distance)
    candidates = grid.points_with_verdict(
        points, distance, max_neighbors, ["sure", "uncertain"]
    )
    neighbor_counts = count_neighbors(
        candidates.drop("n3", "n7"), points, distance, squared=squared_distance
    )
    return neighbor_counts.withColumn("is_outlier", col("n_neighbors") <= max_neighbors)


def estimate_outlier_share(
    points: DataFrame,
    distance: float,
    max_neighbors: int,
    sample_size: int,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Estimate the outlier fraction by checking a uniform sample against all points.

    Returns `n_points`, `n_sampled` and `est_share`. The points are only scanned, never shuffled, as long as the
    sample is small enough to broadcast.
    """
    validate_distance("D", distance)
    validate_count("M", max_neighbors, 0)
    validate_count("sample size", sample_size, 1)
    n_points = points.count()
    sampled_points = uniform_sample(
        points, sample_size, n_points, key="point_id", seed=seed
    )
    sample, n_sampled = checkpoint_with_count(sampled_points.select(*points.columns))
    return exact_outliers(points, distance, max_neighbors, suspects=sample).agg(
        lit(n_points).cast("bigint").alias("n_points"),
        lit(n_sampled).cast("bigint").alias("n_sampled"),
        try_divide(count("*"), lit(n_sampled)).alias("est_share"),
    )
