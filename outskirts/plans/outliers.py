"""Exact neighbor and outlier queries. An outlier has at most `m` points within distance `d`, including itself."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from outskirts.arguments import validate_count
from outskirts.functions.draws import DEFAULT_SEED
from outskirts.jobs import loading
from outskirts.jobs.merging import OutlierTable
from outskirts.operators import (
    isolation,
    local_outliers,
    neighbors,
    outliers,
    peeling,
    point_sets,
    regions,
)
from outskirts.sources.scratch import checkpoint, new_scratch_path
from outskirts.sources.tables import read_new_points, read_points, read_table


def distance_pairs(spark: SparkSession, data_dir: str, *, d: float = 5) -> DataFrame:
    """Find all location pairs within distance `d`, with the number of point pairs each represents."""
    return neighbors.distance_pairs(read_points(spark, data_dir), d)


def neighbor_counts(spark: SparkSession, data_dir: str, *, d: float = 5) -> DataFrame:
    """Compute each point's exact neighbor count as a density score."""
    return neighbors.neighbor_counts(read_points(spark, data_dir), d)


def exact_outliers(
    spark: SparkSession, data_dir: str, *, d: float = 5, m: int = 10
) -> DataFrame:
    """Return all outliers with their neighbor counts."""
    return outliers.exact_outliers(read_points(spark, data_dir), d, m)


def outlier_totals(
    spark: SparkSession, data_dir: str, *, d: float = 5, m: int = 10
) -> DataFrame:
    """Count points and exact outliers, along with the grid-based sure and uncertain counts."""
    return outliers.outlier_totals(read_points(spark, data_dir), d, m)


def top_outliers(
    spark: SparkSession, data_dir: str, *, d: float = 50, m: int = 10, k: int = 100
) -> DataFrame:
    """Rank the `k` outliers with the fewest neighbors."""
    return outliers.top_outliers(exact_outliers(spark, data_dir, d=d, m=m), k)


def exact_outlier_curve(
    spark: SparkSession, data_dir: str, *, d: float = 5, largest_m: int = 50
) -> DataFrame:
    """Count the outliers at each neighbor threshold to help tune M."""
    return outliers.outlier_curve(read_points(spark, data_dir), d, largest_m)


def grid_verdict_accuracy(
    spark: SparkSession, data_dir: str, *, d: float = 5, m: int = 10
) -> DataFrame:
    """Count the true outliers for each grid classification."""
    return outliers.verdict_accuracy(read_points(spark, data_dir), d, m)


def outliers_per_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the exact, sure and uncertain outliers per point set, using each set's D and M."""
    set_params = read_table(spark, data_dir, "point_sets")
    return point_sets.outliers_per_set(
        read_points(spark, data_dir, "set_id"), set_params
    )


def top_outliers_per_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the outliers with the fewest neighbors per point set, using each set's D, M and K."""
    set_params = read_table(spark, data_dir, "point_sets")
    return point_sets.top_outliers_per_set(
        read_points(spark, data_dir, "set_id"), set_params
    )


def remove_outliers(
    spark: SparkSession,
    data_dir: str,
    *,
    d: float = 5,
    m: int = 3,
    output: str | None = None,
) -> DataFrame:
    """Write cleaned points, outliers and invalid rows separately, and return the cleaned points."""
    raw_points = read_table(spark, data_dir, "points")
    return loading.remove_outliers(
        raw_points, d, m, output or new_scratch_path(spark, "cleaning")
    ).cleaned


def score_new_points(
    spark: SparkSession, data_dir: str, *, d: float = 5, m: int = 10
) -> DataFrame:
    """Score each new point independently against the existing points."""
    validate_count("M", m, 0)
    new_points = checkpoint(read_new_points(spark, data_dir))
    counts = neighbors.neighbor_counts_among(
        new_points, read_points(spark, data_dir), d
    )
    is_outlier = (col("n_neighbors") <= m).alias("is_outlier")
    return counts.select(col("point_id").alias("arrival_id"), "n_neighbors", is_outlier)


def outlier_status_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    d: float = 5,
    m: int = 10,
    output: str | None = None,
) -> DataFrame:
    """Build the outlier table, merge in the new points, and return the cleared and added outliers."""
    table = OutlierTable(spark, output or new_scratch_path(spark, "outliers"), d, m)
    existing_points = read_points(spark, data_dir)
    table.merge(existing_points, "stored")
    table.merge(read_new_points(spark, data_dir), "new", existing_points)
    return table.status_changes("new")


def most_isolated_points(
    spark: SparkSession, data_dir: str, *, m: int = 10, k: int = 100
) -> DataFrame:
    """Rank the top `k` points by distance to their `m`-th nearest neighbor. Requires no distance threshold."""
    return isolation.top_knn_outliers(read_points(spark, data_dir), m, k)


def local_outlier_scores(
    spark: SparkSession, data_dir: str, *, m: int = 10
) -> DataFrame:
    """Score each point by how low its local density is relative to that of its neighbors."""
    return local_outliers.local_outlier_scores(read_points(spark, data_dir), m)


def distance_for_outlier_share(
    spark: SparkSession,
    data_dir: str,
    *,
    m: int = 10,
    percents: Sequence[int] = (1, 2, 5),
) -> DataFrame:
    """Find the distance threshold for each target outlier percentage to help tune D."""
    return isolation.distances_for_outlier_rates(
        read_points(spark, data_dir), m, percents
    )


def outlier_share_estimate(
    spark: SparkSession,
    data_dir: str,
    *,
    d: float = 5,
    m: int = 10,
    sample_size: int = 10_000,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Estimate the outlier rate by scoring a uniform sample against all points."""
    return outliers.estimate_outlier_share(
        read_points(spark, data_dir), d, m, sample_size, seed
    )


def outlier_peeling(
    spark: SparkSession, data_dir: str, *, d: float = 5, m: int = 3
) -> DataFrame:
    """Iteratively remove outliers until none are left, and return the remaining points' neighbor counts."""
    return peeling.peel_outliers(read_points(spark, data_dir), d, m).select(
        "point_id", "n_neighbors"
    )


def inlier_clusters(
    spark: SparkSession, data_dir: str, *, d: float = 5, m: int = 10
) -> DataFrame:
    """Cluster the inliers into dense regions."""
    return regions.inlier_clusters(read_points(spark, data_dir), d, m)
