"""Queries for k-center clustering and for evaluating proposed centers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sqrt

from outskirts.functions.draws import DEFAULT_SEED
from outskirts.jobs.clustering import KCenterModel, profile_clusters
from outskirts.jobs.merging import CoresetTable
from outskirts.operators import (
    covering,
    kcenter,
    nearest,
    point_sets,
    robust_kcenter,
    traversal,
)
from outskirts.sources.scratch import checkpoint, new_scratch_path
from outskirts.sources.tables import (
    read_centers,
    read_new_points,
    read_points,
    read_table,
)


def farthest_first_centers(
    spark: SparkSession, data_dir: str, *, k: int = 30
) -> DataFrame:
    """Select `k` centers by farthest-first traversal of all points, with the radius after each selection."""
    centers = traversal.farthest_first(read_points(spark, data_dir), k)
    return centers.select(
        *kcenter.CENTER_COLUMNS, sqrt("squared_radius").alias("radius")
    )


def bucket_coresets(
    spark: SparkSession, data_dir: str, *, k: int = 30, n_buckets: int = 64
) -> DataFrame:
    """Reduce the points to a coreset of `k` farthest-first centers per bucket."""
    return kcenter.coreset(
        read_points(spark, data_dir), k, kcenter.bucket_by_id(n_buckets)
    )


def three_round_kcenter(
    spark: SparkSession, data_dir: str, *, k: int = 30, n_buckets: int = 64
) -> DataFrame:
    """Build a coreset per bucket, select `k` centers from their union, and compute the radius over all points."""
    return kcenter.kcenter(read_points(spark, data_dir), k, n_buckets)


def nearest_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every point to the nearest of the proposed centers."""
    assigned = nearest.assign_nearest(
        read_points(spark, data_dir), read_centers(spark, data_dir)
    )
    return assigned.select("point_id", "center_id", sqrt("d2").alias("dist"))


def layout_radii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the proposed layouts of centers by the radius that each needs to cover all points."""
    return nearest.layout_radii(
        read_points(spark, data_dir), read_centers(spark, data_dir), ["layout_id"]
    )


def cluster_profiles(
    spark: SparkSession, data_dir: str, *, k: int = 30, output: str | None = None
) -> DataFrame:
    """Write each point's farthest-first cluster assignment, and summarize the size and spread of every cluster."""
    return profile_clusters(
        read_points(spark, data_dir), k, output or new_scratch_path(spark, "clusters")
    )


def farthest_points_per_center(
    spark: SparkSession, data_dir: str, *, n_per_center: int = 5
) -> DataFrame:
    """List the farthest points assigned to each proposed center."""
    return nearest.worst_served(
        read_points(spark, data_dir), read_centers(spark, data_dir), n_per_center
    )


def kcenter_parameter_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    center_counts: Sequence[int] = (10, 30, 100),
    bucket_counts: Sequence[int] = (32, 128, 512),
) -> DataFrame:
    """Compare the radius of coreset clustering across center counts and bucket counts."""
    return kcenter.kcenter_sweep(
        read_points(spark, data_dir), center_counts, bucket_counts
    )


def kcenter_restarts(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 30,
    n_buckets: int = 64,
    n_trials: int = 5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Repeat coreset clustering with random buckets and starting points to compare radii and keep the best trial."""
    return kcenter.kcenter_restarts(
        read_points(spark, data_dir), k, n_buckets, n_trials, seed
    )


def centers_for_target_radius(
    spark: SparkSession, data_dir: str, *, radius: float = 100
) -> DataFrame:
    """Select centers that are more than `radius` apart and cover every point within that radius."""
    return covering.select_covering_centers(read_points(spark, data_dir), radius)


def outliers_at_radius(
    spark: SparkSession, data_dir: str, *, k: int = 30, m: int = 10
) -> DataFrame:
    """List the sure outliers and uncertain points at the clustering radius, and classify each one exactly."""
    return kcenter.outliers_at_radius(read_points(spark, data_dir), k, m)


def kcenter_per_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the farthest-first centers of every point set, each with its own K."""
    set_params = read_table(spark, data_dir, "point_sets")
    return point_sets.kcenter_per_set(
        read_points(spark, data_dir, "set_id"), set_params
    )


def radius_outliers_per_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster every point set with its own M, K and L, and count grid outliers at its clustering radius."""
    set_params = read_table(spark, data_dir, "point_sets")
    return point_sets.radius_outliers_per_set(
        read_points(spark, data_dir, "set_id"), set_params
    )


def kcenter_without_outliers(
    spark: SparkSession, data_dir: str, *, k: int = 30, d: float = 5, m: int = 10
) -> DataFrame:
    """Drop the grid's sure outliers before clustering, so that they are not selected as centers."""
    return kcenter.kcenter_without_outliers(read_points(spark, data_dir), k, d, m)


def kcenter_with_outlier_budget(
    spark: SparkSession, data_dir: str, *, k: int = 30, z: int = 100
) -> DataFrame:
    """Select `k` centers with a small radius, allowing up to `z` points to remain uncovered."""
    return robust_kcenter.kcenter_with_budget(read_points(spark, data_dir), k, z)


def refresh_centers(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 30,
    n_buckets: int = 64,
    output: str | None = None,
) -> DataFrame:
    """Merge the coreset of the new points into the stored coreset, and recompute the centers from it."""
    table = CoresetTable(
        spark, output or new_scratch_path(spark, "coreset"), k, n_buckets
    )
    stored_points = read_points(spark, data_dir)
    new_points = checkpoint(read_new_points(spark, data_dir))
    table.merge(stored_points, "stored")
    table.merge(new_points, "new")
    centers = kcenter.with_radius(
        table.centers(), stored_points.unionByName(new_points)
    )
    return centers.withColumnsRenamed({"delivery": "origin", "point_id": "id"})


def kcenter_model_scoring(
    spark: SparkSession, data_dir: str, *, k: int = 30, output: str | None = None
) -> DataFrame:
    """Fit and save a k-center model on the stored points, and flag new points outside its radius."""
    path = output or new_scratch_path(spark, "model")
    KCenterModel(spark, path).fit(read_points(spark, data_dir), k)
    scored = KCenterModel(spark, path).score(read_new_points(spark, data_dir))
    return scored.select(
        col("point_id").alias("arrival_id"), "center_rank", "dist", "is_novel"
    )
