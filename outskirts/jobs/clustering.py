"""Persisted results of farthest-first clustering: cluster assignments and models that score new points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, sqrt

from outskirts.operators.joins import lookup
from outskirts.operators.kcenter import CENTER_COLUMNS, final_squared_radius
from outskirts.operators.nearest import assign_nearest, cluster_stats
from outskirts.operators.traversal import farthest_first
from outskirts.sources.results import publish


def profile_clusters(points: DataFrame, k: int, output: str) -> DataFrame:
    """Write every point to `output` with the `rank` of its cluster, and compute per-cluster statistics.

    Returns `rank`, the center's `point_id`, `n_points`, `max_dist` and `mean_dist`.
    """
    centers = farthest_first(points, k)
    assignments = publish(assign_nearest(points, centers, "rank"), output)
    profiles = lookup(
        cluster_stats(assignments, "rank"),
        centers.select("rank", "point_id"),
        ["rank"],
        table_rows=k,
    )
    return profiles.select("rank", "point_id", "n_points", "max_dist", "mean_dist")


class KCenterModel:
    """Farthest-first centers and their squared radius, stored at `path`."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def fit(self, points: DataFrame, k: int) -> None:
        """Fit the model on `points` and overwrite the stored model."""
        publish(
            farthest_first(points, k)
            .select(*CENTER_COLUMNS, "squared_radius")
            .coalesce(1),
            self.path,
        )

    def score(self, points: DataFrame) -> DataFrame:
        """Add `center_rank` and `dist` for the nearest center, and flag points beyond the radius as `is_novel`."""
        centers = self.spark.read.parquet(self.path)
        is_novel = col("d2") > lit(final_squared_radius(centers))
        return assign_nearest(points, centers, "rank").select(
            *points.columns,
            col("rank").alias("center_rank"),
            sqrt("d2").alias("dist"),
            is_novel.alias("is_novel"),
        )
