"""Queries for grid-based outlier detection, using cells of side length D / (2 * sqrt(2))."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from outskirts.arguments import Share
from outskirts.jobs.merging import CellTable
from outskirts.operators import grid
from outskirts.sources.scratch import new_scratch_path
from outskirts.sources.tables import read_new_points, read_points


def grid_cell_assignment(
    spark: SparkSession, data_dir: str, *, d: float = 5
) -> DataFrame:
    """Assign every point to its grid cell."""
    return grid.assign_cells(read_points(spark, data_dir), d)


def cell_sizes(spark: SparkSession, data_dir: str, *, d: float = 5) -> DataFrame:
    """Count the points in every non-empty cell."""
    return grid.cell_sizes(read_points(spark, data_dir), d)


def cell_neighborhoods(
    spark: SparkSession, data_dir: str, *, d: float = 5
) -> DataFrame:
    """Count the points in the 3x3 and 7x7 neighborhoods of every non-empty cell."""
    return grid.count_neighborhoods(cell_sizes(spark, data_dir, d=d))


def grid_outlier_totals(
    spark: SparkSession, data_dir: str, *, d: float = 5, m: int = 10
) -> DataFrame:
    """Bound the number of outliers from cell counts alone."""
    return grid.outlier_bounds(read_points(spark, data_dir), d, m)


def sure_outliers(
    spark: SparkSession, data_dir: str, *, d: float = 5, m: int = 10
) -> DataFrame:
    """List the points that cell counts alone prove to be outliers."""
    return grid.points_with_verdict(read_points(spark, data_dir), d, m, ["sure"]).drop(
        "n3", "verdict"
    )


def uncertain_points(
    spark: SparkSession, data_dir: str, *, d: float = 5, m: int = 10
) -> DataFrame:
    """List the points that cannot be classified as inliers or outliers from cell counts alone."""
    return grid.points_with_verdict(
        read_points(spark, data_dir), d, m, ["uncertain"]
    ).drop("verdict")


def smallest_cells(
    spark: SparkSession, data_dir: str, *, d: float = 50, k: int = 100
) -> DataFrame:
    """Rank the `k` non-empty cells with the fewest points."""
    return grid.smallest_cells(cell_sizes(spark, data_dir, d=d), k)


def frequent_cells(
    spark: SparkSession, data_dir: str, *, d: float = 50, phi: Share = 0.0005
) -> DataFrame:
    """Find the cells that contain at least the fraction `phi` of all points."""
    return grid.frequent_cells(read_points(spark, data_dir), d, phi)


def grid_outlier_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    distances: Sequence[float] = (2, 5, 10, 20, 50),
    limits: Sequence[int] = (3, 10, 30),
) -> DataFrame:
    """Compare the grid's outlier counts over several distances and neighbor limits, to choose D and M."""
    sweep = grid.bounds_sweep(read_points(spark, data_dir), distances, limits)
    all_integers = all(isinstance(distance, int) for distance in distances)
    return sweep.withColumn("d", col("d").cast("bigint")) if all_integers else sweep


def merge_cell_sizes(
    spark: SparkSession, data_dir: str, *, d: float = 5, output: str | None = None
) -> DataFrame:
    """Store the point count per cell, and merge the feed of new points into those counts."""
    table = CellTable(spark, output or new_scratch_path(spark, "cells"), d)
    table.merge_points(read_points(spark, data_dir), "stored")
    table.merge_points(read_new_points(spark, data_dir), "new")
    return table.read()
