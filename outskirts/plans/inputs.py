"""Queries that load, validate and partition the input data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, when

from outskirts.functions.counting import total
from outskirts.functions.geometry import bounding_box, is_valid_point
from outskirts.jobs import loading
from outskirts.operators import audits
from outskirts.sources.scratch import new_scratch_path
from outskirts.sources.tables import read_points, read_table, table_path


def load_point_files(
    spark: SparkSession,
    data_dir: str,
    *,
    strict: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Parse the raw point lines into a typed table, and quarantine invalid lines."""
    output = output or new_scratch_path(spark, "loaded")
    return loading.load_point_files(
        spark, table_path(data_dir, "point_lines"), output, strict=strict
    ).points


def point_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's valid points and, by error type, the lines that would fail a strict load."""
    return audits.audit_point_files(read_table(spark, data_dir, "point_lines"))


def point_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, valid points and distinct locations, and compute their bounding box."""
    location_columns = [when(is_valid_point(), col(axis)).alias(axis) for axis in "xy"]
    location_counts = (
        read_table(spark, data_dir, "points").groupBy(*location_columns).count()
    )
    return location_counts.agg(
        total("count").alias("n_rows"),
        total("count", col("x").isNotNull()).alias("n_points"),
        count("x").alias("n_locations"),
        *bounding_box(),
    )


def split_points_into_buckets(
    spark: SparkSession,
    data_dir: str,
    *,
    n_buckets: int = 16,
    output: str | None = None,
) -> DataFrame:
    """Write the points to evenly sized buckets, one directory per bucket."""
    return loading.split_into_buckets(
        read_points(spark, data_dir),
        n_buckets,
        output or new_scratch_path(spark, "buckets"),
    )


def item_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count replayed lines, valid items and invalid lines per day in the raw item stream."""
    return audits.audit_item_lines(read_table(spark, data_dir, "item_lines"))
