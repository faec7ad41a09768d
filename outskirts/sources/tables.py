"""Schemas and readers for the input tables, each stored as `<data_dir>/<name>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from outskirts.functions.geometry import POINT_COLUMNS, is_valid_point

SCHEMAS = {
    "point_lines": "line_id bigint, file_name string, line string",
    "points": "point_id bigint, set_id bigint, x double, y double",
    "point_sets": "set_id bigint, file_name string, arg_d double, arg_m int, arg_k int, arg_l int",
    "point_feed": "arrival_id bigint, x double, y double, measured_at timestamp_ntz",
    "center_sites": "center_id bigint, layout_id bigint, x double, y double",
    "item_lines": "seq bigint, received_at timestamp_ntz, line string",
    "item_arrivals": "seq bigint, port bigint, item bigint, sent_at timestamp_ntz",
    "item_runs": (
        "run_id bigint, port bigint, n bigint, phi decimal(6, 4), epsilon decimal(6, 4), delta decimal(6, 4)"
    ),
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read all rows of an input table using its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_points(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    """Read `point_id`, `x`, `y` and `extra_cols` for the stored points with valid coordinates."""
    return (
        read_table(spark, data_dir, "points")
        .filter(is_valid_point())
        .select(*POINT_COLUMNS, *extra_cols)
    )


def read_new_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid points from the feed, deduplicated by arrival ID, which is aliased to `point_id`."""
    feed_df = read_table(spark, data_dir, "point_feed").filter(is_valid_point())
    return feed_df.select(col("arrival_id").alias("point_id"), "x", "y").dropDuplicates(
        ["point_id"]
    )


def read_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the candidate centers with valid coordinates."""
    return read_table(spark, data_dir, "center_sites").filter(is_valid_point())


def read_items(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    """Read `seq`, `item` and `extra_cols` for the arrivals with a non-null item."""
    arrivals_df = read_table(spark, data_dir, "item_arrivals")
    return arrivals_df.filter(col("item").isNotNull()).select(
        "seq", "item", *extra_cols
    )
