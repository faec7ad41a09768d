"""A bounded-size spatial summary in which every point has a nearby representative.

An outline has one row per occupied cell of the finest power-of-two grid with at most `max_cells` such cells:
the cell's first point, its `weight` and the grid's `level`. It depends only on the points, so merging the
outlines of any partitioning of a table gives the outline of the whole table.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from outskirts.arguments import validate_count
from outskirts.functions.geometry import POINT_COLUMNS
from outskirts.kernels import outline as kernel
from outskirts.limits import TASK_ROWS

SCHEMA = kernel.FIELDS


def points_as_outline(points: DataFrame) -> DataFrame:
    """Convert each point to an exact outline row with weight 1."""
    outline_columns = {
        "weight": lit(1).cast("bigint"),
        "level": lit(kernel.EXACT_LEVEL).cast("bigint"),
    }
    return points.select(*POINT_COLUMNS).withColumns(outline_columns)


def build_outline(
    points: DataFrame, max_cells: int, previous_outline: DataFrame | None = None
) -> DataFrame:
    """Build the outline of the points in one scan, merging in `previous_outline` if it is given."""
    validate_count("max_cells", max_cells, 4)

    def downsample_partitions(df: DataFrame) -> DataFrame:
        return df.mapInArrow(
            lambda batches: kernel.downsample_batches(batches, max_cells), SCHEMA
        )

    outline = points_as_outline(points)
    if previous_outline is not None:
        outline = outline.unionByName(previous_outline)
    n_partitions = outline.rdd.getNumPartitions()
    fan_in = max(2, TASK_ROWS.of(points) // max_cells)
    outline = downsample_partitions(outline)
    while n_partitions > 1:
        n_partitions = math.ceil(n_partitions / fan_in)
        outline = downsample_partitions(outline.repartition(n_partitions, "point_id"))
    return outline


def outline_error_bound() -> Column:
    """Return an upper bound on a point's distance to its representative: slightly more than the cell diagonal."""
    return when(col("level") == kernel.EXACT_LEVEL, 0.0).otherwise(
        1.415 * F.pow(2.0, "level")
    )
