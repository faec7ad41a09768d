"""Column expressions for 2D points.

Distances are always compared as `dx*dx + dy*dy` in double precision. Every step of that expression is monotonic
under rounding, so a bound computed from a bounding box holds exactly for each point in the box.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    first,
    floor,
    greatest,
    lit,
    raise_error,
    when,
)

# A constant distance for the whole table, or a column of per-group distances.
Distance = float | Column

# Larger coordinates are sentinel values for "unknown", not real positions.
MAX_COORDINATE = 1e9

# The indexes of a cell and its neighbors must fit in 64 bits.
MAX_CELL_INDEX = 2.0**62

# Up to this index, rounding error shifts a cell boundary by only a small fraction of the side length.
MAX_PRECISE_CELL_INDEX = 2.0**46

POINT_COLUMNS = ("point_id", "x", "y")

BOX_COLUMNS = ("min_x", "max_x", "min_y", "max_y")


def is_valid_point() -> Column:
    """Check that `x` and `y` are in range. Nulls propagate; NaN fails because it exceeds any bound in Spark."""
    x_valid, y_valid = (
        col(axis).between(-MAX_COORDINATE, MAX_COORDINATE) for axis in "xy"
    )
    return x_valid & y_valid


def squared_length(dx: Column, dy: Column) -> Column:
    """Return the squared length of a vector."""
    return dx * dx + dy * dy


def squared_distance() -> Column:
    """Return the squared distance from (`x`, `y`) to (`other_x`, `other_y`)."""
    return squared_length(col("x") - col("other_x"), col("y") - col("other_y"))


def cell_side(distance: Distance) -> Distance:
    """Return the side length of an outlier grid cell, whose diagonal is half of `distance`."""
    return distance / (2 * math.sqrt(2))


def cell_index(
    coordinate: Column, side: Distance, max_index: float = MAX_CELL_INDEX
) -> Column:
    """Return `floor(coordinate / side)`, failing if the grid is too fine to index.

    The result is non-nullable so that joins on it do not infer null filters, which would prevent Spark from
    reusing one shuffle for both sides of the join.
    """
    quotient = coordinate / side
    index = floor(quotient)
    if isinstance(side, Column) or MAX_COORDINATE > side * max_index:
        exceeds_max_index = (F.abs(quotient) > max_index) & (
            F.abs(coordinate) <= MAX_COORDINATE
        )
        error = raise_error("the distance is too small for coordinates of this size")
        index = when(exceeds_max_index, error).otherwise(index)
    return coalesce(index, lit(0))


def cell_columns(
    side: Distance, max_index: float = MAX_CELL_INDEX
) -> dict[str, Column]:
    """Return a point's cell index columns `i` and `j` in a square grid anchored at the origin."""
    return {
        "i": cell_index(col("x"), side, max_index),
        "j": cell_index(col("y"), side, max_index),
    }


def coordinate_aggregates() -> list[Column]:
    """Return aggregates that preserve a point's `x` and `y`. Using them as grouping keys would turn -0.0 into 0.0."""
    return [first(axis).alias(axis) for axis in "xy"]


def bounding_box(x_col: str = "x", y_col: str = "y") -> list[Column]:
    """Return the min and max aggregates for `BOX_COLUMNS`."""
    bounds = (F.min(x_col), F.max(x_col), F.min(y_col), F.max(y_col))
    return [bound.alias(name) for bound, name in zip(bounds, BOX_COLUMNS)]


def min_squared_distance_to_box() -> Column:
    """Return the squared distance from (`x`, `y`) to the nearest point of the box in `BOX_COLUMNS`."""
    dx, dy = (
        greatest(
            col(f"min_{axis}") - col(axis), col(axis) - col(f"max_{axis}"), lit(0.0)
        )
        for axis in "xy"
    )
    return squared_length(dx, dy)


def max_squared_distance_to_box() -> Column:
    """Return the squared distance from (`x`, `y`) to the farthest corner of the box in `BOX_COLUMNS`."""
    dx, dy = (
        greatest(col(axis) - col(f"min_{axis}"), col(f"max_{axis}") - col(axis))
        for axis in "xy"
    )
    return squared_length(dx, dy)
