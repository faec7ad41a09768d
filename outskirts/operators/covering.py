"""Clustering by a target radius instead of a fixed number of centers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, min_by, pmod

from outskirts.arguments import validate_distance
from outskirts.functions.geometry import POINT_COLUMNS
from outskirts.operators.joins import union_all
from outskirts.operators.neighbors import join_sparse
from outskirts.operators.outliers import with_clique_cells
from outskirts.sources.scratch import checkpoint_with_count, write_scratch

# Clique cells this many steps apart along an axis are more than the radius apart.
COLORS_PER_AXIS = 3


def select_covering_centers(points: DataFrame, radius: float) -> DataFrame:
    """Select centers that are more than `radius` apart, such that every point is within `radius` of a center.

    A center covers its whole clique cell, and cells of the same color are too far apart to conflict. Colors are
    therefore processed sequentially, with all cells of a color selecting their lowest-ID uncovered point in parallel.
    """
    validate_distance("R", radius)
    color = pmod("i", lit(COLORS_PER_AXIS)) * COLORS_PER_AXIS + pmod(
        "j", lit(COLORS_PER_AXIS)
    )
    cells = with_clique_cells(points.select(*POINT_COLUMNS), radius).withColumn(
        "color", color
    )
    cells = write_scratch(cells, partition_by="color")
    first_point = [min_by(name, "point_id").alias(name) for name in POINT_COLUMNS]
    centers, n_centers = [], 0
    for color_index in range(COLORS_PER_AXIS**2):
        uncovered = cells.filter(col("color") == color_index)
        if n_centers:
            uncovered = join_sparse(
                uncovered, union_all(centers), radius, "anti", n_others=n_centers
            )
        new_centers, n_new = checkpoint_with_count(
            uncovered.groupBy("i", "j").agg(*first_point).drop("i", "j")
        )
        centers.append(new_centers)
        n_centers += n_new
    return union_all(centers)
