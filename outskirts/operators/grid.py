"""Outlier bounds from a sparse grid (Knorr and Ng, VLDB 1998).

Cells have side length D/(2√2), so all points in a point's 3x3 cell neighborhood are within distance D of it,
and none outside its 7x7 neighborhood are. The point counts of these neighborhoods, `n3` and `n7`, bound its neighbor
count without computing any distances.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, explode, expr, sequence, shiftright, when

from outskirts.arguments import (
    Share,
    validate_count,
    validate_distance,
    validate_fraction,
)
from outskirts.functions.counting import meets_threshold, total
from outskirts.functions.geometry import Distance, cell_columns, cell_side
from outskirts.functions.sweeps import explode_distinct
from outskirts.operators.joins import lookup
from outskirts.operators.ranking import top_k
from outskirts.operators.tiles import TilePartitioner

VERDICTS = ("sure", "uncertain", "inlier")

# Cells are joined to their neighbors in square blocks of 2**BLOCK_BITS cells per side.
BLOCK_BITS = 4
BLOCK_KEYS = ("block_i", "block_j")

# Parameter sweeps shuffle cells in tiles of 2**TILE_BITS cells per side, for an average replication factor of 1.2.
TILE_BITS = 6


def assign_cells(points: DataFrame, distance: Distance) -> DataFrame:
    """Add each point's grid cell indices as `i` and `j`."""
    validate_distance("D", distance)
    return points.withColumns(cell_columns(cell_side(distance)))


def cell_sizes(
    points: DataFrame, distance: Distance, by: Sequence[str] = ()
) -> DataFrame:
    """Return `i`, `j` and the point count (`size`) of every non-empty cell."""
    return (
        assign_cells(points, distance)
        .groupBy(*by, "i", "j")
        .agg(count("*").alias("size"))
    )


def replicate_to_blocks(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Replicate each cell to the blocks within three cells of it, as input for `add_neighbor_counts`.

    The average replication factor is 1.9, compared with 49 for replicating to every cell in the 7x7 neighborhood.
    """
    replicas = cells.select(
        *by, *(col(name).alias(f"other_{name}") for name in ("i", "j", "size"))
    )
    for axis in "ij":
        first_block, last_block = (
            shiftright(col(f"other_{axis}") + offset, BLOCK_BITS) for offset in (-3, 3)
        )
        replicas = replicas.withColumn(
            f"block_{axis}", explode(sequence(first_block, last_block))
        )
    return replicas


def add_neighbor_counts(
    targets: DataFrame, replicas: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add `n3` and `n7` to the distinct cells in `targets` by summing the cell sizes in `replicas`.

    A block has a fixed number of cells, so there are no hot join keys regardless of the point distribution.
    """

    def is_within(steps: int) -> Column:
        return expr(
            f"other_i between i - {steps} and i + {steps} and other_j between j - {steps} and j + {steps}"
        )

    block_columns = {f"block_{axis}": shiftright(axis, BLOCK_BITS) for axis in "ij"}
    join_keys = [*by, *BLOCK_KEYS]
    neighbors = replicas.withColumnsRenamed(
        {key: f"other_{key}" for key in join_keys}
    ).hint("merge")
    join_conditions = [
        *(col(key) == col(f"other_{key}") for key in join_keys),
        is_within(3),
    ]
    return (
        targets.withColumns(block_columns)
        .join(neighbors, join_conditions, "left")
        .groupBy(*BLOCK_KEYS, *targets.columns)
        .agg(
            total("other_size", is_within(1)).alias("n3"),
            total("other_size").alias("n7"),
        )
        .drop(*BLOCK_KEYS)
    )


def count_neighborhoods(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add `n3` and `n7` to the result of `cell_sizes`."""
    return add_neighbor_counts(cells, replicate_to_blocks(cells, by), by)


def verdict(max_neighbors: int | Column) -> Column:
    """Classify a point from `n3` and `n7` as 'sure' (a definite outlier), 'inlier' or 'uncertain'."""
    validate_count("M", max_neighbors, 0)
    return (
        when(col("n7") <= max_neighbors, "sure")
        .when(col("n3") > max_neighbors, "inlier")
        .otherwise("uncertain")
    )


def classify_cells(
    points: DataFrame,
    distance: Distance,
    max_neighbors: int | Column,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return `i`, `j`, `size`, `n3`, `n7` and `verdict` for every non-empty cell."""
    return count_neighborhoods(cell_sizes(points, distance, by), by).withColumn(
        "verdict", verdict(max_neighbors)
    )


def verdict_measures() -> dict[str, Column]:
    """Return point-count aggregates over classified cells, keyed by `n_points`, `n_sure` and `n_uncertain`."""
    verdict_counts = {
        f"n_{name}": total("size", col("verdict") == name)
        for name in ("sure", "uncertain")
    }
    return {"n_points": total("size"), **verdict_counts}


def verdict_totals() -> list[Column]:
    """Return `verdict_measures` as aliased columns."""
    return [measure.alias(name) for name, measure in verdict_measures().items()]


def outlier_bounds(
    points: DataFrame,
    distance: Distance,
    max_neighbors: int | Column,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return `n_points`, `n_sure` and `n_uncertain`. The outlier count lies in [`n_sure`, `n_sure + n_uncertain`]."""
    return (
        classify_cells(points, distance, max_neighbors, by)
        .groupBy(*by)
        .agg(*verdict_totals())
    )


def points_with_verdict(
    points: DataFrame, distance: float, max_neighbors: int, verdicts: Sequence[str]
) -> DataFrame:
    """Return the points classified as one of `verdicts`, with the `n3`, `n7` and `verdict` of their cell."""
    cells = classify_cells(points, distance, max_neighbors).filter(
        col("verdict").isin(*verdicts)
    )
    return lookup(assign_cells(points, distance), cells.drop("size"), ["i", "j"]).drop(
        "i", "j"
    )


def smallest_cells(cells: DataFrame, k: int) -> DataFrame:
    """Return the `k` cells with the fewest points, ranked, breaking ties by cell index."""
    return top_k(cells.select("i", "j", "size"), k, ["size", "i", "j"])


def frequent_cells(points: DataFrame, distance: float, phi: Share) -> DataFrame:
    """Return the cells that contain at least a fraction `phi` of all points, with their `share`."""
    phi = validate_fraction("phi", phi)
    cells = cell_sizes(points, distance)
    n_points = points.count()
    size = col("size")
    return cells.filter(meets_threshold(size, phi, n_points)).withColumn(
        "share", size / max(n_points, 1)
    )


def bounds_sweep(
    points: DataFrame, distances: Sequence[float], limits: Sequence[int]
) -> DataFrame:
    """Compute `n_cells`, `n_sure` and `n_uncertain` for every distance `d` and neighbor limit `m` in a single scan."""
    for distance in distances:
        validate_distance("D", distance)
    for limit in limits:
        validate_count("M", limit, 0)
    d_col = explode_distinct(distances, "double").alias("d")
    m_col = explode_distinct(limits).alias("m")
    cells = _count_neighborhoods_by_tile(
        cell_sizes(points.select("x", "y", d_col), col("d"), ["d"])
    )
    placeholder_rows = points.sparkSession.range(1, numPartitions=1).select(d_col)
    return (
        cells.unionByName(placeholder_rows, allowMissingColumns=True)
        .select("*", m_col)
        .withColumn("verdict", verdict(col("m")))
        .groupBy("d", "m")
        .agg(count("size").alias("n_cells"), *verdict_totals())
        .drop("n_points")
    )


def _count_neighborhoods_by_tile(cells: DataFrame) -> DataFrame:
    """Run `count_neighborhoods` per distance `d` in one shuffle. Replicas across tile boundaries get a null `size`."""

    def tile_key(di: int, dj: int) -> list[Column]:
        return [
            col("d"),
            shiftright(col("i") + di, TILE_BITS),
            shiftright(col("j") + dj, TILE_BITS),
        ]

    partitioner = TilePartitioner(cells.sparkSession)
    partitioned = partitioner.deal(
        cells, [tile_key(*corner) for corner in product((-3, 3), repeat=2)]
    )
    is_original = col("owner") == partitioner.owner(tile_key(0, 0))
    return (
        count_neighborhoods(partitioned, ["d", "owner"])
        .withColumn("size", when(is_original, col("size")))
        .drop("owner")
    )
