"""Exact nearest neighbor search at any distance and any density.

The points are sorted once along a space-filling curve and split into compact leaves. The distance to a point's M-th
nearest neighbor within its own leaf is an upper bound on the true distance, so the point is compared only with the
leaves that lie within that bound.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    collect_set,
    count,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    monotonically_increasing_id,
    sequence,
    size,
    sqrt,
    struct,
)

from outskirts.functions.geometry import BOX_COLUMNS, min_squared_distance_to_box
from outskirts.kernels import leaves as kernel
from outskirts.kernels.curve import BIT_INTERLEAVE_MASKS, QUANTIZATION_STEPS
from outskirts.kernels.traversal import coalesce_batches
from outskirts.limits import TASK_ROWS
from outskirts.operators.joins import lookup
from outskirts.operators.neighbors import SEARCH_RADIUS_FACTOR
from outskirts.sources.scratch import checkpoint_with_metrics, write_with_metrics

# Maximum leaf size, as a multiple of the M + 1 points needed to compute a bound.
LEAF_NEIGHBORHOODS = 12

# Number of leaves a task searches at a time, which limits the candidates held in memory.
LEAVES_AT_ONCE = 256

# Bounding boxes are joined on grids with cell size 4**level, never below this fraction of the largest coordinate.
FINEST_GRID = 2.0**-40

# The square of a much smaller distance underflows.
SMALLEST_DISTANCE = 1e-150


def max_abs_coordinate() -> Column:
    """Return an aggregate expression for the largest absolute coordinate, used as `magnitude`."""
    return F.max(greatest(F.abs("x"), F.abs("y")))


class LeafIndex:
    """A materialized spatial index of `points` for `m`-nearest-neighbor search. At most `m` + 1 points may coincide.

    The optional `annotate` callback receives the points in Z-order and their magnitude, and may add columns.
    """

    def __init__(
        self,
        points: DataFrame,
        m: int,
        magnitude: float | None,
        annotate: Callable[[DataFrame, float], DataFrame] | None = None,
    ) -> None:
        self._m = m
        self._magnitude = max(magnitude or 0, SMALLEST_DISTANCE)
        leaf_size = LEAF_NEIGHBORHOODS * (m + 1)
        chunk_size = max(TASK_ROWS.of(points), leaf_size)

        def build_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                kernel.split_into_leaves(chunk, m, leaf_size)
                for chunk in coalesce_batches(batches, chunk_size)
            )

        sort_keys = ("curve", "x", "y")
        box_ddl = ", ".join(f"{name} double" for name in BOX_COLUMNS)
        ordered = (
            self._on_curve(points)
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .select(*points.columns)
        )
        if annotate:
            ordered = annotate(ordered, self._magnitude)
        schema = f"{box_ddl}, members array<struct<{ordered.schema.toNullable().toDDL()}, bound double>>"
        leaves = ordered.mapInArrow(build_leaves, schema)
        self._leaves, self._totals = write_with_metrics(
            leaves.withColumns(
                {"leaf": monotonically_increasing_id(), "level": self._level()}
            ),
            n_leaves=count("*"),
            n_apart=F.sum(size(array_remove("members.bound", 0.0))),
            levels=collect_set("level"),
        )

    @property
    def n_apart(self) -> int:
        """The number of points whose distance bound is greater than 0."""
        return self._totals.n_apart or 0

    def members(self) -> DataFrame:
        """Return the indexed points with an upper `bound` on the squared distance to their `m`-th nearest neighbor."""
        return self._leaves.select(inline("members"))

    def search(
        self, members: DataFrame, key: Column, drop_cols: Sequence[str] = ()
    ) -> tuple[DataFrame, DataFrame]:
        """Find neighbor candidates for `members`, a subset of the indexed points.

        Returns the checkpointed query points, with the unique `key` as `visitor`, and their candidates. A candidate
        has the point columns except `drop_cols`, the query id `visitor` and the squared distance `d2`. The candidates
        include each query point's `m` + 1 nearest points, counting itself, and all ties.
        """
        radius = least(
            sqrt("bound") * SEARCH_RADIUS_FACTOR + SMALLEST_DISTANCE,
            lit(3 * self._magnitude),
        )
        search_box = dict(
            zip(
                BOX_COLUMNS,
                (col(axis) + sign * radius for axis in "xy" for sign in (-1, 1)),
            )
        )
        query_cols = ("visitor", "x", "y", "bound")
        cell_keys = ["grid", "i", "j"]
        queries = members.withColumns({**search_box, "visitor": key}).select(
            *query_cols, self._level().alias("level")
        )
        queries, metrics = checkpoint_with_metrics(
            queries, n_disks=count("*"), levels=collect_set("level")
        )
        disks = queries.withColumns(search_box)
        leaves = self._leaves.select("leaf", "level", *BOX_COLUMNS)

        # Join a search disk and a leaf on the grid of the larger of the two, where each overlaps at most four cells.
        in_range = min_squared_distance_to_box() <= col("bound")
        smaller_disks = _explode_to_cells(disks, self._totals.levels).select(
            *query_cols, *cell_keys
        )
        larger_disks = _explode_to_cells(disks).select(*query_cols, *cell_keys)
        smaller_leaves = _explode_to_cells(leaves, metrics.levels).filter(
            col("grid") > col("level")
        )
        leaf_grid_pairs = lookup(
            smaller_disks,
            _explode_to_cells(leaves),
            cell_keys,
            where=in_range,
            table_rows=4 * self._totals.n_leaves,
        )
        disk_grid_pairs = lookup(
            smaller_leaves,
            larger_disks,
            cell_keys,
            where=in_range,
            table_rows=4 * metrics.n_disks,
        )
        query_set = collect_set(struct(*query_cols)).alias("visitors")
        queries_by_leaf = (
            leaf_grid_pairs.unionByName(disk_grid_pairs).groupBy("leaf").agg(query_set)
        )
        n_nearest = self._m + 1

        def search_leaves(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), LEAVES_AT_ONCE):
                    yield kernel.nearest_in_leaves(
                        batch.slice(start, LEAVES_AT_ONCE), n_nearest
                    )

        point_schema = self.members().drop("bound", *drop_cols).schema
        leaf_points = self._leaves.select(
            "leaf", *(f"members.{name}" for name in point_schema.names)
        )
        search_input = queries_by_leaf.join(leaf_points, "leaf").drop("leaf")
        return queries, search_input.mapInArrow(
            search_leaves, f"{point_schema.toDDL()}, visitor bigint, d2 double"
        )

    def _on_curve(self, points: DataFrame) -> DataFrame:
        """Add a `curve` column with each point's position on a Z-order curve covering all points."""
        quantized = {
            f"step_{axis}": floor(
                (col(axis) / self._magnitude + 1) * QUANTIZATION_STEPS
            )
            for axis in "xy"
        }
        points = points.withColumns(quantized)
        for shift, mask in BIT_INTERLEAVE_MASKS.items():
            points = points.withColumns(
                {
                    name: expr(f"({name} | {name} << {shift}) & {mask}")
                    for name in quantized
                }
            )
        return points.withColumn("curve", expr("step_x << 1 | step_y"))

    def _level(self) -> Column:
        """Return the level of the finest grid whose cells are larger than the bounding box in `BOX_COLUMNS`."""
        sides = (col(f"max_{axis}") - col(f"min_{axis}") for axis in "xy")
        return floor(log(4.0, greatest(*sides, lit(self._magnitude * FINEST_GRID)))) + 1


def _explode_to_cells(
    boxes: DataFrame, levels: Sequence[int] | None = None
) -> DataFrame:
    """Explode each box into one row per overlapping cell (`grid`, `i`, `j`).

    Uses the box's own level or, if `levels` is given, each of those at or above it.
    """
    level = col("level")
    grid_levels = (
        array(level) if levels is None else lit(list(levels)).cast("array<bigint>")
    )
    boxes = boxes.withColumn("grid", explode(grid_levels)).filter(col("grid") >= level)
    for index_col, axis in zip("ij", "xy"):
        first, last = (
            floor(col(f"{bound}_{axis}") / F.pow(4.0, "grid"))
            for bound in ("min", "max")
        )
        boxes = boxes.withColumn(index_col, explode(sequence(first, last)))
    return boxes
