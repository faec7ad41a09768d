"""K-center clustering that may leave up to z points uncovered, so that outliers don't determine the radius.

1. The points are summarized on a grid whose cells are small relative to the optimal radius. The summary grows with
   K + z and stays distributed.
2. For every trial radius, a binned join sums the weight in the disk around each cell, and the K heaviest
   well-separated disks form a layout (a candidate set of centers). At the optimal radius, non-overlapping disks
   cover all but z points when expanded threefold (after Charikar et al., SODA 2001); closer spacings usually do
   better.
3. Layouts are refined by beam search. The best one is evaluated on all points.

Only the layouts are collected to the driver, and no task holds more than a fixed number of cells per center.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    desc,
    explode,
    greatest,
    lit,
    min_by,
    struct,
    xxhash64,
)

from outskirts.arguments import validate_count
from outskirts.functions.geometry import POINT_COLUMNS, bounding_box, cell_columns
from outskirts.kernels import disks
from outskirts.kernels.distances import Coordinates
from outskirts.operators.nearest import assign_nearest
from outskirts.operators.neighbors import join_sparse
from outskirts.operators.ranking import nth_largest, top_per_group
from outskirts.sources.results import empty_dataframe
from outskirts.sources.scratch import checkpoint, checkpoint_with_count

# With this many cells per center and one per outlier, a cell's diagonal is under 0.61 of the optimal radius.
CELLS_PER_CENTER = 128

# The grid is chosen from approximate cell counts, which may overestimate by this factor.
ESTIMATE_MARGIN = 1.25

# Cells have a side of 2**level. Doubles are still precise enough this many levels below the largest coordinate.
N_LEVELS = 40
LEVELS_PER_SCAN = 6

# Trial radii increase with each pass, until they reach the radius of the best layout found so far.
RADII_PER_DOUBLING = 2
DOUBLINGS_PER_PASS = 4

# Each trial computes its disk weights on a grid with this many cells per trial radius.
CELLS_PER_RADIUS = 3

# Minimum distances between the centers of a layout, as multiples of the trial radius.
SPACINGS = (1.2, 1.6, 2.0)

# Number of layouts kept at each refinement step.
BEAM_WIDTHS = (16, 8, 4, 4)

_CENTER_SCHEMA = "rank bigint, point_id bigint, x double, y double"


class _ScoredLayout(NamedTuple):
    """A `layout` with its `cost` (squared radius) and the midpoint and farthest cell of each of its `clusters`."""

    cost: float
    layout: Coordinates
    clusters: pd.DataFrame


def kcenter_with_budget(points: DataFrame, k: int, budget: int) -> DataFrame:
    """Return up to `k` ranked centers, with the exact `radius` that covers all but `n_uncovered <= budget` points."""
    validate_count("K", k, 1)
    validate_count("z", budget, 0)
    spark, points = points.sparkSession, points.select(*POINT_COLUMNS)
    n_points, magnitude = points.agg(
        F.count("*"), F.max(greatest(F.abs("x"), F.abs("y")))
    ).first()
    if not n_points:
        return empty_dataframe(
            spark, f"{_CENTER_SCHEMA}, radius double, n_uncovered bigint"
        )
    budget, max_level = (
        min(budget, n_points - 1),
        math.frexp(max(magnitude, 1e-100))[1] + 1,
    )

    max_cells = ESTIMATE_MARGIN * (CELLS_PER_CENTER * k + budget)
    level = _find_finest_level(
        max_level - N_LEVELS,
        max_level,
        lambda sides: _filter_sides_by_cell_count(points, sides, max_cells),
    )
    summary, n_cells = checkpoint_with_count(
        _aggregate_by_cell(points.withColumn("weight", lit(1)), 2.0**level)
    )
    # A disk of radius side / 2 fits in four cells, so the optimal radius exceeds a quarter of this level's side.
    level = _find_finest_level(
        level,
        max_level,
        lambda sides: _filter_sides_by_weight(summary, sides, 4 * k, n_points - budget),
    )

    layouts = []
    for start_level in count(level - 2, DOUBLINGS_PER_PASS):
        radii = 2.0 ** np.arange(
            start_level, start_level + DOUBLINGS_PER_PASS, 1 / RADII_PER_DOUBLING
        )
        layouts += _greedy_disk_layouts(summary, n_cells, radii, k)
        ranked_layouts = _score_layouts(summary, layouts, budget)
        if ranked_layouts[0].cost <= radii[-1] ** 2:
            break
    best = _refine_layouts(summary, ranked_layouts, k, budget)

    center_coordinates = spark.createDataFrame(
        pa.table({"rank": np.arange(1, len(best[0]) + 1), "x": best[0], "y": best[1]})
    )
    centers = checkpoint(
        summary.join(broadcast(center_coordinates), ["x", "y"]).select(
            "rank", *POINT_COLUMNS
        )
    )
    squared_distances = checkpoint(
        assign_nearest(points.select("x", "y"), centers, "rank").select("d2")
    )
    squared_radius = nth_largest(squared_distances, "d2", budget + 1)
    n_uncovered = squared_distances.where(col("d2") > squared_radius).count()
    return centers.withColumns(
        {
            "radius": lit(math.sqrt(squared_radius)),
            "n_uncovered": lit(n_uncovered).cast("bigint"),
        }
    )


def _find_finest_level(
    low: int, high: int, filter_sides: Callable[[list[float]], DataFrame]
) -> int:
    """Return the finest level from `low` to `high` that passes `filter_sides`, or `high` if none does.

    `filter_sides` takes cell side lengths and returns those that pass in a `side` column. It must be monotonic:
    if a level passes, so do all coarser ones.
    """
    max_failing, min_passing = low - 1, high
    while min_passing - max_failing > 1:
        levels = range(
            min_passing,
            max_failing,
            -math.ceil((min_passing - max_failing) / (LEVELS_PER_SCAN + 1)),
        )[1:]
        passing_sides = {
            row.side for row in filter_sides([2.0**level for level in levels]).collect()
        }
        max_failing = max(
            (level for level in levels if 2.0**level not in passing_sides),
            default=max_failing,
        )
        min_passing = min(
            (level for level in levels if level > max_failing), default=min_passing
        )
    return min_passing


def _assign_grid_cells(points: DataFrame, sides: list[float]) -> DataFrame:
    return points.withColumn("side", explode(lit(sides))).withColumns(
        cell_columns(col("side"))
    )


def _filter_sides_by_cell_count(
    points: DataFrame, sides: list[float], max_cells: float
) -> DataFrame:
    """Keep the sides with at most `max_cells` occupied cells. Approximate counts avoid shuffling the points."""
    n_cells = approx_count_distinct(xxhash64("i", "j")).alias("n_cells")
    return (
        _assign_grid_cells(points, sides)
        .groupBy("side")
        .agg(n_cells)
        .where(col("n_cells") <= max_cells)
    )


def _filter_sides_by_weight(
    summary: DataFrame, sides: list[float], n_cells: int, min_weight: int
) -> DataFrame:
    """Keep the sides whose heaviest `n_cells` cells have a total weight of at least `min_weight`."""
    weight = F.sum("weight").alias("weight")
    cells = _assign_grid_cells(summary, sides).groupBy("side", "i", "j").agg(weight)
    top_cells = top_per_group(cells, n_cells, [desc("weight")], ["side"])
    return top_cells.groupBy("side").agg(weight).where(col("weight") >= min_weight)


def _aggregate_by_cell(
    weighted_points: DataFrame, side: float | Column, *by: str
) -> DataFrame:
    """Return the point with the smallest id and the total `weight` for each occupied cell."""
    first_point = (min_by(name, "point_id").alias(name) for name in POINT_COLUMNS)
    cells = weighted_points.withColumns(cell_columns(side)).groupBy(*by, "i", "j")
    return cells.agg(*first_point, F.sum("weight").alias("weight")).drop("i", "j")


def _greedy_disk_layouts(
    summary: DataFrame, n_cells: int, radii: np.ndarray, k: int
) -> list[Coordinates]:
    """Greedily build a layout for every trial radius and spacing, and deduplicate the results."""
    radius = col("radius")
    trials = summary.withColumn("radius", explode(lit(radii.tolist())))
    cells = _aggregate_by_cell(trials, radius / CELLS_PER_RADIUS, "radius")
    pairs = join_sparse(
        cells, cells, radius, n_others=n_cells * len(radii), by=["radius"]
    )
    disk_weights = pairs.groupBy("radius", *POINT_COLUMNS).agg(
        F.sum("other_weight").alias("weight")
    )

    # Selecting a center excludes only nearby cells, so all centers are among the top `n_candidates` by weight.
    n_candidates = k * math.ceil(2 * max(SPACINGS) * CELLS_PER_RADIUS + 2) ** 2
    candidates = top_per_group(
        disk_weights, n_candidates, [desc("weight"), "point_id"], ["radius"]
    )

    def select_centers(trial: pa.Table) -> pa.Table:
        ranked_cells = trial.sort_by("rank")
        trial_radius = trial["radius"][0].as_py()
        xs, ys = zip(
            *(
                disks.select_separated_cells(ranked_cells, k, spacing * trial_radius)
                for spacing in SPACINGS
            )
        )
        return pa.table(
            {
                "radius": [trial_radius] * len(SPACINGS),
                "spacing": SPACINGS,
                "x": xs,
                "y": ys,
            }
        )

    schema = "radius double, spacing double, x array<double>, y array<double>"
    layout_rows = sorted(
        candidates.groupBy("radius").applyInArrow(select_centers, schema).collect()
    )
    return [
        tuple(map(np.array, layout))
        for layout in dict.fromkeys((tuple(row.x), tuple(row.y)) for row in layout_rows)
    ]


def _refine_layouts(
    summary: DataFrame, ranked_layouts: list[_ScoredLayout], k: int, budget: int
) -> Coordinates:
    """Run a beam search that moves centers to their cluster midpoints, and return the best layout seen."""
    best = ranked_layouts[0]
    for beam_width in BEAM_WIDTHS:
        if best.cost:
            proposals = [
                disks.propose_centers(scored.clusters, k)
                for scored in ranked_layouts[:beam_width]
            ]
            ranked_layouts = _score_layouts(
                summary, _snap_to_nearest_points(summary, proposals), budget
            )
            best = min(best, ranked_layouts[0], key=lambda scored: scored.cost)
    return best.layout


def _score_layouts(
    summary: DataFrame, layouts: list[Coordinates], budget: int
) -> list[_ScoredLayout]:
    """Score all layouts in one scan of the summary and return them by ascending cost.

    The outermost rings of cells around the centers, up to a total weight of `budget`, are excluded from the clusters.
    """

    def assign_layout_rings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                disks.assign_rings(batch, layout_id, layout)
                for layout_id, layout in enumerate(layouts)
            )

    rings = summary.mapInArrow(assign_layout_rings, disks.RING_FIELDS)
    farthest = F.max(struct("d2", "x", "y")).alias("farthest")
    rings = rings.groupBy("layout", "center", "ring").agg(
        F.sum("weight").alias("weight"), farthest, *bounding_box()
    )
    ring_window = Window.partitionBy("layout").orderBy(desc("ring"))
    covered_rings = rings.withColumn(
        "from_outside", F.sum("weight").over(ring_window)
    ).where(col("from_outside") > budget)
    midpoint = (
        ((F.min(f"min_{axis}") + F.max(f"max_{axis}")) / 2).alias(f"mid_{axis}")
        for axis in "xy"
    )
    clusters = covered_rings.groupBy("layout", "center").agg(
        F.max("farthest").alias("farthest"), *midpoint
    )
    clusters_pdf = (
        clusters.select("layout", "center", "mid_x", "mid_y", "farthest.*")
        .toArrow()
        .to_pandas()
    )
    by_layout = clusters_pdf.sort_values("center").groupby("layout")
    scored_layouts = (
        _ScoredLayout(group.d2.max(), layouts[layout_id], group)
        for layout_id, group in by_layout
    )
    return sorted(scored_layouts, key=lambda scored: scored.cost)


def _snap_to_nearest_points(
    summary: DataFrame, layouts: list[Coordinates]
) -> list[Coordinates]:
    """Replace each proposed center with the nearest summary point, and deduplicate the centers of each layout."""
    proposed_centers = tuple(map(np.concatenate, zip(*layouts)))

    def find_nearest_per_batch(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from (
            disks.find_nearest_cells(proposed_centers, batch)
            for batch in batches
            if len(batch)
        )

    matches_by_center = summary.mapInArrow(
        find_nearest_per_batch, disks.NEAREST_FIELDS
    ).groupBy("spot")
    nearest = (
        row[1][1:]
        for row in sorted(
            matches_by_center.agg(F.min(struct("d2", "x", "y"))).collect()
        )
    )
    return [
        tuple(np.array(list(dict.fromkeys(next(nearest) for _ in x))).T)
        for x, _ in layouts
    ]
