"""Iterative outlier removal (peeling), which leaves the largest subset without outliers."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, count_if, when

from outskirts.arguments import validate_count, validate_distance
from outskirts.functions.geometry import cell_columns
from outskirts.kernels import graphs
from outskirts.limits import TASK_ROWS
from outskirts.operators.joins import lookup
from outskirts.operators.neighbors import (
    join_sparse,
    aggregate_by_location,
    neighbor_weights,
)
from outskirts.sources.scratch import (
    checkpoint,
    checkpoint_with_count,
    write_with_metrics,
)

_SITE = ("point_id", "x", "y", "weight")


def peel_outliers(points: DataFrame, distance: float, max_neighbors: int) -> DataFrame:
    """Remove outliers until none are left, and return the remaining points with their updated `n_neighbors`.

    Neighbors are counted once, after which only changed counts are stored. In each tile that contains an outlier,
    removals cascade through the low-degree locations in a single pass. Another pass is needed only when a cascade
    crosses a tile boundary or turns a high-degree location into an outlier.
    """
    validate_distance("D", distance)
    validate_count("M", max_neighbors, 0)
    is_outlier = col("n_neighbors").between(1, max_neighbors)
    sites = checkpoint(aggregate_by_location(points))
    sites, metrics = write_with_metrics(
        neighbor_weights(sites, sites, distance),
        sites=count("*"),
        open=count_if(is_outlier),
    )
    remaining = sites
    n_sites = metrics.sites
    changes = sites.filter(is_outlier)
    while metrics.open:
        removed = _peel_tiles(
            remaining, changes.filter(is_outlier), metrics.open, distance, max_neighbors
        )
        all_changes = changes.unionByName(
            _decrement_neighbor_counts(remaining, removed, distance)
        )
        min_counts = all_changes.groupBy(*_SITE).agg(
            F.min("n_neighbors").alias("n_neighbors")
        )
        changes, metrics = write_with_metrics(
            min_counts, changes=count("*"), open=count_if(is_outlier)
        )
        remaining = _apply_count_updates(sites, changes, metrics.changes)
    return lookup(
        points,
        remaining.select("x", "y", "n_neighbors"),
        ["x", "y"],
        table_rows=n_sites,
    )


def _peel_tiles(
    sites: DataFrame,
    outliers: DataFrame,
    n_outliers: int,
    distance: float,
    max_neighbors: int,
) -> DataFrame:
    """Peel each tile that contains `outliers` and return the removed locations.

    High-degree locations and other tiles are treated as fixed. A square of side D contains fewer than
    4 * `max_degree` low-degree locations, which bounds the number of edges per tile.
    """
    max_degree = 3 * max_neighbors
    tile_columns = cell_columns(
        distance * max(2, math.isqrt(TASK_ROWS.of(sites)) // max_degree)
    )
    candidates = sites.filter(col("n_neighbors") <= max_degree).withColumns(
        tile_columns
    )
    candidates = lookup(
        candidates,
        outliers.withColumns(tile_columns).select(*tile_columns).distinct(),
        list(tile_columns),
        "semi",
        table_rows=n_outliers,
    )
    candidates, n_candidates = checkpoint_with_count(candidates)
    pairs = join_sparse(
        candidates, candidates, distance, n_others=n_candidates, by=list(tile_columns)
    )
    edges = pairs.withColumnsRenamed(
        {"point_id": "node", "other_point_id": "other", "n_neighbors": "support"}
    )
    edges = edges.select(
        *tile_columns,
        "node",
        "x",
        "y",
        "support",
        "other",
        col("other_weight").alias("weight"),
    )
    self_loops = edges.groupBy(*tile_columns).applyInArrow(
        lambda tile_edges: graphs.peel_low_support_nodes(tile_edges, max_neighbors),
        edges.schema,
    )
    return self_loops.select(col("node").alias("point_id"), "x", "y", "weight")


def _decrement_neighbor_counts(
    sites: DataFrame, removed: DataFrame, distance: float
) -> DataFrame:
    """Return the `sites` near `removed` ones with their reduced `n_neighbors`, which is 0 for removed sites."""
    is_removed = bool_or(col("point_id") == col("other_point_id"))
    n_remaining = when(is_removed, 0).otherwise(
        F.max("n_neighbors") - F.sum("other_weight")
    )
    return (
        join_sparse(sites, removed, distance)
        .groupBy(*_SITE)
        .agg(n_remaining.alias("n_neighbors"))
    )


def _apply_count_updates(
    sites: DataFrame, changes: DataFrame, n_changes: int
) -> DataFrame:
    """Update `n_neighbors` from `changes` and drop the `sites` whose count is 0."""
    counts = changes.select("point_id", col("n_neighbors").alias("n_left"))
    joined = lookup(sites, counts, ["point_id"], "left", table_rows=n_changes)
    return joined.select(
        *_SITE, coalesce("n_left", "n_neighbors").alias("n_neighbors")
    ).filter("n_neighbors > 0")
