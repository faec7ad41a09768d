"""Exact distance joins and neighbor counts.

The plane is partitioned into bins of side 2D. One side of a join stays in its own bin and the other is replicated to
all bins within range, usually four, which turns the distance condition into an equi-join.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count, product

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    floor,
    least,
    lit,
    sequence,
    try_divide,
    when,
)

from outskirts.arguments import validate_distance
from outskirts.functions import geometry
from outskirts.functions.geometry import (
    BOX_COLUMNS,
    Distance,
    cell_index,
    squared_distance,
)
from outskirts.kernels.distances import coordinates, sum_weights_within
from outskirts.limits import BOX_LOCATIONS, TREE_LOCATIONS
from outskirts.operators.joins import (
    find_hot_keys,
    lookup,
    salt_hot_keys,
    salted_join,
    union_all,
)
from outskirts.operators.tiles import TilePartitioner
from outskirts.sources.scratch import (
    checkpoint,
    checkpoint_with_count,
    write_with_count,
    write_scratch,
)

BIN_KEYS = ("bin_x", "bin_y")

# Rounding can let a squared distance pass the filter even though the true distance is slightly above D.
SEARCH_RADIUS_FACTOR = 1 + 1e-9

# Slightly more than twice the search radius, so that a search overlaps at most two bins along each axis.
BIN_SIDE = 2.01
MAX_SEARCH_BINS = 4

# Self-joins shuffle sites in tiles of this many bins per side, for a replication factor of 1.36.
TILE_BINS = 3

# A hot box is split into this many parts along each axis.
PARTS_PER_AXIS = 6


def aggregate_by_location(points: DataFrame) -> DataFrame:
    """Deduplicate points by `x` and `y`, keeping the smallest `point_id` and the point count as `weight`."""
    return points.groupBy("x", "y").agg(
        F.min("point_id").alias("point_id"), F.count("*").alias("weight")
    )


def join_sparse(
    points: DataFrame,
    others: DataFrame,
    distance: Distance,
    how: str = "inner",
    *,
    n_others: int | None = None,
    by: Sequence[str] = (),
    squared: float | None = None,
) -> DataFrame:
    """Join `points` of any density to the `others` within `distance`, assuming `others` has few rows per bin.

    The columns of `others` are prefixed with `other_`. `n_others` is an upper bound on its row count, if known.
    `squared` overrides the square of `distance` when that distance is itself a rounded square root.
    """
    validate_distance("D", distance)
    if n_others is None:
        others, n_others = checkpoint_with_count(others)
    return lookup(
        _assign_bins(points, distance),
        _replicate_to_neighbor_bins(others, distance, by),
        [*by, *BIN_KEYS],
        how,
        where=squared_distance()
        <= (distance * distance if squared is None else squared),
        table_rows=n_others * MAX_SEARCH_BINS,
    ).drop(*BIN_KEYS)


def join_dense(
    probes: DataFrame,
    sites: DataFrame,
    distance: float,
    *,
    pool_by: Sequence[str] | None = None,
) -> DataFrame:
    """Join two materialized tables of locations within `distance`, where both may be arbitrarily dense.

    Each row has the probe's columns, its `BIN_KEYS`, and the site's columns prefixed with `other_`. Hot bins are
    subdivided recursively, and a probe descends only into the boxes within range, so it is never compared with
    every site of a hot bin.

    With `pool_by`, only those site columns and `weight` are returned. A box entirely within the distance then
    produces one row per value of `pool_by`, with the total weight, and is not expanded. So does a box partially
    within the distance, whose in-range weight is summed in NumPy without producing a row per pair.
    """
    validate_distance("D", distance)
    squared_radius = distance * distance
    in_range = geometry.min_squared_distance_to_box() <= squared_radius
    is_covered = geometry.max_squared_distance_to_box() <= squared_radius
    group_cols = [f"other_{name}" for name in pool_by or ()]
    site_cols = (
        [f"other_{name}" for name in sites.columns]
        if pool_by is None
        else [*group_cols, "other_weight"]
    )

    binned_probes = _assign_bins(probes, distance)
    binned_sites = _replicate_to_neighbor_bins(sites, distance)
    box_keys, results = list(BIN_KEYS), []
    for depth in count():
        should_aggregate = depth > 0 and pool_by is not None
        capacity = (TREE_LOCATIONS if should_aggregate else BOX_LOCATIONS).of(sites)
        hot_boxes, n_hot_boxes = checkpoint_with_count(
            find_hot_keys(binned_sites, box_keys, capacity)
        )
        *non_hot_sides, binned_sites = _split_hot_boxes(
            binned_probes, binned_sites, box_keys, hot_boxes, n_hot_boxes
        )
        if should_aggregate:
            results.append(
                _sum_neighbor_weights(*non_hot_sides, box_keys, squared_radius)
            )
        elif depth or probes is not sites:
            results.append(
                salted_join(
                    *non_hot_sides, box_keys, where=squared_distance() <= squared_radius
                )
            )
        elif pool_by is None:
            results.append(_join_by_tile(non_hot_sides[0].drop(*BIN_KEYS), distance))
            if n_hot_boxes:
                hot_replicas = _filter_from_hot_bins(
                    non_hot_sides[1], distance, hot_boxes, n_hot_boxes
                )
                results.append(
                    lookup(
                        non_hot_sides[0],
                        hot_replicas,
                        box_keys,
                        where=squared_distance() <= squared_radius,
                    )
                )
        else:
            # In a self-join every probe is also a site, so a box with few sites has few probes too.
            results.append(
                non_hot_sides[0]
                .join(non_hot_sides[1].hint("merge"), box_keys)
                .filter(squared_distance() <= squared_radius)
            )
        if binned_sites is None:
            break
        binned_sites = _subdivide_boxes(binned_sites, box_keys, f"part_{depth}")
        parent_keys = box_keys
        box_keys = list(dict.fromkeys([*box_keys, *group_cols, f"part_{depth}"]))
        child_boxes = binned_sites.groupBy(*box_keys).agg(
            F.sum("other_weight").alias("other_weight"), *_neighbor_bounding_box()
        )
        box_matches = lookup(binned_probes, child_boxes, parent_keys, where=in_range)
        if pool_by is not None:
            results.append(box_matches.filter(is_covered))
            box_matches = box_matches.filter(~is_covered)
        binned_probes, n_probes = write_with_count(
            box_matches.select(*probes.columns, *box_keys)
        )
        if not n_probes:
            break
    return union_all(
        pairs.select(*probes.columns, *BIN_KEYS, *site_cols) for pairs in results
    )


def neighbor_weights(probes: DataFrame, sites: DataFrame, distance: float) -> DataFrame:
    """Return the probes that have sites within `distance`, with the total weight of those sites as `n_neighbors`."""
    pairs = join_dense(probes, sites, distance, pool_by=())
    # Each probe has one bin, and grouping by it lets the aggregation reuse the partitioning of the join.
    return (
        pairs.groupBy(*probes.columns, *BIN_KEYS)
        .agg(F.sum("other_weight").alias("n_neighbors"))
        .drop(*BIN_KEYS)
    )


def neighbor_counts(points: DataFrame, distance: float) -> DataFrame:
    """Add `n_neighbors`, the exact number of points within `distance`, including the point itself."""
    validate_distance("D", distance)
    sites, n_sites = checkpoint_with_count(
        aggregate_by_location(points).drop("point_id")
    )
    return lookup(
        points,
        neighbor_weights(sites, sites, distance).drop("weight"),
        ["x", "y"],
        table_rows=n_sites,
    )


def neighbor_counts_among(
    new_points: DataFrame, points: DataFrame, distance: float
) -> DataFrame:
    """Add `n_neighbors` to each new point as if it were the only one added to `points`."""
    validate_distance("D", distance)
    probes, n_probes = checkpoint_with_count(new_points.select("x", "y").distinct())
    weights = neighbor_weights(
        probes, checkpoint(aggregate_by_location(points).drop("point_id")), distance
    )
    with_counts = lookup(new_points, weights, ["x", "y"], "left", table_rows=n_probes)
    return with_counts.withColumn("n_neighbors", coalesce("n_neighbors", lit(0)) + 1)


def distance_pairs(points: DataFrame, distance: float) -> DataFrame:
    """Return location pairs within `distance`, with `id_a <= id_b`, `d2` and the number of point pairs, `n_pairs`.

    A location is identified by its smallest point id. It is paired with itself if it has multiple points.
    """
    validate_distance("D", distance)
    sites = checkpoint(aggregate_by_location(points))
    id_a = col("point_id")
    id_b = col("other_point_id")
    weight = col("weight")
    n_colocated_pairs = expr("weight * (weight - 1) div 2")
    return (
        join_dense(sites, sites, distance)
        .filter((id_a < id_b) | ((id_a == id_b) & (weight > 1)))
        .select(
            id_a.alias("id_a"),
            id_b.alias("id_b"),
            squared_distance().alias("d2"),
            when(id_a == id_b, n_colocated_pairs)
            .otherwise(weight * col("other_weight"))
            .alias("n_pairs"),
        )
    )


def _assign_bins(points: DataFrame, distance: Distance) -> DataFrame:
    return points.withColumns(
        {f"bin_{axis}": cell_index(col(axis), distance * BIN_SIDE) for axis in "xy"}
    )


def _replicate_to_neighbor_bins(
    points: DataFrame, distance: Distance, by: Sequence[str] = ()
) -> DataFrame:
    replicas = points.withColumnsRenamed(
        {name: f"other_{name}" for name in points.columns if name not in by}
    )
    for axis in "xy":
        bounds = (
            col(f"other_{axis}") + distance * factor
            for factor in (-SEARCH_RADIUS_FACTOR, SEARCH_RADIUS_FACTOR)
        )
        first_bin, last_bin = (
            cell_index(bound, distance * BIN_SIDE) for bound in bounds
        )
        replicas = replicas.withColumn(
            f"bin_{axis}", explode(sequence(first_bin, last_bin))
        )
    return replicas


def _join_by_tile(sites: DataFrame, distance: float) -> DataFrame:
    """Self-join the sites of non-hot bins within `distance`, using a single shuffle.

    A pair belongs to the tile at its minimum `x` and minimum `y`, so sites are replicated only in those two directions.
    """

    def get_tile_index(*coords: Column) -> list[Column]:
        return [
            cell_index(coordinate, distance * BIN_SIDE * TILE_BINS)
            for coordinate in coords
        ]

    partitioner = TilePartitioner(sites.sparkSession)
    corners = product(
        *((col(axis), col(axis) - distance * SEARCH_RADIUS_FACTOR) for axis in "xy")
    )
    partitioned = partitioner.deal(
        sites, [get_tile_index(*corner) for corner in corners]
    )
    replicas = _replicate_to_neighbor_bins(partitioned, distance, ["owner"]).hint(
        "merge"
    )
    pairs = _assign_bins(partitioned, distance).join(replicas, [*BIN_KEYS, "owner"])
    is_owned = col("owner") == partitioner.owner(
        get_tile_index(least("x", "other_x"), least("y", "other_y"))
    )
    return pairs.filter((squared_distance() <= distance * distance) & is_owned)


def _filter_from_hot_bins(
    replicas: DataFrame, distance: float, hot_bins: DataFrame, n_hot_bins: int
) -> DataFrame:
    """Return the replicas whose source site lies in one of the `hot_bins`."""
    source_bin = {
        f"home_{axis}": cell_index(col(f"other_{axis}"), distance * BIN_SIDE)
        for axis in "xy"
    }
    hot_keys = hot_bins.select(*BIN_KEYS).toDF(*source_bin)
    return lookup(
        replicas.withColumns(source_bin),
        hot_keys,
        list(source_bin),
        "semi",
        table_rows=n_hot_bins,
    ).drop(*source_bin)


def _split_hot_boxes(
    probes: DataFrame,
    sites: DataFrame,
    box_keys: list[str],
    hot_boxes: DataFrame,
    n_hot_boxes: int,
) -> tuple[DataFrame, DataFrame, DataFrame | None]:
    """Return the probes and sites outside `hot_boxes`, and the sites inside them (None if no box is hot)."""
    if not n_hot_boxes:
        return probes, sites, None
    join_specs = (probes, "anti"), (sites, "anti"), (sites, "semi")
    return tuple(
        lookup(df, hot_boxes, box_keys, how, table_rows=n_hot_boxes)
        for df, how in join_specs
    )


def _sum_neighbor_weights(
    probes: DataFrame, sites: DataFrame, box_keys: list[str], squared_radius: float
) -> DataFrame:
    """Add `other_weight`, the total weight of same-box sites within `squared_radius`, and drop unmatched probes."""

    def sum_weights(box_probes: pa.Table, box_sites: pa.Table) -> pa.Table:
        weights = sum_weights_within(
            coordinates(box_probes),
            coordinates(box_sites),
            box_sites["weight"].to_numpy(),
            squared_radius,
        )
        return box_probes.append_column("other_weight", [weights]).filter(weights > 0)

    probes, sites, keys = salt_hot_keys(probes, sites, box_keys)
    # Fresh aliases avoid ambiguous column references, since both sides of the cogroup share the same lineage.
    aliases = {
        **{key: key for key in keys},
        **{f"other_{name}": name for name in ("x", "y", "weight")},
    }
    sites = sites.select(*(col(name).alias(alias) for name, alias in aliases.items()))
    schema = probes.withColumn("other_weight", lit(None).cast("bigint")).schema
    return (
        probes.groupBy(*keys)
        .cogroup(sites.groupBy(*keys))
        .applyInArrow(sum_weights, schema)
    )


def _neighbor_bounding_box() -> list[Column]:
    return geometry.bounding_box("other_x", "other_y")


def _subdivide_boxes(
    sites: DataFrame, box_keys: Sequence[str], output_col: str
) -> DataFrame:
    """Add each site's child box index as `output_col`. Splitting the tight bounding box always separates sites."""

    def get_axis_index(axis: str) -> Column:
        low = col(f"min_{axis}")
        high = col(f"max_{axis}")
        fraction = coalesce(
            try_divide(col(f"other_{axis}") - low, high - low), lit(0.0)
        )
        return least(floor(fraction * PARTS_PER_AXIS), lit(PARTS_PER_AXIS - 1))

    bounds = sites.groupBy(*box_keys).agg(*_neighbor_bounding_box())
    subdivided = lookup(sites, bounds, box_keys).withColumn(
        output_col, get_axis_index("x") * PARTS_PER_AXIS + get_axis_index("y")
    )
    return write_scratch(subdivided.drop(*BOX_COLUMNS))
