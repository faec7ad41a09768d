"""Batch analysis of independent point sets, each with its own arguments.

`sets` has a unique `set_id` and the unvalidated arguments `arg_d`, `arg_m`, `arg_k` and `arg_l`; `points` have
a `set_id`. The set is an additional key in each shuffle, so a large set is distributed like any large table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    sqrt,
    struct,
    transform,
    when,
)

from outskirts.functions.geometry import POINT_COLUMNS, squared_length
from outskirts.operators.grid import outlier_bounds
from outskirts.operators.joins import lookup
from outskirts.operators.kcenter import CENTER_COLUMNS, bucket_by_id
from outskirts.operators.outliers import exact_outliers, outlier_totals
from outskirts.operators.ranking import top_per_group
from outskirts.operators.traversal import farthest_first_by
from outskirts.sources.scratch import (
    checkpoint,
    checkpoint_with_count,
    checkpoint_with_metrics,
)

# Valid range for a set's distance argument.
MIN_DISTANCE = 0.001
MAX_DISTANCE = 1e9


def outliers_per_set(points: DataFrame, sets: DataFrame) -> DataFrame:
    """Return `outlier_totals` per set with `status` 'ok', or nulls and 'rejected' if its arguments are invalid."""
    is_valid = _has_valid_outlier_arguments()
    arguments = sets.filter(is_valid).select("set_id", "arg_d", "arg_m")
    set_points = lookup(points, arguments, ["set_id"])
    totals = outlier_totals(
        set_points, col("arg_d"), col("arg_m"), arguments.columns
    ).drop("arg_d", "arg_m")
    counts = [
        when(is_valid, coalesce(name, lit(0))).alias(name)
        for name in totals.columns[1:]
    ]
    status = when(is_valid, "ok").otherwise("rejected").alias("status")
    return sets.join(totals, "set_id", "left").select("set_id", status, *counts)


def top_outliers_per_set(points: DataFrame, sets: DataFrame) -> DataFrame:
    """Return the `arg_k` outliers with the fewest neighbors, ranked, for each set with valid arguments."""
    valid_sets = sets.filter(
        _has_valid_outlier_arguments() & (col("arg_k") >= 1)
    ).select("set_id", "arg_d", "arg_m", "arg_k")
    arguments, metrics = checkpoint_with_metrics(
        valid_sets, n_sets=count("*"), largest_k=F.max("arg_k")
    )
    set_points = lookup(points, arguments, ["set_id"], table_rows=metrics.n_sets)
    outliers = exact_outliers(set_points, col("arg_d"), col("arg_m"), arguments.columns)
    ranked = top_per_group(
        outliers, metrics.largest_k or 0, ["n_neighbors", "point_id"], ["set_id"]
    )
    return ranked.filter(col("rank") <= col("arg_k")).select(
        "set_id", "rank", *POINT_COLUMNS, "n_neighbors"
    )


def kcenter_per_set(points: DataFrame, sets: DataFrame) -> DataFrame:
    """Return the ranked farthest-first centers of each set with `arg_k >= 1`, along with the set's `radius`."""
    arguments = sets.filter(col("arg_k") >= 1).select("set_id", "arg_k")
    centers = checkpoint(
        farthest_first_by(
            lookup(points, arguments, ["set_id"]), "arg_k", arguments.columns
        )
    )
    radii = centers.groupBy("set_id").agg(sqrt(F.min("squared_radius")).alias("radius"))
    return centers.join(radii, "set_id").select("set_id", *CENTER_COLUMNS, "radius")


def radius_outliers_per_set(points: DataFrame, sets: DataFrame) -> DataFrame:
    """Return each set's `n_points`, coreset clustering `radius`, and `n_sure` and `n_uncertain` at that radius.

    Sets without points or with invalid arguments are omitted. At radius 0, `n_sure` and `n_uncertain` are null.
    """
    is_valid = (col("arg_m") >= 0) & (col("arg_k") >= 1) & (col("arg_l") >= 1)
    arguments, n_sets = checkpoint_with_count(
        sets.filter(is_valid).select("set_id", "arg_m", "arg_k", "arg_l")
    )
    set_points = lookup(points, arguments, ["set_id"], table_rows=n_sets)

    columns = ["set_id", "arg_k", *POINT_COLUMNS]
    bucketed = set_points.select(*columns, bucket_by_id(col("arg_l")).alias("bucket"))
    coreset = farthest_first_by(bucketed, "arg_k", ["set_id", "arg_k", "bucket"])
    coreset, coreset_size = checkpoint_with_count(coreset.select(*columns))
    centers = farthest_first_by(
        coreset, "arg_k", ["set_id", "arg_k"], max_rows=coreset_size
    )

    centers_per_set = centers.groupBy("set_id").agg(
        collect_list(struct("x", "y")).alias("centers")
    )
    squared_distances = transform(
        "centers",
        lambda center: squared_length(col("x") - center.x, col("y") - center.y),
    )
    # The centers are a subset of the coreset, so `coreset_size` bounds the total size of the lookup table.
    nearest = lookup(
        set_points, centers_per_set, ["set_id"], table_rows=coreset_size
    ).withColumn("d2", array_min(squared_distances))
    radii = checkpoint(
        nearest.groupBy("set_id", "arg_m").agg(
            count("*").alias("n_points"), sqrt(F.max("d2")).alias("radius")
        )
    )

    grid_arguments = checkpoint(radii.filter(col("radius") > 0).drop("n_points"))
    points_with_radius = lookup(points, grid_arguments, ["set_id"], table_rows=n_sets)
    bounds = outlier_bounds(
        points_with_radius, col("radius"), col("arg_m"), grid_arguments.columns
    )
    return radii.drop("arg_m").join(
        bounds.select("set_id", "n_sure", "n_uncertain"), "set_id", "left"
    )


def _has_valid_outlier_arguments() -> Column:
    return col("arg_d").between(MIN_DISTANCE, MAX_DISTANCE) & (col("arg_m") >= 0)
