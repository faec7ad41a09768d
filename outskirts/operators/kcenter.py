"""K-center clustering with coresets (Malkomes et al., NIPS 2015), and outlier detection at the resulting radius.

Farthest-first traversal reduces each of L buckets to K points, and K centers are selected from their union. The
radius is at most four times the optimum, and the points are scanned only to build the coreset and compute the radius.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, sqrt, xxhash64

from outskirts.arguments import validate_count
from outskirts.functions.draws import DEFAULT_SEED
from outskirts.functions.geometry import POINT_COLUMNS
from outskirts.functions.sweeps import explode_distinct
from outskirts.operators import grid
from outskirts.operators.joins import lookup
from outskirts.operators.nearest import covering_radius, layout_radii
from outskirts.operators.outliers import resolve_verdicts
from outskirts.operators.traversal import farthest_first, farthest_first_by
from outskirts.sources.results import empty_dataframe
from outskirts.sources.scratch import checkpoint, checkpoint_with_count

CENTER_COLUMNS = ("rank", *POINT_COLUMNS)


def bucket_by_hash(n_buckets: int) -> Column:
    """Hash each point uniformly to a bucket from 0 to L-1, regardless of how the ids are distributed."""
    validate_count("L", n_buckets, 1)
    return pmod(xxhash64("point_id"), lit(n_buckets))


def bucket_by_id(n_buckets: int | Column) -> Column:
    """Bucket points by id modulo L, so that other systems can reproduce the assignment."""
    validate_count("L", n_buckets, 1)
    return pmod("point_id", lit(n_buckets))


def coreset(points: DataFrame, k: int, bucket: Column) -> DataFrame:
    """Select up to `k` farthest-first points per bucket, returning `bucket`, `rank`, `point_id`, `x` and `y`."""
    bucketed = points.select(bucket.alias("bucket"), *POINT_COLUMNS)
    return farthest_first_by(bucketed, k, ["bucket"]).select("bucket", *CENTER_COLUMNS)


def kcenter(
    points: DataFrame, k: int, n_buckets: int, bucket: Column | None = None
) -> DataFrame:
    """Return up to `k` ranked centers, with their covering `radius` on every row.

    `bucket` must have at most `n_buckets` distinct values and defaults to `bucket_by_id`.
    """
    coreset_points = coreset(
        points, k, bucket_by_id(n_buckets) if bucket is None else bucket
    )
    centers = farthest_first(
        coreset_points.select(*POINT_COLUMNS), k, max_rows=k * n_buckets
    )
    return with_radius(centers.select(*CENTER_COLUMNS), points)


def with_radius(centers: DataFrame, points: DataFrame) -> DataFrame:
    """Add a `radius` column to the ranked `centers` with their covering radius over `points`."""
    centers = checkpoint(centers)
    return centers.withColumn(
        "radius", lit(covering_radius(points, centers)).cast("double")
    )


def kcenter_sweep(
    points: DataFrame, center_counts: Sequence[int], bucket_counts: Sequence[int]
) -> DataFrame:
    """Compute the `coreset_size` and `radius` of `kcenter` for every combination of `k` and `l`.

    A shorter traversal is a prefix of a longer one, so the buckets are traversed once, for the largest K, and all
    radii are computed in one scan.
    """
    for name, counts in (("K", center_counts), ("L", bucket_counts)):
        for value in counts:
            validate_count(name, value, 1)
    k_col = explode_distinct(center_counts).alias("k")
    l_col = explode_distinct(bucket_counts).alias("l")
    bucketed = points.select(*POINT_COLUMNS, l_col).withColumn(
        "bucket", bucket_by_id(col("l"))
    )
    max_k_traversals = farthest_first_by(bucketed, max(center_counts), ["l", "bucket"])
    coresets = max_k_traversals.select("*", k_col).filter(col("rank") <= col("k"))
    coresets = checkpoint(coresets.select("k", "l", *POINT_COLUMNS))
    centers = farthest_first_by(
        coresets, "k", ["k", "l"], max_rows=max(center_counts) * max(bucket_counts)
    )
    radii = layout_radii(points, checkpoint(centers), ["k", "l"], "rank")
    param_grid = (
        points.sparkSession.range(1, numPartitions=1).select(k_col).select("k", l_col)
    )
    return (
        param_grid.unionByName(coresets, allowMissingColumns=True)
        .unionByName(radii, allowMissingColumns=True)
        .groupBy("k", "l")
        .agg(count("point_id").alias("coreset_size"), F.max("radius").alias("radius"))
    )


def kcenter_restarts(
    points: DataFrame, k: int, n_buckets: int, n_trials: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the ranked centers and `radius` of each `trial` of `kcenter` with random buckets and a random start.

    Every trial is a 4-approximation, but the radii vary, so taking the best of several usually improves the result.
    """
    validate_count("K", k, 1)
    validate_count("L", n_buckets, 1)
    validate_count("the number of trials", n_trials, 1)
    sort_keys = ["draw", "point_id"]
    trial_points = points.select(
        *POINT_COLUMNS, explode_distinct(range(1, n_trials + 1)).alias("trial")
    )
    trial_points = trial_points.withColumn(
        "draw", xxhash64(lit(seed), "trial", "point_id")
    )
    bucketed = trial_points.withColumn("bucket", pmod("draw", lit(n_buckets)))
    coresets = farthest_first_by(
        bucketed, k, ["trial", "bucket"], order=sort_keys
    ).select(*trial_points.columns)
    centers = checkpoint(
        farthest_first_by(
            coresets, k, ["trial"], order=sort_keys, max_rows=k * n_buckets
        )
    )
    radii = layout_radii(points, centers, ["trial"], "rank")
    return lookup(centers, radii, ["trial"], table_rows=n_trials).select(
        "trial", *CENTER_COLUMNS, "radius"
    )


def final_squared_radius(centers: DataFrame) -> float | None:
    """Return the squared covering radius of all `centers` of a traversal, or None if there are none."""
    return centers.agg(F.min("squared_radius")).first()[0]


def outliers_at_radius(points: DataFrame, k: int, max_neighbors: int) -> DataFrame:
    """Return the grid's outlier candidates when D is the `radius` of `k` farthest-first centers.

    Each row has the grid's `verdict` and the exact `is_outlier` flag. At radius 0 the grid is undefined, so the
    result is empty.
    """
    validate_count("M", max_neighbors, 0)
    squared_radius = final_squared_radius(farthest_first(points, k))
    if not squared_radius:
        return empty_dataframe(
            points.sparkSession,
            "point_id bigint, radius double, verdict string, is_outlier boolean",
        )
    resolved = resolve_verdicts(points, squared_radius, max_neighbors)
    return resolved.select(
        "point_id", sqrt(lit(squared_radius)).alias("radius"), "verdict", "is_outlier"
    )


def kcenter_without_outliers(
    points: DataFrame, k: int, distance: float, max_neighbors: int
) -> DataFrame:
    """Drop the grid's sure outliers and return farthest-first centers of the rest, with `n_removed` and `radius`."""
    validate_count("K", k, 1)
    cells = grid.classify_cells(points, distance, max_neighbors)
    outlier_cells = cells.filter(col("verdict") == "sure").select("i", "j")
    filtered_points = lookup(
        grid.assign_cells(points, distance), outlier_cells, ["i", "j"], "anti"
    )
    filtered_points, n_remaining = checkpoint_with_count(
        filtered_points.select(*POINT_COLUMNS)
    )
    centers = farthest_first(filtered_points, k)
    return centers.select(
        *CENTER_COLUMNS,
        lit(points.count() - n_remaining).cast("bigint").alias("n_removed"),
        sqrt(lit(final_squared_radius(centers))).alias("radius"),
    )
