"""Nearest-center assignment and covering radius computation."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    bitwise_not,
    col,
    count,
    desc,
    least,
    lit,
    sqrt,
    struct,
)

from outskirts.functions.geometry import POINT_COLUMNS
from outskirts.kernels import distances
from outskirts.limits import PAGE_CENTERS
from outskirts.operators.joins import union_all
from outskirts.operators.ranking import top_per_group
from outskirts.sources.scratch import checkpoint


def assign_nearest(
    points: DataFrame, centers: DataFrame, key: str = "center_id"
) -> DataFrame:
    """Add the `key` of each point's nearest center and the squared distance `d2`, breaking ties by smallest key.

    The points are not shuffled. The centers are broadcast one bounded page at a time and compared with whole
    batches of points in NumPy; Spark would interpret the same loop one pair at a time. The result is empty if
    there are no centers.
    """
    assigned = None
    for page in _paginate_centers(centers, key):
        if assigned is None:
            assigned = points.withColumn("nearest", _nearest_center_in_page(page))
        else:
            assigned = checkpoint(assigned).withColumn(
                "nearest", least("nearest", _nearest_center_in_page(page))
            )
    if assigned is None:
        return points.limit(0).withColumns(
            {key: lit(None).cast("bigint"), "d2": lit(None).cast("double")}
        )
    return assigned.select(*points.columns, col("nearest.key").alias(key), "nearest.d2")


def covering_radius(
    points: DataFrame, centers: DataFrame, key: str = "rank"
) -> float | None:
    """Return the largest distance from a point to its nearest center, or None if either input is empty."""
    return (
        assign_nearest(points.select("x", "y"), centers, key)
        .agg(sqrt(F.max("d2")))
        .first()[0]
    )


def cluster_stats(assigned: DataFrame, key: str = "center_id") -> DataFrame:
    """Compute `n_points`, `max_dist` and `mean_dist` per center from the output of `assign_nearest`."""
    return assigned.groupBy(key).agg(
        count("*").alias("n_points"),
        sqrt(F.max("d2")).alias("max_dist"),
        avg(sqrt("d2")).alias("mean_dist"),
    )


def worst_served(points: DataFrame, centers: DataFrame, n_per_center: int) -> DataFrame:
    """Return the farthest points assigned to each `center_id`, with their `rank`, `point_id` and `dist`."""
    assigned = assign_nearest(points, centers).select("center_id", "point_id", "d2")
    ranked = top_per_group(
        assigned, n_per_center, [desc("d2"), "point_id"], ["center_id"]
    )
    return ranked.select("center_id", "rank", "point_id", sqrt("d2").alias("dist"))


def layout_radii(
    points: DataFrame, centers: DataFrame, by: Sequence[str], key: str = "center_id"
) -> DataFrame:
    """Compute `n_centers`, the covering `radius` and the `farthest_id` for each layout (group of centers).

    The `by` columns must be integers. Layouts that fit on the same page are evaluated in a single scan.
    """
    page_size = PAGE_CENTERS.of(points)
    page = centers.select(*by, "x", "y").limit(page_size + 1).toArrow()
    points = points.select(*POINT_COLUMNS)
    if page.num_rows <= page_size:
        farthest = _farthest_per_batch(points, page, by)
    else:
        farthest = union_all(
            map(checkpoint, _farthest_by_page(points, centers, by, key))
        )
    combined = centers.select(*by, "x").unionByName(farthest, allowMissingColumns=True)
    # Bitwise NOT reverses the id order, so a single max also breaks ties by smallest id.
    farthest_point = F.max(struct("d2", bitwise_not("point_id").alias("reversed_id")))
    return combined.groupBy(*by).agg(
        count("x").alias("n_centers"),
        sqrt(farthest_point["d2"]).alias("radius"),
        bitwise_not(farthest_point["reversed_id"]).alias("farthest_id"),
    )


def _paginate_centers(centers: DataFrame, key: str) -> Iterator[pa.Table]:
    """Yield bounded pages of centers with columns `key`, `x` and `y`, ordered by their unique key."""
    page_size = PAGE_CENTERS.of(centers)
    centers = remaining = centers.select(col(key).cast("bigint").alias("key"), "x", "y")
    while (page := remaining.orderBy("key").limit(page_size).toArrow()).num_rows:
        yield page
        if page.num_rows < page_size:
            return
        remaining = centers.filter(col("key") > page["key"][-1].as_py())


def _nearest_center_in_page(page: pa.Table) -> Column:
    keys = page["key"].to_numpy()
    center_coords = distances.coordinates(page)

    @arrow_udf("struct<d2: double, key: bigint>")
    def nearest_center(x: pa.Array, y: pa.Array) -> pa.Array:
        indices, squared_distances = distances.nearest(
            (np.asarray(x), np.asarray(y)), center_coords
        )
        return pa.StructArray.from_arrays(
            [squared_distances, keys[indices]], ["d2", "key"]
        )

    return nearest_center("x", "y")


def _farthest_per_batch(
    points: DataFrame, page: pa.Table, by: Sequence[str]
) -> DataFrame:
    """Return the point farthest from its nearest center, and its `d2`, for each batch and each layout on the page."""
    layouts = page.group_by(list(by)).aggregate([("x", "list"), ("y", "list")])
    layout_keys = {name: layouts[name].to_numpy().astype(np.int64) for name in by}
    layout_coords = [
        (np.array(row["x_list"]), np.array(row["y_list"]))
        for row in layouts.to_pylist()
    ]

    def find_farthest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            ids = batch["point_id"].to_numpy()
            farthest_ids = np.empty(len(layout_coords), np.int64)
            max_d2 = np.empty(len(layout_coords))
            for i, center_coords in enumerate(layout_coords):
                squared_distances = distances.nearest(
                    distances.coordinates(batch), center_coords
                )[1]
                max_d2[i] = squared_distances.max()
                farthest_ids[i] = ids[squared_distances == max_d2[i]].min()
            yield pa.record_batch(
                {**layout_keys, "point_id": farthest_ids, "d2": max_d2}
            )

    return points.mapInArrow(
        find_farthest,
        ", ".join([*(f"{name} bigint" for name in by), "point_id bigint, d2 double"]),
    )


def _farthest_by_page(
    points: DataFrame, centers: DataFrame, by: Sequence[str], key: str
) -> Iterator[DataFrame]:
    """Yield candidates for the farthest point of each layout, scanning the points once per page of centers."""
    page_size = PAGE_CENTERS.of(points)
    for first_key, last_key, n_centers in _layout_page_ranges(centers, by, page_size):
        range_centers = centers.filter(
            array(*by).between(lit(first_key), lit(last_key))
        )
        if n_centers <= page_size:
            yield _farthest_per_batch(
                points, range_centers.select(*by, "x", "y").toArrow(), by
            )
        else:
            key_cols = (
                lit(value).cast("bigint").alias(name)
                for name, value in zip(by, first_key)
            )
            farthest = (
                assign_nearest(points, range_centers, key)
                .orderBy(desc("d2"), "point_id")
                .limit(1)
            )
            yield farthest.select(*key_cols, "point_id", "d2")


def _layout_page_ranges(
    centers: DataFrame, by: Sequence[str], page_size: int
) -> Iterator[tuple[list, list, int]]:
    """Yield the first key, last key and center count of each page of layouts. Oversized layouts get their own range."""
    first_key, last_key, n_centers = None, None, 0
    for *layout_key, layout_size in (
        centers.groupBy(*by).count().orderBy(*by).toLocalIterator()
    ):
        if n_centers and n_centers + layout_size > page_size:
            yield first_key, last_key, n_centers
            first_key, n_centers = None, 0
        first_key = first_key or layout_key
        last_key = layout_key
        n_centers = n_centers + layout_size
    yield first_key, last_key, n_centers
