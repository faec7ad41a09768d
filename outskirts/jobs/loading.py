"""Point table preparation: loading text files, bucketing and removing outliers."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from outskirts.arguments import validate_count
from outskirts.functions.geometry import is_valid_point
from outskirts.operators.kcenter import bucket_by_hash
from outskirts.operators.outliers import exact_outliers
from outskirts.sources.lines import (
    bad_lines,
    filter_valid_lines,
    parse_point_lines,
    read_point_lines,
    raise_on_bad_lines,
)
from outskirts.sources.results import publish
from outskirts.sources.scratch import cached, ensure_min_partitions


class LoadedFiles(NamedTuple):
    """Output tables of `load_point_files`."""

    points: DataFrame
    bad_lines: DataFrame

    def as_points(self) -> DataFrame:
        """Return the points in the schema that operators expect, with the line id as `point_id`."""
        return self.points.select(col("line_id").alias("point_id"), "x", "y")


class CleanedPoints(NamedTuple):
    """Output tables of `remove_outliers`. Every input row appears in exactly one table."""

    cleaned: DataFrame
    outliers: DataFrame
    unusable: DataFrame


def load_point_files(
    spark: SparkSession,
    path: str,
    output: str,
    *,
    strict: bool = False,
    min_partitions: int = 1,
) -> LoadedFiles:
    """Parse the `x,y` lines at `path` and overwrite the `points` and `bad_lines` tables under `output`.

    With `strict`, an invalid line raises `BadLineError` and nothing is written. Points are written to at least
    `min_partitions` files; larger inputs keep their higher partition count.
    """
    validate_count("L", min_partitions, 1)
    lines = ensure_min_partitions(read_point_lines(spark, path), min_partitions)
    with cached(parse_point_lines(lines)) as parsed:
        if strict:
            raise_on_bad_lines(parsed)
        quarantined = publish(bad_lines(parsed), f"{output}/bad_lines")
        return LoadedFiles(
            publish(filter_valid_lines(parsed), f"{output}/points"), quarantined
        )


def split_into_buckets(points: DataFrame, n_buckets: int, output: str) -> DataFrame:
    """Write the points partitioned by `bucket`. Buckets are balanced and depend only on point ids."""
    return publish(
        points.withColumn("bucket", bucket_by_hash(n_buckets)),
        output,
        partition_by=["bucket"],
    )


def remove_outliers(
    df: DataFrame, distance: float, max_neighbors: int, output: str
) -> CleanedPoints:
    """Overwrite the `cleaned`, `outliers` and `unusable` tables under `output`. Outlier removal is not iterative."""
    points = df.filter(is_valid_point())
    outliers = publish(
        exact_outliers(points, distance, max_neighbors), f"{output}/outliers"
    )
    invalid = publish(
        df.filter(~coalesce(is_valid_point(), lit(False))), f"{output}/unusable"
    )
    cleaned = publish(points.join(outliers, "point_id", "anti"), f"{output}/cleaned")
    return CleanedPoints(cleaned, outliers, invalid)
