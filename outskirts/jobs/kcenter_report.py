"""Job that reads point text files and reports K centers, their radius and the outlier counts at that radius."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from outskirts.arguments import validate_count, validate_path
from outskirts.jobs.loading import load_point_files
from outskirts.operators.grid import outlier_bounds
from outskirts.operators.kcenter import bucket_by_hash, kcenter
from outskirts.sources.results import publish
from outskirts.sources.scratch import new_scratch_path


def run_kcenter_job(
    spark: SparkSession,
    path: str,
    max_neighbors: int,
    k: int,
    n_buckets: int,
    *,
    output: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load the `x,y` lines at `path`, then print and return their `kcenter_report`.

    Writes the `points`, `bad_lines` and `report` tables under `output`, which defaults to a scratch directory. Any
    bucket count works, but the job is fastest when each bucket has fewer than `spark.outskirts.taskRows` points.
    """
    validate_path("path", path)
    validate_count("M", max_neighbors, 0)
    validate_count("K", k, 1)
    validate_count("L", n_buckets, 1)
    output = output or new_scratch_path(spark, "kcenter-job")
    loaded = load_point_files(spark, path, output, strict=strict)
    report = publish(
        kcenter_report(loaded.as_points(), max_neighbors, k, n_buckets),
        f"{output}/report",
    )
    print(f"{path} M={max_neighbors} K={k} L={n_buckets}")
    print(f"Bad lines set aside: {loaded.bad_lines.count()}")
    print(*_format_report(sorted(report.collect())), sep="\n")
    return report


def kcenter_report(
    points: DataFrame, max_neighbors: int, k: int, n_buckets: int
) -> DataFrame:
    """Return `rank`, `x` and `y` for up to `k` centers, each with `n_points` and the covering `radius`.

    `n_sure` and `n_uncertain` are the grid-based outlier counts with that radius as D, or null if the radius is 0.
    """
    centers = kcenter(points, k, n_buckets, bucket_by_hash(n_buckets))
    radius = centers.agg(F.max("radius")).first()[0]
    if radius:
        counts = outlier_bounds(points, radius, max_neighbors).first().asDict()
    else:
        counts = {"n_points": points.count(), "n_sure": None, "n_uncertain": None}
    report = centers.withColumns(
        {name: lit(value).cast("bigint") for name, value in counts.items()}
    )
    return report.select(
        "rank", "x", "y", "n_points", "radius", "n_sure", "n_uncertain"
    )


def _format_report(centers: Sequence[Row]) -> Iterator[str]:
    if not centers:
        yield "Points: 0"
        return
    totals = centers[0]
    yield f"Points: {totals.n_points}"
    yield f"Radius: {totals.radius}"
    if totals.radius:
        yield f"Sure outliers by the grid: {totals.n_sure}"
        yield f"Uncertain points by the grid: {totals.n_uncertain}"
    yield "Centers:"
    yield from (f"  ({center.x}, {center.y})" for center in centers)
