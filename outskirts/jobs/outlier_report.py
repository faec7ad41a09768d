"""Job that reads point text files and reports exact and approximate outliers."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

from outskirts.arguments import validate_count, validate_distance, validate_path
from outskirts.jobs.loading import load_point_files
from outskirts.operators import grid
from outskirts.operators.outliers import exact_outliers_from_grid, top_outliers
from outskirts.sources.results import publish
from outskirts.sources.scratch import (
    checkpoint_with_count,
    checkpoint_with_metrics,
    new_scratch_path,
)

COUNT_LABELS = {
    "points": "Points",
    "outliers": "Exact outliers",
    "sure": "Sure outliers by the grid",
    "uncertain": "Uncertain points by the grid",
}


def run_outlier_job(
    spark: SparkSession,
    path: str,
    distance: float,
    max_neighbors: int,
    k: int,
    n_partitions: int,
    *,
    output: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load the `x,y` lines at `path`, then print and return their `outlier_report`.

    Writes the `points`, `bad_lines` and `report` tables under `output`, which defaults to a scratch directory.
    The input is split into at least `n_partitions` partitions, which does not affect the report.
    """
    validate_path("path", path)
    validate_distance("D", distance)
    validate_count("M", max_neighbors, 0)
    validate_count("K", k, 0)
    validate_count("L", n_partitions, 1)
    output = output or new_scratch_path(spark, "outlier-job")
    loaded = load_point_files(
        spark, path, output, strict=strict, min_partitions=n_partitions
    )
    report = publish(
        outlier_report(loaded.as_points(), distance, max_neighbors, k),
        f"{output}/report",
    )
    print(f"{path} D={distance} M={max_neighbors} K={k} L={n_partitions}")
    print(f"Bad lines set aside: {loaded.bad_lines.count()}")
    print(*_format_report(report.collect()), sep="\n")
    return report


def outlier_report(
    points: DataFrame, distance: float, max_neighbors: int, k: int
) -> DataFrame:
    """Build a report of at most `2k + 4` rows, keyed by `section` and `rank`.

    Each section in `COUNT_LABELS` has one row with a point count, `n`. 'top_outlier' lists `x` and `y` for the
    outliers with the fewest neighbors, `n`. 'small_cell' lists the cells (`i`, `j`) with the fewest points.
    """
    cells, stats = checkpoint_with_metrics(
        grid.classify_cells(points, distance, max_neighbors), **grid.verdict_measures()
    )
    outliers = exact_outliers_from_grid(
        points, cells, stats.n_sure + stats.n_uncertain, distance, max_neighbors
    )
    outliers, n_outliers = checkpoint_with_count(outliers)
    totals = {**stats.asDict(), "n_outliers": n_outliers}
    counts = points.sparkSession.range(1, numPartitions=1).select(
        lit(1).alias("rank"),
        *(lit(totals[f"n_{name}"]).cast("bigint").alias(name) for name in COUNT_LABELS),
    )
    top_k_outliers = top_outliers(outliers, k, ["x", "y"]).withColumnRenamed(
        "n_neighbors", "n"
    )
    smallest_cells = grid.smallest_cells(cells, k).withColumnRenamed("size", "n")
    return (
        counts.unpivot("rank", list(COUNT_LABELS), "section", "n")
        .unionByName(
            top_k_outliers.withColumn("section", lit("top_outlier")),
            allowMissingColumns=True,
        )
        .unionByName(
            smallest_cells.withColumn("section", lit("small_cell")),
            allowMissingColumns=True,
        )
        .select("section", "rank", "n", "x", "y", "i", "j")
    )


def _format_report(report: Sequence[Row]) -> Iterator[str]:
    def get_section_rows(name: str) -> list[Row]:
        return sorted(
            (row for row in report if row.section == name), key=lambda row: row.rank
        )

    for name, label in COUNT_LABELS.items():
        yield f"{label}: {get_section_rows(name)[0].n}"
    yield "Outliers with the fewest neighbors:"
    yield from (
        f"  ({row.x}, {row.y}) has {row.n}" for row in get_section_rows("top_outlier")
    )
    yield "Cells with the fewest points:"
    yield from (
        f"  ({row.i}, {row.j}) has {row.n}" for row in get_section_rows("small_cell")
    )
