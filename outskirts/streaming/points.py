"""Outlier detection and clustering on a stream of points with `arrival_id`, `x` and `y` columns.

Rows with invalid coordinates are dropped, and redelivered rows are counted once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, sqrt, to_date

from outskirts.arguments import validate_count, validate_distance
from outskirts.functions.geometry import is_valid_point
from outskirts.kernels.outline import downsample_batches
from outskirts.operators import grid, outline
from outskirts.operators.joins import lookup
from outskirts.operators.nearest import assign_nearest
from outskirts.operators.outliers import count_neighbors, exact_outliers
from outskirts.operators.traversal import farthest_first
from outskirts.sources.files import fingerprint
from outskirts.sources.results import KeyedTable, ResultTable
from outskirts.sources.scratch import (
    cached,
    checkpoint_with_count,
    checkpoint_with_metrics,
)
from outskirts.streaming.job import StreamJob, deduplicate
from outskirts.streaming.summaries import SummaryJob

CELL_SCHEMA = "i bigint, j bigint, size bigint"


def filter_valid_points(feed_df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Return the feed rows with valid coordinates, aliasing `arrival_id` to `point_id`."""
    return feed_df.filter(is_valid_point()).select(
        col("arrival_id").alias("point_id"), "x", "y", *extra_cols
    )


class _OutlierJob(StreamJob):
    """Base class for outlier detection jobs with a distance threshold D and a neighbor limit M."""

    def __init__(
        self, spark: SparkSession, folder: str, distance: float, max_neighbors: int
    ) -> None:
        validate_distance("D", distance)
        validate_count("M", max_neighbors, 0)
        super().__init__(spark, folder, d=float(distance), m=max_neighbors)
        self.distance = distance
        self.max_neighbors = max_neighbors


class CellTracker(_OutlierJob):
    """Maintains the point count of every grid cell in `table`. Each batch upserts only the changed cells."""

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, folder: str, distance: float, max_neighbors: int
    ) -> None:
        super().__init__(spark, folder, distance, max_neighbors)
        self.table = KeyedTable(
            spark, f"{folder}/cells", CELL_SCHEMA, ["i", "j"], prune=True
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return grid.cell_sizes(
            deduplicate(filter_valid_points(stream_df), "point_id"), self.distance
        )

    def process(self, batch_df: DataFrame, batch_name: str) -> None:
        self.table.upsert(batch_df, batch_name)

    def verdicts(self) -> DataFrame:
        """Return every cell with its `size`, `n3`, `n7` and `verdict`, based on all points seen so far."""
        return grid.count_neighborhoods(self.table.read()).withColumn(
            "verdict", grid.verdict(self.max_neighbors)
        )


class PointClassifier(_OutlierJob):
    """Classifies each incoming point against the grid of `reference_df` and appends the result to `table`.

    Each point is classified as if it were the only one added to the reference points. The grid is persisted on the
    first run, so a resumed job uses the same one.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        reference_df: DataFrame,
        distance: float,
        max_neighbors: int,
    ) -> None:
        super().__init__(spark, folder, distance, max_neighbors)
        cells_table = ResultTable(spark, f"{folder}/stored_cells", CELL_SCHEMA)
        cells_table.replace(grid.cell_sizes(reference_df, distance), "stored")
        replicated_df = grid.replicate_to_blocks(cells_table.read())
        self._spread = replicated_df.repartition(*grid.BLOCK_KEYS).sortWithinPartitions(
            *grid.BLOCK_KEYS
        )
        schema = "arrival_id bigint, n3 bigint, n7 bigint, verdict string"
        self.table = ResultTable(spark, f"{folder}/verdicts", schema)

    def run(self, stream_df: DataFrame, follow: bool = False) -> None:
        """Run with the reference grid cached in join key order, so each batch shuffles only its own cells."""
        with cached(self._spread):
            super().run(stream_df, follow)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate(
            grid.assign_cells(filter_valid_points(stream_df), self.distance).drop(
                "x", "y"
            ),
            "point_id",
        )

    def process(self, batch_df: DataFrame, batch_name: str) -> None:
        points_df, n_points = checkpoint_with_count(batch_df)
        neighborhoods_df = grid.add_neighbor_counts(
            points_df.select("i", "j").distinct(), self._spread
        )
        counts_df = lookup(
            points_df, neighborhoods_df, ["i", "j"], table_rows=n_points
        ).select(
            col("point_id").alias("arrival_id"),
            (col("n3") + 1).alias("n3"),
            (col("n7") + 1).alias("n7"),
        )
        self.table.append(
            counts_df.withColumn("verdict", grid.verdict(self.max_neighbors)),
            batch_name,
        )


class DailyOutliers(_OutlierJob):
    """Maintains the exact outliers for each `measured_at` day in `table`, no matter how late points arrive.

    Points are partitioned by day, and each batch reads only the affected days. It classifies the new points and
    increments the neighbor counts of nearby existing outliers; new points cannot turn an inlier into an outlier.
    """

    POINTS = "day date, point_id bigint, x double, y double"

    def __init__(
        self, spark: SparkSession, folder: str, distance: float, max_neighbors: int
    ) -> None:
        super().__init__(spark, folder, distance, max_neighbors)
        self.points = ResultTable(spark, f"{folder}/points", self.POINTS)
        schema = f"{self.POINTS}, n_neighbors bigint"
        self.table = KeyedTable(
            spark, f"{folder}/outliers", schema, ["day", "point_id"], prune=True
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        timestamped_df = stream_df.filter(col("measured_at").isNotNull())
        return deduplicate(
            filter_valid_points(timestamped_df, to_date("measured_at").alias("day")),
            "point_id",
        )

    def process(self, batch_df: DataFrame, batch_name: str) -> None:
        new_df, metrics = checkpoint_with_metrics(
            batch_df, days=collect_set(col("day").cast("string"))
        )
        is_affected_day = col("day").isin(
            [lit(day).cast("date") for day in metrics.days]
        )
        self.points.append(new_df, batch_name, partition_by=["day"])
        points_df = self.points.read().filter(is_affected_day)
        outliers_df = self.table.read().filter(is_affected_day)

        inserts_df = exact_outliers(
            points_df, self.distance, self.max_neighbors, ["day"], suspects=new_df
        )
        updates_df = count_neighbors(
            outliers_df.withColumnRenamed("n_neighbors", "n_before"),
            new_df,
            self.distance,
            ["day"],
        )
        updates_df = updates_df.withColumn(
            "n_neighbors", col("n_before") + col("n_neighbors")
        ).drop("n_before")
        self.table.upsert(
            updates_df.unionByName(inserts_df),
            batch_name,
            delete=col("n_neighbors") > self.max_neighbors,
        )

    def outliers(self) -> DataFrame:
        """Return the `arrival_id`, `day` and `n_neighbors` of each day's current outliers."""
        return self.table.read().select(
            col("point_id").alias("arrival_id"), "day", "n_neighbors"
        )


class CenterLoads(StreamJob):
    """Assigns points to the nearest of `centers`, and maintains each cluster's point count and `radius` in `table`."""

    def __init__(self, spark: SparkSession, folder: str, centers: DataFrame) -> None:
        self.centers, self.n_centers = checkpoint_with_count(
            centers.select("center_id", "x", "y")
        )
        super().__init__(spark, folder, centers=fingerprint(self.centers))
        self.table = self.state_table(
            "loads", "center_id bigint, n_points bigint, radius double"
        )

    @property
    def is_finished(self) -> bool:
        return not self.n_centers

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate(filter_valid_points(stream_df), "point_id")

    def process(self, batch_df: DataFrame, batch_name: str) -> None:
        assigned_df = assign_nearest(batch_df, self.centers)
        loads_df = assigned_df.select(
            "center_id", lit(1).alias("n_points"), sqrt("d2").alias("radius")
        )
        by_center = loads_df.unionByName(self.table.read()).groupBy("center_id")
        self.table.replace(
            by_center.agg(
                F.sum("n_points").alias("n_points"), F.max("radius").alias("radius")
            ),
            batch_name,
        )


class StreamingKCenter(SummaryJob):
    """Maintains `k` centers for all points seen so far, using a bounded-size grid coreset (the outline).

    A redelivered point maps to an already occupied cell, so no deduplication state is needed.
    """

    # With this many cells per center, a cell's diagonal is smaller than the optimal radius.
    CELLS_PER_CENTER = 64

    def __init__(self, spark: SparkSession, folder: str, k: int) -> None:
        validate_count("K", k, 1)
        max_cells = self.CELLS_PER_CENTER * k
        super().__init__(
            spark,
            folder,
            outline.SCHEMA,
            lambda batches: downsample_batches(batches, max_cells),
            k=k,
        )
        self.k = k
        self.max_cells = max_cells

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return super().transform(
            outline.points_as_outline(filter_valid_points(stream_df))
        )

    def centers(self) -> DataFrame:
        """Return each center's `arrival_id`, `x` and `y`, with a `radius_bound` of at most 3x the optimal radius."""
        centers_df = farthest_first(self.summary(), self.k, max_rows=self.max_cells)
        radius_bound = (
            sqrt(F.min("squared_radius").over(Window.partitionBy()))
            + outline.outline_error_bound()
        )
        return centers_df.select(
            col("point_id").alias("arrival_id"),
            "x",
            "y",
            radius_bound.alias("radius_bound"),
        )
