"""Summary tables that are updated incrementally by merging batches of new data.

Each batch has an id, stored in the `delivery` column. Merges are idempotent: repeating a batch id is a no-op.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from outskirts.arguments import validate_count, validate_distance
from outskirts.operators.frequent import item_counts
from outskirts.operators.grid import cell_sizes
from outskirts.operators.kcenter import bucket_by_id, coreset
from outskirts.operators.outliers import count_neighbors, exact_outliers
from outskirts.operators.traversal import farthest_first
from outskirts.sources.files import pin_arguments
from outskirts.sources.lines import (
    BAD_ITEM_LINE_SCHEMA,
    bad_lines,
    filter_valid_lines,
    parse_item_lines,
)
from outskirts.sources.results import KeyedTable, ResultTable
from outskirts.sources.scratch import checkpoint


class CountTable:
    """A stored histogram, such as cell sizes or item counts, with integer key columns and a count column."""

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], count_col: str
    ) -> None:
        self.keys = list(keys)
        self.value = count_col
        bigint_fields = ", ".join(
            f"{name} bigint" for name in (*keys, count_col, "added")
        )
        self.table = KeyedTable(spark, path, f"{bigint_fields}, delivery string", keys)

    def merge(self, counts: DataFrame, batch_id: str) -> None:
        """Add `counts` to the stored counts, upserting only the keys in this batch."""
        existing = self.table.read().select(*self.keys, self.value)
        joined = counts.withColumnRenamed(self.value, "added").join(
            existing, self.keys, "left"
        )
        updates = {
            self.value: coalesce(self.value, lit(0)) + col("added"),
            "delivery": lit(batch_id),
        }
        self.table.upsert(joined.withColumns(updates), batch_id)

    def read(self) -> DataFrame:
        """Return each key's count before the latest batch, the amount `added` by that batch, and the total."""
        added = when(col("delivery") == self.table.latest_name, col("added")).otherwise(
            0
        )
        previous_count = (col(self.value) - added).alias(f"old_{self.value}")
        return self.table.read().select(
            *self.keys, previous_count, added.alias("added"), self.value
        )


class CellTable(CountTable):
    """Stored point counts per grid cell for a fixed distance."""

    def __init__(self, spark: SparkSession, path: str, distance: float) -> None:
        validate_distance("D", distance)
        super().__init__(spark, path, ["i", "j"], "size")
        pin_arguments(spark, path, d=float(distance))
        self.distance = distance

    def merge_points(self, points: DataFrame, batch_id: str) -> None:
        """Add `points` to the per-cell counts."""
        self.merge(cell_sizes(points, self.distance), batch_id)


def merge_item_lines(
    histogram: CountTable, lines: DataFrame, batch_id: str, quarantine_path: str
) -> None:
    """Deduplicate raw item lines, merge their counts, and append invalid lines to the table at `quarantine_path`."""
    if histogram.table.has(batch_id):
        return
    parsed = checkpoint(parse_item_lines(lines.select("seq", "line")).distinct())
    ResultTable(lines.sparkSession, quarantine_path, BAD_ITEM_LINE_SCHEMA).append(
        bad_lines(parsed), batch_id
    )
    histogram.merge(item_counts(filter_valid_lines(parsed)), batch_id)


class OutlierTable:
    """Exact outliers across all merged batches, keyed by `delivery` and `point_id`."""

    SCHEMA = "delivery string, point_id bigint, x double, y double, n_before bigint, n_neighbors bigint"

    def __init__(
        self, spark: SparkSession, path: str, distance: float, max_neighbors: int
    ) -> None:
        validate_distance("D", distance)
        validate_count("M", max_neighbors, 0)
        pin_arguments(spark, path, d=float(distance), m=max_neighbors)
        self.distance = distance
        self.max_neighbors = max_neighbors
        self.table = KeyedTable(spark, path, self.SCHEMA, ["delivery", "point_id"])

    def merge(
        self,
        new_points: DataFrame,
        batch_id: str,
        previous_points: DataFrame | None = None,
    ) -> None:
        """Delete outliers that become inliers after adding `new_points`, and insert new outliers.

        `previous_points` holds all points from earlier batches. They are only counted as neighbors, because new
        points cannot turn an existing inlier into an outlier.
        """
        if self.table.has(batch_id):
            return
        if previous_points is None:
            changes = self._as_added(
                exact_outliers(new_points, self.distance, self.max_neighbors), batch_id
            )
        else:
            new_points = checkpoint(new_points)
            all_points = previous_points.unionByName(new_points)
            new_outliers = exact_outliers(
                all_points, self.distance, self.max_neighbors, suspects=new_points
            )
            existing_outliers = (
                self.table.read()
                .drop("n_before")
                .withColumnRenamed("n_neighbors", "n_before")
            )
            updated = count_neighbors(existing_outliers, new_points, self.distance)
            updated = updated.withColumn(
                "n_neighbors", col("n_before") + col("n_neighbors")
            )
            changes = updated.unionByName(self._as_added(new_outliers, batch_id))
        self.table.upsert(
            changes, batch_id, delete=col("n_neighbors") > self.max_neighbors
        )

    def status_changes(self, batch_id: str) -> DataFrame:
        """Return `change`, `id`, `n_before` and `n_after` for the outliers that a batch 'cleared' or 'added'."""
        change = when(col("is_deleted"), "cleared").when(
            col("n_before").isNull(), "added"
        )
        df = (
            self.table.changes(batch_id)
            .withColumn("change", change)
            .filter(col("change").isNotNull())
        )
        return df.select(
            "change",
            col("point_id").alias("id"),
            "n_before",
            col("n_neighbors").alias("n_after"),
        )

    @staticmethod
    def _as_added(outliers: DataFrame, batch_id: str) -> DataFrame:
        null_count = lit(None).cast("bigint").alias("n_before")
        return outliers.select(
            lit(batch_id).alias("delivery"),
            "point_id",
            "x",
            "y",
            null_count,
            "n_neighbors",
        )


class CoresetTable:
    """The union of all per-batch coresets, used to select centers without rereading earlier points."""

    SCHEMA = "turn bigint, delivery string, bucket bigint, point_id bigint, x double, y double"

    def __init__(self, spark: SparkSession, path: str, k: int, n_buckets: int) -> None:
        validate_count("K", k, 1)
        validate_count("L", n_buckets, 1)
        pin_arguments(spark, path, k=k, n_buckets=n_buckets)
        self.k = k
        self.n_buckets = n_buckets
        self.table = ResultTable(spark, path, self.SCHEMA)

    def merge(self, points: DataFrame, batch_id: str) -> None:
        """Append the coreset of `points`."""
        if not self.table.has(batch_id):
            metadata = {"turn": lit(len(self.table.writes)), "delivery": lit(batch_id)}
            self.table.append(
                coreset(points, self.k, bucket_by_id(self.n_buckets)).withColumns(
                    metadata
                ),
                batch_id,
            )

    def centers(self) -> DataFrame:
        """Return `rank`, `delivery`, `point_id`, `x` and `y` for each center, breaking ties by earliest batch."""
        max_rows = self.k * self.n_buckets * len(self.table.writes)
        centers = farthest_first(
            self.table.read(), self.k, order=["turn", "point_id"], max_rows=max_rows
        )
        return centers.select("rank", "delivery", "point_id", "x", "y")
