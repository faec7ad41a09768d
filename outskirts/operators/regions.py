"""Clustering of the dense regions that remain after outliers are removed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, shiftright

from outskirts.functions.geometry import POINT_COLUMNS
from outskirts.operators.components import connected_components_by_tile
from outskirts.operators.joins import lookup
from outskirts.operators.neighbors import join_dense, aggregate_by_location
from outskirts.operators.outliers import exact_outliers, with_clique_cells
from outskirts.sources.scratch import checkpoint, checkpoint_with_count

# A tile has 2**TILE_BITS clique cells per side, each with at most 24 edges: under 400,000 edges per tile.
TILE_BITS = 7


def inlier_clusters(
    points: DataFrame, distance: float, max_neighbors: int
) -> DataFrame:
    """Return `point_id`, `cluster_id` and `cluster_size` for every inlier.

    A cluster is a connected component of neighboring inliers, identified by its smallest point id. Inliers in the
    same clique cell are always connected, so the graph uses cells as nodes and has bounded degree.
    """
    points = points.select(*POINT_COLUMNS)
    outliers = exact_outliers(points, distance, max_neighbors).select("point_id")
    inliers = checkpoint(
        with_clique_cells(points.join(outliers, "point_id", "anti"), distance)
    )
    cells = inliers.groupBy("i", "j").agg(
        F.min("point_id").alias("node"), count("*").alias("size")
    )
    cells, n_cells = checkpoint_with_count(cells)

    sites = lookup(
        with_clique_cells(aggregate_by_location(inliers), distance),
        cells,
        ["i", "j"],
        table_rows=n_cells,
    )
    tile_columns = [shiftright(axis, TILE_BITS).alias(f"tile_{axis}") for axis in "ij"]
    sites = checkpoint(sites.select("x", "y", "weight", "node", *tile_columns))
    pairs = join_dense(sites, sites, distance, pool_by=["node"]).withColumnRenamed(
        "other_node", "other"
    )
    edges = (
        pairs.filter(col("node") < col("other"))
        .select("tile_i", "tile_j", "node", "other")
        .distinct()
    )

    labeled_cells = cells.join(
        connected_components_by_tile(edges, ["tile_i", "tile_j"]), "node", "left"
    )
    labeled_cells = checkpoint(
        labeled_cells.withColumn("component", coalesce("component", "node"))
    )
    clusters = labeled_cells.groupBy("component").agg(
        F.min("node").alias("cluster_id"), F.sum("size").alias("cluster_size")
    )
    cell_clusters = lookup(labeled_cells, clusters, ["component"], table_rows=n_cells)
    return lookup(inliers, cell_clusters, ["i", "j"], table_rows=n_cells).select(
        "point_id", "cluster_id", "cluster_size"
    )
