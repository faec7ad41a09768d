"""Connected components of a graph given as an edge list with the ID columns `node` and `other`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from outskirts.kernels import graphs
from outskirts.limits import TASK_ROWS
from outskirts.operators.joins import lookup
from outskirts.sources.scratch import checkpoint, checkpoint_with_count, write_scratch

_LABELS = "node bigint, component bigint"


def connected_components_by_tile(
    edges: DataFrame, tile_keys: Sequence[str]
) -> DataFrame:
    """Compute `connected_components` for edges partitioned into bounded-size tiles, with few tiles per node.

    Each tile is labeled in one task. Local components that share a node are then merged as a much smaller graph.
    """
    tile_labels = edges.groupBy(*tile_keys).applyInArrow(
        graphs.label_components, _LABELS
    )
    tile_labels = checkpoint(
        tile_labels.withColumn(
            "first", F.min("component").over(Window.partitionBy("node"))
        )
    )
    cross_tile_edges = tile_labels.select(
        col("component").alias("node"), col("first").alias("other")
    )
    labels = tile_labels.filter(col("component") == col("first")).drop("first")
    return _relabel_components(labels, connected_components(cross_tile_edges))


def connected_components(edges: DataFrame, seed: int = 0) -> DataFrame:
    """Label each `node` that has an edge to another node with its `component`, the ID of a representative node.

    A graph too large for one task is contracted first: each node merges into the neighbor with the lowest hash,
    which removes a constant fraction of the nodes for any topology (Bögeholz, Brand and Todor, ICDE 2020).
    """
    edges, n_edges = checkpoint_with_count(
        edges.filter(col("node") != col("other")).distinct()
    )
    if n_edges <= TASK_ROWS.of(edges):
        return edges.groupBy(lit(True)).applyInArrow(graphs.label_components, _LABELS)

    def hash_id(endpoint: str):
        return struct(
            xxhash64(lit(seed), endpoint).alias("hash"), col(endpoint).alias("id")
        )

    endpoints = edges.select(
        explode(array("node", "other")).alias("end"),
        least(hash_id("node"), hash_id("other")),
    )
    labels = (
        endpoints.toDF("node", "draw")
        .groupBy("node")
        .agg(min_by("draw.id", "draw.hash").alias("component"))
    )
    representatives = write_scratch(labels)
    n_nodes = representatives.count()
    for endpoint in ("node", "other"):
        joined = lookup(
            edges,
            representatives.withColumnRenamed("node", endpoint),
            [endpoint],
            table_rows=n_nodes,
        )
        edges = joined.withColumnRenamed("component", f"hub_of_{endpoint}")
    contracted = edges.select(
        col("hub_of_node").alias("node"), col("hub_of_other").alias("other")
    )
    return _relabel_components(
        representatives, write_scratch(connected_components(contracted, seed + 1))
    )


def _relabel_components(labels: DataFrame, merged_labels: DataFrame) -> DataFrame:
    """Map each label to its component in `merged_labels`, leaving unmatched labels unchanged."""
    label_mapping = merged_labels.select(
        col("node").alias("component"), col("component").alias("merged")
    )
    joined = lookup(labels, label_mapping, ["component"], "left")
    return joined.select("node", coalesce("merged", "component").alias("component"))
