"""Tile partitioning that lets both sides of a spatial self-join share one shuffle.

A spatial join needs fine-grained join keys to limit comparisons, and must replicate each row to every key in range.
Rows are shuffled by coarse tiles instead, so only those near a boundary are shuffled more than once. A join or
aggregation with `owner` among its keys needs no further shuffle, and replication to the fine keys stays task-local.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_distinct, coalesce, explode, lit, pmod

# Tiles cause more partition skew than fine-grained keys, and one task does the work of several stages. The session's
# shuffle partition count is therefore multiplied by this factor.
OWNERS_PER_PARTITION = 3


class TilePartitioner:
    """Assigns each tile, identified by its key columns, to one partition: its `owner`."""

    def __init__(self, spark: SparkSession) -> None:
        self._n_owners = OWNERS_PER_PARTITION * int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )

    def owner(self, tile: Sequence[Column]) -> Column:
        """Return a tile's partition ID. It is non-nullable, like a cell index, so both sides share the shuffle."""
        return coalesce(pmod(F.hash(*tile), lit(self._n_owners)), lit(0))

    def deal(self, df: DataFrame, tiles: Iterable[Sequence[Column]]) -> DataFrame:
        """Shuffle each row once to every partition that owns one of its `tiles`. Rows per tile must be bounded."""
        partition_ids = array_distinct(array(*map(self.owner, tiles)))
        return df.withColumn("owner", explode(partition_ids)).repartitionById(
            self._n_owners, "owner"
        )
