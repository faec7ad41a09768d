"""Size thresholds at which operators switch execution strategy. None of them affects results.

Each can be overridden by setting its key in the Spark session config.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Limit:
    """An integer Spark config entry with a default value."""

    key: str
    default: int

    def of(self, df_or_spark: DataFrame | SparkSession) -> int:
        """Return the configured value for a SparkSession, or for a DataFrame's session."""
        spark = (
            df_or_spark.sparkSession
            if isinstance(df_or_spark, DataFrame)
            else df_or_spark
        )
        return int(spark.conf.get(self.key, str(self.default)))


# Lookup tables with up to this many rows are broadcast; larger ones use a salted join.
BROADCAST_ROWS = Limit("spark.outskirts.broadcastRows", 250_000)

# A join key with more rows than this is treated as skewed and split across several tasks.
HOT_KEY_ROWS = Limit("spark.outskirts.hotKeyRows", 50_000)

# Maximum rows a task holds in memory at once; larger groups are processed in slices.
TASK_ROWS = Limit("spark.outskirts.taskRows", 1_000_000)

# A spatial box with more locations than this is subdivided before distances are compared.
BOX_LOCATIONS = Limit("spark.outskirts.boxLocations", 4_096)

# When only summing weights, a part of a dense region with up to this many locations is searched in a single task.
TREE_LOCATIONS = Limit("spark.outskirts.treeLocations", 65_536)

# Local outliers are scored in ranges of locations that produce about this many neighbor pairs each.
STRETCH_PAIRS = Limit("spark.outskirts.stretchPairs", 2_000_000)

# Maximum centers collected and broadcast at once; larger sets are paginated.
PAGE_CENTERS = Limit("spark.outskirts.pageCenters", 50_000)

# Maximum bytes per micro-batch when a stored table is replayed as a stream.
BATCH_BYTES = Limit("spark.outskirts.batchBytes", 16 << 30)
