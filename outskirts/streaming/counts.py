"""Exact running counts of items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, window

from outskirts.arguments import Share, validate_fraction
from outskirts.functions.counting import meets_threshold
from outskirts.operators import frequent
from outskirts.sources.results import KeyedTable
from outskirts.sources.scratch import checkpoint
from outskirts.streaming.job import StreamJob


class ItemCounter(StreamJob):
    """Maintains the exact histogram of a stream in `table`. Each batch upserts only the changed counts."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.table = KeyedTable(
            spark, f"{folder}/counts", "item bigint, freq bigint", ["item"], prune=True
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return frequent.item_counts(stream_df.filter(col("item").isNotNull()))

    def process(self, batch_df: DataFrame, batch_name: str) -> None:
        self.table.upsert(batch_df, batch_name)

    def flagged_counts(self, phi: Share) -> DataFrame:
        """Return every `item` seen so far with its `freq` and an `is_frequent` flag."""
        counts_df = self.table.read()
        is_frequent = meets_threshold(
            col("freq"),
            validate_fraction("phi", phi),
            frequent.stream_length(counts_df),
        )
        return counts_df.withColumn("is_frequent", is_frequent)


class HourlyItemCounter(StreamJob):
    """Maintains a histogram in `table` for each one-hour tumbling window on `sent_at`.

    There is no watermark, so late-arriving rows always update the counts of their own window.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = "hour_start timestamp_ntz, item bigint, freq bigint"
        self.table = KeyedTable(
            spark, f"{folder}/counts", schema, ["hour_start", "item"], prune=True
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        items_df = stream_df.filter(
            col("item").isNotNull() & col("sent_at").isNotNull()
        )
        hourly_df = items_df.select(
            window("sent_at", "1 hour")["start"].alias("hour_start"), "item"
        )
        return frequent.item_counts(hourly_df, ["hour_start"])

    def process(self, batch_df: DataFrame, batch_name: str) -> None:
        self.table.upsert(batch_df, batch_name)

    def frequent_items(self, phi: Share) -> DataFrame:
        """Return the frequent items per hour over all rows so far: `hour_start`, `item`, `freq` and `n_items`."""
        counts_df = checkpoint(self.table.read())
        totals_df = counts_df.groupBy("hour_start").agg(F.sum("freq").alias("n_items"))
        return frequent.frequent_per_group(counts_df, totals_df, phi, ["hour_start"])
