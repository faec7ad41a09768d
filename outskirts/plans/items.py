"""Exact queries on stored item streams. An item is frequent if its relative frequency is at least `phi`."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_date

from outskirts.arguments import Share
from outskirts.jobs.items import process_runs
from outskirts.jobs.merging import CountTable, merge_item_lines
from outskirts.operators import frequent, positions
from outskirts.sources.scratch import new_scratch_path
from outskirts.sources.tables import read_items, read_table

# Fraction of the stream to keep when no length n is given.
DEFAULT_PREFIX = Fraction(4, 5)


def first_n_items(
    spark: SparkSession, data_dir: str, *, n: int | None = None
) -> DataFrame:
    """Return the first `n` items, by default 80% of the stream, with consecutive positions."""
    items = read_items(spark, data_dir)
    n = math.ceil(DEFAULT_PREFIX * items.count()) if n is None else n
    return positions.first_n(items, n).select("seq", "position", "item")


def item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each item."""
    return frequent.item_counts(read_items(spark, data_dir))


def distinct_item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct items (the size of an exact histogram) per port and overall."""
    return frequent.distinct_counts(read_items(spark, data_dir, "port"), ["port"])


def approx_distinct_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cumulative distinct item count by day, using little memory."""
    return frequent.cumulative_distinct_counts(_read_dated_items(spark, data_dir))


def true_frequent_items(
    spark: SparkSession, data_dir: str, *, phi: Share = 0.01
) -> DataFrame:
    """List the frequent items in item order."""
    return frequent.frequent_items(item_counts(spark, data_dir), phi)


def frequent_items_per_port(
    spark: SparkSession, data_dir: str, *, phi: Share = 0.01
) -> DataFrame:
    """Find the frequent items for each port, and flag those that are also frequent overall."""
    return frequent.frequent_items_by_group(
        read_items(spark, data_dir, "port"), phi, ["port"]
    )


def frequent_item_runs(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Process each requested run with its own port, length and threshold, and quarantine invalid runs."""
    runs = read_table(spark, data_dir, "item_runs")
    return process_runs(
        read_items(spark, data_dir, "port"),
        runs,
        output or new_scratch_path(spark, "rejected-runs"),
    )


def frequency_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    one_ins: Sequence[int] = (10, 20, 50, 100, 200, 1000, 10_000, 100_000),
) -> DataFrame:
    """Count the frequent items and their total occurrences at several thresholds, to choose phi."""
    return frequent.threshold_sweep(item_counts(spark, data_dir), one_ins)


def frequent_items_by_prefix(
    spark: SparkSession, data_dir: str, *, phi: Share = 0.01
) -> DataFrame:
    """List the frequent items after every tenth of the stream, to show how they vary with stream length."""
    return frequent.frequent_by_prefix(
        read_items(spark, data_dir), phi, 10
    ).withColumnRenamed("step", "tenth")


def frequent_item_changes(
    spark: SparkSession, data_dir: str, *, phi: Share = 0.01
) -> DataFrame:
    """Find the items that entered or left the frequent set between consecutive days."""
    return frequent.daily_changes(_read_dated_items(spark, data_dir), phi)


def merge_item_counts(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Store the item histogram, and merge a batch of raw lines into it."""
    output = output or new_scratch_path(spark, "histogram")
    histogram = CountTable(spark, f"{output}/counts", ["item"], "freq")
    histogram.merge(item_counts(spark, data_dir), "stored")
    merge_item_lines(
        histogram,
        read_table(spark, data_dir, "item_lines"),
        "new",
        f"{output}/bad_lines",
    )
    return histogram.read()


def _read_dated_items(spark: SparkSession, data_dir: str) -> DataFrame:
    items = read_items(spark, data_dir, "sent_at").filter(col("sent_at").isNotNull())
    return items.select("seq", "item", to_date("sent_at").alias("day"))
