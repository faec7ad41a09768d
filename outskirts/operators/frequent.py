"""Exact item counts and frequent items (those that make up at least a fraction phi of a stream).

Counts are partially aggregated before the shuffle, so a hot item contributes only one row per input partition.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    row_number,
    struct,
    when,
)

from outskirts.arguments import Share, validate_count, validate_fraction
from outskirts.functions.counting import meets_threshold, total
from outskirts.operators.joins import lookup
from outskirts.operators.positions import lookup_by_position
from outskirts.sources.scratch import checkpoint, checkpoint_with_count

# HyperLogLog sketches with 2**14 registers have a standard error of 0.8%.
SKETCH_BITS = 14


def item_counts(items: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the exact count (`freq`) of each `item`. Also supports streaming DataFrames."""
    return items.groupBy(*by, "item").agg(count("*").alias("freq"))


def count_selected_items(
    items: DataFrame, selected: DataFrame, n_selected: int, by: Sequence[str] = ()
) -> DataFrame:
    """Compute `item_counts` for only the items in `selected`, which has at most `n_selected` rows."""
    return item_counts(
        lookup(
            items,
            selected.select("item").distinct(),
            ["item"],
            "semi",
            table_rows=n_selected,
        ),
        by,
    )


def stream_length(counts: DataFrame) -> Column:
    """Return the sum of `freq` as a scalar subquery."""
    return counts.agg(total("freq")).scalar()


def frequent_items(counts: DataFrame, phi: Share) -> DataFrame:
    """Return the frequent items in `counts` (at most 1/phi), with their `rank` in item order."""
    phi = validate_fraction("phi", phi)
    frequent = counts.filter(meets_threshold(col("freq"), phi, stream_length(counts)))
    return frequent.select(
        "item",
        row_number().over(Window.orderBy("item")).cast("bigint").alias("rank"),
        "freq",
    )


def frequent_per_group(
    counts: DataFrame, group_sizes: DataFrame, phi: Share, by: Sequence[str]
) -> DataFrame:
    """Filter grouped `counts` to the items that are frequent relative to their group's `n_items` in `group_sizes`."""
    phi = validate_fraction("phi", phi)
    return lookup(counts, group_sizes, by).filter(
        meets_threshold(col("freq"), phi, col("n_items"))
    )


def group_lengths(items: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count the rows in each group as `n_items`."""
    return items.groupBy(*by).agg(count("*").alias("n_items"))


def frequent_items_by_group(
    items: DataFrame, phi: Share, by: Sequence[str]
) -> DataFrame:
    """Return each group's frequent items, flagging those that are also globally frequent as `frequent_overall`."""
    phi = validate_fraction("phi", phi)
    group_sizes = checkpoint(group_lengths(items, by))
    frequent, n_frequent = checkpoint_with_count(
        frequent_per_group(item_counts(items, by), group_sizes, phi, by)
    )
    is_frequent = meets_threshold(
        col("freq"), phi, group_sizes.agg(total("n_items")).scalar()
    )
    overall = count_selected_items(items, frequent, n_frequent).select(
        "item", is_frequent.alias("frequent_overall")
    )
    return lookup(frequent, overall, ["item"], table_rows=n_frequent)


def distinct_counts(items: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute exact counts: `n_items` and `n_distinct` per group, and `n_distinct_all` across all groups."""
    n_distinct_all = items.agg(count_distinct("item")).scalar()
    grouped = item_counts(items, by).groupBy(*by)
    group_counts = grouped.agg(
        F.sum("freq").alias("n_items"), count("*").alias("n_distinct")
    )
    return group_counts.withColumn("n_distinct_all", n_distinct_all)


def cumulative_distinct_counts(items: DataFrame) -> DataFrame:
    """Return `n_items` for each `day`, with approximate daily and cumulative distinct counts."""
    daily_sketches = items.groupBy("day").agg(
        count("*").alias("n_items"), hll_sketch_agg("item", SKETCH_BITS).alias("sketch")
    )
    return daily_sketches.select(
        "day",
        "n_items",
        hll_sketch_estimate("sketch").alias("est_distinct"),
        hll_sketch_estimate(hll_union_agg("sketch").over(Window.orderBy("day"))).alias(
            "est_distinct_so_far"
        ),
    )


def threshold_sweep(counts: DataFrame, denominators: Sequence[int]) -> DataFrame:
    """Count frequent items (`n_frequent`) and their occurrences (`n_covered`) at each threshold phi = 1/`one_in`."""
    for denominator in denominators:
        validate_count("one_in", denominator, 1)
    counts_with_total = counts.select("freq", stream_length(counts).alias("n_items"))

    def build_summary(denominator: int) -> Column:
        is_frequent = col("freq") >= expr(
            f"(n_items + {denominator - 1}) div {denominator}"
        )
        return struct(
            lit(denominator).cast("bigint").alias("one_in"),
            count_if(is_frequent).alias("n_frequent"),
            total("freq", is_frequent).alias("n_covered"),
        )

    return counts_with_total.agg(
        array(*map(build_summary, denominators)).alias("rows")
    ).select(inline("rows"))


def frequent_by_prefix(items: DataFrame, phi: Share, n_steps: int) -> DataFrame:
    """Split the stream into `n_steps` equal steps and return the frequent items of the first `n_seen` at each `step`.

    The last sequence number of each prefix is looked up first, so a single aggregation counts all prefixes.
    """
    phi = validate_fraction("phi", phi)
    validate_count("the number of steps", n_steps, 1)
    n_items = items.count()
    prefix_lengths = {
        step: math.ceil(Fraction(step * n_items, n_steps))
        for step in range(1, n_steps + 1)
    }
    end_positions = items.sparkSession.createDataFrame(
        pa.table({"position": sorted(set(prefix_lengths.values()))})
    )
    last_seq = dict(
        lookup_by_position(items.select("seq"), end_positions)
        .select("position", "seq")
        .collect()
    )
    prefixes = [
        struct(
            lit(step).cast("bigint").alias("step"),
            count_if(col("seq") <= lit(last_seq.get(n_seen))).alias("freq"),
            lit(n_seen).cast("bigint").alias("n_seen"),
            lit(math.ceil(phi * n_seen)).cast("bigint").alias("threshold"),
        )
        for step, n_seen in prefix_lengths.items()
    ]
    counts = (
        items.groupBy("item")
        .agg(array(*prefixes).alias("prefixes"))
        .select("item", inline("prefixes"))
    )
    return counts.filter(col("freq") >= col("threshold")).select(
        "step", "item", "freq", "n_seen"
    )


def daily_changes(items: DataFrame, phi: Share) -> DataFrame:
    """Return the items that 'entered' or 'left' the frequent set on each `day`, with their `freq` and `prev_freq`.

    Each day is compared with the previous calendar day, and only if both have items.
    """
    phi = validate_fraction("phi", phi)
    totals, n_days = checkpoint_with_count(group_lengths(items, ["day"]))
    frequent, n_frequent = checkpoint_with_count(
        frequent_per_group(item_counts(items, ["day"]), totals, phi, ["day"])
    )
    counts = count_selected_items(items, frequent, n_frequent, ["day"])

    def with_previous_day(daily: DataFrame, metric: str, *keys: str) -> DataFrame:
        exploded = daily.withColumn("age", explode(lit([0, 1]))).withColumn(
            "day", date_add("day", "age")
        )
        return exploded.groupBy("day", *keys).agg(
            total(metric, col("age") == 0).alias(metric),
            total(metric, col("age") == 1).alias(f"prev_{metric}"),
        )

    comparable_days = with_previous_day(totals, "n_items").filter(
        "n_items > 0 and prev_n_items > 0"
    )
    day_over_day = lookup(
        with_previous_day(counts, "freq", "item"),
        comparable_days,
        ["day"],
        table_rows=n_days,
    )
    is_frequent = meets_threshold(col("freq"), phi, col("n_items"))
    was_frequent = meets_threshold(col("prev_freq"), phi, col("prev_n_items"))
    change = when(is_frequent, "entered").otherwise("left").alias("change")
    return day_over_day.filter(is_frequent != was_frequent).select(
        "day", "item", change, "freq", "prev_freq"
    )
