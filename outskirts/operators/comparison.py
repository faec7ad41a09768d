"""Compare exact counting, reservoir sampling and sticky sampling on the same items."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from outskirts.functions.counting import meets_threshold, total, frequent_item_flag
from outskirts.functions.draws import DEFAULT_SEED
from outskirts.operators.joins import lookup
from outskirts.operators.reservoir import reservoir_size, uniform_sample
from outskirts.operators.sticky import ErrorBounds, admissions


def run_methods(
    items: DataFrame, error_bounds: ErrorBounds, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return one row per `method` with its `structure_size` and `estimates` (sorted reported items with `sign`)."""
    n_items = items.count()
    sample = uniform_sample(items, reservoir_size(error_bounds.phi), n_items, seed=seed)
    occurrences = lookup(
        items,
        admissions(items, error_bounds.rate(n_items), seed=seed),
        ["item"],
        "left",
    )
    combined = occurrences.unionByName(
        sample.select("item", "priority"), allowMissingColumns=True
    )
    item_stats = combined.groupBy("item").agg(
        count("seq").alias("freq"),
        count("priority").alias("n_sampled"),
        F.sum((col("seq") >= col("admitted_seq")).cast("int")).alias("est_freq"),
    )
    return summarize_methods(item_stats, error_bounds, n_items)


def summarize_methods(
    item_stats: DataFrame, error_bounds: ErrorBounds, n_items: int
) -> DataFrame:
    """Build the `run_methods` result from per-item `freq`, `n_sampled` and, for tracked items, `est_freq`."""
    freq = col("freq")
    estimate = struct(
        "item", frequent_item_flag(freq, error_bounds.phi, n_items).alias("sign")
    )

    def build_summary(method: str, size: Column, is_reported: Column) -> Column:
        estimates = sort_array(collect_list(when(is_reported, estimate)))
        return struct(
            lit(method).alias("method"),
            size.alias("structure_size"),
            estimates.alias("estimates"),
        )

    summaries = array(
        build_summary(
            "exact", count("*"), meets_threshold(freq, error_bounds.phi, n_items)
        ),
        build_summary("reservoir", total("n_sampled"), col("n_sampled") > 0),
        build_summary("sticky", count("est_freq"), error_bounds.is_reported(n_items)),
    )
    return item_stats.agg(summaries.alias("methods")).select(inline("methods"))


def score_methods(summaries: DataFrame) -> DataFrame:
    """Score `run_methods` rows: `reported` items, false positives (`n_false`) and false negatives (`n_missed`)."""
    n_true = F.size(F.filter("estimates.sign", lambda sign: sign == "+")).cast("bigint")
    return summaries.withColumn("n_true", n_true).select(
        "method",
        "structure_size",
        col("estimates.item").alias("reported"),
        (F.size("estimates") - col("n_true")).alias("n_false"),
        (F.max("n_true").over(Window.partitionBy()) - col("n_true")).alias("n_missed"),
    )


def list_estimates(summaries: DataFrame) -> DataFrame:
    """Explode the `run_methods` result into one row per method and reported item, ranked in item order."""
    return summaries.select(
        "*", posexplode("estimates").alias("index", "estimate")
    ).select(
        "method",
        "estimate.item",
        (col("index") + 1).cast("bigint").alias("rank"),
        "estimate.sign",
        "structure_size",
        F.size("estimates").cast("bigint").alias("n_reported"),
    )
