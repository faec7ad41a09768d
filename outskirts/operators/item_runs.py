"""Batch evaluation of a table of frequent-item queries (runs).

Each run has a unique `run_id` and requests the items that are frequent at threshold `phi` among the first `n` items
of a `port`, with error tolerance `epsilon` and failure probability `delta`. `phi`, `epsilon` and `delta` are decimals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    ceil,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    expr,
    isnull,
    lag,
    least,
    lit,
    nullif,
    when,
)

from outskirts.functions.counting import total
from outskirts.functions.draws import DEFAULT_SEED
from outskirts.operators.frequent import group_lengths, item_counts
from outskirts.operators.joins import lookup
from outskirts.operators.positions import lookup_by_position
from outskirts.operators.reservoir import (
    priority_threshold,
    sample_per_group,
    with_priority,
)
from outskirts.operators.sticky import admissions, is_sampled
from outskirts.sources.scratch import checkpoint, checkpoint_with_count


def run_error_reason() -> Column:
    """Return a column with a run's validation errors, or null if the run is valid."""
    rules = {
        "port is missing": col("port").isNotNull(),
        "n must be at least 1": col("n") >= 1,
    }
    for name in ("phi", "epsilon", "delta"):
        rules[f"{name} must be strictly between 0 and 1"] = (col(name) > 0) & (
            col(name) < 1
        )
    errors = (
        when(is_valid, None).otherwise(reason) for reason, is_valid in rules.items()
    )
    return nullif(concat_ws("; ", *errors), lit(""))


def frequent_items_per_run(items: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the exact frequent items of every valid run as `run_id`, `item`, `freq` and `n_seen`.

    The runs' prefix boundaries split each port into segments. Items are counted once per segment, and each run
    sums its segments, which avoids rescanning the items for every run.
    """
    runs, n_runs = _with_prefix(runs, items)
    counts = item_counts(_assign_segments(items, runs, n_runs), ["port", "segment_end"])
    run_counts = lookup(
        counts,
        runs,
        ["port"],
        where=col("segment_end") <= col("last_seq"),
        table_rows=n_runs,
    )
    totals = run_counts.groupBy("run_id", "phi", "n_items", "item").agg(
        F.sum("freq").alias("freq")
    )
    return totals.filter(_is_frequent()).select(
        "run_id", "item", "freq", col("n_items").alias("n_seen")
    )


def estimate_runs(
    items: DataFrame, runs: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the items reported by each sampling `method` for every valid run.

    Each row has `run_id`, `method`, `item`, the sampler's own count `n_held`, the exact `freq`, and a `sign`
    indicating whether the item is truly frequent.

    Only the few occurrences that could be sampled by some run are joined to the runs. The rest are counted once,
    in intervals bounded by the sequence numbers at which a run admits their item or ends.
    """
    runs, n_runs = _with_prefix(runs, items)
    size = ceil(1 / col("phi"))
    thresholds = {
        "rate": expr("-ln(phi * delta) / (epsilon * n_items)"),
        "bar": priority_threshold(size, col("n_items")),
    }
    runs = runs.withColumns(thresholds)

    segmented = _assign_segments(items, runs, n_runs, *thresholds)
    is_candidate = (col("priority") <= col("bar")) | is_sampled(col("rate"), seed)
    candidates = checkpoint(
        with_priority(segmented, seed=seed)
        .filter(is_candidate)
        .select("port", "seq", "item")
    )
    joined = lookup(
        candidates,
        runs,
        ["port"],
        where=col("seq") <= col("last_seq"),
        table_rows=n_runs,
    )

    run_cols = ["run_id", "port", "last_seq", "phi", "epsilon", "n_items"]
    sampled = (
        sample_per_group(joined, size, ["run_id"], seed)
        .groupBy(*run_cols, "item")
        .agg(count("*").alias("n_drawn"))
    )
    admitted = admissions(joined, col("rate"), run_cols, seed)
    tracked, n_tracked = checkpoint_with_count(
        sampled.unionByName(admitted, allowMissingColumns=True)
    )

    intervals = _count_between_boundaries(items, tracked, n_tracked)
    run_intervals = lookup(
        intervals,
        tracked,
        ["port", "item"],
        where=col("mark") <= col("last_seq"),
        table_rows=n_tracked,
    )
    totals = run_intervals.groupBy(*tracked.columns).agg(
        F.sum("freq").alias("freq"),
        (1 + total("freq", col("mark") > col("admitted_seq"))).alias("est_freq"),
    )
    return totals.filter(
        "n_drawn is not null or est_freq >= (phi - epsilon) * n_items"
    ).select(
        "run_id",
        when(isnull("n_drawn"), "sticky").otherwise("reservoir").alias("method"),
        "item",
        coalesce("n_drawn", "est_freq").alias("n_held"),
        "freq",
        when(_is_frequent(), "+").otherwise("-").alias("sign"),
    )


def _assign_segments(
    items: DataFrame, runs: DataFrame, n_runs: int, *max_cols: str
) -> DataFrame:
    """Return each item covered by a run once, with its `segment_end` and the maxima of `max_cols` over those runs."""
    window = Window.partitionBy("port").orderBy("segment_end")
    forward_window = window.rangeBetween(Window.currentRow, Window.unboundedFollowing)
    ends = runs.withColumnRenamed("last_seq", "segment_end")
    ends = ends.select(
        "port",
        "segment_end",
        *(F.max(name).over(forward_window).alias(name) for name in max_cols),
    ).distinct()
    segments = ends.withColumn("after_seq", lag("segment_end").over(window))
    in_segment = expr("(after_seq is null or seq > after_seq) and seq <= segment_end")
    return lookup(items, segments, ["port"], where=in_segment, table_rows=n_runs)


def _count_between_boundaries(
    items: DataFrame, tracked: DataFrame, n_tracked: int
) -> DataFrame:
    """Count each `tracked` item from one boundary (`admitted_seq` or `last_seq`) to the next, labeled as `mark`."""
    boundaries = tracked.select(
        "port", "item", explode(array("admitted_seq", "last_seq")).alias("mark")
    )
    boundaries = boundaries.groupBy("port", "item").agg(
        collect_set("mark").alias("marks")
    )
    next_boundary = array_min(
        F.filter("marks", lambda boundary: boundary >= col("seq"))
    )
    binned = lookup(
        items, boundaries, ["port", "item"], table_rows=2 * n_tracked
    ).withColumn("mark", next_boundary)
    return item_counts(binned, ["port", "mark"])


def _with_prefix(runs: DataFrame, items: DataFrame) -> tuple[DataFrame, int]:
    """Return the valid, non-empty runs with their prefix length (`n_items`) and `last_seq`, plus the run count."""
    valid_runs = runs.filter(run_error_reason().isNull()).join(
        group_lengths(items, ["port"]), "port"
    )
    end_positions = checkpoint(
        valid_runs.withColumn("position", least("n", "n_items")).drop("n", "n_items")
    )
    prefix_ends = lookup_by_position(
        items.select("port", "seq"), end_positions, ["port"]
    )
    return checkpoint_with_count(
        prefix_ends.withColumnsRenamed({"position": "n_items", "seq": "last_seq"})
    )


def _is_frequent() -> Column:
    return col("freq") >= col("phi") * col("n_items")
