"""Batch jobs that process stored item streams and write tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from outskirts.functions.draws import DEFAULT_SEED
from outskirts.operators import reservoir
from outskirts.operators.frequent import group_lengths
from outskirts.operators.item_runs import frequent_items_per_run, run_error_reason
from outskirts.operators.joins import lookup
from outskirts.sources.results import publish


def process_runs(items: DataFrame, runs: DataFrame, rejected_path: str) -> DataFrame:
    """Return the frequent items for valid `runs`, and write invalid runs with their `reason` to `rejected_path`."""
    publish(
        runs.withColumn("reason", run_error_reason()).filter(col("reason").isNotNull()),
        rejected_path,
    )
    return frequent_items_per_run(items, runs)


def store_port_reservoirs(
    items: DataFrame, size: int, output: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Write a uniform sample per `port` to `output`, with the port's `n_items` and each row's `priority`."""
    items_with_counts = lookup(items, group_lengths(items, ["port"]), ["port"])
    return publish(
        reservoir.sample_per_group(items_with_counts, size, ["port"], seed), output
    )


def merge_reservoirs(reservoirs: DataFrame, size: int) -> DataFrame:
    """Merge stored reservoirs of `size` into a uniform sample of all streams, flagging its rows as `in_merged`.

    The globally lowest priorities are also among the lowest in their own stream, so no rescan is needed.
    """
    merged = reservoir.sample_by_priority(reservoirs, size).select(
        "seq", lit(True).alias("in_merged")
    )
    return lookup(reservoirs, merged, ["seq"], "left", table_rows=size).fillna(
        False, ["in_merged"]
    )
