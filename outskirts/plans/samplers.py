"""Sampling queries that estimate the frequent items of a stored stream. Results are deterministic for a given seed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from outskirts.arguments import Share
from outskirts.functions.draws import DEFAULT_SEED
from outskirts.jobs.items import merge_reservoirs, store_port_reservoirs
from outskirts.operators import comparison, item_runs, reservoir, sticky
from outskirts.sources.scratch import new_scratch_path
from outskirts.sources.tables import read_items, read_table


def reservoir_sample(
    spark: SparkSession, data_dir: str, *, phi: Share = 0.001, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample 1/`phi` occurrences uniformly without replacement."""
    size = reservoir.reservoir_size(phi)
    items = read_items(spark, data_dir)
    return reservoir.uniform_sample(items, size, items.count(), seed=seed).drop(
        "priority"
    )


def reservoir_frequent_items(
    spark: SparkSession, data_dir: str, *, phi: Share = 0.01, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Report every item in a reservoir sample as frequent, flagged as a true or false positive."""
    return reservoir.estimate_frequent(read_items(spark, data_dir), phi, seed)


def reservoir_hit_rates(
    spark: SparkSession,
    data_dir: str,
    *,
    phi: Share = 0.01,
    n_samples: int = 400,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Count how many independent reservoir samples contain each true frequent item."""
    return reservoir.hit_counts(read_items(spark, data_dir), phi, n_samples, seed)


def merge_port_reservoirs(
    spark: SparkSession,
    data_dir: str,
    *,
    size: int = 1000,
    seed: int = DEFAULT_SEED,
    output: str | None = None,
) -> DataFrame:
    """Write one reservoir per port, then merge them into a uniform sample across all ports."""
    items = read_items(spark, data_dir, "port")
    reservoirs = store_port_reservoirs(
        items, size, output or new_scratch_path(spark, "reservoirs"), seed
    )
    return merge_reservoirs(reservoirs, size).select(
        "seq", "port", "item", "n_items", "in_merged"
    )


def sticky_table(
    spark: SparkSession,
    data_dir: str,
    *,
    phi: Share = 0.01,
    epsilon: Share = 0.005,
    delta: Share = 0.001,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Build the sticky sampling summary: a small table of items with lower bounds on their counts."""
    bounds = sticky.ErrorBounds(phi, epsilon, delta)
    items = read_items(spark, data_dir)
    return sticky.sticky_table(items, bounds.rate(items.count()), seed=seed).drop(
        "freq"
    )


def sticky_frequent_items(
    spark: SparkSession,
    data_dir: str,
    *,
    phi: Share = 0.01,
    epsilon: Share = 0.005,
    delta: Share = 0.001,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Report items whose estimated frequency is at least `phi - epsilon`, flagged as true or false positives."""
    return sticky.estimate_frequent(
        read_items(spark, data_dir), sticky.ErrorBounds(phi, epsilon, delta), seed
    )


def sticky_epsilon_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    phi: Share = 0.01,
    permilles: Sequence[int] = (1, 2, 5, 8),
    delta: Share = 0.001,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Measure the memory/accuracy trade-off of sticky sampling over several values of epsilon."""
    return sticky.epsilon_sweep(
        read_items(spark, data_dir), phi, permilles, delta, seed
    )


def sampler_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    phi: Share = 0.01,
    epsilon: Share = 0.005,
    delta: Share = 0.001,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compare exact counting and both samplers by summary size, false positives and false negatives."""
    bounds = sticky.ErrorBounds(phi, epsilon, delta)
    return comparison.score_methods(
        comparison.run_methods(read_items(spark, data_dir), bounds, seed)
    )


def sampled_item_runs(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Run both samplers for each configuration in `item_runs`, and flag estimates as true or false positives."""
    return item_runs.estimate_runs(
        read_items(spark, data_dir, "port"),
        read_table(spark, data_dir, "item_runs"),
        seed,
    )
