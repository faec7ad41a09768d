"""Fixed-rate sticky sampling (after Manku and Motwani, VLDB 2002) for a stream of known length.

Each occurrence of an untracked item admits it to the table with a small probability, and from then on the item is
counted exactly. Here every occurrence is sampled independently and an item is admitted at its first sampled
occurrence, which gives the same distribution without a sequential pass.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    struct,
)

from outskirts.arguments import Share, validate_fraction
from outskirts.functions.counting import meets_threshold, frequent_item_flag
from outskirts.functions.draws import DEFAULT_SEED, uniform
from outskirts.operators.frequent import item_counts
from outskirts.operators.joins import lookup
from outskirts.operators.ranking import top_k
from outskirts.sources.scratch import checkpoint_with_count


@dataclass(frozen=True)
class ErrorBounds:
    """What a sampler promises: with probability 1-delta it reports all items frequent at `phi`, and it never
    reports one below `phi - epsilon`. Each value must lie strictly between 0 and 1, and is kept as a fraction.
    """

    phi: Share
    epsilon: Share
    delta: Share

    def __post_init__(self) -> None:
        for name in ("phi", "epsilon", "delta"):
            object.__setattr__(self, name, validate_fraction(name, getattr(self, name)))

    @property
    def admissions(self) -> float:
        """The expected number of sampled occurrences in a stream, which bounds the expected table size."""
        return math.log(1 / (self.phi * self.delta)) / self.epsilon

    def rate(self, n_items: int | Column) -> Column:
        """Return the sampling rate for a stream of `n_items`. A rate of 1 or more admits every item."""
        return self.admissions / greatest(lit(n_items), lit(1))

    def is_reported(self, n_items: int | Column) -> Column:
        """Return whether `est_freq` is at least `(phi - epsilon) * n_items`."""
        return meets_threshold(col("est_freq"), self.phi - self.epsilon, n_items)


def is_sampled(rate: Column, seed: int = DEFAULT_SEED) -> Column:
    """Return whether an occurrence is sampled at the given `rate`."""
    return uniform("seq", "sticky", seed) < rate


def admissions(
    items: DataFrame, rate: Column, by: Sequence[str] = (), seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return each sampled item with `admitted_seq`, the `seq` of its first sampled occurrence."""
    sampled = items.filter(is_sampled(rate, seed))
    return sampled.groupBy(*by, "item").agg(F.min("seq").alias("admitted_seq"))


def sticky_table(
    items: DataFrame, rate: Column, by: Sequence[str] = (), seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the admitted items with `admitted_seq`, the count since admission (`est_freq`) and the exact `freq`."""
    tracked = lookup(items, admissions(items, rate, by, seed), [*by, "item"])
    return tracked.groupBy(*by, "item", "admitted_seq").agg(
        count_if(col("seq") >= col("admitted_seq")).alias("est_freq"),
        count("*").alias("freq"),
    )


def counted_occurrences(
    table: DataFrame,
    items: DataFrame,
    rate: Column,
    by: Sequence[str] = (),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Filter a new batch to all occurrences of items in `table`, plus those of other items from admission onward."""
    keys = [*by, "item"]
    entries = table.unionByName(
        admissions(items, rate, by, seed), allowMissingColumns=True
    )
    entries, n_entries = checkpoint_with_count(
        entries.groupBy(*keys).agg(
            F.max("est_freq").alias("est_freq"),
            F.max("admitted_seq").alias("admitted_seq"),
        )
    )
    is_counted = col("est_freq").isNotNull() | (col("seq") >= col("admitted_seq"))
    return lookup(items, entries, keys, "semi", where=is_counted, table_rows=n_entries)


def update_counts(
    table: DataFrame,
    items: DataFrame,
    rate: Column,
    by: Sequence[str] = (),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the stored `table` of items and their `est_freq`, updated with a new batch of `items`."""
    increments = counted_occurrences(table, items, rate, by, seed).select(
        *by, "item", lit(1).alias("est_freq")
    )
    return (
        increments.unionByName(table)
        .groupBy(*by, "item")
        .agg(F.sum("est_freq").alias("est_freq"))
    )


def estimate_frequent(
    items: DataFrame, bounds: ErrorBounds, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the reported items ranked by item, with `sign` flagging whether each is truly frequent."""
    n_items = items.count()
    table = sticky_table(items, bounds.rate(n_items), seed=seed)
    reported, n_reported = checkpoint_with_count(
        table.filter(bounds.is_reported(n_items))
    )
    sign = frequent_item_flag(col("freq"), bounds.phi, n_items).alias("sign")
    return top_k(reported, n_reported, ["item"]).select(
        "item", "rank", "est_freq", "freq", sign
    )


def epsilon_sweep(
    items: DataFrame,
    phi: Share,
    permilles: Sequence[int],
    delta: Share,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute the `table_size` and the true and false positive counts for each `epsilon_permille`.

    `n_found` of the `n_frequent` items are reported, plus `n_false` false positives. All samplers share their scans.
    """
    phi = validate_fraction("phi", phi)
    bounds_by_permille = {
        permille: ErrorBounds(phi, Fraction(permille, 1000), delta)
        for permille in permilles
    }
    n_items = items.count()
    sampler_configs = [
        struct(
            lit(permille).cast("bigint").alias("epsilon_permille"),
            lit(math.ceil((phi - bounds.epsilon) * n_items))
            .cast("bigint")
            .alias("threshold"),
            bounds.rate(n_items).alias("rate"),
        )
        for permille, bounds in bounds_by_permille.items()
    ]
    exploded_configs = inline(array(*sampler_configs))
    tables = sticky_table(
        items.select("*", exploded_configs),
        col("rate"),
        ["epsilon_permille", "threshold"],
        seed,
    )
    placeholder_rows = items.sparkSession.range(1, numPartitions=1).select(
        exploded_configs
    )
    is_reported = col("est_freq") >= col("threshold")
    is_frequent = meets_threshold(col("freq"), phi, n_items)
    by_epsilon = tables.unionByName(placeholder_rows, allowMissingColumns=True).groupBy(
        "epsilon_permille"
    )
    return by_epsilon.agg(
        count("item").alias("table_size"),
        count_if(is_reported & is_frequent).alias("n_found"),
        count_if(is_reported & ~is_frequent).alias("n_false"),
    ).select(
        "epsilon_permille",
        item_counts(items).agg(count_if(is_frequent)).scalar().alias("n_frequent"),
        "table_size",
        "n_found",
        "n_false",
    )
