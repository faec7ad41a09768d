"""Fixed-size uniform sampling and sample-based frequent item estimation.

Every row gets an independent random `priority`, and the rows with the lowest values form the sample. Each subset
is equally likely, as in classic reservoir sampling (Vitter, 1985), but row order does not matter: samples of table
partitions or stream batches can be merged into the sample of the full dataset.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    greatest,
    lit,
    row_number,
    sqrt,
)

from outskirts.arguments import Share, validate_count, validate_fraction
from outskirts.functions.counting import meets_threshold, frequent_item_flag
from outskirts.functions.draws import DEFAULT_SEED, uniform
from outskirts.operators.frequent import count_selected_items, item_counts
from outskirts.operators.joins import lookup
from outskirts.operators.positions import lookup_by_position
from outskirts.operators.ranking import top_k
from outskirts.sources.scratch import checkpoint, checkpoint_with_count


def reservoir_size(phi: Share) -> int:
    """Return ceil(1/phi), the sample size at which each frequent item is expected at least once."""
    return math.ceil(1 / validate_fraction("phi", phi))


def with_priority(
    df: DataFrame, key: str = "seq", seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a pseudorandom `priority` derived from each row's unique `key`."""
    return df.withColumn("priority", uniform(key, "reservoir", seed))


def sample_by_priority(df: DataFrame, size: int, key: str = "seq") -> DataFrame:
    """Sample `size` rows by their existing `priority`, for example from a union of other samples."""
    return df.orderBy("priority", key).limit(size)


def uniform_sample(
    df: DataFrame, size: int, n_rows: int, *, key: str = "seq", seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a uniform sample of `size` of the `n_rows` rows, or all if there are fewer, with their `priority`."""
    validate_count("the sample size", size, 1)
    candidates = with_priority(df, key, seed).filter(
        _is_sample_candidate(lit(size), lit(n_rows))
    )
    return sample_by_priority(candidates, min(size, n_rows), key)


def sample_per_group(
    items: DataFrame, size: int | Column, by: Sequence[str], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a uniform sample of each group, with `priority`. Input rows must have their group size in `n_items`."""
    validate_count("the sample size", size, 1)
    candidates = with_priority(items, seed=seed).filter(
        _is_sample_candidate(lit(size), col("n_items"))
    )
    rank = row_number().over(Window.partitionBy(*by).orderBy("priority", "seq"))
    return (
        candidates.withColumn("place", rank).filter(col("place") <= size).drop("place")
    )


def sampled_items(
    items: DataFrame, phi: Share, n_items: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the distinct items of a reservoir sample for `phi`, each with `n_sampled` and its exact `freq`."""
    sample = uniform_sample(items, reservoir_size(phi), n_items, seed=seed)
    sample_counts, n_distinct = checkpoint_with_count(
        sample.groupBy("item").agg(count("*").alias("n_sampled"))
    )
    return lookup(
        count_selected_items(items, sample_counts, n_distinct),
        sample_counts,
        ["item"],
        table_rows=n_distinct,
    )


def estimate_frequent(
    items: DataFrame, phi: Share, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return `sampled_items` ranked in item order, with `sign` indicating whether each is truly frequent."""
    phi = validate_fraction("phi", phi)
    n_items = items.count()
    ranked = top_k(
        sampled_items(items, phi, n_items, seed),
        min(reservoir_size(phi), n_items),
        ["item"],
    )
    return ranked.select(
        "item",
        "rank",
        "n_sampled",
        "freq",
        frequent_item_flag(col("freq"), phi, n_items).alias("sign"),
    )


def hit_counts(
    items: DataFrame, phi: Share, n_samples: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return each truly frequent item with its `freq` and `n_hits`: how many of `n_samples` reservoirs contain it.

    The samples are drawn as positions and looked up together, to avoid scanning the items once per sample.
    """
    phi = validate_fraction("phi", phi)
    validate_count("the number of samples", n_samples, 1)
    validate_count("the seed", seed, 0)
    n_items = items.count()
    size = min(reservoir_size(phi), n_items)

    def sample_positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sample_ids = batch["id"].to_numpy()
            indices = [
                np.random.default_rng([seed, sample_id]).choice(
                    n_items, size, replace=False
                )
                for sample_id in sample_ids
            ]
            yield pa.record_batch(
                {
                    "sample": np.repeat(sample_ids, size),
                    "position": np.concatenate(indices) + 1,
                }
            )

    positions = checkpoint(
        items.sparkSession.range(n_samples).mapInArrow(
            sample_positions, "sample bigint, position bigint"
        )
    )
    hits = (
        lookup_by_position(items, positions)
        .groupBy("item")
        .agg(count_distinct("sample").alias("n_hits"))
    )
    frequent = item_counts(items).filter(meets_threshold(col("freq"), phi, n_items))
    return frequent.join(hits, "item", "left").fillna(0, ["n_hits"])


def priority_threshold(size: Column, n_rows: Column) -> Column:
    """Return a priority cutoff that keeps slightly more than `size` of `n_rows` rows.

    The probability of keeping fewer than `size` is below 1e-20.
    """
    return (size + 10 * sqrt(size) + 100) / greatest(n_rows, lit(1))


def _is_sample_candidate(size: Column, n_rows: Column) -> Column:
    return col("priority") <= priority_threshold(size, n_rows)
