"""Join utilities that handle data skew."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from outskirts.limits import BROADCAST_ROWS, HOT_KEY_ROWS
from outskirts.sources.scratch import checkpoint, checkpoint_with_count

# Salt at most this many of the most frequent keys. This caps the size of the hot key broadcast, and any other key
# accounts for less than 1 / MAX_SALTED_KEYS of the rows.
MAX_SALTED_KEYS = 100_000

# Expected number of sampled rows for a key at the hot key threshold. Determines the sampling fraction.
SAMPLES_AT_LIMIT = 64


def union_all(dfs: Iterable[DataFrame], *, pad: bool = False) -> DataFrame:
    """Union one or more DataFrames by column name. With `pad`, fill missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=pad), dfs)


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], threshold: int, size: str | None = None
) -> DataFrame:
    """Return keys with more than about `threshold` rows, and `n_parts`, the number of splits of that size needed.

    Row counts are estimated from a sample, which is accurate enough to split the work and needs almost no shuffle.
    The probability of missing a key at twice the threshold is below one in a billion. For input already aggregated
    to one row per key, pass the name of the count column as `size`.
    """
    if size:
        return rows.filter(col(size) > threshold).select(
            *keys, ceil(col(size) / threshold).alias("n_parts")
        )
    sample_threshold = min(threshold, SAMPLES_AT_LIMIT)
    sample_counts = (
        rows.sample(sample_threshold / threshold, seed=0).groupBy(*keys).count()
    )
    return sample_counts.filter(col("count") > sample_threshold).select(
        *keys, ceil(col("count") / sample_threshold).alias("n_parts")
    )


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    where: Column | None = None,
    table_rows: int | None = None,
    size: str | None = None,
) -> DataFrame:
    """Join distinct `rows` with possibly skewed keys to a lookup `table` with few rows per key.

    Uses a broadcast join if the table is within the broadcast limit, and `salted_join` otherwise. `table_rows` is an
    upper bound on its row count; if omitted, the table is checkpointed and counted. `where` is an additional join
    condition, and `how` is 'inner', 'left', 'semi' or 'anti'. If the table has one row per key, `size` may name a
    column with the number of `rows` for that key, which avoids an extra scan to detect hot keys.
    """
    if table_rows is None:
        table, table_rows = checkpoint_with_count(table)
    if table_rows <= BROADCAST_ROWS.of(rows):
        return _join(rows, broadcast(table), keys, how, where)
    return salted_join(rows, table, keys, how, where=where, size=size)


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    where: Column | None = None,
    size: str | None = None,
) -> DataFrame:
    """Run a shuffle join that spreads each hot key of `rows` across tasks and replicates the matching `table` rows."""
    rows, table, keys = salt_hot_keys(rows, table, keys, size)
    return _join(rows, table.hint("merge"), keys, how, where).drop("salt")


def salt_hot_keys(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], size: str | None = None
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt any hot keys of `rows`, and return both sides of the join along with the join keys to use.

    The salt is a hash of the whole row, so partitioning is deterministic across task retries.
    """
    if size:
        table = checkpoint(table)
    all_hot_keys = find_hot_keys(
        table if size else rows, keys, HOT_KEY_ROWS.of(rows), size
    )
    top_keys = all_hot_keys.orderBy(desc("n_parts")).limit(MAX_SALTED_KEYS)
    hot_keys, n_hot_keys = checkpoint_with_count(
        top_keys.withColumnRenamed("n_parts", "n_salts")
    )
    if not n_hot_keys:
        return rows, table, list(keys)

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return df.join(broadcast(hot_keys), list(keys), "left").select(
            *df.columns, salt.alias("salt")
        )

    n_salts = coalesce("n_salts", lit(1))
    rows = add_salt(rows, pmod(xxhash64(*rows.columns), n_salts))
    return (
        rows,
        add_salt(table, explode(sequence(lit(0), n_salts - 1))),
        [*keys, "salt"],
    )


def _join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    where: Column | None,
) -> DataFrame:
    key_aliases = {key: f"table_{key}" for key in keys}
    conditions = [col(key) == col(table_key) for key, table_key in key_aliases.items()]
    if where is not None:
        conditions.append(where)
    return rows.join(table.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )
