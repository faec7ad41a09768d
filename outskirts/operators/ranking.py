"""Top-k lists and order statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit, pmod, row_number, xxhash64

from outskirts.arguments import validate_count
from outskirts.limits import TASK_ROWS

# The default of spark.sql.optimizer.windowGroupLimitThreshold.
MAX_K_BEFORE_SHUFFLE = 1000

N_SALTS = 4096

N_RANGES = 4096


def top_k(df: DataFrame, k: int, order_by: Sequence[str | Column]) -> DataFrame:
    """Return the first `k` rows by `order_by` with a leading `rank` column. Only those rows are ranked in one task."""
    validate_count("K", k, 0)
    rank = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).select(rank.cast("bigint").alias("rank"), "*")


def top_per_group(
    df: DataFrame,
    k: int,
    order_by: Sequence[str | Column],
    by: Sequence[str],
    rank_column: str = "rank",
) -> DataFrame:
    """Return the first `k` rows of each group by `order_by`, numbered in `rank_column`.

    Spark limits every input partition to `k` rows per group before the shuffle, so skewed groups are not a problem.
    When `k` is too large for that optimization, the limit is first applied to salted subgroups.
    """
    validate_count("K", k, 0)

    def limit_per_group(input_df: DataFrame, *salt: Column) -> DataFrame:
        window = Window.partitionBy(*by, *salt).orderBy(*order_by)
        return input_df.withColumn(rank_column, row_number().over(window)).filter(
            col(rank_column) <= k
        )

    if k > MAX_K_BEFORE_SHUFFLE:
        df = limit_per_group(df, pmod(xxhash64(*df.columns), lit(N_SALTS)))
    return limit_per_group(df).withColumn(rank_column, col(rank_column).cast("bigint"))


def nth_largest(df: DataFrame, column: str, n: int) -> int | float:
    """Return the exact `n`-th largest value of `column`, which must have at least `n` values.

    Histograms narrow the search range until the values in it that exceed the result fit in a single task.
    """
    validate_count("n", n, 1)
    value = col(column)
    min_max = F.min(value), F.max(value)
    if n > TASK_ROWS.of(df):
        low, high = df.agg(*min_max).first()
        while n > TASK_ROWS.of(df) and low < high:
            widened_value = (
                value.cast("decimal(20, 0)") if isinstance(low, int) else value
            )
            bin_index = floor((widened_value - low) / float(high - low) * N_RANGES)
            histogram = (
                df.filter(value.between(low, high))
                .groupBy(bin_index)
                .agg(*min_max, count("*"))
            )
            for _, low, high, n_in_bin in sorted(histogram.collect(), reverse=True):
                if n <= n_in_bin:
                    break
                n -= n_in_bin
        if low == high:
            return low
        df = df.filter(value.between(low, high))
    return df.select(value).orderBy(value.desc()).limit(n).agg(F.min(value)).first()[0]
