"""Column expressions for counts and frequency thresholds."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when


def total(col_name: str, condition: Column | None = None) -> Column:
    """Sum a column over the rows matching an optional condition, returning 0 instead of null if none match."""
    values = col(col_name) if condition is None else when(condition, col(col_name))
    return coalesce(F.sum(values), lit(0))


def meets_threshold(
    count: Column, fraction: Fraction, total_count: int | Column
) -> Column:
    """Check `count >= fraction * total_count` without rounding error or overflow."""
    if isinstance(total_count, Column):
        decimal_type = "decimal(19, 0)"
        return (
            count.cast(decimal_type) * fraction.denominator
            >= total_count.cast(decimal_type) * fraction.numerator
        )
    return count >= math.ceil(fraction * total_count)


def frequent_item_flag(
    freq: Column, fraction: Fraction, total_count: int | Column
) -> Column:
    """Return '+' if an item's exact count meets the frequency threshold, otherwise '-'."""
    return when(meets_threshold(freq, fraction, total_count), "+").otherwise("-")
