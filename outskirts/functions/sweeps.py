"""Column expressions for single-pass parameter sweeps."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, lit


def explode_distinct(values: Iterable[float], data_type: str = "bigint") -> Column:
    """Explode each row into one row per distinct value.

    The column is non-nullable, so joins on it do not infer null filters that would prevent shuffle reuse.
    """
    return explode(
        array(*(lit(value).cast(data_type) for value in sorted(set(values))))
    )
