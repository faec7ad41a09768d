"""Deterministic pseudorandom values derived from a seed and a row key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, shiftrightunsigned, xxhash64

DEFAULT_SEED = 42


def uniform(key_col: str, salt: str, seed: int) -> Column:
    """Hash `key_col` to a uniform value in [0, 1), independent across salts and seeds.

    Unlike `rand`, the result is unaffected by partitioning, batch boundaries and task retries.
    """
    hash_value = xxhash64(lit(f"{salt}:{seed}"), col(key_col))
    return shiftrightunsigned(hash_value, 11) / float(2**53)
