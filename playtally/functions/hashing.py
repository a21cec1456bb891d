"""Deterministic, hash-based pseudo-random values.

``rand(seed)`` depends on partitioning and row order. Hashing a row's key gives the same value
regardless of partitioning or task retries.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, shiftrightunsigned, xxhash64


def random_int64(seed: int, *key_cols: Column | str) -> Column:
    """Return a pseudo-random 64-bit integer determined by the seed and key columns."""
    return xxhash64(lit(seed), *key_cols)


def random_uniform(seed: int, *key_cols: Column | str) -> Column:
    """Return a pseudo-random number in the open interval (0, 1)."""
    return (shiftrightunsigned(random_int64(seed, *key_cols), 12) + 0.5) / float(
        1 << 52
    )


def random_below(
    upper_bound: Column | int, seed: int, *key_cols: Column | str
) -> Column:
    """Return a pseudo-random integer in ``[0, upper_bound)``."""
    return pmod(random_int64(seed, *key_cols), upper_bound)
