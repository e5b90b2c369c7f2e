"""Deterministic pseudo-random values, hashed from a seed and a row's key columns.

Unlike ``rand()``, they are stable across repartitioning and task retries.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 42


def random_int64(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Return a uniform 64-bit integer. Different salts give independent values."""
    return F.xxhash64(F.lit(f"{seed}:{salt}"), *key_cols)


def random_int_below(
    bound: Column | int, seed: int, salt: str, *key_cols: Column | str
) -> Column:
    """Return a uniform integer in ``0 .. bound - 1``. The bound must be positive."""
    return F.pmod(random_int64(seed, salt, *key_cols), F.lit(bound))
