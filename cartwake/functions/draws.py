"""Deterministic pseudo-random values.

Each value is a hash of a seed, a salt and the given columns. Unlike `rand`, it is independent of
partitioning and stable across task retries.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DOUBLE_BITS = 53


def uniform(seed: int, salt: str, *columns: Column | str) -> Column:
    """Return a deterministic, uniformly distributed value in [0, 1)."""
    hash_value = F.xxhash64(F.lit(f"{seed}:{salt}"), *columns)
    return F.shiftrightunsigned(hash_value, 64 - _DOUBLE_BITS) / float(2**_DOUBLE_BITS)
