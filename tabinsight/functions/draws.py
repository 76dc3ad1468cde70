"""Deterministic pseudo-random values derived from a row's key.

``rand()`` can change with partitioning and task retries. A seeded hash of the key gives the same
value in every run, regardless of row order or file layout.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 42

_MANTISSA_BITS = 53


def random_bits(salt: str, seed: int, *key_cols: Column | str) -> Column:
    """Return 64 pseudo-random bits per key. Different salts give independent values."""
    return F.xxhash64(F.lit(f"{salt}:{seed}"), *key_cols)


def random_uniform(salt: str, seed: int, *key_cols: Column | str) -> Column:
    """Return a uniformly distributed double in [0, 1) per key."""
    bits = F.shiftrightunsigned(random_bits(salt, seed, *key_cols), 64 - _MANTISSA_BITS)
    return bits / float(2**_MANTISSA_BITS)
