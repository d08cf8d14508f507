"""Deterministic, hash-based pseudorandom values.

`rand` depends on partitioning, so a retried task may produce different values. These values
depend only on a salt, a seed and the row's key. The salt keeps operations that share a seed,
such as a shuffle and a split, independent of each other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42

_DOUBLE_BITS = 53


def random_bits(key_cols: Sequence[str], salt: str, seed: int = DEFAULT_SEED) -> Column:
    """Return a pseudorandom 64-bit integer for each key."""
    return F.xxhash64(F.lit(f"{salt}:{seed}"), *key_cols)


def random_fraction(
    key_cols: Sequence[str], salt: str, seed: int = DEFAULT_SEED
) -> Column:
    """Return a pseudorandom number in [0, 1) for each key."""
    bits = F.shiftrightunsigned(random_bits(key_cols, salt, seed), 64 - _DOUBLE_BITS)
    return bits / float(2**_DOUBLE_BITS)
