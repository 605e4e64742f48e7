"""Deterministic pseudorandom values derived only from a seed and a row's values.

Unlike ``rand()``, they are stable across repartitioning and task retries.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA_BITS = 53


def random_bits(seed: int, salt: str, *columns: Column | str) -> Column:
    """Return 64 pseudorandom bits. Different salts give independent values for the same seed."""
    return F.xxhash64(F.lit(f"{salt}:{seed}"), *columns)


def random_fraction(seed: int, salt: str, *columns: Column | str) -> Column:
    """Return a uniformly distributed double in ``[0, 1)``."""
    bits = F.shiftrightunsigned(random_bits(seed, salt, *columns), 64 - _MANTISSA_BITS)
    return bits / float(1 << _MANTISSA_BITS)


def random_int(
    bound: Column | int, seed: int, salt: str, *columns: Column | str
) -> Column:
    """Return a uniformly distributed integer in ``[0, bound)``."""
    return F.pmod(random_bits(seed, salt, *columns), F.lit(bound))
