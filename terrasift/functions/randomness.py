"""Deterministic pseudo-random values derived from a seed and a row key.

``rand`` depends on partitioning and row order, so a task retry or a different file layout can change its output.
Hashing the key gives each row the same value on every run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import get, lit, pmod, shiftrightunsigned, xxhash64

DEFAULT_SEED = 42

_MANTISSA_BITS = 53


def random_bits(key: Column, salt: str, seed: int) -> Column:
    """Hash ``key`` to 64 pseudo-random bits as a bigint. Different salts give independent values."""
    # Spark constant-folds the inner hash, which avoids hashing the string for every row.
    return xxhash64(xxhash64(lit(f"{seed}:{salt}")), key)


def uniform(bits: Column, low: float, high: float) -> Column:
    """Map random bits to a uniformly distributed value in ``[low, high)``."""
    fraction = shiftrightunsigned(bits, 64 - _MANTISSA_BITS) * 2.0**-_MANTISSA_BITS
    return fraction * (high - low) + low


def choice(bits: Column, options: Sequence) -> Column:
    """Select one of ``options`` with equal probability."""
    return get(lit(list(options)), pmod(bits, len(options)).cast("int"))
