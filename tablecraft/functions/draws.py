"""Deterministic pseudorandom values generated by hashing a row's key.

Values depend only on the key and the seed, not on partitioning or row order, so a task retried
after executor loss produces the same values.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tablecraft.functions.columns import column

DOUBLE_BITS = 53


def random_bits_by_key(df: DataFrame, key: str, seed: int, salt: str) -> Column:
    """Return 64 random bits per key. Different salts give independent values.

    Integer keys hash to the same value regardless of type width, and distinct ones never collide.
    """
    key_col = column(key)
    if isinstance(df.schema[key].dataType, IntegralType):
        key_col = key_col.cast("long")
    return F.xxhash64(F.lit(f"{salt}:{seed}"), key_col)


def derive_bits(bits: Column, stream_id: Column | int) -> Column:
    """Derive independent random bits for each ``stream_id``, such as one per trial or column."""
    return F.xxhash64(bits, F.lit(stream_id))


def uniform(bits: Column) -> Column:
    """Convert random bits to a uniform value in [0, 1)."""
    return F.shiftrightunsigned(bits, 64 - DOUBLE_BITS) / float(2**DOUBLE_BITS)


def to_standard_normal(bits: Column) -> Column:
    """Convert random bits to a standard normal value using the Box-Muller transform."""
    radius = F.sqrt(-2.0 * F.log(1.0 - uniform(bits)))
    return radius * F.cos(2.0 * math.pi * uniform(derive_bits(bits, 0)))
