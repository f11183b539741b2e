"""Seeded, partition-independent randomness.

``F.rand`` depends on how rows are partitioned, so reruns on another cluster layout would
pick other rows. Every random choice here is instead a 64-bit xxhash of a seed, a salt that
names the purpose, and the row key. The same key always gets the same number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SIGN_BIT = -(2 ** 63)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def seeded_hash(seed: int, salt: str, *keys) -> Column:
    """Signed 64-bit hash of (seed, salt, keys); uniform over all longs."""
    return F.xxhash64(F.lit(int(seed)), F.lit(salt), *[_col(k) for k in keys])


def _unsigned_order(h: Column) -> Column:
    # Flipping the sign bit maps signed order onto unsigned bit order.
    return h.bitwiseXOR(F.lit(_SIGN_BIT))


def seeded_uniform(seed: int, salt: str, *keys) -> Column:
    """A number in [0, 1) from the top 53 bits of the seeded hash; same order as the hash."""
    top53 = F.shiftrightunsigned(_unsigned_order(seeded_hash(seed, salt, *keys)), 11)
    return top53.cast("double") / F.lit(float(2 ** 53))


def hash_bucket(h, bits: int) -> Column:
    """Bucket 0 .. 2^bits - 1 of a signed hash, non-decreasing in the hash's signed order."""
    return F.shiftrightunsigned(_unsigned_order(_col(h)), 64 - bits)
