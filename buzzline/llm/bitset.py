"""Fixed-size sets of 64-bit hashes, held as one column value.

A set of ``n_bits`` bits is an array of ``n_bits / 64`` longs and reaches every task inside the
plan, so its size depends on ``n_bits`` alone, however many hashes went in. A test may pass for a hash that was never added, never fail for one that was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _block(key: Column, n_bits: int) -> Column:
    return F.shiftrightunsigned(key, 32).bitwiseAND(F.lit(n_bits // 64 - 1)).cast("int")


def _mask(key: Column, n_hashes: int) -> Column:
    """The bits that a hash sets inside its block, each chosen by six bits of the hash."""
    mask = None
    for i in range(n_hashes):
        place = F.shiftrightunsigned(key, 6 * i).bitwiseAND(F.lit(63)).cast("int")
        bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), place)
        mask = bit if mask is None else mask.bitwiseOR(bit)
    return mask


def bit_set(keys: DataFrame, key: str, n_bits: int, n_hashes: int = 1) -> Column:
    """A blocked Bloom filter of the hashes in column ``key``, for ``may_contain``.

    ``n_bits`` is a power of two; ``n_hashes`` bits, five at most, are set for each hash.
    """
    blocks = keys.groupBy(_block(F.col(key), n_bits).alias("block")).agg(F.bit_or(_mask(F.col(key), n_hashes)))
    masks = dict(blocks.collect())
    values = ",".join(str(masks.get(block, 0)) for block in range(n_bits // 64))
    return F.split(F.lit(values), ",").cast("array<bigint>")


def may_contain(bits: Column, key: Column, n_bits: int, n_hashes: int = 1) -> Column:
    """False if ``key`` was certainly not added to ``bits``."""
    mask = _mask(key, n_hashes)
    return F.get(bits, _block(key, n_bits)).bitwiseAND(mask) == mask
