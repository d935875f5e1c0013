"""Seeded randomness that does not depend on partitioning.

A sequential random generator cannot be reproduced across partitions, so
every draw is a pure function of (seed, purpose, row key): the first 13 hex
digits (52 bits) of an MD5 digest, shifted to the open interval (0, 1). The
same seed therefore gives the same draws however the data is split, and any
SQL engine with ``md5`` computes the same numbers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_52 = float(2**52)


def hash_bits(seed: int, purpose: str, *keys: str | Column) -> Column:
    """52 random bits (a long in [0, 2^52)) from ``md5(seed|purpose|key...)``."""
    parts = [F.lit(str(seed)), F.lit(purpose)]
    parts += [F.col(k) if isinstance(k, str) else k for k in keys]
    digest = F.md5(F.concat_ws("|", *[p.cast("string") for p in parts]))
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("long")


def hash_uniform(seed: int, purpose: str, *keys: str | Column) -> Column:
    """Uniform double in (0, 1): ``(bits + 0.5) / 2^52``."""
    return (hash_bits(seed, purpose, *keys).cast("double") + F.lit(0.5)) / F.lit(_TWO_POW_52)


def hash_below(total: int, seed: int, purpose: str, *keys: str | Column) -> Column:
    """``floor(u * total)`` for the same ``u`` as :func:`hash_uniform`, computed exactly.

    Works in 38-digit decimals, so it stays exact for totals far beyond the
    53-bit precision of a double.
    """
    bits = hash_bits(seed, purpose, *keys).cast("decimal(38,0)")
    scaled = (bits * F.lit(2) + F.lit(1)) * F.lit(total).cast("decimal(38,0)")
    return F.floor(scaled / F.lit(2 * 2**52).cast("decimal(38,0)")).cast("long")
