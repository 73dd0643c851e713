"""Reproducible pseudo-random numbers as column expressions.

A draw is a hash of (seed, salt, key...), so it depends only on the row's
own values: the same seed gives the same draws however the data is
partitioned, and a recomputed task redraws exactly the same numbers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_53 = float(1 << 53)


def hash64(seed: int, salt: str, *keys: Column | str) -> Column:
    """64-bit hash of the seed, a salt naming the draw, and the keys."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    return F.xxhash64(F.lit(int(seed)).cast("long"), F.lit(salt), *cols)


def uniform(seed: int, salt: str, *keys: Column | str) -> Column:
    """A double uniform on [0, 1), from the top 53 bits of :func:`hash64`."""
    return F.shiftrightunsigned(hash64(seed, salt, *keys), 11).cast("double") / F.lit(_TWO_POW_53)


def uniform_int(seed: int, salt: str, n: int | Column, *keys: Column | str) -> Column:
    """An integer uniform on 0 .. n-1."""
    n = F.lit(n) if isinstance(n, int) else n
    return F.floor(uniform(seed, salt, *keys) * n).cast("long")
