"""Repeatable randomness and stable text codes.

Spark's ``rand(seed)`` depends on how rows fall into partitions, so a rerun
after a lost executor or with another partition count would draw differently.
Every draw here is a hash of a seed, a purpose and the row's own keys.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_53 = float(2 ** 53)


def uniform(seed: int, purpose: str, *keys: str | Column) -> Column:
    """A number in [0, 1) that depends only on the seed, purpose and keys."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    h = F.xxhash64(F.lit(int(seed)), F.lit(purpose), *cols)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_53)


def stable_code(text: Column, modulus: int = 1000) -> Column:
    """``(hash mod modulus) / modulus`` of a text, equal in every run and process.

    Uses the first 8 hex digits of the MD5 digest, which any engine can
    reproduce.
    """
    bucket = F.conv(F.substring(F.md5(F.coalesce(text, F.lit(""))), 1, 8), 16, 10).cast("long")
    return (bucket % F.lit(modulus)).cast("double") / F.lit(float(modulus))
