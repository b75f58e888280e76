"""Repeatable Bernoulli sampling.

``DataFrame.sample`` depends on how the input is split into partitions, so the same seed can give
other rows after a re-partitioning or on another cluster.  Here each row's fate depends only on
its key and the seed: a 64-bit hash mapped to ``[0, 1)`` is compared with the fraction.  The same
seed always keeps the same rows; another seed gives an independent sample.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TWO_53 = float(1 << 53)


def unit_hash(key: Column, seed: int) -> Column:
    """A uniform value in ``[0, 1)`` determined by ``(seed, key)``."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) / F.lit(_TWO_53)


def bernoulli_sample(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction``; ``key`` identifies the row."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    return df.where(unit_hash(F.col(key), seed) < F.lit(fraction))
