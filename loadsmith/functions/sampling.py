"""Repeatable hash sampling.

A row is kept when the first 8 hex digits of ``md5('<seed>:<id>')``, read as an
unsigned 32-bit number, are below ``floor(fraction * 2^32)``.  Each row's fate
depends on its id alone, so the sample is the same under any partitioning or
row order, and any SQL engine with ``md5`` can check it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_bucket(id_col: str | Column, seed: int) -> Column:
    """The unsigned 32-bit prefix of ``md5('<seed>:<id>')``."""
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    digest = F.md5(F.concat(F.lit(f"{seed}:"), c.cast("string")))
    return F.conv(F.left(digest, F.lit(8)), 16, 10).cast("bigint")


def sample_threshold(fraction: float) -> int:
    """Bucket values strictly below this are kept."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError(f"fraction must be within [0, 1], got {fraction}")
    return math.floor(fraction * 2**32)


def in_hash_sample(id_col: str | Column, fraction: float, seed: int) -> Column:
    """Predicate keeping about ``fraction`` of the rows, decided by the id alone."""
    return hash_bucket(id_col, seed) < F.lit(sample_threshold(fraction))
