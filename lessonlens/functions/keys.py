"""Key handling: deterministic holdout hashing, message keys and payloads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def holdout_bucket(key_text: Column, seed: int = 42) -> Column:
    """First 8 hex digits of ``md5('<seed>:<key>')`` as an integer in [0, 2^32).

    Depends only on the key, never on partitioning or row order, so a split
    made from it is the same on every run and every cluster size.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key_text))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def holdout_split(key_text: Column, train: float = 0.8, seed: int = 42) -> Column:
    """``'training'`` for a bucket below ``train * 2^32``, else ``'holdout'``."""
    return F.when(holdout_bucket(key_text, seed) < F.lit(train * 2 ** 32), "training") \
        .otherwise("holdout")


def decimal_key(c: ColumnOrName) -> Column:
    """A binary or text key of ASCII decimal digits as a bigint.

    Null when the key is null, empty, holds anything but the digits 0-9 or
    does not fit in 64 bits.
    """
    s = _col(c).cast("string")
    return F.when(s.rlike("\\A[0-9]+\\z"), s.try_cast("bigint"))


def utf8_text(c: ColumnOrName) -> Column:
    """Binary payload decoded as UTF-8 text (null stays null, empty gives '')."""
    return _col(c).cast("string")
