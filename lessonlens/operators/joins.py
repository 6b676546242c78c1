"""Equi-joins; Spark broadcasts a side whose measured size allows it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def inner_join(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Inner equi-join on shared column names."""
    return left.join(right, on, "inner")


def join_group_size(df: DataFrame, members: DataFrame, key: str,
                    name: str = "group_size") -> DataFrame:
    """Attach to each row the number of ``members`` rows sharing its ``key``.

    The members are aggregated before the join, so only one row per key
    crosses the shuffle.
    """
    sizes = members.groupBy(key).agg(F.count(F.lit(1)).alias(name))
    return df.join(sizes, key, "inner")
