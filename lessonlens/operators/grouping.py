"""Aggregations: totals, counts and sums per key, sorted lists, pivots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lessonlens.functions.scoring import round_half_up


def total(df: DataFrame, col: str, name: str | None = None) -> DataFrame:
    """Global sum: one row, null for empty input."""
    return df.agg(F.sum(col).alias(name or f"total_{col}"))


def row_count(df: DataFrame, name: str = "rows") -> DataFrame:
    """Number of rows as a one-row table (0 for empty input)."""
    return df.agg(F.count(F.lit(1)).alias(name))


def count_by(df: DataFrame, *keys: str, name: str = "count") -> DataFrame:
    """Rows per (simple or composite) key; partial counts combine map-side."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def sum_by(df: DataFrame, keys: Sequence[str], col: str, name: str | None = None) -> DataFrame:
    """Sum of ``col`` per key."""
    return df.groupBy(*keys).agg(F.sum(col).alias(name or f"sum_{col}"))


def distinct_rows(df: DataFrame, *cols: str) -> DataFrame:
    """Distinct rows after projecting to ``cols`` (all columns when none given)."""
    return (df.select(*cols) if cols else df).distinct()


def collect_by(df: DataFrame, keys: Sequence[str], col: str, name: str | None = None) -> DataFrame:
    """Each group's values as a list sorted ascending, repeats kept.

    Spark gives ``collect_list`` no defined order, so the list is sorted to
    make the result repeatable.  The list of one group is held by one task:
    use it for bounded groups.
    """
    return df.groupBy(*keys).agg(F.sort_array(F.collect_list(col)).alias(name or f"{col}_list"))


def pivot_stats(df: DataFrame, row: str, column: str, value: Column | str,
                values: Sequence | None = None, scale: int = 2) -> DataFrame:
    """Pivot with a rounded mean and sample standard deviation per cell.

    Columns are ``<value>_mean_score`` and ``<value>_stddev_score``.  Passing
    ``values`` skips the extra job Spark otherwise runs to discover them.
    """
    v = F.col(value) if isinstance(value, str) else value
    grouped = df.groupBy(row)
    pivoted = grouped.pivot(column, list(values)) if values is not None else grouped.pivot(column)
    return pivoted.agg(round_half_up(F.avg(v), scale).alias("mean_score"),
                       round_half_up(F.stddev_samp(v), scale).alias("stddev_score"))


def pivot_sum(df: DataFrame, row: str, column: str, value: str,
              values: Sequence | None = None) -> DataFrame:
    """Wide ``row`` by ``column`` matrix of summed ``value``; empty cells are null."""
    grouped = df.groupBy(row)
    pivoted = grouped.pivot(column, list(values)) if values is not None else grouped.pivot(column)
    return pivoted.agg(F.sum(value))
