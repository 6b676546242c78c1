"""Sorting, top-k (global and per group), previews and first rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lessonlens.session import checkpoint_root


def sort_desc(df: DataFrame, by: str, tiebreak: Sequence[str] = ()) -> DataFrame:
    """Global sort on ``by`` descending, ties by ``tiebreak`` ascending."""
    return df.orderBy(F.col(by).desc(), *[F.col(c).asc() for c in tiebreak])


def top_k(df: DataFrame, order: Sequence[Column], k: int = 10, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered 1..k.

    ``orderBy(...).limit(k)`` plans as a take-ordered operator: each task
    keeps its own k best rows and only those reach the final merge, so no task
    sorts the whole input.  The numbering then runs over at most k rows.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank", split_by: Sequence[str] = (),
                    buckets: int = 64) -> DataFrame:
    """Keep the first ``k`` rows of every group in ``order``, numbered 1..k.

    ``order`` must be a total order (end it with a unique tiebreak) so the
    result is deterministic.  For k up to
    ``spark.sql.optimizer.windowGroupLimitThreshold`` Spark plans a partial
    group limit before the shuffle: every task forwards at most k rows per
    group, so even a group holding a third of the input reaches its final
    task as at most k rows per upstream task.

    For a larger k, ``split_by`` first cuts each group into ``buckets``
    sub-groups by a hash of those columns and keeps the top k of each; the
    final ranking then sees at most ``k * buckets`` rows per group.  This is
    exact -- every overall winner wins its sub-group.
    """
    group = list(group)
    if split_by:
        salt = F.pmod(F.xxhash64(*[F.col(c) for c in split_by]), F.lit(buckets))
        df = df.withColumn("_bucket", salt)
        first = Window.partitionBy(*group, "_bucket").orderBy(*order)
        df = (df.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= k)
              .drop("_r", "_bucket"))
    final = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(final).cast("int")).where(F.col(rank_col) <= k)


def number_rows(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Number all rows 1, 2, ... in ``order``, which must be a total order.

    Rows are dealt out by ranges of the order and numbered within each range,
    which starts after the rows of the ranges before it; no task sees them
    all.  The ranges are checkpointed, so a lost executor cannot shift them.
    """
    checkpoint_root(df.sparkSession)
    ranged = df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).checkpoint()
    before = F.sum("_rows").over(Window.orderBy("_range")) - F.col("_rows")
    starts = ranged.groupBy("_range").agg(F.count("*").alias("_rows")).select("_range", before.alias("_before"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return (ranged.join(starts, "_range")
            .select(*df.columns, (F.col("_before") + place).cast("int").alias(rank_col)))


def preview(df: DataFrame, n: int = 20, order_by: Sequence[Column] | None = None,
            number_col: str | None = None) -> DataFrame:
    """A bounded, repeatable sample of rows for display.

    Without ``order_by`` Spark returns whichever rows come first, so pass an
    order to make the preview repeatable.  ``number_col`` adds 1..n.
    """
    if not order_by:
        return df.limit(n)
    if number_col:
        return top_k(df, order_by, n, rank_col=number_col)
    return df.orderBy(*order_by).limit(n)


def first_row(df: DataFrame, fields: Sequence[Column | str],
              order_by: Sequence[Column] | None = None) -> DataFrame:
    """The first row (in ``order_by``) projected to ``fields``; no row when empty."""
    ordered = df.orderBy(*order_by) if order_by else df
    return ordered.limit(1).select(*fields)
