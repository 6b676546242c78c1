"""Frequency-ordered category indexes, in the order MLlib's indexer assigns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def frequency_index(df: DataFrame, cols: Sequence[str], count_name: str = "rows") -> DataFrame:
    """Index each non-null value of each column: 0 for the most frequent.

    Values are compared as text, so ties break by the text in code-point order
    ('10' before '9') -- the same order ``StringIndexer(stringOrderType=
    "frequencyDesc")`` uses, which keeps these legends in step with fitted
    models.  Counting is a partial aggregate per (column, value); only the
    distinct values of a column meet in the final numbering.
    """
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in cols])).alias("cell")).select("cell.*").where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias(count_name))
    order = Window.partitionBy("column_name").orderBy(F.col(count_name).desc(), F.col("value"))
    return counts.withColumn("category_index", (F.row_number().over(order) - 1).cast("int"))
