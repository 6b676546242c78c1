"""Load delivered CSV files into typed tables and profile what arrived."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lessonlens.session import table_location
from lessonlens.sources.sinks import write_table
from lessonlens.sources.tables import read_csv_table

DELIVERED = ("chapter_views", "course_chapters", "course_titles", "exam_results", "subscriber_months")


def column_profile(table: DataFrame, name: str) -> DataFrame:
    """Per column: rows, nulls, distinct values and characters.

    Equal values are counted together before they are shuffled, so a value
    that fills a column costs one row per task.
    """
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                                for c in table.columns])).alias("cell")
    values = table.select(cells).groupBy("cell.column_name", "cell.value").agg(F.count("*").alias("n"))
    nulls = F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0))
    return values.groupBy("column_name").agg(
        F.sum("n").alias("rows"), nulls.alias("nulls"), F.count("value").alias("distinct_values"),
        F.coalesce(F.sum(F.length("value") * F.col("n")), F.lit(0)).alias("characters"),
    ).select(F.lit(name).alias("table_name"), "*")


def load_delivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load ``<folder>/<table>`` of every delivered table, replace the loaded tables and profile them."""
    loaded = {name: write_table(read_csv_table(spark, f"{folder}/{name}", name),
                                table_location(spark, f"loaded/{name}"))
              for name in DELIVERED}
    return reduce(DataFrame.unionByName, [column_profile(table, name) for name, table in loaded.items()])
