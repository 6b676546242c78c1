"""Batch sources: in-memory values, text lines, delimited and CSV files, SQL."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def from_values(spark: SparkSession, values: Iterable[Any],
                schema: T.StructType | str = "value double") -> DataFrame:
    """Distribute a list of scalars (or tuples) as a DataFrame."""
    rows = [v if isinstance(v, (tuple, list)) else (v,) for v in values]
    return spark.createDataFrame(rows, schema)


def from_rows(spark: SparkSession, rows: Sequence[Sequence[Any]],
              schema: T.StructType | str) -> DataFrame:
    """Build a table with declared types and nullability."""
    return spark.createDataFrame(list(rows), schema)


def read_lines(spark: SparkSession, path: str, folders: str = "") -> DataFrame:
    """One row per text line, in a column named ``value``.

    ``folders`` declares columns whose values are in the names of ``key=value`` folders.
    """
    return spark.read.schema(", ".join(filter(None, ["value string", folders]))).text(path)


def read_numbered_lines(spark: SparkSession, path: str, folders: str = "") -> DataFrame:
    """Text lines with their ``file`` and ``line_no`` in it, from 1.

    Spark reads a long file in blocks, in any order; lines follow each other by
    the start of their block and, within a block, as they were read.
    """
    lines = read_lines(spark, path, folders).select(
        "*", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_read"))
    place = F.row_number().over(Window.partitionBy("file").orderBy("_block", "_read"))
    return lines.withColumn("line_no", place).drop("_block", "_read")


def read_delimited(spark: SparkSession, path: str, schema: T.StructType | str,
                   sep: str = ",") -> DataFrame:
    """Headerless delimited file typed by position.

    Extra trailing fields are ignored, quoted fields may hold the separator and
    a malformed number becomes null instead of failing the job.
    """
    return (spark.read.schema(schema).option("sep", sep).option("header", "false")
            .option("mode", "PERMISSIVE").csv(path))


def read_csv_strings(spark: SparkSession, path: str,
                     columns: Sequence[str] | None = None) -> DataFrame:
    """CSV with a header; every column is read as text.

    With ``columns`` the schema is declared up front (no header inspection
    job); otherwise the header decides the names and all types are strings.
    """
    reader = spark.read.option("header", "true")
    if columns:
        reader = reader.schema(T.StructType([T.StructField(c, T.StringType()) for c in columns]))
    return reader.csv(path)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """CSV with a header and inferred column types (costs an extra pass)."""
    return spark.read.option("header", "true").option("inferSchema", "true").csv(path)


def read_csv_glob(spark: SparkSession, pattern: str,
                  schema: T.StructType | str | None = None) -> DataFrame:
    """Many CSV files matched by a glob, read as one table; repeats are kept."""
    reader = spark.read.option("header", "true")
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    return reader.csv(pattern)


def sql_query(spark: SparkSession, text: str, values: dict[str, Any] | None = None, **tables: DataFrame) -> DataFrame:
    """Run SQL over named tables.

    ``{name}`` stands for one of the given DataFrames and ``:name`` for one of
    the ``values``, which Spark binds as literals; they never become part of the text.
    """
    return spark.sql(text, args=values, **tables)
