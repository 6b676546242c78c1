"""Functions that SQL can call by name, and the Python escape hatch for arbitrary row logic.

An expression registered by name is inlined into the plan, so it runs in
generated code like a built-in.  The others are for logic that cannot be
written as a ``Column``; they use pandas UDFs, which exchange Arrow batches
with the JVM instead of pickling one row at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def register_expression(spark: SparkSession, name: str, parameters: str, returns: str, expression: str) -> None:
    """Register an SQL expression over ``parameters`` (``a STRING, b INT``) as a function of this session."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({parameters}) RETURNS {returns} RETURN {expression}")


def register_scalar(spark: SparkSession, name: str, fn: Callable[[pd.Series], pd.Series],
                    return_type: T.DataType | str):
    """Register a vectorised scalar function so SQL and ``call_function`` can use it."""
    udf = F.pandas_udf(fn, return_type)
    return spark.udf.register(name, udf)


def filter_rows(df: DataFrame, fn: Callable[[pd.DataFrame], pd.Series],
                cols: Sequence[str]) -> DataFrame:
    """Keep rows for which ``fn`` (over a pandas frame of ``cols``) is true.

    Only ``cols`` are shipped to Python.  The predicate is opaque to the
    optimizer, so it cannot be pushed into the scan.
    """
    @F.pandas_udf(T.BooleanType())
    def _keep(batch: pd.DataFrame) -> pd.Series:
        return fn(batch).fillna(False).astype(bool)

    return df.where(_keep(F.struct(*cols)))
