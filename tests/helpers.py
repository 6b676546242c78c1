"""Shared test helpers: data locations and comparison with DuckDB."""

from __future__ import annotations

import datetime
import math
import os
from collections.abc import Sequence

import duckdb
import pandas as pd

TABLES = ("course_chapters", "course_titles", "chapter_views", "subtitle_lines", "stop_words",
          "log_lines", "view_records", "subscriber_months", "free_trials", "house_sales",
          "exam_results", "gym_competitors", "chapter_positions", "recommendation_requests", "partner_usage")


def data_dir(scale: str) -> str:
    """Folder of one scale (``sf0.001``, ``sf0.01``, ``sf0.1``) or ``odd``."""
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every platform table registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if hasattr(v, "tolist"):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, datetime.date):
        return datetime.datetime(v.year, v.month, v.day)
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    pdf = pdf.astype(object).where(pd.notnull(pdf), None)
    return [tuple(_norm(v) for v in row) for row in pdf.itertuples(index=False, name=None)]


def assert_same_rows(spark_df, expected: pd.DataFrame, columns: Sequence[str] | None = None,
                     ordered: bool = False) -> None:
    """Rows of a Spark DataFrame equal DuckDB's, as multisets unless ``ordered``."""
    columns = list(columns or spark_df.columns)
    got = rows_of(spark_df.select(*columns).toPandas())
    want = rows_of(expected[columns])
    if not ordered:
        got, want = sorted(got, key=_sort_key), sorted(want, key=_sort_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert _close(g, w), f"row {g} != expected {w}"


def _sort_key(row: tuple) -> tuple:
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b
