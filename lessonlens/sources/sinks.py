"""Table writers: replace a table, append new rows only, set rows aside.

A replaced table is written as a new *snapshot* folder beside the earlier
ones and readers use the newest complete snapshot, so replacing a table
never deletes files: a failed run leaves the previous snapshot current, and
readers of an older snapshot are never disturbed.  Retention of old
snapshots is left to the storage's own lifecycle rules.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lessonlens.session import path_exists

SNAPSHOT_PREFIX = "snapshot-"


def new_snapshot(path: str) -> str:
    """A fresh snapshot folder under ``path``; names sort by creation time."""
    return f"{path.rstrip('/')}/{SNAPSHOT_PREFIX}{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def current_snapshot(spark: SparkSession, path: str, marker: str = "_SUCCESS") -> str | None:
    """The newest snapshot under ``path`` that contains ``marker`` (complete writes only)."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return None
    names = sorted((status.getPath().getName() for status in fs.listStatus(root)
                    if status.isDirectory() and status.getPath().getName().startswith(SNAPSHOT_PREFIX)),
                   reverse=True)
    for name in names:
        candidate = f"{path.rstrip('/')}/{name}"
        if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{candidate}/{marker}")):
            return candidate
    return None


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The current contents of a table written by :func:`write_table`."""
    snapshot = current_snapshot(spark, path)
    if snapshot is None:
        raise FileNotFoundError(f"no complete snapshot under {path}")
    return spark.read.parquet(snapshot)


def _partitioned_writer(df: DataFrame, partition_by: Sequence[str]):
    """A writer laid out by ``partition_by``.

    A rebalance on the partition columns lets adaptive execution gather each
    value's rows into few tasks (few files per folder) while still splitting a
    value that holds a large share of the rows across several tasks.
    """
    if not partition_by:
        return df.write
    return df.hint("rebalance", *partition_by).write.partitionBy(*partition_by)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return the written table.

    The rows go to a new snapshot that becomes current once complete, so a
    rerun over the same input leaves the same current table.  Reading the
    result back (instead of returning ``df``) cuts the lineage: later actions
    scan the written files.
    """
    snapshot = new_snapshot(path)
    _partitioned_writer(df, partition_by).mode("errorifexists").parquet(snapshot)
    return df.sparkSession.read.parquet(snapshot).select(*df.columns)


def append_new_rows(df: DataFrame, path: str, key: Sequence[str],
                    partition_by: Sequence[str] = (), prune_on: str | None = None,
                    existing_filter: Column | None = None) -> DataFrame:
    """Append the rows of ``df`` whose ``key`` is not yet stored at ``path``.

    Reruns and overlapping inputs therefore never create repeats; copies
    within ``df`` (equal keys) collapse to one row.  Only the key columns of
    the stored table are read.  ``prune_on`` names a partition column whose
    values in ``df`` are few (such as the dates of one micro-batch): they are
    listed first and the stored table is read only for those partitions.
    ``existing_filter`` further narrows the stored rows compared, e.g. to the
    key range of ``df``, which Parquet statistics turn into skipped row groups.
    """
    spark = df.sparkSession
    fresh = df.dropDuplicates(list(key))
    if path_exists(spark, path):
        existing = spark.read.parquet(path).select(*key)
        if prune_on:
            values = [r[0] for r in fresh.select(prune_on).distinct().collect()]
            existing = existing.where(F.col(prune_on).isin(values))
        if existing_filter is not None:
            existing = existing.where(existing_filter)
        fresh = fresh.join(existing, list(key), "left_anti")
    _partitioned_writer(fresh, partition_by).mode("append").parquet(path)
    return spark.read.parquet(path).select(*df.columns)
