"""Running streams to their sinks, with checkpoints that survive restarts.

Aggregations in update mode go to a *change log*: every micro-batch writes
the groups it changed into its own folder.  A batch replayed after a failure
is skipped when an earlier attempt completed; otherwise the new attempt writes
beside the unfinished one, which readers ignore.  The current value of each
group is its row from the latest batch that changed it.  Every so many batches
the log is compacted: the current values of all groups are written once, and
readers start from there, so reading does not slow down as a stream grows old.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lessonlens.session import path_exists
from lessonlens.sources.sinks import write_table

# Batches after which a change log is compacted.
COMPACT_EVERY = 50


def run(writer: DataStreamWriter, checkpoint: str, until_done: bool = True,
        processing_time: str | None = None) -> StreamingQuery:
    """Start a stream with its checkpoint.

    ``until_done`` processes everything available now (in as many
    micro-batches as the source limits allow) and returns after the stream
    stops; otherwise the stream keeps running, every ``processing_time`` if
    given or as fast as input arrives.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if until_done:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        error = query.exception()
        if error is not None:
            raise RuntimeError(f"stream failed: {error}")
        return query
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def change_log_writer(changes: DataFrame, log_path: str, key: Sequence[str]) -> DataStreamWriter:
    """Update-mode writer that appends each batch's changed groups to a change log."""
    return changes.writeStream.outputMode("update").foreachBatch(
        lambda batch, batch_id: append_changes(batch, batch_id, log_path, key))


def append_changes(batch: DataFrame, batch_id: int, log_path: str, key: Sequence[str]) -> DataFrame:
    """Write the groups that a micro-batch changed, compact the log when due, and return the written rows."""
    spark = batch.sparkSession
    folder = f"{log_path}/batches/{batch_id}"
    if _finished(spark, folder) is None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.parquet(f"{folder}/{uuid.uuid4().hex[:12]}")
    compacted = f"{log_path}/compacted/{batch_id}"
    if (batch_id + 1) % COMPACT_EVERY == 0 and _finished(spark, compacted) is None:
        # In key order, so that readers of a range of keys skip most of the files.
        (latest_values(spark, log_path, key, batch.columns).withColumn("batch_id", F.lit(batch_id).cast("long"))
         .repartitionByRange(*key).sortWithinPartitions(*key).write.parquet(f"{compacted}/{uuid.uuid4().hex[:12]}"))
    return spark.read.parquet(_finished(spark, folder)).select(*batch.columns)


def _children(spark: SparkSession, folder: str) -> list[str]:
    """Names in ``folder``; none if it does not exist."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().getName() for status in fs.listStatus(root)] if fs.exists(root) else []


def _finished(spark: SparkSession, folder: str) -> str | None:
    """An attempt under ``folder`` that was written to its end."""
    return next((f"{folder}/{name}" for name in _children(spark, folder)
                 if path_exists(spark, f"{folder}/{name}/_SUCCESS")), None)


def _current_files(spark: SparkSession, log_path: str) -> list[str]:
    """The newest compacted values and the batches after them."""
    paths, start = [], -1
    for number in sorted(map(int, _children(spark, f"{log_path}/compacted")), reverse=True):
        if (path := _finished(spark, f"{log_path}/compacted/{number}")) is not None:
            paths, start = [path], number
            break
    later = [n for n in map(int, _children(spark, f"{log_path}/batches")) if n > start]
    return paths + [path for n in sorted(later) if (path := _finished(spark, f"{log_path}/batches/{n}"))]


def latest_values(spark: SparkSession, log_path: str, key: Sequence[str],
                  columns: Sequence[str], only: Column | None = None) -> DataFrame:
    """Each group's row from the latest batch that changed it; ``only`` narrows the groups by their key.

    One ``max_by`` on the batch id per value column, with partial aggregation
    before the shuffle, rather than a sort of the whole log.  A group appears
    once per batch, so every column takes its value from the same row; and
    with fixed-width values (counts, sums, window ends) the buffers are fixed
    width too, so the step stays a hash aggregate.
    """
    log = spark.read.parquet(*_current_files(spark, log_path))
    values = [c for c in columns if c not in key]
    latest = (log if only is None else log.where(only)).groupBy(*key).agg(
        *[F.max_by(c, "batch_id").alias(c) for c in values])
    return latest.select(*columns)


def table_writer(result: DataFrame, path: str) -> DataStreamWriter:
    """Complete-mode writer that replaces the table at ``path`` by the whole result after each micro-batch.

    Readers (:func:`~lessonlens.sources.sinks.read_current`) see one batch's result or the next, never a mixture.
    """
    return result.writeStream.outputMode("complete").foreachBatch(lambda batch, batch_id: _replace_table(batch, path))


def _replace_table(batch: DataFrame, path: str) -> None:
    write_table(batch, path)


def batch_writer(stream: DataFrame, handle: Callable[[DataFrame, int], None]) -> DataStreamWriter:
    """Append-mode writer handing each micro-batch to ``handle``."""
    return stream.writeStream.outputMode("append").foreachBatch(handle)


def stream_sink(stream: DataFrame, format: str = "console", mode: str = "update",
                num_rows: int = 20, truncate: bool = False, path: str | None = None,
                query_name: str | None = None) -> DataStreamWriter:
    """A writer emitting each micro-batch's result to ``format``.

    ``mode`` is ``append`` (new final rows only), ``update`` (changed groups)
    or ``complete`` (the whole result each time).  ``console`` prints
    ``num_rows`` rows; ``memory`` keeps the result in a table named
    ``query_name``; file formats need ``path``.  Pass the writer to
    :func:`run` to add the checkpoint and trigger.
    """
    writer = stream.writeStream.format(format).outputMode(mode)
    if format == "console":
        writer = writer.option("numRows", num_rows).option("truncate", str(truncate).lower())
    if path:
        writer = writer.option("path", path)
    if query_name:
        writer = writer.queryName(query_name)
    return writer
