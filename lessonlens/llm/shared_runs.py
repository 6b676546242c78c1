"""Runs of words that several documents share, wherever their lines break.

Every run of ``size`` words has a key, the least hash of the shorter runs in it.
Neighbouring runs mostly have one key and form a stretch, so a first scan sends
few rows to find the keys that several documents have.  A second scan sends the
runs with such keys: one row a stretch where all stretches of its key are equal,
else one row a run.  Equal rows are shared text, and those that touch are joined
to the longest passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lessonlens.llm.words import cut_words, groups, key_filter, passing, rolling, text_bytes, windows, word_hashes

KEY_WORDS = 20


def least_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each value and those after it, ``width`` in all or as many as there are."""
    least, span = values.copy(), 1
    while span < width:
        step = min(span, width - span)
        least[:-step] = np.minimum(least[:-step], least[step:])
        span += step
    return least


def _stretches(batches: Iterator[pa.RecordBatch], size: int):
    """Per group of texts: word hashes, first words of runs, their hashes, and each stretch's key, range of runs and text."""
    for batch in groups(batches):
        cut = cut_words(batch.column("text").to_pylist())
        hashes = word_hashes(cut)
        runs, at = windows(hashes, cut.first, size)
        if not len(at):
            continue
        inner = min(KEY_WORDS, size)
        short, place = windows(hashes, cut.first, inner)
        spread = np.full(len(hashes), 2 ** 64 - 1, np.uint64)
        spread[place] = short
        keys, doc = least_ahead(spread, size - inner + 1)[at], cut.doc[at]
        edges = np.flatnonzero(np.concatenate(([True], (np.diff(keys) != 0) | (np.diff(doc) != 0), [True])))
        begins, ends = edges[:-1], edges[1:]
        yield batch, cut, hashes, at, runs, keys[begins], begins, ends, doc[begins]


def shared_keys(docs: DataFrame, size: int) -> DataFrame:
    """Keys that several documents have, and whether their stretches are ``mixed``, so not all equal."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, hashes, at, _, keys, begins, ends, doc in _stretches(batches, size):
            whole = rolling(hashes, at[begins], at[ends - 1] + size)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.view(np.int64)), pa.array(whole.view(np.int64)), batch.column("doc_id").take(pa.array(doc))],
                ["key", "whole", "doc_id"])

    return (text_bytes(docs, F.col("doc_id").cast("long")).mapInArrow(scan, "key long, whole long, doc_id long")
            .groupBy("key").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"),
                                F.min("whole").alias("least"), F.max("whole").alias("most"))
            .where(F.col("first") < F.col("last")).select("key", (F.col("least") < F.col("most")).alias("mixed")))


def candidate_runs(docs: DataFrame, size: int) -> DataFrame:
    """Runs that may be shared: ``hash``, ``doc_id``, first word and its line from 0, and words."""
    keys = shared_keys(docs, size).checkpoint()
    # A key's slot alone decides how its runs are sent, so all documents send them alike.
    equal, mixed = key_filter(keys.where(~F.col("mixed"))), key_filter(keys.where("mixed"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, cut, hashes, at, runs, keys, begins, ends, doc in _stretches(batches, size):
            single = passing(keys, mixed.value)
            joint = passing(keys, equal.value) & ~single
            each = np.flatnonzero(np.repeat(single, ends - begins))
            first = np.concatenate((at[each], at[begins[joint]]))
            last = np.concatenate((at[each], at[ends[joint] - 1])) + size
            found = np.concatenate((runs[each], rolling(hashes, at[begins[joint]], at[ends[joint] - 1] + size)))
            texts = np.concatenate((np.repeat(doc, ends - begins)[each], doc[joint]))
            breaks = np.cumsum(cut.raw == 10)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.view(np.int64)), batch.column("doc_id").take(pa.array(texts)),
                 pa.array(first - cut.first[texts], pa.int32()),
                 pa.array(breaks[cut.starts[first]] - breaks[cut.text_starts[texts] - 1], pa.int32()),
                 pa.array(last - first, pa.int32())],
                ["hash", "doc_id", "first_word", "line", "words"])

    return text_bytes(docs, F.col("doc_id").cast("long")).mapInArrow(
        scan, "hash long, doc_id long, first_word int, line int, words int")


def shared_runs(docs: DataFrame, size: int) -> DataFrame:
    """Longest passages of ``size`` words or more that several documents share word for word.

    Returns ``doc_id``, ``line``, ``first_word``, ``words``, ``first_doc_id``,
    ``first_line`` and ``repeated``, which is false where no earlier place has
    the passage.  Passages with different first places may overlap.
    """
    runs = candidate_runs(docs, size)
    shared = (runs.groupBy("hash").agg(F.min(F.struct("doc_id", "first_word", "line")).alias("first"), F.max("doc_id").alias("last"))
              .where(F.col("first.doc_id") < F.col("last"))
              .select("hash", F.col("first.doc_id").alias("first_doc_id"), F.col("first.first_word").alias("origin"),
                      F.col("first.line").alias("first_line"))
              # Written out, so that Spark can split the join where very many places share one run.
              .checkpoint())
    # Text that repeats itself at once overlaps its own first place and belongs to it.
    own = (F.col("first_doc_id") == F.col("doc_id")) & (F.col("first_word") < F.col("origin") + F.col("words"))
    placed = runs.join(shared, "hash").select(
        "doc_id", "first_word", "line", (F.col("first_word") + F.col("words")).alias("end"), "first_doc_id",
        F.when(own, F.col("line")).otherwise(F.col("first_line")).alias("first_line"),
        F.when(own, 0).otherwise(F.col("first_word") - F.col("origin")).alias("shift"))
    # Words at one distance from an earlier place are one passage as long as they touch; first places must run on.
    first = (F.col("first_doc_id") == F.col("doc_id")) & (F.col("shift") == 0)
    course = Window.partitionBy("doc_id", "first_doc_id", "shift").orderBy("first_word")
    reach = F.max("end").over(course.rowsBetween(Window.unboundedPreceding, -1)) - F.when(first, size - 1).otherwise(0)
    return (placed.withColumn("fresh", F.coalesce(F.col("first_word") > reach, F.lit(True)).cast("int"))
            .withColumn("part", F.sum("fresh").over(course.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("doc_id", "first_doc_id", "shift", "part")
            .agg(F.min("line").alias("line"), F.min("first_word").alias("first_word"), F.max("end").alias("end"),
                 F.min("first_line").alias("first_line"))
            .select("doc_id", "line", "first_word", (F.col("end") - F.col("first_word")).alias("words"), "first_doc_id",
                    "first_line", (~first).alias("repeated")))
