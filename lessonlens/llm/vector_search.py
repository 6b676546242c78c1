"""Exact top-k inner-product search over vectors in order of length.

Vectors are rotated so that their first coordinates carry most of their length.
A candidate's score is at most its inner product over those coordinates plus the
product of both remainders' lengths (Cauchy-Schwarz); only candidates whose
bound reaches the best k found so far are scored in full.  Candidates run from
long to short, so once a query cannot gain from the longest vector left, it is
done.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lessonlens.sources.tables import table_path

# How many of the longest vectors give queries their first scores to beat.
HEAD_VECTORS = 4096
# Rows of a packed block, vectors of a range, and pairs scored at once: what a task holds at a time.
CHUNK = 1024
RANGE_VECTORS = 1 << 18
PAIRS = 1 << 16
# Small tables are cut into this many ranges, so that all cores have work.
LEAST_RANGES = 32
LOWEST = np.iinfo(np.int64).min
_BLOCK = "block long, reach double, query_ids binary, query_rows binary, least binary"
_CHUNK = "of_range int, longest double, ids binary, rows binary"
_RESULT = "query_id long, vec_id long, score long"


def whole_vectors(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """``vec_id`` and ``v``, the components as ``floor(scale * x)``, with the vector's length.

    Vectors that are null, or hold null or non-finite components, and rows
    without an id are left out.  Repeated rows count once.
    """
    x = F.transform("embedding", lambda c: c.cast("double"))
    sound = F.forall(x, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False)))
    v = F.transform(x, lambda c: F.floor(c * scale).cast("long"))
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, c: s + c.cast("double") * c.cast("double")))
    return (vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & sound)
            .select(F.col("vec_id").cast("long"), v.alias("v")).distinct().withColumn("length", length))


def _arrow_schema(columns: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in columns.split(", "))])


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Rows of equal width; shorter vectors are filled with zeros, which add nothing to a score."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return out


def _best(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k best rows per query: highest score, then smallest id."""
    order = np.lexsort((ids, -scores, query))
    rank = np.arange(len(order)) - np.searchsorted(query[order], query[order])
    return order[rank < k]


def top_k_products(vectors: DataFrame, queries: DataFrame, k: int = 10, leading: int = 16) -> DataFrame:
    """For each query row its ``k`` highest inner products with all other vectors.

    Both tables come from :func:`whole_vectors`.  Returns ``query_id``, ``rank``
    from 1, ``vec_id`` and ``score``; ties go to the smaller id, and a query has
    fewer rows if there are fewer vectors.

    Vectors are cut into ranges of length, and blocks of queries are joined to
    every range that is long enough to hold one of their results.  The longest
    vectors of all tell each query beforehand which score it has to beat.
    """
    spark = vectors.sparkSession
    total, width = vectors.agg(F.count("*"), F.coalesce(F.max(F.size("v")), F.lit(1))).first()
    head = vectors.orderBy(F.desc("length"), "vec_id").limit(HEAD_VECTORS).toArrow()
    head_ids, head_rows = head["vec_id"].to_numpy(), _matrix(head["v"].combine_chunks(), width)
    # Any rotation gives exact results; one fitted to the longest vectors prunes well.
    rotation = np.linalg.svd(head_rows.astype(float).T @ head_rows if len(head_rows) else np.eye(width))[0]
    shared = spark.sparkContext.broadcast((head_ids, head_rows))
    ranges = max(LEAST_RANGES, -(-total // RANGE_VECTORS))
    blocks = (queries.select("vec_id", "v", "length").mapInArrow(_query_blocks(shared, width, k), _BLOCK)
              .withColumn("range", F.explode(F.sequence(F.lit(0), F.lit(ranges - 1)))))
    chunks = (vectors.select("vec_id", "v", "length").repartitionByRange(ranges, F.desc("length"), "vec_id")
              .sortWithinPartitions(F.desc("length"), "vec_id").mapInArrow(_vector_chunks(width), _CHUNK))
    found = (blocks.join(chunks, (blocks["range"] == chunks["of_range"]) & (F.col("longest") >= F.col("reach")))
             .select("block", "query_ids", "query_rows", "least", "longest", "ids", "rows")
             .mapInArrow(_searcher(rotation, width, k, min(leading, width)), _RESULT))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _query_blocks(shared, width: int, k: int):
    """Pack queries, each with its k-th best score among the longest vectors.

    ``reach`` is the length below which no vector can be a result of the block.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head_ids, head_rows = shared.value
        for batch in batches:
            for at in range(0, len(batch), CHUNK):
                part = batch.slice(at, CHUNK)
                ids, rows = part.column("vec_id").to_numpy(), _matrix(part.column("v"), width)
                least = np.full(len(ids), LOWEST)
                if len(head_ids) >= k:
                    scores = rows @ head_rows.T
                    scores[ids[:, None] == head_ids] = LOWEST
                    least = np.partition(scores, -k, axis=1)[:, -k]
                lengths = part.column("length").to_numpy()
                # Rounding of floating-point lengths must not lose an exact tie.
                reach = ((least - 1e-6) / np.maximum(lengths, 1e-9)).min() * (1 - 1e-9) if (least > 0).all() else 0.0
                yield pa.RecordBatch.from_pylist([{
                    "block": int(ids[0]), "reach": float(reach), "query_ids": ids.tobytes(),
                    "query_rows": rows.tobytes(), "least": least.tobytes()}], _arrow_schema(_BLOCK))

    return pack


def _vector_chunks(width: int):
    """Pack the vectors of one range of length, longest first."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = TaskContext.get().partitionId()
        for batch in batches:
            for at in range(0, len(batch), CHUNK):
                part = batch.slice(at, CHUNK)
                yield pa.RecordBatch.from_pylist([{
                    "of_range": own, "longest": part.column("length")[0].as_py(),
                    "ids": part.column("vec_id").to_numpy().tobytes(),
                    "rows": _matrix(part.column("v"), width).tobytes()}], _arrow_schema(_CHUNK))

    return pack


def _searcher(rotation: np.ndarray, width: int, k: int, leading: int):
    """Score blocks of queries with the chunks of vectors joined to them, longest chunks first."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = batch.sort_by([("block", "ascending"), ("longest", "descending")]).to_pylist()
            for _, block in groupby(pairs, itemgetter("block", "query_ids")):
                yield best_of(list(block))

    def best_of(pairs: list[dict]) -> pa.RecordBatch:
        ids, least = (np.frombuffer(pairs[0][c], np.int64) for c in ("query_ids", "least"))
        rows, least = np.frombuffer(pairs[0]["query_rows"], np.int64).reshape(-1, width), least.copy()
        turned = rows @ rotation
        rest = np.linalg.norm(turned[:, leading:], axis=1)
        lengths = np.linalg.norm(turned, axis=1)
        kept = [np.zeros(0, np.int64) for _ in range(3)]
        for pair in pairs:
            # Rounding of floating-point bounds must not lose an exact tie.
            slack = 1e-9 * lengths * pair["longest"] + 1e-6
            live = np.flatnonzero(lengths * pair["longest"] + slack >= least)
            if not len(live):
                break
            vec_ids = np.frombuffer(pair["ids"], np.int64)
            whole = np.frombuffer(pair["rows"], np.int64).reshape(-1, width)
            others = whole @ rotation
            bound = (turned[live, :leading] @ others[:, :leading].T
                     + np.outer(rest[live], np.linalg.norm(others[:, leading:], axis=1)))
            q, c = np.nonzero(bound + slack[live, None] >= least[live, None])
            q = live[q]
            q, c = q[(own := ids[q] != vec_ids[c])], c[own]
            score = np.concatenate([np.einsum("ij,ij->i", rows[q[i:i + PAIRS]], whole[c[i:i + PAIRS]])
                                    for i in range(0, len(q) + 1, PAIRS)])
            kept = [np.concatenate(x) for x in zip(kept, (q, vec_ids[c], score))]
            best = _best(*kept, k)
            kept = [x[best] for x in kept]
            full = np.flatnonzero(np.bincount(kept[0], minlength=len(ids)) == k)
            last = np.searchsorted(kept[0], full, "right") - 1
            least[full] = np.maximum(least[full], kept[2][last])
        return pa.RecordBatch.from_arrays([pa.array(ids[kept[0]]), pa.array(kept[1]), pa.array(kept[2])],
                                          ["query_id", "vec_id", "score"])

    return search


def similar_vectors_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten best inner products of every vector whose id is divisible by 100."""
    vectors = whole_vectors(spark.read.parquet(table_path(base_dir, "embeddings")))
    return top_k_products(vectors, vectors.where(F.col("vec_id") % 100 == 0))
