"""Whiten vectors: centre them, turn them onto their main components and give each unit variance.

The covariance comes from exact integer cross-products.  Each dimension is
shifted to start at zero and cut into bit planes; a plane packs one bit of 64
rows into a word.  Two planes' product is the number of ones in their
conjunction, weighted by both bits, so no rounding enters before the last
division, however far the values lie from zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lessonlens.sources.tables import table_path

SCALE = 64
OFFSET = 1_000_000
# Scaled components stop here, so that sums of their products fit a 38-digit decimal.
LARGEST = 2 ** 47
BLOCK = 65_536


def whole_components(vectors: DataFrame, scale: int = SCALE, offset: int = OFFSET) -> DataFrame:
    """``vec_id`` and ``x``, the components as ``floor(scale * c) + offset``.

    Vectors that are null, or hold null or non-finite components, are left out;
    repeated rows and rows without an id stay.  Shorter vectors are filled with
    components of 0 up to the longest one's width.  Other columns are not read.
    """
    sound = F.forall("embedding", lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False)))
    rows = vectors.where(F.col("embedding").isNotNull() & sound).select(F.col("vec_id").cast("long"), "embedding")
    width = rows.agg(F.max(F.size("embedding"))).first()[0] or 0
    scaled = F.transform("embedding", lambda c: F.greatest(F.lit(-LARGEST), F.least(
        F.lit(LARGEST), F.floor(c.cast("double") * scale))) + offset)
    missing = F.array_repeat(F.lit(offset).cast("long"), width - F.size("embedding"))
    return rows.select("vec_id", F.concat(scaled, missing).alias("x"))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, width)


def cross_products(rows: np.ndarray) -> np.ndarray:
    """The exact sums of products of every two columns of an integer matrix, as Python integers."""
    low = rows.min(axis=0)
    shifted = rows - low
    bits = np.maximum(1, [int(top).bit_length() for top in shifted.max(axis=0)])
    first = np.concatenate([[0], np.cumsum(bits)[:-1]])
    planes = np.zeros((bits.sum(), -(-len(rows) // 64) * 8), np.uint8)
    for bit in range(bits.max()):
        columns = np.flatnonzero(bits > bit)
        packed = np.packbits((shifted[:, columns] >> bit & 1).astype(np.uint8), axis=0)
        planes[first[columns] + bit, :len(packed)] = packed.T
    words = planes.view(np.uint64)
    ones = np.zeros((len(words), len(words)), np.int64)
    for i, word in enumerate(words):
        ones[i, i:] = np.bitwise_count(word & words[i:]).sum(axis=1, dtype=np.int64)
    ones = np.maximum(ones, ones.T)
    place = np.concatenate([np.arange(n) for n in bits])
    exact = np.int64 if 2 * place.max() + len(rows).bit_length() + 8 < 63 else object
    weight = np.array([1 << int(p) for p in place], exact)
    products = ones.astype(exact) * np.outer(weight, weight)
    products = np.add.reduceat(np.add.reduceat(products, first, axis=0), first, axis=1).astype(object)
    sums = np.array([int(s) for s in rows.sum(axis=0)], object)
    low = low.astype(object)
    # Undo the shift: with y = x - low, sum(x x') = sum(y y') + low sum(x') + sum(x) low' - n low low'.
    return products + np.outer(low, sums) + np.outer(sums, low) - len(rows) * np.outer(low, low)


def _moments(width: int, offset: int):
    """Sum the cross-products of one partition; a column of ones adds the sums and the row count."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width + 1), object)
        for rows in _blocks(batches, width):
            total += cross_products(np.column_stack([rows - offset, np.ones(len(rows), np.int64)]))
        i, j = np.triu_indices(width + 1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(list(total[i, j]), pa.decimal128(38, 0))],
            ["i", "j", "product"])

    return add_up


def _blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[np.ndarray]:
    """The vectors of a partition in matrices of about ``BLOCK`` rows."""
    held, size = [], 0
    for batch in batches:
        held.append(_matrix(batch.column("x"), width))
        size += len(batch)
        if size >= BLOCK:
            yield np.concatenate(held)
            held, size = [], 0
    if size:
        yield np.concatenate(held)


@dataclass
class Whitening:
    """Fitted on ``n`` vectors: their exact ``sums``, the components and what each explains."""

    n: int
    sums: list[int]
    axes: np.ndarray
    variances: np.ndarray
    explained: list[float]
    identity_error: float = 0.0

    def centred(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows less their mean, and the exact ``n * x - sum`` modulo 2**64."""
        near = np.array([s // self.n for s in self.sums], np.int64)
        rest = [s - self.n * int(m) for s, m in zip(self.sums, near)]
        whole = rows - near
        return whole - np.array([r / self.n for r in rest]), whole * np.int64(self.n) - np.array(rest, np.int64)

    def project(self, centred: np.ndarray) -> np.ndarray:
        """Whitened values; a component without variance gives 0."""
        sizes = np.sqrt(self.variances)
        return np.divide(centred @ self.axes, sizes, out=np.zeros((len(centred), len(sizes))), where=sizes > 0)


def fit_whitening(points: DataFrame, components: int = 16, offset: int = OFFSET) -> Whitening | None:
    """Components of the distinct vectors ``x`` of ``points``, largest variance first; None without vectors.

    The driver receives one number per pair of dimensions, however many rows there are.
    ``identity_error`` is measured on the whitened vectors themselves.
    """
    width = (points.select(F.size("x")).first() or [0])[0]
    if not width:
        return None
    fitted_on = points.select("x").distinct()
    sums = (fitted_on.mapInArrow(_moments(width, offset), "i int, j int, product decimal(38,0)")
            .groupBy("i", "j").agg(F.sum("product")).collect())
    product = np.zeros((width + 1, width + 1), object)
    for i, j, value in sums:
        product[i, j] = product[j, i] = int(value)
    n = product[width, width]
    scatter = n * product[:width, :width] - np.outer(product[:width, width], product[:width, width])
    covariance = np.array([[value / n ** 2 for value in row] for row in scatter])
    variances, axes = np.linalg.eigh(covariance)
    variances, axes = variances[::-1], axes[:, ::-1]
    # What rounding leaves of a variance of zero is no component.
    variances = np.where(variances > width * np.finfo(float).eps * max(variances[0], 0), variances, 0.0)
    trace = sum(int(scatter[i, i]) for i in range(width)) / n ** 2
    fitted = Whitening(n, [int(s) + n * offset for s in product[:width, width]], axes[:, :components],
                       variances[:components],
                       [float(v) / trace if trace else 0.0 for v in variances[:components]])
    fitted.identity_error = _identity_error(fitted_on, fitted, width)
    return fitted


def _identity_error(points: DataFrame, fitted: Whitening, width: int) -> float:
    """The largest entry by which the covariance of the whitened vectors differs from the identity."""
    live = np.flatnonzero(fitted.variances > 0)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(live) + 1, len(live) + 1))
        for rows in _blocks(batches, width):
            white = np.column_stack([fitted.project(fitted.centred(rows)[0])[:, live], np.ones(len(rows))])
            total += white.T @ white
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["at", "total"])

    if not len(live):
        return 0.0
    sums = points.mapInArrow(add_up, "at long, total double").groupBy("at").agg(F.sum("total")).collect()
    total = np.array([value for _, value in sorted(sums)]).reshape(len(live) + 1, -1) / fitted.n
    mean = total[:-1, -1]
    return float(np.abs(total[:-1, :-1] - np.outer(mean, mean) - np.eye(len(live))).max())


def whitened_vectors(points: DataFrame, fitted: Whitening | None) -> DataFrame:
    """One row per vector and component: its whitened value, beside what describes the fit.

    ``deviation`` is the vector's exact squared distance from the mean, times ``n`` squared; null where
    that does not fit 64 bits.  Without a fit there are no rows.
    """
    schema = "vec_id long, deviation long, whitened array<double>"
    if fitted is None:
        fitted = Whitening(0, [], np.zeros((0, 0)), np.zeros(0), [])
        white = points.sparkSession.createDataFrame([], schema)
    else:
        white = points.select("vec_id", "x").mapInArrow(_whitener(fitted), schema)
    explained = F.array(*[F.lit(share) for share in fitted.explained]).cast("array<double>")
    return (white.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"),
                    "deviation", "whitened", F.get(explained, F.col("at")).alias("explained"),
                    F.lit(fitted.identity_error).alias("identity_error")))


def _whitener(fitted: Whitening):
    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            centred, exact = fitted.centred(_matrix(batch.column("x"), len(fitted.sums)))
            # Wrapped sums are exact where the true one fits.
            fits = (centred ** 2).sum(axis=1) * float(fitted.n) ** 2 < 2.0 ** 63 * (1 - 1e-9)
            white = fitted.project(centred)
            starts = np.arange(len(white) + 1, dtype=np.int32) * white.shape[1]
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array((exact * exact).sum(axis=1), mask=~fits),
                 pa.ListArray.from_arrays(pa.array(starts), pa.array(white.ravel()))],
                ["vec_id", "deviation", "whitened"])

    return whiten


def whitened_vectors_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding on the first 16 whitened components."""
    points = whole_components(spark.read.parquet(table_path(base_dir, "embeddings")))
    return whitened_vectors(points, fit_whitening(points))
