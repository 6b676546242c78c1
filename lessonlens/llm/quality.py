"""Document quality by kernel ridge regression on document statistics.

Random Fourier features turn a Gaussian kernel over a few statistics of the text
into a linear model.  Its normal equations are sums over documents, added up per
partition, and isotonic regression turns its outputs into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lessonlens.llm.calibration import isotonic
from lessonlens.llm.words import cut_words, groups, text_bytes, word_hashes
from lessonlens.session import checkpoint_root
from lessonlens.sources.tables import table_path

STATISTICS = 11
FEATURES = 256
# At most this many labelled documents are fitted, chosen by a hash of their id.
FITTED_DOCUMENTS = 200_000
FIT_PARTITIONS = 16

_UPPER, _LOWER, _DIGIT, _POINT, _SYMBOL, _BREAK, _SPACE, _OTHER = range(8)
_KIND = np.full(256, _SYMBOL)
_KIND[65:91], _KIND[97:123], _KIND[48:58], _KIND[128:] = _UPPER, _LOWER, _DIGIT, _OTHER
_KIND[list(b".,;:?'\"()-")], _KIND[10], _KIND[list(b" \t\x0b\x0c\r")] = _POINT, _BREAK, _SPACE


def document_statistics(texts: list[bytes | None]) -> np.ndarray:
    """One row of statistics per text; all zero for a text without words."""
    cut = cut_words(texts)
    sizes = np.diff(cut.text_starts)
    kinds = np.bincount(np.repeat(np.arange(len(texts)), sizes) * 8 + _KIND[cut.raw[1:]][:sizes.sum()],
                        minlength=8 * len(texts)).reshape(-1, 8).astype(float)
    words = np.diff(cut.first).astype(float)
    hashes, doc = word_hashes(cut), cut.doc
    order = np.lexsort((hashes, doc))
    fresh = np.ones(len(order), bool)
    fresh[1:] = (np.diff(hashes[order]) != 0) | (np.diff(doc[order]) != 0)
    distinct = np.bincount(doc[order][fresh], minlength=len(texts))
    again = np.zeros(len(hashes), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (doc[1:] == doc[:-1])
    repeats = np.bincount(doc[again], minlength=len(texts))
    short = np.bincount(doc[cut.ends - cut.starts == 1], minlength=len(texts))
    some = np.maximum(words, 1)
    letters = np.maximum(kinds[:, _UPPER] + kinds[:, _LOWER] + kinds[:, _OTHER], 1)
    marks = np.maximum(kinds.sum(axis=1) - kinds[:, _SPACE] - kinds[:, _BREAK], 1)
    stats = np.stack([np.log1p(words), marks / some, distinct / np.sqrt(some), repeats / some, short / some,
                      kinds[:, _UPPER] / letters, kinds[:, _OTHER] / letters, kinds[:, _DIGIT] / marks,
                      kinds[:, _POINT] / some, kinds[:, _SYMBOL] / some, kinds[:, _BREAK] / some], axis=1)
    return np.where(words[:, None] > 0, stats, 0.0)


@dataclass
class QualityModel:
    """A fitted scorer: standardisation, random directions, ridge weights and calibration."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    levels: tuple[np.ndarray, np.ndarray]

    def features(self, stats: np.ndarray) -> np.ndarray:
        """Random Fourier features and a constant."""
        x = np.clip((stats - self.mean) / self.scale, -8, 8)
        waves = np.cos(x @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack([waves, np.ones((len(x), 1))])

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return self.features(stats) @ self.weights

    def score(self, text: Column) -> Column:
        """Probability that a text has label 1; null and empty texts are scored too."""
        @F.arrow_udf("double")
        def scores(texts: pa.Array) -> pa.Array:
            parts = [np.interp(self.raw(document_statistics(g.column("text").to_pylist())), *self.levels)
                     for g in groups([pa.RecordBatch.from_arrays([texts], ["text"])])]
            return pa.array(np.concatenate(parts) if parts else np.zeros(0))

        return scores(text.cast("string").cast("binary"))


def _partition_sums(table: DataFrame, add) -> np.ndarray:
    """Add up one array per partition; the fit keeps their number and size fixed."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            stats = batch.column("stats").flatten().to_numpy().reshape(-1, STATISTICS)
            total = total + add(stats, batch.column("label").to_numpy())
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["sums"])

    rows = table.mapInArrow(scan, "sums binary").collect()
    return sum(np.frombuffer(r["sums"]) for r in rows) if rows else np.zeros(0)


def fit_quality(docs: DataFrame, labels: DataFrame, ridge: float = 1e-3, width: float = 4.0,
                seed: int = 7) -> QualityModel:
    """Fit on the documents that ``labels`` (``doc_id``, ``quality`` 0 or 1) names.

    Null labels are left out, and a repeated label row counts again.  At most
    ``FITTED_DOCUMENTS`` labels are used.  Without any, every score is 0.5.
    """
    checkpoint_root(docs.sparkSession)
    sample = (labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
              .select("doc_id", F.col("quality").cast("double").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(FITTED_DOCUMENTS))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches):
            stats = document_statistics(group.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [group.column("label"), pa.FixedSizeListArray.from_arrays(stats.ravel(), STATISTICS).cast(pa.list_(pa.float64()))],
                ["label", "stats"])

    # The sample's bound makes it safe to broadcast, so no text is shuffled.
    table = (text_bytes(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"), "label")
             .mapInArrow(scan, "label double, stats array<double>").coalesce(FIT_PARTITIONS).checkpoint())
    moments = _partition_sums(table, lambda x, y: np.concatenate([[len(x)], x.sum(axis=0), (x * x).sum(axis=0)]))
    rng = np.random.default_rng(seed)
    model = QualityModel(np.zeros(STATISTICS), np.ones(STATISTICS), rng.normal(0, 1 / width, (STATISTICS, FEATURES)),
                         rng.uniform(0, 2 * np.pi, FEATURES), np.zeros(FEATURES + 1), (np.array([0.5]), np.array([0.5])))
    if not len(moments):
        return model
    count, first, second = moments[0], moments[1:1 + STATISTICS], moments[1 + STATISTICS:]
    model.mean = first / count
    model.scale = np.sqrt(np.maximum(second / count - model.mean ** 2, 1e-6))

    def equations(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        z = model.features(x)
        return np.hstack([z.T @ z, (z.T @ y)[:, None]])

    sums = _partition_sums(table, equations).reshape(FEATURES + 1, FEATURES + 2)
    model.weights = np.linalg.solve(sums[:, :-1] + ridge * count * np.eye(FEATURES + 1) / FEATURES, sums[:, -1])

    @F.arrow_udf("double")
    def raw(stats: pa.Array) -> pa.Array:
        return pa.array(model.raw(stats.flatten().to_numpy().reshape(-1, STATISTICS)))

    model.levels = isotonic(table.select(raw("stats").alias("raw"), "label"))
    return model


def keep_good_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents whose quality score reaches the threshold."""
    return docs.where(fit_quality(docs, labels).score(F.col("text")) >= threshold)


def document_quality_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document; labels whose id hashes to 1 modulo 3 are held out of the fit."""
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 3 == 1
    model = fit_quality(docs, spark.read.parquet(table_path(base_dir, "labels")).where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
