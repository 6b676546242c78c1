"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Fingerprints within ``max_bits`` are found by equality joins: with
``max_bits // 2 + 1`` segments, two such fingerprints differ in at most one bit
of some segment, so they share one of that segment's variants with one bit
wiped out.  Equal fingerprints are joined once, which bounds a group of copies
of any size by its distinct fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lessonlens.llm.components import connected_components
from lessonlens.llm.words import text_bytes
from lessonlens.session import checkpoint_root
from lessonlens.sources.tables import table_path

BITS = 64
# Beyond this many distinct fingerprints a key also fixes a slice of the other bits.
FINE_KEYS_FROM = 1 << 24
_SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).view(np.uint64).ravel()


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """Majority of each bit over the XXH64 values (seed 42) of a text's word shingles."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    width = min(shingle_words, len(words))
    stops = ends[width - 1:] - 1
    begins = np.concatenate(([0], ends))[:len(stops)]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[i:j], 42) for i, j in zip(begins.tolist(), stops.tolist())),
                         np.uint64, len(stops))
    # A byte lane per bit; up to 255 rows can be added before a lane overflows.
    lanes = _SPREAD[hashes.astype(">u8").view(np.uint8).reshape(-1, 8)]
    counts = (np.add.reduceat(lanes, np.arange(0, len(lanes), 255), axis=0)
              .view(np.uint8).sum(axis=0, dtype=np.int64))
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``doc_id`` and ``bits``, the 64-bit SimHash of the whole text as a signed long."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [fingerprint(t.as_py(), shingle_words) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(bits, pa.int64())],
                                             ["doc_id", "bits"])

    return text_bytes(docs, F.col("doc_id").cast("long")).mapInArrow(scan, "doc_id long, bits long")


def variant_masks(max_bits: int, fine: bool = False) -> list[int]:
    """Bits that each variant keeps: a segment without one of its bits.

    ``fine`` variants also keep one of ``max_bits + 1`` slices of the remaining
    bits, of which at least one is equal in both fingerprints: more keys, but
    each of them is shared by far fewer strangers.
    """
    segments = np.array_split(np.arange(BITS), max_bits // 2 + 1)
    masks = []
    for segment in segments:
        others = np.setdiff1d(np.arange(BITS), segment)
        slices = np.array_split(others, max_bits + 1) if fine else [others[:0]]
        for wiped in segment:
            for more in slices:
                keep = sum(1 << int(i) for i in [*segment, *more] if i != wiped)
                masks.append(keep - (1 << BITS) if keep >> (BITS - 1) else keep)
    return masks


def close_pairs(prints: DataFrame, max_bits: int = 4, fine: bool = False) -> DataFrame:
    """Pairs ``a < b`` of distinct fingerprints that differ in at most ``max_bits`` bits."""
    masks = F.array(*[F.lit(m).cast("long") for m in variant_masks(max_bits, fine)])
    keyed = prints.select("bits", F.posexplode(F.transform(masks, lambda m: F.col("bits").bitwiseAND(m)))
                          .alias("variant", "part"))
    a, b = keyed.alias("a"), keyed.alias("b")
    differs = F.col("a.bits").bitwiseXOR(F.col("b.bits"))
    # A pair may share several variants; it counts at the first of them.
    first = F.array_position(F.transform(masks, lambda m: differs.bitwiseAND(m)), F.lit(0).cast("long"))
    return a.join(b, (F.col("a.variant") == F.col("b.variant")) & (F.col("a.part") == F.col("b.part"))
                  & (F.col("a.bits") < F.col("b.bits")) & (F.bit_count(differs) <= max_bits)
                  & (first == F.col("a.variant") + 1)
                  ).select(F.col("a.bits").alias("a"), F.col("b.bits").alias("b"))


def simhash_groups(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` in hex and ``component_id``.

    ``component_id`` is the smallest ``doc_id`` reachable over links between
    fingerprints.  Texts without words, null ones included, have fingerprint
    zero and are linked like any other.  A document without id gets its group's
    smallest id, or null if no member has one; repeated rows give repeated rows.
    """
    checkpoint_root(docs.sparkSession)
    prints = fingerprints(docs, shingle_words).checkpoint()
    classes = prints.groupBy("bits").agg(F.min("doc_id").alias("first_id")).checkpoint()
    fine = classes.count() > FINE_KEYS_FROM
    roots = connected_components(close_pairs(classes.select("bits"), max_bits, fine))
    rooted = (classes.join(roots.withColumnRenamed("node", "bits"), "bits", "left")
              .select("bits", "first_id", F.coalesce("root", "bits").alias("root")))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(smallest, "root").select("bits", "component_id")
    return prints.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_copies(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the smallest id.

    Documents without an id cannot be named as copies and stay.  Rows that
    repeat a kept id are dropped too.
    """
    grouped = simhash_groups(docs, shingle_words, max_bits)
    kept = (grouped.where(F.col("doc_id") == F.col("component_id"))
            .groupBy("doc_id").agg(F.count("*").alias("copies")).checkpoint())
    left = docs.join(kept.select("doc_id"), "doc_id", "left_semi")
    if not kept.where("copies > 1").isEmpty():
        left = left.dropDuplicates(["doc_id"])
    return left.unionByName(docs.where(F.col("doc_id").isNull()))


def near_duplicate_documents_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document, for four-word shingles and four bits."""
    return simhash_groups(spark.read.parquet(table_path(base_dir, "documents")))
