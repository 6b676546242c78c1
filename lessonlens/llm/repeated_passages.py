"""Long passages that several documents share: similar paragraphs, and equal runs of words anywhere.

Runs of words are found whatever lines they stand on, see
:mod:`lessonlens.llm.shared_runs`; paragraphs that differ in some words are
found by MinHash banding.  A paragraph is a line of at least ``min_words`` words.  Equal paragraphs are one
text; texts that collide in a band are compared by their exact Jaccard
similarity, and components of similar texts form a group.  Texts of a band are
first compared with the most frequent of them only, which joins a large group of
copies by as many comparisons as it has members.  Only texts that are still
apart after that are compared with each other, within the join that finds them,
so that no pairs but links leave it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lessonlens.llm.components import connected_components
from lessonlens.llm.shared_runs import shared_runs
from lessonlens.llm.words import (cut_words, free_name, groups, key_filter, mixed, passing, rolling, text_bytes, windows,
                                  word_hashes)
from lessonlens.session import checkpoint_root
from lessonlens.sources.tables import table_path

SHINGLE_WORDS = 5
BAND_ROWS = 3
SKETCH_BITS = 512


def band_count(similarity: float, recall: float = 0.999) -> int:
    """Bands of three smallest values in which texts of this similarity collide with probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity ** BAND_ROWS)) if similarity < 1 else 1


def most_differing(similarity: float) -> int:
    """Most sketch bits in which texts of this similarity differ, but for one pair in a thousand million."""
    share = (1 - similarity) / 2
    return math.ceil(SKETCH_BITS * share + 6 * math.sqrt(SKETCH_BITS * share * (1 - share)))


def smallest(shingles: np.ndarray, begins: np.ndarray, ends: np.ndarray, functions: int) -> Iterator[np.ndarray]:
    """For each of so many hash functions, its smallest value in every range of shingles."""
    # Bounds alternate between a range's begin and its end; the odd stretches are not used.
    bounds = np.stack([begins, ends], axis=1).ravel()
    padded = np.append(shingles, np.uint64(2 ** 64 - 1))
    for factor in mixed(np.arange(1, functions + 1, dtype=np.uint64)) | np.uint64(1):
        yield np.minimum.reduceat(mixed(padded * factor), bounds)[::2]


def long_lists(rows: np.ndarray) -> pa.Array:
    """Rows of 64-bit values as an Arrow list column."""
    return pa.ListArray.from_arrays(pa.array(np.arange(0, rows.size + 1, rows.shape[1]), pa.int32()),
                                    pa.array(rows.view(np.int64).ravel()))


def _paragraphs(batches: Iterator[pa.RecordBatch], min_words: int):
    """Per group of texts: shingle hashes, each paragraph's first shingle, and what identifies it."""
    for batch in groups(batches):
        cut = cut_words(batch.column("text").to_pylist())
        hashes = word_hashes(cut)
        breaks = np.concatenate(([0], np.cumsum(cut.raw == 10)))
        line = breaks[cut.starts]
        first = np.flatnonzero(np.diff(line, prepend=-1, append=-1))
        if not len(hashes):
            continue
        long = np.diff(first) >= min_words
        keys = rolling(hashes, first[:-1][long], first[1:][long])
        shingles, at = windows(hashes, first, SHINGLE_WORDS)
        begins = np.searchsorted(at, first)
        doc = np.searchsorted(cut.first, first[:-1][long], "right") - 1
        yield (batch, shingles, begins[:-1][long], begins[1:][long], keys, doc,
               line[first[:-1][long]] - breaks[cut.text_starts[doc]], np.diff(first)[long],
               first[:-1][long] - cut.first[doc])


def paragraphs(docs: DataFrame, bands: int, min_words: int) -> DataFrame:
    """Every long paragraph: document, line number and first word from 0, words, text key and band hashes."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, shingles, begins, ends, keys, doc, line, words, first_word in _paragraphs(batches, min_words):
            if len(keys):
                band = np.zeros((len(keys), bands), np.uint64)
                for i, least in enumerate(smallest(shingles, begins, ends, bands * BAND_ROWS)):
                    band[:, i // BAND_ROWS] = mixed(band[:, i // BAND_ROWS] * np.uint64(31) + least + np.uint64(i))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(doc)), pa.array(line, pa.int32()), pa.array(first_word, pa.int32()),
                     pa.array(words, pa.int32()), pa.array(keys.view(np.int64)), long_lists(band)],
                    ["doc_id", "line", "first_word", "words", "key", "bands"])

    return text_bytes(docs, F.col("doc_id").cast("long")).mapInArrow(
        scan, "doc_id long, line int, first_word int, words int, key long, bands array<long>")


def shingle_sets(docs: DataFrame, keys: DataFrame, min_words: int) -> DataFrame:
    """The distinct shingles of the paragraphs whose key is in ``keys``, once per key."""
    mask = key_filter(keys)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for _, shingles, begins, ends, found, *_ in _paragraphs(batches, min_words):
            at = [i for i in np.flatnonzero(passing(found, mask.value)) if int(found[i]) not in seen]
            seen.update(int(found[i]) for i in at)
            sets = [np.unique(shingles[begins[i]:ends[i]]).view(np.int64) for i in at]
            yield pa.RecordBatch.from_arrays(
                [pa.array(found[at].view(np.int64) if at else [], pa.int64()), pa.array(sets, pa.list_(pa.int64()))],
                ["key", "shingles"])

    return text_bytes(docs).mapInArrow(scan, "key long, shingles array<long>").join(keys.distinct(), "key", "left_semi")


def sketched(sets: DataFrame) -> DataFrame:
    """Shingle sets with a ``sketch``: the last bit of the smallest value of each of 512 hash functions.

    Two sketches differ in half the share by which their sets' similarity falls short of 1.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("shingles").value_lengths().to_numpy(zero_copy_only=False)
            ends = np.cumsum(sizes, dtype=np.int64)
            if len(ends):
                hashes = batch.column("shingles").flatten().to_numpy().view(np.uint64)
                bits = np.stack([(x & np.uint64(1)).astype(np.uint8)
                                 for x in smallest(hashes, ends - sizes, ends, SKETCH_BITS)], axis=1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key"), batch.column("shingles"), long_lists(np.packbits(bits, axis=1).view(np.uint64))],
                    ["key", "shingles", "sketch"])

    return (sets.select("key", "shingles").mapInArrow(scan, "key long, shingles array<long>, sketch array<long>")
            .select("key", "shingles", *[F.col("sketch")[i].alias(f"sketch{i}") for i in range(SKETCH_BITS // 64)]))


def alike(a: str, b: str, similarity: float) -> Column:
    """Whether the shingle sets in two columns reach the Jaccard similarity."""
    shared = F.size(F.array_intersect(a, b))
    return shared >= similarity * (F.size(a) + F.size(b) - shared)


def similar_texts(found: DataFrame, docs: DataFrame, min_words: int, similarity: float) -> DataFrame:
    """Components of similar paragraph texts: ``node`` and ``root``, both text keys."""
    texts = (found.groupBy("key").agg(F.count("*").alias("copies"), F.first("bands").alias("bands"))
             .select("key", (F.least("copies", F.lit(1 << 40)) * (1 << 20) + F.pmod("key", F.lit(1 << 20))).alias("weight"),
                     F.explode("bands").alias("band")))
    crowded = (texts.groupBy("band").agg(F.max_by("key", "weight").alias("centre"), F.min("key").alias("least"),
                                         F.max("key").alias("most"))
               .where(F.col("least") < F.col("most")).select("band", "centre"))
    crowd = texts.select("key", "band").join(crowded, "band").checkpoint()
    sets = shingle_sets(docs, crowd.select("key"), min_words).dropDuplicates(["key"]).checkpoint()
    stars = crowd.where(F.col("centre") != F.col("key")).select(F.col("centre").alias("a"), F.col("key").alias("b")).distinct()
    near = (stars.join(sets.select(F.col("key").alias("a"), F.col("shingles").alias("of_a")), "a")
            .join(sets.select(F.col("key").alias("b"), F.col("shingles").alias("of_b")), "b")
            .where(alike("of_a", "of_b", similarity)).select("a", "b").checkpoint())
    roots = connected_components(near).withColumnRenamed("node", "key")
    rooted = crowd.join(roots, "key", "left").select("band", "key", F.coalesce("root", "key").alias("root"))
    # Texts outside a band's main component meet all others there; those inside need not meet each other.
    apart = (rooted.groupBy("band").agg(F.mode("root", True).alias("main"), F.min("root").alias("least"),
                                        F.max("root").alias("most"))
             .where(F.col("least") < F.col("most")).select("band", "main"))
    split = rooted.join(apart, "band").checkpoint()
    loose = sketched(sets.join(split.select("key").distinct(), "key", "left_semi")).checkpoint()
    split = split.join(loose, "key")
    stray, other = split.where(F.col("root") != F.col("main")).alias("stray"), split.alias("other")
    differing = sum((F.bit_count(F.col(f"stray.sketch{i}").bitwiseXOR(F.col(f"other.sketch{i}")))
                     for i in range(SKETCH_BITS // 64)), F.lit(0))
    links = stray.join(other, (F.col("stray.band") == F.col("other.band")) & (F.col("stray.root") != F.col("other.root"))
                       & (differing <= most_differing(similarity)) & alike("stray.shingles", "other.shingles", similarity))
    return connected_components(near.union(links.select(F.col("stray.key"), F.col("other.key"))))


def paragraph_groups(docs: DataFrame, min_words: int, similarity: float) -> DataFrame:
    """Every paragraph that is similar in several documents, with the columns of :func:`passage_groups`."""
    found = paragraphs(docs, band_count(similarity), min_words).checkpoint()
    roots = similar_texts(found, docs, min_words, similarity)
    grouped = (found.join(roots.withColumnRenamed("node", "key"), "key", "left")
               .select("doc_id", "line", "first_word", "words", F.coalesce("root", "key").alias("passage")))
    shared = (grouped.groupBy("passage").agg(F.min(F.struct("doc_id", "line")).alias("first"),
                                             F.max("doc_id").alias("last_doc"))
              .where(F.col("first.doc_id") < F.col("last_doc")))
    return (grouped.join(shared, "passage")
            .select("doc_id", "line", "first_word", "words", F.col("first.doc_id").alias("first_doc_id"),
                    F.col("first.line").alias("first_line"),
                    (F.struct("doc_id", "line") != F.col("first")).alias("repeated")))


def passage_groups(docs: DataFrame, min_words: int = 50, similarity: float = 0.8) -> DataFrame:
    """Every occurrence of a passage that several documents share.

    Returns ``doc_id``, ``line`` and ``first_word`` (from 0) where it begins,
    ``words``, the first occurrence of its group (``first_doc_id``,
    ``first_line``) and ``repeated``, which is true for all but that first one.
    Runs of equal words inside a paragraph that is reported as a whole are left
    out, unless they repeat an earlier text and the paragraph does not.
    Passages that recur in one document only are left alone, as are rows without
    an id.  Null and empty texts have none.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.where(F.col("doc_id").isNotNull())
    whole = paragraph_groups(docs, min_words, similarity).checkpoint()
    runs, around = shared_runs(docs, min_words).alias("run"), whole.alias("whole")
    inside = ((F.col("run.doc_id") == F.col("whole.doc_id")) & (F.col("run.first_word") >= F.col("whole.first_word"))
              & (F.col("run.first_word") + F.col("run.words") <= F.col("whole.first_word") + F.col("whole.words"))
              & (F.col("whole.repeated") | ~F.col("run.repeated")))
    return whole.unionByName(runs.join(around, inside, "left_anti"))


def without_words(text: bytes, ranges: list[tuple[int, int]]) -> bytes:
    """The text without these ranges of words, and without lines of which only white space is left."""
    cut = cut_words([text])
    kept = np.ones(len(text) + 1, bool)
    for begin, end in ranges:
        if begin < len(cut.starts):
            kept[cut.starts[begin] - 1:cut.ends[min(end, len(cut.ends)) - 1] - 1] = False
    lines, at = [], 0
    for line in text.split(b"\n"):
        left = kept[at:at + len(line) + 1]
        rest = line if left.all() else np.frombuffer(line, np.uint8)[left[:-1]].tobytes()
        if left.all() or rest.strip():
            lines.append(rest)
        at += len(line) + 1
    return b"\n".join(lines)


def drop_repeated_passages(docs: DataFrame, min_words: int = 50, similarity: float = 0.8) -> DataFrame:
    """Cut every repeated passage but its first occurrence out of the documents' texts.

    A document that consists of repeated passages only is dropped.  ``n_chars``,
    where present, follows the new text.
    """
    @F.arrow_udf("binary")
    def rest(text: pa.Array, cuts: pa.Array) -> pa.Array:
        return pa.array([None if t is None else without_words(t, [(c["begin"], c["end"]) for c in cut])
                         for t, cut in zip(text.to_pylist(), cuts.to_pylist())], pa.binary())

    cut_id, ranges = free_name(docs, "cut_id"), free_name(docs, "cuts")
    cuts = (passage_groups(docs, min_words, similarity).where("repeated")
            .groupBy(F.col("doc_id").alias(cut_id))
            .agg(F.collect_set(F.struct(F.col("first_word").alias("begin"), (F.col("first_word") + F.col("words")).alias("end")))
                 .alias(ranges)))
    untouched = F.col(ranges).isNull()
    text = F.when(untouched, F.col("text")).otherwise(
        rest(F.when(~untouched, F.col("text").cast("string").cast("binary")), ranges).cast("string"))
    joined = docs.join(cuts, F.col("doc_id") == F.col(cut_id), "left").withColumn("text", text)
    if "n_chars" in docs.columns:
        length = F.char_length("text").cast(docs.schema["n_chars"].dataType)
        joined = joined.withColumn("n_chars", F.when(untouched, F.col("n_chars")).otherwise(length))
    return joined.where(untouched | F.col("text").rlike(r"[^\x20\x09-\x0D]")).select(*docs.columns)


def repeated_passages_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passages of 50 words or more that several documents share, with their places."""
    return passage_groups(spark.read.parquet(table_path(base_dir, "documents")))
