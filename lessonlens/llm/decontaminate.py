"""Find benchmark passages in documents by greedy string tiling.

Five-word seeds shared by a document and a benchmark item are joined first,
and of each item only its rarest seeds, so that a phrase which many items share
does not pair its documents with all of them.
For each pair with shared seeds, the longest run of words that both have and
that is not yet covered is marked, again and again, down to runs of five words.
A document is contaminated when such tiles cover most of the item, in whatever
order its parts occur.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lessonlens.llm.words import (LETTERS, cut_words, groups, key_filter, passing, rolling, text_bytes,
                                  windows, word_hashes)
from lessonlens.session import checkpoint_root
from lessonlens.sources.tables import table_path


def greedy_tiles(text: np.ndarray, item: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Non-overlapping common runs (text position, item position, length), the longest first.

    Both are arrays of word hashes; a zero in ``text`` is a gap.  If a common
    run of some length is free, so are shorter ones, hence the longest length is
    found by bisection over Karp-Rabin hashes of all free runs.
    """
    used_text, used_item = text == 0, np.zeros(len(item), bool)
    tiles: list[tuple[int, int, int]] = []

    def free_runs(values: np.ndarray, used: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        blocked = np.concatenate(([0], np.cumsum(used)))
        at = np.flatnonzero(blocked[size:] == blocked[:-size])
        return rolling(values, at, at + size), at

    def common(size: int) -> list[tuple[int, int]]:
        in_text, text_at = free_runs(text, used_text, size)
        in_item, item_at = free_runs(item, used_item, size)
        places: dict[int, list[int]] = {}
        for h, i in zip(in_text[(hit := np.isin(in_text, in_item))].tolist(), text_at[hit].tolist()):
            places.setdefault(h, []).append(i)
        return [(i, j) for h, j in zip(in_item.tolist(), item_at.tolist()) for i in places.get(h, ())
                if np.array_equal(text[i:i + size], item[j:j + size])]

    longest = min(len(text), len(item))
    while longest >= least:
        low, high, found = least - 1, longest, []
        while low < high:
            size = (low + high + 1) // 2
            if matches := common(size):
                low, found = size, matches
            else:
                high = size - 1
        for i, j in found:
            if not (used_text[i:i + low].any() or used_item[j:j + low].any()):
                used_text[i:i + low] = used_item[j:j + low] = True
                tiles.append((i, j, low))
        longest = low
    return tiles


def benchmark_seeds(benchmark: DataFrame, seed_words: int) -> DataFrame:
    """Per item its word hashes (``words``), and the hash of each seed with the number of its places (``seeds``)."""
    schema = pa.schema([("item_id", pa.int64()), ("words", pa.list_(pa.int64())),
                        ("seeds", pa.list_(pa.struct([("seed", pa.int64()), ("uses", pa.int64())])))])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in groups(batches):
            cut = cut_words(batch.column("text").to_pylist(), LETTERS)
            hashes = word_hashes(cut, LETTERS)
            for i, item in enumerate(batch.column("item_id")):
                own = hashes[cut.first[i]:cut.first[i + 1]]
                seeds, uses = np.unique(windows(own, np.array([0, len(own)]), seed_words)[0], return_counts=True)
                yield pa.RecordBatch.from_pylist(
                    [{"item_id": item.as_py(), "words": own.view(np.int64),
                      "seeds": [{"seed": s, "uses": n} for s, n in zip(seeds.view(np.int64).tolist(), uses.tolist())]}],
                    schema)

    return text_bytes(benchmark, F.col("item_id").cast("long")).distinct().mapInArrow(
        scan, "item_id long, words array<long>, seeds array<struct<seed:long,uses:long>>")


def rare_seeds(seeds: DataFrame, coverage: float, seed_words: int) -> DataFrame:
    """The seeds of each item that fewest items have, as many as every contaminated document must meet.

    Tiles are at least one seed long, so tiles over ``n`` words of an item hold
    at least ``n / seed_words`` of its seeds.  A document that covers enough of
    the item can therefore miss only so many seeds; one more than that is kept.
    """
    places = F.col("item_words") - seed_words + 1
    met = F.greatest(F.lit(1), F.ceil(F.ceil(F.col("item_words") * coverage - 1e-6) / seed_words))
    rarest = Window.partitionBy("item_id", "item_key").orderBy("items", "seed")
    return (seeds.join(seeds.groupBy("seed").agg(F.count("*").alias("items")), "seed")
            .withColumn("before", F.sum("uses").over(rarest) - F.col("uses"))
            .where(F.col("before") <= places - met).select("item_id", "item_key", "seed"))


def seed_places(docs: DataFrame, seeds: DataFrame, seed_words: int) -> DataFrame:
    """Where documents may share a seed: position, seed and the seed's words."""
    mask = key_filter(seeds)
    schema = pa.schema([("doc_id", pa.int64()), ("text_key", pa.int64()), ("at", pa.int32()),
                        ("seed", pa.int64()), ("run", pa.list_(pa.int64()))])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in groups(batches):
            cut = cut_words(batch.column("text").to_pylist(), LETTERS)
            hashes = word_hashes(cut, LETTERS)
            found, at = windows(hashes, cut.first, seed_words)
            hit = passing(found, mask.value)
            found, at = found[hit], at[hit]
            doc = np.searchsorted(cut.first, at, "right") - 1
            runs = hashes[at[:, None] + np.arange(seed_words)].view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(doc)), batch.column("text_key").take(pa.array(doc)),
                 pa.array(at - cut.first[doc], pa.int32()), pa.array(found.view(np.int64)),
                 pa.array(list(runs), pa.list_(pa.int64()))], schema=schema)

    return text_bytes(docs, F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key")).mapInArrow(
        scan, "doc_id long, text_key long, at int, seed long, run array<long>")


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, coverage: float = 0.8,
                       seed_words: int = 5) -> DataFrame:
    """Documents whose tiles cover at least ``coverage`` of a benchmark item.

    Returns ``doc_id``, ``item_id``, ``coverage``, ``item_words`` and ``tiles``
    (word positions in document and item, and length).  Words are compared
    without case and punctuation.  Null and empty texts, and items of fewer than
    ``seed_words`` words, match nothing.  Repeated documents or items count
    once; one id with several texts is compared text by text and keeps its best coverage.
    """
    checkpoint_root(docs.sparkSession)
    item_key = F.xxhash64("words").alias("item_key")
    items = benchmark_seeds(benchmark, seed_words).checkpoint()
    seeds = items.select("item_id", item_key, F.size("words").alias("item_words"), F.inline("seeds"))
    places = seed_places(docs, seeds.select("seed"), seed_words).checkpoint()
    likely = (places.select("doc_id", "text_key", "seed").join(rare_seeds(seeds, coverage, seed_words), "seed")
              .select("doc_id", "text_key", "item_id", "item_key").distinct())
    wanted = likely.join(seeds.select(F.col("item_id").alias("of_item"), F.col("item_key").alias("of_key"), "seed"),
                         F.col("item_id").eqNullSafe(F.col("of_item")) & (F.col("item_key") == F.col("of_key")))
    here = places.select(F.col("doc_id").alias("of_doc"), F.col("text_key").alias("of_text"), F.col("seed").alias("found"), "at", "run")
    shared = (wanted.join(here, F.col("doc_id").eqNullSafe(F.col("of_doc")) & (F.col("text_key") == F.col("of_text"))
                          & (F.col("seed") == F.col("found")))
              .groupBy("doc_id", "text_key", "item_id", "item_key")
              .agg(F.collect_set(F.struct("at", "run")).alias("places")))
    pairs = shared.join(items.select(F.col("item_id").alias("of_item"), item_key.alias("of_key"), "words"),
                        F.col("item_id").eqNullSafe(F.col("of_item")) & (F.col("item_key") == F.col("of_key")))

    def tile(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for doc_id, item_id, places, words in frame.itertuples(index=False):
                # Only words inside shared seeds can be in a tile; a zero stands for what lies between.
                known = {p["at"] + k: w for p in places for k, w in enumerate(p["run"])}
                at = np.array(sorted(known))
                gaps = np.concatenate(([0], np.cumsum(np.diff(at) > 1)))
                text = np.zeros(len(at) + gaps[-1], np.uint64)
                text[np.arange(len(at)) + gaps] = np.array([known[i] for i in at.tolist()], np.int64).view(np.uint64)
                position = np.zeros(len(text), np.int64)
                position[np.arange(len(at)) + gaps] = at
                item = np.asarray(words, np.int64).view(np.uint64)
                tiles = greedy_tiles(text, item, seed_words)
                covered = sum(t[2] for t in tiles) / len(item)
                if covered >= coverage:
                    rows.append((doc_id, item_id, covered, len(item),
                                 [{"text_at": int(position[i]), "item_at": int(j), "words": int(n)} for i, j, n in tiles]))
            yield pd.DataFrame(rows, columns=["doc_id", "item_id", "coverage", "item_words", "tiles"])

    found = pairs.select("doc_id", "item_id", "places", "words").mapInPandas(
        tile, "doc_id long, item_id long, coverage double, item_words int, "
              "tiles array<struct<text_at:int, item_at:int, words:int>>")
    best = F.max(F.struct("coverage", "item_words", "tiles")).alias("best")
    return found.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.*")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, coverage: float = 0.8) -> DataFrame:
    """The documents that hold no benchmark item; those without an id stay."""
    found = benchmark_overlaps(docs, benchmark, coverage).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti")


def benchmark_overlaps_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, whole or with its parts reordered."""
    return benchmark_overlaps(spark.read.parquet(table_path(base_dir, "documents")),
                              spark.read.parquet(table_path(base_dir, "benchmark")))
