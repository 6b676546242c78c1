"""Score texts with a maximum-entropy language model over hashed context features.

The softmax is factored by word classes: the most frequent words are classes of
their own, other words share a class with those that end alike.  A word's class
is predicted from the two words before it, by a bigram, a skip and a hashed
trigram feature; within its class a word has its smoothed relative frequency.

The corpus is counted once, into word counts and into counts of class triples,
which hold all that the features' gradients need.  Word counts have no size
bound: the most frequent ones are sent to every task and the rest are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lessonlens.llm.words import cut_words, groups, mixed, text_bytes, word_hashes
from lessonlens.session import checkpoint_root
from lessonlens.sources.tables import table_path

CLASSES = 128
OWN_CLASS = 47
TRIGRAMS = 4096
# Most word counts that are sent to every task, 16 bytes each.
COMMON_WORDS = 1 << 18
FIT_PARTITIONS = 8
ROUNDS = 20
PRIOR = 3.0
END = np.uint64(0)
_SUFFIX_BYTES = 3


def tokens(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes with an end token per text, the words' endings, and each text's first token.

    An ending is the last three bytes before a punctuation mark; the end token has ending 0.
    """
    cut = cut_words(texts)
    hashes = word_hashes(cut)
    last = cut.ends - np.isin(cut.raw[cut.ends - 1], np.frombuffer(b".,;:!?", np.uint8))
    raw = cut.raw.astype(np.int64) + np.where((cut.raw >= 65) & (cut.raw <= 90), 32, 0)
    ending = np.ones(len(hashes), np.int64)
    for back in range(_SUFFIX_BYTES, 0, -1):
        ending = ending * 256 + np.where(last - back >= cut.starts, raw[last - back], 0)
    ends = cut.first[1:]
    return (np.insert(np.where(hashes == END, np.uint64(1), hashes), ends, END), np.insert(ending, ends, 0),
            cut.first + np.arange(len(cut.first)))


def word_counts(docs: DataFrame) -> DataFrame:
    """Count of every token of the whole corpus: ``word`` hash, ``ending``, ``n``."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        waiting = 0

        def summed() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            words, endings, counts = (np.concatenate(x) for x in zip(*held))
            words, at, which = np.unique(words, return_index=True, return_inverse=True)
            return words, endings[at], np.bincount(which, counts).astype(np.int64)

        def batch(words: np.ndarray, endings: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(words.view(np.int64)), pa.array(endings), pa.array(counts)], ["word", "ending", "n"])

        for group in groups(batches):
            words, endings, _ = tokens(group.column("text").to_pylist())
            held.append((words, endings, np.ones(len(words))))
            waiting += len(words)
            if waiting > 1 << 21:
                held = [summed()]
                if len(held[0][0]) > 1 << 20:
                    yield batch(*held.pop())
                waiting = 0
        if held:
            yield batch(*summed())

    return (text_bytes(docs).mapInArrow(scan, "word long, ending long, n long")
            .groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n")))


@dataclass
class WordClasses:
    """The words that are classes of their own, and the endings that make a class."""

    own: np.ndarray
    endings: np.ndarray

    def of(self, words: np.ndarray, endings: np.ndarray) -> np.ndarray:
        """Class of each token: first the end of text and frequent words, then endings, then the rest."""
        by_ending = np.minimum(np.searchsorted(self.endings, endings), len(self.endings) - 1)
        shared = np.where(self.endings[by_ending] == endings, OWN_CLASS + 1 + by_ending, CLASSES - 1)
        by_word = np.minimum(np.searchsorted(self.own, words), len(self.own) - 1)
        return np.where(self.own[by_word] == words, by_word, shared)


@dataclass
class LanguageModel:
    """Word classes and their sizes, counts of common words, and weights of the class softmax."""

    classes: WordClasses
    class_words: np.ndarray
    common: np.ndarray
    counts: np.ndarray
    weights: np.ndarray
    total: int
    distinct: int


def contexts(classes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The classes of the two tokens before each token as one number; a text begins after two ends."""
    one, two = np.roll(classes, 1), np.roll(classes, 2)
    begins = first[:-1]
    one[begins] = two[begins] = 0
    seconds = begins[np.diff(first) > 1] + 1
    two[seconds] = 0
    return two * CLASSES + one


def _features(context: np.ndarray) -> list[np.ndarray]:
    """Rows of the weight table that are active in a context: bias, bigram, skip and hashed trigram."""
    return [np.zeros_like(context), 1 + context % CLASSES, 1 + CLASSES + context // CLASSES,
            1 + 2 * CLASSES + (mixed(context.astype(np.uint64) + np.uint64(1)) % np.uint64(TRIGRAMS)).astype(np.int64)]


def log_softmax(weights: np.ndarray, context: np.ndarray) -> np.ndarray:
    """Natural log-probability of every class in each context."""
    scores = sum(weights[rows] for rows in _features(context))
    scores = scores - scores.max(axis=1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))


def _added_up(table: DataFrame, add) -> np.ndarray | None:
    """The sum of one array per partition, added up in a task of its own, so that the driver receives one array."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_arrays([pa.array([add(batches).tobytes()])], ["sums"])

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (np.frombuffer(part, np.float32) for batch in batches for part in batch.column("sums").to_pylist())
        sums = sum(part.astype(float) for part in parts)
        if not np.isscalar(sums):
            yield pa.RecordBatch.from_arrays([pa.array([sums.astype(np.float32).tobytes()])], ["sums"])

    found = table.mapInArrow(scan, "sums binary").repartition(1).mapInArrow(total, "sums binary").first()
    return found and np.frombuffer(found["sums"], np.float32)


def fit_classes(triples: DataFrame, rate: float = 0.4, prior: float = PRIOR) -> np.ndarray:
    """Weights of the class softmax by gradient steps summed over partitions of the class triples.

    ``prior`` pulls weights to zero as so many counts would, which keeps rare contexts near the common ones.
    """
    table = (triples.groupBy("context").agg(F.collect_list(F.struct("next", "n")).alias("seen"))
             .coalesce(FIT_PARTITIONS).checkpoint())
    weights = np.zeros((1 + 2 * CLASSES + TRIGRAMS, CLASSES), np.float32)
    spark = triples.sparkSession

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in batches:
            context, cells = batch.column("context").to_numpy(), batch.column("seen")
            row = np.repeat(np.arange(len(context)), cells.value_lengths().to_numpy(zero_copy_only=False))
            seen = np.zeros((len(context), CLASSES))
            seen[row, cells.flatten().field("next").to_numpy()] = cells.flatten().field("n").to_numpy()
            yield context, seen

    def by_feature(batches: Iterator[pa.RecordBatch], model: np.ndarray | None) -> np.ndarray:
        """What follows each feature: as counted, or as a model expects it."""
        sums = np.zeros((1 + 2 * CLASSES + TRIGRAMS, CLASSES), np.float32)
        for context, n in counted(batches):
            if model is not None:
                n = np.exp(log_softmax(model, context)) * n.sum(axis=1, keepdims=True)
            for rows in _features(context):
                np.add.at(sums, rows, n)
        return sums

    seen = _added_up(table, lambda batches: by_feature(batches, None))
    if seen is None:
        return weights
    seen = seen.reshape(weights.shape)
    for _ in range(ROUNDS):
        shared = spark.sparkContext.broadcast(weights)
        expected = _added_up(table, lambda batches: by_feature(batches, shared.value)).reshape(weights.shape)
        shared.destroy()
        # The gradient over its expected count: frequent and rare features move at one pace.
        weights = weights + np.clip(rate * (seen - expected - prior * weights) / (expected + prior), -1, 1).astype(np.float32)
    return weights


def fit_language_model(docs: DataFrame, counts: DataFrame) -> LanguageModel:
    """Fit on all texts of ``docs``, whose :func:`word_counts` are ``counts``."""
    total, distinct = counts.agg(F.sum("n"), F.count("*")).first()
    # The least count for which all words that reach it fit into the bound.
    steps = (counts.groupBy(F.floor(F.log2("n") * 8).alias("step")).agg(F.count("*").alias("words"))
             .orderBy(F.desc("step")).collect())
    held, least = 0, None
    for row in steps:
        held += row["words"]
        if held > COMMON_WORDS:
            break
        least = row["step"]
    common = counts.where(F.floor(F.log2("n") * 8) >= least if least is not None else F.lit(False)).select("word", "n").toArrow()
    words, n = common["word"].to_numpy().view(np.uint64), common["n"].to_numpy()
    order = np.argsort(words)
    words, n = words[order], n[order]
    frequent = counts.where("word != 0").orderBy(F.desc("n"), "word").limit(OWN_CLASS).toArrow()["word"].to_numpy()
    shared = (counts.where(~F.col("word").isin([0, *frequent.tolist()])).groupBy("ending").agg(F.sum("n").alias("n"))
              .orderBy(F.desc("n"), "ending").limit(CLASSES - OWN_CLASS - 2).toArrow()["ending"].to_numpy())
    classes = WordClasses(np.sort(np.append(frequent.view(np.uint64), END)), np.sort(np.append(shared, -1)))

    @F.arrow_udf("int")
    def word_class(word: pa.Array, ending: pa.Array) -> pa.Array:
        return pa.array(classes.of(word.to_numpy().view(np.uint64), ending.to_numpy()), pa.int32())

    class_words = np.ones(CLASSES)
    for row in (counts.groupBy(word_class("word", "ending").alias("class"))
                .agg((F.sum("n") + F.count("*") + 1).alias("n")).collect()):
        class_words[row["class"]] = row["n"]

    def count_triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(CLASSES ** 3, np.int64)
        for group in groups(batches):
            words, endings, first = tokens(group.column("text").to_pylist())
            own = classes.of(words, endings)
            at, n = np.unique(contexts(own, first) * CLASSES + own, return_counts=True)
            cells[at] += n
        at = np.flatnonzero(cells)
        for begin in range(0, len(at), 1 << 16):
            part = at[begin:begin + (1 << 16)]
            yield pa.RecordBatch.from_arrays([pa.array(part // CLASSES), pa.array(part % CLASSES), pa.array(cells[part])],
                                             ["context", "next", "n"])

    triples = (text_bytes(docs).mapInArrow(count_triples, "context long, next long, n long")
               .groupBy("context", "next").agg(F.sum("n").alias("n")))
    weights = fit_classes(triples)
    return LanguageModel(classes, class_words, words, n, weights, total or 0, distinct)


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Score every text of ``docs`` by a model of all texts of ``training``.

    Returns ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (tokens the
    training texts have), ``train_tokens``, ``base_score`` (log10 likelihood by
    add-one word frequencies) and ``score`` (by the model).  All unknown words
    count as one word, so both are probabilities of the text.  Null and empty
    texts consist of the end token.  Repeated rows are scored again.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    counts = word_counts(training).checkpoint()
    model = fit_language_model(training, counts)
    shared = spark.sparkContext.broadcast(model)
    schema = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("word", pa.int64()), ("times", pa.int64()),
                        ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("sum_words", pa.float64()), ("sum_classes", pa.float64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        share = np.log10(model.class_words)
        table = log_softmax(model.weights, np.arange(CLASSES ** 2)) / np.log(10)
        for group in groups(batches):
            words, endings, first = tokens(group.column("text").to_pylist())
            classes = model.classes.of(words, endings)
            at = np.searchsorted(model.common, words)
            at[at == len(model.common)] = 0
            known = model.common[at] == words if len(model.common) else np.zeros(len(words), bool)
            logs = np.zeros(len(words))
            logs[known] = np.log10(model.counts[at[known]] + 1.0)
            by_class = table[contexts(classes, first), classes] - share[classes]
            rows = group.column("row")
            # One row per text, and one for each of its words whose count is not at hand.
            yield pa.RecordBatch.from_arrays(
                [rows, group.column("doc_id"), pa.array(mixed(rows.to_numpy().view(np.uint64)).view(np.int64)),
                 pa.nulls(len(rows), pa.int64()), pa.array(np.diff(first)), pa.array(np.add.reduceat(known.astype(np.int64), first[:-1])),
                 pa.array(np.add.reduceat(logs, first[:-1])), pa.array(np.add.reduceat(by_class, first[:-1]))], schema=schema)
            rare = np.flatnonzero(~known)
            doc = np.searchsorted(first, rare, "right") - 1
            order = np.lexsort((words[rare], doc))
            doc, rare = doc[order], words[rare][order]
            fresh = np.flatnonzero(np.concatenate(([True], (np.diff(doc) != 0) | (np.diff(rare) != 0)))) if len(rare) else doc
            none = pa.nulls(len(fresh), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [rows.take(pa.array(doc[fresh])), none, pa.array(rare[fresh].view(np.int64)),
                 pa.array(np.diff(np.append(fresh, len(rare)))), none, none,
                 pa.nulls(len(fresh), pa.float64()), pa.nulls(len(fresh), pa.float64())], schema=schema)

    parts = text_bytes(docs, F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long")).mapInArrow(
        scan, "row long, doc_id long, word long, times long, n_tokens long, n_known long, sum_words double, sum_classes double")
    joined = parts.join(counts.select("word", "n"), "word", "left")
    found = F.when(F.col("times").isNotNull(), F.col("n"))
    summed = joined.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.sum("n_tokens").alias("n_tokens"),
        (F.sum("n_known") + F.coalesce(F.sum(F.when(found.isNotNull(), F.col("times"))), F.lit(0))).alias("n_known"),
        (F.sum("sum_words") + F.coalesce(F.sum(F.col("times") * F.log10(found + 1.0)), F.lit(0.0))).alias("words"),
        F.sum("sum_classes").alias("classes"))
    unit = float(np.log10(model.total + model.distinct + 1))
    return summed.select("doc_id", "n_tokens", "n_known", F.lit(model.total).cast("long").alias("train_tokens"),
                         (F.col("words") - F.col("n_tokens") * unit).alias("base_score"),
                         (F.col("words") + F.col("classes")).alias("score"))


def text_likelihood_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log-likelihood of every document; those whose id hashes to 2 modulo 7 are held out of the training."""
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 7 == 2
    scored = score_texts(docs, docs.where(~held_out))
    return scored.withColumn("held_out", held_out)
