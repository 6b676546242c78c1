"""Tag toxic words with a linear-chain conditional random field and score documents.

Labels name documents, not words.  A word of a toxic document is labelled toxic
if it sets toxic documents apart and hardly any word of that document does so
better.  The field has two tags; its features are the word and its neighbours,
among the words that tell the classes apart best.  Forward-backward gives every
word's probability of being toxic; a document's score is the calibrated
probability that any of its words is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lessonlens.llm.calibration import isotonic
from lessonlens.llm.words import LETTERS, Words, cut_words, groups, text_bytes, word_hashes
from lessonlens.session import checkpoint_root
from lessonlens.sources.tables import table_path

# Bounds of the fit: labelled documents, chosen by a hash of their id, and words with weights.
FITTED_DOCUMENTS = 20_000
LEXICON = 4096
FIT_PARTITIONS = 12
ROUNDS = 15
# Words are tagged side by side in stretches of this many, which hand their messages on to each other.
STRETCH = 64


@dataclass
class Field:
    """Weights of tag 1 against tag 0: by word for the previous, own and next place, and by tag change."""

    lexicon: np.ndarray
    weights: np.ndarray
    moves: np.ndarray
    levels: tuple[np.ndarray, np.ndarray]


def stretches(first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row and column of every word in a table of stretches, and each row's place among its text's stretches."""
    words = np.diff(first)
    rows = -(-words // STRETCH)
    begins = np.cumsum(rows) - rows
    place = np.arange(first[-1]) - np.repeat(first[:-1], words)
    return np.repeat(begins, words) + place // STRETCH, place % STRETCH, np.arange(rows.sum()) - np.repeat(begins, rows)


def numbered(hashes: np.ndarray, lexicon: np.ndarray) -> np.ndarray:
    """Position of each word in the lexicon, or its length for all others."""
    if not len(lexicon):
        return np.zeros(len(hashes), np.int64)
    at = np.minimum(np.searchsorted(lexicon, hashes), len(lexicon) - 1)
    return np.where(lexicon[at] == hashes, at, len(lexicon))


def neighbours(numbers: np.ndarray, first: np.ndarray, none: int) -> np.ndarray:
    """Lexicon numbers of the previous, own and next word; ``none`` beyond a text's ends."""
    before, after = np.roll(numbers, 1), np.roll(numbers, -1)
    begins, ends = first[:-1][np.diff(first) > 0], first[1:][np.diff(first) > 0] - 1
    before[begins], after[ends] = none, none
    return np.stack([before, numbers, after])


def messages(odds: np.ndarray, live: np.ndarray, change: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What each stretch gets from the words before it, at its first word, and from those after it, at its last.

    A stretch turns the message that enters it into the one that leaves it by a
    two-by-two table, so whole texts are passed in steps of one stretch.
    """
    through = np.tile(np.eye(2)[:, :, None], len(place))
    for i in range(1, len(odds)):
        step = np.einsum("abr,bc->acr", through, change)
        step[:, 1] *= odds[i]
        through = np.where(live[i], step / step.max(axis=(0, 1)), through)
    entering, leaving = np.stack([np.ones(len(place)), odds[0]]), np.ones((2, len(place)))
    order = np.argsort(place, kind="stable")
    levels = np.split(order, np.flatnonzero(np.diff(place[order])) + 1)[1:]
    for at in levels:
        message = change.T @ np.einsum("ar,abr->br", entering[:, at - 1], through[:, :, at - 1])
        message[1] *= odds[0, at]
        entering[:, at] = message / message.sum(axis=0)
    for at in reversed(levels):
        message = np.einsum("abr,br->ar", through[:, :, at], leaving[:, at])
        message[1] *= odds[0, at]
        message = change @ message
        leaving[:, at - 1] = message / message.sum(axis=0)
    return entering / entering.sum(axis=0), leaving


def marginals(scores: np.ndarray, moves: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over all stretches at once.

    ``scores`` (words by stretches) holds the log-odds of tag 1 at each word,
    minus infinity where a text has ended; ``place`` numbers the stretches of
    each text from 0.  Returns the probability of tag 1 per word and the
    expected number of each tag change.
    """
    live = np.isfinite(scores)
    odds = np.exp(np.clip(scores, -30, 30)) * live
    change = np.exp(moves)
    length, rows = scores.shape
    forward, backward = np.empty((length, 2, rows)), np.empty((length, 2, rows))
    forward[0], backward[-1] = messages(odds, live, change, place)
    for i in range(1, length):
        forward[i] = change.T @ forward[i - 1]
        forward[i, 1] *= odds[i]
        forward[i] /= forward[i].sum(axis=0)
    for i in range(length - 2, -1, -1):
        ahead = backward[i + 1] * np.stack([np.ones(rows), odds[i + 1]])
        behind = change @ ahead
        backward[i] = np.where(live[i + 1], behind / behind.sum(axis=0), 1.0)
    both = forward * backward
    ahead = backward.copy()
    ahead[:, 1] *= odds

    def changes(before: np.ndarray, after: np.ndarray, counted: np.ndarray) -> np.ndarray:
        pairs = before[..., :, None, :] * change[:, :, None] * after[..., None, :, :]
        return (pairs * (counted / pairs.sum(axis=(-3, -2)))[..., None, None, :]).sum(axis=-1).reshape(-1, 2, 2).sum(axis=0)

    later = np.flatnonzero(place > 0)
    return (both[:, 1] / both.sum(axis=1),
            changes(forward[:-1], ahead[1:], live[1:]) + changes(forward[-1][:, later - 1], ahead[0][:, later], np.ones(len(later))))


def word_odds(field: Field, hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Probability that each word is toxic."""
    if not len(hashes):
        return np.zeros(0)
    row, column, place = stretches(first)
    numbers = neighbours(numbered(hashes, field.lexicon), first, len(field.lexicon))
    table = np.full((STRETCH, len(place)), -np.inf)
    table[column, row] = field.weights[np.arange(3)[:, None], numbers].sum(axis=0)
    return marginals(table, field.moves, place)[0][column, row]


def any_toxic(odds: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Probability that a text has a toxic word, from its words' probabilities."""
    clean = np.concatenate(([0.0], np.cumsum(np.log1p(-np.minimum(odds, 1 - 1e-9)))))
    return np.clip(1 - np.exp(clean[first[1:]] - clean[first[:-1]]), 0, 1)


def _labelled_words(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """Word hashes of the sampled documents; the sample's bound makes it safe to broadcast."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches):
            cut = cut_words(group.column("text").to_pylist(), LETTERS)
            yield pa.RecordBatch.from_arrays(
                [group.column("label"), pa.ListArray.from_arrays(pa.array(cut.first, pa.int32()),
                                                                 pa.array(word_hashes(cut, LETTERS).view(np.int64)))],
                ["label", "words"])

    return (text_bytes(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"), "label")
            .mapInArrow(scan, "label double, words array<long>").coalesce(FIT_PARTITIONS).checkpoint())


def telling_words(table: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The words that occur in toxic documents far more often than in others, with that difference in share."""
    toxic, clean = table.agg(F.sum("label"), F.sum(1 - F.col("label"))).first()
    if not toxic:
        return np.zeros(0, np.uint64), np.zeros(0)
    shares = (table.select("label", F.explode(F.array_distinct("words")).alias("word")).groupBy("word")
              .agg((F.sum("label") / toxic).alias("toxic"), (F.sum(1 - F.col("label")) / max(clean, 1)).alias("clean")))
    best = (shares.where((F.col("toxic") * toxic >= 2) & (F.col("clean") < 0.2 * F.col("toxic")))
            .select("word", (F.col("toxic") - F.col("clean")).alias("evidence"))
            .orderBy(F.desc("evidence"), "word").limit(LEXICON).toPandas())
    words = best["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(words)
    return words[order], best["evidence"].to_numpy(float)[order]


def fit_field(docs: DataFrame, labels: DataFrame, rate: float = 0.5, penalty: float = 1e-2) -> Field:
    """Fit on the documents that ``labels`` (``doc_id``, ``toxic`` 0 or 1) names.

    Null labels are left out.  Each round adds up the gradient of the tags'
    log-likelihood over the partitions of at most ``FITTED_DOCUMENTS``
    documents.  Without toxic labels every document scores alike.
    """
    checkpoint_root(docs.sparkSession)
    sample = (labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
              .select("doc_id", F.col("toxic").cast("double").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(FITTED_DOCUMENTS))
    table = _labelled_words(docs, sample)
    lexicon, evidence = telling_words(table)
    size = len(lexicon) + 1
    field = Field(lexicon, np.zeros((3, size)), np.zeros((2, 2)), (np.array([0.5]), np.array([0.5])))
    field.weights[1] = -4.0
    shown = np.append(evidence, 0.0)

    def gradient(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(2 * 3 * size + 8)
        for batch in batches:
            words = batch.column("words")
            first = np.concatenate(([0], np.cumsum(words.value_lengths().to_numpy(zero_copy_only=False)))).astype(np.int64)
            if not first[-1]:
                continue
            numbers = numbered(words.flatten().to_numpy().view(np.uint64), lexicon)
            doc = np.repeat(np.arange(len(batch)), np.diff(first))
            strongest = np.zeros(len(batch))
            np.maximum.at(strongest, doc, shown[numbers])
            toxic = ((shown[numbers] > 0) & (shown[numbers] >= 0.5 * strongest[doc])
                     & (batch.column("label").to_numpy()[doc] == 1))
            around = neighbours(numbers, first, size - 1)
            row, column, place = stretches(first)
            scores = np.full((STRETCH, len(place)), -np.inf)
            scores[column, row] = field.weights[np.arange(3)[:, None], around].sum(axis=0)
            odds, changes = marginals(scores, field.moves, place)
            seen = np.bincount((toxic[:-1] * 2 + toxic[1:])[doc[1:] == doc[:-1]], minlength=4)
            error, spread = toxic - odds[column, row], odds[column, row] * (1 - odds[column, row])
            total += np.concatenate([
                *(np.bincount(n, error, size) for n in around), *(np.bincount(n, spread, size) for n in around),
                seen - changes.ravel(), changes.ravel()])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["sums"])

    if len(lexicon):
        for _ in range(ROUNDS):
            sums = sum(np.frombuffer(r["sums"]) for r in table.mapInArrow(gradient, "sums binary").collect())
            slope, spread = sums[:6 * size].reshape(2, 3, size)
            # Dividing by the curvature takes rare and frequent words at the same pace.
            field.weights = field.weights + np.clip(rate * (slope - penalty * field.weights) / (spread + penalty), -2, 2)
            field.moves = field.moves + np.clip(rate * (sums[-8:-4] / (sums[-4:] + 1)), -0.5, 0.5).reshape(2, 2)

    @F.arrow_udf("double")
    def raw(words: pa.Array) -> pa.Array:
        first = np.concatenate(([0], np.cumsum(words.value_lengths().to_numpy(zero_copy_only=False)))).astype(np.int64)
        return pa.array(any_toxic(word_odds(field, words.flatten().to_numpy().view(np.uint64), first), first))

    field.levels = isotonic(table.select(raw("words").alias("raw"), "label"))
    return field


def spans(cut: Words, odds: np.ndarray, doc: int) -> list[dict]:
    """Character ranges of neighbouring words that are more likely toxic than not."""
    at = np.flatnonzero(odds[cut.first[doc]:cut.first[doc + 1]] > 0.5) + cut.first[doc]
    if not len(at):
        return []
    begin = cut.text_starts[doc]
    # Bytes that continue a UTF-8 character do not count.
    chars = np.concatenate(([0], np.cumsum((cut.raw[begin:cut.ends[at[-1]]] & 0xC0) != 0x80)))
    runs = np.split(at, np.flatnonzero(np.diff(at) > 1) + 1)
    return [{"start": int(chars[cut.starts[r[0]] - begin]), "end": int(chars[cut.ends[r[-1]] - begin])} for r in runs]


def toxicity(text: Column, field: Field) -> Column:
    """Score in [0, 1] and offending character ranges (``start``, ``end``) of a text.

    Null and empty texts get the score of a text without toxic words.
    """
    kind = pa.struct([("score", pa.float64()), ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))])

    @F.arrow_udf("struct<score: double, spans: array<struct<start: int, end: int>>>")
    def tag(texts: pa.Array) -> pa.Array:
        rows = []
        for group in groups([pa.RecordBatch.from_arrays([texts], ["text"])]):
            cut = cut_words(group.column("text").to_pylist(), LETTERS)
            odds = word_odds(field, word_hashes(cut, LETTERS), cut.first)
            scores = np.interp(any_toxic(odds, cut.first), *field.levels)
            rows += [{"score": float(s), "spans": spans(cut, odds, i)} for i, s in enumerate(scores)]
        return pa.array(rows, kind)

    return tag(text.cast("string").cast("binary"))


def document_toxicity_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document; labels whose id hashes to 0 modulo 5 are held out of the fit."""
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0
    field = fit_field(docs, spark.read.parquet(table_path(base_dir, "labels")).where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), toxicity(F.col("text"), field).alias("found"))
            .select("doc_id", "held_out", "found.score", (F.col("found.score") >= 0.5).cast("int").alias("predicted"),
                    "found.spans"))
