"""Words of whole texts as NumPy arrays, for functions that run on Arrow batches.

Several texts are joined into one byte buffer and cut into words at once, so
the cost per text stays small however short the texts are.  Word hashes are 64
bits wide and depend on the word's bytes alone, so they agree between tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GROUP_BYTES = 1 << 20
FILTER_SLOTS = 1 << 22
_BASE = 0x9E3779B97F4A7C15


def _byte_table(blank: Iterable[int]) -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[list(blank)] = 32
    return table


# Lower-case A-Z and turn white space into blanks; the second table also
# blanks ASCII punctuation, so "Trash***" and "trash," are one word.
SPACED = _byte_table(b" \t\n\x0b\x0c\r")
LETTERS = _byte_table(b for b in range(128) if not chr(b).isalnum())


@dataclass
class Words:
    """Words of several texts: byte ranges in ``raw``, and where each text's words begin."""

    raw: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    text_starts: np.ndarray

    @property
    def doc(self) -> np.ndarray:
        """Number of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def cut_words(texts: list[bytes | None], table: np.ndarray = SPACED) -> Words:
    """Cut texts into words; a null text has none."""
    texts = [t or b"" for t in texts]
    raw = np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", np.uint8)
    blank = table[raw] == 32
    edges = np.flatnonzero(blank[1:] != blank[:-1]) + 1
    starts, ends = edges[0::2], edges[1::2]
    text_starts = np.cumsum([1] + [len(t) + 1 for t in texts])
    return Words(raw, starts, ends, np.searchsorted(starts, text_starts), text_starts)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


_BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def rolling(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Karp-Rabin hashes of ``values[start:end]`` for many ranges, from one running sum."""
    global _powers, _inverses
    if len(_powers) <= len(values):
        size = max(2 * len(values), GROUP_BYTES * 2)
        factors = np.full(size, _BASE, np.uint64)
        factors[0] = 1
        _powers = np.cumprod(factors)
        factors[1:] = pow(_BASE, -1, 1 << 64)
        _inverses = np.cumprod(factors)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers[:len(values)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _inverses[starts])


def word_hashes(words: Words, table: np.ndarray = SPACED) -> np.ndarray:
    """One 64-bit hash per word."""
    return rolling(_BYTE_VALUES[table[words.raw]], words.starts, words.ends)


def windows(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words that stays inside one text, and the word it starts at."""
    room = np.repeat(first[1:], np.diff(first)) - np.arange(len(hashes))
    at = np.flatnonzero(room >= size)
    return rolling(hashes, at, at + size), at


def groups(batches: Iterable[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """Slices of the batches that hold about a megabyte of text each, one row at least."""
    for batch in batches:
        sizes = [x.as_buffer().size if x.is_valid else 0 for x in batch.column(text)]
        start = filled = 0
        for row, size in enumerate(sizes):
            if filled and filled + size > GROUP_BYTES:
                yield batch.slice(start, row - start)
                start, filled = row, 0
            filled += size + 1
        if start < len(sizes):
            yield batch.slice(start)


def text_bytes(docs: DataFrame, *columns: str) -> DataFrame:
    """The named columns and the text as bytes, which needs no decoding in Python."""
    return docs.select(*columns, F.col("text").cast("string").cast("binary").alias("text"))


def free_name(table: DataFrame, name: str) -> str:
    """``name``, or the first of ``name_1``, ``name_2``, ... that is no column of the table yet."""
    taken = {column.lower() for column in table.columns}
    return next(n for n in (name, *(f"{name}_{i}" for i in range(1, len(taken) + 2))) if n not in taken)


def key_filter(keys: DataFrame):
    """A broadcast mask of fixed size that tells which 64-bit keys may be in ``keys``.

    It holds 4 million slots however many keys there are, so its size is
    bounded; a join decides about the keys it lets through.
    """
    slot = F.pmod(F.col(keys.columns[0]), F.lit(FILTER_SLOTS)).cast("int").alias("slot")
    mask = np.zeros(FILTER_SLOTS, bool)
    mask[keys.select(slot).distinct().toPandas()["slot"].to_numpy(np.int64)] = True
    return keys.sparkSession.sparkContext.broadcast(mask)


def passing(hashes: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Which hashes a :func:`key_filter` mask lets through."""
    return mask[(hashes & np.uint64(FILTER_SLOTS - 1)).astype(np.int64)]
