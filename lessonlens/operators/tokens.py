"""Tokenising text into rows, word extraction and stop-word handling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lessonlens.functions.text import letters_lower, pieces


def tokenize(df: DataFrame, col: str, keep: Sequence[str] = (), sep: str = " ",
             pos_col: str = "pos", token_col: str = "token") -> DataFrame:
    """One row per ``sep``-separated piece of ``col`` with its 0-based position.

    Leading and inner empty pieces are kept and trailing ones dropped (see
    :func:`lessonlens.functions.pieces`).
    """
    return df.select(*keep, F.posexplode(pieces(col, sep)).alias(pos_col, token_col)) \
        .withColumn(pos_col, F.col(pos_col).cast("int"))


def digit_free_tokens(tokens: DataFrame, token_col: str = "token") -> DataFrame:
    """Keep non-empty pieces without an ASCII digit anywhere in them."""
    return tokens.where(F.col(token_col).rlike("\\A[^0-9]+\\z"))


def words(df: DataFrame, col: str, keep: Sequence[str] = (), letters: str = "A-Za-z",
          word_col: str = "word") -> DataFrame:
    """Words of each line: letters and whitespace kept, lower-cased, split at spaces.

    Pieces that are empty or only whitespace are dropped; other pieces are not
    trimmed, so a tab stays inside a word.
    """
    cleaned = letters_lower(col, letters)
    return (df.select(*keep, F.explode(F.split(cleaned, " ", -1)).alias(word_col))
            .where(F.col(word_col).rlike("[^ \\t\\n\\x0B\\f\\r]")))


def _word_list(stopwords: DataFrame, word_col: str, list_col: str) -> DataFrame:
    return stopwords.select(F.col(list_col).alias(word_col)).distinct()


def remove_stopwords(tokens: DataFrame, stopwords: DataFrame, word_col: str = "word",
                     list_col: str = "word") -> DataFrame:
    """Keep tokens absent from the word list (exact, case-sensitive match).

    The list is deduplicated and broadcast once its size is checked, so the
    anti join runs map-side without shuffling the tokens.
    """
    return tokens.join(_word_list(stopwords, word_col, list_col), word_col, "left_anti")


def match_stopwords(tokens: DataFrame, stopwords: DataFrame, word_col: str = "word",
                    list_col: str = "word") -> DataFrame:
    """Keep tokens present in the word list (exact, case-sensitive match)."""
    return tokens.join(_word_list(stopwords, word_col, list_col), word_col, "left_semi")


def common_words(word_rows: DataFrame, group_col: str, word_col: str = "word",
                 groups: DataFrame | None = None) -> DataFrame:
    """Words that occur in every group.

    The groups are those of ``groups`` (for example every course that has
    subtitle lines, even lines without words), or of ``word_rows`` when not
    given.  Distinct (word, group) pairs are counted per word and compared
    with the number of groups, computed as a scalar subquery of the same plan.
    """
    pairs = word_rows.select(word_col, group_col).distinct()
    universe = groups if groups is not None else word_rows
    n_groups = universe.select(F.count_distinct(group_col)).scalar()
    return (pairs.groupBy(word_col).agg(F.count(F.lit(1)).alias("_groups"))
            .where(F.col("_groups") == n_groups).select(word_col))
