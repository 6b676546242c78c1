"""Subtitle text: keyword rankings, stop words, tokens and markup lines.

Subtitle files arrive line by line: cue numbers, timing lines
(``00:01:02,500 --> 00:01:05,000``), one or two speech lines and a blank
line.  Words are extracted per line (see :func:`lessonlens.operators.words`);
every ranking breaks ties by the word so results are repeatable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lessonlens.functions.text import (
    is_cue_line,
    is_timing_line,
    line_kind,
    non_blank,
    pieces,
    strip_control,
    word_chars_lower,
)
from lessonlens.operators.ranking import top_k, top_k_per_group
from lessonlens.operators.tokens import (
    common_words,
    match_stopwords,
    remove_stopwords,
    tokenize,
    words,
)
from lessonlens.sources.tables import read_table


def word_counts(word_rows: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Occurrences per word (and per ``keys``)."""
    return word_rows.groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("occurrences"))


def _ranked(counts: DataFrame, k: int) -> DataFrame:
    best = top_k(counts, [F.col("occurrences").desc(), F.col("word").asc()], k)
    return best.select("rank", "word", "occurrences")


def keyword_ranking(lines: DataFrame, stopwords: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words that are not in the stop list."""
    kept = remove_stopwords(words(lines, "line"), stopwords)
    return _ranked(word_counts(kept), k)


def word_char_tokens(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Words of speech lines: cue and timing lines dropped, pieces reduced to [A-Za-z0-9_]."""
    speech = lines.where(~is_cue_line("line") & ~is_timing_line("line"))
    split = speech.select(*keep, F.explode(F.split(strip_control("line"), " ", -1)).alias("piece"))
    return split.select(*keep, word_chars_lower("piece").alias("word")).where(F.col("word") != "")


def keyword_ranking_word_chars(lines: DataFrame, stopwords: DataFrame, k: int = 10) -> DataFrame:
    """Keyword ranking over word characters, after dropping subtitle markup."""
    kept = remove_stopwords(word_char_tokens(lines), stopwords)
    return _ranked(word_counts(kept), k)


def derive_stop_words(lines: DataFrame) -> DataFrame:
    """Words that occur in the subtitles of every course."""
    return common_words(words(lines, "line", keep=("course_id",)), "course_id", groups=lines)


def keyword_ranking_derived_stops(lines: DataFrame, k: int = 10) -> DataFrame:
    """Keyword ranking that drops the words common to every course.

    Words are counted per course once; a word's rows then give both its
    occurrences and the number of courses that use it.
    """
    per_course = word_counts(words(lines, "line", keep=("course_id",)), ("course_id",))
    courses = lines.select(F.count_distinct("course_id")).scalar()
    counts = per_course.groupBy("word").agg(F.sum("occurrences").alias("occurrences"),
                                            F.count("course_id").alias("courses"))
    return _ranked(counts.where(F.col("courses") < courses), k)


def subtitle_search_index(lines: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Per word and file: how often it is spoken, and the start times of the lines that hold it.

    A line starts with the last timing line above it in its file; lines above
    the first one are left out.  A file holds the subtitles of one lecture, so
    the window that carries the times down sees few lines.
    """
    text = strip_control("line")
    hours, minutes, seconds, millis = [F.substring(text, at, n).cast("bigint")
                                       for at, n in ((1, 2), (4, 2), (7, 2), (10, 3))]
    start = ((hours * 60 + minutes) * 60 + seconds) * 1000 + millis
    above = (Window.partitionBy("course_id", "file_name").orderBy("line_no")
             .rangeBetween(Window.unboundedPreceding, -1))
    # Of timing lines with one line number the earliest time counts.
    timing = F.when(is_timing_line("line"), F.struct("line_no", (-start).alias("minus_start")))
    spoken = (lines.select("course_id", "file_name", "line", is_timing_line("line").alias("is_timing"),
                           (-F.max(timing).over(above)["minus_start"]).alias("start_ms"))
              .where(~F.col("is_timing") & F.col("start_ms").isNotNull()))
    kept = remove_stopwords(words(spoken, "line", keep=("course_id", "file_name", "start_ms")), stopwords)
    return kept.groupBy("word", "course_id", "file_name").agg(
        F.count("*").alias("occurrences"), F.sort_array(F.collect_set("start_ms")).alias("starts_ms"))


def keyword_ranking_per_course(lines: DataFrame, stopwords: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` non-stop words of each course.

    Each task forwards at most ``k`` words per course to the final ranking
    (a partial group limit), so a course with a huge vocabulary is never
    sorted whole by one task.
    """
    kept = remove_stopwords(words(lines, "line", keep=("course_id",)), stopwords)
    counts = word_counts(kept, ("course_id",))
    order = [F.col("occurrences").desc(), F.col("word").asc()]
    return top_k_per_group(counts, ["course_id"], order, k).select(
        "course_id", "rank", "word", "occurrences")


def subtitle_tokens(lines: DataFrame) -> DataFrame:
    """One row per space-separated piece with its line id and position."""
    return tokenize(lines, "line", keep=("line_id",))


def subtitle_token_count(lines: DataFrame) -> DataFrame:
    """Lines, pieces and non-blank pieces over the whole table."""
    p = pieces("line")
    return lines.agg(F.count(F.lit(1)).alias("lines"),
                     F.coalesce(F.sum(F.size(p)), F.lit(0)).cast("bigint").alias("tokens"),
                     F.coalesce(F.sum(F.size(F.filter(p, non_blank))), F.lit(0)).cast("bigint")
                     .alias("non_blank_tokens"))


def subtitle_markup_lines(lines: DataFrame) -> DataFrame:
    """Cue, timing, speech and blank lines per subtitle file."""
    kind = line_kind("line")
    counts = [F.count(F.when(kind == k, 1)).alias(f"{k}_lines")
              for k in ("cue", "timing", "speech", "blank")]
    return lines.groupBy("file_name", "course_id").agg(*counts)


def stop_word_matches(lines: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Occurrences of each stop word in the subtitles."""
    return word_counts(match_stopwords(words(lines, "line"), stopwords))


def approx_vocabulary_size(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct words per course (HyperLogLog++ sketches)."""
    return (words(lines, "line", keep=("course_id",)).groupBy("course_id")
            .agg(F.approx_count_distinct("word", rsd).cast("bigint").alias("distinct_words")))


# ---------------------------------------------------------------- table jobs

def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "subtitle_lines")


def _stops(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "stop_words")


def keyword_ranking_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten most frequent subtitle words outside the stored stop list."""
    return keyword_ranking(_lines(spark, base_dir), _stops(spark, base_dir))


def keyword_ranking_word_chars_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten most frequent words of speech lines, keeping digits and underscores inside words."""
    return keyword_ranking_word_chars(_lines(spark, base_dir), _stops(spark, base_dir))


def derive_stop_words_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that occur in the subtitles of every course: a stop list derived from the text."""
    return derive_stop_words(_lines(spark, base_dir))


def keyword_ranking_derived_stops_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten most frequent subtitle words after removing the words common to every course."""
    return keyword_ranking_derived_stops(_lines(spark, base_dir))


def keyword_ranking_per_course_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten most frequent non-stop words of each course's subtitles."""
    return keyword_ranking_per_course(_lines(spark, base_dir), _stops(spark, base_dir))


def subtitle_tokens_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every space-separated piece of every subtitle line, with its line id and position."""
    return subtitle_tokens(_lines(spark, base_dir))


def subtitle_token_count_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Totals of subtitle lines, space-separated pieces and non-blank pieces."""
    return subtitle_token_count(_lines(spark, base_dir))


def subtitle_markup_lines_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cue-number, timing, speech and blank lines per subtitle file."""
    return subtitle_markup_lines(_lines(spark, base_dir))


def stop_word_matches_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each stop word occurs in the subtitles."""
    return stop_word_matches(_lines(spark, base_dir), _stops(spark, base_dir))


def approx_vocabulary_size_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate number of distinct words per course (1% relative error)."""
    return approx_vocabulary_size(_lines(spark, base_dir))


def subtitle_search_index_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lectures and moments where each word that is not a stop word is spoken."""
    return subtitle_search_index(read_table(spark, base_dir, "subtitle_lines"), read_table(spark, base_dir, "stop_words"))


# ------------------------------------- expected results as SQL (run by DuckDB in tests)

WORDS_SQL = """
SELECT course_id, w AS word FROM (
  SELECT course_id, unnest(string_split(lower(regexp_replace(line, '[^a-zA-Z \\t\\n\\x0B\\f\\r]', '', 'g')), ' ')) AS w
  FROM subtitle_lines)
WHERE regexp_matches(w, '[^ \\t\\n\\x0B\\f\\r]')
"""

KEYWORD_RANKING_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY occurrences DESC, word) AS INTEGER) AS rank, word, occurrences
FROM (SELECT word, count(*) AS occurrences FROM ({WORDS_SQL})
      WHERE word NOT IN (SELECT word FROM stop_words) GROUP BY word)
QUALIFY rank <= 10
"""

_SPEECH_SQL = """
SELECT unnest(string_split(regexp_replace(line, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'), ' ')) AS piece
FROM subtitle_lines
WHERE NOT regexp_full_match(regexp_replace(line, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'), '[0-9]+')
  AND NOT regexp_full_match(regexp_replace(line, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'),
        '[0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3} --> [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3}')
"""

KEYWORD_RANKING_WORD_CHARS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY occurrences DESC, word) AS INTEGER) AS rank, word, occurrences
FROM (SELECT word, count(*) AS occurrences
      FROM (SELECT lower(regexp_replace(piece, '[^A-Za-z0-9_]', '', 'g')) AS word FROM ({_SPEECH_SQL}))
      WHERE word <> '' AND word NOT IN (SELECT word FROM stop_words) GROUP BY word)
QUALIFY rank <= 10
"""

DERIVE_STOP_WORDS_SQL = f"""
SELECT word FROM ({WORDS_SQL}) GROUP BY word
HAVING count(DISTINCT course_id) = (SELECT count(DISTINCT course_id) FROM subtitle_lines)
"""

KEYWORD_RANKING_DERIVED_STOPS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY occurrences DESC, word) AS INTEGER) AS rank, word, occurrences
FROM (SELECT word, count(*) AS occurrences FROM ({WORDS_SQL})
      WHERE word NOT IN ({DERIVE_STOP_WORDS_SQL}) GROUP BY word)
QUALIFY rank <= 10
"""

KEYWORD_RANKING_PER_COURSE_SQL = f"""
SELECT course_id, CAST(row_number() OVER (PARTITION BY course_id ORDER BY occurrences DESC, word)
                       AS INTEGER) AS rank, word, occurrences
FROM (SELECT course_id, word, count(*) AS occurrences FROM ({WORDS_SQL})
      WHERE word NOT IN (SELECT word FROM stop_words) GROUP BY course_id, word)
QUALIFY rank <= 10
"""

_PIECES_SQL = """CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                 ELSE string_split(rtrim(line, ' '), ' ') END"""

SUBTITLE_TOKENS_SQL = f"""
SELECT line_id, CAST(generate_subscripts(p, 1) - 1 AS INTEGER) AS pos, unnest(p) AS token
FROM (SELECT line_id, {_PIECES_SQL} AS p FROM subtitle_lines)
"""

SUBTITLE_TOKEN_COUNT_SQL = f"""
SELECT count(*) AS lines, CAST(coalesce(sum(len({_PIECES_SQL})), 0) AS BIGINT) AS tokens,
       CAST(coalesce(sum(len(list_filter({_PIECES_SQL}, lambda t: regexp_matches(t, '[^\\x00-\\x20]')))), 0)
            AS BIGINT) AS non_blank_tokens
FROM subtitle_lines
"""

SUBTITLE_MARKUP_LINES_SQL = """
WITH t AS (SELECT file_name, course_id,
                  regexp_replace(line, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS s
           FROM subtitle_lines),
k AS (SELECT file_name, course_id,
             CASE WHEN regexp_full_match(s, '[0-9]+') THEN 'cue'
                  WHEN regexp_full_match(s, '[0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3} --> [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3}') THEN 'timing'
                  WHEN s = '' THEN 'blank' ELSE 'speech' END AS kind FROM t)
SELECT file_name, course_id, count(*) FILTER (kind = 'cue') AS cue_lines,
       count(*) FILTER (kind = 'timing') AS timing_lines,
       count(*) FILTER (kind = 'speech') AS speech_lines,
       count(*) FILTER (kind = 'blank') AS blank_lines
FROM k GROUP BY file_name, course_id
"""

STOP_WORD_MATCHES_SQL = f"""
SELECT word, count(*) AS occurrences FROM ({WORDS_SQL})
WHERE word IN (SELECT word FROM stop_words) GROUP BY word
"""

SUBTITLE_SEARCH_INDEX_SQL = r"""
WITH l AS (SELECT *, regexp_extract(line, '^[\x00-\x20]*([0-9]{2}):([0-9]{2}):([0-9]{2}),([0-9]{3}) --> '
                  || '[0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3}[\x00-\x20]*$', ['h', 'm', 's', 'ms']) AS t
           FROM subtitle_lines),
timing AS (SELECT course_id, file_name, line_no,
                  min(((t.h::BIGINT * 60 + t.m::BIGINT) * 60 + t.s::BIGINT) * 1000 + t.ms::BIGINT) AS start_ms
           FROM l WHERE t.h <> '' GROUP BY 1, 2, 3),
spoken AS (SELECT l.course_id, l.file_name, start_ms, line FROM l ASOF JOIN timing
           ON l.course_id = timing.course_id AND l.file_name = timing.file_name AND l.line_no > timing.line_no
           WHERE l.t.h = ''),
w AS (SELECT course_id, file_name, start_ms,
             unnest(string_split(lower(regexp_replace(line, '[^A-Za-z \t\n\x0B\f\r]', '', 'g')), ' ')) AS word
      FROM spoken)
SELECT word, course_id, file_name, count(*) AS occurrences, list_sort(list(DISTINCT start_ms)) AS starts_ms
FROM w WHERE regexp_matches(word, '[a-z]') AND word NOT IN (SELECT word FROM stop_words) GROUP BY ALL
"""
