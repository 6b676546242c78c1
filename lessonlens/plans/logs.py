"""Application log lines: levels, messages, date texts and tokens.

A line's level is the text before its first ',' or ':' (the whole line when it
has neither), kept exactly -- case and spaces included -- so that malformed
agents show up as their own levels instead of being silently merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lessonlens.functions.text import count_message, log_date_text, log_level, pieces
from lessonlens.operators.grouping import collect_by
from lessonlens.operators.tokens import digit_free_tokens, tokenize
from lessonlens.sources.tables import read_table

_DIGIT_FREE = "\\A[^0-9]+\\z"


def level_counts(lines: DataFrame, name: str = "lines") -> DataFrame:
    """Lines per level."""
    return lines.groupBy(log_level("line").alias("level")).agg(F.count(F.lit(1)).alias(name))


def level_messages(lines: DataFrame) -> DataFrame:
    """Per level, ``'<level> has <n> instances'``."""
    counts = level_counts(lines, "instances")
    return counts.select("level", "instances",
                         count_message("level", "instances").alias("message"))


def _hour_of(c: str):
    """A zone-free timestamp truncated to its hour (no session time zone involved)."""
    t = F.col(c)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t),
                                F.lit(0), F.lit(0))


def level_datetimes(lines: DataFrame) -> DataFrame:
    """Sorted date texts per level and arrival hour.

    Each (level, hour) list is gathered by one task: its size is bounded by
    one hour of one level's lines.
    """
    keyed = lines.select(log_level("line").alias("level"),
                         _hour_of("received_at").alias("received_hour"),
                         log_date_text("line", absent=F.lit("")).alias("date_text"))
    return collect_by(keyed, ["level", "received_hour"], "date_text", "datetimes")


def hourly_level_trend(lines: DataFrame) -> DataFrame:
    """Lines per level and arrival hour, with the previous hour's count and the change.

    The previous hour is the preceding clock hour, so an hour without lines
    of a level counts as 0 rather than being skipped.  Ordering runs within a
    level over its hourly counts, at most one row per hour.
    """
    counts = lines.groupBy(log_level("line").alias("level"),
                           _hour_of("received_at").alias("received_hour")) \
        .agg(F.count(F.lit(1)).alias("lines"))
    by_level = Window.partitionBy("level").orderBy("received_hour")
    prev_hour = F.lag("received_hour").over(by_level)
    prev_lines = F.lag("lines").over(by_level)
    one_hour_before = F.col("received_hour") - F.expr("INTERVAL 1 HOUR")
    previous = F.when(prev_hour == one_hour_before, prev_lines).otherwise(F.lit(0))
    return counts.select("level", "received_hour", "lines",
                         previous.cast("bigint").alias("previous_hour_lines"),
                         (F.col("lines") - previous).cast("bigint").alias("change"))


def token_occurrences(lines: DataFrame) -> DataFrame:
    """Digit-free space-separated pieces and how often each occurs."""
    tokens = digit_free_tokens(tokenize(lines, "line"))
    return tokens.groupBy("token").agg(F.count(F.lit(1)).alias("occurrences"))


def host_token_counts(lines: DataFrame) -> DataFrame:
    """Per host: lines, pieces and digit-free pieces (no row explosion needed)."""
    p = pieces("line")
    return lines.groupBy("host").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.size(p)).cast("bigint").alias("tokens"),
        F.sum(F.size(F.filter(p, lambda t: t.rlike(_DIGIT_FREE)))).cast("bigint")
        .alias("digit_free_tokens"))


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "log_lines")


def log_level_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log lines per level."""
    return level_counts(_lines(spark, base_dir))


def log_level_messages_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per level, the message '<level> has <n> instances'."""
    return level_messages(_lines(spark, base_dir))


def log_level_datetimes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sorted date texts of the log lines per level and arrival hour."""
    return level_datetimes(_lines(spark, base_dir))


def log_level_hourly_trend_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines per level and arrival hour with the change from the previous hour."""
    return hourly_level_trend(_lines(spark, base_dir))


def log_digit_free_tokens_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digit-free space-separated pieces of log lines with their counts."""
    return token_occurrences(_lines(spark, base_dir))


def log_token_count_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines, pieces and digit-free pieces per host."""
    return host_token_counts(_lines(spark, base_dir))


LEVEL_SQL = "regexp_extract(line, '^([^,:]*)', 1)"

LOG_LEVEL_COUNTS_SQL = f"SELECT {LEVEL_SQL} AS level, count(*) AS lines FROM log_lines GROUP BY 1"

LOG_LEVEL_MESSAGES_SQL = f"""
SELECT level, instances, level || ' has ' || instances || ' instances' AS message
FROM (SELECT {LEVEL_SQL} AS level, count(*) AS instances FROM log_lines GROUP BY 1)
"""

LOG_LEVEL_DATETIMES_SQL = f"""
SELECT {LEVEL_SQL} AS level, date_trunc('hour', received_at) AS received_hour,
       list_sort(list(CASE WHEN regexp_matches(line, '[,:]')
                      THEN trim(regexp_extract(line, '^[^,:]*[,:](.*)$', 1, 's')) ELSE '' END))
           AS datetimes
FROM log_lines GROUP BY 1, 2
"""

_PIECES_SQL = """CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                 ELSE string_split(rtrim(line, ' '), ' ') END"""

LOG_LEVEL_HOURLY_TREND_SQL = f"""
WITH c AS (SELECT {LEVEL_SQL} AS level, date_trunc('hour', received_at) AS received_hour,
                  count(*) AS lines FROM log_lines GROUP BY 1, 2)
SELECT a.level, a.received_hour, a.lines, CAST(coalesce(b.lines, 0) AS BIGINT) AS previous_hour_lines,
       CAST(a.lines - coalesce(b.lines, 0) AS BIGINT) AS change
FROM c a LEFT JOIN c b ON a.level = b.level AND b.received_hour = a.received_hour - INTERVAL 1 HOUR
"""

LOG_DIGIT_FREE_TOKENS_SQL = f"""
SELECT token, count(*) AS occurrences
FROM (SELECT unnest({_PIECES_SQL}) AS token FROM log_lines)
WHERE regexp_full_match(token, '[^0-9]+') GROUP BY token
"""

LOG_TOKEN_COUNT_SQL = f"""
SELECT host, count(*) AS lines, CAST(sum(len({_PIECES_SQL})) AS BIGINT) AS tokens,
       CAST(sum(len(list_filter({_PIECES_SQL}, lambda t: regexp_full_match(t, '[^0-9]+'))))
            AS BIGINT) AS digit_free_tokens
FROM log_lines GROUP BY host
"""
