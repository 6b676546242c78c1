"""Streaming log analysis: sliding level counts and a continuous line ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lessonlens.functions.text import log_date_text, log_level
from lessonlens.session import fresh_location
from lessonlens.sources.sinks import read_current
from lessonlens.sources.streams import table_stream
from lessonlens.streaming.sinks import change_log_writer, latest_values, run, table_writer

WINDOW_KEY = ("window_start", "level")
WINDOW_COLUMNS = ("window_start", "window_end", "level", "lines")


def sliding_level_counts(lines: DataFrame, window: str = "20 seconds",
                         slide: str = "5 seconds", ts: str = "received_at") -> DataFrame:
    """Lines per level in sliding, epoch-aligned, half-open windows of ``ts``.

    Works on a stream or a table.  Without a watermark every delayed line
    still counts in its windows; the state keeps every window.
    """
    w = F.window(ts, window, slide)
    counts = lines.groupBy(w.alias("w"), log_level("line").alias("level")) \
        .agg(F.count(F.lit(1)).alias("lines"))
    return counts.select(F.col("w.start").alias("window_start"),
                         F.col("w.end").alias("window_end"), "level", "lines")


def split_lines(lines: DataFrame) -> DataFrame:
    """Each line with its level and trimmed date text (null when no separator)."""
    return lines.select("received_at", "host", "line", log_level("line").alias("level"),
                        log_date_text("line").alias("date_text"))


def run_sliding_level_counts(lines: DataFrame, state_dir: str) -> DataFrame:
    """Run the counts to the end of the input; return the current window counts.

    ``state_dir`` holds the checkpoint and the change log; rerunning with the
    same folder resumes after the last committed batch.
    """
    spark = lines.sparkSession
    log = f"{state_dir}/changes"
    run(change_log_writer(sliding_level_counts(lines), log, WINDOW_KEY), f"{state_dir}/checkpoint")
    return latest_values(spark, log, WINDOW_KEY, WINDOW_COLUMNS)


def run_log_ingest(lines: DataFrame, output: str, checkpoint: str) -> DataFrame:
    """Append split lines to a table partitioned by arrival date.

    The file sink records committed files in the checkpointed metadata log,
    so after a stop and restart each line is written exactly once.
    """
    spark = lines.sparkSession
    rows = split_lines(lines).withColumn("received_date", F.to_date("received_at"))
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .partitionBy("received_date").option("path", output))
    run(writer, checkpoint)
    return spark.read.parquet(output).select("received_at", "host", "line", "level", "date_text")


def log_incidents(lines: DataFrame, gap_minutes: int = 5) -> DataFrame:
    """A host's errors that follow each other within ``gap_minutes``, as one incident each.

    A late error can lengthen an incident or join two.  Errors are counted per
    host and incident; the other lines never reach the state.
    """
    level = F.upper(F.btrim(log_level("line"), F.lit(" ")))
    errors = lines.select("host", "received_at", level.alias("level")).where(F.col("level").isin("ERROR", "FATAL"))
    # Spark joins sessions that touch, but an error exactly at the end of the gap starts a new incident.
    session = F.session_window("received_at", f"{60 * gap_minutes - 1} seconds 999999 microseconds")
    return (errors.groupBy("host", session.alias("session"))
            .agg(F.min("received_at").alias("started_at"), F.max("received_at").alias("ended_at"),
                 F.count("*").alias("errors"), F.count_if(F.col("level") == "FATAL").alias("fatal_errors"))
            .drop("session"))


def run_log_incidents(lines: DataFrame, state_dir: str) -> DataFrame:
    """Publish the whole list of incidents anew after each micro-batch; return the last one.

    Starting again with the same ``state_dir`` goes on after the last finished batch.
    """
    run(table_writer(log_incidents(lines), f"{state_dir}/incidents"), f"{state_dir}/checkpoint")
    return read_current(lines.sparkSession, f"{state_dir}/incidents")


# With a state folder of its own, each call of a job goes on from the one before.


def sliding_log_level_counts_job(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stream the log table through the sliding counts."""
    return run_sliding_level_counts(table_stream(spark, base_dir, "log_lines"),
                                    state_dir or fresh_location(spark, "sliding_log_level_counts"))


def ingest_log_stream_job(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stream log lines, split into level and date text, into a table by arrival date."""
    state = state_dir or fresh_location(spark, "ingest_log_stream")
    return run_log_ingest(table_stream(spark, base_dir, "log_lines"), f"{state}/table",
                          f"{state}/checkpoint")


def log_incidents_job(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Follow the log and group each host's errors into incidents."""
    return run_log_incidents(table_stream(spark, base_dir, "log_lines"), state_dir or fresh_location(spark, "log_incidents"))


SLIDING_LOG_LEVEL_COUNTS_SQL = """
WITH l AS (SELECT received_at, regexp_extract(line, '^([^,:]*)', 1) AS level FROM log_lines),
w AS (SELECT time_bucket(INTERVAL 5 SECOND, received_at) - i * INTERVAL 5 SECOND AS window_start,
             level
      FROM l, range(4) r(i))
SELECT window_start, window_start + INTERVAL 20 SECOND AS window_end, level, count(*) AS lines
FROM w GROUP BY window_start, level
"""

INGEST_LOG_STREAM_SQL = """
SELECT received_at, host, line, regexp_extract(line, '^([^,:]*)', 1) AS level,
       CASE WHEN regexp_matches(line, '[,:]')
            THEN trim(regexp_extract(line, '^[^,:]*[,:](.*)$', 1, 's')) END AS date_text
FROM log_lines
"""

LOG_INCIDENTS_SQL = """
WITH errors AS (
  SELECT host, received_at, upper(trim(regexp_extract(line, '^([^,:]*)', 1), ' ')) AS level FROM log_lines
  WHERE upper(trim(regexp_extract(line, '^([^,:]*)', 1), ' ')) IN ('ERROR', 'FATAL')),
starts AS (
  SELECT *, coalesce(received_at - lag(received_at) OVER h >= INTERVAL 5 MINUTE, true) AS starts
  FROM errors WINDOW h AS (PARTITION BY host ORDER BY received_at)),
numbered AS (
  SELECT *, count(*) FILTER (starts) OVER (PARTITION BY host ORDER BY received_at ROWS UNBOUNDED PRECEDING) AS incident FROM starts)
SELECT host, min(received_at) AS started_at, max(received_at) AS ended_at, count(*) AS errors,
       count(*) FILTER (level = 'FATAL') AS fatal_errors
FROM numbered GROUP BY host, incident
"""
