"""Streaming watch time from view records: windows, leaderboards, ingest.

Each record with a payload stands for five seconds of viewing of the course
named by the payload (decoded as UTF-8, untouched).
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lessonlens.functions.keys import decimal_key, utf8_text
from lessonlens.operators.ranking import top_k_per_group
from lessonlens.plans.view_records import RECORD_ID, seconds_viewed
from lessonlens.session import fresh_location
from lessonlens.sources.sinks import append_new_rows
from lessonlens.sources.streams import table_stream
from lessonlens.streaming.sinks import append_changes, batch_writer, change_log_writer, latest_values, run

WINDOW_KEY = ("window_start", "course")
WINDOW_COLUMNS = ("window_start", "window_end", "course", "seconds_viewed")
MINUTE_KEY = ("minute", "course")
MINUTE_COLUMNS = (*MINUTE_KEY, "records")
BOARD_KEY = ("window_start", "rank")
BOARD_COLUMNS = ("window_start", "window_end", "rank", "course", "seconds_viewed")

# Window length and slide of the hourly leaderboard, in minutes.
HOUR_WINDOW_MINUTES = 60


def viewing_events(records: DataFrame) -> DataFrame:
    """(event_ts, course) of records that carry a course name."""
    return (records.where(F.col("record_value").isNotNull())
            .select(F.col("record_ts").alias("event_ts"),
                    utf8_text("record_value").alias("course")))


def windowed_watch_time(records: DataFrame, window: str, slide: str | None = None) -> DataFrame:
    """Seconds viewed per course in (tumbling or sliding) windows of event time."""
    events = viewing_events(records)
    w = F.window("event_ts", window, slide) if slide else F.window("event_ts", window)
    totals = events.groupBy(w.alias("w"), "course").agg(F.count(F.lit(1)).alias("_n"))
    return totals.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                         "course", seconds_viewed(F.col("_n")).alias("seconds_viewed"))


def minute_watch_time(records: DataFrame) -> DataFrame:
    """Records per course and event-time minute: the building block of hourly windows."""
    events = viewing_events(records)
    return events.groupBy(F.window("event_ts", "1 minute").start.alias("minute"), "course") \
        .agg(F.count(F.lit(1)).alias("records"))


def hourly_from_minutes(minutes: DataFrame, length: int = HOUR_WINDOW_MINUTES) -> DataFrame:
    """Sliding ``length``-minute windows (one per minute) from per-minute totals.

    A minute's records enter the window that starts ``length - 1`` minutes
    before it and leave the one that starts after it.  The running sum of
    these two changes per course is the total of every window up to the next
    change, so each minute total is shuffled as two rows and windows are only
    listed at the end.  A course has as many rows here as it has minutes,
    however many records they stand for.
    """
    one_minute = F.make_dt_interval(mins=F.lit(1))
    enters, leaves = F.col("minute") - F.make_dt_interval(mins=F.lit(length - 1)), F.col("minute") + one_minute
    changes = minutes.select("course", F.inline(F.array(
        F.struct(enters.alias("start"), F.col("records").alias("change")),
        F.struct(leaves.alias("start"), (-F.col("records")).alias("change")))))
    by_course = Window.partitionBy("course").orderBy("start")
    # The sum takes in all changes of one start; only the last of them has a later one next.
    steps = changes.select("course", "start", F.sum("change").over(by_course).alias("n"),
                           F.lead("start").over(by_course).alias("next"))
    totals = (steps.where((F.col("n") > 0) & (F.col("next") > F.col("start")))
              .select("course", "n", F.explode(F.sequence("start", F.col("next") - one_minute, one_minute))
                      .alias("window_start")))
    return totals.select("window_start",
                         (F.col("window_start") + F.make_dt_interval(mins=F.lit(length))).alias("window_end"),
                         "course", seconds_viewed(F.col("n")).alias("seconds_viewed"))


def leaderboard(totals: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` courses with the most seconds in each window (ties by course)."""
    order = [F.col("seconds_viewed").desc(), F.col("course").asc()]
    ranked = top_k_per_group(totals, ["window_start"], order, k)
    return ranked.select("window_start", "window_end", "rank", "course", "seconds_viewed")


def decoded_records(records: DataFrame) -> DataFrame:
    """Ingest shape: record id, time, catalogue course id, payload course, seconds."""
    return records.select(*RECORD_ID, "record_ts",
                          decimal_key("record_key").alias("course_id"),
                          utf8_text("record_value").alias("course"),
                          seconds_viewed().alias("seconds_viewed"))


# ------------------------------------------------------------------ runners

def run_windowed_watch_time(records: DataFrame, state_dir: str, window: str,
                            slide: str | None = None) -> DataFrame:
    """Update-mode windowed totals to a change log; return the current totals."""
    spark = records.sparkSession
    log = f"{state_dir}/changes"
    run(change_log_writer(windowed_watch_time(records, window, slide), log, WINDOW_KEY),
        f"{state_dir}/checkpoint")
    return latest_values(spark, log, WINDOW_KEY, WINDOW_COLUMNS)


def run_minute_totals(records: DataFrame, state_dir: str) -> DataFrame:
    """Keep records per (minute, course) in streaming state; return the current totals.

    The state holds one row per minute and course -- a sixtieth of the rows
    that hourly windows sliding by a minute would need -- and the hourly
    windows are derived from it exactly (:func:`hourly_from_minutes`).
    """
    spark = records.sparkSession
    log = f"{state_dir}/minutes"
    run(change_log_writer(minute_watch_time(records), log, MINUTE_KEY), f"{state_dir}/checkpoint")
    return latest_values(spark, log, MINUTE_KEY, MINUTE_COLUMNS)


def run_hourly_watch_time(records: DataFrame, state_dir: str) -> DataFrame:
    """Seconds per course in 60-minute windows sliding by a minute, from minute state."""
    return hourly_from_minutes(run_minute_totals(records, state_dir))


def changed_boards(changed: DataFrame, log_path: str, k: int = 50, length: int = HOUR_WINDOW_MINUTES) -> DataFrame:
    """Leaderboards of the windows that hold one of the ``changed`` minutes, from the minute totals logged so far.

    Only minutes that share such a window are read and ranked.
    """
    def minutes_around(before: int, after: int, name: str) -> DataFrame:
        first, last = (F.col("minute") + F.make_dt_interval(mins=F.lit(m)) for m in (-before, after))
        return (changed.select("minute").distinct()
                .select(F.explode(F.sequence(first, last, F.make_dt_interval(mins=F.lit(1)))).alias(name)).distinct())

    first, last = changed.agg(F.min("minute"), F.max("minute")).first()
    if first is None:
        return leaderboard(hourly_from_minutes(changed, length), k)
    reach = datetime.timedelta(minutes=length - 1)
    totals = latest_values(changed.sparkSession, log_path, MINUTE_KEY, MINUTE_COLUMNS,
                           F.col("minute").between(first - reach, last + reach))
    windows = hourly_from_minutes(totals.join(minutes_around(length - 1, length - 1, "minute"), "minute", "left_semi"), length)
    return leaderboard(windows.join(minutes_around(length - 1, 0, "window_start"), "window_start", "left_semi"), k)


def run_leaderboard(records: DataFrame, state_dir: str, k: int = 50) -> DataFrame:
    """Publish the leaderboard of every window that a micro-batch changed, right after that batch.

    Streaming state holds the records per minute and course.  Boards go to
    ``<state_dir>/boards``; :func:`published_leaderboard` reads the latest one of
    each window at any time.
    """
    minutes = f"{state_dir}/minutes"

    def publish(batch: DataFrame, batch_id: int) -> None:
        changed = append_changes(batch, batch_id, minutes, MINUTE_KEY)
        append_changes(changed_boards(changed, minutes, k), batch_id, f"{state_dir}/boards", BOARD_KEY)

    run(minute_watch_time(records).writeStream.outputMode("update").foreachBatch(publish), f"{state_dir}/checkpoint")
    return published_leaderboard(records.sparkSession, state_dir)


def published_leaderboard(spark: SparkSession, state_dir: str) -> DataFrame:
    """Each window's last published board.

    Totals only grow, so a later board is never shorter and replaces every rank of the one before.
    """
    return latest_values(spark, f"{state_dir}/boards", BOARD_KEY, BOARD_COLUMNS)


def watermarked_watch_time(records: DataFrame, delay: str = "10 minutes",
                           window: str = "30 seconds") -> DataFrame:
    """Tumbling watch time that drops records later than the watermark.

    Once the watermark (latest event time seen minus ``delay``) passes a
    window's end, its state is discarded and further records of it are ignored.
    """
    events = viewing_events(records).withColumn("event_ts", F.col("event_ts").cast("timestamp"))
    totals = (events.withWatermark("event_ts", delay)
              .groupBy(F.window("event_ts", window).alias("w"), "course")
              .agg(F.count(F.lit(1)).alias("_n")))
    return totals.select(F.col("w.start").cast("timestamp_ntz").alias("window_start"),
                         F.col("w.end").cast("timestamp_ntz").alias("window_end"),
                         "course", seconds_viewed(F.col("_n")).alias("seconds_viewed"))


def run_watermarked_watch_time(records: DataFrame, state_dir: str,
                               delay: str = "10 minutes") -> DataFrame:
    """Watch time without records that arrive too late; windows still open at the end are included."""
    log = f"{state_dir}/changes"
    run(change_log_writer(watermarked_watch_time(records, delay), log, WINDOW_KEY), f"{state_dir}/checkpoint")
    return latest_values(records.sparkSession, log, WINDOW_KEY, WINDOW_COLUMNS)


def run_record_ingest(records: DataFrame, output: str, checkpoint: str) -> DataFrame:
    """Append each distinct record once to a table partitioned by event date.

    Every micro-batch drops copies within itself and then appends only the
    records not yet stored (checked against the dates the batch touches).
    The table itself is the de-duplication state: nothing grows in the
    stream's state store, and replaying a batch after a failure writes
    nothing twice.  The comparison reads only the key columns of the
    batch's dates within the batch's offset range; files are appended in
    offset order, so Parquet statistics skip most of a day's row groups.
    """
    spark = records.sparkSession
    key = [*RECORD_ID, "event_date"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = decoded_records(batch).withColumn("event_date", F.to_date("record_ts")).persist()
        try:
            low, high = rows.agg(F.min("kafka_offset"), F.max("kafka_offset")).first()
            if low is None:
                return
            append_new_rows(rows, output, key, partition_by=["event_date"], prune_on="event_date",
                            existing_filter=F.col("kafka_offset").between(low, high))
        finally:
            rows.unpersist()

    run(batch_writer(records, handle), checkpoint)
    return spark.read.parquet(output).select(*RECORD_ID, "record_ts", "course_id", "course",
                                             "seconds_viewed")


# ---------------------------------------------------------------- table jobs
# With a state folder of its own, each call of a job goes on from the one before.

def _records(spark: SparkSession, base_dir: str) -> DataFrame:
    return table_stream(spark, base_dir, "view_records")


def tumbling_watch_time_job(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stream view records into 30-second watch-time windows; return the current totals."""
    return run_windowed_watch_time(_records(spark, base_dir),
                                   state_dir or fresh_location(spark, "tumbling_watch_time"), "30 seconds")


def sliding_watch_time_job(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stream view records into hourly windows sliding by a minute; return the current totals."""
    return run_hourly_watch_time(_records(spark, base_dir),
                                 state_dir or fresh_location(spark, "sliding_watch_time"))


def watch_time_leaderboard_job(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stream view records and publish the top 50 courses of each hourly window whenever it changes."""
    return run_leaderboard(_records(spark, base_dir), state_dir or fresh_location(spark, "watch_time_leaderboard"))


def watch_time_watermarked_job(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stream view records into 30-second windows that ignore records over ten minutes late."""
    return run_watermarked_watch_time(_records(spark, base_dir),
                                      state_dir or fresh_location(spark, "watch_time_watermarked"))


def ingest_view_records_job(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stream view records into a table holding each record once."""
    state = state_dir or fresh_location(spark, "ingest_view_records")
    return run_record_ingest(_records(spark, base_dir), f"{state}/table", f"{state}/checkpoint")


# ------------------------------------- expected results as SQL (run by DuckDB in tests)

TUMBLING_WATCH_TIME_SQL = """
SELECT time_bucket(INTERVAL 30 SECOND, record_ts) AS window_start,
       time_bucket(INTERVAL 30 SECOND, record_ts) + INTERVAL 30 SECOND AS window_end,
       decode(record_value) AS course, CAST(5 * count(*) AS BIGINT) AS seconds_viewed
FROM view_records WHERE record_value IS NOT NULL GROUP BY 1, 2, 3
"""

SLIDING_WATCH_TIME_SQL = """
WITH e AS (SELECT time_bucket(INTERVAL 1 MINUTE, record_ts) AS m, decode(record_value) AS course
           FROM view_records WHERE record_value IS NOT NULL),
w AS (SELECT m - i * INTERVAL 1 MINUTE AS window_start, course FROM e, range(60) r(i))
SELECT window_start, window_start + INTERVAL 60 MINUTE AS window_end, course,
       CAST(5 * count(*) AS BIGINT) AS seconds_viewed
FROM w GROUP BY window_start, course
"""

WATCH_TIME_LEADERBOARD_SQL = f"""
SELECT window_start, window_end,
       CAST(row_number() OVER (PARTITION BY window_start ORDER BY seconds_viewed DESC, course)
            AS INTEGER) AS rank, course, seconds_viewed
FROM ({SLIDING_WATCH_TIME_SQL})
QUALIFY rank <= 50
"""

INGEST_VIEW_RECORDS_SQL = """
SELECT DISTINCT kafka_partition, kafka_offset, record_ts,
       CASE WHEN regexp_full_match(decode(record_key), '[0-9]+')
            THEN TRY_CAST(decode(record_key) AS BIGINT) END AS course_id,
       decode(record_value) AS course, CAST(5 AS BIGINT) AS seconds_viewed
FROM view_records
"""
