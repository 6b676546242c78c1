"""View records from the message topic, processed in batch.

Each record stands for five seconds of viewing.  The topic redelivers
records, so (kafka_partition, kafka_offset) identifies a record and copies are
removed where a job counts records; decoding jobs keep every row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lessonlens.functions.keys import decimal_key, utf8_text
from lessonlens.functions.scoring import ratio
from lessonlens.sources.tables import read_table

# Seconds of viewing one record stands for.
SECONDS_PER_RECORD = 5

RECORD_ID = ("kafka_partition", "kafka_offset")


def seconds_viewed(n: Column | None = None) -> Column:
    """Seconds of viewing for ``n`` records (one record when ``n`` is None)."""
    return (F.lit(SECONDS_PER_RECORD) * (n if n is not None else F.lit(1))).cast("bigint")


def decode_view_records(records: DataFrame) -> DataFrame:
    """Course name from the payload, event time and seconds per record; all rows kept."""
    return records.select("kafka_partition", "kafka_offset",
                          F.col("record_ts").alias("event_ts"),
                          utf8_text("record_value").alias("course"),
                          seconds_viewed().alias("seconds_viewed"))


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per (partition, offset) of a projection that keeps both.

    Redelivered copies are identical rows, so a distinct over the columns
    the caller selected keeps exactly one row per record.  Unlike keeping
    the first payload per id, it plans as a hash aggregate with a partial
    step before the shuffle, so a record redelivered many times costs one
    row per task.
    """
    missing = [c for c in RECORD_ID if c not in records.columns]
    if missing:
        raise ValueError(f"distinct_records needs the record id columns, missing {missing}")
    return records.distinct()


def keyed_records(records: DataFrame) -> DataFrame:
    """Add ``course_id`` read from the record key's decimal digits."""
    return records.withColumn("course_id", decimal_key("record_key"))


def enrich_view_records(records: DataFrame, titles: DataFrame) -> DataFrame:
    """Attach the catalogue course id and title by record key; unknown keys keep their row."""
    keyed = keyed_records(records)
    names = titles.select("course_id", "title")
    return keyed.join(names, "course_id", "left").select(
        "kafka_partition", "kafka_offset", "record_ts", "course_id", "title",
        utf8_text("record_value").alias("payload_title"))


def course_watch_time_total(records: DataFrame) -> DataFrame:
    """Distinct records and seconds viewed per payload course name."""
    named = distinct_records(records.select(*RECORD_ID, "record_value")) \
        .where(F.col("record_value").isNotNull())
    counts = named.groupBy(utf8_text("record_value").alias("course")) \
        .agg(F.count(F.lit(1)).alias("records"))
    return counts.select("course", "records", seconds_viewed(F.col("records")).alias("seconds_viewed"))


def daily_course_watch_time(records: DataFrame, titles: DataFrame) -> DataFrame:
    """Distinct records and seconds viewed per event date and catalogue course."""
    keyed = keyed_records(distinct_records(records.select(*RECORD_ID, "record_key", "record_ts")))
    daily = (keyed.where(F.col("course_id").isNotNull())
             .groupBy(F.to_date("record_ts").alias("event_date"), "course_id")
             .agg(F.count(F.lit(1)).alias("records")))
    names = titles.select("course_id", "title")
    return daily.join(names, "course_id", "left").select(
        "event_date", "course_id", "title", "records",
        seconds_viewed(F.col("records")).alias("seconds_viewed"))


def course_peak_hours(records: DataFrame) -> DataFrame:
    """Per payload course, the hour of day with the most seconds viewed.

    Distinct records only; hours are those of the record time (0-23), and a
    tie goes to the earlier hour.  Hourly totals are a partial (course, hour)
    aggregate.  The peak is the maximum of ``records * 32 + (31 - hour)``,
    one long that orders by records and then by the earlier hour, so the
    per-course step is a plain hash aggregate: no sort or window, and a
    popular course sends at most 24 rows per task through the shuffle.
    """
    named = distinct_records(records.where(F.col("record_value").isNotNull()).select(
        *RECORD_ID, utf8_text("record_value").alias("course"), F.hour("record_ts").alias("hour")))
    hourly = named.groupBy("course", "hour").agg(F.count(F.lit(1)).alias("records"))
    peak_key = F.col("records") * 32 + (31 - F.col("hour"))
    per_course = hourly.groupBy("course").agg(F.max(peak_key).alias("peak_key"),
                                              F.sum("records").alias("records"))
    peak_records = F.shiftright("peak_key", 5)
    return per_course.select(
        "course", (31 - F.col("peak_key").bitwiseAND(31)).cast("int").alias("peak_hour"),
        seconds_viewed(peak_records).alias("peak_hour_seconds"),
        seconds_viewed(F.col("records")).alias("seconds_viewed"),
        ratio(peak_records, F.col("records")).alias("peak_share"))

def decode_view_records_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every view record decoded to course name, event time and seconds viewed."""
    return decode_view_records(read_table(spark, base_dir, "view_records"))


def enrich_view_records_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every view record with the catalogue course id and title of its key."""
    return enrich_view_records(read_table(spark, base_dir, "view_records"),
                               read_table(spark, base_dir, "course_titles"))


def course_watch_time_total_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct records and seconds viewed per course name."""
    return course_watch_time_total(read_table(spark, base_dir, "view_records"))


def daily_course_watch_time_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct records and seconds viewed per event date and catalogue course."""
    return daily_course_watch_time(read_table(spark, base_dir, "view_records"),
                                   read_table(spark, base_dir, "course_titles"))


def course_peak_hours_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Busiest hour of day per course name, with its share of the course's watch time."""
    return course_peak_hours(read_table(spark, base_dir, "view_records"))


DECODE_VIEW_RECORDS_SQL = """
SELECT kafka_partition, kafka_offset, record_ts AS event_ts,
       decode(record_value) AS course, CAST(5 AS BIGINT) AS seconds_viewed
FROM view_records
"""

ENRICH_VIEW_RECORDS_SQL = """
WITH k AS (SELECT *, CASE WHEN regexp_full_match(decode(record_key), '[0-9]+')
                          THEN TRY_CAST(decode(record_key) AS BIGINT) END AS course_id
           FROM view_records)
SELECT kafka_partition, kafka_offset, record_ts, k.course_id, t.title,
       decode(record_value) AS payload_title
FROM k LEFT JOIN course_titles t ON k.course_id = t.course_id
"""

COURSE_WATCH_TIME_TOTAL_SQL = """
WITH r AS (SELECT DISTINCT kafka_partition, kafka_offset, record_value FROM view_records
           WHERE record_value IS NOT NULL)
SELECT decode(record_value) AS course, count(*) AS records,
       CAST(5 * count(*) AS BIGINT) AS seconds_viewed
FROM r GROUP BY 1
"""

DAILY_COURSE_WATCH_TIME_SQL = """
WITH r AS (SELECT DISTINCT kafka_partition, kafka_offset, record_key, record_ts FROM view_records),
k AS (SELECT CAST(record_ts AS DATE) AS event_date,
             CASE WHEN regexp_full_match(decode(record_key), '[0-9]+')
                  THEN TRY_CAST(decode(record_key) AS BIGINT) END AS course_id FROM r)
SELECT event_date, k.course_id, t.title, count(*) AS records,
       CAST(5 * count(*) AS BIGINT) AS seconds_viewed
FROM k LEFT JOIN course_titles t ON k.course_id = t.course_id
WHERE k.course_id IS NOT NULL GROUP BY event_date, k.course_id, t.title
"""

COURSE_PEAK_HOURS_SQL = """
WITH r AS (SELECT DISTINCT kafka_partition, kafka_offset, record_value, record_ts FROM view_records
           WHERE record_value IS NOT NULL),
h AS (SELECT decode(record_value) AS course, hour(record_ts) AS hour, count(*) AS records
      FROM r GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY course ORDER BY records DESC, hour) AS rn,
                  sum(records) OVER (PARTITION BY course) AS total
           FROM h)
SELECT course, hour AS peak_hour, CAST(5 * records AS BIGINT) AS peak_hour_seconds,
       CAST(5 * total AS BIGINT) AS seconds_viewed, records / total AS peak_share
FROM ranked WHERE rn = 1
"""
