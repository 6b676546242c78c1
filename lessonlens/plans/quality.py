"""Validation and ingestion: quality reports, clean tables and quarantines.

Ingest jobs split raw rows into a clean typed table and a quarantine table
holding each rejected row with its reason.  Both are written so that a rerun
over the same input leaves the same tables: batch ingests replace their
outputs, and the subscriber merge appends only rows whose key is not stored
yet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lessonlens.functions.scoring import plain_int
from lessonlens.session import fresh_location, table_location
from lessonlens.sources.sinks import append_new_rows, write_table
from lessonlens.sources.tables import SCHEMAS, read_table, table_path

_VIEW_TIME = "\\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]\\z"


def parse_view_time(c: Column | str) -> Column:
    """Wall-clock ``yyyy-MM-dd HH:mm:ss`` text as a zone-free timestamp.

    Null unless the text has exactly that shape (two-digit fields, no
    surrounding spaces) and names a real calendar time, so ``N/A``,
    ``dd/MM/yyyy HH:mm`` or 2025-02-30 are all rejected.  No time zone is
    involved, so the value is the same on every cluster.
    """
    s = F.col(c) if isinstance(c, str) else c
    # The cast alone would also take other layouts, such as dates without a time.
    return F.when(s.rlike(_VIEW_TIME), s.try_cast("timestamp_ntz"))


# ------------------------------------------------------------- chapter views

def chapter_views_quality_report(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """Row, repeat, unknown-chapter and unusable-time counts in one row.

    Rows are first grouped by their full value (null equal to null, partial
    counts combined map-side), then every measure is summed over the groups
    weighted by group size.  A heavily repeated row therefore costs one
    group, not one task.
    """
    known = chapters.select("chapter_id").distinct().withColumn("_known", F.lit(True))
    groups = views.groupBy("user_id", "chapter_id", "date_and_time") \
        .agg(F.count(F.lit(1)).alias("n"))
    flagged = groups.join(known, "chapter_id", "left")
    t = F.col("date_and_time")
    n = F.col("n")
    zero = F.lit(0)
    return flagged.agg(
        F.coalesce(F.sum(n), zero).cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.coalesce(F.sum(F.when(F.col("_known").isNull(), n)), zero).cast("bigint")
        .alias("unknown_chapter_rows"),
        F.coalesce(F.sum(F.when(t.isNull(), n)), zero).cast("bigint").alias("null_time_rows"),
        F.coalesce(F.sum(F.when(t.isNotNull() & parse_view_time(t).isNull(), n)), zero)
        .cast("bigint").alias("bad_time_rows"))


def classify_chapter_views(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """Each raw row with its course, parsed time and rejection reason."""
    catalogue = chapters.select("chapter_id", "course_id").distinct()
    ts = parse_view_time("date_and_time")
    reason = (F.when(F.col("course_id").isNull(), "unknown_chapter")
              .when(F.col("date_and_time").isNull(), "null_time")
              .when(F.col("view_ts").isNull(), "bad_time"))
    return (views.join(catalogue, "chapter_id", "left")
            .withColumn("view_ts", ts).withColumn("reason", reason))


def clean_chapter_views(classified: DataFrame) -> DataFrame:
    """Distinct valid views with their course, timestamp and date."""
    return classified.where(F.col("reason").isNull()).select(
        "user_id", "chapter_id", "course_id", "view_ts",
        F.to_date("view_ts").alias("view_date")).distinct()


def ingest_chapter_views(spark: SparkSession, views: DataFrame, chapters: DataFrame,
                         output: str, quarantine: str) -> DataFrame:
    """Write clean views partitioned by date, and rejected rows with a reason.

    Both tables are replaced as a whole, so rerunning over the same log leaves
    the same tables.  The log is read once for each, which needs no room to
    keep it; repeats are dropped after the split.
    """
    classified = classify_chapter_views(views, chapters)
    write_table(classified.where(F.col("reason").isNotNull())
                .select("user_id", "chapter_id", "date_and_time", "reason").distinct(), quarantine)
    return write_table(clean_chapter_views(classified), output, partition_by=["view_date"])


# ----------------------------------------------------------------- catalogue

def catalogue_quality_report(chapters: DataFrame, titles: DataFrame) -> DataFrame:
    """Repeated chapter rows, untitled courses, titles without chapters, shared titles."""
    chapter_rows = chapters.groupBy("chapter_id").agg(F.count(F.lit(1)).alias("rows"))
    course_rows = chapters.groupBy("course_id").agg(F.count(F.lit(1)).alias("rows"))
    title_rows = titles.groupBy("course_id").agg(F.count(F.lit(1)).alias("rows"))
    repeated = chapter_rows.where(F.col("rows") > 1).select(
        F.lit("repeated_chapter_row").alias("issue"), F.col("chapter_id").alias("id"), "rows")
    untitled = course_rows.join(title_rows.select("course_id"), "course_id", "left_anti").select(
        F.lit("course_without_title").alias("issue"), F.col("course_id").alias("id"), "rows")
    empty = title_rows.join(course_rows.select("course_id"), "course_id", "left_anti").select(
        F.lit("title_without_chapters").alias("issue"), F.col("course_id").alias("id"), "rows")
    shared_titles = (titles.groupBy("title").agg(F.count_distinct("course_id").alias("_courses"))
                     .where(F.col("_courses") > 1).select("title"))
    shared = (titles.join(shared_titles, "title", "left_semi").select("course_id").distinct()
              .join(title_rows, "course_id")
              .select(F.lit("shared_title").alias("issue"), F.col("course_id").alias("id"), "rows"))
    return repeated.unionByName(untitled).unionByName(empty).unionByName(shared)


# ---------------------------------------------------------------------- exams

_INT_COLUMNS = {"student_id": "bigint", "exam_center_id": "bigint", "year": "int", "quarter": "int"}


def classify_exam_results(exams: DataFrame) -> DataFrame:
    """Typed exam rows with a reason when a row cannot be typed."""
    reason = None
    for c in _INT_COLUMNS:
        cond = plain_int(c, _INT_COLUMNS[c]).isNull()
        reason = F.when(cond, f"bad_{c}") if reason is None else reason.when(cond, f"bad_{c}")
    reason = reason.when(F.col("subject").isNull(), "null_subject")
    return exams.withColumn("reason", reason)


def typed_exam_results(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNull()).select(
        plain_int("student_id", "bigint").alias("student_id"),
        plain_int("exam_center_id", "bigint").alias("exam_center_id"),
        "subject", plain_int("year").alias("year"), plain_int("quarter").alias("quarter"),
        plain_int("score").alias("score"), "grade")


def ingest_exam_results(exams: DataFrame, output: str, quarantine: str) -> DataFrame:
    """Write typed exam rows and set untypable rows aside with a reason."""
    classified = classify_exam_results(exams)
    write_table(classified.where(F.col("reason").isNotNull()), quarantine)
    return write_table(typed_exam_results(classified), output)


# ---------------------------------------------------------------- subscribers

SUBSCRIBER_KEY = ("customer_id", "observation_date")


def read_subscriber_extracts(spark: SparkSession, path: str) -> DataFrame:
    """Every monthly extract file under ``path`` (a folder, file or glob) as one table."""
    return spark.read.schema(SCHEMAS["subscriber_months"]).parquet(path)


def merge_subscriber_months(extracts: DataFrame, output: str) -> DataFrame:
    """Merge extracts into the snapshot table, partitioned by observation month.

    Rows whose (customer, date) is already stored are skipped, so overlapping
    extracts and reruns never create repeats.  Only the stored months that
    the new extracts touch are read for the comparison.
    """
    columns = extracts.columns
    monthly = extracts.withColumn("observation_month",
                                  F.date_format("observation_date", "yyyy-MM"))
    merged = append_new_rows(monthly, output, [*SUBSCRIBER_KEY, "observation_month"],
                             partition_by=["observation_month"], prune_on="observation_month")
    return merged.select(*columns)


# ---------------------------------------------------------------- table jobs

def chapter_views_quality_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, distinct rows, unknown chapters and unusable view times of the view log."""
    return chapter_views_quality_report(read_table(spark, base_dir, "chapter_views"),
                                        read_table(spark, base_dir, "course_chapters"))


def catalogue_quality_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated chapter rows, untitled courses, titles without chapters and shared titles."""
    return catalogue_quality_report(read_table(spark, base_dir, "course_chapters"),
                                    read_table(spark, base_dir, "course_titles"))


def ingest_chapter_views_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the clean, deduplicated view table (by view date) and the rejected rows."""
    return ingest_chapter_views(spark, read_table(spark, base_dir, "chapter_views"),
                                read_table(spark, base_dir, "course_chapters"),
                                table_location(spark, "chapter_views_clean"),
                                table_location(spark, "chapter_views_rejected"))


def ingest_exam_results_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the typed exam table and the rows that cannot be typed."""
    return ingest_exam_results(read_table(spark, base_dir, "exam_results"),
                               table_location(spark, "exam_results_typed"),
                               table_location(spark, "exam_results_rejected"))


def ingest_subscriber_months_job(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Merge the subscriber extracts into the snapshot table at ``output``, or into a new one."""
    extracts = read_subscriber_extracts(spark, table_path(base_dir, "subscriber_months"))
    return merge_subscriber_months(extracts, output or fresh_location(spark, "subscriber_months"))


# ------------------------------------- expected results as SQL (run by DuckDB in tests)

_VALID_TIME_SQL = """(regexp_full_match(date_and_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
  AND try_strptime(date_and_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL)"""

CHAPTER_VIEWS_QUALITY_REPORT_SQL = f"""
SELECT count(*) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT user_id, chapter_id, date_and_time FROM chapter_views))
           AS distinct_rows,
       count(*) FILTER (chapter_id NOT IN (SELECT chapter_id FROM course_chapters))
           AS unknown_chapter_rows,
       count(*) FILTER (date_and_time IS NULL) AS null_time_rows,
       count(*) FILTER (date_and_time IS NOT NULL AND NOT {_VALID_TIME_SQL}) AS bad_time_rows
FROM chapter_views
"""

INGEST_CHAPTER_VIEWS_SQL = f"""
SELECT DISTINCT v.user_id, v.chapter_id, c.course_id,
       strptime(v.date_and_time, '%Y-%m-%d %H:%M:%S') AS view_ts,
       CAST(strptime(v.date_and_time, '%Y-%m-%d %H:%M:%S') AS DATE) AS view_date
FROM chapter_views v JOIN (SELECT DISTINCT chapter_id, course_id FROM course_chapters) c
  USING (chapter_id)
WHERE v.date_and_time IS NOT NULL AND {_VALID_TIME_SQL.replace('date_and_time', 'v.date_and_time')}
"""

CATALOGUE_QUALITY_REPORT_SQL = """
SELECT 'repeated_chapter_row' AS issue, chapter_id AS id, count(*) AS rows
FROM course_chapters GROUP BY chapter_id HAVING count(*) > 1
UNION ALL
SELECT 'course_without_title', course_id, count(*) FROM course_chapters
WHERE course_id NOT IN (SELECT course_id FROM course_titles) GROUP BY course_id
UNION ALL
SELECT 'title_without_chapters', course_id, count(*) FROM course_titles
WHERE course_id NOT IN (SELECT course_id FROM course_chapters) GROUP BY course_id
UNION ALL
SELECT 'shared_title', course_id, count(*) FROM course_titles
WHERE title IN (SELECT title FROM course_titles GROUP BY title HAVING count(DISTINCT course_id) > 1)
GROUP BY course_id
"""

_PLAIN = "regexp_full_match({c}, '-?[0-9]+')"

INGEST_EXAM_RESULTS_SQL = f"""
SELECT CAST(student_id AS BIGINT) AS student_id, CAST(exam_center_id AS BIGINT) AS exam_center_id,
       subject, CAST(year AS INTEGER) AS year, CAST(quarter AS INTEGER) AS quarter,
       CASE WHEN {_PLAIN.format(c='score')} THEN TRY_CAST(score AS INTEGER) END AS score, grade
FROM exam_results
WHERE {_PLAIN.format(c='student_id')} AND {_PLAIN.format(c='exam_center_id')}
  AND {_PLAIN.format(c='year')} AND {_PLAIN.format(c='quarter')} AND subject IS NOT NULL
"""

INGEST_SUBSCRIBER_MONTHS_SQL = "SELECT DISTINCT * FROM subscriber_months"
