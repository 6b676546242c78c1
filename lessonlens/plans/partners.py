"""Usage reports of partner companies: catalogue courses behind typed names, and columns that change."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lessonlens.operators.udfs import register_expression
from lessonlens.session import fresh_location, table_location
from lessonlens.sources.sinks import current_snapshot, read_current, write_table
from lessonlens.sources.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
REPORTED = ("course_name", "learners", "minutes_watched", "last_active")
KNOWN = ("partner_id", "report_month", "column_name", "type")


def register_name_distance(spark: SparkSession) -> None:
    """Offer ``compared_name(text)`` and ``course_name_distance(a, b)`` to SQL in this session.

    Names are compared in lower-case ASCII letters, without outer spaces and with single inner ones.  The
    distance is the fewest characters to insert, delete or replace.
    """
    register_expression(spark, "compared_name", "name STRING", "STRING",
                        f"trim(BOTH ' ' FROM regexp_replace(translate(name, '{UPPER}', '{LOWER}'), ' +', ' '))")
    register_expression(spark, "course_name_distance", "a STRING, b STRING", "INT",
                        "levenshtein(compared_name(a), compared_name(b))")


def match_partner_courses(usage: DataFrame, titles: DataFrame) -> DataFrame:
    """The closest title of every typed course name, if a fifth of the longer text or less differs.

    A match differs in at most a quarter of the name's characters, so only
    titles whose length is that close are compared, by a join on the length.
    Names that compare alike are matched once.
    """
    register_name_distance(usage.sparkSession)
    compared, length = F.call_function("compared_name", F.col("course_name")), F.char_length("compared")
    names = (usage.where(F.col("course_name").isNotNull()).groupBy("course_name").agg(F.count("*").alias("rows"))
             .withColumn("compared", compared))
    near = F.sequence(F.ceil(F.col("title_length") * 4 / 5).cast("int"), F.floor(F.col("title_length") * 4 / 3).cast("int"))
    candidates = (titles.withColumn("compared_title", F.call_function("compared_name", F.col("title")))
                  .withColumn("title_length", F.char_length("compared_title"))
                  .select("course_id", "title", "compared_title", "title_length", F.explode(near).alias("length")))
    # The distance that course_name_distance gives, of names already in the compared form; -1 where it is no match.
    distance = F.call_function("levenshtein", F.col("compared"), F.col("compared_title"), F.floor(F.col("length") / 4).cast("int"))
    pairs = (names.select("compared").distinct().withColumn("length", length).join(candidates, "length")
             .withColumn("distance", distance).where(F.col("distance") >= 0))
    closest = (pairs.groupBy("compared").agg(F.min(F.struct("distance", "course_id", "title", "title_length")).alias("m"))
               .where(F.col("m.distance") * 5 <= F.greatest(length, F.col("m.title_length"))))
    return (names.join(closest, "compared", "left")
            .select("course_name", "rows", "m.course_id", "m.title", "m.distance"))


def column_types(usage: DataFrame) -> DataFrame:
    """Per report and column: its type and how many values there are and fit each type, in one pass."""
    def fitting(column: str) -> list[Column]:
        value = F.col(column)
        number = value.rlike(r"\A-?[0-9]+\z")
        day = value.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & value.try_cast("date").isNotNull()
        return [F.count(value), F.count_if(number), F.count_if(value.rlike(r"\A-?[0-9]+(\.[0-9]+)?\z")), F.count_if(day)]

    counts = ("text", "integer", "decimal", "date")
    reports = usage.groupBy("partner_id", "report_month").agg(
        *[n.alias(f"{column}_{kind}") for column in REPORTED for kind, n in zip(counts, fitting(column))])
    rows = reports.select("partner_id", "report_month", F.inline(F.array(
        *[F.struct(F.lit(column).alias("column_name"), *[F.col(f"{column}_{kind}").alias(kind) for kind in counts])
          for column in REPORTED])))
    kind = F.when(F.col("text") == 0, "missing")
    for name in counts[1:]:
        kind = kind.when(F.col(name) == F.col("text"), name)
    return rows.withColumn("type", kind.otherwise("text"))


def report_drift(types: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Columns whose type differs from the partner's report before.

    ``types`` comes from :func:`column_types`.  ``known`` holds the types of each
    partner's latest earlier report (:func:`latest_types`), which stands in for
    all earlier ones; a report that is sent again is compared with what it was.
    """
    reports = types.withColumn("new", F.lit(True))
    if known is not None:
        reports = reports.unionByName(known.withColumn("new", F.lit(False)), allowMissingColumns=True)
    before = F.lag("type").over(Window.partitionBy("partner_id", "column_name").orderBy("report_month", "new"))
    fits = F.when(F.col("old_type") == "missing", 0)
    for name in ("integer", "decimal", "date", "text"):
        fits = fits.when(F.col("old_type") == name, F.col(name))
    return (reports.withColumn("old_type", before).where(F.col("new") & (F.col("old_type") != F.col("type")))
            .select("partner_id", "report_month", "column_name", "old_type", F.col("type").alias("new_type"),
                    (F.col("text") - fits).alias("misfits")))


def latest_types(types: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Each partner's column types in their latest report."""
    reports = types.select(*KNOWN, F.lit(True).alias("new"))
    if known is not None:
        reports = reports.unionByName(known.withColumn("new", F.lit(False)))
    return (reports.groupBy("partner_id", "column_name").agg(F.max(F.struct("report_month", "new", "type")).alias("last"))
            .select("partner_id", "last.report_month", "column_name", "last.type"))


# ---------------------------------------------------------------- table jobs

def match_partner_courses_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Match the typed course names to the catalogue and replace the table of matches."""
    matches = match_partner_courses(read_table(spark, base_dir, "partner_usage"), read_table(spark, base_dir, "course_titles"))
    return write_table(matches, table_location(spark, "partner_course_matches"))


def partner_report_drift_job(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Columns that partners suddenly write differently or leave out.

    Each partner's latest column types are kept in ``state_dir``; with a folder
    of its own, the next call needs only the reports that came since.
    """
    state = f"{state_dir or fresh_location(spark, 'partner_report_drift')}/types"
    known = read_current(spark, state) if current_snapshot(spark, state) else None
    types = column_types(read_table(spark, base_dir, "partner_usage"))
    drift = write_table(report_drift(types, known), table_location(spark, "partner_report_drift"))
    write_table(latest_types(types, known), state)
    return drift


# ------------------------------------- expected results as SQL (run by DuckDB in tests)

PARTNER_REPORT_DRIFT_SQL = r"""
WITH cells AS (
  UNPIVOT (SELECT partner_id, report_month, row_id, coalesce(course_name, chr(0)) AS course_name, coalesce(learners, chr(0)) AS learners,
                  coalesce(minutes_watched, chr(0)) AS minutes_watched, coalesce(last_active, chr(0)) AS last_active FROM partner_usage)
  ON course_name, learners, minutes_watched, last_active INTO NAME column_name VALUE value),
fits AS (
  SELECT partner_id, report_month, column_name, value,
         regexp_full_match(value, '-?[0-9]+') AS is_integer, regexp_full_match(value, '-?[0-9]+(\.[0-9]+)?') AS is_decimal,
         regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(value AS DATE) IS NOT NULL AS is_date
  FROM cells),
types AS (
  SELECT partner_id, report_month, column_name,
         CASE WHEN bool_and(value = chr(0)) THEN 'missing' WHEN bool_and(is_integer OR value = chr(0)) THEN 'integer'
              WHEN bool_and(is_decimal OR value = chr(0)) THEN 'decimal' WHEN bool_and(is_date OR value = chr(0)) THEN 'date'
              ELSE 'text' END AS new_type
  FROM fits GROUP BY ALL),
changes AS (
  SELECT *, lag(new_type) OVER (PARTITION BY partner_id, column_name ORDER BY report_month) AS old_type FROM types
  QUALIFY old_type <> new_type)
SELECT partner_id, report_month, column_name, old_type, new_type,
       count(*) FILTER (value <> chr(0) AND CASE old_type WHEN 'missing' THEN true WHEN 'integer' THEN NOT is_integer
                        WHEN 'decimal' THEN NOT is_decimal WHEN 'date' THEN NOT is_date ELSE false END) AS misfits
FROM changes JOIN fits USING (partner_id, report_month, column_name) GROUP BY ALL
"""
