"""Exam results: an all-text table (as received from a header CSV).

Numbers are read with :func:`plain_int`, so ``'ABS'``, ``'n/a'`` or a padded
value become null instead of failing the job under ANSI casting rules.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lessonlens.functions.scoring import plain_int, ratio, round_half_up
from lessonlens.operators.grouping import pivot_stats, row_count
from lessonlens.operators.ranking import first_row, preview
from lessonlens.operators.udfs import filter_rows
from lessonlens.sources.tables import read_table

EXAM_COLUMNS = ("student_id", "exam_center_id", "subject", "year", "quarter", "score", "grade")


def _order() -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in EXAM_COLUMNS]


def subject_year_stats(exams: DataFrame, scale: int = 2) -> DataFrame:
    """Rounded mean and sample deviation of numeric scores per (subject, year).

    The long form of the pivot: one row per cell, null being its own subject
    or year value.
    """
    score = plain_int("score")
    return exams.groupBy("subject", "year").agg(
        round_half_up(F.avg(score), scale).alias("mean_score"),
        round_half_up(F.stddev_samp(score), scale).alias("stddev_score"))


def subject_year_pivot(exams: DataFrame, years: Sequence[str] | None = None) -> DataFrame:
    """Wide form: one row per subject, ``<year>_mean_score``/``<year>_stddev_score`` columns."""
    return pivot_stats(exams, "subject", "year", plain_int("score"), years)


def subject_grade_distribution(exams: DataFrame) -> DataFrame:
    """Results per (subject, grade), their share of the subject, and the mean numeric score.

    Null is its own subject or grade value, as in the score statistics.  The
    counts are a partial (subject, grade) aggregate; the subject totals are a
    window over those few rows per subject, not over the results.
    """
    counts = exams.groupBy("subject", "grade").agg(
        F.count(F.lit(1)).alias("results"), F.avg(plain_int("score")).alias("mean_score"))
    subject_total = F.sum("results").over(Window.partitionBy("subject"))
    return counts.select("subject", "grade", "results",
                         ratio(F.col("results"), subject_total).alias("share"), "mean_score")


def recent_subject_results(exams: DataFrame, subject: str = "Modern Art",
                           from_year: int = 2007) -> DataFrame:
    """Rows of one subject (exact match) from ``from_year`` on; bad years are dropped."""
    return exams.where((F.col("subject") == subject) & (plain_int("year") >= from_year))


def recent_subject_results_sql(exams: DataFrame, subject: str = "Modern Art",
                               from_year: int = 2007) -> DataFrame:
    """The same filter written as a SQL predicate string."""
    quoted = subject.replace("'", "''")
    return exams.where(f"subject = '{quoted}' AND "
                       f"CASE WHEN year RLIKE '^-?[0-9]+$' THEN try_cast(year AS INT) END "
                       f">= {int(from_year)}")


def recent_subject_results_udf(exams: DataFrame, subject: str = "Modern Art",
                               from_year: int = 2007) -> DataFrame:
    """The same filter as an arbitrary (vectorised Python) row predicate."""
    def keep(batch: pd.DataFrame) -> pd.Series:
        years = pd.to_numeric(batch["year"].where(batch["year"].str.fullmatch(r"-?[0-9]+",
                                                                            na=False)),
                              errors="coerce")
        return (batch["subject"] == subject) & (years >= from_year)

    return filter_rows(exams, keep, ["subject", "year"])


def exam_first_row(exams: DataFrame) -> DataFrame:
    """Subject, numeric score and grade of the first row in column order."""
    return first_row(exams, ["subject", plain_int("score").alias("score"), "grade"], _order())


def exam_preview(exams: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows in column order, numbered."""
    return preview(exams, n, _order(), number_col="row_number").select(
        "row_number", *EXAM_COLUMNS)


# ---------------------------------------------------------------- table jobs

def _exams(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "exam_results")


def exam_subject_year_stats_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rounded mean and sample deviation of scores per subject and year (long form)."""
    return subject_year_stats(_exams(spark, base_dir))


def exam_subject_year_pivot_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rounded mean and sample deviation of scores, one column pair per year."""
    return subject_year_pivot(_exams(spark, base_dir))


def modern_art_recent_results_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exam rows of Modern Art from 2007 on."""
    return recent_subject_results(_exams(spark, base_dir))


def exam_row_count_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of exam rows."""
    return row_count(_exams(spark, base_dir))


def exam_first_row_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Subject, numeric score and grade of the first exam row in column order."""
    return exam_first_row(_exams(spark, base_dir))


def exam_preview_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first twenty exam rows in column order, numbered."""
    return exam_preview(_exams(spark, base_dir))


def exam_grade_distribution_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Results, share of the subject and mean score per subject and grade."""
    return subject_grade_distribution(_exams(spark, base_dir))


_SCORE_SQL = "CASE WHEN regexp_full_match({c}, '-?[0-9]+') THEN TRY_CAST({c} AS INTEGER) END"

EXAM_SUBJECT_YEAR_STATS_SQL = f"""
SELECT subject, year,
       round(CAST(avg({_SCORE_SQL.format(c='score')}) AS DECIMAL(38, 10)), 2)::DOUBLE AS mean_score,
       round(CAST(stddev_samp({_SCORE_SQL.format(c='score')}) AS DECIMAL(38, 10)), 2)::DOUBLE
           AS stddev_score
FROM exam_results GROUP BY subject, year
"""

MODERN_ART_RECENT_RESULTS_SQL = f"""
SELECT * FROM exam_results
WHERE subject = 'Modern Art' AND {_SCORE_SQL.format(c='year')} >= 2007
"""

EXAM_ROW_COUNT_SQL = "SELECT count(*) AS rows FROM exam_results"

EXAM_FIRST_ROW_SQL = f"""
SELECT subject, {_SCORE_SQL.format(c='score')} AS score, grade FROM exam_results
ORDER BY student_id NULLS FIRST, exam_center_id NULLS FIRST, subject NULLS FIRST,
         year NULLS FIRST, quarter NULLS FIRST, score NULLS FIRST, grade NULLS FIRST
LIMIT 1
"""

EXAM_PREVIEW_SQL = """
SELECT CAST(row_number() OVER (ORDER BY student_id NULLS FIRST, exam_center_id NULLS FIRST,
         subject NULLS FIRST, year NULLS FIRST, quarter NULLS FIRST, score NULLS FIRST,
         grade NULLS FIRST) AS INTEGER) AS row_number, *
FROM exam_results
QUALIFY row_number <= 20
"""

EXAM_GRADE_DISTRIBUTION_SQL = f"""
SELECT subject, grade, count(*) AS results,
       count(*) / sum(count(*)) OVER (PARTITION BY subject) AS share,
       avg({_SCORE_SQL.format(c='score')}) AS mean_score
FROM exam_results GROUP BY subject, grade
"""
