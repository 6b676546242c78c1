"""Exam results: text columns, numeric reading, rounding, filters, ingest."""

import os

from pyspark.sql import functions as F

from lessonlens.plans import exams, quality
from lessonlens.sources.sinks import read_current
from lessonlens.sources.tables import CSV_FORMAT, read_csv_table, read_table
from tests.helpers import data_dir

SCHEMA = ", ".join(f"{c} string" for c in exams.EXAM_COLUMNS)


def _rows(spark):
    return spark.createDataFrame([
        ("1", "10", "Modern Art", "2007", "1", "70", "B"),
        ("1", "10", "Modern Art", "2007", "1", "70", "B"),        # exact repeat
        ("2", "10", "Modern Art", "2006", "2", "ABS", "F"),
        ("3", "11", "modern art", "2010", "3", "80", "A"),
        ("4", "11", "Modern Art ", "2011", "4", "90", "A+"),
        ("5", "12", None, "2012", "1", None, "C"),
        ("6", "12", "Modern Art", "n/a", "2", "60", "C"),
        ("7", "12", "Modern Art", "2008", "3", "1", "E"),
        ("x", "12", "Math", "2008", "3", "2", "E"),
    ], SCHEMA)


def test_three_filter_styles_agree(spark):
    df = _rows(spark)
    expected = sorted(map(tuple, exams.recent_subject_results(df).collect()))
    assert [r[0] for r in expected] == ["1", "1", "7"]
    assert sorted(map(tuple, exams.recent_subject_results_sql(df).collect())) == expected
    assert sorted(map(tuple, exams.recent_subject_results_udf(df).collect())) == expected


def test_stats_round_half_up_and_null_cells(spark):
    df = spark.createDataFrame([("1", "1", "S", "2000", "1", "1", "A"),
                                ("1", "1", "S", "2000", "1", "2", "A"),
                                ("1", "1", "S", "2001", "1", "ABS", "A"),
                                ("1", "1", "S", None, "1", "5", "A")], SCHEMA)
    got = {r.year: (r.mean_score, r.stddev_score) for r in exams.subject_year_stats(df).collect()}
    assert got == {"2000": (1.5, 0.71), "2001": (None, None), None: (5.0, None)}
    assert spark.range(1).select(F.round(F.lit(1.005), 2)).first()[0] == 1.01
    wide = exams.subject_year_pivot(df, ["2000", "2001"]).first()
    assert wide["2000_mean_score"] == 1.5 and wide["2001_stddev_score"] is None


def test_first_row_and_preview_order_nulls_first(spark):
    df = _rows(spark).union(spark.createDataFrame([(None, "1", "Z", "1", "1", "5", "G")], SCHEMA))
    first = exams.exam_first_row(df).collect()
    assert [tuple(r) for r in first] == [("Z", 5, "G")]
    preview = exams.exam_preview(df, 3).orderBy("row_number").collect()
    assert [r.student_id for r in preview] == [None, "1", "1"]
    assert exams.exam_first_row(df.limit(0)).count() == 0


def test_ingest_reads_header_csv_and_quarantines(spark, scratch_dir):
    src = os.path.join(scratch_dir, "exams")
    _rows(spark).coalesce(1).write.option("header", "true").csv(src)
    raw = read_csv_table(spark, src, "exam_results")
    assert raw.dtypes == [(c, "string") for c in exams.EXAM_COLUMNS]
    typed = quality.ingest_exam_results(raw, f"{scratch_dir}/typed", f"{scratch_dir}/bad")
    assert typed.count() == 6
    assert dict(typed.dtypes)["student_id"] == "bigint" and dict(typed.dtypes)["score"] == "int"
    bad = {r.student_id: r.reason for r in read_current(spark, f"{scratch_dir}/bad").collect()}
    assert bad == {"5": "null_subject", "6": "bad_year", "x": "bad_student_id"}
    rerun = quality.ingest_exam_results(raw, f"{scratch_dir}/typed", f"{scratch_dir}/bad")
    assert rerun.count() == 6


def test_grade_distribution_shares_and_unreadable_scores(spark):
    from lessonlens.plans.exams import subject_grade_distribution
    from lessonlens.sources.tables import SCHEMAS

    rows = [("s1", "c1", "Art", "2010", "1", "80", "A"),
            ("s2", "c1", "Art", "2010", "1", "60", "A"),
            ("s3", "c1", "Art", "2011", "2", "ABS", "F"),   # unreadable score: counted, not averaged
            ("s4", "c2", "Art", "2011", "2", "40", None),
            ("s5", "c2", None, "2011", "2", "50", "C")]
    got = {(r.subject, r.grade): (r.results, r.share, r.mean_score) for r in
           subject_grade_distribution(
               spark.createDataFrame(rows, SCHEMAS["exam_results"])).collect()}
    assert got == {("Art", "A"): (2, 0.5, 70.0), ("Art", "F"): (1, 0.25, None),
                   ("Art", None): (1, 0.25, 40.0), (None, "C"): (1, 1.0, 50.0)}


def test_jobs_read_csv_deliveries_as_they_read_parquet(spark, scratch_dir):
    base = data_dir("odd")
    given = read_table(spark, base, "exam_results")
    given.repartition(3).write.options(**CSV_FORMAT, header=True).csv(f"{scratch_dir}/exam_results.csv")
    for job in (exams.modern_art_recent_results_job, exams.exam_preview_job, quality.ingest_exam_results_job):
        assert sorted(map(repr, job(spark, scratch_dir).collect())) == sorted(map(repr, job(spark, base).collect()))
