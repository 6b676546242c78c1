"""Clean-table ingests: validation rules, quarantine and rerun behaviour."""

import datetime
import os

from lessonlens.plans import quality
from lessonlens.sources.sinks import read_current, write_table
from lessonlens.sources.tables import SCHEMAS


def test_view_time_validation(spark):
    cases = {"2025-01-05 10:00:00": datetime.datetime(2025, 1, 5, 10), "2025-02-30 10:00:00": None,
             "2025-01-05 24:00:00": None, "2025-01-05 23:59:60": None, "N/A": None, "05/01/2025 10:00": None,
             " 2025-01-05 10:00:00": None, "2025-1-5 10:00:00": None, "2024-02-29 23:59:59":
             datetime.datetime(2024, 2, 29, 23, 59, 59)}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.t for r in df.select("s", quality.parse_view_time("s").alias("t")).collect()}
    assert got == cases


def test_view_times_are_cast_whole_and_other_layouts_stay_null(spark):
    good = ["0000-01-01 00:00:00", "0001-02-28 23:59:59", "1582-10-10 00:00:00", "1969-12-31 23:59:59", "9999-12-31 23:59:59"]
    bad = ["1900-02-29 00:00:00", "2025-00-10 00:00:00", "2025-03-00 00:00:00", "2025-03-01", "2025-03-01T10:00:00", "2025-03-01 10:00",
           "2025-03-01 10:00:00.5", "2025-03-01 10:00:00Z", "2025-03-01 10:00:00 ", "2025-03-01 10:00:00\n", "2025-03-01 10:60:00",
           "٢٠٢٥-03-01 10:00:00", "12025-03-01 10:00:00", "", None]
    df = spark.createDataFrame([(text,) for text in good + bad], "s string")
    parsed = df.select("s", quality.parse_view_time("s").alias("t"))
    assert "make_timestamp" not in parsed._jdf.queryExecution().executedPlan().toString()
    # As text, since Python has no year 0.
    assert {r.s: r.t for r in parsed.select("s", parsed.t.cast("string").alias("t")).collect()} == {s: s if s in good else None for s in good + bad}


def test_chapter_view_ingest_is_repeatable(spark, scratch_dir):
    views = spark.createDataFrame(
        [(1, 10, "2025-01-05 10:00:00"), (1, 10, "2025-01-05 10:00:00"), (1, 10, "N/A"),
         (2, 99, "2025-01-05 10:00:00"), (3, 10, None), (3, 11, "2025-03-01 00:00:01")],
        SCHEMAS["chapter_views"])
    chapters = spark.createDataFrame([(10, 1), (10, 1), (11, 2)], SCHEMAS["course_chapters"])
    out, bad = f"{scratch_dir}/clean", f"{scratch_dir}/bad"
    first = sorted(map(tuple, quality.ingest_chapter_views(spark, views, chapters, out, bad).collect()))
    again = sorted(map(tuple, quality.ingest_chapter_views(spark, views, chapters, out, bad).collect()))
    assert first == again == [
        (1, 10, 1, datetime.datetime(2025, 1, 5, 10), datetime.date(2025, 1, 5)),
        (3, 11, 2, datetime.datetime(2025, 3, 1, 0, 0, 1), datetime.date(2025, 3, 1))]
    reasons = sorted(r.reason for r in read_current(spark, bad).collect())
    assert reasons == ["bad_time", "null_time", "unknown_chapter"]
    report = quality.chapter_views_quality_report(views, chapters).first()
    assert tuple(report) == (6, 5, 1, 1, 1)


def test_subscriber_merge_never_repeats(spark, scratch_dir):
    def snap(cid, month):
        return (cid, datetime.date(2024, month, 1), False, "PayPal", "US", 1, None, 30, 1, 0, None)

    schema = SCHEMAS["subscriber_months"]
    out = f"{scratch_dir}/subs"
    first = spark.createDataFrame([snap(1, 1), snap(1, 1), snap(2, 1)], schema)
    assert quality.merge_subscriber_months(first, out).count() == 2
    overlap = spark.createDataFrame([snap(2, 1), snap(1, 2), snap(3, 2)], schema)
    merged = quality.merge_subscriber_months(overlap, out)
    assert merged.count() == 4
    assert quality.merge_subscriber_months(overlap, out).count() == 4
    assert merged.columns == list(schema.names)


def test_catalogue_report(spark):
    chapters = spark.createDataFrame([(1, 1), (1, 1), (2, 1), (3, 2)], SCHEMAS["course_chapters"])
    titles = spark.createDataFrame([(1, "A"), (3, "A"), (4, "B")], SCHEMAS["course_titles"])
    got = sorted(map(tuple, quality.catalogue_quality_report(chapters, titles).collect()))
    assert got == [("course_without_title", 2, 1), ("repeated_chapter_row", 1, 2),
                   ("shared_title", 1, 1), ("shared_title", 3, 1),
                   ("title_without_chapters", 3, 1), ("title_without_chapters", 4, 1)]


def test_replacing_a_table_keeps_earlier_snapshots(spark, scratch_dir):
    path = f"{scratch_dir}/table"
    write_table(spark.range(3), path)
    latest = write_table(spark.range(5), path)
    assert latest.count() == 5 and read_current(spark, path).count() == 5
    assert len([n for n in os.listdir(path) if n.startswith("snapshot-")]) == 2
