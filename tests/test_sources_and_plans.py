"""Sources round-trip through files; plans stay in the JVM and prune their scans."""

import os

import pandas as pd
from pyspark.sql import functions as F

from lessonlens import operators as ops
from lessonlens.plans import engagement, houses, logs, subtitles
from lessonlens.sources import files
from lessonlens.sources.tables import read_table
from tests.helpers import data_dir


def test_delimited_and_text_round_trip(spark, scratch_dir):
    path = os.path.join(scratch_dir, "titles.csv")
    with open(path, "w") as f:
        f.write('1,Plain title\n2,"Quoted, with comma",extra\n3,Trailing space \nx,Bad id\n')
    got = [tuple(r) for r in files.read_delimited(
        spark, path, "course_id int, title string").collect()]
    assert got == [(1, "Plain title"), (2, "Quoted, with comma"), (3, "Trailing space "),
                   (None, "Bad id")]
    lines = [r.value for r in files.read_lines(spark, path).collect()]
    assert len(lines) == 4 and lines[2] == "3,Trailing space "


def test_csv_readers_and_glob(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "extracts")
    os.makedirs(folder)
    for i in range(2):
        pd.DataFrame({"a": [1, 2], "b": ["x", "y"]}).to_csv(os.path.join(folder, f"m{i}.csv"),
                                                            index=False)
    strings = files.read_csv_strings(spark, os.path.join(folder, "m0.csv"))
    assert strings.dtypes == [("a", "string"), ("b", "string")]
    inferred = files.read_csv_inferred(spark, os.path.join(folder, "m0.csv"))
    assert dict(inferred.dtypes)["a"] == "int"
    assert files.read_csv_glob(spark, os.path.join(folder, "*.csv")).count() == 4


def test_in_memory_sources_and_sql(spark):
    values = files.from_values(spark, [2.5, 1.25, 0.75])
    assert abs(ops.total(values, "value").first()[0] - 4.5) < 1e-9
    assert ops.row_count(values.limit(0)).first()[0] == 0
    assert ops.total(values.limit(0), "value").first()[0] is None
    rows = files.from_rows(spark, [("low", "b"), ("high", "c"), ("low", "a")],
                           "level string not null, datetime string not null")
    sizes = {r.level: r.n for r in files.sql_query(
        spark, "SELECT level, size(collect_list(datetime)) AS n FROM {t} GROUP BY level",
        t=rows).collect()}
    assert sizes == {"low": 2, "high": 1}
    lists = {r.level: r.datetime_list for r in ops.collect_by(rows, ["level"], "datetime").collect()}
    assert lists["low"] == ["a", "b"]


def test_top_k_per_group_split_is_exact(spark):
    df = spark.createDataFrame([(g, w, (w * 7919) % 13) for g in range(3) for w in range(200)],
                               "g int, w int, n int")
    order = [F.col("n").desc(), F.col("w").asc()]
    split = ops.top_k_per_group(df, ["g"], order, 5, split_by=["w"], buckets=16)
    plain = ops.top_k_per_group(df, ["g"], order, 5)
    assert sorted(map(tuple, split.collect())) == sorted(map(tuple, plain.collect()))


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_jobs_run_without_python_workers(spark):
    base = data_dir("sf0.001")
    for df in (engagement.course_ranking(read_table(spark, base, "chapter_views"),
                                          read_table(spark, base, "course_chapters"),
                                          read_table(spark, base, "course_titles")),
               subtitles.keyword_ranking_job(spark, base),
               logs.log_token_count_job(spark, base),
               houses.house_correlation_matrix_job(spark, base)):
        plan = _plan(df)
        assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_scans_prune_columns_and_push_filters(spark):
    base = data_dir("sf0.001")
    ranking = engagement.course_ranking(read_table(spark, base, "chapter_views"),
                                        read_table(spark, base, "course_chapters"),
                                        read_table(spark, base, "course_titles"))
    plan = _plan(ranking)
    scans = [line for line in plan.splitlines() if "chapter_views" in line and "ReadSchema" in line]
    assert scans and all("date_and_time" not in line for line in scans)
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    exams = read_table(spark, base, "exam_results").where(F.col("subject") == "Modern Art")
    assert "PushedFilters: [IsNotNull(subject), EqualTo(subject,Modern Art)]" in _plan(exams)
