"""Jobs without an SQL statement, checked against brute-force or exact versions."""

import math

from pyspark.sql import functions as F

from lessonlens.plans import engagement, houses, subscribers, subtitles
from lessonlens.operators.tokens import words
from lessonlens.sources.tables import read_table
from tests.helpers import data_dir


def _within(approx, exact):
    return abs(approx - exact) <= (2 if exact < 40 else 0.05 * exact)


def test_approximate_counts_stay_within_tolerance(spark):
    base = data_dir("sf0.01")
    views = read_table(spark, base, "chapter_views")
    chapters = read_table(spark, base, "course_chapters")
    approx = {r.course_id: r.viewers for r in
              engagement.approx_course_viewers(views, chapters).collect()}
    exact = {r.course_id: r.n for r in views.join(chapters.select("chapter_id", "course_id")
                                                  .distinct(), "chapter_id")
             .groupBy("course_id").agg(F.count_distinct("user_id").alias("n")).collect()}
    assert approx.keys() == exact.keys() and all(_within(approx[c], exact[c]) for c in exact)
    lines = read_table(spark, base, "subtitle_lines")
    vocab = {r.course_id: r.distinct_words for r in subtitles.approx_vocabulary_size(lines).collect()}
    exact = {r.course_id: r.n for r in words(lines, "line", keep=("course_id",))
             .groupBy("course_id").agg(F.count_distinct("word").alias("n")).collect()}
    assert vocab.keys() == exact.keys() and all(_within(vocab[c], exact[c]) for c in exact)


def test_user_course_matrix_holds_every_share(spark):
    base = data_dir("sf0.001")
    views = read_table(spark, base, "chapter_views")
    chapters = read_table(spark, base, "course_chapters")
    completion = engagement.course_completion(views, chapters)
    matrix = engagement.user_course_matrix(completion).collect()
    cells = {(r.user_id, int(c)): r[c] for r in matrix for c in r.asDict() if c != "user_id"
             and r[c] is not None}
    expected = {(r.user_id, r.course_id): r.share for r in completion.collect()}
    assert cells.keys() == expected.keys()
    assert all(math.isclose(cells[k], expected[k]) for k in expected)


def test_tuning_candidates_and_label_rates(spark):
    base = data_dir("sf0.01")
    candidates = houses.tuning_candidates(spark, read_table(spark, base, "house_sales")).collect()
    assert len(candidates) == 9 and sum(r.chosen for r in candidates) == 1
    best = max(candidates, key=lambda r: r.validation_r2)
    assert best.chosen
    subs = read_table(spark, base, "subscriber_months")
    rates = {r.label: r for r in subscribers.churn_label_rates(subs).collect()}
    holdout = [r for r in subscribers.churn_model(subs).collect() if r.split == "holdout"][0]
    if holdout.recall is not None:
        assert math.isclose(rates[1].true_positive_rate, holdout.recall)
        assert math.isclose(rates[0].false_positive_rate, 1 - holdout.recall)
