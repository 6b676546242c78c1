"""Course completion and ranking on small hand-built inputs."""

from pyspark.sql import functions as F

from lessonlens.plans import engagement as e

VIEW_SCHEMA = "user_id bigint, chapter_id bigint, date_and_time string"
CHAPTER_SCHEMA = "chapter_id bigint, course_id bigint"
TITLE_SCHEMA = "course_id bigint, title string"


def _golden(spark):
    views = spark.createDataFrame(
        [(1, 501, "a"), (1, 502, "b"), (2, 601, "c"), (2, 602, None), (2, 602, "d"),
         (3, 601, "e"), (3, 801, "f")], VIEW_SCHEMA)
    chapters = spark.createDataFrame([(501, 5), (502, 5), (601, 6), (602, 6), (603, 6)]
                                     + [(c, 8) for c in range(801, 806)], CHAPTER_SCHEMA)
    titles = spark.createDataFrame([(5, "Baking bread"), (6, "Reading maps"), (8, "Tuning pianos")], TITLE_SCHEMA)
    return views, chapters, titles


def test_golden_ranking(spark):
    ranked = e.course_ranking(*_golden(spark)).orderBy("rank").collect()
    assert [(r.course_id, r.score, r.rank) for r in ranked] == [(5, 10, 1), (6, 6, 2), (8, 0, 3)]


def test_thresholds_are_strict_and_repeats_count_twice(spark):
    # Course 1 has 4 rows, course 2 has 2 rows of which one chapter is listed twice,
    # course 3 has 10 rows.
    chapters = spark.createDataFrame(
        [(1, 1), (2, 1), (3, 1), (4, 1), (5, 2), (5, 2)] + [(c, 3) for c in range(10, 20)],
        CHAPTER_SCHEMA)
    views = spark.createDataFrame(
        [(1, 1, None), (2, 1, None), (2, 2, None), (3, 5, "x"), (4, 999, "unknown")]
        + [(5, c, None) for c in range(10, 19)], VIEW_SCHEMA)
    got = {(r.user_id, r.course_id): (r.seen_chapters, r.course_chapters, r.share, r.points)
           for r in e.course_completion(views, chapters).collect()}
    assert got == {
        (1, 1): (1, 4, 0.25, 0),   # exactly 0.25 scores nothing
        (2, 1): (2, 4, 0.5, 2),    # exactly 0.5 is only above 0.25
        (3, 2): (2, 2, 1.0, 10),   # the chapter listed twice counts twice
        (5, 3): (9, 10, 0.9, 4),   # exactly 0.9 is only above 0.5
    }


def test_untitled_and_unviewed_courses_vanish_zero_scores_stay(spark):
    views, chapters, titles = _golden(spark)
    titles = titles.where(F.col("course_id") != 5).union(
        spark.createDataFrame([(9, "Never viewed")], TITLE_SCHEMA))
    got = {r.course_id: r.score for r in e.course_ranking(views, chapters, titles).collect()}
    assert got == {6: 6, 8: 0}


def test_tier_breakdown_agrees_with_ranking(spark):
    views, chapters, titles = _golden(spark)
    tiers = e.course_tier_breakdown(views, chapters)
    sums = {r.course_id: r.s for r in
            tiers.groupBy("course_id").agg(F.sum(F.col("points") * F.col("users")).alias("s"))
            .collect()}
    ranking = {r.course_id: r.score for r in e.course_ranking(views, chapters, titles).collect()}
    assert sums == ranking


def test_chapter_view_counts_include_unknown_chapters(spark):
    views, _, _ = _golden(spark)
    views = views.union(spark.createDataFrame([(15, 555, None), (15, 555, None)], VIEW_SCHEMA))
    got = {r.chapter_id: (r.views, r.viewers) for r in e.chapter_view_counts(views).collect()}
    assert got == {501: (1, 1), 502: (1, 1), 601: (2, 2), 602: (2, 1), 801: (1, 1), 555: (2, 1)}


def test_top_viewed_chapters_break_ties_by_id(spark):
    views, chapters, _ = _golden(spark)
    got = [(r.rank, r.chapter_id, r.viewers) for r in
           e.top_viewed_chapters(views, chapters, k=3).orderBy("rank").collect()]
    assert got == [(1, 601, 2), (2, 501, 1), (3, 502, 1)]


def test_approx_viewers_are_exact_for_small_counts(spark):
    views, chapters, _ = _golden(spark)
    got = {r.course_id: r.viewers for r in e.approx_course_viewers(views, chapters).collect()}
    assert got == {5: 1, 6: 2, 8: 1}


def test_engagement_summary_counts_distinct_records(spark):
    views, chapters, titles = _golden(spark)
    records = spark.createDataFrame(
        [(1, 0, "t", b"6", b"x", None), (1, 0, "t", b"6", b"x", None),  # redelivered copy
         (2, 0, "t", b"5", b"y", None), (3, 0, "t", b"", b"z", None),
         (4, 0, "t", None, b"z", None), (5, 0, "t", b"1a", b"z", None)],
        "kafka_offset bigint, kafka_partition int, topic string, record_key binary, "
        "record_value binary, record_ts timestamp_ntz")
    got = {r.course_id: (r.score, r.viewers, r.watch_seconds) for r in
           e.course_engagement_summary(views, chapters, titles, records).collect()}
    assert got == {6: (6, 2, 5), 5: (10, 1, 5), 8: (0, 1, 0)}


def test_ranking_job_replaces_its_table(spark, scratch_dir):
    from tests.helpers import data_dir

    out = f"{scratch_dir}/ranking"
    first = e.course_ranking_job(spark, data_dir("sf0.001"), out).count()
    second = e.course_ranking_job(spark, data_dir("sf0.001"), out).count()
    assert first == second > 0


def test_completion_distribution(spark):
    views, chapters, _ = _golden(spark)
    got = {r.course_id: r for r in
           e.course_completion_distribution(e.course_completion(views, chapters)).collect()}
    one = got[6]
    assert one.users == 2 and abs(one.mean_share - 0.5) < 1e-12
    assert (one.share_p25, one.share_p75) == (1 / 3, 2 / 3)
    assert (one.tier_10_users, one.tier_4_users, one.tier_2_users, one.tier_0_users) == (0, 1, 1, 0)
    assert got[5].share_median == 1.0 and got[8].tier_0_users == 1
