"""Sittings on hand-worked rows, and how often the view log is shuffled for them."""

from lessonlens.plans.audience import viewing_sessions
from lessonlens.sources.tables import SCHEMAS


def _chapters(spark):
    # Chapter 1 is listed twice in course 7.
    return spark.createDataFrame([(1, 7), (1, 7), (2, 7), (3, 8)], SCHEMAS["course_chapters"])


def test_repeats_count_once_and_sittings_cross_midnight(spark):
    rows = [
        (1, 1, "01 23:40:00"), (1, 1, "01 23:40:00"), (1, 2, "01 23:40:00"), (1, 1, "01 23:40:00"),
        (1, 3, "02 00:10:00"), (1, 3, "02 00:10:00"),                    # 30 minutes later, on the next day
        (1, 3, "02 00:40:01"),                                           # a second too late
        (2, 99, "01 10:00:00"), (2, None, "01 10:00:00"), (2, None, "01 10:00:00"),
        (None, 1, "01 10:00:00"), (None, 1, "01 10:00:00"), (None, 1, "01 10:00:05"),
        (3, 1, "01 10:00:60"), (3, 1, None),                             # no such times
    ]
    views = spark.createDataFrame([(user, chapter, at and f"2025-03-{at}") for user, chapter, at in rows], SCHEMAS["chapter_views"])
    got = {(r.user_id, f"{r.session_start:%d %H:%M:%S}", f"{r.session_end:%d %H:%M:%S}", r.views, r.chapters, r.courses)
           for r in viewing_sessions(views, _chapters(spark)).collect()}
    assert got == {(1, "01 23:40:00", "02 00:10:00", 3, 3, 2), (1, "02 00:40:01", "02 00:40:01", 1, 1, 1),
                   (2, "01 10:00:00", "01 10:00:00", 2, 1, 0), (None, "01 10:00:00", "01 10:00:05", 2, 1, 1)}


def test_views_are_shuffled_once_and_sittings_once(spark):
    views = spark.createDataFrame([(1, 1, "2025-03-01 10:00:00")], SCHEMAS["chapter_views"])
    plan = viewing_sessions(views, _chapters(spark).hint("broadcast"))._jdf.queryExecution().executedPlan().toString()
    by_user = [line for line in plan.splitlines() if "Exchange hashpartitioning(user_id" in line]
    assert len(by_user) == 2
    assert not any("viewed_at" in line for line in by_user)
