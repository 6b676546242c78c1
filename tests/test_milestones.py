"""Milestones published at a fixed interval, stopped and taken up again."""

import datetime
import os
import time

from lessonlens.sources.streams import folder_stream
from lessonlens.sources.tables import SCHEMAS
from lessonlens.streaming import milestones
from lessonlens.streaming.milestones import follow_course_milestones, published_milestones
from lessonlens.streaming.sinks import change_log_writer, run


def _published_after(spark, chapters, source, state, expected):
    """Follow the log until ``expected`` milestones are published, or for a minute."""
    query = follow_course_milestones(folder_stream(spark, source, "chapter_views", 1), chapters, state, "1 second")
    try:
        deadline = time.time() + 60
        got = None
        while got != expected and time.time() < deadline:
            time.sleep(1)
            assert query.exception() is None
            if os.path.exists(f"{state}/changes") and query.lastProgress:
                got = {(r.user_id, r.points): r.reached_at.strftime("%d %H:%M:%S")
                       for r in published_milestones(spark, state).collect()}
        return got
    finally:
        query.stop()


def test_late_views_move_milestones_earlier_after_a_restart(spark, scratch_dir):
    # Chapter 4 is listed twice, so the course has five rows.
    chapters = spark.createDataFrame([(1, 9), (2, 9), (3, 9), (4, 9), (4, 9)], SCHEMAS["course_chapters"])
    source, state = os.path.join(scratch_dir, "log"), os.path.join(scratch_dir, "state")

    def arrive(*views):
        rows = [(user, chapter, at if ":" not in at else f"2025-03-{at}") for user, chapter, at in views]
        spark.createDataFrame(rows, SCHEMAS["chapter_views"]).coalesce(1).write.mode("append").parquet(source)

    arrive((1, 1, "05 10:00:00"), (1, 4, "06 10:00:00"), (1, 4, "07 10:00:00"), (2, 4, "05 08:00:00"),
           (2, 77, "05 08:00:00"), (3, 4, "N/A"), (3, 4, "05 08:00:60"))
    first = {(1, 2): "06 10:00:00", (1, 4): "06 10:00:00", (2, 2): "05 08:00:00"}
    assert _published_after(spark, chapters, source, state, first) == first

    arrive((1, 4, "02 10:00:00"), (1, 2, "08 10:00:00"), (1, 3, "08 10:00:00"), (2, 4, "09 08:00:00"))
    then = {(1, 2): "02 10:00:00", (1, 4): "05 10:00:00", (1, 10): "08 10:00:00", (2, 2): "05 08:00:00"}
    assert _published_after(spark, chapters, source, state, then) == then
    assert published_milestones(spark, state).count() == len(then)
    assert published_milestones(spark, state).first().reached_at.tzinfo is None
    assert isinstance(published_milestones(spark, state).first().reached_at, datetime.datetime)


def test_many_users_share_few_states(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(milestones, "USER_GROUPS", 4)
    # Courses 0 to 2 have the chapters 1 to 3, 11 to 13 and 21 to 23.
    chapters = spark.createDataFrame([(10 * course + i, course) for course in range(3) for i in (1, 2, 3)], SCHEMAS["course_chapters"])
    source, state = os.path.join(scratch_dir, "log"), os.path.join(scratch_dir, "state")
    users = [None, *(7 ** n for n in range(20))]
    for day in (3, 2, 1):
        # Chapter 3 is viewed first in the log and last in time.
        spark.createDataFrame([(user, 10 * course + day, f"2025-03-0{day} 10:00:0{course}") for user in users for course in range(3)],
                              SCHEMAS["chapter_views"]).coalesce(1).write.mode("append").parquet(source)
        views = folder_stream(spark, source, "chapter_views")
        query = run(change_log_writer(milestones.course_milestones(views, chapters), f"{state}/changes", milestones.KEY), f"{state}/checkpoint")
        assert max(p.stateOperators[0].numRowsTotal for p in query.recentProgress if p.stateOperators) <= 5
    got = {(r.user_id, r.course_id, r.points, r.reached_at) for r in published_milestones(spark, state).collect()}
    assert got == {(user, course, points, datetime.datetime(2025, 3, day, 10, 0, course))
                   for user in users for course in range(3) for points, day in ((2, 1), (4, 2), (10, 3))}
