"""Follow the view log and record when each user passes each completion tier of a course."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from lessonlens.plans.engagement import chapter_catalogue, course_sizes
from lessonlens.plans.quality import parse_view_time
from lessonlens.session import fresh_location
from lessonlens.sources.tables import read_table
from lessonlens.sources.streams import table_stream
from lessonlens.streaming.sinks import change_log_writer, latest_values, run

# Points of a tier and the completion share that must be exceeded for them.
TIERS = ((2, 0.25), (4, 0.5), (10, 0.9))
# A view: the second it was made, and the catalogue rows of its chapter and course.
VIEW = ("user_id", "course_id", "chapter_id", "second", "rows", "size")
KEY = ("user_id", "course_id", "points")
EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
# Users are dealt to at most so many states.  Each costs a fixed time per batch, so a state per user
# would make a large log slow, and very few states would be rewritten whole for a few new views.
USER_GROUPS = 2 ** 14
NO_USER = -1


def first_views(views: np.ndarray) -> np.ndarray:
    """The first view of every chapter by every user, among rows of ``VIEW``."""
    views = views[np.lexsort(views.T[::-1])]
    return views[_starts(views[:, :3])]


def tiers_reached(firsts: np.ndarray) -> np.ndarray:
    """User, course, points and second of every tier passed, from the first views."""
    views = firsts[np.lexsort(firsts[:, [3, 1, 0]].T)]
    starts = _starts(views[:, :2])
    first, course = np.flatnonzero(starts), np.cumsum(starts) - 1
    rows = np.cumsum(views[:, 4])
    seen = rows - (rows - views[:, 4])[first][course]
    share = seen / np.maximum.reduceat(views[:, 5], first)[course]
    reached = []
    for points, above in TIERS:
        passed = share > above
        passed[1:] &= starts[1:] | ~passed[:-1]
        at = views[passed]
        reached.append(np.column_stack((at[:, :2], np.full(len(at), points), at[:, 3])))
    return np.concatenate(reached)


def _starts(rows: np.ndarray) -> np.ndarray:
    """Which of the sorted rows differ from the row before."""
    return np.concatenate(([True], (rows[1:] != rows[:-1]).any(axis=1)))


def _new_milestones(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Bring the first views of a group of users up to date and emit the tiers that are new or reached earlier."""
    before = np.frombuffer(state.get[0], np.int64).reshape(-1, len(VIEW)) if state.exists else None
    seen = before
    for batch in batches:
        views = np.column_stack([batch[name].to_numpy(np.int64) for name in VIEW])
        seen = first_views(views if seen is None else np.concatenate((seen, views)))
    if before is not None and np.array_equal(before, seen):
        return
    state.update((seen.tobytes(),))
    known = set() if before is None else set(map(tuple, tiers_reached(before).tolist()))
    found = [row for row in tiers_reached(seen).tolist() if tuple(row) not in known]
    if found:
        yield pd.DataFrame([(*row, *key) for row in found], columns=[*KEY, "second", "user_group"])


def course_milestones(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """Stream of new and changed milestones of a stream of views.

    The state is the first view time of each chapter that a user has seen, so
    it is bounded by the catalogue, and views may arrive in any order.
    """
    catalogue = (chapter_catalogue(chapters).join(course_sizes(chapters), "course_id")
                 .withColumnRenamed("course_chapters", "size"))
    at = F.col("viewed_at")
    second = F.unix_date(F.to_date(at)) * F.lit(86400).cast("bigint") + F.hour(at) * 3600 + F.minute(at) * 60 \
        + F.second(at)
    valid = (views.select("user_id", "chapter_id", parse_view_time("date_and_time").alias("viewed_at"))
             .where(at.isNotNull()).join(catalogue, "chapter_id")
             .withColumn("second", second).select(*VIEW))
    # Views without a user have a group of their own.
    user_group = F.when(F.col("user_id").isNull(), NO_USER).otherwise(F.pmod(F.xxhash64("user_id"), F.lit(USER_GROUPS)))
    dealt = valid.withColumns({"user_group": user_group.cast("int"), "user_id": F.coalesce("user_id", F.lit(NO_USER))})
    found = dealt.groupBy("user_group").applyInPandasWithState(
        _new_milestones, "user_id bigint, course_id bigint, points int, second bigint, user_group int",
        "first_views binary", "update", GroupStateTimeout.NoTimeout)
    user = F.when(F.col("user_group") != NO_USER, F.col("user_id")).alias("user_id")
    return found.select(user, "course_id", "points", (F.expr(EPOCH) + F.make_dt_interval(secs=F.col("second"))).alias("reached_at"))


def follow_course_milestones(views: DataFrame, chapters: DataFrame, state_dir: str,
                             every: str = "10 seconds") -> StreamingQuery:
    """Publish milestones at a fixed interval until the returned query is stopped.

    Starting again with the same ``state_dir`` continues after the last
    finished interval.  :func:`published_milestones` reads what is there.
    """
    writer = change_log_writer(course_milestones(views, chapters), f"{state_dir}/changes", KEY)
    return run(writer, f"{state_dir}/checkpoint", until_done=False, processing_time=every)


def published_milestones(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current milestones: user, course, points and the time they were reached."""
    return latest_values(spark, f"{state_dir}/changes", KEY, (*KEY, "reached_at"))


def course_milestones_job(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Bring the milestones up to date with the view log and return them.

    With a ``state_dir`` of its own, each call goes on from the one before.
    """
    state_dir = state_dir or fresh_location(spark, "course_milestones")
    changes = course_milestones(table_stream(spark, base_dir, "chapter_views"),
                                read_table(spark, base_dir, "course_chapters"))
    run(change_log_writer(changes, f"{state_dir}/changes", KEY), f"{state_dir}/checkpoint")
    return published_milestones(spark, state_dir)


# ------------------------------------- expected results as SQL (run by DuckDB in tests)

COURSE_MILESTONES_SQL = """
WITH firsts AS (
  SELECT user_id, chapter_id, min(try_strptime(date_and_time, '%Y-%m-%d %H:%M:%S')) AS t FROM chapter_views
  WHERE regexp_full_match(date_and_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]') GROUP BY 1, 2),
shares AS (
  SELECT user_id, course_id, t, count(*) OVER (PARTITION BY user_id, course_id ORDER BY t) / n AS share
  FROM firsts JOIN course_chapters USING (chapter_id)
  JOIN (SELECT course_id, count(*) AS n FROM course_chapters GROUP BY 1) USING (course_id) WHERE t IS NOT NULL)
SELECT user_id, course_id, points, min(t) AS reached_at
FROM shares JOIN (VALUES (2, 0.25::DOUBLE), (4, 0.5::DOUBLE), (10, 0.9::DOUBLE)) tiers(points, above) ON share > above
GROUP BY 1, 2, 3
"""
