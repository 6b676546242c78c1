"""How viewers move through courses: sittings, shared audiences and where they stop."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lessonlens.functions.scoring import ratio
from lessonlens.plans.quality import parse_view_time
from lessonlens.sources.tables import read_table


def _with_session_start(df: DataFrame, keys: list[str], begin: str, end: str, pause_minutes: int) -> DataFrame:
    """Start of the session each row belongs to: a row opens one if it begins over the pause after the last end."""
    order = Window.partitionBy(*keys).orderBy(begin)
    before = F.lag(end).over(order)
    opens = before.isNull() | (F.col(begin) > before + F.make_dt_interval(mins=F.lit(pause_minutes)))
    return (df.withColumn("_opens", F.when(opens, F.col(begin)))
            .withColumn("session_start", F.last("_opens", ignorenulls=True).over(order)).drop("_opens"))


def viewing_sessions(views: DataFrame, chapters: DataFrame, pause_minutes: int = 30) -> DataFrame:
    """Each user's sittings: views at most ``pause_minutes`` apart, with distinct chapters and courses.

    Sittings are first found within each day and then joined across midnight.
    A day has few of them however many views it holds, so a user with a large
    share of the log is spread over days and then reduced to a few rows each.
    Repeated rows are dropped in the order of time that finds the sittings, so
    the log is shuffled once.
    """
    listed = (views.select("user_id", "chapter_id", parse_view_time("date_and_time").alias("viewed_at"))
              .where(F.col("viewed_at").isNotNull())
              .join(chapters.select("chapter_id", "course_id").distinct(), "chapter_id", "left")
              .withColumn("day", F.to_date("viewed_at")))
    view = ("viewed_at", "chapter_id", "course_id")
    within_day = Window.partitionBy("user_id", "day").orderBy(*view)
    repeated = reduce(and_, [F.lag(c).over(within_day).eqNullSafe(F.col(c)) for c in view])
    valid = listed.withColumn("_repeated", repeated).where(~F.col("_repeated")).drop("_repeated")
    within_days = (_with_session_start(valid, ["user_id", "day"], "viewed_at", "viewed_at", pause_minutes)
                   .groupBy("user_id", "day", F.col("session_start").alias("begin"))
                   .agg(F.max("viewed_at").alias("end"), F.count("*").alias("views"),
                        F.collect_set("chapter_id").alias("chapters"), F.collect_set("course_id").alias("courses")))
    distinct_in = {c: F.size(F.array_distinct(F.flatten(F.collect_list(c)))).cast("bigint").alias(c)
                   for c in ("chapters", "courses")}
    return (_with_session_start(within_days, ["user_id"], "begin", "end", pause_minutes)
            .groupBy("user_id", "session_start")
            .agg(F.max("end").alias("session_end"), F.sum("views").alias("views"), *distinct_in.values()))


def next_courses_started(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """For every two courses, how many users started the second right after the first.

    Views collapse to a user's first time in each course before they are
    ordered, so a user has no more rows than the catalogue has courses.
    """
    starts = (views.select("user_id", "chapter_id", parse_view_time("date_and_time").alias("viewed_at"))
              .where(F.col("viewed_at").isNotNull())
              .join(chapters.select("chapter_id", "course_id").distinct(), "chapter_id")
              .groupBy("user_id", "course_id").agg(F.min("viewed_at").alias("started_at")))
    following = F.lead("course_id").over(Window.partitionBy("user_id").orderBy("started_at", "course_id"))
    steps = starts.select("course_id", following.alias("next_course_id")).groupBy("course_id", "next_course_id") \
        .agg(F.count("*").alias("users"))
    starters = F.sum("users").over(Window.partitionBy("course_id"))
    return (steps.withColumn("starters", starters).where(F.col("next_course_id").isNotNull())
            .withColumn("share", ratio("users", "starters")))


def courses_watched_together(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """Every two courses that some user watched both of, with their audiences and Jaccard similarity.

    A user's course list is no longer than the catalogue.  Users with the same
    list are counted first, and pairs are summed within each task before they
    are shuffled, so what crosses the network is bounded by the catalogue.
    """
    lists = (views.select("user_id", "chapter_id")
             .join(chapters.select("chapter_id", "course_id").distinct(), "chapter_id")
             .groupBy("user_id").agg(F.sort_array(F.collect_set("course_id")).alias("courses"))
             .groupBy("courses").agg(F.count("*").alias("users")))
    # A course paired with itself gives its own audience.
    pairs = (lists.select("courses", "users", F.posexplode("courses").alias("place", "course_a"))
             .select("course_a", "users", F.explode(F.expr("slice(courses, place + 1, size(courses))")).alias("course_b"))
             .groupBy("course_a", "course_b").agg(F.sum("users").alias("users_both")))
    audience = pairs.where(F.col("course_a") == F.col("course_b"))
    either = F.col("users_a") + F.col("users_b") - F.col("users_both")
    return (pairs.where(F.col("course_a") != F.col("course_b"))
            .join(audience.select("course_a", F.col("users_both").alias("users_a")), "course_a")
            .join(audience.select("course_b", F.col("users_both").alias("users_b")), "course_b")
            .select("course_a", "course_b", "users_a", "users_b", "users_both",
                    (F.col("users_both") / either).alias("similarity")))


def course_dropoff_chapters(views: DataFrame, chapters: DataFrame, positions: DataFrame) -> DataFrame:
    """Per course and place in its running order: users who get there, and those who stop there.

    A user stops at the highest place they viewed.  Chapters without a
    position are left out, and so are courses that nobody watched.
    """
    running_order = Window.partitionBy("course_id").orderBy("position", "chapter_id")
    places = (chapters.select("chapter_id", "course_id").distinct()
              .join(positions.where(F.col("position").isNotNull()), "chapter_id")
              .select("course_id", "chapter_id", F.row_number().over(running_order).alias("place")))
    stops = (views.select("user_id", "chapter_id").join(places, "chapter_id")
             .groupBy("user_id", "course_id").agg(F.max("place").alias("place"))
             .groupBy("course_id", "place").agg(F.count("*").alias("stopped")))
    from_the_end = Window.partitionBy("course_id").orderBy(F.desc("place"))
    return (places.join(stops, ["course_id", "place"], "left").fillna(0, ["stopped"])
            .withColumn("reached", F.sum("stopped").over(from_the_end))
            .withColumn("users", F.sum("stopped").over(Window.partitionBy("course_id")))
            .where(F.col("users") > 0)
            .select("course_id", "place", "chapter_id", "reached", "stopped",
                    F.when(F.col("reached") > 0, ratio("stopped", "reached")).alias("stop_share")))


def viewing_sessions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sittings of every user, at most 30 minutes between views."""
    return viewing_sessions(read_table(spark, base_dir, "chapter_views"), read_table(spark, base_dir, "course_chapters"))


def courses_watched_together_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shared audience and similarity of every two courses."""
    return courses_watched_together(read_table(spark, base_dir, "chapter_views"),
                                    read_table(spark, base_dir, "course_chapters"))


def course_dropoff_chapters_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where in each course's running order its viewers stop."""
    return course_dropoff_chapters(read_table(spark, base_dir, "chapter_views"),
                                   read_table(spark, base_dir, "course_chapters"),
                                   read_table(spark, base_dir, "chapter_positions"))



def next_courses_started_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The course that viewers of each course start next."""
    return next_courses_started(read_table(spark, base_dir, "chapter_views"), read_table(spark, base_dir, "course_chapters"))


# ------------------------------------- expected results as SQL (run by DuckDB in tests)

VIEWING_SESSIONS_SQL = """
WITH v AS (SELECT DISTINCT user_id, chapter_id, try_strptime(date_and_time, '%Y-%m-%d %H:%M:%S') AS t
           FROM chapter_views
           WHERE regexp_full_match(date_and_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]')),
o AS (SELECT *, CASE WHEN t <= lag(t) OVER (PARTITION BY user_id ORDER BY t) + INTERVAL 30 MINUTE
                     THEN 0 ELSE 1 END AS opens FROM v WHERE t IS NOT NULL),
s AS (SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY t ROWS UNBOUNDED PRECEDING) AS n FROM o),
c AS (SELECT DISTINCT chapter_id, course_id FROM course_chapters)
SELECT user_id, min(t) AS session_start, max(t) AS session_end, count(*) AS views,
       count(DISTINCT chapter_id) AS chapters, count(DISTINCT course_id) AS courses
FROM s LEFT JOIN c USING (chapter_id) GROUP BY user_id, n
"""

COURSES_WATCHED_TOGETHER_SQL = """
WITH w AS (SELECT DISTINCT user_id, course_id FROM chapter_views JOIN course_chapters USING (chapter_id)),
n AS (SELECT course_id, count(*) AS users FROM w GROUP BY course_id),
p AS (SELECT a.course_id AS course_a, b.course_id AS course_b, count(*) AS users_both
      FROM w a JOIN w b ON a.user_id = b.user_id AND a.course_id < b.course_id GROUP BY 1, 2)
SELECT course_a, course_b, a.users AS users_a, b.users AS users_b, users_both,
       users_both / (a.users + b.users - users_both) AS similarity
FROM p JOIN n a ON a.course_id = course_a JOIN n b ON b.course_id = course_b
"""

COURSE_DROPOFF_CHAPTERS_SQL = """
WITH places AS (SELECT course_id, chapter_id,
                       row_number() OVER (PARTITION BY course_id ORDER BY position, chapter_id) AS place
                FROM (SELECT DISTINCT chapter_id, course_id FROM course_chapters)
                JOIN chapter_positions USING (chapter_id) WHERE position IS NOT NULL),
last_seen AS (SELECT user_id, course_id, max(place) AS place
              FROM chapter_views JOIN places USING (chapter_id) GROUP BY 1, 2)
SELECT p.course_id, CAST(p.place AS INTEGER) AS place, p.chapter_id,
       count(*) FILTER (s.place >= p.place) AS reached, count(*) FILTER (s.place = p.place) AS stopped,
       count(*) FILTER (s.place = p.place) / nullif(count(*) FILTER (s.place >= p.place), 0) AS stop_share
FROM places p JOIN last_seen s USING (course_id) GROUP BY 1, 2, 3
"""

NEXT_COURSES_STARTED_SQL = """
WITH starts AS (
  SELECT user_id, course_id, min(try_strptime(date_and_time, '%Y-%m-%d %H:%M:%S')) AS t
  FROM chapter_views JOIN course_chapters USING (chapter_id)
  WHERE regexp_full_match(date_and_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]') GROUP BY 1, 2 HAVING t IS NOT NULL),
steps AS (SELECT course_id, lead(course_id) OVER (PARTITION BY user_id ORDER BY t, course_id) AS next_course_id FROM starts)
SELECT course_id, next_course_id, count(*) AS users, starters, count(*) / starters AS share
FROM steps JOIN (SELECT course_id, count(*) AS starters FROM starts GROUP BY 1) USING (course_id)
WHERE next_course_id IS NOT NULL GROUP BY course_id, next_course_id, starters
"""
