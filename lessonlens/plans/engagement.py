"""Course engagement: completion shares, points, course ranking and view counts.

A user's completion of a course is the share of the course's catalogue rows
whose chapter the user has viewed at least once.  Shares earn points (more
than 90% gives 10, more than 50% gives 4, more than 25% gives 2) and a
course's score is the sum of its users' points.

Scale notes.  The view log is the only large input; the catalogue and titles
are fixed-size and are broadcast after a size check.  Unknown chapters are
dropped by the map-side join before any shuffle; repeated views collapse in a
partial (map-side) distinct, and after that a user contributes at most one
row per catalogue chapter, so no later group can be larger than the
catalogue -- a hot chapter or a hot user cannot produce a straggler task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lessonlens.functions.scoring import ratio, tier_points
from lessonlens.operators.ranking import top_k
from lessonlens.plans.quality import parse_view_time
from lessonlens.plans.view_records import RECORD_ID, distinct_records, keyed_records
from lessonlens.session import table_location
from lessonlens.sources.sinks import current_snapshot, read_current, write_table
from lessonlens.sources.tables import read_table, table_version


def chapter_catalogue(chapters: DataFrame) -> DataFrame:
    """One row per (chapter_id, course_id) with its number of catalogue rows.

    A chapter listed twice counts twice in completion, so the multiplicity is
    kept as ``rows`` rather than dropped.
    """
    return chapters.groupBy("chapter_id", "course_id").agg(F.count(F.lit(1)).alias("rows"))


def course_sizes(chapters: DataFrame) -> DataFrame:
    """Catalogue rows per course: the completion denominator."""
    return chapters.groupBy("course_id").agg(F.count(F.lit(1)).alias("course_chapters"))


def course_completion(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """Per (user, course): chapters seen, course size, share and points."""
    catalogue = chapter_catalogue(chapters)
    seen = (views.select("user_id", "chapter_id")
            .join(catalogue, "chapter_id", "inner")
            .distinct()
            .groupBy("user_id", "course_id")
            .agg(F.sum("rows").alias("seen_chapters")))
    share = ratio("seen_chapters", "course_chapters")
    return (seen.join(course_sizes(chapters), "course_id", "inner")
            .select("user_id", "course_id",
                    F.col("seen_chapters").cast("bigint").alias("seen_chapters"),
                    F.col("course_chapters").cast("bigint").alias("course_chapters"),
                    share.alias("share"),
                    tier_points(share).cast("int").alias("points")))


def course_scores(completion: DataFrame) -> DataFrame:
    """Sum of points per course (partial sums combine before the shuffle)."""
    return completion.groupBy("course_id").agg(F.sum("points").cast("bigint").alias("score"))


def course_ranking(views: DataFrame, chapters: DataFrame, titles: DataFrame) -> DataFrame:
    """Titled, viewed courses ranked by score descending, then course id.

    The ranking window sees one row per titled course, a set bounded by the
    catalogue, never by the view log.
    """
    scored = course_scores(course_completion(views, chapters))
    titled = scored.join(titles.select("course_id", "title"), "course_id", "inner")
    order = Window.orderBy(F.col("score").desc(), F.col("course_id").asc())
    return titled.select("course_id", "title", "score",
                         F.row_number().over(order).cast("int").alias("rank"))


def course_tier_breakdown(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """Users per course and points tier; combinations without users are absent."""
    return (course_completion(views, chapters).groupBy("course_id", "points")
            .agg(F.count(F.lit(1)).alias("users")))


def chapter_view_counts(views: DataFrame) -> DataFrame:
    """Views and distinct viewers for every chapter id in the log.

    One scan: rows are first counted per (chapter, user) -- a partial
    aggregate that also spreads a hot chapter's users over all tasks -- and
    those counts are then summed per chapter.
    """
    pairs = views.groupBy("chapter_id", "user_id").agg(F.count(F.lit(1)).alias("n"))
    return pairs.groupBy("chapter_id").agg(F.sum("n").cast("bigint").alias("views"),
                                           F.count("user_id").alias("viewers"))


def course_chapter_counts(chapters: DataFrame) -> DataFrame:
    """Catalogue rows and distinct chapters per course."""
    return chapters.groupBy("course_id").agg(
        F.count(F.lit(1)).alias("chapter_rows"),
        F.count_distinct("chapter_id").alias("distinct_chapters"))


def top_viewed_chapters(views: DataFrame, chapters: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` catalogue chapters with the most distinct viewers."""
    catalogue = chapters.select("chapter_id", "course_id").distinct()
    viewers = (views.select("chapter_id", "user_id").join(catalogue.select("chapter_id"),
                                                          "chapter_id", "left_semi")
               .distinct().groupBy("chapter_id").agg(F.count(F.lit(1)).alias("viewers")))
    best = top_k(viewers, [F.col("viewers").desc(), F.col("chapter_id").asc()], k)
    return best.join(catalogue, "chapter_id").select(
        "rank", "chapter_id", "course_id", F.col("viewers").cast("bigint").alias("viewers"))


def approx_course_viewers(views: DataFrame, chapters: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct viewers per course with HyperLogLog++ sketches.

    Each task builds a fixed-size sketch per course and only sketches cross
    the shuffle.  ``rsd`` is the relative standard deviation of the estimate.
    """
    catalogue = chapters.select("chapter_id", "course_id").distinct()
    return (views.select("chapter_id", "user_id").join(catalogue, "chapter_id")
            .groupBy("course_id")
            .agg(F.approx_count_distinct("user_id", rsd).cast("bigint").alias("viewers")))


def course_completion_distribution(completion: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per course: users, mean share, approximate quartiles of share and users per tier.

    Quartiles come from mergeable quantile sketches (``percentile_approx``),
    so a course with very many users is summarised without sorting them.
    """
    share = F.col("share")
    quartiles = F.percentile_approx(share, [0.25, 0.5, 0.75], accuracy)
    return completion.groupBy("course_id").agg(
        F.count(F.lit(1)).alias("users"), F.avg(share).alias("mean_share"),
        quartiles.alias("_q"),
        *[F.count(F.when(F.col("points") == p, 1)).alias(f"tier_{p}_users") for p in (10, 4, 2, 0)]
    ).select("course_id", "users", "mean_share", F.col("_q")[0].alias("share_p25"),
             F.col("_q")[1].alias("share_median"), F.col("_q")[2].alias("share_p75"),
             "tier_10_users", "tier_4_users", "tier_2_users", "tier_0_users")


def user_course_matrix(completion: DataFrame, courses: list[int] | None = None) -> DataFrame:
    """Wide user-by-course matrix of summed completion shares.

    One column per course (named by its id); empty cells are null.  Passing
    ``courses`` avoids the extra job that discovers the pivot values.
    """
    grouped = completion.groupBy("user_id")
    pivoted = grouped.pivot("course_id", courses) if courses is not None \
        else grouped.pivot("course_id")
    return pivoted.agg(F.sum("share"))


def course_engagement_summary(views: DataFrame, chapters: DataFrame, titles: DataFrame,
                              records: DataFrame) -> DataFrame:
    """Per titled course: score, distinct viewers and distinct-record watch time."""
    audience = course_completion(views, chapters).groupBy("course_id").agg(
        F.sum("points").alias("score"), F.count(F.lit(1)).alias("viewers"))
    watch = (keyed_records(distinct_records(records.select(*RECORD_ID, "record_key")))
             .where(F.col("course_id").isNotNull())
             .groupBy("course_id").agg((F.count(F.lit(1)) * 5).alias("watch_seconds")))
    return (titles.select("course_id", "title")
            .join(audience, "course_id", "left")
            .join(watch, "course_id", "left")
            .select("course_id", "title",
                    F.coalesce("score", F.lit(0)).cast("bigint").alias("score"),
                    F.coalesce("viewers", F.lit(0)).cast("bigint").alias("viewers"),
                    F.coalesce("watch_seconds", F.lit(0)).cast("bigint").alias("watch_seconds")))


def daily_active_viewers(views: DataFrame) -> DataFrame:
    """Views and exact distinct viewers per calendar day of the view time.

    Rows whose time is not a real ``yyyy-MM-dd HH:mm:ss`` are left out.  The
    log is first reduced to (day, user) view counts with partial aggregation,
    so repeated rows and heavy users collapse before the shuffle and a busy
    day is spread over its users; the per-day step then sums those pairs.
    """
    pairs = (views.select(F.to_date(parse_view_time("date_and_time")).alias("view_date"), "user_id")
             .where(F.col("view_date").isNotNull())
             .groupBy("view_date", "user_id").agg(F.count(F.lit(1)).alias("views")))
    return pairs.groupBy("view_date").agg(F.sum("views").cast("bigint").alias("views"),
                                          F.count(F.lit(1)).alias("viewers"))


# ---------------------------------------------------------------- table jobs

def _inputs(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, base_dir, n) for n in names]


def course_ranking_job(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Rank courses from the view log, catalogue and titles; replace the output table."""
    views, chapters, titles = _inputs(spark, base_dir, "chapter_views", "course_chapters",
                                      "course_titles")
    ranked = course_ranking(views, chapters, titles)
    return write_table(ranked, output or table_location(spark, "course_ranking"))


def _completion_location(spark: SparkSession, base_dir: str) -> str:
    """Where the completion table made from the present files of its inputs is kept."""
    version = table_version(spark, base_dir, "chapter_views", "course_chapters")
    return table_location(spark, f"course_completion/{version}")


def course_completion_job(spark: SparkSession, base_dir: str,
                          output: str | None = None) -> DataFrame:
    """Write the completion table that rating and recommendation jobs read."""
    views, chapters = _inputs(spark, base_dir, "chapter_views", "course_chapters")
    return write_table(course_completion(views, chapters), output or _completion_location(spark, base_dir))


def current_course_completion(spark: SparkSession, base_dir: str) -> DataFrame:
    """The written completion table; made first if there is none from the present views and catalogue."""
    location = _completion_location(spark, base_dir)
    if current_snapshot(spark, location) is None:
        return course_completion_job(spark, base_dir, location)
    return read_current(spark, location)


def course_tier_breakdown_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users per course and completion points tier."""
    return course_tier_breakdown(*_inputs(spark, base_dir, "chapter_views", "course_chapters"))


def chapter_view_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Views and distinct viewers of every chapter id in the log."""
    return chapter_view_counts(read_table(spark, base_dir, "chapter_views"))


def course_chapter_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalogue rows and distinct chapters per course."""
    return course_chapter_counts(read_table(spark, base_dir, "course_chapters"))


def top_viewed_chapters_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten catalogue chapters with the most distinct viewers."""
    return top_viewed_chapters(*_inputs(spark, base_dir, "chapter_views", "course_chapters"))


def approx_course_viewers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct viewers per course (1% relative error)."""
    return approx_course_viewers(*_inputs(spark, base_dir, "chapter_views", "course_chapters"))


def course_completion_distribution_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completion share summary per course: mean, quartiles and users per tier."""
    views, chapters = _inputs(spark, base_dir, "chapter_views", "course_chapters")
    return course_completion_distribution(course_completion(views, chapters))


def user_course_matrix_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users by courses; the pivot columns are the catalogue's course ids."""
    views, chapters = _inputs(spark, base_dir, "chapter_views", "course_chapters")
    courses = sorted(r[0] for r in chapters.select("course_id").distinct().collect())
    return user_course_matrix(course_completion(views, chapters), courses)


def course_engagement_summary_job(spark: SparkSession, base_dir: str,
                                  output: str | None = None) -> DataFrame:
    """Score, viewers and watch time per titled course; replace the output table."""
    views, chapters, titles, records = _inputs(spark, base_dir, "chapter_views",
                                               "course_chapters", "course_titles",
                                               "view_records")
    summary = course_engagement_summary(views, chapters, titles, records)
    return write_table(summary, output or table_location(spark, "course_engagement_summary"))


def daily_active_viewers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """View rows and distinct viewers per view day."""
    return daily_active_viewers(read_table(spark, base_dir, "chapter_views"))


# ------------------------------------- expected results as SQL (run by DuckDB in tests)

COMPLETION_SQL = """
WITH seen AS (
  SELECT v.user_id, c.course_id, count(*) AS seen_chapters
  FROM (SELECT DISTINCT user_id, chapter_id FROM chapter_views) v
  JOIN course_chapters c USING (chapter_id)
  GROUP BY v.user_id, c.course_id),
sizes AS (SELECT course_id, count(*) AS course_chapters FROM course_chapters GROUP BY course_id)
SELECT user_id, course_id, CAST(seen_chapters AS BIGINT) AS seen_chapters,
       CAST(course_chapters AS BIGINT) AS course_chapters,
       seen_chapters / course_chapters::DOUBLE AS share,
       CAST(CASE WHEN seen_chapters / course_chapters::DOUBLE > 0.9 THEN 10
                 WHEN seen_chapters / course_chapters::DOUBLE > 0.5 THEN 4
                 WHEN seen_chapters / course_chapters::DOUBLE > 0.25 THEN 2 ELSE 0 END AS INT) AS points
FROM seen JOIN sizes USING (course_id)
"""

COURSE_RANKING_SQL = f"""
WITH completion AS ({COMPLETION_SQL}),
scores AS (SELECT course_id, CAST(sum(points) AS BIGINT) AS score FROM completion GROUP BY course_id)
SELECT course_id, title, score,
       CAST(row_number() OVER (ORDER BY score DESC, course_id) AS INT) AS rank
FROM scores JOIN course_titles USING (course_id)
"""

COURSE_TIER_BREAKDOWN_SQL = f"""
SELECT course_id, points, count(*) AS users FROM ({COMPLETION_SQL}) GROUP BY course_id, points
"""

CHAPTER_VIEW_COUNTS_SQL = """
SELECT chapter_id, count(*) AS views, count(DISTINCT user_id) AS viewers
FROM chapter_views GROUP BY chapter_id
"""

COURSE_CHAPTER_COUNTS_SQL = """
SELECT course_id, count(*) AS chapter_rows, count(DISTINCT chapter_id) AS distinct_chapters
FROM course_chapters GROUP BY course_id
"""

TOP_VIEWED_CHAPTERS_SQL = """
WITH cat AS (SELECT DISTINCT chapter_id, course_id FROM course_chapters),
v AS (SELECT chapter_id, count(DISTINCT user_id) AS viewers FROM chapter_views
      WHERE chapter_id IN (SELECT chapter_id FROM cat) GROUP BY chapter_id)
SELECT CAST(row_number() OVER (ORDER BY viewers DESC, chapter_id) AS INT) AS rank,
       chapter_id, course_id, viewers
FROM v JOIN cat USING (chapter_id)
ORDER BY viewers DESC, chapter_id LIMIT 10
"""

COURSE_ENGAGEMENT_SUMMARY_SQL = f"""
WITH completion AS ({COMPLETION_SQL}),
scores AS (SELECT course_id, sum(points) AS score, count(*) AS viewers
           FROM completion GROUP BY course_id),
recs AS (SELECT DISTINCT kafka_partition, kafka_offset, CAST(record_key AS VARCHAR) AS k
         FROM view_records),
watch AS (SELECT CAST(k AS BIGINT) AS course_id, 5 * count(*) AS watch_seconds FROM recs
          WHERE regexp_full_match(k, '[0-9]+') GROUP BY 1)
SELECT t.course_id, t.title, CAST(coalesce(s.score, 0) AS BIGINT) AS score,
       CAST(coalesce(s.viewers, 0) AS BIGINT) AS viewers,
       CAST(coalesce(w.watch_seconds, 0) AS BIGINT) AS watch_seconds
FROM course_titles t LEFT JOIN scores s USING (course_id) LEFT JOIN watch w USING (course_id)
"""

DAILY_ACTIVE_VIEWERS_SQL = """
SELECT CAST(strptime(date_and_time, '%Y-%m-%d %H:%M:%S') AS DATE) AS view_date,
       count(*) AS views, count(DISTINCT user_id) AS viewers
FROM chapter_views
WHERE regexp_full_match(date_and_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
  AND try_strptime(date_and_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
GROUP BY 1
"""
