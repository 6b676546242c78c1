"""Daily viewers, monthly churn shares and peak viewing hours on hand-worked rows."""

import datetime as dt

from lessonlens.plans import engagement, subscribers, view_records
from lessonlens.sources.tables import SCHEMAS


def test_daily_viewers_skip_unusable_times_and_count_repeats_once(spark):
    views = spark.createDataFrame([
        (1, 10, "2025-03-01 08:00:00"),
        (1, 10, "2025-03-01 08:00:00"),   # repeated row: two views, one viewer
        (2, 11, "2025-03-01 23:59:59"),
        (2, 11, "2025-03-02 00:00:00"),
        (3, 12, "2025-02-30 10:00:00"),   # no such day
        (3, 12, "01/03/2025 10:00"),      # other layout
        (4, 12, None),
    ], SCHEMAS["chapter_views"])
    got = sorted(map(tuple, engagement.daily_active_viewers(views).collect()))
    assert got == [(dt.date(2025, 3, 1), 3, 2), (dt.date(2025, 3, 2), 1, 1)]


def test_monthly_churn_counts_each_subscriber_once_per_month(spark):
    def snap(customer, day, cancelled, nxt):
        return (customer, dt.date(2025, 1, day), cancelled, "Card", "US", 1, True, 30, 5, 5, nxt)

    rows = [
        snap(1, 1, False, 0),
        snap(1, 1, False, 0),      # copy of the snapshot above
        snap(2, 1, False, None),   # unknown next month counts as nothing watched
        snap(3, 1, False, 4),
        snap(3, 15, False, 0),     # second snapshot that month: churned once is enough
        snap(4, 1, True, 0),       # cancelled: not active
        snap(5, 1, None, 0),       # unknown cancellation: not active
    ]
    got = subscribers.monthly_churn_rates(
        spark.createDataFrame(rows, SCHEMAS["subscriber_months"])).collect()
    assert [(r.month, r.active_subscribers, r.churned_subscribers) for r in got] == \
        [(dt.date(2025, 1, 1), 3, 3)]
    assert got[0].churn_share == 1.0


def test_peak_hour_ties_go_to_the_earlier_hour_and_copies_count_once(spark):
    def rec(offset, value, hour):
        return (offset, 0, "views", b"1", value, dt.datetime(2025, 5, 1, hour, 30))

    rows = [rec(1, b"Spark", 9), rec(2, b"Spark", 14), rec(2, b"Spark", 14),   # redelivered copy
            rec(3, b"Java", 20), rec(4, b"Java", 20), rec(5, b"Java", 3), rec(6, None, 3)]
    got = {r.course: (r.peak_hour, r.peak_hour_seconds, r.seconds_viewed, r.peak_share)
           for r in view_records.course_peak_hours(
               spark.createDataFrame(rows, SCHEMAS["view_records"])).collect()}
    assert got == {"Spark": (9, 5, 10, 0.5), "Java": (20, 10, 15, 2 / 3)}
