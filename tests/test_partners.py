"""Typed course names against a plain edit distance, and column drift over several deliveries."""

import datetime
import random

from lessonlens.plans import partners
from lessonlens.sources.tables import SCHEMAS, read_table
from tests.helpers import data_dir

TITLES = [(7, " Data  Lakes in Depth"), (3, "data lakes in depth"), (9, "Modèles – avancés"), (4, "SQL"), (5, "A"), (6, ""), (8, "Deep SQL and Spark")]


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def compared(name):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in name)
    return " ".join(part for part in lower.split(" ") if part)


def match(name, titles):
    distance, course, title = min((edits(compared(name), compared(t)), c, t) for c, t in titles)
    return (course, title, distance) if distance * 5 <= max(len(compared(name)), len(compared(title))) else (None,) * 3


def test_matches_equal_plain_edit_distances(spark):
    rng = random.Random(5)
    names = ["", " ", "SQ", "sql ", "SQLS", "É", "data lakes", "MODÈLES – avancés", "modeles - avances", None, None]
    for _ in range(300):
        text = list(rng.choice(TITLES)[1])
        for _ in range(rng.randint(0, 6)):
            at = rng.randint(0, len(text))
            text[at:at + rng.randint(0, 1)] = rng.choice(["", "x", " ", "é", "S"])
        names.append("".join(text))
    usage = spark.createDataFrame([(i, 1, None, name, None, None, None) for i, name in enumerate(names)], SCHEMAS["partner_usage"])
    got = {r.course_name: tuple(r)[1:] for r in partners.match_partner_courses(
        usage, spark.createDataFrame(TITLES, SCHEMAS["course_titles"])).collect()}
    assert got == {name: (names.count(name), *match(name, TITLES)) for name in names if name is not None}


def test_all_typed_names_are_matched(spark):
    base = data_dir("odd")
    titles = [tuple(r) for r in read_table(spark, base, "course_titles").collect()]
    for r in partners.match_partner_courses_job(spark, base).collect():
        assert (r.course_id, r.title, r.distance) == match(r.course_name, titles)


def test_distance_can_be_called_from_sql(spark):
    partners.register_name_distance(spark)
    row = spark.sql("SELECT course_name_distance('  Data   LAKES ', 'data lékes'), course_name_distance(NULL, 'a')").first()
    assert tuple(row) == (1, None)


def test_next_delivery_is_checked_without_the_earlier_ones(spark, scratch_dir):
    """Two partners' reports, made up for the test, delivered month by month."""
    def report(partner, month, *values):
        return [(0, partner, datetime.date(2025, month, 1), *row) for row in values]

    deliveries = [
        report(1, 1, ("Spark", "5", "1.5", "2025-01-31")) + report(2, 1, (None, "-3", "7", None)),
        report(1, 3, ("Spark", "5", "2", "2025-02-30"), ("Spark", None, "1", "2025-02-01")),
        report(1, 4, ("Spark", "five", "2", "2025-02-03"), ("Spark", "6", "n/a", None)) + report(2, 4, ("Go", "4", None, "")),
    ]
    found = []
    for number, rows in enumerate(deliveries):
        base = f"{scratch_dir}/{number}"
        spark.createDataFrame(rows, SCHEMAS["partner_usage"]).write.parquet(f"{base}/partner_usage.parquet")
        found += map(tuple, partners.partner_report_drift_job(spark, base, f"{scratch_dir}/state").collect())
    march, april = datetime.date(2025, 3, 1), datetime.date(2025, 4, 1)
    assert sorted(found) == [
        (1, march, "last_active", "date", "text", 1), (1, march, "minutes_watched", "decimal", "integer", 0),
        (1, april, "last_active", "text", "date", 0), (1, april, "learners", "integer", "text", 1),
        (1, april, "minutes_watched", "integer", "text", 1), (2, april, "course_name", "missing", "text", 1),
        (2, april, "last_active", "missing", "text", 1), (2, april, "minutes_watched", "integer", "missing", 0)]
    whole = spark.createDataFrame([row for rows in deliveries for row in rows], SCHEMAS["partner_usage"])
    assert sorted(map(tuple, partners.report_drift(partners.column_types(whole)).collect())) == sorted(found)
