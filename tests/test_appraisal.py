"""Comparable sales at awkward places, on made-up sales, against all pairs."""

import datetime
import math
import random
import statistics

import pyarrow as pa
import pytest

from lessonlens.plans import appraisal


def distance(a, b):
    (lat, long), (other_lat, other_long) = ([math.radians(x) for x in place] for place in (a, b))
    chord = math.sin((other_lat - lat) / 2) ** 2 + math.cos(lat) * math.cos(other_lat) * math.sin((other_long - long) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(chord))


@pytest.mark.parametrize("lat,long", [(47.5, -122.3), (0.0, 180.0), (-70.0, 0.0), (89.995, 10.0)])
def test_neighbours_are_found_across_cells(spark, lat, long):
    rng = random.Random(7)
    rows = []
    for i in range(150):
        east = long + rng.uniform(-1, 1) * min(180, 0.02 / math.cos(math.radians(lat)))
        rows.append((i, "20250601T000000" if i % 2 else "20250301T000000", 100.0 + i, 10, min(90.0, lat + rng.uniform(-0.02, 0.02)),
                     (east + 180) % 360 - 180))
    sales = spark.createDataFrame(rows, "id long, date string, price double, sqft_living int, lat double, long double")
    got = {r.id: r.comparables for r in appraisal.house_comparable_sales(sales).collect()}
    assert got == {a[0]: sum(a[0] % 2 == 1 and b[0] % 2 == 0 and distance(a[4:], b[4:]) <= 1 for b in rows) for a in rows}
    assert sum(got.values()) > 50


def test_pairs_of_neighbours_never_become_rows(spark, monkeypatch):
    rng = random.Random(5)
    rows = [(i % 190, f"2025{1 + i % 9:02}{1 + i % 28:02}T000000", None if i % 11 == 0 else 100.0 + rng.randrange(5000), i % 13,
             47.5 + rng.uniform(0, 0.02), -122.3 + rng.uniform(0, 0.02)) for i in range(200)]
    sales = spark.createDataFrame(rows, "id long, date string, price double, sqft_living int, lat double, long double")
    valued = appraisal.house_comparable_sales(sales)
    assert "Join" not in valued._jdf.queryExecution().executedPlan().toString()

    def day(row):
        return datetime.date(2025, int(row[1][4:6]), int(row[1][6:8]))

    expected = []
    for a in rows:
        near = [b for b in rows if a[2] is not None and a[0] != b[0] and b[3] > 0 and 1 <= (day(a) - day(b)).days <= 180
                and distance(a[4:], b[4:]) <= 1]
        per_sqft = [b[2] / b[3] for b in near if b[2] is not None]
        expected.append((a[0], day(a), a[2] or 0, len(near), round(statistics.median(per_sqft), 6) if per_sqft else None))
    got = [(r.id, r.sale_date, r.price or 0, r.comparables, r.price_per_sqft and round(r.price_per_sqft, 6)) for r in valued.collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)

    one_cell = pa.table({"id": [r[0] for r in rows], "sale_date": [day(r) for r in rows], "price": [r[2] for r in rows],
                         "sqft_living": pa.array([r[3] for r in rows], pa.int32()), "lat": [r[4] for r in rows],
                         "long": [r[5] for r in rows], "asked": [True] * len(rows)})
    at_once = appraisal._valued(one_cell, 180, 1.0)
    monkeypatch.setattr(appraisal, "PAIRS_AT_ONCE", 1000)
    assert appraisal._valued(one_cell, 180, 1.0) == at_once
