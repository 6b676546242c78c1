"""Value houses by the recent sales around them."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lessonlens.sources.tables import read_table

EARTH_RADIUS_KM = 6371.0
# Side of the cells in which sales meet, in distances of comparables: large ones are sent fewer copies of sales.
CELL_SIDE = 4
PAIRS_AT_ONCE = 2 ** 22
SALE = ("id", "sale_date", "price", "sqft_living", "lat", "long")


def _cells_around(band: Column, lat: Column, long: Column, km: float, side: float) -> tuple[Column, Column]:
    """The cells of a latitude band that a circle around a place can touch, and the cell of the place itself.

    Bands are ``side`` km high.  Each is cut into equal cells of at least that width,
    so the circle touches few of them at any latitude but next to the poles.
    """
    angle, height = km / EARTH_RADIUS_KM, side / EARTH_RADIUS_KM
    widest = F.least(F.abs(band), F.abs(band + 1)) * height
    cells = F.greatest(F.floor(2 * math.pi * F.cos(widest) / height), F.lit(1))
    reach = F.when(F.abs(F.radians(lat)) + angle < math.pi / 2, F.asin(math.sin(angle) / F.cos(F.radians(lat)))).otherwise(math.pi)
    # A little more than the reach, so that rounding loses no neighbour.
    first, last = (F.floor((F.radians(long) + sign * reach * (1 + 1e-9)) / (2 * math.pi) * cells) for sign in (-1, 1))
    return F.transform(F.sequence(first, F.least(last, first + cells - 1)), lambda c: F.pmod(c, cells)), \
        F.pmod(F.floor(F.radians(long) / (2 * math.pi) * cells), cells)


def _valued(sales: pa.Table, days: int, km: float) -> pa.Table:
    """The asked sales of one cell and period with the number and median price per square foot of their comparables.

    Asked sales are taken a few at a time, near ones together, and compared with
    the sales around them, so memory does not grow with the number of pairs.
    """
    ids, price, sqft = (sales[name].to_numpy() for name in ("id", "price", "sqft_living"))
    day = sales["sale_date"].cast(pa.int32()).to_numpy()
    lat, long = (np.radians(sales[name].to_numpy()) for name in ("lat", "long"))
    place = EARTH_RADIUS_KM * np.column_stack((np.cos(lat) * np.cos(long), np.cos(lat) * np.sin(long), np.sin(lat)))
    reach = 2 * EARTH_RADIUS_KM * math.sin(km / EARTH_RADIUS_KM / 2)  # through the earth, not along its surface

    asked = np.flatnonzero(sales["asked"].to_numpy())
    asked = asked[np.lexsort((day[asked], *np.floor(place[asked] / km).T))]
    # By price per square foot, so that the middle one of those found is their median; without a price, last.
    others = np.flatnonzero(sqft > 0)
    per_sqft, unpriced = price[others] / sqft[others], sales["price"].is_null().to_numpy()[others]
    order = np.lexsort((per_sqft, unpriced))
    others, per_sqft, unpriced = others[order], per_sqft[order], unpriced[order]
    other_place, other_day, other_id = place[others], day[others], ids[others]

    comparables, median = np.zeros(len(asked), np.int64), np.full(len(asked), np.nan)
    priced = np.zeros(len(asked), np.int64)
    step = max(1, PAIRS_AT_ONCE // max(1, len(others)))
    for start in range(0, len(asked), step):
        part = slice(start, start + step)
        at, sold = place[asked[part]], day[asked[part]]
        near = (other_day >= sold.min() - days) & (other_day < sold.max())
        for axis in range(3):
            near &= (other_place[:, axis] >= at[:, axis].min() - reach) & (other_place[:, axis] <= at[:, axis].max() + reach)
        near = np.flatnonzero(near)
        # Measured from one of the places, which keeps the small distances exact.
        a, b = at - at[0], other_place[near] - at[0]
        found = (a ** 2).sum(axis=1)[:, None] + (b ** 2).sum(axis=1) - 2 * (a @ b.T) <= reach ** 2
        age = sold[:, None] - other_day[near]
        found &= (age >= 1) & (age <= days) & (ids[asked[part]][:, None] != other_id[near])
        comparables[part] = np.count_nonzero(found, axis=1)
        found[:, unpriced[near]] = False
        priced[part] = n = np.count_nonzero(found, axis=1)
        hits, first = np.flatnonzero(found), np.cumsum(n) - n
        some = n > 0
        low, high = (per_sqft[near[hits[(first + k)[some]] % max(1, len(near))]] for k in ((n - 1) // 2, n // 2))
        median[part][some] = low * 0.5 + high * 0.5
    return (sales.select(["id", "sale_date", "price", "sqft_living"]).take(pa.array(asked))
            .append_column("comparables", pa.array(comparables))
            .append_column("price_per_sqft", pa.array(median, mask=priced == 0)))


def house_comparable_sales(sales: DataFrame, days: int = 180, km: float = 1.0) -> DataFrame:
    """Every sale with the median price per square foot of the sales near it in the ``days`` before.

    Each sale is sent to the cells and periods in which it can be a comparable,
    and is valued in its own, so what is shuffled grows with the sales and not
    with the pairs of neighbours.  Rows whose date names no real day are left
    out; repeated rows count once; a sale with a missing value has no comparables.
    """
    day = F.when(F.col("date").rlike(r"\A[0-9]{8}T000000\z"),
                 F.call_function("try_make_timestamp_ntz", *[F.substring("date", start, length).cast("int") for start, length in
                                                             ((1, 4), (5, 2), (7, 2))], F.lit(0), F.lit(0), F.lit(0)).cast("date"))
    sold = sales.withColumn("sale_date", day).where(F.col("sale_date").isNotNull()).select(*SALE).distinct()
    side = CELL_SIDE * km
    height, angle = side / EARTH_RADIUS_KM, km / EARTH_RADIUS_KM * (1 + 1e-9)
    own_band, own_period = F.floor(F.radians("lat") / height), F.floor(F.unix_date("sale_date") / days)
    first_band, last_band = (F.floor((F.radians("lat") + reach) / height) for reach in (-angle, angle))
    around, own_cell = _cells_around(F.col("band"), F.col("lat"), F.col("long"), km, side)

    whole = F.lit(True)
    for name in SALE:
        whole &= F.col(name).isNotNull()
    sent = (sold.where(F.col("id").isNotNull() & F.col("lat").isNotNull() & F.col("long").isNotNull() & F.col("sqft_living").isNotNull())
            .withColumn("band", F.explode(F.sequence(first_band, last_band)))
            .withColumn("own_cell", own_cell).withColumn("cell", F.explode(around))
            .withColumn("period", F.explode(F.array(own_period, own_period + 1)))
            .withColumn("asked", whole & (F.col("band") == own_band) & (F.col("cell") == F.col("own_cell")) & (F.col("period") == own_period)))
    columns = "id long, sale_date date, price double, sqft_living int, comparables long, price_per_sqft double"
    valued = sent.groupBy("band", "cell", "period").applyInArrow(lambda near: _valued(near, days, km), columns)
    others = sold.where(~whole).select("id", "sale_date", "price", "sqft_living", F.lit(0).cast("long").alias("comparables"),
                                       F.lit(None).cast("double").alias("price_per_sqft"))
    return valued.union(others).withColumn("expected_price", F.col("price_per_sqft") * F.col("sqft_living"))


def house_comparable_sales_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every sold house with its value by the recent sales within a kilometre."""
    return house_comparable_sales(read_table(spark, base_dir, "house_sales"))


# ------------------------------------- expected results as SQL (run by DuckDB in tests)

HOUSE_COMPARABLE_SALES_SQL = """
WITH s AS (
  SELECT DISTINCT id, CAST(try_strptime(date[1:8], '%Y%m%d') AS DATE) AS sale_date, price, sqft_living, lat, long FROM house_sales
  WHERE regexp_full_match(date, '[0-9]{8}T000000') AND try_strptime(date[1:8], '%Y%m%d') IS NOT NULL),
n AS (SELECT *, row_number() OVER () AS n FROM s),
near AS (
  SELECT a.n, count(*) AS comparables, median(b.price / b.sqft_living) AS price_per_sqft
  FROM n a JOIN n b ON a.id <> b.id AND b.sqft_living > 0 AND a.sale_date - b.sale_date BETWEEN 1 AND 180
   AND abs(a.lat - b.lat) < 0.01
   AND 2 * 6371 * asin(sqrt(power(sin(radians(b.lat - a.lat) / 2), 2)
       + cos(radians(a.lat)) * cos(radians(b.lat)) * power(sin(radians(b.long - a.long) / 2), 2))) <= 1
  GROUP BY a.n)
SELECT id, sale_date, price, sqft_living, coalesce(comparables, 0) AS comparables, price_per_sqft,
       price_per_sqft * sqft_living AS expected_price
FROM n LEFT JOIN near USING (n)
"""
