"""Edge rules: ties at a cut-off, repartitioned splits, unseen categories, unknown ids."""

from pyspark.sql import functions as F

from lessonlens.functions.keys import holdout_split
from lessonlens.operators.ranking import top_k
from lessonlens.plans import houses, quality
from lessonlens.sources.tables import SCHEMAS


def test_tie_across_the_cut_off_breaks_by_key(spark):
    df = spark.createDataFrame([("b", 5), ("a", 5), ("c", 5), ("d", 9)], "word string, n long")
    got = [(r.rank, r.word) for r in
           top_k(df, [F.col("n").desc(), F.col("word").asc()], 3).orderBy("rank").collect()]
    assert got == [(1, "d"), (2, "a"), (3, "b")]


def test_split_ignores_partitioning_and_order(spark):
    df = spark.range(2000).withColumn("split", holdout_split(F.col("id").cast("string"), 0.8))
    again = (spark.range(2000).repartition(7).orderBy(F.rand(3))
             .withColumn("split", holdout_split(F.col("id").cast("string"), 0.8)))
    assert sorted(map(tuple, df.collect())) == sorted(map(tuple, again.collect()))
    share = df.where("split = 'training'").count() / 2000
    assert 0.75 < share < 0.85


def test_price_model_scores_categories_unseen_in_training(spark):
    rows = []
    for i in range(400):
        zipcode = 98001 + i % 5
        sqft = 800 + 7 * i
        rows.append((i, "20140101T000000", 100.0 * sqft + 5000 * (i % 5), 3, 2.0, sqft, 5000, 1.0,
                     0, 0, 3, 7, sqft - 100, 100, 1990, 0, zipcode, 47.5, -122.2, 1500, 5000))
    df = spark.createDataFrame(rows, SCHEMAS["house_sales"])
    labelled = houses.labelled_sales(df)
    # A zipcode and a grade that only holdout rows have.
    holdout_ids = [r.id for r in labelled.where("split = 'holdout'").limit(3).collect()]
    odd = df.withColumn("zipcode", F.when(F.col("id").isin(holdout_ids), 99999)
                        .otherwise(F.col("zipcode")))
    odd = odd.withColumn("sqft_living", F.when(F.col("id") == holdout_ids[0], 0)
                         .otherwise(F.col("sqft_living")))
    scored = houses.house_price_predictions(spark, odd)
    assert scored.count() == 400
    assert scored.where(F.col("prediction").isNull() | F.isnan("prediction")).count() == 0


def test_view_times_with_second_sixty_are_rejected(spark):
    times = spark.createDataFrame([("2025-01-05 10:00:60",), ("2025-01-05 23:59:60",), ("2025-01-05 23:59:59",)], "t string")
    assert [r.t is None for r in times.select(quality.parse_view_time("t").alias("t")).collect()] == [True, True, False]
