"""Gym competitors: repetition model, clustering sweep, gender legend, features.

Rows without a gender are left out of every job here.  Gender values are used
as stored (case kept) and indexed by frequency, so the encoding matches the
legend job exactly.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lessonlens.ml.features import (
    assemble_features,
    fit_pipeline,
    index_categories,
    one_hot,
    vector_values,
)
from lessonlens.ml.metrics import cluster_summary, silhouette
from lessonlens.ml.models import kmeans, linear
from lessonlens.operators.categories import frequency_index
from lessonlens.session import checkpoint_root
from lessonlens.sources.tables import read_table

BODY = ("age", "height", "weight")


def competitors(gym: DataFrame) -> DataFrame:
    """Competitors with a gender."""
    return gym.where(F.col("gender").isNotNull())


def gender_legend(gym: DataFrame) -> DataFrame:
    """Index, value and row count of each gender, most frequent first."""
    return frequency_index(competitors(gym), ["gender"]).select(
        "category_index", F.col("value").alias("gender"), "rows")


def feature_model(rows: DataFrame, extra: Sequence[str] = ()):
    """Indexer, one-hot encoder (last index dropped) and assembler, fitted."""
    return fit_pipeline(rows, [index_categories(["gender"]), one_hot(["gender_index"]),
                               assemble_features([*BODY, "gender_index_vec", *extra])])


def feature_vectors(gym: DataFrame) -> DataFrame:
    """[age, height, weight, gender indicators] per competitor, with the label."""
    rows = competitors(gym)
    scored = feature_model(rows).transform(rows)
    return scored.select("competitor_id", vector_values("features").alias("features"),
                         F.col("no_of_reps").cast("double").alias("label"))


def repetition_model(spark: SparkSession, gym: DataFrame) -> DataFrame:
    """Least-squares coefficients of repetitions, with training R² and RMSE.

    Fitted with the normal-equation solver: the distributed part is one
    aggregate of the Gram matrix, and the answer is the exact least-squares
    solution.
    """
    rows = competitors(gym)
    features = feature_model(rows)
    data = features.transform(rows).withColumn("label", F.col("no_of_reps").cast("double"))
    model = linear(solver="normal").fit(data)
    labels = features.stages[0].labelsArray[0]
    terms = [*BODY, *[f"gender_{v}" for v in labels[:-1]]]
    values = [("intercept", float(model.intercept))]
    values += [(t, float(c)) for t, c in zip(terms, model.coefficients.toArray())]
    values += [("r2", float(model.summary.r2)), ("rmse", float(model.summary.rootMeanSquaredError))]
    return spark.createDataFrame(values, "term string, value double")


def _cluster_table(spark: SparkSession, data: DataFrame, k: int, seed: int) -> DataFrame:
    """Fit one k and describe its clusters.

    Everything runs now, while the shared feature table is cached: the k-row
    summary is checkpointed to the shared checkpoint folder, which also cuts
    its lineage from the fit.
    """
    model = kmeans(k, seed=seed).fit(data)
    scored = model.transform(data)
    score = silhouette(scored)
    centres = spark.createDataFrame(
        [(i, [float(x) for x in c]) for i, c in enumerate(model.clusterCenters())],
        "cluster int, centre array<double>")
    summary = cluster_summary(scored, centres)
    checkpoint_root(spark)
    return summary.select(F.lit(k).alias("k"), "cluster", "size", "centre", "cost",
                          F.lit(score).alias("silhouette")).checkpoint()


def cluster_sweep(spark: SparkSession, gym: DataFrame, ks: Sequence[int] = range(2, 9),
                  seed: int = 42, parallel_fits: int = 8) -> DataFrame:
    """K-means for each k: cluster sizes, centres, squared error and silhouette.

    The feature table is cached once and shared by every fit, and the fits
    are submitted ``parallel_fits`` at a time (each is its own series of
    Spark jobs).  Sizes and the cost are computed from the final centres
    (nearest-centre assignment), so they agree with the reported centres.
    """
    rows = competitors(gym)
    data = (feature_model(rows, extra=["no_of_reps"]).transform(rows)
            .select("features").persist())
    try:
        with ThreadPoolExecutor(max_workers=max(1, parallel_fits)) as pool:
            tables = list(pool.map(lambda k: _cluster_table(spark, data, k, seed), ks))
        sweep = tables[0]
        for t in tables[1:]:
            sweep = sweep.unionByName(t)
        total = F.sum("cost").over(Window.partitionBy("k"))
        return sweep.withColumn("cost", total).select(
            F.col("k").cast("int").alias("k"), "cluster", "size", "centre", "cost", "silhouette")
    finally:
        data.unpersist()


def _gym(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "gym_competitors")


def repetition_model_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares coefficients of repetitions on body measures and gender, with R² and RMSE."""
    return repetition_model(spark, _gym(spark, base_dir))


def gym_cluster_sweep_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """K-means of competitors for k = 2..8: sizes, centres, squared error, silhouette."""
    return cluster_sweep(spark, _gym(spark, base_dir))


def gym_gender_legend_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Index, value and row count of each gender category."""
    return gender_legend(_gym(spark, base_dir))


def gym_feature_vectors_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model-ready feature vector and label per competitor."""
    return feature_vectors(_gym(spark, base_dir))


GYM_GENDER_LEGEND_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, gender) - 1 AS INTEGER) AS category_index,
       gender, count(*) AS rows
FROM gym_competitors WHERE gender IS NOT NULL GROUP BY gender
"""
