"""House sales: feature preparation, column statistics and a tuned price model.

The price model holds out a deterministic 20% of sales (by a hash of id and
date), fits its category encoders on the training rows only -- with a slot for
categories first seen later -- and tunes an elastic-net regression on a
seeded validation part of the training rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lessonlens.functions.scoring import ratio
from lessonlens.ml.features import (
    assemble_features,
    fit_pipeline,
    impute_mean,
    index_categories,
    one_hot,
    with_holdout,
)
from lessonlens.ml.metrics import regression_metrics
from lessonlens.ml.models import grid_search, linear, load_model, regression_grid, save_model
from lessonlens.operators.categories import frequency_index
from lessonlens.operators.stats import (
    correlation_matrix,
    describe_columns,
    least_squares_line,
    target_correlations,
)
from lessonlens.session import model_location, table_location
from lessonlens.sources.sinks import write_table
from lessonlens.sources.tables import read_table, table_version

# Columns dropped before modelling.
UNUSED = ("id", "date", "view", "yr_renovated", "lat", "long", "sqft_lot", "sqft_lot15",
          "yr_built", "sqft_living15", "sqft_basement")

# Numeric columns studied for correlation with price.
STUDIED = ("price", "bedrooms", "bathrooms", "sqft_living", "sqft_above", "sqft_basement", "floors")

CATEGORIES = ("condition", "grade", "zipcode")

# Model features in order; categories enter as one-hot vectors.
FEATURES = ("bedrooms", "bathrooms", "sqft_living", "sqft_above_share", "floors",
            "condition", "grade", "zipcode", "waterfront")
FEATURES_NO_BATHROOMS = tuple(f for f in FEATURES if f != "bathrooms")

HOLDOUT_SHARE_TRAIN = 0.8


def house_features(houses: DataFrame) -> DataFrame:
    """Drop unused columns, add the above-ground share of living area, label by price."""
    kept = houses.drop(*UNUSED).withColumn("sqft_above_share",
                                           ratio("sqft_above", "sqft_living"))
    return kept.withColumnRenamed("price", "label").select(
        "label", "bedrooms", "bathrooms", "sqft_living", "floors", "waterfront", "condition",
        "grade", "sqft_above", "zipcode", "sqft_above_share")


def column_summary(houses: DataFrame) -> DataFrame:
    return describe_columns(houses, STUDIED)


def price_correlations(houses: DataFrame) -> DataFrame:
    return target_correlations(houses, "price", STUDIED[1:])


def studied_correlations(houses: DataFrame) -> DataFrame:
    return correlation_matrix(houses, STUDIED)


def price_sqft_fit(houses: DataFrame) -> DataFrame:
    return least_squares_line(houses, "sqft_living", "price")


def category_index(houses: DataFrame) -> DataFrame:
    return frequency_index(houses, CATEGORIES).select("column_name", "value", "rows",
                                                      "category_index")


def labelled_sales(houses: DataFrame, seed: int = 42) -> DataFrame:
    """Model rows: house features plus id, date and the deterministic split."""
    key = F.concat_ws(":", F.col("id").cast("string"), F.col("date"))
    rows = houses.select(
        "id", "date", F.col("price").alias("label"), "bedrooms", "bathrooms", "sqft_living",
        "floors", "waterfront", "condition", "grade", "sqft_above", "zipcode",
        ratio("sqft_above", "sqft_living").alias("sqft_above_share"))
    return with_holdout(rows, key, HOLDOUT_SHARE_TRAIN, seed)


def fit_price_model(training: DataFrame, features: Sequence[str] = FEATURES,
                    seed: int = 42) -> PipelineModel:
    """Encoders, imputer, assembler and a tuned regression, fitted on ``training``.

    Rows with no usable above-ground share (zero living area) get the
    training mean, so every sale can be scored.
    """
    vec = {c: f"{c}_index_vec" for c in CATEGORIES}
    stages = [index_categories(CATEGORIES, handle_invalid="keep"),
              one_hot([f"{c}_index" for c in CATEGORIES], drop_last=False),
              impute_mean(["sqft_above_share"]),
              assemble_features([vec.get(f, f) for f in features])]
    estimator = linear()
    tuner = grid_search(estimator, regression_grid(estimator), metric="r2",
                        train_ratio=0.8, seed=seed)
    return fit_pipeline(training, [*stages, tuner])


def _chosen(model: PipelineModel) -> tuple[float, float]:
    best = model.stages[-1].bestModel
    return float(best.getRegParam()), float(best.getElasticNetParam())


def price_model_report(model: PipelineModel, labelled: DataFrame) -> DataFrame:
    """R² and RMSE per split with the chosen regularisation."""
    reg, mix = _chosen(model)
    metrics = regression_metrics(model.transform(labelled), ["split"])
    return metrics.select("split", "r2", "rmse", F.lit(reg).alias("reg_param"),
                          F.lit(mix).alias("elastic_net_param"))


def house_price_model(houses: DataFrame, features: Sequence[str] = FEATURES,
                      model_path: str | None = None) -> DataFrame:
    """Fit the tuned price model on the training split and report both splits."""
    labelled = labelled_sales(houses).persist()
    try:
        model = fit_price_model(labelled.where(F.col("split") == "training"), features)
        if model_path:
            save_model(model, model_path)
        return price_model_report(model, labelled)
    finally:
        labelled.unpersist()


def tuning_candidates(spark: SparkSession, houses: DataFrame,
                      features: Sequence[str] = FEATURES) -> DataFrame:
    """Validation R² of every regularisation candidate tried by the price model."""
    labelled = labelled_sales(houses).persist()
    try:
        model = fit_price_model(labelled.where(F.col("split") == "training"), features)
    finally:
        labelled.unpersist()
    tuned = model.stages[-1]
    chosen = _chosen(model)
    rows = []
    for params, r2 in zip(tuned.getEstimatorParamMaps(), tuned.validationMetrics):
        values = {p.name: v for p, v in params.items()}
        key = (float(values["regParam"]), float(values["elasticNetParam"]))
        rows.append((*key, float(r2), key == chosen))
    return spark.createDataFrame(
        rows, "reg_param double, elastic_net_param double, validation_r2 double, chosen boolean")


def house_price_predictions(spark: SparkSession, houses: DataFrame,
                            model_path: str | None = None) -> DataFrame:
    """Score every sale; a stored model is loaded instead of refitting."""
    labelled = labelled_sales(houses)
    model = load_model(spark, PipelineModel, model_path) if model_path else None
    if model is None:
        model = fit_price_model(labelled.where(F.col("split") == "training"))
        if model_path:
            save_model(model, model_path)
    return model.transform(labelled).select("id", "date", "split", "label", "prediction")


# ---------------------------------------------------------------- table jobs

def _houses(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "house_sales")


def house_features_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """House sales prepared for price modelling."""
    return house_features(_houses(spark, base_dir))


def house_column_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, deviation, min and max of the studied house columns."""
    return column_summary(_houses(spark, base_dir))


def house_target_correlations_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation of price with each studied column."""
    return price_correlations(_houses(spark, base_dir))


def house_correlation_matrix_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of studied columns."""
    return studied_correlations(_houses(spark, base_dir))


def house_price_sqft_fit_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares line of price against living area."""
    return price_sqft_fit(_houses(spark, base_dir))


def house_category_index_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frequency indexes of condition, grade and zipcode."""
    return category_index(_houses(spark, base_dir))


def house_price_model_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tuned price model; the fitted pipeline is kept for scoring new sales."""
    return house_price_model(_houses(spark, base_dir),
                             model_path=model_location(spark, "house_price", table_version(spark, base_dir, "house_sales")))


def house_price_model_no_bathrooms_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The tuned price model without bathrooms among the features."""
    return house_price_model(_houses(spark, base_dir), FEATURES_NO_BATHROOMS)


def house_price_tuning_candidates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validation R² of each regularisation candidate of the price model."""
    return tuning_candidates(spark, _houses(spark, base_dir))


def house_price_predictions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score all sales with the stored price model and write the predictions table."""
    scored = house_price_predictions(spark, _houses(spark, base_dir),
                                     model_location(spark, "house_price", table_version(spark, base_dir, "house_sales")))
    return write_table(scored, table_location(spark, "house_price_predictions"))


# ------------------------------------- expected results as SQL (run by DuckDB in tests)

HOUSE_FEATURES_SQL = """
SELECT price AS label, bedrooms, bathrooms, sqft_living, floors, waterfront, condition, grade,
       sqft_above, zipcode,
       CASE WHEN sqft_living <> 0 THEN sqft_above / sqft_living::DOUBLE END AS sqft_above_share
FROM house_sales
"""

_STUDIED_SQL = ["price", "bedrooms", "bathrooms", "sqft_living", "sqft_above", "sqft_basement",
                "floors"]

HOUSE_COLUMN_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}::DOUBLE) AS mean, "
    f"stddev_samp({c}::DOUBLE) AS stddev, min({c})::DOUBLE AS min, max({c})::DOUBLE AS max "
    f"FROM house_sales" for c in _STUDIED_SQL)

HOUSE_TARGET_CORRELATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, "
    f"CASE WHEN var_pop(coalesce({c}, 0)::DOUBLE) > 0 AND var_pop(coalesce(price, 0)) > 0 "
    f"THEN corr(coalesce(price, 0), coalesce({c}, 0)::DOUBLE) END AS corr FROM house_sales"
    for c in _STUDIED_SQL[1:])

HOUSE_CORRELATION_MATRIX_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, "
    f"CASE WHEN var_pop(coalesce({a}, 0)::DOUBLE) > 0 AND var_pop(coalesce({b}, 0)::DOUBLE) > 0 "
    f"THEN corr(coalesce({a}, 0)::DOUBLE, coalesce({b}, 0)::DOUBLE) END AS corr FROM house_sales"
    for a in _STUDIED_SQL for b in _STUDIED_SQL)

HOUSE_PRICE_SQFT_FIT_SQL = """
SELECT regr_slope(price, sqft_living) AS slope, regr_intercept(price, sqft_living) AS intercept,
       regr_r2(price, sqft_living) AS r2, regr_count(price, sqft_living) AS n
FROM house_sales
"""

HOUSE_CATEGORY_INDEX_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, value, rows, "
    f"CAST(row_number() OVER (ORDER BY rows DESC, value) - 1 AS INTEGER) AS category_index "
    f"FROM (SELECT CAST({c} AS VARCHAR) AS value, count(*) AS rows FROM house_sales "
    f"WHERE {c} IS NOT NULL GROUP BY 1)" for c in ("condition", "grade", "zipcode"))
