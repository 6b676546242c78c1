"""Models: exact least squares, planted signals, metric agreement, repeatability."""

import math

import numpy as np
from pyspark.ml.evaluation import MulticlassClassificationEvaluator, RegressionEvaluator
from pyspark.sql import functions as F

from lessonlens.ml import metrics
from lessonlens.plans import gym, houses, subscribers, trials
from lessonlens.sources.tables import SCHEMAS, read_table
from tests.helpers import data_dir


def _gym_rows(spark):
    rng = np.random.default_rng(7)
    rows = []
    for i in range(200):
        g = ["M", "F", "x"][i % 3]
        age, h, w = int(rng.integers(18, 40)), int(rng.integers(150, 200)), int(rng.integers(50, 100))
        reps = int(10 + 0.5 * w - 0.1 * age + (3 if g == "M" else 0) + rng.integers(0, 3))
        rows.append((i, g, age, h, w, reps))
    rows.append((999, None, 30, 170, 70, 40))   # no gender: left out
    return spark.createDataFrame(rows, SCHEMAS["gym_competitors"])


def test_repetition_model_is_exact_least_squares(spark):
    df = _gym_rows(spark)
    got = {r.term: r.value for r in gym.repetition_model(spark, df).collect()}
    pdf = df.where(F.col("gender").isNotNull()).toPandas()
    # Equal counts: ties break alphabetically, so F=0, M=1, x=2 (dropped).
    x = np.column_stack([np.ones(len(pdf)), pdf.age, pdf.height, pdf.weight,
                         (pdf.gender == "F").astype(float), (pdf.gender == "M").astype(float)])
    coef, *_ = np.linalg.lstsq(x, pdf.no_of_reps.astype(float), rcond=None)
    names = ["intercept", "age", "height", "weight", "gender_F", "gender_M"]
    for name, value in zip(names, coef):
        assert math.isclose(got[name], value, rel_tol=1e-6, abs_tol=1e-6)
    assert 0.5 < got["r2"] <= 1 and got["rmse"] > 0
    legend = [tuple(r) for r in gym.gender_legend(df).orderBy("category_index").collect()]
    assert legend == [(0, "F", 67), (1, "M", 67), (2, "x", 66)]
    vectors = {r.competitor_id: r.features for r in gym.feature_vectors(df).collect()}
    assert len(vectors) == 200 and vectors[2][3:] == [0.0, 0.0]


def test_cluster_sweep_properties(spark):
    df = _gym_rows(spark)
    sweep = gym.cluster_sweep(spark, df, ks=[2, 3]).collect()
    for k in (2, 3):
        rows = [r for r in sweep if r.k == k]
        assert sorted(r.cluster for r in rows) == list(range(k))
        assert sum(r.size for r in rows) == 200
        assert len({r.cost for r in rows}) == 1 and -1 <= rows[0].silhouette <= 1
    again = gym.cluster_sweep(spark, df, ks=[2]).collect()
    assert sorted(tuple(r.centre) for r in again) == sorted(
        tuple(r.centre) for r in sweep if r.k == 2)


def test_classification_metrics_agree_with_mllib(spark):
    scored = spark.createDataFrame([(1.0, 1.0), (1.0, 0.0), (0.0, 0.0), (0.0, 1.0), (1.0, 1.0),
                                    (0.0, 0.0), (0.0, 0.0)], "label double, prediction double")
    m = metrics.classification_metrics(scored).first()
    assert (m.true_pos, m.false_pos, m.true_neg, m.false_neg) == (2, 1, 3, 1)
    acc = MulticlassClassificationEvaluator(metricName="accuracy").evaluate(scored)
    assert math.isclose(m.accuracy, acc)
    assert math.isclose(m.precision, 2 / 3) and math.isclose(m.recall, 2 / 3)
    rates = {r["class"]: (r.true_positive_rate, r.false_positive_rate)
             for r in metrics.label_rates(scored).collect()}
    assert rates[1.0] == (2 / 3, 0.25) and rates[0.0] == (0.75, 1 / 3)
    reg = metrics.regression_metrics(scored).first()
    assert math.isclose(reg.r2, RegressionEvaluator(metricName="r2").evaluate(scored))
    assert math.isclose(reg.rmse, RegressionEvaluator(metricName="rmse").evaluate(scored))


def test_house_model_quality_and_reuse(spark, scratch_dir):
    df = read_table(spark, data_dir("sf0.01"), "house_sales")
    path = f"{scratch_dir}/model"
    report = {r.split: r for r in houses.house_price_model(df, model_path=path).collect()}
    label_sd = df.agg(F.stddev("price")).first()[0]
    assert report["holdout"].r2 > 0.5 and report["holdout"].rmse < label_sd
    assert report["holdout"].reg_param in (0.01, 0.1, 0.5)
    scored = houses.house_price_predictions(spark, df, path)
    assert scored.count() == df.count()
    holdout = scored.where(F.col("split") == "holdout")
    assert metrics.regression_metrics(holdout).first().r2 > 0.5


def test_trial_models_beat_majority(spark):
    df = read_table(spark, data_dir("sf0.01"), "free_trials")
    feats = trials.trial_features(df)
    split = trials.trial_holdout(df)
    holdout = feats.join(split.where(F.col("split") == "holdout"), "trial_id")
    majority = max(r["count"] for r in holdout.groupBy("label").count().collect()) / holdout.count()
    for r in trials.conversion_models(spark, df).collect():
        assert r.holdout_accuracy >= majority and r.holdout_rows == holdout.count()
        assert "If (feature" in r.rules


def test_subscriber_models_beat_plain_guesses(spark):
    df = read_table(spark, data_dir("sf0.1"), "subscriber_months")
    for r in subscribers.churn_model(df).collect():
        total = r.true_pos + r.false_pos + r.true_neg + r.false_neg
        assert math.isclose(r.accuracy, (r.true_pos + r.true_neg) / total)
        churned = r.true_pos + r.false_neg
        assert r.accuracy >= max(churned, total - churned) / total
    label_sd = subscribers.churn_features(df).agg(F.stddev("label")).first()[0]
    forecast = {r.split: r for r in subscribers.view_forecast_model(df).collect()}
    assert set(forecast) == {"training", "holdout"}
    assert all(r.rmse < label_sd for r in forecast.values())


def test_house_model_without_bathrooms_still_explains_prices(spark):
    report = houses.house_price_model_no_bathrooms_job(spark, data_dir("sf0.01")).collect()
    assert {r.split for r in report} == {"training", "holdout"} and all(r.r2 > 0.5 for r in report)


def test_churn_scores_rank_current_subscribers_without_looking_ahead(spark):
    months = read_table(spark, data_dir("sf0.1"), "subscriber_months")
    latest = months.agg(F.max("observation_date")).first()[0]
    at_latest = F.col("observation_date") == latest
    scores = subscribers.churn_scores(months).toPandas().sort_values("risk_rank")
    current = months.where(at_latest & ~F.col("is_cancelled")).dropDuplicates(["customer_id"]).toPandas()
    assert sorted(scores.customer_id) == sorted(current.customer_id)
    assert scores.risk_rank.tolist() == list(range(1, len(scores) + 1))
    ordered = scores.sort_values(["churn_probability", "customer_id"], ascending=[False, True])
    assert ordered.customer_id.tolist() == scores.customer_id.tolist()
    idle = scores.merge(current, on="customer_id")
    idle = idle.groupby(idle.next_month_views.fillna(0) == 0).churn_probability.mean()
    assert idle[True] > idle[False]
    unseen = months.withColumn("next_month_views", F.when(~at_latest, F.col("next_month_views")))
    again = subscribers.churn_scores(unseen).toPandas().set_index("customer_id").churn_probability
    assert (again - scores.set_index("customer_id").churn_probability).abs().max() < 1e-6
