"""Subscriber snapshots: churn features, holdout split, category indexes, models.

Only active subscribers (``is_cancelled`` false) are modelled.  Two targets
exist: next month's view count (a regression) and "watches nothing next
month" (a classification where a missing count also means nothing watched).
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lessonlens.functions.scoring import binary_label, ratio
from lessonlens.ml.features import (
    assemble_features,
    fit_pipeline,
    index_categories,
    one_hot,
    with_holdout,
)
from lessonlens.ml.metrics import classification_metrics, label_rates, regression_metrics
from lessonlens.ml.models import grid_search, linear, logistic, regression_grid
from lessonlens.operators.categories import frequency_index
from lessonlens.operators.ranking import number_rows
from lessonlens.sources.files import sql_query
from lessonlens.sources.tables import read_table

CATEGORIES = ("payment_method_type", "country", "rebill_period_in_months")
NUMERIC = ("first_sub", "age", "all_time_views", "last_month_views")
HOLDOUT_SHARE_TRAIN = 0.9


def snapshot_key(df: DataFrame | None = None) -> Column:
    """``'<customer_id>:<observation_date as yyyy-MM-dd>'``."""
    return F.concat_ws(":", F.col("customer_id").cast("string"),
                       F.date_format("observation_date", "yyyy-MM-dd"))


def active(subscribers: DataFrame) -> DataFrame:
    """Snapshots of subscribers known not to have cancelled."""
    return subscribers.where(F.col("is_cancelled") == F.lit(False))


def churn_features(subscribers: DataFrame, binary: bool = False) -> DataFrame:
    """Feature rows of active subscribers with next month's views (or churn) as label."""
    nxt = F.col("next_month_views")
    label = (binary_label((nxt == 0) | nxt.isNull()) if binary
             else F.coalesce(nxt, F.lit(0)))
    return active(subscribers).select(
        "customer_id", "observation_date", "payment_method_type", "country",
        "rebill_period_in_months",
        binary_label(F.col("first_sub")).cast("int").alias("first_sub"), "age",
        F.coalesce("all_time_views", F.lit(0)).alias("all_time_views"),
        F.coalesce("last_month_views", F.lit(0)).alias("last_month_views"),
        label.cast("int").alias("label"))


def holdout_split(subscribers: DataFrame, seed: int = 42) -> DataFrame:
    """Deterministic 90/10 split per distinct (customer, date) snapshot."""
    keys = subscribers.select("customer_id", "observation_date").distinct()
    return with_holdout(keys, snapshot_key(), HOLDOUT_SHARE_TRAIN, seed)


def category_index(subscribers: DataFrame) -> DataFrame:
    """Frequency indexes of the categorical columns over active snapshots."""
    return frequency_index(active(subscribers), CATEGORIES).select(
        "column_name", "value", "rows", "category_index")


def _model_rows(subscribers: DataFrame, binary: bool, seed: int) -> DataFrame:
    rows = churn_features(subscribers, binary).where(F.col("age").isNotNull())
    return with_holdout(rows, snapshot_key(), HOLDOUT_SHARE_TRAIN, seed)


def _fit(training: DataFrame, estimator, grid, metric: str, seed: int) -> PipelineModel:
    """Encoders (nulls and unseen values in an extra slot) and a tuned estimator."""
    stages = [index_categories(CATEGORIES, handle_invalid="keep"),
              one_hot([f"{c}_index" for c in CATEGORIES], drop_last=False),
              assemble_features([*[f"{c}_index_vec" for c in CATEGORIES], *NUMERIC])]
    tuner = grid_search(estimator, grid, metric=metric, train_ratio=0.9, seed=seed)
    return fit_pipeline(training, [*stages, tuner])


def _chosen(model: PipelineModel) -> list[Column]:
    best = model.stages[-1].bestModel
    return [F.lit(float(best.getRegParam())).alias("reg_param"),
            F.lit(float(best.getElasticNetParam())).alias("elastic_net_param")]


def view_forecast_model(subscribers: DataFrame, seed: int = 42) -> DataFrame:
    """Tuned regression of next month's views; R² and RMSE per split."""
    rows = _model_rows(subscribers, False, seed).persist()
    try:
        estimator = linear()
        model = _fit(rows.where(F.col("split") == "training"), estimator,
                     regression_grid(estimator), "r2", seed)
        metrics = regression_metrics(model.transform(rows), ["split"])
        return metrics.select("split", "r2", "rmse", *_chosen(model))
    finally:
        rows.unpersist()


def fit_churn_classifier(rows: DataFrame, seed: int = 42) -> PipelineModel:
    """Tuned logistic classifier fitted on the training split of ``rows``."""
    estimator = logistic()
    return _fit(rows.where(F.col("split") == "training"), estimator,
                regression_grid(estimator), "accuracy", seed)


def churn_model(subscribers: DataFrame, seed: int = 42) -> DataFrame:
    """Tuned logistic classifier of churn; accuracy, precision, recall, counts per split."""
    rows = _model_rows(subscribers, True, seed).persist()
    try:
        model = fit_churn_classifier(rows, seed)
        metrics = classification_metrics(model.transform(rows), ["split"])
        return metrics.select("split", "accuracy", "precision", "recall", "true_pos",
                              "false_pos", "true_neg", "false_neg")
    finally:
        rows.unpersist()


def churn_label_rates(subscribers: DataFrame, seed: int = 42) -> DataFrame:
    """True- and false-positive rate of each churn label on the holdout split.

    The rate of label 1 among churners is the recall; the false-positive rate
    of label 0 is one minus it, so the two always add up to one.
    """
    rows = _model_rows(subscribers, True, seed).persist()
    try:
        model = fit_churn_classifier(rows, seed)
        holdout = model.transform(rows.where(F.col("split") == "holdout"))
        return label_rates(holdout).select(F.col("class").cast("int").alias("label"),
                                           "true_positive_rate", "false_positive_rate")
    finally:
        rows.unpersist()


# The monthly ledger as a report that can be replaced by a setting: {subscriber_months} is the table,
# :first_month and :last_month bound the months shown (null: all).
SUBSCRIBER_MOVEMENTS_REPORT = """
WITH active AS (
  SELECT DISTINCT customer_id, CAST(trunc(observation_date, 'MM') AS DATE) AS month
  FROM {subscriber_months} WHERE NOT is_cancelled),
stays AS (
  SELECT month, lag(month) OVER of_customer AS before, lead(month) OVER of_customer AS after
  FROM active WINDOW of_customer AS (PARTITION BY customer_id ORDER BY month)),
changes AS (
  SELECT month, count_if(before IS NULL) AS joined, count_if(before < add_months(month, -1)) AS returned, count(*) AS closing,
         count_if(after IS NULL OR after > add_months(month, 1)) AS leaving
  FROM stays GROUP BY month),
months AS (
  SELECT explode(sequence(min(trunc(observation_date, 'MM')), max(trunc(observation_date, 'MM')), INTERVAL 1 MONTH)) AS month
  FROM {subscriber_months}),
ledger AS (
  SELECT month, lag(coalesce(closing, 0), 1, 0) OVER by_month AS opening, coalesce(joined, 0) AS joined,
         coalesce(returned, 0) AS returned, lag(coalesce(leaving, 0), 1, 0) OVER by_month AS lost, coalesce(closing, 0) AS closing
  FROM months LEFT JOIN changes USING (month) WINDOW by_month AS (ORDER BY month))
SELECT * FROM ledger WHERE month >= coalesce(:first_month, month) AND month <= coalesce(:last_month, month)
"""


def subscriber_movements(months: DataFrame, report: str = SUBSCRIBER_MOVEMENTS_REPORT,
                         values: dict[str, object] | None = None) -> DataFrame:
    """Subscribers active before, joined, back again, lost and active now, by calendar month.

    ``report`` may be any SQL over ``{subscriber_months}``; ``values`` are bound to its ``:names``.
    """
    return sql_query(months.sparkSession, report, {"first_month": None, "last_month": None} | (values or {}),
                     subscriber_months=months)


def monthly_churn_rates(subscribers: DataFrame) -> DataFrame:
    """Active subscribers per observation month and the share who watch nothing next month.

    A subscriber counts once per month; it counts as churned when any of its
    active snapshots that month has no views next month (zero or unknown).
    Copies of a snapshot collapse in the partial (customer, month) aggregate
    before the shuffle, so a heavily repeated extract costs one row per task.
    """
    nxt = F.col("next_month_views")
    per_customer = (active(subscribers)
                    .groupBy(F.trunc("observation_date", "month").alias("month"), "customer_id")
                    .agg(F.max(binary_label((nxt == 0) | nxt.isNull())).alias("churned")))
    return per_customer.groupBy("month").agg(
        F.count(F.lit(1)).alias("active_subscribers"),
        F.sum("churned").cast("bigint").alias("churned_subscribers"),
    ).withColumn("churn_share", ratio("churned_subscribers", "active_subscribers"))


def cohort_retention(subscribers: DataFrame) -> DataFrame:
    """Share of each starting month's customers who are active in every later month, gaps included.

    The log of snapshots is first reduced to one row per customer and month;
    everything after that is grouped by pairs of months.
    """
    monthly = (subscribers.groupBy("customer_id", F.trunc("observation_date", "month").alias("month"))
               .agg(F.max(F.coalesce(~F.col("is_cancelled"), F.lit(False)).cast("int")).alias("active")))
    counted = (monthly.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
               .groupBy("cohort_month", "month")
               .agg(F.count("*").alias("customers"), F.sum("active").alias("active")))
    cohorts = (counted.groupBy("cohort_month")
               .agg(F.max(F.when(F.col("month") == F.col("cohort_month"), F.col("customers"))).alias("customers"),
                    F.max("month").alias("latest"))
               .withColumn("latest", F.max("latest").over(Window.partitionBy()))
               .withColumn("month", F.explode(F.sequence("cohort_month", "latest", F.expr("INTERVAL 1 MONTH"))))
               .drop("latest"))
    return (cohorts.join(counted.select("cohort_month", "month", "active"), ["cohort_month", "month"], "left")
            .fillna(0, ["active"])
            .select("cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since"),
                    "customers", "active", ratio("active", "customers").alias("retention")))


def churn_scores(subscribers: DataFrame, seed: int = 42) -> DataFrame:
    """Risk that each current subscriber watches nothing next month, highest risk first.

    The classifier learns from all months before the latest one, whose
    subscribers it scores.  An unknown age counts as the training rows' mean.
    """
    latest = subscribers.select(F.max("observation_date")).scalar()
    training = (churn_features(subscribers.where(F.col("observation_date") < latest), binary=True)
                .where(F.col("age").isNotNull()).persist())
    try:
        estimator = logistic()
        model = _fit(training, estimator, regression_grid(estimator), "accuracy", seed)
        mean_age = training.agg(F.avg("age")).first()[0]
    finally:
        training.unpersist()
    current = (churn_features(subscribers.where(F.col("observation_date") == latest)).drop("label")
               .dropDuplicates(["customer_id"]).withColumn("age", F.coalesce("age", F.lit(mean_age))))
    scored = model.transform(current).select("customer_id",
                                             vector_to_array("probability")[1].alias("churn_probability"))
    return number_rows(scored, [F.desc("churn_probability"), F.asc("customer_id")], "risk_rank")


def _subs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "subscriber_months")


def churn_features_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active-subscriber feature rows labelled with next month's views."""
    return churn_features(_subs(spark, base_dir))


def churn_label_features_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active-subscriber feature rows labelled 1 when nothing is watched next month."""
    return churn_features(_subs(spark, base_dir), binary=True)


def subscriber_holdout_split_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deterministic 90/10 training and holdout assignment per subscriber snapshot."""
    return holdout_split(_subs(spark, base_dir))


def subscriber_category_index_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frequency indexes of payment method, country and rebill period of active subscribers."""
    return category_index(_subs(spark, base_dir))


def view_forecast_model_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tuned regression forecasting next month's views; R² and RMSE per split."""
    return view_forecast_model(_subs(spark, base_dir))


def churn_label_rates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """True- and false-positive rate per churn label on the holdout split."""
    return churn_label_rates(_subs(spark, base_dir))


def churn_model_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tuned churn classifier; accuracy, precision, recall and confusion counts per split."""
    return churn_model(_subs(spark, base_dir))


def subscriber_movements_job(spark: SparkSession, base_dir: str, report: str = SUBSCRIBER_MOVEMENTS_REPORT,
                             values: dict[str, object] | None = None) -> DataFrame:
    """The monthly subscriber ledger, or another report over the same table."""
    return subscriber_movements(read_table(spark, base_dir, "subscriber_months"), report, values)


def monthly_churn_rates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active subscribers, churned subscribers and churn share per observation month."""
    return monthly_churn_rates(_subs(spark, base_dir))


def subscriber_cohort_retention_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active share of each starting month's customers in every month since."""
    return cohort_retention(_subs(spark, base_dir))


def subscriber_churn_scores_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current subscribers ranked by their risk of watching nothing next month."""
    return churn_scores(_subs(spark, base_dir))


# ------------------------------------- expected results as SQL (run by DuckDB in tests)

CHURN_FEATURES_SQL = """
SELECT customer_id, observation_date, payment_method_type, country, rebill_period_in_months,
       CASE WHEN first_sub THEN 1 ELSE 0 END AS first_sub, age,
       coalesce(all_time_views, 0) AS all_time_views,
       coalesce(last_month_views, 0) AS last_month_views,
       coalesce(next_month_views, 0) AS label
FROM subscriber_months WHERE is_cancelled = false
"""

CHURN_LABEL_FEATURES_SQL = """
SELECT customer_id, observation_date, payment_method_type, country, rebill_period_in_months,
       CASE WHEN first_sub THEN 1 ELSE 0 END AS first_sub, age,
       coalesce(all_time_views, 0) AS all_time_views,
       coalesce(last_month_views, 0) AS last_month_views,
       CASE WHEN coalesce(next_month_views, 0) = 0 THEN 1 ELSE 0 END AS label
FROM subscriber_months WHERE is_cancelled = false
"""

SUBSCRIBER_HOLDOUT_SPLIT_SQL = """
SELECT customer_id, observation_date,
       CASE WHEN ('0x' || substr(md5('42:' || CAST(customer_id AS VARCHAR) || ':'
                                     || strftime(observation_date, '%Y-%m-%d')), 1, 8))::BIGINT
                 < 0.9 * 4294967296 THEN 'training' ELSE 'holdout' END AS split
FROM (SELECT DISTINCT customer_id, observation_date FROM subscriber_months)
"""

SUBSCRIBER_CATEGORY_INDEX_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, value, rows, "
    f"CAST(row_number() OVER (ORDER BY rows DESC, value) - 1 AS INTEGER) AS category_index "
    f"FROM (SELECT CAST({c} AS VARCHAR) AS value, count(*) AS rows FROM subscriber_months "
    f"WHERE is_cancelled = false AND {c} IS NOT NULL GROUP BY 1)" for c in CATEGORIES)

MONTHLY_CHURN_RATES_SQL = """
WITH c AS (SELECT CAST(date_trunc('month', observation_date) AS DATE) AS month, customer_id,
                  max(CASE WHEN coalesce(next_month_views, 0) = 0 THEN 1 ELSE 0 END) AS churned
           FROM subscriber_months WHERE is_cancelled = false GROUP BY 1, 2)
SELECT month, count(*) AS active_subscribers, CAST(sum(churned) AS BIGINT) AS churned_subscribers,
       sum(churned) / count(*) AS churn_share
FROM c GROUP BY month
"""

SUBSCRIBER_COHORT_RETENTION_SQL = """
WITH m AS (SELECT customer_id, CAST(date_trunc('month', observation_date) AS DATE) AS month,
                  bool_or(is_cancelled IS NOT DISTINCT FROM false) AS active
           FROM subscriber_months GROUP BY 1, 2),
c AS (SELECT customer_id, min(month) AS cohort_month FROM m GROUP BY 1),
span AS (SELECT cohort_month, count(*) AS customers,
                unnest(generate_series(0, date_diff('month', cohort_month, (SELECT max(month) FROM m)))) AS months_since
         FROM c GROUP BY 1),
a AS (SELECT cohort_month, date_diff('month', cohort_month, month) AS months_since, count(*) AS active
      FROM m JOIN c USING (customer_id) WHERE active GROUP BY 1, 2)
SELECT cohort_month, CAST(months_since AS INTEGER) AS months_since, customers,
       coalesce(active, 0) AS active, coalesce(active, 0) / customers AS retention
FROM span LEFT JOIN a USING (cohort_month, months_since)
"""

SUBSCRIBER_MOVEMENTS_SQL = """
WITH months AS (
  SELECT unnest(generate_series(date_trunc('month', min(observation_date)), date_trunc('month', max(observation_date)),
                                INTERVAL 1 MONTH)) AS month FROM subscriber_months),
active AS (SELECT DISTINCT customer_id, date_trunc('month', observation_date) AS month FROM subscriber_months WHERE is_cancelled = false),
states AS (
  SELECT m.month, c.customer_id, bool_or(a.month = m.month) AS now, bool_or(a.month = m.month - INTERVAL 1 MONTH) AS before,
         bool_or(a.month < m.month) AS ever
  FROM months m CROSS JOIN (SELECT DISTINCT customer_id FROM active) c JOIN active a USING (customer_id) GROUP BY ALL)
SELECT CAST(m.month AS DATE) AS month, count(*) FILTER (before) AS opening, count(*) FILTER (now AND NOT ever) AS joined,
       count(*) FILTER (now AND ever AND NOT before) AS returned, count(*) FILTER (before AND NOT now) AS lost,
       count(*) FILTER (now) AS closing
FROM months m LEFT JOIN states s ON s.month = m.month GROUP BY m.month
"""
