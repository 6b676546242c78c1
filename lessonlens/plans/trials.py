"""Free trials: country groups, conversion labels, rates and tree models.

A trial converted when it made at least one payment.  Countries are grouped
into GB, US, IN, UNKNOWN, EUROPE and OTHER; grouping keeps the category count
below the trees' bin limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lessonlens.functions.scoring import binary_label, country_group, square_root
from lessonlens.ml.features import assemble_features, fit_pipeline, index_categories, with_holdout
from lessonlens.ml.metrics import classification_metrics
from lessonlens.ml.models import forest, tree
from lessonlens.operators.categories import frequency_index
from lessonlens.sources.tables import read_table

HOLDOUT_SHARE_TRAIN = 0.8


def trial_features(trials: DataFrame) -> DataFrame:
    """Country group and conversion label per trial."""
    return trials.select("trial_id", country_group("country").alias("country_group"),
                         "rebill_period", "chapter_access_count", "seconds_watched",
                         binary_label(F.col("payments_made") >= 1).alias("label"))


def country_legend(trials: DataFrame) -> DataFrame:
    """Index of each country group, most frequent first."""
    return frequency_index(trial_features(trials), ["country_group"], "trials").select(
        "category_index", F.col("value").alias("country_group"), "trials")


def trial_holdout(trials: DataFrame, seed: int = 42) -> DataFrame:
    """Deterministic 80/20 split by a hash of the trial id."""
    return with_holdout(trials.select("trial_id"), F.col("trial_id").cast("string"),
                        HOLDOUT_SHARE_TRAIN, seed)


def conversion_by_country(trials: DataFrame) -> DataFrame:
    """Trials, conversions and conversion rate per country group."""
    counts = trial_features(trials).groupBy("country_group").agg(
        F.count(F.lit(1)).alias("trials"), F.sum("label").cast("bigint").alias("converted"))
    return counts.withColumn("conversion_rate", F.col("converted") / F.col("trials"))


def seconds_total(trials: DataFrame) -> DataFrame:
    return trials.agg(F.count(F.lit(1)).alias("trials"),
                      F.sum("seconds_watched").cast("bigint").alias("total_seconds"))


def seconds_sqrt(trials: DataFrame) -> DataFrame:
    return trials.select("trial_id", "seconds_watched",
                         square_root("seconds_watched").alias("sqrt_seconds"))


def conversion_models(spark: SparkSession, trials: DataFrame, seed: int = 42) -> DataFrame:
    """A depth-3 decision tree against a 20-tree random forest.

    The country index is fitted on all rows and used as a plain categorical
    index (not one-hot), so trees can split on sets of groups.
    """
    feats = with_holdout(trial_features(trials), F.col("trial_id").cast("string"),
                         HOLDOUT_SHARE_TRAIN, seed)
    prep = fit_pipeline(feats, [index_categories(["country_group"]),
                                assemble_features(["country_group_index", "rebill_period",
                                                   "chapter_access_count", "seconds_watched"])])
    data = prep.transform(feats).select("features", F.col("label").cast("double").alias("label"),
                                        "split").persist()
    try:
        training = data.where(F.col("split") == "training")
        holdout = data.where(F.col("split") == "holdout")
        reports = []
        for name, estimator in (("tree", tree(seed=seed)), ("forest", forest(seed=seed))):
            model = estimator.fit(training)
            metrics = classification_metrics(model.transform(holdout))
            reports.append(metrics.select(
                F.lit(name).alias("model"), F.col("accuracy").alias("holdout_accuracy"),
                (F.col("true_pos") + F.col("false_pos") + F.col("true_neg") + F.col("false_neg"))
                .alias("holdout_rows"),
                F.lit(model.toDebugString).alias("rules")))
        return reports[0].unionByName(reports[1])
    finally:
        data.unpersist()


def _trials(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "free_trials")


def trial_features_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Country group and conversion label per free trial."""
    return trial_features(_trials(spark, base_dir))


def trial_conversion_models_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decision tree against random forest for trial conversion: holdout accuracy and rules."""
    return conversion_models(spark, _trials(spark, base_dir))


def trial_country_legend_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Index and size of each trial country group."""
    return country_legend(_trials(spark, base_dir))


def trial_holdout_split_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deterministic 80/20 training and holdout assignment per trial."""
    return trial_holdout(_trials(spark, base_dir))


def trial_seconds_total_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of trials and total seconds watched."""
    return seconds_total(_trials(spark, base_dir))


def trial_seconds_sqrt_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seconds watched per trial with its square root."""
    return seconds_sqrt(_trials(spark, base_dir))


def trial_conversion_by_country_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trials, conversions and conversion rate per country group."""
    return conversion_by_country(_trials(spark, base_dir))


# ------------------------------------- expected results as SQL (run by DuckDB in tests)

_GROUP_SQL = """CASE WHEN country IN ('GB', 'US', 'IN', 'UNKNOWN') THEN country
     WHEN country IN ('BE', 'BG', 'CZ', 'DK', 'DE', 'EE', 'IE', 'EL', 'ES', 'FR', 'HR', 'IT', 'CY',
                      'LV', 'LT', 'LU', 'HU', 'MT', 'NL', 'AT', 'PL', 'PT', 'RO', 'SI', 'SK', 'FI',
                      'SE', 'CH', 'IS', 'NO', 'LI', 'EU') THEN 'EUROPE'
     ELSE 'OTHER' END"""

TRIAL_FEATURES_SQL = f"""
SELECT trial_id, {_GROUP_SQL} AS country_group, rebill_period, chapter_access_count,
       seconds_watched, CASE WHEN payments_made >= 1 THEN 1 ELSE 0 END AS label
FROM free_trials
"""

TRIAL_COUNTRY_LEGEND_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, country_group) - 1 AS INTEGER)
           AS category_index, country_group, count(*) AS trials
FROM (SELECT {_GROUP_SQL} AS country_group FROM free_trials) GROUP BY country_group
"""

TRIAL_HOLDOUT_SPLIT_SQL = """
SELECT trial_id,
       CASE WHEN ('0x' || substr(md5('42:' || CAST(trial_id AS VARCHAR)), 1, 8))::BIGINT
                 < 0.8 * 4294967296 THEN 'training' ELSE 'holdout' END AS split
FROM free_trials
"""

TRIAL_SECONDS_TOTAL_SQL = """
SELECT count(*) AS trials, CAST(sum(seconds_watched) AS BIGINT) AS total_seconds FROM free_trials
"""

TRIAL_SECONDS_SQRT_SQL = """
SELECT trial_id, seconds_watched,
       CASE WHEN seconds_watched < 0 THEN 'NaN'::DOUBLE ELSE sqrt(seconds_watched) END AS sqrt_seconds
FROM free_trials
"""

TRIAL_CONVERSION_BY_COUNTRY_SQL = f"""
SELECT country_group, count(*) AS trials, CAST(sum(label) AS BIGINT) AS converted,
       sum(label) / count(*)::DOUBLE AS conversion_rate
FROM ({TRIAL_FEATURES_SQL}) GROUP BY country_group
"""
