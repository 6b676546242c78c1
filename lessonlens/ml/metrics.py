"""Model metrics computed as single aggregates over scored rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def regression_metrics(scored: DataFrame, keys: Sequence[str] = (), label: str = "label",
                       prediction: str = "prediction") -> DataFrame:
    """R² and RMSE per group of ``keys`` (or overall), in one pass.

    R² = 1 - SS_res / SS_tot with SS_tot about each group's own mean label,
    which is what ``RegressionEvaluator`` reports.
    """
    y, p = F.col(label).cast("double"), F.col(prediction).cast("double")
    stats = scored.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.sum((y - p) * (y - p)).alias("ss_res"),
        F.var_pop(y).alias("var_y"))
    ss_tot = F.col("var_y") * F.col("n")
    return stats.select(*keys, F.when(ss_tot > 0, 1 - F.col("ss_res") / ss_tot).alias("r2"),
                        F.sqrt(F.col("ss_res") / F.col("n")).alias("rmse"))


def classification_metrics(scored: DataFrame, keys: Sequence[str] = (), label: str = "label",
                           prediction: str = "prediction", positive: float = 1.0) -> DataFrame:
    """Accuracy, precision and recall of ``positive`` and the confusion counts.

    Precision (or recall) is null when no row is predicted (or labelled)
    positive.
    """
    y, p = F.col(label).cast("double"), F.col(prediction).cast("double")
    pos_y, pos_p = y == positive, p == positive
    stats = scored.groupBy(*keys).agg(
        F.count(F.when(pos_y & pos_p, 1)).alias("true_pos"),
        F.count(F.when(~pos_y & pos_p, 1)).alias("false_pos"),
        F.count(F.when(~pos_y & ~pos_p, 1)).alias("true_neg"),
        F.count(F.when(pos_y & ~pos_p, 1)).alias("false_neg"))
    tp, fp, tn, fn = (F.col(c) for c in ("true_pos", "false_pos", "true_neg", "false_neg"))
    total = tp + fp + tn + fn
    return stats.select(*keys, F.when(total > 0, (tp + tn) / total).alias("accuracy"),
                        F.when(tp + fp > 0, tp / (tp + fp)).alias("precision"),
                        F.when(tp + fn > 0, tp / (tp + fn)).alias("recall"),
                        "true_pos", "false_pos", "true_neg", "false_neg")


def accuracy(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Share of rows whose prediction equals the label."""
    return scored.agg(F.avg((F.col(label) == F.col(prediction)).cast("double")).alias("accuracy"))


def confusion_matrix(scored: DataFrame, label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """Rows per (label, prediction); empty cells are absent."""
    return scored.groupBy(label, prediction).agg(F.count(F.lit(1)).alias("rows"))


def label_rates(scored: DataFrame, label: str = "label",
                prediction: str = "prediction") -> DataFrame:
    """True- and false-positive rate of each class, one-vs-rest.

    Works on the confusion cells (at most classes² rows): each cell counts
    towards the class of its label and the class of its prediction.
    """
    cells = confusion_matrix(scored, label, prediction)
    total = cells.agg(F.sum("rows")).scalar()
    per_class = cells.select("*", F.explode(F.array_distinct(F.array(
        F.col(label).cast("double"), F.col(prediction).cast("double")))).alias("class"))
    is_class = F.col(label).cast("double") == F.col("class")
    hit = F.col(prediction).cast("double") == F.col("class")
    rates = per_class.groupBy("class").agg(
        F.sum(F.when(is_class & hit, F.col("rows")).otherwise(0)).alias("_tp"),
        F.sum(F.when(is_class, F.col("rows")).otherwise(0)).alias("_pos"),
        F.sum(F.when(~is_class & hit, F.col("rows")).otherwise(0)).alias("_fp"))
    return rates.select(
        "class",
        F.when(F.col("_pos") > 0, F.col("_tp") / F.col("_pos")).alias("true_positive_rate"),
        F.when(total - F.col("_pos") > 0, F.col("_fp") / (total - F.col("_pos")))
        .alias("false_positive_rate"))


def silhouette(clustered: DataFrame, features: str = "features",
               prediction: str = "prediction") -> float:
    """Mean silhouette under squared Euclidean distance."""
    return ClusteringEvaluator(featuresCol=features, predictionCol=prediction,
                               distanceMeasure="squaredEuclidean").evaluate(clustered)


def squared_distance(a, b):
    """Squared Euclidean distance of two ``array<double>`` columns."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0),
                       lambda acc, v: acc + v)


def cluster_summary(clustered: DataFrame, centres: DataFrame, features: str = "features",
                    prediction: str = "prediction") -> DataFrame:
    """Size and sum of squared distances to the centre of each cluster.

    ``centres`` holds ``cluster int, centre array<double>``, one row per
    cluster (k rows, broadcast); clusters without members get size 0.
    """
    members = (clustered.select(F.col(prediction).cast("int").alias("cluster"),
                                vector_to_array(F.col(features)).alias("_x"))
               .join(F.broadcast(centres), "cluster")
               .groupBy("cluster")
               .agg(F.count(F.lit(1)).alias("size"),
                    F.sum(squared_distance(F.col("_x"), F.col("centre"))).alias("cost")))
    return members.join(F.broadcast(centres), "cluster", "right").select(
        "cluster", F.coalesce("size", F.lit(0)).cast("bigint").alias("size"), "centre",
        F.coalesce("cost", F.lit(0.0)).alias("cost"))
