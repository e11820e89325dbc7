"""Scores of forecasts: error, accuracy, F1, confusion counts and summaries.

Every metric is one aggregate over scored rows (label, prediction), per
series and model, with a '*' row per model over all series. Partial sums are
combined map-side, so scoring millions of rows shuffles a few per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _with_overall(df: DataFrame, by: list[str], aggs: list[Column]) -> DataFrame:
    per = df.groupBy("series", *by).agg(*aggs)
    overall = df.groupBy(*by).agg(*aggs).withColumn("series", F.lit("*"))
    return per.unionByName(overall)


def regression_metrics(scored: DataFrame, by=("model",)) -> DataFrame:
    err = F.col("label") - F.col("prediction")
    aggs = [
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
    ]
    return _with_overall(scored, list(by), aggs)


def confusion_aggs() -> list[Column]:
    y, p = F.col("label").cast("int"), F.col("prediction").cast("int")
    return [
        F.count(F.lit(1)).alias("rows"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
    ]


def with_rates(df: DataFrame) -> DataFrame:
    """accuracy = (tp + tn) / rows; class-1 F1 = 2tp / (2tp + fp + fn), 0 when
    that is 0/0."""
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    return df.withColumn("accuracy", F.try_divide(tp + tn, F.col("rows"))).withColumn(
        "f1", F.coalesce(F.try_divide(2 * tp, 2 * tp + fp + fn), F.lit(0.0))
    )


def classification_metrics(scored: DataFrame, by=("model",)) -> DataFrame:
    return with_rates(_with_overall(scored, list(by), confusion_aggs()))


def per_series_classification(scored: DataFrame, by=()) -> DataFrame:
    return with_rates(scored.groupBy("series", *by).agg(*confusion_aggs()))


def score_summary(folds: DataFrame, by: list[str], value: str = "accuracy") -> DataFrame:
    """Count, mean, population deviation and the 2.5 and 97.5 percentiles
    (linear interpolation between closest ranks) of per-fold scores."""
    v = F.col(value)
    return folds.groupBy(*by).agg(
        F.count(v).alias("folds"),
        F.avg(v).alias("mean"),
        F.stddev_pop(v).alias("sd"),
        F.percentile(v, F.lit(0.025)).alias("p2_5"),
        F.percentile(v, F.lit(0.975)).alias("p97_5"),
    )


def leaderboard(folds: DataFrame) -> DataFrame:
    """Mean fold accuracy per (series, model), ranked numerically: rank is 1
    plus the number of models of the series with a strictly higher mean."""
    means = folds.groupBy("series", "model").agg(
        F.count(F.lit(1)).alias("folds"), F.avg("accuracy").alias("mean_accuracy")
    )
    w = Window.partitionBy("series").orderBy(F.col("mean_accuracy").desc())
    return means.withColumn("rank", F.rank().over(w).cast("int"))
