"""Validation of the models that need no fit per fold."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.operators import fold_sums as FS
from barcast.operators import splits as S
from barcast.operators.features import MONTHLY_OHLC
from barcast.plans import features as PF
from barcast.sources import store


def closed_form_validation(spark: SparkSession, root: str, k: int = 10, steps: int = 5) -> DataFrame:
    """How naive Bayes and ridge do on each series' monthly features under every
    validation method, each model trained on the series' own months.

    One row per (series, model, method): folds and test_rows scored, and score,
    the accuracy of naive_bayes directions or the mean absolute error of ridge
    returns in percentage points. Methods are kfold (k contiguous folds), loo
    (every month alone) and walk_forward (expanding training window, `steps`
    folds). Series too short for a method have no row there.
    """
    table = store.checkpointed(PF.monthly_feature_table(spark, root))
    methods = {
        "kfold": S.kfold_folds(table, k).withColumnRenamed("fold", "part"),
        "loo": S.loo_folds(table).withColumnRenamed("fold", "part"),
        "walk_forward": S.walk_forward_parts(table, steps),
    }
    return reduce(DataFrame.unionAll, [
        _scores(rows, model, method) for method, rows in methods.items() for model in ("naive_bayes", "ridge")
    ])


def _scores(rows: DataFrame, model: str, method: str) -> DataFrame:
    earlier_only = method == "walk_forward"
    if model == "ridge":
        scored = FS.ridge_folds(rows, MONTHLY_OHLC, "next_return_pct", earlier_only)
        score = F.abs(F.col("label") - F.col("prediction"))
    else:
        scored = FS.naive_bayes_folds(rows, MONTHLY_OHLC, "next_direction", earlier_only)
        score = (F.col("label") == F.col("prediction")).cast("double")
    return scored.groupBy("series").agg(
        F.count_distinct("part").alias("folds"), F.count("*").alias("test_rows"), F.avg(score).alias("score")
    ).select("series", F.lit(model).alias("model"), F.lit(method).alias("method"), "folds", "test_rows", "score")
