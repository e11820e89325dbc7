"""Validation of naive Bayes and ridge without fitting them fold by fold.

Both models follow from sums over their training rows. So every part of a
series is summed once, a fold's training sums are those of the parts it trains
on put together, and one join scores all rows of all folds. Leave-one-out, with
as many folds as rows, costs no more than any other method.

Parts are added up from either side instead of being taken off the total, which
would lose digits when a fold holds most of a series' variance.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barcast.operators.models import usable


def training_sums(rows: DataFrame, sums: dict[str, Column], earlier_only: bool, by: str = "series") -> DataFrame:
    """Per (by, part): each sum over the rows of all other parts, or of the earlier ones only."""
    parts = rows.groupBy(by, "part").agg(*[F.sum(x).cast("double").alias(name) for name, x in sums.items()])
    sides = [F.col("part").asc()] if earlier_only else [F.col("part").asc(), F.col("part").desc()]
    sides = [Window.partitionBy(by).orderBy(side).rowsBetween(Window.unboundedPreceding, -1) for side in sides]
    total = lambda name: reduce(Column.__add__, [F.coalesce(F.sum(name).over(side), F.lit(0.0)) for side in sides])
    return parts.select(F.col(by).alias("_by"), F.col("part").alias("_part"), *[total(name).alias(name) for name in sums])


def _centred(rows: DataFrame, features: Sequence[str], by: str) -> DataFrame:
    """Features less their group's mean: differences stay the same, squares stay small."""
    group = Window.partitionBy(by)
    return rows.withColumns({f: F.col(f) - F.avg(f).over(group) for f in features})


def _scored(rows: DataFrame, sums: DataFrame, by: str) -> DataFrame:
    return rows.join(sums, (F.col(by) == F.col("_by")) & (F.col("part") == F.col("_part")))


def naive_bayes_folds(rows: DataFrame, features: Sequence[str], label: str, earlier_only: bool = False,
                      by: str = "series") -> DataFrame:
    """Predicted class of every row by Gaussian naive Bayes trained on the other parts of its group.

    rows: with a column `part`; those with a missing input or label are left
    out. Rules are those of `gaussian_nb`: class priors, population variances
    raised by 1e-9 times the largest one, and the only class trained on where
    there is but one. Returns (by, period, part, label, prediction); a row whose
    part has no training rows has no prediction.
    """
    rows = _centred(usable(rows.select(by, "period", "part", label, *features), features, label), features, by)
    is_class = {c: F.col(label) == c for c in (0, 1)}
    sums = {f"_n{c}": is_class[c].cast("int") for c in is_class}
    for f in features:
        sums |= {f"_s{c}_{f}": F.when(is_class[c], F.col(f)) for c in is_class}
        sums |= {f"_q{c}_{f}": F.when(is_class[c], F.col(f) * F.col(f)) for c in is_class}

    def variance(n: Column, total: Column, squares: Column) -> Column:
        return F.greatest(squares / n - (total / n) ** 2, F.lit(0.0))

    n = F.col("_n0") + F.col("_n1")
    both = lambda kind, f: F.col(f"_{kind}0_{f}") + F.col(f"_{kind}1_{f}")
    widest = F.greatest(*[variance(n, both("s", f), both("q", f)) for f in features])

    def likelihood(c: int) -> Column:
        out = F.log(F.col(f"_n{c}") / n)
        for f in features:
            mean = F.col(f"_s{c}_{f}") / F.col(f"_n{c}")
            spread = variance(F.col(f"_n{c}"), F.col(f"_s{c}_{f}"), F.col(f"_q{c}_{f}")) + F.lit(1e-9) * F.col("_widest")
            out = out - F.log(F.lit(2 * math.pi) * spread) / 2 - (F.col(f) - mean) ** 2 / (2 * spread)
        return out

    trained = training_sums(rows, sums, earlier_only, by).where(n > 0).withColumn("_widest", widest)
    scored = _scored(rows, trained, by)
    prediction = F.when(F.col("_n0") == 0, 1).when(F.col("_n1") == 0, 0).otherwise((likelihood(1) > likelihood(0)).cast("int"))
    return scored.select(by, "period", "part", F.col(label).cast("int").alias("label"), prediction.alias("prediction"))


def ridge_folds(rows: DataFrame, features: Sequence[str], label: str, earlier_only: bool = False,
                by: str = "series", alpha: float = 1.0) -> DataFrame:
    """Predicted value of every row by ridge regression trained on the other parts of its group.

    The objective is that of `ridge_estimator`: squared error plus alpha times
    the squared weights, intercept free. Returns (by, period, part, label,
    prediction), as `naive_bayes_folds` does.
    """
    features, p = list(features), len(features)
    rows = _centred(usable(rows.select(by, "period", "part", label, *features), features, label), features, by)
    columns = [F.lit(1.0), *[F.col(f) for f in features], F.col(label)]
    pairs = [(i, j) for i in range(p + 2) for j in range(i, p + 2)]
    sums = {f"_x{i}_{j}": columns[i] * columns[j] for i, j in pairs}

    @F.pandas_udf("array<double>")
    def weights(products: pd.Series) -> pd.Series:
        flat = np.stack(products.to_numpy())
        table = np.zeros((len(flat), p + 2, p + 2))
        for k, (i, j) in enumerate(pairs):
            table[:, i, j] = table[:, j, i] = flat[:, k]
        means = table[:, 0, 1:] / table[:, 0, :1]
        spread = table[:, 1:, 1:] - table[:, :1, :1] * means[:, :, None] * means[:, None, :]
        slope = np.linalg.solve(spread[:, :p, :p] + alpha * np.eye(p), spread[:, :p, p:])[:, :, 0]
        free = means[:, p] - (means[:, :p] * slope).sum(1)
        return pd.Series(list(np.concatenate([free[:, None], slope], 1)))

    trained = training_sums(rows, sums, earlier_only, by).where(F.col("_x0_0") > 0)
    trained = trained.select("_by", "_part", weights(F.array(*sums)).alias("_w"))
    value = reduce(Column.__add__, [F.col("_w")[i] * c for i, c in enumerate(columns[:-1])])
    return _scored(rows, trained, by).select(
        by, "period", "part", F.col(label).cast("double").alias("label"), value.alias("prediction")
    )
