"""Learners for next-period return and direction.

Pooled learners are MLlib estimators, forests of `barcast.operators.forest` or
boosted trees of `barcast.operators.boosting`, fitted once over all series'
training rows.
Rows with a missing input are neither fitted nor scored.

Per-series learners (k nearest neighbours and Gaussian naive Bayes) fit one
model per series. Naive Bayes is a handful of grouped aggregates joined back
to the test rows. Nearest neighbours runs per series in `applyInPandas`: a
group holds one series' monthly feature rows, bounded by its calendar span
(twelve rows a year) rather than by the volume of quotes behind them.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, LinearSVC, LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.operators.boosting import Boosted, BoostedModel
from barcast.operators.forest import Forest, ForestModel

SEED = 42
Model = PipelineModel | ForestModel | BoostedModel

# Training rows per partition handed to a fit. Model inputs are bars (a few
# doubles per series and period), so this keeps partitions of a few MB: a
# small table fits in one task instead of paying scheduling on many, and a
# large one still spreads over proportionally many.
ROWS_PER_FIT_PARTITION = 100_000

REGRESSORS = ("ridge", "forest", "boosted")
CLASSIFIERS = ("logistic", "forest", "boosted", "svm", "knn", "tree", "naive_bayes")
POOLED_CLASSIFIERS = ("logistic", "forest", "boosted", "svm", "tree")


def usable(df: DataFrame, features: Sequence[str], label: str | None = None) -> DataFrame:
    cols = list(features) + ([label] if label else [])
    return df.dropna(subset=cols)


def _pipeline(features: Sequence[str], estimator) -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=list(features), outputCol="features"),
        estimator,
    ])


# Regressors ------------------------------------------------------------------

def ridge_estimator(train: DataFrame, label: str, alpha: float = 1.0) -> LinearRegression:
    """Least squares plus alpha * |w|^2, intercept unpenalised, on unscaled
    inputs. MLlib's normal-equation solver minimises
    1/(2n) sum (y - b - w.x)^2 + reg/2 |w|^2 on the label divided by its
    population deviation, so reg = alpha * sd(y) / n gives that objective."""
    row = train.agg(F.count(F.lit(1)).alias("n"), F.stddev_pop(label).alias("sd")).first()
    n, sd = row["n"], row["sd"] or 0.0
    reg = alpha * sd / n if n and sd > 0 else 0.0
    return LinearRegression(
        featuresCol="features", labelCol=label, solver="normal", standardization=False,
        regParam=reg, elasticNetParam=0.0, fitIntercept=True,
    )


def forest_regressor(label: str, trees: int = 100) -> Forest:
    return Forest(label, trees, classes=False, seed=SEED)


def boosted_regressor(label: str, rounds: int = 100, depth: int = 6,
                      step: float = 0.3) -> Boosted:
    return Boosted(label, rounds, depth, step, classes=False)


def regressor(name: str, train: DataFrame, label: str, rounds: int = 100):
    if name == "ridge":
        return ridge_estimator(train, label)
    if name == "forest":
        return forest_regressor(label)
    if name == "boosted":
        return boosted_regressor(label, rounds=rounds)
    raise ValueError(f"unknown regressor {name}")


# Classifiers ----------------------------------------------------------------

def logistic_estimator(train: DataFrame, label: str, c: float = 1.0,
                       max_iter: int = 1000) -> LogisticRegression:
    """Summed log-loss plus |w|^2 / (2C), intercept unpenalised. MLlib averages
    the loss over n rows, so reg = 1 / (C * n)."""
    n = train.count()
    return LogisticRegression(
        featuresCol="features", labelCol=label, regParam=1.0 / (c * max(n, 1)),
        elasticNetParam=0.0, standardization=False, maxIter=max_iter, tol=1e-10,
        family="binomial",
    )


def forest_classifier(label: str, trees: int = 100, weight: str | None = None) -> Forest:
    return Forest(label, trees, classes=True, seed=SEED, weight=weight)


def boosted_classifier(label: str, rounds: int = 100, depth: int = 6,
                       step: float = 0.3) -> Boosted:
    return Boosted(label, rounds, depth, step, classes=True)


def tree_classifier(label: str) -> DecisionTreeClassifier:
    return DecisionTreeClassifier(
        featuresCol="features", labelCol=label, maxDepth=30, impurity="gini", seed=SEED,
        cacheNodeIds=True,
    )


def classifier(name: str, train: DataFrame, label: str, rounds: int = 100, depth: int = 6):
    if name == "logistic":
        return logistic_estimator(train, label)
    if name == "forest":
        return forest_classifier(label)
    if name == "boosted":
        return boosted_classifier(label, rounds=rounds, depth=depth)
    if name == "tree":
        return tree_classifier(label)
    raise ValueError(f"unknown pooled classifier {name}")


def sized_for_fit(train: DataFrame) -> DataFrame:
    """Coalesce training rows to one partition per ROWS_PER_FIT_PARTITION.
    Iterative learners run one job per iteration, so fewer,
    fuller partitions cut per-task overhead without a shuffle."""
    n = train.count()
    return train.coalesce(max(1, math.ceil(n / ROWS_PER_FIT_PARTITION)))


def fit(train: DataFrame, features: Sequence[str], estimator) -> Model:
    """Assemble the named inputs and fit; the fitted model keeps the
    feature list, so a saved model carries it."""
    if isinstance(estimator, (Forest, Boosted)):
        return estimator.fit(train, features)
    return _pipeline(features, estimator).fit(sized_for_fit(train))


def score_regression(model: Model, rows: DataFrame, label: str, keep=("series", "period")) -> DataFrame:
    return model.transform(rows).select(
        *keep, F.col(label).cast("double").alias("label"), F.col("prediction").cast("double").alias("prediction")
    )


def score_classification(model: Model, rows: DataFrame, label: str, keep=("series", "period")) -> DataFrame:
    out = model.transform(rows)
    if "probability" in out.columns:
        p_up = vector_to_array("probability")[1]
    else:
        p_up = F.col("prediction").cast("double")
    return out.select(
        *keep,
        F.col(label).cast("int").alias("label"),
        F.when(p_up > 0.5, F.lit(1)).otherwise(F.lit(0)).alias("prediction"),
        p_up.alias("probability_up"),
    )


# Kernel SVM through random Fourier features -----------------------------------

class FourierSVM:
    """Soft-margin SVM with a radial kernel, approximated by random Fourier
    features (Rahimi and Recht, 2007): z(x) = sqrt(2/D) cos(Wx + b) with W
    drawn from N(0, 2 gamma) and b from U(0, 2 pi). The linear SVM on z is MLlib's LinearSVC with reg = 1 / (C n), matching C * sum(hinge).
    gamma = 1 / (d * variance of all training input values)."""

    def __init__(self, features: Sequence[str], label: str, c: float = 1.0, components: int = 128):
        self.features = list(features)
        self.label = label
        self.c = c
        self.components = components
        self.model = None
        self.W = None
        self.b = None

    def _gamma(self, train: DataFrame) -> float:
        vals = train.select(F.explode(F.array(*[F.col(f).cast("double") for f in self.features])).alias("v"))
        var = vals.agg(F.var_pop("v").alias("v")).first()["v"] or 0.0
        return 1.0 / (len(self.features) * var) if var > 0 else 1.0

    def _map(self, df: DataFrame) -> DataFrame:
        w, b, scale = self.W, self.b, math.sqrt(2.0 / self.components)

        @F.pandas_udf("array<double>")
        def waves(*columns: pd.Series) -> pd.Series:
            return pd.Series(list(scale * np.cos(np.stack(columns, 1) @ w.T + b)))

        return df.withColumn("features", array_to_vector(waves(*[F.col(f).cast("double") for f in self.features])))

    def fit(self, train: DataFrame) -> "FourierSVM":
        gamma = self._gamma(train)
        rng = np.random.default_rng(SEED)
        self.W = rng.normal(0.0, math.sqrt(2.0 * gamma), size=(self.components, len(self.features)))
        self.b = rng.uniform(0.0, 2.0 * math.pi, size=self.components)
        n = train.count()
        svc = LinearSVC(featuresCol="features", labelCol=self.label,
                        regParam=1.0 / (self.c * max(n, 1)), maxIter=100, standardization=False)
        self.model = svc.fit(self._map(sized_for_fit(train)))  # which caches the rows in blocks
        return self

    def transform(self, rows: DataFrame) -> DataFrame:
        return self.model.transform(self._map(rows))


def fit_svm(train: DataFrame, features: Sequence[str], label: str) -> FourierSVM:
    return FourierSVM(features, label).fit(train)


# Per-series learners --------------------------------------------------------

KNN_BLOCK = 64


def knn_vote(split: DataFrame, features: Sequence[str], label: str = "next_direction", k: int = 5) -> DataFrame:
    """For each test row, the k training rows of its series nearest in
    Euclidean distance (ties by earlier period) vote on the label."""
    feats = list(features)
    cols = ["series", "period", "role", label, *feats]

    def per_series(pdf: pd.DataFrame) -> pd.DataFrame:
        train = pdf[pdf["role"] == "train"].sort_values("period")
        test = pdf[pdf["role"] == "test"]
        if len(train) < k or len(test) == 0:
            return pd.DataFrame({
                "series": pd.Series([], dtype=object), "period": pd.Series([], dtype=object),
                "label": pd.Series([], dtype="int32"), "prediction": pd.Series([], dtype="int32"),
                "probability_up": pd.Series([], dtype="float64"),
            })
        xt = train[feats].to_numpy(dtype=float)
        yt = train[label].to_numpy(dtype=float)
        order_rank = np.arange(len(train))
        xs = test[feats].to_numpy(dtype=float)
        preds, probs = [], []
        # Exact distances, a block of test rows at a time, so memory stays
        # at block x train x features however long the series is.
        for start in range(0, len(xs), KNN_BLOCK):
            d2 = ((xs[start:start + KNN_BLOCK, None, :] - xt[None, :, :]) ** 2).sum(axis=2)
            for row in d2:
                nearest = np.lexsort((order_rank, row))[:k]
                share = yt[nearest].mean()
                probs.append(share)
                preds.append(1 if share > 0.5 else 0)
        return pd.DataFrame({
            "series": test["series"].to_numpy(),
            "period": test["period"].to_numpy(),
            "label": test[label].astype(int).to_numpy(),
            "prediction": np.array(preds, dtype=np.int32),
            "probability_up": np.array(probs, dtype=float),
        })

    return (
        usable(split.select(*cols), feats, label)
        .groupBy("series")
        .applyInPandas(per_series, "series string, period date, label int, prediction int, probability_up double")
    )


def gaussian_nb(split: DataFrame, features: Sequence[str], label: str = "next_direction",
                by: str = "series") -> DataFrame:
    """Gaussian naive Bayes per group from exact aggregates: class priors,
    per-class means and population variances, each variance raised by 1e-9
    times the group's largest feature variance; test rows scored by joining
    their group's class statistics."""
    feats = list(features)
    rows = usable(split.select(by, "period", "role", label, *feats), feats, label)
    train = rows.where(F.col("role") == "train")
    eps = train.groupBy(by).agg(
        F.count(F.lit(1)).alias("_n"),
        F.greatest(*[F.var_pop(f) for f in feats]).alias("_maxvar"),
    )
    stats = train.groupBy(by, F.col(label).alias("_c")).agg(
        F.count(F.lit(1)).alias("_nc"),
        *[F.avg(f).alias(f"_m_{f}") for f in feats],
        *[F.var_pop(f).alias(f"_v_{f}") for f in feats],
    ).join(eps, by)
    loglik = F.log(F.col("_nc") / F.col("_n"))
    for f in feats:
        var = F.col(f"_v_{f}") + F.lit(1e-9) * F.col("_maxvar")
        loglik = loglik - F.lit(0.5) * F.log(F.lit(2 * math.pi) * var) - (
            (F.col(f) - F.col(f"_m_{f}")) ** 2
        ) / (F.lit(2.0) * var)
    test = rows.where(F.col("role") == "test")
    scored = test.join(stats, by).withColumn("_ll", loglik)
    per_row = scored.groupBy(by, "period").agg(
        F.first(F.col(label)).alias("label"),
        F.max(F.when(F.col("_c") == 1, F.col("_ll"))).alias("_s1"),
        F.max(F.when(F.col("_c") == 0, F.col("_ll"))).alias("_s0"),
    )
    p_up = (
        F.when(F.col("_s0").isNull(), F.lit(1.0))
        .when(F.col("_s1").isNull(), F.lit(0.0))
        .otherwise(F.lit(1.0) / (F.lit(1.0) + F.exp(F.col("_s0") - F.col("_s1"))))
    )
    pred = (
        F.when(F.col("_s0").isNull(), F.lit(1))
        .when(F.col("_s1").isNull(), F.lit(0))
        .otherwise((F.col("_s1") > F.col("_s0")).cast("int"))
    )
    return per_row.select(
        by, "period", F.col("label").cast("int").alias("label"), pred.alias("prediction"),
        p_up.alias("probability_up"),
    )


def feature_importances(model: Model, features: Sequence[str]) -> list[tuple[str, float]]:
    """(feature, importance) of a fitted tree ensemble, normalised to sum 1."""
    own = isinstance(model, (ForestModel, BoostedModel))
    imp = model.importances() if own else model.stages[-1].featureImportances.toArray()
    total = float(imp.sum())
    return [(f, float(v) / total if total > 0 else 0.0) for f, v in zip(features, imp)]
