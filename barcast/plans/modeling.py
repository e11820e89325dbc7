"""Monthly model jobs: splits, single-model forecasts, metrics and comparisons.

All pooled models are fitted on the training rows of every series' own
chronological split and score each series' test rows. The prepared split is
persisted once per job, since every fit reads it many times.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.functions.formats import month_span
from barcast.operators import metrics as MT
from barcast.operators import models as MO
from barcast.operators import splits as S
from barcast.operators.features import MONTHLY_MACRO, MONTHLY_OHLC
from barcast.plans import features as PF
from barcast.plans.parallel import run_all
from barcast.sources import store

RETURN_LABEL = "next_return_pct"
DIRECTION_LABEL = "next_direction"
SAVED_AS = {"forest": MO.ForestModel, "boosted": MO.BoostedModel}  # the others are MLlib pipelines


def monthly_split(spark: SparkSession, root: str, frac: float = 0.8) -> DataFrame:
    return S.chronological_split(PF.monthly_feature_table(spark, root), frac)


def feature_split(spark: SparkSession, root: str, features: str = "monthly_ohlc",
                  frac: float = 0.8) -> tuple[DataFrame, tuple[str, ...]]:
    """The split table and input list for a named feature set: the ten
    monthly inputs on the monthly table, or sixteen on the macro-joined one."""
    if features == "monthly_ohlc":
        return monthly_split(spark, root, frac), MONTHLY_OHLC
    if features == "monthly_macro":
        return S.chronological_split(PF.monthly_macro_feature_table(spark, root), frac), MONTHLY_MACRO
    raise ValueError(f"unknown feature set {features}")


# Split reports --------------------------------------------------------------

def chronological_split(spark: SparkSession, root: str, frac: float = 0.8) -> DataFrame:
    return monthly_split(spark, root, frac).select(
        "series", "period", F.col("row_number").cast("int"), "role"
    )


def split_summary(spark: SparkSession, root: str) -> DataFrame:
    return S.split_summary(monthly_split(spark, root), month_span)


def class_balance(spark: SparkSession, root: str) -> DataFrame:
    return S.class_balance(monthly_split(spark, root))


def standardize_features(spark: SparkSession, root: str) -> DataFrame:
    split = monthly_split(spark, root)
    return S.standardize(split, MONTHLY_OHLC).select("series", "period", "role", *MONTHLY_OHLC)


def persistence_baseline_metrics(spark: SparkSession, root: str) -> DataFrame:
    """A same-as-last-period predictor: up next month if this month was up."""
    test = monthly_split(spark, root).where(F.col("role") == "test")
    scored = test.select(
        "series",
        F.col(DIRECTION_LABEL).alias("label"),
        F.when(F.col("return_pct") > 0, F.lit(1)).otherwise(F.lit(0)).alias("prediction"),
    )
    return MT.per_series_classification(scored).select(
        "series", "rows", "tp", "fp", "fn", "tn", "accuracy", "f1"
    )


# Fitting --------------------------------------------------------------------

def _parts(split: DataFrame, features: Sequence[str], label: str):
    data = MO.usable(split, features, label)
    return data.where(F.col("role") == "train"), data.where(F.col("role") == "test")


def fit_regressor(split: DataFrame, name: str, features: Sequence[str],
                  label: str = RETURN_LABEL, rounds: int = 100):
    """(fitted model, scored test rows) of one pooled regressor."""
    train, test = _parts(split, features, label)
    model = MO.fit(train, features, MO.regressor(name, train, label, rounds))
    return model, MO.score_regression(model, test, label)


def fit_classifier(split: DataFrame, name: str, features: Sequence[str],
                   label: str = DIRECTION_LABEL, rounds: int = 100, depth: int = 6):
    """(fitted model or None, scored test rows) of one direction model."""
    if name == "knn":
        return None, MO.knn_vote(split, features, label)
    if name == "naive_bayes":
        return None, MO.gaussian_nb(split, features, label)
    train, test = _parts(split, features, label)
    if name == "svm":
        model = MO.fit_svm(train, features, label)
        return model, MO.score_classification(model, test, label)
    model = MO.fit(train, features, MO.classifier(name, train, label, rounds, depth))
    return model, MO.score_classification(model, test, label)


def save_model(spark: SparkSession, model, name: str, version: str) -> str:
    """Save a fitted model (it carries its input list) under the store."""
    path = store.version_path(spark, f"models/{name}", version)
    if isinstance(model, MO.FourierSVM):
        model.model.write().overwrite().save(path + "/svc")
        spark.createDataFrame(
            [(model.features, model.W.tolist(), model.b.tolist())],
            "features array<string>, w array<array<double>>, b array<double>",
        ).write.mode("overwrite").json(path + "/fourier")
    elif isinstance(model, (MO.ForestModel, MO.BoostedModel)):
        model.save(path)
    else:
        model.write().overwrite().save(path)
    store.mark_model_saved(spark, path)
    return path


def _training_version(split: DataFrame, kind: str, name: str) -> str:
    """Names the input, the part each row plays in the split, and the model."""
    rows = split.select("series", "period", "role", *MONTHLY_OHLC, RETURN_LABEL, DIRECTION_LABEL)
    return store.fingerprint(rows, params={"kind": kind, "model": name, "split": split_hash(split)})


def split_hash(split: DataFrame) -> str:
    """Which rows train and which test: the input files alone don't tell."""
    return str(split.agg(F.sum(F.xxhash64("series", "period", "role").cast("decimal(38,0)"))).first()[0])


def fitted_monthly_model(split: DataFrame, kind: str, name: str, save_as: str):
    """(model, scored test rows) of one pooled monthly model on the ten
    inputs. A model already saved for the same training input is loaded
    instead of refitted; a new fit is saved with its input list."""
    spark = split.sparkSession
    version = _training_version(split, kind, name)
    path = store.version_path(spark, f"models/{save_as}", version)
    label = RETURN_LABEL if kind == "return" else DIRECTION_LABEL
    if name in ("knn", "naive_bayes"):
        return fit_classifier(split, name, MONTHLY_OHLC)
    if name != "svm" and store.is_saved_model(spark, path):
        model = SAVED_AS[name].load(spark, path) if name in SAVED_AS else PipelineModel.load(path)
        train, test = _parts(split, MONTHLY_OHLC, label)
        score = MO.score_regression if kind == "return" else MO.score_classification
        return model, score(model, test, label)
    if kind == "return":
        model, scored = fit_regressor(split, name, MONTHLY_OHLC)
    else:
        model, scored = fit_classifier(split, name, MONTHLY_OHLC)
    save_model(spark, model, save_as, version)
    return model, scored


def _model_query(spark, root, kind: str, name: str, save_as: str):
    split = monthly_split(spark, root).persist()
    try:
        _, scored = fitted_monthly_model(split, kind, name, save_as)
        return materialise(scored)
    finally:
        split.unpersist()


def materialise(df: DataFrame) -> DataFrame:
    """Persist a small result so the split can be released."""
    out = df.persist()
    out.count()
    return out


def ridge_return_model(spark: SparkSession, root: str) -> DataFrame:
    return _model_query(spark, root, "return", "ridge", "ridge_return")


def forest_return_model(spark: SparkSession, root: str) -> DataFrame:
    return _model_query(spark, root, "return", "forest", "forest_return")


def boosted_return_model(spark: SparkSession, root: str) -> DataFrame:
    return _model_query(spark, root, "return", "boosted", "boosted_return")


def logistic_direction_model(spark: SparkSession, root: str) -> DataFrame:
    return _model_query(spark, root, "direction", "logistic", "logistic_direction")


def forest_direction_model(spark: SparkSession, root: str) -> DataFrame:
    return _model_query(spark, root, "direction", "forest", "forest_direction")


def boosted_direction_model(spark: SparkSession, root: str) -> DataFrame:
    return _model_query(spark, root, "direction", "boosted", "boosted_direction")


def svm_direction_model(spark: SparkSession, root: str) -> DataFrame:
    return _model_query(spark, root, "direction", "svm", "svm_direction")


def tree_direction_model(spark: SparkSession, root: str) -> DataFrame:
    return _model_query(spark, root, "direction", "tree", "tree_direction")


def knn_direction_model(spark: SparkSession, root: str) -> DataFrame:
    return MO.knn_vote(monthly_split(spark, root), MONTHLY_OHLC)


def gaussian_nb_direction_model(spark: SparkSession, root: str) -> DataFrame:
    return MO.gaussian_nb(monthly_split(spark, root), MONTHLY_OHLC)


# Comparisons ------------------------------------------------------------------

def scored_regressors(split: DataFrame, features: Sequence[str], models=MO.REGRESSORS) -> DataFrame:
    """Test rows of every regressor, fitted concurrently, with a model column."""
    results = run_all({
        m: (lambda m=m: materialise(fit_regressor(split, m, features)[1].withColumn("model", F.lit(m))))
        for m in models
    })
    out = None
    for m in models:
        out = results[m] if out is None else out.unionByName(results[m])
    return out


def scored_classifiers(split: DataFrame, features: Sequence[str], models=MO.CLASSIFIERS,
                       scaled: bool = False) -> DataFrame:
    """Test rows of every classifier. With `scaled`, logistic, svm and knn see
    the inputs as z-scores of each series' training rows."""
    z = S.standardize(split, features) if scaled else split

    def one(m):
        src = z if scaled and m in ("logistic", "svm", "knn") else split
        return materialise(fit_classifier(src, m, features)[1].withColumn("model", F.lit(m)))

    results = run_all({m: (lambda m=m: one(m)) for m in models})
    out = None
    for m in models:
        out = results[m] if out is None else out.unionByName(results[m])
    return out


def _scored_once(split: DataFrame, score) -> DataFrame:
    """Score with `split` persisted for the job's many fits, then release it."""
    split = split.persist()
    try:
        return materialise(score(split))
    finally:
        split.unpersist()


def regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    scored = _scored_once(monthly_split(spark, root), lambda s: scored_regressors(s, MONTHLY_OHLC))
    return MT.regression_metrics(scored).select("series", "model", "rows", "mae", "rmse")


def classification_metrics(spark: SparkSession, root: str) -> DataFrame:
    scored = _scored_once(monthly_split(spark, root), lambda s: scored_classifiers(s, MONTHLY_OHLC))
    return MT.classification_metrics(scored).select(
        "series", "model", "rows", "tn", "fp", "fn", "tp", "accuracy", "f1"
    )


def compare_regressors(spark: SparkSession, root: str, features: str = "monthly_ohlc") -> DataFrame:
    split, cols = feature_split(spark, root, features)
    scored = _scored_once(split, lambda s: scored_regressors(s, cols))
    return MT.regression_metrics(scored).select("model", "series", "rows", "mae", "rmse")


def compare_classifiers(spark: SparkSession, root: str, features: str = "monthly_ohlc",
                        scaled: bool = False) -> DataFrame:
    split, cols = feature_split(spark, root, features)
    scored = _scored_once(split, lambda s: scored_classifiers(s, cols, scaled=scaled))
    return MT.classification_metrics(scored).select("model", "series", "rows", "accuracy", "f1")


def actual_vs_predicted(spark: SparkSession, root: str) -> DataFrame:
    """Holdout forecasts of the boosted return and direction models beside
    the labels of every test month."""
    split = monthly_split(spark, root).persist()
    res = run_all({
        "return": lambda: materialise(fit_regressor(split, "boosted", MONTHLY_OHLC)[1]),
        "direction": lambda: materialise(fit_classifier(split, "boosted", MONTHLY_OHLC)[1]),
    })
    split.unpersist()
    ret = res["return"].select(
        "series", "period", F.lit("return").alias("target"), "label", "prediction",
        F.lit(None).cast("boolean").alias("correct"),
    )
    dirn = res["direction"].select(
        "series", "period", F.lit("direction").alias("target"),
        F.col("label").cast("double").alias("label"),
        F.col("prediction").cast("double").alias("prediction"),
        (F.col("label") == F.col("prediction")).alias("correct"),
    )
    return materialise(ret.unionByName(dirn))
