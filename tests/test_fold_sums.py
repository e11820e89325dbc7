"""Fold sums against a model fitted anew for every fold."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from barcast.operators import fold_sums, models, splits
from barcast.plans import features, fold_validation

INPUTS = ("a", "b", "c")


@pytest.fixture(scope="module")
def months(spark):
    """Made-up months of two series on very different levels, one with a missing input."""
    draw = np.random.default_rng(4)
    rows = []
    for series, level in (("A", 1e5), ("B", 0.0)):
        for i in range(31):
            x = draw.normal(size=3) + level
            up = int(x[0] - level + draw.normal() > 0)
            rows.append((series, dt.date(2000 + i // 12, i % 12 + 1, 1), *map(float, x), up, float(x[1] - level + draw.normal())))
    rows[5] = (*rows[5][:2], None, *rows[5][3:])
    return spark.createDataFrame(rows, "series string, period date, a double, b double, c double, up int, gain double").cache()


def folds_of(months, method):
    """(rows with their part, training rows of part i)"""
    if method == "walk_forward":
        return splits.walk_forward_parts(months, 4), lambda part, i: part < i
    folds = splits.kfold_folds(months, 5) if method == "kfold" else splits.loo_folds(months)
    return folds.withColumnRenamed("fold", "part"), lambda part, i: part != i


@pytest.mark.parametrize("method", ["kfold", "walk_forward"])
def test_naive_bayes_equals_a_fit_per_fold(months, method):
    rows, trains = folds_of(months, method)
    found = fold_sums.naive_bayes_folds(rows, INPUTS, "up", method == "walk_forward").collect()
    found = {(r.series, r.period): (r.label, r.prediction) for r in found}
    expected = {}
    for i in range(1, 6 if method == "kfold" else 5):
        role = F.when(F.col("part") == i, "test").when(trains(F.col("part"), i), "train")
        fold = rows.withColumn("role", role).where("role is not null")
        expected |= {(r.series, r.period): (r.label, r.prediction) for r in models.gaussian_nb(fold, INPUTS, "up").collect()}
    assert found == expected and len(found) > 40


@pytest.mark.parametrize("method", ["kfold", "loo", "walk_forward"])
def test_ridge_equals_a_fit_per_fold(months, method):
    rows, trains = folds_of(months, method)
    found = fold_sums.ridge_folds(rows, INPUTS, "gain", method == "walk_forward").collect()
    data = rows.dropna().toPandas()
    assert len(found) == (len(data) if method != "walk_forward" else (data.part > 0).sum())
    for r in found:
        train = data[(data.series == r.series) & trains(data.part, r.part)]
        x, y = train[list(INPUTS)].to_numpy(), train.gain.to_numpy()
        centred = x - x.mean(0)
        w = np.linalg.solve(centred.T @ centred + np.eye(3), centred.T @ (y - y.mean()))
        row = data[(data.series == r.series) & (data.period == r.period)].iloc[0]
        assert r.prediction == pytest.approx(y.mean() + (row[list(INPUTS)].to_numpy(float) - x.mean(0)) @ w, rel=1e-6, abs=1e-8)


def test_one_class_and_no_rows(spark, months):
    rows, _ = folds_of(months.where("up = 1"), "loo")
    assert {r.prediction for r in fold_sums.naive_bayes_folds(rows, INPUTS, "up").collect()} == {1}
    assert fold_sums.ridge_folds(rows.limit(0), INPUTS, "gain").count() == 0


def test_parts_are_the_walk_forward_folds(months):
    tested = splits.walk_forward_folds(months, 4).where("role = 'test'").select("series", "period", "fold")
    parts = splits.walk_forward_parts(months, 4).where("part > 0").select("series", "period", "part")
    assert sorted(tested.collect()) == sorted(parts.collect())


def test_scores_cover_every_method(spark, sf001):
    out = {(r.series, r.model, r.method): r for r in fold_validation.closed_form_validation(spark, sf001).collect()}
    months = {r["series"]: r["count"] for r in features.monthly_feature_table(spark, sf001).groupBy("series").count().collect()}
    for (series, model, method), r in out.items():
        assert r.folds == {"kfold": 10, "loo": r.test_rows, "walk_forward": 5}[method]
        assert r.test_rows <= months[series] and (0 <= r.score <= 1 or model == "ridge")
    assert {series for series, _, method in out if method == "loo"} == {s for s, n in months.items() if n > 1}
