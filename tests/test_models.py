"""Learners against direct NumPy solutions on seeded, made-up rows."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from barcast.operators import models as MO

FEATS = ("a", "b", "c")


def frame(spark, x, y, series=None, roles=None):
    n = len(y)
    series = series or ["s"] * n
    roles = roles or ["train"] * n
    rows = [(series[i], dt.date(2000, 1, 1) + dt.timedelta(days=i), roles[i], *map(float, x[i]), y[i])
            for i in range(n)]
    schema = "series string, period date, role string, a double, b double, c double, y " + (
        "int" if isinstance(y[0], (int, np.integer)) else "double")
    return spark.createDataFrame(rows, schema)


def test_ridge_matches_closed_form(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(60, 3)) * [1.0, 5.0, 0.2]
    y = (x @ [1.5, -0.3, 4.0] + 2.0 + rng.normal(size=60)).tolist()
    df = frame(spark, x, y)
    model = MO.fit(df, FEATS, MO.ridge_estimator(df, "y", alpha=1.0))
    lr = model.stages[-1]
    # minimise |y - b - Xw|^2 + |w|^2 with an unpenalised intercept
    xc = x - x.mean(axis=0)
    yc = np.asarray(y) - np.mean(y)
    w = np.linalg.solve(xc.T @ xc + np.eye(3), xc.T @ yc)
    b = np.mean(y) - x.mean(axis=0) @ w
    assert np.allclose(lr.coefficients.toArray(), w, atol=1e-8)
    assert lr.intercept == pytest.approx(b, abs=1e-8)


def test_logistic_matches_newton(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(80, 3))
    p = 1 / (1 + np.exp(-(x @ [2.0, -1.0, 0.5] + 0.3)))
    y = (rng.uniform(size=80) < p).astype(int).tolist()
    df = frame(spark, x, y)
    model = MO.fit(df, FEATS, MO.logistic_estimator(df, "y"))
    got = np.r_[model.stages[-1].intercept, model.stages[-1].coefficients.toArray()]
    # Newton iterations on summed log-loss + |w|^2 / 2, intercept free
    xa = np.c_[np.ones(80), x]
    beta = np.zeros(4)
    reg = np.diag([0.0, 1.0, 1.0, 1.0])
    for _ in range(50):
        mu = 1 / (1 + np.exp(-xa @ beta))
        grad = xa.T @ (mu - y) + reg @ beta
        hess = xa.T @ (xa * (mu * (1 - mu))[:, None]) + reg
        beta -= np.linalg.solve(hess, grad)
    assert np.allclose(got, beta, atol=1e-5)


def test_gaussian_nb_matches_numpy(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(40, 3))
    y = (x[:, 0] + 0.3 * rng.normal(size=40) > 0).astype(int).tolist()
    roles = ["train"] * 30 + ["test"] * 10
    df = frame(spark, x, y, roles=roles).withColumnRenamed("y", "next_direction")
    out = sorted(MO.gaussian_nb(df, FEATS).collect(), key=lambda r: r["period"])
    xt, yt = x[:30], np.asarray(y[:30])
    eps = 1e-9 * xt.var(axis=0).max()
    scores = []
    for c in (0, 1):
        xc = xt[yt == c]
        mu, var = xc.mean(axis=0), xc.var(axis=0) + eps
        ll = np.log(len(xc) / 30) - 0.5 * np.log(2 * np.pi * var).sum() - ((x[30:] - mu) ** 2 / (2 * var)).sum(axis=1)
        scores.append(ll)
    p1 = 1 / (1 + np.exp(scores[0] - scores[1]))
    assert np.allclose([r["probability_up"] for r in out], p1, atol=1e-9)
    assert [r["prediction"] for r in out] == (scores[1] > scores[0]).astype(int).tolist()


def test_knn_matches_brute_force(spark):
    rng = np.random.default_rng(4)
    n = 30
    x = np.round(rng.normal(size=(n, 3)), 1)
    x[5] = x[3]  # a distance tie, broken by the earlier period
    y = rng.integers(0, 2, size=n).tolist()
    roles = ["train"] * 24 + ["test"] * 6
    df = frame(spark, x, y, roles=roles).withColumnRenamed("y", "next_direction")
    out = sorted(MO.knn_vote(df, FEATS).collect(), key=lambda r: r["period"])
    for i, r in zip(range(24, 30), out):
        d = ((x[:24] - x[i]) ** 2).sum(axis=1)
        near = sorted(range(24), key=lambda j: (d[j], j))[:5]
        share = np.mean([y[j] for j in near])
        assert r["probability_up"] == pytest.approx(share)
        assert r["prediction"] == int(share > 0.5)


def test_knn_needs_five_train_rows(spark):
    x = np.arange(12, dtype=float).reshape(4, 3)
    df = frame(spark, x, [0, 1, 0, 1], roles=["train"] * 3 + ["test"]).withColumnRenamed("y", "next_direction")
    assert MO.knn_vote(df, FEATS).count() == 0


def test_tree_learns_planted_signal(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(200, 3))
    y = (x[:, 1] > 0.2).astype(int).tolist()
    df = frame(spark, x, y)
    train, test = df.where(F.col("period") < dt.date(2000, 6, 1)), df.where(F.col("period") >= dt.date(2000, 6, 1))
    model = MO.fit(train, FEATS, MO.tree_classifier("y"))
    scored = MO.score_classification(model, test, "y").toPandas()
    base = max(np.mean(scored["label"]), 1 - np.mean(scored["label"]))
    assert (scored["label"] == scored["prediction"]).mean() > base
    imp = dict(MO.feature_importances(model, FEATS))
    assert max(imp, key=imp.get) == "b" and sum(imp.values()) == pytest.approx(1.0)


def test_fourier_svm_separates_rings(spark):
    rng = np.random.default_rng(6)
    r = np.r_[rng.uniform(0, 1, 100), rng.uniform(2, 3, 100)]
    t = rng.uniform(0, 2 * np.pi, 200)
    x = np.c_[r * np.cos(t), r * np.sin(t), rng.normal(size=200) * 0.01]
    y = [0] * 100 + [1] * 100
    df = frame(spark, x, y)
    svm = MO.fit_svm(df, FEATS, "y")
    scored = MO.score_classification(svm, df, "y").toPandas()
    assert (scored["label"] == scored["prediction"]).mean() > 0.8
    assert set(scored["probability_up"]) <= {0.0, 1.0}
