"""Metric aggregates on hand-worked cases."""

import pytest

from barcast.operators import metrics as MT


def scored(spark, labels, preds, series="a", model="m"):
    return spark.createDataFrame([(series, model, y, p) for y, p in zip(labels, preds)],
                                 "series string, model string, label int, prediction int")


def test_always_up_and_down(spark):
    labels = [1] * 29 + [0] * 23
    up = MT.classification_metrics(scored(spark, labels, [1] * 52)).where("series = 'a'").first()
    assert up["accuracy"] == pytest.approx(0.557692, abs=1e-6)
    assert up["f1"] == pytest.approx(0.716049, abs=1e-6)
    down = MT.classification_metrics(scored(spark, labels, [0] * 52)).where("series = 'a'").first()
    assert down["accuracy"] == pytest.approx(0.442308, abs=1e-6)
    assert down["f1"] == 0.0
    assert (down["tn"], down["fp"], down["fn"], down["tp"]) == (23, 0, 29, 0)


def test_overall_row(spark):
    df = scored(spark, [1, 0], [1, 1], "a").unionByName(scored(spark, [1], [0], "b"))
    out = {r["series"]: r for r in MT.classification_metrics(df).collect()}
    assert out["*"]["rows"] == 3 and out["*"]["tp"] == 1


def test_regression_errors(spark):
    df = spark.createDataFrame([("a", "m", 1.0, 2.0), ("a", "m", 3.0, 1.0)],
                               "series string, model string, label double, prediction double")
    r = MT.regression_metrics(df).where("series = 'a'").first()
    assert r["mae"] == pytest.approx(1.5) and r["rmse"] == pytest.approx((2.5) ** 0.5)


def test_score_summary(spark):
    df = spark.createDataFrame([("a", float(v)) for v in [1] * 19 + [0] * 6], "series string, accuracy double")
    r = MT.score_summary(df, ["series"]).first()
    assert r["mean"] == pytest.approx(0.76) and r["sd"] == pytest.approx(0.427083, abs=1e-6)
    p = MT.score_summary(spark.createDataFrame([("a", v) for v in [1.0, 2.0, 4.0, 9.0]],
                                               "series string, accuracy double"), ["series"]).first()
    assert p["p2_5"] == pytest.approx(1.075) and p["p97_5"] == pytest.approx(8.625)


def test_leaderboard_ranks_numbers(spark):
    df = spark.createDataFrame([("a", "x", 1.0), ("a", "y", 0.75), ("a", "z", 1.0), ("a", "w", 0.5)],
                               "series string, model string, accuracy double")
    ranks = {r["model"]: r["rank"] for r in MT.leaderboard(df).collect()}
    assert ranks == {"x": 1, "z": 1, "y": 3, "w": 4}
