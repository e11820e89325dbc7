"""Walk-forward scores, the gain of macro inputs and the forecast replay."""

import datetime as dt

import numpy as np
import pytest

from barcast.operators.features import MONTHLY_MACRO, MONTHLY_OHLC
from barcast.operators.splits import chronological_split
from barcast.plans import features, forecast, replay, studies
from barcast.sources import tables


def test_walk_forward_scores_by_hand(spark):
    """Made-up months whose direction follows the sign of every input: neighbours
    always find it. Series B only ever rises, so it can't be trained; C is short."""
    def row(series, i, up):
        return (series, dt.date(2000 + i // 12, i % 12 + 1, 1), up, *[(10.0 if up else -10.0) + i * 1e-3] * len(MONTHLY_OHLC))

    rows = [row("A", i, i % 2) for i in range(36)] + [row("B", i, 1) for i in range(12)] + [row("C", i, i % 2) for i in range(5)]
    rows[35] = (*rows[35][:-1], None)  # a missing input in A's last test fold
    schema = "series string, period date, next_direction int, " + ", ".join(f"{c} double" for c in MONTHLY_OHLC)
    out = studies.monthly_fold_scores(spark.createDataFrame(rows, schema), 5, ("knn", "naive_bayes", "logistic")).collect()
    got = {(r["series"], r["model"], r["fold"]): (r["trainable"], r["test_rows"], r["accuracy"]) for r in out}
    assert len(out) == len(got) == 2 * 3 * 5
    for model in ("knn", "naive_bayes", "logistic"):
        for fold in range(1, 6):
            assert got["A", model, fold] == (True, 5 if fold == 5 else 6, 1.0)
            assert got["B", model, fold] == (False, 2, None)


def test_walk_forward_without_rows(spark, sf001):
    empty = features.monthly_feature_table(spark, sf001).limit(0)
    assert studies.monthly_fold_scores(empty, 5, ("logistic", "knn")).count() == 0


def test_macro_gain_of_ridge_is_the_closed_form(spark, sf001):
    got = {(r["task"], r["model"]): r for r in studies.macro_input_gain(spark, sf001, rounds=2).collect()}
    assert set(got) == {("return", m) for m in ("ridge", "forest", "boosted")} | {
        ("direction", m) for m in ("logistic", "forest", "boosted")}
    data = chronological_split(features.monthly_macro_feature_table(spark, sf001)).toPandas()
    train, test = data[data.role == "train"], data[data.role == "test"]
    errors = {}
    for name, inputs in (("base", MONTHLY_OHLC), ("macro", MONTHLY_MACRO)):
        x, y = train[list(inputs)].to_numpy(float), train.next_return_pct.to_numpy(float)
        centred = x - x.mean(0)
        w = np.linalg.solve(centred.T @ centred + np.eye(x.shape[1]), centred.T @ (y - y.mean()))
        errors[name] = np.abs(test.next_return_pct - (test[list(inputs)].to_numpy(float) - x.mean(0)) @ w - y.mean())
        assert got["return", "ridge"][f"{name}_score"] == pytest.approx(errors[name].mean(), rel=1e-6)
    assert got["return", "ridge"]["macro_better"] == (errors["macro"] < errors["base"]).sum()
    for r in got.values():
        assert r["macro_better"] + r["base_better"] + r["equal"] == r["test_rows"] == len(test)


def test_replay_inputs_equal_the_nowcast_of_each_month(spark, sf001):
    t = forecast.MonthlyTables(spark, sf001)
    macro = replay.month_to_date_macro(tables.macro_quotes(spark, sf001), t.last_close, t.macro, 19)
    inputs = replay.month_to_date_inputs(t.daily, t.monthly, macro, 19).persist()
    for month in (dt.date(2012, 3, 1), dt.date(2024, 12, 1)):
        now = {r["series"]: r for r in forecast.nowcast_features(spark, sf001, month.replace(day=19)).collect()}
        rows = inputs.where(inputs.period == month).collect()
        assert rows
        for r in rows:
            expected = now.get(r["series"])
            for c in MONTHLY_MACRO:
                if expected is None:  # no earlier month to look back on
                    assert r["prev_bull_return_pct"] is None
                else:
                    assert r[c] == (None if expected[c] is None else pytest.approx(expected[c], rel=1e-9, abs=1e-9)), c
    inputs.unpersist()
    t.release()


def test_replay_covers_test_months_with_their_labels(spark, sf001):
    out = replay.monthly_forecast_replay(spark, sf001, rounds=2).collect()
    split = chronological_split(features.monthly_macro_feature_table(spark, sf001)).where("role = 'test'").collect()
    labels = {(r["series"], r["period"]): r for r in split}
    assert out and len({(r["series"], r["period"]) for r in out}) == len(out)
    for r in out:
        actual = labels[r["series"], r["period"]]
        assert r["actual_return_pct"] == actual["next_return_pct"]
        assert r["actual_direction"] == ("Bullish" if actual["next_direction"] == 1 else "Bearish")
        assert r["direction"] == ("Bullish" if r["bullish_pct"] > 50 else "Bearish")
        assert 1 <= r["days"] <= 18
