"""The nowcast of a complete month equals that month's feature row."""

import datetime as dt

import pytest

from barcast.operators.features import MONTHLY_MACRO
from barcast.plans import features, forecast


def test_nowcast_at_month_end_matches_monthly_row(spark, sf001):
    # 2025-05-31 is a Saturday: bars before it cover all of May's trading days
    as_of = dt.date(2025, 5, 31)
    now = {r["series"]: r for r in forecast.nowcast_features(spark, sf001, as_of).collect()}
    table = {
        r["series"]: r
        for r in features.monthly_macro_feature_table(spark, sf001)
        .where(f"period = DATE'{dt.date(2025, 5, 1)}'").collect()
    }
    # lags count rows and the nowcast counts calendar months: compare series without gaps
    gappy = {r["series"] for r in features.missing_months(spark, sf001).collect()}
    old = {r["series"] for r in features.monthly_feature_table(spark, sf001)
           .where(f"period = DATE'{dt.date(2024, 5, 1)}'").collect()}
    common = (set(now) & set(table) & old) - gappy
    assert len(common) >= 3
    for s in common:
        for c in MONTHLY_MACRO:
            if c.endswith("_change_pct") and not c.startswith("prev_"):
                continue  # month-to-date macro closes stop before a weekend quote
            assert now[s][c] == pytest.approx(table[s][c], rel=1e-9, abs=1e-9), (s, c)


def test_yearly_model_invariants(spark, data_dir):
    from barcast.plans import yearly

    root = f"{data_dir}/sf0.001"
    metrics = yearly.train_yearly_direction_model(spark, root).collect()
    assert metrics
    for r in metrics:
        assert r["tn"] + r["fp"] + r["fn"] + r["tp"] == r["n_test"]
        if r["n_train"]:
            assert "–" in r["train_span"] and len(r["train_span"]) == 9
        else:
            assert r["train_span"] is None
    fc = {r["series"]: r for r in yearly.forecast_next_year(spark, root).collect()}
    votes = {r["series"]: r for r in yearly.tree_vote_interval(spark, root).collect()}
    assert set(fc) == set(votes)
    for s, r in fc.items():
        assert r["bullish_pct"] + r["bearish_pct"] == pytest.approx(100.0)
        assert r["direction"] == ("Bullish" if r["bullish_pct"] > 50 else "Bearish")
        v = votes[s]
        assert v["trees"] == 100 and v["period"] == r["period"]
        assert 0.0 <= v["p5_up"] <= v["mean_up"] <= v["p95_up"] <= 1.0
        assert v["mean_up"] * 100 == pytest.approx(r["bullish_pct"], abs=1e-9)


def test_approx_neighbours_properties(spark, sf001):
    from barcast.plans import modeling, studies

    out = studies.approx_knn_direction(spark, sf001).collect()
    test_rows = modeling.monthly_split(spark, sf001).where("role = 'test'").count()
    assert 0 < len(out) <= test_rows
    for r in out:
        assert 1 <= r["neighbours"] <= 5
        assert 0.0 <= r["probability_up"] <= 1.0
        assert r["prediction"] == int(r["probability_up"] > 0.5)


def test_nowcast_matches_rules_in_pandas(spark, sf001):
    """The nowcast rules applied with pandas to the DuckDB statements of the
    monthly table, the month-to-date bars and the macro tables."""
    import numpy as np
    import pandas as pd

    from barcast.operators import features_sql as FS
    from barcast.operators import reports_sql as RS
    from conftest import duck

    as_of = dt.date(2026, 3, 19)
    m0, m1, m12 = pd.Timestamp("2026-03-01"), pd.Timestamp("2026-02-01"), pd.Timestamp("2025-03-01")
    monthly = duck(sf001, FS.MONTHLY_FEATURE_TABLE_SQL)
    monthly["period"] = pd.to_datetime(monthly["period"])
    partial = duck(sf001, RS.PARTIAL_MONTH_BARS_SQL)
    macro = duck(sf001, FS.MACRO_FEATURE_TABLE_SQL)
    macro["period"] = pd.to_datetime(macro["period"])
    closes = duck(sf001, FS.MONTHLY_LAST_CLOSE_SQL)
    closes["period"] = pd.to_datetime(closes["period"])
    mq = duck(sf001, "SELECT series, ts, close FROM macro_quotes")
    mq = mq[(mq.ts >= m0) & (mq.ts < pd.Timestamp(as_of)) & mq.close.notna() & ~np.isnan(mq.close.astype(float))]

    expect = {}
    for _, p in partial.iterrows():
        hist = monthly[(monthly.series == p.series) & (monthly.period < m0)].sort_values("period")
        if hist.empty:
            continue
        o, h, l, c = p.open, p.high, p.low, p.close
        row = {
            "return_pct": (c - o) / o * 100,
            "recovery_rate_pct": (c - l) / (h - l) * 100 if h != l else None,
            "avg_volume": p.avg_volume,
        }
        prev = hist[hist.period == m1]
        src = prev.iloc[0] if len(prev) else hist.iloc[-1]
        row["prev_bull_return_pct"] = src.bull_return_pct
        back = hist[hist.period == m12]
        row["trailing_return_pct"] = (
            (c / back.iloc[0].close - 1) * 100 if len(back) else hist.iloc[-1].trailing_return_pct
        )
        expect[p.series] = row
    for sym, name in (("CRUDE", "crude"), ("GOLD", "gold"), ("USDLCY", "usdlcy")):
        base = closes[(closes.series == sym) & (closes.period == m1)].close
        now = mq[mq.series == sym].sort_values(["ts", "close"])
        if base.empty or pd.isna(base.iloc[0]):
            val = None
        elif now.empty:
            val = 0.0
        else:
            val = (now.iloc[-1].close / base.iloc[0] - 1) * 100
        prev = macro[macro.period == m1][f"{name}_change_pct"]
        for row in expect.values():
            row[f"{name}_change_pct"] = val
            row[f"prev_{name}_change_pct"] = None if prev.empty else prev.iloc[0]

    got = {r["series"]: r for r in forecast.nowcast_features(spark, sf001, as_of).collect()}
    assert set(got) == set(expect)
    for s, row in expect.items():
        for c, v in row.items():
            if v is None or (isinstance(v, float) and np.isnan(v)):
                assert got[s][c] is None, (s, c)
            else:
                assert got[s][c] == pytest.approx(v, rel=1e-9, abs=1e-9), (s, c)
