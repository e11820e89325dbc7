"""Feature tables: trimming order, lags across gaps, macro changes, matching.

Bars are built here from made-up prices so each row count and value can be
worked out by hand.
"""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from barcast.operators import bars as B
from barcast.operators import features as FT
from barcast.operators import macro as M
from barcast.operators import reports as R
from barcast.plans.studies import nearby_candidates, nearest_months

BAR_SCHEMA = "series string, period date, open double, high double, low double, close double, avg_volume double"


def month(i):
    return dt.date(2000 + i // 12, i % 12 + 1, 1)


def year(i):
    return dt.date(2000 + i, 1, 1)


def bars(spark, n, period=month, series="S"):
    """n non-flat bars with alternating direction."""
    rows = []
    for i in range(n):
        o = 100.0 + i
        c = o + (3.0 if i % 3 else -2.0)
        rows.append((series, period(i), o, max(o, c) + 1.0, min(o, c) - 1.0, c, 1000.0 + i))
    return spark.createDataFrame(rows, BAR_SCHEMA)


def test_trim_counts(spark):
    b = bars(spark, 30)
    assert FT.monthly_feature_table(b).count() == 16
    y = bars(spark, 30, period=year)
    assert FT.yearly_feature_table(y).count() == 28
    assert FT.yearly_feature_table_notebook(y).count() == 27


def test_commodity_trim_count(spark):
    b = bars(spark, 30)
    macro = spark.createDataFrame(
        [(month(i), 1.0, 2.0, 3.0, 4.0) for i in range(30)],
        "period date, gold_change_pct double, usdlcy_change_pct double, "
        "prev_gold_change_pct double, prev_usdlcy_change_pct double",
    )
    assert FT.commodity_feature_table(b, macro).count() == 17


def test_monthly_labels_and_lags(spark):
    b = bars(spark, 20)
    out = FT.monthly_feature_table(b).orderBy("period").collect()
    src = {r["period"]: r for r in FT.monthly_candles(b).collect()}
    periods = sorted(src)
    first = out[0]
    i = periods.index(first["period"])
    assert first["next_return_pct"] == pytest.approx(src[periods[i + 1]]["return_pct"])
    assert first["next_direction"] == int(src[periods[i + 1]]["return_pct"] > 0)
    assert first["prev_bull_return_pct"] == pytest.approx(max(src[periods[i - 1]]["return_pct"], 0.0))
    c12 = src[periods[i - 12]]["close"]
    assert first["trailing_return_pct"] == pytest.approx((first["close"] / c12 - 1) * 100)


def test_lag_bridges_gap(spark):
    rows = [
        ("S", dt.date(2020, 1, 1), 10.0, 12.0, 9.0, 11.0, 1.0),
        ("S", dt.date(2020, 2, 1), 11.0, 13.0, 10.0, 12.0, 1.0),
        ("S", dt.date(2020, 4, 1), 12.0, 15.0, 11.0, 14.0, 1.0),
    ]
    b = spark.createDataFrame(rows, BAR_SCHEMA)
    gaps = R.missing_periods(b).collect()
    assert [r["period"] for r in gaps] == [dt.date(2020, 3, 1)]
    lagged = FT.bull_bear(FT.monthly_candles(b)).orderBy("period").collect()
    assert lagged[2]["prev_bull_return_pct"] == pytest.approx(lagged[1]["bull_return_pct"])


def test_flat_month_kept_with_nulls(spark):
    rows = [("S", month(i), 10.0 + i, 12.0 + i, 9.0 + i, 11.0 + i, 1.0) for i in range(16)]
    rows[14] = ("S", month(14), 20.0, 20.0, 20.0, 20.0, 1.0)
    out = FT.monthly_feature_table(spark.createDataFrame(rows, BAR_SCHEMA)).collect()
    flat = [r for r in out if r["period"] == month(14)]
    assert len(flat) == 1 and flat[0]["body_ratio"] is None and flat[0]["recovery_rate_pct"] is None


def test_macro_change_forward_fills(spark):
    # closes 1, missing, 2, 0, 0, 3 on six spine months
    closes = [1.0, None, 2.0, 0.0, 0.0, 3.0]
    rows = []
    for sym in ("CRUDE", "GOLD", "USDLCY"):
        for i, c in enumerate(closes):
            rows.append((sym, month(i), c))
    lc = spark.createDataFrame(rows, "series string, period date, close double")
    out = M.macro_feature_table(lc).orderBy("period").collect()
    assert [r["crude_change_pct"] for r in out] == [None, 0.0, 100.0, -100.0, None, None]
    assert [r["prev_crude_change_pct"] for r in out] == [None, None, 0.0, 100.0, -100.0, None]
    assert out[1]["crude"] is None


def test_macro_empty_when_symbol_missing(spark):
    rows = [(sym, month(i), 1.0 + i) for sym in ("CRUDE", "GOLD") for i in range(5)]
    rows += [("USDLCY", month(i), None) for i in range(5)]
    lc = spark.createDataFrame(rows, "series string, period date, close double")
    out = M.macro_feature_table(lc)
    assert out.count() == 0
    assert "usdlcy_change_pct" in out.columns


def test_month_end_close_spine(spark):
    ts = lambda y, m, d: dt.datetime(y, m, d)
    rows = [
        ("CRUDE", ts(2020, 1, 5), 1.0), ("CRUDE", ts(2020, 1, 30), 2.0), ("CRUDE", ts(2020, 1, 30), 3.0),
        ("CRUDE", ts(2020, 1, 31), None), ("GOLD", ts(2020, 3, 2), float("nan")), ("GOLD", ts(2020, 3, 3), 7.0),
    ]
    q = spark.createDataFrame(rows, "series string, ts timestamp_ntz, close double")
    out = {(r["series"], r["period"]): r["close"] for r in M.monthly_last_close(q).collect()}
    assert len(out) == 6
    assert out[("CRUDE", dt.date(2020, 1, 1))] == 3.0
    assert out[("GOLD", dt.date(2020, 1, 1))] is None
    assert out[("GOLD", dt.date(2020, 3, 1))] == 7.0
    aligned = M.aligned_macro_closes(M.monthly_last_close(q)).collect()
    assert sorted(r["period"] for r in aligned) == [dt.date(2020, 1, 1), dt.date(2020, 3, 1)]


def test_matched_sample_starts_at_first_joined_month(spark):
    feats = spark.createDataFrame(
        [("S", month(i), float(i), 1.0, 1, 2.0) for i in range(6)],
        "series string, period date, return_pct double, next_return_pct double, next_direction int, trailing_return_pct double",
    )
    macro = spark.createDataFrame(
        [(month(i), *[1.0] * 5, None if i in (1, 4) else 1.0) for i in (1, 3, 4, 5)],
        "period date, " + ", ".join(f"{c} double" for c in FT.MACRO_CHANGES),
    )
    out = FT.matched_sample(feats, macro).collect()
    assert sorted(r["period"] for r in out) == [month(3), month(4), month(5)]
    out = FT.matched_sample(feats, macro, exact=True).collect()
    assert sorted(r["period"] for r in out) == [month(3), month(5)]


def test_volume_change_zero_is_missing(spark):
    rows = [("S", year(i), 1.0, 1.0, 1.0, 1.0, v) for i, v in enumerate([100.0, 0.0, 50.0, 100.0])]
    out = R.volume_change(spark.createDataFrame(rows, BAR_SCHEMA)).orderBy("period").collect()
    assert [r["volume_change_pct"] for r in out] == [None, None, None, 100.0]


def test_histogram_edges(spark):
    vals = spark.createDataFrame([("S", float(v)) for v in [0, 1, 2, 3, 4, 10]] + [("F", 5.0), ("F", 5.0)],
                                 "series string, return_pct double")
    out = {(r["series"], r["bin"]): r for r in R.return_histogram(vals, bins=5).collect()}
    assert sum(r["count"] for k, r in out.items() if k[0] == "S") == 6
    assert out[("S", 5)]["count"] == 1 and out[("S", 1)]["count"] == 2
    assert out[("F", 1)]["count"] == 2 and out[("F", 2)]["count"] == 0


def test_signed_return_text(spark):
    df = spark.createDataFrame([(12.345,), (-0.4,), (0.0,), (0.25,), (0.35,)], "return_pct double")
    from barcast.functions.formats import signed_pct_text
    got = [r[0] for r in df.select(signed_pct_text(F.col("return_pct"))).collect()]
    assert got == ["+12.3%", "-0.4%", "0.0%", "+0.2%", "+0.3%"]


def test_approx_quantiles_rank_error(spark, sf001):
    import math

    from barcast.plans import features as PF

    out = {r["series"]: r for r in PF.approx_return_quantiles(spark, sf001).collect()}
    returns = FT.monthly_candles(PF.monthly_bars(spark, sf001)).select("series", "return_pct").collect()
    groups = {}
    for r in returns:
        if r["return_pct"] is not None:
            groups.setdefault(r["series"], []).append(r["return_pct"])
            groups.setdefault("*", []).append(r["return_pct"])
    assert set(out) == set(groups)
    for s, vals in groups.items():
        vals.sort()
        n = len(vals)
        assert out[s]["rows"] == n
        tol = max(1, math.ceil(0.01 * n))
        for q, col in ((0.05, "q05"), (0.25, "q25"), (0.5, "q50"), (0.75, "q75"), (0.95, "q95")):
            v = out[s][col]
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, (s, col)
            target = math.ceil(q * n)
            assert min(abs(r - target) for r in ranks) <= tol, (s, col)


def test_histogram_matches_edge_rule(spark, sf001):
    from barcast.plans import features as PF

    got = {(r["series"], r["bin"]): r["count"] for r in PF.return_histogram(spark, sf001).collect()}
    vals = {}
    for r in PF.monthly_feature_table(spark, sf001).select("series", "return_pct").collect():
        if r["return_pct"] is not None:
            vals.setdefault(r["series"], []).append(r["return_pct"])
    for s, vs in vals.items():
        lo, hi = min(vs), max(vs)
        w = (hi - lo) / 20
        want = [0] * 20
        for v in vs:
            if hi == lo:
                b = 1
            else:
                b = next((k for k in range(1, 21) if lo + (k - 1) * w <= v < lo + k * w), 20)
            want[b - 1] += 1
        assert [got[(s, k)] for k in range(1, 21)] == want, s


def test_missing_trading_days_need_another_series(spark):
    day = lambda d: dt.datetime(2024, 5, d)
    rows = [("A", day(d)) for d in (1, 2, 6, 7)] + [("B", day(d)) for d in (2, 3, 7, 8)] + [("C", day(3))]
    out = R.missing_trading_days(spark.createDataFrame(rows, "series string, ts timestamp_ntz")).collect()
    assert sorted(tuple(r) for r in out) == [("A", day(3), 2), ("B", day(6), 1)]


def test_bar_revisions_status(spark):
    def bars(rows):
        rows = [(s, dt.datetime(2024, m, 1), 1.0, 3.0, 1.0, c, 5) for s, m, c in rows]
        return spark.createDataFrame(rows, "series string, ts timestamp_ntz, open double, high double, low double, close double, volume long")

    out = B.bar_revisions(bars([("S", 1, 1.0), ("S", 2, 2.0), ("S", 3, 1.0)]), bars([("S", 1, 1.0), ("S", 2, 3.0), ("S", 4, 1.0)]))
    got = {r["period"].month: (r["status"], r["first_close"], r["final_close"], r["final_return_pct"]) for r in out.collect()}
    assert got == {1: ("unchanged", 1.0, 1.0, 0.0), 2: ("revised", 2.0, 3.0, 200.0),
                   3: ("removed", 1.0, None, None), 4: ("added", None, 1.0, 0.0)}


def test_nearby_months_are_enough_and_few(spark):
    rows = [("S", month(i), "train" if i < 80 else "test", i % 2, float(i * 37 % 100), float(i * 61 % 100)) for i in range(100)]
    rows += [("T", month(i), "train" if i < 3 else "test", 1, 0.0, 0.0) for i in range(4)]
    data = spark.createDataFrame(rows, "series string, period date, role string, next_direction int, a double, b double")
    pairs = nearby_candidates(data, ["a", "b"], lines=2, reach=3)
    found = {(r["series"], r["period"]): r["count"] for r in pairs.groupBy("series", "period").count().collect()}
    assert found.pop(("T", month(3))) == 3
    assert len(found) == 20 and all(6 <= n <= 12 for n in found.values())
    assert pairs.where("_p >= period").isEmpty()


@pytest.mark.parametrize("months", [3, 100, 1000, 10_000])
def test_nearest_months_equal_exact_search(spark, months):
    x = np.random.default_rng(months).standard_normal((months + 40, 10)).round(3)
    days = [dt.date(1900, 1, 1) + dt.timedelta(i) for i in range(len(x))]
    inputs = [f"x{c}" for c in range(10)]
    rows = [("S", d, "train" if i < months else "test", i % 2, *v.tolist()) for i, (d, v) in enumerate(zip(days, x))]
    data = spark.createDataFrame(rows, "series string, period date, role string, next_direction int, " + ", ".join(f"{c} double" for c in inputs))
    found = nearest_months(data, inputs, k=5, lines=6, reach=4, block=4000, group=30).collect()
    true = {(days[q], days[i]) for q in range(months, len(x)) for i in np.argsort(((x[:months] - x[q]) ** 2).sum(1), kind="stable")[:5]}
    assert len(found) == len(true) and {(r["period"], r["_p"]) for r in found} == true
    assert all(r["_y"] == days.index(r["_p"]) % 2 for r in found)
