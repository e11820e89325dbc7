"""Descriptive statistics, point-in-time features and the backtest, each against
a second implementation or hand-worked rows."""

import datetime as dt

import numpy as np
import pytest

from barcast.operators import exploration as E
from barcast.operators import exploration_sql as S
from barcast.operators import point_in_time as P
from barcast.operators.bars import monthly_bars
from barcast.operators.features import monthly_feature_table
from barcast.operators.quotes import daily_bars
from barcast.plans import exploration
from conftest import assert_frames_equal, duck

BARS = "series string, period date, open double, close double"


@pytest.mark.parametrize("job,sql,keys", [
    (exploration.seasonal_decomposition, S.SEASONAL_DECOMPOSITION_SQL, ["series", "period"]),
    (exploration.stationarity_checks, S.STATIONARITY_CHECKS_SQL, ["series", "measure"]),
    (exploration.feature_correlation, S.FEATURE_CORRELATION_SQL, ["series", "feature_a", "feature_b"]),
    (exploration.point_in_time_training_set, S.POINT_IN_TIME_FEATURES_SQL, ["series", "period"]),
], ids=lambda v: getattr(v, "__name__", ""))
def test_job_matches_statement(spark, odd, job, sql, keys):
    got = job(spark, odd)
    assert not got.isEmpty()
    assert_frames_equal(got, duck(odd, sql), keys, tol=1e-6)


def months(count, skip=()):
    return [dt.date(2000 + i // 12, i % 12 + 1, 1) for i in range(count) if i not in skip]


def test_planted_seasons_are_found(spark):
    index = [1.2, 0.8, *[1.0] * 10]
    rows = [("A", p, 1.0, 50.0 * index[p.month - 1]) for p in months(48)]
    rows += [("gap", p, 1.0, 50.0) for p in months(30, skip=[15])]
    got = {(r.series, r.period): r for r in E.seasonal_decomposition(spark.createDataFrame(rows, BARS)).collect()}
    for (series, period), r in got.items():
        if series == "A":
            assert r.seasonal == pytest.approx(index[period.month - 1])
            assert (r.trend is None) == (period not in months(48)[6:42])
            assert r.residual is None or r.residual == pytest.approx(1.0)
        else:
            assert r.seasonal is None and r.residual is None
    assert E.seasonal_decomposition(spark.createDataFrame([], BARS)).count() == 0


def test_stationarity_equals_least_squares(spark):
    draw = np.random.default_rng(3)
    series = {"noise": 100 + draw.normal(size=80), "walk": 500 + draw.normal(size=80).cumsum(), "short": np.arange(5.0) ** 2 + 1,
              "flat": np.full(30, 7.0), "line": np.arange(1.0, 31.0), "one": np.ones(1)}
    rows = [(s, p, 1.0, float(c)) for s, values in series.items() for p, c in zip(months(len(values)), values)]
    got = {r.series: r for r in E.stationarity_checks(spark.createDataFrame(rows, BARS)).where("measure = 'close'").collect()}
    assert {s: r.observations for s, r in got.items()} == {s: max(len(v) - 2, 0) for s, v in series.items()}
    for s in ("noise", "walk"):
        y = series[s]
        x = np.column_stack([np.ones(len(y) - 2), y[1:-1], np.diff(y)[:-1]])
        (_, slope, _), (left,), *_ = np.linalg.lstsq(x, np.diff(y)[1:], rcond=None)
        error = np.sqrt(left / (len(y) - 5) * np.linalg.inv(x.T @ x)[1, 1])
        assert got[s].statistic == pytest.approx(slope / error)
        assert got[s].stationary == (s == "noise")
    assert all(got[s].statistic is None and got[s].stationary is None for s in ("short", "flat", "line", "one"))


def test_constant_and_missing_values_have_no_correlation(spark):
    rows = [("A", 1.0, 2.0, 5.0), ("A", 2.0, 4.0, 5.0), ("A", None, 9.0, 5.0), ("B", 1.0, 7.0, 6.0)]
    got = E.feature_correlation(spark.createDataFrame(rows, "series string, x double, y double, z double"), ["y", "x", "z"])
    got = {(r.series, r.feature_a + r.feature_b): (r.rows, r.correlation) for r in got.collect()}
    assert got["A", "xy"] == (2, pytest.approx(1.0)) and got["A", "xz"] == (2, None) and got["B", "xy"] == (1, None)
    assert got["*", "xy"][0] == 3 and got["*", "yz"][0] == 4 and len(got) == 9


def test_late_quotes_leave_earlier_months_alone(spark):
    schema = ("series string, ts timestamp_ntz, open double, high double, low double, close double, volume bigint, "
              "adj_close double, source string, received_at timestamp")
    def quote(month, close, arrived):
        return ("A", dt.datetime.combine(month, dt.time()), 10.0, 99.0, 1.0, close, 5, None, "vendor_eod", arrived)
    on_time = [quote(p, 10.0 + i, dt.datetime.combine(p, dt.time(9))) for i, p in enumerate(months(18))]
    restated = quote(months(18)[13], 50.0, dt.datetime(2001, 4, 15))  # the close of February 2001, two months later
    plain, late = (
        {r.period: r for r in P.point_in_time_features(spark.createDataFrame(rows, schema)).collect()}
        for rows in (on_time, [*on_time, restated])
    )
    february, march = dt.date(2001, 2, 1), dt.date(2001, 3, 1)
    assert sorted(plain) == sorted(late) == months(18)[13:17]
    assert late[february] == plain[february]  # its own row keeps the first close
    assert late[march] == plain[march]
    assert_frames_equal(
        P.point_in_time_features(spark.createDataFrame(on_time, schema)),
        monthly_feature_table(monthly_bars(daily_bars(spark.createDataFrame(on_time, schema)))).toPandas(),
        ["series", "period"])


def test_backtest_by_hand(spark):
    a, b = months(2)
    rows = [("A", a, 1.0, 10.0), ("A", b, 0.0, -50.0), ("B", a, 0.0, -20.0), ("B", b, 0.0, 30.0)]
    got = E.forecast_backtest(spark.createDataFrame(rows, "series string, period date, prediction double, next_return_pct double"))
    got = {r.series: list(r)[1:] for r in got.collect()}
    assert got["A"] == pytest.approx([2, 1, 10.0, -45.0, 0.0, 50.0])
    assert got["B"] == pytest.approx([2, 0, 0.0, 4.0, 0.0, 20.0])
    assert got["*"] == pytest.approx([2, 1, 5.0, -14.5, 0.0, 14.5])
