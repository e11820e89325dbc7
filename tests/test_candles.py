"""Candle formulas on hand-worked bars, including a flat bar."""

import pytest
from pyspark.sql import functions as F

from barcast.functions import candles as C

BARS = [
    (100.0, 130.0, 80.0, 120.0),
    (120.0, 125.0, 50.0, 60.0),
    (60.0, 100.0, 60.0, 100.0),
    (100.0, 100.0, 100.0, 100.0),
]
EXPECTED = [
    (20, 16.666667, 3.333333, 62.5, 50, 80, 0.4, 7.692308, 10, 25, 20),
    (-50, -100, 50, 150, 62.5, 13.333333, 0.8, 4, 4.166667, 20, 8.333333),
    (66.666667, 40, 26.666667, 66.666667, 66.666667, 100, 1, 0, 0, 0, 0),
    (0, 0, 0, 0, 0, None, None, 0, 0, 0, 0),
]


def test_candle_formulas(spark):
    df = spark.createDataFrame(BARS, "o double, h double, l double, c double")
    out = df.select(
        C.period_return("o", "c"), C.candle_strength("o", "c"), C.return_diff("o", "c"),
        C.hl_range_on_low("h", "l"), C.hl_range_on_open("o", "h", "l"), C.recovery_rate("h", "l", "c"),
        C.body_ratio("o", "h", "l", "c"), C.upper_shadow_on_high("o", "h", "c"),
        C.upper_shadow_on_open("o", "h", "c"), C.lower_shadow_on_low("o", "l", "c"),
        C.lower_shadow_on_open("o", "l", "c"),
    ).collect()
    for row, exp in zip(out, EXPECTED):
        for got, want in zip(row, exp):
            if want is None:
                assert got is None
            else:
                assert got == pytest.approx(want, abs=1e-6)


def test_bull_bear_keep_missing(spark):
    df = spark.createDataFrame([(5.0,), (-3.0,), (None,)], "r double")
    rows = df.select(C.bull_part("r"), C.bear_part("r")).collect()
    assert [tuple(r) for r in rows] == [(5.0, 0.0), (0.0, -3.0), (None, None)]


def test_change_pct_zero_base_is_null(spark):
    df = spark.createDataFrame([(2.0, 1.0), (1.0, 0.0), (1.0, None)], "a double, b double")
    rows = [r[0] for r in df.select(C.change_pct("a", "b")).collect()]
    assert rows == [100.0, None, None]


def test_nan_to_null(spark):
    df = spark.createDataFrame([(float("nan"),), (1.0,), (None,)], "x double")
    assert [r[0] for r in df.select(C.nan_to_null(F.col("x"))).collect()] == [None, 1.0, None]
