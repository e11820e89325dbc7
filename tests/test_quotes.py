"""Validation, the version merge and the daily roll-up.

Small quote rows built here (made-up prices) cover each rule; the whole
tables are compared with DuckDB statements of the same rules.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barcast.operators import bars as B
from barcast.operators import quotes as Q
from barcast.operators import quotes_sql as S
from barcast.sources import tables as T
from conftest import assert_frames_equal, duck

SCHEMA = (
    "series string, ts timestamp_ntz, open double, high double, low double, close double, "
    "volume bigint, adj_close double, source string, received_at timestamp"
)
NAN = float("nan")


def ts(d, h=0, m=0):
    return dt.datetime(2024, 1, d, h, m)


def rcv(d, h=18):
    return dt.datetime(2024, 1, d, h, tzinfo=dt.timezone.utc)


def quotes(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_validation_reasons_in_order(spark):
    rows = [
        ("A", ts(1), 10.0, 12.0, 9.0, None, 5, None, "exchange_eod", rcv(1)),      # no close
        ("A", ts(2), 10.0, 12.0, 9.0, NAN, 5, None, "exchange_eod", rcv(2)),       # NaN close
        ("A", ts(3), -1.0, 12.0, 9.0, 10.0, 5, None, "exchange_eod", rcv(3)),      # non-positive
        ("A", ts(4), 10.0, 8.0, 9.0, 10.0, 5, None, "exchange_eod", rcv(4)),       # high < low
        ("A", ts(5), 10.0, 12.0, 9.0, 13.0, 5, None, "exchange_eod", rcv(5)),      # close above high
        ("A", ts(8), 10.0, NAN, 9.0, 13.0, 5, None, "exchange_eod", rcv(8)),       # NaN high: no range check
        ("A", ts(9), None, None, None, 10.0, None, NAN, "exchange_eod", rcv(9)),   # only close: valid
        ("A", ts(9), None, None, None, 10.0, None, NAN, "exchange_eod", rcv(9)),   # exact repeat kept
    ]
    out = Q.validate_quotes(quotes(spark, rows)).orderBy("ts").collect()
    assert [r["reason"] for r in out] == [
        "no_close", "no_close", "non_positive", "high_below_low", "outside_range", None, None, None,
    ]
    assert [r["status"] for r in out].count("accepted") == 3


def test_latest_version_wins(spark):
    rows = [
        ("A", ts(1), 10.0, 12.0, 9.0, 11.0, 100, None, "exchange_eod", rcv(1)),
        ("A", ts(1), 10.0, 12.0, 9.0, 11.5, 90, None, "exchange_eod", rcv(5)),     # later restatement
        ("B", ts(1), 10.0, 12.0, 9.0, 11.0, None, None, "exchange_eod", rcv(1)),
        ("B", ts(1), 10.0, 12.0, 9.0, 11.0, 7, None, "exchange_eod", rcv(1)),      # same time: volume wins
        ("b", ts(1), 10.0, 12.0, 9.0, 11.0, 7, None, "exchange_eod", rcv(1)),      # other series (case)
        ("C", ts(1), 10.0, 12.0, 9.0, 11.0, 7, None, "exchange_eod", rcv(1)),
        ("C", ts(1), 10.0, 12.0, 9.0, 11.9, 1, None, "exchange_eod", rcv(1)),      # same time: close wins
    ]
    out = {r["series"]: r for r in Q.upsert_quote_versions(quotes(spark, rows)).collect()}
    assert set(out) == {"A", "B", "b", "C"}
    assert out["A"]["close"] == 11.5
    assert out["B"]["volume"] == 7
    assert out["C"]["close"] == 11.9


def test_ties_of_versions_follow_the_value_order(spark):
    """Equal arrival, close and volume: adj_close decides, then open; null, then NaN, then numbers."""
    row = lambda series, open_, adj: (series, ts(2), open_, 12.0, 9.0, 11.0, 5, adj, "exchange_eod", rcv(2))
    rows = [row("A", 10.5, 1.0), row("A", 10.0, 2.0), row("B", 10.0, NAN), row("B", 10.5, None),
            row("C", NAN, 1.0), row("C", 10.0, 1.0), row("D", NAN, 1.0), row("D", None, 1.0)]
    winner = {r["series"]: (r["open"], r["adj_close"]) for r in Q.upsert_quote_versions(quotes(spark, rows)).collect()}
    assert winner["A"] == (10.0, 2.0) and winner["C"] == (10.0, 1.0)
    assert winner["B"][0] == 10.0 and winner["B"][1] != winner["B"][1]


def test_daily_roll_up_and_source_preference(spark):
    rows = [
        # intraday index bars roll up to one day
        ("IX", ts(2, 9), None, 101.0, 99.0, 100.0, None, None, "index_snap", rcv(2, 9)),
        ("IX", ts(2, 10), 100.5, 103.0, 100.0, 102.0, 4, None, "index_snap", rcv(2, 10)),
        ("IX", ts(2, 11), 102.0, 102.5, 98.0, 99.0, 6, 98.0, "index_snap", rcv(2, 11)),
        # exchange beats vendor on the same day
        ("S", ts(3), 10.0, 11.0, 9.0, 10.5, 100, 10.4, "vendor_eod", rcv(3)),
        ("S", ts(3), 10.1, 11.1, 9.1, 10.6, 200, 10.5, "exchange_eod", rcv(3)),
        ("S", ts(4), 10.0, 11.0, 9.0, 10.5, 100, NAN, "vendor_eod", rcv(4)),
    ]
    out = {(r["series"], r["ts"]): r for r in Q.daily_bars(quotes(spark, rows)).collect()}
    ix = out[("IX", dt.datetime(2024, 1, 2))]
    assert (ix["open"], ix["high"], ix["low"], ix["close"], ix["volume"], ix["adj_close"]) == (
        100.5, 103.0, 98.0, 99.0, 10, 98.0)
    assert ix["source"] == "index_snap"
    assert out[("S", dt.datetime(2024, 1, 3))]["source"] == "exchange_eod"
    s4 = out[("S", dt.datetime(2024, 1, 4))]
    assert s4["source"] == "vendor_eod" and s4["adj_close"] is None


def test_first_open_skips_missing(spark):
    rows = [
        ("A", dt.datetime(2024, 1, 2), None, 6.0, 4.0, 5.0, 1, None, "exchange_eod", rcv(2)),
        ("A", dt.datetime(2024, 1, 3), 5.0, 6.0, 4.0, 5.0, 1, None, "exchange_eod", rcv(3)),
        ("A", dt.datetime(2024, 1, 4), 6.0, 6.5, 4.0, 5.0, 1, None, "exchange_eod", rcv(4)),
    ]
    bar = B.monthly_bars(Q.daily_bars(quotes(spark, rows))).first()
    assert bar["open"] == 5.0


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_bars_match_sql(spark, which, request):
    root = request.getfixturevalue(which)
    daily = Q.daily_bars(T.quotes(spark, root))
    assert_frames_equal(daily, duck(root, S.DAILY_BARS_SQL), ["series", "ts"])
    assert_frames_equal(B.monthly_bars(daily), duck(root, S.MONTHLY_BARS_SQL), ["series", "period"])
    assert_frames_equal(B.yearly_bars(daily), duck(root, S.YEARLY_BARS_SQL), ["series", "period"])
    assert_frames_equal(B.quarterly_bars(daily), duck(root, S.QUARTERLY_BARS_SQL), ["series", "period"])


def test_versions_match_sql(spark, odd):
    out = Q.upsert_quote_versions(T.quotes(spark, odd)).drop("received_at")
    ref = duck(odd, S.QUOTE_VERSIONS_SQL).drop(columns=["received_at"])
    assert_frames_equal(out, ref, ["series", "ts", "source"])


def test_validation_keeps_every_row(spark, odd):
    q = T.quotes(spark, odd)
    v = Q.validate_quotes(q)
    assert v.count() == q.count()
    accepted = v.where(F.col("status") == "accepted").count()
    assert accepted == len(duck(odd, S.ACCEPTED_QUOTES_SQL))


def test_quarantine_counts_match_verdicts(spark, odd):
    q = T.quotes(spark, odd)
    got = {(r["reason"], r["series"]): r["rows"] for r in Q.quarantine_counts(q).collect()}
    want = {}
    for r in Q.validate_quotes(q).where(F.col("status") == "quarantined").select("reason", "series").collect():
        want[(r["reason"], r["series"])] = want.get((r["reason"], r["series"]), 0) + 1
    assert got == want


def test_source_overlap(spark):
    rows = [
        ("S", ts(2), 10.0, 11.0, 9.0, 10.5, 2000, None, "exchange_eod", rcv(2)),
        ("S", ts(2), 10.0, 11.0, 9.0, 10.5, 2, None, "vendor_eod", rcv(2)),       # volume in thousands
        ("S", ts(3), 10.0, 11.0, 9.0, 10.5, 3000, None, "exchange_eod", rcv(3)),
        ("S", ts(3), 10.0, 11.0, 9.0, 10.6, 3, None, "vendor_eod", rcv(3)),       # close differs
        ("S", ts(4), 10.0, 11.0, 9.0, 10.5, 100, None, "exchange_eod", rcv(4)),   # exchange only
    ]
    out = Q.source_overlap(quotes(spark, rows)).collect()
    assert len(out) == 1
    r = out[0]
    assert (r["overlap_days"], r["close_differs"], r["median_volume_ratio"]) == (2, 1, 1000.0)
