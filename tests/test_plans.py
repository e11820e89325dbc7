"""Physical plans: one shuffle for the daily roll-up, pushed-down scans, no
cartesian products and no Python evaluation on the quote path."""

import datetime as dt
import re

from barcast.operators import quotes as Q
from barcast.plans import daily, features, forecast
from barcast.sources import tables as T


def plan_text(df, capsys):
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_daily_bars_shuffles(spark, sf001, capsys):
    """Two shuffles: the version merge on (series, ts, source), then the day
    roll-up on (series, day) after a map-side partial aggregate."""
    text = plan_text(daily.daily_bars(spark, sf001, persist=False), capsys)
    exchanges = re.findall(r"^\(\d+\) Exchange$", text, flags=re.M)
    assert len(exchanges) == 2
    assert "partial_min_by" in text and "partial_max_by" in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_scan_pushes_filters(spark, sf001, capsys):
    df = daily.scan_symbol_range(spark, sf001, ["GOLD", "CRUDE"], dt.date(2005, 1, 1), dt.date(2006, 1, 1))
    text = plan_text(df, capsys)
    assert "PushedFilters" in text and "In(series" in text and "GreaterThanOrEqual(ts" in text


def test_column_pruning(spark, sf001, capsys):
    text = plan_text(features.rejected_csv_files(spark, sf001), capsys)
    schemas = re.findall(r"ReadSchema: (struct<.*>)", text)
    assert schemas and not any("landed_at" in s or "size_bytes" in s for s in schemas)


def test_no_cartesian_products(spark, sf001, capsys):
    for df in (features.monthly_macro_feature_table(spark, sf001),
               features.missing_months(spark, sf001),
               features.return_histogram(spark, sf001),
               forecast.nowcast_features(spark, sf001)):
        text = plan_text(df, capsys)
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_version_merge_sorts_the_feed_once(spark, sf001):
    merged = Q.upsert_quote_versions(T.quotes(spark, sf001))
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == 1 and plan.count("Exchange ") == 1
