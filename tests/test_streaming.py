"""Streams over quotes landed as several files: the final tables equal the
batch jobs over the whole input, and a restart adds nothing."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from barcast.operators import bars as B
from barcast.operators import quotes as Q
from barcast.plans import daily
from barcast.sources import monthly_versions as V
from barcast.sources import store
from barcast.sources import tables as T
from barcast.streaming import quotes_stream as QS
from conftest import assert_frames_equal


def land_in_pieces(spark, src_root, name, pieces, order):
    """Copy a table into a new folder as `pieces` files cut by `order`."""
    root = tempfile.mkdtemp(prefix="landed-")
    df = T.read_table(spark, src_root, name)
    ranked = df.withColumn("_piece", F.ntile(pieces).over(Window.orderBy(order)))
    for p in range(1, pieces + 1):
        (ranked.where(F.col("_piece") == p).drop("_piece")
         .write.mode("append").parquet(f"{root}/{name}.parquet"))
    return root


def stop_before_publishing(monkeypatch, table, version, run):
    """Run a stream and stop it after a version's files are written but before they are published."""
    names = store.child_names

    def stop(spark, path):
        if path.endswith(f"{table}/b={version}"):
            raise RuntimeError("stopped")
        return names(spark, path)

    with monkeypatch.context() as m:
        m.setattr(store, "child_names", stop)
        with pytest.raises(Exception, match="stopped"):
            run()


def test_quote_streams_equal_batch(spark, odd, monkeypatch):
    root = land_in_pieces(spark, odd, "quotes", 4, "received_at")
    stop_before_publishing(monkeypatch, "history", 1, lambda: QS.stream_quote_history(spark, root, max_files=1))
    stop_before_publishing(monkeypatch, "bars", 2, lambda: QS.stream_monthly_bars(spark, root, max_files=1))
    history = QS.stream_quote_history(spark, root, max_files=1)
    assert_frames_equal(history, Q.upsert_quote_versions(T.quotes(spark, odd)).toPandas(),
                        ["series", "ts", "source"])
    monthly = QS.stream_monthly_bars(spark, root, max_files=1)
    assert_frames_equal(monthly, B.monthly_bars(Q.daily_bars(T.quotes(spark, odd))).toPandas(),
                        ["series", "period"])
    again = QS.stream_monthly_bars(spark, root, max_files=1)
    assert again.count() == monthly.count()


def test_month_without_bars_leaves_the_table(spark, tmp_path):
    at = dt.datetime(2024, 5, 2)
    def quote(close, received):
        return spark.createDataFrame(
            [("S", at, 1.0, 1.0, 1.0, close, 5 if received == 1 else None, None, "vendor_eod", dt.datetime(2024, 6, received))],
            QS.HISTORY_SCHEMA)
    out = str(tmp_path)
    for batch, rows in enumerate([quote(1.0, 1), quote(1.0, 2)]):
        QS.update_monthly_bars(spark, QS.merge_quote_batch(rows, batch, out), batch, out)
        assert V.read_months(spark, f"{out}/bars", QS.BARS_SCHEMA).count() == 1 - batch


def test_only_new_files_are_merged(spark, odd):
    root = land_in_pieces(spark, odd, "quotes", 1, "received_at")
    daily.upsert_quote_versions(spark, root)
    late = T.quotes(spark, odd).where("close > 0 and ts is not null").orderBy("ts", "series").limit(1)
    late.withColumn("received_at", F.lit(dt.datetime(2030, 1, 1))).write.mode("append").parquet(f"{root}/quotes.parquet")
    got = daily.upsert_quote_versions(spark, root)
    assert_frames_equal(got, Q.upsert_quote_versions(T.quotes(spark, root)).toPandas(), ["series", "ts", "source"])
    rewritten = [f for f in got.inputFiles() if "/b=1/" in f]
    assert {f.split("/month=")[1].split("/")[0] for f in rewritten} == {late.first()["ts"].strftime("%Y-%m-01")}
    assert len(got.inputFiles()) > len(rewritten)


def test_partial_month_stream(spark, odd, monkeypatch):
    root = land_in_pieces(spark, odd, "quotes", 3, "received_at")
    stop_before_publishing(monkeypatch, "history", 2, lambda: QS.stream_partial_month_bars(spark, root, max_files=1))
    got = QS.stream_partial_month_bars(spark, root, max_files=1)
    bars = Q.daily_bars(T.quotes(spark, odd))
    last = bars.agg(F.max("ts")).first()[0]
    want = B.partial_month_bars(bars, last.date() + dt.timedelta(days=1))
    assert_frames_equal(got, want.toPandas(), ["series"])


def test_live_forecast_stream_equals_batch(spark, odd, monkeypatch):
    from barcast.plans import forecast

    root = land_in_pieces(spark, odd, "quotes", 3, "received_at")
    for name in ("macro_quotes",):
        os.symlink(f"{odd}/{name}.parquet", f"{root}/{name}.parquet")
    daily = Q.daily_bars(T.quotes(spark, odd))
    as_of = daily.agg(F.max("ts")).first()[0].date() + dt.timedelta(days=1)
    batch = forecast.forecast_next_month(spark, root, as_of=as_of, rounds=5)
    stop_before_publishing(monkeypatch, "bars", 1, lambda: QS.stream_live_forecast(spark, root, max_files=1, rounds=5))
    streamed = QS.stream_live_forecast(spark, root, max_files=1, rounds=5)
    assert_frames_equal(streamed, batch.toPandas(), ["series"])


def test_batches_are_accounted_for(spark, odd, monkeypatch, tmp_path):
    recent = T.quotes(spark, odd).withColumn("quarter", F.trunc("received_at", "quarter")).where("received_at >= '2025-01-01'").persist()
    quarters = [r[0] for r in recent.select("quarter").distinct().orderBy("quarter").collect()]
    key, want, held = ["series", "ts", "source"], [], {}
    for quarter in quarters:
        mine = recent.where(F.col("quarter") == quarter).drop("quarter")
        mine.coalesce(1).write.mode("append").parquet(f"{tmp_path}/quotes.parquet")
        good = Q.accepted_quotes(mine)
        rows = Q.upsert_quote_versions(recent.where(F.col("quarter") <= quarter)).collect()
        now = {tuple(r[k] for k in key): str(r) for r in rows}
        inserted, replaced = len(now.keys() - held.keys()), sum(now[k] != held[k] for k in held)
        late = good.where(F.col("ts") < F.lit(quarter)).count()
        want.append((quarter, mine.count(), mine.count() - good.count(), late, inserted, replaced, len(now)))
        held = now
    assert sum(w[3] for w in want) and sum(w[5] for w in want)
    stop_before_publishing(monkeypatch, "history", 2, lambda: QS.stream_quote_history_batches(spark, str(tmp_path)))
    for _ in range(2):  # running it again changes nothing
        assert sorted(map(tuple, QS.stream_quote_history_batches(spark, str(tmp_path)).collect())) == want
