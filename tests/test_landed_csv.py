"""Landed CSV files: layouts bound per file, rejects, splice and round trip.

The files below are made up for the test: five layouts as landed by an
exchange, three of which must be rejected.
"""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

FILES = [
    (1, "S1", "landing/exchange/S1/2020.csv", dt.datetime(2021, 1, 1)),
    (2, "S2", "landing/exchange/S2/2020.csv", dt.datetime(2021, 1, 1)),
    (3, "S3", "landing/exchange/S3/2020.csv", dt.datetime(2021, 1, 1)),
    (4, "S4", "landing/exchange/S4/2020.csv", dt.datetime(2021, 1, 1)),
    (5, "S5", "landing/exchange/S5/2020.csv", dt.datetime(2021, 1, 1)),
    (6, "S6", "landing/exchange/S6/2020.csv", dt.datetime(2021, 1, 1)),
]
TEXT = {
    1: [" Date ,Open ,High ,Low ,Close ,Shares Traded ,Turnover (Cr) ",
        "03-Jan-2020,10.0,11.0,9.5,10.5,1200,3.1", "06-Jan-2020,10.5,11.5,10.0,,-,2.0", ""],
    2: ["Close,Open,Low,High,﻿DATE,Volume", "10.5,10.0,9.5,11.0,2020-01-03,500"],
    3: ["Trade Date,Open,High,Low,Close", "03/01/2020,10.0,11.0,9.5,10.5", "   ",
        "  DISCLAIMER: figures are provisional, verify before use"],
    4: ["Open,High,Low,Close,Volume", "10.0,11.0,9.5,10.5,100"],
    5: ["Date,Open,High,Close,Volume", "2020-01-03,10.0,11.0,10.5,100"],
    6: ["Date,Open,High,Low,Close", "2020-01-03,10.0,11.0,9.5,10.5", "early close,10.0,11.0,9.5,10.5"],
}


def frames(spark):
    files = spark.createDataFrame(
        [(i, s, p, t, 100) for i, s, p, t in FILES],
        "file_id bigint, series string, path string, landed_at timestamp, size_bytes bigint",
    )
    lines = spark.createDataFrame(
        [(i, n + 1, t) for i, ls in TEXT.items() for n, t in enumerate(ls)],
        "file_id bigint, line_no int, text string",
    )
    return files, lines


DAILY = "series string, ts timestamp_ntz, open double, high double, low double, close double, volume bigint, adj_close double, source string"


def test_history_from_files_on_storage(spark, tmp_path):
    from barcast.plans import features

    for fid, text in {**TEXT, 7: ["Date,Open,High,Low,Close", "2020-01-03,1,1,1,NaN", "2020-01-07,1,2,1,2", "2020-01-08,3,4,3,4"]}.items():
        (tmp_path / f"file_id={fid}").mkdir()
        (tmp_path / f"file_id={fid}" / "part.txt").write_text("\n".join(text) + "\n", encoding="utf-8")
    logged = [(fid, series, landed) for fid, series, _, landed in FILES] + [(7, "V", dt.datetime(2021, 1, 1))]
    listing = spark.createDataFrame(logged, "file_id long, series string, landed_at timestamp")
    panel = [(dt.datetime(2020, 1, 8), 5.0, 6.0, float("nan")), (dt.datetime(2020, 1, 9), 7.0, 8.0, 8.0)]
    panel = spark.createDataFrame(panel, "ts timestamp_ntz, open_V double, close_V double, adj_close_V double")
    panel = panel.select("*", *[F.lit(None).cast("double").alias(f"{c}_V") for c in ("high", "low")], F.lit(9).cast("long").alias("volume_V"))
    out = features.build_history_from_files(spark, str(tmp_path), panel, listing)
    got = sorted((r.series, r.ts.day, r.close, r.adj_close, r.origin) for r in out.collect())
    # The file's row of January 8 yields to the panel, its row without a close goes.
    assert got == [("S1", 3, 10.5, None, "file"), ("S2", 3, 10.5, None, "file"), ("S3", 3, 10.5, None, "file"),
                   ("V", 7, 2.0, None, "file"), ("V", 8, 6.0, None, "panel"), ("V", 9, 8.0, 8.0, "panel")]
    again = features.build_history_from_files(spark, str(tmp_path), panel, listing)
    assert again.inputFiles() == out.inputFiles()
