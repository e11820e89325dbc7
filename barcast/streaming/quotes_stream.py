"""Structured Streaming jobs over the quote feed and landed files.

Each job reads its table as a file stream and processes micro-batches in
`foreachBatch`. Progress is checkpointed in the shared store, and every
batch writes its results under a version named by its batch id, so a batch
replayed after a stop overwrites its own output and nothing is lost or
doubled. No row is dropped for lateness: a late or restated quote is merged
by the same latest-version rule as the batch job, and every month it touches
is recomputed, so the final tables equal the batch results over the whole
input.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barcast.operators import bars as B
from barcast.operators import features as FT
from barcast.operators import quotes as Q
from barcast.operators.point_in_time import arrival_period
from barcast.plans import forecast as FC
from barcast.plans.quote_history import merge_quotes
from barcast.sources import landed_csv as L
from barcast.sources import monthly_versions as V
from barcast.sources import store
from barcast.sources import tables as T


def _stream_dir(spark: SparkSession, name: str, root: str) -> str:
    tag = hashlib.sha256(f"{store.RULES}:{root}".encode()).hexdigest()[:12]
    return f"{store.store_root(spark)}/streams/{name}-{tag}"


def read_stream(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """A file stream over a landed table: its folder, or the single file by a
    glob under its parent folder."""
    static = T.read_table(spark, root, name)
    path = T.table_path(root, name)
    r = spark.readStream.schema(static.schema)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    fs, p = store.filesystem(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isDirectory():
        return r.parquet(path)
    parent, _, base = path.rpartition("/")
    return r.option("basePath", parent).parquet(f"{parent}/{base[:-1]}[{base[-1]}]")


def _latest(spark: SparkSession, base: str, upto: int | None = None):
    """Path of the newest complete batch version at or below `upto`."""
    best = None
    for child in store.child_names(spark, base):
        if not child.startswith("b="):
            continue
        n = int(child[2:])
        if upto is not None and n > upto:
            continue
        path = f"{base}/{child}"
        if store.is_complete(spark, path) and (best is None or n > best[0]):
            best = (n, path)
    return best


def _version_dir(base: str, batch_id: int) -> str:
    return f"{base}/b={batch_id + 1:010d}"


def merge_quote_batch(batch: DataFrame, batch_id: int, out: str) -> list[str]:
    """Write the batch's quarantined rows beside the history, merge its accepted
    rows into the months they touch and return these months."""
    (Q.validate_quotes(batch).where(F.col("status") == "quarantined")
     .write.mode("overwrite").parquet(f"{out}/quarantine/batch={batch_id}"))
    return merge_quotes(batch, f"{out}/history", batch_id)


def _run(stream: DataFrame, out: str, handler) -> None:
    q = (stream.writeStream.foreachBatch(handler)
         .option("checkpointLocation", f"{out}/checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()


HISTORY_SCHEMA = (
    "series string, ts timestamp_ntz, open double, high double, low double, close double, "
    "volume bigint, adj_close double, source string, received_at timestamp"
)
BARS_SCHEMA = ("series string, period date, open double, high double, low double, "
               "close double, avg_volume double")


def _final(spark: SparkSession, base: str, schema: str) -> DataFrame:
    latest = _latest(spark, base)
    if latest is None:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(latest[1])


def stream_quote_history(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """Latest-version quote history kept current from the quote stream."""
    out = _stream_dir(spark, "quote_history", root)
    _run(read_stream(spark, root, "quotes", max_files), out,
         lambda df, bid: merge_quote_batch(df, bid, out))
    return V.read_months(spark, f"{out}/history", HISTORY_SCHEMA).select(*Q.QUOTE_COLUMNS)


def account_for_batch(batch: DataFrame, batch_id: int, months: list[str], out: str) -> None:
    """Write what a merged batch did, by the quarter in which its quotes arrived.

    The history as it was before the batch and after it are both kept, so a
    batch replayed after a stop gets the same account.
    """
    spark = batch.sparkSession
    before, after = (
        V.read_months(spark, f"{out}/history", HISTORY_SCHEMA, months, before=version).select(*Q.QUOTE_COLUMNS)
        for version in (batch_id, batch_id + 1)
    )
    key = ["series", "ts", "source"]
    held = before.select(*key, F.struct(*Q.QUOTE_COLUMNS).alias("held"))
    changed = after.withColumn("now", F.struct(*Q.QUOTE_COLUMNS)).join(held, key, "left").where(~F.col("now").eqNullSafe(F.col("held")))
    quarter = arrival_period("quarter")
    stored = changed.groupBy(quarter.alias("batch")).agg(
        F.count_if(F.col("held").isNull()).alias("inserted"), F.count_if(F.col("held").isNotNull()).alias("replaced")
    )
    accepted = F.col("status") == "accepted"
    landed = Q.validate_quotes(batch).groupBy(quarter.alias("batch")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(~accepted).alias("quarantined"),
        F.count_if(accepted & (F.to_date("ts") < quarter)).alias("late"),
    )
    account = landed.unionByName(stored, allowMissingColumns=True)
    account.coalesce(1).write.mode("overwrite").parquet(f"{out}/accounts/merge={batch_id}")


def stream_quote_history_batches(spark: SparkSession, root: str) -> DataFrame:
    """How each quarter's arrivals changed the quote history.

    The landed files are merged one by one, in the order in which they landed.
    A row per quarter of arrival tells how many quotes came, were quarantined
    or came after their own quarter, how many keys they added or replaced, and
    how many the history then held. The monthly and month-to-date bars are kept
    from the same files. A stop at any point changes none of these tables.
    """
    out = _stream_dir(spark, "quote_batches", root)

    def handle(batch: DataFrame, bid: int):
        batch = batch.persist()
        account_for_batch(batch, bid, merge_quote_batch(batch, bid, out), out)
        batch.unpersist()

    _run(read_stream(spark, root, "quotes", 1), out, handle)
    stream_monthly_bars(spark, root)
    stream_partial_month_bars(spark, root)
    counts = ["rows", "quarantined", "late", "inserted", "replaced"]
    schema = "batch date, " + ", ".join(f"{c} bigint" for c in counts)
    accounts = f"{out}/accounts"
    found = spark.read.schema(schema).parquet(accounts) if store.path_exists(spark, accounts) else spark.createDataFrame([], schema)
    quarters = found.groupBy("batch").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts])
    return quarters.withColumn("history_rows", F.sum("inserted").over(Window.orderBy("batch")))  # a row per quarter


def update_monthly_bars(spark: SparkSession, months: list[str], batch_id: int, out: str) -> None:
    """Recompute the bars of the given months from the history. A month left
    without a complete bar leaves the table."""
    if V.is_published(spark, f"{out}/bars", batch_id):
        return
    rows = V.read_months(spark, f"{out}/history", HISTORY_SCHEMA, months)
    fresh = B.monthly_bars(Q.daily_bars(rows)).withColumn("month", V.month_of("period"))
    V.write_months(fresh, f"{out}/bars", batch_id, months, ["series"])


def stream_monthly_bars(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """Monthly bars revised as late or restated quotes arrive: each batch
    recomputes exactly the months it touches from the merged history."""
    out = _stream_dir(spark, "monthly_bars", root)

    def handle(batch: DataFrame, bid: int):
        update_monthly_bars(spark, merge_quote_batch(batch, bid, out), bid, out)

    _run(read_stream(spark, root, "quotes", max_files), out, handle)
    return V.read_months(spark, f"{out}/bars", BARS_SCHEMA).select(*B.BAR_COLUMNS)


def _current_month_daily(spark: SparkSession, out: str):
    """(as_of, daily bars of as_of's month): as_of is the day after the latest
    daily bar. Only the newest month of the history is read."""
    months = [m for m in V.month_versions(spark, f"{out}/history") if m != V.NO_MONTH]
    if not months:
        return None, None

    def daily(month):
        return Q.daily_bars(V.read_months(spark, f"{out}/history", HISTORY_SCHEMA, [month]))

    as_of = daily(max(months)).agg(F.max("ts")).first()[0].date() + dt.timedelta(days=1)
    return as_of, daily(as_of.replace(day=1).isoformat())


PARTIAL_SCHEMA = ("series string, period date, open double, high double, low double, "
                  "close double, avg_volume double, days int")


def stream_partial_month_bars(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """Each series' month-to-date bar for the day after the latest daily bar,
    refreshed after every batch from the newest month of the history."""
    out = _stream_dir(spark, "partial_month_bars", root)

    def handle(batch: DataFrame, bid: int):
        merge_quote_batch(batch, bid, out)
        as_of, daily = _current_month_daily(spark, out)
        if as_of is not None:
            B.partial_month_bars(daily, as_of).write.mode("overwrite").parquet(
                _version_dir(f"{out}/partial", bid))

    _run(read_stream(spark, root, "quotes", max_files), out, handle)
    return _final(spark, f"{out}/partial", PARTIAL_SCHEMA)


def stream_live_forecast(spark: SparkSession, root: str, max_files: int | None = None,
                         rounds: int = 100) -> DataFrame:
    """Next-month forecast per series, refreshed after every quote batch with
    the stored refit monthly models (fitted once if none are stored). The
    monthly bars are maintained month by month as in the bars stream; the
    month-to-date bar comes from the newest month of the history."""
    out = _stream_dir(spark, "live_forecast", root)
    tables = FC.MonthlyTables(spark, root)
    macro_used, splits, models, _ = FC.fit_monthly_models(tables, rounds)
    for s in splits.values():
        s[0].unpersist()
    macro_quotes = T.macro_quotes(spark, root)

    def handle(batch: DataFrame, bid: int):
        update_monthly_bars(spark, merge_quote_batch(batch, bid, out), bid, out)
        as_of, daily = _current_month_daily(spark, out)
        if as_of is None:
            return
        bars = V.read_months(spark, f"{out}/bars", BARS_SCHEMA).select(*B.BAR_COLUMNS)
        monthly = FT.monthly_feature_table(bars)
        now = FC.nowcast_from(daily, monthly, macro_quotes, tables.last_close, tables.macro, as_of)
        FC.score_nowcast(now, models, macro_used, as_of).write.mode("overwrite").parquet(
            _version_dir(f"{out}/forecast", bid))

    try:
        _run(read_stream(spark, root, "quotes", max_files), out, handle)
    finally:
        tables.release()
    return _final(spark, f"{out}/forecast",
                  "series string, period date, predicted_return_pct double, direction string, "
                  "bullish_pct double, bearish_pct double")


def ingest_landed_batch(files: DataFrame, batch_id: int, root: str, out: str) -> None:
    """Parse one batch of landed files. The lines are looked up when the batch
    runs, so lines landed since the stream started count, and only the batch's
    range of file ids is read."""
    spark = files.sparkSession
    ids = files.agg(F.min("file_id"), F.max("file_id")).first()
    lines = T.read_table(spark, root, "csv_lines").where(F.col("file_id").between(*ids))
    mine = lines.join(files.select("file_id"), "file_id", "left_semi")
    L.landed_csv_daily_rows(files, mine).write.mode("overwrite").parquet(f"{out}/rows/batch={batch_id}")
    L.rejected_csv_files(files, mine).write.mode("overwrite").parquet(f"{out}/rejected/batch={batch_id}")


def stream_landed_csv_ingest(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """Landed files parsed as they arrive: accepted rows are written under the
    batch id and rejected files listed beside them; the source checkpoint makes
    each file_id count once across restarts."""
    out = _stream_dir(spark, "landed_csv", root)

    def handle(files: DataFrame, bid: int):
        ingest_landed_batch(files, bid, root, out)

    _run(read_stream(spark, root, "csv_files", max_files), out, handle)
    rows_dir = f"{out}/rows"
    if not store.path_exists(spark, rows_dir):
        return spark.createDataFrame([], "file_id bigint, line_no int, series string, ts timestamp_ntz, "
                                         "open double, high double, low double, close double, volume bigint, "
                                         "adj_close double")
    return spark.read.parquet(rows_dir).select(*L.LANDED_COLUMNS)
