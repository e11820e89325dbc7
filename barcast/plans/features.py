"""Jobs that build bars and feature tables from the landed tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.operators import bars as B
from barcast.operators import features as FT
from barcast.operators import history as H
from barcast.operators import macro as M
from barcast.operators import reports as R
from barcast.operators.quotes import daily_bars
from barcast.plans.daily import load_daily
from barcast.sources import landed_csv as L
from barcast.sources import store
from barcast.sources import tables as T
from barcast.sources.panel import flatten_quote_panel

# The stored list of rejected files that belongs to each stored history.
REJECTED = {"daily_history_csv": "rejected_csv_files", "file_history_csv": "rejected_history_files"}
DEFAULT_AS_OF = dt.date(2026, 3, 19)


# Bars ---------------------------------------------------------------------

def monthly_bars(spark: SparkSession, root: str) -> DataFrame:
    return B.monthly_bars(load_daily(spark, root))


def yearly_bars(spark: SparkSession, root: str) -> DataFrame:
    return B.yearly_bars(load_daily(spark, root))


def quarterly_bars(spark: SparkSession, root: str) -> DataFrame:
    return B.quarterly_bars(load_daily(spark, root))


def partial_month_bars(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return B.partial_month_bars(load_daily(spark, root), as_of)


def monthly_bar_revisions(spark: SparkSession, root: str) -> DataFrame:
    """How far each monthly bar changed after its month ended: the bar from the
    quotes that had arrived by then beside the bar from all quotes."""
    quotes = T.quotes(spark, root)
    month_end = F.unix_date(F.add_months(F.trunc(F.to_date("ts"), "month"), 1)).cast("long") * 86_400_000_000
    in_time = quotes.where(F.unix_micros("received_at") < month_end)
    return B.bar_revisions(daily_bars(in_time), daily_bars(quotes))


def missing_months(spark: SparkSession, root: str) -> DataFrame:
    return R.missing_periods(monthly_bars(spark, root), "month")


# Feature tables -------------------------------------------------------------

def monthly_feature_table(spark: SparkSession, root: str) -> DataFrame:
    return FT.monthly_feature_table(monthly_bars(spark, root))


def yearly_feature_table(spark: SparkSession, root: str) -> DataFrame:
    return FT.yearly_feature_table(yearly_bars(spark, root))


def yearly_feature_table_notebook(spark: SparkSession, root: str) -> DataFrame:
    return FT.yearly_feature_table_notebook(yearly_bars(spark, root))


def quarterly_feature_table(spark: SparkSession, root: str) -> DataFrame:
    return FT.yearly_feature_table(quarterly_bars(spark, root))


# Macro ---------------------------------------------------------------------

def monthly_last_close(spark: SparkSession, root: str) -> DataFrame:
    return M.monthly_last_close(T.macro_quotes(spark, root))


def macro_feature_table(spark: SparkSession, root: str) -> DataFrame:
    return M.macro_feature_table(monthly_last_close(spark, root))


def aligned_macro_closes(spark: SparkSession, root: str) -> DataFrame:
    return M.aligned_macro_closes(monthly_last_close(spark, root))


def monthly_macro_feature_table(spark: SparkSession, root: str) -> DataFrame:
    return FT.monthly_macro_feature_table(
        monthly_feature_table(spark, root), macro_feature_table(spark, root)
    )


def commodity_feature_table(spark: SparkSession, root: str) -> DataFrame:
    return FT.commodity_feature_table(monthly_bars(spark, root), macro_feature_table(spark, root))


def matched_sample(spark: SparkSession, root: str, exact: bool = False) -> DataFrame:
    return FT.matched_sample(monthly_feature_table(spark, root), macro_feature_table(spark, root), exact)


# Reports on features -------------------------------------------------------

def distorted_periods(spark: SparkSession, root: str, threshold: float = 10.0) -> DataFrame:
    return R.distorted_periods(yearly_feature_table(spark, root), threshold)


def volume_change(spark: SparkSession, root: str) -> DataFrame:
    return R.volume_change(yearly_bars(spark, root))


def return_pivot(spark: SparkSession, root: str) -> DataFrame:
    return R.return_pivot(monthly_feature_table(spark, root))


def return_histogram(spark: SparkSession, root: str, bins: int = 20) -> DataFrame:
    return R.return_histogram(monthly_feature_table(spark, root), "return_pct", bins)


def approx_return_quantiles(spark: SparkSession, root: str) -> DataFrame:
    bars = FT.monthly_candles(monthly_bars(spark, root))
    return R.approx_quantiles(bars, "return_pct")


def yearly_history_report(spark: SparkSession, root: str) -> DataFrame:
    return R.yearly_history_report(yearly_feature_table(spark, root))


# Landed files and the merged history ---------------------------------------

def _files_and_lines(spark: SparkSession, root: str):
    return T.read_table(spark, root, "csv_files"), T.read_table(spark, root, "csv_lines")


def landed_csv_daily_rows(spark: SparkSession, root: str, persist: bool = True) -> DataFrame:
    """Typed rows of every accepted landed file. With `persist`, the files
    skipped whole are written beside them as the rejected-files report."""
    files, lines = _files_and_lines(spark, root)
    if persist:
        store.write_version(L.rejected_csv_files(files, lines), "rejected_csv_files",
                            store.fingerprint(files, lines))
    return L.landed_csv_daily_rows(files, lines)


def rejected_csv_files(spark: SparkSession, root: str) -> DataFrame:
    return L.rejected_csv_files(*_files_and_lines(spark, root))


def build_daily_history(spark: SparkSession, root: str, dedupe_values: bool = True,
                        persist: bool = True) -> DataFrame:
    """Spliced, deduplicated daily history. With `persist` it is written as CSV
    partitioned by series (plus the list of rejected files) and the rows
    returned are those read back from the written files."""
    files, lines = _files_and_lines(spark, root)
    history = H.build_history(
        L.landed_csv_daily_rows(files, lines), files, load_daily(spark, root), dedupe_values
    )
    if not persist:
        return history
    version = store.fingerprint(files, lines, T.quotes(spark, root), params={"dedupe": dedupe_values})
    return _written_history(spark, "daily_history_csv", version, history, L.rejected_csv_files(files, lines))


def build_history_from_files(spark: SparkSession, folder: str, panel: DataFrame, listing: DataFrame | None = None,
                             dedupe_values: bool = True) -> DataFrame:
    """One daily history per series from exchange CSV files on storage and the
    vendor's wide download.

    folder: holds the files, read whole; listing: their landing log (file_id,
    series, landed_at) where the paths and file times don't tell (see
    `landed_files`). A series' panel rows replace its file rows from the panel's
    first day on. Files that can't be used are listed in the stored table
    `rejected_history_files`; the history is written as CSV by series, and the
    rows returned are those read back.
    """
    files, lines = L.landed_files(spark, folder)
    logs = [] if listing is None else [listing.select("file_id", "series", "landed_at")]
    version = store.fingerprint(lines, panel, *logs, params={"dedupe": dedupe_values})
    if logs:
        files = files.drop("series", "landed_at").join(logs[0], "file_id")
    vendor = flatten_quote_panel(panel).withColumn("source", F.lit("panel"))
    history = H.build_history(
        H.without_nan(L.landed_csv_daily_rows(files, lines)), files, H.without_nan(vendor), dedupe_values
    )
    return _written_history(spark, "file_history_csv", version, history, L.rejected_csv_files(files, lines))


def _written_history(spark: SparkSession, name: str, version: str, history: DataFrame, rejected: DataFrame) -> DataFrame:
    """The history as read back from its CSV files, written first if this
    version isn't there yet, with the list of rejected files beside it."""
    path = store.version_path(spark, name, version)
    if not store.is_complete(spark, path):
        store.write_version(rejected, REJECTED[name], version)
        H.write_history_csv(history, path)
    return H.read_history_csv(spark, path)
