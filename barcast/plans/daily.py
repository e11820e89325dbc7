"""Jobs over the quote feed at daily grain: validation, the version merge,
daily bars and the inspection reports built on them.

Every job takes the Spark session and the folder holding the tables, reads
what it needs and returns a DataFrame; jobs that persist results write them
to the store (see `barcast.sources.store`).
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.operators import quotes as Q
from barcast.operators import reports as R
from barcast.plans.quote_history import merge_new_files
from barcast.sources import store
from barcast.sources import tables as T
from barcast.sources.panel import flatten_quote_panel

MACRO_DEFAULT = ("CRUDE", "GOLD", "USDLCY")


def load_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily bars, from the feature store if it holds those of the present quotes."""
    quotes = T.quotes(spark, root)
    stored = store.current(spark, "daily_bars", quotes)
    return Q.daily_bars(quotes) if stored is None else stored


def validate_quotes(spark: SparkSession, root: str, persist: bool = True) -> DataFrame:
    """Every quote row with its verdict. With `persist`, the verdicts are
    written once, partitioned by status: the 'accepted' part is the clean
    quotes table and the 'quarantined' part the quarantine table. A small
    table of counts per reason and series is written beside them."""
    validated = Q.validate_quotes(T.quotes(spark, root))
    if not persist:
        return validated
    version = store.fingerprint(T.quotes(spark, root))
    path, _ = store.write_version(validated, "validated_quotes", version, partition_by=["status"])
    stored = spark.read.parquet(path)
    counts = (
        stored.where(F.col("status") == "quarantined")
        .groupBy("reason", "series").agg(F.count(F.lit(1)).alias("rows"))
    )
    store.write_version(counts, "quarantine_counts", version)
    return stored.select(*Q.QUOTE_COLUMNS, "status", "reason")


def upsert_quote_versions(spark: SparkSession, root: str, persist: bool = True) -> DataFrame:
    """Latest version per (series, ts, source). With `persist`, files not merged
    before are merged into the stored history, month by month."""
    arriving = T.quotes(spark, root)
    if not persist:
        return Q.upsert_quote_versions(arriving)
    # one stored history per source folder: feeds from different folders never mix
    tag = hashlib.sha256(root.rstrip("/").encode()).hexdigest()[:12]
    return merge_new_files(arriving, f"{store.store_root(spark)}/quote_history-{tag}/by_month-{store.RULES}")


def missing_trading_days(spark: SparkSession, root: str) -> DataFrame:
    return R.missing_trading_days(load_daily(spark, root))


def quarantine_counts(spark: SparkSession, root: str) -> DataFrame:
    return Q.quarantine_counts(T.quotes(spark, root))


def source_overlap(spark: SparkSession, root: str) -> DataFrame:
    return Q.source_overlap(T.quotes(spark, root))


def daily_bars(spark: SparkSession, root: str, persist: bool = True) -> DataFrame:
    """Daily bars of the quotes. With `persist` they are stored, so that all jobs
    that start from daily bars read them while the quotes are unchanged."""
    quotes = T.quotes(spark, root)
    if not persist:
        return Q.daily_bars(quotes)
    return store.reuse(spark, "daily_bars", store.fingerprint(quotes), lambda: Q.daily_bars(quotes))


def clean_daily_history(spark: SparkSession, root: str) -> DataFrame:
    return R.clean_daily_history(load_daily(spark, root))


def dedupe_repeated_values(spark: SparkSession, root: str) -> DataFrame:
    return R.dedupe_repeated_values(load_daily(spark, root))


def series_coverage(spark: SparkSession, root: str) -> DataFrame:
    return R.series_coverage(load_daily(spark, root))


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    return R.column_profile(T.quotes(spark, root))


def head_tail_bars(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    return R.head_tail(load_daily(spark, root), n)


def latest_bars(spark: SparkSession, root: str) -> DataFrame:
    return R.latest_rows(load_daily(spark, root)).select(*Q.DAILY_COLUMNS)


def flatten_panel(spark: SparkSession, root: str) -> DataFrame:
    return flatten_quote_panel(T.read_table(spark, root, "quote_panel"))


def scan_symbol_range(
    spark: SparkSession,
    root: str,
    symbols=MACRO_DEFAULT,
    start: dt.date = dt.date(1999, 1, 1),
    end: dt.date = dt.date(2026, 4, 1),
    table: str = "macro_quotes",
) -> DataFrame:
    return T.scan_symbol_range(T.read_table(spark, root, table), symbols, start, end)
