"""Readers for the landed tables.

Each table is one Parquet dataset under a root folder. Reads are lazy and
declare only the table; Catalyst prunes columns and pushes filters into the
scan, so a query over two columns reads two columns.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLES = ("quotes", "csv_files", "csv_lines", "macro_quotes", "quote_panel", "yearly_training_set")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def quotes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "quotes")


def macro_quotes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "macro_quotes")


def scan_symbol_range(
    df: DataFrame,
    symbols: Iterable[str],
    start: dt.date,
    end: dt.date,
) -> DataFrame:
    """Rows whose series is in `symbols` (exact, case-sensitive) and whose ts
    lies in [start, end). Both predicates are literals on raw columns, so they
    reach the Parquet reader as pushed filters and row groups are skipped."""
    lo = F.lit(start.isoformat() + " 00:00:00").cast("timestamp_ntz")
    hi = F.lit(end.isoformat() + " 00:00:00").cast("timestamp_ntz")
    return df.where(
        F.col("series").isin(list(symbols)) & (F.col("ts") >= lo) & (F.col("ts") < hi)
    )
