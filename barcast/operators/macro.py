"""Macro symbols on a shared month spine.

The spine runs from the earliest to the latest month over all symbols. It is
generated per symbol with `sequence`, from two dates of one aggregate, so no
cross join is needed. Changes and lags are taken per symbol on the spine
before the pivot to one row per month; the result has one row per month,
bounded by the calendar span rather than by data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barcast.functions.candles import change_pct, nan_to_null

# The three macro symbols and their column names in the feature tables.
MACRO_SYMBOLS = {"CRUDE": "crude", "GOLD": "gold", "USDLCY": "usdlcy"}

def by_symbol() -> Window:
    return Window.partitionBy("series").orderBy("period")


def month_spine_bounds(quotes: DataFrame):
    """(first month, last month) over all rows of `quotes`, or None if empty."""
    row = quotes.agg(
        F.trunc(F.to_date(F.min("ts")), "month").alias("lo"),
        F.trunc(F.to_date(F.max("ts")), "month").alias("hi"),
    ).first()
    if row is None or row["lo"] is None:
        return None
    return row["lo"], row["hi"]


def monthly_last_close(quotes: DataFrame) -> DataFrame:
    """Month-end close per symbol on one spine shared by all symbols.

    The close of the latest-ts row with a non-null close in the month (the
    largest close on a tie); null for a month without one.
    """
    bounds = month_spine_bounds(quotes)
    if bounds is None:
        return quotes.sparkSession.createDataFrame([], "series string, period date, close double")
    lo, hi = bounds
    closes = (
        quotes.select("series", "ts", nan_to_null("close").alias("close"))
        .where(F.col("close").isNotNull())
        .groupBy("series", F.trunc(F.to_date("ts"), "month").alias("period"))
        .agg(F.max(F.struct("ts", "close")).alias("last"))
        .select("series", "period", F.col("last.close").alias("close"))
    )
    spine = (
        quotes.select("series").distinct()
        .select("series", F.explode(F.sequence(F.lit(lo), F.lit(hi), F.expr("interval 1 month")))
                .alias("period"))
    )
    return spine.join(closes, ["series", "period"], "left").select("series", "period", "close")


def _symbol_changes(last_close: DataFrame) -> DataFrame:
    """Per symbol and spine month: level, change of the forward-filled level,
    and the previous month's change."""
    filled = F.last("close", ignorenulls=True).over(
        by_symbol().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    df = last_close.withColumn("_f", filled)
    df = df.withColumn("change", change_pct(F.col("_f"), F.lag("_f").over(by_symbol())))
    return df.withColumn("prev_change", F.lag("change").over(by_symbol()))


def macro_feature_table(last_close: DataFrame) -> DataFrame:
    """One row per spine month with each symbol's level, change and lagged
    change; empty when any of the three symbols has no close at all."""
    wanted = last_close.where(F.col("series").isin(list(MACRO_SYMBOLS)))
    present = (
        wanted.where(F.col("close").isNotNull())
        .agg(F.count_distinct("series").alias("n")).first()["n"]
    )
    changes = _symbol_changes(wanted)
    aggs = []
    for field, fmt in (("close", "{}"), ("change", "{}_change_pct"), ("prev_change", "prev_{}_change_pct")):
        for sym, name in MACRO_SYMBOLS.items():
            aggs.append(F.max(F.when(F.col("series") == sym, F.col(field))).alias(fmt.format(name)))
    out = changes.groupBy("period").agg(*aggs).select(
        "period", "crude", "gold", "usdlcy",
        "crude_change_pct", "gold_change_pct", "usdlcy_change_pct",
        "prev_crude_change_pct", "prev_gold_change_pct", "prev_usdlcy_change_pct",
    )
    if present < len(MACRO_SYMBOLS):
        return out.where(F.lit(False))
    return out


def aligned_macro_closes(last_close: DataFrame) -> DataFrame:
    """Full outer alignment of the symbols' month-end closes: one row per month
    in which at least one symbol has a close."""
    aggs = [
        F.max(F.when(F.col("series") == sym, F.col("close"))).alias(name)
        for sym, name in MACRO_SYMBOLS.items()
    ]
    return (
        last_close.where(F.col("series").isin(list(MACRO_SYMBOLS)) & F.col("close").isNotNull())
        .groupBy("period").agg(*aggs)
        .select("period", "crude", "gold", "usdlcy")
    )
