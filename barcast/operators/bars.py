"""Period bars: daily bars rolled up to months, quarters or years.

An aggregation on (series, period) with a partial (map-side) step, so only one
row per series, period and map task crosses the shuffle. First and last
values skip missing ones column by column: `min_by(v, ts)` restricted to
rows where v is present, never `first` after a shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BAR_COLUMNS = ["series", "period", "open", "high", "low", "close", "avg_volume"]


def first_valid(value: str, order: str = "ts") -> Column:
    v = F.col(value)
    return F.min_by(v, F.when(v.isNotNull(), F.col(order)))


def last_valid(value: str, order: str = "ts") -> Column:
    v = F.col(value)
    return F.max_by(v, F.when(v.isNotNull(), F.col(order)))


def ntz_midnight(d: dt.date) -> Column:
    """Midnight of `d` as a zone-free timestamp literal (foldable, so filters
    on raw `ts` still reach the Parquet scan)."""
    return F.lit(d.isoformat() + " 00:00:00").cast("timestamp_ntz")


def period_start(ts: Column, unit: str) -> Column:
    """First day of the month, quarter or year holding `ts`, as a date."""
    return F.trunc(F.to_date(ts), unit)


def bar_aggregates() -> list[Column]:
    return [
        first_valid("open").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        last_valid("close").alias("close"),
        F.avg("volume").alias("avg_volume"),
    ]


def period_bars(daily: DataFrame, unit: str) -> DataFrame:
    """One bar per (series, period) present; nothing is dropped."""
    return (
        daily.withColumn("period", period_start(F.col("ts"), unit))
        .groupBy("series", "period")
        .agg(*bar_aggregates())
        .select(*BAR_COLUMNS)
    )


def monthly_bars(daily: DataFrame) -> DataFrame:
    """Complete monthly bars: a month with any missing field is dropped; an
    unfinished last month is kept like any other."""
    return period_bars(daily, "month").dropna(
        subset=["open", "high", "low", "close", "avg_volume"]
    )


def yearly_bars(daily: DataFrame) -> DataFrame:
    """Calendar-year bars; missing values are ignored and no row is dropped."""
    return period_bars(daily, "year")


def quarterly_bars(daily: DataFrame) -> DataFrame:
    return period_bars(daily, "quarter")


def partial_month_bars(daily: DataFrame, as_of: dt.date) -> DataFrame:
    """Month-to-date bar per series: daily bars from the first day of as_of's
    month up to, not including, as_of. Rows with missing values are kept."""
    start = as_of.replace(day=1)
    window = daily.where((F.col("ts") >= ntz_midnight(start)) & (F.col("ts") < ntz_midnight(as_of)))
    return (
        window.groupBy("series")
        .agg(*bar_aggregates(), F.count(F.lit(1)).cast("int").alias("days"))
        .select(
            "series", F.lit(start).alias("period"),
            "open", "high", "low", "close", "avg_volume", "days",
        )
    )


def month_to_date_bars(daily: DataFrame, day: int) -> DataFrame:
    """The bar of every month as it stood on the given day of it: daily bars
    before that day. Rows with missing values are kept."""
    return (
        daily.where(F.dayofmonth("ts") < day)
        .groupBy("series", period_start(F.col("ts"), "month").alias("period"))
        .agg(*bar_aggregates(), F.count(F.lit(1)).cast("int").alias("days"))
    )


def bar_revisions(first: DataFrame, final: DataFrame) -> DataFrame:
    """Monthly bars of two states of the daily bars side by side, with a status:
    'added' or 'removed' when only the final or the first state has the bar,
    'revised' when a price or the mean volume differs, else 'unchanged'."""
    values = ["open", "high", "low", "close", "avg_volume"]

    def side(daily):
        bars = daily.groupBy("series", period_start(F.col("ts"), "month").alias("period")).agg(
            *bar_aggregates(), F.count(F.lit(1)).alias("days")
        ).dropna(subset=values)
        change = (F.col("close") - F.col("open")) / F.col("open") * 100
        return bars.select("series", "period", F.struct("days", *values, change.alias("return_pct")).alias("bar"))

    a, b = side(first).withColumnRenamed("bar", "a"), side(final).withColumnRenamed("bar", "b")
    same = F.struct(*[f"a.{c}" for c in values]) == F.struct(*[f"b.{c}" for c in values])
    status = (
        F.when(F.col("a").isNull(), "added").when(F.col("b").isNull(), "removed")
        .when(same, "unchanged").otherwise("revised")
    )
    return a.join(b, ["series", "period"], "full").select(
        "series", "period",
        *[F.col(f"{s}.{c}").alias(f"{name}_{c}") for c in ("days", "close", "return_pct") for s, name in (("a", "first"), ("b", "final"))],
        status.alias("status"),
    )
