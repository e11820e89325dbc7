"""Inspection and report operators over daily bars and feature tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from barcast.functions import candles as C
from barcast.functions.formats import signed_pct_text

MONTH_NAMES = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")


def series_coverage(daily: DataFrame) -> DataFrame:
    """First and last day, bar count, month count and source count per series."""
    return daily.groupBy("series").agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("days"),
        F.count_distinct(F.trunc(F.to_date("ts"), "month")).alias("months"),
        F.count_distinct("source").alias("sources"),
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Row count, type and null and NaN counts of every column, in one pass."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in df.schema.fields:
        aggs.append(F.count_if(F.col(f.name).isNull()).alias(f"n_{f.name}"))
        if isinstance(f.dataType, (DoubleType, FloatType)):
            aggs.append(F.count_if(F.isnan(f.name)).alias(f"x_{f.name}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"x_{f.name}"))
    wide = df.agg(*aggs)
    stack = F.explode(F.array(*[
        F.struct(
            F.lit(f.name).alias("column"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col("_rows").alias("rows"),
            F.col(f"n_{f.name}").alias("nulls"),
            F.col(f"x_{f.name}").alias("nans"),
        )
        for f in df.schema.fields
    ])).alias("c")
    return wide.select(stack).select("c.*")


def head_tail(daily: DataFrame, n: int = 5) -> DataFrame:
    """The n earliest ('head') and n latest ('tail') bars of each series; a bar
    in both is reported once, as 'head'."""
    series = Window.partitionBy("series")
    ranked = daily.withColumn("_rank", F.row_number().over(series.orderBy("ts"))).withColumn(
        "_bars", F.count(F.lit(1)).over(series)
    )
    head = F.col("_rank") <= n
    return (
        ranked.where(head | (F.col("_rank") > F.col("_bars") - n))
        .withColumn("end", F.when(head, F.lit("head")).otherwise(F.lit("tail")))
        .drop("_rank", "_bars")
    )


def latest_rows(df: DataFrame, order: str = "ts") -> DataFrame:
    """Each series' row with the greatest `order` value, columns unchanged.
    A grouped `max_by`, so it needs one partial-aggregated shuffle and no sort."""
    cols = df.columns
    return df.groupBy("series").agg(
        F.max_by(F.struct(*cols), F.col(order)).alias("r")
    ).select("r.*")


def distorted_periods(yearly: DataFrame, threshold: float = 10.0) -> DataFrame:
    gap = F.abs("candle_strength_pct") - F.abs("return_pct")
    return yearly.select(
        "series", "period", "return_pct", "candle_strength_pct", gap.alias("gap")
    ).where(F.col("gap") > F.lit(float(threshold)))


def volume_change(yearly_bars: DataFrame) -> DataFrame:
    """Year-on-year change of mean volume; zero volume counts as missing."""
    w = Window.partitionBy("series").orderBy("period")
    v = F.nullif(F.col("avg_volume"), F.lit(0.0))
    df = yearly_bars.select("series", "period", v.alias("avg_volume"))
    return df.withColumn(
        "volume_change_pct", C.change_pct(F.col("avg_volume"), F.lag("avg_volume").over(w))
    )


def return_pivot(features: DataFrame) -> DataFrame:
    """Year by month matrix of mean return per series; all twelve months are
    always present because the pivot values are given explicitly."""
    return (
        features.withColumn("year", F.year("period"))
        .withColumn("m", F.month("period"))
        .groupBy("series", "year")
        .pivot("m", list(range(1, 13)))
        .agg(F.avg("return_pct"))
        .select("series", "year", *[F.col(str(i + 1)).alias(MONTH_NAMES[i]) for i in range(12)])
    )


def return_histogram(values: DataFrame, col: str = "return_pct", bins: int = 20) -> DataFrame:
    """Equal-width histogram per series, empty bins included.

    A window gives each series' bounds beside its values; one aggregate then
    counts all bins of a series, so the values are read and shuffled once.
    """
    w = Window.partitionBy("series")
    v = values.select("series", F.col(col).alias("v")).where(F.col("v").isNotNull())
    v = v.withColumns({"lo": F.min("v").over(w), "hi": F.max("v").over(w)})
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    guess = F.coalesce(F.floor(F.try_divide(F.col("v") - F.col("lo"), width)).cast("int") + 1, F.lit(1))
    # The division can round across an edge; the edges themselves decide:
    # bin b holds lo + (b-1)w <= v < lo + bw. A flat series is all in bin 1.
    b = (
        F.when(F.col("hi") == F.col("lo"), F.lit(1))
        .when(F.col("v") >= F.col("lo") + guess * width, guess + 1)
        .when(F.col("v") < F.col("lo") + (guess - 1) * width, guess - 1)
        .otherwise(guess)
    )
    binned = v.withColumn("bin", F.greatest(F.least(b, F.lit(bins)), F.lit(1)))
    counts = binned.groupBy("series").agg(
        F.first("lo").alias("lo"), F.first("hi").alias("hi"),
        F.array(*[F.count_if(F.col("bin") == i) for i in range(1, bins + 1)]).alias("counts"),
    )
    return (
        counts.select("series", "lo", "hi", F.posexplode("counts").alias("bin", "count"))
        .withColumn("bin", F.col("bin") + 1)
        .select(
            "series", "bin",
            (F.col("lo") + (F.col("bin") - 1) * width).alias("lower"),
            F.when(F.col("bin") == bins, F.col("hi"))
            .otherwise(F.col("lo") + F.col("bin") * width).alias("upper"),
            "count",
        )
    )


def approx_quantiles(values: DataFrame, col: str = "return_pct",
                     probs=(0.05, 0.25, 0.5, 0.75, 0.95), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles per series and over all series ('*').

    `percentile_approx` keeps a bounded sketch per group (relative rank error
    1/accuracy), merged map-side, so it is cheap at any size and a hot series
    never gathers its values in one place.
    """
    v = values.select("series", F.col(col).alias("v")).where(F.col("v").isNotNull())
    names = [f"q{int(round(p * 100)):02d}" for p in probs]
    pa = F.percentile_approx("v", list(probs), accuracy)

    def shape(df):
        return df.select("series", "rows", *[F.col("q")[i].alias(n) for i, n in enumerate(names)])

    per = v.groupBy("series").agg(F.count(F.lit(1)).alias("rows"), pa.alias("q"))
    overall = v.agg(F.count(F.lit(1)).alias("rows"), pa.alias("q")).select(
        F.lit("*").alias("series"), "rows", "q"
    )
    return shape(per).unionByName(shape(overall))


def yearly_history_report(yearly: DataFrame) -> DataFrame:
    return yearly.select(
        "series",
        F.year("period").alias("year"),
        "open", "close", "return_pct", "hl_range_pct", "recovery_rate_pct", "body_ratio",
        C.sign_class("return_pct").alias("return_class"),
        C.direction_label("next_direction").alias("next_label"),
        signed_pct_text(F.col("return_pct")).alias("return_text"),
    )


def missing_periods(bars: DataFrame, unit: str = "month") -> DataFrame:
    """Periods inside each series' span with no bar: the steps between each
    bar and the next one."""
    step = F.expr(f"interval 1 {unit}")
    after = F.lead("period").over(Window.partitionBy("series").orderBy("period"))
    gaps = bars.select("series", (F.col("period") + step).alias("lo"), (after - step).alias("hi"))
    return gaps.where(F.col("lo") <= F.col("hi")).select(
        "series", F.explode(F.sequence("lo", "hi", step)).alias("period")
    )


def missing_trading_days(daily: DataFrame) -> DataFrame:
    """Days between two bars of a series on which only other series traded, with
    the number of those: gaps in the feed, as no series trades on a holiday.

    The trading days are one row per calendar day, so they are broadcast.
    """
    bars = daily.select("series", "ts").where(F.col("ts").isNotNull())
    traded = bars.groupBy("ts").agg(F.count(F.lit(1)).alias("traded_series"))
    gaps = missing_periods(bars.select("series", F.to_date("ts").alias("period")), "day")
    return gaps.select("series", F.col("period").cast("timestamp_ntz").alias("ts")).join(
        F.broadcast(traded), "ts"
    ).select("series", "ts", "traded_series")


def dedupe_repeated_values(daily: DataFrame) -> DataFrame:
    """Keep only the earliest bar of each group of equal values in a series,
    whatever the dates; nulls match nulls. One aggregate keyed by the values."""
    keys = ["series", "open", "high", "low", "close", "volume", "adj_close"]
    return (
        daily.groupBy(*keys)
        .agg(F.min_by(F.struct("ts", "source"), F.col("ts")).alias("k"))
        .select("series", F.col("k.ts").alias("ts"), "open", "high", "low", "close",
                "volume", "adj_close", F.col("k.source").alias("source"))
    )


def clean_daily_history(daily: DataFrame) -> DataFrame:
    """Prices scaled by adj_close / close (1 when either is missing or close
    is 0), then rows with any missing field dropped."""
    factor = F.when(
        F.col("adj_close").isNotNull() & ~F.isnan("adj_close") & (F.col("close") != 0),
        F.col("adj_close") / F.col("close"),
    ).otherwise(F.lit(1.0))
    df = daily.withColumn("_f", factor)
    return df.select(
        "series", "ts",
        *[(F.col(c) * F.col("_f")).alias(c) for c in ("open", "high", "low", "close")],
        "volume",
    ).dropna()
