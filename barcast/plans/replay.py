"""Replay of the mid-month forecast over past months.

Each month of the holdout period is forecast from what was known on a given day
of it, by models that never saw that period, and set beside what happened.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barcast.functions import candles as C
from barcast.operators import bars as B
from barcast.operators import features as FT
from barcast.operators import macro as M
from barcast.plans import forecast as FC
from barcast.plans.modeling import materialise
from barcast.sources import tables as T


def month_to_date_macro(macro_quotes: DataFrame, last_close: DataFrame, macro: DataFrame, day: int) -> DataFrame:
    """The six macro inputs of every month as known on its given day: the latest
    close before that day against the level of the month before (0 without a
    close yet, null without a level), and the change of the month before."""
    now = (
        macro_quotes.select("series", "ts", C.nan_to_null("close").alias("close"))
        .where((F.dayofmonth("ts") < day) & F.col("close").isNotNull())
        .groupBy("series", B.period_start(F.col("ts"), "month").alias("period"))
        .agg(F.max(F.struct("ts", "close"))["close"].alias("_now"))
    )
    base = last_close.select("series", F.add_months("period", 1).alias("period"), F.col("close").alias("_base"))
    change = F.when(F.col("_base").isNotNull(), F.coalesce(C.change_pct(F.col("_now"), F.col("_base")), F.lit(0.0)))
    changes = base.join(now, ["series", "period"], "left").groupBy("period").agg(*[
        F.max(F.when(F.col("series") == symbol, change)).alias(f"{name}_change_pct")
        for symbol, name in M.MACRO_SYMBOLS.items()
    ])
    before = macro.select(F.add_months("period", 1).alias("period"), *[
        F.col(f"{name}_change_pct").alias(f"prev_{name}_change_pct") for name in M.MACRO_SYMBOLS.values()
    ])
    return changes.join(before, "period", "left")


def month_to_date_inputs(daily: DataFrame, monthly: DataFrame, macro_inputs: DataFrame, day: int) -> DataFrame:
    """The nowcast's inputs for every row of the monthly table, all months at once.

    The month's own candle comes from its daily bars before the given day. The
    latest row before a month is the one before it in its series, and the close
    of twelve months earlier is found by month number, so no month is joined
    with more than its own rows.
    """
    rows = Window.partitionBy("series").orderBy("_month")
    known = monthly.withColumn("_month", F.year("period") * 12 + F.month("period")).select(
        "series", "period",
        F.lag("bull_return_pct").over(rows).alias("prev_bull_return_pct"),
        F.lag("bear_return_pct").over(rows).alias("prev_bear_return_pct"),
        F.lag("trailing_return_pct").over(rows).alias("_trailing"),
        F.max("close").over(rows.rangeBetween(-12, -12)).alias("_year_ago"),
    )
    candles = FT.monthly_candles(B.month_to_date_bars(daily, day)).join(known, ["series", "period"])
    trailing = F.when(F.col("_year_ago").isNotNull(), C.change_pct(F.col("close"), F.col("_year_ago")))
    return (
        candles.withColumn("trailing_return_pct", trailing.otherwise(F.col("_trailing")))
        .join(F.broadcast(macro_inputs), "period", "left")  # one row per month
        .select(*FC.NOWCAST_COLUMNS, "days")
    )


def monthly_forecast_replay(spark: SparkSession, root: str, day: int = 19, rounds: int = 100) -> DataFrame:
    """The forecast as it stood on the given day (1 to 28) of every month that
    both holdout models are tested on, beside the month's actual labels."""
    tables = FC.MonthlyTables(spark, root)
    try:
        _, splits, models, _ = FC.fit_monthly_models(tables, rounds)
        (returns, _, return_inputs), (directions, _, direction_inputs) = splits["return"], splits["direction"]
        tested = returns.where("role = 'test'").select("series", "period").join(
            directions.where("role = 'test'").select("series", "period"), ["series", "period"])
        macro_inputs = month_to_date_macro(T.macro_quotes(spark, root), tables.last_close, tables.macro, day)
        rows = (
            month_to_date_inputs(tables.daily, tables.monthly, macro_inputs, day)
            .join(tested, ["series", "period"])
            .dropna(subset=list({*return_inputs, *direction_inputs}))
        )
        scored = models["return_holdout"].transform(rows).withColumnRenamed("prediction", "predicted_return_pct")
        scored = models["direction_holdout"].transform(scored.drop("features"))
        actual = tables.monthly.select("series", "period", "next_return_pct", "next_direction")
        out = materialise(
            scored.withColumn("bullish_pct", vector_to_array("probability")[1] * 100.0)
            .join(actual, ["series", "period"])
            .select(
                "series", "period", "days", "predicted_return_pct", "bullish_pct",
                C.direction_word(F.col("bullish_pct")).alias("direction"),
                F.col("next_return_pct").alias("actual_return_pct"),
                F.when(F.col("next_direction") == 1, "Bullish").otherwise("Bearish").alias("actual_direction"),
            )
        )
        for split, *_ in splits.values():
            split.unpersist()
        return out
    finally:
        tables.release()
