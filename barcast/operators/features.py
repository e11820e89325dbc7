"""Candle, lag and label features on period bars.

All windows share one specification, partitioned by series and ordered by
period. The inputs are bars (at most one row per series and period), so a
window partition holds one series' months or years, not its raw quotes: the
data volume of a hot series never reaches a window. Lags count rows, not
calendar periods, so a missing month is bridged.

The order of trimming matters and follows each table's definition exactly;
each drop is a filter between windows that reuse the same partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barcast.functions import candles as C

def by_series() -> Window:
    """Rows of one series in period order."""
    return Window.partitionBy("series").orderBy("period")

# The ten inputs of the monthly models, in model order.
MONTHLY_OHLC = (
    "return_pct", "hl_range_pct", "body_ratio", "upper_shadow_pct", "lower_shadow_pct",
    "recovery_rate_pct", "avg_volume", "prev_bull_return_pct", "prev_bear_return_pct",
    "trailing_return_pct",
)
MACRO_CHANGES = (
    "crude_change_pct", "gold_change_pct", "usdlcy_change_pct",
    "prev_crude_change_pct", "prev_gold_change_pct", "prev_usdlcy_change_pct",
)
# The sixteen inputs of the monthly return model with macro data.
MONTHLY_MACRO = MONTHLY_OHLC + MACRO_CHANGES

# The seven structural candle features of the yearly model.
YEARLY_STRUCTURAL = (
    "hl_range_pct", "prev_hl_range_pct", "recovery_rate_pct", "prev_recovery_rate_pct",
    "body_ratio", "upper_shadow_pct", "lower_shadow_pct",
)
# Yearly feature sets compared by the ablation study.
YEARLY_FEATURE_SETS = {
    "m1": ("return_pct", "candle_strength_pct", "return_diff") + YEARLY_STRUCTURAL,
    "m2": ("candle_strength_pct", "return_diff") + YEARLY_STRUCTURAL,
    "m3": ("return_pct", "return_diff") + YEARLY_STRUCTURAL,
    "m4": ("return_pct", "candle_strength_pct") + YEARLY_STRUCTURAL,
    "m5": YEARLY_STRUCTURAL,
}

MONTHLY_FEATURE_COLUMNS = [
    "series", "period", "open", "high", "low", "close", "avg_volume", "return_pct",
    "hl_range_pct", "body_ratio", "upper_shadow_pct", "lower_shadow_pct",
    "recovery_rate_pct", "next_return_pct", "next_direction", "bull_return_pct",
    "bear_return_pct", "prev_bull_return_pct", "prev_bear_return_pct", "trailing_return_pct",
]
YEARLY_FEATURE_COLUMNS = [
    "series", "period", "open", "high", "low", "close", "return_pct", "candle_strength_pct",
    "return_diff", "hl_range_pct", "prev_hl_range_pct", "recovery_rate_pct",
    "prev_recovery_rate_pct", "body_ratio", "upper_shadow_pct", "lower_shadow_pct",
    "next_direction",
]
COMMODITY_COLUMNS = [
    "series", "period", "avg_volume", "return_pct", "hl_range_pct", "body_ratio",
    "upper_shadow_pct", "lower_shadow_pct", "recovery_rate_pct", "next_return_pct",
    "next_direction", "prev_bull_return_pct", "prev_bear_return_pct", "trailing_return_pct",
    "gold_change_pct", "usdlcy_change_pct", "prev_gold_change_pct", "prev_usdlcy_change_pct",
]


def monthly_candles(bars: DataFrame) -> DataFrame:
    """The six monthly candle features; every ratio is taken on the open."""
    return bars.withColumns({
        "return_pct": C.period_return("open", "close"),
        "hl_range_pct": C.hl_range_on_open("open", "high", "low"),
        "body_ratio": C.body_ratio("open", "high", "low", "close"),
        "upper_shadow_pct": C.upper_shadow_on_open("open", "high", "close"),
        "lower_shadow_pct": C.lower_shadow_on_open("open", "low", "close"),
        "recovery_rate_pct": C.recovery_rate("high", "low", "close"),
    })


def trailing_return(df: DataFrame, rows: int = 12) -> DataFrame:
    """Simple change in close over `rows` rows, in percent."""
    return df.withColumn(
        "trailing_return_pct", C.change_pct("close", F.lag("close", rows).over(by_series()))
    )


def next_return_labels(df: DataFrame) -> DataFrame:
    nxt = F.lead("return_pct").over(by_series())
    return df.withColumn("next_return_pct", nxt).withColumn(
        "next_direction", C.up_label("next_return_pct")
    )


def bull_bear(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "bull_return_pct": C.bull_part("return_pct"),
        "bear_return_pct": C.bear_part("return_pct"),
    }).withColumns({
        "prev_bull_return_pct": F.lag("bull_return_pct").over(by_series()),
        "prev_bear_return_pct": F.lag("bear_return_pct").over(by_series()),
    })


def monthly_feature_table(bars: DataFrame) -> DataFrame:
    """Monthly features and next-month labels, trimmed in four passes.

    (1) label from the next row, drop the unlabelled last row; (2) bull/bear
    split and its lag, drop the first remaining row; (3) 12-row trailing
    return, drop rows without one. n bars give n - 14 rows.
    """
    df = next_return_labels(monthly_candles(bars)).where(F.col("next_return_pct").isNotNull())
    df = bull_bear(df).where(F.col("prev_bull_return_pct").isNotNull())
    df = trailing_return(df).where(F.col("trailing_return_pct").isNotNull())
    return df.select(*MONTHLY_FEATURE_COLUMNS)


def _yearly_first_half(bars: DataFrame) -> DataFrame:
    return bars.withColumns({
        "return_pct": C.period_return("open", "close"),
        "candle_strength_pct": C.candle_strength("open", "close"),
        "return_diff": C.return_diff("open", "close"),
        "hl_range_pct": C.hl_range_on_low("high", "low"),
    }).withColumn("prev_hl_range_pct", F.lag("hl_range_pct").over(by_series()))


def _yearly_second_half(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "recovery_rate_pct", C.recovery_rate("high", "low", "close")
    ).withColumns({
        "prev_recovery_rate_pct": F.lag("recovery_rate_pct").over(by_series()),
        "body_ratio": C.body_ratio("open", "high", "low", "close"),
        "upper_shadow_pct": C.upper_shadow_on_high("open", "high", "close"),
        "lower_shadow_pct": C.lower_shadow_on_low("open", "low", "close"),
    })


def _drop_incomplete(df: DataFrame, columns) -> DataFrame:
    return df.dropna(subset=list(columns))


def _next_candle_label(df: DataFrame) -> DataFrame:
    """next_direction = next row's close above its open; the last row, which
    has no next row, keeps a null label."""
    nxt_c = F.lead("close").over(by_series())
    nxt_o = F.lead("open").over(by_series())
    return df.withColumn("next_direction", F.when(nxt_c.isNotNull(), (nxt_c > nxt_o).cast("int")))


YEARLY_INPUTS = [c for c in YEARLY_FEATURE_COLUMNS if c != "next_direction"]


def yearly_candidates(bars: DataFrame) -> DataFrame:
    """Yearly features and labels before the last-row drop, in the app's order:
    both lags over all bars, one null drop, then the label from the next
    remaining row. The last row per series has a null label."""
    df = _yearly_second_half(_yearly_first_half(bars))
    df = _drop_incomplete(df, YEARLY_INPUTS)
    return _next_candle_label(df).select(*YEARLY_FEATURE_COLUMNS)


def yearly_feature_table(bars: DataFrame) -> DataFrame:
    """Labelled yearly (or quarterly) rows: n complete, non-flat bars give n - 2."""
    return yearly_candidates(bars).where(F.col("next_direction").isNotNull())


def yearly_feature_table_notebook(bars: DataFrame) -> DataFrame:
    """The research notebook's order: the range lag, a drop, then the recovery
    lag over the remaining rows, a second drop, then the label. n - 3 rows."""
    first = _yearly_first_half(bars)
    first = _drop_incomplete(
        first,
        ["open", "high", "low", "close", "return_pct", "candle_strength_pct",
         "return_diff", "hl_range_pct", "prev_hl_range_pct"],
    )
    df = _drop_incomplete(_yearly_second_half(first), YEARLY_INPUTS)
    return (
        _next_candle_label(df)
        .where(F.col("next_direction").isNotNull())
        .select(*YEARLY_FEATURE_COLUMNS)
    )


def commodity_candidates(bars: DataFrame) -> DataFrame:
    """Monthly formulas over all bars with no drop in between."""
    df = trailing_return(bull_bear(next_return_labels(monthly_candles(bars))))
    return df


def commodity_feature_table(bars: DataFrame, macro: DataFrame) -> DataFrame:
    """Monthly features joined with gold and currency changes, one drop at the
    end. `macro` is the macro feature table: one row per month, so its size is
    bounded by the calendar span, not by the data volume, and it is broadcast."""
    macro_cols = macro.select(
        "period", "gold_change_pct", "usdlcy_change_pct",
        "prev_gold_change_pct", "prev_usdlcy_change_pct",
    )
    joined = commodity_candidates(bars).join(F.broadcast(macro_cols), "period", "inner")
    return joined.select(*COMMODITY_COLUMNS).dropna()


def monthly_macro_feature_table(features: DataFrame, macro: DataFrame) -> DataFrame:
    """Every series' monthly rows joined with the macro changes of the same
    month; rows without a macro month or with any null go."""
    macro_cols = macro.select("period", *MACRO_CHANGES)
    joined = features.join(F.broadcast(macro_cols), "period", "inner")
    return joined.select(*MONTHLY_FEATURE_COLUMNS, *MACRO_CHANGES).dropna()


def matched_sample(features: DataFrame, macro: DataFrame, exact: bool = False) -> DataFrame:
    """Plain monthly rows from each series' first month with complete macro
    changes on; later months without them are kept unless `exact` is set."""
    rows = features.join(F.broadcast(macro.select("period", *MACRO_CHANGES)), "period", "left")
    complete = F.lit(True)
    for name, kind in rows.dtypes:
        complete &= F.col(name).isNotNull()
        if kind == "double":
            complete &= ~F.isnan(name)
    start = F.min(F.when(complete, F.col("period"))).over(Window.partitionBy("series"))
    return rows.withColumn("_kept", complete if exact else F.col("period") >= start).where("_kept").select(
        "series", "period", "return_pct", "next_return_pct", "next_direction", "trailing_return_pct"
    )


def matched_monthly_rows(features: DataFrame, joined: DataFrame) -> DataFrame:
    """Full monthly feature rows of the matched sample (for model fits)."""
    starts = joined.groupBy("series").agg(F.min("period").alias("_start"))
    return (
        features.join(starts, "series", "inner")
        .where(F.col("period") >= F.col("_start"))
        .drop("_start")
    )
