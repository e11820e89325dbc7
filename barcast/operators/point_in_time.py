"""Monthly bars and features as they were known at each month's end."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barcast.functions import candles as C
from barcast.operators.bars import monthly_bars
from barcast.operators.features import MONTHLY_OHLC, monthly_candles
from barcast.operators.quotes import QUOTE_COLUMNS, accepted_quotes, daily_bars

TRAILING = 12
CANDLES = ["return_pct", "hl_range_pct", "body_ratio", "upper_shadow_pct", "lower_shadow_pct", "recovery_rate_pct", "avg_volume"]


def arrival_period(unit: str) -> Column:
    """First day of the month or quarter (UTC) in which a quote arrived, whatever the session's time zone."""
    days = F.floor(F.unix_micros("received_at") / 86_400_000_000).cast("int")
    return F.trunc(F.date_from_unix_date(days), unit)


def bar_states(quotes: DataFrame) -> DataFrame:
    """Every state that each monthly bar went through as its quotes arrived.

    Returns monthly bars with `known`, the month from whose end on a state
    holds (the bar's own month at the earliest), and `until`, the month from
    whose end on the next one does (null for the last). A bar changes only when
    quotes of its month arrive, so a quote is counted once for each later month
    with such arrivals, not for every month of the history.
    """
    rows = accepted_quotes(quotes).withColumn("of", F.trunc(F.to_date("ts"), "month"))
    rows = rows.withColumn("arrived", F.greatest("of", arrival_period("month")))
    states = rows.select("series", "of", F.col("arrived").alias("known")).distinct()
    later = Window.partitionBy("series", "of").orderBy("known")
    states = states.withColumn("until", F.lead("known").over(later))
    rows = rows.join(states, ["series", "of"]).where("arrived <= known")
    # The bar rules see each state of a month as a series of its own.
    state = F.struct("series", "known", "until")
    bars = monthly_bars(daily_bars(rows.withColumn("series", state).select(*QUOTE_COLUMNS)))
    return bars.select("series.*", *[c for c in bars.columns if c != "series"])


def point_in_time_features(quotes: DataFrame) -> DataFrame:
    """Monthly training rows whose features use only what had arrived by the
    month's end; the label is the next bar's return by all quotes.

    A series' states, a few for each month of its history, meet in one array,
    in which each month looks up the earlier bars that held at its end.
    """
    states = monthly_candles(bar_states(quotes))
    state = F.struct("period", "known", "until", "close", *CANDLES)
    history = states.groupBy("series").agg(F.array_sort(F.collect_list(state)).alias("history"))
    now = history.select("series", "history", F.explode(F.filter("history", lambda s: s.known == s.period)).alias("now"))
    month = F.col("now.period")
    held = lambda s: (s.period < month) & (s.known <= month) & (s.until.isNull() | (s.until > month))
    after = lambda s: s.until.isNull() & (s.period > month)
    rows = now.select("series", "now", F.filter("history", held).alias("earlier"), F.get(F.filter("history", after), F.lit(0)).alias("next"))
    rows = rows.where((F.size("earlier") > TRAILING) & F.col("next").isNotNull())
    back = lambda n: F.get("earlier", F.size("earlier") - n)
    rows = rows.select(
        "series", "now.*", back(1).return_pct.alias("previous"), back(TRAILING).close.alias("base"), F.col("next.return_pct").alias("next_return_pct")
    )
    return rows.withColumns({
        "prev_bull_return_pct": C.bull_part("previous"),
        "prev_bear_return_pct": C.bear_part("previous"),
        "trailing_return_pct": (F.col("close") / F.col("base") - 1) * 100,
        "next_direction": C.up_label("next_return_pct"),
    }).select("series", "period", *MONTHLY_OHLC, "next_return_pct", "next_direction")
