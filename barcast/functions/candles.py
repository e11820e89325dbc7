"""Column expressions for candlestick features.

Every function takes and returns `Column`s, so the arithmetic stays inside
whole-stage code generation. Divisions use `try_divide`: a zero divisor gives
null instead of an error or an infinity.

Yearly and monthly features share names but not denominators: the yearly
range and lower shadow divide by the low and the yearly upper shadow by the
high, while the monthly ones all divide by the open.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes null; other values, null included, pass through."""
    c = col(c)
    return F.when(~F.isnan(c), c)


def pct_of(num: Column, den: Column) -> Column:
    """num / den * 100, null when den is 0 or null."""
    return F.try_divide(num, den) * F.lit(100.0)


def period_return(o, c) -> Column:
    """Open-to-close return in percent: (C - O) / O * 100."""
    o, c = col(o), col(c)
    return pct_of(c - o, o)


def candle_strength(o, c) -> Column:
    """(C - O) / C * 100: the same move measured on the close."""
    o, c = col(o), col(c)
    return pct_of(c - o, c)


def return_diff(o, c) -> Column:
    return period_return(o, c) - candle_strength(o, c)


def hl_range_on_low(h, l) -> Column:
    """Yearly range: (H - L) / L * 100."""
    h, l = col(h), col(l)
    return pct_of(h - l, l)


def hl_range_on_open(o, h, l) -> Column:
    """Monthly range: (H - L) / O * 100."""
    o, h, l = col(o), col(h), col(l)
    return pct_of(h - l, o)


def recovery_rate(h, l, c) -> Column:
    """Where the close sits in the bar's range: (C - L) / (H - L) * 100."""
    h, l, c = col(h), col(l), col(c)
    return pct_of(c - l, h - l)


def body_ratio(o, h, l, c) -> Column:
    """|C - O| / (H - L), a ratio rather than a percentage."""
    o, h, l, c = col(o), col(h), col(l), col(c)
    return F.try_divide(F.abs(c - o), h - l)


def upper_shadow_on_high(o, h, c) -> Column:
    o, h, c = col(o), col(h), col(c)
    return pct_of(h - F.greatest(o, c), h)


def upper_shadow_on_open(o, h, c) -> Column:
    o, h, c = col(o), col(h), col(c)
    return pct_of(h - F.greatest(o, c), o)


def lower_shadow_on_low(o, l, c) -> Column:
    o, l, c = col(o), col(l), col(c)
    return pct_of(F.least(o, c) - l, l)


def lower_shadow_on_open(o, l, c) -> Column:
    o, l, c = col(o), col(l), col(c)
    return pct_of(F.least(o, c) - l, o)


def bull_part(r) -> Column:
    """max(r, 0), keeping a missing return missing."""
    r = col(r)
    return F.when(r.isNotNull(), F.greatest(r, F.lit(0.0)))


def bear_part(r) -> Column:
    """min(r, 0), keeping a missing return missing."""
    r = col(r)
    return F.when(r.isNotNull(), F.least(r, F.lit(0.0)))


def change_pct(now, base) -> Column:
    """(now / base - 1) * 100, null when base is 0 or null."""
    now, base = col(now), col(base)
    return (F.try_divide(now, base) - F.lit(1.0)) * F.lit(100.0)


def up_label(x) -> Column:
    """1 when x is above 0, 0 otherwise; null stays null."""
    x = col(x)
    return F.when(x.isNotNull(), (x > 0).cast("int"))


def sign_class(r) -> Column:
    """'Bull' for a positive return, else 'Bear'."""
    return F.when(col(r) > 0, F.lit("Bull")).otherwise(F.lit("Bear"))


def direction_label(y) -> Column:
    """Dashboard wording of a direction label."""
    y = col(y)
    return F.when(y == 1, F.lit("Bullish ↑")).when(y == 0, F.lit("Bearish ↓"))


def direction_word(bullish_pct) -> Column:
    return F.when(col(bullish_pct) > 50, F.lit("Bullish")).otherwise(F.lit("Bearish"))
