"""The vendor's wide quote panel: one column per (field, ticker)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Fields of the panel, longest first so 'adj_close_T' is not read as 'close'.
PANEL_FIELDS = ("adj_close", "volume", "close", "open", "high", "low")
LONG_COLUMNS = ["series", "ts", "open", "high", "low", "close", "adj_close", "volume"]


def panel_tickers(columns: list[str]) -> list[str]:
    """Tickers named by the panel's columns, in first-seen order."""
    seen: list[str] = []
    for c in columns:
        for f in PANEL_FIELDS:
            if c.startswith(f + "_") and len(c) > len(f) + 1:
                t = c[len(f) + 1:]
                if t not in seen:
                    seen.append(t)
                break
    return seen


def flatten_quote_panel(panel: DataFrame) -> DataFrame:
    """Long rows keyed by (series, ts), one per ticker and day with at least
    one value. A narrow explode of one struct per ticker: no shuffle."""
    tickers = panel_tickers(panel.columns)
    cols = set(panel.columns)

    def field(f, t, type_):
        name = f"{f}_{t}"
        return (F.col(name) if name in cols else F.lit(None)).cast(type_).alias(f)

    per_ticker = [
        F.struct(
            F.lit(t).alias("series"),
            field("open", t, "double"), field("high", t, "double"),
            field("low", t, "double"), field("close", t, "double"),
            field("adj_close", t, "double"), field("volume", t, "bigint"),
        )
        for t in tickers
    ]
    long = panel.select("ts", F.explode(F.array(*per_ticker)).alias("r")).select("ts", "r.*")
    values = ["open", "high", "low", "close", "adj_close", "volume"]
    return long.where(F.greatest(*[F.col(v).isNotNull() for v in values])).select(*LONG_COLUMNS)
