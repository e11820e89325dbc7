"""Text formats for reports: period spans and signed percentages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EN_DASH = "–"


def month_year(d: Column) -> Column:
    """'Jan 2004' from a date (English month abbreviations)."""
    return F.date_format(d, "MMM yyyy")


def month_span(first: Column, last: Column) -> Column:
    """'Jan 2004–Dec 2021'."""
    return F.concat(month_year(first), F.lit(EN_DASH), month_year(last))


def year_span(first: Column, last: Column) -> Column:
    """'2001–2020'."""
    return F.concat(F.year(first).cast("string"), F.lit(EN_DASH), F.year(last).cast("string"))


def signed_pct_text(x: Column) -> Column:
    """One decimal with a '+' when positive: '+12.3%', '-0.4%', '0.0%'.

    Rounding is half-to-even on the exact binary value of the double, so
    0.25 prints as '0.2' and 0.35 (stored just below 0.35) as '0.3'.
    """
    x = F.nanvl(x.cast("double"), F.lit(None).cast("double"))
    sign = F.when(x > 0, F.lit("+")).otherwise(F.lit(""))
    return F.concat(sign, F.regexp_replace(F.format_number(x, 1), ",", ""), F.lit("%"))
