"""DuckDB SQL stating the quote, daily and period bar rules, used by the tests
as an independent second implementation. Views are named after the tables."""

# Accepted quote rows: the bar rules of `quarantine_reason`, NaN as null.
ACCEPTED_QUOTES_SQL = """
SELECT * FROM (
  SELECT q.*,
    CASE
      WHEN c IS NULL THEN 'no_close'
      WHEN o <= 0 OR h <= 0 OR l <= 0 OR c <= 0 THEN 'non_positive'
      WHEN h IS NOT NULL AND l IS NOT NULL AND h < l THEN 'high_below_low'
      WHEN h IS NOT NULL AND l IS NOT NULL
           AND (o > h OR o < l OR c > h OR c < l) THEN 'outside_range'
    END AS reason
  FROM (
    SELECT *,
      CASE WHEN isnan(open) THEN NULL ELSE open END AS o,
      CASE WHEN isnan(high) THEN NULL ELSE high END AS h,
      CASE WHEN isnan(low) THEN NULL ELSE low END AS l,
      CASE WHEN isnan(close) THEN NULL ELSE close END AS c
    FROM quotes) q
) WHERE reason IS NULL
"""

# Latest version per (series, ts, source).
QUOTE_VERSIONS_SQL = f"""
SELECT series, ts, open, high, low, close, volume, adj_close, source, received_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY series, ts, source
    ORDER BY received_at DESC, close DESC, volume DESC NULLS LAST,
             {", ".join(f"CASE WHEN {c} IS NULL THEN 0 WHEN isnan({c}) THEN 1 ELSE 2 END DESC, {c} DESC"
                        for c in ("adj_close", "open", "high", "low"))}) AS rn
  FROM ({ACCEPTED_QUOTES_SQL})
) WHERE rn = 1
"""

# One bar per (series, day): roll-up per source, then source preference.
DAILY_BARS_SQL = f"""
WITH v AS (
  SELECT series, CAST(ts AS DATE) AS day, ts, source, volume,
    CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
    CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
    CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
    close,
    CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS adj_close
  FROM ({QUOTE_VERSIONS_SQL})
), per_source AS (
  SELECT series, day, source,
    arg_min(open, ts) FILTER (WHERE open IS NOT NULL) AS open,
    max(high) AS high, min(low) AS low,
    arg_max(close, ts) FILTER (WHERE close IS NOT NULL) AS close,
    sum(volume) AS volume,
    arg_max(adj_close, ts) FILTER (WHERE adj_close IS NOT NULL) AS adj_close
  FROM v GROUP BY series, day, source
)
SELECT series, CAST(day AS TIMESTAMP) AS ts, open, high, low, close,
       CAST(volume AS BIGINT) AS volume, adj_close, source
FROM (
  SELECT *, row_number() OVER (PARTITION BY series, day ORDER BY
    CASE source WHEN 'exchange_eod' THEN 0 WHEN 'vendor_eod' THEN 1
                WHEN 'index_snap' THEN 2 ELSE 3 END, source) AS rn
  FROM per_source
) WHERE rn = 1
"""


def period_bars_sql(unit: str, drop_incomplete: bool) -> str:
    """Daily bars rolled up to `unit` ('month', 'quarter' or 'year')."""
    where = (
        "WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL "
        "AND close IS NOT NULL AND avg_volume IS NOT NULL"
        if drop_incomplete else ""
    )
    return f"""
SELECT * FROM (
  SELECT series, CAST(date_trunc('{unit}', ts) AS DATE) AS period,
    arg_min(open, ts) FILTER (WHERE open IS NOT NULL) AS open,
    max(high) AS high, min(low) AS low,
    arg_max(close, ts) FILTER (WHERE close IS NOT NULL) AS close,
    avg(volume) AS avg_volume
  FROM ({DAILY_BARS_SQL}) GROUP BY 1, 2
) {where}
"""


MONTHLY_BARS_SQL = period_bars_sql("month", True)
YEARLY_BARS_SQL = period_bars_sql("year", False)
QUARTERLY_BARS_SQL = period_bars_sql("quarter", False)
