"""DuckDB SQL stating the feature-table rules, used by the tests as a second,
independent implementation. Views are named after the landed tables."""

from barcast.operators.quotes_sql import MONTHLY_BARS_SQL, QUARTERLY_BARS_SQL, YEARLY_BARS_SQL

_W = "WINDOW w AS (PARTITION BY series ORDER BY period)"

# Monthly candle features, then the three trimming passes.
MONTHLY_FEATURE_TABLE_SQL = f"""
WITH c AS (
  SELECT *,
    (close - open) / NULLIF(open, 0) * 100 AS return_pct,
    (high - low) / NULLIF(open, 0) * 100 AS hl_range_pct,
    abs(close - open) / NULLIF(high - low, 0) AS body_ratio,
    (high - greatest(open, close)) / NULLIF(open, 0) * 100 AS upper_shadow_pct,
    (least(open, close) - low) / NULLIF(open, 0) * 100 AS lower_shadow_pct,
    (close - low) / NULLIF(high - low, 0) * 100 AS recovery_rate_pct
  FROM ({MONTHLY_BARS_SQL})
), p1 AS (
  SELECT *, lead(return_pct) OVER w AS next_return_pct FROM c {_W}
), p2 AS (
  SELECT *, CAST(CASE WHEN next_return_pct > 0 THEN 1 ELSE 0 END AS INTEGER) AS next_direction,
    CASE WHEN return_pct IS NULL THEN NULL ELSE greatest(return_pct, 0.0) END AS bull_return_pct,
    CASE WHEN return_pct IS NULL THEN NULL ELSE least(return_pct, 0.0) END AS bear_return_pct
  FROM p1 WHERE next_return_pct IS NOT NULL
), p3 AS (
  SELECT *, lag(bull_return_pct) OVER w AS prev_bull_return_pct,
    lag(bear_return_pct) OVER w AS prev_bear_return_pct
  FROM p2 {_W}
), p4 AS (
  SELECT *, (close / NULLIF(lag(close, 12) OVER w, 0) - 1) * 100 AS trailing_return_pct
  FROM p3 WHERE prev_bull_return_pct IS NOT NULL {_W}
)
SELECT series, period, open, high, low, close, avg_volume, return_pct, hl_range_pct, body_ratio,
  upper_shadow_pct, lower_shadow_pct, recovery_rate_pct, next_return_pct, next_direction,
  bull_return_pct, bear_return_pct, prev_bull_return_pct, prev_bear_return_pct, trailing_return_pct
FROM p4 WHERE trailing_return_pct IS NOT NULL
"""

_YEARLY_OUT = """series, period, open, high, low, close, return_pct, candle_strength_pct, return_diff,
  hl_range_pct, prev_hl_range_pct, recovery_rate_pct, prev_recovery_rate_pct, body_ratio,
  upper_shadow_pct, lower_shadow_pct"""

_YEARLY_COMPLETE = """open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
  AND return_pct IS NOT NULL AND candle_strength_pct IS NOT NULL AND return_diff IS NOT NULL
  AND hl_range_pct IS NOT NULL AND prev_hl_range_pct IS NOT NULL AND recovery_rate_pct IS NOT NULL
  AND prev_recovery_rate_pct IS NOT NULL AND body_ratio IS NOT NULL AND upper_shadow_pct IS NOT NULL
  AND lower_shadow_pct IS NOT NULL"""

_FIRST_HALF = """
    (close - open) / NULLIF(open, 0) * 100 AS return_pct,
    (close - open) / NULLIF(close, 0) * 100 AS candle_strength_pct,
    (close - open) / NULLIF(open, 0) * 100 - (close - open) / NULLIF(close, 0) * 100 AS return_diff,
    (high - low) / NULLIF(low, 0) * 100 AS hl_range_pct"""

_SECOND_HALF = """
    (close - low) / NULLIF(high - low, 0) * 100 AS recovery_rate_pct,
    abs(close - open) / NULLIF(high - low, 0) AS body_ratio,
    (high - greatest(open, close)) / NULLIF(high, 0) * 100 AS upper_shadow_pct,
    (least(open, close) - low) / NULLIF(low, 0) * 100 AS lower_shadow_pct"""

_LABEL = f"""
, lab AS (
  SELECT *, lead(close) OVER w AS _nc, lead(open) OVER w AS _no FROM kept {_W}
)
SELECT {_YEARLY_OUT}, CAST(CASE WHEN _nc > _no THEN 1 ELSE 0 END AS INTEGER) AS next_direction
FROM lab WHERE _nc IS NOT NULL
"""


def yearly_feature_table_sql(bars_sql: str) -> str:
    """Both lags over all bars, one null drop, then the next-candle label."""
    return f"""
WITH f AS (
  SELECT series, period, open, high, low, close, {_FIRST_HALF}, {_SECOND_HALF}
  FROM ({bars_sql})
), l AS (
  SELECT *, lag(hl_range_pct) OVER w AS prev_hl_range_pct,
    lag(recovery_rate_pct) OVER w AS prev_recovery_rate_pct
  FROM f {_W}
), kept AS (
  SELECT * FROM l WHERE {_YEARLY_COMPLETE}
) {_LABEL}
"""


YEARLY_FEATURE_TABLE_SQL = yearly_feature_table_sql(YEARLY_BARS_SQL)
QUARTERLY_FEATURE_TABLE_SQL = yearly_feature_table_sql(QUARTERLY_BARS_SQL)

YEARLY_FEATURE_TABLE_NOTEBOOK_SQL = f"""
WITH f AS (
  SELECT series, period, open, high, low, close, {_FIRST_HALF}
  FROM ({YEARLY_BARS_SQL})
), l1 AS (
  SELECT *, lag(hl_range_pct) OVER w AS prev_hl_range_pct FROM f {_W}
), k1 AS (
  SELECT * FROM l1 WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL
    AND close IS NOT NULL AND return_pct IS NOT NULL AND candle_strength_pct IS NOT NULL
    AND return_diff IS NOT NULL AND hl_range_pct IS NOT NULL AND prev_hl_range_pct IS NOT NULL
), s AS (
  SELECT *, {_SECOND_HALF} FROM k1
), l2 AS (
  SELECT *, lag(recovery_rate_pct) OVER w AS prev_recovery_rate_pct FROM s {_W}
), kept AS (
  SELECT * FROM l2 WHERE {_YEARLY_COMPLETE}
) {_LABEL}
"""

# Month-end close per symbol on one spine shared by all symbols.
MONTHLY_LAST_CLOSE_SQL = """
WITH q AS (
  SELECT series, ts, CASE WHEN isnan(close) THEN NULL ELSE close END AS close FROM macro_quotes
), bounds AS (
  SELECT date_trunc('month', min(ts)) AS lo, date_trunc('month', max(ts)) AS hi FROM q
), spine AS (
  SELECT s.series, CAST(g.period AS DATE) AS period
  FROM (SELECT DISTINCT series FROM q) s, bounds,
       generate_series(bounds.lo, bounds.hi, INTERVAL 1 MONTH) AS g(period)
), closes AS (
  SELECT series, period, close FROM (
    SELECT series, CAST(date_trunc('month', ts) AS DATE) AS period, close,
      row_number() OVER (PARTITION BY series, date_trunc('month', ts) ORDER BY ts DESC, close DESC) AS rn
    FROM q WHERE close IS NOT NULL
  ) WHERE rn = 1
)
SELECT spine.series, spine.period, closes.close
FROM spine LEFT JOIN closes ON spine.series = closes.series AND spine.period = closes.period
"""

_MACRO_LONG = f"""
WITH lc AS ({MONTHLY_LAST_CLOSE_SQL}),
wanted AS (SELECT * FROM lc WHERE series IN ('CRUDE', 'GOLD', 'USDLCY')),
filled AS (
  SELECT *, last_value(close IGNORE NULLS) OVER (
      PARTITION BY series ORDER BY period ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS f
  FROM wanted
), ch AS (
  SELECT *, (f / NULLIF(lag(f) OVER w, 0) - 1) * 100 AS change FROM filled {_W}
), pr AS (
  SELECT *, lag(change) OVER w AS prev_change FROM ch {_W}
)
"""

MACRO_FEATURE_TABLE_SQL = _MACRO_LONG + """
SELECT period,
  max(CASE WHEN series = 'CRUDE' THEN close END) AS crude,
  max(CASE WHEN series = 'GOLD' THEN close END) AS gold,
  max(CASE WHEN series = 'USDLCY' THEN close END) AS usdlcy,
  max(CASE WHEN series = 'CRUDE' THEN change END) AS crude_change_pct,
  max(CASE WHEN series = 'GOLD' THEN change END) AS gold_change_pct,
  max(CASE WHEN series = 'USDLCY' THEN change END) AS usdlcy_change_pct,
  max(CASE WHEN series = 'CRUDE' THEN prev_change END) AS prev_crude_change_pct,
  max(CASE WHEN series = 'GOLD' THEN prev_change END) AS prev_gold_change_pct,
  max(CASE WHEN series = 'USDLCY' THEN prev_change END) AS prev_usdlcy_change_pct
FROM pr
WHERE (SELECT count(DISTINCT series) FROM wanted WHERE close IS NOT NULL) = 3
GROUP BY period
"""

ALIGNED_MACRO_CLOSES_SQL = f"""
SELECT period,
  max(CASE WHEN series = 'CRUDE' THEN close END) AS crude,
  max(CASE WHEN series = 'GOLD' THEN close END) AS gold,
  max(CASE WHEN series = 'USDLCY' THEN close END) AS usdlcy
FROM ({MONTHLY_LAST_CLOSE_SQL})
WHERE series IN ('CRUDE', 'GOLD', 'USDLCY') AND close IS NOT NULL
GROUP BY period
"""

_MACRO_CHANGE_COLUMNS = """crude_change_pct, gold_change_pct, usdlcy_change_pct,
  prev_crude_change_pct, prev_gold_change_pct, prev_usdlcy_change_pct"""

MONTHLY_MACRO_FEATURE_TABLE_SQL = f"""
SELECT * FROM (
  SELECT m.*, {", ".join("x." + c.strip() for c in _MACRO_CHANGE_COLUMNS.split(","))}
  FROM ({MONTHLY_FEATURE_TABLE_SQL}) m JOIN ({MACRO_FEATURE_TABLE_SQL}) x ON m.period = x.period
) t
WHERE COLUMNS(*) IS NOT NULL
"""

COMMODITY_FEATURE_TABLE_SQL = f"""
WITH c AS (
  SELECT *,
    (close - open) / NULLIF(open, 0) * 100 AS return_pct,
    (high - low) / NULLIF(open, 0) * 100 AS hl_range_pct,
    abs(close - open) / NULLIF(high - low, 0) AS body_ratio,
    (high - greatest(open, close)) / NULLIF(open, 0) * 100 AS upper_shadow_pct,
    (least(open, close) - low) / NULLIF(open, 0) * 100 AS lower_shadow_pct,
    (close - low) / NULLIF(high - low, 0) * 100 AS recovery_rate_pct
  FROM ({MONTHLY_BARS_SQL})
), l AS (
  SELECT *, lead(return_pct) OVER w AS next_return_pct,
    CASE WHEN lag(return_pct) OVER w IS NULL THEN NULL ELSE greatest(lag(return_pct) OVER w, 0.0) END AS prev_bull_return_pct,
    CASE WHEN lag(return_pct) OVER w IS NULL THEN NULL ELSE least(lag(return_pct) OVER w, 0.0) END AS prev_bear_return_pct,
    (close / NULLIF(lag(close, 12) OVER w, 0) - 1) * 100 AS trailing_return_pct
  FROM c {_W}
), j AS (
  SELECT l.series, l.period, l.avg_volume, l.return_pct, l.hl_range_pct, l.body_ratio,
    l.upper_shadow_pct, l.lower_shadow_pct, l.recovery_rate_pct, l.next_return_pct,
    CAST(CASE WHEN l.next_return_pct IS NULL THEN NULL WHEN l.next_return_pct > 0 THEN 1 ELSE 0 END AS INTEGER) AS next_direction,
    l.prev_bull_return_pct, l.prev_bear_return_pct, l.trailing_return_pct,
    x.gold_change_pct, x.usdlcy_change_pct, x.prev_gold_change_pct, x.prev_usdlcy_change_pct
  FROM l JOIN ({MACRO_FEATURE_TABLE_SQL}) x ON l.period = x.period
)
SELECT * FROM j WHERE COLUMNS(*) IS NOT NULL
"""

MATCHED_SAMPLE_SQL = f"""
WITH m AS ({MONTHLY_FEATURE_TABLE_SQL}),
s AS (SELECT series, min(period) AS start FROM ({MONTHLY_MACRO_FEATURE_TABLE_SQL}) GROUP BY series)
SELECT m.series, m.period, m.return_pct, m.next_return_pct, m.next_direction, m.trailing_return_pct
FROM m JOIN s ON m.series = s.series WHERE m.period >= s.start
"""
