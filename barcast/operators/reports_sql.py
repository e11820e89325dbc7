"""DuckDB SQL stating the report and split rules, used by the tests as a
second, independent implementation. Views are named after the tables."""

from barcast.operators.features_sql import (
    MONTHLY_FEATURE_TABLE_SQL,
    QUARTERLY_FEATURE_TABLE_SQL,
    YEARLY_FEATURE_TABLE_SQL,
)
from barcast.operators.quotes_sql import DAILY_BARS_SQL, MONTHLY_BARS_SQL, YEARLY_BARS_SQL

VALIDATE_QUOTES_SQL = """
SELECT series, ts, open, high, low, close, volume, adj_close, source, received_at,
  CASE WHEN reason IS NULL THEN 'accepted' ELSE 'quarantined' END AS status, reason
FROM (
  SELECT *,
    CASE
      WHEN c IS NULL THEN 'no_close'
      WHEN o <= 0 OR h <= 0 OR l <= 0 OR c <= 0 THEN 'non_positive'
      WHEN h IS NOT NULL AND l IS NOT NULL AND h < l THEN 'high_below_low'
      WHEN h IS NOT NULL AND l IS NOT NULL AND (o > h OR o < l OR c > h OR c < l) THEN 'outside_range'
    END AS reason
  FROM (
    SELECT *,
      CASE WHEN isnan(open) THEN NULL ELSE open END AS o,
      CASE WHEN isnan(high) THEN NULL ELSE high END AS h,
      CASE WHEN isnan(low) THEN NULL ELSE low END AS l,
      CASE WHEN isnan(close) THEN NULL ELSE close END AS c
    FROM quotes)
)
"""

SERIES_COVERAGE_SQL = f"""
SELECT series, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS days,
  count(DISTINCT date_trunc('month', ts)) AS months, count(DISTINCT source) AS sources
FROM ({DAILY_BARS_SQL}) GROUP BY series
"""

LATEST_BARS_SQL = f"""
SELECT series, ts, open, high, low, close, volume, adj_close, source FROM (
  SELECT *, row_number() OVER (PARTITION BY series ORDER BY ts DESC) AS rn FROM ({DAILY_BARS_SQL})
) WHERE rn = 1
"""

HEAD_TAIL_BARS_SQL = f"""
SELECT series, ts, open, high, low, close, volume, adj_close, source,
  CASE WHEN a <= 5 THEN 'head' ELSE 'tail' END AS "end"
FROM (
  SELECT *, row_number() OVER (PARTITION BY series ORDER BY ts) AS a,
    row_number() OVER (PARTITION BY series ORDER BY ts DESC) AS d
  FROM ({DAILY_BARS_SQL})
) WHERE a <= 5 OR d <= 5
"""

MISSING_MONTHS_SQL = f"""
WITH b AS ({MONTHLY_BARS_SQL}),
span AS (SELECT series, min(period) AS lo, max(period) AS hi FROM b GROUP BY series),
spine AS (
  SELECT span.series, CAST(g.period AS DATE) AS period
  FROM span, generate_series(CAST(span.lo AS TIMESTAMP), CAST(span.hi AS TIMESTAMP), INTERVAL 1 MONTH) AS g(period)
)
SELECT spine.series, spine.period FROM spine
WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.series = spine.series AND b.period = spine.period)
"""

PARTIAL_MONTH_BARS_SQL = f"""
SELECT series, DATE '2026-03-01' AS period,
  arg_min(open, ts) FILTER (WHERE open IS NOT NULL) AS open,
  max(high) AS high, min(low) AS low,
  arg_max(close, ts) FILTER (WHERE close IS NOT NULL) AS close,
  avg(volume) AS avg_volume, CAST(count(*) AS INTEGER) AS days
FROM ({DAILY_BARS_SQL})
WHERE ts >= TIMESTAMP '2026-03-01' AND ts < TIMESTAMP '2026-03-19'
GROUP BY series
"""

CLEAN_DAILY_HISTORY_SQL = f"""
SELECT * FROM (
  SELECT series, ts, open * f AS open, high * f AS high, low * f AS low, close * f AS close, volume
  FROM (
    SELECT *, CASE WHEN adj_close IS NOT NULL AND close <> 0 THEN adj_close / close ELSE 1.0 END AS f
    FROM ({DAILY_BARS_SQL}))
) WHERE COLUMNS(*) IS NOT NULL
"""

DEDUPE_REPEATED_VALUES_SQL = f"""
SELECT series, ts, open, high, low, close, volume, adj_close, source FROM (
  SELECT *, row_number() OVER (
    PARTITION BY series, open, high, low, close, volume, adj_close ORDER BY ts) AS rn
  FROM ({DAILY_BARS_SQL})
) WHERE rn = 1
"""

SCAN_SYMBOL_RANGE_SQL = """
SELECT series, ts, close FROM macro_quotes
WHERE series IN ('CRUDE', 'GOLD', 'USDLCY')
  AND ts >= TIMESTAMP '1999-01-01' AND ts < TIMESTAMP '2026-04-01'
"""

DISTORTED_PERIODS_SQL = f"""
SELECT series, period, return_pct, candle_strength_pct,
  abs(candle_strength_pct) - abs(return_pct) AS gap
FROM ({YEARLY_FEATURE_TABLE_SQL})
WHERE abs(candle_strength_pct) - abs(return_pct) > 10
"""

VOLUME_CHANGE_SQL = f"""
SELECT series, period, v AS avg_volume,
  (v / lag(v) OVER (PARTITION BY series ORDER BY period) - 1) * 100 AS volume_change_pct
FROM (SELECT series, period, NULLIF(avg_volume, 0) AS v FROM ({YEARLY_BARS_SQL}))
"""

RETURN_PIVOT_SQL = f"""
SELECT series, CAST(year(period) AS INTEGER) AS year,
  {", ".join(f"avg(CASE WHEN month(period) = {i + 1} THEN return_pct END) AS {m}"
             for i, m in enumerate(["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]))}
FROM ({MONTHLY_FEATURE_TABLE_SQL}) GROUP BY 1, 2
"""

FLATTEN_QUOTE_PANEL_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS series, ts, open_{t} AS open, high_{t} AS high, low_{t} AS low,
      close_{t} AS close, adj_close_{t} AS adj_close, volume_{t} AS volume FROM quote_panel
    WHERE open_{t} IS NOT NULL OR high_{t} IS NOT NULL OR low_{t} IS NOT NULL
      OR close_{t} IS NOT NULL OR adj_close_{t} IS NOT NULL OR volume_{t} IS NOT NULL"""
    for t in ("CMPX", "MIDX", "SMLX")
)

# Splits of the monthly table and the prepared yearly table.
_SPLIT = f"""
SELECT *, CASE WHEN row_number <= floor(n * 0.8) THEN 'train' ELSE 'test' END AS role FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY series ORDER BY period) AS INTEGER) AS row_number,
    count(*) OVER (PARTITION BY series) AS n
  FROM ({MONTHLY_FEATURE_TABLE_SQL}))
"""

CHRONOLOGICAL_SPLIT_SQL = f"SELECT series, period, row_number, role FROM ({_SPLIT})"

CLASS_BALANCE_SQL = f"""
SELECT series, role, next_direction, count(*) AS rows FROM ({_SPLIT}) GROUP BY ALL
UNION ALL
SELECT series, 'all' AS role, next_direction, count(*) AS rows FROM ({_SPLIT}) GROUP BY ALL
"""

PERSISTENCE_BASELINE_METRICS_SQL = f"""
SELECT series, rows, tp, fp, fn, tn, (tp + tn) / rows AS accuracy,
  coalesce(2.0 * tp / NULLIF(2 * tp + fp + fn, 0), 0.0) AS f1
FROM (
  SELECT series, count(*) AS rows,
    count(*) FILTER (WHERE p = 1 AND next_direction = 1) AS tp,
    count(*) FILTER (WHERE p = 1 AND next_direction = 0) AS fp,
    count(*) FILTER (WHERE p = 0 AND next_direction = 1) AS fn,
    count(*) FILTER (WHERE p = 0 AND next_direction = 0) AS tn
  FROM (SELECT *, CASE WHEN return_pct > 0 THEN 1 ELSE 0 END AS p FROM ({_SPLIT}) WHERE role = 'test')
  GROUP BY series
)
"""

PREPARED_ROWS_SQL = """
SELECT series, period, hl_range_pct, prev_hl_range_pct, recovery_rate_pct, prev_recovery_rate_pct,
  body_ratio, upper_shadow_pct, lower_shadow_pct, next_direction
FROM (
  SELECT *, row_number() OVER (PARTITION BY series, period ORDER BY hl_range_pct, prev_hl_range_pct,
    recovery_rate_pct, prev_recovery_rate_pct, body_ratio, upper_shadow_pct, lower_shadow_pct,
    next_direction) AS rn
  FROM (SELECT DISTINCT * FROM yearly_training_set) t
  WHERE COLUMNS(*) IS NOT NULL
) WHERE rn = 1
"""

KFOLD_FOLDS_SQL = f"""
SELECT series, period, CAST(ntile(10) OVER (PARTITION BY series ORDER BY period) AS INTEGER) AS fold
FROM (SELECT *, count(*) OVER (PARTITION BY series) AS n FROM ({PREPARED_ROWS_SQL})) WHERE n >= 10
"""

LOO_FOLDS_SQL = f"""
SELECT series, period, CAST(row_number() OVER (PARTITION BY series ORDER BY period) AS INTEGER) AS fold
FROM (SELECT *, count(*) OVER (PARTITION BY series) AS n FROM ({PREPARED_ROWS_SQL})) WHERE n >= 2
"""

_WALK_FORWARD = f"""
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY series ORDER BY period) AS rn,
    count(*) OVER (PARTITION BY series) AS n
  FROM ({QUARTERLY_FEATURE_TABLE_SQL})
), f AS (
  SELECT r.*, CAST(fold AS INTEGER) AS fold, n - (5 - fold + 1) * (n // 6) AS tr, n // 6 AS t
  FROM r, range(1, 6) AS g(fold)
)
SELECT series, fold, period, next_direction,
  CASE WHEN rn <= tr THEN 'train' ELSE 'test' END AS role
FROM f WHERE t > 0 AND rn <= tr + t
"""

WALK_FORWARD_FOLDS_SQL = f"SELECT series, fold, period, role FROM ({_WALK_FORWARD})"

TRAINABLE_FOLDS_SQL = f"""
SELECT series, fold, count(*) FILTER (WHERE role = 'train') AS train_rows,
  count(*) FILTER (WHERE role = 'test') AS test_rows,
  count(DISTINCT next_direction) FILTER (WHERE role = 'train') AS train_classes,
  count(DISTINCT next_direction) FILTER (WHERE role = 'train') >= 2 AS trainable
FROM ({_WALK_FORWARD}) GROUP BY series, fold
"""

SPLIT_SUMMARY_SQL = f"""
SELECT series, role, count(*) AS rows, min(period) AS first_period, max(period) AS last_period,
  strftime(min(period), '%b %Y') || '–' || strftime(max(period), '%b %Y') AS span
FROM ({_SPLIT}) GROUP BY series, role
"""

YEARLY_HISTORY_REPORT_SQL = f"""
SELECT series, CAST(year(period) AS INTEGER) AS year, open, close, return_pct, hl_range_pct,
  recovery_rate_pct, body_ratio,
  CASE WHEN return_pct > 0 THEN 'Bull' ELSE 'Bear' END AS return_class,
  CASE next_direction WHEN 1 THEN 'Bullish ↑' WHEN 0 THEN 'Bearish ↓' END AS next_label,
  CASE WHEN return_pct > 0 THEN '+' ELSE '' END || format('{{:.1f}}', return_pct) || '%' AS return_text
FROM ({YEARLY_FEATURE_TABLE_SQL})
"""

# Equal-width histogram of monthly returns, 20 bins, placed by the bin edges.
RETURN_HISTOGRAM_SQL = f"""
WITH v AS (
  SELECT series, return_pct AS v FROM ({MONTHLY_FEATURE_TABLE_SQL}) WHERE return_pct IS NOT NULL
), b AS (
  SELECT series, min(v) AS lo, max(v) AS hi, (max(v) - min(v)) / 20.0 AS w FROM v GROUP BY series
), g AS (
  SELECT v.series, v.v, b.lo, b.hi, b.w,
    coalesce(CAST(floor((v.v - b.lo) / NULLIF(b.w, 0)) AS BIGINT) + 1, 1) AS guess
  FROM v JOIN b ON v.series = b.series
), placed AS (
  SELECT series, greatest(least(CASE
      WHEN hi = lo THEN 1
      WHEN v >= lo + guess * w THEN guess + 1
      WHEN v < lo + (guess - 1) * w THEN guess - 1
      ELSE guess END, 20), 1) AS bin
  FROM g
), counts AS (SELECT series, bin, count(*) AS n FROM placed GROUP BY series, bin)
SELECT b.series, CAST(k.bin AS INTEGER) AS bin, b.lo + (k.bin - 1) * b.w AS lower,
  CASE WHEN k.bin = 20 THEN b.hi ELSE b.lo + k.bin * b.w END AS upper,
  CAST(coalesce(counts.n, 0) AS BIGINT) AS count
FROM b, range(1, 21) AS k(bin)
LEFT JOIN counts ON counts.series = b.series AND counts.bin = k.bin
"""

# Bootstrap draw counts: draw j of replicate r picks row 1 + (v mod n), v the
# first 8 bytes of md5('42|series|r|j') as an unsigned integer.
BOOTSTRAP_SAMPLES_SQL = f"""
WITH rows AS (
  SELECT series, period, CAST(row_number() OVER (PARTITION BY series ORDER BY period) AS INTEGER) AS rn,
    count(*) OVER (PARTITION BY series) AS n
  FROM ({PREPARED_ROWS_SQL})
), sizes AS (SELECT DISTINCT series, n FROM rows),
draws AS (
  SELECT series, r, 1 + (('0x' || substr(md5('42|' || series || '|' || r || '|' || j), 1, 16))::UBIGINT % n) AS rn
  FROM sizes, range(1, 101) AS rr(r), range(1, n + 1) AS jj(j)
), w AS (SELECT series, r, rn, count(*) AS weight FROM draws GROUP BY ALL),
grid AS (
  SELECT rows.series, CAST(rr.r AS INTEGER) AS replicate, rows.period,
    CAST(coalesce(w.weight, 0) AS INTEGER) AS weight
  FROM rows CROSS JOIN range(1, 101) AS rr(r)
  LEFT JOIN w ON w.series = rows.series AND w.r = rr.r AND w.rn = rows.rn
)
SELECT series, replicate, period, weight,
  min(weight) OVER (PARTITION BY series, replicate) > 0 AS skipped
FROM grid
"""

# Row, null and NaN counts of every quotes column, with its Spark type name.
_QUOTE_TYPES = (
    ("series", "string"), ("ts", "timestamp_ntz"), ("open", "double"), ("high", "double"),
    ("low", "double"), ("close", "double"), ("volume", "bigint"), ("adj_close", "double"),
    ("source", "string"), ("received_at", "timestamp"),
)
COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS "column", '{t}' AS data_type, count(*) AS rows,
      count(*) FILTER (WHERE {c} IS NULL) AS nulls,
      {f"count(*) FILTER (WHERE isnan({c}))" if t == "double" else "CAST(0 AS BIGINT)"} AS nans
    FROM quotes"""
    for c, t in _QUOTE_TYPES
)
