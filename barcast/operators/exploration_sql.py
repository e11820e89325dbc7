"""DuckDB SQL stating the exploration and point-in-time rules, used by the tests
as a second, independent implementation. Views are named after the landed tables."""

from itertools import combinations

from barcast.operators.features import MONTHLY_MACRO
from barcast.operators.features_sql import MONTHLY_MACRO_FEATURE_TABLE_SQL
from barcast.operators.quotes_sql import MONTHLY_BARS_SQL

SEASONAL_DECOMPOSITION_SQL = f"""
WITH b AS (SELECT series, period, close, year(period) * 12 + month(period) AS m FROM ({MONTHLY_BARS_SQL})),
t AS (
  SELECT b.series, b.period, any_value(b.close) AS close,
    CASE WHEN count(*) = 13 THEN sum(n.close * CASE WHEN abs(n.m - b.m) = 6 THEN 1 ELSE 2 END) / 24 END AS trend
  FROM b JOIN b n ON b.series = n.series AND abs(n.m - b.m) <= 6 GROUP BY 1, 2
),
i AS (SELECT series, month(period) AS moy, avg(close / trend) AS raw FROM t WHERE trend IS NOT NULL GROUP BY 1, 2),
s AS (SELECT series, avg(raw) AS level FROM i GROUP BY 1 HAVING count(*) = 12)
SELECT t.*, raw / level AS seasonal, close / (trend * raw / level) AS residual
FROM t LEFT JOIN s USING (series) LEFT JOIN i ON i.series = s.series AND i.moy = month(t.period)
"""

# The slope of one input is that of what the other input leaves unexplained.
STATIONARITY_CHECKS_SQL = f"""
WITH b AS (SELECT series, period, close, (close - open) / open * 100 AS ret FROM ({MONTHLY_BARS_SQL})),
m AS (SELECT series, period, 'close' AS measure, close AS y FROM b UNION ALL SELECT series, period, 'return_pct', ret FROM b),
d AS (
  SELECT series, measure, lag(y) OVER w AS x, lag(y) OVER w - lag(y, 2) OVER w AS z, y - lag(y) OVER w AS dy
  FROM m WINDOW w AS (PARTITION BY series, measure ORDER BY period)
),
u AS (SELECT * FROM d WHERE z IS NOT NULL),
f AS (
  SELECT series, measure, regr_slope(dy, z) AS ys, regr_intercept(dy, z) AS yi, regr_slope(x, z) AS xs, regr_intercept(x, z) AS xi
  FROM u GROUP BY 1, 2
),
r AS (SELECT series, measure, dy - yi - ys * z AS ry, x - xi - xs * z AS rx FROM u JOIN f USING (series, measure)),
g AS (SELECT series, measure, count(*) AS n, sum(rx * ry) / sum(rx * rx) AS slope, sum(rx * rx) AS xx FROM r GROUP BY 1, 2),
e AS (
  SELECT series, measure, any_value(n) AS n,
    CASE WHEN any_value(n) > 3 THEN any_value(slope) / sqrt(sum((ry - slope * rx) ** 2) / (any_value(n) - 3) / any_value(xx)) END AS statistic
  FROM r JOIN g USING (series, measure) GROUP BY 1, 2
)
SELECT series, measure, coalesce(n, 0) AS observations, statistic, statistic < -2.86 AS stationary
FROM (SELECT DISTINCT series, measure FROM m) LEFT JOIN e USING (series, measure)
"""

_PAIRS = " UNION ALL ".join(
    f"SELECT series, '{a}' AS feature_a, '{b}' AS feature_b, CAST({a} AS DOUBLE) AS a, CAST({b} AS DOUBLE) AS b FROM t"
    for a, b in combinations(sorted([*MONTHLY_MACRO, "next_return_pct", "next_direction"]), 2)
)
_CORRELATION = """feature_a, feature_b, count(a + b) AS rows,
  CASE WHEN min(a) FILTER (b IS NOT NULL) < max(a) FILTER (b IS NOT NULL)
    AND min(b) FILTER (a IS NOT NULL) < max(b) FILTER (a IS NOT NULL) THEN corr(a, b) END AS correlation"""
FEATURE_CORRELATION_SQL = f"""
WITH t AS MATERIALIZED ({MONTHLY_MACRO_FEATURE_TABLE_SQL}), p AS MATERIALIZED ({_PAIRS})
SELECT series, {_CORRELATION} FROM p GROUP BY series, feature_a, feature_b
UNION ALL SELECT '*', {_CORRELATION} FROM p GROUP BY feature_a, feature_b
"""

# All bars are built anew for every month, from the quotes known at its end; one
# more month, far ahead, knows all quotes.
POINT_IN_TIME_FEATURES_SQL = f"""
WITH known AS (
  SELECT DISTINCT date_trunc('month', ts)::DATE AS m FROM quotes UNION SELECT DATE '9999-01-01'
),
bars AS MATERIALIZED (
  WITH quotes AS (
    SELECT q.* REPLACE (series || '|' || m AS series) FROM quotes q JOIN known
      ON epoch_us(received_at) < epoch_us(CAST(m + INTERVAL 1 MONTH AS TIMESTAMP)) AND date_trunc('month', ts) <= m
  )
  SELECT * REPLACE (regexp_extract(series, '(.*)[|]', 1) AS series), CAST(regexp_extract(series, '.*[|](.*)', 1) AS DATE) AS m
  FROM ({MONTHLY_BARS_SQL})
),
f AS (
  SELECT *, (close - open) / open * 100 AS return_pct,
    row_number() OVER w AS nth, lag((close - open) / open * 100) OVER w AS previous, lag(close, 12) OVER w AS base
  FROM bars WINDOW w AS (PARTITION BY series, m ORDER BY period)
),
n AS (SELECT series, period, return_pct FROM f WHERE m = DATE '9999-01-01')
SELECT f.series, f.period, f.return_pct, (high - low) / open * 100 AS hl_range_pct,
  abs(close - open) / nullif(high - low, 0) AS body_ratio, (high - greatest(open, close)) / open * 100 AS upper_shadow_pct,
  (least(open, close) - low) / open * 100 AS lower_shadow_pct, (close - low) / nullif(high - low, 0) * 100 AS recovery_rate_pct,
  avg_volume, greatest(previous, 0) AS prev_bull_return_pct, least(previous, 0) AS prev_bear_return_pct,
  (close / base - 1) * 100 AS trailing_return_pct, n.return_pct AS next_return_pct,
  CAST(n.return_pct > 0 AS INTEGER) AS next_direction
FROM f ASOF JOIN n ON f.series = n.series AND f.period < n.period
WHERE f.period = m AND nth > 13
"""
