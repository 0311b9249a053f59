"""Reference SQL (DuckDB dialect) for the correlation and return-series jobs, used to test them."""

from marketframe.operators.portfolio_sql import CURRENT_HOLDINGS_SQL, POSITIONS_SQL
from marketframe.operators.price_sql import (DAILY_RETURNS_SQL, FEATURE_CTES,
                                             REBUILD_DAILY_BARS_SQL)

_CORR = """CASE WHEN regr_count({y}, {x}) >= 2 AND regr_sxx({y}, {x}) > 0 AND regr_syy({y}, {x}) > 0
  THEN regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})) END"""

ASSET_CORRELATION_SQL = f"""
WITH pos AS ({POSITIONS_SQL}),
pairs AS (
  SELECT DISTINCT a.symbol AS symbol_a, b.symbol AS symbol_b
  FROM pos a JOIN pos b ON a.portfolio_id = b.portfolio_id AND a.as_of = b.as_of
  WHERE a.symbol < b.symbol
),
r AS (SELECT symbol, date, return FROM ({DAILY_RETURNS_SQL}) WHERE return IS NOT NULL),
j AS (
  SELECT p.symbol_a, p.symbol_b, count(*) AS n, {_CORR.format(y='rb.return', x='ra.return')} AS c
  FROM pairs p JOIN r ra ON ra.symbol = p.symbol_a
  JOIN r rb ON rb.symbol = p.symbol_b AND rb.date = ra.date
  GROUP BY ALL
)
SELECT p.symbol_a, p.symbol_b, coalesce(j.n, 0) AS n_dates,
       CASE WHEN j.n >= 60 THEN j.c END AS corr
FROM pairs p LEFT JOIN j USING (symbol_a, symbol_b)
"""

TOP_CORRELATED_PAIRS_SQL = f"""
WITH cur AS ({CURRENT_HOLDINGS_SQL}),
corr AS ({ASSET_CORRELATION_SQL}),
held AS (
  SELECT a.portfolio_id, a.symbol AS symbol_a, b.symbol AS symbol_b
  FROM cur a JOIN cur b ON a.portfolio_id = b.portfolio_id AND a.symbol < b.symbol
),
ranked AS (
  SELECT h.portfolio_id, h.symbol_a, h.symbol_b, c.corr,
         row_number() OVER (PARTITION BY h.portfolio_id
                            ORDER BY abs(c.corr) DESC, h.symbol_a, h.symbol_b) AS rank
  FROM held h JOIN corr c USING (symbol_a, symbol_b) WHERE c.corr IS NOT NULL
)
SELECT portfolio_id, CAST(rank AS INTEGER) AS rank, symbol_a, symbol_b, corr
FROM ranked WHERE rank <= 3
"""

PORTFOLIO_DAILY_RETURNS_SQL = f"""
WITH pos AS ({POSITIONS_SQL}),
r AS (SELECT symbol, date, return FROM ({DAILY_RETURNS_SQL}) WHERE return IS NOT NULL),
days AS (SELECT DISTINCT p.portfolio_id, r.date FROM pos p JOIN r USING (symbol)),
inforce AS (
  SELECT d.portfolio_id, d.date,
         (SELECT max(as_of) FROM holdings q WHERE q.portfolio_id = d.portfolio_id AND q.as_of < d.date)
           AS as_of
  FROM days d
)
SELECT i.portfolio_id, i.date, i.as_of, sum(p.weight * r.return) AS portfolio_return,
       sum(p.weight) AS covered_weight
FROM inforce i
JOIN pos p ON p.portfolio_id = i.portfolio_id AND p.as_of = i.as_of
JOIN r ON r.symbol = p.symbol AND r.date = i.date
GROUP BY ALL
"""

RETURN_MOMENTS_SQL = f"""
WITH pos AS ({POSITIONS_SQL}),
bars AS ({REBUILD_DAILY_BARS_SQL}),
syms AS (SELECT * FROM pos WHERE symbol IN (SELECT symbol FROM bars)),
k AS (SELECT portfolio_id, as_of, count(*) AS k FROM syms GROUP BY ALL),
r AS (SELECT symbol, date, return FROM ({DAILY_RETURNS_SQL}) WHERE return IS NOT NULL),
obs AS (
  SELECT s.portfolio_id, s.as_of, s.symbol, r.date, r.return
  FROM syms s JOIN r ON r.symbol = s.symbol AND r.date <= s.as_of
),
shared AS (
  SELECT o.portfolio_id, o.as_of, o.date FROM obs o JOIN k USING (portfolio_id, as_of)
  GROUP BY o.portfolio_id, o.as_of, o.date, k.k HAVING count(*) = k.k
),
sobs AS (SELECT o.* FROM obs o SEMI JOIN shared s USING (portfolio_id, as_of, date)),
nd AS (
  SELECT k.portfolio_id, k.as_of, (SELECT count(*) FROM shared s
     WHERE s.portfolio_id = k.portfolio_id AND s.as_of = k.as_of) AS n_dates FROM k
),
pairs AS (
  SELECT a.portfolio_id, a.as_of, a.symbol AS symbol_a, b.symbol AS symbol_b
  FROM syms a JOIN syms b ON a.portfolio_id = b.portfolio_id AND a.as_of = b.as_of
),
stats AS (
  SELECT a.portfolio_id, a.as_of, a.symbol AS symbol_a, b.symbol AS symbol_b,
         avg(a.return) AS mean_a, covar_samp(a.return, b.return) AS cov
  FROM sobs a JOIN sobs b ON a.portfolio_id = b.portfolio_id AND a.as_of = b.as_of
   AND a.date = b.date
  GROUP BY ALL
)
SELECT p.portfolio_id, p.as_of, p.symbol_a, p.symbol_b, nd.n_dates,
       CASE WHEN nd.n_dates >= 1 THEN s.mean_a END AS mean_a,
       CASE WHEN nd.n_dates >= 2 THEN s.cov END AS cov
FROM pairs p JOIN nd USING (portfolio_id, as_of)
LEFT JOIN stats s USING (portfolio_id, as_of, symbol_a, symbol_b)
"""

_FEATURE_COLUMNS = ["open", "high", "low", "close", "volume", "return", "sma_20", "ema_20",
                    "volatility", "sma_50", "rsi", "macd", "macd_signal"]

FEATURE_CORRELATION_SQL = f"""WITH RECURSIVE {FEATURE_CTES}
""" + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS column_a, '{b}' AS column_b, "
    + _CORR.format(y=f"CAST({b} AS DOUBLE)", x=f"CAST({a} AS DOUBLE)")
    + " AS corr FROM features"
    for a in _FEATURE_COLUMNS for b in _FEATURE_COLUMNS)
