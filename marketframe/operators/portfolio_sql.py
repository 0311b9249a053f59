"""Reference SQL (DuckDB dialect) for the holdings and risk-assumption jobs, used to test them."""

POSITIONS_SQL = """
SELECT portfolio_id, as_of, upper(regexp_replace(symbol, '^\\s+|\\s+$', '', 'g')) AS symbol,
       sum(weight) AS weight
FROM (SELECT DISTINCT portfolio_id, as_of, symbol, weight FROM holdings WHERE weight IS NOT NULL)
GROUP BY ALL
"""

MU_SQL = """
SELECT portfolio_id, as_of, symbol,
       CASE WHEN count(mu) = count(*) AND min(mu) = max(mu) THEN min(mu) END AS mu
FROM (SELECT DISTINCT portfolio_id, as_of, symbol, mu FROM expected_returns)
GROUP BY ALL
"""

COV_SQL = """
WITH direct AS (
  SELECT portfolio_id, as_of, symbol_a, symbol_b,
         CASE WHEN count(cov) = count(*) AND min(cov) = max(cov) THEN min(cov) END AS cov
  FROM (SELECT DISTINCT portfolio_id, as_of, symbol_a, symbol_b, cov FROM covariances)
  GROUP BY ALL
)
SELECT coalesce(d.portfolio_id, m.portfolio_id) AS portfolio_id,
       coalesce(d.as_of, m.as_of) AS as_of,
       coalesce(d.symbol_a, m.symbol_b) AS symbol_a,
       coalesce(d.symbol_b, m.symbol_a) AS symbol_b,
       coalesce(d.cov, m.cov) AS cov
FROM direct d FULL JOIN direct m
  ON d.portfolio_id = m.portfolio_id AND d.as_of = m.as_of
 AND d.symbol_a = m.symbol_b AND d.symbol_b = m.symbol_a
"""

CURRENT_HOLDINGS_SQL = f"""
WITH pos AS ({POSITIONS_SQL})
SELECT p.* FROM pos p
JOIN (SELECT portfolio_id, max(as_of) AS as_of FROM holdings GROUP BY 1) l
  USING (portfolio_id, as_of)
"""

PORTFOLIO_HHI_SQL = f"""
WITH pos AS ({POSITIONS_SQL})
SELECT portfolio_id, as_of, count(*) AS n_positions, sum(weight * weight) AS hhi
FROM pos GROUP BY ALL
"""

EQUAL_WEIGHT_PORTFOLIOS_SQL = f"""
WITH pos AS ({POSITIONS_SQL})
SELECT portfolio_id, as_of, symbol,
       1.0 / count(*) OVER (PARTITION BY portfolio_id, as_of) AS weight
FROM pos
"""

WEIGHT_CONSTRAINT_CHECK_SQL = f"""
WITH pos AS ({POSITIONS_SQL}),
snaps AS (SELECT DISTINCT portfolio_id, as_of FROM holdings),
nulls AS (
  SELECT portfolio_id, as_of, count(*) AS n
  FROM (SELECT DISTINCT portfolio_id, as_of, symbol FROM holdings WHERE weight IS NULL)
  GROUP BY ALL
),
stats AS (
  SELECT portfolio_id, as_of, count(*) AS n_positions, sum(weight) AS weight_sum,
         min(weight) AS min_weight, max(weight) AS max_weight,
         bool_and(weight BETWEEN 0 AND 1) AS long_only
  FROM pos GROUP BY ALL
)
SELECT s.portfolio_id, s.as_of, coalesce(t.n_positions, 0) AS n_positions,
       coalesce(n.n, 0) AS n_null_weights, t.weight_sum, t.min_weight, t.max_weight,
       coalesce(abs(t.weight_sum - 1) <= 0.001, false) AS fully_invested,
       coalesce(t.long_only, true) AS long_only,
       coalesce(abs(t.weight_sum - 1) <= 0.001, false) AND coalesce(t.long_only, true)
         AND coalesce(n.n, 0) = 0 AS valid
FROM snaps s LEFT JOIN stats t USING (portfolio_id, as_of) LEFT JOIN nulls n USING (portfolio_id, as_of)
"""

UNKNOWN_HOLDING_SYMBOLS_SQL = """
SELECT portfolio_id, as_of, upper(regexp_replace(symbol, '^\\s+|\\s+$', '', 'g')) AS symbol,
       count(*) AS n_rows
FROM holdings
WHERE upper(regexp_replace(symbol, '^\\s+|\\s+$', '', 'g')) NOT IN (SELECT symbol FROM securities)
GROUP BY ALL
"""

PORTFOLIO_EXPECTED_RETURN_SQL = f"""
WITH pos AS ({POSITIONS_SQL}), mu AS ({MU_SQL})
SELECT portfolio_id, as_of,
       CASE WHEN count(mu.mu) = count(*) THEN sum(weight * mu.mu) END AS expected_return
FROM pos LEFT JOIN mu USING (portfolio_id, as_of, symbol)
GROUP BY ALL
"""

PORTFOLIO_VARIANCE_SQL = f"""
WITH pos AS ({POSITIONS_SQL}), cov AS ({COV_SQL}),
pairs AS (
  SELECT a.portfolio_id, a.as_of, a.weight AS w_a, b.weight AS w_b, c.cov
  FROM pos a JOIN pos b ON a.portfolio_id = b.portfolio_id AND a.as_of = b.as_of
  LEFT JOIN cov c ON c.portfolio_id = a.portfolio_id AND c.as_of = a.as_of
   AND c.symbol_a = a.symbol AND c.symbol_b = b.symbol
)
SELECT portfolio_id, as_of,
       CASE WHEN count(cov) = count(*) THEN sum(w_a * w_b * cov) END AS variance
FROM pairs GROUP BY ALL
"""

PORTFOLIO_SHARPE_SQL = f"""
WITH r AS ({PORTFOLIO_EXPECTED_RETURN_SQL}), v AS ({PORTFOLIO_VARIANCE_SQL})
SELECT portfolio_id, as_of,
       CASE WHEN variance > 0 THEN (expected_return - 0.01) / sqrt(variance) END AS sharpe
FROM r JOIN v USING (portfolio_id, as_of)
"""

PORTFOLIO_RISK_SUMMARY_SQL = f"""
WITH pos AS ({POSITIONS_SQL}),
base AS (
  SELECT portfolio_id, as_of, count(*) AS n_positions, sum(weight) AS weight_sum,
         sum(weight * weight) AS hhi
  FROM pos GROUP BY ALL
),
r AS ({PORTFOLIO_EXPECTED_RETURN_SQL}), v AS ({PORTFOLIO_VARIANCE_SQL})
SELECT portfolio_id, as_of, n_positions, weight_sum, hhi, expected_return, variance,
       CASE WHEN variance >= 0 THEN sqrt(variance) END AS volatility,
       CASE WHEN variance > 0 THEN (expected_return - 0.01) / sqrt(variance) END AS sharpe
FROM base JOIN r USING (portfolio_id, as_of) JOIN v USING (portfolio_id, as_of)
"""

CONCENTRATION_REPORT_SQL = f"""
WITH pos AS ({POSITIONS_SQL})
SELECT portfolio_id, as_of, count(*) AS n_positions, sum(weight * weight) AS hhi,
       1.0 / NULLIF(sum(weight * weight), 0) AS effective_n, max(weight) AS max_weight,
       sum(weight * weight) > 0.25 AS concentrated
FROM pos GROUP BY ALL
"""
