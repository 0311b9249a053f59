"""Reference SQL (DuckDB dialect) for adjusted prices, betas, risk shares and missing days."""

from marketframe.operators.portfolio_sql import COV_SQL, POSITIONS_SQL
from marketframe.operators.price_sql import REBUILD_DAILY_BARS_SQL

ADJUST_PRICES_SQL = f"""
WITH bars AS (
  SELECT symbol, date, close, lag(date) OVER w AS prev_date, lag(close) OVER w AS prev_close
  FROM ({REBUILD_DAILY_BARS_SQL}) WHERE close > 0
  WINDOW w AS (PARTITION BY symbol ORDER BY date)
),
actions AS (
  SELECT DISTINCT ON (action_id) * FROM corporate_actions
  WHERE ex_date IS NOT NULL
    AND (kind = 'split' AND ratio > 0 OR kind = 'dividend' AND amount > 0)
),
falling AS (
  SELECT b.date, a.* FROM bars b JOIN actions a
    ON a.symbol = b.symbol AND a.ex_date > b.prev_date AND a.ex_date <= b.date
),
changes AS (
  SELECT f.symbol, f.date,
         coalesce(product(f.ratio) FILTER (f.kind = 'split'), 1) AS shares,
         coalesce(sum(f.amount * coalesce((
           SELECT product(s.ratio) FROM falling s
           WHERE s.symbol = f.symbol AND s.date = f.date AND s.kind = 'split'
             AND s.ex_date < f.ex_date), 1)) FILTER (f.kind = 'dividend'), 0) AS cash
  FROM falling f GROUP BY ALL
),
steps AS (
  SELECT b.*, (b.close * coalesce(c.shares, 1) + coalesce(c.cash, 0)) / b.prev_close AS growth
  FROM bars b LEFT JOIN changes c USING (symbol, date)
)
SELECT symbol, date, close,
       last_value(close) OVER (PARTITION BY symbol ORDER BY date
         ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
       / coalesce(product(growth) OVER (PARTITION BY symbol ORDER BY date
         ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 1) AS adj_close,
       CASE WHEN date - prev_date <= 10 THEN growth - 1 END AS total_return
FROM steps
"""

ROLLING_BETA_SQL = f"""
WITH r AS (
  SELECT symbol, date, total_return AS x FROM ({ADJUST_PRICES_SQL}) WHERE total_return IS NOT NULL
),
shared AS (
  SELECT r.symbol, r.date, r.x, m.x AS m FROM r JOIN r m ON m.symbol = 'QVX' AND m.date = r.date
)
SELECT symbol, date,
       CASE WHEN count(*) OVER w = 60 AND min(m) OVER w < max(m) OVER w
            THEN (avg(x * m) OVER w - avg(x) OVER w * avg(m) OVER w)
                 / (avg(m * m) OVER w - avg(m) OVER w * avg(m) OVER w) END AS beta
FROM shared
WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 59 PRECEDING AND CURRENT ROW)
"""

RISK_CONTRIBUTIONS_SQL = f"""
WITH pos AS ({POSITIONS_SQL}), cov AS ({COV_SQL}),
pairs AS (
  SELECT a.portfolio_id, a.as_of, a.symbol, a.weight, a.weight * b.weight * c.cov AS term
  FROM pos a JOIN pos b USING (portfolio_id, as_of)
  LEFT JOIN cov c ON c.portfolio_id = a.portfolio_id AND c.as_of = a.as_of
   AND c.symbol_a = a.symbol AND c.symbol_b = b.symbol
),
parts AS (
  SELECT portfolio_id, as_of, symbol, weight, sum(term) AS part, count(*) - count(term) AS gaps
  FROM pairs GROUP BY ALL
),
shares AS (
  SELECT p.*, s.sector,
         CASE WHEN sum(gaps) OVER snapshot = 0 THEN part END AS contribution,
         CASE WHEN sum(gaps) OVER snapshot = 0 AND sum(part) OVER snapshot > 0
              THEN part / sum(part) OVER snapshot END AS risk_share
  FROM parts p LEFT JOIN (SELECT symbol, min(sector) AS sector FROM securities GROUP BY 1) s
    USING (symbol)
  WINDOW snapshot AS (PARTITION BY portfolio_id, as_of)
)
SELECT portfolio_id, as_of, symbol, sector, weight, contribution, risk_share,
       sum(risk_share) OVER (PARTITION BY portfolio_id, as_of, sector) AS sector_risk_share
FROM shares
"""

BACKFILL_PLAN_SQL = f"""
WITH bars AS (SELECT symbol, date FROM ({REBUILD_DAILY_BARS_SQL})),
days AS (SELECT DISTINCT date FROM bars WHERE isodow(date) <= 5),
listed AS (
  SELECT symbol, min(listed_on) AS listed_on, max(delisted_on) AS delisted_on
  FROM securities WHERE symbol IS NOT NULL GROUP BY 1
),
expected AS (
  SELECT l.symbol, d.date, row_number() OVER (PARTITION BY l.symbol ORDER BY d.date) AS n
  FROM listed l JOIN days d ON d.date >= coalesce(l.listed_on, d.date)
   AND d.date <= coalesce(l.delisted_on, d.date)
),
missing AS (
  SELECT symbol, date, n - row_number() OVER (PARTITION BY symbol ORDER BY date) AS run
  FROM expected ANTI JOIN bars USING (symbol, date)
)
SELECT symbol, min(date) AS first_missing, max(date) AS last_missing, count(*) AS n_days
FROM missing GROUP BY symbol, run
"""
