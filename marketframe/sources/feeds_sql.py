"""Reference SQL (DuckDB dialect) for the vendor-response parser, used to test it."""

from marketframe.operators.price_sql import REBUILD_DAILY_BARS_SQL

_HEADERS = """
  CASE header
    WHEN 'timestamp,open,high,low,close,volume' THEN 6
    WHEN 'Date,Open,High,Low,Close,Volume' THEN 6
    WHEN 'Date,Open,High,Low,Close,Volume,Ex-Dividend,Split Ratio,Adj. Open,Adj. High,Adj. Low,Adj. Close,Adj. Volume' THEN 13
  END"""

CLASSIFIED_SQL = f"""
SELECT *, {_HEADERS} AS n_fields FROM (
  SELECT *, regexp_replace(split_part(b, chr(10), 1), '\\r$', '') AS header FROM (
    SELECT *, CASE WHEN starts_with(body, chr(65279)) THEN substr(body, 2) ELSE body END AS b
    FROM feed_responses
  )
)
"""

LINES_SQL = f"""
WITH c AS ({CLASSIFIED_SQL}),
exploded AS (
  SELECT response_id, run_id, vendor, symbol, status, requested_at, n_fields,
         unnest(parts) AS raw, generate_subscripts(parts, 1) - 1 AS line_no
  FROM (SELECT *, string_split(b, chr(10)) AS parts FROM c
        WHERE status = 200 AND n_fields IS NOT NULL)
),
lines AS (
  SELECT *, string_split(regexp_replace(raw, '\\r$', ''), ',') AS f
  FROM exploded WHERE line_no > 0 AND length(regexp_replace(raw, '\\r$', '')) > 0
)
SELECT *,
  len(f) = n_fields
  AND regexp_full_match(f[1], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
  AND try_strptime(f[1], '%Y-%m-%d') IS NOT NULL
  AND list_bool_and(list_transform(f[2:],
        lambda v: regexp_full_match(v, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)'))) AS accepted
FROM lines
"""

PARSE_FEED_PAYLOADS_SQL = f"""
SELECT response_id, CAST(line_no AS INTEGER) AS line_no, run_id, vendor,
       upper(regexp_replace(symbol, '^\\s+|\\s+$', '', 'g')) AS symbol,
       CAST(strptime(f[1], '%Y-%m-%d') AS DATE) AS date,
       CAST(f[2] AS DOUBLE) AS open, CAST(f[3] AS DOUBLE) AS high,
       CAST(f[4] AS DOUBLE) AS low, CAST(f[5] AS DOUBLE) AS close,
       CAST(round(CAST(f[6] AS DOUBLE)) AS BIGINT) AS volume,
       CASE WHEN n_fields = 13 THEN CAST(f[7] AS DOUBLE) END AS ex_dividend,
       CASE WHEN n_fields = 13 THEN CAST(f[8] AS DOUBLE) END AS split_ratio,
       CASE WHEN n_fields = 13 THEN CAST(f[9] AS DOUBLE) END AS adj_open,
       CASE WHEN n_fields = 13 THEN CAST(f[10] AS DOUBLE) END AS adj_high,
       CASE WHEN n_fields = 13 THEN CAST(f[11] AS DOUBLE) END AS adj_low,
       CASE WHEN n_fields = 13 THEN CAST(f[12] AS DOUBLE) END AS adj_close,
       CASE WHEN n_fields = 13 THEN CAST(f[13] AS DOUBLE) END AS adj_volume
FROM ({LINES_SQL}) WHERE accepted
"""

FEED_REJECTS_SQL = f"""
WITH c AS ({CLASSIFIED_SQL})
SELECT response_id, CAST(NULL AS INTEGER) AS line_no, vendor, symbol, status,
  CASE WHEN status IS NULL OR status <> 200 THEN 'http_status'
       WHEN body IS NULL OR trim(body, ' ' || chr(9) || chr(10) || chr(13)) = '' THEN 'no_body'
       ELSE 'not_csv' END AS reason
FROM c WHERE NOT coalesce(status = 200 AND n_fields IS NOT NULL, false)
UNION ALL
SELECT response_id, CAST(line_no AS INTEGER), vendor, symbol, status, 'bad_line'
FROM ({LINES_SQL}) WHERE NOT accepted
"""

FEED_FETCH_SUMMARY_SQL = f"""
WITH c AS ({CLASSIFIED_SQL}),
bars AS (SELECT response_id, count(*) AS n FROM ({PARSE_FEED_PAYLOADS_SQL}) GROUP BY 1)
SELECT run_id, vendor, status, count(*) AS n_responses,
       count(DISTINCT upper(regexp_replace(symbol, '^\\s+|\\s+$', '', 'g'))) AS n_symbols,
       count(*) FILTER (WHERE status = 200 AND n_fields IS NOT NULL) AS n_usable,
       coalesce(sum(bars.n), 0) AS n_bars
FROM c LEFT JOIN bars USING (response_id)
GROUP BY run_id, vendor, status
"""

UPSERT_DAILY_BARS_SQL = f"""
WITH target AS (
  SELECT symbol, date, open, high, low, close, volume, vendor FROM ({REBUILD_DAILY_BARS_SQL})
),
parsed AS (
  SELECT p.*, r.requested_at,
         CASE p.vendor WHEN 'nasdaq' THEN 0 WHEN 'alpha_vantage' THEN 1 ELSE 2 END AS vr
  FROM ({PARSE_FEED_PAYLOADS_SQL}) p JOIN feed_responses r USING (response_id)
),
winners AS (
  SELECT symbol, date, open, high, low, close, volume, vendor FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, date
              ORDER BY run_id, vr, requested_at, response_id, line_no) AS rn FROM parsed
  ) WHERE rn = 1
)
SELECT * FROM target
UNION ALL
SELECT w.* FROM winners w ANTI JOIN target t ON w.symbol = t.symbol AND w.date = t.date
"""
