"""Reference SQL (DuckDB dialect) for the sentiment jobs, used to test them."""

from marketframe.operators.portfolio_sql import CURRENT_HOLDINGS_SQL
from marketframe.operators.price_sql import DAILY_RETURNS_SQL

_CONTENT_OK = """(status = 200 AND CASE WHEN json_valid(response)
  THEN json_type(response, '$.choices[0].message.content') = 'VARCHAR' ELSE false END)"""

EXTRACT_SENTIMENT_SQL = f"""
WITH a AS (
  SELECT *, {_CONTENT_OK} AS usable,
         CASE WHEN {_CONTENT_OK} THEN json_extract_string(response, '$.choices[0].message.content') END AS content
  FROM sentiment_calls
)
SELECT call_id,
       arg_max(symbol, requested_at) AS symbol,
       arg_max(as_of, requested_at) AS as_of,
       count(*) AS n_attempts,
       regexp_replace(arg_max(content, requested_at) FILTER (WHERE usable),
                      '^\\s+|\\s+$', '', 'g') AS sentiment,
       CASE WHEN count(*) FILTER (WHERE usable) = 0
            THEN arg_max(struct_pack(e := error), requested_at).e END AS last_error
FROM a GROUP BY call_id
"""

SENTIMENT_DIRECTION_SQL = f"""
WITH a AS (
  SELECT *, {_CONTENT_OK} AS usable,
         CASE WHEN {_CONTENT_OK} THEN json_extract_string(response, '$.choices[0].message.content') END AS content
  FROM sentiment_calls
),
calls AS (
  SELECT call_id, arg_max(symbol, requested_at) AS symbol, arg_max(as_of, requested_at) AS as_of,
         max(requested_at) FILTER (WHERE usable) AS usable_at,
         regexp_replace(arg_max(content, requested_at) FILTER (WHERE usable),
                        '^\\s+|\\s+$', '', 'g') AS sentiment
  FROM a GROUP BY call_id
)
SELECT symbol, as_of, call_id, sentiment, coalesce(contains(sentiment, 'positive'), false)
FROM (SELECT *, row_number() OVER (PARTITION BY symbol, as_of
                ORDER BY usable_at DESC NULLS LAST, call_id) AS rn FROM calls)
WHERE rn = 1
"""

SENTIMENT_REQUESTS_SQL = """
WITH h AS (
  SELECT DISTINCT ON (headline_id) symbol, CAST(published_at AS DATE) AS day, published_at,
         regexp_replace(regexp_replace(headline, '[\\s\\x{00A0}\\x{2007}\\x{202F}\\x{2028}\\x{2029}\\x{3000}\\x{1680}\\x{2000}-\\x{200A}\\x{205F}\\x{0085}]+', ' ', 'g'), '^ | $', '', 'g') AS text
  FROM headlines
),
t AS (SELECT symbol, day, text, min(published_at) AS first_seen FROM h GROUP BY ALL),
g AS (
  SELECT symbol, day, count(*) AS n_headlines,
         string_agg(text, chr(10) ORDER BY first_seen, text) AS headlines_text
  FROM t GROUP BY ALL
)
SELECT symbol, day, n_headlines, headlines_text, request, sha256(request) AS request_key
FROM (
  SELECT *, CAST(to_json({'model': 'gpt-3.5-turbo', 'messages': [
           {'role': 'system', 'content': 'You rate how news moves share prices.'},
           {'role': 'user', 'content': 'Say in one sentence whether these headlines are positive for the price, and why:' || chr(10) || headlines_text}]}) AS VARCHAR) AS request
  FROM g
)
"""

ADJUST_WEIGHTS_SQL = f"""
WITH cur AS ({CURRENT_HOLDINGS_SQL}),
r AS (
  SELECT symbol, arg_max(return, date) AS predicted_return
  FROM ({DAILY_RETURNS_SQL}) WHERE return IS NOT NULL GROUP BY symbol
),
dir AS (
  SELECT coalesce((SELECT arg_max(increase, as_of) FROM ({SENTIMENT_DIRECTION_SQL})
                   d(symbol, as_of, call_id, sentiment, increase)
                   WHERE symbol IS NULL AND sentiment IS NOT NULL), false) AS inc
),
adj AS (
  SELECT cur.portfolio_id, cur.symbol, cur.weight AS old_weight, r.predicted_return,
         CASE WHEN dir.inc AND r.predicted_return > 0 THEN cur.weight * 1.1
              WHEN NOT dir.inc AND r.predicted_return < 0 THEN cur.weight * 0.9
              ELSE cur.weight END AS a
  FROM cur LEFT JOIN r USING (symbol) CROSS JOIN dir
)
SELECT portfolio_id, symbol, old_weight, predicted_return,
       a / NULLIF(sum(a) OVER (PARTITION BY portfolio_id), 0) AS new_weight
FROM adj
"""
