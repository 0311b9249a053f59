"""Reference SQL (DuckDB dialect) for the price-table jobs, used to test them.

Each constant states a job's result over the raw tables registered as views under their names,
independently of the DataFrame code. Exponential averages are stated as a recursive walk along
each symbol's bars, one step per bar, which is the definition the window scan must reproduce.
"""

# A bar date is valid when its trimmed text is YYYY-MM-DD and names a real day.
_BAR_DATE = (
    "CASE WHEN regexp_full_match(regexp_replace(date, '^\\s+|\\s+$', '', 'g'), "
    "'[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN CAST(try_strptime(regexp_replace(date, '^\\s+|\\s+$', '', 'g'), '%Y-%m-%d') AS DATE) END"
)


def _nan_null(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


DATED_PRICES_SQL = f"SELECT *, {_BAR_DATE} AS bar_date FROM stock_prices"

REBUILD_DAILY_BARS_SQL = f"""
SELECT symbol, bar_date AS date,
       {_nan_null('open')} AS open, {_nan_null('high')} AS high,
       {_nan_null('low')} AS low, {_nan_null('close')} AS close,
       CAST(round({_nan_null('volume')}) AS BIGINT) AS volume, vendor, ingest_seq
FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, bar_date ORDER BY ingest_seq) AS rn
  FROM ({DATED_PRICES_SQL}) WHERE bar_date IS NOT NULL
) WHERE rn = 1
"""

_W = "PARTITION BY symbol ORDER BY date"

DAILY_RETURNS_SQL = f"""
WITH bars AS ({REBUILD_DAILY_BARS_SQL})
SELECT symbol, date, close,
       close / NULLIF(lag(close) OVER ({_W}), 0) - 1 AS return
FROM bars
"""

MOVING_AVERAGES_SQL = f"""
WITH bars AS ({REBUILD_DAILY_BARS_SQL})
SELECT symbol, date, close,
  CASE WHEN count(close) OVER ({_W} ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) = 20
       THEN avg(close) OVER ({_W} ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS sma_20,
  CASE WHEN count(close) OVER ({_W} ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) = 50
       THEN avg(close) OVER ({_W} ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) END AS sma_50
FROM bars
"""

ROLLING_VOLATILITY_SQL = f"""
WITH bars AS ({REBUILD_DAILY_BARS_SQL})
SELECT symbol, date, close,
  CASE WHEN count(close) OVER ({_W} ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) = 20
       THEN stddev_samp(close) OVER ({_W} ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
  END AS volatility
FROM bars
"""

RSI_14_SQL = f"""
WITH bars AS ({REBUILD_DAILY_BARS_SQL}),
moves AS (
  SELECT symbol, date, close,
         coalesce(greatest(close - lag(close) OVER ({_W}), 0), 0) AS up,
         coalesce(greatest(lag(close) OVER ({_W}) - close, 0), 0) AS down,
         count(*) OVER ({_W} ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS n
  FROM bars
), means AS (
  SELECT symbol, date, close, n,
         avg(up) OVER ({_W} ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS gain,
         avg(down) OVER ({_W} ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS loss
  FROM moves
)
SELECT symbol, date, close,
       CASE WHEN n = 14 THEN 100 * gain / NULLIF(gain + loss, 0) END AS rsi
FROM means
"""

BARS_FOR_SYMBOL_SQL = "SELECT * FROM stock_prices WHERE symbol = 'QVX'"

SELECT_UNIVERSE_SQL = f"""
WITH bars AS ({REBUILD_DAILY_BARS_SQL})
SELECT * FROM bars
WHERE symbol IN (SELECT symbol FROM securities WHERE delisted_on IS NULL)
"""

INVALID_PRICE_ROWS_SQL = f"""
WITH checked AS (
  SELECT ingest_seq, symbol, date, vendor,
    list_filter([
      CASE WHEN bar_date IS NULL THEN 'bad_date' END,
      CASE WHEN {_nan_null('volume')} IS NULL OR volume < 0 THEN 'bad_volume' END,
      CASE WHEN {_nan_null('high')} < {_nan_null('low')} THEN 'high_below_low' END,
      CASE WHEN {_nan_null('open')} <= 0 OR {_nan_null('high')} <= 0
             OR {_nan_null('low')} <= 0 OR {_nan_null('close')} <= 0
           THEN 'non_positive_price' END,
      CASE WHEN {_nan_null('open')} IS NULL OR {_nan_null('high')} IS NULL
             OR {_nan_null('low')} IS NULL OR {_nan_null('close')} IS NULL
           THEN 'null_price' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM ({DATED_PRICES_SQL})
)
SELECT DISTINCT ON (ingest_seq) ingest_seq, symbol, date, vendor, reasons
FROM checked WHERE len(reasons) > 0
"""

DUPLICATE_BAR_REPORT_SQL = f"""
SELECT symbol, bar_date AS date,
       count(DISTINCT ingest_seq) AS n_loads,
       count(DISTINCT vendor) AS n_vendors,
       count(DISTINCT {_nan_null('close')}) AS n_closes,
       min({_nan_null('close')}) AS min_close,
       max({_nan_null('close')}) AS max_close,
       arg_min(struct_pack(c := {_nan_null('close')}), ingest_seq).c AS kept_close
FROM ({DATED_PRICES_SQL})
WHERE bar_date IS NOT NULL
GROUP BY symbol, bar_date
HAVING count(DISTINCT ingest_seq) >= 2
"""

VENDOR_CLOSE_DISCREPANCIES_SQL = f"""
WITH firsts AS (
  SELECT symbol, bar_date AS date, vendor,
         arg_min(struct_pack(c := {_nan_null('close')}), ingest_seq).c AS close
  FROM ({DATED_PRICES_SQL})
  WHERE bar_date IS NOT NULL
  GROUP BY symbol, bar_date, vendor
)
SELECT n.symbol, n.date, n.close AS nasdaq_close, a.close AS alpha_vantage_close,
       a.close - n.close AS diff
FROM firsts n JOIN firsts a ON n.symbol = a.symbol AND n.date = a.date
WHERE n.vendor = 'nasdaq' AND a.vendor = 'alpha_vantage'
  AND n.close IS NOT NULL AND a.close IS NOT NULL AND n.close <> a.close
"""

SYMBOL_COVERAGE_SQL = f"""
SELECT symbol, vendor, count(*) AS n_rows, count(DISTINCT bar_date) AS n_dates,
       min(bar_date) AS first_date, max(bar_date) AS last_date,
       count(DISTINCT loaded_at) AS n_loads, max(loaded_at) AS last_loaded_at
FROM ({DATED_PRICES_SQL})
GROUP BY symbol, vendor
"""

AFFECTED_SYMBOLS_SINCE_SQL = f"""
WITH dated AS ({DATED_PRICES_SQL}),
new_rows AS (
  SELECT symbol, count(*) AS n_new_rows, min(bar_date) AS earliest_date
  FROM dated WHERE loaded_at > TIMESTAMP '2024-12-01 00:00:00' GROUP BY symbol
),
winners AS (
  SELECT symbol, bar_date, arg_min(loaded_at, ingest_seq) AS win_loaded_at
  FROM dated WHERE bar_date IS NOT NULL GROUP BY symbol, bar_date
),
changed AS (
  SELECT symbol, count(*) AS n_changed_bars, min(bar_date) AS first_changed_date
  FROM winners WHERE win_loaded_at > TIMESTAMP '2024-12-01 00:00:00' GROUP BY symbol
)
SELECT n.symbol, n.n_new_rows, n.earliest_date,
       coalesce(c.n_changed_bars, 0) AS n_changed_bars, c.first_changed_date
FROM new_rows n LEFT JOIN changed c USING (symbol)
"""


def _ema_step(prev: str, gap: str, x: str, span: int) -> str:
    """One exponential-average step in SQL, with the missing-value rule of the indicator."""
    a = 2.0 / (span + 1)
    k = f"pow({1 - a!r}, {gap} + 1)"
    return (f"CASE WHEN {x} IS NULL THEN {prev} WHEN {prev} IS NULL THEN {x} "
            f"ELSE ({k} * {prev} + {a!r} * {x}) / ({k} + {a!r}) END")


# Exponential averages as a recursive walk along each symbol's bars (one step per bar).
_EMA_WALK_SQL = f"""
WITH RECURSIVE b AS (
  SELECT symbol, date, close, row_number() OVER ({_W}) AS rn FROM ({REBUILD_DAILY_BARS_SQL})
),
r AS (
  SELECT symbol, rn, date, close, close AS e20, close AS e12, close AS e26,
         close - close AS macd, close - close AS sig, 0 AS g
  FROM b WHERE rn = 1
  UNION ALL
  SELECT b.symbol, b.rn, b.date, b.close,
         {_ema_step('r.e20', 'r.g', 'b.close', 20)},
         {_ema_step('r.e12', 'r.g', 'b.close', 12)},
         {_ema_step('r.e26', 'r.g', 'b.close', 26)},
         {_ema_step('r.e12', 'r.g', 'b.close', 12)} - {_ema_step('r.e26', 'r.g', 'b.close', 26)},
         {_ema_step('r.sig', '0', '((' + _ema_step('r.e12', 'r.g', 'b.close', 12) + ') - ('
                    + _ema_step('r.e26', 'r.g', 'b.close', 26) + '))', 9)},
         CASE WHEN b.close IS NULL AND r.e20 IS NOT NULL THEN r.g + 1 ELSE 0 END
  FROM r JOIN b ON b.symbol = r.symbol AND b.rn = r.rn + 1
)
"""

EMA_20_SQL = _EMA_WALK_SQL + "SELECT symbol, date, close, e20 AS ema_20 FROM r"

MACD_SQL = _EMA_WALK_SQL + "SELECT symbol, date, close, macd, sig AS macd_signal FROM r"


def _walk(name: str, source: str, column: str, span: int) -> str:
    """A recursive CTE ``name(symbol, rn, e)``: the exponential average of ``column``."""
    step = _ema_step("w.e", "w.g", f"s.{column}", span)
    return f"""{name} AS (
  SELECT symbol, rn, {column} AS e, 0 AS g FROM {source} WHERE rn = 1
  UNION ALL
  SELECT s.symbol, s.rn, {step},
         CASE WHEN s.{column} IS NULL AND w.e IS NOT NULL THEN w.g + 1 ELSE 0 END
  FROM {name} w JOIN {source} s ON s.symbol = w.symbol AND s.rn = w.rn + 1
)"""


def _full(agg: str, column: str, n: int) -> str:
    frame = f"({_W} ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"
    return f"CASE WHEN count({column}) OVER {frame} = {n} THEN {agg}({column}) OVER {frame} END"


_STAGE_ONE_CTES = f"""
bars AS (SELECT *, row_number() OVER ({_W}) AS rn FROM ({REBUILD_DAILY_BARS_SQL})),
{_walk('w20', 'bars', 'close', 20)},
s1 AS (
  SELECT b.symbol, b.date, b.open, b.high, b.low, b.close, b.volume,
         b.close / NULLIF(lag(b.close) OVER ({_W}), 0) - 1 AS return,
         {_full('avg', 'close', 20)} AS sma_20,
         w20.e AS ema_20,
         {_full('stddev_samp', 'close', 20)} AS volatility
  FROM bars b JOIN w20 USING (symbol, rn)
),
p1 AS (
  SELECT * FROM s1
  WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
    AND volume IS NOT NULL AND return IS NOT NULL AND sma_20 IS NOT NULL
    AND ema_20 IS NOT NULL AND volatility IS NOT NULL
)"""

PREPROCESS_BARS_SQL = f"WITH RECURSIVE {_STAGE_ONE_CTES}\nSELECT * FROM p1"

_FEATURE_CTES = f"""{_STAGE_ONE_CTES},
p1n AS (SELECT *, row_number() OVER ({_W}) AS rn FROM p1),
{_walk('w12', 'p1n', 'close', 12)},
{_walk('w26', 'p1n', 'close', 26)},
m AS (
  SELECT p.*, w12.e - w26.e AS macd
  FROM p1n p JOIN w12 USING (symbol, rn) JOIN w26 USING (symbol, rn)
),
{_walk('w9', 'm', 'macd', 9)},
d AS (
  SELECT m.*, w9.e AS macd_signal,
         coalesce(greatest(m.close - lag(m.close) OVER ({_W}), 0), 0) AS up,
         coalesce(greatest(lag(m.close) OVER ({_W}) - m.close, 0), 0) AS down
  FROM m JOIN w9 USING (symbol, rn)
),
s2 AS (
  SELECT symbol, date, open, high, low, close, volume, return, sma_20, ema_20, volatility,
         {_full('avg', 'close', 50)} AS sma_50,
         CASE WHEN count(*) OVER ({_W} ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) = 14
              THEN avg(up) OVER ({_W} ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) END AS gain,
         CASE WHEN count(*) OVER ({_W} ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) = 14
              THEN avg(down) OVER ({_W} ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) END AS loss,
         macd, macd_signal
  FROM d
),
features AS (
  SELECT symbol, date, open, high, low, close, volume, return, sma_20, ema_20, volatility,
         sma_50, 100 * gain / NULLIF(gain + loss, 0) AS rsi, macd, macd_signal
  FROM s2
  WHERE sma_50 IS NOT NULL AND gain IS NOT NULL AND gain + loss <> 0
    AND macd IS NOT NULL AND macd_signal IS NOT NULL
)"""

# The feature pipeline as CTEs ending in ``features``, for statements built on top of it.
FEATURE_CTES = _FEATURE_CTES

COMPUTE_FEATURES_SQL = f"WITH RECURSIVE {_FEATURE_CTES}\nSELECT * FROM features"

LATEST_FEATURE_ROWS_SQL = f"""WITH RECURSIVE {_FEATURE_CTES}
SELECT * EXCLUDE (rk) FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS rk FROM features
) WHERE rk = 1"""

SYMBOL_SNAPSHOT_SQL = f"""WITH RECURSIVE {_STAGE_ONE_CTES}
SELECT symbol, date, close, return, sma_20, volatility FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS rk FROM p1
) WHERE rk = 1"""

TRAINING_FRAME_SQL = f"""WITH RECURSIVE {_FEATURE_CTES}
SELECT symbol, date, sma_20, ema_20, volatility, sma_50, rsi, macd, macd_signal,
       close AS label
FROM features"""

FORWARD_RETURN_LABEL_SQL = f"""WITH RECURSIVE {_FEATURE_CTES},
ahead AS (SELECT symbol, date, lead(close, 1) OVER ({_W}) AS nxt FROM bars)
SELECT f.symbol, f.date, f.close, a.nxt / NULLIF(f.close, 0) - 1 AS forward_return
FROM features f JOIN ahead a USING (symbol, date)"""

SMA_FORECAST_ERRORS_SQL = f"""WITH RECURSIVE {_FEATURE_CTES}
SELECT symbol, count(*) AS n, avg((close - sma_20) * (close - sma_20)) AS mse,
       avg(abs(close - sma_20)) AS mae,
       CASE WHEN var_pop(close) * count(*) > 0
            THEN 1 - sum((close - sma_20) * (close - sma_20)) / (var_pop(close) * count(*))
            WHEN sum((close - sma_20) * (close - sma_20)) = 0 THEN 1.0 ELSE 0.0 END AS r2
FROM features GROUP BY symbol"""
