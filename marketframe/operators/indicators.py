"""Technical indicators for every symbol at once, as window expressions.

A symbol's series is its clean bars in ascending date; windows count bars, not days, and are
partitioned by symbol, so all indicators of both stages share one hash exchange on ``symbol``.
A symbol's series is bounded by its trading calendar (about 250 bars a year), which keeps every
window partition small however large the price table grows.

Stage one (``preprocess_bars``) adds return, 20-bar mean, 20-span EMA and 20-bar volatility on the
full series and drops incomplete rows. Stage two (``compute_features``) treats the survivors as a
new series and adds the 50-bar mean, 14-bar RSI and MACD, dropping rows again, so a clean series
of n bars yields n - 68 feature rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions.ema import with_ema

KEYS = ("symbol",)
ORDER = "date"
OHLCV = ["open", "high", "low", "close", "volume"]
STAGE_ONE = ["return", "sma_20", "ema_20", "volatility"]
STAGE_TWO = ["sma_50", "rsi", "macd", "macd_signal"]
FEATURE_COLUMNS = ["symbol", "date", *OHLCV, *STAGE_ONE, *STAGE_TWO]
MODEL_FEATURES = ["sma_20", "ema_20", "volatility", "sma_50", "rsi", "macd", "macd_signal"]


#: Blocks of 1,024 days, which cut a series for exponential averages. Windows ordered by block and date
#: see the same order as by date alone, and share one sort with the averages.
BLOCK = "__block"
IN_BLOCKS = (BLOCK, ORDER)


def in_blocks(bars: DataFrame) -> DataFrame:
    """The bars with the column BLOCK."""
    return bars.withColumn(BLOCK, F.shiftright(F.unix_date(ORDER), 10))


def _window(keys: Sequence[str] = KEYS, order: str | Sequence[str] = ORDER):
    return Window.partitionBy(*keys).orderBy(*([order] if isinstance(order, str) else order))


def _trailing(n: int, keys: Sequence[str] = KEYS, order: str | Sequence[str] = ORDER):
    return _window(keys, order).rowsBetween(-(n - 1), Window.currentRow)


def simple_return(close: str = "close", keys=KEYS, order=ORDER) -> Column:
    """close / previous bar's close - 1; NULL on the first bar, next to a NULL, or after a 0."""
    prev = F.lag(close).over(_window(keys, order))
    return F.try_divide(F.col(close), F.when(prev != 0, prev)) - F.lit(1.0)


def full_window(agg, col: str, n: int, keys=KEYS, order=ORDER) -> Column:
    """Aggregate over this bar and the n - 1 before it; NULL unless all n values are present."""
    frame = _trailing(n, keys, order)
    return F.when(F.count(col).over(frame) == n, agg(col).over(frame))


def sma(col: str, n: int, keys=KEYS, order=ORDER) -> Column:
    return full_window(F.avg, col, n, keys, order)


def rolling_std(col: str, n: int, keys=KEYS, order=ORDER) -> Column:
    """Sample standard deviation (divisor n - 1) of the last n values."""
    return full_window(F.stddev_samp, col, n, keys, order)


def with_rsi(df: DataFrame, n: int = 14, close: str = "close", out: str = "rsi",
             keys=KEYS, order=ORDER) -> DataFrame:
    """RSI on simple means of gains and losses; a missing change counts as no gain, no loss."""
    w = _window(keys, order)
    frame = _trailing(n, keys, order)
    delta = F.col(close) - F.lag(close).over(w)
    df = df.withColumns({
        "__gain": F.coalesce(F.greatest(delta, F.lit(0.0)), F.lit(0.0)),
        "__loss": F.coalesce(F.greatest(-delta, F.lit(0.0)), F.lit(0.0)),
    })
    have_all = F.count(F.lit(1)).over(frame) == n
    gain = F.when(have_all, F.avg("__gain").over(frame))
    loss = F.when(have_all, F.avg("__loss").over(frame))
    return (
        df.withColumns({"__g": gain, "__l": loss})
        .withColumn(out, F.lit(100.0) * F.try_divide(F.col("__g"), F.col("__g") + F.col("__l")))
        .drop("__gain", "__loss", "__g", "__l")
    )


def with_macd(df: DataFrame, close: str = "close", short: int = 12, long: int = 26,
              signal: int = 9, keys=KEYS, order=ORDER, block: str | None = None) -> DataFrame:
    """MACD line (short EMA - long EMA) and its signal line (EMA of the MACD line)."""
    df = with_ema(df, close, {"__ema_s": short, "__ema_l": long}, keys, order, block)
    df = df.withColumn("macd", F.col("__ema_s") - F.col("__ema_l")).drop("__ema_s", "__ema_l")
    return with_ema(df, "macd", {"macd_signal": signal}, keys, order, block)


def with_daily_return(bars: DataFrame) -> DataFrame:
    return bars.withColumn("return", simple_return())


def with_moving_averages(bars: DataFrame) -> DataFrame:
    return bars.withColumns({"sma_20": sma("close", 20), "sma_50": sma("close", 50)})


def with_volatility(bars: DataFrame, n: int = 20) -> DataFrame:
    return bars.withColumn("volatility", rolling_std("close", n))


def with_ema_20(bars: DataFrame) -> DataFrame:
    return with_ema(in_blocks(bars), "close", {"ema_20": 20}, block=BLOCK).drop(BLOCK)


def _with_rolling_values(bars: DataFrame) -> DataFrame:
    return bars.select("symbol", "date", BLOCK, *OHLCV).withColumns({
        "return": simple_return(order=IN_BLOCKS),
        "sma_20": sma("close", 20, order=IN_BLOCKS),
        "volatility": rolling_std("close", 20, order=IN_BLOCKS),
    })


def _stage_one(bars: DataFrame) -> DataFrame:
    df = with_ema(_with_rolling_values(in_blocks(bars)), "close", {"ema_20": 20}, block=BLOCK)
    return df.na.drop(how="any", subset=OHLCV + STAGE_ONE)


def preprocess_bars(bars: DataFrame) -> DataFrame:
    """Stage one: return, sma_20, ema_20 and volatility on the full series, then complete rows."""
    return _stage_one(bars).select("symbol", "date", *OHLCV, *STAGE_ONE)


def _averaged(values: np.ndarray, span: int) -> np.ndarray:
    """Exponential average; a missing value keeps the one before."""
    return pd.Series(values).ewm(span=span, adjust=False).mean().to_numpy()


def _trailing_means(values: np.ndarray, n: int) -> np.ndarray:
    """For every place from the n-th on, the mean of its value and the n - 1 before it.

    Values are added from the oldest on, as windows add them, so that both give the same digits.
    """
    total, places = 0.0, len(values) - n + 1
    for first in range(n):
        total = total + values[first:first + places]
    return total / n


def _complete(rows: pa.Table, added: dict[str, np.ndarray]) -> pa.Table:
    """The rows with more columns, without those that lack any value."""
    for name, values in added.items():
        rows = rows.append_column(name, pa.array(values))
    known = [~np.isnan(rows[c].to_numpy().astype(float)) for c in rows.column_names if c not in ("symbol", "date")]
    return rows.filter(pa.array(np.logical_and.reduce(known)))


def _symbol_features(rows: pa.Table) -> pa.Table:
    """Both stages for one symbol's bars, which have their returns."""
    rows = rows.sort_by("date")
    close = rows["close"].to_numpy().astype(float)
    mean, deviation = np.full((2, len(close)), np.nan)
    if len(close) >= 20:
        last = np.lib.stride_tricks.sliding_window_view(close, 20)
        mean[19:] = _trailing_means(close, 20)
        # Distances from the newest close are exactly 0 where the price stood still.
        deviation[19:] = (last - last[:, -1:]).std(axis=1, ddof=1)
    rows = _complete(rows, {"sma_20": mean, "ema_20": _averaged(close, 20), "volatility": deviation})
    close, added = rows["close"].to_numpy().astype(float), np.full((len(STAGE_TWO), len(rows)), np.nan)
    if len(close) >= 50:
        added[0, 49:] = _trailing_means(close, 50)
        moves = np.diff(close, prepend=close[0])
        gains, losses = (_trailing_means(np.maximum(m, 0), 14) for m in (moves, -moves))
        added[1, 13:] = 100 * np.divide(gains, gains + losses, out=np.full(len(gains), np.nan),
                                        where=gains + losses != 0)
        added[2] = _averaged(close, 12) - _averaged(close, 26)
        added[3] = _averaged(added[2], 9)
    return _complete(rows, dict(zip(STAGE_TWO, added, strict=True))).select(FEATURE_COLUMNS)


def compute_features(bars: DataFrame) -> DataFrame:
    """Stage two on stage one's rows as a new series: sma_50, rsi, macd, macd_signal.

    All rolling values of a symbol are found in one pass over its series, which costs far less than a
    window for each of their parts.
    """
    rows = with_daily_return(bars.select("symbol", "date", *OHLCV))
    kinds = {field.name: field.dataType.simpleString() for field in rows.schema}
    schema = ", ".join(f"`{c}` {kinds.get(c, 'double')}" for c in FEATURE_COLUMNS)
    return rows.groupBy("symbol").applyInArrow(_symbol_features, schema)


def latest_rows(df: DataFrame, keys: Sequence[str] = KEYS, order: str = ORDER) -> DataFrame:
    """Each key's row with the greatest ``order`` value, all columns unchanged.

    An aggregate with ``max_by`` keeps one row per key in the partial step, so it never
    materialises a whole series the way a ranking window would.
    """
    others = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*others), F.col(order)).alias("__r"))
    return picked.select(*keys, *[F.col(f"__r.{c}").alias(c) for c in others])


def symbol_snapshot(bars: DataFrame) -> DataFrame:
    """Latest close, return, 20-bar mean and volatility of every symbol that completes stage one.

    The exponential average is left out: a row with a 20-bar mean always has one.
    """
    columns = ["return", "sma_20", "volatility"]
    complete = _with_rolling_values(in_blocks(bars)).na.drop(how="any", subset=OHLCV + columns)
    return latest_rows(complete.select("symbol", "date", "close", *columns))
