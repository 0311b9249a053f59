"""Jobs over the landed price table: clean bars, indicators, features and table audits.

Each job takes a session and the folder that holds the tables, and returns a DataFrame.
Jobs that the signal pipeline persists (clean bars, quarantine, features) write their tables
under the session's shared folder and return the table as read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketframe.operators import adjusted as A
from marketframe.operators import bars as B
from marketframe.operators import indicators as I
from marketframe.session import fresh_dir
from marketframe.sources import tables
from marketframe.sources.sinks import write_bucketed, write_table


def clean_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean bars (first load wins), not persisted; the input of every indicator job."""
    return B.rebuild_daily_bars(tables.stock_prices(spark, data_dir))


def stored_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean bars in buckets of symbols, so that indicators need no shuffle."""
    return write_bucketed(clean_bars(spark, data_dir), fresh_dir(spark, "bars"), "symbol", ["date"])


def rebuild_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the quarantine of bad-dated rows and the clean bars table; return the bars."""
    write_table(B.quarantined_dates(tables.stock_prices(spark, data_dir)), fresh_dir(spark, "quarantine"))
    return stored_bars(spark, data_dir)


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.with_daily_return(clean_bars(spark, data_dir)).select(
        "symbol", "date", "close", "return")


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.with_moving_averages(clean_bars(spark, data_dir)).select(
        "symbol", "date", "close", "sma_20", "sma_50")


def ema_20(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.with_ema_20(clean_bars(spark, data_dir).select("symbol", "date", "close"))


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.with_volatility(clean_bars(spark, data_dir)).select(
        "symbol", "date", "close", "volatility")


def rsi_14(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.with_rsi(clean_bars(spark, data_dir).select("symbol", "date", "close"))


def macd(spark: SparkSession, data_dir: str) -> DataFrame:
    bars = I.in_blocks(clean_bars(spark, data_dir).select("symbol", "date", "close"))
    return I.with_macd(bars, block=I.BLOCK).drop(I.BLOCK)


def preprocess_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.preprocess_bars(clean_bars(spark, data_dir))


def features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows of all symbols, computed and not persisted."""
    return I.compute_features(clean_bars(spark, data_dir))


def compute_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table of all symbols and write it keyed by (symbol, date)."""
    out = fresh_dir(spark, "features")
    # The window stages already hash-partition by symbol, so only the in-file order is set.
    return write_table(features(spark, data_dir), out, sort_by=["symbol", "date"])


def latest_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.latest_rows(features(spark, data_dir))


def symbol_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.symbol_snapshot(clean_bars(spark, data_dir))


def bars_for_symbol(spark: SparkSession, data_dir: str, symbol: str = "QVX") -> DataFrame:
    """Every stored row of one symbol (default: the broad-market fund)."""
    return B.bars_for_symbol(tables.stock_prices(spark, data_dir), symbol)


def select_universe(spark: SparkSession, data_dir: str, symbols=None) -> DataFrame:
    """Clean bars of a symbol list; by default the securities that are still trading."""
    universe = (B.universe_from_list(spark, symbols) if symbols is not None
                else B.trading_universe(tables.securities(spark, data_dir)))
    return B.select_universe(clean_bars(spark, data_dir), universe)


def invalid_price_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rule-breaking rows as a quarantine table and return it."""
    report = B.invalid_price_rows(tables.stock_prices(spark, data_dir))
    return write_table(report, fresh_dir(spark, "invalid_price_rows"))


def duplicate_bar_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.duplicate_bar_report(tables.stock_prices(spark, data_dir))


def vendor_close_discrepancies(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.vendor_close_discrepancies(tables.stock_prices(spark, data_dir))


def symbol_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.symbol_coverage(tables.stock_prices(spark, data_dir))


def affected_symbols_since(spark: SparkSession, data_dir: str,
                           since: str = "2024-12-01 00:00:00") -> DataFrame:
    """Symbols touched by loads after ``since`` (default: the last month of loads)."""
    return B.affected_symbols_since(tables.stock_prices(spark, data_dir), since)


def adjust_prices(spark: SparkSession, data_dir: str, max_gap: int = 10) -> DataFrame:
    """Closes adjusted for splits and dividends, and the returns that a holder earned."""
    return A.adjust_prices(clean_bars(spark, data_dir), tables.corporate_actions(spark, data_dir),
                           max_gap)


def backfill_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date ranges without bars although the market was open, to be fetched next."""
    return B.backfill_plan(clean_bars(spark, data_dir), tables.securities(spark, data_dir))
