"""Risk jobs: correlations, portfolio return series, return moments and allocations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.operators import adjusted as A
from marketframe.operators import allocation as AL
from marketframe.operators import indicators as I
from marketframe.operators import portfolio as PF
from marketframe.operators import risk as R
from marketframe.operators import scenarios as SC
from marketframe.operators import series as S
from marketframe.plans.price_jobs import adjust_prices, clean_bars, features
from marketframe.session import fresh_dir, stored
from marketframe.sources import tables
from marketframe.sources.sinks import write_table

FEATURE_CORRELATION_COLUMNS = ["open", "high", "low", "close", "volume", "return", "sma_20",
                               "ema_20", "volatility", "sma_50", "rsi", "macd", "macd_signal"]


def _series(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.return_series(I.with_daily_return(clean_bars(spark, data_dir)))


def _total_return_series(adjusted: DataFrame) -> DataFrame:
    return S.return_series(adjusted.select("symbol", "date", F.col("total_return").alias("return")))


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = features(spark, data_dir).select(*FEATURE_CORRELATION_COLUMNS)
    return R.feature_correlation(stored(rows, "features"), FEATURE_CORRELATION_COLUMNS)


def asset_correlation(spark: SparkSession, data_dir: str, min_overlap: int = 60) -> DataFrame:
    pos = PF.positions(tables.holdings(spark, data_dir))
    return S.asset_correlation(R.co_held_pairs(pos), _series(spark, data_dir), min_overlap)


def top_correlated_pairs(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The strongest correlations within each portfolio; only pairs held now are correlated."""
    current = PF.current_holdings(tables.holdings(spark, data_dir))
    pairs = R.co_held_pairs(current, ["portfolio_id"])
    return R.top_correlated_pairs(current, S.asset_correlation(pairs, _series(spark, data_dir)), k)


def portfolio_daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    holdings = tables.holdings(spark, data_dir)
    return S.portfolio_daily_returns(holdings, PF.positions(holdings), _series(spark, data_dir))


def return_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.return_moments(PF.positions(tables.holdings(spark, data_dir)), _series(spark, data_dir))


def backtest_allocations(spark: SparkSession, data_dir: str, rf: float = 0.01) -> DataFrame:
    """Whether weights chosen from past returns would have beaten those held, snapshot by snapshot."""
    holdings = tables.holdings(spark, data_dir)
    series = _total_return_series(adjust_prices(spark, data_dir))
    return S.backtest_allocations(holdings, PF.positions(holdings), series, rf)


def max_sharpe_weights(spark: SparkSession, data_dir: str, rf: float = 0.01) -> DataFrame:
    mu = PF.resolved_mu(tables.expected_returns(spark, data_dir))
    cov = PF.resolved_cov(tables.covariances(spark, data_dir))
    return AL.max_sharpe_weights(AL.solver_inputs(mu, cov), rf)


def capped_max_sharpe_weights(spark: SparkSession, data_dir: str, rf: float = 0.01,
                              cap: float = 0.25) -> DataFrame:
    mu = PF.resolved_mu(tables.expected_returns(spark, data_dir))
    cov = PF.resolved_cov(tables.covariances(spark, data_dir))
    return AL.max_sharpe_weights(AL.solver_inputs(mu, cov), rf, cap)


def allocate_portfolios(spark: SparkSession, data_dir: str, rf: float = 0.01) -> DataFrame:
    """Risk job: feature correlations, estimated moments, max-Sharpe weights and their HHI."""
    out = fresh_dir(spark, "allocation")
    write_table(feature_correlation(spark, data_dir), f"{out}/feature_correlation")
    moments = stored(return_moments(spark, data_dir), "moments")
    weights = AL.with_hhi(AL.max_sharpe_weights(AL.moments_inputs(moments), rf))
    return write_table(weights, f"{out}/allocations")


def portfolio_value_at_risk(spark: SparkSession, data_dir: str, market: str = "QVX") -> DataFrame:
    """What each current portfolio would have lost on the worst days of the price history."""
    current = PF.current_holdings(tables.holdings(spark, data_dir))
    series = _total_return_series(adjust_prices(spark, data_dir))
    return SC.value_at_risk(SC.portfolio_scenarios(current, series, market))


def diversification_candidates(spark: SparkSession, data_dir: str, market: str = "QVX", k: int = 5,
                               min_overlap: int = 250) -> DataFrame:
    """The trading securities that moved least with each current portfolio."""
    current = PF.current_holdings(tables.holdings(spark, data_dir))
    series = _total_return_series(adjust_prices(spark, data_dir))
    trading = tables.securities(spark, data_dir).where("delisted_on IS NULL")
    return SC.diversification_candidates(SC.portfolio_scenarios(current, series, market), series, trading,
                                         k, min_overlap)


def rolling_beta(spark: SparkSession, data_dir: str, market: str = "QVX",
                 window: int = 60) -> DataFrame:
    """How strongly each symbol has moved with the market fund over the last ``window`` days."""
    return A.rolling_beta(adjust_prices(spark, data_dir), market, window)


def drawdown_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deepest fall of every symbol and every portfolio, with its dates.

    Adjusted prices feed both kinds of series, so they are written once and read back.
    """
    adjusted = stored(adjust_prices(spark, data_dir), "adjusted_prices")
    holdings = tables.holdings(spark, data_dir)
    daily = S.portfolio_daily_returns(holdings, PF.positions(holdings), _total_return_series(adjusted))
    symbols = adjusted.select(F.lit("symbol").alias("series_type"), F.col("symbol").alias("series_id"),
                              "date", F.col("adj_close").alias("value"))
    portfolios = A.portfolio_values(stored(daily, "portfolio_returns")).select(
        F.lit("portfolio").alias("series_type"), F.col("portfolio_id").alias("series_id"),
        "date", "value")
    return A.drawdowns(symbols.unionByName(portfolios))
