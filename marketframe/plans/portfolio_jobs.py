"""Jobs over holdings snapshots and the return and covariance assumptions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketframe.operators import portfolio as PF
from marketframe.sources import tables


def _positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return PF.positions(tables.holdings(spark, data_dir))


def current_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    return PF.current_holdings(tables.holdings(spark, data_dir))


def portfolio_hhi(spark: SparkSession, data_dir: str) -> DataFrame:
    return PF.portfolio_hhi(tables.holdings(spark, data_dir))


def equal_weight_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    return PF.equal_weight_portfolios(tables.holdings(spark, data_dir))


def weight_constraint_check(spark: SparkSession, data_dir: str, tol: float = 0.001) -> DataFrame:
    return PF.weight_constraint_check(tables.holdings(spark, data_dir), tol)


def unknown_holding_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    return PF.unknown_holding_symbols(tables.holdings(spark, data_dir),
                                      tables.securities(spark, data_dir))


def portfolio_expected_return(spark: SparkSession, data_dir: str) -> DataFrame:
    return PF.expected_return(_positions(spark, data_dir),
                              PF.resolved_mu(tables.expected_returns(spark, data_dir)))


def portfolio_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    return PF.variance(_positions(spark, data_dir),
                       PF.resolved_cov(tables.covariances(spark, data_dir)))


def portfolio_sharpe(spark: SparkSession, data_dir: str, rf: float = 0.01) -> DataFrame:
    pos = _positions(spark, data_dir)
    ret = PF.expected_return(pos, PF.resolved_mu(tables.expected_returns(spark, data_dir)))
    var = PF.variance(pos, PF.resolved_cov(tables.covariances(spark, data_dir)))
    return PF.sharpe(ret, var, rf)


def portfolio_risk_summary(spark: SparkSession, data_dir: str, rf: float = 0.01) -> DataFrame:
    return PF.risk_summary(_positions(spark, data_dir),
                           PF.resolved_mu(tables.expected_returns(spark, data_dir)),
                           PF.resolved_cov(tables.covariances(spark, data_dir)), rf)


def concentration_report(spark: SparkSession, data_dir: str,
                         threshold: float = 0.25) -> DataFrame:
    return PF.concentration_report(_positions(spark, data_dir), threshold)


def risk_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which positions and sectors carry each portfolio's risk."""
    return PF.risk_contributions(_positions(spark, data_dir),
                                 PF.resolved_cov(tables.covariances(spark, data_dir)),
                                 tables.securities(spark, data_dir))
