"""Jobs that judge holdings and signals by adjusted prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketframe.operators import portfolio as PF
from marketframe.operators import sentiment as SN
from marketframe.operators import valuation as V
from marketframe.plans.price_jobs import adjust_prices
from marketframe.session import stored
from marketframe.sources import tables


def _adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored(adjust_prices(spark, data_dir).select("symbol", "date", "adj_close"), "adjusted_prices")


def revalue_portfolios(spark: SparkSession, data_dir: str, max_gap: int = 10) -> DataFrame:
    """Every portfolio's latest weights after prices and exchange rates have moved since."""
    return V.revalue_portfolios(
        PF.current_holdings(tables.holdings(spark, data_dir)), _adjusted(spark, data_dir),
        tables.securities(spark, data_dir), tables.portfolios(spark, data_dir),
        tables.fx_quotes(spark, data_dir), max_gap)


def sentiment_event_study(spark: SparkSession, data_dir: str, market: str = "QVX") -> DataFrame:
    """Whether prices rose more after days whose sentiment said increase than after the others."""
    directions = SN.sentiment_direction(SN.extract_sentiment(tables.sentiment_calls(spark, data_dir)))
    return V.event_study(directions, _adjusted(spark, data_dir), market)
