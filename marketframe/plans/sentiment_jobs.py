"""Jobs over news headlines and the sentiment-model call log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.operators import indicators as I
from marketframe.operators import portfolio as PF
from marketframe.operators import sentiment as SN
from marketframe.plans.price_jobs import clean_bars
from marketframe.sources import tables


def sentiment_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return SN.sentiment_requests(tables.headlines(spark, data_dir))


def extract_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return SN.extract_sentiment(tables.sentiment_calls(spark, data_dir)).drop("usable_at")


def sentiment_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    return SN.sentiment_direction(SN.extract_sentiment(tables.sentiment_calls(spark, data_dir)))


def latest_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stand-in prediction: each symbol's latest non-NULL daily return."""
    returns = I.with_daily_return(clean_bars(spark, data_dir)).where(F.col("return").isNotNull())
    return I.latest_rows(returns.select("symbol", "date", "return")).select(
        "symbol", F.col("return").alias("predicted_return"))


def adjust_weights(spark: SparkSession, data_dir: str, step: float = 0.1) -> DataFrame:
    """Tilt current holdings by the latest market direction and the stand-in predictions."""
    current = PF.current_holdings(tables.holdings(spark, data_dir))
    directions = SN.sentiment_direction(
        SN.extract_sentiment(tables.sentiment_calls(spark, data_dir)))
    return SN.adjust_weights(current, latest_returns(spark, data_dir),
                             SN.market_direction(directions), step)
