"""Readers for the tables this library works on, with their fixed schemas.

Every table is a Parquet folder or file named after the table inside one data folder.
Reading with an explicit column list keeps column pruning at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

STOCK_PRICES_COLUMNS = [
    "symbol", "date", "open", "high", "low", "close", "volume",
    "ex_dividend", "split_ratio", "adj_open", "adj_high", "adj_low", "adj_close", "adj_volume",
    "vendor", "ingest_seq", "loaded_at",
]

STOCK_PRICES_DDL = (
    "symbol STRING, date STRING, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, "
    "volume DOUBLE, ex_dividend DOUBLE, split_ratio DOUBLE, adj_open DOUBLE, adj_high DOUBLE, "
    "adj_low DOUBLE, adj_close DOUBLE, adj_volume DOUBLE, vendor STRING, ingest_seq BIGINT, "
    "loaded_at TIMESTAMP_NTZ"
)

FEED_RESPONSES_DDL = (
    "response_id BIGINT, run_id BIGINT, vendor STRING, symbol STRING, requested_at TIMESTAMP_NTZ, "
    "status INT, body STRING"
)

HEADLINES_DDL = (
    "headline_id BIGINT, symbol STRING, published_at TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ, "
    "source STRING, headline STRING, summary STRING"
)

SENTIMENT_CALLS_DDL = (
    "call_id STRING, symbol STRING, as_of DATE, request STRING, requested_at TIMESTAMP_NTZ, "
    "status INT, response STRING, error STRING"
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of the data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def stock_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stock_prices").select(*STOCK_PRICES_COLUMNS)


def feed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_responses")


def securities(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "securities")


def holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "holdings")


def expected_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "expected_returns")


def covariances(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "covariances")


def headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "headlines")


def sentiment_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sentiment_calls")


def corporate_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "corporate_actions")


def portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "portfolios")


def fx_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fx_quotes")
