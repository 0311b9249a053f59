"""Price tables kept in a SQL database, read and appended through Spark's JDBC source.

The symbol filter of ``read_symbol_bars`` is pushed to the database as a bound predicate. A
database's default text type may not support pushed comparisons, so appends declare the symbol
column as a bounded VARCHAR.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_price_table(spark: SparkSession, url: str, table: str = "stock_prices",
                     properties: dict | None = None) -> DataFrame:
    """The whole price table of a database."""
    return spark.read.jdbc(url, table, properties=properties or {})


def read_symbol_bars(spark: SparkSession, url: str, symbol: str, table: str = "stock_prices",
                     properties: dict | None = None) -> DataFrame:
    """Every stored row of one symbol; the equality filter runs inside the database."""
    return read_price_table(spark, url, table, properties).where(F.col("symbol") == symbol)


def append_price_rows(df: DataFrame, url: str, table: str = "stock_prices",
                      properties: dict | None = None) -> None:
    """Append rows to the database table, creating it on first use."""
    (df.write.mode("append")
     .option("createTableColumnTypes", "symbol VARCHAR(16), vendor VARCHAR(16)")
     .jdbc(url, table, properties=properties or {}))
