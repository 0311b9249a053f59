"""Streaming jobs over a data folder: each table is read as a file stream and run to the end.

In production the source folder receives new Parquet files as loads land; here each job
consumes what the folder holds (``availableNow``) and returns its maintained table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketframe.session import fresh_dir
from marketframe.sources import tables
from marketframe.streaming import feature_state as FS
from marketframe.streaming import incremental as S


def table_stream(spark: SparkSession, folder: str, name: str, ddl: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of one table inside ``folder``, kept as Parquet files or folders of them."""
    reader = spark.readStream.schema(ddl)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder}/{name}*.parquet")


def run_feature_updates(spark: SparkSession, source: DataFrame, work_dir: str) -> DataFrame:
    """Bring the features table under ``work_dir`` up to date with all arrived price rows."""
    handler = FS.write_updates(f"{work_dir}/features")
    S.start(FS.feature_updates(source), handler, f"{work_dir}/checkpoint").awaitTermination()
    return FS.read_features(spark, f"{work_dir}/features")


def stream_feature_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    source = table_stream(spark, data_dir, "stock_prices", tables.STOCK_PRICES_DDL)
    return run_feature_updates(spark, source, fresh_dir(spark, "stream_features"))


def run_ingest(spark: SparkSession, source: DataFrame, history: DataFrame,
               work_dir: str) -> DataFrame:
    handler = S.ingest_handler(spark, f"{work_dir}/staged", history, f"{work_dir}/landed",
                               f"{work_dir}/quarantine")
    S.start(source, handler, f"{work_dir}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{work_dir}/landed").select(*tables.STOCK_PRICES_COLUMNS)


def stream_ingest_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    source = table_stream(spark, data_dir, "feed_responses", tables.FEED_RESPONSES_DDL)
    return run_ingest(spark, source, tables.stock_prices(spark, data_dir),
                      fresh_dir(spark, "stream_ingest"))


def run_headline_requests(spark: SparkSession, source: DataFrame, work_dir: str) -> DataFrame:
    handler = S.headline_requests_handler(spark, f"{work_dir}/staged", f"{work_dir}/requests",
                                          f"{work_dir}/changes")
    S.start(source, handler, f"{work_dir}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{work_dir}/requests").select(
        "symbol", "day", "n_headlines", "headlines_text", "request", "request_key")


def stream_headline_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    source = table_stream(spark, data_dir, "headlines", tables.HEADLINES_DDL)
    return run_headline_requests(spark, source, fresh_dir(spark, "stream_headlines"))
