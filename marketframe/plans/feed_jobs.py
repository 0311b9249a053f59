"""Jobs over the raw vendor responses: parsing, rejects, fetch summary, landing and merging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.operators import bars as B
from marketframe.operators import indicators as I
from marketframe.plans import ingest
from marketframe.session import fresh_dir
from marketframe.sources import feeds, tables
from marketframe.sources.landed_csv import read_vendor_csv
from marketframe.sources.sinks import write_table


def parse_feed_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.parse_feed_payloads(tables.feed_responses(spark, data_dir))


def feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.feed_rejects(tables.feed_responses(spark, data_dir))


def feed_fetch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.feed_fetch_summary(tables.feed_responses(spark, data_dir))


def ingest_vendor_feeds(spark: SparkSession, data_dir: str, landed_path: str | None = None,
                        quarantine_path: str | None = None) -> DataFrame:
    """Land the responses into the price table (a fresh landing folder unless one is given)."""
    run_dir = fresh_dir(spark, "ingest")
    return ingest.ingest_vendor_feeds(
        spark, tables.feed_responses(spark, data_dir), tables.stock_prices(spark, data_dir),
        landed_path or f"{run_dir}/landed", quarantine_path or f"{run_dir}/quarantine")


def upsert_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge newly parsed bars into the clean bars table and write the merged table."""
    target = B.rebuild_daily_bars(tables.stock_prices(spark, data_dir))
    responses = tables.feed_responses(spark, data_dir)
    source = feeds.parsed_bars(feeds.data_lines(feeds.classify_responses(responses)),
                               keep=("requested_at",))
    merged = ingest.merge_new_bars(target, source)
    return write_table(merged, fresh_dir(spark, "bars_merged"),
                       cluster_by=["symbol"], sort_by=["symbol", "date"])


def scan_vendor_folder(spark: SparkSession, folder: str, vendor: str) -> DataFrame:
    """Read landed vendor CSV files laid out as ``symbol=<S>/<name>.csv`` under ``folder``."""
    return read_vendor_csv(spark, folder, vendor)


def refresh_from_feeds(spark: SparkSession, data_dir: str, landed_path: str | None = None,
                       quarantine_path: str | None = None) -> DataFrame:
    """Land the latest responses and rebuild the clean bars and features over the whole history.

    ``from_feed`` marks bars that the price table lacked before. As the first load wins, those are
    the bars whose row was numbered after the last one of the history.
    """
    out = fresh_dir(spark, "refresh")
    landed = landed_path or f"{out}/landed"
    ingest_vendor_feeds(spark, data_dir, landed, quarantine_path or f"{out}/quarantine")
    history = tables.stock_prices(spark, data_dir)
    bars = write_table(B.rebuild_daily_bars(ingest.price_table(spark, history, landed)),
                       f"{out}/bars", cluster_by=["symbol"], sort_by=["symbol", "date"])
    new = (bars.crossJoin(F.broadcast(ingest.history_max_seq(history)))
           .where("ingest_seq > history_max").select("symbol", "date", F.lit(True).alias("new")))
    features = I.compute_features(bars).join(new, ["symbol", "date"], "left")
    return write_table(features.select(*I.FEATURE_COLUMNS, F.coalesce("new", F.lit(False))
                                       .alias("from_feed")), f"{out}/features")
