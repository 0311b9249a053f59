"""Reader for vendor CSV files landed on storage, one folder per symbol.

Layout: ``<folder>/symbol=<S>/<name>.csv``, one vendor answer per file. Each file is read
whole (a vendor answer is bounded), its header line is checked against the vendor's schema and
files with any other header are skipped; data lines follow the same acceptance rules as the
response parser, and values are typed with the vendor's fixed schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.session import path_exists
from marketframe.sources import feeds

VENDOR_HEADERS = {
    "alpha_vantage": [feeds.ALPHA_VANTAGE_HEADER],
    "nasdaq": [feeds.NASDAQ_SHORT_HEADER, feeds.NASDAQ_WIDE_HEADER],
}
SHORT_COLUMNS = ["symbol", "date", "open", "high", "low", "close", "volume"]
WIDE_COLUMNS = SHORT_COLUMNS + feeds.EXTRA_FIELDS


def read_vendor_csv(spark: SparkSession, folder: str, vendor: str) -> DataFrame:
    """Typed bars of every accepted line of the vendor's landed files under ``folder``.

    A folder without files, or one that doesn't exist before the first landing, gives no rows.
    """
    allowed = VENDOR_HEADERS[vendor]
    found = [folder] if path_exists(spark, folder) else []
    files = (
        spark.read.format("text").schema("value STRING").load(
            found, wholetext=True, pathGlobFilter="*.csv", recursiveFileLookup="true")
        .select(
            F.col("value").alias("body"),
            F.regexp_extract(F.col("_metadata.file_path"), r"symbol=([^/]+)/[^/]*$", 1)
            .alias("symbol"),
            F.col("_metadata.file_path").alias("path"),
        )
        .withColumn("status", F.lit(200))
        .withColumn("vendor", F.lit(vendor))
        .withColumn("response_id", F.lit(None).cast("bigint"))
        .withColumn("run_id", F.lit(None).cast("bigint"))
    )
    classified = feeds.classify_responses(files).where(F.col("header").isin(allowed))
    bars = feeds.parsed_bars(feeds.data_lines(classified))
    columns = SHORT_COLUMNS if vendor == "alpha_vantage" else WIDE_COLUMNS
    return bars.select(*columns)
