"""Landing vendor responses into the append-only price table.

The price table is the history folder plus a *landed* folder that this job appends to, one
partition per ``run_id``. A run lands once: runs already present in the landed folder are skipped,
so a rerun or a restart after a stop appends nothing twice, and a run's partition is written with
dynamic partition overwrite, so a retried write replaces its own partial output only.

``ingest_seq`` must be new (above every value in the history) and increase in the order run,
vendor (Nasdaq first), request time, response id, line. It is built as

    history_max + 1 + day_of_run * 2**32 + lines of earlier responses of the run + line_no

where ``day_of_run`` counts days from 2000-01-01 to the run day. The offsets come from a window
over the *responses* of each run (not their lines), so no single task ever sorts a run's bars,
and a run's numbers do not depend on any other run, which lets batches land in any order.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketframe.sources import feeds
from marketframe.sources.tables import STOCK_PRICES_COLUMNS

RUN_SPAN = 2 ** 32
EPOCH = "2000-01-01"


def read_landed(spark: SparkSession, path: str) -> DataFrame | None:
    """The landed table, or None while nothing has been written there."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def landed_runs(spark: SparkSession, landed_path: str) -> DataFrame:
    """Run ids already present in the landed folder (empty when nothing has landed)."""
    landed = read_landed(spark, landed_path)
    if landed is None:
        return spark.createDataFrame([], "run_id BIGINT")
    return landed.select(F.col("run_id").cast("bigint")).distinct()


def history_max_seq(prices: DataFrame) -> DataFrame:
    """One-row frame holding the largest ingest_seq of the history (0 when empty)."""
    return prices.agg(F.coalesce(F.max("ingest_seq"), F.lit(0)).alias("history_max"))


def response_offsets(classified: DataFrame) -> DataFrame:
    """Per usable response: the run day and the number of lines of earlier responses in its run."""
    keys = classified.where("usable").select(
        "response_id", "run_id", "vendor", "requested_at",
        (F.size(F.split(feeds.without_bom(F.col("body")), "\n")) - 1).alias("n_lines"),
    )
    w = (Window.partitionBy("run_id")
         .orderBy(feeds.vendor_rank(F.col("vendor")), "requested_at", "response_id")
         .rowsBetween(Window.unboundedPreceding, -1))
    day = F.datediff(F.to_date(F.col("run_id").cast("string"), "yyyyMMdd"), F.lit(EPOCH))
    return keys.select(
        "response_id",
        F.coalesce(day, F.raise_error(F.lit("run_id is not a yyyymmdd day"))).cast("bigint")
        .alias("run_day"),
        F.coalesce(F.sum("n_lines").over(w), F.lit(0)).cast("bigint").alias("lines_before"),
    )


def landing_rows(responses: DataFrame, history_max: DataFrame) -> DataFrame:
    """Parsed bars in the price-table layout, with new ingest_seq values and run_id."""
    classified = feeds.classify_responses(responses)
    bars = feeds.parsed_bars(feeds.data_lines(classified))
    offsets = response_offsets(classified)
    seq = (F.col("history_max") + F.lit(1) + F.col("run_day") * F.lit(RUN_SPAN)
           + F.col("lines_before") + F.col("line_no"))
    return (
        bars.join(offsets, "response_id")
        .crossJoin(F.broadcast(history_max))
        .select(
            "symbol",
            F.date_format("date", "yyyy-MM-dd").alias("date"),
            "open", "high", "low", "close",
            F.col("volume").cast("double").alias("volume"),
            *feeds.EXTRA_FIELDS,
            "vendor",
            seq.cast("bigint").alias("ingest_seq"),
            F.current_timestamp().cast("timestamp").alias("loaded_at"),
            "run_id",
        )
    )


def ingest_vendor_feeds(spark: SparkSession, responses: DataFrame, history: DataFrame,
                        landed_path: str, quarantine_path: str) -> DataFrame:
    """Land every run of ``responses`` that has not landed yet; return the appended rows.

    Parsed bars go to ``landed_path`` and refused responses and lines to ``quarantine_path``,
    both partitioned by run_id. The bars are written last, as they mark a run as landed: after a
    stop in between, the next call writes both again. ``history`` is the price table before any landing; its largest
    ingest_seq is the floor of the new values.
    """
    done = landed_runs(spark, landed_path)
    todo = responses.join(done, "run_id", "left_anti")
    rows = landing_rows(todo, history_max_seq(history))
    rejects = feeds.feed_rejects(todo, keep=("run_id",))
    (rejects.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_id").parquet(quarantine_path))
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_id").parquet(landed_path))
    # Runs are few (one per fetch day), so the run list is small enough to broadcast.
    new_runs = todo.select(F.col("run_id").cast("bigint").alias("run_id")).distinct()
    landed = read_landed(spark, landed_path)
    if landed is None:
        return rows.drop("run_id").limit(0)
    return (
        landed.join(F.broadcast(new_runs), "run_id", "left_semi")
        .select(*STOCK_PRICES_COLUMNS)
    )


def price_table(spark: SparkSession, history: DataFrame, landed_path: str) -> DataFrame:
    """The whole price table: history plus every landed run."""
    landed = read_landed(spark, landed_path)
    if landed is None:
        return history.select(*STOCK_PRICES_COLUMNS)
    return history.select(*STOCK_PRICES_COLUMNS).unionByName(
        landed.select(*STOCK_PRICES_COLUMNS))


def merge_new_bars(target: DataFrame, source: DataFrame) -> DataFrame:
    """Insert source bars only for (symbol, date) keys the target lacks; never change a row.

    Among source bars of one key the winner has the smallest run_id, then Nasdaq before Alpha
    Vantage, then request time, response id and line. The result is the whole merged table.
    """
    order = F.struct(
        F.col("run_id"), feeds.vendor_rank(F.col("vendor")).alias("vr"), F.col("requested_at"),
        F.col("response_id"), F.col("line_no"))
    fields = ["open", "high", "low", "close", "volume", "vendor"]
    winners = (
        source.groupBy("symbol", "date")
        .agg(F.min_by(F.struct(*fields), order).alias("w"))
        .select("symbol", "date", *[F.col(f"w.{c}").alias(c) for c in fields])
    )
    keep = target.select("symbol", "date", *fields)
    inserts = winners.join(keep.select("symbol", "date"), ["symbol", "date"], "left_anti")
    return keep.unionByName(inserts)
