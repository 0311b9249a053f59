"""Streaming jobs that keep landed prices and sentiment requests current as new rows arrive.

Both follow one pattern with ``foreachBatch``:

1. the micro-batch's input rows are written to a *staged* table under ``batch_id=<n>``
   (overwrite, so a batch replayed after a failure rewrites the same files);
2. the keys the batch touches (runs or publication days) are found;
3. the derived rows of exactly those keys are recomputed from everything staged so far with the
   same batch operators, and written with dynamic partition overwrite.

Late rows are therefore handled like any other: a late response re-lands its run, a late headline
rebuilds its day's requests. Progress
is in the streaming checkpoint and all state is in the staged tables, so a stopped query
restarts where it left off and the final tables equal the batch jobs over the whole input.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketframe.operators import sentiment as SN
from marketframe.plans import ingest
from marketframe.sources import feeds


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def _overwrite_partitions(df: DataFrame, path: str, column: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(column).parquet(path))


def _among(column: str, values: list) -> Column:
    """Whether a column has one of ``values``, which may hold None."""
    found = F.col(column).isin([v for v in values if v is not None])
    return found | F.col(column).isNull() if None in values else found


def _stage(batch: DataFrame, batch_id: int, staged_path: str, key: str) -> None:
    """Write a micro-batch under its batch id, partitioned by the key later reads filter on."""
    (batch.write.mode("overwrite").partitionBy(key)
     .parquet(f"{staged_path}/batch_id={batch_id}"))


def start(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
          available_now: bool = True) -> StreamingQuery:
    """Run ``handler`` on every micro-batch, with progress kept in ``checkpoint``."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def ingest_handler(spark: SparkSession, staged: str, history: DataFrame, landed_path: str,
                   quarantine_path: str):
    """foreachBatch handler landing vendor responses run by run as they arrive."""
    history_max = ingest.history_max_seq(history).cache()

    def handle(batch: DataFrame, batch_id: int) -> None:
        _stage(batch, batch_id, staged, "run_id")
        runs = [r["run_id"] for r in batch.select("run_id").distinct().collect()]
        responses = (spark.read.parquet(staged).where(F.col("run_id").isin(runs))
                     .drop("batch_id"))
        # A retried batch may stage a response twice; one copy per response id is kept.
        responses = responses.dropDuplicates(["response_id"])
        _overwrite_partitions(ingest.landing_rows(responses, history_max), landed_path, "run_id")
        _overwrite_partitions(feeds.feed_rejects(responses, keep=("run_id",)),
                              quarantine_path, "run_id")

    return handle


def headline_requests_handler(spark: SparkSession, staged: str, requests_path: str,
                              changes_path: str):
    """foreachBatch handler keeping one request per (symbol, day) as headlines arrive.

    Groups whose request changed are also appended to ``changes_path`` (the re-emitted
    requests), tagged with the batch that changed them. They are found by comparison with the
    changes of earlier batches, so a batch that runs again writes the same ones.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        _stage(batch.withColumn("day", F.to_date("published_at")), batch_id, staged, "day")
        days = [r["day"] for r in batch.select(
            F.to_date("published_at").alias("day")).distinct().collect()]
        affected = (spark.read.parquet(staged).where(_among("day", days))
                    .drop("batch_id", "day"))
        fresh = changed = SN.sentiment_requests(affected)
        earlier = _read_or_none(spark, changes_path)
        if earlier is not None:
            last = (earlier.where((F.col("batch_id") < batch_id) & _among("day", days))
                    .groupBy(F.col("symbol").alias("for_symbol"), F.col("day").alias("for_day"))
                    .agg(F.max_by("request_key", "batch_id").alias("last_key")))
            # Market-wide news has no symbol, so keys are compared with NULL equal to NULL.
            changed = fresh.join(
                last, F.col("symbol").eqNullSafe(F.col("for_symbol"))
                & F.col("day").eqNullSafe(F.col("for_day"))
                & (F.col("request_key") == F.col("last_key")), "left_anti")
        (changed.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .parquet(f"{changes_path}/batch_id={batch_id}"))
        _overwrite_partitions(fresh, requests_path, "day")

    return handle
