"""Table writers shared by the jobs.

Every written table is a Parquet folder. Writes replace the folder as a whole, so a task or job
that is retried after an executor loss rewrites the same result instead of adding to it.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                cluster_by: Sequence[str] = (), sort_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite ``path`` with ``df`` and return the table read back from storage.

    ``cluster_by`` hash-partitions rows before writing so each key's rows land in one file, and
    ``sort_by`` orders rows inside each file, which keeps Parquet row-group statistics useful for
    pushed-down filters on those columns.
    """
    out = df
    if cluster_by:
        out = out.repartition(*cluster_by)
    if sort_by:
        out = out.sortWithinPartitions(*sort_by)
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_bucketed(df: DataFrame, path: str, key: str, sort_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to the new folder ``path`` in buckets of ``key``, and read it back.

    Windows, joins and aggregates by ``key`` on the result need no shuffle. There are as many buckets
    as the session has shuffle partitions, one file each. Spark knows buckets only from its catalog, so
    the table has an entry there, under a name of its own, until it has been read.
    """
    spark, name = df.sparkSession, f"bucketed_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key, *sort_by)
     .option("path", path).format("parquet").saveAsTable(name))
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # the files at ``path`` stay
    return table


def append_table(df: DataFrame, path: str) -> None:
    """Append rows to a Parquet table folder."""
    df.write.mode("append").parquet(path)
