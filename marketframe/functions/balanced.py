"""Numbering and joining rows whose keys may be very uneven.

A single symbol, source or conversation can hold a third of a table. Hashing rows by such a key would
send them all to one task, so the functions here cut or bypass heavy keys; results don't depend on it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketframe.session import stored

#: A key is heavy if it holds more than this share of all rows, so fewer than 1,000 keys are.
HEAVY_SHARE = 1 / 1000


def numbered(rows: DataFrame, group: list[str], order: list[str],
             cut_by: list[Column] | None = None) -> DataFrame:
    """The rows with ``number``, their place from 0 in their group, and ``size``, the group's rows.

    Rows are sorted over all tasks by ``group`` and ``order`` (nulls first), and each task's share of
    a group is shifted by the group's rows in the tasks before, so a group may span many tasks. Long
    columns in ``order`` need ``cut_by``: what to cut the order by instead, for example their first
    characters. Columns of ``group`` must not be null.
    """
    dealt = rows.repartitionByRange(*group, *(cut_by or order)).sortWithinPartitions(*group, *order)
    placed = stored(dealt.withColumn("_at", F.monotonically_increasing_id()), "numbered")
    placed = placed.withColumn("_task", F.shiftright("_at", 33))
    shares = placed.groupBy(*group, "_task").agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    whole = Window.partitionBy(*group)
    shares = shares.select(
        *group, "_task", F.sum("_rows").over(whole).alias("size"),
        (F.sum("_rows").over(whole.orderBy("_task")) - F.col("_rows") - F.col("_first")).alias("_shift"))
    return (placed.join(shares, [*group, "_task"])
            .select(*rows.columns, (F.col("_at") + F.col("_shift")).alias("number"), "size"))


def lookup_join(rows: DataFrame, lookup: DataFrame, keys: list[str], how: str = "inner",
                counted: str | None = None) -> DataFrame:
    """Join rows with a table that has at most one row for each key; ``how`` is inner or left.

    The entries of heavy keys are sent to all tasks (fewer than 1,000 by definition), and their rows
    stay where they are. Only the other rows are shuffled by key. ``rows`` is read up to four times,
    so it should be a written table or close to one. If ``lookup`` holds the number of rows of each
    key in the column ``counted``, an inner join needs no pass to count them. Null keys match nothing.
    """
    if counted:
        most = (lookup.agg(F.sum(counted)).first()[0] or 0) * HEAVY_SHARE
        heavy_keys, lookup = lookup.where(F.col(counted) > most), lookup.drop(counted)
    else:
        most = rows.count() * HEAVY_SHARE
        heavy_keys = rows.groupBy(*keys).count().where(F.col("count") > most)
    found = heavy_keys.select(*keys).na.drop().collect()
    if not found:
        return rows.join(lookup, keys, how)
    heavy = F.broadcast(rows.sparkSession.createDataFrame(found, rows.select(*keys).schema))
    return (rows.join(heavy, keys, "left_semi").join(F.broadcast(lookup.join(heavy, keys, "left_semi")), keys, how)
            .unionByName(rows.join(heavy, keys, "left_anti").join(lookup, keys, how)))
