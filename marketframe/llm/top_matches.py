"""Exact nearest vectors by inner product, selected through global score histograms.

All queries are scored against all vectors, block by block. A histogram of scores shows for each
query in which interval its k-th best score lies; the next, finer one looks only into that interval,
until the k-th score itself is known. What reaches it is the result, and ties go to smaller ids.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.session import stored

QUERY_BLOCK, VECTOR_BLOCK, BINS = 1_000, 8_000, 1_024
LEAST = -(1 << 62)


def whole_vectors(frame: DataFrame, key: str, vector: str, scale: int = 256) -> DataFrame:
    """``id`` and ``values``, every component x as floor(scale * x), of the usable vectors.

    A vector that is null or has a null, infinite or NaN component is left out.
    """
    found = frame.select(frame[key].alias("id"), frame[vector].cast("array<double>").alias("x"))
    usable = F.forall("x", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return found.where(F.col("x").isNotNull() & usable).select(
        "id", F.transform("x", lambda x: F.floor(x * scale)).alias("values"))


def _blocks(frame: DataFrame, size: int, count: int, name: str, *more: str) -> DataFrame:
    """Rows packed into blocks of about ``size``; ``name`` numbers them."""
    number = F.pmod(F.xxhash64("id"), F.lit(max(1, -(-count // size)))).cast("int").alias(name)
    return frame.groupBy(number).agg(
        F.collect_list("id").alias(f"{name}_ids"),
        F.flatten(F.collect_list("values")).alias(f"{name}_values"),
        *(F.collect_list(column).alias(column) for column in more))


def _scored(batch: pa.RecordBatch, exact: bool):
    """For each pair of blocks, in parts: query ids, their lower limits, vector ids and scores."""
    for row in range(batch.num_rows):
        def column(name, kind=np.int64):
            return batch.column(name)[row].values.to_numpy(False).astype(kind, copy=False)

        queries, vectors, low = column("q_ids"), column("v_ids"), column("low")
        kind = np.float64 if exact else np.int64
        left = column("q_values", kind).reshape(len(queries), -1)
        right = column("v_values", kind).reshape(len(vectors), -1)
        for at in range(0, len(queries), 100):
            scores = (left[at:at + 100] @ right.T).astype(np.int64)
            scores[queries[at:at + 100, None] == vectors] = LEAST
            yield queries[at:at + 100], low[at:at + 100, None], vectors, scores


def _histogram(pairs: DataFrame, k: int, width: int, exact: bool) -> DataFrame:
    """Scores of each query by interval: ``id``, ``bin`` (above the query's limit) and ``n``.

    The last bin holds all scores beyond the interval that the round before found. A block leaves
    out the bins below its own k-th score, since the k-th of all can't be there.
    """
    def run(batches):
        for batch in batches:
            for queries, low, _, scores in _scored(batch, exact):
                bins = np.where(scores >= low, np.minimum((scores - low) // width, BINS), -1)
                if bins.shape[1] > k:
                    least = np.partition(bins, -k, axis=1)[:, -k, None]
                    bins[bins < least] = -1
                row, column = np.nonzero(bins >= 0)
                found, n = np.unique(row * (BINS + 1) + bins[row, column], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(queries[found // (BINS + 1)]), pa.array(found % (BINS + 1)), pa.array(n)],
                    names=["id", "bin", "n"])

    return (pairs.mapInArrow(run, "id long, bin long, n long")
            .groupBy("id", "bin").agg(F.sum("n").alias("n")))


def _best(pairs: DataFrame, k: int, exact: bool) -> DataFrame:
    """What reaches each query's k-th score; of a block's ties only the k smallest ids."""
    def run(batches):
        for batch in batches:
            for queries, low, vectors, scores in _scored(batch, exact):
                order = np.argsort(vectors, kind="stable")
                scores = scores[:, order]
                ties = scores == low
                take = (scores > low) | ties & (np.cumsum(ties, axis=1) <= k)
                row, column = np.nonzero(take & (scores > LEAST))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(queries[row]), pa.array(vectors[order[column]]), pa.array(scores[row, column])],
                    names=["query_id", "id", "score"])

    return pairs.mapInArrow(run, "query_id long, id long, score long")


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best other vectors of every query: ``query_id``, ``rank``, ``id`` and ``score``.

    Both tables have a long ``id`` and an array of whole numbers ``values``, as ``whole_vectors``
    gives them. A vector with the query's own id is no match. Shorter vectors count as filled up
    with zeros. Rows without an id take no part; a repeated row is a match of its own. A query with
    fewer than ``k`` others gets all of them; empty tables give an empty result.
    """
    vectors, queries = (x.where("id IS NOT NULL") for x in (vectors, queries))
    norm = F.aggregate("values", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    count, largest, length = vectors.union(queries).agg(
        F.count("*"), F.coalesce(F.max(norm), F.lit(0.0)), F.coalesce(F.max(F.size("values")), F.lit(0))
    ).first()
    asked, length = queries.count(), max(1, length)
    exact = largest < 2 ** 52  # then floating-point products and sums are whole numbers

    def filled(frame):
        missing = F.array_repeat(F.lit(0).cast("long"), F.lit(length) - F.size("values"))
        return frame.withColumn("values", F.concat("values", missing))

    limit = int(min(largest, 2.0 ** 61)) + 1
    blocks = stored(_blocks(filled(vectors), VECTOR_BLOCK, count, "v"), "vector_blocks")
    limits = filled(queries).distinct().withColumn("low", F.lit(-limit).cast("long"))
    n_queries, n_vectors = (max(1, -(-a // b)) for a, b in ((asked, QUERY_BLOCK), (count, VECTOR_BLOCK)))

    def paired(limits):
        # Every block of queries meets every block of vectors under a key of its own.
        left = _blocks(limits, QUERY_BLOCK, asked, "q", "low").withColumn(
            "v", F.explode(F.sequence(F.lit(0), F.lit(n_vectors - 1))))
        right = blocks.withColumn("q", F.explode(F.sequence(F.lit(0), F.lit(n_queries - 1))))
        # The copies make both sides far larger than Spark expects, so neither may be broadcast.
        return left.join(right.hint("merge"), ["q", "v"]).drop("q", "v")

    width = 2 * limit
    while width > 1:
        width = -(-width // BINS)
        reached = F.sum("n").over(Window.partitionBy("id").orderBy(F.desc("bin")))
        found = (_histogram(paired(limits), k, width, exact).withColumn("reached", reached)
                 .where(F.col("reached") >= k).groupBy("id").agg(F.max("bin").alias("bin")))
        # A query with too few others keeps its limit, which lets all of them through.
        low = F.col("low") + F.coalesce("bin", F.lit(0)) * width
        limits = stored(limits.join(found, "id", "left").withColumn("low", low).drop("bin"), "limits")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (_best(paired(limits), k, exact).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k).select("query_id", "rank", "id", "score"))
