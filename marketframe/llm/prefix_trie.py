"""The trie of conversation prefixes: where conversations start alike and what sharing that saves.

Every distinct sequence of first turns is a node. Totals of subtrees are found by time-forward
processing: nodes are sorted by descending depth, and each sends its totals to its parent through a
priority queue in the same order, so that a node's messages are on top when its turn comes. Subtrees
of limited size are shards that tasks process side by side. What is above them, at most 1,000 nodes
of each depth, follows in one more pass over the totals of the shards' roots.
"""

from __future__ import annotations

import hashlib
import heapq
import pickle
import tempfile
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions.balanced import HEAVY_SHARE, lookup_join, numbered
from marketframe.session import stored

#: A node is named by its depth and two digests of its turns.
NODE, PARENT = ["depth", "a", "b"], ["parent_depth", "parent_a", "parent_b"]
WORD = r"[^\x20\x09-\x0D]+"
#: So many turns of a conversation are combined by one window; longer ones go block by block.
BLOCK = 10_000
#: So many conversation keys are joined to one piece before they are hashed.
PIECE = 10_000


class SpillingQueue:
    """A priority queue of messages (key, values) that takes bounded memory.

    Beyond ``limit`` messages all of them move, sorted, to a nameless file of this task. A task that
    starts again after its executor is lost doesn't need that file.
    """

    def __init__(self, limit: int = 1 << 18):
        self.limit, self.heap, self.runs, self.n_runs = limit, [], [], 0

    def push(self, key: tuple, values: tuple) -> None:
        heapq.heappush(self.heap, (key, values))
        if len(self.heap) > self.limit:
            file, n_parts = tempfile.TemporaryFile(), 0
            for part in batched(sorted(self.heap), 4096):
                pickle.dump(part, file)
                n_parts += 1
            file.seek(0)
            self.heap, self.n_runs = [], self.n_runs + 1
            self._next((m for _ in range(n_parts) for m in pickle.load(file)), self.n_runs)

    def _next(self, run, number: int) -> None:
        for message in run:
            heapq.heappush(self.runs, (message, number, run))
            break

    def take(self, key: tuple):
        """Remove all messages for ``key``, which no other message's key may precede."""
        while self.heap and self.heap[0][0] == key:
            yield heapq.heappop(self.heap)[1]
        while self.runs and self.runs[0][0][0] == key:
            message, number, run = heapq.heappop(self.runs)
            yield message[1]
            self._next(run, number)


def _rows(batches):
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _arrow(rows, names: list[str], size: int = 4096):
    for part in batched(rows, size):
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*part, strict=True)], names=names)


def _with_totals(nodes: DataFrame) -> DataFrame:
    """``NODE``, ``n_children``, ``n_leaves`` and ``saved_tokens`` with what comes from nodes below.

    Each partition holds whole subtrees, sorted by descending depth. The given numbers count what is
    known already: a node's own savings, and the totals of children elsewhere. Nodes that are ``top``
    send nothing, as their parent is elsewhere.
    """
    columns = [*NODE, *PARENT, "top", "n_children", "n_leaves", "saved_tokens"]

    def sweep(batches):
        queue = SpillingQueue()
        for depth, a, b, _, parent_a, parent_b, top, children, leaves, saved in _rows(batches):
            for message in queue.take((-depth, a, b)):
                children, leaves, saved = children + 1, leaves + message[0], saved + message[1]
            leaves = leaves if children else 1
            if not top:
                queue.push((1 - depth, parent_a, parent_b), (leaves, saved))
            yield depth, a, b, children, leaves, saved

    names = [*NODE, "n_children", "n_leaves", "saved_tokens"]
    return (nodes.sortWithinPartitions(F.desc("depth"), "a", "b").select(columns)
            .mapInArrow(lambda batches: _arrow(sweep(batches), names), ", ".join(f"{n} long" for n in names)))


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """For each conversation the nodes on its path, with the turns that follow (``after``)."""
    placed = numbered(turns, ["conv_id"], ["turn", "role", "text"],
                      ["turn", F.left("role", F.lit(20)), F.left("text", F.lit(20))])
    depth = F.col("number") + 1
    placed = placed.select(
        "conv_id", depth.alias("depth"), (F.col("size") - depth).alias("after"),
        F.regexp_count("text", F.lit(WORD)).alias("words"), F.xxhash64(depth, "role", "text").alias("own_a"),
        F.xxhash64("text", "role", depth).alias("own_b"), F.floor(F.col("number") / BLOCK).alias("block"))
    placed = stored(placed, "turns")

    # The digest of a sequence combines those of its turns, which depend on their places.
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (placed.where(F.col("after") + F.col("depth") > BLOCK).groupBy("conv_id", "block")
              .agg(F.bit_xor("own_a").alias("a"), F.bit_xor("own_b").alias("b"))
              .select("conv_id", "block", F.bit_xor("a").over(before).alias("before_a"),
                      F.bit_xor("b").over(before).alias("before_b")))
    inside = Window.partitionBy("conv_id", "block").orderBy("depth")
    nodes = placed.join(blocks, ["conv_id", "block"], "left")
    for side in "ab":
        nodes = nodes.withColumn(side, F.bit_xor(f"own_{side}").over(inside).bitwiseXOR(
            F.coalesce(f"before_{side}", F.lit(0))))
    nodes = nodes.select(
        "conv_id", *NODE, (F.col("depth") - 1).alias("parent_depth"),
        F.col("a").bitwiseXOR(F.col("own_a")).alias("parent_a"),
        F.col("b").bitwiseXOR(F.col("own_b")).alias("parent_b"), "words", "after")

    roots = placed.where("depth = 1").select("conv_id", (F.col("after") + 1).alias("after"))
    if conversations is not None:
        roots = roots.unionByName(conversations.select("conv_id", F.lit(0).cast("long").alias("after")))
        roots = roots.groupBy("conv_id").agg(F.max("after").alias("after"))
    zero, none = F.lit(0).cast("long"), F.lit(None).cast("long")
    return stored(nodes.unionByName(roots.select(
        "conv_id", *(zero.alias(c) for c in NODE), *(none.alias(c) for c in PARENT),
        F.lit(0).alias("words"), "after")), "paths")


def _end_digests(paths: DataFrame) -> DataFrame:
    """For each node where conversations end, SHA-256 of their ascending keys, joined by commas.

    Many conversations may end at one node. Their sorted keys are first joined to pieces by all tasks,
    and only the pieces meet, in order, to be hashed one after the other.
    """
    ends = paths.where("after = 0").select(*NODE, "conv_id", F.col("conv_id").cast("string").alias("name"))

    def pieces(batches):
        for node, rows in groupby(_rows(batches), key=lambda row: row[:3]):
            for number, part in enumerate(batched(rows, PIECE)):
                yield *node, part[0][3], ",".join(row[4] for row in part)

    def digests(batches):
        for node, rows in groupby(_rows(batches), key=lambda row: row[:3]):
            digest, comma = hashlib.sha256(), b""
            for row in rows:
                digest.update(comma + row[4].encode())
                comma = b","
            yield *node, digest.hexdigest()

    kind, node = paths.schema["conv_id"].dataType.simpleString(), "depth long, a long, b long"
    joined = (ends.repartitionByRange(*NODE, "conv_id").sortWithinPartitions(*NODE, "conv_id")
              .mapInArrow(lambda batches: _arrow(pieces(batches), [*NODE, "first", "names"], 64),
                          f"{node}, first {kind}, names string"))
    return (joined.repartition(*NODE).sortWithinPartitions(*NODE, "first")
            .mapInArrow(lambda batches: _arrow(digests(batches), [*NODE, "ends_sha256"]),
                        f"{node}, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """All nodes of the trie over ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Turns are ordered by ``turn``, nulls first, then by role and text; a null role or text counts as
    empty. ``conversations`` may add the keys of conversations without turns, which only the root has.

    Returns for each node ``conv_id`` (the smallest of its conversations) and ``depth``, which name it;
    ``parent_conv_id`` (null for the root); ``n_convs``, its conversations; ``n_children``; ``n_leaves``,
    the nodes without children in its subtree; ``saved_tokens``, the words that need no second reading
    if every node of its subtree is read once; and ``ends_sha256``, the digest of the conversations
    that end there. An empty table has no nodes.
    """
    turns = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    paths = _paths(turns, conversations)

    # Subtrees with few path entries are shards. Each conversation enters its shard at one node.
    most = paths.count() * HEAVY_SHARE
    large = (paths.groupBy(*NODE).agg(F.sum(F.col("after") + 1).alias("entries"))
             .where(F.col("entries") > most).select(*NODE, F.lit(True).alias("large")))
    sized = lookup_join(paths, stored(large, "large_nodes"), NODE, "left")
    entry = Window.partitionBy("conv_id").orderBy("depth")
    small = sized.where("large IS NULL").withColumn("shard", F.first(F.struct(*NODE)).over(entry))
    upper = sized.where("large").withColumn("shard", F.lit(None).cast(small.schema["shard"].dataType))
    nodes = stored(small.unionByName(upper).groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
        *(F.first(c).alias(c) for c in (*PARENT, "shard")),
        ((F.count("*") - 1) * F.first("words")).alias("saved_tokens")), "nodes")

    zero = F.lit(0).cast("long")
    shards = nodes.where("shard IS NOT NULL").select(
        "*", (F.struct(*NODE) == F.col("shard")).alias("top"), zero.alias("n_children"), zero.alias("n_leaves"))
    lower = stored(_with_totals(shards.repartition("shard")), "shard_totals")
    received = (lower.join(shards.where("top").select(*NODE, *PARENT), NODE).groupBy(*PARENT)
                .agg(F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"),
                     F.sum("saved_tokens").alias("received"))
                .select(*(F.col(p).alias(n) for p, n in zip(PARENT, NODE, strict=True)),
                        "n_children", "n_leaves", "received"))
    above = (nodes.where("shard IS NULL").join(received, NODE, "left")
             .withColumn("saved_tokens", F.col("saved_tokens") + F.coalesce("received", zero))
             .withColumn("top", F.col("depth") == 0).fillna(0, ["n_children", "n_leaves"]))
    totals = lower.unionByName(_with_totals(above.repartition(1)))

    parents = nodes.select(*(F.col(n).alias(p) for n, p in zip(NODE, PARENT, strict=True)),
                           F.col("conv_id").alias("parent_conv_id"))
    return (lookup_join(nodes.drop("saved_tokens"), parents, PARENT, "left").join(totals, NODE)
            .join(_end_digests(paths), NODE, "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
