"""A dataset manifest: one digest that commits to every row, and a short proof for each of them.

Rows are the leaves of a tree of SHA-256 digests, first within each group and then over the groups.
Every inner node is a record from its digest to those of its children. A leaf's place, written in
base 16, tells which child to follow from the root. What is passed by on the way is its proof.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.functions.balanced import lookup_join, numbered
from marketframe.session import stored

#: Most children of a node, so that one hexadecimal digit names a child.
FANOUT = 16


@dataclass(frozen=True)
class Manifest:
    """A tree over the rows of a table.

    ``leaves``: the rows with ``subroot`` (the digest of their group) and ``address`` (the digits that
    lead to them). ``records``: ``digest`` and ``children`` of every inner node. ``root``: the digest of
    everything, or None for an empty table.
    """

    leaves: DataFrame
    records: DataFrame
    root: str | None


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of a row: every value with its length in bytes before it, or ``-`` for a null."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*(
        F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
        for text in texts)), 256)


def _joined(digests: Column) -> Column:
    return F.array_join(digests, "")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _addressed(rows: DataFrame) -> DataFrame:
    """Each row's ``number`` as an ``address`` with the digits that its group needs; none for a lone row."""
    digits = F.when(F.col("size") == 1, 0).otherwise(F.length(F.hex(F.col("size") - 1)))
    return rows.withColumn("address", F.lpad(F.hex("number"), digits, "0")).drop("number", "size")


def _tree(nodes: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """``family`` and ``digest`` of every family's top node, and the records of all inner nodes.

    Each step turns the runs of one level into the next level, for all families at once.
    """
    tops, records = [nodes.where("address = ''")], []
    for _ in range(nodes.agg(F.max(F.length("address"))).first()[0] or 0):
        runs = nodes.where("address <> ''").groupBy(
            "family", F.expr("left(address, length(address) - 1)").alias("address"))
        children = F.array_sort(F.collect_list(F.struct("address", "digest")))["digest"]
        nodes = stored(runs.agg(children.alias("children"))
                       .withColumn("digest", F.sha2(_joined(F.col("children")), 256)), "manifest")
        records.append(nodes.select("digest", "children"))
        tops.append(nodes.where("address = ''"))
    return _union([top.select("family", "digest") for top in tops]), records


def build_manifest(leaves: DataFrame, group: str = "source", key: str = "doc_id",
                   digest: str = "leaf") -> Manifest:
    """The tree over all rows of ``leaves``, which hold the digest of a row, its group and its key.

    Rows ascend by key within their group, and groups by name; nulls come first. Repeated rows are
    leaves of their own, and rows with equal keys are ordered by digest. Other columns are kept, but
    ``subroot``, ``address``, ``family``, ``number`` and ``size`` are replaced.
    """
    family = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    rows = leaves.drop("subroot", "address", "number", "size").withColumn("family", family)
    rows = stored(_addressed(numbered(rows, ["family"], [key, digest])), "leaves")
    tops, records = _tree(rows.select("family", "address", F.col(digest).alias("digest")))

    groups = numbered(tops.withColumn("all", F.lit(0)), ["all"], ["family"])
    groups = stored(_addressed(groups), "groups")
    root, upper = _tree(groups.select(F.col("all").alias("family"), "address", "digest"))
    root = root.first()

    above = groups.select("family", F.col("digest").alias("subroot"), F.col("address").alias("_above"))
    placed = (lookup_join(rows, above, ["family"])
              .withColumn("address", F.concat("_above", "address")).drop("_above", "family"))
    records = records + upper
    # Repeated runs have the same digest and need one record.
    store = (_union(records).groupBy("digest").agg(F.first("children").alias("children")) if records
             else groups.select("digest", F.array("digest").alias("children")).limit(0))
    return Manifest(placed, stored(store, "records"), root.digest if root else None)


def with_proofs(manifest: Manifest, requests: DataFrame) -> DataFrame:
    """The requested leaves with ``proof``: what their digests must be joined with to give the root.

    ``requests`` are rows of the manifest's leaves. A proof has one entry for each level from the leaf
    to the root: the digests ``before`` and ``after`` on that level, each joined to one string. A lone
    row has an empty proof. Requests that start with the same digits descend together, so the work on
    a level is never more than the nodes on it.
    """
    records = manifest.records
    above = F.explode(F.transform(F.sequence(F.lit(0), F.length("address") - 1),
                                  lambda n: F.substring("address", F.lit(1), n)))
    wanted = stored(requests.where("address <> ''").select(above.alias("address")).distinct(), "wanted")

    step = F.struct(_joined(F.slice("children", 1, F.col("digit"))).alias("before"),
                    _joined(F.slice("children", F.col("digit") + 2, FANOUT)).alias("after"))
    nothing = F.array().cast("array<struct<before: string, after: string>>")
    opened = records.where(F.col("digest") == manifest.root).select(
        F.lit("").alias("address"), "children", nothing.alias("passed"))
    levels = [opened]
    for _ in range(wanted.agg(F.max(F.length("address"))).first()[0] or 0):
        followed = (opened.select("*", F.posexplode("children").alias("digit", "digest"))
                    .select(F.concat("address", F.hex("digit")).alias("address"), "digest",
                            F.array_append("passed", step).alias("passed")))
        opened = stored(followed.join(wanted, "address", "left_semi").join(records, "digest")
                        .select("address", "children", "passed"), "opened")
        levels.append(opened)

    last = F.conv(F.right("address", F.lit(1)), 16, 10).cast("int")
    parents = _union(levels).withColumnRenamed("address", "_parent")
    found = (requests.withColumn("_parent", F.expr("left(address, length(address) - 1)"))
             .withColumn("digit", last).join(parents, "_parent", "left"))
    proof = F.when(F.col("address") == "", nothing).otherwise(F.reverse(F.array_append("passed", step)))
    return found.select(*requests.columns, proof.alias("proof"))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all digests of a proof, from the leaf's level to the root's."""
    return F.sha2(_joined(F.transform(proof, lambda level: F.concat(level["before"], level["after"]))), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf's digest and its proof; it differs if the row has changed."""
    return F.aggregate(proof, leaf, lambda digest, level: F.sha2(
        F.concat(level["before"], digest, level["after"]), 256))
