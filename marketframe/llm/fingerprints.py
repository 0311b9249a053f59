"""Near-duplicate documents by 64-bit fingerprints that differ in at most two bits.

Similar texts have fingerprints with few differing bits. Seven structured masks guarantee that every
two fingerprints within that distance are equal under one of them, so only fingerprints that share a
masked value are looked at further. Two of those are linked exactly if some value lies within one bit
of both. At most 65 fingerprints lie around a value, so that no group is ever compared pair by pair.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.functions.balanced import lookup_join
from marketframe.llm.batches import slices
from marketframe.llm.near_duplicates import smallest_reachable
from marketframe.session import stored

BITS, SEED = 64, 42
#: Shingles hashed at a time, so that long texts take little memory.
CHUNK = 1 << 15
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def fingerprint(text: str | None, words: int = 3) -> int:
    """The SimHash of a text's runs of ``words`` words: a bit is 1 if most of their hashes have it.

    Words are separated by ASCII white space, and A-Z count as a-z. A text with fewer words has its
    whole sequence as one run; one without words has the fingerprint 0.
    """
    found = (text or "").encode().translate(LOWER).split()
    if not found:
        return 0
    words = min(words, len(found))
    total, ones = len(found) - words + 1, np.zeros(BITS, np.int64)
    for start in range(0, total, CHUNK):
        part = found[start:start + CHUNK + words - 1]
        runs = map(b" ".join, zip(*(part[k:] for k in range(words)), strict=False))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, runs, repeat(SEED)), ">u8")
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes())


def covering_masks(distance: int = 2) -> list[int]:
    """Masks of which one hides any ``distance`` bits, while each keeps over half of all bits.

    Bit i gets the vector 1 + i mod (2^(distance+1) - 1) over two elements, and mask v keeps the bits
    whose vector has an odd product with v. For any ``distance`` vectors some v has even products
    with all of them.
    """
    many = 2 ** (distance + 1) - 1
    return [sum(1 << i for i in range(BITS) if ((1 + i % many) & v).bit_count() % 2)
            for v in range(1, many + 1)]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def links(fingerprints: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints with at most two differing bits.

    ``fingerprints`` holds distinct 64-bit integers in the column ``value``. Every link is a pair
    within that distance or part of a chain of such pairs.
    """
    masks = F.array(*(F.lit(_signed(mask)) for mask in covering_masks()))
    masked = fingerprints.select("value", F.explode(masks).alias("mask")).withColumn(
        "key", F.col("value").bitwiseAND(F.col("mask")))
    shared = masked.groupBy("mask", "key").count().where("count > 1").select("mask", "key")
    # What a mask hides is where a partner under it may differ.
    near = (lookup_join(masked, shared, ["mask", "key"])
            .groupBy("value").agg(F.bit_or(F.bitwise_not("mask")).alias("hidden")))
    around = near.select("value", F.explode(F.expr(
        "concat(array(value), transform(filter(sequence(0, 63), i -> getbit(hidden, i) = 1), "
        "i -> value ^ shiftleft(1L, i)))")).alias("between"))
    groups = around.groupBy("between").agg(F.collect_set("value").alias("values")).where("size(values) > 1")
    return (groups.select(F.explode("values").alias("a"), F.array_min("values").alias("b"))
            .where("a <> b").distinct())


def fingerprint_groups(docs: DataFrame, words: int = 3, key: str = "doc_id",
                       text: str = "text") -> DataFrame:
    """Groups of documents that chains of near fingerprints connect.

    Returns for each row ``key``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` (the
    smallest key of its group). Null, empty and blank texts have the fingerprint 0 and are linked like
    any other. Repeated rows are all returned. A null key never names a group, and a group of null keys
    alone has a null name.
    """
    def run(batches):
        for batch in slices(batches, "text"):
            values = [fingerprint(t, words) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(np.array(values, np.uint64).view(np.int64))],
                names=["id", "value"])

    texts = docs.select(docs[key].alias("id"), docs[text].alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    prints = stored(texts.mapInArrow(run, f"id {kind}, value long"), "fingerprints")
    distinct = stored(prints.groupBy("value").agg(F.min("id").alias("first")), "distinct_fingerprints")
    groups = smallest_reachable(links(distinct.select("value")))
    named = distinct.join(groups.withColumnRenamed("id", "value"), "value", "left").withColumn(
        "component", F.coalesce("component", "value"))
    names = named.groupBy("component").agg(F.min("first").alias("component_id"))
    named = lookup_join(stored(named.select("value", "component"), "fingerprint_groups"), names, ["component"])
    return lookup_join(prints, named.select("value", "component_id"), ["value"]).select(
        F.col("id").alias(key), F.lower(F.lpad(F.hex("value"), 16, "0")).alias("fingerprint"), "component_id")
