"""Near-duplicate documents by fast similarity sketches, banding and exact verification.

A document is the set of its word shingles. Its sketch is filled in rounds: each round hashes every
shingle into one place, and an earlier round always wins, so that no place stays empty and the share
of equal places keeps close to the similarity. Documents that agree on a band of places form a
family. Inside families the full sets are compared, and verified links give the groups.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.functions.balanced import lookup_join
from marketframe.llm.batches import slices
from marketframe.session import stored

#: A pair with a similarity of 0.8 shares no band with a probability of 5 in a million.
BANDS, ROWS = 40, 6
#: A family is cut into blocks of about so many shingles or documents, compared two at a time.
BLOCK_SHINGLES, BLOCK_DOCS = 400_000, 1_000
SLAB = 2_048
#: What each byte counts as in a word: A-Z as a-z, and 0 for the white space between words.
BYTE_VALUES = np.arange(256, dtype=np.uint64) + 1
BYTE_VALUES[65:91] += 32
BYTE_VALUES[[32, *range(9, 14)]] = 0
FACTOR, STEP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD1342543DE82EF95)


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers whose results look random."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def shingle_sets(texts: list[str], words: int) -> list[np.ndarray]:
    """For each text the sorted distinct 64-bit hashes of its runs of ``words`` words.

    A text with fewer words has its whole sequence as one; a text without words has none.
    """
    encoded = [text.encode() for text in texts]
    values = BYTE_VALUES[np.frombuffer(b" ".join([*encoded, b""]), np.uint8)]
    inside = values > 0
    starts = np.flatnonzero(inside & ~np.r_[False, inside[:-1]])
    if not len(starts):
        return [np.zeros(0, np.uint64)] * len(texts)
    sizes = np.flatnonzero(inside & ~np.r_[inside[1:], False]) + 1 - starts
    letters = values[inside]
    first = np.cumsum(sizes) - sizes
    powers = np.cumprod(np.full(sizes.max(), FACTOR))
    place = np.arange(len(letters)) - np.repeat(first, sizes)
    hashes = mixed(np.add.reduceat(letters * powers[place], first) + sizes.astype(np.uint64))
    edges = np.searchsorted(starts, np.cumsum([0, *(len(e) + 1 for e in encoded)]))
    found = []
    for start, end in itertools.pairwise(edges.tolist()):
        length = min(words, end - start)
        runs = np.full(max(0, end - start - length + 1) if length else 0, length, np.uint64)
        for k in range(length):
            runs = mixed(runs * STEP + hashes[start + k:start + k + len(runs)])
        found.append(np.unique(runs))
    return found


def sketch(shingles: np.ndarray, size: int = BANDS * ROWS) -> np.ndarray:
    """The similarity sketch of a set that isn't empty: ``size`` places, all of them filled.

    In round i < size every shingle falls into a random place with the value (i, hash). After
    those, round size + i sends all of them to place i. The least value of a place stays.
    """
    places = np.full(size, np.iinfo(np.uint64).max)
    step = max(1, 2 * size // len(shingles))
    for start in range(0, size, step):
        rounds = np.arange(start, min(size, start + step), dtype=np.uint64)[:, None]
        hashes = mixed(shingles[None, :] + (rounds + np.uint64(1)) * FACTOR)
        value = rounds << np.uint64(48) | hashes >> np.uint64(16)
        np.minimum.at(places, (hashes % np.uint64(size)).astype(np.int64).ravel(), value.ravel())
        if places.max() < np.iinfo(np.uint64).max:
            return places
    for at in np.flatnonzero(places == np.iinfo(np.uint64).max).tolist():
        hashes = mixed(shingles + np.array([size + at + 1], np.uint64) * FACTOR)
        places[at] = np.uint64(size + at) << np.uint64(48) | hashes.min() >> np.uint64(16)
    return places


def band_hashes(places: np.ndarray) -> np.ndarray:
    """One hash for each band of ``ROWS`` places."""
    rows = places.reshape(BANDS, ROWS)
    hashes = np.arange(BANDS, dtype=np.uint64)
    for row in rows.T:
        hashes = mixed(hashes * STEP + row)
    return hashes


def _sketches(docs: DataFrame, words: int) -> DataFrame:
    """For each row of ``id`` and ``text``: set size, two digests of the set, and band hashes."""
    def run(batches):
        for batch in slices(batches, "text"):
            sets = shingle_sets([t or "" for t in batch.column("text").to_pylist()], words)
            digests = [[mixed(s + salt).sum(dtype=np.uint64) for s in sets] for salt in (FACTOR, STEP)]
            bands = [band_hashes(sketch(s)).view(np.int64) if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(list(map(len, sets)), pa.int64()),
                 *(pa.array(np.array(d, np.uint64).view(np.int64)) for d in digests),
                 pa.array(bands, pa.list_(pa.int64()))],
                names=["id", "n_shingles", "digest_a", "digest_b", "bands"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"id {kind}, n_shingles long, digest_a long, digest_b long, "
                                "bands array<long>")


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For each node of the links ``a``, ``b`` the smallest node of its component.

    Returns ``id`` and ``component`` for every node but the smallest ones. Each pass hangs the
    neighbours of a node to the smallest of them, first the larger neighbours and then the smaller
    ones, until all links point to the smallest node of a component.
    """
    def settled(frame: DataFrame) -> tuple[DataFrame, tuple]:
        kept = stored(frame.distinct(), "links")
        return kept, tuple(kept.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    def with_least(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """The least neighbour ``m`` of every node, and the rows joined with it."""
        least = stored(rows.groupBy("a").agg(F.min("b").alias("m"), F.count("*").alias("n")), "least")
        return least, lookup_join(rows, least, ["a"], counted="n")

    links, state = settled(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    while True:
        before = state
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        _, large = with_least(both)
        large = large.where("b > a").select(F.col("b").alias("a"), F.least("a", "m").alias("b"))
        least, small = with_least(stored(large.distinct(), "links"))
        small = small.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links, state = settled(small.union(least.select("a", F.col("m").alias("b"))))
        if state == before:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component"))


def linked_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first one that a chain of links reaches.

    Two sets are linked if their intersection has at least ``percent`` per cent of their union.
    """
    sizes = np.array(list(map(len, sets)), np.int64)
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, which, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts[which] > 1
    owner, which = owner[shared], np.unique(which[shared], return_inverse=True)[1]
    order = np.argsort(which, kind="stable")
    owner, which = owner[order], which[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(which[-1]) + 1 if len(which) else 0, SLAB):
        low, high = np.searchsorted(which, (start, start + SLAB))
        has = np.zeros((SLAB, len(sets)), np.float32)
        has[which[low:high] - start, owner[low:high]] = 1
        common += has.T @ has
    common = common.astype(np.int64)
    linked = 100 * common >= percent * (sizes[:, None] + sizes - common)
    first = np.full(len(sets), -1)
    for start in range(len(sets)):
        if first[start] < 0:
            reached = np.zeros(len(sets), bool)
            new = np.array([start])
            while len(new):
                reached[new] = True
                new = np.flatnonzero(linked[new].any(axis=0) & ~reached)
            first[reached] = start
    return first


def _verified_links(members: DataFrame, words: int, percent: int) -> DataFrame:
    """Links that hold on the full sets, from rows of ``family``, ``left``, ``right``, id and text.

    Rows with the same family and blocks are compared with each other. Only as many links are
    returned as connect what belongs together.
    """
    keys = ["family", "left", "right"]
    dealt = members.repartition(*keys).sortWithinPartitions(*keys)

    def rows(batches):
        for batch in batches:
            yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)

    def run(batches):
        for _, group in itertools.groupby(rows(batches), key=lambda row: row[:3]):
            ids, texts = zip(*((row[3], row[4]) for row in group), strict=True)
            first = linked_groups(shingle_sets(list(texts), words), percent)
            links = [(ids[i], ids[to]) for i, to in enumerate(first.tolist()) if ids[i] != ids[to]]
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(side) for side in zip(*links, strict=True)],
                                                 names=["a", "b"])

    kind = members.schema["id"].dataType.simpleString()
    return dealt.select(*keys, "id", "text").mapInArrow(run, f"a {kind}, b {kind}")


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80, key: str = "doc_id",
                          text: str = "text") -> DataFrame:
    """Groups of documents that chains of similar pairs connect.

    Returns for each row ``key``, ``n_shingles`` (size of its set), ``component_id`` (the smallest
    key of its group) and ``kept`` (whether that is its own). Words are runs of characters other
    than ASCII white space, with A-Z lower-cased. A text without words is null or blank; it has an
    empty set and is linked with nothing. A null key is linked with nothing either and is kept.
    Rows that share a key are one document: all of them are kept, or none.
    """
    texts = docs.select(docs[key].alias("id"), docs[text].alias("text"))
    sketches = stored(_sketches(texts, words), "sketches")

    # Equal sets are one node, named by its smallest document.
    digest = ["digest_a", "digest_b"]
    nodes = stored(sketches.where("n_shingles > 0 AND id IS NOT NULL")
                   .groupBy(*digest).agg(F.min("id").alias("node")), "equal_sets")
    banded = (sketches.join(nodes.select(F.col("node").alias("id")).distinct(), "id", "left_semi")
              .select("id", F.explode("bands").alias("band")))
    buckets = (banded.groupBy("band").agg(F.min("id").alias("first"), F.max("id").alias("last"),
                                          F.count("*").alias("n"))
               .where("first < last").select("band", "first", "n"))
    shared = lookup_join(banded, stored(buckets, "bands"), ["band"], counted="n")
    families = smallest_reachable(shared.select(F.col("id").alias("a"), F.col("first").alias("b")))
    families = families.union(families.select(F.col("component").alias("id"), "component").distinct())

    sized = families.join(sketches.select("id", "n_shingles"), "id")
    blocks = (sized.groupBy("component").agg(F.ceil(F.greatest(
        F.sum("n_shingles") / BLOCK_SHINGLES, F.count("*") / BLOCK_DOCS)).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    other = F.explode(F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(
        F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), F.col("own"))))
    members = (families.join(blocks, "component").withColumn("own", own).withColumn("other", other)
               .select("id", F.col("component").alias("family"), F.least("own", "other").alias("left"),
                       F.greatest("own", "other").alias("right")))
    groups = smallest_reachable(_verified_links(members.join(texts, "id"), words, percent))

    named = (nodes.join(groups.withColumnRenamed("id", "node"), "node", "left")
             .select(*digest, F.coalesce("component", "node").alias("component")))
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("id"))
    return (lookup_join(sketches.select("id", "n_shingles", *digest), named, digest, "left")
            .select(F.col("id").alias(key), "n_shingles",
                    F.when(F.col("id").isNotNull(), component).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(key) == F.col("component_id"), F.lit(True))))


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, key: str = "doc_id",
                         text: str = "text") -> DataFrame:
    """The documents without near duplicates: one of each group stays, the one with the least key."""
    dropped = near_duplicate_groups(docs, words, percent, key, text).where("NOT kept").select(key)
    return docs.join(dropped.distinct(), key, "left_anti").select(*docs.columns)
