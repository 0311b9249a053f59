"""Manifests, conversation tries and fingerprints against plain recursive versions."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketframe.llm import fingerprints, manifest, prefix_trie


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_root(digests: list[str]) -> str:
    while len(digests) > 1:
        digests = [sha(*digests[i:i + 16]) for i in range(0, len(digests), 16)]
    return digests[0]


def built(spark, rows):
    leaves = spark.createDataFrame(rows, "source string, doc_id long, text string, size int")
    return manifest.build_manifest(
        leaves.withColumn("leaf", manifest.leaf_digest(F.col("doc_id"), F.col("text"))))


def test_manifest_root_and_proofs(spark):
    # One group spans three levels, one is a lone row, one has no name, and one row is repeated.
    rows = [("b", i, f"text {i}", 0) for i in range(300)] + [("é", 7, None, 0), (None, 3, "", 0), (None, None, "x", 0)]
    rows += [("a", 5, "same", 0)] * 20
    tree = built(spark, rows)

    def leaf(row):
        return sha(*("-" if v is None else f"{len(str(v))}:{v}" for v in row[1:3]))

    groups = [[rows[302], rows[301]], rows[303:], rows[:300], [rows[300]]]
    subroots = [plain_root([leaf(r) for r in group]) for group in groups]
    assert tree.root == plain_root(subroots)
    folded = manifest.folded_root(F.col("leaf"), F.col("proof"))
    proven = manifest.with_proofs(tree, tree.leaves).select("*", folded.alias("folded")).collect()
    assert len(proven) == len(rows) and {r.folded for r in proven} == {tree.root}
    assert {r.subroot for r in proven} == set(subroots)
    changed = manifest.with_proofs(tree, tree.leaves.where("doc_id = 17")).select(
        manifest.folded_root(F.lit(sha("other")), F.col("proof"))).collect()
    assert len(changed) == 1 and changed[0][0] != tree.root


def test_manifest_of_one_row_and_of_none(spark):
    tree = built(spark, [("a", 1, "only", 0)])
    row = manifest.with_proofs(tree, tree.leaves).first()
    assert row.proof == [] and tree.root == row.leaf == row.subroot
    empty = built(spark, [])
    assert empty.root is None and manifest.with_proofs(empty, empty.leaves).count() == 0


def plain_trie(conversations: dict[int, tuple]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for key, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(key)

    def totals(node):
        children = [n for n in members if len(n) == len(node) + 1 and n[:-1] == node]
        below = [totals(child) for child in children]
        own = (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0
        return (len(children), sum(b[1] for b in below) or 1, own + sum(b[2] for b in below))

    return {(min(m), len(node), min(members[node[:-1]]) if node else None, len(m), *totals(node),
             sha(",".join(str(c) for c in sorted(m) if len(conversations[c]) == len(node))))
            for node, m in members.items()}


def test_trie_equals_plain_version(spark, monkeypatch):
    # Made-up turns. Most conversations start alike, many are equal, and one is longer than a block.
    monkeypatch.setattr(prefix_trie, "BLOCK", 7)
    monkeypatch.setattr(prefix_trie, "PIECE", 3)
    source = random.Random(5)
    texts = ["hello there", "", "how are you", "fine"]
    made = {c: tuple(("user", source.choice(texts[:1 + d % 4])) for d in range(source.randrange(1, 6)))
            for c in range(60)}
    made[60] = tuple(("assistant", texts[d % 3]) for d in range(40))
    rows = [(c, d if d else None, r, t or None, "extra") for c, turns in made.items()
            for d, (r, t) in enumerate(turns)]
    source.shuffle(rows)
    made[61] = ()
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, a string")
    keys = spark.createDataFrame([(c,) for c in made], "conv_id long")
    found = prefix_trie.prefix_trie(turns, keys).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == plain_trie(made)
    assert prefix_trie.prefix_trie(turns.limit(0)).count() == 0


def test_queue_returns_what_it_spilled():
    queue, source = prefix_trie.SpillingQueue(limit=50), random.Random(1)
    sent = [((source.randrange(40),), (i,)) for i in range(1000)]
    for key, values in sent:
        queue.push(key, values)
    assert queue.n_runs > 10
    for key in range(40):
        assert sorted(queue.take((key,))) == sorted(v for k, v in sent if k == (key,))


def test_masks_cover_every_pair_of_bits():
    masks = fingerprints.covering_masks()
    assert all(any(not (mask >> i & 1 or mask >> j & 1) for mask in masks)
               for i in range(64) for j in range(64))
    assert min(mask.bit_count() for mask in masks) > 32


def test_links_connect_what_brute_force_connects(spark):
    source = random.Random(2)
    values = {0, 2**64 - 1}
    for _ in range(60):
        value = source.getrandbits(64)
        for _ in range(source.randrange(12)):
            values.add(value)
            for _ in range(source.randrange(1, 4)):
                value ^= 1 << source.randrange(64)
    values = np.array(sorted(values), np.uint64)
    near = np.bitwise_count(values[:, None] ^ values) <= 2

    def groups(linked: np.ndarray) -> list[int]:
        first = list(range(len(linked)))
        for i, j in zip(*np.nonzero(linked), strict=True):
            a, b = sorted((first[i], first[j]))
            first = [a if f == b else f for f in first]
        return first

    frame = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "value long")
    place = {int(v): i for i, v in enumerate(values.view(np.int64))}
    linked = np.zeros_like(near)
    for a, b in fingerprints.links(frame).collect():
        linked[place[a], place[b]] = True
    assert groups(linked) == groups(near)


def test_fingerprint_groups_of_odd_texts(spark):
    text = " ".join(f"word{i}" for i in range(400))
    rows = [(9, text), (4, text.upper()), (2, None), (5, " \n"), (7, "a b"), (7, "a b"), (None, text)]
    docs = spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, text string, value int")
    found = sorted(map(tuple, fingerprints.fingerprint_groups(docs).collect()), key=str)
    names = {(key, component) for key, _, component in found}
    assert len(found) == 7
    assert names == {(9, 4), (4, 4), (2, 2), (5, 2), (7, 7), (None, 4)}
    assert {print_ for key, print_, _ in found if key in (2, 5)} == {"0" * 16}
    assert fingerprints.fingerprint_groups(docs.limit(0)).count() == 0


@pytest.mark.parametrize("size", [1, 2, 3, 40_000])
def test_long_texts_are_fingerprinted_in_parts(size, monkeypatch):
    text = " ".join(f"w{i % 977}" for i in range(size))
    whole = fingerprints.fingerprint(text)
    monkeypatch.setattr(fingerprints, "CHUNK", 1000)
    assert fingerprints.fingerprint(text) == whole
