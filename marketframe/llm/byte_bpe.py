"""Token counts of byte-level BPE vocabularies by rank-synchronous merging.

The distinct words of many texts are held together as one ragged numpy array. Each round finds
the lowest-ranked pair of every word and merges all its occurrences in all words at once, until
no word has a pair left. What survives are the tokens.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from marketframe.llm.batches import (
    WORD_PATTERN, ChunkCache, byte_symbols, chunk_text, cut_text, slices, splits_by_word_pattern)

WORDS = regex.compile(WORD_PATTERN)
NO_PAIR = np.iinfo(np.int32).max


class RankMerger:
    """The merge table of a vocabulary file, applied to many words at a time."""

    def __init__(self, vocabulary: bytes):
        parsed = json.loads(vocabulary)
        ids = parsed["model"]["vocab"]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in parsed["model"]["merges"]]
        self.special = [t["content"] for t in parsed["added_tokens"]]
        self.size = max(ids.values()) + 1
        self.merged = np.array([ids[a + b] for a, b in pairs], np.int64)
        keys = np.array([ids[a] * self.size + ids[b] for a, b in pairs], np.int64)
        self.ranks = np.argsort(keys, kind="stable").astype(np.int32)
        self.keys = keys[self.ranks]
        self.of_byte = np.zeros(256, np.int64)
        for shown, byte in byte_symbols().items():
            self.of_byte[byte] = ids[shown]
        self.reach = max(64, *map(len, ids))

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NO_PAIR)

    def counts(self, words: list[bytes]) -> np.ndarray:
        """Number of tokens of each word."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        symbols = self.of_byte[np.frombuffer(b"".join(words), np.uint8)]
        owner = np.repeat(np.arange(len(words)), sizes)
        ranks = np.full(len(symbols), NO_PAIR, np.int32)
        if len(symbols) > 1:
            ranks[:-1] = np.where(owner[1:] == owner[:-1],
                                  self.rank(symbols[:-1], symbols[1:]), NO_PAIR)
        found = np.zeros(len(words), np.int64)
        while len(symbols):
            due, live = self._due(ranks, owner)
            if not live.all():
                found += np.bincount(owner[~live], minlength=len(words))
                symbols, owner, ranks, due = symbols[live], owner[live], ranks[live], due[live]
                if not len(symbols):
                    break
            symbols[due] = self.merged[ranks[due]]
            stays = np.ones(len(symbols), bool)
            stays[np.flatnonzero(due) + 1] = False
            symbols, owner, ranks, due = symbols[stays], owner[stays], ranks[stays], due[stays]
            changed = due.copy()
            changed[:-1] |= due[1:]
            at = np.flatnonzero(changed)
            after = np.minimum(at + 1, len(symbols) - 1)
            joined = (after > at) & (owner[after] == owner[at])
            ranks[at] = np.where(joined, self.rank(symbols[at], symbols[after]), NO_PAIR)
        return found

    def _due(self, ranks: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which pairs merge now, and which symbols belong to words that still have a pair.

        A word longer than ``reach`` (the longest token) is cut into blocks of that length. A
        block merges its lowest pair if no block beside it has a lower one: merges farther away
        can't reach it. So long words need few rounds, with the same result.
        """
        index = np.arange(len(ranks))
        first = np.r_[True, owner[1:] != owner[:-1]]
        place = index - np.maximum.accumulate(np.where(first, index, 0))
        starts = np.flatnonzero(place % self.reach == 0)
        sizes = np.diff(np.r_[starts, len(ranks)])
        least = np.minimum.reduceat(ranks, starts)
        words = np.cumsum(first[starts]) - 1
        word_least = np.minimum.reduceat(least, np.flatnonzero(first[starts]))[words]
        beside = least.copy()
        same = words[1:] == words[:-1]
        beside[1:] = np.where(same, np.minimum(beside[1:], least[:-1]), beside[1:])
        beside[:-1] = np.where(same, np.minimum(beside[:-1], least[1:]), beside[:-1])
        allowed = np.where((least <= beside) & (least < NO_PAIR), least, -1)
        due = ranks == np.repeat(allowed, sizes)
        # In a run of one repeated symbol, every second pair merges, counted from its start.
        new_run = np.r_[True, (ranks[1:] != ranks[:-1]) | first[1:]]
        run = np.maximum.accumulate(np.where(new_run, index, 0))
        return due & due[run] & ((index - run) % 2 == 0), np.repeat(word_least < NO_PAIR, sizes)


@lru_cache(maxsize=2)
def _counter(vocabulary: bytes) -> ChunkCache:
    merger = RankMerger(vocabulary)
    special = regex.compile("(" + "|".join(map(regex.escape, merger.special)) + ")")

    def compute(chunks: list[str | tuple[str]]) -> list[int]:
        totals = np.zeros(len(chunks), np.int64)
        words, owner = [], []
        for i, chunk in enumerate(map(chunk_text, chunks)):
            parts = [chunk]
            if any(s in chunk for s in merger.special):
                parts = special.split(chunk)
                totals[i] = len(parts) // 2
            for part in parts[::2]:
                found = WORDS.findall(part)
                words += found
                owner += [i] * len(found)
        counts = merger.counts([w.encode() for w in words])
        if owner:
            totals += np.bincount(owner, counts, len(chunks)).astype(np.int64)
        return totals.tolist()

    return ChunkCache(compute)


def count_tokens(docs: DataFrame, vocabulary: bytes, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """UTF-8 bytes and tokens of every whole text: ``key``, ``n_bytes``, ``n_tokens``.

    ``vocabulary`` is the content of a byte-level BPE file. No begin or end token is counted; a
    special token's string inside a text counts as that one token. A null or empty text has 0 of
    both; a null key and repeated rows are kept as they are. A file that cuts texts into words in its own
    way is refused.
    """
    if not splits_by_word_pattern(json.loads(vocabulary)):
        raise ValueError("this vocabulary has its own way to cut texts into words")
    source = docs.select(docs[key].alias(key), docs[text].alias("_text"))

    def run(batches):
        cache = _counter(vocabulary)
        for batch in slices(batches, "_text"):
            texts = [t or "" for t in batch.column("_text").to_pylist()]
            cut = [cut_text(t) for t in texts]
            cache.fill({chunk for chunks in cut for chunk in chunks})
            yield pa.RecordBatch.from_arrays([
                batch.column(0),
                pa.array([len(t.encode()) for t in texts], pa.int64()),
                pa.array([sum(map(cache.__getitem__, chunks)) for chunks in cut], pa.int64()),
            ], names=[key, "n_bytes", "n_tokens"])

    kind = source.schema[0].dataType.simpleString()
    return source.mapInArrow(run, f"`{key}` {kind}, n_bytes long, n_tokens long")
