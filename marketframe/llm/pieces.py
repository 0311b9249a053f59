"""SentencePiece encoding that keeps every piece's place in the original text.

The text is first normalised as the model's compiled character map asks: at each position the
longest known prefix is replaced. Each normalised byte remembers the source bytes it came from, so
that every piece, found in the normalised text, is projected back to a span of the original.
"""

from __future__ import annotations

import struct
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as model_format

from marketframe.llm.batches import ChunkCache, slices

SPACE = "▁"  # stands for a space in pieces
CHUNKS = regex.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


class CharacterMap:
    """A compiled character map: a double-array trie of prefixes and their replacements."""

    def __init__(self, compiled: bytes):
        size = struct.unpack_from("<I", compiled)[0] if compiled else 0
        self.units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist() if size else []
        self.texts = compiled[4 + size:]

    @staticmethod
    def _offset(unit: int) -> int:
        return unit >> 10 << ((unit & 1 << 9) >> 6)

    def longest(self, source: bytes, start: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest known prefix at ``start``."""
        if not self.units:
            return None
        node, found = self._offset(self.units[0]), None
        for at in range(start, len(source)):
            node ^= source[at]
            if node >= len(self.units) or self.units[node] & (1 << 31 | 255) != source[at]:
                break
            unit = self.units[node]
            node ^= self._offset(unit)
            if unit >> 8 & 1:
                value = self.units[node] & 0x7FFFFFFF
                found = at + 1 - start, self.texts[value:self.texts.index(b"\0", value)]
        return found


class PieceEncoder:
    """Encodes texts with a model file, which must have pieces for single bytes."""

    def __init__(self, model: bytes):
        parsed = model_format.ModelProto.FromString(model)
        rules = parsed.normalizer_spec
        self.characters = CharacterMap(rules.precompiled_charsmap)
        self.prefix, self.trims = rules.add_dummy_prefix, rules.remove_extra_whitespaces
        if not (parsed.trainer_spec.byte_fallback and rules.escape_whitespaces):
            raise ValueError("the model must have byte pieces and mark spaces")
        self.decoder = SentencePieceProcessor(model_proto=model)
        # The same pieces for text that is normalised already.
        rules.precompiled_charsmap = b""
        rules.add_dummy_prefix = rules.remove_extra_whitespaces = rules.escape_whitespaces = False
        self.segmenter = SentencePieceProcessor(model_proto=parsed.SerializeToString())
        byte = model_format.ModelProto.SentencePiece.BYTE
        self.sizes = np.array([1 if p.type == byte else len(p.piece.encode())
                               for p in parsed.pieces], np.int64)
        self.cuts = not any(SPACE in p.piece.lstrip(SPACE) for p in parsed.pieces)
        self.cache = ChunkCache(self._segment)

    def _segment(self, chunks: list[str | tuple[str]]) -> list[bytes]:
        texts = [SPACE + c if isinstance(c, str) else c[0] for c in chunks]
        return [struct.pack(f"<{len(ids)}I", *ids)
                for ids in self.segmenter.encode(texts, num_threads=1)]

    def _cut(self, normal: str) -> list[str | tuple[str]]:
        """Chunks that no piece reaches across; a string stands for a space mark and itself."""
        if not self.cuts:
            return [(normal,)]
        if SPACE * 2 in normal:
            return [(chunk,) for chunk in CHUNKS.findall(normal)]
        head, *rest = normal.split(SPACE)
        return [(head,), *rest]

    def normalise(self, text: str) -> tuple[str, np.ndarray, np.ndarray]:
        """The normalised text, and for each of its bytes where its source begins and ends."""
        if not text:
            return "", np.zeros(0, np.int64), np.zeros(0, np.int64)
        if self.characters.units or self.trims:
            return self._normalise_by_map(text.encode())
        source = np.frombuffer(text.encode(), np.uint8)
        repeats = np.where(source == 32, 3, 1)  # a space mark has three bytes
        begins = np.repeat(np.arange(len(source)), repeats)
        normal = text.replace(" ", SPACE)
        if self.prefix:
            return SPACE + normal, np.r_[0, 0, 0, begins], np.r_[0, 0, 0, begins + 1]
        return normal, begins, begins + 1

    def _normalise_by_map(self, source: bytes) -> tuple[str, np.ndarray, np.ndarray]:
        mark, units, at = SPACE.encode(), [], 0
        while at < len(source):
            length, new = self.characters.longest(source, at) or (0, b"")
            if not length:
                lead = source[at]
                length = 1 + (lead >= 0xC0) + (lead >= 0xE0) + (lead >= 0xF0)
                new = source[at:at + length]
            units.append((new.replace(b" ", mark), at, at + length))
            at += length
        if self.trims:
            units = self._trimmed(units, mark)
        if self.prefix and units:
            units.insert(0, (mark, units[0][1], units[0][1]))
        begins, ends = [], []
        for new, start, end in units:
            same = len(new) == end - start
            begins += range(start, end) if same else [start] * len(new)
            ends += range(start + 1, end + 1) if same else [end] * len(new)
        return b"".join(u[0] for u in units).decode(), np.array(begins, int), np.array(ends, int)

    @staticmethod
    def _trimmed(units: list[tuple[bytes, int, int]], mark: bytes) -> list[tuple[bytes, int, int]]:
        """Without outer spaces, and with one of several spaces in a row."""
        kept, spaced = [], True
        for new, start, end in units:
            while spaced and new.startswith(mark):
                new = new[len(mark):]
            if new:
                kept.append((new, start, end))
                spaced = new.endswith(mark)
        while kept and kept[-1][0].endswith(mark):
            new, start, end = kept.pop()
            if new := new[:-len(mark)]:
                kept.append((new, start, end))
        return kept

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each text its ids, and where in its UTF-8 bytes every piece begins and ends."""
        normal = [self.normalise(text) for text in texts]
        cut = [self._cut(n[0]) if n[0] else [] for n in normal]
        self.cache.fill({chunk for chunks in cut for chunk in chunks})
        found = []
        for (_, begins, ends), chunks in zip(normal, cut, strict=True):
            ids = np.frombuffer(b"".join(map(self.cache.__getitem__, chunks)), "<u4")
            after = np.cumsum(self.sizes[ids])
            found.append((ids, begins[after - self.sizes[ids]], ends[after - 1]))
        return found


@lru_cache(maxsize=2)
def _encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


def encode_pieces(docs: DataFrame, model: bytes, key: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """Encode every whole text with a model file's content, and decode it again.

    Returns ``key``, ``ids``, ``begins`` and ``ends`` (arrays with a piece's first byte in the
    UTF-8 text and the byte after its last), and ``decoded``. No begin or end ids are added. A
    null or empty text has no pieces; null keys and repeated rows are kept as they are.
    """
    source = docs.select(docs[key].alias(key), docs[text].alias("_text"))

    def run(batches):
        encoder = _encoder(model)
        for batch in slices(batches, "_text", 1 << 20):
            found = encoder.encode([t or "" for t in batch.column(1).to_pylist()])
            offsets = pa.array(np.cumsum([0, *(len(f[0]) for f in found)]), pa.int32())
            arrays = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(part).astype(np.int32)))
                      for part in zip(*found, strict=True)]
            decoded = encoder.decoder.decode([f[0].tolist() for f in found], num_threads=1)
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays, pa.array(decoded)],
                                             names=[key, "ids", "begins", "ends", "decoded"])

    kind = source.schema[0].dataType.simpleString()
    return source.mapInArrow(run, f"`{key}` {kind}, ids array<int>, begins array<int>, "
                                  "ends array<int>, decoded string")
