"""Helpers for operators that work on Arrow batches inside Spark tasks."""

from __future__ import annotations

import json
import os
import re
import struct
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from tokenizers import Tokenizer

SLICE_BYTES = 4 << 20
CACHED_CHUNKS = 1 << 19
#: A space with white space on both sides: there a text can't be cut before every space.
INNER_SPACE = regex.compile(r"\s \s")
CHUNKS = regex.compile(r"\s*\S+|\s+")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a tokenizer file in ``folder`` (default: the environment's TOKENIZER_DIR).

    It is read once on the driver and travels with the job, so executors need no copy.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def slices(batches: Iterator[pa.RecordBatch], column: str,
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``limit`` bytes of ``column``; rows stay whole."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(False)
        part = np.cumsum(sizes, dtype=np.int64) // limit
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(edges, edges[1:], strict=False):
            if end > start:
                yield batch.slice(start, end - start)


def cut_text(text: str) -> list[str | tuple[str]]:
    """Cut a text into chunks that byte-level and word-level BPE encode independently.

    Tokens of these vocabularies never reach from a word over the white space after it. A string
    stands for a space and that string, which spares joining them; a tuple holds a chunk as it is.
    """
    if INNER_SPACE.search(text):
        return [(chunk,) for chunk in CHUNKS.findall(text)]
    head, *rest = text.split(" ")
    return [(head,), *rest]


def chunk_text(chunk: str | tuple[str]) -> str:
    """The text that a chunk of ``cut_text`` stands for."""
    return " " + chunk if isinstance(chunk, str) else chunk[0]


class ChunkCache(dict):
    """Results by text chunk, kept for a task's later texts and emptied when it is full."""

    def __init__(self, compute, size: int = CACHED_CHUNKS):
        super().__init__()
        self.compute, self.size = compute, size

    def fill(self, chunks: set[str]) -> None:
        """Compute the results of all ``chunks`` that are missing, in one call."""
        missing = list(chunks.difference(self))
        if len(self) + len(missing) > self.size:
            self.clear()
            missing = list(chunks)
        self.update(zip(missing, self.compute(missing), strict=True))


#: How byte-level BPE vocabularies of this family cut a text into words.
WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def splits_by_word_pattern(parsed: dict) -> bool:
    """Whether a vocabulary file, read as JSON, is a byte-level one that uses WORD_PATTERN."""
    splitter = parsed["pre_tokenizer"] or {}
    return (splitter.get("type") == "ByteLevel" and splitter.get("use_regex", True)
            and not (splitter.get("add_prefix_space") or parsed["normalizer"]
                     or parsed["model"]["end_of_word_suffix"]))


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _file_encoder(vocabulary: bytes):
    """A function from texts to their ids, as little-endian unsigned 32-bit integers."""
    tokenizer = Tokenizer.from_buffer(vocabulary)

    def encode(texts: list[str]) -> list[bytes]:
        return [array("I", found.ids).tobytes() for at in range(0, len(texts), 500)
                for found in tokenizer.encode_batch_fast(texts[at:at + 500], add_special_tokens=False)]

    return encode


def _byte_encoder(vocabulary: bytes):
    """Like ``_file_encoder``, for a plain byte-level vocabulary.

    Such a file is also a table of byte strings by rank, which tiktoken encodes to the same ids in a
    third of the time; only texts with a special token's string need the file.
    """
    by_file, parsed = _file_encoder(vocabulary), json.loads(vocabulary)
    special = [token["content"] for token in parsed["added_tokens"]]
    symbols = byte_symbols()
    ranks = {bytes(symbols[c] for c in piece): rank
             for piece, rank in parsed["model"]["vocab"].items() if piece not in special}
    quick = tiktoken.Encoding("bytes", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(texts: list[str]) -> list[bytes]:
        joined = "\n".join(texts)
        if any(content in joined for content in special):
            return by_file(texts)
        return [array("I", quick.encode_ordinary(text)).tobytes() for text in texts]

    words = ChunkCache(lambda texts: [
        ids for at in range(0, len(texts), 500) for ids in encode(texts[at:at + 500])])

    def compute(chunks: list[str | tuple[str]]) -> list[bytes]:
        # A word ends before a comma or full stop, so both are encoded once, not in every pair.
        parts = []
        for text in map(chunk_text, chunks):
            word = text.rstrip(",.")
            parts.append((word, text[len(word):]) if word[-1:].isalpha() else (text, ""))
        words.fill({part for pair in parts for part in pair})
        return [words[word] + words[end] for word, end in parts]

    return compute


def _cached(compute):
    """A function from texts to ids that encodes each distinct chunk once."""
    cache = ChunkCache(compute)

    def encode(texts: list[str]) -> list[bytes]:
        cut = [cut_text(text) for text in texts]
        cache.fill({chunk for chunks in cut for chunk in chunks})
        return [b"".join(map(cache.__getitem__, chunks)) for chunks in cut]

    return encode


#: How word-level vocabularies of this family cut a lower-cased text into words.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: What isn't in Western text. Lower-casing changes that letter by letter, and NFC leaves it as it is.
NOT_WESTERN = re.compile(r"[^\t\n\r\x20-\x7E\xA1-\xFF]")
#: The words of SPLIT_PATTERN without letters at their start, in lower-cased Western text.
SIGNS = re.compile(r"'(?:s|t|re|ve|m|ll|d)|[0-9²³¹¼½¾]|[^\sa-z0-9ªµºß-öø-ÿ²³¹¼½¾]+")


def _word_encoder(vocabulary: bytes):
    """Like ``_file_encoder``, for a lower-casing vocabulary whose pieces mark the end of a word.

    Words hold no white space, so a space can stand for that mark. The file is then a table of byte
    strings by rank, and tiktoken encodes a text in one call once each word has a space after it.
    Texts that aren't Western, or might hold a special token's string, need the file.
    """
    by_file, parsed = _file_encoder(vocabulary), json.loads(vocabulary)
    special = {token["content"] for token in parsed["added_tokens"]}
    suffix, symbols = parsed["model"]["end_of_word_suffix"], byte_symbols()
    ranks = {}
    for piece, rank in parsed["model"]["vocab"].items():
        if piece not in special:
            word = piece.removesuffix(suffix)
            ranks[bytes(symbols[c] for c in word) + b" " * (word != piece)] = rank
    quick = tiktoken.Encoding("words", pat_str="[^ ]+ | ", mergeable_ranks=ranks, special_tokens={})
    other = _cached(lambda chunks: by_file(list(map(chunk_text, chunks))))

    def whole_text(text: str) -> bytes:
        for space in "\t\n\r":
            text = text.replace(space, " ")
        ids = np.array(quick.encode_ordinary(SIGNS.sub(r" \g<0> ", text.lower()) + " "), "<u4")
        return ids[ids != ranks[b" "]].tobytes()

    def encode(texts: list[str]) -> list[bytes]:
        plain = [not (NOT_WESTERN.search(t) or any(s in t for s in special)) for t in texts]
        rest = iter(other([t for t, is_plain in zip(texts, plain, strict=True) if not is_plain]))
        return [whole_text(t) if is_plain else next(rest)
                for t, is_plain in zip(texts, plain, strict=True)]

    return encode


@lru_cache(maxsize=2)
def id_encoder(vocabulary: bytes):
    """A function from whole texts to token ids, as little-endian unsigned 32-bit integers.

    Two families of vocabularies are encoded in faster ways; the library encodes whole texts for others.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks share the cores already
    parsed = json.loads(vocabulary)
    if splits_by_word_pattern(parsed):
        return _cached(_byte_encoder(vocabulary))
    steps = [step["type"] for step in (parsed["normalizer"] or {}).get("normalizers", ())]
    splits = json.dumps(SPLIT_PATTERN) in json.dumps(parsed["pre_tokenizer"])
    if splits and steps == ["NFC", "Replace", "Lowercase"]:
        return _word_encoder(vocabulary)
    return _file_encoder(vocabulary)


def encode_ids(texts: list[str | None], encode, end_id: int) -> list[bytes]:
    """The ids of whole texts with ``end_id`` after each; a null text counts as empty."""
    end = struct.pack("<I", end_id)
    return [ids + end for ids in encode([text or "" for text in texts])]
