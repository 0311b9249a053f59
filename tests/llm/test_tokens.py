"""Token counts, ids, pieces, packing and token files against the tokenizer libraries."""

from __future__ import annotations

import json
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from marketframe.llm import batches, byte_bpe, packing, pieces, token_files
from marketframe.llm.batches import encode_ids, id_encoder, tokenizer_file

SCHEMA = "doc_id long, text string, n_tokens string, _text string"
PARTS = ["a", "b", " ", "  ", "\n", "\t", "The", "<|endoftext|>", "'s", "1", "é", "漢", "!", " ",
         "word,", "word.", "x" * 50, "-" * 70, "\r", "'LL", "▁", "ΑΣ", "J̌", "\U0001f600", "<0x41>"]
ODD = [None, "", " ", "one", "one", "a" * 3000, "za" + "a" * 999 + "b", "etaoin" * 700, "-" * 5001 + "=" * 99]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    source = random.Random(5)
    made = ["".join(source.choices(PARTS, k=source.randint(1, 14))) for _ in range(1500)]
    long = ["".join(source.choices("etaoinshr-=", k=n)) for n in (300, 900, 4000)]
    return ODD + long + made


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "clash", "clash") for i, t in enumerate(texts)], SCHEMA)


def reference(name: str, texts: list[str | None]) -> list[list[int]]:
    found = Tokenizer.from_buffer(tokenizer_file(name)).encode_batch(
        [t or "" for t in texts], add_special_tokens=False)
    return [f.ids for f in found]


def test_token_counts_equal_the_library(docs, texts):
    rows = {r.doc_id: r for r in byte_bpe.count_tokens(docs, tokenizer_file("byte_bpe_50k.json")).collect()}
    assert [rows[i].n_tokens for i in range(len(texts))] == [
        len(ids) for ids in reference("byte_bpe_50k.json", texts)]
    assert [rows[i].n_bytes for i in range(len(texts))] == [len((t or "").encode()) for t in texts]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_ids_equal_the_library(texts, name):
    found = encode_ids(texts, id_encoder(tokenizer_file(name)), end_id=0)
    assert [np.frombuffer(f, "<u4").tolist() for f in found] == [
        [*ids, 0] for ids in reference(name, texts)]


@pytest.mark.parametrize("splitter", [
    {"type": "ByteLevel", "add_prefix_space": True, "trim_offsets": True, "use_regex": True},
    {"type": "Sequence", "pretokenizers": [
        {"type": "Digits", "individual_digits": True},
        {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}]}])
def test_other_ways_to_split_are_left_to_the_library(docs, texts, splitter):
    parsed = json.loads(tokenizer_file("byte_bpe_50k.json")) | {"pre_tokenizer": splitter}
    vocabulary = json.dumps(parsed).encode()
    found = encode_ids(texts[:300], id_encoder(vocabulary), 0)
    library = Tokenizer.from_buffer(vocabulary)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [
        [*library.encode(t or "", add_special_tokens=False).ids, 0] for t in texts[:300]]
    with pytest.raises(ValueError):
        byte_bpe.count_tokens(docs, vocabulary)


def test_a_full_cache_starts_anew():
    cache = batches.ChunkCache(lambda chunks: [c * 2 for c in chunks], size=2)
    cache.fill({"a", "b"})
    cache.fill({"b", "c"})
    assert cache == {"b": "bb", "c": "cc"}


def test_pieces_equal_the_library_and_point_to_their_source(docs, texts):
    model = tokenizer_file("piece_bpe_32k.model")
    library = SentencePieceProcessor(model_proto=model)
    rows = {r.doc_id: r for r in pieces.encode_pieces(docs, model).collect()}
    for i, text in enumerate(t or "" for t in texts):
        assert rows[i].ids == library.encode(text)
        assert rows[i].decoded == library.decode(rows[i].ids)
        source = text.encode()
        assert b"".join(source[a:b] for a, b in zip(rows[i].begins, rows[i].ends)) == source


def test_character_map_replaces_the_longest_prefix():
    # A double array made by hand: "a" becomes "x", "ab" becomes "yz".
    units = [0] * 512
    units[0] = 256 << 10
    node = 256 ^ ord("a")
    units[node] = ord("a") | 1 << 8 | (node ^ 128) << 10  # its children start at 128
    units[128] = 1 << 31 | 0
    child = 128 ^ ord("b")
    units[child] = ord("b") | 1 << 8 | (child ^ 300) << 10
    units[300] = 1 << 31 | 2
    table = np.array(units, "<u4").tobytes()
    compiled = pieces.CharacterMap(len(table).to_bytes(4, "little") + table + b"x\0yz\0")
    assert compiled.longest(b"abc", 0) == (2, b"yz")
    assert compiled.longest(b"aac", 0) == (1, b"x")
    assert compiled.longest(b"c", 0) is None


def test_packing_is_gapless_and_reaches_the_bound(docs, texts):
    rows = packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), capacity=128).collect()
    ids = [np.array([*x, 0], "<u4") for x in reference("word_bpe_49k.json", texts)]
    bins, covered = defaultdict(list), defaultdict(int)
    for r in rows:
        assert zlib.crc32(ids[r.doc_id][r.start:r.start + r.length].tobytes()) == r.ids_crc32
        assert r.start == 128 * r.piece
        bins[r.sequence_id].append((r.offset, r.length))
        covered[r.doc_id] += r.length
    assert covered == {i: len(x) for i, x in enumerate(ids)}
    for parts in bins.values():
        ends = [0]
        for offset, length in sorted(parts):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 128
    assert len(bins) <= -(-sum(map(len, ids)) // 128) + 1


def test_fullest_combination_equals_trying_all():
    source = random.Random(2)
    for _ in range(200):
        counts = {source.randint(1, 30): source.randint(1, 3) for _ in range(4)}
        room, sums = source.randint(0, 60), {0}
        for length, count in counts.items():
            sums = {s + k * length for s in sums for k in range(count + 1)}
        chosen = packing.fullest_combination(counts, room)
        assert sum(k * v for k, v in chosen.items()) == max(s for s in sums if s <= room)
        assert all(v <= counts[k] for k, v in chosen.items())


def test_token_files_round_trip(spark, docs, texts, tmp_path):
    files = token_files.write_token_files(docs, tokenizer_file("byte_bpe_50k.json"), str(tmp_path / "ids"))
    ids = [[*x, 0] for x in reference("byte_bpe_50k.json", texts)]
    rows = {r.doc_id: r for r in token_files.read_token_files(files).collect()}
    start = 0
    for i, expected in enumerate(ids):
        assert np.frombuffer(rows[i].ids, "<u4").tolist() == expected
        assert rows[i].start == start
        start += len(expected)
    first = files.orderBy("start").first()
    assert token_files.read_documents(first.file, [3, 1])[3].tolist() == ids[3]


def test_a_damaged_frame_is_noticed(docs, tmp_path):
    files = token_files.write_token_files(
        docs.where("doc_id < 20"), tokenizer_file("byte_bpe_50k.json"), str(tmp_path / "ids"))
    path = files.first().file.removeprefix("file://")
    with open(path, "r+b") as file:
        content = bytearray(file.read())
        content[12] ^= 255
        file.seek(0)
        file.write(content)
    with pytest.raises(Exception, match="damaged|[Dd]ecompress|zstd"):
        token_files.read_documents(files.first().file, list(range(20)))


def test_empty_tables_give_empty_results(docs, tmp_path):
    none = docs.where("doc_id < 0")
    vocabulary = tokenizer_file("byte_bpe_50k.json")
    assert byte_bpe.count_tokens(none, vocabulary).count() == 0
    assert packing.pack_documents(none, vocabulary).count() == 0
    files = token_files.write_token_files(none, vocabulary, str(tmp_path / "ids"))
    assert token_files.read_token_files(files).count() == 0
    assert pieces.encode_pieces(none, tokenizer_file("piece_bpe_32k.model")).count() == 0
