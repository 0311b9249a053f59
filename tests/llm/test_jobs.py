"""What the jobs return for whole tables, against the tokenizer libraries and plain loops."""

from __future__ import annotations

import hashlib
import os
import re
import zlib

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from marketframe.llm import jobs


@pytest.fixture(scope="module", params=["sf0001", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def texts(spark, folder):
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    return {r.doc_id: r.text or "" for r in rows}


def vocabulary(name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def crc(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_token_counts(spark, folder, texts):
    encode = vocabulary(jobs.BYTE_VOCABULARY).encode
    for r in jobs.token_counts(spark, folder).collect():
        n = len(encode(texts[r.doc_id], add_special_tokens=False).ids)
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(texts[r.doc_id].encode()), n, n > 1024)


def test_piece_encodings(spark, folder, texts):
    library = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], jobs.PIECE_MODEL))
    found = jobs.piece_encodings(spark, folder).collect()
    assert len(found) == len(texts)
    for r in found:
        ids = library.encode(texts[r.doc_id])
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()


def test_stored_token_ids(spark, folder, texts):
    encode, start = vocabulary(jobs.BYTE_VOCABULARY).encode, 0
    found = {r.doc_id: r for r in jobs.stored_token_ids(spark, folder).collect()}
    for key in sorted(texts):
        ids = [*encode(texts[key], add_special_tokens=False).ids, 0]
        assert (found[key].start, found[key].n_tokens, found[key].ids_crc32) == (start, len(ids), crc(ids))
        start += len(ids)


def test_packed_sequences(spark, folder, texts):
    encode, found = vocabulary(jobs.WORD_VOCABULARY).encode, jobs.packed_sequences(spark, folder).collect()
    pieces = {(r.doc_id, r.piece): r for r in found}
    total = 0
    for key, text in texts.items():
        ids = [*encode(text, add_special_tokens=False).ids, 0]
        total += len(ids)
        for piece, start in enumerate(range(0, len(ids), 2048)):
            part, r = ids[start:start + 2048], pieces.pop((key, piece))
            assert (r.start, r.length, r.ids_crc32) == (start, len(part), crc(part))
    assert not pieces
    filled: dict[int, int] = {}
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 2048 and len(filled) <= 1.02 * total / 2048 + 1


def test_secret_spans(spark, folder, texts):
    kinds = {"assign": (r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
             "access": (r"AKIA[A-Z0-9]+", 0, 20), "hex": (r"[0-9a-f]+", 0, 24)}
    for r in jobs.secret_spans(spark, folder).collect():
        spans = []
        for rank, (kind, (pattern, group, least)) in enumerate(kinds.items()):
            flags = re.ASCII | (re.IGNORECASE if kind == "assign" else 0)
            matches = [m for m in re.finditer(pattern, texts[r.doc_id], flags) if len(m[group]) >= least]
            assert len(matches) == r[f"n_{kind}"]
            spans += [(m.start(), rank, f"{kind}:{m.start()}:{m.end()}") for m in matches]
        joined = ",".join(span for *_, span in sorted(spans))
        assert r.base_sha256 == hashlib.sha256(joined.encode()).hexdigest()
        assert set(filter(None, joined.split(","))) <= set(r.spans.split(","))
