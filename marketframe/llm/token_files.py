"""Token-id files that readers open at any document.

A file holds one independent zstandard frame for each document, its ids as little-endian unsigned
32-bit integers. Two skippable frames follow: the documents' keys, and a seek table in the public
seekable format (compressed size, plain size and checksum of every frame), so that any zstandard
tool can unpack a file and a reader decompresses only what it is asked for.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.llm.batches import encode_ids, id_encoder, slices
from marketframe.session import complete_address

SEEK_TABLE, KEY_TABLE, SEEKABLE = 0x184D2A5E, 0x184D2A50, 0x8F92EAB1
ENTRY = np.dtype([("packed", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])
FOOTER = struct.Struct("<IBI")


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


def _trailer(keys: pa.Array, entries: list[tuple[int, int, int]]) -> bytes:
    """The key table and the seek table."""
    table = pa.BufferOutputStream()
    with pa.ipc.new_stream(table, pa.schema([("key", keys.type)])) as out:
        out.write_batch(pa.RecordBatch.from_arrays([keys], names=["key"]))
    packed = zstandard.ZstdCompressor().compress(table.getvalue())
    seek = (np.array(entries, ENTRY).tobytes()
            + FOOTER.pack(len(entries), 0x80, SEEKABLE))
    return b"".join([struct.pack("<II", KEY_TABLE, len(packed) + 4), packed,
                     struct.pack("<I", len(packed)), struct.pack("<II", SEEK_TABLE, len(seek)), seek])


def read_index(file: pa.NativeFile) -> tuple[pa.Array, np.ndarray]:
    """The keys of a file's documents, and its seek table with the offset of every frame."""
    end = file.size()
    file.seek(end - FOOTER.size)
    frames, _, magic = FOOTER.unpack(file.read(FOOTER.size))
    if magic != SEEKABLE:
        raise ValueError("this file has no seek table")
    table = end - FOOTER.size - frames * ENTRY.itemsize
    file.seek(table - 12)
    length = struct.unpack("<I", file.read(4))[0]
    file.seek(table)
    entries = np.frombuffer(file.read(frames * ENTRY.itemsize), ENTRY)
    file.seek(table - 12 - length)
    keys = pa.ipc.open_stream(zstandard.ZstdDecompressor().decompress(file.read(length))).read_all()
    return keys["key"].combine_chunks(), entries


def read_frames(file: pa.NativeFile, entries: np.ndarray, wanted: np.ndarray) -> Iterator[bytes]:
    """The ids of the documents at the positions ``wanted``; checks each frame's checksum."""
    offsets = np.cumsum(entries["packed"], dtype=np.int64) - entries["packed"]
    unpack = zstandard.ZstdDecompressor()
    for at in wanted.tolist():
        file.seek(int(offsets[at]))
        data = unpack.decompress(file.read(int(entries["packed"][at])))
        if _checksum(data) != entries["checksum"][at]:
            raise ValueError(f"frame {at} is damaged")
        yield data


def read_documents(uri: str, keys: list) -> dict:
    """Ids of the documents ``keys`` from one file; decompresses no other document."""
    store, path = fs.FileSystem.from_uri(uri)
    with store.open_input_file(path) as file:
        found, entries = read_index(file)
        wanted = np.flatnonzero(np.isin(found.to_numpy(False), keys))
        return {found[at].as_py(): np.frombuffer(data, "<u4")
                for at, data in zip(wanted.tolist(), read_frames(file, entries, wanted), strict=True)}


def write_token_files(docs: DataFrame, vocabulary: bytes, folder: str, end_id: int = 0,
                      key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode all documents and write them under ``folder`` in ascending order of ``key``.

    Returns the written files, which are also kept as the table ``folder``/files: ``file``,
    ``first_key``, ``n_docs``, ``n_ids`` and ``start``, the ids of all files before. A task that
    runs twice writes a second file under another name, and the table lists only one of them. A
    null or empty text is stored as the end token alone; null keys come first; repeated rows are
    all stored; an empty table gives no files.
    """
    spark = docs.sparkSession
    source = (docs.select(docs[key].alias("first_key"), docs[text].alias("_text"))
              .repartitionByRange("first_key").sortWithinPartitions("first_key", "_text"))
    where = complete_address(spark, folder)

    def write(batches):
        store, path = fs.FileSystem.from_uri(where)
        encode, pack = id_encoder(vocabulary), zstandard.ZstdCompressor(level=1)
        name, keys, entries, out = f"{uuid.uuid4().hex}.ids.zst", [], [], None
        for batch in slices(batches, "_text"):
            if out is None:
                store.create_dir(path, recursive=True)
                out = store.open_output_stream(f"{path}/{name}", compression=None)
            keys.append(batch.column(0))
            for data in encode_ids(batch.column(1).to_pylist(), encode, end_id):
                frame = pack.compress(data)
                entries.append((len(frame), len(data), _checksum(data)))
                out.write(frame)
        if out is not None:
            column = pa.chunked_array(keys).combine_chunks()
            out.write(_trailer(column, entries))
            out.close()
            yield pa.RecordBatch.from_arrays(
                [pa.array([f"{where}/{name}"]), column.slice(0, 1), pa.array([len(entries)]),
                 pa.array([sum(e[1] for e in entries) // 4])],
                names=["file", "first_key", "n_docs", "n_ids"])

    kind = source.schema[0].dataType.simpleString()
    written = source.mapInArrow(write, f"file string, first_key {kind}, n_docs long, n_ids long")
    written.write.parquet(f"{folder}/files")
    # One row for each file: its window is as small as the list of files.
    return spark.read.parquet(f"{folder}/files").withColumn(
        "start", F.sum("n_ids").over(Window.orderBy("first_key")) - F.col("n_ids"))


def read_token_files(files: DataFrame, key: str = "doc_id") -> DataFrame:
    """All documents of the given files: ``key``, ``start`` (ids before it) and binary ``ids``."""
    kind = files.schema["first_key"].dataType.simpleString()

    def read(batches):
        for batch in batches:
            for row in batch.to_pylist():
                store, path = fs.FileSystem.from_uri(row["file"])
                with store.open_input_file(path) as file:
                    keys, entries = read_index(file)
                    starts = row["start"] + np.cumsum(entries["plain"] // 4, dtype=np.int64)
                    starts -= entries["plain"] // 4
                    for at in range(0, len(entries), 512):
                        part = np.arange(at, min(at + 512, len(entries)))
                        yield pa.RecordBatch.from_arrays(
                            [keys.slice(at, len(part)), pa.array(starts[part]),
                             pa.array(list(read_frames(file, entries, part)), pa.binary())],
                            names=[key, "start", "ids"])

    # The list of files is tiny, their content isn't: every file gets a task.
    return (files.select("file", "start").repartitionByRange(max(1, files.count()), "start")
            .mapInArrow(read, f"`{key}` {kind}, start long, ids binary"))
