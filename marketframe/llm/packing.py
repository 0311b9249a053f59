"""Packing of tokenised documents into full training sequences by minimum bin slack.

Documents of one length are alike for packing, so only the count of each length matters: at most
as many numbers as a sequence has tokens, whatever the size of the corpus. The driver fills bins
from these counts, each with the combination that leaves the least slack, and repeats a
combination while its lengths last. Spark numbers the pieces of each length and puts them in place.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.llm.batches import encode_ids, id_encoder, slices
from marketframe.session import stored

PIECE_COLUMNS = "piece int, start long, length long, ids_crc32 long"


def cut_pieces(docs: DataFrame, vocabulary: bytes, capacity: int = 2048, end_id: int = 0,
               key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode whole texts, append ``end_id`` and cut what is longer than ``capacity``."""
    source = docs.select(docs[key].alias(key), docs[text].alias("_text"))

    def run(batches):
        encode = id_encoder(vocabulary)
        for batch in slices(batches, "_text"):
            rows = []
            for row, ids in enumerate(encode_ids(batch.column("_text").to_pylist(), encode, end_id)):
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((row, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            row, piece, start, length, crc = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), pa.array(piece, pa.int32()),
                 *(pa.array(x, pa.int64()) for x in (start, length, crc))],
                names=[key, "piece", "start", "length", "ids_crc32"])

    kind = source.schema[0].dataType.simpleString()
    return source.mapInArrow(run, f"`{key}` {kind}, {PIECE_COLUMNS}")


def fullest_combination(counts: dict[int, int], room: int) -> dict[int, int]:
    """Lengths, and how often each, whose sum comes closest to ``room`` from below.

    Bit s of ``sums`` says that some combination adds up to s. Longer pieces are tried first, and
    the search ends as soon as the room can be filled.
    """
    sums, mask, steps = 1, (1 << (room + 1)) - 1, []
    for length in sorted((x for x in counts if x <= room), reverse=True):
        left, times = min(counts[length], room // length), 1
        while left and not sums >> room & 1:
            times = min(times, left)
            steps.append((length, times, sums))
            sums |= sums << (length * times) & mask
            left -= times
            times *= 2
        if sums >> room & 1:
            break
    total, chosen = sums.bit_length() - 1, {}
    for length, times, before in reversed(steps):
        if not before >> total & 1:
            total -= length * times
            chosen[length] = chosen.get(length, 0) + times
    return chosen


def fill_bins(counts: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """Combinations and how many bins repeat each, until all pieces are used.

    Every bin starts with the longest piece left; the others are chosen for the least slack.
    """
    left, bins = {k: v for k, v in counts.items() if v}, []
    while left:
        longest = max(left)
        left[longest] -= 1
        chosen = fullest_combination({k: v for k, v in left.items() if v}, capacity - longest)
        left[longest] += 1
        chosen[longest] = chosen.get(longest, 0) + 1
        repeats = min(left[length] // times for length, times in chosen.items())
        bins.append((repeats, chosen))
        for length, times in chosen.items():
            left[length] -= repeats * times
            if not left[length]:
                del left[length]
    return bins


def _slots(bins: list[tuple[int, dict[int, int]]]) -> np.ndarray:
    """For each length and combination: length, first rank, first bin, pieces a bin, offset."""
    slots, used, first_bin = [], {}, 0
    for repeats, chosen in bins:
        offset = 0
        for length, times in chosen.items():
            slots.append((length, used.get(length, 0), first_bin, times, offset))
            used[length] = used.get(length, 0) + repeats * times
            offset += length * times
        first_bin += repeats
    return np.array(sorted(slots), np.int64).reshape(-1, 5)


def pack_documents(docs: DataFrame, vocabulary: bytes, capacity: int = 2048, end_id: int = 0,
                   key: str = "doc_id", text: str = "text") -> DataFrame:
    """Pack all documents into few sequences of at most ``capacity`` tokens, end token included.

    Returns a row for each piece: ``key``, ``piece``, ``start`` (tokens of its document before
    it), ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``. Only documents longer than a
    sequence are cut. A null or empty text is one piece with the end token alone; null keys and
    repeated rows are packed like others; an empty table gives an empty one.
    """
    spark = docs.sparkSession
    pieces = stored(cut_pieces(docs, vocabulary, capacity, end_id, key, text), "pieces")

    # Pieces of one length are numbered within random shares, so that a common length is spread.
    shares = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = pieces.withColumn("share", F.pmod(F.xxhash64(key, "piece", "ids_crc32"), F.lit(shares)))
    sizes = dealt.groupBy("length", "share").count()
    before = sizes.select("length", "share", (F.sum("count").over(
        Window.partitionBy("length").orderBy("share")) - F.col("count")).alias("before"))
    counts = {r.length: r.n for r in sizes.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    slots = _slots(fill_bins(counts, capacity))
    within = Window.partitionBy("length", "share").orderBy(key, "piece", "ids_crc32")
    ranked = (dealt.withColumn("rank", F.row_number().over(within) - 1)
              .join(before, ["length", "share"])
              .select(key, "piece", "start", "length", "ids_crc32",
                      (F.col("rank") + F.col("before")).alias("rank")))

    def place(batches):
        order = slots[:, 0] << 44 | slots[:, 1]
        for batch in batches:
            length, rank = (batch.column(x).to_numpy() for x in ("length", "rank"))
            slot = slots[np.searchsorted(order, length << 44 | rank, "right") - 1]
            nth = rank - slot[:, 1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(slot[:, 2] + nth // slot[:, 3]),
                 pa.array(slot[:, 4] + nth % slot[:, 3] * length)],
                names=[*batch.schema.names[:5], "sequence_id", "offset"])

    kind = pieces.schema[0].dataType.simpleString()
    return ranked.mapInArrow(place, f"`{key}` {kind}, {PIECE_COLUMNS}, sequence_id long, offset long")
