"""Pack tokenized documents into fixed-length training sequences.

Documents are cut only where they exceed a sequence.  The pieces are dealt
into groups of bounded size, and each group is packed by best-fit
decreasing.  Dual feasible functions give a lower bound on the number of
sequences a group needs.  Where a group uses no more than its bound, it is
certified optimal and done.  Groups with a gap give up the pieces in their
partly filled sequences; these are dealt anew, together with those of other
groups, and packed again for as long as that saves sequences.
"""
from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermostar.llm.scratch import stored
from thermostar.llm.tokens import encode, load_encoding, rank_path

GROUP = 8192
ROUNDS = 6
SEPARATOR = 2


def cut(length: int, capacity: int) -> Iterator[tuple[int, int]]:
    """(start, length) of the pieces of a document; only the first may be short of ``capacity``."""
    start, size = 0, (length - 1) % capacity + 1
    while start < length:
        yield start, size
        start, size = start + size, capacity


def token_pieces(docs: DataFrame, capacity: int, separator: int = SEPARATOR, ranks: str | None = None,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, piece, start, length, ids_crc32) for every document's ids and a closing separator."""
    path = rank_path(ranks)
    id_type = docs.schema[id_col].dataType.simpleString()

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(path)
        for batch in batches:
            rows, pieces = [], []
            for row, text in enumerate(batch.column(1).to_pylist()):
                ids = np.append(encode(encoding, text or ""), separator).astype("<u4")
                for piece, (start, length) in enumerate(cut(len(ids), capacity)):
                    rows.append(row)
                    pieces.append((piece, start, length, zlib.crc32(ids[start:start + length].tobytes())))
            columns = np.array(pieces, np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int64())), pa.array(columns[0], pa.int32()), *map(pa.array, columns[1:])],
                                             ["id", "piece", "start", "length", "ids_crc32"])

    return docs.select(id_col, text_col).mapInArrow(tokenize, f"id {id_type}, piece int, start bigint, length bigint, ids_crc32 bigint")


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(bin, offset) of each length, given from long to short, and what each bin holds.

    A length goes into the open bin with the least sufficient room.  The bit
    set ``rooms`` has the amounts of room that any bin has left.
    """
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    bins, offsets, filled, rooms = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), [], 0
    for i, length in enumerate(lengths.tolist()):
        enough = rooms >> length
        if enough:
            room = length + (enough & -enough).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, at = capacity, len(filled)
            filled.append(0)
        bins[i], offsets[i] = at, capacity - room
        filled[at] = capacity - room + length
        if room > length:
            by_room[room - length].append(at)
            rooms |= 1 << (room - length)
    return bins, offsets, np.array(filled, np.int64)


def least_bins(lengths: np.ndarray, capacity: int) -> int:
    """Lower bound on the bins that ``lengths`` need.

    Two families of dual feasible functions: one counts lengths over
    capacity - t as whole bins and drops those under t; the other rounds the
    (k+1)-fold of a length down to whole bins and divides by k.
    """
    count = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    above, mass = np.cumsum(count[::-1])[::-1], np.cumsum(count * sizes)
    t = np.arange(1, capacity // 2 + 1)
    large = above[capacity - t + 1]
    found = [-(-int(mass[-1]) // capacity), *(-(-(large * capacity + mass[capacity - t] - mass[t - 1]) // capacity)).tolist()]
    for k in range(1, 21):
        scaled = (k + 1) * sizes
        value = np.where(scaled % capacity == 0, k * sizes, capacity * (scaled // capacity))
        found.append(-(-int((count * value).sum()) // (capacity * k)))
    return max(found)


def _packer(capacity: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "id", "piece"], ascending=[False, True, True], ignore_index=True)
        lengths = rows["length"].to_numpy()
        bins, offsets, filled = best_fit(lengths, capacity)
        gap = len(filled) > least_bins(lengths, capacity)
        return rows.assign(bin=bins, offset=offsets, open=gap & (filled[bins] < capacity))

    return pack


def _packed(pieces: DataFrame, groups: int, turn: int, capacity: int) -> DataFrame:
    part = F.pmod(F.xxhash64(F.lit(turn), "id", "piece", F.when(F.col("id").isNull(), F.col("row"))), F.lit(groups))
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.withColumn("part", part).schema)
    packed = pieces.withColumn("part", part).groupBy("part").applyInPandas(_packer(capacity), f"{fields}, bin bigint, offset bigint, open boolean")
    numbered = packed.withColumn("sequence_id", (F.col("part") * ROUNDS + turn) * (1 << 24) + F.col("bin"))
    return stored(numbered.drop("part", "bin"), "packed")


def pack_documents(docs: DataFrame, capacity: int = 1024, separator: int = SEPARATOR, ranks: str | None = None,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: id, piece, start, length, ids_crc32, sequence_id and offset.

    start is the piece's place among its document's ids, offset its place in
    the sequence; sequences are filled from 0 without gaps.  ids_crc32 covers
    the ids as little-endian 32-bit numbers.  A null or empty text is just
    the separator.  Other columns are ignored; repeated rows are packed as
    documents of their own.  ``ranks`` is a tokenizer rank file that every
    executor can read, by default the one in TOKENIZER_DIR.
    """
    # Rows without an id are dealt by a number of their own, or they would all meet in one group.
    pieces = stored(token_pieces(docs, capacity, separator, ranks, id_col, text_col).withColumn("row", F.monotonically_increasing_id()), "pieces")
    groups = max(1, -(-pieces.count() // GROUP))
    latest, done = _packed(pieces, groups, 0, capacity), []
    for turn in range(1, ROUNDS):
        loose = latest.where("open")
        rows, before = loose.agg(F.count("*"), F.count_distinct("sequence_id")).first()
        if not rows or groups == 1:
            break
        groups = -(-rows // GROUP)
        again = _packed(loose.select(pieces.columns), groups, turn, capacity)
        if again.select("sequence_id").distinct().count() >= before:
            break
        done.append(latest.where("not open"))
        latest = again
    packed = reduce(DataFrame.union, [*done, latest])
    return packed.select(F.col("id").alias(id_col), "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
