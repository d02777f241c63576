"""Packing of tokenised documents into training sequences of a fixed length.

``token_pieces`` ends every document with a separator and cuts only those that are longer than
a sequence.  ``pack`` then places the pieces: each partition packs its own by best-fit
decreasing, and lower bounds from dual-feasible functions say whether its number of sequences
can be beaten.  A partition at its bound keeps its sequences, but for the emptiest one; a
partition above it also gives up the sequences with most room, at least as many as the gap.
What is given up from several partitions meets in fewer ones and is packed again, until one
partition holds the rest.  A partition holds a bounded number of pieces at every size of input.

Results in special cases: a null or empty text is a piece with the separator alone; repeated
rows are packed one by one; an empty table gives an empty result.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from racetables.llm.common import on_workers, slices, stored, work_dir

PARTITION_PIECES = 100_000
MERGED_PARTITIONS = 16

PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


def _cut(capacity: int, end_id: int, with_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            lists, rows, kept = batch.column(1), [], []
            ends, values = lists.offsets.to_numpy(), lists.values.to_numpy().astype("<u4")
            for doc, a, b in zip(batch.column(0).to_pylist(), ends[:-1], ends[1:]):
                ids = np.append(values[a:b], np.uint32(end_id)).astype("<u4")
                first = len(ids) % capacity or capacity
                for piece, stop in enumerate(range(first, len(ids) + 1, capacity)):
                    start = max(0, stop - capacity) if piece else 0
                    part = ids[start:stop]
                    rows.append((doc, piece, start, len(part), zlib.crc32(part)))
                    if with_ids:
                        kept.append(part.astype(np.int32))
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if rows:
                yield pa.RecordBatch.from_arrays(columns + [pa.array(kept, pa.list_(pa.int32()))] * with_ids, names + ["ids"] * with_ids)
    return run


def token_pieces(encoded: DataFrame, capacity: int, end_id: int = 0, id_col: str = "doc_id",
                 ids_col: str = "ids", with_ids: bool = False) -> DataFrame:
    """One row per piece of a document's ids and separator: place, length and CRC-32 of its ids
    (as little-endian 32-bit numbers), with the ids themselves on request.  A document longer
    than ``capacity`` has full pieces only, but for its first."""
    rows = on_workers(encoded).select(F.col(id_col).cast("long"), F.coalesce(F.col(ids_col), F.array()).cast("array<int>"))
    return rows.mapInArrow(_cut(capacity, end_id, with_ids), PIECE + ", ids array<int>" * with_ids)


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """No packing of ``lengths`` needs fewer sequences: the best of several dual-feasible functions."""
    counts = np.bincount(lengths, minlength=capacity + 1).astype(np.int64)
    size = np.arange(capacity + 1)
    best = -(-int(counts @ size) // capacity)
    # Lengths above capacity - t count as full, those below t as nothing.
    upto, total = np.cumsum(counts), np.cumsum(counts * size)
    t = np.arange(1, capacity // 2 + 1)
    full = upto[-1] - upto[capacity - t]
    middle = total[capacity - t] - total[t - 1]
    best = max(best, int((full + -(-middle // capacity)).max()))
    # Lengths rounded down to multiples of 1 / k, where they aren't one of 1 / (k + 1).
    for k in range(1, 33):
        scaled = size * (k + 1)
        value = np.where(scaled % capacity == 0, size * k, scaled // capacity * capacity)
        best = max(best, -(-int(counts @ value) // (k * capacity)))
    return best


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each length its sequence and its offset there; also the room left in each sequence."""
    order = np.argsort(-lengths, kind="stable")
    where, offset, room = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_rooms = 0  # bit r is set if a sequence has exactly r tokens of room
    for at, need in zip(order.tolist(), lengths[order].tolist()):
        fitting = open_rooms >> need
        if fitting:
            have = need + (fitting & -fitting).bit_length() - 1
            k = by_room[have].pop()
            if not by_room[have]:
                open_rooms ^= 1 << have
        else:
            have, k = capacity, len(room)
            room.append(capacity)
        where[at], offset[at] = k, capacity - have
        left = room[k] = have - need
        by_room[left].append(k)
        open_rooms |= 1 << left
    return where, offset, np.array(room, np.int64)


def _pack_partition(capacity: int, step: int, last: bool):
    def run(table: pa.Table) -> pa.Table:
        lengths = table.column("length").to_numpy()
        where, offset, room = best_fit_decreasing(lengths, capacity)
        given = np.zeros(len(room), bool)
        if not last:
            gap = len(room) - lower_bound(lengths, capacity)
            # With a gap, twice as many sequences go, so that the exchange has material to close it.
            emptiest = np.argsort(-room, kind="stable")[:1 + 2 * gap]
            given[emptiest[room[emptiest] > 0]] = True
        part = table.column("part")[0].as_py()
        for name, values in (("sequence_id", (step << 56) + (part << 24) + where), ("offset", offset), ("given", given[where])):
            table = table.append_column(name, pa.array(values))
        return table.drop(["part"])
    return run


def pack(pieces: DataFrame, capacity: int, partition_pieces: int = PARTITION_PIECES) -> DataFrame:
    """``pieces`` with the columns sequence_id and offset.  ``pieces`` has a column length, from 1
    to ``capacity``, and none of the names part, given, sequence_id and offset."""
    folder = work_dir(pieces.sparkSession, "packing")
    rest = stored(on_workers(pieces), f"{folder}/pieces")
    full = rest.where(F.col("length") == capacity).withColumns({
        "sequence_id": -1 - F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})
    rest = rest.where(F.col("length") < capacity)
    parts, step, done = max(1, -(-rest.count() // partition_pieces)), 0, [full]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema) + ", sequence_id long, offset long, given boolean"
    while True:
        dealt = rest.withColumn("part", F.floor(F.rand(seed=step) * parts).cast("long"))
        packed = stored(dealt.groupBy("part").applyInArrow(_pack_partition(capacity, step, parts == 1), schema), f"{folder}/step-{step}")
        done.append(packed.where(~F.col("given")).drop("given"))
        if parts == 1:
            break
        rest = packed.where("given").drop("given", "sequence_id", "offset")
        parts, step = max(-(-parts // MERGED_PARTITIONS), -(-rest.count() // partition_pieces)) if parts > MERGED_PARTITIONS else 1, step + 1
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out


def sequences(packed: DataFrame) -> DataFrame:
    """(sequence_id, ids array<int>, doc_ids array<bigint>) from packed pieces that hold their ids."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids", "doc_id")))
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.flatten("parts.ids").alias("ids"), F.col("parts.doc_id").alias("doc_ids"))
