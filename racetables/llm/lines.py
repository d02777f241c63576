"""Removal of lines that many documents share.

A line's key is the line without white space at its ends, A-Z lower-cased; only its 128-bit hash
leaves the document.  Hashes found in enough documents go into an index: a minimal perfect hash
per shard gives every hash its own place in compact arrays of fingerprints, counts and the
document that keeps the line.  Documents then look their lines up in these arrays, each where it
is stored: the arrays are broadcast if they take at most ``BROADCAST_BYTES``.  A larger index stays
distributed, and hashes are sent to its shards instead; texts are then joined with their answers.

Results in special cases: a null or empty text has one empty line; a null id counts as the
smallest; rows that repeat an id count as documents of their own, and all keep what their id keeps.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from racetables.llm.common import on_workers, slices, stored, work_dir

MIN_CHARS = 40
MIN_DOCS = 5
SHARD_KEYS = 500_000
SHARD_REQUESTS = 2_000_000
BROADCAST_BYTES = 64_000_000
_NO_ID = -(2**63)
_WHITE = " \t\n\x0b\x0c\r"
_ROOM = 1.5  # bits per key and level of the perfect hash


def line_hash(line: str, min_chars: int) -> bytes | None:
    """16 bytes for a line that is long enough to count."""
    key = line.strip(_WHITE)
    return hashlib.blake2b(key.encode().lower(), digest_size=16).digest() if len(key) >= min_chars else None


def _mixed(high: np.ndarray, low: np.ndarray, level: int, size: int) -> np.ndarray:
    x = high ^ (low * np.uint64(2 * level + 1))
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return ((x ^ (x >> np.uint64(29))) % np.uint64(size)).astype(np.int64)


class Shard(NamedTuple):
    """Arrays of one shard; each level of the perfect hash has its bits and their running sum."""

    levels: list[tuple[np.ndarray, np.ndarray]]
    fingerprints: np.ndarray
    counts: np.ndarray
    keepers: np.ndarray

    def find(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """The place of each hash, -1 for those that the shard doesn't hold."""
        place, open_, base = np.full(len(high), -1), np.arange(len(high)), 0
        for level, (bits, rank) in enumerate(self.levels):
            slot = _mixed(high[open_], low[open_], level, len(bits))
            hit = bits[slot]
            place[open_[hit]] = base + rank[slot[hit]] - 1
            base, open_ = base + int(rank[-1]), open_[~hit]
        found = place >= 0
        found[found] = self.fingerprints[place[found]] == low[found]
        return np.where(found, place, -1)

    def kept_elsewhere(self, high: np.ndarray, low: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """Which lines another document than the asking one keeps."""
        place = self.find(high, low)
        return (place >= 0) & (self.keepers[place] != docs)


def build_shard(high: np.ndarray, low: np.ndarray, counts: np.ndarray, keepers: np.ndarray) -> Shard:
    """A key gets the first level at which no other key shares its slot."""
    levels, order, open_ = [], [], np.arange(len(high))
    while len(open_):
        size = int(len(open_) * _ROOM) + 8
        slot = _mixed(high[open_], low[open_], len(levels), size)
        alone = np.bincount(slot, minlength=size) == 1
        placed = alone[slot]
        levels.append((alone, np.cumsum(alone, dtype=np.int32)))
        order.append(open_[placed][np.argsort(slot[placed])])
        open_ = open_[~placed]
    order = np.concatenate(order) if order else open_
    return Shard(levels, low[order], counts[order], keepers[order])


_SHARD = "shard long, sizes array<int>, levels binary, fingerprints binary, counts binary, keepers binary"


def _pack_shard(table: pa.Table) -> pa.Table:
    high, low, counts, keepers = (table.column(c).to_numpy() for c in ("high", "low", "n", "keeper"))
    s = build_shard(high.view(np.uint64), low.view(np.uint64), counts.astype(np.uint32), keepers)
    bits = np.packbits(np.concatenate([b for b, _ in s.levels])).tobytes()
    return pa.table({"shard": table.column("shard").slice(0, 1), "sizes": pa.array([[len(b) for b, _ in s.levels]], pa.list_(pa.int32())),
                     "levels": [bits], "fingerprints": [s.fingerprints.tobytes()], "counts": [s.counts.tobytes()], "keepers": [s.keepers.tobytes()]})


def _unpack_shard(row: dict) -> Shard:
    ends = np.cumsum(row["sizes"])
    bits = np.unpackbits(np.frombuffer(row["levels"], np.uint8), count=int(ends[-1])).astype(bool)
    levels = [(b, np.cumsum(b, dtype=np.int32)) for b in np.split(bits, ends[:-1])]
    return Shard(levels, np.frombuffer(row["fingerprints"], np.uint64), np.frombuffer(row["counts"], np.uint32),
                 np.frombuffer(row["keepers"], np.int64))


def _hashes(min_chars: int):
    """Every distinct line hash of each document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids, found = [], []
            for doc, text in zip(*(c.to_pylist() for c in batch.columns)):
                own = {h for h in (line_hash(x, min_chars) for x in text.split("\n")) if h}
                ids += [doc] * len(own)
                found += own
            pairs = np.frombuffer(b"".join(found), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["id", "high", "low"])
    return run


def _ask(requests: pa.Table, index: pa.Table) -> pa.Table:
    """Of the requested hashes, those whose line another document keeps."""
    ids, high, low = (requests.column(c).to_numpy() for c in ("id", "high", "low"))
    drop = np.zeros(len(ids), bool)
    if index.num_rows and len(ids):
        drop = _unpack_shard(index.to_pylist()[0]).kept_elsewhere(high.view(np.uint64), low.view(np.uint64), ids)
    return pa.table({"id": ids[drop], "hash": pa.array([h.tobytes() for h in np.stack([high, low], 1)[drop]], pa.binary())})


def _clean(min_chars: int, index):
    """Texts without the lines that others keep; ``index`` is a broadcast of shards, or None if each row brings its hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards = {k: _unpack_shard(row) for k, row in index.value[1].items()} if index else {}
        for batch in slices(batches):
            ids, texts = batch.column(0).to_pylist(), [t.split("\n") for t in batch.column(1).to_pylist()]
            hashes = [[line_hash(x, min_chars) for x in lines] for lines in texts]
            if index:
                drop = _dropped(shards, index.value[0], ids, hashes)
            else:
                drop = [set(x or ()) for x in batch.column(2).to_pylist()]
            kept = [[x for x, h in zip(lines, own) if h not in gone] for lines, own, gone in zip(texts, hashes, drop)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(batch.num_columns - 1), pa.array(["\n".join(k) for k in kept], pa.string()),
                 pa.array([len(x) for x in texts], pa.int64()), pa.array([len(x) - len(k) for x, k in zip(texts, kept)], pa.int64())],
                ["row", "text", "n_lines", "n_dropped"])
    return run


def _dropped(shards: dict[int, Shard], n_shards: int, ids: list[int], hashes: list[list[bytes | None]]) -> list[set[bytes]]:
    drop: list[set[bytes]] = [set() for _ in ids]
    asked = [(i, h) for i, own in enumerate(hashes) for h in own if h]
    pairs = np.frombuffer(b"".join(h for _, h in asked), np.uint64).reshape(-1, 2)
    docs = np.array([ids[i] for i, _ in asked], np.int64)
    of = pairs[:, 0].view(np.int64) % n_shards if asked else docs
    for k, shard in shards.items():
        own = np.nonzero(of == k)[0]
        for at in own[shard.kept_elsewhere(pairs[own, 0], pairs[own, 1], docs[own])]:
            drop[asked[at][0]].add(asked[at][1])
    return drop


def _answers(hashes: DataFrame, index: DataFrame) -> DataFrame:
    """(id, hashes) of the lines that each document loses, asked of the shards.  A shard that gets
    many requests, as one with a very common line does, answers in several copies."""
    most = hashes.groupBy("shard").count().agg(F.max("count")).first()[0] or 0
    copies = -(-most // SHARD_REQUESTS) or 1
    asked = hashes.withColumn("copy", F.pmod("id", F.lit(copies))).groupBy("shard", "copy")
    held = index.withColumn("copy", F.explode(F.expr(f"sequence(0L, {copies - 1}L)"))).groupBy("shard", "copy")
    return asked.cogroup(held).applyInArrow(_ask, "id long, hash binary").groupBy("id").agg(F.collect_set("hash").alias("hashes"))


def drop_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = MIN_CHARS,
                      min_docs: int = MIN_DOCS, broadcast_bytes: int = BROADCAST_BYTES, shard_keys: int = SHARD_KEYS,
                      with_counts: bool = True) -> DataFrame:
    """``docs`` and, ``with_counts``, the columns n_lines and n_dropped, which replace any of these names.  A line of at least ``min_chars`` code
    points that at least ``min_docs`` documents hold stays only in the one with the largest id."""
    spark = docs.sparkSession
    rows = on_workers(docs).select(F.coalesce(F.col(id_col).cast("long"), F.lit(_NO_ID)).alias("id"),
                                   F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                                   F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text_col]).alias("row"))
    hashes = rows.select("id", "text").where(F.length("text") >= min_chars).mapInArrow(_hashes(min_chars), "id long, high long, low long")
    folder = work_dir(spark, "lines")
    shared = stored(hashes.groupBy("high", "low").agg(F.count("*").alias("n"), F.max("id").alias("keeper")).where(F.col("n") >= min_docs), f"{folder}/shared")
    n_shards = max(1, -(-shared.count() // shard_keys))
    shard = F.pmod("high", F.lit(n_shards)).cast("long")
    index = stored(shared.withColumn("shard", shard).groupBy("shard").applyInArrow(_pack_shard, _SHARD), f"{folder}/index")
    size = index.agg(F.sum(sum(F.octet_length(c) for c in ("levels", "fingerprints", "counts", "keepers")))).first()[0] or 0
    out = f"row {rows.schema['row'].dataType.simpleString()}, text string, n_lines long, n_dropped long"
    if size <= broadcast_bytes:
        held = spark.sparkContext.broadcast((n_shards, {row["shard"]: row.asDict() for row in index.collect()}))
        cleaned = rows.mapInArrow(_clean(min_chars, held), out)
    else:
        asked = rows.join(_answers(hashes.withColumn("shard", shard), index), "id", "left").select("id", "text", "hashes", "row")
        cleaned = asked.mapInArrow(_clean(min_chars, None), out)
    counts = ["n_lines", "n_dropped"] if with_counts else []
    return cleaned.select(*[F.col("text").alias(c) if c == text_col else F.col(f"row.`{c}`") for c in docs.columns if c not in counts], *counts)
