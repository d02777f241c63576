"""Groups of near-duplicate documents by SetSketch registers.

A document is its set of word shingles.  Register i of its sketch holds the smallest of the
set's exponentially distributed hash values, on an exponentially spaced scale and truncated at
both ends; so the sketch of a union is the register-wise maximum.  Documents that agree in all
registers of a band are candidates.  Within such a bucket the similarity of two sketches is
estimated by maximum likelihood from the registers that are larger, smaller and equal; pairs
that may reach the threshold are then confirmed on the full sets.

Nothing depends on the size of a group.  Documents with equal sets count as one from the start.
A bucket reports links that connect its documents rather than all pairs: documents that are
connected already need no further comparison.  A bucket that is too large for one task is dealt over
several, each of which also gets the bucket's first document.  Whatever a part connects with it is
connected across all parts; only documents left apart from it are then compared with the other parts.

Two documents of similarity 0.8 share no band with a probability of about 1e-5.

Results in special cases: a text without words has an empty set and no links; a null id counts
as the smallest; rows that repeat an id are linked if one of them is.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from racetables.llm.common import on_workers, slices, stored, work_dir
from racetables.llm.components import components

SHINGLE_WORDS = 5
PERCENT = 80
BANDS, ROWS = 16, 3
REGISTERS = 64
BASE, RATE = 1.001, 20
PART_SHINGLES, PART_DOCUMENTS = 2_000_000, 1000
DOUBT = 0.3  # six standard errors of the estimate at the threshold, so that it rules out far fewer pairs than the bands miss
_NO_ID = -(2**63)
_JOINED, _APART, _NEW = range(3)  # with the bucket's first document; not, but compared with its part; not compared yet
_PLACE = "struct<band:int,key:long,divided:boolean,part:int,facing:int,state:int>"
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_TOP = 2**16 - 1

_random = np.random.default_rng(20240229)
_MULTIPLY = _random.integers(1, 2**63, REGISTERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_POSITION = _random.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _scramble(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class WordHashes:
    """64-bit hashes of words, remembered up to a fixed number for the length of a task."""

    def __init__(self, room: int = 200_000):
        self._known, self._room = {}, room

    def __call__(self, words: list[bytes]) -> np.ndarray:
        import xxhash

        known, digest = self._known, xxhash.xxh3_64_intdigest
        if len(known) > self._room:
            known.clear()
        out = []
        for w in words:
            h = known.get(w)
            if h is None:
                h = known[w] = digest(w)
            out.append(h)
        return np.array(out, np.uint64)


def shingles(text: str, size: int, hashed: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words; fewer words are one run."""
    words = hashed(_WORD.findall(text.encode().lower()))
    if not len(words):
        return words
    size = min(size, len(words))
    runs = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        runs += _scramble(words[k:len(words) - size + 1 + k] + np.uint64(k)) * _POSITION[k]
    return np.unique(_scramble(runs))


def sketch(hashes: np.ndarray) -> np.ndarray:
    """Registers of a set that isn't empty."""
    least = np.full(REGISTERS, 2**64 - 1, np.uint64)
    for at in range(0, len(hashes), 1024):  # a block fits the processor's cache
        least = np.minimum(least, (hashes[at:at + 1024, None] * _MULTIPLY).min(0))
    value = -np.log1p(-(least.astype(np.float64) + 0.5) / 2.0**64)
    return np.clip(np.floor(1 - np.log(value / RATE) / np.log(BASE)), 0, _TOP).astype(np.uint16)


def similarity(larger: np.ndarray, smaller: np.ndarray, size: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Maximum-likelihood Jaccard similarity from the numbers of registers that are larger and
    smaller than another sketch's, and both set sizes."""
    u, v = size / (size + other), other / (size + other)
    equal = REGISTERS - larger - smaller
    a = u * v * REGISTERS
    b = equal * (u * u + v * v) + larger * v * v + smaller * u * u
    return (b - np.sqrt(np.maximum(b * b - 4 * a * equal * u * v, 0))) / (2 * a)


def _sketches(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashed = WordHashes()
        for batch in slices(batches):
            n, content, bands = [], [], []
            for text in batch.column(1).to_pylist():
                found = shingles(text, size, hashed)
                n.append(len(found))
                if len(found):
                    registers = sketch(found)[:BANDS * ROWS].astype(np.uint64).reshape(BANDS, ROWS)
                    keys = _scramble((registers << np.array([0, 16, 32], np.uint64)).sum(1) + np.arange(1, BANDS + 1, dtype=np.uint64) * np.uint64(2**56))
                    bands.append(keys.view(np.int64))
                    content.append(np.array([found.sum(), _scramble(found).sum()]).view(np.int64).tolist())
                else:
                    bands.append(None)
                    content.append(None)
            pair = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n, pa.int64()), pa.array(content, pair), pa.array(bands, pair)], ["id", "n", "content", "bands"])
    return run


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashed = WordHashes()
        for batch in slices(batches):
            found = [shingles(t, size, hashed) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([sketch(f).tobytes() for f in found], pa.binary()),
                 pa.array([(f >> np.uint64(32)).astype(np.uint32).tobytes() for f in found], pa.binary()), batch.column(2)], ["id", "sketch", "shingles", "places"])
    return run


def _connect(percent: int):
    """Links that connect what new documents connect among themselves and with those before them; for a
    divided bucket also (id, null) for those that stay apart from the first document."""
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("state", "ascending"), ("id", "ascending")])
        ids, state = table.column("id").to_numpy(), table.column("state").to_numpy()
        band, key, divided = (table.column(c)[0].as_py() for c in ("band", "key", "divided"))
        sketches = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint16).reshape(-1, REGISTERS)
        sets = [np.frombuffer(x, np.uint32) for x in table.column("shingles").to_pylist()]
        sizes = np.array([len(x) for x in sets], np.float64)
        codes = np.unique(np.concatenate(sets), return_inverse=True)[1].astype(np.int32)
        sets = np.split(codes, np.cumsum(sizes.astype(int))[:-1])
        marked, group, links = np.zeros(codes.max() + 1, bool), np.where(state == _JOINED, -1, np.arange(len(ids))), []
        for i in range(np.searchsorted(state, _NEW), len(ids)):
            near = np.minimum(sizes[:i], sizes[i]) * 100 >= np.maximum(sizes[:i], sizes[i]) * percent
            other = np.nonzero(near & (group[:i] != group[i]))[0]
            if not len(other):
                continue
            theirs = sketches[other]
            likely = similarity((theirs < sketches[i]).sum(1), (theirs > sketches[i]).sum(1), sizes[i], sizes[other])
            fit = likely >= percent / 100 - DOUBT
            if not divided:  # pairs that share an earlier band were compared there
                fit &= ~(theirs[:, :band * ROWS] == sketches[i, :band * ROWS]).reshape(len(other), band, ROWS).all(2).any(1)
            marked[sets[i]] = True
            for j in other[fit][np.argsort(-likely[fit], kind="stable")]:
                if group[i] != group[j]:
                    common = np.count_nonzero(marked[sets[j]])
                    if 100 * common >= percent * (sizes[i] + sizes[j] - common):
                        links.append((ids[i], ids[j]))
                        group[group == group[j]] = group[i]
            marked[sets[i]] = False
        apart = ids[group != group[0]].tolist() if divided else []
        found = [*links, *((x, None) for x in apart)]
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64()),
                         "band": pa.array([band] * len(found), pa.int32()), "key": pa.array([key] * len(found), pa.int64())})
    return run


def _parts() -> Column:
    """Over how many tasks a group of documents (n) is dealt."""
    return F.ceil(F.greatest(F.sum("n") / PART_SHINGLES, F.count("*") / PART_DOCUMENTS)).cast("int")


def _compared(texts: DataFrame, places: DataFrame, percent: int, size: int) -> DataFrame:
    """What :func:`_connect` finds, with every document (id) in all its ``places``."""
    wanted = places.groupBy("id").agg(F.collect_list(F.struct("band", "key", "divided", "part", "facing", "state")).alias("places"))
    sets = texts.join(wanted, "id").mapInArrow(_sets(size), f"id long, sketch binary, shingles binary, places array<{_PLACE}>")
    return sets.select("id", "sketch", "shingles", F.inline("places")).groupBy("band", "key", "part", "facing").applyInArrow(
        _connect(percent), "a long, b long, band int, key long")


def _links(texts: DataFrame, in_bands: DataFrame, percent: int, size: int, folder: str) -> DataFrame:
    """(a, b): links that connect all documents that ``in_bands`` (id, n, band, key) brings together."""
    bucket = ["band", "key"]
    buckets = in_bands.groupBy(bucket).agg(F.count("*").alias("held"), F.min("id").alias("first"), _parts().alias("parts")).where("held > 1")
    own = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    members = in_bands.join(buckets, bucket).select("id", "n", *bucket, "first", "parts", (F.col("parts") > 1).alias("divided"), own.alias("own"))
    everywhere = F.expr("sequence(0, parts - 1)")
    dealt = members.withColumn("part", F.explode(F.when(F.col("id") == F.col("first"), everywhere).otherwise(F.array("own"))))
    found = stored(_compared(texts, dealt.withColumns({"facing": F.lit(0), "state": F.lit(_NEW)}), percent, size), f"{folder}/links-in-parts")
    links, apart = found.where("b is not null").select("a", "b"), found.where("b is null").select(F.col("a").alias("id"), *bucket).distinct()
    if apart.isEmpty():
        return links
    again = members.where("divided").join(apart.withColumn("apart", F.lit(True)), ["id", *bucket], "left")
    blocks = again.where("apart").groupBy(bucket).agg(_parts().alias("blocks"))
    again = again.join(blocks, bucket).withColumn("block", F.pmod(F.xxhash64("id", F.lit(1)), F.col("blocks")).cast("int"))
    standing = again.select("id", *bucket, "divided", F.col("own").alias("part"), F.explode(F.expr("sequence(0, blocks - 1)")).alias("facing"),
                            F.when(F.col("apart"), _APART).otherwise(_JOINED).alias("state"))
    moving = again.where("apart").select("id", *bucket, "divided", F.explode(everywhere).alias("part"), F.col("block").alias("facing"), F.lit(_NEW).alias("state"))
    return links.union(_compared(texts, standing.union(moving), percent, size).where("b is not null").select("a", "b"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Per row of ``docs``: (``id_col``, n_shingles, component_id).  Documents are linked if their
    shingle sets have at least ``percent`` of their union in common; component_id is the smallest
    id that links lead to."""
    folder = work_dir(docs.sparkSession, "near-dups")
    texts = on_workers(docs).select(F.coalesce(F.col(id_col).cast("long"), F.lit(_NO_ID)).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = stored(texts.mapInArrow(_sketches(shingle_words), "id long, n long, content array<long>, bands array<long>"), f"{folder}/sketches")
    distinct = rows.where("n > 0").groupBy("content").agg(F.min("id").alias("first"), F.first("n").alias("n"), F.first("bands").alias("bands"))
    in_bands = distinct.select(F.col("first").alias("id"), "n", F.posexplode("bands").alias("band", "key"))
    links = _links(texts, in_bands, percent, shingle_words, folder)
    found = components(links, folder).withColumnRenamed("node", "first")
    named = distinct.select("content", "first").join(found, "first", "left").select("content", F.coalesce("component", "first").alias("component"))
    component = F.coalesce("component", "id")
    return rows.join(named, "content", "left").select(
        F.when(F.col("id") != _NO_ID, F.col("id")).alias(id_col), F.col("n").alias("n_shingles"),
        F.when(component != _NO_ID, component).alias("component_id"))
