"""Alignment of two tokenizers' tokens over the same texts.

Both token sequences of a text cover the same bytes, so they are aligned by merging the ends of
their tokens: two tokens are linked if their bytes overlap, and where both end at the same byte the
text is cut into groups.  A batch of documents is merged in lockstep.  One state vector holds an A
and a B pointer for each document; every step emits all current links and cuts and moves the
pointers whose token ends first.  Finished documents leave the vector.  A long document gets further
pointers every ``LANE_BYTES``, so that it doesn't go on alone for thousands of steps.

``align`` keeps each document's distinct links.  ``rate_links`` counts every pair of ids over the
whole collection and gives the counts back to the documents.  The most frequent pairs, up to
``FREQUENT_PAIRS``, are broadcast, so common words never meet in one task; links of all other pairs
are joined by a shuffle.

Results in special cases: a text that is null or empty, or that a tokenizer changes (such as double
spaces, where it drops them), has no tokens; special tokens' names inside texts are ordinary text;
rows that repeat an id are aligned row by row.
"""

from __future__ import annotations

import base64
import functools
import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from racetables.llm.common import on_workers, slices, stored, work_dir

LANE_BYTES = 2048
FREQUENT_PAIRS = 250_000
# How a byte-level vocabulary splits text before merging.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SEPARATORS = ",|;"


class Tokenizers:
    """A byte-level vocabulary (A, a file of ranks) and a sentencepiece model (B)."""

    def __init__(self, ranks_path: str, model_path: str):
        import sentencepiece
        import tiktoken

        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._a = tiktoken.Encoding("a", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._b = sentencepiece.SentencePieceProcessor(model_file=model_path)
        self.bytes_a = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.bytes_a[rank] = token
        self.bytes_b = [self._piece(i) for i in range(self._b.get_piece_size())]
        self.lengths_a, self.lengths_b = (np.array([len(t) for t in x], np.int64) for x in (self.bytes_a, self.bytes_b))
        self.written = [f"{i}{s}" for i in range(max(len(self.bytes_a), len(self.bytes_b))) for s in _SEPARATORS]

    def _piece(self, at: int) -> bytes:
        if self._b.is_control(at) or self._b.is_unknown(at):
            return b""
        piece = self._b.id_to_piece(at)
        return bytes([int(piece[3:-1], 16)]) if self._b.is_byte(at) else piece.replace("▁", " ").encode()

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[list[int]]]:
        """Ids by A and B; none where a tokenizer's tokens don't spell the text with a space before it."""
        a, b = [], self._b.encode(texts, num_threads=1)
        for at, text in enumerate(texts):
            whole = f" {text}"
            spelt = whole.encode()
            ids = self._a.encode_to_numpy(whole, disallowed_special=()) if text and b"".join(map(self.bytes_b.__getitem__, b[at])) == spelt else ()
            if not len(ids) or int(self.lengths_a[ids].sum()) != len(spelt):
                ids, b[at] = (), []
            a.append(np.asarray(ids, np.int64))
        return a, b


@functools.lru_cache(maxsize=2)
def _tokenizers(ranks_path: str, model_path: str) -> Tokenizers:
    return Tokenizers(ranks_path, model_path)


class Merged(NamedTuple):
    """Token numbers of every link, and of the tokens that end at every cut, cuts in order."""

    link_a: np.ndarray
    link_b: np.ndarray
    cut_a: np.ndarray
    cut_b: np.ndarray


def merge(ends_a: np.ndarray, ends_b: np.ndarray, starts: np.ndarray, lane_bytes: int = LANE_BYTES) -> Merged:
    """Links and cuts of tokens that end at ``ends_a`` and ``ends_b``.  Documents lie one after another
    from the bytes ``starts``; both sequences end at the same byte."""
    none = np.zeros(0, np.int64)
    if not len(ends_a):
        return Merged(none, none, none, none)
    total = ends_a[-1]
    # A pointer can begin wherever a token ends; it goes on to where the next one begins.
    inside = np.arange(lane_bytes, total, lane_bytes)
    inside = np.minimum(ends_a[np.searchsorted(ends_a, inside)], ends_b[np.searchsorted(ends_b, inside)])
    begin = np.unique(np.concatenate([starts[starts < total], inside[inside < total]]))
    stop = np.append(begin[1:], total)
    a, b = np.searchsorted(ends_a, begin, "right"), np.searchsorted(ends_b, begin, "right")
    links_a, links_b, cuts_a, cuts_b = [], [], [], []
    while len(a):
        links_a.append(a)
        links_b.append(b)
        end_a, end_b = ends_a[a], ends_b[b]
        both = end_a == end_b
        cuts_a.append(a[both])
        cuts_b.append(b[both])
        a, b = a + (end_a <= end_b), b + (end_b <= end_a)
        going = np.minimum(end_a, end_b) < stop
        if not going.all():
            a, b, stop = a[going], b[going], stop[going]
    return Merged(np.concatenate(links_a), np.concatenate(links_b), np.sort(np.concatenate(cuts_a)), np.sort(np.concatenate(cuts_b)))


def _written_groups(ids_a: np.ndarray, ids_b: np.ndarray, cut_a: np.ndarray, cut_b: np.ndarray) -> np.ndarray:
    """Entries of ``Tokenizers.written`` for all groups: ids of A, then those of B, group by group."""
    last_a, last_b = np.zeros(len(ids_a), np.int64), np.zeros(len(ids_b), np.int64)
    last_a[cut_a], last_b[cut_b] = 1, 1
    group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
    out = np.empty(len(ids_a) + len(ids_b), np.int64)
    out[np.arange(len(ids_a)) + np.append(0, cut_b + 1)[group_a]] = ids_a * 3 + last_a
    out[np.arange(len(ids_b)) + (cut_a + 1)[group_b]] = ids_b * 3 + 2 * last_b
    return out


_PAIR = pa.struct([("a", pa.int32()), ("b", pa.int32()), ("times", pa.int32())])
_ALIGNED = "id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<struct<a:int,b:int,times:int>>"


def _align(ranks_path: str, model_path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = _tokenizers(ranks_path, model_path)
        for batch in slices(batches):
            a, b = both.encode(batch.column(1).to_pylist())
            n, n_a, n_b = len(a), np.array([len(x) for x in a]), np.array([len(x) for x in b])
            ids_a, ids_b = np.concatenate(a), np.concatenate([np.array(x, np.int64) for x in b])
            ends_a, ends_b = np.cumsum(both.lengths_a[ids_a]), np.cumsum(both.lengths_b[ids_b])
            first_a, first_b = np.append(0, np.cumsum(n_a)), np.append(0, np.cumsum(n_b))
            found = merge(ends_a, ends_b, np.append(0, ends_a)[first_a[:-1]])
            doc_a = np.repeat(np.arange(n), n_a)
            written = _written_groups(ids_a, ids_b, found.cut_a, found.cut_b)
            digests = []
            for lo, hi in zip(first_a + first_b, (first_a + first_b)[1:]):
                names = "".join(map(both.written.__getitem__, written[lo:hi].tolist()))
                digests.append(hashlib.sha256(names[:-1].encode()).hexdigest() if names else "")
            doc = doc_a[found.link_a]
            pairs, times = np.unique(doc << 40 | ids_a[found.link_a] << 20 | ids_b[found.link_b], return_counts=True)
            held = pa.StructArray.from_arrays([pa.array(x.astype(np.int32)) for x in (pairs >> 20 & 0xFFFFF, pairs & 0xFFFFF, times)], fields=list(_PAIR))
            bounds = pa.array(np.append(0, np.cumsum(np.bincount(pairs >> 40, minlength=n))).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(x.astype(np.int64)) for x in (n_a, n_b, np.bincount(doc_a[found.cut_a], minlength=n), np.bincount(doc, minlength=n))),
                 pa.array(digests, pa.string()), pa.ListArray.from_arrays(bounds, held)],
                ["id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs"])
    return run


def align(docs: DataFrame, ranks_path: str, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, numbers of tokens, groups and links, a digest of its groups, and
    its ``pairs`` of linked ids (a, b) with the number of their links."""
    texts = on_workers(docs).select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return texts.mapInArrow(_align(ranks_path, model_path), _ALIGNED).withColumnRenamed("id", id_col)


def pair_counts(aligned: DataFrame, folder: str) -> DataFrame:
    """(a, b, n, best) for every pair of linked ids: its links in the whole collection, and whether no
    other A id has more links with b."""
    counts = stored(aligned.select(F.inline("pairs")).groupBy("a", "b").agg(F.sum("times").alias("n")), f"{folder}/counts")
    most = counts.groupBy("b").agg(F.max("n").alias("most"))  # one row for each id of B's vocabulary
    return counts.join(F.broadcast(most), "b").select("a", "b", "n", (F.col("n") == F.col("most")).alias("best"))


def rate_links(aligned: DataFrame, frequent_pairs: int = FREQUENT_PAIRS) -> DataFrame:
    """``aligned`` with ``n_best``, the links whose pair is its B id's most frequent one, and
    ``count_sum``, the sum of all links' counts, instead of the pairs."""
    folder = work_dir(aligned.sparkSession, "alignment")
    # Stored, because a row may get another number when it is computed again.
    rows = stored(aligned.withColumn("_row", F.monotonically_increasing_id()), f"{folder}/aligned")
    counts = pair_counts(rows, folder)
    level, held = F.floor(F.log2("n")).cast("int"), 0
    least = 64
    for r in counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():  # at most 64 rows
        held += r["count"]
        if held > frequent_pairs:
            break
        least = r["level"]
    frequent = F.broadcast(counts.where(level >= least))
    links = rows.select("_row", F.inline("pairs"))
    known = links.join(frequent, ["a", "b"])
    others = links.join(frequent, ["a", "b"], "left_anti").join(counts.where(level < least), ["a", "b"])
    sums = known.unionByName(others).groupBy("_row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("n")).alias("count_sum"))
    return rows.drop("pairs").join(sums, "_row", "left").drop("_row").fillna(0, ["n_best", "count_sum"])
