"""Byte-pair encoding and decoding of whole texts, with long texts encoded in parallel.

``encode`` cuts every text longer than ``leaf_chars`` into halves until the pieces are short
enough, encodes the pieces in separate tasks and joins neighbours again.  A cut may fall inside
a word, or inside a run without any white space that is longer than a piece.  Each join
therefore re-encodes a window around the cut and widens it until it agrees with both sides on a
token in the same place; the tokens outside the window then stand as they are.  That is exact:
byte-pair encoding is decided by neighbouring pairs, so a sequence whose every adjacent pair is
what the merges give is the encoding of the whole.

Words repeat, so a tokenizer that drops white space gets every distinct word of a batch of texts once,
and each Python worker keeps the ids of the words it has met, up to a fixed number.

Results in special cases: null and empty texts give no ids; a null id stays null; repeated rows
are encoded row by row, but a document id must name one text if it is longer than ``leaf_chars``
(rows of such an id are told apart by a row number).  Other columns are ignored.
"""

from __future__ import annotations

import functools
import json
import re
from array import array
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from racetables.llm.common import SLICE_ROWS, on_workers, slices

LEAF_CHARS = 16_384
FIRST_WINDOW = 32
CACHED_WORDS = 800_000
CACHED_CHARS = 48
BATCH_TEXTS = 1024

# A single space between two words: every tokenizer that splits words before merging cuts here.
_GAP = re.compile(r"(?<=\S) (?=\S)")
# Letters with closing marks, as most words are; apostrophes can split a word and digits stand alone.
_MARKS = "!\"#$%&()*+,-./:;=?@[\\]^_`{}~"
# Latin letters and signs: composed already, and lower-cased one by one.
_LATIN = "".join(c for c in map(chr, range(33, 0x180)) if not c.isspace())
_ODD_SPACE = re.compile(r" (?:(?<=\s )|(?=\s|$))|^ ")


class _Words(dict):
    """Ids by word as bytes (little-endian, 32 bits), filled on demand; the older half is dropped when full."""

    def __init__(self, encode):
        super().__init__()
        self._encode, self._older = encode, {}

    def __missing__(self, word: str) -> bytes:
        ids = self._older.get(word)
        if ids is None:
            ids = self._encode(word)
        if len(word) <= CACHED_CHARS:
            if len(self) >= CACHED_WORDS // 2:
                self._older = dict(self)
                self.clear()
            self[word] = ids
        return ids


# Stands for the mark at the end of a word; no UTF-8 text holds this byte.
_WORD_END = b"\xff"


# The split of byte-level tokenizers that use their built-in pattern.
_BYTE_LEVEL_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _merger(spec: dict):
    """For a byte-level vocabulary: tiktoken's merge of one piece (bytes to ids), the bytes that end a
    piece, and, if the file has nothing else that shapes the ids, its encoding of whole texts."""
    import tiktoken

    model = spec["model"]
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    suffix, ranks = model.get("end_of_word_suffix") or "", {}
    for token, at in model["vocab"].items():
        ends = bool(suffix) and token.endswith(suffix)
        name = token[:len(token) - len(suffix)] if ends else token
        if not set(name) <= byte_of.keys():
            return None, b"", None
        ranks[bytes(byte_of[c] for c in name) + _WORD_END * ends] = at
    made = [model["vocab"].get("".join(pair)) for pair in model["merges"]]
    if None in made or made != sorted(made) or len(ranks) != len(model["vocab"]):
        return None, b"", None
    split = spec["pre_tokenizer"] or {}
    simple = not suffix and not spec["normalizer"] and split.get("type") == "ByteLevel" and split["use_regex"] and not split["add_prefix_space"]
    added = {t["content"]: t["id"] for t in spec["added_tokens"]}
    coding = tiktoken.Encoding("words", pat_str=_BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens=added)
    whole = functools.partial(coding.encode_to_numpy, allowed_special="all") if simple else None
    return coding._core_bpe.encode_single_piece, _WORD_END if suffix else b"", whole


class WordEncoder:
    """A tokenizer file with a memory for words.

    The tokenizer must split words at white space before it merges, and name bytes in the
    byte-level way.  Plain words (letters with closing marks) are merged by tiktoken from the
    same vocabulary, several times faster and with the same ids as long as ids follow the order
    of the merges; all other words, and all words of other vocabularies, take the full call.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.drops_space = not self.tokenizer.encode(" ", add_special_tokens=False).ids
        self._normalizer = self.tokenizer.normalizer
        spec = json.loads(self.tokenizer.to_str())
        self._merge, self._end, self._whole = _merger(spec)
        self._lowers = self._normalizer is not None and self._normalizer.normalize_str(_LATIN) == _LATIN.lower()
        self._lead = "" if self.drops_space else " "
        self._inner = _Words(self._word)

    def _plain(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _word(self, word: str) -> bytes:
        if self._lowers and (word.isascii() or max(word) <= _LATIN[-1]):
            known = word.lower()
        else:
            known = self._normalizer.normalize_str(word) if self._normalizer else word
        letters = known.rstrip(_MARKS)
        if not self._merge or not letters.isalpha():
            return self._plain(self._lead + word)
        ids = self._merge((self._lead + letters).encode() + self._end)
        if len(known) > len(letters):
            ids += self._merge(known[len(letters):].encode() + self._end)
        return array("I", ids).tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a whole text, as little-endian 32-bit numbers."""
        if self._whole:
            return self._whole(text).astype("<u4").tobytes()
        if self.drops_space:
            return b"".join(map(self._inner.__getitem__, text.replace("\n", " ").split(" ")))
        words = _GAP.split(text) if _ODD_SPACE.search(text) else text.split(" ")
        return self._plain(words[0]) + b"".join(map(self._inner.__getitem__, words[1:]))

    def encode_all(self, texts: pa.Array) -> pa.ListArray:
        """Ids of many whole texts.  If white space is dropped, each distinct word is looked up once for all of them."""
        if self._whole or not self.drops_space:
            return _id_lists([self.encode(t) for t in texts.to_pylist()])
        words = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        found = words.flatten().dictionary_encode()
        ids = pa.array(map(self._inner.__getitem__, found.dictionary.to_numpy(zero_copy_only=False)), pa.binary()).take(found.indices)
        ends = _offsets(ids).to_numpy()[_offsets(words).to_numpy()] // 4
        return pa.ListArray.from_arrays(pa.array(ends), pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, ids.buffers()[2]]))


@functools.lru_cache(maxsize=4)
def encoder(path: str) -> WordEncoder:
    """One encoder per file and Python worker."""
    return WordEncoder(path)


class Run(NamedTuple):
    """An encoded stretch of text; ``spans`` holds a row (start, end) for each id."""

    text: str
    ids: np.ndarray
    spans: np.ndarray


def encode_run(tokenizer, text: str) -> Run:
    found = tokenizer.encode(text, add_special_tokens=False)
    return Run(text, np.array(found.ids, np.int64), np.array(found.offsets, np.int64).reshape(-1, 2))


def _common(a: Run, b: Run, shift: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of tokens that both runs hold in the same place, ``b`` beginning ``shift`` characters into ``a``."""
    def keys(run: Run, by: int) -> np.ndarray:
        own = np.ones(len(run.ids), bool)  # tokens that are parts of one character have no place of their own
        own[1:] &= run.spans[1:, 0] >= run.spans[:-1, 1]
        own[:-1] &= run.spans[1:, 0] >= run.spans[:-1, 1]
        places = (run.spans[:, 0] + by) * 2**20 + run.ids
        return np.where(own, places, -1 - np.arange(len(places)) - by * 2**40)

    _, i, j = np.intersect1d(keys(a, 0), keys(b, shift), assume_unique=True, return_indices=True)
    same = a.spans[i, 1] == b.spans[j, 1] + shift
    return i[same], j[same]


def join_runs(tokenizer, left: Run, right: Run, window: int = FIRST_WINDOW) -> Run:
    """The encoding of ``left.text + right.text``, from both encodings and a window around the join."""
    cut, text = len(left.text), left.text + right.text
    while True:
        start, end = max(0, cut - window), min(len(text), cut + window)
        middle = encode_run(tokenizer, text[start:end])
        spans = middle.spans + start
        if start == 0 and end == len(text):
            return Run(text, middle.ids, spans)
        i, k = (np.zeros(1, int),) * 2 if start == 0 else _common(left, middle, start)
        if start:
            inside = (k > 0) & (left.spans[i, 1] < cut)
            i, k = i[inside], k[inside]
        r, j = (np.full(1, len(middle.ids)), np.full(1, len(right.ids))) if end == len(text) else _common(middle, right, cut - start)
        if end < len(text):
            inside = (r < len(middle.ids) - 1) & (spans[r, 0] >= cut)
            r, j = r[inside], j[inside]
        if len(i) and len(r):
            a, b, c, d = i[0], k[0], r[-1], j[-1]
            return Run(text, np.concatenate([left.ids[:a], middle.ids[b:c], right.ids[d:]]),
                       np.concatenate([left.spans[:a], spans[b:c], right.spans[d:] + cut]))
        window *= 2


def join_all(tokenizer, runs: list[Run]) -> Run:
    """Join neighbours pairwise until one run is left."""
    while len(runs) > 1:
        runs = [join_runs(tokenizer, *runs[i:i + 2]) if i + 1 < len(runs) else runs[i] for i in range(0, len(runs), 2)]
    return runs[0]


def _id_lists(parts: list[bytes]) -> pa.Array:
    ends = np.cumsum([0] + [len(p) // 4 for p in parts], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(parts))]))


def _encode_short(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_all = encoder(path).encode_all
        for batch in slices(batches, BATCH_TEXTS):
            coded = pa.RecordBatch.from_arrays([batch.column(0), encode_all(batch.column(1))], ["id", "ids"])
            for at in range(0, coded.num_rows, SLICE_ROWS):
                yield coded.slice(at, SLICE_ROWS)
    return run


_LEAF = "row long, id long, leaf int, part int, text string, ids array<int>, spans array<int>"


def _encode_leaves(path: str):
    """Each leaf as up to three parts: the run before its first gap, the words between, the run after its last gap."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(path)
        names = ["row", "id", "leaf", "part", "text", "ids", "spans"]
        types = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.string(), pa.list_(pa.int32()), pa.list_(pa.int32())]
        for batch in slices(batches, 64):
            out, between = [], []
            for row, doc, leaf, text in zip(*(c.to_pylist() for c in batch.columns)):
                first = _GAP.search(text)
                if first is None:
                    edges, inner = [(0, text)], None
                else:
                    last = text.rfind(" ")
                    while not _GAP.match(text, last):
                        last = text.rfind(" ", 0, last)
                    edges, inner = [(0, text[:first.start()]), (2, text[last:])], text[first.start():last]
                for part, edge in edges:
                    r = encode_run(words.tokenizer, edge)
                    out.append((row, doc, leaf, part, edge, r.ids.tolist(), r.spans.ravel().tolist()))
                if inner:
                    between.append((row, doc, leaf, 1, None, "." + inner))  # the leading space belongs to the first word
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)
            if between:
                *keys, texts = zip(*between)
                ids = pc.list_slice(words.encode_all(pa.array(texts, pa.string())), len(words.encode(".")) // 4)
                yield pa.RecordBatch.from_arrays([*(pa.array(c, t) for c, t in zip(keys, types)), ids, pa.nulls(len(ids), types[-1])], names)
    return run


def _join_leaves(path: str):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("leaf", "ascending"), ("part", "ascending")])
        tokenizer, done, open_runs = encoder(path).tokenizer, [], []

        def close():
            if open_runs:
                done.append(join_all(tokenizer, open_runs).ids)
                open_runs.clear()

        for part, text, ids, spans in zip(*(table.column(c) for c in ("part", "text", "ids", "spans"))):
            ids = ids.values.to_numpy()
            if part.as_py() == 1:
                close()
                done.append(ids)
            else:
                if part.as_py() == 2:
                    close()  # a gap lies before it
                open_runs.append(Run(text.as_py(), ids.astype(np.int64), spans.values.to_numpy().astype(np.int64).reshape(-1, 2)))
        close()
        ids = np.concatenate(done).astype(np.uint32).tobytes()
        return pa.table({"id": table.column("id").slice(0, 1), "ids": _id_lists([ids])})
    return run


def encode(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
           leaf_chars: int = LEAF_CHARS) -> DataFrame:
    """(``id_col``, ids array<int>) for every row of ``docs``."""
    texts = on_workers(docs).select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    size = F.length("text")
    short = texts.where(size <= leaf_chars).mapInArrow(_encode_short(tokenizer_path), "id long, ids array<int>")
    halvings = F.ceil(F.log2(size / F.lit(leaf_chars)))
    long = (texts.where(size > leaf_chars)
            .withColumn("row", F.monotonically_increasing_id())
            .withColumn("leaves", F.pow(F.lit(2), halvings).cast("int"))
            .withColumn("width", F.ceil(size / F.col("leaves")).cast("int"))
            .withColumn("leaf", F.explode(F.sequence(F.lit(0), F.col("leaves") - 1)))
            .select("row", "id", "leaf", F.expr("substring(text, leaf * width + 1, width)").alias("text"))
            .where(F.length("text") > 0)
            .repartition(F.col("row"), F.col("leaf"))
            .mapInArrow(_encode_leaves(tokenizer_path), _LEAF)
            .groupBy("row").applyInArrow(_join_leaves(tokenizer_path), "id long, ids array<int>"))
    return short.unionByName(long).withColumnRenamed("id", id_col)


def _decode(path: str, with_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = encoder(path).tokenizer
        names = None
        if tokenizer.decoder is None:  # such tokenizers join their tokens by a space
            vocabulary = tokenizer.get_vocab(with_added_tokens=True)
            names = pa.array([None] * (max(vocabulary.values()) + 1), pa.string()).to_pylist()
            for token, at in vocabulary.items():
                names[at] = token
            names = pa.array(names, pa.string())
        for batch in slices(batches):
            ids = batch.column(1)
            if names is None:
                texts = pa.array(tokenizer.decode_batch([x or [] for x in ids.to_pylist()], skip_special_tokens=False), pa.string())
            else:
                tokens = pa.ListArray.from_arrays(_offsets(ids), names.take(ids.flatten()))
                texts = pc.binary_join(tokens, " ")
            yield pa.RecordBatch.from_arrays([*batch.columns[:1 + with_ids], texts], ["id", "ids", "text"] if with_ids else ["id", "text"])
    return run


def _offsets(values: pa.Array) -> pa.Array:
    """Where each list or binary value begins among the contents of all, and the end of the last."""
    sizes = pc.binary_length(values) if pa.types.is_binary(values.type) else pc.list_value_length(values)
    return pa.array(np.cumsum(np.concatenate([[0], pc.fill_null(sizes, 0).to_numpy()]), dtype=np.int32))


def decode(encoded: DataFrame, tokenizer_path: str, id_col: str = "doc_id", ids_col: str = "ids",
           keep_ids: bool = False) -> DataFrame:
    """(``id_col``, text) for every row of ids, special tokens included; with ``keep_ids`` also the ids."""
    rows = on_workers(encoded).select(F.col(id_col).cast("long").alias("id"), F.col(ids_col).cast("array<int>").alias("ids"))
    out = rows.mapInArrow(_decode(tokenizer_path, keep_ids), "id long, ids array<int>, text string" if keep_ids else "id long, text string")
    return out.withColumnRenamed("id", id_col)
