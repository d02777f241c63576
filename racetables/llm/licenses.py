"""Licence notices in documents.

Texts and templates are sequences of words (letters and digits, lower-cased) and of their
shingles, five words each; a shorter template is one shingle of its own length.  Overlapping
windows, sized for each length of template, run over the whole text.  A window and a template
that agree in one band of their MinHash signatures are compared: the template is found if the
stretch around the window holds at least ``PERCENT`` of its shingles.  Every length of template
gets as many bands as it takes to miss a present template with a probability below ``MISSED``.
Of notices in the same place, the one of which the text has the largest share is reported, and of
equal shares the longest.

``SPDX-License-Identifier`` tags are read as such: every licence that the expression names is
reported as the tag writes it, whether or not there is a template for it.

Results in special cases: null, empty and wordless texts have no notices; rows that repeat an id
are scanned one by one.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Collection, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from racetables.llm.common import on_workers, slices
from racetables.llm.license_texts import NOTICES

SHINGLE_WORDS = 5
PERCENT = 80
MISSED = 1e-5
_WORD = re.compile(r"[^\W_]+")
_TAG = "spdx-license-identifier"
_ID = r"[A-Za-z0-9](?:[A-Za-z0-9.:-]*[A-Za-z0-9])?\+?"
_TAGGED = re.compile(rf"(?i:{_TAG})[ \t]*:[ \t]*((?:\([ \t]*)*{_ID}(?:(?:[ \t]*\))*[ \t]+(?:AND|OR|WITH)[ \t]+(?:\([ \t]*)*{_ID})*)")
_NAMED = re.compile(rf"(WITH[ \t]+)?({_ID})")
_random = np.random.default_rng(42)
_MULTIPLY = _random.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class Template(NamedTuple):
    name: str
    shingles: np.ndarray


class Window(NamedTuple):
    """Windows of ``units`` stretches of ``unit`` shingles; per band, the templates by their least hash."""

    words: int
    unit: int
    units: int
    templates: list[Template]
    bands: list[dict[int, list[int]]]
    least: np.ndarray  # the shingles that have those least hashes


def _shingles(words: np.ndarray, sizes: Collection[int]) -> dict[int, np.ndarray]:
    """By size, the hashes of all runs of so many words; a longer run's hash goes on from a shorter one's."""
    runs, out = np.zeros(len(words), np.uint64), {}
    for k in range(max(sizes, default=0)):
        runs = runs[:max(0, len(words) - k)]
        runs = (runs ^ (runs >> np.uint64(29))) * _MULTIPLY[63] + words[k:]
        if k + 1 in sizes:
            out[k + 1] = (runs ^ (runs >> np.uint64(32))) * _MULTIPLY[62]
    return out


def _hashed(words: list[str], known: dict[str, int]) -> np.ndarray:
    import xxhash

    if len(known) > 500_000:
        known.clear()
    for w in words:
        if w not in known:
            known[w] = xxhash.xxh3_64_intdigest(w)
    return np.array([known[w] for w in words], np.uint64)


def windows(notices: dict[str, list[str]], shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT) -> list[Window]:
    """What to look for, by length of template."""
    by_shape = defaultdict(list)
    for name, texts in notices.items():
        for text in texts:
            words = _hashed(_WORD.findall(text.lower()), {})
            size = min(shingle_words, len(words))
            if size:
                found = np.unique(_shingles(words, [size])[size])
                by_shape[size, len(found)].append(Template(name, found))
    out = []
    for (size, length), templates in sorted(by_shape.items()):
        unit = -(-length // 4)
        units = 1 if length == 1 else -(-(length + unit - 1) // unit)
        # The least similarity of a template and the window that holds the needed part of it.
        least = length * percent / 100 / (units * unit + length * (1 - percent / 100)) if length > 1 else 1.0
        n_bands = 1 if least == 1 else math.ceil(math.log(MISSED) / math.log(1 - least))
        bands, keepers = [], set()
        for k in range(n_bands):
            keys = defaultdict(list)
            for at, t in enumerate(templates):
                hashes = t.shingles * _MULTIPLY[k]
                keys[int(hashes.min())].append(at)
                keepers.add(int(t.shingles[hashes.argmin()]))
            bands.append(dict(keys))
        out.append(Window(size, unit, units, templates, bands, np.fromiter(keepers, np.uint64)))
    return out


class Gate:
    """Whether a text has any of the shingles that can make it agree with a template."""

    def __init__(self, looked_for: list[Window]):
        self._wanted = np.unique(np.concatenate([w.least for w in looked_for] or [np.empty(0, np.uint64)]))
        self._seen = np.zeros(2**16, bool)
        self._seen[self._wanted >> np.uint64(48)] = True

    def opens(self, shingles: np.ndarray) -> bool:
        few = shingles[self._seen[shingles >> np.uint64(48)]]
        return len(few) > 0 and bool((self._wanted[np.minimum(np.searchsorted(self._wanted, few), len(self._wanted) - 1)] == few).any())


def _lowered(text: str) -> str:
    """Lower case, but for characters that would become longer; so places stay the same."""
    lowered = text.lower()
    return lowered if len(lowered) == len(text) else "".join(c if len(c.lower()) > 1 else c.lower() for c in text)


def scan(text: str, looked_for: list[Window], gates: dict[int, Gate], known: dict[str, int], percent: int = PERCENT) -> list[tuple[str, float, int, int]]:
    """(name, share of the template's shingles, first and last character position) of every notice."""
    lowered = _lowered(text)
    words = _hashed(_WORD.findall(lowered), known)
    shingles, found = {}, []
    for size, own in _shingles(words, gates).items():
        # Only a window with one of these shingles can have the least hash of a template.
        if gates[size].opens(own):
            shingles[size] = own
    for window in looked_for:
        own = shingles.get(window.words)
        if own is None:
            continue
        near = set()
        for k, keys in enumerate(window.bands):
            least = np.minimum.reduceat(own * _MULTIPLY[k], np.arange(0, len(own), window.unit))
            # A key that is least in a window is least in one of its stretches.
            for at in np.nonzero(np.isin(least, np.fromiter(keys, np.uint64, len(keys))))[0]:
                around = least[max(0, at - window.units + 1):at + window.units]
                mine = min(at, window.units - 1)
                runs = [around[i:i + window.units].min() for i in range(0, mine + 1)]
                if least[at] in runs:
                    near.update((t, at) for t in keys[int(least[at])])
        for t, at in near:
            template = window.templates[t]
            first = max(0, (at - window.units) * window.unit)
            region = own[first:(at + window.units + 1) * window.unit]
            hits = np.nonzero(np.isin(region, template.shingles))[0]
            share = len(np.unique(region[hits])) / len(template.shingles)
            if 100 * share >= percent:
                found.append((template.name, share, first + int(hits[0]), first + int(hits[-1]) + window.words - 1))
    return (_merged(lowered, _best_named(found)) if found else []) + (tagged(text) if _TAG in lowered else [])


def tagged(text: str) -> list[tuple[str, float, int, int]]:
    """The licences that SPDX tags name, without the exceptions to them."""
    return [(name, 1.0, *tag.span()) for tag in _TAGGED.finditer(text)
            for name in dict.fromkeys(m[2] for m in _NAMED.finditer(tag[1]) if not m[1] and m[2] not in ("AND", "OR"))]


def gates_of(looked_for: list[Window]) -> dict[int, Gate]:
    """A gate for each size of shingle."""
    return {size: Gate([w for w in looked_for if w.words == size]) for size in {w.words for w in looked_for}}


def _best_named(found: list[tuple[str, float, int, int]]) -> list[tuple[str, float, int, int]]:
    """Without notices of which the text has less than of another one in the same place, or as much of a shorter one."""
    return [f for f in found if not any(o[0] != f[0] and (o[1], o[3] - o[2]) > (f[1], f[3] - f[2]) and o[2] <= f[3] and f[2] <= o[3] for o in found)]


def _merged(lowered: str, found: list[tuple[str, float, int, int]]) -> list[tuple[str, float, int, int]]:
    """One row for what overlaps under one name, with character positions."""
    spans = [m.span() for m in _WORD.finditer(lowered)]
    out: list[tuple[str, float, int, int]] = []
    for name, share, first, last in sorted(found, key=lambda f: (f[0], f[2], f[3])):
        if out and out[-1][0] == name and first <= out[-1][3]:
            out[-1] = (name, max(share, out[-1][1]), out[-1][2], max(last, out[-1][3]))
        else:
            out.append((name, share, first, last))
    return [(name, share, spans[a][0], spans[b][1]) for name, share, a, b in out]


def _scan(looked_for: list[Window], percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, gates = {}, gates_of(looked_for)
        for batch in slices(batches):
            rows = [(doc, *hit) for doc, text in zip(*(c.to_pylist() for c in batch.columns)) for hit in scan(text, looked_for, gates, known, percent)]
            columns = zip(*rows) if rows else [[]] * 5
            kinds = (pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["id", "license", "share", "start", "stop"])
    return run


def find_notices(docs: DataFrame, notices: dict[str, list[str]] = NOTICES, id_col: str = "doc_id", text_col: str = "text",
                 percent: int = PERCENT) -> DataFrame:
    """(``id_col``, license, share, start, stop) for every notice: the share of the template's
    shingles that the text has, and the characters from start up to stop."""
    texts = on_workers(docs).select(F.col(id_col).cast("long"), F.col(text_col)).where(F.col(text_col).isNotNull())
    found = texts.mapInArrow(_scan(windows(notices, percent=percent), percent), "id long, license string, share double, start long, stop long")
    return found.withColumnRenamed("id", id_col)
