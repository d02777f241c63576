"""Operators on documents against brute-force versions, on small made-up rows."""

import collections
import hashlib
import math
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from racetables.llm import bpe, exact_dups, licenses, lines, near_dups, packing, quality, queries
from racetables.llm.common import tokenizer_file
from racetables.llm.license_texts import NOTICES

SCHEMA = "doc_id long, text string, id long, row string, n long, score double"


def docs(spark, texts, ids=None):
    """Documents with columns whose names the operators use inside."""
    ids = ids or range(len(texts))
    return spark.createDataFrame([(i, t, 7, "r", 3, 0.5) for i, t in zip(ids, texts)], SCHEMA)


def prose(seed, n, vocabulary=400):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


LONG = prose(1, 9000) + "é" * 20_000 + " end's <|endoftext|> x" + "abc1!" * 9000
ODD = [None, "", " ", "\n\n", "a", "A  b\t\nc ", "Ünï <|endoftext|> it's 42", LONG, LONG, prose(2, 60)]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_and_decoded_texts_equal_the_tokenizer(spark, name):
    path = tokenizer_file(name)
    tokenizer = bpe.encoder(path).tokenizer
    encoded = bpe.encode(docs(spark, ODD), path, leaf_chars=1000)
    got = {r["doc_id"]: (r["ids"], r["text"]) for r in bpe.decode(encoded, path, keep_ids=True).collect()}
    assert len(got) == len(ODD)
    for i, text in enumerate(ODD):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert got[i] == (ids, tokenizer.decode(ids, skip_special_tokens=False))
    assert bpe.encode(docs(spark, [])[["doc_id", "text"]], path).count() == 0


def test_joined_runs_equal_the_whole_wherever_they_are_cut():
    rng = random.Random(5)
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        tokenizer = bpe.encoder(tokenizer_file(name)).tokenizer
        for alphabet in ("thei'sran", "a1b2!'s", "éèáźo日本語", "ab", "the ing  of's"):
            text = "".join(rng.choice(alphabet) for _ in range(700))
            cuts = [0, *sorted(rng.sample(range(1, 700), 3)), 700]
            runs = [bpe.encode_run(tokenizer, text[a:b]) for a, b in zip(cuts, cuts[1:])]
            assert bpe.join_all(tokenizer, runs).ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_a_batch_of_texts_looks_up_each_word_once(monkeypatch):
    path, asked = tokenizer_file("word_bpe_49k.json"), []
    words = bpe.encoder(path)
    known = words._inner

    class Asked:
        def __getitem__(self, word):
            asked.append(word)
            return known[word]

    monkeypatch.setattr(words, "_inner", Asked())
    latin = [f"a{chr(c)}b {chr(c)} B{chr(c)}" for c in range(32, 0x250)]
    texts = ["", " ", prose(4, 900), prose(5, 900), "same\nwords same words", "e\u0301t\u00e9 \u039f\u03a3 it's\t42\u00a0x\u2028y", *latin, *latin[:99]]
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts)], ["id", "text"])
    got = [ids for b in bpe._encode_short(path)(iter([batch.slice(0, 0), batch.slice(2), batch.slice(0, 2)])) for ids in b["ids"].to_pylist()]
    want = [words.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert got == want[2:] + want[:2]
    assert len(asked[:-1]) == len(set(asked[:-1]))  # the last is the empty word of the second batch


def test_packing_places_every_token_once_and_meets_its_bound(spark):
    rng = random.Random(3)
    lists = [(i, [rng.randrange(1, 9) for _ in range(rng.choice([0, 3, 10, 31, 40, 100]))]) for i in range(300)] + [(900, None), (900, None)]
    encoded = spark.createDataFrame(lists, "doc_id long, ids array<int>")
    packed = packing.pack(packing.token_pieces(encoded, 32, with_ids=True), 32, partition_pieces=40).cache()
    for doc, ids in lists[:300]:
        parts = sorted((r["start"], r["ids"], r["ids_crc32"]) for r in packed.where(f"doc_id = {doc}").collect()) if doc < 8 else []
        assert not parts or sum((p[1] for p in parts), []) == ids + [0]
        assert all(zlib.crc32(np.array(p, "<u4").tobytes()) == crc for _, p, crc in parts)
    used = collections.defaultdict(list)
    for r in packed.collect():
        used[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in used.values():
        ends = np.cumsum([0] + [n for _, n in sorted(places)])
        assert [o for o, _ in sorted(places)] == ends[:-1].tolist() and ends[-1] <= 32
    lengths = np.array([n for places in used.values() for _, n in places])
    assert len(used) <= packing.lower_bound(lengths, 32) + 1
    whole = packing.sequences(packed).collect()
    assert sum(len(r["ids"]) for r in whole) == lengths.sum()
    assert packing.pack(packing.token_pieces(encoded.limit(0), 32), 32).count() == 0


def test_lower_bound_is_never_above_a_packing():
    rng = np.random.default_rng(1)
    for _ in range(200):
        lengths = rng.integers(1, 33, rng.integers(1, 60))
        where = packing.best_fit_decreasing(lengths, 32)[0]
        assert packing.lower_bound(lengths, 32) <= where.max() + 1
    assert packing.lower_bound(np.full(6, 17), 32) == 6 and packing.lower_bound(np.full(9, 11), 32) == 5


def test_exact_copies(spark):
    texts = [None, "", "Same TEXT", "same text", "same Text!", "É", "é", "x" * 5000 + "A", "x" * 5000 + "a", "x" * 5000]
    got = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"], r["text_sha256"]) for r in exact_dups.mark_copies(docs(spark, texts)).collect()}
    keep = {0: 1, 1: 1, 2: 3, 3: 3, 4: 4, 5: 5, 6: 6, 7: 8, 8: 8, 9: 9}
    size = collections.Counter(keep.values())
    for i, text in enumerate(texts):
        digest = hashlib.sha256((text or "").encode().lower()).hexdigest()
        assert got[i] == (keep[i], size[keep[i]], keep[i] == i, digest)
    repeated = exact_dups.mark_copies(docs(spark, ["a", "a", "b"], [1, 1, None])).collect()
    assert sorted((r["doc_id"] or 0, r["group_size"], r["kept"]) for r in repeated) == [(0, 1, True), (1, 2, True), (1, 2, True)]
    assert exact_dups.mark_copies(docs(spark, [])).count() == 0


def test_rows_of_one_id_are_no_copies_if_their_texts_differ(spark):
    a, b = "a" * 64, "b" * 64
    texts = [a + "x", a + "x", b + "x", b + "x", a + "y", b + "y", a + "y", b + "y"]
    found = exact_dups.mark_copies(docs(spark, texts, [None, None, None, None, 3, 3, 4, 5])).collect()
    got = sorted((r["doc_id"] or 0, r["keep_id"] or 0, r["group_size"], r["kept"]) for r in found)
    assert got == [(0, 0, 2, True)] * 4 + [(3, 4, 2, False), (3, 5, 2, False), (4, 4, 2, True), (5, 5, 2, True)]


@pytest.mark.parametrize("limits", [{}, {"broadcast_bytes": 0, "shard_keys": 2}])
def test_shared_lines(spark, limits):
    common, other = "A line that many documents share, word for word", "Another of these lines, which only four documents have"
    texts = [f"own {i}\n {common.upper() if i % 2 else common}\t\n{other if i < 4 else 'short'}\n{common}" for i in range(6)] + [None, "", "\n"]
    got = {r["doc_id"]: r for r in lines.drop_shared_lines(docs(spark, texts), **limits).collect()}
    for i in range(5):
        assert got[i]["text"] == f"own {i}\n{other if i < 4 else 'short'}" and (got[i]["n_lines"], got[i]["n_dropped"]) == (4, 2)
    assert got[5]["text"] == texts[5] and got[5]["row"] == "r" and got[5]["n"] == 3
    assert [(got[i]["text"], got[i]["n_lines"]) for i in (6, 7, 8)] == [("", 1), ("", 1), ("\n", 2)]
    assert lines.drop_shared_lines(docs(spark, []), **limits).count() == 0


def groups(texts, words, percent):
    """Brute force over all pairs."""
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(w[i:i + words]) for i in range(len(w) - words + 1)} or ({tuple(w)} if w else set()))
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * len(sets[i] | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return [(len(s), g) for s, g in zip(sets, group)]


@pytest.mark.parametrize("part", [near_dups.PART_SHINGLES, 300])
def test_near_duplicates_equal_all_pairs(spark, monkeypatch, part):
    monkeypatch.setattr(near_dups, "PART_SHINGLES", part)
    rng, texts = random.Random(8), [None, "", "one two", "ONE two", "a b c d", "  "]
    for family in range(6):
        base = prose(family, 150).split()
        for _ in range(12):
            own = base[:]
            for _ in range(rng.randrange(7)):
                own[rng.randrange(150)] = "changed%d" % rng.randrange(10**6)
            texts.append(" ".join(own))
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_dups.near_duplicates(docs(spark, texts), shingle_words=4).collect()}
    assert [got[i] for i in range(len(texts))] == groups(texts, 4, 80)


def test_chain_of_near_copies_that_is_dealt_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(near_dups, "PART_DOCUMENTS", 4)
    words, texts = prose(30, 200).split(), []
    for step in range(24):
        words[8 * step] = f"step{step}"
        texts.append(" ".join(words))
    texts = texts[::2] + texts[1::2] + [f"{prose(31, 100)} end{i}" for i in range(20)]
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_dups.near_duplicates(docs(spark, texts)).collect()}
    assert [got[i] for i in range(len(texts))] == groups(texts, 5, 80)
    assert {got[i][1] for i in range(24)} == {0}


def test_near_duplicates_of_nothing_and_of_repeated_ids(spark):
    assert near_dups.near_duplicates(docs(spark, [])).count() == 0
    got = near_dups.near_duplicates(docs(spark, ["a b c", "a b c", "d"], [5, 5, None])).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in got) == [(0, 0), (5, 5), (5, 5)]


def test_one_row_of_each_group_stays_whatever_the_ids(spark):
    a, b, c, d = (prose(i, 60) for i in range(20, 24))
    near = a + " end"
    rows = [(None, a), (4, near), (3, a), (5, b), (5, b), (6, c), (6, d), (7, d), (None, None), (9, "")]
    kept = queries.keep_first_copies(docs(spark, [t for _, t in rows], [i for i, _ in rows])).collect()
    got = sorted((r["doc_id"] or 0, r["text"] or "") for r in kept)
    assert got == sorted([(0, a), (5, b), (6, c), (6, d), (0, ""), (9, "")])
    assert queries.keep_first_copies(docs(spark, [near, a, b], [8, 2, 1])).select("doc_id").orderBy("doc_id").collect() == [(1,), (2,)]


def test_sketch_estimates_similarity():
    rng = np.random.default_rng(4)
    errors = []
    for _ in range(60):
        both, a, b = (rng.integers(0, 2**63, n, dtype=np.uint64) for n in (600, 100, 60))
        one, two = (near_dups.sketch(np.unique(np.concatenate([both, x]))) for x in (a, b))
        errors.append(near_dups.similarity((one > two).sum(), (one < two).sum(), 700.0, 660.0) - 600 / 760)
        merged = near_dups.sketch(np.unique(np.concatenate([both, a, b])))
        assert (merged == np.maximum(one, two)).all()
    assert abs(np.mean(errors)) < 0.03 and np.abs(errors).max() < 0.2


def test_estimate_rules_out_fewer_pairs_than_the_bands_miss():
    p, n = near_dups.PERCENT / 100, near_dups.REGISTERS
    ruled_out = sum(math.comb(n, k) * p**k * (1 - p)**(n - k) for k in range(n + 1) if k / n < p - near_dups.DOUBT)
    assert ruled_out < (1 - p**near_dups.ROWS)**near_dups.BANDS / 10


def test_quality_is_learned_from_labels(spark):
    def junk(i):
        return " ".join(f"{w.upper()}!!" for w in prose(i, 40).split())

    texts = [junk(i) if i % 3 == 0 else prose(i, 40) for i in range(300)] + [None, "", "x"]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)] + [(None, 1), (5000, None)], "doc_id long, quality int")
    table = docs(spark, texts)
    model = quality.fit(table, labels, F.col("doc_id") < 200)
    got = {r["doc_id"]: r["judged"] for r in quality.scores(table, model, score_col="judged").collect()}
    assert all((got[i] >= 0.5) == (i % 3 > 0) for i in range(200, 300))
    assert all(0 <= got[i] <= 1 for i in got) and got[300] == got[301]
    nothing = quality.fit(table, labels.limit(0), F.lit(True))
    assert {r["score"] for r in quality.scores(table, nothing).collect()} == {0.5}


def test_license_notices(spark):
    mit = NOTICES["MIT"][2]
    changed = mit.replace("obtaining", "getting")
    texts = [f"{prose(1, 50)} {mit} {prose(2, 50)}", f"x\n{changed.upper()}", "Licensed under CC BY-NC 4.0.", "licensed under the GNU General Public License, version 3",
             "license", None, "", prose(3, 500)]
    got = collections.defaultdict(list)
    for r in licenses.find_notices(docs(spark, texts)).collect():
        got[r["doc_id"]].append((r["license"], texts[r["doc_id"]][r["start"]:r["stop"]], r["share"]))
    assert {k: [x[0] for x in v] for k, v in got.items()} == {0: ["MIT"], 1: ["MIT"], 2: ["CC-BY-NC-4.0"], 3: ["GPL-3.0"]}
    assert got[0][0][1:] == (mit, 1.0) and 0.8 <= got[1][0][2] < 1


OTHER_NOTICES = {  # wordings of real licences around made-up names
    "AGPL-3.0": "Foo is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the "
                "Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "GPL-3.0": "Foo is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the "
               "Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "LGPL-3.0": "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published "
                "by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "LGPL-2.1": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published "
                "by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
    "LGPL-2.0": "Licensed under the GNU Library General Public License, version 2.",
    "BSL-1.0": "Distributed under the Boost Software License, Version 1.0.",
    "BUSL-1.1": "Licensed under the Business Source License 1.1.",
    "CC0-1.0": "Released under CC0 1.0.",
    "CC-BY-NC-SA-4.0": "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
    "CC-BY-NC-ND-3.0": "Licensed under CC BY-NC-ND 3.0",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "EPL-2.0": "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at "
               "https://www.eclipse.org/legal/epl-2.0/",
    "EPL-1.0": "Licensed under the Eclipse Public License 1.0",
    "0BSD": NOTICES["0BSD"][0] + ". The software is provided as is.",
    "ISC": NOTICES["ISC"][0] + ".",
    "All-Rights-Reserved": "(c) 2020 Foo. All rights reserved.",
}


def test_near_relatives_are_told_apart():
    looked_for = licenses.windows(NOTICES)
    gates = licenses.gates_of(looked_for)
    for name, notice in OTHER_NOTICES.items():
        text = f"{prose(1, 80)}\n{notice}\n{prose(2, 80)}"
        assert [x[0] for x in licenses.scan(text, looked_for, gates, {})] == [name], notice


def test_every_template_is_found_under_its_own_name():
    looked_for = licenses.windows(NOTICES)
    gates = licenses.gates_of(looked_for)
    for name, notices in NOTICES.items():
        for notice in notices:
            assert {x[0] for x in licenses.scan(f"{prose(3, 30)} {notice} {prose(4, 30)}", looked_for, gates, {})} == {name}, notice


def test_license_tags():
    def found(text):
        return [(name, text[a:b]) for name, _, a, b in licenses.scan(text, [], {}, {})]

    assert found("# SPDX-License-Identifier: AGPL-3.0-or-later\nimport x") == [("AGPL-3.0-or-later", "SPDX-License-Identifier: AGPL-3.0-or-later")]
    assert [n for n, _ in found("/* spdx-license-identifier: (MIT OR Apache-2.0) AND GPL-2.0+ WITH Classpath-exception-2.0 */")] == ["MIT", "Apache-2.0", "GPL-2.0+"]
    assert [n for n, _ in found("SPDX-License-Identifier: MIT. And more\nSPDX-License-Identifier:\nx")] == ["MIT"]


def test_place_of_a_notice_after_letters_that_lower_case_makes_longer():
    looked_for = licenses.windows(NOTICES)
    text = "In İzmir and İstanbul: Released under the MIT License and more"
    (name, _, start, stop), = licenses.scan(text, looked_for, licenses.gates_of(looked_for), {})
    assert name == "MIT" and text[start:stop] == "Released under the MIT License"
