"""The registered jobs on small made-up tables, column by column against plain-Python versions."""

import base64
import collections
import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

import corpus_pipeline
from racetables.llm import passages, queries
from racetables.llm.common import tokenizer_file

WORDS = [f"{a}{b}" for a in "bdfgklmnprst" for b in ("a", "e", "i", "on", "un", "er", "isch", "ação")]
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def prose(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n)).capitalize() + "."


def collection():
    """Made-up documents with copies, near copies, shared lines, passages of items and odd texts."""
    rng = random.Random(11)
    items = [(i, prose(rng, n)) for i, n in enumerate([30, 25, 12, 10, 6, 1, 40])] + [(7, None), (8, " .,; "), (0, prose(rng, 12)), (None, prose(rng, 15))]
    shared = prose(rng, 12)
    texts = [prose(rng, rng.randrange(20, 90)) for _ in range(40)]
    texts += [f"{prose(rng, 20)}\n  {shared.upper()}\t\n{prose(rng, 20)}" for _ in range(7)]
    texts += [f"{prose(rng, 9)} {items[k][1]} {prose(rng, 9)}" for k in (0, 1, 2, 3, 4, 6, 10)]
    texts += [" ".join(items[0][1].split()[4:18]), " ".join(items[0][1].split()[4:13]), items[1][1].replace(" ", "-").upper()]
    texts += [texts[0], texts[0], texts[0].upper(), texts[1] + " " + "more", texts[2][:-3] + "x", texts[3]]
    texts += [None, "", " ", "\n\n", "Ünï  two spaces", "▁ mark", "<|endoftext|> </s> it's", "é" * 3000, prose(rng, 5000), "日本語 の文", "İzmir"]
    return [(3 * i + 1, t) for i, t in enumerate(texts)], items


@pytest.fixture(scope="module")
def docs():
    return collection()[0]


@pytest.fixture(scope="module")
def folder(spark):
    from racetables import session

    where, (docs, items) = session.fresh_dir(spark, "jobs"), collection()
    rng = np.random.default_rng(4)
    spark.createDataFrame([(*d, "en", "s", 5, 6, 7, 8.5) for d in docs], "doc_id long, text string, lang string, source string, n_chars long, n_lines long, _row long, score double").repartition(3).write.parquet(f"{where}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{where}/benchmark.parquet")
    spark.createDataFrame([(d, int(bool(t) and len(t) > 60)) for d, t in docs], "doc_id long, quality int").write.parquet(f"{where}/labels.parquet")
    vectors = [(i, [float(x) for x in v]) for i, v in enumerate(rng.normal(size=(90, 20)) * np.arange(1, 21))]
    vectors += [(100 + i, vectors[3][1]) for i in range(50)] + [(3, vectors[3][1]), (200, None), (201, [1.0, None] * 10), (202, [math.nan] * 20), (203, [math.inf] * 20), (204, []), (205, [1.0])]
    spark.createDataFrame([(*v, 1) for v in vectors], "vec_id long, embedding array<float>, row int").write.parquet(f"{where}/embeddings.parquet")
    pages = [(3, "http://x/3", "<p>é"), (1, "http://x/1", "<p>é"), (2, None, None), (4, "u", "")]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{where}/pages.parquet")
    return where


def by_id(df):
    rows = df.collect()
    got = {r[0]: tuple(r)[1:] for r in rows}
    assert len(got) == len(rows)
    return got


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_benchmark_passages(spark, folder, docs):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = collections.defaultdict(set)
    for item, text in collection()[1]:
        own = word.findall((text or "").translate(LOWER))
        for k in range(max(1, len(own) - 9) if own else 0):
            windows[tuple(own[k:k + 10])].add(item)
    want = {}
    for doc, text in docs:
        own, hit, items = word.findall((text or "").translate(LOWER)), set(), set()
        for window, of in windows.items():
            for k in range(len(own) - len(window) + 1):
                if tuple(own[k:k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    items |= of
        names = sorted(str(i) for i in items if i is not None)
        want[doc] = len(own), len(hit), len(names), sha256(",".join(names)), bool(hit)
    assert by_id(queries.benchmark_passages(spark, folder)) == want
    assert sum(w[-1] for w in want.values()) > 8


@pytest.mark.parametrize("broadcast_rows", [10**6, 0])
def test_passages_of_tables_too_large_to_broadcast(spark, folder, docs, monkeypatch, broadcast_rows):
    monkeypatch.setattr(passages, "BROADCAST_ROWS", broadcast_rows)
    items = spark.createDataFrame([(1, "x y z"), (2, "q")], "item_id long, text string")
    rows = [(1, "a X, y; z b"), (1, "x y"), (None, "x y z x y z"), (2, "q"), (2, "q"), (3, None)]
    found = passages.mark_passages(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()
    assert sorted((r["doc_id"] or 0, r["n_words"], r["n_hit"], r["items"]) for r in found) == [
        (0, 6, 6, ["1"]), (1, 2, 0, []), (1, 5, 3, ["1"]), (2, 1, 1, ["2"]), (2, 1, 1, ["2"]), (3, 0, 0, [])]
    assert passages.mark_passages(spark.createDataFrame(rows, "doc_id long, text string").limit(0), items).count() == 0
    assert passages.mark_passages(spark.createDataFrame(rows, "doc_id long, text string"), items.limit(0)).where("n_hit > 0").count() == 0


def test_rare_terms_close_together(spark, workdir):
    texts = ["a b c x d", "d c b a", "a x x x x x x x b c d", "a b c", "b a d x c a"]
    index = passages.write_index(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), f"{workdir}/index")
    names = {r[0]: r[1] for r in passages._named(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), "doc_id", "text").select("doc", "id").collect()}
    found = passages.near_matches(index, spark.createDataFrame([(1, "a b c d")], "item_id int, text string"), workdir, within=4).collect()
    assert {names[r["doc"]] for r in found} == {0, 1, 4} and {r["item"] for r in found} == {"1"}


def test_whitened_vectors(spark, folder):
    got = queries.whitened_vectors(spark, folder).toPandas().sort_values(["vec_id", "component"], kind="stable")
    rows = [(r["vec_id"], r["embedding"]) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
    rows = sorted((i, v) for i, v in rows if v and len(v) == 20 and None not in v and all(map(math.isfinite, v)))
    x = np.floor(64 * np.array([v for _, v in rows])).astype(np.int64) + 1_000_000
    different = np.unique(x, axis=0)
    n, sums = len(different), different.sum(0)
    centred = different - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    assert len(got) == 16 * len(rows) and set(got["n"]) == {n} == {90}
    assert got["vec_id"].tolist() == [i for i, _ in rows for _ in range(16)]
    assert got["deviation"].tolist() == [int(d) for d in ((n * x - sums) ** 2).sum(1) for _ in range(16)]
    assert np.allclose(got["explained"][:16], values[::-1][:16] / values.sum(), rtol=1e-9) and got["identity_error"].max() < 1e-9
    whitened = np.abs((x - sums / n) @ axes[:, ::-1][:, :16] / np.sqrt(values[::-1][:16]))
    want = {(i, k + 1): z for (i, _), row in zip(rows, whitened) for k, z in enumerate(row)}
    assert all(abs(abs(z) - want[i, k]) < 1e-8 for i, k, z in zip(got["vec_id"], got["component"], got["whitened"]))


def test_vectors_without_variance_have_no_components(spark):
    from racetables.llm import whitening

    rows = spark.createDataFrame([(1, [5, 6]), (2, [5, 6]), (3, None)], "vec_id long, vector array<long>")
    assert whitening.whiten(rows).count() == 0 and whitening.whiten(rows.limit(0)).count() == 0
    both = whitening.whiten(rows.union(spark.createDataFrame([(4, [7, 8])], rows.schema))).collect()
    assert sorted((r["vec_id"], r["component"], round(abs(r["whitened"]), 9), r["explained"]) for r in both) == [(1, 1, 1, 1), (2, 1, 1, 1), (4, 1, 1, 1)]


def test_aligned_tokens(spark, folder, docs):
    a = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(x): x for x in printable} | {chr(256 + i): x for i, x in enumerate(x for x in range(256) if x not in set(printable))}
    aligned, pairs = {}, collections.Counter()
    for doc, text in docs:
        aligned[doc] = (0, 0, 0, "", [])
        whole = f" {text}".encode()
        ours, theirs = a.encode(f" {text}", add_special_tokens=False), b.encode(text or "")
        one = [bytes(byte_of[c] for c in t) for t in ours.tokens]
        names = [b.id_to_piece(i) for i in theirs]
        two = [bytes([int(t[3:-1], 16)]) if re.fullmatch("<0x..>", t) else t.replace("▁", " ").encode() for t in names]
        if not text or b"".join(one) != whole or b"".join(two) != whole:
            continue
        ends_a, ends_b = np.cumsum([len(t) for t in one]), np.cumsum([len(t) for t in two])
        links = [(i, j) for i in range(len(one)) for j in range(max(0, np.searchsorted(ends_b, ends_a[i] - len(one[i]), "right")), len(two))
                 if ends_b[j] - len(two[j]) < ends_a[i]]
        cuts = np.intersect1d(ends_a, ends_b)
        groups, lo_a, lo_b = [], 0, 0
        for cut in cuts:
            hi_a, hi_b = np.searchsorted(ends_a, cut) + 1, np.searchsorted(ends_b, cut) + 1
            groups.append(",".join(map(str, ours.ids[lo_a:hi_a])) + "|" + ",".join(map(str, theirs[lo_b:hi_b])))
            lo_a, lo_b = hi_a, hi_b
        linked = [(ours.ids[i], theirs[j]) for i, j in links]
        pairs.update(linked)
        aligned[doc] = len(one), len(two), len(cuts), sha256(";".join(groups)), linked
    best = collections.Counter()
    for (_, j), n in pairs.items():
        best[j] = max(best[j], n)
    want = {doc: (n_a, n_b, n_groups, len(links), digest, sum(pairs[p] == best[p[1]] for p in links), sum(pairs[p] for p in links))
            for doc, (n_a, n_b, n_groups, digest, links) in aligned.items()}
    found = queries.aligned_tokens(spark, folder)
    assert found.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_best", "count_sum"]
    assert by_id(found) == want
    from racetables.llm import alignment

    table = alignment.align(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_file("byte_bpe_50k.tiktoken"), tokenizer_file("piece_bpe_32k.model"))
    assert by_id(alignment.rate_links(table, frequent_pairs=20)) == want
    assert alignment.rate_links(table.limit(0)).count() == 0


def test_encoded_documents(spark, folder, docs):
    tokenizer, want = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json")), {}
    for doc, text in docs:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        want[doc] = len(ids), sha256(" ".join(map(str, ids))), sha256(tokenizer.decode(ids, skip_special_tokens=False))
    assert by_id(queries.encoded_documents(spark, folder)) == want


def test_document_copies(spark, folder, docs):
    groups = collections.defaultdict(list)
    for doc, text in docs:
        groups[(text or "").translate(LOWER)].append(doc)
    want = {doc: (max(g), len(g), doc == max(g), sha256(text)) for text, g in groups.items() for doc in g}
    found = queries.document_copies(spark, folder).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
    assert by_id(found) == want


def test_near_copies(spark, folder, docs):
    word, sets = re.compile(r"[^\x20\x09-\x0D]+"), {}
    for doc, text in docs:
        own = word.findall((text or "").translate(LOWER))
        sets[doc] = {tuple(own[k:k + 4]) for k in range(max(1, len(own) - 3))} if own else set()
    root = {doc: doc for doc in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {d: new if r == old else r for d, r in root.items()}
    found = queries.near_copies(spark, folder).select("doc_id", "n_shingles", "component_id", "kept")
    assert by_id(found) == {doc: (len(s), root[doc], root[doc] == doc) for doc, s in sets.items()}


def test_documents_without_shared_lines(spark, folder, docs):
    def key(line):
        return line.strip(" \t\n\x0b\x0c\r").translate(LOWER)

    holders = collections.defaultdict(set)
    for doc, text in docs:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc)
    want = {}
    for doc, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 40 or len(holders[key(x)]) < 5 or doc == max(holders[key(x)])]
        want[doc] = len(lines), len(lines) - len(kept), sha256("\n".join(kept))
    assert by_id(queries.documents_without_shared_lines(spark, folder)) == want
    assert sum(n for _, n, _ in want.values()) == 6


def test_archived_pages(spark, folder):
    def digest(text):
        return base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()

    assert by_id(queries.archived_pages(spark, folder)) == {
        1: (5, digest("<p>é"), "response", None), 3: (5, digest("<p>é"), "revisit", 1), 2: (0, digest(""), "response", None), 4: (0, digest(""), "revisit", 2)}


def test_packed_documents(spark, folder, docs):
    tokenizer, sequences = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json")), collections.defaultdict(list)
    pieces = collections.defaultdict(list)
    for r in queries.packed_documents(spark, folder).collect():
        pieces[r["doc_id"]].append((r["piece"], r["start"], r["length"], r["ids_crc32"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for doc, text in docs:
        ids, at = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4"), 0
        for k, (piece, start, length, crc) in enumerate(sorted(pieces[doc])):
            assert (piece, start, crc) == (k, at, zlib.crc32(ids[at:at + length].tobytes()))
            at += length
        assert at == len(ids) and (len(ids) > 2048 or len(pieces[doc]) == 1)
    for held in sequences.values():
        assert all(a + n == b for (a, n), (b, _) in zip(sorted(held), sorted(held)[1:] + [(sum(n for _, n in held), 0)])) and sum(n for _, n in held) <= 2048


def test_document_quality(spark, folder, docs):
    found = by_id(queries.document_quality(spark, folder))
    assert {d: held for d, (held, _, _) in found.items()} == {d: zlib.crc32(str(d).encode()) % 5 == 0 for d, _ in docs}
    assert all(0 <= score <= 1 and predicted == (score >= 0.3) for _, score, predicted in found.values())


def test_pipeline(spark, folder, docs):
    table = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    assert queries.keep_good(table, labels).columns == table.columns == queries.without_shared_lines(table).columns
    assert {(r["n_lines"], r["_row"], r["score"]) for r in queries.without_shared_lines(table).collect()} == {(6, 7, 8.5)}
    packed = corpus_pipeline.run(spark, folder)
    assert 0 < packed.select("doc_id").distinct().count() < len(docs)


def test_first_copies_stay_whatever_their_ids(spark, workdir):
    a, b, c = (prose(random.Random(k), 60) for k in range(3))
    rows = [(1, a), (None, a), (2, a), (2, b), (2, b), (3, c), (None, ""), (None, None)]
    table = spark.createDataFrame([(*r, 9, "d") for r in rows], "doc_id long, text string, _row int, doc string")
    kept = [(1, None), (2, b), (3, c), (None, ""), (None, None)]
    table.repartition(3).write.parquet(f"{workdir}/docs")
    for given in (table, spark.read.parquet(f"{workdir}/docs")):
        found = queries.keep_first_copies(given)
        assert found.columns == table.columns and {(r["_row"], r["doc"]) for r in found.collect()} == {(9, "d")}
        got = collections.Counter((r["doc_id"], r["text"]) for r in found.collect())
        assert got == collections.Counter([(None, a), *kept[1:]])  # a null id counts as the smallest
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "text" not in " ".join(line for line in plan.split("\n") if "Exchange hash" in line) and "LeftAnti" in plan
