"""Page and vector operators against brute-force versions, on small made-up rows."""

import base64
import hashlib
import math
from html.parser import HTMLParser

import numpy as np
import pytest
from pyspark.sql import functions as F

from racetables.llm import html_text, topk, warc

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body class="has-sidebar"><header><h1>Site</h1></header>
<div class="cookie-notice">We use cookies on this site, as everyone does</div><nav><a href=x>Home</a></nav><{box}>
<h1>Title &amp; more</h1><div class="ad-slot">Buy now</div><p>First <i>part</i>&nbsp;of<br>it {n}<p>Second<script>var a="<p>x</p>"</script> part</p>
<ul><li>a<li>b</ul><form><input>Send</form><section id="comments"><p>Great post, thank you so much for writing it!</p></section></{end}>
<aside>related</aside><div class="sidebar"><p>Long text of a sidebar that is longer than the article is</p></div><footer>&copy; me</footer></body></html>"""
TEXT = "Title & more\nFirst part of it {n}\nSecond part\na\nb"


def test_main_text(spark):
    pages = [(i, f"http://a.example/{i}", PAGE.format(box='div class="post-%d body"' % i, end="div", n=i)) for i in range(4)]
    pages += [(10 + i, f"http://b.example/{i}", PAGE.format(box="article", end="article", n=i)) for i in range(3)]
    pages += [(20, None, None), (21, "no url", ""), (22, "http://a.example/x", "plain <b>words</b>"), (22, "http://a.example/x", "plain <b>words</b>")]
    table = spark.createDataFrame([(*p, "h", "p") for p in pages], "page_id long, url string, html string, host string, path string")
    got = [(r["page_id"], r["text"]) for r in html_text.main_text(table).collect()]
    want = [(i, TEXT.format(n=i)) for i in range(4)] + [(10 + i, TEXT.format(n=i)) for i in range(3)]
    assert sorted(got) == want + [(20, ""), (21, ""), (22, "plain words"), (22, "plain words")]
    assert html_text.main_text(table.limit(0)).count() == 0


def own_text(page):
    return html_text.text_at(*html_text.read_blocks(page), None)


@pytest.mark.parametrize("start, end", [
    ('<div class="content-sidebar-wrap"><main>', "</main></div>"), ('<div class="elementor-widget"><article>', "</article></div>"),
    ('<main><div class="content-sidebar-wrap"><article>', "</article></div></main>"), ('<div class="elementor-widget share">', "</div>"),
    ('<div class="post comments-open">', "</div>")])
def test_unwanted_words_on_wrappers_of_the_content(start, end):
    aside = '<div class="widget"><article>A teaser</article></div><div class="sidebar">About us</div>'
    comments = '<div id="comments"><article>%s</article></div>' % ("A long comment on it. " * 20)
    page = f"<body>{aside}{start}<h1>Title</h1><p>{'Words of the text. ' * 9}</p>{comments}{end}{aside}</body>"
    assert own_text(page) == "Title\n" + ("Words of the text. " * 9).strip()


def test_title_and_lead_outside_the_container_of_the_text():
    text = "Words of the text. " * 40
    post = f'<div class="post"><h1>Title</h1><p>lead</p><div class="entry"><p>{text}</p></div></div>'
    menu = '<div class="top"><a href="a">One page</a> <a href="b">Another page</a></div>'
    assert own_text(f"<body>{menu}{post}</body>") == f"Title\nlead\n{text.strip()}"
    assert own_text(f"<body><h1>Title</h1><div>{text}</div></body>") == f"Title\n{text.strip()}"
    assert own_text(f"<body><div>My site</div><article>{text}</article></body>") == text.strip()


@pytest.mark.parametrize("page", [
    '<p class="a"">First text</p><p class="b">Second text</p>', "<p title=it's>First text</p><p>it's second</p><p>third</p>",
    "<p id='x' y\">One</p><p \"z\">two</p>", '<p title="a > b" class=big>One</p><p data-x=a"b>two</p><b title=">">three</b>',
    "<p title = 'it is'>One</p><p class=>two</p><p x==>three", '<p title="never closed>One</p><p>two words</p>'])
def test_quotes_in_unexpected_places(page):
    # Made-up damaged markup; html.parser reads the same text, but for a quote that never closes.
    class Text(HTMLParser):
        found = ""

        def handle_data(self, data):
            self.found += f" {data}"

    parser = Text()
    parser.feed(page)
    parser.close()
    want = "One two words" if "never closed" in page else " ".join(parser.found.split())
    assert " ".join(own_text(page).split()) == want


def test_advert_that_is_longer_than_the_article():
    assert own_text(f'<div class="ad">{"Buy now! " * 50}</div><article><p>Short text</p></article>') == "Short text"


def test_unwanted_words_inside_a_paragraph():
    assert own_text('<p>One <span class="share">Share!</span> paragraph</p>') == "One paragraph"


def test_short_page_keeps_the_wrapper_of_its_host(spark):
    page = '<body><div class="elementor-widget text">{}</div><div class="sidebar">Nothing but the same words about us on every page</div></body>'
    texts = ["Many words of a long text. " * 20, "Many words of another text. " * 20, "A short one"]
    table = spark.createDataFrame([(i, f"http://c.example/{i}", page.format(t)) for i, t in enumerate(texts)], "page_id long, url string, html string")
    assert {r["page_id"]: r["text"] for r in html_text.main_text(table).collect()} == {i: t.strip() for i, t in enumerate(texts)}


def test_archive_gives_back_every_record(spark, workdir):
    pages = [(3, "http://x/3\r\nEvil: 1", "<p>é"), (1, "http://x/1", "<p>é"), (2, None, None), (4, "u", ""), (5, "u", "Own"), (5, "u", "Own"), (None, "u", "<p>é")]
    warc.write_archive(spark.createDataFrame([(*p, "s") for p in pages], "page_id long, url string, html string, sha1 string"), workdir)
    got = warc.read_archive(spark, workdir).collect()
    assert sorted((r["page_id"] or 0, r["record_type"], r["refers_to"] or 0) for r in got) == [
        (0, "revisit", 1), (1, "response", 0), (2, "response", 0), (3, "revisit", 1), (4, "revisit", 2), (5, "response", 0), (5, "response", 0)]
    html = {p[0]: (p[2] or "").encode() for p in pages}
    for r in got:
        payload = html[r["page_id"]]
        assert bytes(r["payload"]) == payload and r["intact"]
        head, http, body = bytes(r["record"]).split(b"\r\n\r\n", 2)
        assert r["payload_digest"] == "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert body == (payload if r["record_type"] == "response" else b"") + b"\r\n\r\n"
        length = int(head.rpartition(b"Content-Length: ")[2])
        assert length == len(http) + 4 + len(body) - 4 and b"\r\nEvil" not in head
    assert spark.read.parquet(f"{workdir}/payloads").count() == 3


def test_archive_without_revisits_of_small_payloads(spark, workdir):
    warc.write_archive(spark.createDataFrame([(1, "u", "a"), (2, "u", "a")], "page_id long, url string, html string"), workdir, min_revisit_bytes=2)
    assert {r["record_type"] for r in warc.read_archive(spark, workdir).collect()} == {"response"}


def test_damaged_payload_ends_the_job(spark, workdir):
    warc.write_archive(spark.createDataFrame([(1, "u", "a"), (2, "u", "b")], "page_id long, url string, html string"), f"{workdir}/whole")
    assert {r["payload_digest"][:5] for r in warc.verified(warc.read_archive(spark, f"{workdir}/whole")).collect()} == {"sha1:"}
    # Made up for the test: a payload that changed in the store.
    changed = F.when(F.col("payload") == F.lit(b"b"), F.lit(b"c")).otherwise(F.col("payload"))
    spark.read.parquet(f"{workdir}/whole/payloads").withColumn("payload", changed).write.parquet(f"{workdir}/damaged/payloads")
    spark.read.parquet(f"{workdir}/whole/records").write.parquet(f"{workdir}/damaged/records")
    with pytest.raises(Exception, match="stored payload of this page"):
        warc.verified(warc.read_archive(spark, f"{workdir}/damaged")).select("payload_digest").collect()


@pytest.mark.parametrize("shard_rows", [10**6, 150])
def test_largest_products_equal_brute_force(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(topk, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(topk, "QUERY_BLOCK", 20)
    rng = np.random.default_rng(2)
    vectors = [(i, [float(x) for x in v]) for i, v in enumerate(rng.normal(size=(700, 6)).round(1))]
    vectors += [(700 + i, vectors[0][1]) for i in range(300)]  # many ties
    odd = [(2000, None), (2010, [1.0, None] * 3), (2020, [math.nan] * 6), (2030, [math.inf] * 6), (2040, [1.0, 2.0]), (2050, [3.0, -1.0])]
    table = spark.createDataFrame([(*v, 1, 2) for v in vectors + odd], "vec_id long, embedding array<float>, size int, shard int")
    whole = table.withColumn("vector", topk.as_integers(F.col("embedding"), 256))
    got = {}
    for r in topk.largest_products(whole, whole.where("vec_id % 10 = 0"), 5).collect():
        got.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    v = np.floor(256 * np.array([x for _, x in vectors], np.float32).astype(float)).astype(np.int64)
    for q in range(0, 1000, 10):
        best = sorted((-int(s), i) for i, s in enumerate(v @ v[q]) if i != q)[:5]
        assert got[q] == {k + 1: (i, -s) for k, (s, i) in enumerate(best)}
    assert set(got) == {*range(0, 1000, 10), 2040, 2050} and got[2040] == {1: (2050, 256 * 256)}
    assert topk.largest_products(whole.limit(0), whole.limit(0), 5).count() == 0
