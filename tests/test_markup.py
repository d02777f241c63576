from racetables.functions.markup import digest_array, digest_html


def texts_of(d, i):
    e = d["els"][i]
    return d["texts"][e["t0"]:e["t1"]]


def test_void_and_stray_end_tags():
    d = digest_html("<div>a<br>b</span><img src=x.png>c</div><p>d")
    assert [e["tag"] for e in d["els"]] == ["div", "img"]
    div = d["els"][0]
    assert div["end"] == 2  # the img is inside the div
    assert texts_of(d, 0) == ["a", "b", "c"]
    # text outside every kept element is not recorded
    assert d["texts"] == ["a", "b", "c"]
    assert digest_html("<div>a</div><p>d", keep=None)["texts"] == ["a", "d"]


def test_end_tag_closes_back_to_open_match():
    d = digest_html("<table><tr><td>1<td>2</tr><tr><td>3</table>after")
    tags = [e["tag"] for e in d["els"]]
    assert tags == ["table", "tr", "td", "td", "tr", "td"]
    tds = [e for e in d["els"] if e["tag"] == "td"]
    # cells are not closed implicitly: the second td is nested in the first
    assert tds[0]["end"] == 4
    assert d["els"][0]["t1"] == 3  # 'after' is outside the table


def test_scripts_comments_and_styles_give_nothing():
    html = '<script>var s="<a href=x>in</a>";</script><!-- <a href="y">c</a> --><style>a{}</style><a href="z">t</a>'
    d = digest_html(html)
    assert [e["href"] for e in d["els"] if e["tag"] == "a"] == ["z"]
    assert d["texts"] == ["t"]


def test_entities_attributes_and_classes():
    d = digest_html('<a href="r?a=1&amp;b=2">x&nbsp;</a><a href>y</a><div class=" p  q ">　</div>')
    assert d["els"][0]["href"] == "r?a=1&b=2"
    assert d["els"][1]["href"] == ""
    assert d["els"][2]["cls"] == ["p", "q"]
    assert d["texts"] == ["x", "y"]  # no-break and ideographic spaces strip away


def test_digest_array_matches_per_page_digest():
    import pyarrow as pa

    from racetables.functions.markup import DIGEST_TYPE

    pages = ["<div class='a'>1</div>", None, "", "<table><tr><td>x</td></tr></table>"]
    assert digest_array(pages).equals(pa.array([digest_html(p) for p in pages], type=DIGEST_TYPE))


def test_fast_tokenizer_agrees_with_html_parser():
    from racetables.functions.markup import DEFAULT_TAGS, _DigestParser, digest_page

    # made-up fragments with awkward markup
    pages = [
        '<a href="a>b">x</a><div class=a/>t</div>',
        "<p>a &amp; b &lt;c&gt; &yen;1,000 &#65;</p>x < y <3 <br/>z",
        "<script>if(a<b){document.write('</div>')}</script><div>q</div>",
        "<!-- c --><a href=x?a=1&amp;b=2 class='p q'>t</a><TABLE CLASS=\"is-w495\"><TR><TD>1</TD></TR></TABLE>",
        "<!DOCTYPE html><?xml v?><div>t<a href>1</a><a href=''>2</a><div\nclass=\"a\"\n>x</div></span >",
    ]

    # made-up damage: stray and unclosed quotes, marked sections, endless references
    pages += [
        "<table><tr><td title=it's>A</td><td>B</td></tr></table>",
        '<table><tr><td class="a"">A</td><td class="b>B</td></tr></table><td>C',
        "<div>a<![CDATA[<td>x</td>]]>b</div>",
        "<div>ok</div><div>&#" + "9" * 5000 + ";</div>",
        "<script>never closed <td>x</td>",
    ]

    def facts(p):
        return (p.texts, p.tag, p.cls, p.href, p.src, p.end, p.t0, p.t1, p.error)

    for html in pages:
        for keep in (None, frozenset(DEFAULT_TAGS)):
            full = _DigestParser(keep)
            full.error = full.run(html)
            assert facts(digest_page(html, keep)) == facts(full)
    assert digest_page(pages[-2], None).error and digest_page(pages[-2], None).texts == ["ok"]


def test_copies_in_a_batch_give_identical_digests():
    page = "<table><tr><td>1</td><td class='x'>2</td></tr></table>"
    arr = digest_array([page, None, page, "<div>z</div>", page]).to_pylist()
    assert arr[0] == arr[2] == arr[4] == digest_html(page)
    assert arr[1] is None and arr[3] == digest_html("<div>z</div>")


def test_regular_markup_needs_no_full_parser(monkeypatch):
    from racetables.functions import markup

    # a made-up page of the usual markup: nested cells, stray end tags, references, scripts, comments
    page = ('<!DOCTYPE html>\n<title>t</title><script>var a="<td>";</script><style>td{}</style><!-- c -->\n<table class="a  b"><tr>'
            '<td class="x">&yen;1,000<br>2&nbsp;</td><td rowspan="2"><b><span>3</b>4</i></td></tr></table><td>5')
    keep = frozenset(markup.DEFAULT_TAGS)
    expected = markup._DigestParser(keep)
    assert expected.run(page) is None

    def refuse(self, html):
        raise AssertionError("the full parser was used")

    monkeypatch.setattr(markup._DigestParser, "run", refuse)
    found = markup.digest_page(page, keep)
    for part in ("texts", "tag", "cls", "href", "src", "end", "t0", "t1", "txt"):
        assert getattr(found, part) == getattr(expected, part), part


def test_markup_that_readers_end_differently_takes_the_full_parser():
    from racetables.functions.markup import DEFAULT_TAGS, _DigestParser, digest_page

    # made-up fragments that resemble regular markup
    pages = [
        "<td>a<template><td>b</td></template>c</td>", "<td>a<ruby>b<rt>c</rt></ruby></td>", "<div>a<!-->b--></div>",
        "<div>a<!-- <td>x</td> -->b</div>", "<script>1<!-- </script><td>x</td>", "<title>a<td>b</title>c</td>", "<div/>a<span/>b",
        '<td class="a"class="b">x</td>', "<td>1 < 2</td>", "<td>a</td", "<td>&amp", "<td>x &#" + "9" * 5000 + ";</td>",
    ]
    for html in pages:
        full = _DigestParser(frozenset(DEFAULT_TAGS))
        full.error = full.run(html)
        found = digest_page(html, frozenset(DEFAULT_TAGS))
        for part in ("texts", "tag", "cls", "href", "src", "end", "t0", "t1", "txt", "error"):
            assert getattr(found, part) == getattr(full, part), (html[:60], part)


def test_digests_leave_in_small_batches():
    import pyarrow as pa

    from racetables.functions.markup import digest_batches

    pages = pa.record_batch({"html": [f"<td>{n}</td>" for n in range(450)]})
    sizes = [b.num_rows for b in digest_batches([pages])]
    assert sum(sizes) == 450 and max(sizes) <= 100


def test_well_nested_pages_are_read_together(monkeypatch):
    from racetables.functions import markup

    # made-up pages of the usual markup: references, scripts, comments, cells in cells, equal pages
    pages = [
        '<!DOCTYPE html>\n<title>t</title><script>var a="<td>";</script><style>td{}</style><!-- c -->\n<table class="a  b"><tr>'
        '<td class="x">&yen;1,000<br>2&nbsp;</td><td rowspan="2"><b><span>3 > 2</span>4</b></td></tr></table>5',
        "", "no tags", '<div><a href="r?a=1&amp;b=2">　x</a><img src="i.png"/><td/></div>', '<div><table><tr><td><table><tr><td>1</td></tr></table></td></tr></table></div>',
    ] * 2
    expected = [digest_html(p) for p in pages]

    def refuse(*args):
        raise AssertionError("a page was read by itself")

    monkeypatch.setattr(markup, "_regular_page", refuse)
    monkeypatch.setattr(markup._DigestParser, "run", refuse)
    assert digest_array(pages).to_pylist() == expected


def test_other_pages_do_not_disturb_their_neighbours():
    # made-up damage between pages of the usual markup
    good = '<table class="t"><tr><td>1</td><td><span>2</span></td></tr></table>'
    damaged = [
        "<td>a", "a</td>", "</td><td>", "<div><span>x</div></span>", "<td>1 < 2</td>", "<td", "<", ">", "<td>a</td", "<!>", "<!-->", "<!-- <td> -->",
        "<script>never closed <td>x</td>", "<title>a<td>b</title>c</td>", "<title>a</title ><td>b</td>", "<title>", "<td>x &#" + "9" * 200 + ";</td>",
        "<div>a<template><td>b</td></template>c</div>", "<TD>x</TD>", "<td class=a>x</td>", "<td>é</td>", "<styled>x</styled>", None,
    ]
    pages = [p for d in damaged for p in (good, d)] + [good]
    for keep in (("td",), ("a",), ("table", "tr", "td", "span", "div"), None):
        expected = [digest_html(p, keep) for p in pages]
        assert digest_array(pages, keep).to_pylist() == expected
        assert [digest_array([p], keep).to_pylist() for p in pages] == [[d] for d in expected]


def test_batches_without_tags_or_pages():
    import pyarrow as pa

    assert digest_array([]).to_pylist() == []
    assert digest_array(["", None, "text"]).to_pylist() == [digest_html(p) for p in ("", None, "text")]
    pages = pa.array(["<td>a</td>", "<td>b</td>", "<td>c</td>"], pa.large_string())
    assert digest_array(pages.slice(1, 1)).to_pylist() == [digest_html("<td>b</td>")]
