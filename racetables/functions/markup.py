"""Lenient HTML digest: the one step of page extraction that runs Python.

Spark cannot parse real-world HTML (its ``xpath`` functions reject markup that is
not well formed), so each executor turns a page into a flat, position-addressed
digest; every extraction rule is then an ordinary Spark column expression over that
digest (see ``racetables.functions.dom``).  Pages whose tags are regular and well nested are
read together, by operations on whole columns (:func:`_nested_pages`).  Other pages are read
one by one: by one pattern if their tags are regular (:func:`_regular_page`), else by the standard
library's ``html.parser``, which drives :class:`_DigestParser`.  All three give the same digest.

The digest of a page is a struct:

``texts``
    the page's text nodes that lie inside a kept element, in document order, each
    stripped of Unicode white space, empty ones dropped.  Comments, ``script``, ``style``, ``template``, ``rt`` and
    ``rp`` contents contribute none.
``els``
    the kept elements in start-tag order.  ``i`` is the element's own position,
    ``end`` one past the position of its last kept descendant (so descendants are
    ``els[i+1:end]``), and ``t0``/``t1`` bound its descendant text nodes in ``texts``.
    ``cls`` holds the class attribute split on white space; ``href`` and ``src`` are
    the attribute values with entities decoded (``""`` for a bare attribute, null
    when absent); ``txt`` is the element's text nodes joined without separator, for
    ``td``, ``th`` and ``span`` only (null for other tags).
``error``
    null, or the fault that stopped the tokenizer early (what was read is kept).

Tree building follows the usual lenient rules: void tags close at once, an end tag
closes back to its most recent open match, stray end tags are ignored and nothing is
closed implicitly.
"""

from __future__ import annotations

import re
from html import unescape
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Elements that never have content, closed as soon as they open.
VOID_TAGS = frozenset(
    "area base br col embed hr img input keygen link menuitem meta param source "
    "track wbr basefont bgsound command frame image isindex nextid spacer".split()
)

# Elements whose text is not page text.
HIDDEN_TEXT_TAGS = frozenset(("script", "style", "template", "rt", "rp"))

# Tags kept by default: everything the race and listing rules look at.
DEFAULT_TAGS = ("a", "table", "tr", "td", "th", "div", "span", "img")

# Pages digested together in one step of the Python pass.
CHUNK_PAGES = 100

# Cell-like elements whose joined text is also recorded (``txt``), so rules read it
# as a field instead of rebuilding it from ``texts``.
TEXT_TAGS = frozenset(("td", "th", "span"))

ELEMENT_TYPE = pa.struct(
    [
        ("i", pa.int32()),
        ("tag", pa.string()),
        ("cls", pa.list_(pa.string())),
        ("href", pa.string()),
        ("src", pa.string()),
        ("end", pa.int32()),
        ("t0", pa.int32()),
        ("t1", pa.int32()),
        ("txt", pa.string()),
    ]
)
DIGEST_TYPE = pa.struct(
    [("texts", pa.list_(pa.string())), ("els", pa.list_(ELEMENT_TYPE)), ("error", pa.string())]
)



class _DigestParser(HTMLParser):
    """Builds one page's digest straight into column lists."""

    def __init__(self, keep):
        super().__init__(convert_charrefs=True)
        self.keep = keep
        self.texts = []
        self.tag, self.cls, self.href, self.src = [], [], [], []
        self.end, self.t0, self.t1, self.txt = [], [], [], []
        self.stack = []  # [tag, element index or -1]
        self.pending = []
        self.hidden = 0
        self.open_kept = 0

    def _flush(self):
        if self.pending:
            s = "".join(self.pending).strip()
            self.pending = []
            if s:
                self.texts.append(s)

    def close_element(self, tag, idx):
        """End the kept element at ``idx`` here."""
        self.end[idx] = len(self.tag)
        n = len(self.texts)
        self.t1[idx] = n
        if tag in TEXT_TAGS:
            t0 = self.t0[idx]
            self.txt[idx] = "".join(self.texts[t0:n]) if n > t0 else ""

    def _close(self, entry):
        tag, idx = entry
        if idx >= 0:
            self.open_kept -= 1
            self.close_element(tag, idx)
        if tag in HIDDEN_TEXT_TAGS:
            self.hidden -= 1

    def handle_starttag(self, tag, attrs):
        self._flush()
        idx = -1
        if self.keep is None or tag in self.keep:
            cls = href = src = None
            for k, v in attrs:
                if k == "class":
                    cls = "" if v is None else v
                elif k == "href":
                    href = "" if v is None else v
                elif k == "src":
                    src = "" if v is None else v
            idx = len(self.tag)
            n = len(self.texts)
            self.tag.append(tag)
            self.cls.append(cls.split() if cls else [])
            self.href.append(href)
            self.src.append(src)
            self.end.append(idx + 1)
            self.t0.append(n)
            self.t1.append(n)
            self.txt.append(None)
        if tag in HIDDEN_TEXT_TAGS:
            self.hidden += 1
        if idx >= 0:
            self.open_kept += 1
        entry = [tag, idx]
        if tag in VOID_TAGS:
            self._close(entry)
        else:
            self.stack.append(entry)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        self._flush()
        for pos in range(len(self.stack) - 1, -1, -1):
            if self.stack[pos][0] == tag:
                while len(self.stack) > pos:
                    self._close(self.stack.pop())
                return

    def handle_data(self, data):
        if not self.hidden and self.open_kept:
            self.pending.append(data)

    def handle_comment(self, data):
        self._flush()

    def handle_decl(self, decl):
        self._flush()

    def handle_pi(self, data):
        self._flush()

    def unknown_decl(self, data):
        self._flush()

    def run(self, html):
        error = None
        try:
            self.feed(html)
            self.close()
        except Exception as exc:
            # A page the tokenizer cannot finish keeps what was read before the fault.
            error = f"{type(exc).__name__}: {exc}"
        self._flush()
        while self.stack:
            self._close(self.stack.pop())
        return error


# Regular markup: lower-case tags whose attributes all have double-quoted values, and comments,
# declarations and scripts that end where every reader ends them.  A token is the text before a tag,
# then the name, attributes and slash of a start tag, the name of an end tag, or a "<" that is none
# of these.
_ATTRS = r'(?:[ \t\r\n]+[a-z][-a-z0-9]*="[^"<>]*")*'
_RAW = r"[^<]*(?:<(?![/!])[^<]*)*"
_TOKEN = re.compile(
    r"([^<]*)(?:"
    rf"<(?!script|style)([a-z][a-z0-9]*)({_ATTRS})[ \t\r\n]*(/?)>"
    r"|</([a-z][a-z0-9]*)[ \t\r\n]*>"
    rf"|<script{_ATTRS}>{_RAW}</script>|<style{_ATTRS}>{_RAW}</style>"
    r"|<!--(?!-*>)[^>]*-->|<!(?:DOCTYPE|doctype) [a-zA-Z]+>"
    r"|\Z|(<))"
)
# What needs the full parser although its tags are regular: hidden or raw text, and numbers too long to read.
_IRREGULAR = re.compile(
    r"<(?:template|rt|rp|textarea|xmp|iframe|noembed|noframes|noscript|plaintext|svg|math)[\s/>]"
    r"|<title[^>]*>[^<]*<(?!/title>)|&#[0-9]{99}"
)


class _Attributes(dict):
    """Class tokens, href and src by the text of a tag's attributes, as ``html.parser`` reads them."""

    def __missing__(self, attrs):
        tag = _DigestParser(("a",))
        tag.feed(f"<a{attrs}>")
        found = self[attrs] = (tag.cls[0], tag.href[0], tag.src[0])
        return found


def _regular_page(html, keep, attributes):
    """The filled builder of a page of regular markup, else None."""
    if _IRREGULAR.search(html):
        return None
    page = _DigestParser(keep)
    texts, tags, clss, hrefs, srcs = page.texts, page.tag, page.cls, page.href, page.src
    ends, t0s, t1s, txts = page.end, page.t0, page.t1, page.txt
    names, places = [], []  # open elements and their positions, -1 for those not kept
    open_kept = 0
    for text, opened, attrs, slash, closed, odd in _TOKEN.findall(html):
        if open_kept and text:
            text = (unescape(text) if "&" in text else text).strip()
            if text:
                texts.append(text)
        if opened:
            stays = not slash and opened not in VOID_TAGS
            if opened in keep:
                cls, href, src = attributes[attrs]
                if stays:
                    names.append(opened)
                    places.append(len(tags))
                    open_kept += 1
                tags.append(opened)
                clss.append(cls)
                hrefs.append(href)
                srcs.append(src)
                ends.append(len(tags))
                t0s.append(len(texts))
                t1s.append(len(texts))
                txts.append("" if opened in TEXT_TAGS else None)
            elif stays:
                names.append(opened)
                places.append(-1)
        elif closed:
            if closed not in names:
                continue
            name = None
            while name != closed:
                name, at = names.pop(), places.pop()
                if at >= 0:
                    open_kept -= 1
                    page.close_element(name, at)
        elif odd:
            return None
    while names:
        name, at = names.pop(), places.pop()
        if at >= 0:
            page.close_element(name, at)
    return page


def digest_page(html, keep, attributes=None):
    """The filled builder of one page, with ``error`` set to the fault that ended it early.

    Pages read together may share ``attributes``, what is known of tags' attributes."""
    if keep is not None and not keep & {"script", "style"}:
        page = _regular_page(html, keep, _Attributes() if attributes is None else attributes)
        if page is not None:
            page.error = None
            return page
    page = _DigestParser(keep)
    page.error = page.run(html)
    return page


def digest_html(html, keep=DEFAULT_TAGS):
    """Digest one page as a plain dict (``None`` for a missing page)."""
    if html is None:
        return None
    p = digest_page(html, frozenset(keep) if keep is not None else None)
    els = [
        {"i": j, "tag": p.tag[j], "cls": p.cls[j], "href": p.href[j], "src": p.src[j],
         "end": p.end[j], "t0": p.t0[j], "t1": p.t1[j], "txt": p.txt[j]}
        for j in range(len(p.tag))
    ]
    return {"texts": p.texts, "els": els, "error": p.error}


def _offsets(lengths):
    out = [0]
    for n in lengths:
        out.append(out[-1] + n)
    return pa.array(out, type=pa.int32())


# The same markup for pages that are read together.  What holds no tags gives way to a mark that no page may hold.
_HIDDEN_RAW = r"[^<]*(?:<[^/!<][^<]*)*"
_HIDDEN = (
    rf"<script{_ATTRS}>{_HIDDEN_RAW}</script>|<style{_ATTRS}>{_HIDDEN_RAW}</style>"
    r"|<!---*[^->][^>]*-->|<!(?:DOCTYPE|doctype) [a-zA-Z]+>"
)
_MARK = "!"
_SINGLE = r"&#[0-9]{99}|<!>"
_TAG = re.compile(rf"(?!script|style)([a-z][a-z0-9]*)({_ATTRS})[ \t\r\n]*(/?)|/([a-z][a-z0-9]*)[ \t\r\n]*")
_SINGLE_TAGS = frozenset(
    "template rt rp textarea xmp iframe noembed noframes noscript plaintext svg math".split()
)


def _known_tags(tags, keep):
    """What each of some tags does: +1 opens, -1 closes, 0 neither; whether it is kept, and is
    regular; a number for its name; and name, class tokens, href and src of those kept."""
    attributes, numbers = _Attributes(), {}
    steps, kept, regular, names, facts = [], [], [], [], []
    for tag in tags:
        found = _TAG.fullmatch(tag)
        name, attrs, slash, closed = found.groups() if found else (None, None, None, None)
        opens = name is not None and not slash and name not in VOID_TAGS
        steps.append(1 if opens else -1 if closed else 0)
        kept.append(name in keep)
        regular.append(tag == _MARK or found is not None and name not in _SINGLE_TAGS)
        names.append(numbers.setdefault(name or closed, len(numbers)))
        facts.append((name, *attributes[attrs]) if kept[-1] else (None, None, None, None))
    columns = [pa.array(c, t) for c, t in zip(
        zip(*facts), (pa.string(), pa.list_(pa.string()), pa.string(), pa.string()))]
    return np.array(steps, np.int8), np.array(kept), np.array(regular), np.array(names), numbers.get("title", -1), columns


def _before(flags):
    """How many of ``flags`` are set before each place, and in all."""
    return np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])


def _stripped(texts):
    """Texts with references decoded and without white space at their ends."""
    coded = pc.match_substring(texts, "&")
    if pc.any(coded).as_py():
        some = texts.filter(coded).dictionary_encode()
        plain = pa.array([unescape(t) for t in some.dictionary.to_pylist()], pa.string())
        texts = pc.replace_with_mask(texts, coded, plain.take(some.indices))
    return pc.utf8_trim_whitespace(texts)


def _slices(texts, first, last):
    """``texts[first:last]`` joined, for each pair of places."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    starts, sizes = offsets[first], offsets[last] - offsets[first]
    ends = _before(sizes)
    joined = data[np.repeat(starts - ends[:-1], sizes) + np.arange(ends[-1])]
    return ends.astype(np.int32), joined


def _nested_pages(htmls, keep):
    """Digests of the pages that are regular and well nested, and which pages those are; the
    digests of all others are empty."""
    pages = len(htmls)
    good = ~pc.match_substring_regex(htmls, _SINGLE).to_numpy(zero_copy_only=False)
    htmls = pc.replace_substring_regex(htmls, _HIDDEN, f"<{_MARK}>")
    bounds = np.frombuffer(htmls.buffers()[1], np.int32)[htmls.offset:htmls.offset + pages + 1]
    data = np.frombuffer(htmls.buffers()[2] or b"", np.uint8)[:bounds[-1]]

    # Tags: from each "<" to the next ">", which must come before the next "<" and the page's end.
    starts, closers = np.flatnonzero(data == 60), np.flatnonzero(data == 62)
    ends = np.append(closers, len(data))[np.searchsorted(closers, starts)]
    page = np.searchsorted(bounds, starts, side="right") - 1
    good[page[ends >= np.minimum(np.append(starts, len(data))[1:], bounds[page + 1])]] = False

    def keep_good(*columns):
        stays = good[page]
        return [c[stays] for c in columns]

    starts, ends, page = keep_good(starts, ends, page)
    if not len(starts):  # and so no elements
        return _single_pages([""] * pages, keep), good
    pieces = np.column_stack([starts + 1, ends, ends + 1, np.append(starts, len(data))[1:]]).ravel().astype(np.int32)
    pieces = pa.StringArray.from_buffers(max(len(pieces) - 1, 0), pa.py_buffer(pieces), htmls.buffers()[2])
    place = np.arange(len(starts))
    tags = pieces.take(pa.array(place * 4)).dictionary_encode()
    steps, kept, regular, names, title, facts = _known_tags(tags.dictionary.to_pylist(), keep)
    code = tags.indices.to_numpy()
    step, name = steps[code], names[code]
    good[page[~regular[code]]] = False
    titles = np.flatnonzero((name == title) & (step == 1))
    ended = pc.index_in(pa.scalar("/title"), tags.dictionary).as_py()
    good[page[titles[np.append(code, -1)[titles + 1] != (-2 if ended is None else ended)]]] = False

    # Nesting: every page must end at the depth where it began and never be above it.
    for check in ("depth", "names"):
        place, page, code, step, name = keep_good(place, page, code, step, name)
        depth = np.cumsum(step, dtype=np.int64)
        if check == "depth":
            first = np.flatnonzero(np.append(True, page[1:] != page[:-1]))[:len(page)]
            if len(first):
                base = np.append(0, depth)[first]
                low, last = np.minimum.reduceat(depth, first), np.append(base[1:], depth[-1])
                good[page[first[(low < base) | (last != base)]]] = False
            continue
        # At each depth, start and end tags take turns.
        level = np.where(step == 0, 0, depth + (step < 0))
        paired = np.flatnonzero(step)
        level = level[paired]
        paired = paired[np.argsort(level.astype(np.int16) if level.max(initial=0) < 2**15 else level, kind="stable")]
        opened, closed = paired[::2], paired[1::2]
        good[page[opened[name[opened] != name[closed]]]] = False
        partner = np.arange(len(step))
        partner[opened], partner[closed] = closed, opened

    # Elements and the text between tags, where a kept element is open.
    own = kept[code] & good[page]
    inside = own & (step == 1)
    open_kept = np.cumsum(inside.astype(np.int64) - (inside[partner] & (step == -1)))
    at = np.flatnonzero(open_kept)
    texts = _stripped(pieces.take(pa.array(place[at] * 4 + 2)))
    filled = pc.binary_length(texts).to_numpy() > 0
    texts, at = texts.filter(pa.array(filled)), at[filled]
    has_text = np.zeros(len(step), bool)
    has_text[at] = True
    texts_before, own_before = _before(has_text), _before(own)
    text_ends = np.searchsorted(page[at], np.arange(pages + 1))
    els = np.flatnonzero(own)
    el_ends = np.searchsorted(page[els], np.arange(pages + 1))
    last, on = partner[els], page[els]
    t0, t1 = texts_before[els], texts_before[last]
    tag, cls, href, src = (f.take(pa.array(code[els])) for f in facts)
    celled = pc.is_in(tag, pa.array(sorted(TEXT_TAGS))).to_numpy(zero_copy_only=False)
    offsets, joined = _slices(texts, t0, np.where(celled, t1, t0))
    txt = pa.StringArray.from_buffers(len(els), pa.py_buffer(offsets), pa.py_buffer(joined))
    txt = pc.if_else(pa.array(celled), txt, None)
    numbers = [np.arange(len(els)) - el_ends[on], np.maximum(own_before[last], np.arange(len(els)) + 1) - el_ends[on],
               t0 - text_ends[on], t1 - text_ends[on]]
    i, end, t0, t1 = (pa.array(n.astype(np.int32)) for n in numbers)
    return pa.StructArray.from_arrays(
        [
            pa.ListArray.from_arrays(pa.array(text_ends.astype(np.int32)), texts),
            pa.ListArray.from_arrays(pa.array(el_ends.astype(np.int32)), pa.StructArray.from_arrays(
                [i, tag, cls, href, src, end, t0, t1, txt], fields=list(ELEMENT_TYPE))),
            pa.nulls(pages, pa.string()),
        ],
        fields=list(DIGEST_TYPE),
    ), good


def digest_array(htmls, keep=DEFAULT_TAGS):
    """Digests of a batch of pages as one Arrow array."""
    keep = frozenset(keep) if keep is not None else None
    htmls = pa.array(htmls, pa.string()) if isinstance(htmls, list) else htmls.cast(pa.string())
    if keep is None or keep & {"script", "style"} or not len(htmls):
        return _single_pages(htmls.to_pylist(), keep)
    together, good = _nested_pages(htmls.fill_null(""), keep)
    good &= htmls.is_valid().to_numpy(zero_copy_only=False)
    if good.all():
        return together
    places = np.arange(len(htmls))
    places[~good] = len(htmls) + np.arange(len(htmls) - good.sum())
    rest = _single_pages(htmls.filter(pa.array(~good)).to_pylist(), keep)
    return pa.concat_arrays([together, rest]).take(pa.array(places))


def _single_pages(htmls, keep):
    """Digests of pages read one by one, built column by column."""
    texts, text_lens = [], []
    ids, tags, clss, hrefs, srcs, ends, t0s, t1s, txts, el_lens = ([] for _ in range(10))
    errors, valid = [], []
    seen = {}  # stored copies of a page in one batch are parsed once
    attributes = _Attributes()
    for html in htmls:
        if html is None:
            valid.append(False)
            text_lens.append(0)
            el_lens.append(0)
            errors.append(None)
            continue
        p = seen.get(html)
        if p is None:
            p = seen[html] = digest_page(html, keep, attributes)
        errors.append(p.error)
        valid.append(True)
        texts.extend(p.texts)
        text_lens.append(len(p.texts))
        n = len(p.tag)
        ids.extend(range(n))
        tags.extend(p.tag)
        clss.extend(p.cls)
        hrefs.extend(p.href)
        srcs.extend(p.src)
        ends.extend(p.end)
        t0s.extend(p.t0)
        t1s.extend(p.t1)
        txts.extend(p.txt)
        el_lens.append(n)
    els = pa.StructArray.from_arrays(
        [
            pa.array(ids, type=pa.int32()),
            pa.array(tags, type=pa.string()),
            pa.array(clss, type=pa.list_(pa.string())),
            pa.array(hrefs, type=pa.string()),
            pa.array(srcs, type=pa.string()),
            pa.array(ends, type=pa.int32()),
            pa.array(t0s, type=pa.int32()),
            pa.array(t1s, type=pa.int32()),
            pa.array(txts, type=pa.string()),
        ],
        fields=list(ELEMENT_TYPE),
    )
    mask = pa.array([not v for v in valid], type=pa.bool_())
    return pa.StructArray.from_arrays(
        [
            pa.ListArray.from_arrays(_offsets(text_lens), pa.array(texts, type=pa.string())),
            pa.ListArray.from_arrays(_offsets(el_lens), els),
            pa.array(errors, type=pa.string()),
        ],
        fields=list(DIGEST_TYPE),
        mask=mask,
    )


def digest_batches(batches, html_col="html", out_col="digest", keep=DEFAULT_TAGS,
                   kind_col=None, keep_by_kind=None):
    """``mapInArrow`` body: replace the html column by its digest, keep the rest.

    With ``kind_col`` and ``keep_by_kind``, each page keeps only the tags its kind's
    rules read (``keep`` for other kinds)."""
    for whole in batches:
        # Digest at most CHUNK_PAGES pages at a time, so the Python objects of one
        # chunk bound the worker's memory whatever the Arrow batch size.
        for start in range(0, whole.num_rows, CHUNK_PAGES):
            yield _digest_batch(whole.slice(start, CHUNK_PAGES), html_col, out_col, keep,
                                kind_col, keep_by_kind)
    # Workers stay for later tasks, so freed memory goes back to the system.
    pa.default_memory_pool().release_unused()


def _digest_batch(batch, html_col, out_col, keep, kind_col, keep_by_kind):
    """One chunk of pages: the html column replaced by its digest."""
    names = batch.schema.names
    pos = names.index(html_col)
    htmls = batch.column(pos)
    if kind_col is not None and keep_by_kind:
        kinds = batch.column(names.index(kind_col)).to_pylist()
        parts = {}
        for j, k in enumerate(kinds):
            parts.setdefault(k, []).append(j)
        order, arrays = [], []
        for k, idx in parts.items():
            arrays.append(digest_array(htmls.take(pa.array(idx)), keep_by_kind.get(k, keep)))
            order.extend(idx)
        merged = pa.concat_arrays(arrays) if arrays else digest_array([], keep)
        inverse = [0] * len(order)
        for new_pos, old_pos in enumerate(order):
            inverse[old_pos] = new_pos
        digests = merged.take(pa.array(inverse, type=pa.int64()))
    else:
        digests = digest_array(htmls, keep)
    cols = [batch.column(j) for j in range(len(names)) if j != pos] + [digests]
    out_names = [n for j, n in enumerate(names) if j != pos] + [out_col]
    return pa.RecordBatch.from_arrays(cols, names=out_names)
