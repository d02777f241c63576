"""Main text of web pages by paths on which the pages of a host agree.

A page's containers are scored by the text in their own blocks, less what is linked.  The best one
is widened to those around it while they add mostly unlinked text, such as a title or a lead.  Its
path, tags and classes without numbers, is the page's vote, weighted by its score.  Votes
are counted per host, and every page of the host is read again: its text is that of the containers
on the host's winning path.  A page without that path uses its own best one.

Blocks inside menus, headers, footers, sidebars, notices, adverts, forms and reader comments are
left out wherever they stand, judged by tags, roles and by words in classes and ids.  Such words
also name wrappers around the content (content-sidebar-wrap, elementor-widget); an element stays
in spite of them if it holds the page's main element or article, most of the text there (of the
page, if it has neither), or a container on the host's path.

Results in special cases: null html and pages without text give an empty text; a null or
malformed URL counts as a host of its own; rows that repeat an id are read one by one.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from racetables.llm.common import on_workers, slices, stored, work_dir

_TOKEN = re.compile(
    r"<!--.*?(?:-->|$)|<!\[CDATA\[.*?(?:\]\]>|$)|<[!?][^>]*(?:>|$)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+(?:\"[^\"]*\"|'[^']*'|[^\s>]*+))*+)(?:>|$)", re.S)
# A quote opens a value only directly after the equals sign; anywhere else it is an ordinary character.
_ATTRIBUTE = re.compile(r"([^\s=/\"']+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]*)))?")
_TELLING = {"class", "id", "role", "hidden", "aria-hidden", "style"}
_RAW = {"script", "style", "textarea", "title", "xmp", "iframe", "noembed", "noframes"}
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_BLOCK = set("address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
             "header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
_CONTAINER = {"article", "main", "section", "div", "body", "td", "center", "blockquote"}
_LEFT_OUT = set("nav footer aside form script style noscript template svg math head title iframe object canvas button select option textarea dialog menu".split())
_CLOSED_BY = {  # an element without end tag ends where one of these begins
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody", "tfoot"}, "td": {"td", "th", "tr", "tbody", "tfoot"},
    "th": {"td", "th", "tr", "tbody", "tfoot"}, "option": {"option"},
    "p": _BLOCK - {"html", "body", "td", "th", "tr", "tbody", "thead", "tfoot"}}
_UNWANTED = re.compile(
    r"(?:^|[\s_-])(?<!with[_-])(?<!has[_-])(?<!no[_-])(?:ads?|adverts?|advertisements?|adsense|banners?|breadcrumbs?|comments?|commentlist|cookies?|consent|disqus|footer|gdpr"
    r"|menus?|modal|nav|navbar|navigation|newsletter|notices?|notification|pagination|pager|popup|promos?|promoted|recommended|related|replies|respond"
    r"|share|sharing|sidebars?|signup|skip|social|sponsor(?:ed|s)?|subscribe|toolbar|widgets?)(?:$|[\s_-])", re.I)
_UNWANTED_OUTSIDE = re.compile(r"(?:^|[\s_-])(?:header|masthead|topbar)(?:$|[\s_-])", re.I)
_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "form", "dialog", "alert", "menu", "menubar", "toolbar"}
_COMMENTS = re.compile(r"(?:^|[\s_-])(?:comments?(?![_-](?:open|closed))|commentlist|disqus|replies|respond)(?:$|[\s_-])", re.I)
OUTER = 0.9  # what a container gets of its inner container's text
MEANT = {"article": 2.0, "main": 1.5}  # elements that say they hold the content
_NEVER_NAMED = {"html", "body", "article", "main"}  # their classes and ids tell nothing
_SPACE = re.compile(r"\s+")
_NUMBER = re.compile(r"\d+")


class Block(NamedTuple):
    """Text of a block, how much of it is linked, and the numbers of the containers around it."""

    text: str
    linked: int
    within: tuple[int, ...]


def _attributes(text: str) -> dict[str, str]:
    if not text or text.isspace():
        return {}
    return {name: m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(text) if (name := m[1].lower()) in _TELLING}


class Doubt:
    """An element whose class or id has an unwanted word."""

    def __init__(self, comments: bool):
        self.comments, self.stays = comments, False


def _left_out(tag: str, attributes: dict[str, str], within_article: bool) -> bool:
    if tag in _LEFT_OUT or "hidden" in attributes or attributes.get("aria-hidden") == "true" or attributes.get("role") in _ROLES:
        return True
    if tag == "header":
        return not within_article  # an article's own header has its title
    return tag not in _NEVER_NAMED and ("class" in attributes or "id" in attributes) and bool(re.search(r"display\s*:\s*none", attributes.get("style", "")))


def _doubt(tag: str, attributes: dict[str, str], within_article: bool) -> Doubt | None:
    names = f"{attributes.get('class', '')} {attributes.get('id', '')}"
    if tag in _NEVER_NAMED or len(names) < 2 or not (_UNWANTED.search(names) or (not within_article and _UNWANTED_OUTSIDE.search(names))):
        return None
    return Doubt(bool(_COMMENTS.search(names)))


def _settle(blocks: list[Block], paths: list[str], doubts: list[tuple[Doubt, ...]], around: list[tuple[Doubt, ...]], agreed: str | None) -> None:
    """Decide which doubtful elements stay; ``doubts`` are those around each block, ``around`` those around each container."""
    def most(scope: set[int]) -> set[Doubt]:
        """Doubtful elements with most of the text in ``scope``, comments not counted."""
        total, held = 0, defaultdict(int)
        for block, held_by in zip(blocks, doubts):
            if not any(d.comments for d in held_by) and (not scope or not scope.isdisjoint(block.within)):
                total += len(block.text) - block.linked
                for d in held_by:
                    held[d] += len(block.text) - block.linked
        return {d for d, size in held.items() if 2 * size > total}

    sizes = defaultdict(int)
    for block in blocks:
        for c in block.within:
            sizes[c] += len(block.text) - block.linked
    tags = [p.rpartition(">")[2].partition(".")[0] for p in paths]
    content = {c for c in sizes if tags[c] == "main"}
    articles = [c for c in sizes if tags[c] == "article"]
    # Comments and teasers can be articles too.
    article = {max(articles, key=lambda c: (not around[c], not any(d.comments for d in around[c]), sizes[c], -c))} if articles else set()
    if any(around[c] and most(set()) - set(around[c]) for c in article):
        article = set()
    for c in content | article | {c for c in sizes if paths[c] == agreed}:
        for d in around[c]:
            d.stays = True
    # An advert may be longer than the article beside it, so only what is in the content counts, if the page says where that is.
    for d in most(content or article):
        d.stays = True


def read_blocks(page: str, agreed: str | None = None) -> tuple[list[Block], list[str]]:
    """A page's blocks in order, and the paths of its containers, empty for those left out.
    ``agreed`` is the path of the host's content, if known."""
    blocks, paths = [], []
    stack = []  # tag, number of containers, path length and doubts before it, whether left out
    within, path, out, links, text, linked = [], [], 0, 0, [], 0
    held_by, doubts, around = (), [], []  # doubtful elements that are open, and those around each block and container

    def flush():
        nonlocal linked
        if text:
            joined = _SPACE.sub(" ", html.unescape("".join(text))).strip()
            if joined:
                blocks.append(Block(joined, linked, tuple(within)))
                doubts.append(held_by)
            text.clear()
        linked = 0

    def close(depth: int):
        nonlocal out, links, held_by
        while len(stack) > depth:
            tag, containers, length, before, dropped = stack.pop()
            if tag in _BLOCK or before is not held_by:
                flush()
            held_by = before
            del within[containers:], path[length:]
            out -= dropped
            links -= tag == "a"

    at, end = 0, len(page)
    while at < end:
        found = _TOKEN.search(page, at)
        stop = found.start() if found else end
        if stop > at and not out:
            text.append(page[at:stop])
            if links:
                linked += stop - at
        if not found:
            break
        at = found.end()
        tag = (found[2] or "").lower()
        if not tag:
            continue
        if found[1]:
            depth = next((k for k in range(len(stack) - 1, -1, -1) if stack[k][0] == tag), None)
            if depth is not None:
                close(depth)
            elif tag in _BLOCK:
                flush()
            continue
        if tag in _VOID:
            if tag == "hr":
                flush()
            elif tag == "br" and not out:
                text.append(" ")
            continue
        while stack and tag in _CLOSED_BY.get(stack[-1][0], ()):
            close(len(stack) - 1)
        if tag in _BLOCK and tag not in _CLOSED_BY:
            # A block also ends a paragraph that unclosed inline elements hide.
            open_p = next((k for k in range(len(stack) - 1, -1, -1) if stack[k][0] == "p" or stack[k][0] in _CONTAINER), None)
            if open_p is not None and stack[open_p][0] == "p":
                close(open_p)
        elif tag == "p":
            open_p = next((k for k in range(len(stack) - 1, -1, -1) if stack[k][0] in _BLOCK), None)
            if open_p is not None and stack[open_p][0] == "p":
                close(open_p)
        if tag in _RAW:
            ends = re.compile(rf"</{tag}\b[^>]*>?", re.I).search(page, at)
            at = ends.end() if ends else end
            continue
        attributes = _attributes(found[3])
        within_article = not out and any(s[0] in MEANT for s in stack)
        dropped = not out and _left_out(tag, attributes, within_article)
        doubt = None if out or dropped or not attributes else _doubt(tag, attributes, within_article)
        if doubt and tag not in _BLOCK and "-" not in tag:
            dropped, doubt = True, None  # inline elements wrap no content, and the text around them is one block
        if tag in _BLOCK or doubt:
            flush()
        if not found[3].endswith("/") or tag in _BLOCK:
            stack.append((tag, len(within), len(path), held_by, int(dropped or out > 0)))
            if doubt:
                held_by = (*held_by, doubt)
            out += int(dropped or out > 0)
            links += tag == "a"
            if tag in _CONTAINER and not out:
                path.append(".".join([tag, *sorted({_NUMBER.sub("#", c) for c in attributes.get("class", "").split()})]))
                within.append(len(paths))
                paths.append(">".join(path))
                around.append(held_by)
    close(0)
    flush()
    if any(doubts):
        _settle(blocks, paths, doubts, around, agreed)
        blocks = [b for b, held in zip(blocks, doubts) if all(d.stays for d in held)]
        paths = [p if all(d.stays for d in held) else "" for p, held in zip(paths, around)]
    return blocks, paths


def score_containers(blocks: list[Block], paths: list[str]) -> dict[int, float]:
    """Unlinked text counts for each container around it, less for those further out."""
    scores: dict[int, float] = defaultdict(float)
    for block in blocks:
        worth = len(block.text) - 2.0 * block.linked
        for container in reversed(block.within):
            scores[container] += worth
            worth *= OUTER
    for container in scores:
        tag = paths[container].rpartition(">")[2].partition(".")[0]
        scores[container] *= MEANT.get(tag, 1.0)
    return scores


def best_path(blocks: list[Block], paths: list[str]) -> tuple[str | None, float]:
    scores = score_containers(blocks, paths)
    best = max(scores, key=lambda c: (scores[c], -c), default=None)
    return (paths[widened(best, blocks, paths)], max(scores[best], 0.0)) if best is not None else (None, 0.0)


def widened(best: int, blocks: list[Block], paths: list[str]) -> int:
    """The outermost container up to which each one around ``best`` adds mostly unlinked text.

    An article or main element is the whole content.  The body counts only if it has text of its
    own, since other containers in it may belong to the site.
    """
    around = next(b.within[:b.within.index(best) + 1] for b in blocks if best in b.within)
    for outer in reversed(around):
        tag = paths[outer].rpartition(">")[2].partition(".")[0]
        added = [b for b in blocks if outer in b.within and best not in b.within]
        if added:
            if sum(len(b.text) - 2 * b.linked for b in added) <= 0 or (tag == "body" and not any(b.within[-1] == outer for b in added)):
                break
            best = outer
        if tag in MEANT:
            break
    return best


def text_at(blocks: list[Block], paths: list[str], path: str | None) -> str:
    """The text of all containers on ``path``, or on the page's own best path if it has no such container."""
    if path not in paths:
        path = best_path(blocks, paths)[0]
    return "\n".join(b.text for b in blocks if (any(paths[c] == path for c in b.within) if path else True))


def _votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        found = [best_path(*read_blocks(page)) for page in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([p for p, _ in found], pa.string()), pa.array([s for _, s in found], pa.float64())], ["host", "path", "score"])


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        texts = [text_at(*read_blocks(page, path), path) for page, path in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["id", "url", "text"])


def main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Per row of ``pages``: (``id_col``, ``url_col``, text), one line for each block."""
    rows = on_workers(pages).select(
        F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), F.coalesce(F.col(html_col), F.lit("")).alias("html"),
        F.lower(F.coalesce(F.regexp_extract(F.col(url_col).cast("string"), r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit(""))).alias("host"))
    votes = rows.select("host", "html").mapInArrow(_votes, "host string, path string, score double").where("path is not null")
    counted = votes.groupBy("host", "path").agg(F.sum(F.round("score").cast("long")).alias("votes"))
    agreed = stored(counted.groupBy("host").agg(F.max_by("path", F.struct("votes", "path")).alias("path")), work_dir(pages.sparkSession, "host-paths"))
    found = rows.join(agreed, "host", "left").select("id", "url", "html", "path")
    kind = pages.schema[id_col].dataType.simpleString()
    return found.mapInArrow(_texts, f"id {kind}, url string, text string").toDF(id_col, url_col, "text")
