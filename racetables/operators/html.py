"""Generic HTML operators over stored pages: anchors, table rows, text by class.

Each runs one Python digest pass over every usable stored version, reduces the
digest to the small array it needs on the page row, and only then keeps the latest
version of each URL, so the shuffle carries extracted values rather than HTML.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from racetables.functions import dom
from racetables.operators import pages as P


def _latest_extract(pages: DataFrame, value: Column, keep, where=None) -> DataFrame:
    """``value`` computed on the latest usable version of every URL: (url, value)."""
    usable = P.usable_pages(pages)
    if where is not None:
        usable = usable.where(where)
    dig = dom.digest_pages(usable.select("url", "fetched_at", "html"), keep=keep)
    per_version = dig.select("url", "fetched_at", value.alias("value"))
    return per_version.groupBy("url").agg(F.max_by("value", "fetched_at").alias("value"))


def links_expr(d: Column) -> Column:
    anchors = F.filter(d["els"], lambda e: dom.is_tag(e, "a") & e["href"].isNotNull())
    return F.transform(anchors, lambda e: e["href"])


def html_links(pages: DataFrame, where=None) -> DataFrame:
    """Every anchor with an href, in document order: (url, pos, href)."""
    latest = _latest_extract(pages, links_expr(F.col("digest")), ("a",), where)
    return latest.select("url", F.posexplode("value").alias("pos", "href"))


def table_rows_expr(d: Column, table_class: str | None = None) -> Column:
    """Flattened rows of the counted tables: (table_idx, row_idx, cells)."""
    texts, els = d["texts"], d["els"]

    def counted(e):
        c = dom.is_tag(e, "table")
        return c & dom.has_class(e, table_class) if table_class is not None else c

    tables = F.filter(els, counted)

    def rows_of(t, ti):
        trs = dom.find_all(els, t, lambda e: dom.is_tag(e, "tr"))
        return F.transform(trs, lambda r, ri: F.struct(
            ti.alias("table_idx"),
            ri.alias("row_idx"),
            dom.cell_texts(texts, dom.find_all(els, r, lambda e: dom.is_tag(e, "td"))).alias("cells"),
        ))

    return F.flatten(F.transform(tables, rows_of))


def html_table_rows(pages: DataFrame, table_class: str | None = None, where=None) -> DataFrame:
    """Rows of tables (optionally only those with a class token) and their cell texts."""
    value = table_rows_expr(F.col("digest"), table_class)
    latest = _latest_extract(pages, value, ("table", "tr", "td"), where)
    return latest.select("url", F.explode("value").alias("r")).select(
        "url", "r.table_idx", "r.row_idx", "r.cells"
    )


def class_text_expr(d: Column, tag: str, cls: str) -> Column:
    texts, els = d["texts"], d["els"]
    hits = F.filter(els, lambda e: dom.is_tag(e, tag) & dom.class_matches(e, cls))
    return F.transform(hits, lambda e: F.array_join(F.slice(texts, e["t0"] + 1, e["t1"] - e["t0"]), ""))


def html_class_text(pages: DataFrame, tag: str, cls: str, where=None) -> DataFrame:
    """Text of every ``tag`` element matching ``cls``, in document order: (url, pos, text)."""
    latest = _latest_extract(pages, class_text_expr(F.col("digest"), tag, cls), (tag,), where)
    return latest.select("url", F.posexplode("value").alias("pos", "text"))


# Reference SQL (DuckDB) for html_links over views race_pages and listing_pages, for
# pages whose anchors carry double-quoted href attributes.
HTML_LINKS_SQL = r"""
with p as (
  select url, fetched_at, html from race_pages where (status is null or status = 200) and html is not null
  union all
  select url, fetched_at, html from listing_pages where (status is null or status = 200) and html is not null
), latest as (
  select url, max(fetched_at) as f from p group by url
), pages as (
  select distinct p.url, regexp_extract_all(
      regexp_replace(regexp_replace(p.html, '<script.*?</script>', '', 'gs'), '<!--.*?-->', '', 'gs'),
      '<a\s[^>]*?href="([^"]*)"', 1) as hrefs
  from p join latest on p.url = latest.url and p.fetched_at = latest.f
)
select url, cast(i - 1 as integer) as pos, replace(hrefs[i], '&amp;', '&') as href
from (select url, hrefs, unnest(range(1, len(hrefs) + 1)) as i from pages)
"""
