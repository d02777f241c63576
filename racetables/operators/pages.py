"""Page scan: usable versions of stored pages, keyed by kind and race key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from racetables.sources import storage as S

PAGE_KINDS = ("index", "resultlist", "racelist", "raceresult")
RACE_KINDS = ("racelist", "raceresult")


def url_kind(url: Column) -> Column:
    """Last path segment before the query."""
    return F.regexp_extract(url, r"^[^?#]*/([^/?#]*)", 1)


def url_query(url: Column) -> Column:
    return F.regexp_extract(url, r"\?([^#]*)", 1)


def query_param(url: Column, name: str) -> Column:
    """Value of the first ``name=`` parameter of the URL's query, null when absent."""
    q = F.concat(F.lit("&"), url_query(url))
    return F.when(q.contains("&" + name + "="), F.regexp_extract(q, "&" + name + "=([^&]*)", 1))


def whole_number(c: Column) -> Column:
    return F.when(c.rlike("^[0-9]+$"), c.try_cast("int"))


def is_usable(pages: DataFrame) -> Column:
    """A stored page feeds extraction when it was a 200 and kept its html.  ``pages`` may be a
    page index, which says so without the html."""
    held = F.col("has_html") if "has_html" in pages.columns else F.col("html").isNotNull()
    return (F.col("status").isNull() | (F.col("status") == 200)) & held


def with_page_key(pages: DataFrame) -> DataFrame:
    """Add kind, jcd, hd and rno parsed from the URL; a page index has them."""
    if "has_html" in pages.columns:
        return pages
    return pages.select(
        "*",
        url_kind(F.col("url")).alias("kind"),
        query_param(F.col("url"), "jcd").alias("jcd"),
        query_param(F.col("url"), "hd").alias("hd"),
        whole_number(query_param(F.col("url"), "rno")).alias("rno"),
    )


def usable_pages(pages: DataFrame) -> DataFrame:
    return pages.where(is_usable(pages))


def latest_by_url(df: DataFrame, value_cols) -> DataFrame:
    """One row per URL: the values of its latest version by ``fetched_at``.

    Exact copies share ``fetched_at`` and content, so the pick is deterministic.
    """
    cols = list(value_cols)
    picked = F.max_by(F.struct(*[F.col(c) for c in cols]), F.col("fetched_at")).alias("_v")
    return (
        df.groupBy("url")
        .agg(picked, F.max("fetched_at").alias("fetched_at"))
        .select("url", "fetched_at", *[F.col("_v." + c).alias(c) for c in cols])
    )


def page_index(pages: DataFrame) -> DataFrame:
    """Every stored page row without its content, so that key-only jobs can skip the html."""
    keyed = with_page_key(pages).withColumn("has_html", F.col("html").isNotNull())
    return keyed.select("url", "kind", "jcd", "hd", "rno", "fetched_at", "status", "has_html").distinct()


def page_scan(pages: DataFrame) -> DataFrame:
    """One row per URL with a usable version: kind, race key and the latest html.

    ``pages`` has a column ``place`` that names each stored row (``sources.tables.placed_pages``).
    The latest versions are chosen from the other columns alone; then the html is read where it
    is stored, without the rows of earlier versions.  Those are few and sent to all tasks, so no
    html is shuffled; only more than ``storage.BROADCAST_KEYS_MAX`` are dropped by a shuffle join."""
    usable = usable_pages(pages)
    latest = usable.groupBy("url").agg(F.max(F.struct("fetched_at", "place"))["place"].alias("latest"))
    earlier = pages.select("url", "place").join(latest, "url").where(F.col("place") != F.col("latest")).select("place")
    if pages.count() > S.BROADCAST_KEYS_MAX:  # known without reading the pages
        earlier = S.bounded_keys(earlier)
    else:
        earlier = F.broadcast(earlier)
    keyed = with_page_key(usable.join(earlier, "place", "left_anti"))
    return keyed.select("url", "kind", "jcd", "hd", "rno", "fetched_at", "html")


def race_page_keys(race_pages: DataFrame) -> DataFrame:
    """Usable card and result page rows (every stored version) with their race key."""
    return (
        with_page_key(usable_pages(race_pages))
        .where(F.col("kind").isin(*RACE_KINDS))
        .where(F.col("jcd").isNotNull() & F.col("hd").isNotNull() & F.col("rno").isNotNull())
    )


# Reference SQL (DuckDB) for page_scan over views race_pages and listing_pages.
PAGE_SCAN_SQL = r"""
with p as (
  select distinct url, status, fetched_at, html from race_pages
  union select distinct url, status, fetched_at, html from listing_pages
), u as (
  select * from p where (status is null or status = 200) and html is not null
), latest as (
  select url, max(fetched_at) as fetched_at from u group by url
), q as (
  select u.url, u.fetched_at, u.html, '&' || regexp_extract(u.url, '\?([^#]*)', 1) as qs
  from u join latest using (url, fetched_at)
)
select distinct url,
  regexp_extract(url, '^[^?#]*/([^/?#]*)', 1) as kind,
  case when contains(qs, '&jcd=') then regexp_extract(qs, '&jcd=([^&]*)', 1) end as jcd,
  case when contains(qs, '&hd=') then regexp_extract(qs, '&hd=([^&]*)', 1) end as hd,
  case when regexp_matches(regexp_extract(qs, '&rno=([^&]*)', 1), '^[0-9]+$') and contains(qs, '&rno=')
       then try_cast(regexp_extract(qs, '&rno=([^&]*)', 1) as integer) end as rno,
  fetched_at, html
from q
"""
