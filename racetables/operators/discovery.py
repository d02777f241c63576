"""Race discovery from stored day-index and result-list pages, and the page worklist."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from racetables.functions import text as T
from racetables.operators import html as H
from racetables.operators import pages as P

KEY = ["jcd", "hd", "rno"]

# Links naming a meeting: a result-list link first, else any link with jcd before hd.
MEETING_PATTERNS = [r"resultlist\?.*?jcd=(\d{2}).*?hd=(\d{8})", r"jcd=(\d{2}).*?hd=(\d{8})"]
# Links naming a race of a meeting.
RACE_LINK_PATTERN = r"rno=(\d+)&jcd=\d+&hd=\d+"


def _kind_is(kind: str) -> Column:
    return P.url_kind(F.col("url")) == kind


def meetings(listing_pages: DataFrame) -> DataFrame:
    """(jcd, hd) of every meeting linked from the stored day-index pages."""
    links = H.html_links(listing_pages, where=_kind_is("index"))
    href = F.col("href")
    first, second = ("(?U)" + p for p in MEETING_PATTERNS)
    jcd = F.when(href.rlike(first), F.regexp_extract(href, first, 1)).when(
        href.rlike(second), F.regexp_extract(href, second, 1))
    hd = F.when(href.rlike(first), F.regexp_extract(href, first, 2)).when(
        href.rlike(second), F.regexp_extract(href, second, 2))
    return links.select(jcd.alias("jcd"), hd.alias("hd")).where(F.col("jcd").isNotNull()).distinct()


def race_numbers(listing_pages: DataFrame) -> DataFrame:
    """(jcd, hd, rno): race numbers linked from each stored result-list page; the
    venue and date are the list page's own."""
    links = H.html_links(listing_pages, where=_kind_is("resultlist"))
    pattern = "(?U)" + RACE_LINK_PATTERN
    rno = T.to_int(F.regexp_extract(F.col("href"), pattern, 1))
    keyed = links.select(
        P.query_param(F.col("url"), "jcd").alias("jcd"),
        P.query_param(F.col("url"), "hd").alias("hd"),
        F.when(F.col("href").rlike(pattern), rno).alias("rno"),
    )
    return keyed.where(
        F.col("jcd").isNotNull() & F.col("hd").isNotNull() & F.col("rno").isNotNull()
    ).distinct()


def race_manifest(listing_pages: DataFrame) -> DataFrame:
    """Discovered races: meetings expanded by the race numbers of their list pages."""
    return race_numbers(listing_pages).join(meetings(listing_pages), ["jcd", "hd"], "left_semi")


def race_discovery(listing_pages: DataFrame, stored_manifest: DataFrame) -> DataFrame:
    """The stored manifest extended with discovered races; stored keys are never
    dropped.  ``source`` is 'stored' for keys already stored, else 'discovered'."""
    found = race_manifest(listing_pages).select(*KEY, F.lit(False).alias("stored"))
    stored = stored_manifest.select(*KEY, F.lit(True).alias("stored"))
    return (
        found.unionByName(stored)
        .groupBy(*KEY)
        .agg(F.max("stored").alias("stored"))
        .select(*KEY, F.when(F.col("stored"), "stored").otherwise("discovered").alias("source"))
    )


def link_rows(listing_pages: DataFrame) -> DataFrame:
    """Discovery facts of every usable listing page version, one row per fact, plus one
    marker row per version (null facts) so a version without facts still counts:
    (url, fetched_at, kind, jcd, hd, rno) where index pages give meetings (rno null)
    and result-list pages give race numbers of their own meeting."""
    usable = P.usable_pages(listing_pages).where(P.url_kind(F.col("url")).isin("index", "resultlist"))
    from racetables.functions import dom

    dig = dom.digest_pages(usable.select("url", "fetched_at", "html"), keep=("a",))
    hrefs = dig.select("url", "fetched_at", H.links_expr(F.col("digest")).alias("hrefs"))
    kind = P.url_kind(F.col("url"))
    first, second = ("(?U)" + p for p in MEETING_PATTERNS)
    race = "(?U)" + RACE_LINK_PATTERN
    href = F.col("href")

    def fact(h):
        meet_jcd = F.when(h.rlike(first), F.regexp_extract(h, first, 1)).when(h.rlike(second), F.regexp_extract(h, second, 1))
        meet_hd = F.when(h.rlike(first), F.regexp_extract(h, first, 2)).when(h.rlike(second), F.regexp_extract(h, second, 2))
        rno = F.when(h.rlike(race), T.to_int(F.regexp_extract(h, race, 1)))
        return F.when(kind == "index", F.struct(meet_jcd.alias("jcd"), meet_hd.alias("hd"), F.lit(None).cast("int").alias("rno"))) \
            .otherwise(F.struct(P.query_param(F.col("url"), "jcd").alias("jcd"),
                                P.query_param(F.col("url"), "hd").alias("hd"), rno.alias("rno")))

    facts = F.filter(F.transform("hrefs", fact), lambda x: x["jcd"].isNotNull() & (
        (kind == "index") | (x["hd"].isNotNull() & x["rno"].isNotNull())))
    marker = F.struct(F.lit(None).cast("string").alias("jcd"), F.lit(None).cast("string").alias("hd"),
                      F.lit(None).cast("int").alias("rno"))
    rows = hrefs.select("url", "fetched_at", kind.alias("kind"),
                        F.explode(F.concat(F.array(marker), facts)).alias("x"))
    return rows.select("url", "fetched_at", "kind", "x.jcd", "x.hd", "x.rno").distinct()


def latest_link_rows(rows: DataFrame) -> DataFrame:
    """Only the rows of each URL's latest version."""
    latest = rows.groupBy("url").agg(F.max("fetched_at").alias("fetched_at"))
    return rows.join(latest, ["url", "fetched_at"], "left_semi")


def discovery_from_links(latest_rows: DataFrame, stored_manifest: DataFrame) -> DataFrame:
    """race_discovery computed from latest link rows instead of pages."""
    facts = latest_rows.where(F.col("jcd").isNotNull())
    meets = facts.where(F.col("kind") == "index").select("jcd", "hd").distinct()
    races = facts.where(F.col("kind") == "resultlist").select(*KEY).distinct()
    found = races.join(meets, ["jcd", "hd"], "left_semi").select(*KEY, F.lit(False).alias("stored"))
    stored = stored_manifest.select(*KEY, F.lit(True).alias("stored"))
    return (
        found.unionByName(stored)
        .groupBy(*KEY)
        .agg(F.max("stored").alias("stored"))
        .select(*KEY, F.when(F.col("stored"), "stored").otherwise("discovered").alias("source"))
    )


def manifest_drift(listing_pages: DataFrame, stored_manifest: DataFrame) -> DataFrame:
    """Keys only in the stored manifest or only in a fresh discovery."""
    fresh = race_manifest(listing_pages).select(*KEY, F.lit(1).alias("f"))
    stored = stored_manifest.select(*KEY).distinct().select(*KEY, F.lit(1).alias("s"))
    both = fresh.join(stored, KEY, "full_outer")
    return both.where(F.col("f").isNull() | F.col("s").isNull()).select(
        *KEY, F.when(F.col("f").isNull(), "stored_only").otherwise("discovered_only").alias("side")
    )


# ---------------------------------------------------------------------------
# Calendar spines
# ---------------------------------------------------------------------------

def _month_start(ym: str) -> _dt.date:
    y, m = ym.split("-")
    return _dt.date(int(y), int(m), 1)


def month_spine(spark: SparkSession, start: str, end: str) -> DataFrame:
    """Inclusive month range ``start``..``end`` (yyyy-MM) as ``month_start`` dates;
    empty when reversed (the bounds are literals, so the guard is decided here rather
    than by a filter that constant folding would bypass)."""
    lo, hi = _month_start(start), _month_start(end)
    if lo > hi:
        return spark.createDataFrame([], "month_start date")
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(lo), F.lit(hi), F.expr("interval 1 month"))).alias("month_start")
    )


def months_spine(spark: SparkSession, months) -> DataFrame:
    """The given yyyy-MM months as ``month_start`` dates."""
    rows = [(_month_start(m),) for m in sorted(set(months))]
    return spark.createDataFrame(rows, "month_start date")


def day_spine(months: DataFrame) -> DataFrame:
    """Every calendar day of each month: (day, hd)."""
    days = months.select(
        F.explode(F.sequence("month_start", F.last_day("month_start"))).alias("day")
    )
    return days.select("day", F.date_format("day", "yyyyMMdd").alias("hd"))


def in_months(hd: Column, months) -> Column:
    return T.month_of_hd(hd).isin(*sorted(set(months)))


def page_requests(spark: SparkSession, listing_pages: DataFrame, stored_manifest: DataFrame,
                  months, base: str) -> DataFrame:
    """Every page a load of ``months`` needs: a day index per day, a result list per
    meeting, a card and a result page per race: (kind, url)."""
    days = day_spine(months_spine(spark, months))
    idx = days.select(F.lit("index").alias("kind"), F.concat(F.lit(base + "index?hd="), "hd").alias("url"))
    meets = meetings(listing_pages).where(in_months(F.col("hd"), months))
    lists = meets.select(
        F.lit("resultlist").alias("kind"),
        F.concat(F.lit(base + "resultlist?jcd="), "jcd", F.lit("&hd="), "hd").alias("url"),
    )
    races = race_discovery(listing_pages, stored_manifest).where(in_months(F.col("hd"), months))
    fmt = base.replace("%", "%%")
    race_urls = races.select(
        F.explode(F.array(
            F.struct(F.lit("racelist").alias("kind"), F.format_string(fmt + "racelist?rno=%d&jcd=%s&hd=%s", "rno", "jcd", "hd").alias("url")),
            F.struct(F.lit("raceresult").alias("kind"), F.format_string(fmt + "raceresult?rno=%d&jcd=%s&hd=%s", "rno", "jcd", "hd").alias("url")),
        )).alias("r")
    ).select("r.kind", "r.url")
    return idx.unionByName(lists).unionByName(race_urls).dropDuplicates(["url"])


# Reference SQL (DuckDB) for discovery over views listing_pages and stored_manifest:
# anchors are read by a pattern after scripts and comments are removed, which suffices
# for pages whose links are double-quoted ``a`` attributes.
_DISCOVERY_CTES = r"""
lp as (
  select url, fetched_at, html from listing_pages
  where (status is null or status = 200) and html is not null
), latest as (
  select url, max(fetched_at) as f from lp group by url
), pages as (
  select distinct lp.url, lp.html from lp join latest on lp.url = latest.url and lp.fetched_at = latest.f
), links as (
  select url, regexp_extract(url, '^[^?#]*/([^/?#]*)', 1) as kind,
    '&' || regexp_extract(url, '\?([^#]*)', 1) as qs,
    replace(unnest(regexp_extract_all(
      regexp_replace(regexp_replace(html, '<script.*?</script>', '', 'gs'), '<!--.*?-->', '', 'gs'),
      '<a\s[^>]*?href="([^"]*)"', 1)), '&amp;', '&') as href
  from pages
), meetings as (
  select distinct
    case when regexp_matches(href, 'resultlist\?.*?jcd=(\d{2}).*?hd=(\d{8})')
         then regexp_extract(href, 'resultlist\?.*?jcd=(\d{2}).*?hd=(\d{8})', 1)
         else regexp_extract(href, 'jcd=(\d{2}).*?hd=(\d{8})', 1) end as jcd,
    case when regexp_matches(href, 'resultlist\?.*?jcd=(\d{2}).*?hd=(\d{8})')
         then regexp_extract(href, 'resultlist\?.*?jcd=(\d{2}).*?hd=(\d{8})', 2)
         else regexp_extract(href, 'jcd=(\d{2}).*?hd=(\d{8})', 2) end as hd
  from links where kind = 'index' and regexp_matches(href, 'jcd=(\d{2}).*?hd=(\d{8})')
), race_numbers as (
  select distinct regexp_extract(qs, '&jcd=([^&]*)', 1) as jcd, regexp_extract(qs, '&hd=([^&]*)', 1) as hd,
    cast(regexp_extract(href, 'rno=(\d+)&jcd=\d+&hd=\d+', 1) as integer) as rno
  from links
  where kind = 'resultlist' and contains(qs, '&jcd=') and contains(qs, '&hd=')
    and regexp_matches(href, 'rno=(\d+)&jcd=\d+&hd=\d+')
), discovered as (
  select * from race_numbers where (jcd, hd) in (select (jcd, hd) from meetings)
), manifest as (
  select jcd, hd, rno, case when bool_or(stored) then 'stored' else 'discovered' end as source
  from (select jcd, hd, rno, false as stored from discovered
        union all select jcd, hd, rno, true from stored_manifest)
  group by jcd, hd, rno
)"""

MEETINGS_SQL = "with " + _DISCOVERY_CTES + " select jcd, hd from meetings"
RACE_NUMBERS_SQL = "with " + _DISCOVERY_CTES + " select jcd, hd, rno from race_numbers"
RACE_MANIFEST_SQL = "with " + _DISCOVERY_CTES + " select jcd, hd, rno from discovered"
RACE_DISCOVERY_SQL = "with " + _DISCOVERY_CTES + " select jcd, hd, rno, source from manifest"
MANIFEST_DRIFT_SQL = "with " + _DISCOVERY_CTES + r"""
select jcd, hd, rno, 'stored_only' as side from (select distinct jcd, hd, rno from stored_manifest
  except select jcd, hd, rno from discovered)
union all
select jcd, hd, rno, 'discovered_only' from (select jcd, hd, rno from discovered
  except select distinct jcd, hd, rno from stored_manifest)
"""
