"""Collection health: quarantined rows, fetch outcomes, revised pages, unposted
results and pages whose layout no longer fits the extraction rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from racetables.functions import dom
from racetables.operators import assemble as A
from racetables.operators import discovery as D
from racetables.operators import extract as X
from racetables.operators import pages as P

# Query values each page kind needs.
NEEDED_PARAMS = {
    "index": ("hd",),
    "resultlist": ("jcd", "hd"),
    "racelist": ("rno", "jcd", "hd"),
    "raceresult": ("rno", "jcd", "hd"),
}


def _key_ok(url, kind):
    jcd = P.query_param(url, "jcd")
    hd = P.query_param(url, "hd")
    rno = P.query_param(url, "rno")
    checks = {
        "jcd": jcd.isNotNull() & jcd.rlike("^[0-9]{2}$"),
        "hd": hd.isNotNull() & hd.rlike("^[0-9]{8}$"),
        "rno": rno.isNotNull() & rno.rlike("^[0-9]+$"),
    }
    ok = F.lit(False)
    for k, params in NEEDED_PARAMS.items():
        cond = F.lit(True)
        for p in params:
            cond = cond & checks[p]
        ok = F.when(kind == k, cond).otherwise(ok)
    return ok


def page_quarantine(pages: DataFrame) -> DataFrame:
    """Stored rows that cannot feed extraction, each with its first failing check:
    'status', 'empty', 'kind' or 'key'.  Exact copies count once."""
    url = F.col("url")
    kind = P.url_kind(url)
    reason = (
        F.when(F.col("status").isNotNull() & (F.col("status") != 200), "status")
        .when(F.col("html").isNull() | F.col("html").rlike(r"(?U)^\s*$"), "empty")
        .when(~kind.isin(*P.PAGE_KINDS), "kind")
        .when(~_key_ok(url, kind), "key")
    )
    flagged = pages.select("url", "fetched_at", "status", reason.alias("reason"))
    return flagged.where(F.col("reason").isNotNull()).dropDuplicates(["url", "fetched_at"])


def write_quarantine(quarantined: DataFrame, path: str) -> DataFrame:
    """Store quarantined rows as their own table and read them back."""
    quarantined.write.mode("overwrite").parquet(path)
    return quarantined.sparkSession.read.schema(quarantined.schema).parquet(path)


def fetch_status_report(pages: DataFrame) -> DataFrame:
    """Fetch rows and distinct URLs by page kind, race month and HTTP status."""
    hd = P.query_param(F.col("url"), "hd")
    month = F.when(F.length(hd) >= 6, F.concat(F.substring(hd, 1, 4), F.lit("-"), F.substring(hd, 5, 2)))
    rows = pages.select("url", "fetched_at", "status").dropDuplicates(["url", "fetched_at"])
    return rows.groupBy(
        P.url_kind(F.col("url")).alias("kind"),
        month.alias("month"),
        F.coalesce(F.col("status"), F.lit(200)).alias("status"),
    ).agg(F.count("*").alias("fetches"), F.count_distinct("url").alias("urls"))


def page_revisions(pages: DataFrame) -> DataFrame:
    """URLs whose usable html changed between collections.  Versions are compared
    by a SHA-256 of the html, so the shuffle carries digests, not pages."""
    usable = P.usable_pages(pages).select("url", "fetched_at", F.sha2("html", 256).alias("h"))
    per_url = usable.groupBy("url").agg(
        F.count_distinct("h").alias("versions"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    return per_url.where(F.col("versions") >= 2)


def unposted_results(race_pages: DataFrame) -> DataFrame:
    """Result URLs whose latest usable version has no result table yet."""
    keyed = P.with_page_key(P.usable_pages(race_pages)).where(F.col("kind") == "raceresult")
    dig = dom.digest_pages(keyed.select("url", "jcd", "hd", "rno", "fetched_at", "html"), keep=("table",))
    has = F.exists(F.col("digest.els"), lambda e: dom.is_tag(e, "table") & dom.has_class(e, X.W495))
    per_version = dig.select("url", "jcd", "hd", "rno", "fetched_at", has.alias("posted"))
    latest = per_version.groupBy("url").agg(
        F.max_by(F.struct("jcd", "hd", "rno", "posted"), "fetched_at").alias("v"),
        F.max("fetched_at").alias("fetched_at"),
    )
    return latest.where(~F.col("v.posted")).select("url", "v.jcd", "v.hd", "v.rno", "fetched_at")


def page_parse_failures(pages: DataFrame) -> DataFrame:
    """Usable page rows whose reading stopped early, with the fault and the race they belong to."""
    keyed = P.with_page_key(P.usable_pages(pages)).select("url", "kind", "jcd", "hd", "rno", "fetched_at", "html")
    failed = dom.digest_pages(keyed, keep=("table",)).where(F.col("digest.error").isNotNull())
    return failed.select("url", "kind", "jcd", "hd", "rno", "fetched_at", F.col("digest.error").alias("fault")).distinct()


def _lists_without_links(listing_pages: DataFrame) -> DataFrame:
    """Latest day-index pages that link no meeting and result lists that link no race."""
    latest = D.latest_link_rows(D.link_rows(listing_pages)).groupBy("url").agg(F.count("jcd").alias("links"))
    usable = P.with_page_key(P.usable_pages(listing_pages)).where(F.col("kind").isin("index", "resultlist"))
    pages = usable.select("url", "kind", "jcd", "hd", "rno").distinct().join(latest, "url", "left")
    return pages.where(F.coalesce("links", F.lit(0)) == 0).select(
        "url", "kind", "jcd", "hd", "rno", F.when(F.col("kind") == "index", "meeting_links").otherwise("race_links").alias("issue"),
        F.lit(0).alias("observed"), F.lit(1).alias("expected"))


def layout_drift_report(race_pages: DataFrame, listing_pages: DataFrame) -> DataFrame:
    """Latest stored pages whose markup departs from what the rules expect:
    (url, kind, jcd, hd, rno, issue, observed, expected), one row per issue.  For links of
    listing pages, ``expected`` is the least number."""
    races = A.race_extracts(race_pages)
    card_checks = [
        ("card_rows", F.size("card.entries"), 6),
        ("card_lanes", F.size(F.array_distinct(F.transform("card.entries", lambda e: e["waku"]))), 6),
    ]
    res = "result"
    result_checks = [
        ("result_tables", F.col(f"{res}.n_result_tables"), 3),
        ("finish_rows", F.size(F.filter(f"{res}.finish_rows", lambda f: f["ok"])), 6),
        ("start_blocks", F.size(f"{res}.starts"), 6),
        ("payout_types", F.size(F.array_distinct(F.transform(f"{res}.payouts", lambda p: p["bet_type"]))), 7),
        ("weather_fields", sum(
            (F.col(f"{res}.conditions.{n}_raw") != "").cast("int") for n, _ in X.WEATHER_CLASSES
        ), 5),
    ]

    def issues(page, kind, seen, checks):
        found = F.filter(F.array(*[
            F.struct(page["url"].alias("url"), F.lit(kind).alias("kind"), F.lit(name).alias("issue"),
                     obs.cast("int").alias("observed"), F.lit(exp).alias("expected"))
            for name, obs, exp in checks
        ]), lambda x: x["observed"] != x["expected"])
        return F.coalesce(F.when(seen, found), F.array())

    card, result = F.col("card"), F.col("result")
    # Both pages of a race are judged on its one row, so that every page is parsed once.
    found = races.select("jcd", "hd", "rno", F.explode(F.concat(
        issues(card, "racelist", card.isNotNull(), card_checks),
        issues(result, "raceresult", result.isNotNull() & (result["n_result_tables"] > 0), result_checks))).alias("x"))
    races = found.select("x.url", "x.kind", "jcd", "hd", "rno", "x.issue", "x.observed", "x.expected")
    return races.unionByName(_lists_without_links(listing_pages))


# Reference SQL (DuckDB) for fetch_status_report over views race_pages, listing_pages.
FETCH_STATUS_REPORT_SQL = r"""
with p as (
  select distinct url, fetched_at, status from race_pages
  union select distinct url, fetched_at, status from listing_pages
), k as (
  select url, coalesce(status, 200) as status,
    regexp_extract(url, '^[^?#]*/([^/?#]*)', 1) as kind,
    case when contains('&' || regexp_extract(url, '\?([^#]*)', 1), '&hd=')
         then regexp_extract('&' || regexp_extract(url, '\?([^#]*)', 1), '&hd=([^&]*)', 1) end as hd
  from p
)
select kind, case when length(hd) >= 6 then substr(hd, 1, 4) || '-' || substr(hd, 5, 2) end as month,
  status, count(*) as fetches, count(distinct url) as urls
from k group by all
"""

# Reference SQL (DuckDB) for page_revisions over views race_pages, listing_pages.
PAGE_REVISIONS_SQL = r"""
with p as (
  select url, fetched_at, html from race_pages where (status is null or status = 200) and html is not null
  union all
  select url, fetched_at, html from listing_pages where (status is null or status = 200) and html is not null
)
select url, count(distinct html) as versions, min(fetched_at) as first_fetched_at,
  max(fetched_at) as last_fetched_at
from p group by url having count(distinct html) >= 2
"""


# Reference SQL (DuckDB) for page_quarantine over views race_pages and listing_pages.
PAGE_QUARANTINE_SQL = r"""
with p as (
  select distinct url, fetched_at, status, html from race_pages
  union select distinct url, fetched_at, status, html from listing_pages
), k as (
  select url, fetched_at, status, html, regexp_extract(url, '^[^?#]*/([^/?#]*)', 1) as kind,
    '&' || regexp_extract(url, '\?([^#]*)', 1) as qs
  from p
), c as (
  select *,
    contains(qs, '&jcd=') and regexp_matches(regexp_extract(qs, '&jcd=([^&]*)', 1), '^[0-9]{2}$') as jcd_ok,
    contains(qs, '&hd=') and regexp_matches(regexp_extract(qs, '&hd=([^&]*)', 1), '^[0-9]{8}$') as hd_ok,
    contains(qs, '&rno=') and regexp_matches(regexp_extract(qs, '&rno=([^&]*)', 1), '^[0-9]+$') as rno_ok
  from k
), r as (
  select url, fetched_at, status,
    case when status is not null and status <> 200 then 'status'
         when html is null or regexp_matches(html, '^\s*$') then 'empty'
         when kind not in ('index', 'resultlist', 'racelist', 'raceresult') then 'kind'
         when not (case kind when 'index' then hd_ok when 'resultlist' then jcd_ok and hd_ok
                   else rno_ok and jcd_ok and hd_ok end) then 'key' end as reason
  from c
)
select url, fetched_at, status, reason from r where reason is not null
"""

# Reference SQL (DuckDB) for unposted_results over view race_pages: result pages whose
# latest usable version has no is-w495 table outside scripts and comments.
UNPOSTED_RESULTS_SQL = r"""
with u as (
  select url, fetched_at, html from race_pages
  where (status is null or status = 200) and html is not null
    and regexp_extract(url, '^[^?#]*/([^/?#]*)', 1) = 'raceresult'
), latest as (
  select url, max(fetched_at) as f from u group by url
), pages as (
  select distinct u.url, u.fetched_at, u.html,
    '&' || regexp_extract(u.url, '\?([^#]*)', 1) as qs
  from u join latest on u.url = latest.url and u.fetched_at = latest.f
)
select url,
  case when contains(qs, '&jcd=') then regexp_extract(qs, '&jcd=([^&]*)', 1) end as jcd,
  case when contains(qs, '&hd=') then regexp_extract(qs, '&hd=([^&]*)', 1) end as hd,
  case when contains(qs, '&rno=') and regexp_matches(regexp_extract(qs, '&rno=([^&]*)', 1), '^[0-9]+$')
       then try_cast(regexp_extract(qs, '&rno=([^&]*)', 1) as integer) end as rno,
  fetched_at
from pages
where not regexp_matches(
  regexp_replace(regexp_replace(html, '<script.*?</script>', '', 'gs'), '<!--.*?-->', '', 'gs'),
  '<table\s[^>]*class="(?:[^"]*\s)?is-w495(?:\s[^"]*)?"')
"""
