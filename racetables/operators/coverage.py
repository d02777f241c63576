"""Load state and coverage: what is done, what is pending, and which month is next.

The manifest is :func:`racetables.operators.discovery.race_discovery`'s output; a race
is done when the ledger holds a row with its exact key and ``done`` true.  Done is
always decided by key (an anti or left join), never by counting ledger rows.  Months
are ``yyyy-MM`` of the race date; ``as_of`` is passed in, never read from the clock.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from racetables.functions import text as T
from racetables.operators import discovery as D

KEY = ["jcd", "hd", "rno"]


def done_keys(ledger: DataFrame) -> DataFrame:
    return ledger.where(F.col("done")).select(*KEY).distinct()


def pending_races(manifest: DataFrame, ledger: DataFrame) -> DataFrame:
    """Manifest races without a done ledger row."""
    return manifest.select(*KEY).join(done_keys(ledger), KEY, "left_anti")


def manifest_state(manifest: DataFrame, ledger: DataFrame) -> DataFrame:
    """Manifest races with ``is_done`` and ``in_ledger`` (any ledger row, done or not)."""
    flags = ledger.groupBy(*KEY).agg(
        F.max(F.col("done").cast("int")).alias("_done"), F.lit(1).alias("_seen")
    )
    return (
        manifest.select(*KEY).distinct()
        .join(flags, KEY, "left")
        .select(
            *KEY,
            T.month_of_hd(F.col("hd")).alias("month"),
            F.coalesce(F.col("_done") == 1, F.lit(False)).alias("is_done"),
            F.col("_seen").isNotNull().alias("in_ledger"),
        )
    )


def load_progress(manifest: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per month with manifest races: total, done, remaining and is_complete."""
    st = manifest_state(manifest, ledger)
    agg = st.groupBy("month").agg(
        F.count("*").alias("total"), F.count_if("is_done").alias("done")
    )
    return agg.select(
        "month", "total", "done",
        (F.col("total") - F.col("done")).alias("remaining"),
        (F.col("total") == F.col("done")).alias("is_complete"),
    )


def _month_range(spark: SparkSession, start: str, as_of: _dt.date) -> DataFrame:
    return D.month_spine(spark, start, f"{as_of.year:04d}-{as_of.month:02d}")


def _ended_before(month_start: Column, as_of: _dt.date) -> Column:
    return F.last_day(month_start) < F.lit(as_of)


def month_status(spark: SparkSession, manifest: DataFrame, ledger: DataFrame,
                 as_of: _dt.date, start: str = "2023-01") -> DataFrame:
    """Each month of the range: 'complete', 'missing' or 'partial', and whether it
    resumes (partial months only)."""
    st = manifest_state(manifest, ledger)
    per_month = st.groupBy("month").agg(
        F.count_if(~F.col("is_done")).alias("pending"),
        F.count_if("in_ledger").alias("seen"),
    )
    months = _month_range(spark, start, as_of).withColumn(
        "month", F.date_format("month_start", "yyyy-MM")
    )
    joined = months.join(per_month, "month", "left")
    ended = _ended_before(F.col("month_start"), as_of)
    state = (
        F.when(ended & (F.coalesce(F.col("pending"), F.lit(0)) == 0), "complete")
        .when(F.coalesce(F.col("seen"), F.lit(0)) == 0, "missing")
        .otherwise("partial")
    )
    return joined.select("month_start", state.alias("state")).select(
        "month_start", "state", (F.col("state") == "partial").alias("resume")
    )


def backlog_summary(spark: SparkSession, manifest: DataFrame, ledger: DataFrame,
                    as_of: _dt.date, start: str = "2023-01",
                    races_per_month: int = 288) -> DataFrame:
    """Months in range, open months, all-done flag, estimated and exact race totals."""
    status = month_status(spark, manifest, ledger, as_of, start).select(
        F.date_format("month_start", "yyyy-MM").alias("month"), "state"
    )
    per_month = manifest.select(*KEY).distinct().groupBy(T.month_of_hd(F.col("hd")).alias("month")).agg(
        F.count("*").alias("races")
    )
    totals = status.join(per_month, "month", "left").agg(
        F.count("*").alias("total_months"),
        F.count_if(F.col("state") != "complete").alias("remaining_months"),
        F.coalesce(F.sum("races"), F.lit(0)).cast("long").alias("manifest_races"),
    )
    return totals.select(
        "total_months", "remaining_months",
        (F.col("remaining_months") == 0).alias("all_done"),
        (F.col("total_months") * F.lit(races_per_month)).cast("long").alias("est_races"),
        "manifest_races",
    )


def pending_quota(manifest: DataFrame, ledger: DataFrame, half: bool = False) -> DataFrame:
    """Pending races a run takes per month: all of them, or in half mode up to the
    halfway point of the month's manifest."""
    st = manifest_state(manifest, ledger)
    pending = st.where(~F.col("is_done")).select(*KEY, "month")
    if not half:
        return pending
    counts = st.groupBy("month").agg(
        F.count("*").alias("total"), F.count_if("is_done").alias("done")
    )
    quota = F.greatest(F.floor(F.col("total") / 2), F.lit(1)) - F.col("done")
    from pyspark.sql.window import Window

    order = Window.partitionBy("month").orderBy("hd", "jcd", "rno")
    ranked = pending.join(counts, "month").withColumn("_n", F.row_number().over(order))
    return ranked.where((quota <= 0) | (F.col("_n") <= quota)).select(*KEY, "month")


def next_month(spark: SparkSession, manifest: DataFrame, ledger: DataFrame, as_of: _dt.date,
               start: str = "2023-01", forced_year: int | None = None,
               forced_month: int | None = None) -> DataFrame:
    """The month the next run loads: the forced month, else the earliest not complete."""
    if forced_year is not None and forced_month is not None:
        return spark.createDataFrame([(_dt.date(forced_year, forced_month, 1),)], "month_start date")
    status = month_status(spark, manifest, ledger, as_of, start)
    return status.where(F.col("state") != "complete").agg(
        F.min("month_start").alias("month_start")
    ).where(F.col("month_start").isNotNull())


def race_page_presence(race_pages: DataFrame) -> DataFrame:
    """Per race key: whether a usable card and a usable result page are stored."""
    from racetables.operators import pages as P

    keyed = P.race_page_keys(race_pages)
    return keyed.groupBy(*KEY).agg(
        F.max(F.col("kind") == "racelist").alias("has_card"),
        F.max(F.col("kind") == "raceresult").alias("has_result"),
    )


def races_missing_pages(manifest: DataFrame, race_pages: DataFrame) -> DataFrame:
    """Manifest races lacking a usable card page, result page, or both."""
    pres = race_page_presence(race_pages)
    joined = manifest.select(*KEY).distinct().join(pres, KEY, "left").select(
        *KEY,
        F.coalesce("has_card", F.lit(False)).alias("has_card"),
        F.coalesce("has_result", F.lit(False)).alias("has_result"),
    )
    return joined.where(~F.col("has_card") | ~F.col("has_result"))


def coverage_report(manifest: DataFrame, ledger: DataFrame, race_pages: DataFrame,
                    unposted: DataFrame, as_of: _dt.date) -> DataFrame:
    """Per month with manifest races: totals, done and pending, page coverage, results
    not yet posted, and the month's state."""
    st = manifest_state(manifest, ledger)
    pres = race_page_presence(race_pages)
    unp = unposted.select(*KEY, F.lit(True).alias("_unposted")).distinct()
    rows = st.join(pres, KEY, "left").join(unp, KEY, "left").select(
        "month", "is_done", "in_ledger",
        F.coalesce("has_card", F.lit(False)).alias("c"),
        F.coalesce("has_result", F.lit(False)).alias("r"),
        F.coalesce("_unposted", F.lit(False)).alias("u"),
    )
    agg = rows.groupBy("month").agg(
        F.count("*").alias("total_races"),
        F.count_if("is_done").alias("done_races"),
        F.count_if(F.col("c") & F.col("r")).alias("with_both"),
        F.count_if(F.col("c") & ~F.col("r")).alias("card_only"),
        F.count_if(~F.col("c") & F.col("r")).alias("result_only"),
        F.count_if(~F.col("c") & ~F.col("r")).alias("no_pages"),
        F.count_if("u").alias("unposted"),
        F.count_if("in_ledger").alias("_seen"),
    )
    month_start = F.to_date(F.concat(F.col("month"), F.lit("-01")))
    pending = F.col("total_races") - F.col("done_races")
    state = (
        F.when((pending == 0) & _ended_before(month_start, as_of), "complete")
        .when(F.col("_seen") == 0, "missing")
        .otherwise("partial")
    )
    return agg.select(
        "month", "total_races", "done_races", pending.alias("pending_races"),
        "with_both", "card_only", "result_only", "no_pages", "unposted", state.alias("state"),
    )


def missing_pages(requests: DataFrame, all_pages: DataFrame) -> DataFrame:
    """Requested pages with no usable stored version: attempts and last fetch time."""
    from racetables.operators import pages as P

    # Rows equal in url and fetched_at are copies, so attempts count distinct fetch times
    # and no HTML is shuffled.
    stats = all_pages.groupBy("url").agg(
        F.count_distinct("fetched_at").alias("attempts"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.max(P.is_usable(all_pages)).alias("_usable"),
    )
    joined = requests.join(stats, "url", "left")
    return joined.where(~F.coalesce(F.col("_usable"), F.lit(False))).select(
        "kind", "url",
        F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"),
        "last_fetched_at",
    )


# Reference SQL (DuckDB) for the load state over views listing_pages, stored_manifest
# and race_ledger (and race_pages for page presence).
PENDING_RACES_SQL = "with " + D._DISCOVERY_CTES + r"""
select jcd, hd, rno from manifest
where (jcd, hd, rno) not in (select (jcd, hd, rno) from race_ledger where done)
"""

LOAD_PROGRESS_SQL = "with " + D._DISCOVERY_CTES + r""", st as (
  select substr(hd, 1, 4) || '-' || substr(hd, 5, 2) as month,
    (jcd, hd, rno) in (select (jcd, hd, rno) from race_ledger where done) as is_done
  from manifest
)
select month, count(*) as total, count(*) filter (where is_done) as done,
  count(*) filter (where not is_done) as remaining, count(*) filter (where not is_done) = 0 as is_complete
from st group by month
"""

RACES_MISSING_PAGES_SQL = "with " + D._DISCOVERY_CTES + r""", rp as (
  select regexp_extract(url, '^[^?#]*/([^/?#]*)', 1) as kind, '&' || regexp_extract(url, '\?([^#]*)', 1) as qs
  from race_pages where (status is null or status = 200) and html is not null
), pres as (
  select regexp_extract(qs, '&jcd=([^&]*)', 1) as jcd, regexp_extract(qs, '&hd=([^&]*)', 1) as hd,
    try_cast(regexp_extract(qs, '&rno=([^&]*)', 1) as integer) as rno,
    bool_or(kind = 'racelist') as has_card, bool_or(kind = 'raceresult') as has_result
  from rp where kind in ('racelist', 'raceresult') and contains(qs, '&jcd=') and contains(qs, '&hd=')
    and regexp_matches(regexp_extract(qs, '&rno=([^&]*)', 1), '^[0-9]+$')
  group by 1, 2, 3
)
select m.jcd, m.hd, m.rno, coalesce(p.has_card, false) as has_card, coalesce(p.has_result, false) as has_result
from manifest m left join pres p using (jcd, hd, rno)
where not coalesce(p.has_card, false) or not coalesce(p.has_result, false)
"""


# Month states as of the day after the latest stored fetch, from 2023-01.
_MONTH_STATE_CTES = r""", as_of as (
  select max(f)::date + 1 as d from (
    select max(fetched_at::timestamp) as f from race_pages
    union all select max(fetched_at::timestamp) from listing_pages)
), months as (
  select m::date as month_start, strftime(m, '%Y-%m') as month
  from as_of, generate_series(date '2023-01-01', date_trunc('month', as_of.d), interval 1 month) t(m)
), st as (
  select substr(hd, 1, 4) || '-' || substr(hd, 5, 2) as month,
    (jcd, hd, rno) in (select (jcd, hd, rno) from race_ledger where done) as is_done,
    (jcd, hd, rno) in (select (jcd, hd, rno) from race_ledger) as in_ledger
  from manifest
), per_month as (
  select month, count(*) filter (where not is_done) as pending, count(*) filter (where in_ledger) as seen
  from st group by month
), status as (
  select months.month_start, months.month,
    case when last_day(months.month_start) < (select d from as_of) and coalesce(pending, 0) = 0 then 'complete'
         when coalesce(seen, 0) = 0 then 'missing' else 'partial' end as state
  from months left join per_month using (month)
)"""

MONTH_STATUS_SQL = "with " + D._DISCOVERY_CTES + _MONTH_STATE_CTES + r"""
select month_start, state, state = 'partial' as resume from status
"""

NEXT_MONTH_SQL = "with " + D._DISCOVERY_CTES + _MONTH_STATE_CTES + r"""
select min(month_start) as month_start from status where state <> 'complete' having count(*) > 0
"""

BACKLOG_SUMMARY_SQL = "with " + D._DISCOVERY_CTES + _MONTH_STATE_CTES + r"""
select count(*) as total_months, count(*) filter (where state <> 'complete') as remaining_months,
  count(*) filter (where state <> 'complete') = 0 as all_done, 288 * count(*) as est_races,
  (select count(*) from manifest where substr(hd, 1, 4) || '-' || substr(hd, 5, 2) in (select month from months))
    as manifest_races
from status
"""

PENDING_QUOTA_SQL = "with " + D._DISCOVERY_CTES + r"""
select jcd, hd, rno, substr(hd, 1, 4) || '-' || substr(hd, 5, 2) as month from manifest
where (jcd, hd, rno) not in (select (jcd, hd, rno) from race_ledger where done)
"""


# Reference SQL (DuckDB) for the crawl worklist of every month of the manifest:
# page_requests and missing_pages as the registered jobs run them.
_REQUEST_CTES = r""", req_months as (
  select distinct substr(hd, 1, 4) || '-' || substr(hd, 5, 2) as month from manifest
), days as (
  select strftime(d, '%Y%m%d') as hd
  from req_months, generate_series(strptime(month || '-01', '%Y-%m-%d'),
       last_day(strptime(month || '-01', '%Y-%m-%d')), interval 1 day) t(d)
), requests as (
  select 'index' as kind, 'https://www.wakeline-results.example/owpc/pc/race/index?hd=' || hd as url from days
  union select 'resultlist', 'https://www.wakeline-results.example/owpc/pc/race/resultlist?jcd=' || jcd || '&hd=' || hd
    from meetings where substr(hd, 1, 4) || '-' || substr(hd, 5, 2) in (select month from req_months)
  union select 'racelist', 'https://www.wakeline-results.example/owpc/pc/race/racelist?rno=' || rno || '&jcd=' || jcd || '&hd=' || hd
    from manifest
  union select 'raceresult', 'https://www.wakeline-results.example/owpc/pc/race/raceresult?rno=' || rno || '&jcd=' || jcd || '&hd=' || hd
    from manifest
)"""

PAGE_REQUESTS_SQL = "with " + D._DISCOVERY_CTES + _REQUEST_CTES + " select kind, url from requests"

MISSING_PAGES_SQL = "with " + D._DISCOVERY_CTES + _REQUEST_CTES + r""", stored as (
  select url, fetched_at, status, html from race_pages union all select url, fetched_at, status, html from listing_pages
), stats as (
  select url, count(distinct fetched_at) as attempts, max(fetched_at) as last_fetched_at,
    bool_or((status is null or status = 200) and html is not null) as usable
  from stored group by url
)
select r.kind, r.url, coalesce(s.attempts, 0) as attempts, s.last_fetched_at
from requests r left join stats s using (url)
where not coalesce(s.usable, false)
"""

COVERAGE_REPORT_SQL = "with " + D._DISCOVERY_CTES + _MONTH_STATE_CTES + r""", rp as (
  select url, fetched_at, html, regexp_extract(url, '^[^?#]*/([^/?#]*)', 1) as kind,
    '&' || regexp_extract(url, '\?([^#]*)', 1) as qs
  from race_pages where (status is null or status = 200) and html is not null
), keyed as (
  select url, fetched_at, html, kind, regexp_extract(qs, '&jcd=([^&]*)', 1) as jcd,
    regexp_extract(qs, '&hd=([^&]*)', 1) as hd, try_cast(regexp_extract(qs, '&rno=([^&]*)', 1) as integer) as rno
  from rp where kind in ('racelist', 'raceresult') and contains(qs, '&jcd=') and contains(qs, '&hd=')
    and regexp_matches(regexp_extract(qs, '&rno=([^&]*)', 1), '^[0-9]+$')
), pres as (
  select jcd, hd, rno, bool_or(kind = 'racelist') as c, bool_or(kind = 'raceresult') as r from keyed group by all
), latest_result as (
  select k.jcd, k.hd, k.rno, k.url, k.html from keyed k
  join (select url, max(fetched_at) as f from keyed where kind = 'raceresult' group by url) l
    on k.url = l.url and k.fetched_at = l.f
), unposted as (
  select distinct jcd, hd, rno from latest_result
  where not regexp_matches(
    regexp_replace(regexp_replace(html, '<script.*?</script>', '', 'gs'), '<!--.*?-->', '', 'gs'),
    '<table\s[^>]*class="(?:[^"]*\s)?is-w495(?:\s[^"]*)?"')
), rows as (
  select substr(m.hd, 1, 4) || '-' || substr(m.hd, 5, 2) as month,
    (m.jcd, m.hd, m.rno) in (select (jcd, hd, rno) from race_ledger where done) as is_done,
    (m.jcd, m.hd, m.rno) in (select (jcd, hd, rno) from race_ledger) as in_ledger,
    coalesce(p.c, false) as c, coalesce(p.r, false) as r,
    (m.jcd, m.hd, m.rno) in (select (jcd, hd, rno) from unposted) as u
  from manifest m left join pres p using (jcd, hd, rno)
), agg as (
  select month, count(*) as total_races, count(*) filter (where is_done) as done_races,
    count(*) filter (where c and r) as with_both, count(*) filter (where c and not r) as card_only,
    count(*) filter (where r and not c) as result_only, count(*) filter (where not c and not r) as no_pages,
    count(*) filter (where u) as unposted, count(*) filter (where in_ledger) as seen
  from rows group by month
)
select month, total_races, done_races, total_races - done_races as pending_races, with_both, card_only,
  result_only, no_pages, unposted,
  case when total_races = done_races and last_day(strptime(month || '-01', '%Y-%m-%d'))::date < (select d from as_of)
       then 'complete' when seen = 0 then 'missing' else 'partial' end as state
from agg
"""
