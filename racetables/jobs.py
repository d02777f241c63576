"""Runnable jobs: each takes a session and the folder holding the stored tables.

The folder holds ``race_pages``, ``listing_pages``, ``stored_manifest``,
``race_ledger`` and ``run_history`` as Parquet.  Jobs that need a point in time use
the day after the latest stored fetch (:func:`collection_as_of`), so results do not
depend on the clock; jobs that write use a fresh folder under the session's
``spark.checkpoint.dir``.  Parameterised library functions live in
``racetables.operators``, ``racetables.sources``, ``racetables.plans`` and
``racetables.streaming``; these wrappers choose the parameters a scheduled run uses.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from racetables import session
from racetables.operators import analytics as AN
from racetables.operators import assemble as A
from racetables.operators import coverage as C
from racetables.operators import discovery as D
from racetables.operators import extract as X
from racetables.operators import fields as FD
from racetables.operators import forecast as FC
from racetables.operators import html as H
from racetables.operators import outages as OU
from racetables.operators import pages as P
from racetables.operators import quality as Q
from racetables.operators import racers as RC
from racetables.operators import runs as R
from racetables.operators import sketches as SK
from racetables.plans import load as L
from racetables.sources import storage as S
from racetables.sources import tables as TB

BASE_URL = "https://www.wakeline-results.example/owpc/pc/race/"
FIRST_MONTH = "2023-01"


def collection_as_of(spark: SparkSession, data_dir: str) -> _dt.date:
    """The day after the latest stored fetch."""
    latest = TB.page_rows(spark, data_dir, "race_pages", "listing_pages").agg(F.max("fetched_at")).collect()[0][0]
    return (latest.date() if latest else _dt.date(1970, 1, 1)) + _dt.timedelta(days=1)


def _manifest(spark, data_dir) -> DataFrame:
    return D.race_discovery(TB.listing_pages(spark, data_dir), TB.stored_manifest(spark, data_dir))


def _ledger(spark, data_dir) -> DataFrame:
    return TB.race_ledger(spark, data_dir)


def _manifest_months(spark, data_dir) -> list[str]:
    m = _manifest(spark, data_dir).select(F.concat(F.substring("hd", 1, 4), F.lit("-"), F.substring("hd", 5, 2)))
    return sorted(r[0] for r in m.distinct().collect())


# --- pages and HTML ---------------------------------------------------------

def page_scan(spark, data_dir):
    return P.page_scan(TB.placed_pages(spark, data_dir))


def html_links(spark, data_dir):
    return H.html_links(TB.all_pages(spark, data_dir))


def html_table_rows(spark, data_dir):
    return H.html_table_rows(TB.all_pages(spark, data_dir))


def html_class_text(spark, data_dir):
    return H.html_class_text(TB.all_pages(spark, data_dir), "div", "table1")


def page_quarantine(spark, data_dir):
    out = session.fresh_dir(spark, "quarantine")
    return Q.write_quarantine(Q.page_quarantine(TB.all_pages(spark, data_dir)), out)


def fetch_status_report(spark, data_dir):
    return Q.fetch_status_report(TB.all_pages(spark, data_dir))


def page_revisions(spark, data_dir):
    return Q.page_revisions(TB.all_pages(spark, data_dir))


def unposted_results(spark, data_dir):
    return Q.unposted_results(TB.race_pages(spark, data_dir))


def layout_drift_report(spark, data_dir):
    return Q.layout_drift_report(TB.race_pages(spark, data_dir), TB.listing_pages(spark, data_dir))


def page_parse_failures(spark, data_dir):
    return Q.page_parse_failures(TB.all_pages(spark, data_dir).unionByName(TB.damaged_pages(spark, data_dir)))


def page_index(spark, data_dir):
    path = session.fresh_dir(spark, "page-index")
    P.page_index(TB.all_pages(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


# --- race tables and their parts --------------------------------------------

def race_table(spark, data_dir):
    return A.race_table(TB.race_pages(spark, data_dir))


def typed_race_table(spark, data_dir):
    return A.typed_race_table(TB.race_pages(spark, data_dir))


def lane_spine(spark, data_dir):
    return A.lane_spine(TB.page_rows(spark, data_dir, "race_pages"))


def venue_lookup(spark, data_dir):
    return A.venue_lookup(TB.page_rows(spark, data_dir, "race_pages"))


def page_pairing(spark, data_dir):
    return A.page_pairing(TB.page_rows(spark, data_dir, "race_pages"))


def lane_assembly(spark, data_dir):
    return A.lane_assembly(TB.race_pages(spark, data_dir))


def race_attributes(spark, data_dir):
    return A.race_attributes(TB.race_pages(spark, data_dir))


def payout_pivot(spark, data_dir):
    return A.payout_pivot(TB.race_pages(spark, data_dir), 0)


def payout_lists(spark, data_dir):
    return A.payout_lists(TB.race_pages(spark, data_dir))


def entries(spark, data_dir):
    return FD.entries(TB.race_pages(spark, data_dir))


def finishes(spark, data_dir):
    return FD.finishes(TB.race_pages(spark, data_dir))


def starts(spark, data_dir):
    return FD.starts(TB.race_pages(spark, data_dir))


def payouts(spark, data_dir):
    return FD.payouts(TB.race_pages(spark, data_dir))


def weather(spark, data_dir):
    return FD.weather(TB.race_pages(spark, data_dir))


def winning_technique(spark, data_dir):
    return FD.winning_technique(TB.race_pages(spark, data_dir))


def bet_type_fill(spark, data_dir):
    return FD.bet_type_fill(TB.race_pages(spark, data_dir))


def last_row_wins(spark, data_dir):
    return FD.last_row_wins(TB.race_pages(spark, data_dir))


def field_cleaning(spark, data_dir):
    return FD.field_cleaning(TB.race_pages(spark, data_dir))


# --- discovery ----------------------------------------------------------------

def meetings(spark, data_dir):
    return D.meetings(TB.listing_pages(spark, data_dir))


def race_numbers(spark, data_dir):
    return D.race_numbers(TB.listing_pages(spark, data_dir))


def race_manifest(spark, data_dir):
    return D.race_manifest(TB.listing_pages(spark, data_dir))


def race_discovery(spark, data_dir):
    found = _manifest(spark, data_dir)
    out = session.fresh_dir(spark, "manifest")
    found.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def manifest_drift(spark, data_dir):
    return D.manifest_drift(TB.listing_pages(spark, data_dir), TB.stored_manifest(spark, data_dir))


def page_requests(spark, data_dir):
    months = _manifest_months(spark, data_dir)
    return D.page_requests(spark, TB.listing_pages(spark, data_dir), TB.stored_manifest(spark, data_dir),
                           months, BASE_URL)


def missing_pages(spark, data_dir):
    months = _manifest_months(spark, data_dir)
    req = D.page_requests(spark, TB.listing_pages(spark, data_dir), TB.stored_manifest(spark, data_dir),
                          months, BASE_URL)
    return C.missing_pages(req, TB.page_rows(spark, data_dir, "race_pages", "listing_pages"))


def month_spine(spark, data_dir):
    """Months a backfill covers: 2023-01 through the month of the collection date."""
    as_of = collection_as_of(spark, data_dir)
    return D.month_spine(spark, FIRST_MONTH, f"{as_of.year:04d}-{as_of.month:02d}")


def day_spine(spark, data_dir):
    """Every calendar day of every month that has a manifest race."""
    return D.day_spine(D.months_spine(spark, _manifest_months(spark, data_dir)))


# --- load state ---------------------------------------------------------------

def pending_races(spark, data_dir):
    return C.pending_races(_manifest(spark, data_dir), _ledger(spark, data_dir))


def month_status(spark, data_dir):
    return C.month_status(spark, _manifest(spark, data_dir), _ledger(spark, data_dir),
                          collection_as_of(spark, data_dir), FIRST_MONTH)


def load_progress(spark, data_dir):
    return C.load_progress(_manifest(spark, data_dir), _ledger(spark, data_dir))


def backlog_summary(spark, data_dir):
    return C.backlog_summary(spark, _manifest(spark, data_dir), _ledger(spark, data_dir),
                             collection_as_of(spark, data_dir), FIRST_MONTH, 288)


def pending_quota(spark, data_dir):
    return C.pending_quota(_manifest(spark, data_dir), _ledger(spark, data_dir), half=False)


def next_month(spark, data_dir):
    return C.next_month(spark, _manifest(spark, data_dir), _ledger(spark, data_dir),
                        collection_as_of(spark, data_dir), FIRST_MONTH)


def races_missing_pages(spark, data_dir):
    return C.races_missing_pages(_manifest(spark, data_dir), TB.page_rows(spark, data_dir, "race_pages"))


def coverage_report(spark, data_dir):
    return C.coverage_report(_manifest(spark, data_dir), _ledger(spark, data_dir),
                             TB.page_rows(spark, data_dir, "race_pages"),
                             Q.unposted_results(TB.race_pages(spark, data_dir)), collection_as_of(spark, data_dir))


def ledger_read(spark, data_dir):
    return S.ledger_state(_ledger(spark, data_dir))


# --- reports ------------------------------------------------------------------

def month_summary(spark, data_dir):
    return AN.month_summary_from_pages(TB.page_rows(spark, data_dir, "race_pages"))


def venue_month_summary(spark, data_dir):
    return AN.venue_month_summary(race_table(spark, data_dir))


def racer_summary(spark, data_dir):
    return AN.racer_summary(race_table(spark, data_dir))


def lane_win_share(spark, data_dir):
    return AN.lane_win_share(finishes(spark, data_dir))


def payout_quantiles(spark, data_dir):
    return AN.payout_quantiles(payouts(spark, data_dir))


def payout_returns(spark, data_dir):
    return AN.payout_returns(payouts(spark, data_dir))


def racer_form(spark, data_dir):
    return AN.racer_form(FD.start_records(TB.race_pages(spark, data_dir)))


def race_preview(spark, data_dir):
    return AN.race_preview(typed_race_table(spark, data_dir))


def racer_count_approx(spark, data_dir):
    return AN.racer_count_approx(entries(spark, data_dir))


def payout_sketches(spark, data_dir):
    """Payout quantiles of every year, from stored monthly summaries."""
    path = session.fresh_dir(spark, "payout-sketches")
    SK.write_payout_sketches(payouts(spark, data_dir), path)
    found = SK.span_quantiles(SK.read_sketches(spark, path, "bet_type"), F.substring("month", 1, 4))
    return found.withColumnRenamed("span", "year")


def racer_overlap(spark, data_dir):
    """How many racers two venues share in every year, from stored monthly summaries."""
    path = session.fresh_dir(spark, "racer-sketches")
    SK.write_racer_sketches(TB.past_starts(spark, data_dir), path)
    found = SK.span_overlap(SK.read_sketches(spark, path, "jcd"), F.substring("month", 1, 4))
    return found.withColumnRenamed("span", "year")


def racer_strength(spark, data_dir):
    return RC.racer_strength(TB.past_starts(spark, data_dir))


def _forecast_run(spark, data_dir):
    """Folder with the model learned from past races, the forecasts of all later ones, and their quality."""
    folder = session.fresh_dir(spark, "win-forecast")
    starts = TB.past_starts(spark, data_dir)
    last_day = FC.last_learned_day(starts)
    FC.learn(starts.where(F.col("hd") <= F.lit(last_day))).write.parquet(f"{folder}/model")
    model = spark.read.schema(FC.MODEL).parquet(f"{folder}/model")
    later = starts.where(F.col("hd") > F.lit(last_day))
    FC.win_forecast(model, later).write.parquet(f"{folder}/forecasts")
    FC.forecast_quality(model, spark.read.parquet(f"{folder}/forecasts"), later).write.parquet(f"{folder}/quality")
    return folder


def win_forecast(spark, data_dir):
    """Every later entrant's chance to win; the model and the forecasts' quality are written beside it."""
    return spark.read.parquet(f"{_forecast_run(spark, data_dir)}/forecasts")


def forecast_quality(spark, data_dir):
    """How good these forecasts are, beside those by lane shares alone."""
    return spark.read.parquet(f"{_forecast_run(spark, data_dir)}/quality")


def grade_history(spark, data_dir):
    """Periods of grade and branch; every start is written with those valid on its day."""
    path = session.fresh_dir(spark, "graded-starts")
    RC.graded_starts(TB.past_starts(spark, data_dir)).write.parquet(path)
    return RC.grade_history(spark.read.parquet(path))


def timing_shifts(spark, data_dir):
    return RC.timing_shifts(TB.past_starts(spark, data_dir))


def collection_outages(spark, data_dir):
    return OU.outages(TB.fetch_attempts(spark, data_dir))


def start_timing_summary(spark, data_dir):
    races = A.race_extracts(TB.race_pages(spark, data_dir), FD.RESULT).where(F.col("result").isNotNull())
    lanes = races.select(F.explode(X.lanes_last_wins(F.col("result.starts"))).alias("s"))
    return AN.start_timing_summary(lanes.select("s.course", "s.st_raw"))


def dead_heat_races(spark, data_dir):
    return AN.dead_heat_races(payouts(spark, data_dir))


def payout_consistency_check(spark, data_dir):
    return AN.payout_consistency_check(race_table(spark, data_dir))


def race_invariant_check(spark, data_dir):
    store = L.Store(session.fresh_dir(spark, "store"))
    S.write_partitions(S.with_year_month(race_table(spark, data_dir)), store.races)
    return AN.assert_invariants(L.stored_rows(spark, store))


def run_log(spark, data_dir):
    records = R.run_log(TB.run_history(spark, data_dir), month_summary(spark, data_dir))
    return R.append_run_log(records, session.fresh_dir(spark, "run_log"))


def run_outcomes(spark, data_dir):
    return R.run_outcomes(R.run_log(TB.run_history(spark, data_dir), month_summary(spark, data_dir)))


# --- stores and exports -----------------------------------------------------------

def csv_month_sink(spark, data_dir):
    return S.csv_month_sink(race_table(spark, data_dir), session.fresh_dir(spark, "csv"))


def csv_scan(spark, data_dir):
    folder = session.fresh_dir(spark, "csv")
    S.csv_month_sink(race_table(spark, data_dir), folder)
    return S.csv_scan(spark, folder)


def _complete_months(spark, data_dir) -> list[str]:
    st = month_status(spark, data_dir).where(F.col("state") == "complete")
    return [r[0].strftime("%Y-%m") for r in st.select("month_start").collect()]


def _busiest_year(spark, data_dir) -> int:
    races = P.race_page_keys(TB.page_rows(spark, data_dir, "race_pages")).select("jcd", "hd", "rno").distinct()
    row = races.groupBy(F.substring("hd", 1, 4).alias("y")).count().orderBy(F.desc("count"), "y").first()
    return int(row["y"]) if row else 2024


def csv_year_sink(spark, data_dir):
    year = _busiest_year(spark, data_dir)
    return S.csv_year_sink(race_table(spark, data_dir), session.fresh_dir(spark, "csv"), year,
                           list(range(1, 13)), _complete_months(spark, data_dir))


def year_union(spark, data_dir):
    store = L.Store(session.fresh_dir(spark, "store"))
    S.write_partitions(S.with_year_month(race_table(spark, data_dir)), store.races)
    year = _busiest_year(spark, data_dir)
    return S.year_union(spark, store.races, year, list(range(1, 13)))


def ledger_write(spark, data_dir):
    store = L.Store(session.fresh_dir(spark, "store"))
    as_of = collection_as_of(spark, data_dir)
    return L.ledger_write(spark, store, TB.race_pages(spark, data_dir), TB.listing_pages(spark, data_dir),
                          TB.stored_manifest(spark, data_dir), _manifest_months(spark, data_dir),
                          S.as_timestamp(as_of))


def full_rebuild(spark, data_dir):
    store = L.Store(session.fresh_dir(spark, "store"))
    return L.full_rebuild(spark, store, TB.race_pages(spark, data_dir))


def incremental_load(spark, data_dir):
    store = L.Store(session.fresh_dir(spark, "store"))
    return L.incremental_load(
        spark, store, TB.race_pages(spark, data_dir), TB.listing_pages(spark, data_dir),
        TB.stored_manifest(spark, data_dir), _ledger(spark, data_dir),
        None, collection_as_of(spark, data_dir), resume=True,
    )


def late_page_upsert(spark, data_dir):
    store = L.Store(session.fresh_dir(spark, "store"))
    return L.late_page_upsert(spark, store, TB.race_pages(spark, data_dir), _ledger(spark, data_dir))


def load_corrections(spark, data_dir):
    return L.load_corrections(TB.race_pages(spark, data_dir), _ledger(spark, data_dir))


def backfill_step(spark, data_dir):
    store = L.Store(session.fresh_dir(spark, "store"))
    return L.backfill_step(
        spark, store, TB.race_pages(spark, data_dir), TB.listing_pages(spark, data_dir),
        TB.stored_manifest(spark, data_dir), _ledger(spark, data_dir), TB.run_history(spark, data_dir),
        collection_as_of(spark, data_dir), FIRST_MONTH,
    )


def half_month_load(spark, data_dir):
    store = L.Store(session.fresh_dir(spark, "store"))
    return L.half_month_load(
        spark, store, TB.race_pages(spark, data_dir), TB.listing_pages(spark, data_dir),
        TB.stored_manifest(spark, data_dir), _ledger(spark, data_dir),
        None, S.as_timestamp(collection_as_of(spark, data_dir)),
    )


def collect_months(spark, data_dir):
    store = L.Store(session.fresh_dir(spark, "store"))
    year = _busiest_year(spark, data_dir)
    return L.collect_months(
        spark, store, TB.race_pages(spark, data_dir), TB.listing_pages(spark, data_dir),
        TB.stored_manifest(spark, data_dir), _ledger(spark, data_dir), year, list(range(1, 13)),
        collection_as_of(spark, data_dir), resume=True,
    )
