"""Stores, exports, restartable loads and streams."""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from racetables import schema
from racetables.operators import assemble as A
from racetables.operators import coverage as C
from racetables.operators import pages as P
from racetables.plans import load as L
from racetables.sources import storage as S
from racetables.sources import tables as TB
from racetables.streaming import stream as ST


@pytest.fixture(scope="module")
def sf(sf_small):
    return sf_small


def test_csv_round_trip_keeps_everything(spark, sf, workdir):
    rt = A.race_table(TB.race_pages(spark, sf))
    # made-up awkward values: quotes, commas, a line break, leading zeros, fractions
    odd = spark.createDataFrame(
        [tuple(["x\"q,1\n2", "2024-01-05", "01"] + ["", ] + [3] + ["1", "0042", ".15"] + [""] * 29)],
        schema.RACE_TABLE,
    )
    data = rt.unionByName(odd)
    months = S.csv_month_sink(data, workdir).collect()
    assert sum(r["row_count"] for r in months) == data.count()
    back = S.csv_scan(spark, workdir)
    assert sorted(back.collect()) == sorted(data.collect())
    first = sorted(glob.glob(os.path.join(workdir, "month=*", "*.csv")))[0]
    with open(first, "rb") as f:
        assert f.read(10) == "﻿race_id".encode("utf-8")[:10]
    assert back.columns[0] == "race_id"


def test_month_sink_replaces_only_written_months_and_writes_empty_ones(spark, sf, workdir):
    rt = A.race_table(TB.race_pages(spark, sf))
    S.csv_month_sink(rt, workdir)
    before = S.csv_scan(spark, workdir).count()
    months = [r[0] for r in rt.select(F.substring("date", 1, 7)).distinct().collect()]
    out = S.csv_month_sink(rt.where(F.substring("date", 1, 7) == months[0]), workdir, [months[0], "1989-01"]).collect()
    assert {r["month"] for r in out} == {months[0], "1989-01"}
    assert [r["row_count"] for r in out if r["month"] == "1989-01"] == [0]
    assert S.csv_scan(spark, workdir).count() == before


def test_incremental_load_replay_changes_nothing(spark, sf, workdir):
    rp, lp = TB.race_pages(spark, sf), TB.listing_pages(spark, sf)
    man, led = TB.stored_manifest(spark, sf), TB.race_ledger(spark, sf)
    months = [r[0] for r in C.manifest_state(man, led).select("month").distinct().collect()]
    store = L.Store(workdir)
    as_of = dt.date(2027, 1, 9)
    first = sorted(L.incremental_load(spark, store, rp, lp, man, led, months, as_of).collect())
    rows1 = sorted(L.stored_rows(spark, store).collect())
    second = sorted(L.incremental_load(spark, store, rp, lp, man, led, months, as_of).collect())
    rows2 = sorted(L.stored_rows(spark, store).collect())
    assert first == second and rows1 == rows2
    keys = [r["race_id"] for r in L.stored_rows(spark, store).select("race_id").distinct().collect()]
    assert len(rows1) == 6 * len(keys)
    # every stored race equals the one-shot race table's rows
    full = A.race_table(rp).where(F.col("race_id").isin(*keys))
    assert sorted(full.collect()) == rows1


def test_stream_load_equals_one_shot(spark, sf, workdir):
    rp = TB.race_pages(spark, sf)
    landing = os.path.join(workdir, "landing")
    bucket = F.pmod(F.xxhash64("url", "fetched_at"), F.lit(3))
    for b in range(3):
        rp.where(bucket == b).coalesce(1).write.parquet(os.path.join(landing, f"d={b}"))
    store = L.Store(os.path.join(workdir, "store"))
    cp = os.path.join(workdir, "cp")
    got = ST.stream_load(spark, os.path.join(landing, "*"), store, cp)
    assert sorted(got.collect()) == sorted(A.race_table(rp).collect())
    # a restart with nothing new changes nothing
    again = ST.stream_load(spark, os.path.join(landing, "*"), store, cp)
    assert sorted(again.collect()) == sorted(A.race_table(rp).collect())


def test_half_mode_quota(spark):
    # made-up manifest of one month with 10 races and different done counts
    man = spark.createDataFrame([("01", "20240105", r, dt.datetime(2024, 1, 1)) for r in range(1, 11)], schema.MANIFEST)
    for done, taken in [(0, 5), (3, 2), (5, 5), (7, 3)]:
        led = spark.createDataFrame([("01", "20240105", r, True, dt.datetime(2024, 1, 2)) for r in range(1, done + 1)],
                                    schema.LEDGER)
        got = C.pending_quota(man, led, half=True).collect()
        assert len(got) == taken
        assert sorted(r["rno"] for r in got) == list(range(done + 1, done + 1 + taken))
    single = man.limit(1)
    none = spark.createDataFrame([], schema.LEDGER)
    assert C.pending_quota(single, none, half=True).count() == 1


def test_month_status_states(spark):
    man = spark.createDataFrame([("01", "20240105", 1, dt.datetime(2024, 1, 1)),
                                 ("01", "20240205", 1, dt.datetime(2024, 1, 1)),
                                 ("01", "20240305", 1, dt.datetime(2024, 1, 1))], schema.MANIFEST)
    led = spark.createDataFrame([("01", "20240105", 1, True, dt.datetime(2024, 2, 1)),
                                 ("01", "20240205", 1, False, dt.datetime(2024, 2, 1))], schema.LEDGER)
    st = {r["month_start"].strftime("%Y-%m"): (r["state"], r["resume"])
          for r in C.month_status(spark, man, led, dt.date(2024, 4, 15), "2023-12").collect()}
    assert st == {"2023-12": ("complete", False), "2024-01": ("complete", False),
                  "2024-02": ("partial", True), "2024-03": ("missing", False), "2024-04": ("missing", False)}
    assert C.month_status(spark, man, led, dt.date(2022, 1, 1), "2023-12").count() == 0


def test_full_rebuild_puts_invalid_dates_in_their_own_partition(spark, workdir):
    import golden

    # made-up second race on a date that does not exist
    bad = [(u.replace("hd=20241001", "hd=20241399"), s, t, h) for u, s, t, h in golden.page_rows() if "race" in u]
    pages = golden.pages(spark, golden.page_rows() + bad)
    out = {(r["year"], r["month"]): (r["races"], r["row_count"])
           for r in L.full_rebuild(spark, L.Store(workdir), pages).collect()}
    assert out == {(2024, 10): (1, 6), (None, None): (1, 6)}
    stored = S.read_store(spark, L.Store(workdir).typed, schema.TYPED_RACE_TABLE)
    assert stored.where(F.col("date").isNull()).count() == 6


def test_checkpoint_json_is_read_as_ledger_state(spark, workdir):
    import json

    os.makedirs(workdir, exist_ok=True)
    # a made-up checkpoint of an earlier single-machine load
    cp = {"year": 2024, "month": 1, "done_items": [["01", "20240105", "1"], ["01", "20240105", "2"]],
          "saved_at": "2024-01-06T10:00:00", "all_races": [["01", "20240105", "1"], ["01", "20240105", "2"],
                                                           ["01", "20240105", "3"]]}
    path = os.path.join(workdir, "2024_01_checkpoint.json")
    with open(path, "w", encoding="utf-8") as f:
        json.dump(cp, f, indent=2)
    state = sorted((r["rno"], r["done"]) for r in S.ledger_state(S.read_checkpoint_json(spark, path)).collect())
    assert state == [(1, True), (2, True), (3, False)]
    assert S.ledger_state(S.read_ledger(spark, os.path.join(workdir, "absent"))).count() == 0


def test_checkpoint_json_round_trip(spark, workdir):
    # made-up manifest and ledger of two months
    man = spark.createDataFrame([("01", "20240105", 1, dt.datetime(2024, 1, 1)),
                                 ("01", "20240105", 2, dt.datetime(2024, 1, 1)),
                                 ("02", "20240210", 11, dt.datetime(2024, 2, 1))], schema.MANIFEST)
    led = spark.createDataFrame([("01", "20240105", 1, True, dt.datetime(2024, 1, 6)),
                                 ("01", "20240105", 2, False, dt.datetime(2024, 1, 6))], schema.LEDGER)
    S.write_checkpoint_json(led, man, workdir, dt.datetime(2024, 2, 11, 9, 30))
    back = sorted((r["jcd"], r["hd"], r["rno"], r["done"])
                  for r in S.read_checkpoint_json(spark, workdir, multi_line=False).collect())
    assert back == [("01", "20240105", 1, True), ("01", "20240105", 2, False), ("02", "20240210", 11, False)]


def test_spines(spark):
    from racetables.operators import discovery as D

    months = [r[0].isoformat() for r in D.month_spine(spark, "2023-11", "2024-02").collect()]
    assert months == ["2023-11-01", "2023-12-01", "2024-01-01", "2024-02-01"]
    assert D.month_spine(spark, "2024-03", "2024-02").count() == 0
    days = D.day_spine(D.months_spine(spark, ["2024-02", "2023-12"]))
    assert days.count() == 29 + 31
    assert sorted(r["hd"] for r in days.collect())[0] == "20231201"


def test_discovery_from_link_rows_equals_page_discovery(spark, data_root):
    from racetables.operators import discovery as D

    for scale in ("sf0.01", "odd"):
        folder = os.path.join(data_root, scale)
        lp, man = TB.listing_pages(spark, folder), TB.stored_manifest(spark, folder)
        via_links = D.discovery_from_links(D.latest_link_rows(D.link_rows(lp)), man)
        assert sorted(via_links.collect()) == sorted(D.race_discovery(lp, man).collect())


def _as_of():
    return dt.date(2027, 1, 9)


def _moved(pages, race, hd):
    """Made up: the pages of one race again, under another date."""
    own = pages.where(F.col("url").contains(f"hd={race['hd']}") & F.col("url").contains(f"jcd={race['jcd']}&"))
    return own.withColumn("url", F.regexp_replace("url", r"hd=\d+", f"hd={hd}"))


def test_merge_keeps_races_with_other_invalid_dates(spark, sf, workdir):
    rp, store = TB.race_pages(spark, sf), L.Store(workdir)
    race = L.loadable(rp, A.race_keys(rp)).orderBy("hd", "jcd").first()
    one, two = (A.race_table(_moved(rp, race, hd)) for hd in ("20240230", "20240231"))
    L.merge_rows(spark, store, one)
    L.merge_rows(spark, store, two)
    assert {r["date"] for r in L.stored_rows(spark, store).select("date").distinct().collect()} == {"2024-02-30", "2024-02-31"}


def test_rebuilt_month_without_rows_is_empty_and_others_stay(spark, sf, workdir):
    rp, store = TB.race_pages(spark, sf), L.Store(workdir)
    table = A.race_table(rp)
    L.merge_rows(spark, store, table)
    months = [r[0] for r in table.select(F.substring("date", 1, 7)).distinct().orderBy(F.col("substring(date, 1, 7)")).collect()]
    L.merge_rows(spark, store, table.limit(0), replace_months=months[:1])
    left = L.stored_rows(spark, store).select(F.substring("date", 1, 7)).distinct().collect()
    assert sorted(r[0] for r in left) == months[1:]


def test_collected_month_holds_races_done_earlier(spark, sf, workdir):
    rp, lp = TB.race_pages(spark, sf), TB.listing_pages(spark, sf)
    man, led = TB.stored_manifest(spark, sf), TB.race_ledger(spark, sf)
    best = C.done_keys(led).join(L.loadable(rp, C.done_keys(led)), L.KEY, "left_semi").groupBy(F.substring("hd", 1, 6).alias("m")).count().orderBy(F.desc("count"), "m").first()["m"]
    label = f"{best[:4]}-{best[4:]}"
    store = L.Store(workdir)
    got = L.collect_months(spark, store, rp, lp, man, led, int(best[:4]), [int(best[4:])], _as_of()).collect()
    known = L.stored_manifest(spark, store, man).select(*L.KEY).unionByName(C.done_keys(led)).distinct()
    want = L.loadable(rp, known).where(F.substring("hd", 1, 6) == best).count() * 6
    assert [(r["month"], r["row_count"]) for r in got] == [(label, want)]


def test_ledger_write_of_one_month_keeps_the_others(spark, sf, workdir):
    rp, lp, man = TB.race_pages(spark, sf), TB.listing_pages(spark, sf), TB.stored_manifest(spark, sf)
    store, months = L.Store(workdir), [r[0] for r in man.select(F.substring("hd", 1, 6)).distinct().orderBy("substring(hd, 1, 6)").limit(2).collect()]
    for m in months:
        L.ledger_write(spark, store, rp, lp, man, [f"{m[:4]}-{m[4:]}"], dt.datetime(2027, 1, 9)).collect()
    for table in (L.stored_manifest(spark, store, man), S.read_ledger_store(spark, store.ledger)):
        assert sorted(r[0] for r in table.select(F.substring("hd", 1, 6)).distinct().collect()) == months


def test_full_rebuild_leaves_the_text_store_to_its_loads(spark, sf, workdir):
    rp, store = TB.race_pages(spark, sf), L.Store(workdir)
    first = sorted(L.full_rebuild(spark, store, rp).collect(), key=str)
    newest = rp.agg(F.max("fetched_at")).first()[0]
    assert spark.read.parquet(store.typed_ledger).agg(F.max("saved_at")).first()[0] <= newest
    assert not S._exists(spark, store.ledger)
    half = rp.where(F.col("url").contains("jcd=12"))
    assert len(L.full_rebuild(spark, store, half).collect()) < len(first)


def test_streamed_races_are_not_stale(spark, sf, workdir):
    rp, store = TB.race_pages(spark, sf), L.Store(os.path.join(workdir, "store"))
    landing = os.path.join(workdir, "landing")
    rp.write.parquet(landing)
    ST.stream_load(spark, landing, store, os.path.join(workdir, "cp"), files_per_batch=100)
    assert L.late_page_upsert(spark, store, rp, TB.race_ledger(spark, sf)).count() == 0


def test_half_load_takes_the_quota_and_exports_whole_months(spark, sf, workdir):
    rp, lp = TB.race_pages(spark, sf), TB.listing_pages(spark, sf)
    man, led = TB.stored_manifest(spark, sf), TB.race_ledger(spark, sf)
    store = L.Store(workdir)
    got = {r["month"]: r for r in L.half_month_load(spark, store, rp, lp, man, led, None, dt.datetime(2027, 1, 9)).collect()}
    known = L.stored_manifest(spark, store, man).select(*L.KEY).distinct().cache()
    month = F.concat_ws("-", F.substring("hd", 1, 4), F.substring("hd", 5, 2)).alias("m")
    count = lambda df: {r["m"]: r["count"] for r in df.groupBy(month).count().collect()}
    quota, total = C.pending_quota(known, led, half=True), count(known)
    taken, loaded = count(quota), count(L.loadable(rp, quota))
    before = C.done_keys(led).join(known, L.KEY, "left_semi")
    done = before.unionByName(L.loadable(rp, quota)).distinct()
    rows, finished = count(L.loadable(rp, done)), count(done)
    assert set(got) == set(total)
    for m, r in got.items():
        want = (total[m], taken.get(m, 0), loaded.get(m, 0), finished.get(m, 0), total[m] - finished.get(m, 0), 6 * rows.get(m, 0))
        assert (r["total"], r["taken"], r["loaded"], r["done"], r["remaining"], r["row_count"]) == want, m


def test_import_archive_restores_text(spark, workdir):
    # Made-up rows: the first race was written back with guessed types, the others are intact.
    def row(race_id, jcd, number, **values):
        known = {"race_id": race_id, "date": "2024-01-05", "jcd": jcd, "race_no": number, "waku": "1", **values}
        return tuple(known.get(c, "") for c in schema.RACE_COLUMNS)

    rows = [row("202401050103", "1", 3, reg_no="4012.0", st="0.1", rank="1.0", temp="12.0", tansho_payout="250.0"),
            row("202401051204", "12", 4, reg_no="4013", st=".05", age="", wave_height="0"),
            row("20240105105", "1", 5, reg_no="0042", st=".1")]
    S.csv_month_sink(spark.createDataFrame(rows + rows[1:2], schema.RACE_TABLE), f"{workdir}/csv")
    store = L.Store(f"{workdir}/store")
    found = L.import_archive(spark, store, f"{workdir}/csv", dt.datetime(2024, 2, 1))
    want = [row("202401050103", "01", 3, reg_no="4012", st=".10", rank="1", temp="12.0", tansho_payout="250"), *rows[1:]]
    assert sorted(map(tuple, found.collect())) == sorted(want)
    done = L.stored_ledger(spark, store).where("done").select("jcd", "hd", "rno").collect()
    assert sorted(map(tuple, done)) == [("01", "20240105", 3), ("1", "20240105", 5), ("12", "20240105", 4)]


def test_stream_parses_only_new_pages(spark, sf, workdir, monkeypatch):
    rp = TB.race_pages(spark, sf)
    landing, store = os.path.join(workdir, "landing"), L.Store(os.path.join(workdir, "store"))
    parsed, extract = [], A.page_extracts
    monkeypatch.setattr(A, "page_extracts", lambda pages, *kinds: parsed.append(pages.count()) or extract(pages, *kinds))
    sizes = []
    for day in range(2):
        part = rp.where(F.pmod(F.xxhash64("url", "fetched_at"), F.lit(2)) == day)
        part.coalesce(1).write.parquet(os.path.join(landing, f"d={day}"))
        sizes.append(part.count())
        got = ST.stream_load(spark, os.path.join(landing, "*"), store, os.path.join(workdir, "cp"))
    assert parsed == sizes
    monkeypatch.undo()
    assert sorted(got.collect()) == sorted(A.race_table(rp).collect())


def test_wide_load_filters_by_bitmap(spark, sf, monkeypatch):
    rp = TB.race_pages(spark, sf)
    some = A.race_keys(rp).select(*L.KEY).where("rno % 2 = 0")
    few = sorted(L.rows_for(rp, some).collect())
    monkeypatch.setattr(S, "BROADCAST_KEYS_MAX", 0)
    wide = L.rows_for(rp, some)
    assert few and sorted(wide.collect()) == few
    keyed = P.race_page_keys(rp)
    assert S.possible_keys(keyed, some, bits=64).count() >= keyed.join(some, L.KEY, "left_semi").count()
    plan = S.possible_keys(P.race_page_keys(spark.read.schema(schema.PAGES).parquet(f"{sf}/race_pages.parquet")), some)._jdf.queryExecution().executedPlan().toString()
    assert not any("html" in line for line in plan.split("\n") if "Exchange" in line)


def test_rebuild_that_fails_while_writing_keeps_the_old_store(spark, sf, workdir, monkeypatch):
    rp, store = TB.race_pages(spark, sf), L.Store(workdir)
    L.full_rebuild(spark, store, rp)
    old = sorted(S.read_store(spark, store.typed, schema.TYPED_RACE_TABLE).collect(), key=str)
    fail = F.udf(lambda x: 1 // 0, "int")
    with monkeypatch.context() as m:
        m.setattr(A, "typed_race_table", lambda pages: S.read_store(spark, store.typed, schema.TYPED_RACE_TABLE).limit(5).withColumn("waku", fail("waku")))
        with pytest.raises(Exception, match="ZeroDivisionError"):
            L.full_rebuild(spark, store, rp)
    assert sorted(S.read_store(spark, store.typed, schema.TYPED_RACE_TABLE).collect(), key=str) == old
    year = P.race_page_keys(rp).agg(F.min(F.substring("hd", 1, 4))).first()[0]
    later = rp.where(~F.col("url").contains(f"hd={year}"))
    months = L.full_rebuild(spark, store, later).collect()
    assert year not in {str(r["year"]) for r in months}
    assert sorted(S.read_store(spark, store.typed, schema.TYPED_RACE_TABLE).drop("year", "month").collect(), key=str) == sorted(A.typed_race_table(later).collect(), key=str)


def test_months_of_a_year_together(spark, sf, workdir):
    store, rows = L.Store(workdir), A.race_table(TB.race_pages(spark, sf))
    one = rows.where(F.col("race_id") == rows.agg(F.min("race_id")).first()[0])
    dated = {m: one.withColumn("date", F.lit(f"{m}-05")) for m in ("2024-01", "2024-02", "2025-01")}  # made-up dates
    table = S.materialize(dated["2024-01"].unionByName(dated["2024-01"]).unionByName(dated["2024-02"]).unionByName(dated["2025-01"]))
    S.write_partitions(S.with_year_month(table), store.races)
    assert sorted(r["date"] for r in S.year_union(spark, store.races, 2024, [1, 2]).collect()) == ["2024-01-05"] * 12 + ["2024-02-05"] * 6
    assert S.year_union(spark, store.races, 2024, [2, 3]).count() == 6
    for months, complete, n, written in [([1, 2], ["2024-01", "2024-02"], 18, True), ([1], ["2024-01"], 12, False),
                                         ([1, 2], ["2024-01"], 18, False), ([3, 4], ["2024-03", "2024-04"], 0, False)]:
        path = f"{workdir}/csv-{len(months)}-{len(complete)}-{n}"
        assert [tuple(r) for r in S.csv_year_sink(table, path, 2024, months, complete).collect()] == [(2024, len(months), n, written)]
        assert os.path.exists(f"{path}/year=2024") == written
