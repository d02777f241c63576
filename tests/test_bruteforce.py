"""The race table equals a page-by-page plain-Python build of it."""

import os

import duckdb
import pytest

from racetables.operators import assemble as A
from racetables.sources import tables as TB

import bruteforce


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_race_table_equals_plain_python_build(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    rows = con.execute(
        f"select url, status, fetched_at::timestamp, html from read_parquet('{folder}/race_pages.parquet')"
    ).fetchall()
    expected = sorted(bruteforce.race_table(rows))
    got = sorted(tuple(r) for r in A.race_table(TB.race_pages(spark, folder)).collect())
    assert len(got) == len(expected)
    diffs = [(g, e) for g, e in zip(got, expected) if g != e]
    assert not diffs, diffs[:3]


def test_golden_page_through_plain_python():
    import golden

    rows = {r[5]: r for r in bruteforce.race_table(golden.page_rows())}
    assert rows["1"][6:17] == ("3839", "見本　太郎", "静岡", "47", "B1", "1234", "45", "1", "1'49\"8", "1", ".12")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_long_tables_equal_plain_python_build(spark, data_root, scale):
    from racetables.operators import fields as FD

    folder = os.path.join(data_root, scale)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    rows = con.execute(
        f"select url, status, fetched_at::timestamp, html from read_parquet('{folder}/race_pages.parquet')"
    ).fetchall()
    expected = bruteforce.long_tables(rows)
    rp = TB.race_pages(spark, folder)
    for name, want in expected.items():
        if name in ("start_raw", "start_blocks"):  # not jobs of their own
            continue
        got = sorted(tuple(r) for r in getattr(FD, name)(rp).collect())
        assert got == sorted(want), name


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_typed_table_equals_plain_python_facts(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    rows = con.execute(
        f"select url, status, fetched_at::timestamp, html from read_parquet('{folder}/race_pages.parquet')"
    ).fetchall()
    lanes, races = bruteforce.typed_facts(rows)
    typed = A.typed_race_table(TB.race_pages(spark, folder)).collect()
    for r in typed:
        key = (r["jcd"], r["race_id"][:8], r["race_no"])
        lane = lanes.get(key + (str(r["waku"]),), {})
        assert (r["motor_no"], r["boat_no"]) == (lane.get("motor"), lane.get("boat")), r["race_id"]
        assert (r["st"], r["st_flag"]) == (lane.get("st"), lane.get("flag")), r["race_id"]
        assert r["finish_code"] == lane.get("finish_code"), r["race_id"]
        race = races.get(key, {"temp": None, "kakuren": [], "fukusho": []})
        assert r["temp"] == race["temp"], r["race_id"]
        # A race without such payouts has a null, not an empty list.
        assert r["kakuren_payouts"] == (race["kakuren"] or None) and r["fukusho_wakus"] == (race["fukusho"] or None)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_assembly_steps(spark, data_root, scale):
    from pyspark.sql import functions as F

    from racetables import schema
    from racetables.operators import fields as FD

    folder = os.path.join(data_root, scale)
    rp = TB.race_pages(spark, folder)
    rt = A.race_table(rp)
    level = rt.select("jcd", F.col("race_id").substr(1, 8).alias("hd"), F.col("race_no").alias("rno"),
                      *schema.RACE_LEVEL_COLUMNS).distinct()
    assert sorted(A.race_attributes(rp).collect()) == sorted(level.collect())
    pivot = [c for c in A.payout_pivot(rp).columns]
    assert sorted(A.payout_pivot(rp).collect()) == sorted(level.select(*pivot).collect())
    lists = A.payout_lists(rp).columns
    assert sorted(A.payout_lists(rp).collect()) == sorted(level.select(*lists).collect())
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    rows = con.execute(
        f"select url, status, fetched_at::timestamp, html from read_parquet('{folder}/race_pages.parquet')"
    ).fetchall()
    assert sorted(tuple(r) for r in FD.last_row_wins(rp).collect()) == sorted(bruteforce.card_row_wins(rows))
    assert sorted((tuple(r) for r in FD.bet_type_fill(rp).collect()), key=repr) == sorted(
        bruteforce.payout_rows_filled(rows), key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_long_table_operators_agree_with_in_array_rules(spark, data_root, scale):
    from pyspark.sql import functions as F

    from racetables.operators import fields as FD
    from racetables.operators import longform as LF

    folder = os.path.join(data_root, scale)
    rp = TB.race_pages(spark, folder)
    races = A.race_extracts(rp)
    key = ["jcd", "hd", "rno"]
    rows = races.where(F.col("result").isNotNull()).select(*key, F.explode("result.payout_rows").alias("r")).select(
        *key, "r.row_idx", "r.n_cells", "r.sets_type")
    filled = LF.fill_down(rows, "sets_type", key, "row_idx", out="bet_type").select(*key, "row_idx", "n_cells", "bet_type")
    assert sorted(filled.collect(), key=repr) == sorted(FD.bet_type_fill(rp).collect(), key=repr)
    cards = races.where(F.col("card").isNotNull()).select(*key, F.explode("card.entries").alias("e")).select(
        *key, "e.waku", "e.row_idx", "e.reg_no", "e.player_name", "e.branch", "e.age", "e.grade", "e.motor_no", "e.boat_no")
    last = LF.last_per_key(cards, key + ["waku"], "row_idx").drop("row_idx")
    assert sorted(last.collect()) == sorted(FD.entries(rp).collect())
