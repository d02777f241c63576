"""The hand-written race of ``golden.py`` through every extraction job."""

import decimal

import pytest

from racetables import schema
from racetables.operators import assemble as A
from racetables.operators import discovery as D
from racetables.operators import fields as FD

import golden


@pytest.fixture(scope="module")
def pages(spark):
    return golden.pages(spark)


@pytest.fixture(scope="module")
def rows(pages):
    return {r["waku"]: r.asDict() for r in A.race_table(pages).collect()}


def test_six_rows_with_race_header(rows):
    assert sorted(rows) == ["1", "2", "3", "4", "5", "6"]
    for r in rows.values():
        assert (r["race_id"], r["date"], r["jcd"], r["venue"], r["race_no"]) == (
            "202410010407", "2024-10-01", "04", "平和島", 7)


def test_race_level_columns(rows):
    r = rows["3"]
    assert r["sanrentan_combo"] == "1-3-4" and r["sanrentan_payout"] == "12340"
    assert r["kakuren_combos"] == "1=3|1=4" and r["kakuren_payouts"] == "210|450"
    assert r["fukusho_wakus"] == "1" and r["fukusho_payouts"] == "110"
    assert (r["temp"], r["weather"], r["wind_speed"], r["water_temp"], r["wave_height"], r["kimari_te"]) == (
        "1.5", "晴", "3", "8.0", "2", "逃げ")
    assert r["sanrenpuku_combo"] == "" and r["tansho_waku"] == ""
    for other in rows.values():
        assert all(other[c] == r[c] for c in schema.RACE_LEVEL_COLUMNS)


def test_lane_fields(rows):
    one = rows["1"]
    assert (one["reg_no"], one["player_name"], one["branch"], one["age"], one["grade"]) == (
        "3839", "見本　太郎", "静岡", "47", "B1")
    assert (one["motor_no"], one["boat_no"]) == ("1234", "45")
    assert (one["rank"], one["result_time"], one["course"], one["st"]) == ("1", "1'49\"8", "1", ".12")
    two = rows["2"]
    assert (two["course"], two["st"]) == ("3", ".01")
    assert two["reg_no"] == "" and two["rank"] == ""
    for w in "3456":
        assert all(rows[w][c] == "" for c in ("reg_no", "rank", "course", "st"))


def test_typed_table_keeps_what_text_loses(pages):
    typed = {r["waku"]: r for r in A.typed_race_table(pages).collect()}
    assert typed[1]["motor_no"] == 12 and typed[1]["boat_no"] == 45
    assert typed[1]["st"] == decimal.Decimal("0.12") and typed[1]["st_flag"] is None
    assert typed[2]["st"] == decimal.Decimal("0.01") and typed[2]["st_flag"] == "F"
    assert typed[2]["rank"] is None and typed[2]["finish_code"] == "Ｆ"
    assert typed[1]["temp"] == decimal.Decimal("-1.5")
    assert typed[1]["kakuren_payouts"] == [210, 450] and typed[1]["fukusho_wakus"] == [1]
    assert typed[3]["reg_no"] is None and typed[1]["parse_error"] is None
    assert str(typed[1]["date"]) == "2024-10-01"


def test_long_tables(pages):
    pay = [tuple(r) for r in FD.payouts(pages).orderBy("bet_type", "seq").collect()]
    assert ("04", "20241001", 7, "3連単", 1, "1-4-3", "9870") in pay
    assert len(pay) == 5
    fill = {r["row_idx"]: r["bet_type"] for r in FD.bet_type_fill(pages).collect()}
    assert fill == {0: "3連単", 1: "3連単", 2: "拡連複", 3: "拡連複", 4: "複勝", 5: "複勝"}
    assert [tuple(r)[3:] for r in FD.entries(pages).collect()] == [
        ("1", "3839", "見本　太郎", "静岡", "47", "B1", "1234", "45")]


def test_discovery(pages):
    assert sorted(tuple(r) for r in D.meetings(pages).collect()) == [("04", "20241001"), ("12", "20241001")]
    assert sorted(r["rno"] for r in D.race_manifest(pages).collect()) == [7, 10]


def test_missing_page_gives_blank_side(spark):
    only_card = [r for r in golden.page_rows() if "racelist" in r[0]]
    rows = A.race_table(golden.pages(spark, only_card)).collect()
    assert len(rows) == 6 and all(r["sanrentan_combo"] == "" for r in rows)
    failed = [(u, 404, t, None) for u, _, t, _ in golden.page_rows() if "race" in u]
    assert A.race_table(golden.pages(spark, failed)).count() == 0


def test_latest_version_wins(spark):
    later = golden.T0.replace(day=5)
    newer = golden.RESULT.replace("12,340", "99,999")
    rows = golden.page_rows() + [(golden.BASE + "raceresult?rno=7&jcd=04&hd=20241001", 200, later, newer),
                                 (golden.BASE + "raceresult?rno=7&jcd=04&hd=20241001", 503, later.replace(day=6), "")]
    out = A.race_table(golden.pages(spark, rows)).select("sanrentan_payout").distinct().collect()
    assert [r[0] for r in out] == ["99999"]
