"""Edge cases of the page rules, on made-up pages."""

import datetime as dt

import pytest

from racetables.operators import assemble as A
from racetables.operators import fields as FD

import bruteforce
import golden

T0 = dt.datetime(2024, 10, 2, 3, 0, 0)
BASE = golden.BASE

CARD = """<table>
<tr><td>１</td><td></td><td><div>1111 / A1</div><div>甲</div><div>東/東 30歳/50kg</div></td>
  <td></td><td></td><td></td><td>10</td><td>20</td></tr>
<tr><td>２</td><td></td><td><div>2222 / A2</div></td><td></td><td></td><td></td><td>11</td></tr>
<tr><td>３</td><td></td><td>no div here</td><td></td><td></td><td></td><td>12</td><td>22</td></tr>
<tr><td>４</td><td></td><td><div>4444 / B1</div><div>乙</div></td><td></td><td></td><td></td><td>14</td><td>24</td></tr>
<tr><td>４</td><td></td><td><div></div></td><td></td><td></td><td></td><td></td><td></td></tr>
<tr><td></td><td></td><td><div>5555 / B2</div></td><td></td><td></td><td></td><td>15</td><td>25</td></tr>
</table>"""

RESULT = """<table class="is-w495">
  <tr><td>１</td><td>１</td><td>x</td><td>1'50"0</td></tr>
  <tr><td>２</td><td>2</td><td>y</td><td>1'51"0</td></tr>
  <tr><td>欠</td><td>3</td><td>z</td><td></td></tr>
</table>
<table class="is-w495">
  <tr><td><div class="table1_boatImage1"><span class="table1_boatImage1Number">2</span>
    <img src="/img_boat2_2.png"><span class="table1_boatImage1TimeInner">L</span></div></td></tr>
  <tr><td><div class="table1_boatImage1"><span class="table1_boatImage1Number">4</span>
    <img src="/img_boat2_4.png"><span class="table1_boatImage1TimeInner">1.05</span></div></td></tr>
  <tr><td><div class="table1_boatImage1"><span class="table1_boatImage1Number"></span>
    <img src="/img_boat2_5.png"><span class="table1_boatImage1TimeInner">.10</span></div></td></tr>
</table>
<table class="is-w495">
  <tr><td>9-9</td><td>¥100</td><td>1</td></tr>
  <tr><td>3連単</td><td>2-1-4</td><td>¥1,000</td><td>1</td></tr>
  <tr><td>2-4-1</td><td>¥2,000</td><td>2</td></tr>
  <tr><td>2連単</td><td>x</td></tr>
  <tr><td>a</td><td>b</td><td>c</td><td>d</td><td>e</td></tr>
  <tr><td>2-1</td><td>¥300</td><td>3</td></tr>
</table>
<div class="is-direction weather1_bodyUnit">気温 20℃</div>
<div class="weather1_bodyUnit is-wave">波高 -3cm</div>
<div class="table1"><table><tr><th>決まり手</th></tr><tr><td>抜き</td></tr></table></div>
<div class="table1"><table><tr><th>決まり手</th></tr></table></div>"""


def rows(spark, pages):
    return {r["waku"]: r.asDict() for r in A.race_table(golden.pages(spark, pages)).collect()}


@pytest.fixture(scope="module")
def race(spark):
    pages = [(BASE + "racelist?rno=3&jcd=99&hd=20241001", 200, T0, CARD),
             (BASE + "raceresult?rno=3&jcd=99&hd=20241001", 200, T0, RESULT)]
    return pages, rows(spark, pages)


def test_card_rules(race):
    _, r = race
    assert (r["1"]["reg_no"], r["1"]["branch"], r["1"]["age"], r["1"]["motor_no"]) == ("1111", "東", "30", "10")
    assert r["2"]["reg_no"] == ""  # 7 cells
    assert r["3"]["reg_no"] == ""  # no div in cell 2
    assert (r["4"]["reg_no"], r["4"]["player_name"], r["4"]["motor_no"]) == ("", "", "")  # later blank row wins
    assert r["1"]["venue"] == "99" and r["1"]["race_id"] == "202410019903"


def test_result_rules(race):
    _, r = race
    assert r["1"]["rank"] == ""  # full-width lane in the finish table matches no lane
    assert (r["2"]["rank"], r["3"]["rank"]) == ("2", "")
    assert (r["2"]["course"], r["2"]["st"]) == ("2", "")  # L keeps the course
    assert (r["4"]["course"], r["4"]["st"]) == ("4", ".05")
    assert r["5"]["course"] == ""  # no course, no start row
    assert (r["1"]["sanrentan_combo"], r["1"]["sanrentan_payout"]) == ("2-1-4", "1000")
    assert r["1"]["niren_tan_combo"] == ""  # the 2-cell and 5-cell rows are ignored
    assert (r["1"]["temp"], r["1"]["wave_height"], r["1"]["kimari_te"]) == ("", "3", "抜き")


def test_dead_heat_is_listed(spark, race):
    pages, _ = race
    from racetables.operators import analytics as AN

    heats = AN.dead_heat_races(FD.payouts(golden.pages(spark, pages))).collect()
    # the 2-cell row leaves the type unchanged, so the last row is a third trifecta entry
    assert [(h["bet_type"], h["entries"]) for h in heats] == [("3連単", 3)]
    pay = sorted((p["bet_type"], p["seq"], p["combo"]) for p in FD.payouts(golden.pages(spark, pages)).collect())
    assert pay == [("3連単", 0, "2-1-4"), ("3連単", 1, "2-4-1"), ("3連単", 2, "2-1")]


def test_page_without_tables_gives_six_blank_lanes(spark):
    pages = [(BASE + "raceresult?rno=1&jcd=05&hd=20241001", None, T0, "<p>結果はまだありません</p>")]
    r = rows(spark, pages)
    assert sorted(r) == ["1", "2", "3", "4", "5", "6"] and r["1"]["venue"] == "多摩川"
    assert all(v == "" for k, v in r["1"].items() if k not in ("race_id", "date", "jcd", "venue", "race_no", "waku"))


def test_edge_pages_agree_with_plain_python(spark, race):
    pages, r = race
    want = {t[5]: t for t in bruteforce.race_table(pages)}
    assert {w: tuple(v.values()) for w, v in r.items()} == want


def test_layout_drift_flags_departing_pages(spark, race):
    from racetables.operators import quality as Q

    pages, _ = race
    issues = {(r["kind"], r["issue"]): (r["observed"], r["expected"])
              for r in Q.layout_drift_report(golden.pages(spark, pages), golden.pages(spark, [])).collect()}
    # the made-up card has accepted rows for lanes 1 and 4 (twice) only
    assert issues[("racelist", "card_rows")] == (3, 6)
    assert issues[("racelist", "card_lanes")] == (2, 6)
    assert issues[("raceresult", "finish_rows")] == (2, 6)
    assert issues[("raceresult", "weather_fields")] == (1, 5)
    assert ("raceresult", "result_tables") not in issues
    clean = Q.layout_drift_report(golden.pages(spark), golden.pages(spark, [])).where("kind = 'racelist'").count()
    assert clean == 2  # the golden card has one accepted row of one lane
