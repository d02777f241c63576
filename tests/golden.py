"""Hand-written pages of one race (venue 04, 2024-10-01, race 7) with known values.

All names, numbers and texts are made up for the tests.
"""

import datetime as dt

BASE = "https://races.example/owpc/pc/race/"

INDEX = """<a href="resultlist?jcd=04&amp;hd=20241001">a</a>
<a href="raceindex?jcd=04&amp;hd=20241001">b</a>
<a href="raceindex?jcd=12&amp;hd=20241001">c</a>
<a href="raceindex?hd=20241001&amp;jcd=24">d</a>"""

RESULT_LIST = """<a href="raceresult?rno=10&amp;jcd=04&amp;hd=20241001">10R</a>
<a href="raceresult?rno=7&amp;jcd=04&amp;hd=20241001">7R</a>
<a href="racelist?rno=7&amp;jcd=04&amp;hd=20241001">7R</a>"""

CARD = """<table>
<tr><td>１</td><td></td>
  <td><div class="is-fs11">3839 / <span>b1</span></div>
      <div class="is-fs18"><a>見本　太郎</a></div>
      <div class="is-fs11">静岡/静岡<br>47歳/62.1kg</div></td>
  <td>F0<br>L0<br>0.17</td><td></td><td></td>
  <td>12<br>34.56<br>50.00</td><td>45 30.00 41.00</td></tr>
<tr><td>2</td><td></td><td><div>9999 / A1</div></td>
  <td></td><td></td><td></td><td>9</td><td>9</td></tr>
</table>"""

RESULT = """<table class="is-w495">
  <tr><th>着</th><th>枠</th><th>ボートレーサー</th><th>レースタイム</th></tr>
  <tr><td>１</td><td>1</td><td>x</td><td>1'49"8</td></tr>
  <tr><td>Ｆ</td><td>2</td><td>y</td><td></td></tr>
</table>
<table class="is-w495">
  <tr><td><div class="table1_boatImage1"><span class="table1_boatImage1Number is-type1">1</span>
    <img src="/img_boat2_1.png"><span class="table1_boatImage1TimeInner">.12 逃げ</span></div></td></tr>
  <tr><td><div class="table1_boatImage1"><span class="table1_boatImage1Number">3</span>
    <img src="/img_boat2_2.png"><span class="table1_boatImage1TimeInner">F.01</span></div></td></tr>
</table>
<table class="is-w495">
  <tr><td rowspan="2">3連単</td><td>1-3-4</td><td>&yen;12,340</td><td>40</td></tr>
  <tr><td>1-4-3</td><td>¥9,870</td><td>31</td></tr>
  <tr><td>拡連複</td><td>1=3</td><td>￥210</td><td>2</td></tr>
  <tr><td></td><td>1=4</td><td>¥450</td><td>6</td></tr>
  <tr><td rowspan="2">複勝</td><td>&nbsp;</td><td></td><td></td></tr>
  <tr><td>1</td><td>¥110</td><td></td></tr>
</table>
<div class="weather1_bodyUnit is-direction">気温 -1.5℃</div>
<div class="weather1_bodyUnit is-weather">晴</div>
<div class="weather1_bodyUnit is-windDirection">9</div>
<div class="weather1_bodyUnit is-wind">風速 3m</div>
<div class="weather1_bodyUnit is-waterTemperature">水温 8.0℃</div>
<div class="weather1_bodyUnit is-wave">波高 2cm</div>
<div class="table1"><table><tr><th>決まり手</th></tr><tr><td>逃げ</td></tr></table></div>"""

T0 = dt.datetime(2024, 10, 2, 3, 0, 0)


def page_rows():
    return [
        (BASE + "index?hd=20241001", 200, T0, INDEX),
        (BASE + "resultlist?jcd=04&hd=20241001", None, T0, RESULT_LIST),
        (BASE + "racelist?rno=7&jcd=04&hd=20241001", 200, T0, CARD),
        (BASE + "raceresult?rno=7&jcd=04&hd=20241001", None, T0, RESULT),
    ]


def pages(spark, rows=None):
    from racetables import schema

    return spark.createDataFrame(rows if rows is not None else page_rows(), schema.PAGES)
