"""Field rules of race cards and race results, as column expressions over a digest.

Each ``*_expr`` function takes the digest column of one page and returns an array
(or struct) column; the DataFrame functions at the bottom apply them to pages.  The
rules:

* card rows: a ``tr`` with at least 8 ``td`` cells, a full-width lane digit in cell 0
  and a ``div`` in cell 2; registration number, grade, name, branch and age come from
  that cell's divs, motor and boat from the leading digits of cells 6 and 7;
* the result page's first three tables of class ``is-w495`` hold, in order, the
  finishing order, the start information and the payouts;
* weather values come from the first ``div`` whose whole class attribute names the
  field, and the winning technique from the last ``div.table1`` block headed 決まり手.

Text quirks are kept in the text columns (lanes compared as exact text, start timings
reduced to their fraction, weather numbers without sign, the first payout only) and
the information they lose is carried alongside for the typed table.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from racetables.functions import dom
from racetables.functions import text as T

W495 = "is-w495"

# Tags each page kind's rules read; the digest keeps only these.
TAGS_BY_KIND = {
    "racelist": ("tr", "td", "div"),
    "raceresult": ("table", "tr", "td", "th", "div", "span", "img"),
}


def _tds(els: Column, row: Column) -> Column:
    return dom.find_all(els, row, lambda e: dom.is_tag(e, "td"))


def table_rows_expr(d: Column, table: Column) -> Column:
    """Every ``tr`` under ``table``: position, cells and the cells' texts."""
    texts, els = d["texts"], d["els"]
    trs = dom.find_all(els, table, lambda e: dom.is_tag(e, "tr"))
    return F.transform(trs, lambda r, k: dom.let(
        _tds(els, r),
        lambda tds: F.struct(
            k.alias("row_idx"),
            tds.alias("tds"),
            dom.cell_texts(texts, tds).alias("cells"),
        ),
    ))


def card_rows_expr(d: Column) -> Column:
    """Every ``tr`` of a card page: its position among all rows and its cells."""
    els = d["els"]
    trs = F.filter(els, lambda e: dom.is_tag(e, "tr"))
    return F.transform(trs, lambda r, k: F.struct(k.alias("row_idx"), _tds(els, r).alias("tds")))


def accepted_card_rows_expr(d: Column, rows: Column) -> Column:
    """Card rows that carry a racer: 8+ cells, full-width lane, a div in cell 2."""
    texts, els = d["texts"], d["els"]
    return F.filter(
        rows,
        lambda r: (F.size(r["tds"]) >= 8)
        & dom.text(texts, F.get(r["tds"], 0)).isin(*T.FULL_WIDTH_LANES)
        & F.exists(dom.descendants(els, F.get(r["tds"], 2)), lambda e: dom.is_tag(e, "div")),
    )


_BRANCH_AGE = r"(\S+)/\S+\s+(\d+)歳"


def card_entries_expr(d: Column, accepted: Column) -> Column:
    """Entry fields of each accepted card row, in document order."""
    texts, els = d["texts"], d["els"]

    def entry(r):
        tds = r["tds"]
        divs = dom.find_all(els, F.get(tds, 2), lambda e: dom.is_tag(e, "div"))

        def fields(dv):
            d0 = dom.text(texts, F.get(dv, 0), " ")
            d2 = dom.text(texts, F.get(dv, 2), " ")
            return F.struct(
                r["row_idx"].alias("row_idx"),
                T.z2h(dom.text(texts, F.get(tds, 0))).alias("waku"),
                T.capture(d0, r"(\d{4})").alias("reg_no"),
                dom.text(texts, F.get(dv, 1)).alias("player_name"),
                T.capture(d2, _BRANCH_AGE, 1).alias("branch"),
                T.capture(d2, _BRANCH_AGE, 2).alias("age"),
                F.upper(T.capture(d0, r"([A-Ba-b]\d)")).alias("grade"),
                T.lead_digits(dom.text(texts, F.get(tds, 6))).alias("motor_no"),
                T.lead_digits(dom.text(texts, F.get(tds, 7))).alias("boat_no"),
                T.lead_digits(F.coalesce(F.get(dom.nodes(texts, F.get(tds, 6)), 0), F.lit(""))).alias("motor_first"),
                T.lead_digits(F.coalesce(F.get(dom.nodes(texts, F.get(tds, 7)), 0), F.lit(""))).alias("boat_first"),
            )

        return dom.let(divs, fields)

    return F.transform(accepted, entry)


def result_tables_expr(d: Column) -> Column:
    return dom.tables_with_class(d["els"], W495)


def finish_rows_expr(d: Column, tables: Column) -> Column:
    """Candidate rows (4+ cells) of result table 0 with rank, lane and time."""
    rows = table_rows_expr(d, F.get(tables, 0))
    cand = F.filter(rows, lambda r: F.size(r["cells"]) >= 4)

    def fin(r):
        cells = r["cells"]
        raw = F.get(cells, 0)
        rank = T.z2h(raw)
        return F.struct(
            rank.rlike("^[1-6]$").alias("ok"),
            F.get(cells, 1).alias("waku"),
            rank.alias("rank"),
            F.get(cells, 3).alias("result_time"),
            raw.alias("rank_raw"),
        )

    return F.transform(cand, fin)


def start_rows_expr(d: Column, tables: Column) -> Column:
    """Start blocks of result table 1 that name a lane and a course."""
    texts, els = d["texts"], d["els"]

    def block(r):
        return dom.find(els, r, lambda e: dom.is_tag(e, "div") & dom.class_contains(e, "table1_boatImage1"))

    def start(b):
        course = dom.find(els, b, lambda e: dom.is_tag(e, "span") & dom.class_contains(e, "table1_boatImage1Number"))
        img = dom.find(els, b, lambda e: dom.is_tag(e, "img"))
        timing = dom.find(els, b, lambda e: dom.is_tag(e, "span") & dom.has_class(e, "table1_boatImage1TimeInner"))
        return dom.let(dom.text(texts, timing), lambda raw: F.struct(
            T.capture(F.coalesce(img["src"], F.lit("")), r"img_boat2_(\d)").alias("waku"),
            dom.text(texts, course).alias("course"),
            T.start_timing(raw).alias("st"),
            raw.alias("st_raw"),
        ))

    trs = dom.find_all(els, F.get(tables, 1), lambda e: dom.is_tag(e, "tr"))
    blocks = F.filter(F.transform(trs, block), lambda b: b.isNotNull())
    return F.filter(F.transform(blocks, start), lambda s: (s["waku"] != "") & (s["course"] != ""))


def payout_rows_expr(d: Column, tables: Column) -> Column:
    """Rows of result table 2: position, cell count, the bet type the row sets (a
    non-empty first cell of a 4-cell row) and its combination and amount."""
    rows = table_rows_expr(d, F.get(tables, 2))

    def row(r):
        cells = r["cells"]
        n = F.size(cells)
        c0, c1, c2 = (F.get(cells, j) for j in range(3))
        return F.struct(
            r["row_idx"].alias("row_idx"),
            n.alias("n_cells"),
            F.when((n == 4) & (c0 != ""), c0).alias("sets_type"),
            F.when(n == 4, c1).when(n == 3, c0).alias("combo"),
            F.when(n == 4, T.amount(c2)).when(n == 3, T.amount(c1)).alias("amount"),
        )

    return F.transform(rows, row)


def filled_payout_rows_expr(rows: Column) -> Column:
    """Carry the last bet type set by a 4-cell row down to the following rows."""

    def fill(r, k):
        setter = F.try_element_at(
            F.filter(F.slice(rows, 1, k + 1), lambda x: x["sets_type"].isNotNull()), F.lit(-1)
        )
        return r.withField("bet_type", setter["sets_type"])

    return F.transform(rows, fill)


def payouts_expr(filled: Column) -> Column:
    """Accepted payouts in page order with their position within the bet type."""
    acc = F.filter(
        filled,
        lambda r: r["bet_type"].isNotNull() & (r["combo"] != "") & (r["amount"] != ""),
    )
    return dom.let(acc, lambda a: F.transform(
        a,
        lambda r, k: F.struct(
            r["bet_type"].alias("bet_type"),
            F.size(F.filter(F.slice(a, 1, k), lambda x: x["bet_type"] == r["bet_type"])).alias("seq"),
            r["combo"].alias("combo"),
            r["amount"].alias("amount"),
        ),
    ))


WEATHER_CLASSES = [
    ("temp", "weather1_bodyUnit is-direction"),
    ("weather", "weather1_bodyUnit is-weather"),
    ("wind_speed", "weather1_bodyUnit is-wind"),
    ("water_temp", "weather1_bodyUnit is-waterTemperature"),
    ("wave_height", "weather1_bodyUnit is-wave"),
]


def _div_with_class(cls: str):
    return lambda e: dom.is_tag(e, "div") & dom.class_is(e, cls)


def conditions_expr(d: Column) -> Column:
    """Raw weather texts and the winning technique of a result page."""
    texts, els = d["texts"], d["els"]

    def from_divs(divs):
        fields = []
        for name, cls in WEATHER_CLASSES:
            div = F.get(F.filter(divs, _div_with_class(cls)), 0)
            fields.append(dom.text(texts, div).alias(name + "_raw"))

        def technique(b):
            th = dom.find(els, b, lambda e: dom.is_tag(e, "th"))
            td = dom.find(els, b, lambda e: dom.is_tag(e, "td"))
            return F.when(th.isNotNull() & dom.text(texts, th).contains("決まり手") & td.isNotNull(),
                          dom.text(texts, td))

        blocks = F.filter(divs, lambda e: dom.has_class(e, "table1"))
        values = F.filter(F.transform(blocks, technique), lambda v: v.isNotNull())
        fields.append(F.coalesce(F.try_element_at(values, F.lit(-1)), F.lit("")).alias("kimari_te"))
        return F.struct(*fields)

    return dom.let(F.filter(els, lambda e: dom.is_tag(e, "div")), from_divs)


def weather_text(raw: Column, field: str) -> Column:
    """Text form of a weather field: the first run of digits and dots, or the sky as is."""
    return raw if field == "weather" else T.first_number(raw)


def last_per_lane(arr: Column, lane) -> Column:
    """The last array element for a lane (compared as exact text), else null."""
    return F.try_element_at(F.filter(arr, lambda x: x["waku"] == lane), F.lit(-1))


def lanes_last_wins(arr: Column) -> Column:
    """Collapse an array of per-lane structs to the last one of each lane."""
    lanes = F.array_distinct(F.transform(arr, lambda x: x["waku"]))
    return F.transform(lanes, lambda w: last_per_lane(arr, w))
