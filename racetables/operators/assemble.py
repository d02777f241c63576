"""From stored race pages to the race table.

Physical plan of :func:`race_table`: one scan of ``race_pages`` (usable card and result
rows only), one Arrow-batched Python pass that digests the HTML, per-page field rules
as native higher-order expressions, and **one shuffle**: a ``groupBy`` on the race key
that pairs each race's card and result page and keeps the latest version of each with
``max_by``.  Only extracted fields cross the network, never HTML.  Lanes are then a
local ``explode`` of 1 to 6 with array lookups, and venue names a literal map, so the
rest of the plan stays in the same stage.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from racetables import schema
from racetables.functions import dom
from racetables.functions import text as T
from racetables.operators import extract as X
from racetables.operators import pages as P

# Venue names for codes 01 to 24, in code order.
VENUE_NAMES = [
    "桐生", "戸田", "江戸川", "平和島", "多摩川", "浜名湖", "蒲郡", "常滑",
    "津", "三国", "びわこ", "住之江", "尼崎", "鳴門", "丸亀", "児島",
    "宮島", "徳山", "下関", "若松", "芦屋", "福岡", "唐津", "大村",
]
VENUES = [(f"{k:02d}", name) for k, name in enumerate(VENUE_NAMES, start=1)]


def venue_name(jcd: Column) -> Column:
    """Venue name of a code compared as exact text; an unknown code names itself."""
    names = F.create_map(*[F.lit(x) for kv in VENUES for x in kv])
    return F.coalesce(F.try_element_at(names, jcd), jcd)


def venues(spark: SparkSession) -> DataFrame:
    """The fixed 24-row venue dimension."""
    return spark.createDataFrame(VENUES, "jcd string, venue string")


def with_venue(df: DataFrame) -> DataFrame:
    """Left lookup of the venue name; the dimension has a fixed 24 rows, so it is
    broadcast whatever the size of ``df``."""
    dim = F.broadcast(venues(df.sparkSession))
    return (
        df.join(dim, "jcd", "left")
        .withColumn("venue", F.coalesce(F.col("venue"), F.col("jcd")))
    )


# ---------------------------------------------------------------------------
# Per page and per race extracts
# ---------------------------------------------------------------------------

@functools.lru_cache(maxsize=None)
def _page_extract_columns():
    """The per-page rule expressions, built once per process: they are plain
    expression trees, and building them costs many Py4J calls."""
    d = F.col("digest")
    is_card = F.col("kind") == "racelist"
    is_result = F.col("kind") == "raceresult"
    s1 = [
        # Rows without a racer hold most of a card's cells, so they are left out at once.
        F.when(is_card, X.accepted_card_rows_expr(d, X.card_rows_expr(d))).alias("_accepted"),
        F.when(is_result, X.result_tables_expr(d)).alias("_tables"),
    ]
    s2 = [
        F.col("_accepted"),
        X.finish_rows_expr(d, F.col("_tables")).alias("finish_rows"),
        X.start_rows_expr(d, F.col("_tables")).alias("starts"),
        X.payout_rows_expr(d, F.col("_tables")).alias("_payout_rows"),
        F.when(is_result, X.conditions_expr(d)).alias("conditions"),
        F.size(F.col("_tables")).alias("n_result_tables"),
        d["error"].alias("parse_error"),
    ]
    s3 = [
        X.card_entries_expr(d, F.col("_accepted")).alias("entries"),
        X.filled_payout_rows_expr(F.col("_payout_rows")).alias("payout_rows"),
    ]
    return s1, s2, s3, X.payouts_expr(F.col("payout_rows"))


def page_extracts(race_pages: DataFrame, kinds=P.RACE_KINDS) -> DataFrame:
    """Every usable card and result page version with its extracted fields.

    ``kinds`` limits the pass to card (``racelist``) or result (``raceresult``) pages
    when a job needs only one of them; the filter runs before any HTML is parsed.
    """
    keyed = P.race_page_keys(race_pages).where(F.col("kind").isin(*kinds)).select(
        "url", "kind", "jcd", "hd", "rno", "fetched_at", "html"
    )
    dig = dom.digest_pages(keyed, kind_col="kind", keep_by_kind=X.TAGS_BY_KIND)
    s1, s2, s3, payouts = _page_extract_columns()
    base = ["url", "kind", "jcd", "hd", "rno", "fetched_at", "digest"]
    out = dig.select(*base, *s1).select(*base, *s2).select(
        "url", "kind", "jcd", "hd", "rno", "fetched_at", s3[0], "finish_rows", "starts", s3[1],
        "conditions", "n_result_tables", "parse_error",
    )
    return out.withColumn("payouts", payouts)


def race_extracts(race_pages: DataFrame, kinds=P.RACE_KINDS) -> DataFrame:
    """One row per race with a usable card or result page: the latest version of each,
    as structs ``card`` and ``result`` (null when absent)."""
    return pair_pages(page_extracts(race_pages, kinds))


def pair_pages(extracts: DataFrame, *more_keys: str) -> DataFrame:
    """The latest card and result of each race, and of each value of ``more_keys``."""
    is_card = F.col("kind") == "racelist"
    is_result = F.col("kind") == "raceresult"
    version = F.struct("fetched_at", "url")
    card = F.struct("url", "fetched_at", "entries", "parse_error")
    result = F.struct(
        "url", "fetched_at", "finish_rows", "starts", "payout_rows", "payouts",
        "conditions", "n_result_tables", "parse_error",
    )
    return extracts.groupBy("jcd", "hd", "rno", *more_keys).agg(
        F.max_by(card, F.when(is_card, version)).alias("card"),
        F.max_by(result, F.when(is_result, version)).alias("result"),
    )


# ---------------------------------------------------------------------------
# Race-level fields
# ---------------------------------------------------------------------------

def _of_type(payouts: Column, bet_type: str) -> Column:
    return F.filter(payouts, lambda p: p["bet_type"] == F.lit(bet_type))


def payout_pivot_fields(payouts: Column, idx: int = 0) -> dict[str, Column]:
    """Combination and amount of the ``idx``-th entry of each single-listing bet type."""
    out = {}
    for bet_type, prefix in schema.SINGLE_BET_TYPES:
        entry = F.get(_of_type(payouts, bet_type), idx)
        first = "tansho_waku" if prefix == "tansho" else f"{prefix}_combo"
        out[first] = F.coalesce(entry["combo"], F.lit(""))
        out[f"{prefix}_payout"] = F.coalesce(entry["amount"], F.lit(""))
    return out


def payout_list_fields(payouts: Column) -> dict[str, Column]:
    """Every quinella-place and place entry, pipe-joined in page order."""

    def joined(bet_type, field):
        return F.coalesce(
            F.array_join(F.transform(_of_type(payouts, bet_type), lambda p: p[field]), "|"),
            F.lit(""),
        )

    return {
        "kakuren_combos": joined(schema.QUINELLA_PLACE, "combo"),
        "kakuren_payouts": joined(schema.QUINELLA_PLACE, "amount"),
        "fukusho_wakus": joined(schema.PLACE, "combo"),
        "fukusho_payouts": joined(schema.PLACE, "amount"),
    }


def condition_fields(conditions: Column) -> dict[str, Column]:
    out = {}
    for name, _ in X.WEATHER_CLASSES:
        raw = F.coalesce(conditions[name + "_raw"], F.lit(""))
        out[name] = X.weather_text(raw, name)
    out["kimari_te"] = F.coalesce(conditions["kimari_te"], F.lit(""))
    return out


def _aliased(fields: dict[str, Column], names) -> list[Column]:
    return [fields[n].alias(n) for n in names]


def race_level_cols() -> list[Column]:
    """The twenty race-level text columns of the ``result`` struct, in race-table order."""
    return list(_race_level_cols())


@functools.lru_cache(maxsize=None)
def _race_level_cols() -> tuple:
    result = F.col("result")
    payouts = F.coalesce(result["payouts"], F.array())
    fields = {
        **payout_pivot_fields(payouts),
        **payout_list_fields(payouts),
        **condition_fields(result["conditions"]),
    }
    return tuple(_aliased(fields, schema.RACE_LEVEL_COLUMNS))


# ---------------------------------------------------------------------------
# Lanes
# ---------------------------------------------------------------------------

def lane_numbers() -> Column:
    return F.sequence(F.lit(1), F.lit(6))


def race_lanes(races: DataFrame) -> DataFrame:
    """Six lane rows per race, each with its entry, finish and start struct."""
    exploded = races.select("*", F.explode(lane_numbers()).alias("lane"))
    waku = F.col("lane").cast("string")
    finishes = F.filter(F.col("result.finish_rows"), lambda f: f["ok"])
    rejected = F.filter(F.col("result.finish_rows"), lambda f: ~f["ok"])
    return exploded.select(
        "*",
        waku.alias("waku"),
        X.last_per_lane(F.col("card.entries"), waku).alias("e"),
        X.last_per_lane(finishes, waku).alias("f"),
        X.last_per_lane(F.col("result.starts"), waku).alias("s"),
        X.last_per_lane(rejected, waku).alias("fr"),
    )


def _s(c: Column) -> Column:
    return F.coalesce(c, F.lit(""))


LANE_TEXT_FIELDS = [
    ("reg_no", "e"), ("player_name", "e"), ("branch", "e"), ("age", "e"), ("grade", "e"),
    ("motor_no", "e"), ("boat_no", "e"), ("rank", "f"), ("result_time", "f"),
    ("course", "s"), ("st", "s"),
]


def race_table_from(races: DataFrame, *more_columns: str) -> DataFrame:
    """The 37-column text race table from per-race extracts, with ``more_columns`` of theirs."""
    with_attrs = races.select(
        "jcd", "hd", "rno", "card", "result", *more_columns, *race_level_cols()
    )
    lanes = race_lanes(with_attrs)
    return lanes.select(
        T.race_id(F.col("hd"), F.col("jcd"), F.col("rno")).alias("race_id"),
        T.iso_date(F.col("hd")).alias("date"),
        F.col("jcd"),
        venue_name(F.col("jcd")).alias("venue"),
        F.col("rno").alias("race_no"),
        F.col("waku"),
        *[_s(F.col(src)[name]).alias(name) for name, src in LANE_TEXT_FIELDS],
        *[F.col(c) for c in schema.RACE_LEVEL_COLUMNS],
        *more_columns,
    )


def race_table(race_pages: DataFrame) -> DataFrame:
    """Stored card and result pages to the 37-column text race table, six rows per race."""
    return race_table_from(race_extracts(race_pages))


# ---------------------------------------------------------------------------
# Typed table
# ---------------------------------------------------------------------------

def _typed_payouts(payouts: Column, bet_type: str, field: str, kind: str) -> Column:
    entries = _of_type(payouts, bet_type)
    vals = F.when(F.size(entries) > 0, F.transform(entries, lambda p: p[field]))
    if kind == "long":
        return F.transform(vals, lambda v: T.to_long(v))
    if kind == "int":
        return F.transform(vals, lambda v: T.to_int(v))
    return vals


@functools.lru_cache(maxsize=None)
def _typed_race_cols() -> tuple:
    """Typed race-level columns of the ``card``/``result`` structs (built once)."""
    payouts = F.coalesce(F.col("result.payouts"), F.array())
    cond = F.col("result.conditions")
    race_cols = {}
    for bet_type, prefix in schema.SINGLE_BET_TYPES:
        entry = F.get(_of_type(payouts, bet_type), 0)
        combo = T.nullif_empty(entry["combo"])
        first = "tansho_waku" if prefix == "tansho" else f"{prefix}_combo"
        race_cols[first] = T.to_int(combo) if prefix == "tansho" else combo
        race_cols[f"{prefix}_payout"] = T.to_long(entry["amount"])
    race_cols["kakuren_combos"] = _typed_payouts(payouts, schema.QUINELLA_PLACE, "combo", "str")
    race_cols["kakuren_payouts"] = _typed_payouts(payouts, schema.QUINELLA_PLACE, "amount", "long")
    race_cols["fukusho_wakus"] = _typed_payouts(payouts, schema.PLACE, "combo", "int")
    race_cols["fukusho_payouts"] = _typed_payouts(payouts, schema.PLACE, "amount", "long")
    for name, _ in X.WEATHER_CLASSES:
        raw = cond[name + "_raw"]
        if name == "weather":
            race_cols[name] = T.nullif_empty(raw)
        else:
            # Unlike the text form, the sign is kept.
            race_cols[name] = T.to_decimal(T.capture(raw, r"(-?[\d.]+)"), 4, 1)
    race_cols["kimari_te"] = T.nullif_empty(cond["kimari_te"])
    race_cols["parse_error"] = F.concat_ws("; ", F.col("card.parse_error"), F.col("result.parse_error"))
    return tuple(c.alias(n) for n, c in race_cols.items())


@functools.lru_cache(maxsize=None)
def _typed_lane_cols() -> tuple:
    """Typed columns of a lane row produced by :func:`race_lanes` (built once)."""
    timing = F.coalesce(F.col("s.st_raw"), F.lit(""))
    token = F.regexp_extract(timing, r"(?U)^(\S*)", 1)
    flag = F.when(token.startswith("F"), F.lit("F")).when(token.startswith("L"), F.lit("L"))
    cols = [
        T.race_id(F.col("hd"), F.col("jcd"), F.col("rno")).alias("race_id"),
        F.expr("try_to_date(hd, 'yyyyMMdd')").alias("date"),
        F.col("jcd"),
        venue_name(F.col("jcd")).alias("venue"),
        F.col("rno").alias("race_no"),
        F.col("lane").alias("waku"),
        T.nullif_empty(F.col("e.reg_no")).alias("reg_no"),
        T.nullif_empty(F.col("e.player_name")).alias("player_name"),
        T.nullif_empty(F.col("e.branch")).alias("branch"),
        T.to_int(F.col("e.age")).alias("age"),
        T.nullif_empty(F.col("e.grade")).alias("grade"),
        T.to_int(F.col("e.motor_first")).alias("motor_no"),
        T.to_int(F.col("e.boat_first")).alias("boat_no"),
        T.to_int(F.col("f.rank")).alias("rank"),
        T.nullif_empty(F.col("f.result_time")).alias("result_time"),
        T.to_int(F.col("s.course")).alias("course"),
        T.to_decimal(T.capture(timing, r"(\d*\.\d+)"), 4, 2).alias("st"),
        *[F.col(c) for c in schema.RACE_LEVEL_COLUMNS],
        F.when(F.col("s").isNotNull(), flag).alias("st_flag"),
        F.when(F.col("f").isNull(), T.nullif_empty(F.col("fr.rank_raw"))).alias("finish_code"),
        T.nullif_empty(F.col("parse_error")).alias("parse_error"),
    ]
    return tuple(cols)


def typed_race_table_from(races: DataFrame) -> DataFrame:
    with_attrs = races.select("jcd", "hd", "rno", "card", "result", *_typed_race_cols())
    typed = race_lanes(with_attrs).select(*_typed_lane_cols())
    return typed.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.TYPED_RACE_TABLE.fields]
    )


def typed_race_table(race_pages: DataFrame) -> DataFrame:
    """The race table with declared types, nulls for missing values, and the start
    flag, finish code and parse error the text form cannot hold."""
    return typed_race_table_from(race_extracts(race_pages))


# ---------------------------------------------------------------------------
# Standalone steps of the assembly
# ---------------------------------------------------------------------------

def race_keys(race_pages: DataFrame) -> DataFrame:
    """Distinct race keys of usable card and result pages (no HTML is parsed)."""
    return P.race_page_keys(race_pages).select("jcd", "hd", "rno").distinct()


def lane_spine(race_pages: DataFrame) -> DataFrame:
    """Exactly six lane rows for every race with a usable card or result page."""
    return race_keys(race_pages).select("jcd", "hd", "rno", F.explode(lane_numbers()).alias("waku"))


def venue_lookup(race_pages: DataFrame) -> DataFrame:
    """Venue names for the codes found in usable race pages."""
    codes = P.race_page_keys(race_pages).select("jcd").distinct()
    return with_venue(codes).select("jcd", "venue")


def page_pairing(race_pages: DataFrame) -> DataFrame:
    """One row per race with the fetch times of its chosen card and result pages."""
    keyed = P.race_page_keys(race_pages)
    version = F.struct("fetched_at", "url")
    return keyed.groupBy("jcd", "hd", "rno").agg(
        F.max_by("fetched_at", F.when(F.col("kind") == "racelist", version)).alias("card_fetched_at"),
        F.max_by("fetched_at", F.when(F.col("kind") == "raceresult", version)).alias("result_fetched_at"),
    )


def lane_assembly(race_pages: DataFrame) -> DataFrame:
    """Entries, finishes and starts joined onto the six-lane spine, gaps as ''."""
    lanes = race_lanes(race_extracts(race_pages))
    return lanes.select(
        "jcd", "hd", "rno", "waku",
        *[_s(F.col(src)[name]).alias(name) for name, src in LANE_TEXT_FIELDS],
    )


def race_attributes(race_pages: DataFrame) -> DataFrame:
    """The twenty race-level columns, one row per race."""
    races = race_extracts(race_pages)
    return races.select("jcd", "hd", "rno", *race_level_cols())


def payout_pivot(race_pages: DataFrame, idx: int = 0) -> DataFrame:
    """The ``idx``-th entry of the five single-listing bet types, per race."""
    races = race_extracts(race_pages)
    payouts = F.coalesce(F.col("result.payouts"), F.array())
    fields = payout_pivot_fields(payouts, idx)
    return races.select("jcd", "hd", "rno", *_aliased(fields, fields.keys()))


def payout_lists(race_pages: DataFrame) -> DataFrame:
    """Quinella-place and place entries per race, pipe-joined in page order."""
    races = race_extracts(race_pages)
    payouts = F.coalesce(F.col("result.payouts"), F.array())
    fields = payout_list_fields(payouts)
    return races.select("jcd", "hd", "rno", *_aliased(fields, fields.keys()))


# Reference SQL (DuckDB) for the race keys of usable card and result pages.
_RACE_KEYS_SQL = r"""
  select distinct
    case when contains(qs, '&jcd=') then regexp_extract(qs, '&jcd=([^&]*)', 1) end as jcd,
    case when contains(qs, '&hd=') then regexp_extract(qs, '&hd=([^&]*)', 1) end as hd,
    case when contains(qs, '&rno=') and regexp_matches(regexp_extract(qs, '&rno=([^&]*)', 1), '^[0-9]+$')
         then try_cast(regexp_extract(qs, '&rno=([^&]*)', 1) as integer) end as rno,
    kind, url, fetched_at
  from (
    select url, fetched_at, regexp_extract(url, '^[^?#]*/([^/?#]*)', 1) as kind,
           '&' || regexp_extract(url, '\?([^#]*)', 1) as qs
    from race_pages where (status is null or status = 200) and html is not null
  ) where kind in ('racelist', 'raceresult')
"""

# Reference SQL (DuckDB) for lane_spine over view race_pages.
LANE_SPINE_SQL = r"""
with k as (""" + _RACE_KEYS_SQL + r""")
select distinct jcd, hd, rno, w.waku
from k, (select unnest(range(1, 7))::integer as waku) w
where jcd is not null and hd is not null and rno is not null
"""

# Reference SQL (DuckDB) for page_pairing over view race_pages.
PAGE_PAIRING_SQL = r"""
with k as (""" + _RACE_KEYS_SQL + r""")
select jcd, hd, rno,
  max(case when kind = 'racelist' then fetched_at end) as card_fetched_at,
  max(case when kind = 'raceresult' then fetched_at end) as result_fetched_at
from k where jcd is not null and hd is not null and rno is not null
group by jcd, hd, rno
"""

# Reference SQL (DuckDB) for venue_lookup over view race_pages.
VENUE_LOOKUP_SQL = r"""
with k as (""" + _RACE_KEYS_SQL + r"""),
v(jcd, venue) as (values """ + ", ".join(f"('{c}', '{n}')" for c, n in VENUES) + r""")
select distinct k.jcd, coalesce(v.venue, k.jcd) as venue
from k left join v using (jcd)
where k.jcd is not null and k.hd is not null and k.rno is not null
"""
