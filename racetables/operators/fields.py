"""Long tables of the extracted fields: one job per field family.

All of them start from :func:`racetables.operators.assemble.race_extracts` restricted
to the page kind they read, so each parses only the pages it needs and shuffles only
extracted values.  Last-row-wins per lane is resolved inside the race's arrays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from racetables.functions import text as T
from racetables.operators import assemble as A
from racetables.operators import extract as X
from racetables.operators import html as H
from racetables.operators import pages as P

CARD = ("racelist",)
RESULT = ("raceresult",)
KEY = ["jcd", "hd", "rno"]


def _lanes(races: DataFrame, arr) -> DataFrame:
    return races.select(*KEY, F.explode(X.lanes_last_wins(arr)).alias("x"))


def entries(race_pages: DataFrame) -> DataFrame:
    """Racer fields of each lane of each race card; the last accepted row of a lane wins."""
    races = A.race_extracts(race_pages, CARD).where(F.col("card").isNotNull())
    return _lanes(races, F.col("card.entries")).select(
        *KEY, "x.waku", "x.reg_no", "x.player_name", "x.branch", "x.age", "x.grade",
        "x.motor_no", "x.boat_no",
    )


def finishes(race_pages: DataFrame) -> DataFrame:
    """Rank and race time per lane from the first result table (ranks 1 to 6 only)."""
    races = A.race_extracts(race_pages, RESULT).where(F.col("result").isNotNull())
    ok = F.filter(F.col("result.finish_rows"), lambda f: f["ok"])
    return _lanes(races, ok).select(*KEY, "x.waku", "x.rank", "x.result_time")


def starts(race_pages: DataFrame) -> DataFrame:
    """Course and start timing per lane from the second result table."""
    races = A.race_extracts(race_pages, RESULT).where(F.col("result").isNotNull())
    return _lanes(races, F.col("result.starts")).select(*KEY, "x.waku", "x.course", "x.st")


def start_records(race_pages: DataFrame) -> DataFrame:
    """Every start as printed, with the racer's number from the card and the rank, if any."""
    races = A.race_extracts(race_pages).where(F.col("result").isNotNull())
    lanes = races.select(*KEY, "card.entries", F.filter("result.finish_rows", lambda f: f["ok"]).alias("finishes"),
                         F.explode(X.lanes_last_wins(F.col("result.starts"))).alias("s"))
    return lanes.select(
        *KEY, "s.waku", "s.course", "s.st_raw", X.last_per_lane(F.col("entries"), F.col("s.waku"))["reg_no"].alias("reg_no"),
        T.to_int(X.last_per_lane(F.col("finishes"), F.col("s.waku"))["rank"]).alias("rank"))


def payouts(race_pages: DataFrame) -> DataFrame:
    """Every accepted payout: bet type, position within the type, combination, amount."""
    races = A.race_extracts(race_pages, RESULT).where(F.col("result").isNotNull())
    return races.select(*KEY, F.explode("result.payouts").alias("p")).select(
        *KEY, "p.bet_type", "p.seq", "p.combo", "p.amount"
    )


def weather(race_pages: DataFrame) -> DataFrame:
    """Air temperature, sky, wind speed, water temperature and wave height per race."""
    races = A.race_extracts(race_pages, RESULT).where(F.col("result").isNotNull())
    fields = A.condition_fields(F.col("result.conditions"))
    return races.select(*KEY, *[fields[n].alias(n) for n, _ in X.WEATHER_CLASSES])


def winning_technique(race_pages: DataFrame) -> DataFrame:
    """The winning technique shown under its header on each result page."""
    races = A.race_extracts(race_pages, RESULT).where(F.col("result").isNotNull())
    return races.select(*KEY, A.condition_fields(F.col("result.conditions"))["kimari_te"].alias("kimari_te"))


def bet_type_fill(race_pages: DataFrame) -> DataFrame:
    """Payout-table rows with the bet type in force after each row (filled down)."""
    races = A.race_extracts(race_pages, RESULT).where(F.col("result").isNotNull())
    return races.select(*KEY, F.explode("result.payout_rows").alias("r")).select(
        *KEY, "r.row_idx", "r.n_cells", "r.bet_type"
    )


def last_row_wins(race_pages: DataFrame) -> DataFrame:
    """Per race and lane of a card: the winning accepted row and how many competed."""
    races = A.race_extracts(race_pages, CARD).where(F.col("card").isNotNull())
    entries_ = F.col("card.entries")
    lanes = F.array_distinct(F.transform(entries_, lambda e: e["waku"]))
    per_lane = F.transform(lanes, lambda w: F.struct(
        w.alias("waku"),
        F.array_max(F.transform(F.filter(entries_, lambda e: e["waku"] == w), lambda e: e["row_idx"])).alias("winner_row_idx"),
        F.size(F.filter(entries_, lambda e: e["waku"] == w)).alias("accepted_rows"),
    ))
    return races.select(*KEY, F.explode(per_lane).alias("x")).select(
        *KEY, "x.waku", "x.winner_row_idx", "x.accepted_rows"
    )


def field_cleaning(race_pages: DataFrame) -> DataFrame:
    """Every cell of the result tables with each scalar cleaning rule applied."""
    rows = H.html_table_rows(
        race_pages, X.W495, where=P.url_kind(F.col("url")) == "raceresult"
    )
    cells = rows.select("url", "table_idx", "row_idx", F.posexplode("cells").alias("cell_idx", "raw"))
    raw = F.col("raw")
    return cells.select(
        "url", "table_idx", "row_idx", "cell_idx", "raw",
        T.z2h(raw).alias("z2h"),
        T.amount(raw).alias("amount"),
        T.start_timing(raw).alias("start_timing"),
        T.first_number(raw).alias("first_number"),
        T.lead_digits(raw).alias("lead_digits"),
    )
