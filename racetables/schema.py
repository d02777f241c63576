"""Declared schemas of the stored tables and of the race table.

Every read in the library uses one of these schemas; no type is ever inferred.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

PAST_STARTS = ("jcd string, hd string, rno int, waku int, reg_no string, branch string, grade string, "
               "course int, st int, rank int")
FETCH_ATTEMPTS = "attempt_id long, url string, sent_at timestamp, status int, error string"
PAGE_INDEX = "url string, kind string, jcd string, hd string, rno int, fetched_at timestamp, status int, has_html boolean"

PAGES = StructType(
    [
        StructField("url", StringType()),
        StructField("status", IntegerType()),
        StructField("fetched_at", TimestampType()),
        StructField("html", StringType()),
    ]
)

MANIFEST = StructType(
    [
        StructField("jcd", StringType()),
        StructField("hd", StringType()),
        StructField("rno", IntegerType()),
        StructField("listed_at", TimestampType()),
    ]
)

LEDGER = StructType(
    [
        StructField("jcd", StringType()),
        StructField("hd", StringType()),
        StructField("rno", IntegerType()),
        StructField("done", BooleanType()),
        StructField("saved_at", TimestampType()),
    ]
)

RUNS = StructType(
    [
        StructField("run_id", LongType()),
        StructField("started_at", TimestampType()),
        StructField("finished_at", TimestampType()),
        StructField("target_year", IntegerType()),
        StructField("target_month", IntegerType()),
        StructField("forced", BooleanType()),
        StructField("resumed", BooleanType()),
        StructField("exit_code", IntegerType()),
        StructField("error_text", StringType()),
        StructField("repo_url", StringType()),
    ]
)

RUN_LOG = StructType(
    [
        StructField("run_id", LongType()),
        StructField("title", StringType()),
        StructField("status", StringType()),
        StructField("target_month", StringType()),
        StructField("race_count", LongType()),
        StructField("row_count", LongType()),
        StructField("run_at", TimestampType()),
        StructField("elapsed_min", DoubleType()),
        StructField("error", StringType()),
        StructField("repo_url", StringType()),
    ]
)

RACE_KEY = ["jcd", "hd", "rno"]

# The 37 columns of the text race table, in order.
RACE_COLUMNS = [
    "race_id", "date", "jcd", "venue", "race_no", "waku",
    "reg_no", "player_name", "branch", "age", "grade", "motor_no", "boat_no",
    "rank", "result_time", "course", "st",
    "sanrentan_combo", "sanrentan_payout", "sanrenpuku_combo", "sanrenpuku_payout",
    "niren_tan_combo", "niren_tan_payout", "niren_puku_combo", "niren_puku_payout",
    "kakuren_combos", "kakuren_payouts", "tansho_waku", "tansho_payout",
    "fukusho_wakus", "fukusho_payouts",
    "temp", "weather", "wind_speed", "water_temp", "wave_height", "kimari_te",
]

# Columns that hold one value per race, repeated on its six lanes.
RACE_LEVEL_COLUMNS = RACE_COLUMNS[RACE_COLUMNS.index("sanrentan_combo"):]

RACE_TABLE = StructType(
    [
        StructField(c, IntegerType() if c == "race_no" else StringType())
        for c in RACE_COLUMNS
    ]
)

_TYPED = {
    "date": DateType(), "race_no": IntegerType(), "waku": IntegerType(), "age": IntegerType(),
    "motor_no": IntegerType(), "boat_no": IntegerType(), "rank": IntegerType(),
    "course": IntegerType(), "st": DecimalType(4, 2),
    "sanrentan_payout": LongType(), "sanrenpuku_payout": LongType(),
    "niren_tan_payout": LongType(), "niren_puku_payout": LongType(),
    "kakuren_combos": ArrayType(StringType()), "kakuren_payouts": ArrayType(LongType()),
    "tansho_waku": IntegerType(), "tansho_payout": LongType(),
    "fukusho_wakus": ArrayType(IntegerType()), "fukusho_payouts": ArrayType(LongType()),
    "temp": DecimalType(4, 1), "wind_speed": DecimalType(4, 1),
    "water_temp": DecimalType(4, 1), "wave_height": DecimalType(4, 1),
}

TYPED_COLUMNS = RACE_COLUMNS + ["st_flag", "finish_code", "parse_error"]

TYPED_RACE_TABLE = StructType(
    [StructField(c, _TYPED.get(c, StringType())) for c in TYPED_COLUMNS]
)

# Bet types, as printed on result pages, and the column prefix each one feeds.
SINGLE_BET_TYPES = [
    ("3連単", "sanrentan"),
    ("3連複", "sanrenpuku"),
    ("2連単", "niren_tan"),
    ("2連複", "niren_puku"),
    ("単勝", "tansho"),
]
QUINELLA_PLACE = "拡連複"
PLACE = "複勝"
