"""Reports over the race table and the extracted long tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from racetables import schema
from racetables.functions import text as T

SINGLE_TYPES = [t for t, _ in schema.SINGLE_BET_TYPES]


def _month(date_col="date"):
    return F.substring(F.col(date_col), 1, 7)


def month_summary(race_table: DataFrame) -> DataFrame:
    """Per month of the race table: distinct races and rows."""
    return race_table.groupBy(_month().alias("month")).agg(
        F.count_distinct("race_id").alias("race_count"), F.count("*").alias("row_count")
    )


def month_summary_from_pages(race_pages: DataFrame) -> DataFrame:
    """month_summary of the race table built from ``race_pages``, without building it:
    that table has exactly six rows for every race key with a usable page, so the
    counts follow from the keys and no HTML is parsed."""
    from racetables.operators import pages as P

    keys = P.race_page_keys(race_pages).select("jcd", "hd", "rno").distinct()
    return keys.groupBy(F.substring(T.iso_date(F.col("hd")), 1, 7).alias("month")).agg(
        F.count_distinct(T.race_id(F.col("hd"), F.col("jcd"), F.col("rno"))).alias("race_count"),
        (F.count("*") * 6).alias("row_count"),
    )


def venue_month_summary(race_table: DataFrame) -> DataFrame:
    """Per venue and month: meetings (distinct dates), races and finishers."""
    return race_table.groupBy("jcd", _month().alias("month")).agg(
        F.first("venue").alias("venue"),
        F.count_distinct("date").alias("meetings"),
        F.count_distinct("race_id").alias("races"),
        F.count_if(F.col("rank") != "").alias("finishers"),
    ).select("jcd", "month", "venue", "meetings", "races", "finishers")


def racer_summary(race_table: DataFrame) -> DataFrame:
    """Per registration number: starts, wins, top-three finishes, first and last date."""
    rows = race_table.where(F.col("reg_no") != "")
    return rows.groupBy("reg_no").agg(
        F.count("*").alias("starts"),
        F.count_if(F.col("rank") == "1").alias("wins"),
        F.count_if(F.col("rank").isin("1", "2", "3")).alias("top_three"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def lane_win_share(finishes: DataFrame) -> DataFrame:
    """Per venue and lane 1-6: races with a winner, wins and the win share."""
    key = ["jcd", "hd", "rno"]
    winners = finishes.where(F.col("rank") == "1").select(*key, "waku")
    races = winners.select(*key).distinct().groupBy("jcd").agg(F.count("*").alias("races"))
    wins = winners.where(F.col("waku").isin("1", "2", "3", "4", "5", "6")).select(*key, "waku").distinct() \
        .groupBy("jcd", "waku").agg(F.count("*").alias("wins"))
    grid = races.select("jcd", "races", F.explode(F.array(*[F.lit(str(w)) for w in range(1, 7)])).alias("waku"))
    out = grid.join(wins, ["jcd", "waku"], "left").select(
        "jcd", "waku", "races", F.coalesce("wins", F.lit(0)).cast("long").alias("wins")
    )
    return out.withColumn("win_share", F.col("wins") / F.col("races"))


def payout_quantiles(payouts: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile payout per bet type."""
    amounts = payouts.where(F.col("amount").rlike("^[0-9]+$")).select(
        "bet_type", F.col("amount").try_cast("long").alias("a")
    ).where(F.col("a").isNotNull())
    q = F.percentile_approx("a", [0.5, 0.9, 0.99], 10000)
    return amounts.groupBy("bet_type").agg(F.count("*").alias("n"), q.alias("q")).select(
        "bet_type", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def payout_returns(payouts: DataFrame) -> DataFrame:
    """Per venue, bet type and combination: how often it paid, and what a 100 yen bet on it in
    every race with such a payout would have returned for each yen."""
    paid = payouts.where(F.col("amount").rlike("^[0-9]+$")).withColumn("a", F.col("amount").try_cast("long")).where(F.col("a").isNotNull())
    group = ["jcd", "bet_type"]
    # One pass counts the races of each combination and of its whole bet type.
    counted = paid.groupingSets([[*group, "combo"], group], *group, "combo").agg(
        F.grouping("combo").alias("whole"), F.count_distinct("hd", "rno").alias("hits"), F.try_sum("a").alias("paid"))
    races = F.max(F.when(F.col("whole") == 1, F.col("hits"))).over(Window.partitionBy(*group))
    return counted.withColumn("races", races).where(F.col("whole") == 0).select(
        *group, "combo", "races", "hits", "paid", (F.col("paid") / (100 * F.col("races"))).alias("return_rate"))


def racer_form(start_rows: DataFrame, n: int = 10) -> DataFrame:
    """Per start: the ranks and mean timing of the racer's last ``n`` starts at that venue, this
    one included.

    ``start_rows`` has jcd, hd, rno, waku, reg_no, rank (whole number or null) and ``st_raw``."""
    recent = Window.partitionBy("reg_no", "jcd").orderBy("hd", "rno", "waku").rowsBetween(1 - n, 0)
    return start_rows.where(F.col("reg_no") != "").select(
        "reg_no", "jcd", "hd", "rno", "waku",
        F.count("*").over(recent).cast("int").alias("window_starts"),
        # Structs keep the places of missing ranks, which a list of plain values would drop.
        F.collect_list(F.struct("rank")).over(recent)["rank"].alias("ranks"),
        F.avg("rank").over(recent).alias("mean_rank"),
        F.avg(start_seconds(F.col("st_raw"))).over(recent).alias("mean_st"))


def race_preview(typed_races: DataFrame, days: int = 365) -> DataFrame:
    """For every racer on a card: starts and top-two finishes of the ``days`` days before the race,
    overall, from the same lane, and of the motor drawn at that venue."""
    rows = typed_races.where(F.col("date").isNotNull()).withColumns({
        "day": F.unix_date("date"), "started": F.col("course").isNotNull(),
        "top": F.col("course").isNotNull() & F.col("rank").isin(1, 2)})

    def record(prefix: str, *keys) -> dict[str, Column]:
        before = Window.partitionBy(*keys).orderBy("day").rangeBetween(-days, -1)
        return {f"{prefix}_starts": F.count_if("started").over(before), f"{prefix}_top_two": F.count_if("top").over(before)}

    # Rows without a motor number need no history; by their race they stay spread out.
    motor = record("motor", "jcd", "motor_no", F.when(F.col("motor_no").isNull(), F.col("race_id")))
    rows = rows.withColumns({name: F.when(F.col("motor_no").isNotNull(), c) for name, c in motor.items()})
    rows = rows.where(F.col("reg_no").isNotNull()).withColumns(record("racer", "reg_no")).withColumns(record("lane", "reg_no", "waku"))
    return rows.select("race_id", "date", "waku", "reg_no", "racer_starts", "racer_top_two", "lane_starts", "lane_top_two",
                       "motor_starts", "motor_top_two")


def racer_count_approx(entries: DataFrame) -> DataFrame:
    """Approximate distinct racers entered per month (HyperLogLog++, 1% rsd)."""
    rows = entries.where(F.col("reg_no") != "")
    return rows.groupBy(T.month_of_hd(F.col("hd")).alias("month")).agg(
        F.approx_count_distinct("reg_no", 0.01).alias("racers")
    )


def _start_token(st_raw: Column) -> Column:
    return F.regexp_extract(st_raw, r"(?U)^\s*(\S*)", 1)


def start_seconds(st_raw: Column) -> Column:
    """Timing of a regular start; null for flying and late starts and for other text."""
    token = _start_token(st_raw)
    return F.when(token.rlike(r"^([0-9]*\.[0-9]+|[0-9]+)$"), token.cast("double"))


def start_timing_summary(start_rows: DataFrame) -> DataFrame:
    """Per course: starts, flying and late starts, mean timing of the others.

    ``start_rows`` has ``course`` and ``st_raw`` (the timing span's text) per lane."""
    token, value = _start_token(F.col("st_raw")), start_seconds(F.col("st_raw"))
    return start_rows.groupBy("course").agg(
        F.count("*").alias("starts"),
        F.count_if(token.startswith("F")).alias("flying"),
        F.count_if(token.startswith("L")).alias("late"),
        F.avg(value).alias("mean_st"),
    )


def dead_heat_races(payouts: DataFrame) -> DataFrame:
    """Races where a single-listing bet type paid more than one entry."""
    single = payouts.where(F.col("bet_type").isin(*SINGLE_TYPES))
    counts = single.groupBy("jcd", "hd", "rno", "bet_type").agg(F.count("*").alias("entries"))
    return counts.where(F.col("entries") > 1)


def payout_consistency_check(race_table: DataFrame) -> DataFrame:
    """Does the trifecta combination and the win lane agree with the finishing order?"""
    rows = race_table.where(F.col("sanrentan_combo") != "")

    def one(rank):
        return F.when(F.count_if(F.col("rank") == rank) == 1, F.max(F.when(F.col("rank") == rank, F.col("waku"))))

    per_race = rows.groupBy("race_id").agg(
        F.first("sanrentan_combo").alias("sanrentan_combo"),
        F.first("tansho_waku").alias("tansho_waku"),
        one("1").alias("w1"), one("2").alias("w2"), one("3").alias("w3"),
    )
    top3 = F.when(
        F.col("w1").isNotNull() & F.col("w2").isNotNull() & F.col("w3").isNotNull(),
        F.concat_ws("-", "w1", "w2", "w3"),
    )
    return per_race.select(
        "race_id", top3.alias("top3"), "sanrentan_combo", "tansho_waku",
        (top3 == F.col("sanrentan_combo")).alias("trifecta_ok"),
        F.when((F.col("tansho_waku") != "") & F.col("w1").isNotNull(), F.col("tansho_waku") == F.col("w1")).alias("win_ok"),
    )


def race_invariant_check(race_table: DataFrame) -> DataFrame:
    """Per month: races, rows, and counts of races with wrong lanes, duplicate keys and
    race-level columns that differ between a race's rows."""
    level = F.struct(*[F.col(c) for c in schema.RACE_LEVEL_COLUMNS])
    per_key = race_table.groupBy("race_id", "waku").agg(
        F.count("*").alias("n"), F.first(_month()).alias("month")
    )
    dup = per_key.groupBy("month").agg(F.count_if(F.col("n") > 1).alias("duplicate_keys"))
    # Aggregates only (no per-race lists), so a race with any number of stored copies
    # stays a bounded partial aggregate.
    lanes = [str(w) for w in range(1, 7)]
    per_race = race_table.groupBy("race_id").agg(
        F.first(_month()).alias("month"),
        F.count("*").alias("rows"),
        F.count_if(F.col("waku").isin(*lanes)).alias("good_rows"),
        F.count_distinct("waku").alias("lanes"),
        F.count_distinct(F.xxhash64(F.to_json(level))).alias("levels"),
    )
    exact = (F.col("rows") == 6) & (F.col("good_rows") == 6) & (F.col("lanes") == 6)
    races = per_race.groupBy("month").agg(
        F.count("*").alias("races"),
        F.sum("rows").cast("long").alias("row_count"),
        F.count_if(~exact).alias("bad_lanes"),
        F.count_if(F.col("levels") > 1).alias("inconsistent"),
    )
    return races.join(dup, "month", "left").select(
        "month", "races", "row_count", "bad_lanes",
        F.coalesce("duplicate_keys", F.lit(0)).cast("long").alias("duplicate_keys"), "inconsistent",
    )


class InvariantViolation(Exception):
    """A stored race table broke one of its invariants."""


def assert_invariants(race_table: DataFrame) -> DataFrame:
    """Run :func:`race_invariant_check` and raise when any violation count is not 0."""
    report = race_invariant_check(race_table)
    bad = report.where(
        (F.col("bad_lanes") > 0) | (F.col("duplicate_keys") > 0) | (F.col("inconsistent") > 0)
    ).limit(20).collect()
    if bad:
        raise InvariantViolation(f"race table invariants broken in {len(bad)} month(s): {bad}")
    return report


# Reference SQL (DuckDB) for month_summary: every race with a usable card or result
# page has six rows, so the counts follow from the pages' race keys.
MONTH_SUMMARY_SQL = r"""
with k as (
  select distinct
    case when contains(qs, '&jcd=') then regexp_extract(qs, '&jcd=([^&]*)', 1) end as jcd,
    case when contains(qs, '&hd=') then regexp_extract(qs, '&hd=([^&]*)', 1) end as hd,
    case when contains(qs, '&rno=') and regexp_matches(regexp_extract(qs, '&rno=([^&]*)', 1), '^[0-9]+$')
         then try_cast(regexp_extract(qs, '&rno=([^&]*)', 1) as integer) end as rno
  from (
    select url, '&' || regexp_extract(url, '\?([^#]*)', 1) as qs,
           regexp_extract(url, '^[^?#]*/([^/?#]*)', 1) as kind
    from race_pages where (status is null or status = 200) and html is not null
  ) where kind in ('racelist', 'raceresult')
)
select substr(hd, 1, 4) || '-' || substr(hd, 5, 2) as month,
  count(distinct hd || jcd || lpad(cast(rno as varchar), 2, '0')) as race_count,
  6 * count(*) as row_count
from k where jcd is not null and hd is not null and rno is not null
group by 1
"""
